"""Loading the raw credit tables file by file against a manifest.

A file is loaded only if it is what the manifest says. All loaded files together
make the landing tables, as rules span files; every row keeps the names of the
files that hold it, so loaded and rejected rows can be counted per file.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.landing import SOURCE_FILE, Landing
from riskfold.params import ExposureParams
from riskfold.sources import sinks
from riskfold.sources.manifest import hashed_files
from riskfold.sources.tables import CREDIT_TABLES, TableSpec


def _rows(spark: SparkSession, spec: TableSpec, path: str) -> int | None:
    """Rows of a file, from its footer; null if it is no Parquet file with exactly the declared columns."""
    try:
        found = spark.read.parquet(path)
        return found.count() if sorted(found.columns) == sorted(spec.columns) else None
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_READ_FILE_FOOTER" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def file_states(spark: SparkSession, base: str, manifest: DataFrame, work_dir: str) -> DataFrame:
    """Every file that exists or is listed, with ``expected_rows`` and what became of it in ``status``."""
    listed = manifest.select(
        "table_name", "file_name", F.col("row_count").alias("expected_rows"), F.col("byte_size").alias("listed_size"), F.col("sha256").alias("listed_sha256")
    )
    both = hashed_files(spark, base, f"{work_dir}/hashes").join(listed, ["table_name", "file_name"], "full")
    status = (
        F.when(F.col("file_path").isNull(), "missing")
        .when(F.col("listed_sha256").isNull(), "unlisted")
        .when((F.col("byte_size") != F.col("listed_size")) | (F.col("sha256") != F.col("listed_sha256")), "changed")
    )
    sinks.write_parquet(both.withColumn("status", status), f"{work_dir}/files")
    files = spark.read.parquet(f"{work_dir}/files")
    specs = {spec.name: spec for spec in CREDIT_TABLES}
    intact = files.where("status is null").select("table_name", "file_path").collect()  # names only
    with ThreadPoolExecutor(8) as pool:
        counts = list(pool.map(lambda file: (file.file_path, _rows(spark, specs[file.table_name], file.file_path)), intact))
    counted = spark.createDataFrame(counts, "file_path string, rows long")
    state = (
        F.when(F.col("status").isNotNull(), F.col("status"))
        .when(F.col("rows").isNull(), "unreadable")
        .when(F.col("rows") != F.col("expected_rows"), "incomplete")
        .otherwise("loaded")
    )
    return files.join(counted, "file_path", "left").select("table_name", "file_name", "file_path", "expected_rows", state.alias("status"))


def load_files(spark: SparkSession, base: str, manifest: DataFrame, work_dir: str, params: ExposureParams = ExposureParams()) -> DataFrame:
    """Load all files that match ``manifest`` and return one record per file.

    Below ``work_dir``, ``landing`` gets the typed tables, ``quarantine`` the
    rejected rows with their files, and ``load_record`` what is returned.
    """
    sinks.write_parquet(file_states(spark, base, manifest, work_dir), f"{work_dir}/states")
    states = spark.read.parquet(f"{work_dir}/states")
    paths: dict[str, list[str]] = {spec.name: [] for spec in CREDIT_TABLES}
    for file in states.where("status = 'loaded'").select("table_name", "file_path").collect():
        paths[file.table_name].append(file.file_path)
    raw = {}
    for spec in CREDIT_TABLES:
        if paths[spec.name]:
            raw[spec.name] = spark.read.schema(spec.schema).parquet(*paths[spec.name]).withColumn(SOURCE_FILE, F.col("_metadata.file_name"))
        else:
            raw[spec.name] = spark.createDataFrame([], spec.schema).withColumn(SOURCE_FILE, F.lit(""))
    landing, counts = Landing(raw, params), []
    for spec in CREDIT_TABLES:
        sinks.write_parquet(landing.classified(spec.name), f"{work_dir}/classified/{spec.name}")
        rows = spark.read.parquet(f"{work_dir}/classified/{spec.name}")
        sinks.write_parquet(rows.where("reason is null").select(*spec.columns), f"{work_dir}/landing/{spec.name}")
        sinks.write_parquet(rows.where("reason is not null or copies > 1"), f"{work_dir}/quarantine/{spec.name}")
        first = F.array_min(F.transform("files", lambda f: f.file_name))
        each = rows.select("reason", first.alias("first"), F.explode("files").alias("file"))
        counts.append(
            each.groupBy(F.lit(spec.name).alias("table_name"), F.col("file.file_name").alias("file_name")).agg(
                F.sum("file.copies").alias("read"), F.count_if(F.col("reason").isNull() & (F.col("file.file_name") == F.col("first"))).alias("kept")
            )
        )
    found = states.join(reduce(DataFrame.unionByName, counts), ["table_name", "file_name"], "left")
    loaded = F.col("status") == "loaded"  # an empty file has no rows to count
    read, kept = (F.when(loaded, F.coalesce(name, F.lit(0))).cast("bigint") for name in ("read", "kept"))
    record = found.select(
        "table_name", "file_name", "status", "expected_rows", read.alias("rows_read"), kept.alias("rows_loaded"), (read - kept).alias("rows_quarantined")
    )
    sinks.write_parquet(record, f"{work_dir}/load_record")
    return spark.read.parquet(f"{work_dir}/load_record")
