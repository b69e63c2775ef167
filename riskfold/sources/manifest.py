"""Manifest of input files: rows, bytes and SHA-256 of each Parquet file."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.sources.tables import CREDIT_TABLES, read_table, table_path

#: Larger than any file, so that none is split and each has a task of its own.
WHOLE_FILE = str(1 << 60)
SPLITTING = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")


def source_files(spark: SparkSession, base: str) -> DataFrame:
    """``table_name``, ``file_path``, ``file_name`` and ``byte_size`` of each Parquet file of the five raw credit tables."""
    frames = []
    for spec in CREDIT_TABLES:
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        frames.append(
            found.load(table_path(base, spec.name)).select(
                F.lit(spec.name).alias("table_name"),
                F.col("path").alias("file_path"),
                F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                F.col("length").cast("bigint").alias("byte_size"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def _hash_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of one file from its bytes between line feeds; its size tells whether it ends with one."""
    digest, path, size, read = hashlib.sha256(), None, 0, 0
    for batch in batches:
        for path, size, line in batch[["file_path", "file_size", "line"]].itertuples(index=False):
            digest.update(b"\n" + line if read else line)
            read += len(line) + 1
    if path is not None:
        if read == size:
            digest.update(b"\n")
        yield pd.DataFrame({"file_path": [path], "sha256": [digest.hexdigest()]})


def write_hashes(spark: SparkSession, base: str, path: str) -> DataFrame:
    """``file_path`` and ``sha256`` of every file that isn't empty, written at ``path``.

    A task reads its file from start to end, a few lines at a time, so its memory
    does not depend on the size of the file, which may be over 2 GB.
    """
    kept = {key: spark.conf.get(key) for key in SPLITTING}
    try:
        for key in SPLITTING:
            spark.conf.set(key, WHOLE_FILE)
        lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        paths = [table_path(base, spec.name) for spec in CREDIT_TABLES]
        found = lines.format("text").load(paths).select(
            F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"), F.col("value").cast("binary").alias("line")
        )
        found.mapInPandas(_hash_lines, "file_path string, sha256 string").write.parquet(path)
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    return spark.read.parquet(path)


def hashed_files(spark: SparkSession, base: str, path: str) -> DataFrame:
    """``source_files`` with their ``sha256``."""
    empty = F.lit(hashlib.sha256().hexdigest())
    return source_files(spark, base).join(write_hashes(spark, base, path), "file_path", "left").withColumn("sha256", F.coalesce("sha256", empty))


def file_manifest(spark: SparkSession, base: str, path: str) -> DataFrame:
    """One row per Parquet file of the five raw credit tables.

    Hashes are written at ``path``; row counts come from the Parquet footers
    through the ``_metadata`` column.
    """
    counts = [
        read_table(spark, base, spec.name).groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("row_count"))
        for spec in CREDIT_TABLES
    ]
    keys = F.create_map(*(F.lit(text) for spec in CREDIT_TABLES for text in (spec.name, ",".join(spec.key))))
    return hashed_files(spark, base, path).join(reduce(DataFrame.unionByName, counts), "file_path", "left").select(
        "file_name", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "byte_size", "sha256",
        keys[F.col("table_name")].alias("key_columns"),
    )
