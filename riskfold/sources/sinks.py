"""Writers: Parquet tables, atomically published tables, registries, CSV and JSON exports.

Published tables are versioned folders ``<table>/v-<id>``.  Publishing adds
one pointer file ``<table>/_pointers/<time>-<id>`` naming the fully written
version, created by a single file-system rename; readers follow the newest
pointer, so they see either the old or the new version, never a partial one,
and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTERS = "_pointers"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if there is no such folder."""
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small text file atomically (temporary file, then rename)."""
    fs, target = _fs(spark, path)
    tmp_path = f"{path}.tmp-{uuid.uuid4().hex}"
    _, tmp = _fs(spark, tmp_path)
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def create_table_as_select(spark: SparkSession, view: str, location: str) -> str:
    """``CREATE TABLE … USING parquet LOCATION … AS SELECT * FROM view`` in one statement."""
    name = "riskfold_" + uuid.uuid4().hex
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}' AS SELECT * FROM {view}")
    return name


def staged_version(root: str) -> str:
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, version_path: str) -> None:
    """Point the table at ``root`` to a fully written version folder."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    write_text(spark, f"{root.rstrip('/')}/{POINTERS}/{name}", version_path)


def current_version(spark: SparkSession, root: str) -> str | None:
    fs, p = _fs(spark, f"{root.rstrip('/')}/{POINTERS}")
    if not fs.exists(p):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(p) if ".tmp-" not in st.getPath().getName()
    )
    if not names:
        return None
    text = read_text(spark, f"{root.rstrip('/')}/{POINTERS}/{names[-1]}")
    return text.strip() if text else None


def read_published(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(version)


REGISTRY = "query_id string, run_id string, started_at timestamp"


def register_run(spark: SparkSession, registry: str, query_id: str, run_id: str, started_at: dt.datetime) -> None:
    """Enter a run in the registry that all runs share.

    Each run has a file of its own there, named by its id. So runs may register at
    the same time, and one that registers again after a restart stays a single row.
    """
    path = f"{registry.rstrip('/')}/{run_id}.json"
    if not path_exists(spark, path):
        write_text(spark, path, json.dumps({"query_id": query_id, "run_id": run_id, "started_at": started_at.isoformat()}))


def read_registry(spark: SparkSession, registry: str) -> DataFrame:
    """``query_id``, ``run_id`` and ``started_at`` of every registered run; empty if there is no registry yet."""
    if not path_exists(spark, registry):
        return spark.createDataFrame([], REGISTRY)
    return spark.read.schema(REGISTRY).option("pathGlobFilter", "*.json").option("mode", "FAILFAST").json(registry)
