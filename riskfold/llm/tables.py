"""Tables shared by the corpus operators: written intermediates and labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.session import new_run_dir, ship_package


#: Rows that go to a Python worker at a time; texts can be long, and several batches are in memory at once.
BATCH_ROWS = 1_000


def prepare_workers(spark: SparkSession) -> None:
    """Make this package known to the session's Python workers and keep their batches small."""
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def written(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work
    and the rows stay the same however often a task is repeated.
    """
    path = new_run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def packed(documents: DataFrame, *own: str) -> DataFrame:
    """The ``own`` columns, and all others in one struct ``others``, where their names can't clash with new columns."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in own] or [F.lit(None).cast("int").alias("none")]
    return documents.select(*own, F.struct(*others).alias("others"))


def unpacked(rows: DataFrame, columns: list[str], *own: str) -> DataFrame:
    """The ``columns`` of a table that was packed with the same ``own`` ones, in their old order."""
    return rows.select(*(F.col(c) if c in own else F.col(f"others.`{c}`").alias(c) for c in columns))


def text_bytes(column: str | Column = "text") -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(b""))


def id_remainder(column: str | Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed split into folds."""
    column = F.col(column) if isinstance(column, str) else column
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % divisor


def balanced_sample(frame: DataFrame, label: str, key: str, rows: int, max_labels: int = 256) -> DataFrame:
    """About ``rows`` rows, as many of each value of ``label``, chosen by a hash of ``key``.

    The counts of each value set the share of its rows that is taken, so the
    sample stays as small whatever the size of the table, and needs no sort.
    Rows without a label are left out, as are the rarest labels past ``max_labels``.
    """
    frame = frame.where(F.col(label).isNotNull())
    counts = frame.groupBy(label).count().orderBy(F.desc("count"), label).limit(max_labels).collect()
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000))
    chosen = F.lit(False)
    for value, count in counts:
        share = min(1.0, rows / len(counts) / count)
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < round(1_000_000 * share)))
    return frame.where(chosen)
