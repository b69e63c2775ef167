"""Token ids as Parquet lists, in document order, with small columns beside them.

A reader that wants lengths or places reads only the small columns; one that
wants some documents skips row groups and pages by the ids' ranges. Ids are
packed as deltas, or by a dictionary where that is asked for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.llm.tables import prepare_workers, text_bytes
from riskfold.llm.tokens import shared_tokenizer

FILE_COLUMNS = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write_token_files(
    documents: DataFrame,
    path: str,
    definition: str,
    end_id: int = 1,
    dictionary: bool = False,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Encode whole texts, add ``end_id`` to each and write them in ascending ``doc_id`` order.

    Every file holds one range of ids, called a part, and each row says how many
    ids of its part come before it. A null text is empty; rows without a
    ``doc_id`` come first.
    """
    prepare_workers(documents.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, part, start = shared_tokenizer(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            encoded = [tokenizer.encode(text) + end for text in batch["text"].to_pylist()]
            ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded])
            ids = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4"), pa.int32())
            )
            columns = [
                batch["doc_id"],
                pa.array(np.full(len(encoded), part), pa.int32()),
                pa.array(start + ends[:-1], pa.int64()),
                pa.array(np.diff(ends), pa.int64()),
                ids,
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])
            start += int(ends[-1])

    ordered = (
        documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    (
        ordered.mapInArrow(encode, FILE_COLUMNS)
        .write.option("parquet.enable.dictionary", str(dictionary).lower())
        .option("parquet.writer.version", "v2")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .parquet(path)
    )


def token_starts(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``n_tokens``, without reading any ids."""
    rows = spark.read.schema(FILE_COLUMNS).parquet(path).select("doc_id", "part", "start_in_part", "n_tokens")
    return _with_starts(rows).select("doc_id", "start", "n_tokens")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of each document."""
    rows = spark.read.schema(FILE_COLUMNS).parquet(path)
    return _with_starts(rows).select("doc_id", "start", "n_tokens", "ids")


def _with_starts(rows: DataFrame) -> DataFrame:
    """Adds ``start`` from the totals of earlier parts; there is one total per file."""
    files = rows.select("part", "start_in_part", "n_tokens").groupBy("part")
    totals = files.agg(F.max(F.col("start_in_part") + F.col("n_tokens")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(F.col("part"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("start_in_part"))


def token_checksums(token_rows: DataFrame) -> DataFrame:
    """Replaces ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit integers."""
    prepare_workers(token_rows.sparkSession)

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            ids = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")
            sums = [zlib.crc32(ids[start:end]) for start, end in pairwise(lists.offsets.to_numpy())]
            kept = [batch[name] for name in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return token_rows.select("doc_id", "start", "n_tokens", "ids").mapInArrow(checksum, schema)
