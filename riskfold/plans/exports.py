"""Exports of profile graphs and table lineage: per-query CSV and JSON documents.

The files of a query are written through Arrow's file-system layer, by a task
that gets its operators in order and holds one plan at a time. So every accepted
query gets a nodes file sorted by step and operator, a relationships file with its
header even when it has no edges, and one file of raw operator rows.  Rejects
and lineage documents use Spark writers.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators import lineage as L
from riskfold.operators import profile as P
from riskfold.session import ship_package
from riskfold.sources import sinks

SUMMARY_SCHEMA = "query_id string, node_rows bigint, edge_rows bigint, step_count bigint"
SUMMARY_TYPES = pa.schema([("query_id", pa.string()), *((name, pa.int64()) for name in ("node_rows", "edge_rows", "step_count"))])


def _arrow_fs(path: str):
    from pyarrow import fs as pafs

    if path.startswith("file:/") and not path.startswith("file:///"):
        path = "file://" + path[len("file:"):]
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def _csv_text(table: Mapping[str, Iterable], columns: list[str], order: tuple[str, ...], whole: set[str]) -> str:
    """A header and the sorted rows of a table given by columns; nulls are empty, and ``whole`` columns have no fractions."""
    text = io.StringIO()
    writer = csv.writer(text, lineterminator="\n")
    writer.writerow(columns)
    for row in sorted(zip(*(table[c] for c in columns)), key=itemgetter(*map(columns.index, order))):
        cells = (None if value != value else value for value in row)  # a table may have NaN for null
        writer.writerow([int(value) if name in whole and value is not None else value for name, value in zip(columns, cells)])
    return text.getvalue()


def _write_text(filesystem, path: str, text: str) -> None:
    with filesystem.open_output_stream(path) as out:
        out.write(text.encode("utf-8"))


def _csv_writer(root: str, node_columns: list[str], edge_columns: list[str], whole: set[str]):
    """Writes the nodes and relationships of one query into its folder below ``root``."""
    filesystem, base = _arrow_fs(root)

    def write(nodes: Mapping[str, Iterable], edges: Mapping[str, Iterable]) -> None:
        folder = f"{base.rstrip('/')}/{next(iter(nodes['query_id']))}"
        filesystem.create_dir(folder, recursive=True)
        _write_text(filesystem, f"{folder}/nodes.csv", _csv_text(nodes, node_columns, ("step_id", "operator_id"), whole))
        order = ("step_id", "source_operator_id", "parent_index")
        _write_text(filesystem, f"{folder}/relationships.csv", _csv_text(edges, edge_columns, order, whole))

    return write


def _plan_writer(out_dir: str, node_columns: list[str], edge_columns: list[str], whole: set[str]):
    """Writes the files of each query, from node rows that are sorted by query and hold their own ``edges``."""

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        write_csv = _csv_writer(f"{out_dir}/csv", node_columns, edge_columns, whole)
        filesystem, raw = _arrow_fs(f"{out_dir}/raw")
        rows = (row for batch in batches for row in batch.to_pylist())
        for query_id, group in groupby(rows, itemgetter("query_id")):
            nodes = list(group)
            edges = [edge for node in nodes for edge in node["edges"] or []]
            write_csv({c: [node[c] for node in nodes] for c in node_columns}, {c: [edge[c] for edge in edges] for c in edge_columns})
            filesystem.create_dir(f"{raw}/profile={query_id}", recursive=True)
            lines = "".join(node["raw_operator_json"] + "\n" for node in nodes)
            _write_text(filesystem, f"{raw}/profile={query_id}/operators.json", lines)
            steps = len({node["step_id"] for node in nodes})
            yield {"query_id": query_id, "node_rows": len(nodes), "edge_rows": len(edges), "step_count": steps}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for summaries in batched(plans(batches), 1_000):
            yield pa.RecordBatch.from_pylist(list(summaries), SUMMARY_TYPES)

    return write


def export_profiles(profiles: P.Profiles, out_dir: str) -> DataFrame:
    """Write the profile export and return one summary row per accepted query."""
    spark = profiles.stats.sparkSession
    sinks.write_parquet(P.profile_nodes(profiles.accepted), f"{out_dir}/nodes")
    sinks.write_parquet(P.profile_edges(profiles.ingest), f"{out_dir}/edges")
    nodes = spark.read.parquet(f"{out_dir}/nodes")
    edges = spark.read.parquet(f"{out_dir}/edges")
    sinks.write_parquet(profiles.rejected_rows, f"{out_dir}/rejects")
    ship_package(spark)
    of_node = edges.groupBy(F.col("source_node_id").alias("node_id")).agg(F.collect_list(F.struct(*edges.columns)).alias("edges"))
    plans = nodes.join(of_node, "node_id", "left").repartition("query_id").sortWithinPartitions("query_id", "step_id", "operator_id")
    whole = {name for frame in (nodes, edges) for name, kind in frame.dtypes if kind in ("int", "bigint")}
    summary = plans.mapInArrow(_plan_writer(out_dir.rstrip("/"), nodes.columns, edges.columns, whole), SUMMARY_SCHEMA)
    path = f"{out_dir}/summary"
    sinks.write_parquet(summary, path)
    return spark.read.parquet(path)


def export_lineage(accepted: DataFrame, target: DataFrame, out_dir: str) -> DataFrame:
    """Write one lineage document per query and the skipped queries; return the lineage rows."""
    rows = L.table_lineage(accepted, target)
    sources = L.lineage_sources(accepted, target)
    joins = L.lineage_joins(accepted, target)
    src_docs = sources.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("source_table", "scans", "columns"))).alias("sources")
    )
    join_docs = joins.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("operator_id", "join_type", "condition", "input_rows", "output_rows"))).alias("joins")
    )
    docs = target.join(src_docs, "query_id").join(join_docs, "query_id", "left").select(
        "query_id", "target_table", "rows_inserted", "sources",
        F.coalesce("joins", F.array()).alias("joins"), F.lit(L.EVIDENCE).alias("evidence"),
    )
    docs.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{out_dir}/documents")
    sinks.write_parquet(L.skipped_queries(accepted, target), f"{out_dir}/skipped")
    sinks.write_parquet(rows, f"{out_dir}/rows")
    return rows.sparkSession.read.parquet(f"{out_dir}/rows")
