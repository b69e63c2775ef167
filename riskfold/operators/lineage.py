"""Table lineage of final table-creating queries, observed from their plan profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions import jsoncells as J
from riskfold.functions.names import canonical_name

EVIDENCE = "plan TableScan operators; edges inferred from the query plan"


def lineage_target(accepted: DataFrame) -> DataFrame:
    """The CreateTableAsSelect operator with the lowest (step, operator) of each accepted query."""
    ctas = accepted.filter(F.col("operator_type") == "CreateTableAsSelect").select(
        "query_id",
        F.struct(
            "step_id", "operator_id",
            J.get_string(F.col("attrs"), "$.table_name").alias("table_name"),
            J.get_long(F.col("stats"), "$.dml.number_of_rows_inserted").alias("rows_inserted"),
        ).alias("c"),
    )
    first = ctas.groupBy("query_id").agg(F.min("c").alias("c"))
    return first.select(
        "query_id", F.col("c.step_id").alias("step_id"), F.col("c.operator_id").alias("operator_id"),
        canonical_name(F.col("c.table_name")).alias("target_table"), F.col("c.rows_inserted").alias("rows_inserted"),
    )


def named_scans(accepted: DataFrame, target: DataFrame) -> DataFrame:
    step = accepted.join(target.select("query_id", "step_id"), ["query_id", "step_id"], "left_semi")
    scans = step.filter(F.col("operator_type") == "TableScan").select(
        "query_id", "operator_id",
        J.get_string(F.col("attrs"), "$.table_name").alias("table_name"),
        J.get_string_array(F.col("attrs"), "$.columns").alias("columns"),
    )
    return scans.filter(F.col("table_name").isNotNull()).withColumn("source_table", canonical_name(F.col("table_name")))


def lineage_sources(accepted: DataFrame, target: DataFrame) -> DataFrame:
    scans = named_scans(accepted, target)
    return scans.groupBy("query_id", "source_table").agg(
        F.count(F.lit(1)).alias("scans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("columns", F.array().cast("array<string>")))))).alias("columns"),
    )


def table_lineage(accepted: DataFrame, target: DataFrame) -> DataFrame:
    sources = named_scans(accepted, target).select("query_id", "source_table").distinct()
    return sources.join(target.select("query_id", "target_table"), "query_id").select(
        "query_id", "source_table", "target_table", F.lit(EVIDENCE).alias("evidence")
    )


def skipped_queries(accepted: DataFrame, target: DataFrame) -> DataFrame:
    """Accepted queries without lineage and why."""
    queries = accepted.select("query_id").distinct()
    no_ctas = queries.join(target, "query_id", "left_anti").withColumn("reason", F.lit("no CreateTableAsSelect operator"))
    with_scan = named_scans(accepted, target).select("query_id").distinct()
    no_scan = target.select("query_id").join(with_scan, "query_id", "left_anti").withColumn(
        "reason", F.lit("no named TableScan in the CTAS step")
    )
    return no_ctas.unionByName(no_scan)


def lineage_joins(accepted: DataFrame, target: DataFrame) -> DataFrame:
    step = accepted.join(target.select("query_id", "step_id"), ["query_id", "step_id"], "left_semi")
    joins = step.filter(F.col("operator_type").isin("Join", "CartesianJoin"))
    attrs = F.col("attrs")
    eq = J.get_string(attrs, "$.equality_join_condition")
    extra = J.get_string(attrs, "$.additional_join_condition")
    condition = (
        F.when(eq.isNotNull() & (F.length(eq) > 0), eq)
        .when(extra.isNotNull() & (F.length(extra) > 0), extra)
        .otherwise(F.lit("—"))
    )
    return joins.select(
        "query_id", "operator_id",
        F.coalesce(J.get_string(attrs, "$.join_type"), F.col("operator_type")).alias("join_type"),
        condition.alias("condition"),
        J.get_long(F.col("stats"), "$.input_rows").alias("input_rows"),
        J.get_long(F.col("stats"), "$.output_rows").alias("output_rows"),
    )


def lineage_metrics(sources: DataFrame, joins: DataFrame, target: DataFrame) -> DataFrame:
    s = sources.groupBy("query_id").agg(F.count(F.lit(1)).alias("source_count"), F.sum("scans").alias("scan_total"))
    j = joins.groupBy("query_id").agg(F.count(F.lit(1)).alias("join_count"))
    out = target.select("query_id").join(s, "query_id", "left").join(j, "query_id", "left")
    return out.select(
        "query_id",
        F.coalesce("source_count", F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce("scan_total", F.lit(0)).cast("bigint").alias("scan_total"),
        F.coalesce("join_count", F.lit(0)).cast("bigint").alias("join_count"),
    )


def lineage_expected_diff(spark: SparkSession, sources: DataFrame, target: DataFrame, expected: tuple[str, ...]) -> DataFrame:
    exp = spark.createDataFrame([(t,) for t in expected], "table_name string")
    want = target.select("query_id").crossJoin(F.broadcast(exp))
    seen = sources.select("query_id", F.col("source_table").alias("table_name"))
    seen = seen.join(target.select("query_id"), "query_id", "left_semi")
    missing = want.join(seen, ["query_id", "table_name"], "left_anti").withColumn("side", F.lit("missing"))
    unexpected = seen.join(F.broadcast(exp), "table_name", "left_anti").select("query_id", "table_name").withColumn(
        "side", F.lit("unexpected")
    )
    return missing.unionByName(unexpected)


def lineage_upstream(edges: DataFrame, start: str, max_depth: int = 5) -> DataFrame:
    """Tables upstream of ``start`` within ``max_depth`` edges, each at its fewest-edge depth.

    Every level holds each table once, however many paths lead to it, and
    cycles end at ``max_depth``. ``edges`` should be a written table so that
    every level reads it directly.
    """
    pairs = edges.select("source_table", "target_table").distinct()
    level = pairs.where(F.col("target_table") == start).select(F.col("source_table").alias("table_name"))
    found = level.withColumn("depth", F.lit(1))
    for depth in range(2, max_depth + 1):
        nearer = level.withColumnRenamed("table_name", "target_table")
        level = pairs.join(nearer, "target_table").select(F.col("source_table").alias("table_name")).distinct()
        found = found.union(level.withColumn("depth", F.lit(depth)))
    return found.where(F.col("table_name") != start).groupBy("table_name").agg(F.min("depth").alias("depth"))
