"""Declared schemas of the raw input tables and strict, typed reads.

Every raw table is read with its declared schema; column names must match
exactly (case-sensitive), so a missing or renamed column aborts the read
instead of silently producing nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()

BORROWERS = TableSpec(
    "borrowers",
    _schema(("customer_id", L), ("segment", S), ("country", S), ("rating", I), ("pd_bps", I), ("reporting_day", I)),
    ("customer_id",),
)
CREDIT_ACCOUNTS = TableSpec(
    "credit_accounts",
    _schema(
        ("account_id", L), ("customer_id", L), ("product_type", S), ("drawn_cents", L),
        ("limit_cents", L), ("discount_bps", I), ("reporting_day", I),
    ),
    ("account_id",),
)
COLLATERAL_ASSETS = TableSpec(
    "collateral_assets",
    _schema(
        ("collateral_id", L), ("asset_type", S), ("valuation_cents", L), ("haircut_bps", I),
        ("realization_cost_cents", L), ("months_to_realization", I),
    ),
    ("collateral_id",),
)
COLLATERAL_LINKS = TableSpec(
    "collateral_links",
    _schema(("account_id", L), ("collateral_id", L), ("allocation_weight", I)),
    ("account_id", "collateral_id"),
)
RECOVERY_FORECASTS = TableSpec(
    "recovery_forecasts",
    _schema(
        ("recovery_event_id", L), ("version", I), ("account_id", L), ("recovery_cents", L),
        ("cost_cents", L), ("months_to_recovery", I), ("revision_order", L), ("loaded_at", TS),
    ),
    ("recovery_event_id", "version"),
)
OPERATOR_STATS = TableSpec(
    "operator_stats",
    _schema(
        ("query_id", S), ("step_id", I), ("operator_id", I), ("parent_operators", S), ("operator_type", S),
        ("operator_attributes", S), ("operator_statistics", S), ("execution_time_breakdown", S),
    ),
    ("query_id", "step_id", "operator_id"),
)
STATEMENT_HISTORY = TableSpec(
    "statement_history",
    _schema(
        ("query_id", S), ("session_id", L), ("query_text", S), ("query_tag", S), ("query_type", S),
        ("execution_status", S), ("error_code", S), ("error_message", S), ("start_time", TS), ("end_time", TS),
        ("total_elapsed_time", L), ("compilation_time", L), ("execution_time", L), ("rows_produced", L),
        ("rows_inserted", L), ("bytes_scanned", L),
    ),
    ("query_id",),
)
CTAS_RUNS = TableSpec("ctas_runs", _schema(("query_id", S), ("run_id", S), ("started_at", TS)), ("query_id", "run_id"))
PROFILE_DOCUMENTS = TableSpec(
    "profile_documents", _schema(("document_id", L), ("saved_query_id", S), ("saved_at", TS), ("body", S)), ("document_id",)
)

# The five raw credit tables, in load order (parents before children).
CREDIT_TABLES = (BORROWERS, CREDIT_ACCOUNTS, COLLATERAL_ASSETS, COLLATERAL_LINKS, RECOVERY_FORECASTS)
ALL_TABLES = {t.name: t for t in (*CREDIT_TABLES, OPERATOR_STATS, STATEMENT_HISTORY, CTAS_RUNS, PROFILE_DOCUMENTS)}


class SchemaMismatch(ValueError):
    """A source file does not carry exactly the declared column names."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one declared table under ``base`` with its declared schema.

    The file's own column names are compared with the declaration first
    (exact, case-sensitive); any difference aborts.  Values are then read
    with the declared types, so Parquet type drift fails loudly in the scan.
    """
    spec = ALL_TABLES[name]
    path = table_path(base, name)
    found = spark.read.parquet(path).schema.fieldNames()
    if sorted(found) != sorted(spec.columns):
        missing = sorted(set(spec.columns) - set(found))
        extra = sorted(set(found) - set(spec.columns))
        raise SchemaMismatch(f"{name}: missing columns {missing}, unexpected columns {extra}")
    return spark.read.schema(spec.schema).parquet(path)


def read_credit_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {t.name: read_table(spark, base, t.name) for t in CREDIT_TABLES}
