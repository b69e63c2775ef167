"""Small credit tables built from row lists."""

from __future__ import annotations

import datetime as dt

from riskfold.sources.tables import ALL_TABLES


def frame(spark, table: str, rows):
    return spark.createDataFrame(rows, ALL_TABLES[table].schema)


def credit_tables(spark, **rows):
    """The five raw credit tables from row lists (missing tables are empty)."""
    names = ("borrowers", "credit_accounts", "collateral_assets", "collateral_links", "recovery_forecasts")
    return {n: frame(spark, n, rows.get(n, [])) for n in names}


DAY = 20787
T0 = dt.datetime(2026, 11, 20, 8, 0, 0)
