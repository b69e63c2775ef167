"""Result checks that must fail when a written table is damaged."""

from __future__ import annotations

from credit_rows import DAY, T0, credit_tables
from pyspark.sql import functions as F

from riskfold.operators.checks import result_check_suite
from riskfold.plans.run import materialized_model
from riskfold.session import new_run_dir


def test_damaged_tables_fail_their_checks(spark):
    raw = credit_tables(
        spark,
        borrowers=[(1, "RETAIL", "SE", 3, 200, DAY)],
        credit_accounts=[(10, 1, "TERM", 50_000, 150_000, 500, DAY), (11, 1, "TERM", 200_000, 300_000, 400, DAY)],
        collateral_assets=[(100, "PROPERTY", 30_000, 0, 0, 0)],
        collateral_links=[(10, 100, 1), (11, 100, 2)],
        recovery_forecasts=[(500, 1, 10, 10_000, 0, 0, 1, T0)],
    )
    model, _, _ = materialized_model(spark, raw, new_run_dir(spark, "damaged"))

    def failed() -> set[str]:
        return {row.check_name for row in result_check_suite(model).where("not passed").collect()}

    assert failed() == set()
    negative = F.when(F.col("account_id") == 10, -F.col("undrawn")).otherwise(F.col("undrawn")).alias("undrawn")
    for name in ("account_collateral", "account_lgd"):
        table = getattr(model, name)
        model.__dict__[name] = table.select(*(negative if c == "undrawn" else c for c in table.columns))
    model.__dict__["allocations"] = model.allocations.where("account_id = 10")
    model.__dict__["recoveries_by_account"] = model.recoveries_by_account.union(model.recoveries_by_account)
    assert failed() >= {
        "account_collateral.exposure_domains",
        "account_lgd.exposure_domains",
        "collateral.one_allocation_per_link",
        "recoveries.one_row_per_account",
    }
