"""Jobs write the tables they are named for, and a wrong number of rows raises."""

from __future__ import annotations

import pytest
from credit_rows import DAY, T0, credit_tables

from riskfold.operators.landing import Landing
from riskfold.plans import run as R
from riskfold.plans.model import ExposureModel
from riskfold.session import new_run_dir


def model(spark) -> ExposureModel:
    return ExposureModel(credit_tables(
        spark,
        borrowers=[(1, "RETAIL", "SE", 3, 200, DAY), (2, "SME", "SE", 3, 200, DAY), (3, "SME", "NO", 3, 200, DAY)],
        credit_accounts=[(a, 1 + a % 3, "TERM", 10_000, 15_000, 300, DAY) for a in range(1, 10)],
        collateral_assets=[(7, "PROPERTY", 5_000, 0, 0, 24)], collateral_links=[(1, 7, 1), (4, 7, 1)],
        recovery_forecasts=[(5, 1, 3, 1_000, 0, 12, 1, T0)],
    ))


def test_checkpoints_have_every_account_once(spark):
    path = new_run_dir(spark, "checkpoints")
    for name in R.CHECKPOINTS:
        assert R.account_checkpoint(spark, model(spark), name, f"{path}/{name}").count() == 6
        assert spark.read.parquet(f"{path}/{name}").count() == 6
    doubled = model(spark)
    doubled.__dict__["collateral_by_account"] = doubled.collateral_by_account.union(doubled.collateral_by_account)
    with pytest.raises(R.CheckpointCountMismatch, match="8 rows, expected 6"):
        R.account_checkpoint(spark, doubled, "account_collateral", f"{path}/doubled")


def test_the_customer_table_has_every_customer(spark):
    root = new_run_dir(spark, "customers")
    assert R.create_final_table(spark, model(spark), root)[1].count() == 2
    short = model(spark)
    short.__dict__["customer_exposure"] = short.customer_exposure.where("customer_id = 1")
    with pytest.raises(R.CheckpointCountMismatch, match="1 rows, expected 2 customers"):
        R.create_final_table(spark, short, root)


def test_rejected_rows_are_quarantined(spark):
    run_dir = new_run_dir(spark, "landing")
    landed = R.write_landing_table(spark, Landing(model(spark).raw), "credit_accounts", run_dir)
    assert {r.account_id for r in landed.collect()} == {1, 3, 4, 6, 7, 9}
    rejected = spark.read.parquet(f"{run_dir}/quarantine/credit_accounts").collect()
    assert {(r.account_id, r.reason) for r in rejected} == {(2, "orphan"), (5, "orphan"), (8, "orphan")}
