"""Every check passes on sound tables and fails on tables with the fault it looks for."""

from __future__ import annotations

from decimal import Decimal

import pytest
from credit_rows import DAY, T0, credit_tables
from pyspark.sql import functions as F

from riskfold.functions.decimals import discount
from riskfold.operators import checks as C
from riskfold.params import ExposureParams
from riskfold.plans.run import materialized_model
from riskfold.session import new_run_dir

SOUND = {
    "borrowers": [(1, "RETAIL", "SE", 3, 200, DAY), (2, "SME", "DE", 5, 150, DAY)],
    "credit_accounts": [(10, 1, "TERM", 50_000, 150_000, 500, DAY), (11, 1, "TERM", 200_000, 300_000, 400, DAY), (12, 2, "TERM", 100, 900, 0, DAY)],
    "collateral_assets": [(100, "PROPERTY", 30_000, 0, 0, 12)],
    "collateral_links": [(10, 100, 1), (11, 100, 2)],
    "recovery_forecasts": [(500, 1, 10, 10_000, 0, 6, 1, T0), (500, 2, 10, 20_000, 0, 6, 2, T0)],
}
#: One repeated key, one null and one value outside its domain for each table, and broken relations.
FAULTS = {
    "borrowers": [(1, "RETAIL", "SE", 3, 200, DAY), (3, None, "SE", 3, 200, DAY), (4, "RETAIL", "SE", 99, 200, DAY)],
    "credit_accounts": [(10, 1, "TERM", 1, 1, 1, DAY), (13, 77, None, -1, 1, 1, DAY), (14, 2, "TERM", 1, 1, 1, DAY)],
    "collateral_assets": [(100, "PROPERTY", 1, 0, 0, 0), (101, "SHIP", None, 0, 0, 0)],
    "collateral_links": [(10, 100, 1), (12, 100, None), (99, 100, 0), (10, 999, 1)],
    "recovery_forecasts": [(500, 1, 12, None, 0, 0, 1, T0), (501, 0, 99, 1, 0, 0, 1, T0)],
}


def failed(checks) -> set[str]:
    return {row.check_name for row in checks.where("not passed").collect()}


def test_input_checks(spark):
    assert failed(C.input_check_suite(credit_tables(spark, **SOUND))) == set()
    faulty = C.input_check_suite(credit_tables(spark, **{name: SOUND[name] + rows for name, rows in FAULTS.items()}))
    counted = {f"{name}.rows" for name in SOUND}  # these have no expected value
    assert failed(faulty) == {row.check_name for row in faulty.collect()} - counted


@pytest.fixture(scope="module")
def model(spark):
    return materialized_model(spark, credit_tables(spark, **SOUND), new_run_dir(spark, "checks"))[0]


def passes(check) -> bool:
    (row,) = check.collect()
    return row.passed


def raised(frame, column: str, by: str = "1"):
    """``frame`` with one column raised in the row with its highest value."""
    top = frame.agg(F.max(column)).first()[0]
    value = F.when(F.col(column) == F.lit(top), F.col(column) + F.lit(Decimal(by))).otherwise(F.col(column))
    return frame.withColumn(column, value.cast(frame.schema[column].dataType))


def test_account_checks(model):
    ead, lgd = model.account_ead, model.account_lgd
    assert passes(C.ead_formula_recheck(ead, model.accounts)) and not passes(C.ead_formula_recheck(raised(ead, "ead"), model.accounts))
    assert passes(C.lgd_identity_check(lgd))
    for column in ("recovery_capacity", "capped_recovery", "lgd_amount", "lgd"):
        assert not passes(C.lgd_identity_check(raised(lgd, column))), column


def test_collateral_checks(model):
    shares, accounts = model.allocations, model.account_collateral
    assert passes(C.allocation_fraction_check(shares)) and passes(C.collateral_conservation_check(shares, accounts))
    for column in ("allocation_fraction", "allocated_pv", "asset_pv"):
        assert not passes(C.allocation_fraction_check(raised(shares, column, "0.00001"))), column
    assert not passes(C.collateral_conservation_check(raised(shares, "allocated_pv"), accounts))


#: A third has no end, and 12 of its digits leave out 0.000003 of this asset's value.
COSTLY = SOUND | {
    "credit_accounts": SOUND["credit_accounts"] + [(13, 1, "TERM", 100, 900, 0, DAY)],
    "collateral_assets": [(100, "PROPERTY", 287_118_901, 0, 0, 12)],
    "collateral_links": [(10, 100, 2), (11, 100, 2), (13, 100, 2)],
}


def test_rounded_fractions_of_a_costly_asset_are_no_failure(spark):
    model = materialized_model(spark, credit_tables(spark, **COSTLY), new_run_dir(spark, "checks"))[0]
    assert not passes(C.allocation_fraction_check(model.allocations))
    assert failed(C.result_check_suite(model)) == set()
    model.__dict__["allocations"] = raised(model.allocations, "allocated_pv", "0.00002")
    assert "collateral.conservation_failures" in failed(C.result_check_suite(model))


def test_recovery_checks(model):
    latest, versions, values = model.recoveries_latest, model.recoveries, model.recovery_event_pv
    assert passes(C.version_dedup_check(latest, versions)) and passes(C.recovery_conservation_check(values, model.account_lgd))
    for wrong in (versions.where("version = 1"), versions.select(*latest.columns), latest.limit(0)):
        assert not passes(C.version_dedup_check(wrong.select(*latest.columns), versions))
    for wrong in (raised(values, "event_pv"), values.limit(0), values.union(values)):
        assert not passes(C.recovery_conservation_check(wrong, model.account_lgd))


def test_customer_checks(model):
    out, lgd, borrowers, accounts = model.customer_exposure, model.account_lgd, model.borrowers, model.accounts
    day = ExposureParams().reporting_day
    assert passes(C.output_checks(out, borrowers, accounts, day)) and passes(C.money_reconciliation(out, lgd))
    assert passes(C.quality_count_reconciliation(out, lgd, borrowers)) and passes(C.top_account_check(out, model.account_ead))
    for wrong in (out.union(out), out.limit(1), out.withColumn("currency", F.lit("SEK"))):
        assert not passes(C.output_checks(wrong, borrowers, accounts, day))
    for column in ("total_ead", "drawn_balance", "undrawn_amount", "capped_recovery", "lgd_amount", "account_count"):
        assert not passes(C.money_reconciliation(raised(out, column), lgd)), column
    for column in ("zero_ead_account_count", "missing_recovery_account_count", "illustrative_expected_loss", "ead_weighted_lgd", "rating"):
        assert not passes(C.quality_count_reconciliation(raised(out, column), lgd, borrowers)), column
    assert not passes(C.top_account_check(out.withColumn("highest_ead_account_id", F.lit(10)), model.account_ead))


def test_accounts_per_customer(spark):
    tables = credit_tables(spark, **SOUND)
    row = C.accounts_per_customer_check(tables["borrowers"], tables["credit_accounts"], 2).first()
    assert tuple(row) == (2, 0, 1, 2, 1, False)


def test_discounting_over_months(spark):
    rows = spark.createDataFrame([(1050, 500, 12), (1102, 500, 24), (1000, 500, 6), (1000, 0, 60), (-1050, 500, 12)], "euro long, rate int, months int")
    found = [r[0] for r in rows.select(discount(F.col("euro"), F.col("rate"), F.col("months"), scale=0)).collect()]
    assert found == [Decimal(text) for text in ("1000.000000", "999.546485", "975.900073", "1000.000000", "-1000.000000")]


def test_input_checks_count_rows_and_nulls_without_further_scans(spark):
    rows = [(1, "RETAIL", "SE", 3, 200, DAY), (1, "RETAIL", "SE", 3, 200, DAY), (None, "SME", None, 3, 200, DAY)]
    suite = C.input_check_suite(credit_tables(spark, borrowers=rows))
    found = {r.check_name: (r.actual, r.expected, r.passed) for r in suite.collect()}
    assert len(found) == 27 and found["borrowers.rows"] == (3, None, True) and found["links_to_assets.orphan_rows"] == (0, 0, True)
    assert found["borrowers.duplicate_keys"] == (1, 0, False) and found["borrowers.any_null"] == (1, 0, False)
    plan = C.required_fields(credit_tables(spark, borrowers=rows))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
