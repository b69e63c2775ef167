"""Portfolio reports on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from credit_rows import DAY, T0, credit_tables

from riskfold.operators import analytics as A
from riskfold.plans.model import ExposureModel

LATER = T0 + dt.timedelta(days=5)
ROWS = {
    "borrowers": [(1, "RETAIL", "SE", 3, 1000, DAY), (2, "RETAIL", "DE", 5, 0, DAY)],
    "credit_accounts": [(10, 1, "TERM", 100_000, 100_000, 0, DAY), (11, 1, "MORTGAGE", 300_000, 200_000, 0, DAY), (12, 2, "TERM", 100_000, 100_000, 0, DAY)],
    "recovery_forecasts": [(500, 1, 10, 50_000, 0, 0, 1, T0), (500, 2, 10, 20_000, 0, 0, 2, LATER), (501, 1, 12, 10_000, 0, 0, 3, T0)],
}


@pytest.fixture(scope="module")
def raw(spark):
    return credit_tables(spark, **ROWS)


def test_portfolio_and_products(raw):
    model = ExposureModel(raw)
    found = {(r.level, r.country): (r.customers, r.accounts, r.total_ead, r.lgd_amount, r.expected_loss) for r in A.portfolio_summary(model.customer_exposure).collect()}
    assert found[("cell", "SE")] == (1, 2, 4000, 3800, 380) and found[("cell", "DE")] == (1, 1, 1000, 900, 0)
    assert found[("segment", None)] == found[("total", None)] == (2, 3, 5000, 4700, 380) and len(found) == 4
    products = {r.product_type: (r.accounts, r.total_ead, r.lgd_amount, r.over_limit_accounts, r.ead_weighted_lgd) for r in A.exposure_by_product(model.account_lgd).collect()}
    assert products == {"TERM": (2, 2000, 1700, 0, Decimal("0.85")), "MORTGAGE": (1, 3000, 3000, 1, 1)}
    quantiles = {r.product_type: tuple(r)[1:] for r in A.ead_lgd_quantiles(model.account_lgd).collect()}
    assert quantiles == {"TERM": (2, 1000, 1000, 1000, 0.8, 0.9, 0.9), "MORTGAGE": (1, 3000, 3000, 3000, 1, 1, 1)}


def test_rows_that_arrive_after_the_cutoff(raw):
    early, full = ExposureModel(A.rows_loaded_before(raw, LATER)), ExposureModel(raw)
    assert {r.recovery_event_id: r.version for r in early.recoveries_latest.collect()} == {500: 1, 501: 1}
    late = A.late_revision_impact(early.recoveries_by_account, full.recoveries_by_account)
    assert [tuple(r) for r in late.collect()] == [(10, 500, 200, -300, 1, 1)]


def test_column_profile(raw):
    found = {(r.table_name, r.column_name): (r.rows, r.null_rows, r.distinct_values) for r in A.input_column_profile(raw).collect()}
    assert found[("credit_accounts", "customer_id")] == (3, 0, 2) and found[("collateral_links", "account_id")] == (0, 0, 0)
