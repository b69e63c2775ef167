"""Exposure, collateral, recoveries, LGD and the customer rollup on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from credit_rows import DAY, T0, credit_tables

from riskfold.params import ExposureParams
from riskfold.plans.model import ExposureModel

BORROWERS = [
    (1, "RETAIL", "SE", 3, 200, DAY),
    (2, "SME", "DE", 5, 150, DAY),
    (3, "PRIVATE", "FR", 2, 100, DAY),
]
ACCOUNTS = [
    # account, customer, product, drawn, limit, discount bps, day
    (10, 1, "REVOLVING", 50_000, 150_000, 500, DAY),  # ead 500 + 0.5*1000 = 1000.00
    (11, 1, "TERM", 200_000, 100_000, 400, DAY),  # over limit: undrawn 0, ead 2000.00
    (12, 2, "MORTGAGE", 0, 0, 300, DAY),  # zero exposure
    (13, 2, "TERM", 100_000, 300_000, 300, DAY),  # ead 1000 + 0.75*2000 = 2500.00
    (14, 3, "TERM", 100_000, 300_000, 300, DAY),  # same ead as 15: tie goes to the lower id
    (15, 3, "TERM", 100_000, 300_000, 300, DAY),
]


def _model(spark, **extra):
    rows = {"borrowers": BORROWERS, "credit_accounts": ACCOUNTS, **extra}
    return ExposureModel(credit_tables(spark, **rows), ExposureParams())


def test_account_ead_follows_the_conversion_factor(spark):
    got = {r["account_id"]: r for r in _model(spark).account_ead.collect()}
    assert got[10]["ead"] == Decimal("1000.000000")
    assert got[11]["ead"] == Decimal("2000.000000") and got[11]["over_limit"] == 1
    assert got[12]["ead"] == Decimal("0.000000")
    assert got[13]["ead"] == Decimal("2500.000000")
    assert got[10]["reporting_date"] == dt.date(2026, 11, 30)
    assert got[10]["segment"] == "RETAIL"


def test_top_account_ties_go_to_the_lowest_id(spark):
    top = {r["customer_id"]: r["highest_ead_account_id"] for r in _model(spark).customer_top_account.collect()}
    assert top == {1: 11, 2: 13, 3: 14}


def test_collateral_is_split_by_weight_and_capped_at_exposure(spark):
    assets = [(100, "PROPERTY", 300_000, 0, 0, 0)]  # 3000.00 with no haircut, cost or delay
    links = [(10, 100, 1), (11, 100, 2)]
    m = _model(spark, collateral_assets=assets, collateral_links=links)
    coll = {r["account_id"]: r["collateral_pv"] for r in m.collateral_by_account.collect()}
    assert coll == {10: Decimal("1000.000000"), 11: Decimal("2000.000000")}
    lgd = {r["account_id"]: r for r in m.account_lgd.collect()}
    assert lgd[10]["lgd_amount"] == Decimal("0.000000")
    assert lgd[13]["lgd"] == Decimal("1.0000000000")
    assert lgd[13]["collateral_link_count"] == 0


def test_latest_recovery_version_and_tie_rules(spark):
    rec = [
        # event, version, account, recovery, cost, months, revision, loaded
        (500, 1, 13, 10_000, 0, 0, 1, T0),
        (500, 2, 13, 20_000, 0, 0, 1, T0 + dt.timedelta(days=1)),  # higher version wins
        (500, 2, 13, 20_000, 0, 0, 1, T0 + dt.timedelta(days=1)),  # exact repeat changes nothing
        (501, 1, 14, 5_000, 0, 0, 1, T0),
        (501, 1, 14, 7_000, 0, 0, 2, T0),  # same version, higher revision order wins
        (502, 1, 15, 1_000, 0, 0, 1, T0),
        (502, 1, 10, 1_000, 0, 0, 1, T0),  # event naming two accounts: dropped
        (503, None, 15, 1_000, 0, 0, 1, T0),  # null version: quarantined
    ]
    m = _model(spark, recovery_forecasts=rec)
    latest = {r["recovery_event_id"]: r for r in m.recoveries_latest.collect()}
    assert sorted(latest) == [500, 501]
    assert latest[500]["version"] == 2 and latest[500]["recovery_cents"] == 20_000
    assert latest[501]["recovery_cents"] == 7_000
    by_account = {r["account_id"]: r["unsecured_recovery_pv"] for r in m.recoveries_by_account.collect()}
    assert by_account == {13: Decimal("200.000000"), 14: Decimal("70.000000")}


def test_customer_rollup_matches_a_brute_force_sum(spark):
    m = _model(spark)
    accounts = m.account_lgd.collect()
    customers = {r["customer_id"]: r for r in m.customer_exposure.collect()}
    assert len(customers) == 3
    for cid, row in customers.items():
        mine = [a for a in accounts if a["customer_id"] == cid]
        assert row["account_count"] == len(mine)
        assert row["total_ead"] == sum(a["ead"] for a in mine)
        assert row["lgd_amount"] == sum(a["lgd_amount"] for a in mine)
        assert row["zero_ead_account_count"] == sum(1 for a in mine if a["ead"] == 0)
        assert row["currency"] == "EUR"
    assert customers[2]["segment"] == "SME"
