"""Revisions in order, the portfolio day by day, and stress scenarios, against one plain run for each."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from credit_rows import DAY, credit_tables
from pyspark.sql import functions as F

from riskfold.operators.analytics import exposure_by_product, rows_loaded_before
from riskfold.operators.scenarios import Scenario, stress_test
from riskfold.operators.timeline import loss_timeline, revision_history
from riskfold.plans.model import ExposureModel

START = dt.datetime(2026, 11, 20, 23, 30)


def tables(spark):
    draw = random.Random(9)
    recoveries = []
    for event in range(60):
        account = draw.randrange(1, 14)
        for version in range(1, draw.randrange(2, 6)):
            other = draw.random() < 0.05
            arrived = START + dt.timedelta(hours=draw.randrange(200))
            row = (event, version, 3 if other else account, draw.randrange(90_000), draw.randrange(20_000), draw.choice([0, 6, 14, 130]), draw.randrange(1, 3), arrived)
            recoveries += [row] * draw.choice([1, 1, 2])
    recoveries.append((99, 1, 1, None, 0, 0, 1, START + dt.timedelta(days=30)))
    return credit_tables(
        spark,
        borrowers=[(c, "RETAIL", "SE", 3, 1_237 * c, DAY) for c in range(1, 5)],
        credit_accounts=[(a, 1 + a % 5, draw.choice(["TERM", "REVOLVING"]), 10_000 * a, 15_000 * a, 300 + a, DAY) for a in range(1, 13)],
        collateral_assets=[(k, "PROPERTY", 30_000 * k, 500 * k, 1_000, 7 * k) for k in range(1, 7)],
        collateral_links=[(k, k, 1) for k in range(1, 7)] + [(k + 5, k, 2) for k in range(1, 7)],
        recovery_forecasts=recoveries,
    )


def test_each_day_equals_a_run_with_what_was_known_then(spark):
    raw = tables(spark)
    model = ExposureModel(raw)
    rows = model.landing.row_checked("recovery_forecasts")
    found = {r.as_of_day: r for r in loss_timeline(raw["recovery_forecasts"], rows, model.accounts, model.account_collateral).collect()}
    assert set(found) == {r.loaded_at.date() for r in raw["recovery_forecasts"].collect()}
    assert len({r.capped_recovery + r.lgd_amount for r in found.values()}) == 1
    assert len({r.unsecured_recovery_pv for r in found.values()}) > 5
    days = sorted(found)
    for day in (*days[:3], days[-2], days[-1]):
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        then = ExposureModel(rows_loaded_before(raw, midnight))
        events = then.recovery_event_pv.agg(F.count("*"), F.coalesce(F.sum("event_pv"), F.lit(Decimal(0)))).first()
        total = then.customer_exposure.agg(F.sum("capped_recovery"), F.sum("lgd_amount"), F.sum("illustrative_expected_loss"), F.sum("total_ead")).first()
        row = found[day]
        assert (row.recovery_events, row.unsecured_recovery_pv) == tuple(events)
        assert (row.capped_recovery, row.lgd_amount, row.expected_loss) == tuple(total)[:3]
        assert abs(row.ead_weighted_lgd - total[1] / total[3]) < Decimal("1e-9")


def test_accounts_and_their_changes_meet_without_a_join(spark):
    model = ExposureModel(tables(spark))
    collateral = spark.createDataFrame(model.account_collateral.collect(), model.account_collateral.schema)
    raw = model.raw["recovery_forecasts"]
    plan = loss_timeline(raw, raw, collateral, collateral)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2  # rates of the recoveries, and days without a change


def test_revisions_stand_in_order(spark):
    first, then = START, START + dt.timedelta(days=1)
    raw = credit_tables(
        spark,
        borrowers=[(1, "RETAIL", "SE", 3, 200, DAY)],
        credit_accounts=[(10, 1, "TERM", 50_000, 150_000, 1_000, DAY)],
        recovery_forecasts=[
            (5, 2, 10, 12_100, 0, 24, 1, first), (5, 1, 10, 30_000, 10_000, 0, 2, then), (5, 1, 10, 10_000, 0, 0, 1, then),
            (5, 1, 10, 10_000, 0, 0, 1, then), (6, 1, 10, 100, 0, 12, 1, first), (7, 1, 11, 100, 0, 0, 1, first),
        ],
    )
    model = ExposureModel(raw)
    found = revision_history(model.recoveries, model.accounts).orderBy("recovery_event_id", "revision_no").collect()
    money = [(r.recovery_event_id, r.revision_no, r.version, r.event_pv, r.pv_change, r.is_current) for r in found]
    assert money == [
        (5, 1, 1, Decimal(100), None, False), (5, 2, 1, Decimal(200), Decimal(100), False), (5, 3, 2, Decimal(100), Decimal(-100), True),
        (6, 1, 1, Decimal("0.909091"), None, True),
    ]


def test_scenarios_equal_separate_runs(spark):
    model = ExposureModel(tables(spark))
    scenarios = (Scenario("base"), Scenario("combined", 1_000, 3_000), Scenario("gone", 500, 10_000))
    result = stress_test(model.links, model.assets, model.account_ead, model.recoveries_by_account, scenarios)
    single = stress_test(model.links, model.assets, model.account_ead, model.recoveries_by_account, scenarios[:1])
    scans = [frame._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") for frame in (result, single)]
    assert scans[0] == scans[1] > 0
    found = {(r.scenario, r.product_type): r for r in result.collect()}
    assert len(found) == 6
    for row in exposure_by_product(model.account_lgd).collect():
        base = found["base", row.product_type]
        assert (base.accounts, base.total_ead, base.collateral_pv, base.lgd_amount, base.extra_loss) == (
            row.accounts, row.total_ead, row.collateral_pv, row.lgd_amount, 0
        )
        assert found["gone", row.product_type].collateral_pv == 0
    assets = {r.collateral_id: r for r in model.assets.collect()}
    weights: dict[int, int] = {}
    for link in model.links.collect():
        weights[link.collateral_id] = weights.get(link.collateral_id, 0) + link.allocation_weight
    products = {r.account_id: r.product_type for r in model.account_ead.collect()}
    pledged = dict.fromkeys(set(products.values()), 0.0)
    for link in model.links.collect():
        a = assets[link.collateral_id]
        net = max(0.0, a.valuation_cents / 100 * 0.7 * (1 - a.haircut_bps / 10_000) - a.realization_cost_cents / 100)
        pledged[products[link.account_id]] += net / 1.1 ** (a.months_to_realization / 12) * link.allocation_weight / weights[link.collateral_id]
    for product, value in pledged.items():
        assert abs(float(found["combined", product].collateral_pv) - value) < 1e-4 and value > 0
        assert found["combined", product].extra_loss >= 0
