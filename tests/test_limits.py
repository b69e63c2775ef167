"""Valid data of unusual size or shape, and runs that resume after their inputs changed."""

from __future__ import annotations

from decimal import Decimal

from credit_rows import DAY, T0, credit_tables
from riskfold.operators.lineage import lineage_upstream
from riskfold.params import ExposureParams
from riskfold.plans.exports import _csv_writer
from riskfold.plans.model import ExposureModel
from riskfold.plans.run import resume_dir, run_exposure
from riskfold.session import new_run_dir


def tables(spark, customers: int = 1, valuation: int = 400_000):
    """One asset pledged to four accounts of the first customer."""
    return credit_tables(
        spark,
        borrowers=[(c, "RETAIL", "SE", 3, 200, DAY) for c in range(1, customers + 1)],
        credit_accounts=[(a, 1, "TERM", 100_000 * a, 100_000 * a, 300, DAY) for a in (1, 2, 3, 4)],
        collateral_assets=[(7, "PROPERTY", valuation, 0, 0, 0)],
        collateral_links=[(a, 7, 1) for a in (1, 2, 3, 4)],
        recovery_forecasts=[(5, 1, 1, 1000, 0, 0, 1, T0)],
    )


def save(spark, frames) -> str:
    base = new_run_dir(spark, "test_inputs")
    for name, frame in frames.items():
        frame.write.parquet(f"{base}/{name}.parquet")
    return base


def test_an_asset_may_secure_four_accounts(spark):
    table, record = run_exposure(spark, save(spark, tables(spark)))
    assert table.count() == 1
    assert all(check["passed"] for check in record.checks)


def test_an_asset_may_be_worth_more_than_a_trillion(spark):
    model = ExposureModel(tables(spark, valuation=800_000_000_000_000), ExposureParams())
    assert {r.allocated_pv for r in model.allocations.collect()} == {Decimal("2000000000000.000000")}


def test_changed_inputs_or_parameters_start_a_new_run(spark):
    base = save(spark, tables(spark))
    params = ExposureParams()
    before = resume_dir(spark, base, params)
    assert before == resume_dir(spark, base, params)
    assert before != resume_dir(spark, base, ExposureParams(collateral_rate_bps=700))
    tables(spark, customers=3)["borrowers"].write.mode("overwrite").parquet(f"{base}/borrowers.parquet")
    assert before != resume_dir(spark, base, params)


def test_upstream_tables_with_very_many_paths(spark):
    layers = [["start"]] + [[f"t{layer}_{i}" for i in range(20)] for layer in range(1, 6)]
    edges = [(s, t) for near, far in zip(layers, layers[1:]) for t in near for s in far] + [("start", "t1_0")]
    found = lineage_upstream(spark.createDataFrame(edges, "source_table string, target_table string"), "start")
    assert {r.table_name: r.depth for r in found.collect()} == {t: d for d, layer in enumerate(layers) for t in layer if d}


def test_csv_keeps_whole_numbers_beside_nulls(tmp_path):
    import pandas as pd

    nodes = pd.DataFrame({"query_id": ["q", "q"], "step_id": [1, 1], "operator_id": [1, 2], "input_rows": [15667217.0, None]})
    edges = pd.DataFrame({"query_id": ["q"], "step_id": [1], "source_operator_id": [1], "parent_index": [0]})
    whole = {"step_id", "operator_id", "input_rows"}
    _csv_writer(str(tmp_path), list(nodes.columns), list(edges.columns), whole)(nodes, edges)
    assert (tmp_path / "q" / "nodes.csv").read_text().splitlines()[1:] == ["q,1,1,15667217", "q,1,2,"]
