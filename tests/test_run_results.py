"""A run taken up again ends with a result, and results of two runs are compared row by row."""

from __future__ import annotations

from credit_rows import credit_tables
from test_checks import COSTLY

from riskfold.params import ExposureParams
from riskfold.plans import run as R
from riskfold.session import new_run_dir


def test_a_run_with_a_costly_asset_is_taken_up_again(spark):
    base = new_run_dir(spark, "raw")
    for name, rows in credit_tables(spark, **COSTLY).items():
        rows.write.parquet(f"{base}/{name}.parquet")
    run_dir = R.resume_dir(spark, base, ExposureParams())
    raw = R.read_credit_tables(spark, base)
    R.materialized_model(spark, raw, run_dir)  # stopped before its checks
    table, record = R.run_exposure(spark, base, run_dir=run_dir, reuse_checkpoints=True, registry=f"{run_dir}/registry")
    assert table.count() == 2 and record.reused_checkpoints == list(R.CHECKPOINTS)


def test_rows_are_compared_as_often_as_they_occur(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (2, None), (4, "z")], "k int, v string")
    assert tuple(R.compare_runs(a, b).first()) == (4, 4, 2, 2, False)
    assert tuple(R.compare_runs(a, a).first()) == (4, 4, 0, 0, True)
    assert tuple(R.compare_runs(a.limit(0), a.limit(0)).first()) == (0, 0, 0, 0, False)
    plan = R.compare_runs(a, b)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Union") == 1, "both tables are read and shuffled once"


def test_checks_start_from_written_tables(spark):
    model = R.materialized_model(spark, credit_tables(spark, **COSTLY), new_run_dir(spark, "checks"))[0]
    for frame in (model.allocations, model.recovery_event_pv, model.recoveries_latest):
        assert "Join" not in frame._jdf.queryExecution().optimizedPlan().toString()
