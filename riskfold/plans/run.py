"""The exposure run: landing, input checks, three account checkpoints, the final table, result checks, registry.

All outputs of a run live in one folder below ``spark.checkpoint.dir``.
Checkpoints are written tables (they cut the lineage, and a lost executor
only costs the recomputation of its tasks).  The final table is written by
one ``CREATE TABLE … AS SELECT`` from a registered view into a staged
version folder and published only after every result check passed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import checks as C
from riskfold.operators import exposure as X
from riskfold.operators.landing import Landing, landing_reconciliation
from riskfold.params import ExposureParams
from riskfold.plans.model import ExposureModel
from riskfold.session import checkpoint_root, new_run_dir
from riskfold.sources import sinks
from riskfold.sources.tables import CREDIT_TABLES, read_credit_tables, table_path

CHECKPOINTS = ("account_ead", "account_collateral", "account_lgd")


class CheckpointCountMismatch(AssertionError):
    pass


@dataclass
class RunRecord:
    run_id: str
    run_dir: str
    query_id: str
    started_at: dt.datetime
    checks: list = field(default_factory=list)
    reused_checkpoints: list = field(default_factory=list)


def write_landing_table(spark: SparkSession, landing: Landing, table: str, run_dir: str) -> DataFrame:
    """Write the classified rows of one table once, then its typed landing and its quarantine table from them."""
    classified_path = f"{run_dir}/classified/{table}"
    sinks.write_parquet(landing.classified(table), classified_path)
    staged = Landing({}, landing.params)
    staged._cache["classified:" + table] = spark.read.parquet(classified_path)
    sinks.write_parquet(staged.valid_from_classified(table), f"{run_dir}/landing/{table}")
    sinks.write_parquet(staged.quarantine(table), f"{run_dir}/quarantine/{table}")
    return spark.read.parquet(f"{run_dir}/landing/{table}")


def write_landing(spark: SparkSession, landing: Landing, run_dir: str) -> dict[str, DataFrame]:
    """The landing and quarantine tables of all raw tables; returns the landing tables."""
    return {spec.name: write_landing_table(spark, landing, spec.name, run_dir) for spec in CREDIT_TABLES}


def model_from_landing(raw: dict[str, DataFrame], valid: dict[str, DataFrame], params: ExposureParams) -> ExposureModel:
    model = ExposureModel(raw, params)
    for attr, table in (
        ("borrowers", "borrowers"), ("accounts", "credit_accounts"), ("assets", "collateral_assets"),
        ("links", "collateral_links"), ("recoveries", "recovery_forecasts"),
    ):
        model.__dict__[attr] = valid[table]
    model.landed = True
    return model


def _complete(spark: SparkSession, path: str, expected: int) -> bool:
    if not sinks.path_exists(spark, f"{path}/_SUCCESS"):
        return False
    return spark.read.parquet(path).count() == expected


def checkpoint(spark: SparkSession, df: DataFrame, path: str, expected_rows: int, reuse: bool = False) -> tuple[DataFrame, bool]:
    """Materialize ``df`` at ``path`` and assert its row count; reuse a complete earlier write if asked."""
    if reuse and _complete(spark, path, expected_rows):
        return spark.read.parquet(path), True
    sinks.write_parquet(df, path)
    out = spark.read.parquet(path)
    n = out.count()
    if n != expected_rows:
        raise CheckpointCountMismatch(f"{path}: {n} rows, expected {expected_rows}")
    return out, False


def account_checkpoint(spark: SparkSession, model: ExposureModel, name: str, path: str) -> DataFrame:
    """Write one account checkpoint and assert that it has as many rows as there are valid accounts."""
    return checkpoint(spark, getattr(model, name), path, model.accounts.count())[0]


def build_checkpoints(spark: SparkSession, model: ExposureModel, run_dir: str, reuse: bool = False):
    expected = model.accounts.count()
    reused = []
    ead, r = checkpoint(spark, model.account_ead, f"{run_dir}/cp/account_ead", expected, reuse)
    reused += ["account_ead"] if r else []
    coll_plan = X.account_collateral(ead, model.collateral_by_account)
    coll, r = checkpoint(spark, coll_plan, f"{run_dir}/cp/account_collateral", expected, reuse)
    reused += ["account_collateral"] if r else []
    lgd_plan = X.account_lgd(coll, model.recoveries_by_account)
    lgd, r = checkpoint(spark, lgd_plan, f"{run_dir}/cp/account_lgd", expected, reuse)
    reused += ["account_lgd"] if r else []
    return model.with_checkpoints(ead, coll, lgd), reused


def create_final_table(spark: SparkSession, model: ExposureModel, table_root: str) -> tuple[str, DataFrame]:
    """CTAS of the customer table from a registered view into a new version folder; row count asserted."""
    view = "customer_exposure_" + uuid.uuid4().hex
    model.customer_exposure.createOrReplaceTempView(view)
    version = sinks.staged_version(table_root)
    sinks.create_table_as_select(spark, view, version)
    spark.catalog.dropTempView(view)
    staged = spark.read.parquet(version)
    expected = model.accounts.select("customer_id").distinct().count()
    n = staged.count()
    if n != expected:
        raise CheckpointCountMismatch(f"final table: {n} rows, expected {expected} customers")
    return version, staged


def materialized_model(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    run_dir: str,
    params: ExposureParams = ExposureParams(),
    reuse_checkpoints: bool = False,
) -> tuple[ExposureModel, str, list[str]]:
    """Landing tables, the three account checkpoints and a staged customer table, all written below ``run_dir``.

    Checks read the written tables instead of recomputing the account chain
    once per check.  Returns the model over the written tables, the staged
    table version and the names of checkpoints reused from an earlier run.
    """
    landing = Landing(raw, params)
    if reuse_checkpoints and all(sinks.path_exists(spark, f"{run_dir}/landing/{t.name}/_SUCCESS") for t in CREDIT_TABLES):
        valid = {t.name: spark.read.parquet(f"{run_dir}/landing/{t.name}") for t in CREDIT_TABLES}
    else:
        valid = write_landing(spark, landing, run_dir)
    model = model_from_landing(raw, valid, params)
    for name in ("allocations", "current_events"):  # many checks start from these
        path = f"{run_dir}/derived/{name}"
        if not (reuse_checkpoints and sinks.path_exists(spark, f"{path}/_SUCCESS")):
            sinks.write_parquet(getattr(model, name), path)
        model.__dict__[name] = spark.read.parquet(path)
    model, reused = build_checkpoints(spark, model, run_dir, reuse_checkpoints)
    version, staged = create_final_table(spark, model, f"{run_dir}/customer_exposure")
    final_model = model.with_checkpoints(model.account_ead, model.account_collateral, model.account_lgd)
    final_model.__dict__["customer_exposure"] = staged
    return final_model, version, reused


def shared_registry(spark: SparkSession) -> str:
    """The registry of all runs below the same checkpoint folder."""
    return f"{checkpoint_root(spark)}/riskfold/registry"


def started_run(spark: SparkSession, run_dir: str) -> RunRecord:
    """The record of the run in ``run_dir``; a run that is taken up again keeps its ids and start time."""
    path = f"{run_dir}/run.json"
    if not sinks.path_exists(spark, path):
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        sinks.write_text(spark, path, json.dumps({"run_id": str(uuid.uuid4()), "query_id": str(uuid.uuid4()), "started_at": now}))
    found = json.loads(sinks.read_text(spark, path))
    return RunRecord(found["run_id"], run_dir, found["query_id"], dt.datetime.fromisoformat(found["started_at"]))


def run_exposure(
    spark: SparkSession,
    base: str,
    params: ExposureParams = ExposureParams(),
    run_dir: str | None = None,
    reuse_checkpoints: bool = False,
    registry: str | None = None,
) -> tuple[DataFrame, RunRecord]:
    """The whole exposure run.  Returns the published customer table and a run record.

    Input problems are quarantined and reported as input check rows; any
    failed result check raises before the final table is published. A run that
    ends well is entered in ``registry``, by default the one all runs share.
    """
    run_dir = run_dir or new_run_dir(spark, "exposure")
    record = started_run(spark, run_dir)
    raw = read_credit_tables(spark, base)
    sinks.write_parquet(C.input_check_suite(raw, params), f"{run_dir}/checks/input")
    final_model, version, record.reused_checkpoints = materialized_model(spark, raw, run_dir, params, reuse_checkpoints)
    table_root = f"{run_dir}/customer_exposure"
    results_path = f"{run_dir}/checks/result"
    sinks.write_parquet(C.result_check_suite(final_model, params), results_path)
    record.checks = C.assert_passed(spark.read.parquet(results_path))
    sinks.publish(spark, table_root, version)
    sinks.register_run(spark, registry or shared_registry(spark), record.query_id, record.run_id, record.started_at)
    return sinks.read_published(spark, table_root), record


def resume_dir(spark: SparkSession, base: str, params: ExposureParams) -> str:
    """The run folder of these very input files and parameters, so that a restarted run finds what a stopped one left.

    A file that is replaced, added or removed leads to a new folder.
    """
    files = reduce(
        DataFrame.union,
        (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(base, spec.name))
            .select("path", "length", "modificationTime")
            for spec in CREDIT_TABLES
        ),
    )
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    key = hashlib.sha256(repr((base.rstrip("/"), tuple(state), params)).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/riskfold/resume/{key}"


def landing_load(spark: SparkSession, base: str, params: ExposureParams = ExposureParams()) -> DataFrame:
    """Strict typed load with quarantine; per-table read / loaded / quarantined counts."""
    run_dir = new_run_dir(spark, "landing")
    raw = read_credit_tables(spark, base)
    landing = Landing(raw, params)
    write_landing(spark, landing, run_dir)
    staged = Landing({}, params)
    for spec in CREDIT_TABLES:
        staged._cache["classified:" + spec.name] = spark.read.parquet(f"{run_dir}/classified/{spec.name}")
    return landing_reconciliation(staged)


def compare_runs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiset comparison of two results over all columns, both ways."""
    marked = [t.select("*", F.lit(x).alias("in_a"), F.lit(1 - x).alias("in_b")) for t, x in ((a, 1), (b, 0))]
    counted = marked[0].union(marked[1]).groupBy(*a.columns).agg(F.sum("in_a").alias("in_a"), F.sum("in_b").alias("in_b"))

    def total(rows: Column, name: str) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).alias(name)

    row = counted.agg(
        total(F.col("in_a"), "a_rows"), total(F.col("in_b"), "b_rows"),
        total(F.greatest(F.col("in_a") - F.col("in_b"), F.lit(0)), "a_only_rows"),
        total(F.greatest(F.col("in_b") - F.col("in_a"), F.lit(0)), "b_only_rows"),
    )
    return row.select(
        F.col("a_rows").cast("bigint"), F.col("b_rows").cast("bigint"),
        F.col("a_only_rows").cast("bigint"), F.col("b_only_rows").cast("bigint"),
        (
            (F.col("a_only_rows") == 0) & (F.col("b_only_rows") == 0) & (F.col("a_rows") > 0) & (F.col("b_rows") > 0)
        ).alias("passed"),
    )
