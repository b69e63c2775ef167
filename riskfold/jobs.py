"""Query jobs: each takes a session and the folder of input tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each one reads
the raw tables it needs with their declared schemas, declares the plan of
its query and returns it unexecuted, except where the job's purpose is a
side effect (checkpoints, landing tables, exports), which it performs before
returning the rows it reports.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import analytics as A
from riskfold.operators import checks as C
from riskfold.operators import exposure as X
from riskfold.operators import history as H
from riskfold.operators import lineage as L
from riskfold.operators import profile as P
from riskfold.operators import timeline as T
from riskfold.operators.documents import DocumentProfiles
from riskfold.operators.landing import quarantine_summary as _quarantine_summary
from riskfold.operators.scenarios import stress_test
from riskfold.params import DEFAULT_CUTOFF, ExposureParams, ProfileParams
from riskfold.plans import exports as E
from riskfold.plans import incremental as I
from riskfold.plans import run as R
from riskfold.plans.files import load_files
from riskfold.plans.model import ExposureModel
from riskfold.session import new_run_dir
from riskfold.sources import sinks
from riskfold.sources.batches import parts_for
from riskfold.sources.manifest import file_manifest as _file_manifest
from riskfold.sources.tables import read_credit_tables, read_table, table_path


def _model(spark: SparkSession, base: str, params: ExposureParams | None = None) -> ExposureModel:
    return ExposureModel.from_path(spark, base, params or ExposureParams())


# -- landing --------------------------------------------------------------
def _landed(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Write the landing and the quarantine table of one raw table, and return the former."""
    return R.write_landing_table(spark, _model(spark, base).landing, table, new_run_dir(spark, "landing"))


def valid_borrowers(spark: SparkSession, base: str) -> DataFrame:
    """Typed, validated borrower rows."""
    return _landed(spark, base, "borrowers")


def valid_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Typed, validated account rows whose borrower is valid."""
    return _landed(spark, base, "credit_accounts")


def valid_assets(spark: SparkSession, base: str) -> DataFrame:
    """Typed, validated collateral assets."""
    return _landed(spark, base, "collateral_assets")


def valid_links(spark: SparkSession, base: str) -> DataFrame:
    """Validated asset-to-account links, each asset within one customer."""
    return _landed(spark, base, "collateral_links")


def valid_recoveries(spark: SparkSession, base: str) -> DataFrame:
    """Validated distinct recovery rows, each event tied to one valid account."""
    return _landed(spark, base, "recovery_forecasts")


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected raw rows per table and first failed rule."""
    return _quarantine_summary(_model(spark, base).landing)


# -- account and customer exposure -----------------------------------------
def _checkpoint(spark: SparkSession, base: str, name: str) -> DataFrame:
    return R.account_checkpoint(spark, _model(spark, base), name, f"{new_run_dir(spark, 'checkpoint')}/{name}")


def account_ead(spark: SparkSession, base: str) -> DataFrame:
    """Exposure at default per account, as a written checkpoint."""
    return _checkpoint(spark, base, "account_ead")


def collateral_allocations(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).allocations


def collateral_by_account(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).collateral_by_account


def account_collateral(spark: SparkSession, base: str) -> DataFrame:
    """Exposure and collateral per account, as a written checkpoint."""
    return _checkpoint(spark, base, "account_collateral").select(*X.ACCOUNT_COLLATERAL_COLUMNS)


def recoveries_latest(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).recoveries_latest


def recovery_event_pv(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).recovery_event_pv


def recoveries_by_account(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).recoveries_by_account


def account_lgd(spark: SparkSession, base: str) -> DataFrame:
    """Loss given default per account, as a written checkpoint."""
    return _checkpoint(spark, base, "account_lgd").select(*X.ACCOUNT_LGD_COLUMNS)


def customer_totals(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).customer_totals


def customer_top_account(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).customer_top_account


def customer_exposure(spark: SparkSession, base: str) -> DataFrame:
    """The customer table, created from a view in one statement."""
    return R.create_final_table(spark, _model(spark, base), new_run_dir(spark, "customer_exposure"))[1]


# -- runs --------------------------------------------------------------------
def exposure_full_run(spark: SparkSession, base: str) -> DataFrame:
    """Load, check, checkpoint, create and verify the customer table, register the run."""
    table, _ = R.run_exposure(spark, base)
    return table.select(
        "customer_id", "reporting_date", "account_count", "total_ead", "capped_recovery", "lgd_amount",
        "ead_weighted_lgd", "illustrative_expected_loss", "highest_ead_account_id",
    )


def exposure_resume_after_stop(spark: SparkSession, base: str) -> DataFrame:
    """Re-run into the stable folder of these inputs, reusing complete checkpoints."""
    table, _ = R.run_exposure(spark, base, run_dir=R.resume_dir(spark, base, ExposureParams()), reuse_checkpoints=True)
    return table.select("customer_id", "reporting_date", "total_ead", "capped_recovery", "lgd_amount", "ead_weighted_lgd")


def landing_load(spark: SparkSession, base: str) -> DataFrame:
    return R.landing_load(spark, base)


def run_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Two executions of the customer table from the same inputs, each written to its own table."""
    run_dir = new_run_dir(spark, "comparison")
    tables = []
    for label in ("a", "b"):
        model = _model(spark, base)
        model.write_accounts(f"{run_dir}/accounts_{label}")
        path = f"{run_dir}/{label}"
        view = f"exposure_{label}_{uuid.uuid4().hex}"
        model.customer_exposure.createOrReplaceTempView(view)
        sinks.create_table_as_select(spark, view, path)
        tables.append(spark.read.parquet(path))
    return R.compare_runs(*tables)


def file_manifest(spark: SparkSession, base: str) -> DataFrame:
    return _file_manifest(spark, base, new_run_dir(spark, "file_hashes"))


def source_file_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw tables file by file against their manifest; one record per file."""
    work_dir = new_run_dir(spark, "file_load")
    return load_files(spark, base, _file_manifest(spark, base, f"{work_dir}/manifest_hashes"), work_dir)


# -- checks --------------------------------------------------------------------
def key_uniqueness_check(spark: SparkSession, base: str) -> DataFrame:
    return C.key_uniqueness(read_credit_tables(spark, base))


def foreign_key_check(spark: SparkSession, base: str) -> DataFrame:
    return C.foreign_keys(read_credit_tables(spark, base))


def domain_check(spark: SparkSession, base: str) -> DataFrame:
    return C.domains(read_credit_tables(spark, base), ExposureParams().reporting_day)


def required_fields_check(spark: SparkSession, base: str) -> DataFrame:
    return C.required_fields(read_credit_tables(spark, base))


def input_checks(spark: SparkSession, base: str) -> DataFrame:
    """The input check suite, persisted to a check result table and read back."""
    path = new_run_dir(spark, "input_checks")
    sinks.write_parquet(C.input_check_suite(read_credit_tables(spark, base)), path)
    return spark.read.parquet(path)


def result_checks(spark: SparkSession, base: str) -> DataFrame:
    """The result check suite over the checkpoints and the customer table."""
    run_dir = new_run_dir(spark, "result_checks")
    model, _, _ = R.materialized_model(spark, read_credit_tables(spark, base), run_dir)
    sinks.write_parquet(C.result_check_suite(model), f"{run_dir}/checks")
    return spark.read.parquet(f"{run_dir}/checks")


def checkpoint_checks(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return C.checkpoint_checks(m.account_ead, m.account_collateral, m.account_lgd, m.accounts)


def ead_formula_recheck(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return C.ead_formula_recheck(m.account_ead, m.accounts)


def allocation_fraction_check(spark: SparkSession, base: str) -> DataFrame:
    return C.allocation_fraction_check(_model(spark, base).allocations)


def collateral_conservation_check(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return C.collateral_conservation_check(m.allocations, m.account_collateral)


def recovery_conservation_check(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return C.recovery_conservation_check(m.recovery_event_pv, m.account_lgd)


def version_dedup_check(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return C.version_dedup_check(m.recoveries_latest, m.recoveries)


def lgd_identity_check(spark: SparkSession, base: str) -> DataFrame:
    return C.lgd_identity_check(_model(spark, base).account_lgd)


def money_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return C.money_reconciliation(m.customer_exposure, m.account_lgd)


def quality_count_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return C.quality_count_reconciliation(m.customer_exposure, m.account_lgd, m.borrowers)


def top_account_check(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return C.top_account_check(m.customer_exposure, m.account_ead)


def output_checks(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return C.output_checks(m.customer_exposure, m.borrowers, m.accounts, m.params.reporting_day)


def accounts_per_customer_check(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return C.accounts_per_customer_check(m.borrowers, m.accounts, m.params.expected_accounts_per_customer)


# -- reports -------------------------------------------------------------------
def portfolio_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.portfolio_summary(_model(spark, base).customer_exposure)


def exposure_by_product(spark: SparkSession, base: str) -> DataFrame:
    return A.exposure_by_product(_model(spark, base).account_lgd)


def ead_lgd_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.ead_lgd_quantiles(_model(spark, base).account_lgd)


def recovery_row_skew(spark: SparkSession, base: str) -> DataFrame:
    return A.recovery_row_skew(read_table(spark, base, "recovery_forecasts"))


def input_column_profile(spark: SparkSession, base: str) -> DataFrame:
    return A.input_column_profile(read_credit_tables(spark, base))


def recoveries_as_of_cutoff(spark: SparkSession, base: str) -> DataFrame:
    raw = A.rows_loaded_before(read_credit_tables(spark, base), DEFAULT_CUTOFF)
    return ExposureModel(raw).recoveries_latest


def late_revision_impact(spark: SparkSession, base: str) -> DataFrame:
    raw = read_credit_tables(spark, base)
    as_of = ExposureModel(A.rows_loaded_before(raw, DEFAULT_CUTOFF))
    full = ExposureModel(raw)
    return A.late_revision_impact(as_of.recoveries_by_account, full.recoveries_by_account)


def recovery_revision_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each recovery event in order, with the change in present value from the one before."""
    m = _model(spark, base)
    return T.revision_history(m.recoveries, m.accounts)


def exposure_loss_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Recoveries, loss and expected loss of the portfolio at the end of each day on which recovery rows arrived."""
    m = _model(spark, base)
    path = new_run_dir(spark, "loss_timeline")
    sinks.write_parquet(m.account_collateral, path)
    collateral = spark.read.parquet(path)
    rows = m.landing.row_checked("recovery_forecasts")
    return T.loss_timeline(m.raw["recovery_forecasts"], rows, collateral, collateral)


def exposure_stress_test(spark: SparkSession, base: str) -> DataFrame:
    """Extra loss per product under higher discount rates for collateral and lower asset values."""
    m = _model(spark, base)
    return stress_test(m.links, m.assets, m.account_ead, m.recoveries_by_account)


# -- query profiles --------------------------------------------------------------
def _profiles(spark: SparkSession, base: str) -> P.Profiles:
    return P.Profiles(read_table(spark, base, "operator_stats"), work_dir=new_run_dir(spark, "profiles"))


def query_id_normalize(spark: SparkSession, base: str) -> DataFrame:
    return P.normalize_ids(read_table(spark, base, "operator_stats"))


def profile_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected profiles with their first broken rule; their raw rows are written with the reason."""
    profiles = _profiles(spark, base)
    sinks.write_parquet(profiles.rejected_rows, new_run_dir(spark, "profile_rejects"))
    return profiles.rejects


def profile_ingest(spark: SparkSession, base: str) -> DataFrame:
    return _profiles(spark, base).ingest


def profile_document_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Operators of all accepted profile documents; rejected documents are written with their reason."""
    run_dir = new_run_dir(spark, "profile_documents")
    found = DocumentProfiles(read_table(spark, base, "profile_documents"), run_dir)
    sinks.write_parquet(found.rejected_documents, f"{run_dir}/rejected")
    return found.operators


def profile_nodes(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_nodes(_profiles(spark, base).accepted)


def profile_edges(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_edges(_profiles(spark, base).ingest)


def profile_depth(spark: SparkSession, base: str) -> DataFrame:
    return P.profile_depth(_profiles(spark, base))


def operator_labels(spark: SparkSession, base: str) -> DataFrame:
    return P.operator_labels(_profiles(spark, base).accepted)


def operator_named_objects(spark: SparkSession, base: str) -> DataFrame:
    return P.operator_named_objects(_profiles(spark, base).accepted)


def operator_subtitles(spark: SparkSession, base: str) -> DataFrame:
    return P.operator_subtitles(_profiles(spark, base).accepted)


def top_operators_by_time(spark: SparkSession, base: str) -> DataFrame:
    return P.top_operators_by_time(_profiles(spark, base).ingest)


def time_breakdown_by_category(spark: SparkSession, base: str) -> DataFrame:
    return P.time_breakdown_by_category(_profiles(spark, base).accepted)


def operator_children(spark: SparkSession, base: str) -> DataFrame:
    return P.operator_children(_profiles(spark, base).ingest)


def object_name_canonical(spark: SparkSession, base: str) -> DataFrame:
    return P.object_name_canonical(_profiles(spark, base).ingest)


def operator_type_time_share(spark: SparkSession, base: str) -> DataFrame:
    ingest = _profiles(spark, base).ingest
    return P.operator_type_time_share(ingest, P.top_operators_by_time(ingest))


def profile_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Node and relationship CSVs per accepted query, raw rows as JSON, rejects with reasons."""
    profiles = _profiles(spark, base)
    return E.export_profiles(profiles, new_run_dir(spark, "profile_export"))


# -- lineage -------------------------------------------------------------------------
def _lineage_inputs(spark: SparkSession, base: str):
    accepted = _profiles(spark, base).accepted
    return accepted, L.lineage_target(accepted)


def lineage_target(spark: SparkSession, base: str) -> DataFrame:
    return _lineage_inputs(spark, base)[1]


def lineage_sources(spark: SparkSession, base: str) -> DataFrame:
    return L.lineage_sources(*_lineage_inputs(spark, base))


def lineage_joins(spark: SparkSession, base: str) -> DataFrame:
    return L.lineage_joins(*_lineage_inputs(spark, base))


def lineage_metrics(spark: SparkSession, base: str) -> DataFrame:
    accepted, target = _lineage_inputs(spark, base)
    return L.lineage_metrics(L.lineage_sources(accepted, target), L.lineage_joins(accepted, target), target)


def lineage_expected_diff(spark: SparkSession, base: str) -> DataFrame:
    accepted, target = _lineage_inputs(spark, base)
    return L.lineage_expected_diff(spark, L.lineage_sources(accepted, target), target, ProfileParams().expected_sources)


def table_lineage_export(spark: SparkSession, base: str) -> DataFrame:
    """Lineage rows per query; one JSON lineage document per query and the skipped queries are written."""
    accepted, target = _lineage_inputs(spark, base)
    return E.export_lineage(accepted, target, new_run_dir(spark, "lineage_export"))


def lineage_upstream(spark: SparkSession, base: str) -> DataFrame:
    """Tables upstream of the most often created target table (ties: smallest name), depth 5."""
    accepted, target = _lineage_inputs(spark, base)
    path = new_run_dir(spark, "lineage_edges")
    sinks.write_parquet(L.table_lineage(accepted, target).select("source_table", "target_table").distinct(), path)
    edges = spark.read.parquet(path)
    start = (
        target.groupBy("target_table").count().orderBy(F.col("count").desc(), F.col("target_table").asc()).limit(1).collect()
    )
    name = start[0]["target_table"] if start else ""
    return L.lineage_upstream(edges, name, ProfileParams().upstream_max_depth)


# -- statement history ---------------------------------------------------------------
def _tagged(spark: SparkSession, base: str) -> DataFrame:
    return H.tagged_statements(read_table(spark, base, "statement_history"))


def statement_targets(spark: SparkSession, base: str) -> DataFrame:
    return H.statement_targets(H.unique_statements(read_table(spark, base, "statement_history")))


def query_tag_parse(spark: SparkSession, base: str) -> DataFrame:
    return H.parsed_tags(H.unique_statements(read_table(spark, base, "statement_history")))


def phase_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Evidence per phase; the one-line summaries are written next to it."""
    evidence = H.phase_evidence(_tagged(spark, base))
    run_dir = new_run_dir(spark, "phase_evidence")
    sinks.write_parquet(evidence, f"{run_dir}/evidence")
    written = spark.read.parquet(f"{run_dir}/evidence")
    H.summary_lines(written).coalesce(1).write.mode("overwrite").text(f"{run_dir}/summary")
    return written


def _written_evidence(spark: SparkSession, base: str) -> DataFrame:
    path = new_run_dir(spark, "phase_evidence")
    sinks.write_parquet(H.phase_evidence(_tagged(spark, base)), path)
    return spark.read.parquet(path)


def _accepted_ids(spark: SparkSession, base: str) -> DataFrame:
    return _profiles(spark, base).verdicts.filter(F.col("reason").isNull()).select(F.col("profile_id").alias("query_id"))


def profile_acceptance(spark: SparkSession, base: str) -> DataFrame:
    return H.profile_acceptance(H.phase_evidence(_tagged(spark, base)), _accepted_ids(spark, base))


def run_registry_audit(spark: SparkSession, base: str) -> DataFrame:
    """Registry entries that no accepted run supports, and accepted final tables that were never registered."""
    evidence = _written_evidence(spark, base)
    acceptance = H.profile_acceptance(evidence, _accepted_ids(spark, base))
    statements = H.unique_statements(read_table(spark, base, "statement_history"))
    return H.registry_audit(read_table(spark, base, "ctas_runs"), statements, evidence, acceptance)


def execution_plan_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Time and query plan of each phase in the first and the second execution of a run."""
    statements = H.unique_statements(read_table(spark, base, "statement_history"))
    return H.plan_comparison(_written_evidence(spark, base), statements, _profiles(spark, base).ingest)


def run_disjointness_check(spark: SparkSession, base: str) -> DataFrame:
    return H.run_disjointness(H.phase_evidence(_tagged(spark, base)))


def latest_runs(spark: SparkSession, base: str) -> DataFrame:
    return H.latest_runs(read_table(spark, base, "ctas_runs"))


def statement_phase_timing(spark: SparkSession, base: str) -> DataFrame:
    return H.statement_phase_timing(_tagged(spark, base))


def failed_statement_report(spark: SparkSession, base: str) -> DataFrame:
    return H.failed_statements(_tagged(spark, base))


def statement_latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return H.statement_latency_percentiles(_tagged(spark, base))


def ctas_profile_join(spark: SparkSession, base: str) -> DataFrame:
    accepted, target = _lineage_inputs(spark, base)
    metrics = L.lineage_metrics(L.lineage_sources(accepted, target), L.lineage_joins(accepted, target), target)
    tagged = _tagged(spark, base)
    return H.ctas_profile_join(H.phase_evidence(tagged), tagged, target, metrics)


def run_statements(spark: SparkSession, base: str) -> DataFrame:
    """Statements of the session and exact tag of the earliest tagged statement, from its start time on."""
    tagged = _tagged(spark, base).filter(F.col("tag_valid"))
    first = tagged.orderBy("start_time", "query_id").select("session_id", "query_tag", "start_time").limit(1).collect()
    if not first:
        return H.run_statements(read_table(spark, base, "statement_history"), -1, "", "1970-01-01")
    f = first[0]
    return H.run_statements(read_table(spark, base, "statement_history"), f["session_id"], f["query_tag"], f["start_time"])


# -- recovery revisions applied batch by batch --------------------------------
def _account_rates(spark: SparkSession, model: ExposureModel, run_dir: str) -> DataFrame:
    """Discount rate of every valid account, written once per run (read by every batch)."""
    path = f"{run_dir}/rates"
    sinks.write_parquet(model.accounts.select("account_id", "discount_bps"), path)
    return spark.read.parquet(path)


def recovery_latest_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every event after merging recovery rows one UTC day of ``loaded_at`` at a time."""
    model = _model(spark, base)
    run_dir = new_run_dir(spark, "recovery_upsert")
    rates = _account_rates(spark, model, run_dir)
    parts = parts_for(spark, table_path(base, "recovery_forecasts"))
    return I.upsert_recoveries(spark, model.raw["recovery_forecasts"], rates, run_dir, model.params, parts=parts)


def exposure_incremental_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Customer exposure refreshed batch by batch as recovery revisions arrive, one UTC day at a time."""
    model = _model(spark, base)
    run_dir = new_run_dir(spark, "exposure_refresh")
    collateral_path = f"{run_dir}/account_collateral"
    sinks.write_parquet(model.account_collateral, collateral_path)
    collateral = spark.read.parquet(collateral_path)
    rates = collateral.select("account_id", "discount_bps")
    parts = parts_for(spark, table_path(base, "recovery_forecasts"))
    return I.refresh_exposure(spark, model.raw["recovery_forecasts"], rates, collateral, run_dir, model.params, parts)
