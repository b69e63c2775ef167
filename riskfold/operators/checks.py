"""Declarative data-quality checks over raw inputs, account checkpoints and the customer table.

Each check is a one-row (or one-row-per-item) aggregate; a suite is the
union of those rows, so a whole suite runs as one Spark job and only the
small check rows ever reach the driver.  Check rows have the shape
(check_name, actual, expected, passed); ``assert_passed`` raises on failure.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.decimals import MONEY, MONEY_SUM
from riskfold.operators import exposure as X
from riskfold.operators.landing import any_null, domain_rules
from riskfold.params import ExposureParams
from riskfold.sources.tables import CREDIT_TABLES

# Parent-child relations of the raw credit tables: name, child table, child column, parent table, parent column.
RELATIONS = (
    ("accounts_to_borrowers", "credit_accounts", "customer_id", "borrowers", "customer_id"),
    ("links_to_accounts", "collateral_links", "account_id", "credit_accounts", "account_id"),
    ("links_to_assets", "collateral_links", "collateral_id", "collateral_assets", "collateral_id"),
    ("recoveries_to_accounts", "recovery_forecasts", "account_id", "credit_accounts", "account_id"),
)

CHECK_SCHEMA = "check_name string, actual bigint, expected bigint, passed boolean"


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _unpivot(df: DataFrame, columns: list[str], name_col: str, value_col: str, *kept: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.selectExpr(*kept, f"stack({len(columns)}, {pairs}) as ({name_col}, {value_col})")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# -- raw input checks --------------------------------------------------------
def key_uniqueness(raw: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for spec in CREDIT_TABLES:
        per_key = raw[spec.name].groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                count_if(F.col("n") > 1).cast("bigint").alias("duplicate_keys"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
            ).select(
                F.lit(spec.name).alias("table_name"),
                "total_rows",
                "duplicate_keys",
                (F.col("total_rows") - F.col("distinct_keys")).alias("excess_rows"),
                (F.col("duplicate_keys") == 0).alias("passed"),
            )
        )
    return union_all(frames)


def foreign_keys(raw: dict[str, DataFrame], params: ExposureParams = ExposureParams()) -> DataFrame:
    frames = []
    for relation, child, child_col, parent, parent_col in RELATIONS:
        parents = raw[parent].select(F.col(parent_col).alias(child_col)).distinct()
        children = raw[child].select(child_col)
        orphans = children.join(parents, [child_col], "left_anti")
        frames.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(F.lit(relation).alias("relation"), "orphan_rows"))
    linked = raw["collateral_links"].select("collateral_id").distinct()
    unlinked = raw["collateral_assets"].join(linked, "collateral_id", "left_anti")
    frames.append(unlinked.agg(F.count(F.lit(1)).alias("orphan_rows")).select(F.lit("unlinked_assets").alias("relation"), "orphan_rows"))
    return union_all(frames).withColumn("passed", F.col("orphan_rows") == 0)


def domains(raw: dict[str, DataFrame], reporting_day: int) -> DataFrame:
    frames = []
    for spec in CREDIT_TABLES:
        rules = domain_rules(spec.name, reporting_day)
        counts = raw[spec.name].agg(
            *[count_if(F.col(c).isNotNull() & ~rule).cast("bigint").alias(c) for c, rule in rules.items()]
        )
        frames.append(
            _unpivot(counts, list(rules), "column_name", "violating_rows").select(
                F.lit(spec.name).alias("table_name"), "column_name", "violating_rows"
            )
        )
    return union_all(frames)


def required_fields(raw: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for spec in CREDIT_TABLES:
        counts = raw[spec.name].agg(
            *[count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in spec.columns],
            count_if(any_null(spec.columns)).cast("bigint").alias("_any"),
        )
        frames.append(
            _unpivot(counts, spec.columns, "column_name", "null_rows", "_any").select(
                F.lit(spec.name).alias("table_name"),
                "column_name",
                "null_rows",
                F.col("_any").alias("rows_with_any_null"),
                (F.col("_any") == 0).alias("passed"),
            )
        )
    return union_all(frames)


def shared_asset_customers(raw: dict[str, DataFrame]) -> DataFrame:
    owners = raw["credit_accounts"].select("account_id", "customer_id").distinct()
    per_asset = (
        raw["collateral_links"].select("account_id", "collateral_id").distinct()
        .join(owners, "account_id")
        .groupBy("collateral_id")
        .agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi"))
    )
    return per_asset.agg(count_if(F.col("lo") != F.col("hi")).cast("bigint").alias("actual"))


def multi_account_events(raw: dict[str, DataFrame]) -> DataFrame:
    per_event = raw["recovery_forecasts"].groupBy("recovery_event_id").agg(
        F.min("account_id").alias("lo"), F.max("account_id").alias("hi")
    )
    return per_event.agg(count_if(F.col("lo") != F.col("hi")).cast("bigint").alias("actual"))


def _key_checks(table: str, keys: DataFrame) -> DataFrame:
    """The row count, which may be anything, and the repeated keys of one table, from one pass over it."""
    return keys.selectExpr(
        f"stack(2, '{table}.rows', total_rows, CAST(NULL AS bigint), true, "
        f"'{table}.duplicate_keys', duplicate_keys, 0L, duplicate_keys = 0) AS (check_name, actual, expected, passed)"
    )


def _check(name: str, actual: DataFrame, actual_col: str, expected: int) -> DataFrame:
    exp = F.lit(expected).cast("bigint")
    passed = F.col(actual_col).cast("bigint") == exp
    return actual.select(
        F.lit(name).alias("check_name"),
        F.col(actual_col).cast("bigint").alias("actual"),
        exp.alias("expected"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def input_check_suite(raw: dict[str, DataFrame], params: ExposureParams = ExposureParams()) -> DataFrame:
    """The input checks: counts, required fields, keys, relations, domains, ownership."""
    frames = []
    req = required_fields(raw)
    keys = key_uniqueness(raw)
    dom = domains(raw, params.reporting_day).groupBy("table_name").agg(F.sum("violating_rows").alias("v"))
    for spec in CREDIT_TABLES:
        t = spec.name
        frames.append(_key_checks(t, keys.filter(F.col("table_name") == t)))
        any_null_rows = req.filter(F.col("table_name") == t).agg(F.max("rows_with_any_null").alias("n"))
        frames.append(_check(f"{t}.any_null", any_null_rows, "n", 0))
        frames.append(_check(f"{t}.domain_violations", dom.filter(F.col("table_name") == t), "v", 0))
    fks = foreign_keys(raw, params)
    for relation in [r[0] for r in RELATIONS] + ["unlinked_assets"]:
        frames.append(_check(f"{relation}.orphan_rows", fks.filter(F.col("relation") == relation), "orphan_rows", 0))
    frames.append(_check("collateral_links.shared_asset_customers", shared_asset_customers(raw), "actual", 0))
    frames.append(_check("recovery_forecasts.multi_account_events", multi_account_events(raw), "actual", 0))
    return union_all(frames)


# -- checkpoint and result checks ---------------------------------------------
def _with_exposure_columns(checkpoint: DataFrame, ead: DataFrame) -> DataFrame:
    needed = ["ead", "drawn_balance", "undrawn"]
    missing = [c for c in needed if c not in checkpoint.columns]
    if not missing:
        return checkpoint
    return checkpoint.join(ead.select("account_id", *missing), "account_id", "left")


def checkpoint_check(name: str, checkpoint: DataFrame, ead: DataFrame, valid_accounts: DataFrame) -> DataFrame:
    cp = _with_exposure_columns(checkpoint, ead)
    bad = (
        F.col("ead").isNull() | (F.col("ead") < 0) | (F.col("ead") < F.col("drawn_balance"))
        | (F.col("drawn_balance") < 0) | (F.col("undrawn") < 0)
    )
    stats = cp.agg(F.count(F.lit(1)).alias("row_count"), count_if(F.coalesce(bad, F.lit(True))).alias("domain_violations"))
    dups = cp.groupBy("account_id").count().agg(count_if(F.col("count") > 1).alias("duplicate_accounts"))
    lost = valid_accounts.select("account_id").join(cp.select("account_id"), "account_id", "left_anti").agg(
        F.count(F.lit(1)).alias("lost_accounts")
    )
    expected = valid_accounts.agg(F.count(F.lit(1)).alias("expected_rows"))
    row = stats.crossJoin(expected).crossJoin(dups).crossJoin(lost)
    return row.select(
        F.lit(name).alias("checkpoint"),
        F.col("row_count").cast("bigint"),
        F.col("expected_rows").cast("bigint"),
        F.col("duplicate_accounts").cast("bigint"),
        F.col("lost_accounts").cast("bigint"),
        F.col("domain_violations").cast("bigint"),
        (
            (F.col("row_count") == F.col("expected_rows")) & (F.col("duplicate_accounts") == 0)
            & (F.col("lost_accounts") == 0) & (F.col("domain_violations") == 0)
        ).alias("passed"),
    )


def checkpoint_checks(ead: DataFrame, collateral: DataFrame, lgd: DataFrame, valid_accounts: DataFrame) -> DataFrame:
    return union_all(
        [
            checkpoint_check("account_ead", ead, ead, valid_accounts),
            checkpoint_check("account_collateral", collateral, ead, valid_accounts),
            checkpoint_check("account_lgd", lgd, ead, valid_accounts),
        ]
    )


def ead_formula_recheck(ead: DataFrame, valid_accounts: DataFrame) -> DataFrame:
    """Recompute EAD from cents with an independent rule and count disagreements."""
    acc = valid_accounts.select("account_id", "product_type", "drawn_cents", "limit_cents")
    factor_pct = F.when(F.col("product_type") == "REVOLVING", 50).when(F.col("product_type") == "TERM", 75).otherwise(100)
    undrawn_cents = F.greatest(F.col("limit_cents") - F.col("drawn_cents"), F.lit(0))
    # Exposure in hundredths of a cent: drawn·100 + factor% · undrawn.
    units = F.col("drawn_cents").cast("decimal(38,0)") * 100 + factor_pct.cast("decimal(38,0)") * undrawn_cents.cast("decimal(38,0)")
    recomputed = (units * F.lit(Decimal("0.0001"))).cast(MONEY)
    joined = ead.select("account_id", "ead").join(acc, "account_id")
    return joined.agg(
        F.count(F.lit(1)).alias("checked_accounts"),
        count_if(~F.col("ead").eqNullSafe(recomputed)).alias("mismatches"),
    ).select(
        F.col("checked_accounts").cast("bigint"),
        F.col("mismatches").cast("bigint"),
        (F.col("mismatches") == 0).alias("passed"),
    )


def allocation_fraction_check(allocations: DataFrame, fraction_error: str = "0") -> DataFrame:
    """Assets whose fractions don't sum to one, or whose allocated values don't sum to the asset's value.

    Each link may be off by 0.000001, and by ``fraction_error`` of the asset's value.
    """
    per_asset = allocations.groupBy("collateral_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("allocation_fraction").alias("fraction_sum"),
        F.min("asset_pv").alias("pv_min"),
        F.max("asset_pv").alias("pv_max"),
        F.sum("allocated_pv").alias("allocated_sum"),
    )
    tol_fraction = F.col("n").cast("decimal(20,0)") * F.lit(Decimal("1e-12")).cast("decimal(13,12)")
    tol_link = F.lit(Decimal("0.000001")) + F.col("pv_max") * F.lit(Decimal(fraction_error)).cast("decimal(13,13)")
    tol_pv = F.col("n").cast("decimal(10,0)") * tol_link.cast("decimal(27,13)")
    fraction_fail = F.abs(F.col("fraction_sum") - F.lit(1)) > tol_fraction
    conservation_fail = (F.col("pv_min") != F.col("pv_max")) | (F.abs(F.col("allocated_sum") - F.col("pv_max")) > tol_pv)
    return per_asset.agg(
        F.count(F.lit(1)).cast("bigint").alias("assets"),
        count_if(fraction_fail).cast("bigint").alias("fraction_failures"),
        count_if(conservation_fail).cast("bigint").alias("conservation_failures"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_links_per_asset"),
    ).withColumn("passed", (F.col("fraction_failures") == 0) & (F.col("conservation_failures") == 0))


def _total(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast(MONEY_SUM).alias(alias))


def collateral_conservation_check(allocations: DataFrame, collateral: DataFrame) -> DataFrame:
    links = _total(allocations, "allocated_pv", "link_total")
    accounts = collateral.agg(
        F.coalesce(F.sum("collateral_pv"), F.lit(0)).cast(MONEY_SUM).alias("account_total"),
        count_if(F.col("collateral_link_count") > 0).cast("bigint").alias("accounts_with_collateral"),
    )
    row = links.crossJoin(accounts)
    return row.select(
        "link_total",
        "account_total",
        (F.col("account_total") - F.col("link_total")).cast(MONEY_SUM).alias("difference"),
        "accounts_with_collateral",
        (F.col("account_total") == F.col("link_total")).alias("passed"),
    )


def recovery_conservation_check(event_pv: DataFrame, lgd: DataFrame) -> DataFrame:
    events = event_pv.agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.coalesce(F.sum("event_pv"), F.lit(0)).cast(MONEY_SUM).alias("event_total"),
    )
    accounts = lgd.agg(
        F.coalesce(F.sum("unsecured_recovery_pv"), F.lit(0)).cast(MONEY_SUM).alias("account_total"),
        F.coalesce(F.sum("recovery_event_count"), F.lit(0)).cast("bigint").alias("counted_events"),
        F.coalesce(F.max("recovery_event_count"), F.lit(0)).cast("bigint").alias("max_events_per_account"),
    )
    row = events.crossJoin(accounts)
    return row.select(
        "events", "event_total", "account_total", "counted_events", "max_events_per_account",
        ((F.col("event_total") == F.col("account_total")) & (F.col("counted_events") == F.col("events"))).alias("passed"),
    )


def version_dedup_check(latest: DataFrame, valid_recoveries: DataFrame) -> DataFrame:
    higher = valid_recoveries.select("recovery_event_id", F.col("version").alias("_v"))
    not_highest = latest.join(
        higher, (latest["recovery_event_id"] == higher["recovery_event_id"]) & (higher["_v"] > latest["version"]), "left_semi"
    )
    a = latest.agg(F.count(F.lit(1)).cast("bigint").alias("latest_rows"))
    b = valid_recoveries.agg(F.countDistinct("recovery_event_id").cast("bigint").alias("distinct_events"))
    c = not_highest.agg(F.count(F.lit(1)).cast("bigint").alias("not_highest"))
    d = latest.groupBy("recovery_event_id").count().agg(count_if(F.col("count") > 1).cast("bigint").alias("duplicate_events"))
    row = a.crossJoin(b).crossJoin(c).crossJoin(d)
    return row.withColumn(
        "passed",
        (F.col("latest_rows") == F.col("distinct_events")) & (F.col("not_highest") == 0) & (F.col("duplicate_events") == 0),
    )


def lgd_identity_check(lgd: DataFrame) -> DataFrame:
    c = F.col
    zero = F.lit(0)
    cols = ["ead", "collateral_pv", "unsecured_recovery_pv", "recovery_capacity", "capped_recovery", "lgd_amount", "lgd"]
    ok = (
        (c("recovery_capacity") == F.greatest(c("collateral_pv") + c("unsecured_recovery_pv"), zero))
        & (c("capped_recovery") == F.least(c("ead"), c("recovery_capacity")))
        & (c("lgd_amount") == c("ead") - c("capped_recovery"))
        & (c("capped_recovery") >= 0) & (c("capped_recovery") <= c("ead"))
        & (c("lgd") >= 0) & (c("lgd") <= 1)
        & ((c("ead") != 0) | (c("lgd") == 0))
    )
    violation = any_null(cols) | ~F.coalesce(ok, F.lit(False))
    return lgd.agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"), count_if(violation).cast("bigint").alias("violations")
    ).withColumn("passed", F.col("violations") == 0)


def _reaggregate(lgd_wide: DataFrame) -> DataFrame:
    return lgd_wide.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("r_account_count"),
        F.sum("drawn_balance").cast(MONEY_SUM).alias("r_drawn_balance"),
        F.sum("undrawn").cast(MONEY_SUM).alias("r_undrawn_amount"),
        F.sum("ead").cast(MONEY_SUM).alias("r_total_ead"),
        F.sum("capped_recovery").cast(MONEY_SUM).alias("r_capped_recovery"),
        F.sum("lgd_amount").cast(MONEY_SUM).alias("r_lgd_amount"),
    )


def money_reconciliation(exposure: DataFrame, lgd_wide: DataFrame) -> DataFrame:
    money = ["account_count", "drawn_balance", "undrawn_amount", "total_ead", "capped_recovery", "lgd_amount"]
    out = exposure.select("customer_id", *money, F.lit(True).alias("_out"))
    re = _reaggregate(lgd_wide).withColumn("_re", F.lit(True))
    joined = out.join(re, "customer_id", "full")
    differs = reduce(lambda a, b: a | b, [~F.col(m).eqNullSafe(F.col("r_" + m)) for m in money])
    mismatch = F.col("_out").isNull() | F.col("_re").isNull() | differs
    totals = joined.agg(
        count_if(F.col("_out").isNotNull()).cast("bigint").alias("customers"),
        count_if(mismatch).cast("bigint").alias("mismatched_customers"),
        (F.coalesce(F.sum("total_ead"), F.lit(0)) - F.coalesce(F.sum("r_total_ead"), F.lit(0))).cast(MONEY_SUM).alias(
            "total_ead_difference"
        ),
    )
    return totals.withColumn("passed", F.col("mismatched_customers") == 0)


def quality_count_reconciliation(exposure: DataFrame, lgd_wide: DataFrame, borrowers: DataFrame) -> DataFrame:
    counts = [
        "zero_ead_account_count", "over_limit_account_count", "missing_collateral_account_count",
        "missing_recovery_account_count", "excess_recovery_account_count",
    ]
    re = lgd_wide.groupBy("customer_id").agg(
        count_if(F.col("ead") == 0).alias("r_zero_ead_account_count"),
        count_if(F.col("over_limit") == 1).alias("r_over_limit_account_count"),
        count_if(F.col("collateral_link_count") == 0).alias("r_missing_collateral_account_count"),
        count_if(F.col("recovery_event_count") == 0).alias("r_missing_recovery_account_count"),
        count_if(F.col("recovery_capacity") > F.col("ead")).alias("r_excess_recovery_account_count"),
        F.sum("ead").cast(MONEY_SUM).alias("_ead"),
        F.sum("lgd_amount").cast(MONEY_SUM).alias("_lgd"),
    )
    b = borrowers.select(
        "customer_id", F.col("segment").alias("b_segment"), F.col("country").alias("b_country"),
        F.col("rating").alias("b_rating"), F.col("pd_bps").alias("b_pd_bps"),
    )
    joined = exposure.join(re, "customer_id", "left").join(b, "customer_id", "left")
    count_bad = reduce(lambda x, y: x | y, [~F.col(c).eqNullSafe(F.col("r_" + c)) for c in counts])
    r_weighted = X.weighted_lgd(F.col("_lgd"), F.col("_ead"))
    r_pd = X.synthetic_pd(F.col("b_pd_bps"))
    r_loss = X.expected_loss(F.col("b_pd_bps"), F.col("_lgd"))
    loss_bad = (
        ~F.col("ead_weighted_lgd").eqNullSafe(r_weighted)
        | ~F.col("synthetic_pd").eqNullSafe(r_pd)
        | ~F.col("illustrative_expected_loss").eqNullSafe(r_loss)
    )
    attr_bad = (
        ~F.col("segment").eqNullSafe(F.col("b_segment"))
        | ~F.col("country").eqNullSafe(F.col("b_country"))
        | ~F.col("rating").eqNullSafe(F.col("b_rating"))
    )
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        count_if(count_bad).cast("bigint").alias("count_mismatches"),
        count_if(loss_bad).cast("bigint").alias("loss_mismatches"),
        count_if(attr_bad).cast("bigint").alias("attribute_mismatches"),
    ).withColumn(
        "passed",
        (F.col("count_mismatches") == 0) & (F.col("loss_mismatches") == 0) & (F.col("attribute_mismatches") == 0),
    )


def top_account_check(exposure: DataFrame, ead: DataFrame, params: ExposureParams = ExposureParams()) -> DataFrame:
    """Fail customers whose top account is missing, foreign, or beaten by another account."""
    top = exposure.select("customer_id", F.col("highest_ead_account_id").alias("top_id"))
    top_ead = ead.select(F.col("account_id").alias("top_id"), "customer_id", F.col("ead").alias("top_ead"))
    top = top.join(top_ead, ["customer_id", "top_id"], "left")
    accounts = ead.select("customer_id", "account_id", "ead")
    pairs = accounts.join(top, ["customer_id"], "inner")
    beaten = (F.col("ead") > F.col("top_ead")) | ((F.col("ead") == F.col("top_ead")) & (F.col("account_id") < F.col("top_id")))
    per_customer = pairs.groupBy("customer_id").agg(count_if(beaten).alias("beaters"))
    judged = top.join(per_customer, "customer_id", "left")
    fail = F.col("top_id").isNull() | F.col("top_ead").isNull() | (F.coalesce(F.col("beaters"), F.lit(0)) > 0)
    return judged.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), count_if(fail).cast("bigint").alias("failures")
    ).withColumn("passed", F.col("failures") == 0)


def output_checks(exposure: DataFrame, borrowers: DataFrame, accounts: DataFrame, reporting_day: int) -> DataFrame:
    owners = accounts.select("customer_id").distinct().join(borrowers.select("customer_id"), "customer_id")
    dups = exposure.groupBy("customer_id", "reporting_date").count().agg(
        count_if(F.col("count") > 1).cast("bigint").alias("duplicate_keys")
    )
    lost = owners.join(exposure.select("customer_id"), "customer_id", "left_anti").agg(
        F.count(F.lit(1)).cast("bigint").alias("lost_customers")
    )
    expected = owners.agg(F.count(F.lit(1)).cast("bigint").alias("expected_rows"))
    amounts = [
        "drawn_balance", "undrawn_amount", "total_ead", "capped_recovery", "lgd_amount", "synthetic_pd",
        "illustrative_expected_loss",
    ]
    bad = (
        any_null(X.CUSTOMER_EXPOSURE_COLUMNS)
        | reduce(lambda a, b: a | b, [F.col(a) < 0 for a in amounts])
        | (F.col("ead_weighted_lgd") < 0) | (F.col("ead_weighted_lgd") > 1)
        | (F.col("currency") != "EUR")
        | (F.col("reporting_date") != F.date_from_unix_date(F.lit(reporting_day)))
    )
    stats = exposure.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        count_if(F.coalesce(bad, F.lit(True))).cast("bigint").alias("domain_violations"),
    )
    row = stats.crossJoin(expected).crossJoin(dups).crossJoin(lost)
    return row.select(
        "row_count", "expected_rows", "duplicate_keys", "lost_customers", "domain_violations",
        (
            (F.col("row_count") == F.col("expected_rows")) & (F.col("duplicate_keys") == 0)
            & (F.col("lost_customers") == 0) & (F.col("domain_violations") == 0)
        ).alias("passed"),
    )


def accounts_per_customer_check(borrowers: DataFrame, accounts: DataFrame, n: int) -> DataFrame:
    per = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("k"))
    joined = borrowers.select("customer_id").join(per, "customer_id", "left").withColumn("k", F.coalesce("k", F.lit(0)))
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        count_if(F.col("k") == 0).cast("bigint").alias("without_accounts"),
        count_if((F.col("k") != 0) & (F.col("k") != n)).cast("bigint").alias("not_n"),
        F.max("k").cast("bigint").alias("max_accounts"),
        F.max(F.struct(F.col("k"), (-F.col("customer_id")).alias("neg"))).alias("_top"),
    ).select(
        "customers", "without_accounts", "not_n", "max_accounts",
        (-F.col("_top.neg")).alias("max_customer_id"),
        ((F.col("without_accounts") == 0) & (F.col("not_n") == 0)).alias("passed"),
    )


# -- suites ----------------------------------------------------------------------
def _rows_from(df: DataFrame, prefix: str, specs: list[tuple[str, str, object]]) -> list[DataFrame]:
    """Turn columns of a one-row check frame into check rows (column, expected or other column)."""
    out = []
    for name, column, expected in specs:
        if isinstance(expected, str):
            exp = F.col(expected).cast("bigint")
        else:
            exp = F.lit(expected).cast("bigint")
        out.append(
            df.select(
                F.lit(f"{prefix}.{name}").alias("check_name"),
                F.col(column).cast("bigint").alias("actual"),
                exp.alias("expected"),
                F.coalesce(F.col(column).cast("bigint") == exp, F.lit(False)).alias("passed"),
            )
        )
    return out


def _flag_row(df: DataFrame, name: str) -> DataFrame:
    return df.select(
        F.lit(name).alias("check_name"),
        F.when(F.col("passed"), 1).otherwise(0).cast("bigint").alias("actual"),
        F.lit(1).cast("bigint").alias("expected"),
        F.col("passed"),
    )


def result_check_suite(model, params: ExposureParams = ExposureParams()) -> DataFrame:
    """Result checks over the three checkpoints and the customer table, one row each."""
    ead, coll, lgd = model.account_ead, model.account_collateral, model.account_lgd
    frames: list[DataFrame] = []
    for name, cp in (("account_ead", ead), ("account_collateral", coll), ("account_lgd", lgd)):
        row = checkpoint_check(name, cp, ead, model.accounts)
        frames += _rows_from(
            row, name,
            [("rows", "row_count", "expected_rows"), ("unique_accounts", "duplicate_accounts", 0),
             ("lost_accounts", "lost_accounts", 0), ("exposure_domains", "domain_violations", 0)],
        )
    frames.append(_flag_row(ead_formula_recheck(ead, model.accounts), "account_ead.formula"))
    # Fractions have 12 digits, which shifts the shares of an asset worth millions by more than 0.000001.
    alloc = allocation_fraction_check(model.allocations, fraction_error="0.0000000000005")
    frames += _rows_from(
        alloc, "collateral",
        [("fraction_failures", "fraction_failures", 0), ("conservation_failures", "conservation_failures", 0)],
    )
    cons = collateral_conservation_check(model.allocations, coll)
    frames.append(_flag_row(cons, "collateral.total_conserved"))
    links = model.links.agg(F.count(F.lit(1)).alias("links"))
    allocated = model.allocations.agg(F.count(F.lit(1)).alias("allocations")).crossJoin(links)
    frames += _rows_from(allocated, "collateral", [("one_allocation_per_link", "allocations", "links")])
    accounts = model.accounts.agg(F.count(F.lit(1)).alias("accounts"))
    for name, rows in (("collateral", model.collateral_by_account), ("recoveries", model.recoveries_by_account)):
        bounded = rows.agg(F.count(F.lit(1)).alias("rows")).crossJoin(accounts).select((F.col("rows") <= F.col("accounts")).alias("passed"))
        frames.append(_flag_row(bounded, f"{name}.no_more_rows_than_accounts"))
        repeated = rows.groupBy("account_id").count().agg((count_if(F.col("count") > 1) == 0).alias("passed"))
        frames.append(_flag_row(repeated, f"{name}.one_row_per_account"))
    dedup = version_dedup_check(model.recoveries_latest, model.recoveries)
    frames += _rows_from(
        dedup, "recoveries",
        [("latest_rows", "latest_rows", "distinct_events"), ("not_highest", "not_highest", 0),
         ("duplicate_events", "duplicate_events", 0)],
    )
    rec = recovery_conservation_check(model.recovery_event_pv, lgd)
    frames += _rows_from(rec, "recoveries", [("events_counted_once", "counted_events", "events")])
    frames.append(_flag_row(rec, "recoveries.value_conserved"))
    frames.append(_flag_row(lgd_identity_check(lgd), "account_lgd.identities"))
    out = model.customer_exposure
    oc = output_checks(out, model.borrowers, model.accounts, params.reporting_day)
    frames += _rows_from(
        oc, "customer_exposure",
        [("rows", "row_count", "expected_rows"), ("unique_keys", "duplicate_keys", 0),
         ("lost_customers", "lost_customers", 0), ("domains", "domain_violations", 0)],
    )
    frames.append(_flag_row(money_reconciliation(out, lgd), "customer_exposure.money_reconciled"))
    q = quality_count_reconciliation(out, lgd, model.borrowers)
    frames += _rows_from(
        q, "customer_exposure",
        [("quality_counts", "count_mismatches", 0), ("weighted_loss", "loss_mismatches", 0),
         ("attributes", "attribute_mismatches", 0)],
    )
    frames.append(_flag_row(top_account_check(out, ead, params), "customer_exposure.top_account"))
    return union_all(frames)


def assert_passed(checks: DataFrame) -> list:
    """Collect the (small) check rows and raise if any failed."""
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['check_name']}={r['actual']} (expected {r['expected']})" for r in failed)
        raise AssertionError(f"checks failed: {names}")
    return rows

