"""Account exposure, collateral, recoveries, loss given default and the customer rollup.

Every function takes and returns DataFrames and only declares the plan;
Catalyst prunes columns and pushes filters into the Parquet scans.

Shapes chosen for scale:

* Per-account frames stay wide (they carry the exposure columns forward),
  so the customer rollup needs no join back to earlier checkpoints.
* Version choice, the top account per customer and all sums are partial
  aggregations (``max`` over a struct ordered by the ranking), so a hot
  event, account or customer is combined map-side instead of being sorted
  in one task.
* Joins whose large side has a hot key (accounts of the corporate group,
  recoveries of the workout account) are split by adaptive execution.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.decimals import (
    BIG_INT,
    FACTOR,
    FRACTION,
    MONEY,
    MONEY_SUM,
    RATIO,
    cents_to_money,
    discount,
    share_of_money,
    ratio_half_up,
    ratio_of_integers,
)
from riskfold.params import ExposureParams

# Credit conversion factor per product type.
CCF_BY_PRODUCT = {"REVOLVING": "0.50", "TERM": "0.75", "MORTGAGE": "1.00"}

ACCOUNT_EAD_COLUMNS = [
    "account_id", "customer_id", "product_type", "segment", "country", "rating", "pd_bps", "discount_bps",
    "reporting_date", "drawn_balance", "credit_limit", "ccf", "undrawn", "ead", "over_limit",
]
ACCOUNT_COLLATERAL_COLUMNS = ["account_id", "customer_id", "ead", "collateral_pv", "collateral_link_count"]
ACCOUNT_LGD_COLUMNS = [
    "account_id", "customer_id", "ead", "collateral_pv", "collateral_link_count", "unsecured_recovery_pv",
    "recovery_event_count", "recovery_capacity", "capped_recovery", "lgd_amount", "lgd",
]
RECOVERY_COLUMNS = [
    "recovery_event_id", "version", "account_id", "recovery_cents", "cost_cents", "months_to_recovery",
    "revision_order", "loaded_at",
]
CUSTOMER_TOTALS_COLUMNS = [
    "customer_id", "reporting_date", "account_count", "drawn_balance", "undrawn_amount", "total_ead",
    "capped_recovery", "lgd_amount", "zero_ead_account_count", "over_limit_account_count",
    "missing_collateral_account_count", "missing_recovery_account_count", "excess_recovery_account_count",
]
CUSTOMER_EXPOSURE_COLUMNS = CUSTOMER_TOTALS_COLUMNS + [
    "segment", "country", "rating", "highest_ead_account_id", "ead_weighted_lgd", "synthetic_pd",
    "illustrative_expected_loss", "currency",
]


def ccf_for(product: str = "product_type"):
    expr = None
    for name, factor in CCF_BY_PRODUCT.items():
        cond = F.col(product) == name
        value = F.lit(factor).cast(FACTOR)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def account_ead(accounts: DataFrame, borrowers: DataFrame, params: ExposureParams = ExposureParams()) -> DataFrame:
    """Exposure at default per valid account (wide: all exposure columns)."""
    attrs = borrowers.select("customer_id", "segment", "country", "rating", "pd_bps")
    joined = accounts.join(attrs, ["customer_id"], "inner")
    return exposure_columns(joined)


def exposure_columns(accounts_with_borrower: DataFrame) -> DataFrame:
    """The EAD columns of valid accounts that already carry their borrower's attributes."""
    out = (
        accounts_with_borrower.withColumn("reporting_date", F.date_from_unix_date("reporting_day"))
        .withColumn("drawn_balance", cents_to_money("drawn_cents"))
        .withColumn("credit_limit", cents_to_money("limit_cents"))
        .withColumn("ccf", ccf_for())
        .withColumn("undrawn", F.greatest(F.col("credit_limit") - F.col("drawn_balance"), F.lit(0)).cast(MONEY))
        .withColumn("ead", (F.col("drawn_balance") + F.col("ccf") * F.col("undrawn")).cast(MONEY))
        .withColumn("over_limit", F.when(F.col("drawn_balance") > F.col("credit_limit"), 1).otherwise(0))
    )
    return out.select(*ACCOUNT_EAD_COLUMNS)


def linked_shares(links: DataFrame, assets: DataFrame) -> DataFrame:
    """Each valid link with its asset and its share of the asset by weight."""
    weight_sum = F.sum(F.col("allocation_weight").cast("bigint")).over(Window.partitionBy("collateral_id"))
    joined = links.join(assets, "collateral_id", "inner").withColumn("weight_sum", weight_sum)
    fraction = ratio_of_integers(F.col("allocation_weight"), F.col("weight_sum"), 12, FRACTION)
    return joined.withColumn("allocation_fraction", fraction)


def asset_value(rate_bps: int, fall_bps: int = 0):
    """Discounted net value of an asset, whose valuation may first fall by some basis points.

    The net realizable value, valuation·(1 - fall)·(1 - haircut) - cost, is exact:
    from cents, in units of 10**-6 euro, or 10**-10 if the valuation falls.
    """
    whole = F.lit(10_000).cast(BIG_INT)
    value = F.col("valuation_cents").cast(BIG_INT) * (F.lit(10_000) - F.col("haircut_bps")).cast(BIG_INT)
    cost = F.col("realization_cost_cents").cast(BIG_INT) * whole
    if fall_bps:
        value, cost = value * F.lit(10_000 - fall_bps).cast(BIG_INT), cost * whole
    net = F.greatest(value - cost, F.lit(0).cast(BIG_INT))
    return discount(net, F.lit(rate_bps), F.col("months_to_realization"), 10 if fall_bps else 6)


def allocated_value(rate_bps: int, fall_bps: int = 0):
    return share_of_money(asset_value(rate_bps, fall_bps), F.col("allocation_fraction"))


def collateral_allocations(links: DataFrame, assets: DataFrame, rate_bps: int) -> DataFrame:
    """Each valid link with its share of the asset's discounted net value."""
    out = linked_shares(links, assets).withColumn("asset_pv", asset_value(rate_bps))
    return out.select(
        "account_id", "collateral_id", "allocation_weight", "weight_sum", "allocation_fraction", "asset_pv",
        share_of_money(F.col("asset_pv"), F.col("allocation_fraction")).alias("allocated_pv"),
    )


def collateral_by_account(allocations: DataFrame) -> DataFrame:
    return allocations.groupBy("account_id").agg(
        F.sum("allocated_pv").cast(MONEY_SUM).alias("collateral_pv"),
        F.count(F.lit(1)).alias("collateral_link_count"),
    )


def account_collateral(ead: DataFrame, by_account: DataFrame) -> DataFrame:
    """Every account_ead row with its collateral; zero without links (wide)."""
    return (
        ead.join(by_account, "account_id", "left")
        .withColumn("collateral_pv", F.coalesce(F.col("collateral_pv"), F.lit(0)).cast(MONEY))
        .withColumn("collateral_link_count", F.coalesce(F.col("collateral_link_count"), F.lit(0)).cast("bigint"))
    )


def ranked_recovery():
    """A recovery row as a struct whose ordering is the version choice.

    Highest version, then highest revision_order, then lowest account_id;
    the remaining columns break any further tie deterministically.
    """
    return F.struct(
        F.col("version"),
        F.col("revision_order"),
        (-F.col("account_id")).alias("neg_account_id"),
        F.col("recovery_cents"),
        F.col("cost_cents"),
        F.col("months_to_recovery"),
        F.col("loaded_at"),
        F.col("account_id"),
    )


def _unpack(best: str):
    return [F.col(f"{best}.{c}").alias(c) for c in RECOVERY_COLUMNS[1:]]


def latest_versions(recoveries: DataFrame) -> DataFrame:
    """The current row of each event among valid recovery rows (a partial ``max``)."""
    best = recoveries.groupBy("recovery_event_id").agg(F.max(ranked_recovery()).alias("best"))
    return best.select("recovery_event_id", *_unpack("best"))


def current_events(candidates: DataFrame) -> DataFrame:
    """Current row and account rate of every valid event.

    ``candidates`` holds the best row per (event, valid account) with the
    account's ``discount_bps``.  One aggregation per event picks the best row
    and drops events that name more than one valid account.
    """
    per_event = candidates.groupBy("recovery_event_id").agg(
        F.max(F.struct(F.col("best").alias("row"), F.col("discount_bps"))).alias("top"),
        F.min("account_id").alias("_lo"),
        F.max("account_id").alias("_hi"),
    )
    return per_event.filter(F.col("_lo") == F.col("_hi")).select(
        "recovery_event_id", *_unpack("top.row"), F.col("top.discount_bps").alias("discount_bps")
    )


def event_value():
    """Discounted net value of a recovery row at its account's rate."""
    net_micro = (F.col("recovery_cents") - F.col("cost_cents")).cast(BIG_INT) * F.lit(10_000).cast(BIG_INT)
    return discount(net_micro, F.col("discount_bps"), F.col("months_to_recovery"))


def recovery_event_pv_of(events: DataFrame) -> DataFrame:
    """Discounted net value of each current event at its account's rate."""
    return events.select("recovery_event_id", "account_id", "version", "discount_bps", event_value().alias("event_pv"))


def recovery_event_pv(latest: DataFrame, accounts: DataFrame, params: ExposureParams = ExposureParams()) -> DataFrame:
    """Event values for current rows chosen elsewhere, joining the account rate."""
    rates = accounts.select("account_id", "discount_bps")
    joined = latest.join(rates, ["account_id"], "inner")
    return recovery_event_pv_of(joined)


def recoveries_by_account(event_pv: DataFrame) -> DataFrame:
    return event_pv.groupBy("account_id").agg(
        F.sum("event_pv").cast(MONEY_SUM).alias("unsecured_recovery_pv"),
        F.count(F.lit(1)).alias("recovery_event_count"),
    )


def account_lgd(collateral: DataFrame, by_account: DataFrame) -> DataFrame:
    """Capped recoveries and loss given default per account (wide)."""
    out = (
        collateral.join(by_account, "account_id", "left")
        .withColumn("unsecured_recovery_pv", F.coalesce(F.col("unsecured_recovery_pv"), F.lit(0)).cast(MONEY))
        .withColumn("recovery_event_count", F.coalesce(F.col("recovery_event_count"), F.lit(0)).cast("bigint"))
    )
    return with_loss(out)


def with_loss(rows: DataFrame) -> DataFrame:
    """Rows with exposure, collateral and unsecured recoveries, and what is recovered and lost of them."""
    capacity = F.greatest(F.col("collateral_pv") + F.col("unsecured_recovery_pv"), F.lit(0).cast(MONEY))
    return (
        rows.withColumn("recovery_capacity", capacity.cast(MONEY))
        .withColumn("capped_recovery", F.least(F.col("ead"), F.col("recovery_capacity")).cast(MONEY))
        .withColumn("lgd_amount", (F.col("ead") - F.col("capped_recovery")).cast(MONEY))
        .withColumn("lgd", ratio_half_up(F.col("lgd_amount"), F.col("ead"), 10, RATIO))
    )


def _top_account_struct():
    return F.max(F.struct(F.col("ead"), (-F.col("account_id")).alias("neg_id")))


def customer_top_account(ead: DataFrame) -> DataFrame:
    top = ead.groupBy("customer_id").agg(_top_account_struct().alias("top"))
    return top.select(
        "customer_id",
        (-F.col("top.neg_id")).alias("highest_ead_account_id"),
        F.col("top.ead").alias("highest_ead"),
    )


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def _customer_aggregates():
    return [
        F.count(F.lit(1)).alias("account_count"),
        F.sum("drawn_balance").cast(MONEY_SUM).alias("drawn_balance"),
        F.sum("undrawn").cast(MONEY_SUM).alias("undrawn_amount"),
        F.sum("ead").cast(MONEY_SUM).alias("total_ead"),
        F.sum("capped_recovery").cast(MONEY_SUM).alias("capped_recovery"),
        F.sum("lgd_amount").cast(MONEY_SUM).alias("lgd_amount"),
        _count_if(F.col("ead") == 0).alias("zero_ead_account_count"),
        _count_if(F.col("over_limit") == 1).alias("over_limit_account_count"),
        _count_if(F.col("collateral_link_count") == 0).alias("missing_collateral_account_count"),
        _count_if(F.col("recovery_event_count") == 0).alias("missing_recovery_account_count"),
        _count_if(F.col("recovery_capacity") > F.col("ead")).alias("excess_recovery_account_count"),
    ]


def customer_totals(lgd_wide: DataFrame) -> DataFrame:
    """Per (customer, reporting date) sums and quality counts from wide account_lgd rows."""
    return lgd_wide.groupBy("customer_id", "reporting_date").agg(*_customer_aggregates()).select(
        *CUSTOMER_TOTALS_COLUMNS
    )


def weighted_lgd(lgd_amount, total_ead):
    return ratio_half_up(lgd_amount, total_ead, 10, RATIO)


def synthetic_pd(pd_bps):
    return (pd_bps.cast("decimal(10,0)") * F.lit(Decimal("0.0001"))).cast(RATIO)


def expected_loss(pd_bps, lgd_amount):
    """pd_bps/10000 · lgd_amount, rounded once to 6 digits."""
    pd_exact = (pd_bps.cast("decimal(5,0)") * F.lit(Decimal("0.0001"))).cast("decimal(5,4)")
    return (pd_exact * lgd_amount.cast("decimal(28,6)")).cast(MONEY)


def customer_exposure(lgd_wide: DataFrame) -> DataFrame:
    """The 21-column customer table in one aggregation over wide account rows.

    Borrower attributes travel with every account row (they are constant per
    customer), and the top account is a struct ``max`` in the same pass.
    """
    agg = lgd_wide.groupBy("customer_id", "reporting_date").agg(
        *_customer_aggregates(),
        F.max("segment").alias("segment"),
        F.max("country").alias("country"),
        F.max("rating").alias("rating"),
        F.max("pd_bps").alias("pd_bps"),
        _top_account_struct().alias("top"),
    )
    return agg.select(
        *CUSTOMER_TOTALS_COLUMNS,
        "segment",
        "country",
        "rating",
        (-F.col("top.neg_id")).alias("highest_ead_account_id"),
        weighted_lgd(F.col("lgd_amount"), F.col("total_ead")).alias("ead_weighted_lgd"),
        synthetic_pd(F.col("pd_bps")).alias("synthetic_pd"),
        expected_loss(F.col("pd_bps"), F.col("lgd_amount")).alias("illustrative_expected_loss"),
        F.lit("EUR").alias("currency"),
    )
