"""Recovery revisions in order, and what the portfolio looked like on each day they arrived.

A recovery row is in force from the day it arrives until a better one of its
event does. So an event's history is a few changes, each valid from a day on.
Changes are summed up by account, then by customer, then over the portfolio, and
running totals at each level give the state at the end of every day. All days
come from one pass over the rows; nothing is computed anew per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.decimals import MONEY, MONEY_SUM
from riskfold.operators import exposure as X

REVISION_ORDER = ("version", "revision_order", "loaded_at", "recovery_cents", "cost_cents", "months_to_recovery")


def revision_history(recoveries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every distinct valid recovery row in the order of its event's revisions, with the change in present value."""
    rated = recoveries.distinct().join(accounts.select("account_id", "discount_bps"), "account_id")
    valued = rated.withColumn("event_pv", X.event_value())
    event = Window.partitionBy("recovery_event_id").orderBy(*REVISION_ORDER)
    return valued.select(
        "recovery_event_id",
        F.row_number().over(event).alias("revision_no"),
        "version", "revision_order", "account_id", "recovery_cents", "cost_cents", "months_to_recovery", "loaded_at", "event_pv",
        (F.col("event_pv") - F.lag("event_pv").over(event)).cast(MONEY).alias("pv_change"),
        F.lead("version").over(event).isNull().alias("is_current"),
    )


def _change(value: Column, before: Column) -> Column:
    return value - F.coalesce(before, F.lit(0))


def event_changes(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``account_id``, ``day``, and by how much its current events and their value change on that day.

    ``rows`` are recovery rows that pass the rules for single rows. An event has no
    value from the day on that its rows name a second valid account.
    """
    arrived = rows.groupBy("recovery_event_id", "account_id", F.to_date("loaded_at").alias("day")).agg(F.max(X.ranked_recovery()).alias("best"))
    rated = arrived.join(accounts.select("account_id", "discount_bps"), "account_id")
    daily = rated.groupBy("recovery_event_id", "day").agg(
        F.max(F.struct("best", "discount_bps")).alias("top"), F.min("account_id").alias("low"), F.max("account_id").alias("high")
    )
    order = Window.partitionBy("recovery_event_id").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = daily.select(
        "recovery_event_id", "day", F.max("top").over(so_far).alias("top"), (F.min("low").over(so_far) == F.max("high").over(so_far)).alias("valid")
    )
    valued = known.select("recovery_event_id", "day", "valid", "top.best.*", "top.discount_bps")
    state = F.when(F.col("valid"), F.struct("account_id", X.event_value().alias("pv")))
    states = valued.select("recovery_event_id", "day", state.alias("now"))
    states = states.withColumn("before", F.lag("now").over(order)).where(~F.col("now").eqNullSafe(F.col("before")))
    both = F.array(
        F.struct(F.col("now.account_id").alias("account_id"), F.lit(1).alias("events"), F.col("now.pv").alias("pv")),
        F.struct(F.col("before.account_id").alias("account_id"), F.lit(-1).alias("events"), (-F.col("before.pv")).alias("pv")),
    )
    changes = states.select("day", F.explode(both).alias("change")).select("day", "change.*").where("account_id is not null")
    return changes.groupBy("account_id", "day").agg(F.sum("events").alias("events"), F.sum("pv").alias("pv"))


def loss_timeline(raw_recoveries: DataFrame, rows: DataFrame, accounts: DataFrame, account_collateral: DataFrame) -> DataFrame:
    """Recoveries, loss and expected loss of the whole portfolio at the end of each day on which a raw row arrived.

    ``rows`` are the raw rows that pass the rules for single rows, ``accounts`` the
    valid accounts and ``account_collateral`` their exposure and collateral.
    """
    # Before its first recovery, an account has none. This state has no day, and holds what stays the same every day.
    fixed = F.struct("customer_id", "pd_bps", "ead", "collateral_pv").alias("account")
    first = account_collateral.select(
        "account_id", F.lit(None).cast("date").alias("day"), F.lit(0).cast("bigint").alias("events"), F.lit(0).cast(MONEY_SUM).alias("pv"), fixed
    )
    order = Window.partitionBy("account_id").orderBy("day")
    known = first.unionByName(event_changes(rows, accounts), allowMissingColumns=True).select(
        "account_id",
        "day",
        F.first("account").over(order).alias("account"),
        F.sum("pv").over(order).cast(MONEY_SUM).alias("unsecured_recovery_pv"),
        F.sum("events").over(order).cast("bigint").alias("recovery_event_count"),
    )
    states = X.with_loss(known.where("account is not null").select("*", "account.*").drop("account"))

    def changed(name: str, over: Window) -> Column:
        return _change(F.col(name), F.lag(name).over(over))

    by_account = states.select(
        "customer_id", "pd_bps", "day",
        *(changed(name, order).alias(name) for name in ("unsecured_recovery_pv", "recovery_event_count", "capped_recovery", "lgd_amount")),
        F.when(F.col("day").isNull(), F.col("ead")).otherwise(0).alias("ead"),
    )
    sums = ("unsecured_recovery_pv", "recovery_event_count", "capped_recovery", "lgd_amount", "ead")
    by_customer = by_account.groupBy("customer_id", "day").agg(F.max("pd_bps").alias("pd_bps"), *(F.sum(name).alias(name) for name in sums))
    customer = Window.partitionBy("customer_id").orderBy("day")
    by_customer = by_customer.withColumn("loss", X.expected_loss(F.col("pd_bps"), F.sum("lgd_amount").over(customer)))
    by_customer = by_customer.withColumn("expected_loss", changed("loss", customer))
    by_day = by_customer.groupBy("day").agg(*(F.sum(name).alias(name) for name in (*sums, "expected_loss")))

    days = raw_recoveries.select(F.to_date("loaded_at").alias("as_of_day")).where("as_of_day is not null").distinct()
    listed = days.join(by_day, days.as_of_day.eqNullSafe(by_day.day), "full")
    portfolio = Window.orderBy(F.coalesce("as_of_day", "day"))  # one row a day

    def total(name: str, kind: str = MONEY_SUM) -> Column:
        return F.coalesce(F.sum(name).over(portfolio), F.lit(0)).cast(kind).alias(name)

    running = listed.select("as_of_day", *(total(name) for name in (*sums[2:], "unsecured_recovery_pv", "expected_loss")), total("recovery_event_count", "bigint"))
    return running.where("as_of_day is not null").select(
        "as_of_day", F.col("recovery_event_count").alias("recovery_events"), "unsecured_recovery_pv", "capped_recovery", "lgd_amount", "expected_loss",
        X.weighted_lgd(F.col("lgd_amount"), F.col("ead")).alias("ead_weighted_lgd"),
    )
