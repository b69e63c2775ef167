"""Portfolio reports built on the exposure model: rollups, distributions and skew spotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.decimals import MONEY_SUM
from riskfold.operators import exposure as X
from riskfold.sources.tables import CREDIT_TABLES


def portfolio_summary(exposure: DataFrame) -> DataFrame:
    """Exposure and loss by (segment, country) with segment subtotals and a grand total.

    One ``rollup`` aggregation; ``grouping_id`` names the level of each row.
    """
    agg = exposure.rollup("segment", "country").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("account_count").cast("bigint").alias("accounts"),
        F.sum("total_ead").cast(MONEY_SUM).alias("total_ead"),
        F.sum("lgd_amount").cast(MONEY_SUM).alias("lgd_amount"),
        F.sum("illustrative_expected_loss").cast(MONEY_SUM).alias("expected_loss"),
    )
    level = F.when(F.col("_g") == 0, "cell").when(F.col("_g") == 1, "segment").otherwise("total")
    return agg.select(
        level.alias("level"), "segment", "country", "customers", "accounts", "total_ead", "lgd_amount",
        "expected_loss", X.weighted_lgd(F.col("lgd_amount"), F.col("total_ead")).alias("ead_weighted_lgd"),
    )


def exposure_by_product(lgd_wide: DataFrame) -> DataFrame:
    agg = lgd_wide.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("ead").cast(MONEY_SUM).alias("total_ead"),
        F.sum("collateral_pv").cast(MONEY_SUM).alias("collateral_pv"),
        F.sum("unsecured_recovery_pv").cast(MONEY_SUM).alias("unsecured_recovery_pv"),
        F.sum("capped_recovery").cast(MONEY_SUM).alias("capped_recovery"),
        F.sum("lgd_amount").cast(MONEY_SUM).alias("lgd_amount"),
        F.count(F.when(F.col("over_limit") == 1, F.lit(1))).alias("over_limit_accounts"),
    )
    return agg.withColumn("ead_weighted_lgd", X.weighted_lgd(F.col("lgd_amount"), F.col("total_ead")))


# Relative rank accuracy of the percentile sketches: 1/ACCURACY of the group size.
PERCENTILE_ACCURACY = 10_000


def ead_lgd_quantiles(lgd_wide: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 of EAD and LGD per product (bounded-memory sketches)."""
    qs = [0.5, 0.9, 0.99]
    agg = lgd_wide.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.percentile_approx(F.col("ead").cast("double"), qs, PERCENTILE_ACCURACY).alias("_e"),
        F.percentile_approx(F.col("lgd").cast("double"), qs, PERCENTILE_ACCURACY).alias("_l"),
    )
    names = ["p50", "p90", "p99"]
    return agg.select(
        "product_type", "accounts",
        *[F.col("_e")[i].alias(f"ead_{n}") for i, n in enumerate(names)],
        *[F.col("_l")[i].alias(f"lgd_{n}") for i, n in enumerate(names)],
    )


# The same report in SQL over the raw recovery table, for cross-checking.
RECOVERY_ROW_SKEW_SQL = """
WITH per_account AS (
    SELECT account_id, COUNT(*) AS row_count, COUNT(DISTINCT recovery_event_id) AS event_count
    FROM recovery_forecasts
    GROUP BY account_id
),
total AS (SELECT COUNT(*) AS n FROM recovery_forecasts)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY row_count DESC, account_id ASC NULLS FIRST) AS INTEGER) AS rank,
       account_id,
       CAST(row_count AS BIGINT) AS rows,
       CAST(event_count AS BIGINT) AS events,
       CAST(row_count AS DOUBLE) / total.n AS share
FROM per_account CROSS JOIN total
ORDER BY row_count DESC, account_id ASC NULLS FIRST
LIMIT 10
"""


def recovery_row_skew(raw_recoveries: DataFrame, top: int = 10) -> DataFrame:
    """The accounts holding the most raw recovery rows, with their share of the table."""
    per = raw_recoveries.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("recovery_event_id").alias("events")
    )
    total = raw_recoveries.agg(F.count(F.lit(1)).alias("_total"))
    ranked = per.orderBy(F.col("rows").desc(), F.col("account_id").asc()).limit(top)
    # The window runs over at most ``top`` rows left by the limit.
    ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("account_id").asc())))
    return ranked.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int"), "account_id", F.col("rows").cast("bigint"), F.col("events").cast("bigint"),
        (F.col("rows") / F.col("_total")).cast("double").alias("share"),
    )


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def input_column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and approximate distinct values of every raw credit column, one pass per table."""
    frames = []
    for spec in CREDIT_TABLES:
        df = raw[spec.name]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in spec.columns:
            aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}"))
            aggs.append(F.approx_count_distinct(c, DISTINCT_RSD).alias(f"d_{c}"))
        one = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `n_{c}`, `d_{c}`" for c in spec.columns)
        long = one.selectExpr("_rows", f"stack({len(spec.columns)}, {stack}) as (column_name, null_rows, distinct_values)")
        frames.append(
            long.select(
                F.lit(spec.name).alias("table_name"), "column_name", F.col("_rows").cast("bigint").alias("rows"),
                F.col("null_rows").cast("bigint"), F.col("distinct_values").cast("bigint"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rows_loaded_before(raw: dict[str, DataFrame], cutoff) -> dict[str, DataFrame]:
    """The raw tables with recovery rows restricted to those loaded before ``cutoff``."""
    out = dict(raw)
    out["recovery_forecasts"] = raw["recovery_forecasts"].filter(F.col("loaded_at") < F.lit(cutoff))
    return out


def late_revision_impact(by_account_as_of: DataFrame, by_account_full: DataFrame) -> DataFrame:
    a = by_account_as_of.select(
        "account_id", F.col("unsecured_recovery_pv").alias("pv_as_of"), F.col("recovery_event_count").alias("events_as_of")
    )
    b = by_account_full.select(
        "account_id", F.col("unsecured_recovery_pv").alias("pv_full"), F.col("recovery_event_count").alias("events_full")
    )
    zero = F.lit(0).cast(MONEY_SUM)
    j = a.join(b, "account_id", "full").select(
        "account_id",
        F.coalesce("pv_as_of", zero).cast(MONEY_SUM).alias("pv_as_of"),
        F.coalesce("pv_full", zero).cast(MONEY_SUM).alias("pv_full"),
        F.coalesce("events_as_of", F.lit(0)).cast("bigint").alias("events_as_of"),
        F.coalesce("events_full", F.lit(0)).cast("bigint").alias("events_full"),
    )
    j = j.filter((F.col("pv_as_of") != F.col("pv_full")) | (F.col("events_as_of") != F.col("events_full")))
    return j.select(
        "account_id", "pv_as_of", "pv_full", (F.col("pv_full") - F.col("pv_as_of")).cast(MONEY_SUM).alias("difference"),
        "events_as_of", "events_full",
    )

