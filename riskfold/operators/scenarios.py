"""The exposure calculation under several scenarios of collateral values at once.

Each pledged asset is valued once per scenario in the same row, and these values
travel side by side to its accounts. So every table is read and joined once,
however many scenarios there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions.decimals import MONEY, MONEY_SUM
from riskfold.operators import exposure as X
from riskfold.params import DEFAULT_COLLATERAL_RATE_BPS


@dataclass(frozen=True)
class Scenario:
    """An annual discount rate for collateral and a fall in asset values, both in basis points."""

    name: str
    rate_bps: int = DEFAULT_COLLATERAL_RATE_BPS
    fall_bps: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.rate_bps <= 10_000 and 0 <= self.fall_bps <= 10_000):
            raise ValueError(f"scenario {self.name}: rate and fall must be from 0 to 10000 basis points")


DEFAULT_SCENARIOS = (
    Scenario("base"), Scenario("rates_up", 1_000), Scenario("values_down", fall_bps=3_000), Scenario("combined", 1_000, 3_000),
)


def stress_test(
    links: DataFrame, assets: DataFrame, ead: DataFrame, recoveries: DataFrame, scenarios: tuple[Scenario, ...] = DEFAULT_SCENARIOS
) -> DataFrame:
    """Exposure, recoveries and loss per scenario and product; ``extra_loss`` is the loss beyond the first scenario's."""
    if not scenarios or len({s.name for s in scenarios}) < len(scenarios):
        raise ValueError("scenarios need names of their own, and there must be one at least")
    shares = X.linked_shares(links, assets)
    values = [X.allocated_value(s.rate_bps, s.fall_bps).alias(f"pv{k}") for k, s in enumerate(scenarios)]
    sums = [F.sum(f"pv{k}").cast(MONEY).alias(f"pv{k}") for k in range(len(scenarios))]
    pledged = shares.select("account_id", *values).groupBy("account_id").agg(*sums)
    each = F.array(
        *(F.struct(F.lit(k).alias("number"), F.coalesce(f"pv{k}", F.lit(0).cast(MONEY)).alias("collateral_pv")) for k in range(len(scenarios)))
    )
    accounts = ead.select("account_id", "product_type", "ead").join(pledged, "account_id", "left").join(recoveries, "account_id", "left")
    unsecured = F.coalesce("unsecured_recovery_pv", F.lit(0)).cast(MONEY).alias("unsecured_recovery_pv")
    found = accounts.select("product_type", "ead", unsecured, F.explode(each).alias("each"))
    found = found.select("product_type", "ead", "unsecured_recovery_pv", "each.*").transform(X.with_loss)
    per_product = found.groupBy("product_type", "number").agg(
        F.count("*").alias("accounts"), F.sum("ead").cast(MONEY_SUM).alias("total_ead"),
        *(F.sum(name).cast(MONEY_SUM).alias(name) for name in ("collateral_pv", "capped_recovery", "lgd_amount")),
    )
    losses = F.collect_list(F.struct("number", "accounts", "total_ead", "collateral_pv", "capped_recovery", "lgd_amount"))
    rows = per_product.groupBy("product_type").agg(F.sort_array(losses).alias("rows"))
    rows = rows.select("product_type", F.col("rows")[0].lgd_amount.alias("first_loss"), F.explode("rows").alias("row"))
    names = F.array(*(F.lit(s.name) for s in scenarios))
    return rows.select(
        names[F.col("row.number")].alias("scenario"), "product_type", "row.accounts", "row.total_ead", "row.collateral_pv", "row.capped_recovery",
        "row.lgd_amount", (F.col("row.lgd_amount") - F.col("first_loss")).cast(MONEY_SUM).alias("extra_loss"),
    )
