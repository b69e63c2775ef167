"""The exposure model over one set of raw credit tables, built lazily.

``ExposureModel`` wires the landing classification and the exposure
operators into one plan graph.  Every frame is declared once and reused by
the jobs, checks and reports that need it; nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import exposure as X
from riskfold.operators.landing import Landing
from riskfold.params import ExposureParams
from riskfold.sources.tables import read_credit_tables


class ExposureModel:
    def __init__(self, raw: dict[str, DataFrame], params: ExposureParams = ExposureParams()):
        self.raw = raw
        self.params = params
        self.landing = Landing(raw, params)
        # True when the valid tables were set from written landing tables;
        # plans then start from those tables instead of the raw inputs.
        self.landed = False

    @classmethod
    def from_path(cls, spark: SparkSession, base: str, params: ExposureParams = ExposureParams()) -> "ExposureModel":
        return cls(read_credit_tables(spark, base), params)

    # -- valid landing rows ------------------------------------------------
    @cached_property
    def borrowers(self) -> DataFrame:
        return self.landing.valid("borrowers")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.landing.valid("credit_accounts")

    @cached_property
    def assets(self) -> DataFrame:
        return self.landing.valid("collateral_assets")

    @cached_property
    def links(self) -> DataFrame:
        return self.landing.valid("collateral_links")

    @cached_property
    def recoveries(self) -> DataFrame:
        return self.landing.valid("recovery_forecasts")

    # -- account checkpoints -----------------------------------------------
    @cached_property
    def account_ead(self) -> DataFrame:
        if self.landed:
            return X.account_ead(self.accounts, self.borrowers, self.params)
        return X.exposure_columns(self.landing.accounts_with_borrower())

    @cached_property
    def allocations(self) -> DataFrame:
        return X.collateral_allocations(self.links, self.assets, self.params.collateral_rate_bps)

    @cached_property
    def collateral_by_account(self) -> DataFrame:
        return X.collateral_by_account(self.allocations)

    @cached_property
    def account_collateral(self) -> DataFrame:
        return X.account_collateral(self.account_ead, self.collateral_by_account)

    @cached_property
    def current_events(self) -> DataFrame:
        """Current row of every valid event with its account's discount rate."""
        if self.landed:
            latest = X.latest_versions(self.recoveries)
            rates = self.accounts.select("account_id", "discount_bps")
            return latest.join(rates, "account_id").select("recovery_event_id", *X.RECOVERY_COLUMNS[1:], "discount_bps")
        return X.current_events(self.landing.recovery_candidates())

    @cached_property
    def recoveries_latest(self) -> DataFrame:
        return self.current_events.select(*X.RECOVERY_COLUMNS)

    @cached_property
    def recovery_event_pv(self) -> DataFrame:
        return X.recovery_event_pv_of(self.current_events)

    @cached_property
    def recoveries_by_account(self) -> DataFrame:
        return X.recoveries_by_account(self.recovery_event_pv)

    @cached_property
    def account_lgd(self) -> DataFrame:
        return X.account_lgd(self.account_collateral, self.recoveries_by_account)

    # -- customer level ----------------------------------------------------
    @cached_property
    def customer_totals(self) -> DataFrame:
        return X.customer_totals(self.account_lgd)

    @cached_property
    def customer_top_account(self) -> DataFrame:
        return X.customer_top_account(self.account_ead)

    @cached_property
    def customer_exposure(self) -> DataFrame:
        return X.customer_exposure(self.account_lgd)

    def write_accounts(self, path: str) -> None:
        """Write the valid accounts and their borrowers' attributes once; all later steps read them from there."""
        accounts = self.landing.accounts_with_borrower()
        accounts.write.parquet(path)
        self.landing._cache["accounts_with_borrower"] = accounts.sparkSession.read.parquet(path)

    def with_checkpoints(self, ead: DataFrame, collateral: DataFrame, lgd: DataFrame) -> "ExposureModel":
        """A model whose account checkpoints are the given (materialized) frames."""
        other = ExposureModel(self.raw, self.params)
        other.landing = self.landing
        other.__dict__["account_ead"] = ead
        other.__dict__["account_collateral"] = collateral
        other.__dict__["account_lgd"] = lgd
        other.landed = self.landed
        for name in ("borrowers", "accounts", "assets", "links", "recoveries", "current_events", "allocations"):
            other.__dict__[name] = getattr(self, name)
        return other
