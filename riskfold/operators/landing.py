"""Typed landing of the five raw credit tables with quarantine of bad rows.

Each raw table is reduced to its distinct rows with a ``copies`` count (one
partial aggregation), and every distinct row is given the first rule it
breaks, in this order:

``null``       a column is null
``domain``     a value is outside its domain (reporting day included)
``orphan``     a reference to an invalid or missing parent row
``conflict``   the same key with different values
``ownership``  an asset securing accounts of two customers, an event naming two accounts

A distinct row without a reason is valid and loaded once; its further
copies are counted as ``repeat``.  The valid tables, the quarantine and the
reconciliation counts all derive from the same classified frame, so they
always agree: raw rows = loaded rows + quarantined rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.params import ExposureParams
from riskfold.sources.tables import (
    BORROWERS,
    COLLATERAL_ASSETS,
    COLLATERAL_LINKS,
    CREDIT_ACCOUNTS,
    CREDIT_TABLES,
    RECOVERY_FORECASTS,
    TableSpec,
)

# Allowed code values; exact strings, case and white space matter.
SEGMENTS = ("RETAIL", "SME", "PRIVATE")
COUNTRIES = ("SE", "DE", "FR")
PRODUCT_TYPES = ("REVOLVING", "TERM", "MORTGAGE")
ASSET_TYPES = ("PROPERTY", "VEHICLE")

# Reasons in the order they are tested.
REASONS = ("null", "domain", "orphan", "conflict", "ownership", "repeat")


def domain_rules(table: str, reporting_day: int) -> dict[str, Column]:
    """Per column, the predicate a non-null value must satisfy."""
    c = F.col

    def bps(n: str) -> Column:
        return c(n).between(0, 10_000)

    def non_negative(n: str) -> Column:
        return c(n) >= 0

    rules = {
        "borrowers": {
            "segment": c("segment").isin(*SEGMENTS),
            "country": c("country").isin(*COUNTRIES),
            "rating": c("rating").between(1, 9),
            "pd_bps": bps("pd_bps"),
            "reporting_day": c("reporting_day") == reporting_day,
        },
        "credit_accounts": {
            "product_type": c("product_type").isin(*PRODUCT_TYPES),
            "drawn_cents": non_negative("drawn_cents"),
            "limit_cents": non_negative("limit_cents"),
            "discount_bps": bps("discount_bps"),
            "reporting_day": c("reporting_day") == reporting_day,
        },
        "collateral_assets": {
            "asset_type": c("asset_type").isin(*ASSET_TYPES),
            "valuation_cents": non_negative("valuation_cents"),
            "haircut_bps": bps("haircut_bps"),
            "realization_cost_cents": non_negative("realization_cost_cents"),
            "months_to_realization": c("months_to_realization").between(0, 120),
        },
        "collateral_links": {
            "allocation_weight": c("allocation_weight") > 0,
        },
        "recovery_forecasts": {
            "version": c("version") >= 1,
            "recovery_cents": non_negative("recovery_cents"),
            "cost_cents": non_negative("cost_cents"),
            "months_to_recovery": c("months_to_recovery").between(0, 120),
            "revision_order": c("revision_order") >= 1,
        },
    }
    return rules[table]


def any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(n).isNull() for n in columns])


def all_true(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds)


#: A column that raw tables may have: the file a row comes from.
SOURCE_FILE = "source_file"


def distinct_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows of a raw table with the number of raw copies of each, and their ``files`` if these are known."""
    if SOURCE_FILE not in raw.columns:
        return raw.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_file = raw.groupBy(*spec.columns, F.col(SOURCE_FILE).alias("file_name")).agg(F.count(F.lit(1)).alias("n"))
    files = F.collect_list(F.struct("file_name", F.col("n").alias("copies")))
    return per_file.groupBy(*spec.columns).agg(F.sum("n").alias("copies"), files.alias("files"))


def _with_reason(rows: DataFrame, spec: TableSpec, reason: Column) -> DataFrame:
    files = [c for c in rows.columns if c == "files"]
    return rows.select(*spec.columns, *files, "copies", reason.alias("reason"))


def _first_reason(*cases: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in cases:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _null_or_domain(spec: TableSpec, reporting_day: int) -> tuple[Column, Column]:
    nulls = any_null(spec.columns)
    domain_ok = all_true(list(domain_rules(spec.name, reporting_day).values()))
    return nulls, ~domain_ok


class Landing:
    """Classification of the raw credit tables and the valid landing rows.

    Frames are built lazily; nothing runs until an action.
    """

    def __init__(self, raw: dict[str, DataFrame], params: ExposureParams = ExposureParams()):
        self.raw = raw
        self.params = params
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # -- classification -------------------------------------------------
    def classified(self, table: str) -> DataFrame:
        """Distinct raw rows with ``copies`` and ``reason`` (null when valid)."""
        builders = {
            "borrowers": self._classify_borrowers,
            "credit_accounts": self._classify_accounts,
            "collateral_assets": self._classify_assets,
            "collateral_links": self._classify_links,
            "recovery_forecasts": self._classify_recoveries,
        }
        return self._memo("classified:" + table, builders[table])

    def _classify_borrowers(self) -> DataFrame:
        spec = BORROWERS
        d = distinct_rows(self.raw[spec.name], spec)
        variants = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
        nulls, bad_domain = _null_or_domain(spec, self.params.reporting_day)
        return d.withColumn(
            "reason", _first_reason((nulls, "null"), (bad_domain, "domain"), (variants > 1, "conflict"))
        )

    def _classify_accounts(self) -> DataFrame:
        spec = CREDIT_ACCOUNTS
        d = distinct_rows(self.raw[spec.name], spec)
        parents = self.valid("borrowers").select("customer_id", F.lit(True).alias("_parent_ok"))
        d = d.join(parents, ["customer_id"], "left")
        variants = F.count(F.lit(1)).over(Window.partitionBy("account_id"))
        nulls, bad_domain = _null_or_domain(spec, self.params.reporting_day)
        reason = _first_reason(
            (nulls, "null"),
            (bad_domain, "domain"),
            (F.col("_parent_ok").isNull(), "orphan"),
            (variants > 1, "conflict"),
        )
        return d.withColumn("reason", reason).drop("_parent_ok")

    def _classify_assets(self) -> DataFrame:
        spec = COLLATERAL_ASSETS
        d = distinct_rows(self.raw[spec.name], spec)
        variants = F.count(F.lit(1)).over(Window.partitionBy("collateral_id"))
        nulls, bad_domain = _null_or_domain(spec, self.params.reporting_day)
        return d.withColumn(
            "reason", _first_reason((nulls, "null"), (bad_domain, "domain"), (variants > 1, "conflict"))
        )

    def _classify_links(self) -> DataFrame:
        spec = COLLATERAL_LINKS
        d = distinct_rows(self.raw[spec.name], spec)
        accounts = self.valid("credit_accounts").select("account_id", F.col("customer_id").alias("_customer_id"))
        assets = self.valid("collateral_assets").select("collateral_id", F.lit(True).alias("_asset_ok"))
        d = d.join(accounts, "account_id", "left").join(assets, "collateral_id", "left")
        nulls, bad_domain = _null_or_domain(spec, self.params.reporting_day)
        early = _first_reason(
            (nulls, "null"),
            (bad_domain, "domain"),
            (F.col("_customer_id").isNull() | F.col("_asset_ok").isNull(), "orphan"),
        )
        d = d.withColumn("_early", early)
        # Rule 3 looks only at rows that passed rules 1-2.
        pair = Window.partitionBy("account_id", "collateral_id")
        weights = F.count(F.when(F.col("_early").isNull(), F.lit(1))).over(pair)
        d = d.withColumn("_conflict", F.col("_early").isNull() & (weights > 1))
        # Rule 4 looks only at rows that passed rules 1-3.
        asset = Window.partitionBy("collateral_id")
        alive = F.col("_early").isNull() & ~F.col("_conflict")
        lo = F.min(F.when(alive, F.col("_customer_id"))).over(asset)
        hi = F.max(F.when(alive, F.col("_customer_id"))).over(asset)
        d = d.withColumn("_owners_differ", lo != hi)
        reason = (
            F.when(F.col("_early").isNotNull(), F.col("_early"))
            .when(F.col("_conflict"), F.lit("conflict"))
            .when(F.col("_owners_differ"), F.lit("ownership"))
        )
        return _with_reason(d, spec, reason)

    def _classify_recoveries(self) -> DataFrame:
        spec = RECOVERY_FORECASTS
        d = distinct_rows(self.raw[spec.name], spec)
        accounts = self.valid("credit_accounts").select("account_id", F.lit(True).alias("_parent_ok"))
        d = d.join(accounts, ["account_id"], "left")
        nulls, bad_domain = _null_or_domain(spec, self.params.reporting_day)
        early = _first_reason((nulls, "null"), (bad_domain, "domain"), (F.col("_parent_ok").isNull(), "orphan"))
        d = d.withColumn("_early", early)
        event = Window.partitionBy("recovery_event_id")
        kept_account = F.when(F.col("_early").isNull(), F.col("account_id"))
        differ = F.min(kept_account).over(event) != F.max(kept_account).over(event)
        reason = F.when(F.col("_early").isNotNull(), F.col("_early")).when(differ, F.lit("ownership"))
        return _with_reason(d, spec, reason)

    # -- valid rows ------------------------------------------------------
    # The valid tables are built on a shorter path than the row-level
    # classification: one aggregation per key detects exact repeats and
    # conflicting re-sends at once (the smallest and largest full row of a
    # key are equal exactly when all its rows are copies of one row).  The
    # result equals the classified rows without a reason.
    def _single_row_per_key(self, spec: TableSpec) -> DataFrame:
        row = F.struct(*[F.col(c) for c in spec.columns])
        per_key = self.raw[spec.name].groupBy(*spec.key).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
        single = per_key.filter(F.col("lo") == F.col("hi")).select("lo.*")
        nulls, bad_domain = _null_or_domain(spec, self.params.reporting_day)
        return single.filter(~nulls & ~bad_domain)

    def _row_checked(self, spec: TableSpec) -> DataFrame:
        nulls, bad_domain = _null_or_domain(spec, self.params.reporting_day)
        return self.raw[spec.name].select(*spec.columns).filter(~nulls & ~bad_domain)

    def row_checked(self, table: str) -> DataFrame:
        """Raw rows of ``table`` that pass the null and domain rules (no cross-row rules)."""
        return self._row_checked({t.name: t for t in CREDIT_TABLES}[table])

    def row_rejects(self, table: str) -> DataFrame:
        """Raw rows of ``table`` that break a null or domain rule, with that first reason."""
        spec = {t.name: t for t in CREDIT_TABLES}[table]
        nulls, bad_domain = _null_or_domain(spec, self.params.reporting_day)
        reason = _first_reason((nulls, "null"), (bad_domain, "domain"))
        return self.raw[table].withColumn("reason", reason).filter(F.col("reason").isNotNull())

    def accounts_with_borrower(self) -> DataFrame:
        """Valid accounts joined with their valid borrower's attributes (one join)."""

        def build():
            accounts = self._single_row_per_key(CREDIT_ACCOUNTS)
            borrowers = self.valid("borrowers").select("customer_id", "segment", "country", "rating", "pd_bps")
            return accounts.join(borrowers, ["customer_id"], "inner")

        return self._memo("accounts_with_borrower", build)

    def _valid_links(self) -> DataFrame:
        links = self._row_checked(COLLATERAL_LINKS)
        pairs = links.groupBy("account_id", "collateral_id").agg(
            F.min("allocation_weight").alias("lo"), F.max("allocation_weight").alias("hi")
        )
        owners = self.valid("credit_accounts").select("account_id", "customer_id")
        assets = self.valid("collateral_assets").select("collateral_id")
        pairs = pairs.join(owners, "account_id").join(assets, "collateral_id", "left_semi")
        pairs = pairs.filter(F.col("lo") == F.col("hi"))
        asset = Window.partitionBy("collateral_id")
        one_owner = F.min("customer_id").over(asset) == F.max("customer_id").over(asset)
        return pairs.withColumn("_one_owner", one_owner).filter(F.col("_one_owner")).select(
            "account_id", "collateral_id", F.col("lo").alias("allocation_weight")
        )

    def recovery_candidates(self) -> DataFrame:
        """Row-checked recovery rows reduced to the best row per (event, account), with the account's rate.

        Repeats and superseded versions collapse in a partial aggregation
        before the join with the valid accounts.
        """

        def build():
            from riskfold.operators.exposure import ranked_recovery

            rows = self._row_checked(RECOVERY_FORECASTS)
            per_pair = rows.groupBy("recovery_event_id", "account_id").agg(F.max(ranked_recovery()).alias("best"))
            rates = self.valid("credit_accounts").select("account_id", "discount_bps")
            return per_pair.join(rates, ["account_id"], "inner")

        return self._memo("recovery_candidates", build)

    def _valid_recoveries(self) -> DataFrame:
        spec = RECOVERY_FORECASTS
        rows = self._row_checked(spec).distinct()
        accounts = self.valid("credit_accounts").select("account_id")
        kept = rows.join(accounts, ["account_id"], "left_semi")
        event = Window.partitionBy("recovery_event_id")
        one_account = F.min("account_id").over(event) == F.max("account_id").over(event)
        return kept.withColumn("_one_account", one_account).filter(F.col("_one_account")).select(*spec.columns)

    def valid(self, table: str) -> DataFrame:
        """One row per valid distinct input row, columns unchanged."""
        builders = {
            "borrowers": lambda: self._single_row_per_key(BORROWERS),
            "credit_accounts": lambda: self.accounts_with_borrower().select(*CREDIT_ACCOUNTS.columns),
            "collateral_assets": lambda: self._single_row_per_key(COLLATERAL_ASSETS),
            "collateral_links": self._valid_links,
            "recovery_forecasts": self._valid_recoveries,
        }
        return self._memo("valid:" + table, builders[table])

    def valid_from_classified(self, table: str) -> DataFrame:
        """The valid rows as the row-level classification sees them (used to cross-check ``valid``)."""
        spec = {t.name: t for t in CREDIT_TABLES}[table]
        return self.classified(table).filter(F.col("reason").isNull()).select(*spec.columns)

    def quarantine(self, table: str) -> DataFrame:
        """Rejected distinct rows with their reason and number of raw copies.

        Repeats of valid rows appear once with reason ``repeat`` and
        ``copies`` = raw copies minus the one loaded.
        """
        spec = {t.name: t for t in CREDIT_TABLES}[table]
        c = self.classified(table)
        rejected = c.filter(F.col("reason").isNotNull())
        repeats = c.filter(F.col("reason").isNull() & (F.col("copies") > 1)).select(
            *spec.columns, (F.col("copies") - 1).alias("copies"), F.lit("repeat").alias("reason")
        )
        return (
            rejected.select(*spec.columns, "copies", "reason")
            .unionByName(repeats)
            .withColumn("table_name", F.lit(table))
        )

    def reconciliation(self, table: str) -> DataFrame:
        """rows_read, rows_loaded, rows_quarantined of one table, one row."""
        c = self.classified(table)
        return c.agg(
            F.sum("copies").cast("bigint").alias("rows_read"),
            F.count(F.when(F.col("reason").isNull(), F.lit(1))).cast("bigint").alias("rows_loaded"),
        ).select(
            F.lit(table).alias("table_name"),
            F.coalesce("rows_read", F.lit(0).cast("bigint")).alias("rows_read"),
            "rows_loaded",
            (F.coalesce("rows_read", F.lit(0).cast("bigint")) - F.col("rows_loaded")).alias("rows_quarantined"),
        )

    def reason_counts(self, table: str) -> DataFrame:
        """Rejected raw rows per first failed reason, repeats included."""
        return (
            self.quarantine(table)
            .groupBy("table_name", "reason")
            .agg(F.sum("copies").cast("bigint").alias("rejected_rows"))
            .filter(F.col("rejected_rows") > 0)
        )


def landing_reconciliation(landing: Landing) -> DataFrame:
    frames = [landing.reconciliation(t.name) for t in CREDIT_TABLES]
    return reduce(DataFrame.unionByName, frames)


def quarantine_summary(landing: Landing) -> DataFrame:
    frames = [landing.reason_counts(t.name) for t in CREDIT_TABLES]
    return reduce(DataFrame.unionByName, frames)
