"""Job parameters shared by the exposure, profile and history jobs."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Reporting day of the inputs: days since 1970-01-01 (2026-11-30).
DEFAULT_REPORTING_DAY = 20787
# Annual discount rate applied to collateral realization, in basis points.
DEFAULT_COLLATERAL_RATE_BPS = 500
# Rows that arrived at or after this instant are unknown at the reporting cutoff.
DEFAULT_CUTOFF = _dt.datetime(2026, 12, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# The four phases a run executes, in order.
REQUIRED_PHASES = ("CP1_ACCOUNT_EAD", "CP2_ACCOUNT_COLLATERAL", "CP3_ACCOUNT_LGD", "FINAL_CTAS")

# Declared landing tables a final exposure query is expected to scan (canonical names).
DEFAULT_EXPECTED_SOURCES = (
    "RISK_DB.LANDING.BORROWER_SNAPSHOT",
    "RISK_DB.LANDING.LOAN_BOOK",
    "RISK_DB.LANDING.PLEDGED_ASSETS",
    "RISK_DB.LANDING.PLEDGE_LINKS",
    "RISK_DB.LANDING.WORKOUT_CASHFLOWS",
)


@dataclass(frozen=True)
class ExposureParams:
    """Parameters of one exposure run."""

    reporting_day: int = DEFAULT_REPORTING_DAY
    collateral_rate_bps: int = DEFAULT_COLLATERAL_RATE_BPS
    expected_accounts_per_customer: int = 3

    def __post_init__(self) -> None:
        if not 0 <= self.collateral_rate_bps <= 100_000:
            raise ValueError("collateral_rate_bps out of range")
        if self.expected_accounts_per_customer < 1:
            raise ValueError("expected_accounts_per_customer must be positive")


@dataclass(frozen=True)
class ProfileParams:
    """Parameters of the profile and lineage jobs."""

    expected_sources: tuple[str, ...] = field(default=DEFAULT_EXPECTED_SOURCES)
    top_operators: int = 7
    upstream_max_depth: int = 5
