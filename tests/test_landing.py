"""Strict landing with quarantine."""

from __future__ import annotations

from credit_rows import DAY, credit_tables

from riskfold.operators.landing import Landing, quarantine_summary
from riskfold.params import ExposureParams


def _landing(spark):
    rows = {
        "borrowers": [
            (1, "RETAIL", "SE", 3, 200, DAY),
            (1, "RETAIL", "SE", 3, 200, DAY),  # exact repeat: loaded once
            (2, "SME", "DE", 5, 150, DAY),
            (2, "SME", "DE", 6, 150, DAY),  # conflicting re-send: both rejected
            (3, "BANK", "SE", 3, 200, DAY),  # segment outside its domain
            (4, None, "SE", 3, 200, DAY),  # missing value
        ],
        "credit_accounts": [
            (10, 1, "TERM", 1, 1, 100, DAY),
            (11, 2, "TERM", 1, 1, 100, DAY),  # borrower rejected: orphan
        ],
    }
    return Landing(credit_tables(spark, **rows), ExposureParams())


def test_valid_rows_and_reasons(spark):
    landing = _landing(spark)
    assert [r["customer_id"] for r in landing.valid("borrowers").collect()] == [1]
    assert [r["account_id"] for r in landing.valid("credit_accounts").collect()] == [10]
    reasons = {(r["table_name"], r["reason"]): r["rejected_rows"] for r in quarantine_summary(landing).collect()}
    assert reasons[("borrowers", "conflict")] == 2
    assert reasons[("borrowers", "domain")] == 1
    assert reasons[("borrowers", "null")] == 1
    assert reasons[("borrowers", "repeat")] == 1
    assert reasons[("credit_accounts", "orphan")] == 1


def test_short_path_equals_row_classification(spark, data_dir):
    from riskfold.sources.tables import CREDIT_TABLES, read_credit_tables

    landing = Landing(read_credit_tables(spark, f"{data_dir}/sf0.001"), ExposureParams())
    for spec in CREDIT_TABLES:
        a = landing.valid(spec.name).select(*spec.columns)
        b = landing.valid_from_classified(spec.name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, spec.name
