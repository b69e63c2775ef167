"""Batch-by-batch and streaming consumers end with the rows of the whole-table queries."""

from __future__ import annotations

import tempfile
from pyspark.sql import functions as F

from riskfold import jobs
from riskfold.sources.tables import read_table


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_refresh_equals_customer_exposure(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    assert _same(jobs.exposure_incremental_refresh(spark, base), jobs.customer_exposure(spark, base))


def _write_in_two_parts(df, column):
    cut = df.select(F.percentile_approx(F.unix_micros(column), 0.5).alias("m")).first()["m"]
    early = df.filter(F.unix_micros(column) <= cut)
    late = df.filter((F.unix_micros(column) > cut) | F.col(column).isNull())
    return early, late
