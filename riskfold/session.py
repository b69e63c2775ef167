"""Spark session helpers and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings that every job relies on: UTC session time, ANSI arithmetic
# (overflow raises instead of wrapping) and adaptive execution with skew
# splitting of sort-merge joins, also where that costs one more shuffle.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "riskfold", **conf: str) -> SparkSession:
    """Create or return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of an existing session stay as they are
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, landing tables and outputs of a run live below it so that
    every executor sees them and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for run outputs")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job below the checkpoint root."""
    return f"{checkpoint_root(spark)}/riskfold/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers (once per session).

    Functions that run in workers are pickled by reference to their module. The
    package is zipped on the machine that starts the job, and Spark hands the
    zip to every executor, so nothing depends on where checkpoints are kept.
    """
    sc = spark.sparkContext
    if getattr(sc, "_riskfold_shipped", False):
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="riskfold-")) / "riskfold.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as bundle:
        for module in sorted(package.rglob("*.py")):
            bundle.write(module, module.relative_to(package.parent))
    sc.addPyFile(str(archive))
    sc._riskfold_shipped = True
