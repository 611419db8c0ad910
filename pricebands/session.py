"""Session settings and the shared work folder.

Jobs write their tables under a shared folder that every executor can reach.
That folder is read from the session (``pricebands.work.dir``, else the
cluster's ``spark.checkpoint.dir``). Only a local-mode session with neither
set gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: UTC everywhere, adaptive execution with
# skew splitting (one shop holds a large share of all offers) and runtime
# broadcast of join sides whose measured size is small.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # A field that occurs twice in a message counts with its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "pricebands",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to a live session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write into, as configured on the session."""
    root = spark.conf.get("pricebands.work.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared work folder: set spark.checkpoint.dir or pricebands.work.dir")
        # A single-machine session with nothing configured: every task runs
        # on this machine, so a private temporary folder is reachable by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricebands-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the shared work folder."""
    return f"{work_root(spark)}/pricebands/{job}/{uuid.uuid4().hex}"
