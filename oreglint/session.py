"""Session settings and shared storage locations.

All times in the data are UTC and zone-less, so every job runs with the session
time zone pinned to UTC.  Jobs that write intermediate tables, models or
streaming checkpoints put them under the shared folder named by
``spark.checkpoint.dir``; a local session without that setting gets a private
temporary folder, a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "oreglint", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured the way the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; calendar days and parsed times depend on it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session; only a local session may fall back to a folder of its own.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                f"{_CHECKPOINT_KEY} is not set; a cluster run needs a shared folder")
        root = tempfile.mkdtemp(prefix="oreglint-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared root."""
    return f"{shared_root(spark)}/oreglint/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut ``df``'s lineage with a reliable checkpoint under the shared folder.

    Jobs that run several actions over one expensive input (model fits, folds)
    compute it once; a lost executor re-reads the checkpoint instead of
    recomputing the whole upstream plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
