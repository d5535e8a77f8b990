"""Spark session settings and the shared work folder.

All jobs assume the session time zone is UTC: timestamps in the logs are
instants and every day, month and window boundary is a UTC boundary unless a
tenant zone is applied explicitly.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from
# measured shuffle sizes (so broadcast happens only behind a size check),
# splits skewed join partitions and coalesces small ones.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Joins of the close log with the few reserved devices and hours get a
    # runtime Bloom filter from the small side, so non-matching closes are
    # dropped before the shuffle once the log is large.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}

# Settings that only take effect when the session starts: checkpoint files of
# DataFrames that are no longer referenced are removed by Spark itself, and no
# web UI is served unless asked for through ``extra``.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_SETTINGS, **SESSION_SETTINGS}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the runtime settings on an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It must name storage that all executors share.  Only a session that runs
    in one process may do without: it gets a fresh temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = current.get() if current.isDefined() else None
    if not value:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        value = tempfile.mkdtemp(prefix="fleetlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    Used where an expensive input feeds several branches of a plan: it is
    computed once, survives the loss of executors, and the lineage is cut.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
