"""Session setup and the shared folder where jobs keep their outputs.

Jobs that write tables (bronze, silver, gold, metrics, streaming state) put
them under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting.  Only a local session without that setting
gets a private folder, so tests and laptops run without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a clicktide session uses.  UTC makes dates and hours of event time
# the same on every machine; adaptive execution coalesces small shuffles,
# splits skewed join partitions and turns joins into broadcasts when a side is
# measured small at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "clicktide", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the engine relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    return configured or sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only for a local session.

    On a cluster the folder must be shared by all executors, so an unset
    ``spark.checkpoint.dir`` is an error there rather than a silent local path.
    """
    folder = checkpoint_dir(spark)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster; "
                "clicktide keeps job outputs and checkpoints there"
            )
        folder = tempfile.mkdtemp(prefix="clicktide-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new path for one run of a job, under the shared checkpoint folder; writing creates it."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/clicktide/{name}-{uuid.uuid4().hex}"
