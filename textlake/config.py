"""Session settings and the shared work folder.

Jobs that write (the lake, checkpoints, models, serving tables) put their
files under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
read from the session.  Each run takes a fresh sub-folder, so runs never
overwrite each other and nothing outside the run's folder is touched; a run that
is to resume an earlier one names that one's folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew
# splitting, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """The folder of a job: ``root`` if given, else a fresh one under the shared folder.

    A job's folder holds its checkpoint, tables and models.  A job that is given
    the same one again goes on where it stopped.
    """
    if root:
        return root.rstrip("/")
    return f"{shared_folder(spark)}/textlake/{job}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app: str = "textlake", extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings (for tests and trials).

    ``checkpoint_dir`` is applied only when the session has none yet.
    """
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None) \
            and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
