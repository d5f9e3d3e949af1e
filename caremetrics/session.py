"""Session settings the jobs rely on, and shared scratch locations.

Jobs that need to cut lineage or stage a table write under the cluster's shared
checkpoint folder, named by `spark.checkpoint.dir`.  It is read from the session and never
invented here: on a cluster a machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a deployment should give the session for these jobs.  They are applied by
# `recommended_conf`, not forced by library code.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Target shuffle partitions of about 256 MB after coalescing, and file splits of the
    # same size, so tasks stay well inside executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Spark only merges shuffle partitions, so it starts from many of them.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "10000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove checkpointed intermediate data once the frames that use it are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def configured_builder(app_name: str = "caremetrics", checkpoint_folder: str | None = None):
    """A SparkSession builder with the recommended settings (and a shared checkpoint
    folder when one is given); the caller adds its master and resources."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_folder:
        builder = builder.config("spark.checkpoint.dir", checkpoint_folder)
    return builder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the session a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder (not created here)."""
    return f"{checkpoint_dir(spark).rstrip('/')}/caremetrics-{label}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders that the caller wrote under names from `scratch_path` and needs no more."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for path in map(jvm.org.apache.hadoop.fs.Path, paths):
        path.getFileSystem(conf).delete(path, True)
