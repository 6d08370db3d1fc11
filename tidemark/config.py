"""Session settings and shared working folders.

Jobs read time as UTC instants and derive dates and hours in UTC, so every
job entry point pins the session time zone.  Folders that a job writes for
its own use (staging for rewrites, streaming checkpoints) live under the
cluster-wide ``spark.checkpoint.dir``; tables that a job produces live under
``spark.sql.warehouse.dir`` unless the caller names a path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


# Session settings for large runs.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (a much-requested city)
# and turns a join into a broadcast only after measuring the smaller side.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
}


def recommended_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_SETTINGS`` to a session builder (a cluster may override them)."""
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run a block with other session settings."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Settings for a step that sorts whole rows of a large table: many small shares, which fit in memory.

    Parquet packs millions of weather rows into one default split, and sorting
    those spills to disk.  Adaptive execution joins shares that turn out small.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1000)
    return settings(spark, {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.shuffle.partitions": str(partitions)})


def use_utc(spark: SparkSession) -> SparkSession:
    """Derive dates and hours in UTC, as the stored table and reports require."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    A cluster must name one, because executors on other hosts see no folder of
    this machine.  A session on this machine alone may leave it out, and then
    works beside its warehouse.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where managed outputs are written."""
    return spark.conf.get(WAREHOUSE_CONF).rstrip("/")


def fresh_path(root: str, name: str) -> str:
    """A new, unused folder name under ``root`` for one run of one job."""
    return f"{root}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new staging folder under the shared checkpoint folder."""
    return fresh_path(checkpoint_root(spark), name)


def output_path(spark: SparkSession, name: str) -> str:
    """A new output folder under the warehouse."""
    return fresh_path(warehouse_root(spark), name)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder of this run when the session's JVM ends.

    For folders that a returned DataFrame still reads.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hpath)
