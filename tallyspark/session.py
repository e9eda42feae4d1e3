"""Session-level settings the jobs rely on: checkpoint and table locations."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.tallyspark.warehouse.dir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting is always used when present.  Only when the session
    has none does this fall back to a folder under the table warehouse, which
    lives on the same shared storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = _join(warehouse_dir(spark), "_checkpoints")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write.

    ``spark.tallyspark.warehouse.dir`` wins; otherwise the tables go in a
    ``retail`` folder under Spark's own ``spark.sql.warehouse.dir``.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "retail")


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint location of the streaming query ``name``."""
    return _join(checkpoint_dir(spark), "streams", name)


@contextmanager
def conf_override(spark: SparkSession, key: str, value: str):
    """Set a SQL setting for the duration of a block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def listing_parallelism(spark: SparkSession):
    """Cap the file-listing job of a many-folder read at the cluster's cores.

    Spark lists a table with more than a few dozen partition folders in a
    separate job with one task per folder; for day-partitioned tables that
    is thousands of tiny tasks.  One task per core lists the same folders.
    """
    cores = spark.sparkContext.defaultParallelism
    return conf_override(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(cores))
