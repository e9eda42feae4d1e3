"""Intermediate tables in shared storage, and a size-bounded filter ahead of large joins."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir

#: Distinct values a filter may hold. It is broadcast, so this bounds its size: 8 bytes each.
SLOTS = 1 << 18


def stored(df: DataFrame) -> DataFrame:
    """Write a frame to the session's shared checkpoint folder and read it back.

    This cuts the lineage: work done so far isn't repeated when an executor is
    lost or when several later steps read the frame. The files stay until the
    folder is cleared.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def safe_names(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The frame with columns own_0, own_1, ... and each column's new name.

    Whatever the columns were called, they can't clash with those that a step adds.
    """
    names = {c: f"own_{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def partitions(spark: SparkSession) -> int:
    """Shuffle partitions of the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slot(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS))


def slots_of(df: DataFrame, *columns: Column | str) -> DataFrame:
    """The slots in which a frame has a row: at most SLOTS, whatever its size."""
    return df.select(slot(*columns).alias("_slot")).distinct()


def in_slots(df: DataFrame, slots: DataFrame, *columns: Column | str, how: str = "left_semi") -> DataFrame:
    """Rows that may have a partner, found without moving them.

    Drops most rows without a partner ahead of a join that would shuffle them,
    and none that has one. ``how="left_anti"`` gives the rest, which surely have
    none.
    """
    return df.join(F.broadcast(slots.withColumnRenamed("_slot", "_held")), slot(*columns) == F.col("_held"), how)
