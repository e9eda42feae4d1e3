"""Order rows so that files can be skipped by either of two columns.

Rows sorted by day alone put every order id into every file's range, and the other way
round. Here the rows are cut into equal slices by the first column and each slice into
equal files by the second, so a value of either is found in few files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, order: list[str], stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``rank``, from 0, and ``n``, the number of rows, by ``order`` over all partitions.

    ``stored`` writes a frame and reads it back, which fixes how rows are dealt. Only
    one row per partition is sorted in one place.
    """
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = stored(dealt.withColumn("_at", F.monotonically_increasing_id()))
    parts = dealt.groupBy(F.shiftright("_at", 33).alias("_part")).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    earlier, every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    parts = parts.select("_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(every).alias("n"))
    ranked = dealt.withColumn("_part", F.shiftright("_at", 33)).join(parts, "_part")
    return ranked.withColumn("rank", F.col("_before") + F.col("_at") - F.col("_first")).drop("_part", "_first", "_before", "_at")


def with_file(df: DataFrame, first: str, second: str, files: int, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``file_no`` from 1 to ``files``: each file has a share of both columns' ranges and equally many rows.

    Nulls come first. Equal values are told apart by a hash of the row, so that a very
    common value is spread over files. ``files`` is best a square number.
    """
    slices = max(1, round(files**0.5))
    rows = df.withColumn("_tie", F.xxhash64(*df.columns))
    rows = with_rank(rows, [first, "_tie"], stored)
    rows = rows.withColumn("_slice", F.floor(F.col("rank") * slices / F.col("n"))).drop("rank", "n")
    rows = with_rank(rows, ["_slice", second, "_tie"], stored)
    return rows.select(*df.columns, (F.floor(F.col("rank") * files / F.col("n")) + 1).cast("int").alias("file_no"))
