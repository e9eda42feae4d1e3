"""Daily summaries that answer questions about any range of days.

Sums of days add up, but distinct orders and quantiles don't. So each day also keeps two
mergeable sketches: a theta sketch of its orders and a KLL sketch of its line values.
Those of a range are merged when it is asked for; fact rows aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes an order sketch keeps, as a power of two. The standard error is below 0.8 %, and 0 up to this many orders.
LOG_ORDERS = 14
#: Size of a value sketch. Ranks are off by about 0.3 % of the rows at most.
VALUES = 1000


def day_summaries(fact: DataFrame) -> DataFrame:
    """One row per order day: rows, finite Sales with their exact sum, and both sketches.

    Rows without an order date are left out.
    """
    finite = F.when(~F.isnan("Sales") & (F.abs("Sales") < float("inf")), F.col("Sales"))
    return fact.filter(F.col("Order_Date").isNotNull()).groupBy(F.col("Order_Date").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.count(finite).alias("n_sales"),
        F.coalesce(F.sum(finite.cast("decimal(38,10)")), F.lit(0)).cast("decimal(38,10)").alias("total_sales"),
        # Sketches skip empty texts, but '' is an order id like others, so ids are hashed first.
        F.theta_sketch_agg(F.xxhash64("Order_ID"), LOG_ORDERS).alias("orders"),
        F.kll_sketch_agg_double(finite, VALUES).alias("sales"),
    )


def range_figures(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows, sales, distinct orders and typical line values of ranges of days.

    ``ranges`` has ``first_day`` and ``last_day``, both included. Ranges without rows
    give none. Quantiles are line values that occur, null if there is no finite one.
    """
    each = ranges.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = each.join(days, "day").groupBy("first_day", "last_day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_sales").alias("n_sales"), F.sum("total_sales").cast("double").alias("total_sales"),
        F.theta_union_agg("orders", LOG_ORDERS).alias("orders"), F.kll_merge_agg_double("sales", VALUES).alias("sales"),
    )
    quantile = lambda q: F.when(F.col("n_sales") > 0, F.kll_sketch_get_quantile_double("sales", F.lit(q)))
    return merged.select(
        "first_day", "last_day", "n_rows", "total_sales", F.theta_sketch_estimate("orders").cast("long").alias("n_orders_approx"),
        quantile(0.5).alias("p50_sales"), quantile(0.9).alias("p90_sales"),
    )


def rolling_figures(days: DataFrame, length: int = 30) -> DataFrame:
    """For every day with rows, the figures of the ``length`` days that end with it."""
    ranges = days.select(F.date_sub("day", length - 1).alias("first_day"), F.col("day").alias("last_day"))
    return range_figures(days, ranges).drop("first_day").withColumnRenamed("last_day", "day")
