"""Reports on export fields that the fact table doesn't keep: categories, regions and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ingest import classify_lines, fact_rows, field
from tallyspark.schemas import FACT_COLUMNS, RAW_FIELDS

ARRIVAL = ("landed_at", "file_name", "line_no")


def latest_rows(lines: DataFrame, *fields: str) -> DataFrame:
    """Loaded rows with the named raw fields, one per ``Row_ID``: the one that landed last.

    Resent and restated lines so count once. The choice is an aggregate that
    combines before the shuffle, so an id repeated very often is no bottleneck.
    """
    raw = [field(RAW_FIELDS.index(name)).alias(name) for name in fields]
    rows = fact_rows(classify_lines(lines), *ARRIVAL, *raw)
    last = rows.groupBy("Row_ID").agg(F.max(F.struct(*ARRIVAL, *FACT_COLUMNS[1:], *fields)).alias("last"))
    finite = [~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("Sales", "Profit")]
    return last.select("Row_ID", "last.*").withColumn("is_finite", finite[0] & finite[1])


def category_profit(lines: DataFrame) -> DataFrame:
    """Sales, profit and loss-making lines per category, sub-category and region, with subtotals.

    Subtotals have null in the columns they sum over. Lines whose Sales or
    Profit isn't finite only count in ``n_lines`` and ``n_not_finite``.
    """
    by = ["category", "sub_category", "region"]
    finite = F.col("is_finite")
    parts = latest_rows(lines, *by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~finite).alias("n_not_finite"),
        F.sum(F.when(finite, F.col("Sales")).otherwise(0.0)).alias("total_sales"),
        F.sum(F.when(finite, F.col("Profit")).otherwise(0.0)).alias("total_profit"),
        F.count_if(finite & (F.col("Profit") <= 0)).alias("n_loss"),
    )
    return parts.rollup(*by).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_not_finite").alias("n_not_finite"),
        F.round(F.sum("total_sales"), 2).alias("total_sales"), F.round(F.sum("total_profit"), 2).alias("total_profit"),
        F.sum("n_loss").alias("n_loss"),
    )


def customer_profile(lines: DataFrame) -> DataFrame:
    """Who each customer is, when they ordered, and what their orders brought in.

    Name and segment come from the line that landed last. Sums leave out lines
    whose Sales or Profit isn't finite.
    """
    who = ["customer_name", "segment"]
    finite = F.col("is_finite")
    # Orders first: no task then holds all lines of a customer with very many.
    orders = latest_rows(lines, "customer_id", *who).groupBy("customer_id", "Order_ID").agg(
        F.max(F.struct(*ARRIVAL, *who)).alias("last"),
        F.min("Order_Date").alias("first_order"), F.max("Order_Date").alias("last_order"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(finite, F.col("Sales")).otherwise(0.0)).alias("total_sales"),
        F.sum(F.when(finite, F.col("Profit")).otherwise(0.0)).alias("total_profit"),
    )
    return orders.groupBy("customer_id").agg(
        F.max("last").alias("last"), F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
        F.count(F.lit(1)).alias("n_orders"), F.sum("n_lines").alias("n_lines"),
        F.round(F.sum("total_sales"), 2).alias("total_sales"), F.round(F.sum("total_profit"), 2).alias("total_profit"),
    ).select("customer_id", *[F.col(f"last.{c}").alias(c) for c in who],
             "first_order", "last_order", "n_orders", "n_lines", "total_sales", "total_profit")
