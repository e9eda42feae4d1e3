"""Which customers come back, and which products go together, from the export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.profiles import latest_rows
from tallyspark.operators.series import month_index


def customer_retention(lines: DataFrame) -> DataFrame:
    """For each month's new customers, how many order in each later month.

    Customers are first reduced to the months in which they order, so one with very
    many lines is no bottleneck.
    """
    month = F.trunc("Order_Date", "month").alias("month")
    active = latest_rows(lines, "customer_id").filter((F.col("customer_id") != "") & F.col("Order_Date").isNotNull()).select("customer_id", month).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    since = (month_index(F.col("month")) - month_index(F.col("cohort_month"))).cast("int")
    counts = cohorts.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("n_active"))
    sizes = counts.filter("months_since = 0").select("cohort_month", F.col("n_active").alias("n_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "n_customers", "n_active", (F.col("n_active") / F.col("n_customers")).alias("retention")
    )


def order_products(lines: DataFrame) -> DataFrame:
    """The distinct products of each order, without blank ids."""
    rows = latest_rows(lines, "product_id").select("Order_ID", "product_id")
    return rows.filter((F.col("Order_ID") != "") & (F.col("product_id") != "")).distinct()


def products_bought_together(baskets: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders (2 or more) hold, and their lift over chance.

    ``baskets`` is the stored result of :func:`order_products`. The pairs of the largest
    order aren't built, as it may hold thousands of products: a pair that counts is
    also in another order, and is looked up in the largest one.
    """
    if min_orders < 2:
        raise ValueError("min_orders must be 2 or more")
    products = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    largest = baskets.groupBy("Order_ID").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "Order_ID").limit(1).select("Order_ID")
    common = baskets.join(products.filter(F.col("n") >= min_orders).select("product_id"), "product_id", "left_semi")
    inside = common.join(largest, "Order_ID", "left_semi").select("product_id")
    rest = common.join(largest, "Order_ID", "left_anti")
    pairs = rest.withColumnRenamed("product_id", "product_a").join(rest.withColumnRenamed("product_id", "product_b"), "Order_ID").filter("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("n"))
    for side in "ab":
        held = inside.select(F.col("product_id").alias(f"product_{side}"), F.lit(1).alias(f"in_{side}"))
        pairs = pairs.join(held, f"product_{side}", "left").join(products.toDF(f"product_{side}", f"n_orders_{side}"), f"product_{side}")
    n_orders = F.col("n") + F.coalesce(F.col("in_a") * F.col("in_b"), F.lit(0))
    total = baskets.select(F.count_distinct("Order_ID")).scalar()
    lift = F.col("n_orders").cast("double") * total / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))
    return pairs.withColumn("n_orders", n_orders).filter(F.col("n_orders") >= min_orders).select(
        "product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b", lift.alias("lift")
    )
