"""Summary tables and dashboard figures derived from the sales fact table.

All inputs are fact rows with the columns of :data:`tallyspark.schemas.FACT`
(``loaded_at`` where noted).  Rows loaded twice count twice: these are the
warehouse's own definitions, not deduplicated views.

Every grouping here is a plain hash aggregate: Spark computes partial sums
per input split and shuffles only one partial row per group and split, so a
hot order or a hot month never concentrates raw rows on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HIGH_VALUE_THRESHOLD = 200.0
PROFITABLE, LOSS = "Profitable", "Loss"


def _year(d: Column) -> Column:
    return F.year(d).cast("long")


def _month(d: Column) -> Column:
    return F.month(d).cast("long")


def _period_measures() -> list[Column]:
    return [
        F.round(F.sum("Sales"), 2).alias("total_sales"),
        F.round(F.sum("Profit"), 2).alias("total_profit"),
        F.sum("Quantity").cast("long").alias("total_quantity"),
        F.round(F.avg("Profit_Margin"), 4).alias("avg_profit_margin"),
    ]


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Sales, profit, quantity and mean row margin per order year and month.

    Sums are rounded to 2 places, the margin (a plain mean of row margins,
    not total profit over total sales) to 4.  Rows without an order date
    form one period with null year and month, ordered first.
    """
    d = F.col("Order_Date")
    return (
        fact.groupBy(_year(d).alias("year"), _month(d).alias("month"))
        .agg(*_period_measures())
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def yearly_sales(fact: DataFrame) -> DataFrame:
    """The four measures of :func:`monthly_sales` per order year, from the rows."""
    return (
        fact.groupBy(_year(F.col("Order_Date")).alias("year"))
        .agg(*_period_measures())
        .orderBy(F.col("year").asc_nulls_first())
    )


def monthly_forecast_input(fact: DataFrame) -> DataFrame:
    """Unrounded total sales per calendar month, keyed by the month's first day.

    Months without rows are absent; rows without an order date form one row
    with a null month, ordered first.
    """
    return (
        fact.groupBy(F.trunc("Order_Date", "month").alias("month"))
        .agg(F.sum("Sales").alias("total_sales"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def profit_status(profit: Column) -> Column:
    """``Profitable`` when profit is above 0, otherwise ``Loss`` (zero is a loss)."""
    return F.when(profit > 0, F.lit(PROFITABLE)).otherwise(F.lit(LOSS))


def profit_analysis(fact: DataFrame) -> DataFrame:
    """Every fact row labelled Profitable or Loss."""
    return fact.select(
        "Order_ID", "Order_Date", "Sales", "Profit", "Profit_Margin",
        profit_status(F.col("Profit")).alias("profit_status"),
    )


def high_value_orders(fact: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Fact lines with Sales strictly above ``threshold``, no limit. They aren't sorted, as readers of the stored table sort."""
    return fact.filter(F.col("Sales") > threshold).select("Order_ID", "Order_Date", "Sales", "Profit", "Quantity")


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row of headline figures: sales, profit, orders, rows, mean margin."""
    return fact.agg(
        F.round(F.sum("Sales"), 2).alias("total_sales"),
        F.round(F.sum("Profit"), 2).alias("total_profit"),
        F.count_distinct("Order_ID").alias("total_orders"),
        F.count(F.lit(1)).alias("total_rows"),
        F.round(F.avg("Profit_Margin"), 4).alias("avg_profit_margin"),
    )


def monthly_trends(monthly: DataFrame) -> DataFrame:
    """Sales, profit and quantity of :func:`monthly_sales` on one date axis."""
    return (
        monthly.filter(F.col("year").isNotNull())
        .select(
            F.make_date("year", "month", F.lit(1)).alias("month_start"),
            "total_sales", "total_profit", "total_quantity",
        )
        .orderBy("month_start")
    )


def profit_vs_loss(fact: DataFrame) -> DataFrame:
    """Rows, sales and profit per profit label (2-place sums)."""
    return fact.groupBy(profit_status(F.col("Profit")).alias("profit_status")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.round(F.sum("Sales"), 2).alias("total_sales"),
        F.round(F.sum("Profit"), 2).alias("total_profit"),
    )


def profit_status_monthly(fact: DataFrame) -> DataFrame:
    """Rows, sales and profit per order month and profit label."""
    d = F.col("Order_Date")
    return fact.groupBy(
        _year(d).alias("year"), _month(d).alias("month"),
        profit_status(F.col("Profit")).alias("profit_status"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.round(F.sum("Sales"), 2).alias("total_sales"),
        F.round(F.sum("Profit"), 2).alias("total_profit"),
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """Per order id: lines, rounded sales and profit, quantity, earliest date."""
    return fact.groupBy("Order_ID").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.round(F.sum("Sales"), 2).alias("total_sales"),
        F.round(F.sum("Profit"), 2).alias("total_profit"),
        F.sum("Quantity").cast("long").alias("total_quantity"),
        F.min("Order_Date").alias("order_date"),
    )


def monthly_order_counts(fact: DataFrame) -> DataFrame:
    """Distinct order ids and rows per order month (null dates form a period)."""
    d = F.col("Order_Date")
    return fact.groupBy(_year(d).alias("year"), _month(d).alias("month")).agg(
        F.count_distinct("Order_ID").alias("n_orders"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_distinct_orders_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per order month, exact row count.

    The sketch is merged from per-split partial sketches of fixed size, so
    the cost does not grow with the number of distinct orders.  Below about
    a thousand values HLL++ counts exactly (sparse encoding); ``rsd`` 1%
    keeps the estimate well within 5% at any size.
    """
    d = F.col("Order_Date")
    return fact.groupBy(_year(d).alias("year"), _month(d).alias("month")).agg(
        F.approx_count_distinct("Order_ID", rsd).alias("n_orders_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def margin_histogram(fact: DataFrame) -> DataFrame:
    """Row counts of profit margins in bins a tenth wide, with their share."""
    bins = fact.groupBy(F.floor(F.col("Profit_Margin") * 10).cast("long").alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    total = fact.select(F.count(F.lit(1))).scalar()
    return bins.select(
        "bin",
        (F.col("bin") / 10.0).alias("bin_low"),
        "n_rows",
        (F.col("n_rows") / total).alias("share"),
    )


def _month_totals(fact: DataFrame, *measures: Column) -> DataFrame:
    dated = fact.filter(F.col("Order_Date").isNotNull())
    d = F.col("Order_Date")
    return dated.groupBy(_year(d).alias("year"), _month(d).alias("month")).agg(*measures)


def lowest_margin_months(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` order months with the lowest mean row margin, earliest on ties."""
    months = _month_totals(
        fact,
        F.avg("Profit_Margin").alias("avg_profit_margin"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    # A bounded top-n per split, then ranks over at most n rows.
    lowest = months.orderBy("avg_profit_margin", "year", "month").limit(n)
    w = Window.orderBy("avg_profit_margin", "year", "month")
    return lowest.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "year", "month", "avg_profit_margin", "n_rows",
    )


def monthly_yoy_growth(fact: DataFrame) -> DataFrame:
    """Sales per order month against the same month a year earlier."""
    months = _month_totals(fact, F.sum("Sales").alias("total_sales"))
    prev = months.select(
        (F.col("year") + 1).alias("year"), "month", F.col("total_sales").alias("prev_year_sales")
    )
    joined = months.join(prev, ["year", "month"], "left")
    return joined.select(
        "year", "month", "total_sales", "prev_year_sales",
        F.when(F.col("prev_year_sales") != 0, F.col("total_sales") / F.col("prev_year_sales") - 1)
        .alias("yoy_growth"),
    )


def yearly_growth(fact: DataFrame) -> DataFrame:
    """Sales and profit per order year with growth over the year before."""
    dated = fact.filter(F.col("Order_Date").isNotNull())
    years = dated.groupBy(_year(F.col("Order_Date")).alias("year")).agg(
        F.sum("Sales").alias("total_sales"), F.sum("Profit").alias("total_profit")
    )
    prev = years.select((F.col("year") + 1).alias("year"), F.col("total_sales").alias("prev_year_sales"))
    return years.join(prev, "year", "left").select(
        "year", "total_sales", "total_profit", "prev_year_sales",
        F.when(F.col("prev_year_sales") != 0, F.col("total_sales") / F.col("prev_year_sales") - 1)
        .alias("sales_growth"),
    )


def ytd_sales(fact: DataFrame) -> DataFrame:
    """Month and year-to-date sales and profit per order month."""
    months = _month_totals(
        fact, F.sum("Sales").alias("month_sales"), F.sum("Profit").alias("month_profit")
    )
    # Windows run over the per-month table (at most 12 rows per year).
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "year", "month", "month_sales", "month_profit",
        F.sum("month_sales").over(w).alias("ytd_sales"),
        F.sum("month_profit").over(w).alias("ytd_profit"),
    )


def monthly_moving_average(fact: DataFrame, months_back: int = 3) -> DataFrame:
    """Trailing ``months_back``-month mean of monthly sales; empty months count 0.

    Each month's total is also credited to the following months of its
    window (a small fan-out of the per-month table), so gaps in the calendar
    need no filled rows.
    """
    dated = fact.filter(F.col("Order_Date").isNotNull())
    months = dated.groupBy(F.trunc("Order_Date", "month").alias("month_start")).agg(
        F.sum("Sales").alias("total_sales")
    )
    spread = months.select(
        F.explode(
            F.transform(F.sequence(F.lit(0), F.lit(months_back - 1)),
                        lambda k: F.add_months("month_start", k))
        ).alias("month_start"),
        "total_sales",
    )
    window_sum = spread.groupBy("month_start").agg(F.sum("total_sales").alias("window_sales"))
    return months.join(window_sum, "month_start").select(
        "month_start", "total_sales", (F.col("window_sales") / months_back).alias("ma3_sales")
    )


def ship_lag_summary(fact: DataFrame) -> DataFrame:
    """Days from order to shipment per order month, and how often shipping comes first."""
    lag = F.datediff("Ship_Date", "Order_Date")
    return _month_totals(
        fact,
        F.count(F.lit(1)).alias("n_rows"),
        F.count(lag).alias("n_shipped"),
        F.avg(lag).alias("avg_lag_days"),
        F.min(lag).cast("int").alias("min_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(lag < 0).cast("long").alias("n_ship_before_order"),
    )


def top_sales_lines(fact: DataFrame, k: int = 100,
                    threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """High-value lines whose Sales is at least the k-th largest, ties included.

    No row-level sort: the k-th largest value comes from a bounded top-k
    (each split keeps its own ``k`` largest, merged once), then a filter
    keeps the rows at or above it.  Those rows hold at most ``k`` distinct
    Sales values, so their ranks are computed on that small table and
    broadcast back; ``rank`` is 1 plus the number of qualifying rows with a
    strictly larger Sales.
    """
    high = fact.filter(F.col("Sales") > threshold)
    cutoff = (
        high.select("Sales").orderBy(F.col("Sales").desc()).limit(k)
        .agg(F.min("Sales")).scalar()
    )
    qualifying = high.filter(F.col("Sales") >= cutoff)
    values = qualifying.groupBy("Sales").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.col("Sales").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.select(
        "Sales", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return qualifying.join(F.broadcast(ranked), "Sales").select(
        "rank", "Order_ID", "Order_Date", "Sales", "Profit", "Quantity",
    )


def high_value_revenue_share(fact: DataFrame,
                             threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Share of revenue and profit from lines with Sales above ``threshold``."""
    high = F.col("Sales") > threshold
    agg = fact.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(high).cast("long").alias("n_high_value"),
        F.sum("Sales").alias("total_sales"),
        F.sum("Profit").alias("total_profit"),
        F.coalesce(F.sum(F.when(high, F.col("Sales"))), F.lit(0.0)).alias("high_value_sales"),
        F.coalesce(F.sum(F.when(high, F.col("Profit"))), F.lit(0.0)).alias("high_value_profit"),
    )
    return agg.withColumn(
        "sales_share",
        F.when(F.col("total_sales") != 0, F.col("high_value_sales") / F.col("total_sales")),
    )


def monthly_median_sales(fact: DataFrame) -> DataFrame:
    """Exact median line Sales per order month (null dates form a period).

    ``median`` is an exact percentile; Spark evaluates it per group after a
    partial aggregation of value counts, so repeated values collapse early.
    """
    d = F.col("Order_Date")
    return fact.groupBy(_year(d).alias("year"), _month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.median("Sales").alias("median_sales"),
    )


def monthly_sales_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of line Sales per order month.

    Greenwald-Khanna sketches of bounded size are merged per month; every
    result is an actual Sales value whose rank is within ``1/accuracy`` of n
    of the exact rank.
    """
    d = F.col("Order_Date")
    q = F.percentile_approx("Sales", [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy(_year(d).alias("year"), _month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q")
    ).select(
        "year", "month", "n_rows",
        F.col("_q")[0].alias("p50_sales"),
        F.col("_q")[1].alias("p90_sales"),
        F.col("_q")[2].alias("p99_sales"),
    )


# DuckDB statements of the same results over a ``fact_lines`` view, used to
# check the Spark jobs.  Rounded values add 0.0 so -0.0 compares as 0.0.
MONTHLY_SALES_SQL = """
SELECT CAST(year(Order_Date) AS BIGINT) AS year, CAST(month(Order_Date) AS BIGINT) AS month,
       round(sum(Sales), 2) + 0.0 AS total_sales, round(sum(Profit), 2) + 0.0 AS total_profit,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       round(avg(Profit_Margin), 4) + 0.0 AS avg_profit_margin
FROM fact_lines GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

YEARLY_SALES_SQL = """
SELECT CAST(year(Order_Date) AS BIGINT) AS year,
       round(sum(Sales), 2) + 0.0 AS total_sales, round(sum(Profit), 2) + 0.0 AS total_profit,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       round(avg(Profit_Margin), 4) + 0.0 AS avg_profit_margin
FROM fact_lines GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_FORECAST_INPUT_SQL = """
SELECT CAST(date_trunc('month', Order_Date) AS DATE) AS month, sum(Sales) AS total_sales
FROM fact_lines GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

PROFIT_ANALYSIS_SQL = """
SELECT Order_ID, Order_Date, Sales, Profit, Profit_Margin,
       CASE WHEN Profit > 0 THEN 'Profitable' ELSE 'Loss' END AS profit_status
FROM fact_lines
"""

HIGH_VALUE_ORDERS_SQL = """
SELECT Order_ID, Order_Date, Sales, Profit, Quantity FROM fact_lines
WHERE Sales > 200 ORDER BY Sales DESC
"""

KPI_SUMMARY_SQL = """
SELECT round(sum(Sales), 2) + 0.0 AS total_sales, round(sum(Profit), 2) + 0.0 AS total_profit,
       count(DISTINCT Order_ID) AS total_orders, count(*) AS total_rows,
       round(avg(Profit_Margin), 4) + 0.0 AS avg_profit_margin
FROM fact_lines
"""

MONTHLY_TRENDS_SQL = f"""
SELECT make_date(CAST(year AS INT), CAST(month AS INT), 1) AS month_start,
       total_sales, total_profit, total_quantity
FROM ({MONTHLY_SALES_SQL}) WHERE year IS NOT NULL ORDER BY 1
"""

PROFIT_VS_LOSS_SQL = """
SELECT CASE WHEN Profit > 0 THEN 'Profitable' ELSE 'Loss' END AS profit_status, count(*) AS n_rows,
       round(sum(Sales), 2) + 0.0 AS total_sales, round(sum(Profit), 2) + 0.0 AS total_profit
FROM fact_lines GROUP BY 1
"""

PROFIT_STATUS_MONTHLY_SQL = """
SELECT CAST(year(Order_Date) AS BIGINT) AS year, CAST(month(Order_Date) AS BIGINT) AS month,
       CASE WHEN Profit > 0 THEN 'Profitable' ELSE 'Loss' END AS profit_status, count(*) AS n_rows,
       round(sum(Sales), 2) + 0.0 AS total_sales, round(sum(Profit), 2) + 0.0 AS total_profit
FROM fact_lines GROUP BY 1, 2, 3
"""

ORDER_TOTALS_SQL = """
SELECT Order_ID, count(*) AS n_lines, round(sum(Sales), 2) + 0.0 AS total_sales,
       round(sum(Profit), 2) + 0.0 AS total_profit, CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       min(Order_Date) AS order_date
FROM fact_lines GROUP BY 1
"""

MONTHLY_ORDER_COUNTS_SQL = """
SELECT CAST(year(Order_Date) AS BIGINT) AS year, CAST(month(Order_Date) AS BIGINT) AS month,
       count(DISTINCT Order_ID) AS n_orders, count(*) AS n_rows
FROM fact_lines GROUP BY 1, 2
"""

MARGIN_HISTOGRAM_SQL = """
SELECT CAST(floor(Profit_Margin * 10) AS BIGINT) AS bin, floor(Profit_Margin * 10) / 10.0 AS bin_low,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM fact_lines) AS share
FROM fact_lines GROUP BY 1, 2
"""

_DATED_MONTHS = """
SELECT CAST(year(Order_Date) AS BIGINT) AS year, CAST(month(Order_Date) AS BIGINT) AS month,
       sum(Sales) AS total_sales, sum(Profit) AS total_profit,
       avg(Profit_Margin) AS avg_profit_margin, count(*) AS n_rows
FROM fact_lines WHERE Order_Date IS NOT NULL GROUP BY 1, 2
"""

LOWEST_MARGIN_MONTHS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_profit_margin, year, month) AS INT) AS rank,
         year, month, avg_profit_margin, n_rows
  FROM ({_DATED_MONTHS})) WHERE rank <= 5
"""

MONTHLY_YOY_GROWTH_SQL = f"""
WITH m AS ({_DATED_MONTHS})
SELECT m.year, m.month, m.total_sales, p.total_sales AS prev_year_sales,
       CASE WHEN p.total_sales <> 0 THEN m.total_sales / p.total_sales - 1 END AS yoy_growth
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
"""

YEARLY_GROWTH_SQL = """
WITH y AS (SELECT CAST(year(Order_Date) AS BIGINT) AS year, sum(Sales) AS total_sales,
                  sum(Profit) AS total_profit
           FROM fact_lines WHERE Order_Date IS NOT NULL GROUP BY 1)
SELECT y.year, y.total_sales, y.total_profit, p.total_sales AS prev_year_sales,
       CASE WHEN p.total_sales <> 0 THEN y.total_sales / p.total_sales - 1 END AS sales_growth
FROM y LEFT JOIN y p ON p.year = y.year - 1
"""

YTD_SALES_SQL = f"""
SELECT year, month, total_sales AS month_sales, total_profit AS month_profit,
       sum(total_sales) OVER (PARTITION BY year ORDER BY month) AS ytd_sales,
       sum(total_profit) OVER (PARTITION BY year ORDER BY month) AS ytd_profit
FROM ({_DATED_MONTHS})
"""

MONTHLY_MOVING_AVERAGE_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', Order_Date) AS DATE) AS month_start, sum(Sales) AS s
           FROM fact_lines WHERE Order_Date IS NOT NULL GROUP BY 1)
SELECT m.month_start, m.s AS total_sales,
       (m.s + coalesce(m1.s, 0) + coalesce(m2.s, 0)) / 3 AS ma3_sales
FROM m
LEFT JOIN m m1 ON m1.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
LEFT JOIN m m2 ON m2.month_start = CAST(m.month_start - INTERVAL 2 MONTH AS DATE)
"""

SHIP_LAG_SUMMARY_SQL = """
SELECT CAST(year(Order_Date) AS BIGINT) AS year, CAST(month(Order_Date) AS BIGINT) AS month,
       count(*) AS n_rows, count(Ship_Date - Order_Date) AS n_shipped,
       avg(Ship_Date - Order_Date) AS avg_lag_days,
       CAST(min(Ship_Date - Order_Date) AS INT) AS min_lag_days,
       CAST(max(Ship_Date - Order_Date) AS INT) AS max_lag_days,
       count(*) FILTER (WHERE Ship_Date < Order_Date) AS n_ship_before_order
FROM fact_lines WHERE Order_Date IS NOT NULL GROUP BY 1, 2
"""

TOP_SALES_LINES_SQL = """
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY Sales DESC) AS INT) AS rank,
         Order_ID, Order_Date, Sales, Profit, Quantity
  FROM fact_lines WHERE Sales > 200) WHERE rank <= 100
"""

HIGH_VALUE_REVENUE_SHARE_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE Sales > 200) AS n_high_value,
       sum(Sales) AS total_sales, sum(Profit) AS total_profit,
       coalesce(sum(Sales) FILTER (WHERE Sales > 200), 0.0) AS high_value_sales,
       coalesce(sum(Profit) FILTER (WHERE Sales > 200), 0.0) AS high_value_profit,
       CASE WHEN sum(Sales) <> 0
            THEN coalesce(sum(Sales) FILTER (WHERE Sales > 200), 0.0) / sum(Sales) END AS sales_share
FROM fact_lines
"""

MONTHLY_MEDIAN_SALES_SQL = """
SELECT CAST(year(Order_Date) AS BIGINT) AS year, CAST(month(Order_Date) AS BIGINT) AS month,
       count(*) AS n_rows, median(Sales) AS median_sales
FROM fact_lines GROUP BY 1, 2
"""
