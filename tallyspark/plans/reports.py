"""Jobs that rebuild the warehouse's summary tables and dashboard datasets."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import clustering, facts, sketches, summaries
from tallyspark.schemas import FACT_COLUMNS
from tallyspark.schemas import FACT_TABLE as FACT_TABLE_SCHEMA
from tallyspark.sources.tables import TableStore, read_source

FACT_SOURCE = "fact_lines"


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows of ``data_dir``."""
    return read_source(spark, data_dir, FACT_SOURCE, FACT_TABLE_SCHEMA)


def _replace(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return TableStore(spark).replace(name, df)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``monthly_sales`` table in full; return it in period order."""
    table = _replace(spark, "monthly_sales", summaries.monthly_sales(load_facts(spark, data_dir)))
    return table.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``yearly_sales`` table in full; return it in year order."""
    table = _replace(spark, "yearly_sales", summaries.yearly_sales(load_facts(spark, data_dir)))
    return table.orderBy(F.col("year").asc_nulls_first())


def monthly_forecast_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the forecast input table (sales per month) in full."""
    table = _replace(spark, "sales_forecast_data",
                     summaries.monthly_forecast_input(load_facts(spark, data_dir)))
    return table.orderBy(F.col("month").asc_nulls_first())


def profit_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``profit_analysis`` table in full."""
    return _replace(spark, "profit_analysis", summaries.profit_analysis(load_facts(spark, data_dir)))


def high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``high_value_orders`` table in full; return it largest first."""
    table = _replace(spark, "high_value_orders",
                     summaries.high_value_orders(load_facts(spark, data_dir)))
    return table.orderBy(F.col("Sales").desc())


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.kpi_summary(load_facts(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_trends(summaries.monthly_sales(load_facts(spark, data_dir)))


def profit_vs_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.profit_vs_loss(load_facts(spark, data_dir))


def profit_status_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.profit_status_monthly(load_facts(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.order_totals(load_facts(spark, data_dir))


def monthly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_order_counts(load_facts(spark, data_dir))


def approx_distinct_orders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_distinct_orders_monthly(load_facts(spark, data_dir))


def margin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.margin_histogram(load_facts(spark, data_dir))


def lowest_margin_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.lowest_margin_months(load_facts(spark, data_dir))


def monthly_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_yoy_growth(load_facts(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.yearly_growth(load_facts(spark, data_dir))


def ytd_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.ytd_sales(load_facts(spark, data_dir))


def monthly_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_moving_average(load_facts(spark, data_dir))


def ship_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.ship_lag_summary(load_facts(spark, data_dir))


def top_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_sales_lines(load_facts(spark, data_dir))


def high_value_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.high_value_revenue_share(load_facts(spark, data_dir))


def monthly_median_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_median_sales(load_facts(spark, data_dir))


def monthly_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_sales_quantiles(load_facts(spark, data_dir))


def heavy_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.heavy_order_ids(load_facts(spark, data_dir))


def fact_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_quality_report(load_facts(spark, data_dir))


def duplicate_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.duplicate_row_ids(load_facts(spark, data_dir))


def latest_row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.latest_row_versions(load_facts(spark, data_dir))


def dedupe_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the warehouse fact table by ``data_dir``'s fact rows, deduplicated.

    Deduplication is a fixed point, so running it again on the written table
    (:func:`dedupe_fact_table`) changes nothing.
    """
    store = TableStore(spark)
    return store.replace(FACT_TABLE, facts.dedupe_fact_rows(load_facts(spark, data_dir)))


def dedupe_fact_table(store: TableStore) -> DataFrame:
    """Deduplicate the warehouse fact table in place."""
    return store.replace(FACT_TABLE, facts.dedupe_fact_rows(store.read(FACT_TABLE)))


FACT_TABLE = "sales_data"
PARTITIONED_FACT_TABLE = "sales_data_partitioned"


def partitioned_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the fact rows into a table partitioned by order day.

    Rows are first clustered by ``Order_Date`` so each day is written by one
    task as one file instead of one file per input split; null dates get a
    partition of their own.  Writing again replaces the earlier copy.
    """
    fact = load_facts(spark, data_dir).select(*facts.FACT_TABLE_COLUMNS)
    # Rebalance clusters rows by day and lets adaptive execution split a hot
    # day over several tasks and merge small days, instead of one task per
    # hash bucket whatever its size.
    clustered = fact.hint("rebalance", "Order_Date")
    store = TableStore(spark)
    return store.replace(PARTITIONED_FACT_TABLE, clustered, partition_by="Order_Date")


CLUSTERED_FACT_TABLE = "sales_data_clustered"


def clustered_copy(spark: SparkSession, data_dir: str, n_files: int = 64) -> DataFrame:
    """Copy the fact rows into ``n_files`` files that can be skipped by day and by order.

    Returns one row per file with its rows and its smallest and largest day and order.
    Writing again replaces the earlier copy.
    """
    store = TableStore(spark)
    numbers = iter(range(2))
    dealt = lambda df: store.replace(f"{CLUSTERED_FACT_TABLE}_pass_{next(numbers)}", df)
    placed = clustering.with_file(load_facts(spark, data_dir), "Order_Date", "Order_ID", n_files, dealt)
    copy = store.replace(CLUSTERED_FACT_TABLE, placed.repartition(n_files, "file_no").sortWithinPartitions("file_no", "Order_Date", "Order_ID"), partition_by="file_no")
    day, order = F.col("Order_Date"), F.col("Order_ID")
    return copy.groupBy("file_no").agg(
        F.count("*").alias("n_rows"), F.min(day).alias("min_order_date"), F.max(day).alias("max_order_date"),
        F.min(order).alias("min_order_id"), F.max(order).alias("max_order_id"),
    )


DAY_TABLE = "sales_days"


def rolling_30_day_kpis(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Store one summary row per order day and answer the window before each day from them."""
    stored = _replace(spark, DAY_TABLE, sketches.day_summaries(load_facts(spark, data_dir)))
    return sketches.rolling_figures(stored, days).select("day", "n_rows", "total_sales", "n_orders_approx", "p50_sales", "p90_sales")


DEFAULT_RANGE = (date(2017, 11, 1), date(2017, 11, 30))


def lines_in_date_range(spark: SparkSession, data_dir: str,
                        start: date = DEFAULT_RANGE[0], end: date = DEFAULT_RANGE[1]) -> DataFrame:
    """Fact rows ordered between ``start`` and ``end``.

    The date range is pushed down to the scan, which skips all row groups
    outside it. To prune whole day folders, apply
    :func:`~tallyspark.operators.facts.lines_in_date_range` to the table that
    :func:`partitioned_copy` returns.
    """
    return facts.lines_in_date_range(load_facts(spark, data_dir), start, end)


DEFAULT_CUTOFF = datetime(2019, 7, 1)


def incremental_monthly_refresh(spark: SparkSession, data_dir: str,
                                cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Bring the stored monthly summary up to date by recomputing only touched months.

    The summary is first built from the rows loaded before ``cutoff``. The months
    that later rows touch are then recomputed from all their rows, and the other
    months' rows are taken over as they are. The small summary table gets a new
    version each time, so frames that still read an earlier one keep working.
    """
    store, name = TableStore(spark), "monthly_sales_incremental"
    fact = load_facts(spark, data_dir)
    before = store.replace(name, summaries.monthly_sales(fact.filter(F.col("loaded_at") < F.lit(cutoff))))
    refreshed = refresh_months(fact, fact.filter(F.col("loaded_at") >= F.lit(cutoff)))
    return store.replace(name, with_refreshed(before, refreshed))


def with_refreshed(summary: DataFrame, refreshed: DataFrame) -> DataFrame:
    """A monthly summary with some months' rows replaced; the others stay exactly as they are."""
    new = refreshed.select(F.col("year").alias("_year"), F.col("month").alias("_month"))
    same = F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month"))
    return summary.join(new, same, "left_anti").unionByName(refreshed)


def refresh_months(fact: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Monthly summary rows of the months ``new_rows`` touch, from all their rows."""
    d = F.col("Order_Date")
    period = [F.year(d).cast("long").alias("year"), F.month(d).cast("long").alias("month")]
    touched = new_rows.select(*period).distinct()
    keyed = fact.select("*", *period)
    # Touched periods are calendar months: a small table, safe to broadcast.
    cond = (keyed["year"].eqNullSafe(touched["year"])) & (keyed["month"].eqNullSafe(touched["month"]))
    rows = keyed.join(F.broadcast(touched), cond, "left_semi").select(*FACT_COLUMNS)
    return summaries.monthly_sales(rows)
