"""Monthly store series: regularise, profile, total and decompose them.

Input rows are ``(series_id, month, total_sales)`` as reported: months may
be missing, reported in several parts, repeated, off the first of the
month, or null.  :func:`fill_series_gaps` turns them into one value per
series and calendar month, which every forecast starts from.

Per-series work is expressed as joins, aggregates and windows partitioned by
``series_id``.  After the first aggregation a series holds at most one row
per calendar month of its span, so no window partition grows with the
number of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_index(month: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by 1."""
    return F.year(month) * 12 + F.month(month) - 1


def index_month(index: Column) -> Column:
    """First day of the month with :func:`month_index` ``index``."""
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def reported_months(series: DataFrame) -> DataFrame:
    """Valid reported values summed per series and calendar month.

    Rows with a null month or total are left out and exact repeats count
    once; the remaining parts of a month add up to its total.
    """
    valid = series.filter(F.col("month").isNotNull() & F.col("total_sales").isNotNull())
    return (
        valid.select("series_id", "month", "total_sales").distinct()
        .groupBy("series_id", F.trunc("month", "month").alias("month"))
        .agg(F.sum("total_sales").alias("total_sales"))
    )


def fill_series_gaps(series: DataFrame) -> DataFrame:
    """One value per series and calendar month from its first to its last month.

    Reported months keep their summed value (``is_filled`` false); a month
    without rows gets the straight-line value between the nearest reported
    months before and after it, by month count (``is_filled`` true).
    """
    reported = reported_months(series).withColumn("t", month_index(F.col("month")))
    spans = reported.groupBy("series_id").agg(F.min("t").alias("t0"), F.max("t").alias("t1"))
    calendar = spans.select(
        "series_id", F.explode(F.sequence("t0", "t1")).alias("t")
    )
    return interpolated(calendar.join(reported.select("series_id", "t", "total_sales"), ["series_id", "t"], "left"))


def interpolated(months: DataFrame) -> DataFrame:
    """Fill null totals of consecutive months ``t`` by the straight line between the nearest known ones.

    Before the first and after the last known month its value is repeated.
    """
    known_t = F.when(F.col("total_sales").isNotNull(), F.col("t"))
    before = Window.partitionBy("series_id").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("series_id").orderBy("t").rowsBetween(0, Window.unboundedFollowing)
    framed = months.select(
        "series_id", "t", "total_sales",
        F.last(known_t, ignorenulls=True).over(before).alias("t_prev"),
        F.last("total_sales", ignorenulls=True).over(before).alias("v_prev"),
        F.first(known_t, ignorenulls=True).over(after).alias("t_next"),
        F.first("total_sales", ignorenulls=True).over(after).alias("v_next"),
    )
    weight = F.try_divide(F.col("t") - F.col("t_prev"), F.col("t_next") - F.col("t_prev"))
    between = F.col("v_prev") + (F.col("v_next") - F.col("v_prev")) * weight
    return framed.select(
        "series_id",
        index_month(F.col("t")).alias("month"),
        F.coalesce("total_sales", between, "v_prev", "v_next").alias("total_sales"),
        F.col("total_sales").isNull().alias("is_filled"),
    )


def series_profile(series: DataFrame) -> DataFrame:
    """Per series: rows, nulls, repeats, span, distinct months and gaps."""
    valid = F.col("month").isNotNull() & F.col("total_sales").isNotNull()
    first_of = F.trunc("month", "month")
    counts = series.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("month").isNull()).cast("long").alias("n_null_month"),
        F.count_if(F.col("total_sales").isNull()).cast("long").alias("n_null_total"),
        F.min(F.when(valid, first_of)).alias("first_month"),
        F.max(F.when(valid, first_of)).alias("last_month"),
        F.count_distinct(F.when(valid, first_of)).alias("n_months"),
    )
    repeats = (
        series.groupBy("series_id", "month", "total_sales").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("series_id").agg(F.sum(F.col("n") - 1).cast("long").alias("n_repeated"))
    )
    span = month_index(F.col("last_month")) - month_index(F.col("first_month")) + 1
    return counts.join(repeats, "series_id").select(
        "series_id", "n_rows", "n_null_month", "n_null_total", "n_repeated",
        "first_month", "last_month", "n_months",
        F.coalesce(span - F.col("n_months"), F.lit(0)).cast("long").alias("n_missing"),
    )


def series_portfolio_totals(filled: DataFrame) -> DataFrame:
    """Per month: series with a value, how many were filled, and their total."""
    return filled.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.count_if(F.col("is_filled")).cast("long").alias("n_filled"),
        F.sum("total_sales").alias("total_sales"),
    )


def centred_trend(x: Column) -> Column:
    """Centred 2x12 moving average of a regularised series.

    ``trend(t) = (x(t-6)/2 + x(t-5) + ... + x(t+5) + x(t+6)/2) / 12``; null
    for months without six months on each side.
    """
    w = Window.partitionBy("series_id").orderBy("month")
    trend = (F.sum(x).over(w.rowsBetween(-6, 6)) - (F.lag(x, 6).over(w) + F.lead(x, 6).over(w)) / 2) / 12
    has_both = F.lag(x, 6).over(w).isNotNull() & F.lead(x, 6).over(w).isNotNull()
    return F.when(has_both, trend)


def detrended(filled: DataFrame, value: str = "total_sales") -> DataFrame:
    """``x`` and ``d``, its distance from :func:`centred_trend`."""
    x = F.col(value)
    return filled.select("series_id", "month", x.alias("x"), (x - centred_trend(x)).alias("d"))


def seasonal_indices(filled: DataFrame, min_months: int = 24) -> DataFrame:
    """Additive seasonal index per series and calendar month, summing to zero.

    Only series with at least ``min_months`` months.  ``raw(m)`` is the mean
    detrended value of calendar month ``m``; the index subtracts the mean of
    the twelve raw values.
    """
    lengths = filled.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    long_enough = filled.join(lengths.filter(F.col("n") >= min_months).select("series_id"), "series_id")
    d = detrended(long_enough)
    raw = d.filter(F.col("d").isNotNull()).groupBy(
        "series_id", F.month("month").alias("calendar_month")
    ).agg(F.avg("d").alias("raw"), F.count(F.lit(1)).cast("int").alias("n_values"))
    per_series = Window.partitionBy("series_id")
    return raw.select(
        "series_id", F.col("calendar_month").cast("int").alias("calendar_month"),
        (F.col("raw") - F.avg("raw").over(per_series)).alias("seasonal_index"),
        "n_values",
    )


# DuckDB statements of the same results over a ``monthly_series`` view.
def series_anomalies(filled: DataFrame, threshold: float = 3.0, min_months: int = 24) -> DataFrame:
    """Compare every reported month with its series' trend and season.

    ``expected_sales`` is the trend plus the seasonal index. A month is an
    anomaly if it departs from that by more than ``threshold`` times the
    series' root mean square departure, and by more than a cent, so that
    rounding noise in a steady series raises no alert.
    """
    season = seasonal_indices(filled, min_months).select("series_id", "calendar_month", "seasonal_index")
    months = filled.withColumn("trend", centred_trend(F.col("total_sales"))).filter(
        F.col("trend").isNotNull() & ~F.col("is_filled")
    ).withColumn("calendar_month", F.month("month"))
    expected = months.join(season, ["series_id", "calendar_month"]).withColumn(
        "expected_sales", F.col("trend") + F.col("seasonal_index")
    )
    off = F.col("total_sales") - F.col("expected_sales")
    spread = F.sqrt(F.avg(off * off).over(Window.partitionBy("series_id")))
    return expected.select(
        "series_id", "month", "total_sales", "trend", "expected_sales",
        ((F.abs(off) > threshold * spread) & (F.abs(off) > 0.01)).alias("is_anomaly"),
    )


FILL_SERIES_GAPS_SQL = """
WITH v AS (SELECT DISTINCT series_id, month, total_sales FROM monthly_series
           WHERE month IS NOT NULL AND total_sales IS NOT NULL),
r AS (SELECT series_id, CAST(date_trunc('month', month) AS DATE) AS month,
             sum(total_sales) AS total_sales FROM v GROUP BY 1, 2),
s AS (SELECT series_id, min(month) AS m0, max(month) AS m1 FROM r GROUP BY 1),
c AS (SELECT series_id, CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month
      FROM s),
j AS (SELECT c.series_id, c.month, r.total_sales,
             year(c.month) * 12 + month(c.month) AS t
      FROM c LEFT JOIN r ON r.series_id = c.series_id AND r.month = c.month),
w AS (SELECT *,
        last_value(CASE WHEN total_sales IS NOT NULL THEN t END IGNORE NULLS) OVER b AS tp,
        last_value(total_sales IGNORE NULLS) OVER b AS vp,
        first_value(CASE WHEN total_sales IS NOT NULL THEN t END IGNORE NULLS) OVER a AS tn,
        first_value(total_sales IGNORE NULLS) OVER a AS vn
      FROM j
      WINDOW b AS (PARTITION BY series_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             a AS (PARTITION BY series_id ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT series_id, month,
       CASE WHEN total_sales IS NULL THEN vp + (vn - vp) * (t - tp) / (tn - tp)
            ELSE total_sales END AS total_sales,
       total_sales IS NULL AS is_filled
FROM w
"""

SERIES_PROFILE_SQL = """
WITH f AS (SELECT *, CASE WHEN month IS NOT NULL AND total_sales IS NOT NULL
                          THEN CAST(date_trunc('month', month) AS DATE) END AS vm
           FROM monthly_series),
rep AS (SELECT series_id, sum(n - 1) AS n_repeated FROM
          (SELECT series_id, month, total_sales, count(*) AS n FROM monthly_series GROUP BY ALL)
        GROUP BY 1),
agg AS (SELECT series_id, count(*) AS n_rows, count(*) FILTER (WHERE month IS NULL) AS n_null_month,
               count(*) FILTER (WHERE total_sales IS NULL) AS n_null_total,
               min(vm) AS first_month, max(vm) AS last_month, count(DISTINCT vm) AS n_months
        FROM f GROUP BY 1)
SELECT agg.series_id, n_rows, n_null_month, n_null_total, CAST(n_repeated AS BIGINT) AS n_repeated,
       first_month, last_month, n_months,
       CAST(coalesce((year(last_month) * 12 + month(last_month))
                     - (year(first_month) * 12 + month(first_month)) + 1 - n_months, 0) AS BIGINT)
         AS n_missing
FROM agg JOIN rep USING (series_id)
"""

SERIES_PORTFOLIO_TOTALS_SQL = f"""
SELECT month, count(*) AS n_series, count(*) FILTER (WHERE is_filled) AS n_filled,
       sum(total_sales) AS total_sales
FROM ({FILL_SERIES_GAPS_SQL}) GROUP BY 1
"""

SEASONAL_INDICES_SQL = f"""
WITH f AS ({FILL_SERIES_GAPS_SQL}),
n AS (SELECT series_id FROM f GROUP BY 1 HAVING count(*) >= 24),
d AS (SELECT f.series_id, f.month,
             CASE WHEN lag(total_sales, 6) OVER w IS NOT NULL AND lead(total_sales, 6) OVER w IS NOT NULL
                  THEN total_sales - (sum(total_sales) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
                       - (lag(total_sales, 6) OVER w + lead(total_sales, 6) OVER w) / 2) / 12 END AS d
      FROM f JOIN n USING (series_id)
      WINDOW w AS (PARTITION BY f.series_id ORDER BY f.month)),
raw AS (SELECT series_id, CAST(month(month) AS INT) AS calendar_month, avg(d) AS raw,
               CAST(count(*) AS INT) AS n_values
        FROM d WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT series_id, calendar_month, raw - avg(raw) OVER (PARTITION BY series_id) AS seasonal_index,
       n_values
FROM raw
"""

SERIES_ANOMALIES_SQL = f"""
WITH f AS ({FILL_SERIES_GAPS_SQL}),
s AS ({SEASONAL_INDICES_SQL}),
t AS (SELECT *, CASE WHEN lag(total_sales, 6) OVER w IS NOT NULL AND lead(total_sales, 6) OVER w IS NOT NULL
                THEN (sum(total_sales) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
                      - (lag(total_sales, 6) OVER w + lead(total_sales, 6) OVER w) / 2) / 12 END AS trend
      FROM f WINDOW w AS (PARTITION BY series_id ORDER BY month)),
e AS (SELECT t.series_id, t.month, total_sales, trend, trend + seasonal_index AS expected_sales
      FROM t JOIN s ON s.series_id = t.series_id AND s.calendar_month = month(t.month)
      WHERE trend IS NOT NULL AND NOT is_filled)
SELECT *, abs(total_sales - expected_sales) > greatest(0.01,
          3 * sqrt(avg((total_sales - expected_sales) ** 2) OVER (PARTITION BY series_id))) AS is_anomaly
FROM e
"""
