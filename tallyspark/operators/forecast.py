"""Monthly sales forecasts with prediction intervals, for one series or many.

Every function takes regularised series ``(series_id, month, total_sales)``
with one row per series and calendar month (see
:func:`tallyspark.operators.series.fill_series_gaps`) and works on all
series at once:

* :func:`random_walk_forecast` and :func:`ar1_forecast` are fixed-order
  models with closed forms, computed entirely with Spark aggregates and
  array expressions.
* :func:`fit_models` chooses the model per series: Spark removes seasonal
  indices where the seasonality is strong, a NumPy helper in
  ``applyInPandas`` chooses the differencing order and fits every ARMA
  candidate of one series, and Spark keeps the best candidate by AICc with
  ``min_by``.  :func:`forecast_from_models` predicts from stored model rows.

Series are independent, so the work is partitioned by ``series_id`` and
scales with the number of series; one series is at most one row per month
of its span.  Each series' result depends only on its own rows.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators import arima
from tallyspark.operators.series import detrended

# Ship the NumPy helpers with the tasks so executors need no installed copy.
cloudpickle.register_pickle_by_value(arima)

HORIZON = 6
CONFIDENCE_LEVEL = 0.8
SEASONAL_STRENGTH = 0.64
SEASONAL_MIN_MONTHS = 24

FORECAST_COLUMNS = (
    "series_id", "month", "step", "forecast_value", "standard_error",
    "confidence_level", "lower_bound", "upper_bound",
)

_DOUBLES = T.ArrayType(T.DoubleType())
CANDIDATE_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("has_constant", T.BooleanType()),
    T.StructField("constant", T.DoubleType()),
    T.StructField("ar", _DOUBLES),
    T.StructField("ma", _DOUBLES),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("aicc", T.DoubleType()),
    T.StructField("last_values", _DOUBLES),
    T.StructField("last_residuals", _DOUBLES),
])

MODEL_COLUMNS = (
    "series_id", "status", "first_month", "last_month", "n_obs", "p", "d", "q",
    "has_constant", "constant", "ar", "ma", "seasonal", "sigma2", "aicc",
    "last_values", "last_residuals",
)


def z_value(level: float) -> float:
    """Two-sided normal quantile of a prediction interval at ``level``, to
    seven decimals as in printed tables (1.2815516 at 0.8)."""
    return round(NormalDist().inv_cdf((1 + level) / 2), 7)


def _steps(horizon: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")


def _with_bounds(df: DataFrame, level: float) -> DataFrame:
    z = z_value(level)
    return df.select(
        *[c for c in df.columns if c not in ("confidence_level", "lower_bound", "upper_bound")],
        F.lit(level).alias("confidence_level"),
        (F.col("forecast_value") - z * F.col("standard_error")).alias("lower_bound"),
        (F.col("forecast_value") + z * F.col("standard_error")).alias("upper_bound"),
    )


def by_series(df: DataFrame) -> DataFrame:
    """Hash-partition rows by series into a fixed number of partitions.

    The per-series fits are compute-heavy but data-light: adaptive execution
    would merge a few thousand series into one partition and run every fit
    in one task.  A repartition with an explicit count is kept as it is, and
    the grouping that follows reuses its partitioning.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism * 2,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, "series_id")


def _series_stats(filled: DataFrame) -> DataFrame:
    return filled.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.max_by("total_sales", "month").alias("last_value"),
    )


def random_walk_forecast(filled: DataFrame, horizon: int = HORIZON,
                         level: float = CONFIDENCE_LEVEL) -> DataFrame:
    """Random walk: forecast the last value, variance grows linearly with step.

    ``sigma2`` is the mean of the squared month-to-month changes; the
    standard error at step h is ``sqrt(sigma2 h)``.  Series with fewer than
    2 months give no rows.
    """
    w = Window.partitionBy("series_id").orderBy("month")
    changes = filled.select(
        "series_id", (F.col("total_sales") - F.lag("total_sales").over(w)).alias("change")
    )
    sigma2 = changes.groupBy("series_id").agg(F.avg(F.col("change") ** 2).alias("sigma2"))
    stats = _series_stats(filled).filter(F.col("n_obs") >= 2).join(sigma2, "series_id")
    rows = stats.select("series_id", "last_month", "last_value", "sigma2", _steps(horizon))
    out = rows.select(
        "series_id",
        F.add_months("last_month", F.col("step")).alias("month"),
        F.col("step").cast("int").alias("step"),
        F.col("last_value").alias("forecast_value"),
        F.sqrt(F.col("sigma2") * F.col("step")).alias("standard_error"),
    )
    return _with_bounds(out, level)


def ar1_forecast(filled: DataFrame, horizon: int = HORIZON,
                 level: float = CONFIDENCE_LEVEL) -> DataFrame:
    """First-order autoregression with constant, fitted by least squares.

    ``c`` and ``phi`` minimise the squared one-step errors over t = 2..n;
    when x1..x(n-1) are all equal, ``phi`` is 0 and ``c`` the mean of
    x2..xn.  ``sigma2`` is the minimum divided by n - 1.  Forecasts follow
    ``f(h) = c + phi f(h-1)`` from the last value, with standard error
    ``sqrt(sigma2 sum_{j<h} phi^(2j))``.  Series with fewer than 3 months
    give no rows.
    """
    w = Window.partitionBy("series_id").orderBy("month")
    pairs = filled.select(
        "series_id", F.col("total_sales").alias("y"), F.lag("total_sales").over(w).alias("z")
    ).filter(F.col("z").isNotNull())
    moments = pairs.groupBy("series_id").agg(
        F.avg("y").alias("my"), F.avg("z").alias("mz"),
        F.covar_pop("z", "y").alias("szy"), F.var_pop("z").alias("szz"),
        F.min("z").alias("zmin"), F.max("z").alias("zmax"),
    )
    flat = F.col("zmax") == F.col("zmin")
    phi = F.when(flat, F.lit(0.0)).otherwise(F.col("szy") / F.col("szz"))
    coef = moments.select(
        "series_id", phi.alias("phi"), (F.col("my") - phi * F.col("mz")).alias("c"),
    )
    sse = pairs.join(coef, "series_id").groupBy("series_id").agg(
        F.sum((F.col("y") - F.col("c") - F.col("phi") * F.col("z")) ** 2).alias("sse"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    stats = _series_stats(filled).filter(F.col("n_obs") >= 3)
    model = stats.join(coef, "series_id").join(sse, "series_id").select(
        "series_id", "last_month", "last_value", "c", "phi",
        (F.col("sse") / F.col("n_pairs")).alias("sigma2"), _steps(horizon),
    )
    path = F.aggregate(
        F.sequence(F.lit(1), F.col("step")), F.col("last_value"),
        lambda acc, _: F.col("c") + F.col("phi") * acc,
    )
    var_sum = F.aggregate(
        F.sequence(F.lit(0), F.col("step") - 1), F.lit(0.0),
        lambda acc, j: acc + F.pow(F.col("phi"), 2 * j),
    )
    out = model.select(
        "series_id",
        F.add_months("last_month", F.col("step")).alias("month"),
        F.col("step").cast("int").alias("step"),
        path.alias("forecast_value"),
        F.sqrt(F.col("sigma2") * var_sum).alias("standard_error"),
        "phi",
    )
    return _with_bounds(out, level).select(*FORECAST_COLUMNS, "phi")


def seasonal_profile(filled: DataFrame, min_months: int = SEASONAL_MIN_MONTHS) -> DataFrame:
    """Per series with enough months: 12 additive indices and seasonal strength.

    Strength is ``max(0, 1 - var(remainder) / var(detrended))`` (Wang, Smith
    and Hyndman, 2006).  Averages run over windows ordered by month, so the
    result does not depend on how rows are partitioned.
    """
    lengths = filled.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    eligible = filled.join(
        lengths.filter(F.col("n") >= min_months).select("series_id"), "series_id"
    )
    d = detrended(eligible).filter(F.col("d").isNotNull()).withColumn(
        "calendar_month", F.month("month")
    )
    by_cm = Window.partitionBy("series_id", "calendar_month").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    raw = d.withColumn("raw", F.avg("d").over(by_cm))
    ordered = Window.partitionBy("series_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Mean of the twelve raw values: each calendar month weighted once.
    raw = raw.withColumn("first_of_cm", F.row_number().over(
        Window.partitionBy("series_id", "calendar_month").orderBy("month")) == 1)
    raw = raw.withColumn(
        "raw_mean",
        F.sum(F.when(F.col("first_of_cm"), F.col("raw"))).over(ordered)
        / F.sum(F.when(F.col("first_of_cm"), F.lit(1))).over(ordered),
    )
    idx = raw.withColumn("index", F.col("raw") - F.col("raw_mean"))
    strength = idx.withColumn("rem", F.col("d") - F.col("index")).withColumn(
        "strength",
        F.greatest(
            F.lit(0.0),
            1 - F.try_divide(F.var_pop("rem").over(ordered), F.var_pop("d").over(ordered)),
        ),
    )
    per_month = strength.filter(F.col("first_of_cm")).select(
        "series_id", "calendar_month", "index", "strength"
    )
    return per_month.groupBy("series_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("calendar_month", "index"))),
            lambda s: s["index"],
        ).alias("indices"),
        F.first("strength").alias("strength"),
    )


def _is_seasonal() -> Column:
    """Whether a profile's season is strong enough to use. Spark ranks NaN above all numbers, so it is ruled out."""
    return (F.col("strength") > SEASONAL_STRENGTH) & ~F.isnan("strength")


def candidate_fits(filled: DataFrame, seasonal: DataFrame | None = None,
                   d: int | None = None, orders=None) -> DataFrame:
    """Every admissible ARMA candidate per series (one row each), on the
    seasonally adjusted values."""
    if seasonal is None:
        seasonal = seasonal_profile(filled)
    strong = seasonal.filter(_is_seasonal()).select("series_id", "indices")
    adjusted = filled.join(strong, "series_id", "left").select(
        "series_id", "month",
        (F.col("total_sales") - F.coalesce(
            F.element_at("indices", F.month("month")), F.lit(0.0))).alias("x"),
    )
    stats = _series_stats(filled).filter(F.col("n_obs") >= 3).select("series_id")
    eligible = adjusted.join(stats, "series_id")

    columns = list(CANDIDATE_SCHEMA.fieldNames())

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return arima.fit_candidates_frame(pdf, d, orders, columns)

    return by_series(eligible).groupBy("series_id").applyInPandas(fit, CANDIDATE_SCHEMA)


def choose_best(candidates: DataFrame) -> DataFrame:
    """The candidate with the smallest AICc per series; ties go to fewer
    parameters, then fewer AR terms, then no constant."""
    rank = F.struct(
        "aicc", (F.col("p") + F.col("q")).alias("pq"), "p", "has_constant"
    )
    fields = [c for c in CANDIDATE_SCHEMA.fieldNames() if c != "series_id"]
    best = candidates.groupBy("series_id").agg(
        F.min_by(F.struct(*fields), rank).alias("m"),
        F.count(F.lit(1)).alias("n_candidates"),
    )
    return best.select("series_id", "m.*", "n_candidates")


def fit_models(filled: DataFrame, d: int | None = None, orders=None,
               seasonal: DataFrame | None = None) -> DataFrame:
    """One model row per series with at least 3 months.

    Series with fewer months get a row with status ``too_short`` and no
    parameters.  The row holds everything needed to forecast later without
    the history: orders, coefficients, seasonal indices, variance and the
    last values and residuals.  ``seasonal`` is a precomputed
    :func:`seasonal_profile` of ``filled`` (computed here when absent).
    """
    if seasonal is None:
        seasonal = seasonal_profile(filled)
    best = choose_best(candidate_fits(filled, seasonal, d, orders))
    stats = _series_stats(filled)
    strong = seasonal.filter(_is_seasonal()).select(
        "series_id", F.col("indices").alias("seasonal")
    )
    models = stats.join(best, "series_id", "left").join(strong, "series_id", "left")
    return models.select(
        "series_id",
        F.coalesce("status", F.lit("too_short")).alias("status"),
        "first_month", "last_month", F.col("n_obs").cast("int").alias("n_obs"),
        "p", "d", "q", "has_constant", "constant", "ar", "ma",
        F.coalesce("seasonal", F.array().cast(_DOUBLES)).alias("seasonal"),
        "sigma2", "aicc", "last_values", "last_residuals",
    )


_PREDICTION_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("forecast_value", T.DoubleType()),
    T.StructField("standard_error", T.DoubleType()),
])


def forecast_from_models(models: DataFrame, horizon: int = HORIZON,
                         level: float = CONFIDENCE_LEVEL) -> DataFrame:
    """``horizon`` rows per usable model: month, forecast, standard error, bounds.

    Prediction runs per model row in ``mapInPandas``; seasonal indices and
    bounds are added back by Spark.
    """
    usable = models.filter(F.col("status").isin("ok", "fallback"))
    cols = ["series_id", "p", "d", "q", "has_constant", "constant", "ar", "ma", "sigma2",
            "last_values", "last_residuals"]

    def predict_batches(batches):
        for pdf in batches:
            out = []
            for m in pdf.to_dict("records"):
                fc, se = arima.predict(m, horizon)
                out.append(pd.DataFrame({
                    "series_id": m["series_id"], "step": np.arange(1, horizon + 1, dtype="int32"),
                    "forecast_value": fc, "standard_error": se,
                }))
            yield pd.concat(out) if out else pd.DataFrame(
                {c: [] for c in _PREDICTION_SCHEMA.fieldNames()})

    pred = by_series(usable.select(*cols)).mapInPandas(predict_batches, _PREDICTION_SCHEMA)
    joined = pred.join(usable.select("series_id", "last_month", "seasonal"), "series_id")
    month = F.add_months("last_month", F.col("step"))
    season = F.when(F.size("seasonal") == 12, F.element_at("seasonal", F.month(month))).otherwise(0.0)
    out = joined.select(
        "series_id", month.alias("month"), "step",
        (F.col("forecast_value") + season).alias("forecast_value"),
        F.greatest(F.col("standard_error"), F.lit(0.0)).alias("standard_error"),
    )
    return _with_bounds(out, level).select(*FORECAST_COLUMNS)


def differencing_orders(filled: DataFrame) -> DataFrame:
    """Per series: the differencing order chosen by repeated KPSS tests."""
    schema = T.StructType([
        T.StructField("series_id", T.LongType()),
        T.StructField("n_obs", T.IntegerType()),
        T.StructField("d", T.IntegerType()),
        T.StructField("kpss_level", T.DoubleType()),
        T.StructField("kpss_diff1", T.DoubleType()),
    ])

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values("month")["total_sales"].to_numpy(dtype=float)
        d, stats = arima.differencing_order(x)
        return pd.DataFrame({
            "series_id": [int(pdf["series_id"].iloc[0])], "n_obs": [len(x)], "d": [d],
            "kpss_level": [stats[0] if stats else None],
            "kpss_diff1": [stats[1] if len(stats) > 1 else None],
        }).astype({"n_obs": "int32", "d": "int32"})

    return by_series(filled).groupBy("series_id").applyInPandas(test, schema)


def _from_end(filled: DataFrame, min_months: int) -> DataFrame:
    """Months of the series that are long enough, counted from the last; ``n`` is the series' length."""
    w = Window.partitionBy("series_id").orderBy(F.col("month").desc())
    lengths = filled.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = filled.withColumn("_from_end", F.row_number().over(w))
    return ranked.join(lengths.filter(F.col("n") >= min_months), "series_id")


def backtest_models(filled: DataFrame, holdout: int = HORIZON, min_months: int = 18) -> DataFrame:
    """Models of each series without its last ``holdout`` months."""
    train = _from_end(filled, min_months).filter(F.col("_from_end") > holdout)
    return fit_models(train.select("series_id", "month", "total_sales", "is_filled"))


def backtest(filled: DataFrame, holdout: int = HORIZON, min_months: int = 18,
             level: float = CONFIDENCE_LEVEL, models: DataFrame | None = None) -> DataFrame:
    """Hold out each series' last ``holdout`` months, forecast them, score.

    ``models`` are those of :func:`backtest_models`, fitted here if not given.

    ``mape`` is the mean absolute percentage error over held-out months with
    a non-zero actual; ``coverage`` the share of held-out actuals inside the
    prediction interval.
    """
    test = _from_end(filled, min_months).filter(F.col("_from_end") <= holdout).select(
        "series_id", "month", "n", F.col("total_sales").alias("actual")
    )
    if models is None:
        models = backtest_models(filled, holdout, min_months)
    fc = forecast_from_models(models, horizon=holdout, level=level)
    scored = test.join(fc, ["series_id", "month"])
    err = F.abs(F.col("actual") - F.col("forecast_value")) / F.abs(F.col("actual"))
    inside = (F.col("actual") >= F.col("lower_bound")) & (F.col("actual") <= F.col("upper_bound"))
    return scored.groupBy("series_id").agg(
        F.avg(F.when(F.col("actual") != 0, err)).alias("mape"),
        F.avg(inside.cast("double")).alias("coverage"),
        F.max("n").alias("n"),
    ).select(
        "series_id", (F.col("n") - holdout).cast("int").alias("n_train"),
        F.lit(holdout).cast("int").alias("n_test"), "mape", "coverage",
    )


def accuracy_summary(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Mean backtest scores per model order, and over all series in a row with a null order."""
    order = ["p", "d", "q"]
    scored = scores.join(models.select("series_id", *[F.col(c).cast("int").alias(c) for c in order]), "series_id")
    means = [F.count(F.lit(1)).alias("n_series"), F.avg("mape").alias("mean_mape"), F.avg("coverage").alias("mean_coverage")]
    total = scored.agg(*means).select(*[F.lit(None).cast("int").alias(c) for c in order], "n_series", "mean_mape", "mean_coverage")
    return scored.groupBy(*order).agg(*means).unionByName(total)


# DuckDB statements of the closed-form forecasts over a ``monthly_series``
# view; 1.2815516 is the two-sided normal quantile of an 80% interval.
def _closed_form_sql() -> tuple[str, str]:
    from tallyspark.operators.series import FILL_SERIES_GAPS_SQL

    steps = "CROSS JOIN (SELECT CAST(unnest(range(1, 7)) AS INT) AS step)"
    rw = f"""
WITH f AS ({FILL_SERIES_GAPS_SQL}),
d AS (SELECT series_id, month, total_sales,
             total_sales - lag(total_sales) OVER (PARTITION BY series_id ORDER BY month) AS ch FROM f),
m AS (SELECT series_id, count(*) AS n, max(month) AS last_month,
             arg_max(total_sales, month) AS xn, avg(ch * ch) AS sigma2 FROM d GROUP BY 1)
SELECT series_id, CAST(last_month + step * INTERVAL 1 MONTH AS DATE) AS month, step,
       xn AS forecast_value, sqrt(sigma2 * step) AS standard_error, 0.8 AS confidence_level,
       xn - 1.2815516 * sqrt(sigma2 * step) AS lower_bound,
       xn + 1.2815516 * sqrt(sigma2 * step) AS upper_bound
FROM m {steps} WHERE n >= 2
"""
    ar1 = f"""
WITH f AS ({FILL_SERIES_GAPS_SQL}),
p AS (SELECT series_id, total_sales AS y,
             lag(total_sales) OVER (PARTITION BY series_id ORDER BY month) AS z FROM f),
k AS (SELECT series_id,
             CASE WHEN max(z) = min(z) THEN 0.0 ELSE covar_pop(y, z) / var_pop(z) END AS phi,
             avg(y) AS my, avg(z) AS mz
      FROM p WHERE z IS NOT NULL GROUP BY 1),
c AS (SELECT series_id, phi, my - phi * mz AS c FROM k),
e AS (SELECT p.series_id, avg(power(y - c.c - c.phi * z, 2)) AS sigma2
      FROM p JOIN c USING (series_id) WHERE z IS NOT NULL GROUP BY 1),
s AS (SELECT series_id, count(*) AS n, max(month) AS last_month, arg_max(total_sales, month) AS xn
      FROM f GROUP BY 1),
h AS (SELECT s.series_id, last_month, xn, c.c, c.phi, e.sigma2, step,
             CASE WHEN c.phi = 1 THEN xn + step * c.c
                  ELSE c.c * (1 - power(c.phi, step)) / (1 - c.phi) + power(c.phi, step) * xn END AS fv,
             CASE WHEN c.phi * c.phi = 1 THEN sqrt(e.sigma2 * step)
                  ELSE sqrt(e.sigma2 * (1 - power(c.phi, 2 * step)) / (1 - c.phi * c.phi)) END AS se
      FROM s JOIN c USING (series_id) JOIN e USING (series_id) {steps} WHERE n >= 3)
SELECT series_id, CAST(last_month + step * INTERVAL 1 MONTH AS DATE) AS month, step,
       fv AS forecast_value, se AS standard_error, 0.8 AS confidence_level,
       fv - 1.2815516 * se AS lower_bound, fv + 1.2815516 * se AS upper_bound, phi
FROM h
"""
    return rw, ar1


FORECAST_RANDOM_WALK_SQL, FORECAST_AR1_SQL = _closed_form_sql()
