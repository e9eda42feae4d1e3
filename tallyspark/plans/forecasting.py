"""Jobs over store series and the company-wide sales history: regularise,
profile, decompose, fit, store, reload and forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import breaks, calibration, forecast, reconcile, series, state_space, summaries
from tallyspark.plans.reports import load_facts
from tallyspark.schemas import MONTHLY_SERIES
from tallyspark.sources.tables import TableStore, read_source

SERIES_SOURCE = "monthly_series"
MODEL_TABLE = "sales_forecast_model"
RESULTS_TABLE = "sales_forecast_results"
SERIES_MODEL_TABLE = "series_forecast_models"
SERIES_RESULTS_TABLE = "series_forecast_results"
# The company-wide history is one series; it is keyed like the store series.
TOTAL_SERIES_ID = 0


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, SERIES_SOURCE, MONTHLY_SERIES)


def filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.fill_series_gaps(load_series(spark, data_dir))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled_series(spark, data_dir)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_profile(load_series(spark, data_dir))


def series_portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_portfolio_totals(filled_series(spark, data_dir))


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.seasonal_indices(filled_series(spark, data_dir))


def series_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported store months against trend and season, with strong departures marked."""
    return series.series_anomalies(filled_series(spark, data_dir))


def forecast_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.random_walk_forecast(filled_series(spark, data_dir))


def forecast_ar1(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.ar1_forecast(filled_series(spark, data_dir))


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.differencing_orders(filled_series(spark, data_dir))


def forecast_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best ARMA order per series and how many candidates were admissible."""
    filled = filled_series(spark, data_dir)
    best = forecast.choose_best(forecast.candidate_fits(filled))
    return best.select(
        "series_id", "status", "p", "d", "q", "has_constant", "aicc", "sigma2", "n_candidates"
    )


def finite_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regularised series, without reported totals of ``nan`` or infinity."""
    reported = load_series(spark, data_dir)
    return series.fill_series_gaps(reported.withColumn("total_sales", _finite(F.col("total_sales"))))


def series_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of steady level and trend of every store series."""
    return breaks.trend_breaks(finite_series(spark, data_dir))


def forecast_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every current store and the company so that the stores add up to the total, and store the rows."""
    store = TableStore(spark)
    histories = store.replace("reconciled_histories", reconcile.histories(finite_series(spark, data_dir)))
    base = store.replace("reconciled_base_forecasts", reconcile.base_forecasts(histories))
    return store.replace("reconciled_forecasts", reconcile.reconciled(base))


def forecast_calibrated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every store with intervals sized by past errors; store those made from all months.

    Rows with ``is_test`` forecast the last six months from the earlier ones, which shows how often the intervals hold.
    """
    store = TableStore(spark)
    made = store.replace("calibration_errors", calibration.calibrated_forecasts(finite_series(spark, data_dir)))
    both = calibration.with_bounds(made)
    store.replace("calibrated_forecasts", both.filter("not is_test").drop("is_test", "actual"))
    return both


def forecast_with_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every store from its reported months alone; missing months aren't filled in.

    The model rows are stored first, and the forecasts are made from them.
    """
    reported = load_series(spark, data_dir).withColumn("total_sales", _finite(F.col("total_sales")))
    return state_space.forecast_reported(TableStore(spark).replace("reported_month_models", state_space.fit_reported(reported)))


FILLED_SERIES_TABLE = "series_filled"
SEASONAL_TABLE = "series_seasonal_profile"
BACKTEST_MODEL_TABLE = "series_backtest_models"
BACKTEST_TABLE = "series_backtest_scores"


def forecast_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every store series, store the model rows, then store and return forecasts.

    The regularised series and their seasonal profiles are written once as
    tables: the fit reads them several times (adjustment, per-series
    statistics, model rows).
    """
    store = TableStore(spark)
    filled = store.replace(FILLED_SERIES_TABLE, filled_series(spark, data_dir))
    seasonal = store.replace(SEASONAL_TABLE, forecast.seasonal_profile(filled))
    models = store.replace(SERIES_MODEL_TABLE, forecast.fit_models(filled, seasonal=seasonal))
    results = forecast.forecast_from_models(models)
    return store.replace(SERIES_RESULTS_TABLE, results)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark)
    return forecast.backtest(store.replace(FILLED_SERIES_TABLE, filled_series(spark, data_dir)))


def forecast_accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the store forecasts do, per model order and over all series.

    The models are stored: both the forecasts and the orders come from them.
    """
    store = TableStore(spark)
    filled = store.replace(FILLED_SERIES_TABLE, filled_series(spark, data_dir))
    models = store.replace(BACKTEST_MODEL_TABLE, forecast.backtest_models(filled))
    scores = store.replace(BACKTEST_TABLE, forecast.backtest(filled, models=models))
    return forecast.accuracy_summary(scores, models)


def _finite(value: Column) -> Column:
    """The value, or null if it is ``nan`` or infinite."""
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def sales_history(fact: DataFrame) -> DataFrame:
    """Total sales per calendar month from the first to the last month with rows.

    Amounts of ``nan`` or ``inf`` in an export are left out of the sums, so one
    unreadable amount can't spoil its month. See :func:`monthly_history`.
    """
    return monthly_history(summaries.monthly_forecast_input(fact.withColumn("Sales", _finite(F.col("Sales")))))


def monthly_history(monthly: DataFrame) -> DataFrame:
    """The company's history as one series, from monthly totals (``month``, ``total_sales``).

    Months without rows had no sales and count 0. A total that is null or not finite
    is unknown and gets the straight-line value between its neighbours. ``is_filled``
    marks both. Rows without a month are not history.
    """
    t = series.month_index(F.col("month"))
    known = monthly.filter(F.col("month").isNotNull()).select(t.alias("t"), _finite(F.col("total_sales")).alias("known"), F.lit(True).alias("has_rows"))
    calendar = known.agg(F.min("t").alias("t0"), F.max("t").alias("t1")).filter("t0 is not null").select(F.explode(F.sequence("t0", "t1")).alias("t"))
    months = calendar.join(known, "t", "left").select(
        F.lit(TOTAL_SERIES_ID).cast("long").alias("series_id"), "t", "known", F.when(F.col("has_rows"), F.col("known")).otherwise(0.0).alias("total_sales")
    )
    filled = series.interpolated(months).drop("is_filled").fillna(0.0, ["total_sales"])
    unknown = months.select(series.index_month(F.col("t")).alias("month"), F.col("known").isNull().alias("is_filled"))
    return filled.join(unknown, "month").select("series_id", "month", "total_sales", "is_filled")


def fit_sales_model(store: TableStore, history: DataFrame) -> DataFrame:
    """Fit the company-wide model and store it under its fixed name, replacing the last."""
    models = forecast.fit_models(history)
    months_with_rows = history.filter(~F.col("is_filled")).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_months_with_rows")
    )
    model = models.join(months_with_rows, "series_id", "left").withColumn(
        "status",
        F.when(F.coalesce("n_months_with_rows", F.lit(0)) < 3, F.lit("too_short"))
        .otherwise(F.lit("ok")),
    ).drop("n_months_with_rows")
    return store.replace(MODEL_TABLE, model)


def _model_summary(model: DataFrame) -> DataFrame:
    return model.select(
        "status", "first_month", "last_month", "n_obs", "p", "d", "q", "sigma2", "aicc"
    )


def fit_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the fact rows, fit, and store the model."""
    store = TableStore(spark)
    history = sales_history(load_facts(spark, data_dir))
    return _model_summary(fit_sales_model(store, history))


def forecast_sales(store: TableStore) -> DataFrame:
    """Forecast from the stored model and replace the results table in full."""
    model = store.read(MODEL_TABLE).withColumn(
        "status", F.when(F.col("status") == "ok", F.lit("ok")).otherwise(F.col("status"))
    )
    results = forecast.forecast_from_models(model).drop("series_id")
    return store.replace(RESULTS_TABLE, results)


def forecast_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the model of ``data_dir``'s facts, then store and return its forecasts.

    A model stored earlier may belong to other facts, so it isn't used here;
    :func:`forecast_sales` forecasts from the stored model as it is.
    """
    fit_forecast_model(spark, data_dir)
    return forecast_sales(TableStore(spark)).orderBy("step")


def forecast_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast again from the stored model alone and compare with the stored forecast.

    ``is_identical`` is true where the stored forecast has exactly one row for
    the step and that row equals the new one in every column.
    """
    before = forecast_results(spark, data_dir)
    again = forecast.forecast_from_models(TableStore(spark).read(MODEL_TABLE)).select(*before.columns)
    row = F.struct(*before.columns)
    kept = before.groupBy("step").agg(F.count(F.lit(1)).alias("_n"), F.max(row).alias("_before"))
    same = (F.col("_n") == 1) & F.col("_before").eqNullSafe(row)
    return again.join(kept, "step", "left").select(*before.columns, F.coalesce(same, F.lit(False)).alias("is_identical"))


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales history followed by the stored forecast months with bounds."""
    history = summaries.monthly_forecast_input(load_facts(spark, data_dir)).filter(
        F.col("month").isNotNull()
    )
    fc = forecast_results(spark, data_dir)
    past = history.select(
        "month", "total_sales",
        F.lit(None).cast("double").alias("lower_bound"),
        F.lit(None).cast("double").alias("upper_bound"),
        F.lit(False).alias("is_forecast"),
    )
    ahead = fc.select(
        "month", F.col("forecast_value").alias("total_sales"), "lower_bound", "upper_bound",
        F.lit(True).alias("is_forecast"),
    )
    return past.unionByName(ahead).orderBy("month")
