"""Prediction intervals sized by past forecast errors.

Every series is forecast again from many earlier months. The errors at each step, in
units of the series' usual change at that time, are pooled over all series, and their
quantile gives the width of the intervals. They then hold the wanted share of actual
months, whether or not errors follow a normal distribution.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.forecast import by_series

# Ships this module's code with each task, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Months that the first of the earlier forecasts may use.
FIRST_ORIGIN = 13


def _forecasts(x: np.ndarray, horizon: int) -> np.ndarray:
    """Two plain forecasts: the last value, and the value a year before plus the year's change."""
    last = np.full(horizon, x[-1])
    if len(x) < 24:
        change = x[-1] - x[-13]
    else:
        change = x[-12:].mean() - x[-24:-12].mean()
    return np.stack([last, x[-12:][np.arange(horizon) % 12] + change])


def _scale(x: np.ndarray) -> float:
    """The usual size of a month's change; at least a cent."""
    return max(float(np.abs(np.diff(x[-25:])).mean()), 0.01)


def forecast_with_errors(x: np.ndarray, horizon: int) -> tuple[np.ndarray, float, np.ndarray]:
    """Forecast a series by the method that did better so far.

    Returns the forecast, the scale of its errors, and the scaled absolute errors of
    that method from every earlier month, one row each; nan where a month isn't known yet.
    """
    origins = range(FIRST_ORIGIN, len(x))
    errors = np.full((len(origins), 2, horizon), np.nan)
    for row, end in enumerate(origins):
        actual = x[end : end + horizon]
        errors[row, :, : len(actual)] = np.abs(_forecasts(x[:end], horizon)[:, : len(actual)] - actual) / _scale(x[:end])
    best = int(np.nanmean(errors, axis=(0, 2)).argmin())
    return _forecasts(x, horizon)[best], _scale(x), errors[:, best]


def calibrated_forecasts(filled: DataFrame, horizon: int = 6, min_months: int = 24) -> DataFrame:
    """Inputs of :func:`with_bounds`: forecasts from all months and from all but the last ``horizon`` ones.

    One row per series, ``is_test`` and step. ``errors`` are the scaled errors made at
    the step from earlier months. Nothing of a test row rests on held-out months.
    """
    schema = "series_id long, is_test boolean, step int, month date, actual double, forecast_value double, scale double, errors array<double>"

    def run(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("month", ignore_index=True)
        x, rows = own["total_sales"].to_numpy(float), []
        if len(x) >= min_months:
            for is_test, known in ((True, x[:-horizon]), (False, x)):
                values, scale, errors = forecast_with_errors(known, horizon)
                last = pd.Timestamp(own["month"][len(known) - 1])
                for h in range(horizon):
                    past = errors[:, h][np.isfinite(errors[:, h])]
                    month = (last + pd.DateOffset(months=h + 1)).date()
                    rows.append((own["series_id"][0], is_test, h + 1, month, x[len(known) + h] if is_test else None, values[h], scale, past))
        return pd.DataFrame(rows, columns=["series_id", "is_test", "step", "month", "actual", "forecast_value", "scale", "errors"])

    return by_series(filled).groupBy("series_id").applyInPandas(run, schema)


def with_bounds(forecasts: DataFrame, level: float = 0.8) -> DataFrame:
    """Add bounds that held the share ``level`` of past months at each step."""
    errors = forecasts.select("is_test", "step", F.explode("errors").alias("error"))
    widths = errors.groupBy("is_test", "step").agg(F.percentile_approx("error", F.lit(level), F.lit(10_000)).alias("width"))
    reach = F.coalesce("width", F.lit(0.0)) * F.col("scale")
    return forecasts.join(widths, ["is_test", "step"], "left").select(  # a dozen widths
        "series_id", "is_test", "step", "month", "actual", "forecast_value",
        (F.col("forecast_value") - reach).alias("lower_bound"), (F.col("forecast_value") + reach).alias("upper_bound"),
    )
