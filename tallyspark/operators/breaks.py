"""Months in which a series' level or trend changed for good.

The seasonally adjusted series is cut into segments with a straight line each. Dynamic
programming finds the best cuts for every number of segments, and a penalty per
segment decides how many there are.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.forecast import by_series
from tallyspark.operators.series import seasonal_indices

# Ships this module's code with each task, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Months in a segment, at least.
MIN_SEGMENT = 12
#: Mean squared residuals below this are rounding noise.
NOISE = 1e-4
SCHEMA = "series_id long, segment int, first_month date, last_month date, slope double, jump double"


def _line_errors(x: np.ndarray) -> np.ndarray:
    """Sum of squared residuals of a straight line through x[i..j], for all i and j; infinite for short runs."""
    t = np.arange(len(x)) - (len(x) - 1) / 2
    x = x - np.polyval(np.polyfit(t, x, 1), t)  # keeps the sums small, so that little precision is lost
    sums = [np.concatenate([[0], np.cumsum(v)]) for v in (np.ones_like(t), t, x, t * t, t * x, x * x)]
    n, st, sx, stt, stx, sxx = (s[None, 1:] - s[:-1, None] for s in sums)
    long_enough = n >= MIN_SEGMENT
    n = np.where(long_enough, n, 1)
    spread = np.where(long_enough, stt - st * st / n, 1)
    errors = sxx - sx * sx / n - (stx - st * sx / n) ** 2 / spread
    return np.where(long_enough, np.maximum(errors, 0), np.inf)


def segments(x: np.ndarray) -> list[tuple[int, int]]:
    """First and last positions of the best segments."""
    n, errors = len(x), _line_errors(x)
    best, cuts = [errors[0]], []
    for _ in range(n // MIN_SEGMENT - 1):
        total = np.concatenate([[np.inf], best[-1][:-1]])[:, None] + errors  # the last segment starts at i
        cuts.append(total.argmin(0))
        best.append(total.min(0))
    scores = [n * np.log(max(b[-1] / n, NOISE)) + 3 * k * np.log(n) for k, b in enumerate(best, 1)]
    found, last = [], n - 1
    for k in range(int(np.argmin(scores)), 0, -1):
        first = int(cuts[k - 1][last])
        found.append((first, last))
        last = first - 1
    return [(0, last), *reversed(found)]


def trend_breaks(filled: DataFrame, min_months: int = 24) -> DataFrame:
    """Segments of every series with at least ``min_months`` months.

    ``slope`` is the line's change per month. ``jump`` is how far the line starts above
    the previous one continued to that month; null for the first segment.
    """
    season = seasonal_indices(filled, min_months).select("series_id", "calendar_month", "seasonal_index")
    months = filled.withColumn("calendar_month", F.month("month")).join(season, ["series_id", "calendar_month"])
    adjusted = months.select("series_id", "month", (F.col("total_sales") - F.col("seasonal_index")).alias("x"))

    def cut(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("month", ignore_index=True)
        x, rows, before = own["x"].to_numpy(), [], None
        for number, (first, last) in enumerate(segments(x), 1):
            slope, start = np.polyfit(np.arange(last - first + 1), x[first : last + 1], 1)
            jump = None if before is None else start - (before[1] + before[0] * (first - before[2]))
            rows.append((own["series_id"][0], number, own["month"][first], own["month"][last], slope, jump))
            before = slope, start, first
        return pd.DataFrame(rows, columns=["series_id", "segment", "first_month", "last_month", "slope", "jump"])

    return by_series(adjusted).groupBy("series_id").applyInPandas(cut, SCHEMA)
