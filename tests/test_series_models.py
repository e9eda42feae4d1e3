"""Trend breaks against a search over all cuts, and reconciled forecasts against their definition."""

from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import breaks, calibration
from tallyspark.plans import forecasting
from tests.conftest import DATA_ROOT


def test_cuts_equal_search_over_all(spark):
    rng = np.random.default_rng(2)
    for kind in range(6):
        n = 46
        x = rng.normal(0, 5, n) + 3.0 * np.arange(n)
        x[20:] += 40 * kind
        x[33:] -= 25 * kind

        def error(a, b):
            t = np.arange(b - a)
            return ((x[a:b] - np.polyval(np.polyfit(t, x[a:b], 1), t)) ** 2).sum()

        best = []
        for k in range(1, 4):
            cuts = [c for c in combinations(range(12, n - 11), k - 1) if all(b - a >= 12 for a, b in zip((0, *c), (*c, n)))]
            fits = min((sum(error(a, b) for a, b in zip((0, *c), (*c, n))), c) for c in cuts)
            best.append((n * np.log(max(fits[0] / n, 1e-4)) + 3 * k * np.log(n), (0, *fits[1])))
        assert tuple(a for a, _ in breaks.segments(x)) == min(best)[1]


def test_planted_shift_is_found(spark):
    """A steady made-up store has one segment; one that gains 500 a month from June 2016 has two."""
    season = [10.0 * (m % 12) for m in range(60)]
    rows = [(1, m, 1000 + 2.0 * m + season[m]) for m in range(60)] + [(2, m, 1000 + 500.0 * (m >= 29) + season[m]) for m in range(60)] + [(3, m, 1.0) for m in range(20)]
    table = spark.createDataFrame(rows, "series_id long, m int, total_sales double").selectExpr("series_id", "cast(add_months(date'2014-01-01', m) as date) month", "total_sales")
    got = breaks.trend_breaks(table).orderBy("series_id", "segment").collect()
    assert [r.series_id for r in got].count(1) == 1 and abs(got[0].slope - 2) < 0.05 and got[0].jump is None
    shifts = [(r.first_month.year * 12 + r.first_month.month - 1 - 2014 * 12, r.jump) for r in got if r.series_id == 2 and r.jump and r.jump > 300]
    assert len(shifts) == 1 and abs(shifts[0][0] - 29) <= 1


@pytest.mark.parametrize("dataset", ["odd"])
def test_stores_add_up_to_the_total(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    got = forecasting.forecast_reconciled(spark, folder).toPandas()
    filled = forecasting.finite_series(spark, folder).toPandas()
    spans = filled.groupby("series_id")["month"].agg(["count", "max"])
    stores = set(spans.index[(spans["count"] >= 3) & (spans["max"] == spans["max"].max())])
    assert set(got["series_id"].dropna()) == stores and len(got) == 6 * (len(stores) + 1)
    for _, step in got.groupby("step"):
        own, total = step[step["series_id"].notna()], step[step["series_id"].isna()].iloc[0]
        assert sum(Decimal(str(v)) for v in own["forecast_value"]) == Decimal(str(total["forecast_value"]))
        gap, weights = total["base_forecast"] - own["base_forecast"].sum(), (step["standard_error"] ** 2).sum()
        assert np.allclose(own["forecast_value"], own["base_forecast"] + gap * own["standard_error"] ** 2 / weights, atol=0.0051)


def test_intervals_hold_the_wanted_share(spark):
    """On the largest test folder's stores; and held-out months influence nothing."""
    folder = f"{DATA_ROOT}/sf0.1"
    got = forecasting.forecast_calibrated_intervals(spark, folder).toPandas()
    assert len(got) == 12 * got["series_id"].nunique() and got["series_id"].nunique() >= 400
    assert np.isfinite(got[["forecast_value", "lower_bound", "upper_bound"]]).all(axis=None)
    tests = got[got["is_test"]]
    assert 0.75 <= ((tests["lower_bound"] <= tests["actual"]) & (tests["actual"] <= tests["upper_bound"])).mean() <= 0.85
    assert got[~got["is_test"]]["actual"].isna().all()

    filled = forecasting.finite_series(spark, f"{DATA_ROOT}/sf0.001")
    ends = filled.groupBy("series_id").agg(F.add_months(F.max("month"), -6).alias("end"))
    changed = filled.join(ends, "series_id").withColumn("total_sales", F.when(F.col("month") > F.col("end"), 1e6).otherwise(F.col("total_sales"))).select(filled.columns)
    one, other = (calibration.with_bounds(calibration.calibrated_forecasts(f)).filter("is_test").drop("actual").orderBy("series_id", "step").collect() for f in (filled, changed))
    assert one == other and one
