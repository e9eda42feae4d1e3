"""Forecasts on made-up series with known answers."""

import math
from datetime import date

import numpy as np
import pytest

from tallyspark.operators import arima, forecast, series, summaries
from tallyspark.plans import forecasting, reports
from tests.conftest import DATA_ROOT

Z80 = 1.2815516


def months(n, start=(2015, 1)):
    y, m = start
    out = []
    for _ in range(n):
        out.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def make(spark, named_values):
    rows = []
    for sid, values in named_values.items():
        rows += [(sid, d, float(v)) for d, v in zip(months(len(values)), values)]
    return spark.createDataFrame(rows, "series_id long, month date, total_sales double")


def by_series(df):
    out = {}
    for r in df.orderBy("series_id", "step").collect():
        out.setdefault(r.series_id, []).append(r)
    return out


def test_random_walk_closed_form(spark):
    got = by_series(forecast.random_walk_forecast(make(spark, {1: [100, 102, 101, 105]})))[1]
    assert [r.forecast_value for r in got] == [105.0] * 6
    assert got[0].standard_error == pytest.approx(math.sqrt(7))
    assert got[0].lower_bound == pytest.approx(101.609333, abs=1e-5)
    assert got[0].upper_bound == pytest.approx(108.390667, abs=1e-5)
    assert got[0].month == date(2015, 5, 1)


def test_ar1_least_squares(spark):
    rng = np.random.default_rng(7)
    x = np.zeros(200)
    for t in range(1, 200):
        x[t] = 5 + 0.6 * x[t - 1] + rng.normal()
    got = by_series(forecast.ar1_forecast(make(spark, {3: x})))[3]
    A = np.column_stack([np.ones(199), x[:-1]])
    (c, phi), *_ = np.linalg.lstsq(A, x[1:], rcond=None)
    assert got[0].phi == pytest.approx(phi, rel=1e-9)
    assert got[0].forecast_value == pytest.approx(c + phi * x[-1], rel=1e-9)
    assert got[1].forecast_value == pytest.approx(c + phi * (c + phi * x[-1]), rel=1e-9)


def test_auto_model_known_series(spark):
    t = np.arange(48)
    data = {
        10: [100.0] * 48,
        11: 100 + 5 * t,
        12: 1000 + 10 * t + 200 * np.sin(2 * np.pi * t / 12),
        13: [5.0, 7.0],
    }
    filled = series.fill_series_gaps(make(spark, data))
    models = forecast.fit_models(filled)
    status = {r.series_id: r.status for r in models.collect()}
    assert status[13] == "too_short"
    got = by_series(forecast.forecast_from_models(models))
    assert 13 not in got
    assert [r.forecast_value for r in got[10]] == pytest.approx([100.0] * 6)
    assert all(r.lower_bound == r.upper_bound for r in got[10])
    assert [r.forecast_value for r in got[11]] == pytest.approx([340, 345, 350, 355, 360, 365])
    truth = 1000 + 10 * np.arange(48, 54) + 200 * np.sin(2 * np.pi * np.arange(48, 54) / 12)
    values = np.array([r.forecast_value for r in got[12]])
    assert np.all(np.abs(values - truth) <= 0.01 * truth)
    for rows in got.values():
        se = [r.standard_error for r in rows]
        assert all(b >= a - 1e-12 for a, b in zip(se, se[1:]))
        assert all(r.lower_bound <= r.forecast_value <= r.upper_bound for r in rows)


def test_each_series_as_if_alone(spark):
    rng = np.random.default_rng(3)
    data = {i: np.cumsum(rng.normal(size=40)) + 50 for i in range(20, 24)}
    together = by_series(forecast.forecast_from_models(
        forecast.fit_models(series.fill_series_gaps(make(spark, data).repartition(3)))))
    for sid, values in data.items():
        alone = by_series(forecast.forecast_from_models(
            forecast.fit_models(series.fill_series_gaps(make(spark, {sid: values})))))[sid]
        assert [r.forecast_value for r in alone] == [r.forecast_value for r in together[sid]]
        assert [r.standard_error for r in alone] == [r.standard_error for r in together[sid]]


def test_differencing_and_backtest_of_known_series(spark):
    t = np.arange(48)
    noise = np.random.default_rng(5).normal(size=48)
    filled = series.fill_series_gaps(make(spark, {1: 100 + 5.0 * t, 2: 50 + noise, 3: 500 + np.cumsum(3 + noise), 4: [1.0] * 10}))
    orders = {r.series_id: (r.n_obs, r.d) for r in forecast.differencing_orders(filled).collect()}
    assert orders == {1: (48, 1), 2: (48, 0), 3: (48, 1), 4: (10, 0)}
    scores = {r.series_id: r for r in forecast.backtest(filled).collect()}
    assert set(scores) == {1, 2, 3}  # ten months are too few
    assert all((r.n_train, r.n_test) == (42, 6) for r in scores.values())
    assert scores[1].mape == pytest.approx(0, abs=1e-6)
    assert scores[2].mape < 0.05 and 0 <= scores[2].coverage <= 1


def test_trend_is_history_then_six_new_months(spark):
    folder = f"{DATA_ROOT}/sf0.001"
    rows = forecasting.forecast_trend(spark, folder).collect()
    past = {r.month: r.total_sales for r in summaries.monthly_forecast_input(reports.load_facts(spark, folder)).collect() if r.month}
    assert {r.month: r.total_sales for r in rows if not r.is_forecast} == pytest.approx(past)
    assert [r.is_forecast for r in rows] == [False] * len(past) + [True] * 6
    ahead = [(r.month.year * 12 + r.month.month) for r in rows[-7:]]
    assert ahead == list(range(ahead[0], ahead[0] + 7))


def test_ar1_coefficient_recovered():
    rng = np.random.default_rng(11)
    x = np.zeros(600)
    for t in range(1, 600):
        x[t] = 0.7 * x[t - 1] + rng.normal()
    fits = arima.candidate_models(x, d=0, orders=[(1, 0, False)])
    assert fits[0]["ar"][0] == pytest.approx(0.7, abs=0.1)


def test_psi_weights_random_walk():
    assert np.allclose(arima.psi_weights([], [], 1, 4), [1, 1, 1, 1])
    fc, se = arima.predict({"d": 1, "ar": [], "ma": [], "has_constant": False, "constant": 0.0,
                            "last_values": [100, 102, 101, 105], "last_residuals": [],
                            "sigma2": 7.0}, 3)
    assert np.allclose(fc, [105, 105, 105])
    assert np.allclose(se, np.sqrt(7 * np.arange(1, 4)))


def test_fill_gaps_interpolates(spark):
    rows = [(1, date(2015, 1, 1), 10.0), (1, date(2015, 1, 15), 5.0), (1, date(2015, 4, 3), 45.0),
            (1, date(2015, 4, 3), 45.0), (1, None, 9.0), (1, date(2015, 2, 1), None)]
    df = spark.createDataFrame(rows, "series_id long, month date, total_sales double")
    got = series.fill_series_gaps(df).orderBy("month").collect()
    assert [(r.month.month, r.total_sales, r.is_filled) for r in got] == [
        (1, 15.0, False), (2, 25.0, True), (3, 35.0, True), (4, 45.0, False)]
