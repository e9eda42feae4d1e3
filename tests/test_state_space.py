"""The state-space forecaster against dense normal densities, known coefficients and wider searches."""

import numpy as np
import pytest

from tallyspark.operators import state_space
from tallyspark.plans import forecasting
from tallyspark.sources.tables import TableStore


def covariance(c, months):
    """Covariance of the levels after 1, 2, ... months, for a shock variance of 1, from the process's moving-average form."""
    ar1, ar2, ma1, ma2 = c
    psi = np.zeros(6000)
    psi[:3] = 1, ar1 + ma1, ar1 * (ar1 + ma1) + ar2 + ma2
    for k in range(3, len(psi)):
        psi[k] = ar1 * psi[k - 1] + ar2 * psi[k - 2]
    lagged = np.array([psi[: len(psi) - h] @ psi[h:] for h in range(months)])
    changes = lagged[np.abs(np.subtract.outer(np.arange(months), np.arange(months)))]
    return changes.cumsum(0).cumsum(1)


@pytest.mark.parametrize("seed", range(5))
def test_likelihood_and_forecasts_equal_the_normal_distribution(seed):
    rng = np.random.default_rng(seed)
    t = np.sort(rng.choice(np.arange(100, 130), 18, replace=False))
    y = 50 + rng.normal(0, 3, 18).cumsum()
    c = state_space.coefficients(rng.normal(size=(1, 4)))
    got = {name: value[0] for name, value in state_space.kalman(c, t, y).items()}
    whole = got["sigma2"] * covariance(c[0], int(t[-1] - t[0]) + 6)
    seen, later = t[1:] - t[0] - 1, np.arange(t[-1] - t[0], t[-1] - t[0] + 6)
    own, off = whole[np.ix_(seen, seen)], y[1:] - y[0] - got["drift"] * (t[1:] - t[0])
    density = -0.5 * (17 * np.log(2 * np.pi) + np.linalg.slogdet(own)[1] + off @ np.linalg.solve(own, off))
    assert np.isclose(got["fit"], density, atol=1e-6)

    weights = np.linalg.solve(own, whole[np.ix_(seen, later)]).T
    model = {"ar": c[0, :2], "ma": c[0, 2:], "drift": got["drift"], "sigma2": got["sigma2"], "state": [y[-1], *got["state"][1:]], "state_variance": (got["cov"] * got["sigma2"]).ravel()}
    means, errors = state_space.ahead(model, 6)
    assert np.allclose(means, y[0] + got["drift"] * (later + 1) + weights @ off)
    assert np.allclose(np.square(errors), np.diag(whole[np.ix_(later, later)] - weights @ whole[np.ix_(seen, later)]), rtol=1e-5)


def test_many_series_are_fitted_together_as_if_alone():
    """Made-up series of several lengths, with and without missing months; two have no model."""
    rng = np.random.default_rng(3)
    months = [np.arange(30), np.sort(rng.choice(60, 40, replace=False)), np.arange(11), np.r_[0:9, 40:52], np.arange(7, 67), np.r_[0, 2:20]]
    many = [(t, 500 + rng.normal(0, 20, len(t)).cumsum()) for t in months] + [(np.arange(20), np.full(20, 5.0))]
    ordered = sorted(many, key=lambda one: one[0][0] - one[0][-1])
    own = np.arange(len(many)).repeat(20)
    c = state_space.coefficients(rng.normal(size=(len(own), 4)))
    with np.errstate(all="ignore"):
        got = state_space.Histories(ordered).fits(c, own)
        for i, (t, y) in enumerate(ordered):
            if np.ptp(y):
                assert np.allclose(got[own == i], state_space.kalman(c[own == i], t, y)["fit"], atol=1e-6)
    together = state_space.fit_many(many)
    assert [model is None for model in together] == [False, False, True, False, False, False, True]
    for (t, y), model in zip(many, together):
        alone = state_space.fit(t, y)
        assert (alone is None and model is None) or abs(alone["aicc"] - model["aicc"]) < 1e-3


def test_known_coefficients_are_recovered_across_gaps():
    """A long made-up series with a fifth of its months missing."""
    rng = np.random.default_rng(5)
    shocks, changes = rng.normal(0, 10, 900), np.zeros(900)
    for k in range(1, 900):
        changes[k] = 0.7 * changes[k - 1] + shocks[k]
    t = np.flatnonzero(rng.random(900) > 0.2)
    model = state_space.fit(t, (changes + 4).cumsum()[t])
    own = np.zeros((1, 4))
    own[0, : len(model["ar"])], own[0, 2 : 2 + len(model["ma"])] = model["ar"], model["ma"]
    effects = [own[0, 0] + own[0, 2], own[0, 0] * (own[0, 0] + own[0, 2]) + own[0, 1] + own[0, 3]]
    assert np.allclose(effects, [0.7, 0.49], atol=0.12) and abs(model["sigma2"] ** 0.5 - 10) < 0.7 and abs(model["drift"] - 4) < 2.5


def test_wider_search_finds_nothing_better(monkeypatch):
    rng = np.random.default_rng(8)
    for n in (13, 30, 60):
        t = np.sort(rng.choice(np.arange(n + 4), n, replace=False))
        y = 900 + 5.0 * t + 80 * np.cos(t * np.pi / 6) + rng.normal(0, 20, n)
        usual = state_space.fit(t, y)["aicc"]
        with monkeypatch.context() as wider:
            wider.setattr(state_space, "STARTS", 30)
            wider.setattr(state_space, "EDGE", 7.5)
            assert usual - state_space.fit(t, y)["aicc"] < 0.1


def test_job_uses_reported_months_only(spark, odd):
    got = forecasting.forecast_with_missing_months(spark, odd).toPandas()
    assert len(got) and (got.groupby("series_id").size() == 6).all()
    assert np.isfinite(got[["forecast_value", "standard_error", "aicc", "sigma2", "drift"]]).all(axis=None)
    models = TableStore(spark).read("reported_month_models").toPandas()
    assert set(models["series_id"]) == set(got["series_id"]) and (models["n_months"] >= 12).all()
    filled = forecasting.finite_series(spark, odd).toPandas().groupby("series_id").agg(last=("month", "max"), n_missing=("is_filled", "sum"))
    first = got[got["step"] == 1].set_index("series_id").join(filled, rsuffix="_filled")
    assert (first["n_missing"] == first["n_missing_filled"]).all()
    assert all((m.year * 12 + m.month) - (last.year * 12 + last.month) == 1 for m, last in zip(first["month"], first["last"]))


def test_short_and_straight_series_have_no_model(spark):
    """Made-up stores: 11 months, a line rounded to cents, a constant, no rows at all, and one that varies."""
    rows = [(1, m, float(m * m)) for m in range(11)] + [(2, m, round(7 + m / 3, 2)) for m in range(20)] + [(3, m, 5.0) for m in range(20)] + [(4, m, m * 7.0 % 5) for m in range(20)]
    table = spark.createDataFrame(rows, "series_id long, m int, total_sales double").selectExpr("series_id", "cast(add_months(date'2014-01-01', m) as date) month", "total_sales")
    assert [r.series_id for r in state_space.fit_reported(table).collect()] == [4]
    assert not state_space.forecast_reported(state_space.fit_reported(table.limit(0))).collect()
