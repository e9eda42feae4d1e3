"""Forecasts of series with missing months, from the reported months alone.

A month-to-month change w follows a stationary ARMA process around a drift:

    w(t) - drift = sum ar[i] (w(t-i) - drift) + e(t) + sum ma[j] e(t-j)

A Kalman filter gives the exact likelihood of the reported totals given the first
one (Harvey and Pierse, 1984). In a missing month it only predicts, so that nothing
is filled in. Drift and variance have closed forms. The other parameters are
partial autocorrelations between -1 and 1, which keeps the process stationary; they
are sought from many starting points, among them cycles of every length, as the
likelihood has many local peaks. The corrected Akaike criterion picks the number of terms.

Spark gathers one row per series, with at most one total per month of its span, and
spreads the series over the cluster.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.forecast import by_series
from tallyspark.operators.series import index_month, month_index, reported_months

# Ships this module's code with each task, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Reported months that a series needs.
MIN_MONTHS = 12
#: Largest distance from a straight line that rounding to cents explains.
HALF_CENT = 0.005 + 1e-6
#: Numbers of autoregressive and moving-average terms to choose from.
ORDERS = [(p, q) for p in range(3) for q in range(3)]
#: Parameters are atanh of partial autocorrelations, up to this size: 0.99999.
EDGE = 6.0
#: Starting points followed per number of terms.
STARTS = 5
#: Series searched together: at most so many, with about so many months in all.
TOGETHER, MONTHS_TOGETHER = 256, 1 << 20
#: Parameter rows filtered side by side; long enough for numpy, and small enough for a core's cache.
BLOCK = 8192

MODEL_SCHEMA = (
    "series_id long, last_index int, n_months int, n_missing int, ar array<double>, ma array<double>, drift double, "
    "sigma2 double, log_likelihood double, aicc double, state array<double>, state_variance array<double>"
)


def coefficients(x: np.ndarray) -> np.ndarray:
    """Rows of ar1, ar2, ma1, ma2 from rows of parameters."""
    r = np.tanh(np.clip(x, -EDGE, EDGE))
    return np.stack([r[:, 0] * (1 - r[:, 1]), r[:, 1], -r[:, 2] * (1 - r[:, 3]), -r[:, 3]], 1)


def system(c: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transition, shock loading and stationary covariance, for a shock variance of 1.

    The state is the level, the last change, and what past changes and shocks add to
    the next two. The level is known at the start.
    """
    ar1, ar2, ma1, ma2 = c.T
    move, load, cov = np.zeros((len(c), 4, 4)), np.ones((len(c), 4)), np.zeros((len(c), 4, 4))
    move[:, 0, 0] = move[:, 0, 2] = move[:, 1, 2] = move[:, 2, 3] = 1
    move[:, 0, 1] = move[:, 1, 1] = ar1
    move[:, 2, 1] = ar2
    load[:, 2], load[:, 3] = ma1, ma2
    psi1 = ar1 + ma1  # effect of a shock on the next change, then on the one after
    psi2 = ar1 * psi1 + ar2 + ma2
    c0, c1 = 1 + ma1 * psi1 + ma2 * psi2, ma1 + ma2 * psi1
    g0 = (c0 + ar2 * ma2 + ar1 * (1 + ar2) * c1 / (1 - ar2)) / ((1 + ar2) * ((1 - ar2) - ar1**2 / (1 - ar2)))
    g1 = (ar1 * g0 + c1) / (1 - ar2)
    cov[:, 1, 1] = g0
    cov[:, 1, 2] = cov[:, 2, 1] = ar2 * g1 + ma1 + ma2 * psi1
    cov[:, 1, 3] = cov[:, 3, 1] = ma2
    cov[:, 2, 2] = ar2**2 * g0 + ma1**2 + ma2**2 + 2 * ar2 * ma2
    cov[:, 2, 3] = cov[:, 3, 2] = ma1 * ma2
    cov[:, 3, 3] = ma2**2
    return move, load, cov


def kalman(c: np.ndarray, t: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Filter one series under many coefficient rows at once.

    ``t`` are the reported months, ``y`` their totals. Returns per row the drift, the
    variance, the log likelihood, and the final state with its covariance (to be
    multiplied by the variance).
    """
    move, load, cov = system(c)
    shock, back = load[:, :, None] * load[:, None, :], move.transpose(0, 2, 1).copy()
    seen = dict(zip((t - t[0]).tolist(), y - y[0]))
    # Beside the covariance: the state for the totals, and for a straight line of slope 1.
    both = np.concatenate([cov, np.zeros((len(c), 4, 2))], 2)
    logs, squares = np.zeros(len(c)), np.zeros((len(c), 2, 2))
    for month in range(1, int(t[-1] - t[0]) + 1):
        both = move @ both
        both[:, :, :4] = both[:, :, :4] @ back + shock
        if month in seen:
            variance = both[:, 0, 0].copy()
            miss = np.array([seen[month], month]) - both[:, 0, 4:]
            gain = both[:, :, 0] / variance[:, None]
            both -= gain[:, :, None] * np.concatenate([both[:, 0, :4], -miss], 1)[:, None, :]
            logs += np.log(variance)
            squares += miss[:, :, None] * (miss / variance[:, None])[:, None, :]
    n = len(t) - 1
    drift = squares[:, 0, 1] / squares[:, 1, 1]
    sigma2 = (squares[:, 0, 0] - drift * squares[:, 0, 1]) / n
    fit = -0.5 * (n * (np.log(2 * np.pi * sigma2) + 1) + logs)
    return {"drift": drift, "sigma2": sigma2, "fit": fit, "state": both[:, :, 4] - drift[:, None] * both[:, :, 5], "cov": both[:, :, :4]}


class Histories:
    """Reported months and totals of many series, aligned at their first months, longest span first."""

    def __init__(self, series: list[tuple[np.ndarray, np.ndarray]]):
        spans = np.array([t[-1] - t[0] for t, _ in series])
        self.n = np.array([len(t) - 1 for t, _ in series])
        # Per month after the first: is it reported, and by how much did the total, and time, move since the last reported one?
        self.seen = np.zeros((spans.max() + 1, len(series)))
        self.moved = np.zeros((spans.max() + 1, 2, len(series)))
        for i, (t, y) in enumerate(series):
            self.seen[t - t[0], i] = 1
            self.moved[t[1:] - t[0], :, i] = np.stack([np.diff(y), np.diff(t)], 1)
        self.open = np.array([(spans >= month).sum() for month in range(spans.max() + 1)])

    def fits(self, c: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The log likelihoods of :func:`kalman` for coefficient rows ``c``, each for the series number in ``own``, which ascends.

        All rows take each month together. The level is held as the change since the last
        reported month. After two reported months in a row the last change is known as
        well, so only what past shocks add to the next two changes stays uncertain.
        """
        ar1, ar2, ma1, ma2 = np.ascontiguousarray(c.T)
        _, _, start = system(c)
        ww, ws, wr, ss, sr, rr = (start[:, i, j].copy() for i, j in ((1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 3)))
        level = ll = lw = ls = lr = 0.0  # mean and covariances of the change since the last reported month
        w, s, r = np.zeros((3, 2, len(c)))  # means, for the totals and for a straight line of slope 1
        logs, product, squares = np.zeros(len(c)), np.ones(len(c)), np.zeros((3, len(c)))
        first, last = own[0], own[-1] + 1
        for month in range(1, int(np.searchsorted(-self.open, -first))):
            active = int(np.searchsorted(own, self.open[month]))
            if active < len(ar1):
                parts = (ar1, ar2, ma1, ma2, ww, ws, wr, ss, sr, rr, level, ll, lw, ls, lr, w, s, r)
                ar1, ar2, ma1, ma2, ww, ws, wr, ss, sr, rr, level, ll, lw, ls, lr, w, s, r = (x[..., :active] if np.ndim(x) else x for x in parts)
            at = own[:active]
            moved = self.moved[month].take(at, 1)
            if month > 1 and self.seen[month - 2 : month + 1, first : min(last, self.open[month])].all():
                variance = ss + 1
                inverse = 1 / variance
                both = sr + ma1
                gain_s, gain_r = both * inverse, ma2 * inverse
                ss, sr, rr = rr + ma1 * ma1 - gain_s * both, ma2 * (ma1 - gain_s), ma2 * (ma2 - gain_r)
                miss = moved - ar1 * w - s
                w, s, r = moved, ar2 * w + r + gain_s * miss, gain_r * miss
                level = ll = lw = ls = lr = ww = ws = wr = 0.0
            else:
                seen = self.seen[month].take(at)
                part, step, late = ar1 * ww + ws, ar1 * lw + ls, ar2 * lw + lr
                ww, ws, ss = ar1 * (part + ws) + ss + 1, ar2 * part + ar1 * wr + sr + ma1, ar2 * (ar2 * ww + 2 * wr) + rr + ma1 * ma1
                lw, ls = step + ww, late + ws
                ll = ll + step + lw
                w, s = ar1 * w + s, ar2 * w + r
                level = level + w
                variance, inverse, miss = np.where(seen, ll, 1), seen / ll, moved - level
                gain_w, gain_s, gain_r = lw * inverse, ls * inverse, ma2 * inverse
                w, s, r = w + gain_w * miss, s + gain_s * miss, gain_r * miss
                ww, ws, wr = ww - gain_w * lw, ws - gain_w * ls, ma2 * (1 - gain_w)
                ss, sr, rr = ss - gain_s * ls, ma2 * (ma1 - gain_s), ma2 * (ma2 - gain_r)
                level, ll, lw, ls, lr = (x * (1 - seen) for x in (level, ll, lw, ls, ma2))
            weighted = miss * inverse
            squares[:2, :active] += miss[0] * weighted
            squares[2, :active] += miss[1] * weighted[1]
            product[:active] *= variance
            if month % 8 == 0:
                logs += np.log(product)
                product[:] = 1
        n = self.n[own]
        sigma2 = (squares[0] - squares[1] ** 2 / squares[2]) / n
        return -0.5 * (n * (np.log(2 * np.pi * sigma2) + 1) + logs + np.log(product))

    def loss(self, x: np.ndarray, own: np.ndarray) -> np.ndarray:
        """What the search makes small, for rows of parameters."""
        with np.errstate(all="ignore"):
            fit = np.concatenate([self.fits(coefficients(x[i : i + BLOCK]), own[i : i + BLOCK]) for i in range(0, len(x), BLOCK)])
        return np.where(np.isfinite(fit), -2 * fit, np.inf)


def _grid(p: int, q: int) -> np.ndarray:
    """Starting points for a number of terms; those not in use are 0."""
    steps = np.arctanh([-0.995, -0.85, -0.4, 0.4, 0.85, 0.995])
    axes = [steps if used else [0.0] for used in (p > 0, p > 1, q > 0, q > 1)]
    points = np.stack(np.meshgrid(*axes, indexing="ij"), -1).reshape(-1, 4)
    if p < 2:
        return points
    # Cycles of every length that fade slowly, with moving-average terms that nearly cancel them.
    turn, fade, other = (a.ravel() for a in np.meshgrid(np.linspace(0.05, np.pi - 0.05, 32), [0.9, 0.98, 0.999], [0.5, 0.85, 0.97], indexing="ij"))
    pair = lambda size: (2 * size * np.cos(turn) / (1 + size**2), -(size**2))
    cycles = np.stack([*pair(fade), *(pair(other) if q == 2 else (other * np.cos(turn) * (q > 0), 0 * turn))], 1)
    return np.concatenate([points, np.unique(np.arctanh(cycles), axis=0)])


GRIDS = {order: _grid(*order) for order in ORDERS}
#: Which autoregression each starting point has.
REGRESSIONS = {order: np.unique(points[:, :2], axis=0, return_inverse=True)[1].ravel() for order, points in GRIDS.items()}


def _descend(x: np.ndarray, free: np.ndarray, own: np.ndarray, histories: Histories, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Follow many starting points downhill side by side, by quasi-Newton steps (BFGS)."""
    x, value = x.copy(), histories.loss(x, own)
    size, width = x.shape[1], 1e-4
    inverse, slope_before, step = np.tile(np.eye(size) * 0.05, (len(x), 1, 1)), None, None
    live = np.arange(len(x))
    lengths = np.array([2.0, 1.0, 0.4, 0.1, 0.01])
    for _ in range(rounds):
        row, axis = np.nonzero(free[live])
        moved = width * np.eye(size)[axis]
        around = histories.loss((x[live[row], None] + np.stack([moved, -moved], 1)).reshape(-1, size), own[live[row]].repeat(2)).reshape(-1, 2)
        slope = np.zeros((len(live), size))
        with np.errstate(invalid="ignore"):
            slope[row, axis] = np.nan_to_num((around[:, 0] - around[:, 1]) / (2 * width), posinf=0, neginf=0)
        if step is not None:
            change = slope - slope_before
            along = (step * change).sum(1)
            good = along > 1e-10
            share = 1 / np.where(good, along, 1)
            left = np.eye(size) - share[:, None, None] * step[:, :, None] * change[:, None, :]
            new = left @ inverse @ left.transpose(0, 2, 1) + share[:, None, None] * step[:, :, None] * step[:, None, :]
            inverse = np.where(good[:, None, None], new, np.eye(size) * 0.05)
        way = -(inverse @ slope[:, :, None])[:, :, 0]
        way /= np.maximum(1, np.abs(way).max(1) / 1.5)[:, None]
        tried = np.clip(x[live, None] + lengths[:, None] * way[:, None], -EDGE, EDGE)
        values = histories.loss(tried.reshape(-1, size), own[live].repeat(len(lengths))).reshape(len(live), -1)
        best = values.argmin(1)
        each = np.arange(len(live))
        gain = value[live] - values[each, best]
        step = np.where(gain[:, None] > 0, tried[each, best] - x[live], 0)
        x[live] += step
        value[live] -= np.maximum(gain, 0)
        go = gain > 1e-3
        live, inverse, slope_before, step = live[go], inverse[go], slope[go], step[go]
        if not free[live].any():
            break
    return x, value


def fit(t: np.ndarray, y: np.ndarray) -> dict | None:
    """The best model of one series; None if it is too short or a straight line."""
    return fit_many([(t, y)])[0]


def fit_many(series: list[tuple[np.ndarray, np.ndarray]]) -> list[dict | None]:
    """The model of :func:`fit` for each of many series.

    Series of like length are searched together, those without missing months apart
    from the others, so that numpy works on long arrays.
    """
    models: list[dict | None] = [None] * len(series)
    varied = [i for i, (t, y) in enumerate(series) if len(t) >= MIN_MONTHS and np.abs(y - np.polyval(np.polyfit(t - t[0], y, 1), t - t[0])).max() > HALF_CENT]
    spans = {i: int(series[i][0][-1] - series[i][0][0]) for i in varied}
    for gaps in (False, True):
        left = sorted((i for i in varied if (spans[i] >= len(series[i][0])) == gaps), key=lambda i: -spans[i])
        while left:
            size = min(TOGETHER, 1 + MONTHS_TOGETHER // spans[left[0]])
            some, left = left[:size], left[size:]
            for i, model in zip(some, _search([series[i] for i in some])):
                models[i] = model
    return models


def _search(series: list[tuple[np.ndarray, np.ndarray]]) -> list[dict]:
    """The best model of each series; they come with the longest span first."""
    scales = np.array([np.diff(y).std() or 1.0 for _, y in series])
    histories = Histories([(t, y / scale) for (t, y), scale in zip(series, scales)])
    starts, orders, owners = [], [], []
    for order, points in GRIDS.items():
        losses = histories.loss(np.tile(points, (len(series), 1)), np.arange(len(series)).repeat(len(points))).reshape(len(series), -1)
        for i, ranks in enumerate(np.argsort(losses, axis=1, kind="stable")):
            # The best of each autoregression.
            chosen = np.sort(np.unique(REGRESSIONS[order][ranks], return_index=True)[1]) if order[0] else np.arange(len(points))
            chosen = ranks[chosen[:STARTS]]
            starts.append(points[chosen])
            orders += [order] * len(chosen)
            owners += [i] * len(chosen)
    by_owner = np.argsort(owners, kind="stable")
    starts, orders, owners = np.concatenate(starts)[by_owner], np.array(orders)[by_owner], np.array(owners)[by_owner]
    free = np.stack([orders[:, 0] > 0, orders[:, 0] > 1, orders[:, 1] > 0, orders[:, 1] > 1], 1)
    x, loss = _descend(starts, free, owners, histories)
    k, n = orders.sum(1) + 2, histories.n[owners]
    aicc = loss + 2 * n * np.log(scales[owners]) + 2 * k + 2 * k * (k + 1) / (n - k - 1)
    models, edges = [], np.searchsorted(owners, np.arange(len(series) + 1))
    for (t, y), scale, begin, end in zip(series, scales, edges[:-1], edges[1:]):
        best = begin + int(np.argmin(aicc[begin:end]))
        own = coefficients(x[best : best + 1])
        got = {name: value[0] for name, value in kalman(own, t, y / scale).items()}
        p, q = orders[best]
        models.append({
            "ar": own[0, :p].tolist(), "ma": own[0, 2 : 2 + q].tolist(), "drift": got["drift"] * scale, "sigma2": got["sigma2"] * scale**2,
            "log_likelihood": got["fit"] - (len(t) - 1) * np.log(scale), "aicc": aicc[best],
            "state": [y[-1], *(got["state"][1:] * scale)], "state_variance": (got["cov"] * got["sigma2"] * scale**2).ravel().tolist(),
        })
    return models


def ahead(model: dict, horizon: int) -> tuple[list[float], list[float]]:
    """Means and standard deviations of the months after the last reported one."""
    own = np.zeros((1, 4))
    own[0, : len(model["ar"])], own[0, 2 : 2 + len(model["ma"])] = model["ar"], model["ma"]
    move, load, _ = (part[0] for part in system(own))
    state, cov = np.array(model["state"]), np.array(model["state_variance"]).reshape(4, 4)
    means, errors = [], []
    for step in range(1, horizon + 1):
        state, cov = move @ state, move @ cov @ move.T + model["sigma2"] * np.outer(load, load)
        means.append(float(state[0] + step * model["drift"]))
        errors.append(float(cov[0, 0] ** 0.5))
    return means, errors


def fit_reported(series: DataFrame) -> DataFrame:
    """One model row per series with at least 12 reported months that aren't a straight line.

    ``series`` has ``series_id``, ``month`` and finite or null ``total_sales``, as
    reported. A row holds all that later forecasts need. ``last_index`` is the last
    reported month, counted from year 0.
    """
    points = reported_months(series).select("series_id", F.struct(month_index(F.col("month")).alias("t"), F.col("total_sales").alias("y")).alias("point"))
    lists = points.groupBy("series_id").agg(F.sort_array(F.collect_list("point")).alias("points")).where(F.size("points") >= MIN_MONTHS)
    lists = lists.select("series_id", F.col("points.t").alias("t"), F.col("points.y").alias("y"))
    names = [part.split()[0] for part in MODEL_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            models = fit_many([(np.asarray(t, np.int64), np.asarray(y, np.float64)) for t, y in zip(batch["t"], batch["y"])])
            for name, t, model in zip(batch["series_id"], batch["t"], models):
                if model:
                    rows.append({"series_id": name, "last_index": t[-1], "n_months": len(t), "n_missing": t[-1] - t[0] + 1 - len(t), **model})
            yield pd.DataFrame(rows, columns=names)

    return by_series(lists).mapInPandas(run, MODEL_SCHEMA)


def forecast_reported(models: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast each model of :func:`fit_reported` for the months after its last reported one."""

    @F.pandas_udf("array<struct<forecast_value: double, standard_error: double>>")
    def predict(rows: pd.DataFrame) -> pd.Series:
        made = [ahead(row, horizon) for row in rows.to_dict("records")]
        return pd.Series([[{"forecast_value": m, "standard_error": e} for m, e in zip(*own)] for own in made], dtype=object)

    steps = predict(F.struct("ar", "ma", "drift", "sigma2", "state", "state_variance"))
    found = models.select("*", F.posexplode(steps).alias("at", "next"))
    return found.select(
        "series_id", (F.col("at") + 1).alias("step"), index_month(F.col("last_index") + F.col("at") + 1).alias("month"),
        "next.forecast_value", "next.standard_error", "ar", "ma", "drift", "sigma2", "aicc", "n_missing",
    )
