"""Per-series numerics of the forecaster: differencing tests, ARMA fits, prediction.

These are small NumPy helpers called inside ``applyInPandas`` /
``mapInPandas``; each call sees one series (at most one value per month of
its span) or one model row.  Everything around them (regularising the
series, seasonal indices, choosing the best candidate, bounds, joins) is
done by Spark in :mod:`tallyspark.operators.forecast`.

Methods:

* Differencing order: repeated KPSS level-stationarity tests
  (Kwiatkowski, Phillips, Schmidt and Shin, 1992) at the 5% level, with the
  short Bartlett-window lag ``trunc(4 (n/100)^(1/4))``; at most 2.
* ARMA(p, q) fits: Hannan and Rissanen's (1982) two regressions (a long
  autoregression for innovations, then least squares on lagged values and
  innovations), scored by conditional residuals over a common window.
* Selection score: corrected Akaike criterion (Hurvich and Tsai, 1989).
* Intervals: psi weights of the integrated model (Box and Jenkins, 1970).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

KPSS_CRITICAL_5PCT = 0.463
MAX_D = 2
MAX_P = 3
MAX_Q = 2
MAX_PQ = 4


def is_constant(x: np.ndarray) -> bool:
    if len(x) == 0:
        return True
    scale = max(1.0, float(np.max(np.abs(x))))
    return float(np.ptp(x)) <= 1e-9 * scale


def kpss_statistic(x: np.ndarray) -> float:
    """KPSS statistic for level stationarity; 0 for a constant series."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(4 * (n / 100.0) ** 0.25)
    lrv = float(e @ e) / n
    for k in range(1, min(lags, n - 1) + 1):
        lrv += 2.0 * (1.0 - k / (lags + 1.0)) * float(e[k:] @ e[:-k]) / n
    if lrv <= 0 or is_constant(x):
        return 0.0
    return float(s @ s) / (n * n * lrv)


def differencing_order(x: np.ndarray, max_d: int = MAX_D) -> tuple[int, list[float]]:
    """Smallest d whose differenced series passes KPSS, and the statistics seen."""
    d, y, stats = 0, np.asarray(x, dtype=float), []
    while d < max_d and len(y) > 3 and not is_constant(y):
        stat = kpss_statistic(y)
        stats.append(stat)
        if stat <= KPSS_CRITICAL_5PCT:
            break
        y = np.diff(y)
        d += 1
    return d, stats


def _lagmat(w: np.ndarray, lags: int, start: int) -> np.ndarray:
    return np.column_stack([w[start - i:len(w) - i] for i in range(1, lags + 1)]) if lags else np.empty((len(w) - start, 0))


def _innovations(w: np.ndarray, m: int) -> np.ndarray:
    """Residuals of a long AR(m) with constant; zeros before index m."""
    e = np.zeros(len(w))
    X = np.column_stack([np.ones(len(w) - m), _lagmat(w, m, m)])
    beta, *_ = np.linalg.lstsq(X, w[m:], rcond=None)
    e[m:] = w[m:] - X @ beta
    return e


def conditional_residuals(w, c, ar, ma, start):
    """Residuals e(t) for t >= start, with e(t) = 0 before ``start``."""
    e = np.zeros(len(w))
    p, q = len(ar), len(ma)
    if q == 0:
        # No moving-average terms: residuals are one vectorised expression.
        pred = np.full(len(w) - start, float(c))
        for i in range(p):
            pred += ar[i] * w[start - 1 - i:len(w) - 1 - i]
        e[start:] = w[start:] - pred
        return e
    for t in range(start, len(w)):
        pred = c
        for i in range(p):
            pred += ar[i] * w[t - 1 - i]
        for j in range(q):
            pred += ma[j] * e[t - 1 - j]
        e[t] = w[t] - pred
    return e


def _roots_inside(coefs: np.ndarray) -> bool:
    """True when every root of ``1 + c1 z + ... `` lies outside the unit circle."""
    if len(coefs) == 0 or np.allclose(coefs, 0):
        return True
    inv = np.roots(np.r_[1.0, coefs])
    return bool(np.all(np.abs(inv) < 0.999))


def fit_arma(w: np.ndarray, p: int, q: int, constant: bool, start: int):
    """Fit ARMA(p, q) by Hannan-Rissanen; score on residuals from ``start``.

    Returns ``(c, ar, ma, sigma2, aicc, residuals)`` or ``None`` when the fit
    is not stationary, not invertible or has too few observations.
    """
    n = len(w)
    m = 0
    if q > 0:
        m = max(p + q, min(8, n // 4))
        if n - m < 2 * (p + q) + 4:
            return None
        e0 = _innovations(w, m)
    t0 = max(p, q + m if q else 0, 1 if not (p or q) else 0)
    t0 = max(t0, p)
    rows = n - t0
    k_reg = p + q + (1 if constant else 0)
    if rows <= k_reg + 1:
        return None
    cols = []
    if constant:
        cols.append(np.ones(rows))
    for i in range(1, p + 1):
        cols.append(w[t0 - i:n - i])
    for j in range(1, q + 1):
        cols.append(e0[t0 - j:n - j])
    if cols:
        X = np.column_stack(cols)
        beta, *_ = np.linalg.lstsq(X, w[t0:], rcond=None)
    else:
        beta = np.zeros(0)
    c = float(beta[0]) if constant else 0.0
    off = 1 if constant else 0
    ar = np.asarray(beta[off:off + p], dtype=float)
    ma = np.asarray(beta[off + p:off + p + q], dtype=float)
    if not _roots_inside(-ar) or not _roots_inside(ma):
        return None
    e = conditional_residuals(w, c, ar, ma, start)
    used = e[start:]
    n_eff = len(used)
    k = p + q + (1 if constant else 0) + 1
    if n_eff - k - 1 <= 0:
        return None
    sigma2 = float(used @ used) / n_eff
    if sigma2 <= 0 or not math.isfinite(sigma2):
        return None
    loglik = -0.5 * n_eff * (math.log(2 * math.pi * sigma2) + 1)
    aicc = -2 * loglik + 2 * k + 2 * k * (k + 1) / (n_eff - k - 1)
    return c, ar, ma, sigma2, aicc, e


def candidate_models(x: np.ndarray, d: int | None = None, orders=None):
    """Every admissible candidate for one series as dicts (one per fit).

    ``x`` is the (seasonally adjusted) series in month order.  With ``d``
    unset it is chosen by :func:`differencing_order`; ``orders`` restricts
    the search to given ``(p, q, constant)`` triples.  A series that is
    constant after differencing gives one exact model with zero variance.
    When nothing is admissible a random walk is returned.
    """
    x = np.asarray(x, dtype=float)
    if d is None:
        d, _ = differencing_order(x)
    w = np.diff(x, n=d) if d else x
    base = {"d": d, "last_values": x[-(MAX_P + MAX_D):].tolist()}
    if is_constant(w):
        return [dict(base, p=0, q=0, has_constant=True, constant=float(w[0]) if len(w) else 0.0,
                     ar=[], ma=[], sigma2=0.0, aicc=float("-inf"), last_residuals=[],
                     status="ok")]
    n = len(w)
    max_p = min(MAX_P, max(0, (n - 4) // 3))
    start = max_p
    grid = orders or [
        (p, q, const)
        for p in range(max_p + 1) for q in range(MAX_Q + 1) if p + q <= MAX_PQ
        for const in ((True, False) if d <= 1 else (False,))
    ]
    out = []
    for p, q, const in grid:
        if p > max_p and orders is None:
            continue
        fit = fit_arma(w, p, q, const, max(start, p))
        if fit is None:
            continue
        c, ar, ma, sigma2, aicc, e = fit
        out.append(dict(base, p=p, q=q, has_constant=const, constant=c, ar=ar.tolist(),
                        ma=ma.tolist(), sigma2=sigma2, aicc=aicc,
                        last_residuals=e[len(e) - q:].tolist() if q else [], status="ok"))
    if not out:
        out.append(random_walk(x))
    return out


def random_walk(x: np.ndarray) -> dict:
    """Order (0, 1, 0) without constant: the fallback model."""
    x = np.asarray(x, dtype=float)
    diffs = np.diff(x)
    sigma2 = float(diffs @ diffs) / len(diffs) if len(diffs) else 0.0
    return {"d": 1, "p": 0, "q": 0, "has_constant": False, "constant": 0.0, "ar": [], "ma": [],
            "sigma2": sigma2, "aicc": float("inf"), "last_values": x[-(MAX_P + MAX_D):].tolist(),
            "last_residuals": [], "status": "fallback"}


def psi_weights(ar, ma, d: int, horizon: int) -> np.ndarray:
    """First ``horizon`` psi weights of ARIMA(p, d, q)."""
    phi = np.r_[1.0, -np.asarray(ar, dtype=float)]
    for _ in range(d):
        phi = np.convolve(phi, [1.0, -1.0])
    a = -phi[1:]
    theta = np.asarray(ma, dtype=float)
    psi = np.zeros(horizon)
    psi[0] = 1.0
    for j in range(1, horizon):
        acc = theta[j - 1] if j - 1 < len(theta) else 0.0
        for i in range(1, min(j, len(a)) + 1):
            acc += a[i - 1] * psi[j - i]
        psi[j] = acc
    return psi


def predict(model: dict, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts and standard errors for steps 1..horizon."""
    d, ar, ma = int(model["d"]), np.asarray(model["ar"], float), np.asarray(model["ma"], float)
    c = float(model["constant"]) if model["has_constant"] else 0.0
    levels = np.asarray(model["last_values"], dtype=float)
    w_hist = list(np.diff(levels, n=d)) if d else list(levels)
    e_hist = list(model["last_residuals"])
    w_future = []
    for h in range(horizon):
        val = c
        for i in range(len(ar)):
            val += ar[i] * w_hist[-1 - i]
        for j in range(len(ma)):
            lag = j + 1
            # Past innovations are known; future ones have expectation 0.
            idx = len(e_hist) - (lag - h)
            if lag > h and idx >= 0:
                val += ma[j] * e_hist[idx]
        w_hist.append(val)
        w_future.append(val)
    fc = np.asarray(w_future)
    for level in range(d, 0, -1):
        # Integrate once, starting from the last value of the series
        # differenced (level - 1) times.
        base = np.diff(levels, n=level - 1)[-1] if level - 1 else levels[-1]
        fc = base + np.cumsum(fc)
    psi = psi_weights(ar, ma, d, horizon)
    se = np.sqrt(float(model["sigma2"]) * np.cumsum(psi ** 2))
    return fc, se


def fit_candidates_frame(rows: pd.DataFrame, d, orders, columns) -> pd.DataFrame:
    """All candidates of one series (rows ``series_id, month, x``) as a frame."""
    rows = rows.sort_values("month")
    x = rows["x"].astype(float)
    if not np.isfinite(x).all():
        # Unreadable totals (NaN or infinite) are treated as missing months.
        x = x.where(np.isfinite(x)).interpolate(limit_direction="both").fillna(0.0)
    cands = candidate_models(x.to_numpy(dtype=float), d=d, orders=orders)
    out = pd.DataFrame(cands)
    out.insert(0, "series_id", int(rows["series_id"].iloc[0]))
    for col in ("p", "d", "q"):
        out[col] = out[col].astype("int32")
    return out[columns]
