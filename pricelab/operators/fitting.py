"""Per-series model fitting with NumPy, called inside grouped pandas UDFs.

Each function takes one series' values (already in date order) and returns
the fitted parameters and a forward path. They are deterministic, run a
bounded amount of work per series, and never touch Spark.

Models:

* Holt's additive-trend smoothing, weights found by a vectorised grid
  search refined around the best cells;
* additive Holt-Winters with a yearly period;
* seasonal ARIMA: differencing chosen by KPSS tests and seasonal strength,
  orders by a stepwise AIC search, each candidate fitted by the
  Hannan–Rissanen regressions (a long autoregression supplies residuals,
  then one least-squares fit of the ARMA terms), intervals from the
  psi-weights;
* an additive model of a piecewise-linear trend with changepoints plus
  yearly and weekly Fourier terms, fitted by penalised least squares on the
  observed dates.
"""

from __future__ import annotations

import math

import numpy as np

# Two-sided 80% interval: the 90th percentile of the standard normal.
Z80 = 1.2815515655446004


def regularize(days: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Daily grid from the first to the last observed day, linearly interpolated."""
    grid = np.arange(days[0], days[-1] + 1)
    return grid, np.interp(grid, days, y)


# ---------------------------------------------------------------- Holt


def holt_sse(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray):
    """One-step squared error of Holt's method for many (alpha, beta) at once.

    ``level_0 = y_0``, ``slope_0 = y_1 - y_0``; the error at t is
    ``y_t - (level_{t-1} + slope_{t-1})`` for t = 1..T.
    """
    level = np.full(alpha.shape, y[0], dtype=float)
    slope = np.full(alpha.shape, y[1] - y[0], dtype=float)
    sse = np.zeros(alpha.shape)
    for t in range(1, len(y)):
        pred = level + slope
        err = y[t] - pred
        sse += err * err
        new_level = alpha * y[t] + (1.0 - alpha) * pred
        slope = beta * (new_level - level) + (1.0 - beta) * slope
        level = new_level
    return sse, level, slope


def _refine_grid(best: np.ndarray, step: float, points: int = 11) -> np.ndarray:
    offs = (np.arange(points) - points // 2) * step
    cands = []
    for a0, b0 in best:
        aa, bb = np.meshgrid(np.clip(a0 + offs, 0, 1), np.clip(b0 + offs, 0, 1))
        cands.append(np.stack([aa.ravel(), bb.ravel()], axis=1))
    return np.unique(np.concatenate(cands), axis=0)


def fit_holt(y: np.ndarray, horizon: int) -> dict:
    """Least-squares Holt weights in [0, 1]² and the forward path."""
    g = np.linspace(0.0, 1.0, 21)
    aa, bb = np.meshgrid(g, g)
    params = np.stack([aa.ravel(), bb.ravel()], axis=1)
    sse, _, _ = holt_sse(y, params[:, 0], params[:, 1])
    step = 0.05
    for _ in range(4):
        top = params[np.argsort(sse)[:3]]
        step /= 5.0 if step < 0.05 else 2.0
        params = np.concatenate([top, _refine_grid(top, step)])
        sse, _, _ = holt_sse(y, params[:, 0], params[:, 1])
    i = int(np.argmin(sse))
    a, b = params[i]
    s, level, slope = holt_sse(y, np.array([a]), np.array([b]))
    h = np.arange(1, horizon + 1)
    return {"alpha": float(a), "beta": float(b), "sse": float(s[0]),
            "forecast": level[0] + h * slope[0], "lower": None, "upper": None}


# ---------------------------------------------------------- Holt-Winters


def _hw_run(y, m, alpha, beta, gamma):
    n = len(y)
    level = np.full(alpha.shape, y[:m].mean())
    slope = np.full(alpha.shape, (y[m:2 * m].mean() - y[:m].mean()) / m)
    season = np.tile(y[:m] - y[:m].mean(), (len(alpha), 1))
    sse = np.zeros(alpha.shape)
    for t in range(m, n):
        k = t % m
        s_old = season[:, k]
        pred = level + slope + s_old
        err = y[t] - pred
        sse += err * err
        new_level = alpha * (y[t] - s_old) + (1 - alpha) * (level + slope)
        season[:, k] = gamma * (y[t] - level - slope) + (1 - gamma) * s_old
        slope = beta * (new_level - level) + (1 - beta) * slope
        level = new_level
    return sse, level, slope, season


def fit_holt_winters(y: np.ndarray, horizon: int, period: int = 365) -> dict:
    """Additive trend and season; needs two full cycles."""
    m = period
    if len(y) < 2 * m:
        raise ValueError("insufficient_history")
    ga = np.array([0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9])
    gb = np.array([0.0, 0.01, 0.05, 0.1, 0.2])
    gg = np.array([0.0, 0.05, 0.1, 0.3, 0.5])
    A, B, G = (x.ravel() for x in np.meshgrid(ga, gb, gg))
    sse, *_ = _hw_run(y, m, A, B, G)
    i = int(np.argmin(sse))
    offs = np.array([-0.02, -0.01, 0.0, 0.01, 0.02])
    A2, B2, G2 = (x.ravel() for x in np.meshgrid(np.clip(A[i] + offs, 0, 1), np.clip(B[i] + offs, 0, 1),
                                                   np.clip(G[i] + offs, 0, 1)))
    sse2, level, slope, season = _hw_run(y, m, A2, B2, G2)
    j = int(np.argmin(sse2))
    a, b, g = A2[j], B2[j], G2[j]
    n = len(y)
    h = np.arange(1, horizon + 1)
    fc = level[j] + h * slope[j] + season[j, (n - 1 + h) % m]
    sigma = math.sqrt(sse2[j] / max(1, n - m))
    var = np.array([1 + sum((a * (1 + k * b)) ** 2 for k in range(1, hh)) for hh in h])
    half = Z80 * sigma * np.sqrt(var)
    return {"alpha": float(a), "beta": float(b), "gamma": float(g), "sse": float(sse2[j]),
            "forecast": fc, "lower": fc - half, "upper": fc + half}


# --------------------------------------------------------------- ARIMA


def _difference(y: np.ndarray, d: int, D: int, m: int) -> np.ndarray:
    w = y.astype(float)
    for _ in range(D):
        w = w[m:] - w[:-m]
    for _ in range(d):
        w = np.diff(w)
    return w


def kpss_level(x: np.ndarray) -> float:
    """KPSS statistic for level stationarity with a Bartlett long-run variance."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(3 * math.sqrt(n) / 13)
    lrv = e @ e / n
    for k in range(1, lags + 1):
        lrv += 2 * (1 - k / (lags + 1)) * (e[k:] @ e[:-k]) / n
    return float(s @ s / (n * n * lrv)) if lrv > 0 else 0.0


def choose_d(y: np.ndarray, max_d: int = 2, crit: float = 0.463) -> int:
    """Differences until the KPSS test (5% level) no longer rejects."""
    d, w = 0, y.astype(float)
    while d < max_d and len(w) > 10 and kpss_level(w) > crit:
        w = np.diff(w)
        d += 1
    return d


def seasonal_strength(y: np.ndarray, m: int) -> float:
    """Share of detrended variance explained by the phase means (0..1)."""
    n = len(y)
    if n < 2 * m + 1:
        return 0.0
    kernel = np.ones(m) / m
    trend = np.convolve(y, kernel, mode="same")
    x = (y - trend)[m:-m] if n > 2 * m + 2 else y - trend
    phase = np.arange(len(x)) % m
    means = np.array([x[phase == k].mean() for k in range(m)])
    rem = x - means[phase]
    tot = np.var(x)
    return 0.0 if tot <= 0 else max(0.0, 1.0 - np.var(rem) / tot)


def _lag_matrix(v: np.ndarray, lags: list[int], start: int) -> np.ndarray:
    n = len(v)
    return np.stack([v[start - L:n - L] for L in lags], axis=1) if lags else np.empty((n - start, 0))


def _hr_fit(w: np.ndarray, p: int, q: int, P: int, Q: int, m: int, const: bool):
    """Hannan–Rissanen fit of an ARMA with additive seasonal lags to ``w``."""
    n = len(w)
    k = min(max(10, 3 * m), n // 4)
    ar_lags = list(range(1, p + 1)) + [j * m for j in range(1, P + 1)]
    ma_lags = list(range(1, q + 1)) + [j * m for j in range(1, Q + 1)]
    # Stage 1: long autoregression for residual estimates.
    X1 = np.column_stack([np.ones(n - k), _lag_matrix(w, list(range(1, k + 1)), k)])
    beta1, *_ = np.linalg.lstsq(X1, w[k:], rcond=None)
    e = np.zeros(n)
    e[k:] = w[k:] - X1 @ beta1
    start = k + max(ar_lags + ma_lags + [0])
    if n - start < 10 + len(ar_lags) + len(ma_lags):
        raise ValueError("too short for order")
    cols = [np.ones(n - start)] if const else []
    X = np.column_stack(cols + [_lag_matrix(w, ar_lags, start), _lag_matrix(e, ma_lags, start)])
    beta, *_ = np.linalg.lstsq(X, w[start:], rcond=None)
    resid = w[start:] - X @ beta
    n_eff = len(resid)
    sigma2 = float(resid @ resid / n_eff)
    npar = X.shape[1] + 1
    aic = n_eff * math.log(max(sigma2, 1e-12)) + 2 * npar
    c = float(beta[0]) if const else 0.0
    off = 1 if const else 0
    phi = dict(zip(ar_lags, beta[off:off + len(ar_lags)]))
    theta = dict(zip(ma_lags, beta[off + len(ar_lags):]))
    return {"aic": aic, "sigma2": sigma2, "c": c, "phi": phi, "theta": theta}


def _poly(coefs: dict, sign: float, size: int) -> np.ndarray:
    p = np.zeros(size)
    p[0] = 1.0
    for lag, v in coefs.items():
        p[lag] += sign * v
    return p


def sarima_forecast(y: np.ndarray, fit: dict, d: int, D: int, m: int, horizon: int):
    """Forecast y from the fitted differenced ARMA, with psi-weight intervals."""
    size = max([0] + list(fit["phi"]) + list(fit["theta"])) + 1
    ar = _poly(fit["phi"], -1.0, size)
    full = ar
    for _ in range(d):
        full = np.convolve(full, [1.0, -1.0])
    for _ in range(D):
        seas = np.zeros(m + 1)
        seas[0], seas[m] = 1.0, -1.0
        full = np.convolve(full, seas)
    a = -full[1:]
    b = _poly(fit["theta"], 1.0, size)[1:]
    c = fit["c"]
    n, pa, qb = len(y), len(a), len(b)
    e = np.zeros(n + horizon)
    yy = np.concatenate([y.astype(float), np.zeros(horizon)])
    for t in range(n):
        if t >= pa:
            pred = c + a @ yy[t - pa:t][::-1] + (b @ e[t - qb:t][::-1] if t >= qb else 0.0)
            e[t] = yy[t] - pred
    for t in range(n, n + horizon):
        yy[t] = c + a @ yy[t - pa:t][::-1] + (b @ e[t - qb:t][::-1] if qb else 0.0)
    fc = yy[n:]
    psi = np.zeros(horizon)
    psi[0] = 1.0
    for j in range(1, horizon):
        acc = b[j - 1] if j - 1 < qb else 0.0
        for k in range(1, min(j, pa) + 1):
            acc += a[k - 1] * psi[j - k]
        psi[j] = acc
    half = Z80 * np.sqrt(fit["sigma2"] * np.cumsum(psi ** 2))
    return fc, fc - half, fc + half


def fit_sarima(y: np.ndarray, horizon: int, m: int = 7, max_pq: int = 3, max_PQ: int = 2,
               max_steps: int = 30) -> dict:
    """Stepwise seasonal ARIMA order search by AIC on a daily regular series."""
    y = y.astype(float)
    D = 1 if seasonal_strength(y, m) > 0.64 else 0
    d = choose_d(_difference(y, 0, D, m))
    w = _difference(y, d, D, m)
    const = d + D < 2
    seen: dict[tuple, dict | None] = {}

    def score(order):
        if order not in seen:
            try:
                seen[order] = _hr_fit(w, *order, m, const)
            except (ValueError, np.linalg.LinAlgError):
                seen[order] = None
        f = seen[order]
        return math.inf if f is None else f["aic"]

    starts = [(2, 2, 1, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1)]
    starts = [(p, q, min(P, max_PQ), min(Q, max_PQ)) for p, q, P, Q in starts]
    best = min(starts, key=score)
    for _ in range(max_steps):
        p, q, P, Q = best
        nbrs = [(p + dp, q + dq, P + dP, Q + dQ)
                for dp, dq, dP, dQ in [(1, 0, 0, 0), (-1, 0, 0, 0), (0, 1, 0, 0), (0, -1, 0, 0),
                                       (1, 1, 0, 0), (-1, -1, 0, 0), (0, 0, 1, 0), (0, 0, -1, 0),
                                       (0, 0, 0, 1), (0, 0, 0, -1)]]
        nbrs = [o for o in nbrs if 0 <= o[0] <= max_pq and 0 <= o[1] <= max_pq
                and 0 <= o[2] <= max_PQ and 0 <= o[3] <= max_PQ]
        cand = min(nbrs, key=score) if nbrs else best
        if score(cand) < score(best) - 1e-9:
            best = cand
        else:
            break
    fit = seen.get(best)
    if fit is None:
        raise ValueError("no ARIMA order could be fitted")
    fc, lo, hi = sarima_forecast(y, fit, d, D, m, horizon)
    scale = max(1.0, float(np.max(np.abs(y))))
    if not np.all(np.isfinite(fc)) or np.max(np.abs(fc)) > 1e3 * scale:
        raise ValueError("unstable ARIMA forecast")
    p, q, P, Q = best
    return {"order": [p, d, q], "seasonal_order": [P, D, Q, m], "aic": fit["aic"], "sigma2": fit["sigma2"],
            "forecast": fc, "lower": lo, "upper": hi}


# ------------------------------------------------------- additive model


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    x = 2 * np.pi * days[:, None] * np.arange(1, order + 1)[None, :] / period
    return np.concatenate([np.sin(x), np.cos(x)], axis=1)


def _additive_design(days, t0, span, cps, yearly, weekly):
    t = (days - t0) / span
    cols = [np.ones_like(t), t] + [np.maximum(t - c, 0.0) for c in cps]
    X = np.column_stack(cols)
    blocks, kinds = [X], [0] * 2 + [1] * len(cps)
    if yearly:
        F = _fourier(days.astype(float), 365.25, 10)
        blocks.append(F)
        kinds += [2] * F.shape[1]
    if weekly:
        F = _fourier(days.astype(float), 7.0, 3)
        blocks.append(F)
        kinds += [2] * F.shape[1]
    return np.concatenate(blocks, axis=1), np.array(kinds)


def fit_additive(days: np.ndarray, y: np.ndarray, horizon: int, yearly: bool = True, weekly: bool = True,
                 changepoint_scale: float = 0.05, season_scale: float = 10.0, n_changepoints: int = 25,
                 changepoint_range: float = 0.8) -> dict:
    """Piecewise-linear trend plus Fourier seasonality on observed days.

    Time is scaled to [0, 1] and y by its largest magnitude. Up to 25
    changepoints sit evenly among the first 80% of observations. Yearly
    terms need two years of history and weekly terms two weeks, else they
    are left out. The changepoint and seasonal coefficients carry ridge
    penalties whose strength is the residual variance of a straight-line
    fit over the prior scale squared, so a short series cannot be
    interpolated exactly; the interval widens with the horizon relative to
    the history length.
    """
    days = days.astype(float)
    y = y.astype(float)
    n = len(y)
    if n < 4:
        raise ValueError("too few observations")
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    t0, span = days[0], max(days[-1] - days[0], 1.0)
    k = min(n_changepoints, max(0, int(changepoint_range * n) - 1))
    idx = np.linspace(0, int(changepoint_range * (n - 1)), k + 2)[1:-1].astype(int) if k else []
    cps = [(days[i] - t0) / span for i in idx]
    yearly = yearly and span >= 730
    weekly = weekly and span >= 14
    X, kinds = _additive_design(days, t0, span, cps, yearly, weekly)
    line = X[:, :2]
    r = ys - line @ np.linalg.lstsq(line, ys, rcond=None)[0]
    sigma2 = max(float(r @ r) / max(1, n - 2), 1e-8)
    pen = np.where(kinds == 0, 0.0, np.where(kinds == 1, sigma2 / changepoint_scale ** 2,
                                              sigma2 / season_scale ** 2))
    beta = np.linalg.solve(X.T @ X + np.diag(pen) + 1e-9 * np.eye(X.shape[1]), X.T @ ys)
    resid = ys - X @ beta
    sd = math.sqrt(float(resid @ resid) / max(1, n - 1)) * scale
    fut = days[-1] + np.arange(1, horizon + 1)
    Xf, _ = _additive_design(fut, t0, span, cps, yearly, weekly)
    fc = (Xf @ beta) * scale
    h = np.arange(1, horizon + 1)
    half = Z80 * sd * np.sqrt(1.0 + h / n)
    return {"changepoints": [float(c) for c in cps], "beta": [float(b) for b in beta], "sigma": sd,
            "forecast": fc, "lower": fc - half, "upper": fc + half}


# ------------------------------------------------------------- dispatch


# Model family of each candidate label (moving-average labels carry their
# window, as in ``SMA-14``).
MODEL_FAMILY = {
    "SARIMA": "sarima", "SARIMA (no season)": "sarima",
    "Prophet": "additive", "Prophet (no season)": "additive",
    "Holt-Winters": "holt_winters", "ExpSmoothing (trend)": "holt", "Naive": "naive",
}


def model_family(label: str) -> str:
    if label.startswith("SMA"):
        return "sma"
    return MODEL_FAMILY.get(label, "unknown")


def sma_window_size(n_train: int, cap: int = 14, divisor: int = 3) -> int:
    w = min(cap, n_train // divisor)
    return n_train if w == 0 else w


def fit_forecast(label: str, days: np.ndarray, y: np.ndarray, horizon: int, sma_w: int | None = None) -> dict:
    """Fit one candidate on observed ``(days, y)`` (days as integers) and
    forecast ``horizon`` days past the last observed day.

    Returns the forward path (length ``horizon``) with bounds where the model
    gives an interval, plus the fitted parameters.
    """
    fam = model_family(label)
    if fam == "sma":
        w = sma_w or sma_window_size(int(math.floor(0.8 * len(y))))
        fc = np.full(horizon, float(np.mean(y[-w:])))
        return {"label": f"SMA-{w}", "window": w, "forecast": fc, "lower": None, "upper": None}
    if fam == "naive":
        return {"label": label, "forecast": np.full(horizon, float(y[-1])), "lower": None, "upper": None}
    if fam == "additive":
        out = fit_additive(days, y, horizon, yearly=(label == "Prophet"))
        out["label"] = label
        return out
    grid, reg = regularize(days, y)
    if fam == "holt":
        if len(reg) < 10:
            raise ValueError("too few rows for smoothing")
        out = fit_holt(reg, horizon)
    elif fam == "holt_winters":
        out = fit_holt_winters(reg, horizon)
    elif fam == "sarima":
        if len(reg) < 30:
            raise ValueError("too few rows for ARIMA")
        out = fit_sarima(reg, horizon, m=7, max_PQ=2 if label == "SARIMA" else 1)
    else:
        raise ValueError(f"unknown model {label}")
    out["label"] = label
    return out
