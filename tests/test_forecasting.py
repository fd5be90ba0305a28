"""Fitted forecasts, the backtest, the chosen-model paths, the model store and
the market card, checked by brute force and by their own invariants."""

import datetime as dt

import numpy as np
import pytest

from helpers import duck
from pricelab.operators import fitting as K
from pricelab.plans import decisions as PD
from pricelab.plans import forecasting as PF
from pricelab.plans.decisions import DECISION_BASE_SQL
from pricelab.plans.series import MARKET_SERIES_SQL, REGULARIZE_DAILY_SQL

KEYS = ["commodity", "state", "market"]


def _clean_key(k):
    return tuple(None if (v is None or (isinstance(v, float) and np.isnan(v))) else v for v in k)


def _by_key(pdf):
    return {_clean_key(k): g for k, g in pdf.groupby(KEYS, dropna=False)}


def _key(row):
    return _clean_key(tuple(row[k] for k in KEYS))


# ------------------------------------------------------------------ kernels


def test_holt_beats_dense_grid():
    rng = np.random.default_rng(1)
    t = np.arange(300)
    y = 200 + 2.5 * t + np.cumsum(rng.normal(0, 3, 300))
    fit = K.fit_holt(y, 10)
    a, b = np.meshgrid(np.linspace(0, 1, 101), np.linspace(0, 1, 101))
    sse, *_ = K.holt_sse(y, a.ravel(), b.ravel())
    assert fit["sse"] <= 1.001 * sse.min()
    own, level, slope = K.holt_sse(y, np.array([fit["alpha"]]), np.array([fit["beta"]]))
    assert own[0] == pytest.approx(fit["sse"])
    assert np.allclose(fit["forecast"], level[0] + np.arange(1, 11) * slope[0])


def test_sarima_finds_autoregression():
    rng = np.random.default_rng(2)
    e = rng.normal(0, 1, 600)
    y = np.zeros(600)
    for i in range(1, 600):
        y[i] = 0.7 * y[i - 1] + e[i]
    fit = K.fit_sarima(y + 100, 14)
    assert fit["order"][1] == 0
    assert fit["order"][0] >= 1
    assert np.all(fit["lower"] < fit["forecast"]) and np.all(fit["forecast"] < fit["upper"])
    # The interval widens with the horizon.
    width = fit["upper"] - fit["lower"]
    assert width[-1] >= width[0]


def test_additive_recovers_weekly_pattern():
    days = np.arange(19000, 19000 + 400)
    week = np.array([0, 5, 10, 15, 10, 5, 0], dtype=float)
    y = 1000 + 0.5 * (days - days[0]) + week[days % 7]
    fit = K.fit_additive(days, y, 14)
    fut = days[-1] + np.arange(1, 15)
    truth = 1000 + 0.5 * (fut - days[0]) + week[fut % 7]
    assert np.max(np.abs(fit["forecast"] - truth)) < 3.0


def test_holt_winters_needs_two_cycles():
    with pytest.raises(ValueError, match="insufficient_history"):
        K.fit_holt_winters(np.ones(729), 56)
    t = np.arange(800)
    y = 500 + 50 * np.sin(2 * np.pi * t / 365) + 0.1 * t
    fit = K.fit_holt_winters(y, 56)
    truth = 500 + 50 * np.sin(2 * np.pi * (800 + np.arange(56)) / 365) + 0.1 * (800 + np.arange(56))
    assert np.max(np.abs(fit["forecast"] - truth)) < 15.0


def test_sma_window_rule():
    assert K.sma_window_size(49) == 14
    assert K.sma_window_size(30) == 10
    assert K.sma_window_size(2) == 2


# ------------------------------------------------------------------ Spark jobs


def test_forecast_holt_against_brute_force(spark, small_dir):
    got = PF.forecast_holt(spark, small_dir).toPandas()
    reg = duck(small_dir).sql(REGULARIZE_DAILY_SQL).df().sort_values([*KEYS, "ds"])
    series = {k: g["y"].to_numpy(float) for k, g in _by_key(reg).items()}
    lasts = {k: g["ds"].max() for k, g in _by_key(reg).items()}
    wanted = {k for k, y in series.items() if len(y) >= 10}
    by_key = _by_key(got)
    assert set(by_key) == wanted
    a, b = np.meshgrid(np.linspace(0, 1, 51), np.linspace(0, 1, 51))
    for k, g in by_key.items():
        y = series[k]
        g = g.sort_values("step")
        assert list(g["step"]) == list(range(1, 57))
        assert set(g["model"]) == {"ExpSmoothing (trend)"}
        alpha, beta, sse = g["alpha"].iloc[0], g["beta"].iloc[0], g["sse"].iloc[0]
        assert 0 <= alpha <= 1 and 0 <= beta <= 1
        own, level, slope = K.holt_sse(y, np.array([alpha]), np.array([beta]))
        assert own[0] == pytest.approx(sse, rel=1e-9, abs=1e-9)
        assert np.allclose(g["forecast"].to_numpy(), level[0] + np.arange(1, 57) * slope[0])
        grid, *_ = K.holt_sse(y, a.ravel(), b.ravel())
        assert sse <= 1.001 * grid.min() + 1e-9
        last = lasts[k].date() if hasattr(lasts[k], "date") else lasts[k]
        assert list(g["ds"]) == [last + dt.timedelta(days=h) for h in range(1, 57)]


def test_fitted_paths_are_whole(spark, small_dir):
    for fn in (PF.forecast_sarima, PF.forecast_additive, PF.forecast_holt_winters):
        pdf = fn(spark, small_dir).toPandas()
        assert len(pdf) > 0
        ok = pdf[pdf["status"] == "ok"]
        for _, g in ok.groupby([*KEYS, "model"], dropna=False):
            assert sorted(g["step"].astype(int)) == list(range(1, 57))
            assert g["forecast"].notna().all()
            assert (g["lower"] <= g["forecast"] + 1e-9).all() and (g["forecast"] <= g["upper"] + 1e-9).all()
        failed = pdf[pdf["status"] != "ok"]
        assert failed["step"].isna().all()


def test_backtest_moving_average_agrees_with_closed_form(spark, small_dir, tmp_path):
    scores = PF.backtest_job(spark, small_dir, str(tmp_path / "bt")).toPandas()
    assert len(scores) > 0
    assert (scores["n_test"] > 0).all()
    sma = scores[scores["model"].str.startswith("SMA")]
    closed = PD.backtest_sma(spark, small_dir).toPandas()
    closed = {(*_key(r), r["model"]): r for _, r in closed.iterrows()}
    assert len(sma) > 0
    for _, r in sma.iterrows():
        c = closed[(*_key(r), r["model"])]
        for m in ("rmse", "mae", "mape"):
            assert r[m] == pytest.approx(c[m], rel=1e-9, nan_ok=True)
        assert r["n_train"] == c["n_train"] and r["n_test"] == c["n_test"]


def test_backtest_candidates_follow_tiers(spark, small_dir, tmp_path):
    scores = PF.backtest_job(spark, small_dir, str(tmp_path / "bt")).toPandas()
    tiers = duck(small_dir).sql(MARKET_SERIES_SQL.replace("SELECT * FROM ms", """
        SELECT commodity, state, market, max(ds) - min(ds) AS span FROM ms GROUP BY ALL""")).df()
    span = {_key(r): r["span"] for _, r in tiers.iterrows()}
    allowed = {"full": {"SARIMA", "Prophet", "Holt-Winters"},
               "limited": {"SARIMA (no season)", "Prophet (no season)"},
               "trend_only": {"ExpSmoothing (trend)", "SMA"}}
    for _, r in scores[scores["state"].notna()].iterrows():
        s = span[_key(r)]
        tier = "full" if s >= 730 else "limited" if s >= 180 else "trend_only"
        label = "SMA" if r["model"].startswith("SMA") else r["model"]
        assert label in allowed[tier]


def test_forecast_best_job_paths(spark, small_dir, tmp_path):
    paths = PF.forecast_best_job(spark, small_dir, str(tmp_path / "fb")).toPandas()
    best = duck(small_dir).sql(DECISION_BASE_SQL + " SELECT commodity, state, market, model FROM best").df()
    chosen = {_key(r): r["model"] for _, r in best.iterrows()}
    assert len(paths) > 0
    for k, g in _by_key(paths).items():
        g = g.sort_values("step")
        assert list(g["step"]) == list(range(1, 57))
        model = g["model"].iloc[0]
        if g["status"].iloc[0] == "fallback":
            assert model == "Naive"
        else:
            want = chosen[k]
            assert model == want or (want.startswith("SMA") and model.startswith("SMA"))
        d = list(g["ds"])
        assert all((b - a).days == 1 for a, b in zip(d, d[1:]))


def test_model_store_keeps_failures(spark, small_dir, tmp_path):
    store = PF.model_store_job(spark, small_dir, str(tmp_path / "ms")).toPandas()
    assert len(store) > 0
    assert store.duplicated([*KEYS, "model"]).sum() == 0
    ok = store[store["status"] == "ok"]
    assert ok["params"].map(lambda p: p is not None and len(p) > 0).all()
    assert set(store["family"]) <= {"sarima", "additive", "holt_winters", "holt", "sma", "naive"}


def test_market_card_masking(spark, small_dir, tmp_path):
    card = PD.market_card_job(spark, small_dir, str(tmp_path / "card")).toPandas()
    assert card.duplicated(KEYS).sum() == 0
    assert card["signal"].isin(["Sell", "Hold", "Monitor"]).all()
    trend = card[card["tier"] == "trend_only"]
    for c in ("forecast_end", "forecast_lower", "forecast_upper", "move_pct", "threshold_pct",
              "forecast_min", "forecast_max"):
        assert trend[c].isna().all()
    assert trend["direction"].isna().all()
    # A suppressed series hides its point forecast but keeps the interval.
    sup = card[card["suppressed"]]
    for c in ("forecast_end", "move_pct", "threshold_pct"):
        assert sup[c].isna().all()
    no_model = card[card["model"].isna()]
    assert (no_model["signal"] == "Monitor").all() and (no_model["model_mape"] == 0).all()
    assert card["sparkline"].map(len).max() <= 60
