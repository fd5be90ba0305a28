"""Forecasting operators over series tables ``(keys…, ds, y)``.

Closed-form forecasts (moving average, naive) are plain aggregates plus a
step sequence. Fitted models (smoothing, seasonal ARIMA, additive trend and
seasonality) run one series per group in ``applyInPandas``: Spark shuffles
the daily series by key, each task fits the series it holds with NumPy,
and the forward paths come back as rows. A series is at most a few thousand
days, so a group is always small; parallelism comes from the number of
series.
"""

from __future__ import annotations

import json
import os
import tempfile
import zipfile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.operators.clean import join_on_keys
from pricelab.operators.evaluate import sma_window
from pricelab.operators.fitting import MODEL_FAMILY

HORIZON = 56

# Candidate models by history tier, in the order they are tried.
TIER_CANDIDATES = {
    "full": ["SARIMA", "Prophet", "Holt-Winters"],
    "limited": ["SARIMA (no season)", "Prophet (no season)"],
    "trend_only": ["ExpSmoothing (trend)", "SMA"],
}
FULL_SPAN_DAYS = 730
LIMITED_SPAN_DAYS = 180

PATH_COLUMNS = ["model", "step", "ds", "forecast", "lower", "upper"]


def family_of(label):
    """Spark expression: the model family of a candidate label column."""
    fam = F.create_map(*[F.lit(x) for kv in MODEL_FAMILY.items() for x in kv])
    return F.when(label.startswith("SMA"), F.lit("sma")).otherwise(
        F.coalesce(F.try_element_at(fam, label), F.lit("unknown")))


def _steps(horizon: int):
    return F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")


def forecast_sma(s: DataFrame, keys: list[str], horizon: int = HORIZON, test_frac: float = 0.2) -> DataFrame:
    """Flat forecast at the mean of the last ``w`` observations of the whole
    series, ``w = min(14, n_train // 3)`` (``n_train`` if that is 0) from the
    training size of an 80/20 split; series need 2 observations."""
    whole = Window.partitionBy(*keys)
    desc = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    t = (s.withColumn("_n", F.count(F.lit(1)).over(whole))
         .withColumn("_rd", F.row_number().over(desc))
         .where(F.col("_n") >= 2))
    t = t.withColumn("_w", sma_window(F.floor(F.col("_n") * F.lit(1.0 - test_frac))))
    agg = t.groupBy(*keys, "_w").agg(F.avg(F.when(F.col("_rd") <= F.col("_w"), F.col("y"))).alias("_fc"),
                                     F.max("ds").alias("_last"))
    out = agg.select(*keys, F.concat(F.lit("SMA-"), F.col("_w").cast("string")).alias("model"), "_fc", "_last",
                     _steps(horizon))
    return out.select(*keys, "model", F.col("step").cast("int").alias("step"),
                      F.date_add("_last", F.col("step")).alias("ds"), F.col("_fc").alias("forecast"),
                      F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))


def forecast_naive(s: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """Flat forecast at the last observed value; no interval."""
    agg = s.groupBy(*keys).agg(F.max("ds").alias("_last"), F.max_by("y", "ds").alias("_fc"))
    out = agg.select(*keys, "_last", "_fc", _steps(horizon))
    return out.select(*keys, F.lit("Naive").alias("model"), F.col("step").cast("int").alias("step"),
                      F.date_add("_last", F.col("step")).alias("ds"), F.col("_fc").alias("forecast"),
                      F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))


def tier_of(span_days, full: int = FULL_SPAN_DAYS, limited: int = LIMITED_SPAN_DAYS):
    return (F.when(span_days >= full, "full").when(span_days >= limited, "limited").otherwise("trend_only"))


def assign_tiers(gaps: DataFrame, keys: list[str], full: int = FULL_SPAN_DAYS,
                 limited: int = LIMITED_SPAN_DAYS) -> DataFrame:
    """Model tier from the history span, and the candidates that tier tries."""
    tier = tier_of(F.col("span_days"), full, limited)
    cands = F.when(tier == "full", F.array(*[F.lit(m) for m in TIER_CANDIDATES["full"]])) \
        .when(tier == "limited", F.array(*[F.lit(m) for m in TIER_CANDIDATES["limited"]])) \
        .otherwise(F.array(*[F.lit(m) for m in TIER_CANDIDATES["trend_only"]]))
    return gaps.select(*keys, "span_days", tier.alias("tier"), cands.alias("candidates"))


def fit_partitions(spark: SparkSession) -> int:
    """Tasks for CPU-bound fitting: a few per core, so that adaptive
    coalescing of a small shuffle does not pack many fits into one task."""
    return max(8, spark.sparkContext.defaultParallelism * 4)


# ------------------------------------------------------------ fitted models

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session
    (once per application): the grouped fits run library code. On a cluster
    the package is installed on the workers or passed with ``--py-files``,
    so nothing is shipped from the driver's disk."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(tempfile.mkdtemp(prefix="pricelab-pkg-"), "pricelab.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(out)
    _SHIPPED.add(app)


def _path_schema(keys: list[str]) -> str:
    k = ", ".join(f"{c} string" for c in keys)
    return (f"{k}, model string, status string, step int, ds date, forecast double, "
            "lower double, upper double, params string")


def _params_json(out: dict) -> str:
    keep = {}
    for k, v in out.items():
        if k in ("forecast", "lower", "upper", "label"):
            continue
        if isinstance(v, (list, tuple, np.ndarray)):
            keep[k] = [float(x) for x in v]
        elif isinstance(v, (int, float, np.floating, np.integer)):
            keep[k] = [float(v)]
    return json.dumps(keep, sort_keys=True)


def _fit_group(keys: list[str]):
    """Grouped-map function: one series in, its candidates' paths out.

    Input is one row: keys, ``_days`` (since 1970) and ``_y`` of the observations
    in date order, ``_models`` (candidate labels), ``_h`` (horizon in days) and
    ``_w`` (moving-average window or null).
    A failed fit yields one row with its status and no step, so one bad
    series or candidate never fails the job.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        from pricelab.operators.fitting import fit_forecast

        key_vals = {k: pdf[k].iloc[0] for k in keys}
        days = np.asarray(pdf["_days"].iloc[0], dtype=np.int64)
        ds = days.astype("datetime64[D]")
        y = np.asarray(pdf["_y"].iloc[0], dtype=float)
        horizon = int(pdf["_h"].iloc[0])
        w = pdf["_w"].iloc[0]
        sma_w = None if pd.isna(w) else int(w)
        rows = []
        for label in pdf["_models"].iloc[0]:
            try:
                if len(y) < 2 or horizon < 1:
                    raise ValueError("insufficient_history")
                out = fit_forecast(label, days, y, horizon, sma_w)
                fc = np.asarray(out["forecast"], dtype=float)
                lo = out.get("lower")
                hi = out.get("upper")
                params = _params_json(out)
                for i in range(horizon):
                    rows.append({**key_vals, "model": out["label"], "status": "ok", "step": i + 1,
                                 "ds": (ds[-1] + np.timedelta64(i + 1, "D")).astype("datetime64[D]").item(),
                                 "forecast": fc[i],
                                 "lower": None if lo is None else float(lo[i]),
                                 "upper": None if hi is None else float(hi[i]), "params": params})
            except Exception as exc:  # a failed candidate becomes a status row
                rows.append({**key_vals, "model": label, "status": str(exc)[:200] or type(exc).__name__,
                             "step": None, "ds": None, "forecast": None, "lower": None, "upper": None,
                             "params": None})
        cols = [*keys, "model", "status", "step", "ds", "forecast", "lower", "upper", "params"]
        out_df = pd.DataFrame(rows, columns=cols)
        out_df["step"] = out_df["step"].astype("Int32")
        return out_df
    return fit


def fit_paths(spark: SparkSession, s: DataFrame, keys: list[str], models, horizon=HORIZON,
              sma_window_col=None) -> DataFrame:
    """Fit the given candidates to every series of ``s`` and return their paths.

    ``models`` is a list of labels or a Column holding each series' labels;
    ``horizon`` an int or a Column (days past the series' last observation).
    Each series is packed into one row, which is shuffled by series key into a
    fixed number of partitions so that CPU-heavy fits spread over all cores.
    """
    ship_package(spark)
    m = models if not isinstance(models, list) else F.array(*[F.lit(x) for x in models])
    h = horizon if not isinstance(horizon, int) else F.lit(horizon)
    w = sma_window_col if sma_window_col is not None else F.lit(None).cast("int")
    given = {"_models": m, "_h": h.cast("int"), "_w": w.cast("int")}
    packed = s.select(*keys, F.struct(F.unix_date("ds").alias("d"), "y").alias("_o"), *[c.alias(n) for n, c in given.items()]).groupBy(
        *keys).agg(F.array_sort(F.collect_list("_o")).alias("_o"), *[F.first(n).alias(n) for n in given])
    prepared = packed.select(*keys, F.col("_o.d").alias("_days"), F.col("_o.y").alias("_y"), *given)
    prepared = prepared.repartition(fit_partitions(spark), *keys)
    return prepared.groupBy(*keys).applyInPandas(_fit_group(keys), _path_schema(keys))


def series_with_tiers(s: DataFrame, keys: list[str]) -> DataFrame:
    """Attach each series' history span, tier and candidate list."""
    whole = Window.partitionBy(*keys)
    span = (F.datediff(F.max("ds").over(whole), F.min("ds").over(whole)) + 1).cast("long")
    spanned = s.withColumn("span_days", span)
    return assign_tiers(spanned, [*s.columns])


def backtest(spark: SparkSession, s: DataFrame, keys: list[str], test_frac: float = 0.2) -> DataFrame:
    """Backtest each series' tier candidates on one chronological split.

    Spark numbers the observations and cuts train from test; the grouped fit
    sees only the training rows and forecasts through the last test date;
    Spark then aligns the paths with the observed test dates (interpolated
    days are never scored) and computes RMSE, MAE and MAPE per candidate.
    A failed candidate has no score row.
    """
    from pricelab.operators.evaluate import align_predictions, forecast_metrics
    from pricelab.operators.series import chronological_split

    whole = Window.partitionBy(*keys)
    split = chronological_split(series_with_tiers(s, keys), keys, test_frac)
    train_end = F.max(F.when(F.col("part") == "train", F.col("ds"))).over(whole)
    split = split.withColumn("_h", F.datediff(F.max("ds").over(whole), train_end))
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    fit_in = train.where(F.col("_h") >= 1)
    models = F.transform("candidates", lambda c: F.when(c == "SMA", F.lit("SMA")).otherwise(c))
    paths = fit_paths(spark, fit_in, keys, models, F.col("_h"), sma_window(F.col("n_train")))
    ok = paths.where(F.col("status") == "ok").select(*keys, "model", "ds", "forecast")
    scores = forecast_metrics(align_predictions(test, ok, keys), keys)
    sizes = split.groupBy(*keys).agg(F.first("n_train").alias("n_train"))
    return (join_on_keys(scores, sizes, keys, "inner")
            .select(*keys, "model", "rmse", "mae", "mape", "n_train", "n_test"))


def forecast_chosen(spark: SparkSession, s: DataFrame, best: DataFrame, keys: list[str],
                    horizon: int = HORIZON, test_frac: float = 0.2) -> DataFrame:
    """Refit each series' chosen model on its whole history and forecast
    ``horizon`` days from the day after its last observation.

    A series needs 2 observations. Where the chosen model is missing or its
    fit fails, the path falls back to the naive last-value forecast, marked
    in ``status``. The moving average reuses the window its training size
    gave in the backtest.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    with_n = s.withColumn("_n", n).where(F.col("_n") >= 2)
    chosen = join_on_keys(with_n, best.select(*keys, "model"), keys, "left")
    label = F.coalesce(F.col("model"), F.lit("Naive"))
    w = F.when(label.startswith("SMA-"), F.split_part(label, F.lit("-"), F.lit(2)).try_cast("int"))
    w = F.coalesce(w, sma_window(F.floor(F.col("_n") * F.lit(1.0 - test_frac))))
    labels = F.array_distinct(F.array(F.when(label.startswith("SMA-"), F.lit("SMA")).otherwise(label),
                                      F.lit("Naive")))
    chosen = chosen.select(*keys, "ds", "y", labels.alias("_labels"), w.alias("_wsel"))
    paths = fit_paths(spark, chosen, keys, F.col("_labels"), horizon, F.col("_wsel"))
    ok = paths.where(F.col("status") == "ok")
    rank = F.when(F.col("model") == "Naive", 1).otherwise(0)
    pick = (ok.withColumn("_r", F.dense_rank().over(Window.partitionBy(*keys).orderBy(rank)))
            .where(F.col("_r") == 1).drop("_r"))
    return pick.withColumn("status", F.when(F.col("model") == "Naive", "fallback").otherwise("ok"))
