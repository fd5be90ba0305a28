"""Fitted forecasting jobs: per-model forward paths, the backtest, the chosen
model's refit and forward path, and the fitted-model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.operators import forecast as FC
from pricelab.operators import evaluate as EV
from pricelab.operators import series as SR
from pricelab.operators.clean import join_on_keys
from pricelab.plans import common
from pricelab.sources.io import write_table
from pricelab.sources.tables import SERIES_KEYS, read_table
from pricelab.sources.workspace import job_dir

K = SERIES_KEYS


def _ms(spark, data_dir):
    return common.market_series(spark, data_dir).select(*K, "ds", "y")


def _with_params(paths: DataFrame, names: list[str]) -> DataFrame:
    parsed = F.from_json("params", "map<string,array<double>>")
    return paths.select("*", *[F.try_element_at(parsed, F.lit(n))[0].alias(n) for n in names])


def forecast_holt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive-trend smoothing fitted to each regularised market series
    (at least 10 days), with its weights, error and a 56-day path."""
    reg = SR.regularize_daily(_ms(spark, data_dir), K).select(*K, "ds", "y")
    n = F.count(F.lit(1)).over(Window.partitionBy(*K))
    reg = reg.withColumn("_n", n).where(F.col("_n") >= 10).drop("_n")
    paths = FC.fit_paths(spark, reg, K, ["ExpSmoothing (trend)"])
    ok = _with_params(paths.where(F.col("status") == "ok"), ["alpha", "beta", "sse"])
    return ok.select(*K, "model", "step", "ds", "forecast", "alpha", "beta", "sse")


def forecast_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive trend and yearly season fitted to each regularised market
    series; series shorter than two yearly cycles report
    ``insufficient_history`` instead of a path."""
    reg = SR.regularize_daily(_ms(spark, data_dir), K).select(*K, "ds", "y")
    paths = FC.fit_paths(spark, reg, K, ["Holt-Winters"])
    return paths.select(*K, "model", "status", "step", "ds", "forecast", "lower", "upper")


def forecast_sarima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stepwise seasonal ARIMA (weekly season) per market series, with a
    56-day path and an 80% interval; the chosen orders are in ``params``."""
    paths = FC.fit_paths(spark, _ms(spark, data_dir), K, ["SARIMA"])
    return paths.select(*K, "model", "status", "step", "ds", "forecast", "lower", "upper", "params")


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise-linear trend with yearly and weekly Fourier terms, fitted on
    the observed dates of each market series, with an 80% interval."""
    paths = FC.fit_paths(spark, _ms(spark, data_dir), K, ["Prophet"])
    return paths.select(*K, "model", "status", "step", "ds", "forecast", "lower", "upper")


def backtest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backtest every market and national series' tier candidates on an 80/20
    chronological split and store the scores (the shape of ``model_scores``)."""
    out_dir = out_dir or job_dir(spark, "backtest")
    scores = common.per_series(spark, data_dir, lambda s: FC.backtest(spark, s, K))
    write_table(scores, f"{out_dir}/model_scores", order_by=[*K, "model"])
    return spark.read.parquet(f"{out_dir}/model_scores")


def forecast_best_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit each series' chosen stored candidate on its full history and
    write its 56-day daily path with an 80% band where the model has one."""
    out_dir = out_dir or job_dir(spark, "forecast_best")
    best = EV.select_best_model(read_table(spark, data_dir, "model_scores"), K)
    paths = FC.forecast_chosen(spark, common.all_series(spark, data_dir), best, K)
    out = paths.select(*K, "model", "status", "step", "ds", "forecast", "lower", "upper")
    write_table(out, f"{out_dir}/forecast_paths", order_by=[*K, "step"])
    return spark.read.parquet(f"{out_dir}/forecast_paths")


def model_store_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit every tier candidate of every series on its full history and store
    one row per series and candidate: family, training end, status and the
    fitted parameters. A failed fit is stored with its status, not raised."""
    out_dir = out_dir or job_dir(spark, "model_store")
    paths = common.per_series(
        spark, data_dir, lambda s: FC.fit_paths(spark, FC.series_with_tiers(s, K), K, F.col("candidates"), 1))
    ends = common.per_series(spark, data_dir, lambda s: s.groupBy(*K).agg(F.max("ds").alias("train_end")))
    rows = paths.where(F.col("step").isNull() | (F.col("step") == 1))
    family = FC.family_of(F.col("model"))
    store = join_on_keys(rows, ends, K, "inner").select(
        *K, "model", family.alias("family"), "train_end", "status",
        F.from_json("params", "map<string,array<double>>").alias("params"))
    write_table(store, f"{out_dir}/models")
    return spark.read.parquet(f"{out_dir}/models")
