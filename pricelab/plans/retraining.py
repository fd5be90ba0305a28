"""From raw quotes to fresh decisions in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators import decide as DC
from pricelab.operators import evaluate as EV
from pricelab.operators import forecast as FC
from pricelab.operators import series as SR
from pricelab.plans import common
from pricelab.sources.io import write_table
from pricelab.sources.models import write_best_models_json
from pricelab.sources.tables import SERIES_KEYS, read_table
from pricelab.sources.workspace import job_dir

K = SERIES_KEYS


def retrain_decide_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score, choose and refit the models of every series, and decide from their paths.

    Nothing of an earlier run is read. The steps write ``model_scores``,
    ``best_models`` (also as one JSON object, ``best_models_json``),
    ``forecast_paths`` and ``decisions``, each made from the stored table before
    it, so a lost executor repeats one step at most. Every series has a row. One
    without a score, or whose path only repeats the last price, is decided as a
    failed forecast. An unreadable quote date fails the job.
    """
    out_dir = out_dir or job_dir(spark, "retrain")

    # A global order samples its input first, which would fit every model twice.
    def stored(df: DataFrame, name: str, order: list[str] | None = None) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{out_dir}/{name}", order_by=order))

    series = common.all_series(spark, data_dir)
    scores = stored(FC.backtest(spark, series, K), "model_scores")
    best = stored(EV.select_best_model(scores, K), "best_models", K)
    write_best_models_json(best, f"{out_dir}/best_models_json", K)
    fitted = FC.forecast_chosen(spark, series, best, K)
    paths = stored(fitted.select(*K, "model", "status", "step", "ds", "forecast", "lower", "upper"), "forecast_paths")
    current = SR.latest_values(series, K, ["y"]).select(*K, F.col("y").alias("current_price"))
    summary = DC.path_summary(paths.where("status = 'ok'"), K)
    inputs = DC.decision_inputs(current, best, summary, current, K)
    return stored(DC.decision_table(inputs, read_table(spark, data_dir, "signal_policy"), K), "decisions", K)
