"""Scoring forecasts against held-out observations and choosing models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelab.operators.clean import join_on_keys


def align_predictions(test: DataFrame, pred: DataFrame, keys: list[str]) -> DataFrame:
    """Actual beside predicted on dates that were really observed; filled-in
    (interpolated) days are never scored."""
    return join_on_keys(test.select(*keys, "ds", "y"), pred, [*keys, "ds"], "inner")


def forecast_metrics(aligned: DataFrame, keys: list[str], model_col: str = "model") -> DataFrame:
    """RMSE, MAE, MAPE (%) and count per key and model; only MAPE skips zero
    actuals (null if every actual is zero)."""
    e = F.col("forecast") - F.col("y")
    ape = F.when(F.col("y") != 0, F.abs(e) / F.abs(F.col("y")))
    return aligned.groupBy(*keys, model_col).agg(
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.avg(ape) * 100.0).alias("mape"),
        F.count(F.lit(1)).alias("n_test"),
    )


def candidate_rank(keys: list[str]) -> Column:
    """Rank of a candidate within its series: MAPE ascending with nulls last,
    ties by model label in code-point order."""
    w = Window.partitionBy(*keys).orderBy(F.col("mape").asc_nulls_last(), F.col("model").asc())
    return F.row_number().over(w)


def model_leaderboard(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Every distinct candidate ranked within its series, the best flagged."""
    d = scores.distinct()
    ranked = d.withColumn("rank", candidate_rank(keys).cast("int"))
    return ranked.withColumn("is_best", F.col("rank") == 1)


def select_best_model(scores: DataFrame, keys: list[str]) -> DataFrame:
    """The lowest-MAPE candidate per series (nulls last, ties by label), with
    its errors and the number of distinct candidate labels."""
    d = scores.distinct()
    ranked = (d.withColumn("_rank", candidate_rank(keys))
              .withColumn("candidates", F.size(F.collect_set("model").over(Window.partitionBy(*keys)))))
    return ranked.where(F.col("_rank") == 1).select(
        *keys, "model", "mape", "rmse", "mae", F.col("candidates").cast("long").alias("candidates"))


def best_model_error(scores: DataFrame, best: DataFrame, keys: list[str]) -> DataFrame:
    """The stored scores of each series' chosen candidate (series keys match
    with nulls equal; a repeated stored row is one candidate)."""
    chosen = best.select(*keys, "model")
    return join_on_keys(scores.distinct(), chosen, [*keys, "model"], "left_semi")


def sma_window(n_train: Column, cap: int = 14, divisor: int = 3) -> Column:
    """Moving-average window ``min(cap, n_train // divisor)``, or ``n_train`` when that is 0."""
    w = F.least(F.lit(cap), F.floor(n_train / divisor).cast("int"))
    return F.when(w == 0, n_train.cast("int")).otherwise(w)


def backtest_sma(s: DataFrame, keys: list[str], test_frac: float = 0.2) -> DataFrame:
    """Score the flat moving-average forecast on a chronological split.

    The first ``floor(n (1 - test_frac))`` observations train; the forecast for
    every test date is the mean of the last ``w`` training values; the model
    label is ``SMA-w``. Series without a test row give no row.
    """
    w_asc = Window.partitionBy(*keys).orderBy("ds")
    whole = Window.partitionBy(*keys)
    t = (s.withColumn("_pos", F.row_number().over(w_asc))
         .withColumn("_n", F.count(F.lit(1)).over(whole)))
    t = t.withColumn("_ntrain", F.floor(F.col("_n") * F.lit(1.0 - test_frac)).cast("long"))
    t = t.withColumn("_w", sma_window(F.col("_ntrain")))
    in_window = (F.col("_pos") <= F.col("_ntrain")) & (F.col("_pos") > F.col("_ntrain") - F.col("_w"))
    t = t.withColumn("_fc", F.avg(F.when(in_window, F.col("y"))).over(whole))
    test = t.where(F.col("_pos") > F.col("_ntrain"))
    e = F.col("_fc") - F.col("y")
    ape = F.when(F.col("y") != 0, F.abs(e) / F.abs(F.col("y")))
    return test.groupBy(*keys, "_w", "_ntrain").agg(
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        (F.avg(ape) * 100.0).alias("mape"), F.count(F.lit(1)).alias("n_test"),
    ).select(*keys, F.concat(F.lit("SMA-"), F.col("_w").cast("string")).alias("model"),
             "rmse", "mae", "mape", F.col("_ntrain").alias("n_train"), "n_test")


def track_forecasts(paths: DataFrame, observed: DataFrame, keys: list[str]) -> DataFrame:
    """Errors of forecast paths on the days that were observed since, per key and
    model. Figures without such a day are null; the band counts only where
    both bounds are given."""
    met = join_on_keys(paths, observed.select(*keys, "ds", "y"), [*keys, "ds"], "left")
    e, y = F.col("forecast") - F.col("y"), F.col("y")
    inside = F.when(F.col("lower").isNotNull() & F.col("upper").isNotNull(),
                    y.between(F.col("lower"), F.col("upper")).cast("int"))
    return met.groupBy(*keys, "model").agg(
        F.count("*").alias("path_days"), F.count("y").alias("scored_days"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        (F.avg(F.when(y != 0, F.abs(e) / F.abs(y))) * 100).alias("mape"),
        F.avg(e).alias("bias"), (F.avg(inside) * 100).alias("inside_pct"))
