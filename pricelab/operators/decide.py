"""From chosen forecasts to Sell / Hold / Monitor decisions and their gates.

Inputs are tables keyed by series: the chosen model and its test error, the
stored forward paths, the current price and a per-commodity policy table.
Every step is a join on the series key plus column expressions; the policy
table is a small dimension joined on commodity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.functions.numbers import round_half_even, safe_pct_change
from pricelab.operators.clean import join_on_keys

NOISE_FLOOR_PCT = 5.0
NOISE_MULTIPLIER = 1.5


def noise_threshold(best: DataFrame, floor: float = NOISE_FLOOR_PCT, k: float = NOISE_MULTIPLIER) -> DataFrame:
    """``max(floor, k * mape)`` percent; a null MAPE gives a null threshold."""
    thr = F.when(F.col("mape").isNotNull(), F.greatest(F.lit(floor), F.lit(k) * F.col("mape")))
    return best.withColumn("threshold_pct", thr)


def chosen_paths(paths: DataFrame, best: DataFrame, keys: list[str]) -> DataFrame:
    """The stored forward path of each series' chosen model (copies dropped)."""
    return join_on_keys(paths.distinct(), best.select(*keys, "model"), [*keys, "model"], "left_semi")


def path_summary(paths: DataFrame, keys: list[str]) -> DataFrame:
    """Per series and model: first and last dated step, end values, and path
    mean, min and max."""
    end = F.max_by(F.struct("ds", "forecast", "lower", "upper"), "step")
    start = F.min_by("ds", "step")
    agg = paths.groupBy(*keys, "model").agg(
        start.alias("start_ds"), end.alias("_e"),
        F.avg("forecast").alias("path_mean"), F.min("forecast").alias("path_min"),
        F.max("forecast").alias("path_max"),
        F.bool_and(F.col("lower").isNotNull() & F.col("upper").isNotNull()
                   & F.coalesce(F.col("lower") > 0, F.lit(False))).alias("band_usable"),
    )
    return agg.select(*keys, "model", "start_ds", F.col("_e.ds").alias("end_ds"),
                      F.col("_e.forecast").alias("end_forecast"), F.col("_e.lower").alias("end_lower"),
                      F.col("_e.upper").alias("end_upper"), "path_mean", "path_min", "path_max", "band_usable")


def forecast_summary(summary: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """Horizon, end value and bounds, end interval width (absolute and as a
    percentage of the current price), and path mean, min and max."""
    j = join_on_keys(summary, current.select(*keys, "current_price"), keys, "left")
    width = F.col("end_upper") - F.col("end_lower")
    pct = F.try_divide(width * 100.0, F.when(F.col("current_price") != 0, F.col("current_price")))
    return j.select(*keys, "model", "start_ds", "end_ds", "end_forecast", "end_lower", "end_upper",
                    width.alias("end_width"), pct.alias("end_width_pct"), "path_mean", "path_min", "path_max")


def ceiling_check(summary: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """Historical maximum (earliest date of it) against the end forecast."""
    h = history.groupBy(*keys).agg(
        F.max("y").alias("hist_max"),
        F.min_by("ds", F.struct(-F.col("y"), F.col("ds"))).alias("hist_max_date"))
    j = join_on_keys(summary.select(*keys, "end_forecast"), h, keys, "inner")
    return j.select(*keys, "hist_max", "hist_max_date", "end_forecast",
                    (F.col("end_forecast") > F.col("hist_max")).alias("above_ceiling"),
                    safe_pct_change(F.col("end_forecast"), F.col("hist_max")).alias("gap_pct"))


def forecast_plausibility(summary: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """Gate a path: unreliable if any forecast is at most 0; direction of the
    end against the current price; end interval valid when both end bounds
    are above 0; band usable when every step has bounds and positive lows."""
    j = join_on_keys(summary, current.select(*keys, "current_price"), keys, "left")
    reliable = F.col("path_min") > 0
    direction = (F.when(~reliable | F.col("current_price").isNull(), F.lit(None).cast("string"))
                 .when(F.col("end_forecast") > F.col("current_price"), "upward")
                 .when(F.col("end_forecast") < F.col("current_price"), "downward")
                 .otherwise("flat"))
    end_ok = F.coalesce((F.col("end_lower") > 0) & (F.col("end_upper") > 0), F.lit(False))
    return j.select(*keys, F.when(reliable, "reliable").otherwise("unreliable").alias("reliability"),
                    direction.alias("direction"), end_ok.alias("end_interval_valid"),
                    F.coalesce("band_usable", F.lit(False)).alias("band_usable"))


def _fmt_pct(c: Column, signed: bool) -> Column:
    return F.format_string("%+.1f" if signed else "%.1f", round_half_even(c, 1))


def signal_columns(move: Column, thr: Column) -> tuple[Column, Column]:
    """Signal and rationale: Monitor inside the noise band, else Hold when the
    forecast rises and Sell when it falls (a move exactly at the threshold
    is a signal)."""
    signal = (F.when(F.abs(move) < thr, "Monitor").when(move > 0, "Hold").otherwise("Sell"))
    m, t = _fmt_pct(move, True), _fmt_pct(thr, False)
    rationale = (F.when(signal == "Hold", F.format_string("Prices predicted to rise %s%% (above %s%% threshold)", m, t))
                 .when(signal == "Sell", F.format_string("Prices predicted to fall %s%% (below -%s%% threshold)", m, t))
                 .otherwise(F.format_string("Predicted move (%s%%) is below noise threshold (%s%%)", m, t)))
    return signal, rationale


def price_signal(inputs: DataFrame, keys: list[str]) -> DataFrame:
    """Raw signal from ``current_price``, ``forecast_end`` and ``threshold_pct``;
    rows with a null input or a zero current price give no row."""
    ok = inputs.where(F.col("current_price").isNotNull() & F.col("forecast_end").isNotNull()
                      & F.col("threshold_pct").isNotNull() & (F.col("current_price") != 0))
    move = (F.col("forecast_end") - F.col("current_price")) / F.col("current_price") * 100.0
    ok = ok.withColumn("move_pct", move)
    signal, rationale = signal_columns(F.col("move_pct"), F.col("threshold_pct"))
    return ok.select(*keys, "move_pct", "threshold_pct", signal.alias("signal"), rationale.alias("rationale"))


def apply_policy(inputs: DataFrame, policy: DataFrame, keys: list[str]) -> DataFrame:
    """Apply the per-commodity policy; the first case that holds wins.

    1. ``forced``: a force-Monitor reason; forecast, move and threshold null.
    2. ``failed``: no chosen path, no or zero current price, or no MAPE;
       Monitor with a failure rationale, threshold kept.
    3. ``override``: the override signal and reason; numbers kept.
    4. ``computed``: the raw signal.

    ``suppress_point_estimate`` is the policy's flag (null as false) in cases
    3 and 4, else false.
    """
    pol = policy.select(F.col("commodity").alias("_pc"), "force_monitor_reason", "override_signal",
                        "override_reason", "suppress")
    j = inputs.join(pol, inputs["commodity"] == pol["_pc"], "left").drop("_pc")
    cur, end, thr = F.col("current_price"), F.col("forecast_end"), F.col("threshold_pct")
    move = F.try_divide((end - cur) * 100.0, F.when(cur != 0, cur))
    raw_signal, raw_rationale = signal_columns(move, thr)
    failure = (F.when(~F.col("has_path"), "no forecast path for the chosen model")
               .when(cur.isNull(), "no current price").when(cur == 0, "current price is 0")
               .when(F.col("mape").isNull(), "no test error for the chosen model"))
    case = (F.when(F.col("force_monitor_reason").isNotNull(), "forced")
            .when(failure.isNotNull(), "failed")
            .when(F.col("override_signal").isNotNull(), "override")
            .otherwise("computed"))
    j = j.withColumn("case", case).withColumn("_failure", failure)
    c = F.col("case")
    forced_or_failed = c.isin("forced", "failed")
    out = j.select(
        *[F.col(k) for k in inputs.columns],
        "case",
        F.when(forced_or_failed, F.lit(None).cast("double")).otherwise(end).alias("_end"),
        F.when(forced_or_failed, F.lit(None).cast("double")).otherwise(move).alias("_move"),
        F.when(c == "forced", F.lit(None).cast("double")).otherwise(thr).alias("_thr"),
        F.when(forced_or_failed, F.lit("Monitor"))
         .when(c == "override", F.col("override_signal")).otherwise(raw_signal).alias("signal"),
        F.when(c == "forced", F.col("force_monitor_reason"))
         .when(c == "failed", F.concat(F.lit("Forecast generation failed: "), F.col("_failure")))
         .when(c == "override", F.col("override_reason")).otherwise(raw_rationale).alias("rationale"),
        F.when(c.isin("override", "computed"), F.coalesce("suppress", F.lit(False)))
         .otherwise(F.lit(False)).alias("suppress_point_estimate"),
    )
    return (out.drop("forecast_end", "threshold_pct")
            .withColumnsRenamed({"_end": "forecast_end", "_move": "move_pct", "_thr": "threshold_pct"}))


def decision_inputs(series: DataFrame, best: DataFrame, end: DataFrame, current: DataFrame,
                    keys: list[str]) -> DataFrame:
    """One row per series: chosen model and MAPE, threshold, current price and
    the chosen path's end forecast (``has_path`` false when there is none)."""
    b = noise_threshold(best.select(*keys, "model", "mape"))
    j = join_on_keys(series.select(*keys).distinct(), b, keys, "left")
    j = join_on_keys(j, current.select(*keys, "current_price"), keys, "left")
    e = end.select(*keys, F.col("end_forecast").alias("forecast_end"), F.lit(True).alias("has_path"))
    j = join_on_keys(j, e, keys, "left")
    return j.withColumn("has_path", F.coalesce("has_path", F.lit(False)))


def decision_table(inputs: DataFrame, policy: DataFrame, keys: list[str]) -> DataFrame:
    """The decision row per series: price, end forecast, move, threshold,
    signal, rationale, model, MAPE and the suppression flag."""
    d = apply_policy(inputs, policy, keys)
    return d.select(*keys, "current_price", "forecast_end", "move_pct", "threshold_pct", "signal",
                    "rationale", "model", F.col("mape").alias("model_mape"), "suppress_point_estimate")


def weekly_forecast(paths: DataFrame, keys: list[str]) -> DataFrame:
    """Per series, model and 7-step block from the path start: dates, steps,
    mean forecast and mean bounds."""
    block = (F.floor((F.col("step") - 1) / 7) + 1).cast("int")
    return paths.distinct().groupBy(*keys, "model", block.alias("block")).agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count(F.lit(1)).alias("steps"),
        F.avg("forecast").alias("mean_forecast"), F.avg("lower").alias("mean_lower"),
        F.avg("upper").alias("mean_upper"))


def series_snapshot(s: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: latest date and price, 1/7/30-observation changes,
    30-observation volatility and band, 52-week high and low and the
    60-value sparkline. Every part is a bounded window or aggregate over the
    series' daily rows."""
    from pricelab.operators import series as SR

    latest = SR.latest_values(s, keys, ["y"]).withColumnRenamed("y", "current_price")
    ch = SR.price_changes(s, keys).groupBy(*keys).agg(
        *[F.max(F.when(F.col("lag") == n, F.col("change_pct"))).alias(f"change_{n}_pct") for n in (1, 7, 30)])
    vol = SR.recent_volatility(s, keys).withColumnRenamed("band", "volatility_band")
    rng = SR.trailing_range(s, keys).withColumnsRenamed({"high": "high_52w", "low": "low_52w"})
    spark_pts = SR.sparkline(s, keys).select(*keys, F.col("values").alias("sparkline"))
    out = latest
    for part in (ch, vol, rng, spark_pts):
        out = join_on_keys(out, part, keys, "left")
    return out


def market_card(snapshot: DataFrame, tiers: DataFrame, decisions: DataFrame, summary: DataFrame,
                plausibility: DataFrame, policy: DataFrame, keys: list[str]) -> DataFrame:
    """The serving card per series.

    A series without a decision shows ``Monitor`` with MAPE 0. What the card
    shows of the forecast depends on the series:

    * trend-only tier: no forecast at all;
    * point estimate suppressed by policy: direction and the end band only;
    * otherwise: end forecast and band, move, threshold, direction and range.

    The path's range is hidden with the point estimate, since a rising or falling
    path ends at one side of it.
    """
    d = decisions.select(*keys, "signal", "rationale", "model", "model_mape", "suppress_point_estimate",
                         "forecast_end", "move_pct", "threshold_pct")
    j = join_on_keys(snapshot, tiers.select(*keys, "tier"), keys, "left")
    j = join_on_keys(j, d, keys, "left")
    j = join_on_keys(j, summary.select(*keys, "end_lower", "end_upper", "path_min", "path_max"), keys, "left")
    j = join_on_keys(j, plausibility.select(*keys, "direction"), keys, "left")
    pol = policy.select(F.col("commodity").alias("_pc"), "note")
    j = j.join(pol, j["commodity"] == pol["_pc"], "left").drop("_pc")
    suppressed = F.coalesce(F.col("suppress_point_estimate"), F.lit(False))
    no_forecast = F.coalesce(F.col("tier") == "trend_only", F.lit(False))
    show_point = ~no_forecast & ~suppressed
    show_shape = ~no_forecast
    dbl = F.lit(None).cast("double")

    def masked(name: str, show: Column) -> Column:
        return F.when(show, F.col(name)).otherwise(dbl if name != "direction" else F.lit(None).cast("string"))

    return j.select(
        *keys, "tier", "last_date", "current_price", "change_1_pct", "change_7_pct", "change_30_pct",
        "volatility_pct", "volatility_band", "high_52w", "low_52w", "sparkline",
        F.coalesce("signal", F.lit("Monitor")).alias("signal"), "rationale", "model",
        F.coalesce("model_mape", F.lit(0.0)).alias("model_mape"), suppressed.alias("suppressed"), "note",
        masked("forecast_end", show_point).alias("forecast_end"),
        masked("end_lower", show_shape).alias("forecast_lower"),
        masked("end_upper", show_shape).alias("forecast_upper"),
        masked("move_pct", show_point).alias("move_pct"),
        masked("threshold_pct", show_point).alias("threshold_pct"),
        masked("direction", show_shape).alias("direction"),
        masked("path_min", show_point).alias("forecast_min"),
        masked("path_max", show_point).alias("forecast_max"),
    )
