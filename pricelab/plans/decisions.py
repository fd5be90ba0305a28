"""Model selection and decision queries over the stored scores and paths.

Series are keyed (commodity, state, market); a national series has state and
market null and its history is the national daily median. Keys match with
nulls equal throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators import decide as DC
from pricelab.operators import evaluate as EV
from pricelab.operators import forecast as FC
from pricelab.operators import series as SR
from pricelab.plans import common
from pricelab.plans.series import SERIES_SQL
from pricelab.sources.models import read_best_models_json, write_best_models_json
from pricelab.sources.io import write_table
from pricelab.sources.tables import SERIES_KEYS, read_table
from pricelab.sources.workspace import job_dir

K = SERIES_KEYS


def _scores(spark, data_dir):
    return read_table(spark, data_dir, "model_scores")


def _paths(spark, data_dir):
    return read_table(spark, data_dir, "forecast_paths")


def _policy(spark, data_dir):
    return read_table(spark, data_dir, "signal_policy")


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.select_best_model(_scores(spark, data_dir), K)


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observed value of every market and national series."""
    latest = common.per_series(spark, data_dir, lambda s: SR.latest_values(s, K, ["y"]))
    return latest.select(*K, F.col("y").alias("current_price"))


def _chosen_summary(spark, data_dir):
    chosen = DC.chosen_paths(_paths(spark, data_dir), best_models(spark, data_dir), K)
    return DC.path_summary(chosen, K)


def model_selection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each series' lowest-MAPE stored candidate; the series → model map is
    written as one JSON object and read back to check it."""
    out_dir = out_dir or job_dir(spark, "model_selection")
    best = best_models(spark, data_dir)
    write_table(best, f"{out_dir}/best_models")
    stored = spark.read.parquet(f"{out_dir}/best_models")
    write_best_models_json(stored, f"{out_dir}/best_models_json", K)
    return stored


def read_best_models_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the best-model map as one JSON object and read it back as rows."""
    out_dir = out_dir or job_dir(spark, "best_models_map")
    write_best_models_json(best_models(spark, data_dir), f"{out_dir}/best_models_json", K)
    return read_best_models_json(spark, f"{out_dir}/best_models_json", K)


def best_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored test errors of each series' chosen model."""
    out = EV.best_model_error(_scores(spark, data_dir), best_models(spark, data_dir), K)
    return out.select(*K, "model", "mape", "rmse", "mae", "n_train", "n_test")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored candidate ranked by MAPE within its series."""
    return EV.model_leaderboard(_scores(spark, data_dir), K)


def noise_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The move each series' forecast must exceed to count as a signal."""
    return DC.noise_threshold(best_models(spark, data_dir)).select(*K, "model", "mape", "threshold_pct")


def _inputs(spark, data_dir):
    return DC.decision_inputs(_scores(spark, data_dir), best_models(spark, data_dir),
                              _chosen_summary(spark, data_dir), current_prices(spark, data_dir), K)


def price_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw Sell / Hold / Monitor signal and rationale before any policy."""
    return DC.price_signal(_inputs(spark, data_dir), K)


def apply_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals after the per-crop policy, with the case that decided each."""
    out = DC.apply_policy(_inputs(spark, data_dir), _policy(spark, data_dir), K)
    return out.select(*K, "case", "forecast_end", "move_pct", "threshold_pct", "signal", "rationale",
                      "suppress_point_estimate")


def decision_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The decision table per series, written and read back."""
    out_dir = out_dir or job_dir(spark, "decisions")
    table = DC.decision_table(_inputs(spark, data_dir), _policy(spark, data_dir), K)
    write_table(table, f"{out_dir}/decisions", order_by=K)
    return spark.read.parquet(f"{out_dir}/decisions")


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon, end value, band width and path statistics of each chosen path."""
    return DC.forecast_summary(_chosen_summary(spark, data_dir), current_prices(spark, data_dir), K)


def ceiling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each chosen end forecast breaks above the series' historical maximum."""
    return DC.ceiling_check(_chosen_summary(spark, data_dir), common.all_series(spark, data_dir), K)


def forecast_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability, direction and band usability of each chosen path."""
    return DC.forecast_plausibility(_chosen_summary(spark, data_dir), current_prices(spark, data_dir), K)


def weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored path aggregated into 7-step blocks."""
    out = DC.weekly_forecast(_paths(spark, data_dir), K)
    return out.select(*K, "model", "block", "first_ds", "last_ds", "steps", "mean_forecast", "mean_lower",
                      "mean_upper")


def backtest_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving-average candidate scored on an 80/20 split of every market and national series."""
    return common.per_series(spark, data_dir, lambda s: EV.backtest_sma(s, K))


def forecast_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """56-day flat moving-average path of every market and national series."""
    return common.per_series(spark, data_dir, lambda s: FC.forecast_sma(s, K))


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """56-day flat path at the last observed value of every market series."""
    return FC.forecast_naive(common.market_series(spark, data_dir).select(*K, "ds", "y"), K)


def assign_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model tier of every market series from its history span, with its candidates."""
    ms = common.market_series(spark, data_dir).select(*K, "ds", "y")
    return FC.assign_tiers(SR.gap_stats(ms, K), K)


def market_card_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The serving card of every market and national series, written and read
    back. The series it shows are stored beside it in the job folder."""
    out_dir = out_dir or job_dir(spark, "market_card")
    write_table(common.all_series(spark, data_dir), f"{out_dir}/series")
    best = best_models(spark, data_dir)
    summary = DC.path_summary(DC.chosen_paths(_paths(spark, data_dir), best, K), K)
    current = current_prices(spark, data_dir)
    snapshot = common.per_series(spark, data_dir, lambda s: DC.series_snapshot(s, K))
    tiers = common.per_series(spark, data_dir, lambda s: FC.assign_tiers(SR.gap_stats(s, K), K))
    decisions = DC.decision_table(DC.decision_inputs(_scores(spark, data_dir), best, summary, current, K),
                                  _policy(spark, data_dir), K)
    card = DC.market_card(snapshot, tiers, decisions,
                          summary, DC.forecast_plausibility(summary, current, K), _policy(spark, data_dir), K)
    write_table(card, f"{out_dir}/cards", order_by=K)
    return spark.read.parquet(f"{out_dir}/cards")


# Reference SQL (DuckDB). ``best`` is the chosen candidate per series, ``cur``
# the current price, ``summ`` the chosen path's summary and ``inp`` the
# decision inputs.
_EQ = ("{a}.commodity = {b}.commodity AND {a}.state IS NOT DISTINCT FROM {b}.state "
       "AND {a}.market IS NOT DISTINCT FROM {b}.market")

DECISION_BASE_SQL = SERIES_SQL + f""",
sc AS (SELECT DISTINCT * FROM model_scores),
rk AS (SELECT *, row_number() OVER (PARTITION BY commodity, state, market ORDER BY mape ASC NULLS LAST, model) AS rk,
              count(DISTINCT model) OVER (PARTITION BY commodity, state, market) AS candidates FROM sc),
best AS (SELECT * FROM rk WHERE rk = 1),
allser AS (SELECT commodity, state, market, ds, y FROM ms
           UNION ALL SELECT commodity, NULL AS state, NULL AS market, ds, y FROM ns),
cur AS (SELECT commodity, state, market, arg_max(y, ds) AS current_price FROM allser GROUP BY ALL),
pth AS (SELECT DISTINCT * FROM forecast_paths),
chosen AS (SELECT p.* FROM pth p JOIN best b ON {_EQ.format(a='p', b='b')} AND p.model = b.model),
summ AS (SELECT commodity, state, market, model, arg_min_null(ds, step) AS start_ds, arg_max_null(ds, step) AS end_ds,
                arg_max_null(forecast, step) AS end_forecast, arg_max_null(lower, step) AS end_lower,
                arg_max_null(upper, step) AS end_upper, avg(forecast) AS path_mean, min(forecast) AS path_min,
                max(forecast) AS path_max,
                bool_and(lower IS NOT NULL AND upper IS NOT NULL AND coalesce(lower > 0, false)) AS band_usable
         FROM chosen GROUP BY ALL),
ser AS (SELECT DISTINCT commodity, state, market FROM model_scores),
inp AS (SELECT s.commodity, s.state, s.market, b.model, b.mape,
               CASE WHEN b.mape IS NOT NULL THEN greatest(5.0, 1.5 * b.mape) END AS threshold_pct,
               c.current_price, e.end_forecast AS forecast_end, e.commodity IS NOT NULL AS has_path
        FROM ser s LEFT JOIN best b ON {_EQ.format(a='s', b='b')}
        LEFT JOIN cur c ON {_EQ.format(a='s', b='c')}
        LEFT JOIN summ e ON {_EQ.format(a='s', b='e')}),
mv AS (SELECT *, CASE WHEN current_price <> 0 THEN (forecast_end - current_price) * 100.0 / current_price END AS mv FROM inp),
sig AS (SELECT *, CASE WHEN abs(mv) < threshold_pct THEN 'Monitor' WHEN mv > 0 THEN 'Hold' ELSE 'Sell' END AS raw_signal,
               printf('%+.1f', round_even(mv * 10, 0) / 10) AS m_txt, printf('%.1f', round_even(threshold_pct * 10, 0) / 10) AS t_txt
        FROM mv),
sig2 AS (SELECT *, CASE raw_signal
                     WHEN 'Hold' THEN 'Prices predicted to rise ' || m_txt || '% (above ' || t_txt || '% threshold)'
                     WHEN 'Sell' THEN 'Prices predicted to fall ' || m_txt || '% (below -' || t_txt || '% threshold)'
                     ELSE 'Predicted move (' || m_txt || '%) is below noise threshold (' || t_txt || '%)' END AS raw_rationale
         FROM sig),
pol AS (SELECT sig2.*, p.force_monitor_reason, p.override_signal, p.override_reason, p.suppress,
               CASE WHEN p.force_monitor_reason IS NOT NULL THEN 'forced'
                    WHEN NOT has_path OR current_price IS NULL OR current_price = 0 OR mape IS NULL THEN 'failed'
                    WHEN p.override_signal IS NOT NULL THEN 'override' ELSE 'computed' END AS "case"
        FROM sig2 LEFT JOIN signal_policy p ON sig2.commodity = p.commodity),
dec AS (SELECT commodity, state, market, "case", current_price, model, mape,
               CASE WHEN "case" IN ('forced', 'failed') THEN NULL ELSE forecast_end END AS forecast_end,
               CASE WHEN "case" IN ('forced', 'failed') THEN NULL ELSE mv END AS move_pct,
               CASE WHEN "case" = 'forced' THEN NULL ELSE threshold_pct END AS threshold_pct,
               CASE WHEN "case" IN ('forced', 'failed') THEN 'Monitor' WHEN "case" = 'override' THEN override_signal
                    ELSE raw_signal END AS signal,
               CASE "case" WHEN 'forced' THEN force_monitor_reason
                    WHEN 'failed' THEN 'Forecast generation failed: ' || CASE WHEN NOT has_path THEN 'no forecast path for the chosen model'
                         WHEN current_price IS NULL THEN 'no current price' WHEN current_price = 0 THEN 'current price is 0'
                         ELSE 'no test error for the chosen model' END
                    WHEN 'override' THEN override_reason ELSE raw_rationale END AS rationale,
               CASE WHEN "case" IN ('override', 'computed') THEN coalesce(suppress, false) ELSE false END AS suppress_point_estimate
        FROM pol)
"""

MODEL_SELECTION_JOB_SQL = DECISION_BASE_SQL + """
SELECT commodity, state, market, model, mape, rmse, mae, candidates FROM best
"""

READ_BEST_MODELS_MAP_SQL = DECISION_BASE_SQL + "SELECT commodity, state, market, model FROM best"

BEST_MODEL_ERROR_SQL = DECISION_BASE_SQL + """
SELECT commodity, state, market, model, mape, rmse, mae, n_train, n_test FROM best
"""

MODEL_LEADERBOARD_SQL = DECISION_BASE_SQL + """
SELECT commodity, state, market, model, rmse, mae, mape, n_train, n_test, rk::INTEGER AS rank, rk = 1 AS is_best FROM rk
"""

NOISE_THRESHOLD_SQL = DECISION_BASE_SQL + """
SELECT commodity, state, market, model, mape, CASE WHEN mape IS NOT NULL THEN greatest(5.0, 1.5 * mape) END AS threshold_pct
FROM best
"""

PRICE_SIGNAL_SQL = DECISION_BASE_SQL + """
SELECT commodity, state, market, mv AS move_pct, threshold_pct, raw_signal AS signal, raw_rationale AS rationale
FROM sig2 WHERE current_price IS NOT NULL AND current_price <> 0 AND forecast_end IS NOT NULL AND threshold_pct IS NOT NULL
"""

APPLY_POLICY_SQL = DECISION_BASE_SQL + """
SELECT commodity, state, market, "case", forecast_end, move_pct, threshold_pct, signal, rationale, suppress_point_estimate FROM dec
"""

DECISION_JOB_SQL = DECISION_BASE_SQL + """
SELECT commodity, state, market, current_price, forecast_end, move_pct, threshold_pct, signal, rationale, model,
       mape AS model_mape, suppress_point_estimate FROM dec
"""

FORECAST_SUMMARY_SQL = DECISION_BASE_SQL + f"""
SELECT e.commodity, e.state, e.market, e.model, start_ds, end_ds, end_forecast, end_lower, end_upper,
       end_upper - end_lower AS end_width,
       CASE WHEN current_price <> 0 THEN (end_upper - end_lower) * 100.0 / current_price END AS end_width_pct,
       path_mean, path_min, path_max
FROM summ e LEFT JOIN cur c ON {_EQ.format(a='e', b='c')}
"""

CEILING_CHECK_SQL = DECISION_BASE_SQL + f""",
h AS (SELECT commodity, state, market, max(y) AS hist_max FROM allser GROUP BY ALL),
hd AS (SELECT h.commodity, h.state, h.market, hist_max, min(a.ds) AS hist_max_date
       FROM h JOIN allser a ON {_EQ.format(a='h', b='a')} AND a.y = h.hist_max GROUP BY ALL)
SELECT e.commodity, e.state, e.market, hist_max, hist_max_date, end_forecast, end_forecast > hist_max AS above_ceiling,
       (end_forecast - hist_max) / nullif(hist_max, 0) * 100 AS gap_pct
FROM summ e JOIN hd ON {_EQ.format(a='e', b='hd')}
"""

FORECAST_PLAUSIBILITY_SQL = DECISION_BASE_SQL + f"""
SELECT e.commodity, e.state, e.market, CASE WHEN path_min > 0 THEN 'reliable' ELSE 'unreliable' END AS reliability,
       CASE WHEN NOT path_min > 0 OR current_price IS NULL THEN NULL WHEN end_forecast > current_price THEN 'upward'
            WHEN end_forecast < current_price THEN 'downward' ELSE 'flat' END AS direction,
       coalesce(end_lower > 0 AND end_upper > 0, false) AS end_interval_valid, coalesce(band_usable, false) AS band_usable
FROM summ e LEFT JOIN cur c ON {_EQ.format(a='e', b='c')}
"""

WEEKLY_FORECAST_SQL = """
SELECT commodity, state, market, model, (floor((step - 1) / 7) + 1)::INTEGER AS block, min(ds) AS first_ds,
       max(ds) AS last_ds, count(*) AS steps, avg(forecast) AS mean_forecast, avg(lower) AS mean_lower,
       avg(upper) AS mean_upper
FROM (SELECT DISTINCT * FROM forecast_paths) GROUP BY ALL
"""

BACKTEST_SMA_SQL = DECISION_BASE_SQL + """,
t AS (SELECT *, row_number() OVER (PARTITION BY commodity, state, market ORDER BY ds) AS pos,
             count(*) OVER (PARTITION BY commodity, state, market) AS n FROM allser),
t2 AS (SELECT *, floor(n * 0.8)::BIGINT AS n_train FROM t),
t3 AS (SELECT *, CASE WHEN least(14, floor(n_train / 3)) = 0 THEN n_train ELSE least(14, floor(n_train / 3)) END::BIGINT AS w FROM t2),
f AS (SELECT commodity, state, market, avg(y) FILTER (WHERE pos <= n_train AND pos > n_train - w) AS fc FROM t3 GROUP BY ALL)
SELECT t3.commodity, t3.state, t3.market, 'SMA-' || CAST(w AS VARCHAR) AS model,
       sqrt(avg((fc - y) * (fc - y))) AS rmse, avg(abs(fc - y)) AS mae,
       avg(CASE WHEN y <> 0 THEN abs(fc - y) / abs(y) END) * 100 AS mape, n_train, count(*) AS n_test
FROM t3 JOIN f ON t3.commodity = f.commodity AND t3.state IS NOT DISTINCT FROM f.state AND t3.market IS NOT DISTINCT FROM f.market
WHERE pos > n_train GROUP BY t3.commodity, t3.state, t3.market, w, n_train
"""

FORECAST_SMA_SQL = DECISION_BASE_SQL + """,
t AS (SELECT *, count(*) OVER (PARTITION BY commodity, state, market) AS n,
             row_number() OVER (PARTITION BY commodity, state, market ORDER BY ds DESC) AS rd FROM allser),
t2 AS (SELECT *, floor(n * 0.8)::BIGINT AS n_train FROM t WHERE n >= 2),
t3 AS (SELECT *, CASE WHEN least(14, floor(n_train / 3)) = 0 THEN n_train ELSE least(14, floor(n_train / 3)) END::BIGINT AS w FROM t2),
f AS (SELECT commodity, state, market, w, avg(y) FILTER (WHERE rd <= w) AS fc, max(ds) AS last FROM t3 GROUP BY ALL)
SELECT commodity, state, market, 'SMA-' || CAST(w AS VARCHAR) AS model, s::INTEGER AS step, (last + s::INTEGER)::DATE AS ds,
       fc AS forecast, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper
FROM f, (SELECT unnest(range(1, 57)) AS s)
"""

FORECAST_NAIVE_SQL = SERIES_SQL + """,
f AS (SELECT commodity, state, market, max(ds) AS last, arg_max(y, ds) AS fc FROM ms GROUP BY ALL)
SELECT commodity, state, market, 'Naive' AS model, s::INTEGER AS step, (last + s::INTEGER)::DATE AS ds,
       fc AS forecast, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper
FROM f, (SELECT unnest(range(1, 57)) AS s)
"""

ASSIGN_TIERS_SQL = SERIES_SQL + """,
g AS (SELECT commodity, state, market, (max(ds) - min(ds) + 1)::BIGINT AS span_days FROM ms GROUP BY ALL)
SELECT commodity, state, market, span_days,
       CASE WHEN span_days >= 730 THEN 'full' WHEN span_days >= 180 THEN 'limited' ELSE 'trend_only' END AS tier,
       CASE WHEN span_days >= 730 THEN ['SARIMA', 'Prophet', 'Holt-Winters']
            WHEN span_days >= 180 THEN ['SARIMA (no season)', 'Prophet (no season)']
            ELSE ['ExpSmoothing (trend)', 'SMA'] END AS candidates
FROM g
"""
