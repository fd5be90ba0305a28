"""Jobs that watch the tables in use: forecasts against later prices, a refresh
against the table it would replace, and prices from the nation down to a market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.functions.numbers import round_half_even
from pricelab.operators import clean as C
from pricelab.operators import evaluate as EV
from pricelab.plans import common
from pricelab.plans.decisions import DECISION_BASE_SQL, best_models
from pricelab.plans.feed import FEED_REFRESH_DAILY_SQL, lenient_daily
from pricelab.plans.series import SERIES_SQL
from pricelab.sources.tables import SERIES_KEYS, read_table

K = [*SERIES_KEYS, "model"]


def forecast_tracking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored forecast path on the days whose price is known by now.

    Each path has its errors, their mean (``bias``) and the share of prices
    inside its band, beside the error its backtest promised. A path of which no
    day has come yet keeps its row.
    """
    paths = read_table(spark, data_dir, "forecast_paths")
    scored = EV.track_forecasts(paths, common.all_series(spark, data_dir), SERIES_KEYS)
    promised = read_table(spark, data_dir, "model_scores").groupBy(*K).agg(F.max("mape").alias("backtest_mape"))
    chosen = best_models(spark, data_dir).select(*K, F.lit(True).alias("_chosen"))
    out = C.join_on_keys(C.join_on_keys(scored, promised, K), chosen, K)
    return out.select(*K, F.coalesce("_chosen", F.lit(False)).alias("is_chosen"), "path_days", "scored_days", "rmse",
                      "mae", "mape", "bias", "inside_pct", "backtest_mape")


def refresh_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day that a refresh from the feed would add to the batch daily table,
    drop from it or change in it. Neither table is altered."""
    day = ["commodity", "price_date"]
    batch = common.daily(spark, data_dir).select(
        *day, F.col("modal_price_median").alias("batch_median"), F.col("markets_reporting").alias("batch_markets"))
    refresh = lenient_daily(spark, data_dir).select(
        *day, round_half_even(F.col("modal_price_median")).alias("refresh_median"), F.col("markets_reporting").alias("refresh_rows"))
    both = batch.join(refresh, day, "full")
    change = (F.when(F.col("batch_markets").isNull(), "added").when(F.col("refresh_rows").isNull(), "dropped")
              .when(F.col("batch_median").eqNullSafe(F.col("refresh_median")), "same").otherwise("changed"))
    moved = F.try_divide(F.col("refresh_median") - F.col("batch_median"), F.col("batch_median")) * 100
    return both.select(*day, change.alias("change"), "batch_median", "refresh_median", moved.alias("diff_pct"),
                       "batch_markets", "refresh_rows")


PLACES = ["state", "district", "market"]


def drilldown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly prices of every crop in the nation, each state, district and market,
    with the change against the month before.

    Quotes are first counted per market, month and price, so the four levels are
    rolled up from those counts and no place gathers its quotes in one task.
    """
    month = F.trunc("price_date", "month").alias("month")
    counted = C.modelling_rows(common.clean(spark, data_dir)).groupBy(
        "commodity", month, *PLACES, "modal_price").agg(F.count("*").alias("n"))
    rows = counted.withColumn("place", F.struct("state", "market"))
    sets = [[F.col(c) for c in ["commodity", "month", *PLACES[:depth]]] for depth in range(4)]
    levels = rows.groupingSets(sets, "commodity", "month", *PLACES).agg(
        F.grouping_id().alias("hidden"),
        F.percentile("modal_price", F.lit(0.5), F.col("n")).alias("price_median"),
        F.min("modal_price").alias("price_low"), F.max("modal_price").alias("price_high"),
        F.sum("n").alias("quotes"), F.size(F.collect_set("place")).cast("long").alias("markets"))
    # One bit for each place column that a level leaves out.
    level = F.when(F.col("hidden") == 7, "national").when(F.col("hidden") == 3, "state").when(
        F.col("hidden") == 1, "district").otherwise("market")
    before = Window.partitionBy("level", "commodity", *PLACES).orderBy("month")
    last = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.lag("price_median").over(before))
    return levels.withColumn("level", level).select(
        "level", "commodity", "month", *PLACES, "price_median", "price_low", "price_high", "quotes", "markets",
        (F.try_divide(F.col("price_median") - last, last) * 100).alias("change_pct"))


# Reference SQL (DuckDB).
FORECAST_TRACKING_SQL = DECISION_BASE_SQL + """,
seen AS (SELECT commodity, state, market, ds, y FROM ms UNION ALL SELECT commodity, NULL, NULL, ds, y FROM ns),
j AS (SELECT p.*, s.y, p.forecast - s.y AS e FROM forecast_paths p LEFT JOIN seen s
      ON p.commodity = s.commodity AND p.state IS NOT DISTINCT FROM s.state
     AND p.market IS NOT DISTINCT FROM s.market AND p.ds = s.ds)
SELECT j.commodity, j.state, j.market, j.model, bool_or(b.model IS NOT NULL) AS is_chosen, count(*) AS path_days,
       count(y) AS scored_days, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       100 * avg(CASE WHEN y <> 0 THEN abs(e) / abs(y) END) AS mape, avg(e) AS bias,
       100 * avg(CASE WHEN y IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL
                      THEN (y BETWEEN lower AND upper)::INTEGER END) AS inside_pct,
       max(m.mape) AS backtest_mape
FROM j
LEFT JOIN best b ON b.commodity = j.commodity AND b.state IS NOT DISTINCT FROM j.state
                AND b.market IS NOT DISTINCT FROM j.market AND b.model = j.model
LEFT JOIN (SELECT commodity, state, market, model, max(mape) AS mape FROM model_scores GROUP BY ALL) m
       ON m.commodity = j.commodity AND m.state IS NOT DISTINCT FROM j.state
      AND m.market IS NOT DISTINCT FROM j.market AND m.model = j.model
GROUP BY 1, 2, 3, 4
"""

REFRESH_IMPACT_SQL = SERIES_SQL + f""",
feed AS ({FEED_REFRESH_DAILY_SQL}),
f AS (SELECT commodity, price_date, round_even(modal_price_median * 100, 0) / 100 AS m, markets_reporting AS n FROM feed)
SELECT commodity, price_date,
       CASE WHEN d.markets_reporting IS NULL THEN 'added' WHEN f.n IS NULL THEN 'dropped'
            WHEN d.modal_price_median = f.m THEN 'same' ELSE 'changed' END AS change,
       d.modal_price_median AS batch_median, f.m AS refresh_median,
       (f.m - d.modal_price_median) / nullif(d.modal_price_median, 0) * 100 AS diff_pct,
       d.markets_reporting AS batch_markets, f.n AS refresh_rows
FROM daily d FULL JOIN f USING (commodity, price_date)
"""

DRILLDOWN_SQL = SERIES_SQL + """,
q AS (SELECT *, date_trunc('month', price_date)::DATE AS month FROM clean
      WHERE grade = 'FAQ' AND NOT flagged_price_outlier AND modal_price IS NOT NULL),
l AS (
  SELECT CASE grouping(state, district, market) WHEN 7 THEN 'national' WHEN 3 THEN 'state' WHEN 1 THEN 'district'
              ELSE 'market' END AS level,
         commodity, month, state, district, market, median(modal_price) AS price_median, min(modal_price) AS price_low,
         max(modal_price) AS price_high, count(*) AS quotes, count(DISTINCT place) AS markets
  FROM (SELECT *, {'s': state, 'm': market} AS place FROM q)
  GROUP BY GROUPING SETS ((commodity, month), (commodity, month, state), (commodity, month, state, district),
                          (commodity, month, state, district, market)))
SELECT l.*, (l.price_median - p.price_median) / nullif(p.price_median, 0) * 100 AS change_pct
FROM l LEFT JOIN l p ON p.level = l.level AND p.commodity = l.commodity AND p.month = l.month - INTERVAL 1 MONTH
  AND p.state IS NOT DISTINCT FROM l.state AND p.district IS NOT DISTINCT FROM l.district
  AND p.market IS NOT DISTINCT FROM l.market
"""
