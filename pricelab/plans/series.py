"""Series queries: market series and national series from the clean quotes,
their regularisation, and trailing statistics for the market card."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators import series as SR
from pricelab.operators.explore import market_premium
from pricelab.plans import common
from pricelab.plans.cleaning import CLEAN_SQL
from pricelab.sources.tables import SERIES_KEYS

K = SERIES_KEYS
N = common.NATIONAL_KEYS
SINCE = "2025-01-01"


def market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed daily median price of every commodity × state × market."""
    return common.market_series(spark, data_dir)


def market_premium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market series against its crop's national daily median."""
    return market_premium(_ms(spark, data_dir), common.daily(spark, data_dir), K)


def _ms(spark, data_dir):
    return common.market_series(spark, data_dir).select(*K, "ds", "y")


def regularize_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of each market series, gaps interpolated linearly."""
    return SR.regularize_daily(_ms(spark, data_dir), K)


def rebase_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market series as percentage change from its first observation."""
    return SR.rebase_pct(_ms(spark, data_dir), K)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-observation sample standard deviation of each market series."""
    return SR.rolling_volatility(_ms(spark, data_dir), K)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test mark of every market-series observation by an 80/20 cut."""
    return SR.chronological_split(_ms(spark, data_dir), K).select(*K, "ds", "position", "part")


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date, price and markets per crop, a row even for crops with no data."""
    universe = spark.createDataFrame([(c,) for c in common.CROPS], "commodity string")
    return SR.latest_prices(common.daily(spark, data_dir), N, universe)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest change of each market series against 1, 7 and 30 observations earlier."""
    return SR.price_changes(_ms(spark, data_dir), K)


def recent_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of variation over the last 30 observations, with a band."""
    return SR.recent_volatility(_ms(spark, data_dir), K)


def trailing_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """High and low over up to the last 365 observations."""
    return SR.trailing_range(_ms(spark, data_dir), K)


def sparkline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 60 values of each market series, raw and min-max scaled."""
    return SR.sparkline(_ms(spark, data_dir), K)


def recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the last 15 against the first 15 of the last 30 observations."""
    return SR.recent_trend(_ms(spark, data_dir), K)


def decline_from_peak(spark: SparkSession, data_dir: str, since: str = SINCE) -> DataFrame:
    """Peak of each national series since a date and the decline from it."""
    return SR.decline_from_peak(common.national_series(spark, data_dir), N, since)


def every_nth(spark: SparkSession, data_dir: str, since: str = SINCE, n: int = 15) -> DataFrame:
    """Each national series from a date thinned to every 15th observation plus the last."""
    return SR.every_nth(common.national_series(spark, data_dir), N, since, n)


def head_tail_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 5 and last 20 observations of each national series, with weekday names."""
    return SR.head_tail_per_key(common.national_series(spark, data_dir), N)


def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations, calendar span and missing days of each market series."""
    return SR.gap_stats(_ms(spark, data_dir), K)


# Reference SQL (DuckDB). ``ms`` is the market series, ``daily`` the national
# daily table and ``ns`` the national series.
SERIES_SQL = CLEAN_SQL + """,
ms AS (
  SELECT commodity, state, market, price_date AS ds, median(modal_price) AS y, count(*) AS n_quotes
  FROM clean WHERE grade = 'FAQ' AND NOT flagged_price_outlier AND modal_price IS NOT NULL
  GROUP BY commodity, state, market, price_date),
daily AS (
  SELECT commodity, price_date,
         round_even(avg(modal_price) * 100, 0) / 100 AS modal_price_avg,
         round_even(median(modal_price) * 100, 0) / 100 AS modal_price_median,
         count(DISTINCT market) AS markets_reporting
  FROM clean WHERE grade = 'FAQ' AND NOT flagged_price_outlier AND modal_price IS NOT NULL
  GROUP BY commodity, price_date),
ns AS (SELECT commodity, price_date AS ds, modal_price_median AS y FROM daily)
"""

MARKET_SERIES_SQL = SERIES_SQL + "SELECT * FROM ms"

MARKET_PREMIUM_SQL = SERIES_SQL + """
SELECT commodity, state, market, count(*) AS observations,
       avg((ms.y - ns.y) / nullif(ns.y, 0) * 100) AS premium_pct, count(*) FILTER (WHERE ms.y > ns.y) AS days_above,
       CASE WHEN min(ms.y) < max(ms.y) AND min(ns.y) < max(ns.y) THEN corr(ms.y, ns.y) END AS correlation
FROM ms JOIN ns USING (commodity, ds) GROUP BY ALL
"""

GAP_STATS_SQL = SERIES_SQL + """
SELECT commodity, state, market, count(*) AS observations,
       (max(ds) - min(ds) + 1)::BIGINT AS span_days,
       (max(ds) - min(ds) + 1)::BIGINT - count(*) AS missing_days
FROM ms GROUP BY ALL
"""

REBASE_PCT_SQL = SERIES_SQL + """
SELECT commodity, state, market, ds,
       (y - first_value(y) OVER w) / nullif(first_value(y) OVER w, 0) * 100 AS pct_from_first
FROM ms WINDOW w AS (PARTITION BY commodity, state, market ORDER BY ds)
"""

CHRONOLOGICAL_SPLIT_SQL = SERIES_SQL + """
SELECT commodity, state, market, ds, row_number() OVER w AS position,
       CASE WHEN row_number() OVER w <= floor(count(*) OVER p * 0.8) THEN 'train' ELSE 'test' END AS part
FROM ms WINDOW w AS (PARTITION BY commodity, state, market ORDER BY ds),
               p AS (PARTITION BY commodity, state, market)
"""

REGULARIZE_DAILY_SQL = SERIES_SQL + """,
nx AS (SELECT *, lead(ds) OVER w AS nds, lead(y) OVER w AS ny FROM ms
       WINDOW w AS (PARTITION BY commodity, state, market ORDER BY ds))
SELECT commodity, state, market, (ds + i::INTEGER)::DATE AS ds,
       CASE WHEN i = 0 THEN y ELSE y + (ny - y) * i / (nds - ds) END AS y, i = 0 AS is_observed
FROM nx, LATERAL (SELECT unnest(range(0, greatest(coalesce(nds - ds, 1), 1))) AS i)
"""

ROLLING_VOLATILITY_SQL = SERIES_SQL + """
SELECT commodity, state, market, ds,
       CASE WHEN count(y) OVER f >= 15 THEN stddev_samp(y) OVER f END AS volatility
FROM ms
WINDOW f AS (PARTITION BY commodity, state, market ORDER BY ds ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
QUALIFY count(*) OVER (PARTITION BY commodity, state, market) >= 30
"""

LATEST_PRICES_SQL = SERIES_SQL + """
SELECT u.commodity, l.price_date AS last_date, l.modal_price_median AS price, l.markets_reporting AS markets
FROM (VALUES ('Onion'), ('Potato'), ('Wheat'), ('Tomato'), ('Rice')) u(commodity)
LEFT JOIN (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY commodity ORDER BY price_date DESC) = 1) l
  USING (commodity)
"""

_TAIL = """,
t AS (SELECT *, row_number() OVER (PARTITION BY commodity, state, market ORDER BY ds DESC) AS rn_desc,
             count(*) OVER (PARTITION BY commodity, state, market) AS n FROM ms)
"""

PRICE_CHANGES_SQL = SERIES_SQL + _TAIL + """,
l AS (SELECT commodity, state, market, lag_n,
             max(y) FILTER (WHERE rn_desc = 1) AS y,
             max(y) FILTER (WHERE rn_desc = lag_n + 1) AS b, max(n) AS n
      FROM t, (VALUES (1), (7), (30)) v(lag_n) GROUP BY ALL)
SELECT commodity, state, market, lag_n::INTEGER AS lag,
       CASE WHEN n > lag_n AND b <> 0 THEN (y - b) / b * 100 END AS change_pct,
       CASE WHEN n > lag_n AND b <> 0 AND y > b THEN 'up'
            WHEN n > lag_n AND b <> 0 AND y < b THEN 'down' ELSE 'flat' END AS direction
FROM l
"""

RECENT_VOLATILITY_SQL = SERIES_SQL + _TAIL + """,
a AS (SELECT commodity, state, market, count(*) AS c, stddev_pop(y) AS sd, avg(y) AS m
      FROM t WHERE rn_desc <= 30 GROUP BY ALL),
v AS (SELECT commodity, state, market, CASE WHEN c >= 30 AND m <> 0 THEN sd / m * 100 END AS volatility_pct FROM a)
SELECT *, CASE WHEN volatility_pct IS NULL OR volatility_pct <= 0 THEN NULL
               WHEN volatility_pct < 10 THEN 'low' WHEN volatility_pct < 25 THEN 'moderate' ELSE 'high' END AS band
FROM v
"""

TRAILING_RANGE_SQL = SERIES_SQL + _TAIL + """
SELECT commodity, state, market, max(y) AS high, min(y) AS low FROM t WHERE rn_desc <= 365 GROUP BY ALL
"""

SPARKLINE_SQL = SERIES_SQL + _TAIL + """,
a AS (SELECT commodity, state, market, list(y ORDER BY ds) AS vals FROM t WHERE rn_desc <= 60 GROUP BY ALL)
SELECT commodity, state, market, vals AS "values",
       CASE WHEN len(vals) >= 2 THEN list_transform(vals, lambda v: (v - list_min(vals)) /
            CASE WHEN list_max(vals) - list_min(vals) = 0 THEN 1 ELSE list_max(vals) - list_min(vals) END) END AS scaled
FROM a
"""

RECENT_TREND_SQL = SERIES_SQL + _TAIL + """,
tt AS (SELECT *, count(*) OVER (PARTITION BY commodity, state, market) AS k FROM t WHERE rn_desc <= 30),
a AS (SELECT commodity, state, market, avg(y) FILTER (WHERE k - rn_desc + 1 <= 15) AS early_mean,
             avg(y) FILTER (WHERE rn_desc <= 15) AS late_mean FROM tt GROUP BY ALL)
SELECT *, (late_mean - early_mean) / nullif(early_mean, 0) * 100 AS change_pct,
       CASE WHEN late_mean > early_mean THEN 'RISING' ELSE 'FALLING' END AS trend
FROM a
"""

DECLINE_FROM_PEAK_SQL = SERIES_SQL + """,
r AS (SELECT * FROM ns WHERE ds >= DATE '2025-01-01'),
a AS (SELECT commodity, max(y) AS peak, arg_max(y, ds) AS last_price FROM r GROUP BY commodity),
p AS (SELECT r.commodity, min(ds) AS peak_date FROM r JOIN a ON r.commodity = a.commodity AND r.y = a.peak GROUP BY ALL)
SELECT a.commodity, peak, peak_date, last_price, (last_price - peak) / nullif(peak, 0) * 100 AS decline_pct
FROM a JOIN p USING (commodity)
"""

EVERY_NTH_SQL = SERIES_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY ds) - 1 AS position,
             row_number() OVER (PARTITION BY commodity ORDER BY ds DESC) AS rd
      FROM ns WHERE ds >= DATE '2025-01-01')
SELECT commodity, ds, position, y FROM r WHERE position % 15 = 0 OR rd = 1
"""

HEAD_TAIL_PER_KEY_SQL = SERIES_SQL + """
SELECT commodity, 'head' AS part, ds, y, strftime(ds, '%a') AS weekday FROM ns
QUALIFY row_number() OVER (PARTITION BY commodity ORDER BY ds) <= 5
UNION ALL
SELECT commodity, 'tail' AS part, ds, y, strftime(ds, '%a') AS weekday FROM ns
QUALIFY row_number() OVER (PARTITION BY commodity ORDER BY ds DESC) <= 20
"""
