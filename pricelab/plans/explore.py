"""Exploratory statistics of the national and market series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators import explore as X
from pricelab.operators import rollup as R
from pricelab.operators import series as SR
from pricelab.plans import common
from pricelab.plans.series import SERIES_SQL
from pricelab.sources.tables import SERIES_KEYS

K = SERIES_KEYS
N = common.NATIONAL_KEYS


def _ms(spark, data_dir):
    return common.market_series(spark, data_dir).select(*K, "ds", "y")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commodity of the daily table: days, date range, mean markets per day."""
    return R.daily_summary(common.daily(spark, data_dir), N)


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of each market series."""
    return X.series_stats(_ms(spark, data_dir), K)


def pivot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date × crop matrix of national median prices."""
    return X.pivot_prices(common.national_series(spark, data_dir), "commodity", common.CROPS)


def monthly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures per national series and calendar month, years pooled."""
    return X.monthly_box_stats(common.national_series(spark, data_dir), N)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bins of each market series' prices."""
    return X.histogram(_ms(spark, data_dir), K)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each national series on a 1,000-point grid."""
    return X.kernel_density(common.national_series(spark, data_dir), N)


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct benchmark-grade markets per state and crop."""
    return X.coverage_matrix(common.clean(spark, data_dir), common.CROPS)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five states with the widest benchmark-grade market coverage."""
    return X.top_states(coverage_matrix(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean markets reporting and mean price per weekday and commodity."""
    return X.weekday_profile(common.daily(spark, data_dir), N).select(
        "commodity", F.col("weekday").cast("int").alias("weekday"), "days", "mean_markets", "mean_price")


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min and max per calendar month of each national series, all 12 months."""
    return X.monthly_profile(common.national_series(spark, data_dir), N)


def season_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """July–August statistics of each national series for every year of its history."""
    return X.season_by_year(common.national_series(spark, data_dir), N)


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months present in and missing from each national series."""
    return X.month_coverage(common.national_series(spark, data_dir), N)


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of national price levels for every crop pair."""
    return X.pair_correlation(common.national_series(spark, data_dir), "commodity")


def pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared observation dates of every pair of market series within a commodity."""
    return X.pair_overlap(_ms(spark, data_dir), ["commodity"], ["state", "market"])


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive trend / seasonal / residual split of each regularised market series."""
    reg = SR.regularize_daily(_ms(spark, data_dir), K)
    return X.seasonal_decompose(reg, K, period=365)


# Reference SQL (DuckDB) over the views of ``SERIES_SQL``.
DAILY_SUMMARY_SQL = SERIES_SQL + """
SELECT commodity, count(*) AS days, min(price_date) AS first_date, max(price_date) AS last_date,
       avg(markets_reporting) AS mean_markets FROM daily GROUP BY commodity
"""

SERIES_STATS_SQL = SERIES_SQL + """
SELECT commodity, state, market, count(y) AS n, min(ds) AS first_date, max(ds) AS last_date,
       quantile_cont(y, 0.5) AS median, min(y) AS min, max(y) AS max, stddev_samp(y) AS std,
       quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3,
       quantile_cont(y, 0.75) - quantile_cont(y, 0.25) AS iqr,
       arg_min(y, ds) AS first_value, arg_max(y, ds) AS last_value,
       (arg_max(y, ds) - arg_min(y, ds)) / nullif(arg_min(y, ds), 0) * 100 AS change_pct
FROM ms GROUP BY ALL
"""

PIVOT_PRICES_SQL = SERIES_SQL + """
SELECT ds, max(y) FILTER (WHERE commodity = 'Onion') AS onion, max(y) FILTER (WHERE commodity = 'Potato') AS potato,
       max(y) FILTER (WHERE commodity = 'Wheat') AS wheat, max(y) FILTER (WHERE commodity = 'Tomato') AS tomato,
       max(y) FILTER (WHERE commodity = 'Rice') AS rice
FROM ns GROUP BY ds
"""

MONTHLY_BOX_STATS_SQL = SERIES_SQL + """,
m AS (SELECT commodity, month(ds)::INTEGER AS month, y FROM ns),
q AS (SELECT commodity, month, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
             quantile_cont(y, 0.75) AS q3 FROM m GROUP BY ALL)
SELECT q.commodity, q.month, n, q1, median, q3,
       min(y) FILTER (WHERE y >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(y) FILTER (WHERE y <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       coalesce(list(y ORDER BY y) FILTER (WHERE y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1)), []) AS outliers
FROM m JOIN q USING (commodity, month) GROUP BY q.commodity, q.month, n, q1, median, q3
"""

WEEKDAY_PROFILE_SQL = SERIES_SQL + """
SELECT commodity, isodow(price_date)::INTEGER - 1 AS weekday, count(*) AS days,
       avg(markets_reporting) AS mean_markets, avg(modal_price_median) AS mean_price
FROM daily GROUP BY ALL
"""

MONTHLY_PROFILE_SQL = SERIES_SQL + """,
g AS (SELECT DISTINCT commodity, unnest(range(1, 13))::INTEGER AS month FROM ns),
p AS (SELECT commodity, month(ds)::INTEGER AS month, count(*) AS days, avg(y) AS mean, min(y) AS min, max(y) AS max
      FROM ns GROUP BY ALL)
SELECT g.commodity, g.month, coalesce(p.days, 0) AS days, p.mean, p.min, p.max, p.days IS NOT NULL AS has_data
FROM g LEFT JOIN p USING (commodity, month)
"""

SEASON_BY_YEAR_SQL = SERIES_SQL + """,
yr AS (SELECT commodity, unnest(range(year(min(ds)), year(max(ds)) + 1))::INTEGER AS year FROM ns GROUP BY commodity),
p AS (SELECT commodity, year(ds)::INTEGER AS year, count(*) AS days, avg(y) AS mean, min(y) AS min, max(y) AS max
      FROM ns WHERE month(ds) IN (7, 8) GROUP BY ALL)
SELECT yr.commodity, yr.year, coalesce(p.days, 0) AS days, p.mean, p.min, p.max
FROM yr LEFT JOIN p USING (commodity, year)
"""

MONTH_COVERAGE_SQL = SERIES_SQL + """,
p AS (SELECT commodity, list(DISTINCT month(ds)::INTEGER ORDER BY month(ds)::INTEGER) AS months_present FROM ns GROUP BY commodity)
SELECT commodity, months_present,
       coalesce(list_filter(range(1, 13)::INTEGER[], lambda x: NOT list_contains(months_present, x)), []) AS months_missing
FROM p
"""

PAIR_CORRELATION_SQL = SERIES_SQL + """,
k AS (SELECT DISTINCT commodity FROM ns),
pairs AS (SELECT a.commodity AS commodity_a, b.commodity AS commodity_b FROM k a JOIN k b ON a.commodity < b.commodity),
j AS (SELECT a.commodity AS commodity_a, b.commodity AS commodity_b, a.y AS ya, b.y AS yb
      FROM ns a JOIN ns b ON a.ds = b.ds AND a.commodity < b.commodity),
s AS (SELECT commodity_a, commodity_b, count(*) AS shared_days,
             CASE WHEN count(*) >= 2 AND stddev_samp(ya) > 0 AND stddev_samp(yb) > 0
                  THEN covar_samp(ya, yb) / (stddev_samp(ya) * stddev_samp(yb)) END AS correlation
      FROM j GROUP BY ALL)
SELECT commodity_a, commodity_b, coalesce(shared_days, 0) AS shared_days, correlation
FROM pairs LEFT JOIN s USING (commodity_a, commodity_b)
"""

PAIR_OVERLAP_SQL = SERIES_SQL + """,
k AS (SELECT DISTINCT commodity, state, market FROM ms),
pairs AS (SELECT a.commodity, a.state AS state_a, a.market AS market_a, b.state AS state_b, b.market AS market_b
          FROM k a JOIN k b ON a.commodity = b.commodity AND (a.state < b.state OR (a.state = b.state AND a.market < b.market))),
s AS (SELECT a.commodity, a.state AS state_a, a.market AS market_a, b.state AS state_b, b.market AS market_b,
             count(*) AS shared_days
      FROM ms a JOIN ms b ON a.commodity = b.commodity AND a.ds = b.ds
           AND (a.state < b.state OR (a.state = b.state AND a.market < b.market))
      GROUP BY ALL)
SELECT commodity, state_a, market_a, state_b, market_b, coalesce(shared_days, 0) AS shared_days
FROM pairs LEFT JOIN s USING (commodity, state_a, market_a, state_b, market_b)
"""

COVERAGE_MATRIX_SQL = SERIES_SQL + """,
d AS (SELECT DISTINCT state, commodity, market FROM clean WHERE grade = 'FAQ'),
w AS (SELECT state, count(*) FILTER (WHERE commodity = 'Onion') AS onion,
             count(*) FILTER (WHERE commodity = 'Potato') AS potato,
             count(*) FILTER (WHERE commodity = 'Wheat') AS wheat,
             count(*) FILTER (WHERE commodity = 'Tomato') AS tomato,
             count(*) FILTER (WHERE commodity = 'Rice') AS rice
      FROM d GROUP BY state)
SELECT *, onion + potato + wheat + tomato + rice AS total FROM w
"""

TOP_STATES_SQL = COVERAGE_MATRIX_SQL.replace(
    "SELECT *, onion + potato + wheat + tomato + rice AS total FROM w",
    """, c AS (SELECT *, onion + potato + wheat + tomato + rice AS total FROM w)
SELECT CAST(row_number() OVER (ORDER BY total DESC, state) AS INTEGER) AS rank, state, total
FROM c ORDER BY total DESC, state LIMIT 5""")

HISTOGRAM_SQL = SERIES_SQL + """,
st AS (SELECT commodity, state, market, count(*) AS n,
              CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS lo,
              CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS hi
       FROM ms GROUP BY ALL),
st2 AS (SELECT *, (hi - lo) / 40 AS width FROM st),
g AS (SELECT st2.*, unnest(range(1, 41))::INTEGER AS bin FROM st2),
e AS (SELECT *, lo + (bin - 1) * width AS lower, CASE WHEN bin >= 40 THEN hi ELSE lo + bin * width END AS upper FROM g),
c AS (SELECT e.commodity, e.state, e.market, e.bin, count(ms.y) AS cnt
      FROM e LEFT JOIN ms ON e.commodity = ms.commodity AND e.state = ms.state AND e.market = ms.market
           AND ms.y >= e.lower AND (ms.y < e.upper OR (e.bin = 40 AND ms.y <= e.upper))
      GROUP BY ALL)
SELECT e.commodity, e.state, e.market, e.bin, e.lower, e.upper, c.cnt AS count, c.cnt / (e.n * e.width) AS density
FROM e JOIN c USING (commodity, state, market, bin)
"""

KERNEL_DENSITY_SQL = SERIES_SQL + """,
st AS (SELECT commodity, count(*) AS n, stddev_samp(y) AS sd, min(y) AS lo, max(y) AS hi FROM ns GROUP BY commodity
       HAVING count(*) > 5 AND stddev_samp(y) > 0),
g AS (SELECT commodity, n, sd * pow(n, -0.2) AS h, unnest(range(0, 1000))::INTEGER AS point, lo, hi FROM st),
x AS (SELECT *, (lo - (hi - lo) / 2) + point * (2 * (hi - lo)) / 999.0 AS x FROM g)
SELECT x.commodity, x.point, x.x, sum(exp(-pow((x.x - ns.y) / x.h, 2) / 2)) / (x.n * x.h * sqrt(2 * pi())) AS density
FROM x JOIN ns USING (commodity) GROUP BY x.commodity, x.point, x.x, x.n, x.h
"""

GAP_FREE_SQL = SERIES_SQL + """,
nx AS (SELECT *, lead(ds) OVER w AS nds, lead(y) OVER w AS ny FROM ms
       WINDOW w AS (PARTITION BY commodity, state, market ORDER BY ds)),
reg AS (SELECT commodity, state, market, (ds + i::INTEGER)::DATE AS ds,
               CASE WHEN i = 0 THEN y ELSE y + (ny - y) * i / (nds - ds) END AS y
        FROM nx, LATERAL (SELECT unnest(range(0, greatest(coalesce(nds - ds, 1), 1))) AS i))
"""

SEASONAL_DECOMPOSE_SQL = GAP_FREE_SQL + """,
t AS (SELECT *, row_number() OVER w - 1 AS t, count(*) OVER p AS n,
             CASE WHEN count(*) OVER f = 365 THEN avg(y) OVER f END AS trend
      FROM reg
      WINDOW w AS (PARTITION BY commodity, state, market ORDER BY ds),
             p AS (PARTITION BY commodity, state, market),
             f AS (PARTITION BY commodity, state, market ORDER BY ds ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)),
tt AS (SELECT *, t % 365 AS phase FROM t WHERE n >= 730),
pm AS (SELECT commodity, state, market, phase, avg(y - trend) AS m FROM tt WHERE trend IS NOT NULL GROUP BY ALL),
pc AS (SELECT *, m - avg(m) OVER (PARTITION BY commodity, state, market) AS seasonal FROM pm)
SELECT tt.commodity, tt.state, tt.market, tt.ds, tt.trend, pc.seasonal, tt.y - tt.trend - pc.seasonal AS residual
FROM tt LEFT JOIN pc USING (commodity, state, market, phase)
"""
