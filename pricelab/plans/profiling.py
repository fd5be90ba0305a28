"""Profiling and date-audit queries over the raw batch file and the refresh feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators import profile as Q
from pricelab.plans import common
from pricelab.sources.tables import read_table

N = common.NATIONAL_KEYS
DATE_COL = "arrival_date"


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "quote_feed")


def _landing_columns(df: DataFrame) -> list[str]:
    """Landing time first, then every other column in table order."""
    return ["ingested_at"] + [c for c in df.columns if c != "ingested_at"]


def _landing_order(df: DataFrame) -> list:
    """Landing order as sort keys, nulls first."""
    return [F.col(c).asc_nulls_first() for c in _landing_columns(df)]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null count and null share of every raw quote column."""
    return Q.column_profile(common.as_stored(spark, data_dir, "price_quotes"))


def detect_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feed columns hold dates, by name and by parse rate."""
    return Q.detect_date_columns(common.as_stored(spark, data_dir, "quote_feed"))


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels of the category-like feed columns."""
    return Q.category_values(common.as_stored(spark, data_dir, "quote_feed"))


def match_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed labels containing each wanted crop name, ignoring case."""
    targets = spark.createDataFrame([(c,) for c in common.CROPS], "target string")
    return Q.match_targets(_feed(spark, data_dir), "commodity", targets)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in the batch file and in the feed."""
    return (Q.duplicate_count(common.as_stored(spark, data_dir, "price_quotes"), "price_quotes")
            .unionByName(Q.duplicate_count(common.as_stored(spark, data_dir, "quote_feed"), "quote_feed")))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean and zero count of each raw price column."""
    return Q.numeric_profile(common.raw_quotes(spark, data_dir), ["min_price", "max_price", "modal_price"])


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date range, states, markets and first varieties per commodity."""
    return Q.key_profile(common.raw_quotes(spark, data_dir), N)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per commodity and year, with each commodity's range and distinct days."""
    return Q.date_coverage(common.raw_quotes(spark, data_dir), N)


def invalid_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero placeholders per price column and rows with a negative price."""
    return Q.invalid_price_audit(common.raw_quotes(spark, data_dir), N)


def zero_modal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw quotes whose modal price is 0."""
    return Q.zero_modal_rows(common.raw_quotes(spark, data_dir))


def out_of_bounds_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quotes whose modal price lies outside their own min–max range."""
    return Q.out_of_bounds_rows(common.raw_quotes(spark, data_dir))


def extreme_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal prices far beyond the 1st and 99th percentiles, per commodity."""
    return Q.extreme_outliers(common.raw_quotes(spark, data_dir), N)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per grade and per commodity label as a share of all rows."""
    return Q.value_distribution(common.raw_quotes(spark, data_dir), ["grade", "commodity"])


def classify_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed date text with its shape class."""
    return Q.classify_dates(_feed(spark, data_dir), DATE_COL)


def date_format_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per date shape class, overall and per commodity label."""
    return Q.date_format_distribution(_feed(spark, data_dir), DATE_COL, N)


def date_format_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw date texts of each shape class in landing order."""
    feed = _feed(spark, data_dir)
    return Q.date_format_samples(feed, DATE_COL, _landing_order(feed))


def compare_date_parsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures and sample failing values of strict, mixed and inferred date parsing."""
    feed = _feed(spark, data_dir)
    return Q.compare_date_parsers(feed, DATE_COL, _landing_columns(feed))


def date_parse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lost per commodity label when reading feed dates by the mixed reading."""
    return Q.date_parse_loss(_feed(spark, data_dir), DATE_COL, N)


def strict_vs_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed dates accepted by the strict and the mixed reading, per commodity label."""
    return Q.strict_vs_mixed_dates(_feed(spark, data_dir), DATE_COL, N)


# Reference SQL (DuckDB).
_STRIP = "regexp_replace(arrival_date, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g')"

_CLASSIFY = f"""CASE
  WHEN arrival_date IS NULL OR {_STRIP} IN ('', 'nan', 'NaT', 'None') THEN 'MISSING'
  WHEN regexp_full_match({_STRIP}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN 'M/D/YYYY'
  WHEN regexp_full_match({_STRIP}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN 'D-M-YYYY'
  WHEN regexp_full_match({_STRIP}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'YYYY-MM-DD'
  WHEN regexp_full_match({_STRIP}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN 'YYYY/MM/DD'
  WHEN regexp_full_match({_STRIP}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN 'DD-Mon-YYYY'
  ELSE 'UNKNOWN: ' || substr({_STRIP}, 1, 30) END"""

_MDY = f"CASE WHEN regexp_full_match({_STRIP}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({_STRIP}, '%m/%d/%Y')::DATE END"
_MIXED = f"""coalesce(
  {_MDY},
  CASE WHEN regexp_full_match({_STRIP}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({_STRIP}, '%d/%m/%Y')::DATE END,
  CASE WHEN regexp_full_match({_STRIP}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime({_STRIP}, '%d-%m-%Y')::DATE END,
  CASE WHEN regexp_full_match({_STRIP}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({_STRIP}, '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_full_match({_STRIP}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime({_STRIP}, '%Y/%m/%d')::DATE END,
  CASE WHEN regexp_full_match({_STRIP}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN try_strptime({_STRIP}, '%d-%b-%Y')::DATE END)"""

CLASSIFY_DATE_FORMAT_SQL = f"SELECT arrival_date AS raw_value, {_CLASSIFY} AS format_class FROM quote_feed"

DATE_FORMAT_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT commodity, {_CLASSIFY} AS format_class FROM quote_feed)
SELECT 'all' AS level, NULL::VARCHAR AS commodity, format_class, count(*) AS rows,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct FROM c GROUP BY format_class
UNION ALL
SELECT 'commodity' AS level, commodity, format_class, count(*) AS rows,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY commodity) AS pct FROM c GROUP BY commodity, format_class
"""

DATE_PARSE_LOSS_SQL = f"""
WITH p AS (SELECT commodity, {_MIXED} AS d FROM quote_feed)
SELECT commodity, count(*) AS raw_rows, count(d) AS parsed_rows, count(*) - count(d) AS lost_rows,
       (count(*) - count(d)) * 100.0 / count(*) AS lost_pct, min(d) AS first_date, max(d) AS last_date,
       CASE WHEN count(*) > count(d) THEN 'WARN' ELSE 'OK' END AS status
FROM p GROUP BY commodity
"""

STRICT_VS_MIXED_DATES_SQL = f"""
WITH p AS (SELECT commodity, {_MDY} AS s, {_MIXED} AS m FROM quote_feed)
SELECT commodity, count(*) AS rows, count(s) AS strict_ok, count(m) AS mixed_ok, count(*) - count(s) AS strict_failures,
       count(m) - count(s) AS mixed_gain, CASE WHEN count(*) > count(s) THEN 'WARN' ELSE 'OK' END AS status
FROM p GROUP BY commodity
"""

DATE_FORMAT_SAMPLES_SQL = f"""
SELECT format_class, rank::INTEGER AS rank, raw_value FROM (
  SELECT {_CLASSIFY} AS format_class, arrival_date AS raw_value,
         row_number() OVER (PARTITION BY {_CLASSIFY} ORDER BY ingested_at NULLS FIRST, arrival_date NULLS FIRST,
           state NULLS FIRST, district NULLS FIRST, market NULLS FIRST, commodity NULLS FIRST, variety NULLS FIRST,
           grade NULLS FIRST, min_price NULLS FIRST, max_price NULLS FIRST, modal_price NULLS FIRST) AS rank
  FROM quote_feed) WHERE rank <= 5
"""

COLUMN_PROFILE_SQL = """
SELECT column_name, CASE WHEN column_name IN ('min_price', 'max_price', 'modal_price') THEN 'double' ELSE 'string' END AS data_type,
       (SELECT count(*) FROM price_quotes) AS rows, null_count,
       null_count * 100.0 / (SELECT count(*) FROM price_quotes) AS null_pct
FROM (UNPIVOT (SELECT count(*) - count(price_date) AS price_date, count(*) - count(state) AS state,
                      count(*) - count(district) AS district, count(*) - count(market) AS market,
                      count(*) - count(commodity) AS commodity, count(*) - count(variety) AS variety,
                      count(*) - count(grade) AS grade, count(*) - count(min_price) AS min_price,
                      count(*) - count(max_price) AS max_price, count(*) - count(modal_price) AS modal_price
               FROM price_quotes) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""

NUMERIC_PROFILE_SQL = """
SELECT 'min_price' AS column_name, min(min_price) AS min_value, max(min_price) AS max_value, avg(min_price) AS mean_value,
       count(*) FILTER (WHERE min_price = 0) AS zero_count FROM price_quotes
UNION ALL SELECT 'max_price', min(max_price), max(max_price), avg(max_price), count(*) FILTER (WHERE max_price = 0) FROM price_quotes
UNION ALL SELECT 'modal_price', min(modal_price), max(modal_price), avg(modal_price), count(*) FILTER (WHERE modal_price = 0) FROM price_quotes
"""

DUPLICATE_COUNT_SQL = """
SELECT 'price_quotes' AS table_name, (SELECT count(*) FROM price_quotes) AS rows,
       (SELECT count(*) FROM price_quotes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_quotes)) AS duplicate_rows
UNION ALL
SELECT 'quote_feed', (SELECT count(*) FROM quote_feed),
       (SELECT count(*) FROM quote_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quote_feed))
"""

INVALID_PRICE_AUDIT_SQL = """
SELECT commodity, count(*) FILTER (WHERE min_price = 0) AS zero_min, count(*) FILTER (WHERE max_price = 0) AS zero_max,
       count(*) FILTER (WHERE modal_price = 0) AS zero_modal,
       count(*) FILTER (WHERE min_price < 0 OR max_price < 0 OR modal_price < 0) AS negative_rows
FROM price_quotes GROUP BY GROUPING SETS ((commodity), ())
"""

OUT_OF_BOUNDS_ROWS_SQL = """
SELECT * FROM price_quotes WHERE modal_price < min_price OR modal_price > max_price
"""

ZERO_MODAL_ROWS_SQL = "SELECT * FROM price_quotes WHERE modal_price = 0"

VALUE_DISTRIBUTION_SQL = """
SELECT 'grade' AS column_name, grade AS value, count(*) AS rows,
       count(*) * 100.0 / (SELECT count(*) FROM price_quotes) AS pct FROM price_quotes WHERE grade IS NOT NULL GROUP BY grade
UNION ALL
SELECT 'commodity', commodity, count(*), count(*) * 100.0 / (SELECT count(*) FROM price_quotes)
FROM price_quotes WHERE commodity IS NOT NULL GROUP BY commodity
"""

EXTREME_OUTLIERS_SQL = """
WITH p AS (SELECT commodity, quantile_cont(modal_price, 0.01) AS p01, quantile_cont(modal_price, 0.99) AS p99
           FROM price_quotes WHERE modal_price IS NOT NULL GROUP BY commodity)
SELECT commodity, p01, p99, count(*) AS n_extreme, min(modal_price) AS min_extreme, max(modal_price) AS max_extreme
FROM price_quotes JOIN p USING (commodity)
WHERE modal_price > 3 * p99 OR modal_price < 0.1 * p01 GROUP BY commodity, p01, p99
"""

KEY_PROFILE_SQL = """
WITH q AS (SELECT *, try_strptime(price_date, '%m/%d/%Y')::DATE AS d FROM price_quotes),
v AS (SELECT commodity, list(variety ORDER BY variety) AS varieties FROM (
        SELECT * FROM (SELECT DISTINCT commodity, variety FROM q WHERE variety IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY commodity ORDER BY variety) <= 10) GROUP BY commodity)
SELECT commodity, count(*) AS rows, min(d) AS first_date, max(d) AS last_date, count(DISTINCT state) AS states,
       count(DISTINCT market) AS markets, coalesce(any_value(v.varieties), []) AS varieties
FROM q LEFT JOIN v USING (commodity) GROUP BY commodity
"""

DATE_COVERAGE_SQL = """
WITH q AS (SELECT commodity, try_strptime(price_date, '%m/%d/%Y')::DATE AS d FROM price_quotes),
t AS (SELECT commodity, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS distinct_days FROM q GROUP BY commodity)
SELECT commodity, year(d)::INTEGER AS year, count(*) AS rows_in_year, any_value(first_date) AS first_date,
       any_value(last_date) AS last_date, any_value(distinct_days) AS distinct_days
FROM q JOIN t USING (commodity) GROUP BY commodity, year(d)
"""

MATCH_TARGETS_SQL = """
WITH t AS (SELECT * FROM (VALUES ('Onion'), ('Potato'), ('Wheat'), ('Tomato'), ('Rice')) v(target)),
l AS (SELECT DISTINCT commodity AS label FROM quote_feed WHERE commodity IS NOT NULL),
h AS (SELECT target, label, true AS found FROM t JOIN l ON contains(lower(label), lower(target)))
SELECT * FROM h
UNION ALL SELECT target, NULL, false FROM t WHERE target NOT IN (SELECT target FROM h)
"""
