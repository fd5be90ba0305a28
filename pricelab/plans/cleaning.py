"""Batch cleaning jobs: raw quotes to the clean table and the national daily table.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds the stored
tables, and returns a DataFrame. The ``*_job`` functions also write their
tables (to ``out_dir``, or a fresh folder under the session's shared
checkpoint folder) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.operators import clean as C
from pricelab.operators import rollup as R
from pricelab.plans import common
from pricelab.sources.io import write_table
from pricelab.sources.tables import table_path
from pricelab.sources.versions import source_state
from pricelab.sources.workspace import job_dir

PART_BYTES = 4 << 20  # stored quotes that one task counts into price cells, about half a million
EXPORT_ORDER = ["commodity", "price_date", "state", "market"]


def clean_quotes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type, repair and flag every raw quote and write the clean table.

    Writes ``clean_quotes`` ordered by commodity, date, state and market, and
    beside it ``cleaning_audit`` with the zero-rule, outlier and bounds
    counts. The stored table also keeps which zero rules hit a row (``rule1``
    to ``rule4``), so the audit reads it and not the raw quotes again. Those
    are read three times: for the thresholds and dates, for the ranges of
    the order, and for the write. A null or unreadable quote date fails the
    job before anything is written.
    """
    out_dir = out_dir or job_dir(spark, "clean_quotes")
    thr, flagged = _flagged_with_thresholds(spark, data_dir)
    write_table(flagged, f"{out_dir}/clean_quotes", order_by=EXPORT_ORDER, split_ties=True)
    stored = spark.read.parquet(f"{out_dir}/clean_quotes")
    write_table(_audit_from_flagged(stored, thr), f"{out_dir}/cleaning_audit")
    return stored.select(*C.CLEAN_COLUMNS, "flagged_price_outlier")


def _flagged_with_thresholds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The per-commodity outlier thresholds, computed once, and the clean
    quotes with their zero-rule flags, flagged against those thresholds."""
    raw = common.raw_quotes(spark, data_dir)
    keys = common.NATIONAL_KEYS
    thr = C.checked_thresholds(raw, keys)
    return thr, C.clean_quotes(raw, keys, keep_rule_flags=True, thresholds=thr)


def _audit_from_flagged(flagged: DataFrame, thr: DataFrame) -> DataFrame:
    keys = common.NATIONAL_KEYS
    checks = C.bounds_checks(flagged)
    counts = C.with_overall(flagged, keys, [
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if("rule1").alias("rule1_rows"),
        F.count_if("rule2").alias("rule2_rows"),
        F.count_if("rule3").alias("rule3_rows"),
        F.count_if("rule4").alias("rule4_rows"),
        F.count_if("flagged_price_outlier").alias("flagged_rows"),
        checks["below_min"].alias("below_min_rows"),
        checks["above_max"].alias("above_max_rows"),
        F.count(F.lit(1)).alias("rows_out"),
    ])
    out = counts.join(thr.select(*keys, "p95_modal", "outlier_threshold"), keys, "left")
    return out.select(
        *keys, "rows_in", "rule1_rows", "rule2_rows", "rule3_rows", "rule4_rows",
        "p95_modal", "outlier_threshold", "flagged_rows", "below_min_rows", "above_max_rows",
        (F.col("below_min_rows") + F.col("above_max_rows")).alias("violation_rows"), "rows_out")


def cleaning_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning rule changed, per commodity and overall (commodity null):
    rows hit by each zero rule at its turn, the outlier percentile and
    threshold, flagged rows and bounds violations."""
    thr, flagged = _flagged_with_thresholds(spark, data_dir)
    return _audit_from_flagged(flagged, thr)


def daily_rollup_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roll clean benchmark-grade quotes up into the national daily table and write it.

    Beside ``daily`` it writes ``modelling_exclusions``: rows excluded for
    grade, flag and null modal, per commodity, reasons overlapping. Both come
    from one pass over the quotes: the clean quotes are counted into price
    cells tagged with the modelling filters and written as ``price_cells``.
    Excluded quotes keep no prices, so they collapse into a few cells per
    market and day. The two outputs are then rolled up from that table.
    """
    out_dir = out_dir or job_dir(spark, "daily_rollup")
    keys = common.NATIONAL_KEYS
    _, size = source_state(spark, table_path(data_dir, "price_quotes"))
    cells = tagged_cells(common.clean(spark, data_dir), keys, 1 + size // PART_BYTES)
    write_table(cells, f"{out_dir}/price_cells")
    cells = spark.read.parquet(f"{out_dir}/price_cells")
    write_table(exclusions_from_cells(cells, keys), f"{out_dir}/modelling_exclusions")
    daily = R.daily_from_cells(cells.where(F.col("kept")), keys)
    write_table(daily, f"{out_dir}/daily", order_by=["commodity", "price_date"])
    return spark.read.parquet(f"{out_dir}/daily")


FILTER_TAGS = ["non_faq", "flagged", "null_modal", "kept"]


def tagged_cells(clean: DataFrame, keys: list[str], parts: int, grade: str = C.BENCHMARK_GRADE) -> DataFrame:
    """Price cells of the clean quotes, keyed also by the modelling filters
    each quote fails (``non_faq``, ``flagged``, ``null_modal``) and by
    ``kept``. Only kept quotes keep their prices.

    Few quotes share a cell, so counting them where they are read would hold most
    of a task's quotes in memory. They are first spread over ``parts`` tasks by
    market and day."""
    tags = clean.select(
        *keys, "price_date", "state", "market", "modal_price", "min_price", "max_price",
        (~F.coalesce(F.col("grade") == grade, F.lit(False))).alias("non_faq"),
        F.col("flagged_price_outlier").alias("flagged"),
        F.col("modal_price").isNull().alias("null_modal"))
    tags = tags.withColumn("kept", ~F.col("non_faq") & ~F.col("flagged") & ~F.col("null_modal"))
    place, prices = ["price_date", "state", "market"], ["modal_price", "min_price", "max_price"]
    tags = tags.select(*keys, *place, *FILTER_TAGS, *[F.when(F.col("kept"), F.col(c)).alias(c) for c in prices])
    return R.price_cells(tags.repartition(parts, *keys, *place), [*keys, *FILTER_TAGS])


def exclusions_from_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: rows and rows failing each modelling filter, from tagged cells."""
    def quotes_where(tag: str):
        return F.sum(F.when(F.col(tag), F.col("quotes")).otherwise(F.lit(0))).cast("long").alias(tag)
    return cells.groupBy(*keys).agg(F.sum("quotes").cast("long").alias("rows"),
                                    *[quotes_where(t) for t in FILTER_TAGS])


def daily_markets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national daily table with HyperLogLog++ distinct counts of markets
    and states, for keys too large for exact distinct sets."""
    return common.daily(spark, data_dir, approx_distinct=True)


def bounds_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean quotes with modal below min or above max, per commodity and overall."""
    return C.bounds_violations(common.clean(spark, data_dir), common.NATIONAL_KEYS)


def modelling_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean quotes excluded by each modelling filter, per commodity."""
    return C.modelling_row_counts(common.clean(spark, data_dir), common.NATIONAL_KEYS)


def flag_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier threshold per commodity from an approximate 95th percentile,
    and the rows above it."""
    repaired = C.apply_zero_rules(common.raw_quotes(spark, data_dir))
    keys = common.NATIONAL_KEYS
    thr = C.sized_broadcast(C.approx_outlier_thresholds(repaired, keys))
    flagged = (repaired.join(thr.select(*keys, "threshold"), keys, "inner")
               .groupBy(*keys).agg(F.count_if(F.col("modal_price") > F.col("threshold")).alias("flagged_rows")))
    return thr.join(flagged, keys, "left").select(*keys, "p95_estimate", "threshold",
                                                  F.coalesce("flagged_rows", F.lit(0)).alias("flagged_rows"))


def flagged_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` flagged quotes in export order, numbered from 1."""
    clean = common.clean(spark, data_dir).where("flagged_price_outlier")
    order = [F.col(c).asc_nulls_last() for c in
             ["commodity", "price_date", "state", "market", "variety", "grade", "district",
              "min_price", "max_price", "modal_price"]]
    top = clean.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("position"), *C.CLEAN_COLUMNS)


# Reference SQL (DuckDB) for the queries above, over views named after the tables.
CLEAN_SQL = """
WITH typed AS (
  SELECT strptime(price_date, '%m/%d/%Y')::DATE AS price_date, state, district, market,
         commodity, variety, grade, min_price AS mn, max_price AS mx, modal_price AS md
  FROM price_quotes),
r1 AS (SELECT *, coalesce(mx = 0 AND (mn IS DISTINCT FROM 0 OR md IS DISTINCT FROM 0), false) AS rule1 FROM typed),
s1 AS (SELECT * REPLACE (CASE WHEN rule1 THEN NULL ELSE mx END AS mx) FROM r1),
r2 AS (SELECT *, coalesce(mn = 0 AND md = 0 AND (mx IS NULL OR mx = 0), false) AS rule2 FROM s1),
s2 AS (SELECT * REPLACE (CASE WHEN rule2 THEN NULL ELSE mn END AS mn,
                         CASE WHEN rule2 THEN NULL ELSE mx END AS mx,
                         CASE WHEN rule2 THEN NULL ELSE md END AS md) FROM r2),
r3 AS (SELECT *, coalesce(mn = 0 AND ((mx IS NOT NULL AND mx <> 0) OR md IS DISTINCT FROM 0), false) AS rule3 FROM s2),
s3 AS (SELECT * REPLACE (CASE WHEN rule3 THEN NULL ELSE mn END AS mn) FROM r3),
r4 AS (SELECT *, coalesce(md = 0 AND ((mn IS NOT NULL AND mn <> 0) OR (mx IS NOT NULL AND mx <> 0)), false) AS rule4 FROM s3),
s4 AS (SELECT * REPLACE (CASE WHEN rule4 THEN NULL ELSE md END AS md) FROM r4),
thr AS (SELECT commodity, quantile_cont(md, 0.95) AS p95 FROM s4 WHERE md IS NOT NULL GROUP BY commodity),
clean AS (
  SELECT s4.price_date, s4.state, s4.district, s4.market, s4.commodity, s4.variety, s4.grade,
         s4.mn AS min_price, s4.mx AS max_price, s4.md AS modal_price,
         coalesce(s4.md > 5 * thr.p95, false) AS flagged_price_outlier,
         rule1, rule2, rule3, rule4, thr.p95
  FROM s4 LEFT JOIN thr USING (commodity))
"""

DAILY_ROLLUP_SQL = CLEAN_SQL + """
SELECT commodity, price_date,
       round_even(avg(modal_price) * 100, 0) / 100 AS modal_price_avg,
       round_even(median(modal_price) * 100, 0) / 100 AS modal_price_median,
       round_even(avg(min_price) * 100, 0) / 100 AS min_price_avg,
       round_even(avg(max_price) * 100, 0) / 100 AS max_price_avg,
       count(DISTINCT market) AS markets_reporting,
       count(DISTINCT state) AS states_reporting
FROM clean
WHERE grade = 'FAQ' AND NOT flagged_price_outlier AND modal_price IS NOT NULL
GROUP BY commodity, price_date
"""

CLEAN_QUOTES_SQL = CLEAN_SQL + """
SELECT price_date, state, district, market, commodity, variety, grade, min_price, max_price,
       modal_price, flagged_price_outlier FROM clean
"""

BOUNDS_VIOLATIONS_SQL = CLEAN_SQL + """
SELECT commodity, count(*) AS checked,
       count(*) FILTER (WHERE modal_price < min_price) AS below_min,
       count(*) FILTER (WHERE modal_price > max_price) AS above_max,
       count(*) FILTER (WHERE modal_price < min_price) + count(*) FILTER (WHERE modal_price > max_price) AS total
FROM clean
WHERE min_price IS NOT NULL AND max_price IS NOT NULL AND modal_price IS NOT NULL
GROUP BY GROUPING SETS ((commodity), ())
"""

MODELLING_ROW_COUNTS_SQL = CLEAN_SQL + """
SELECT commodity, count(*) AS rows,
       count(*) FILTER (WHERE grade IS DISTINCT FROM 'FAQ') AS non_faq,
       count(*) FILTER (WHERE flagged_price_outlier) AS flagged,
       count(*) FILTER (WHERE modal_price IS NULL) AS null_modal,
       count(*) FILTER (WHERE grade = 'FAQ' AND NOT flagged_price_outlier AND modal_price IS NOT NULL) AS kept
FROM clean GROUP BY commodity
"""

CLEANING_AUDIT_SQL = CLEAN_SQL + """
, agg AS (
  SELECT commodity, count(*) AS rows_in,
         count(*) FILTER (WHERE rule1) AS rule1_rows, count(*) FILTER (WHERE rule2) AS rule2_rows,
         count(*) FILTER (WHERE rule3) AS rule3_rows, count(*) FILTER (WHERE rule4) AS rule4_rows,
         count(*) FILTER (WHERE flagged_price_outlier) AS flagged_rows,
         count(*) FILTER (WHERE min_price IS NOT NULL AND max_price IS NOT NULL AND modal_price < min_price) AS below_min_rows,
         count(*) FILTER (WHERE min_price IS NOT NULL AND max_price IS NOT NULL AND modal_price > max_price) AS above_max_rows,
         count(*) AS rows_out
  FROM clean GROUP BY GROUPING SETS ((commodity), ()))
SELECT agg.commodity, rows_in, rule1_rows, rule2_rows, rule3_rows, rule4_rows,
       thr.p95 AS p95_modal, 5 * thr.p95 AS outlier_threshold, flagged_rows,
       below_min_rows, above_max_rows, below_min_rows + above_max_rows AS violation_rows, rows_out
FROM agg LEFT JOIN thr ON agg.commodity = thr.commodity
"""

FLAGGED_PREVIEW_SQL = CLEAN_SQL + """
SELECT CAST(row_number() OVER (ORDER BY commodity NULLS LAST, price_date NULLS LAST, state NULLS LAST,
         market NULLS LAST, variety NULLS LAST, grade NULLS LAST, district NULLS LAST,
         min_price NULLS LAST, max_price NULLS LAST, modal_price NULLS LAST) AS INTEGER) AS position,
       price_date, state, district, market, commodity, variety, grade, min_price, max_price, modal_price
FROM clean WHERE flagged_price_outlier
ORDER BY position LIMIT 10
"""
