"""Profiling and data-quality queries over raw quote tables.

Every profile is one aggregation pass over the table (columns are unpivoted
into rows afterwards), never one job per column. Sample lists are taken with
``row_number() <= n`` over a window, which Spark limits per partition before
the shuffle, so a column with millions of distinct labels still ships only
``n`` per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.functions.dates import (
    DAY_FIRST,
    classify_date_format,
    parse_day_first,
    parse_mdy_strict,
    parse_mixed,
    parse_with_format_class,
)
from pricelab.operators.clean import exact_percentile, sized_broadcast, with_overall

NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.DecimalType)


def _inline(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame) -> DataFrame:
    """Each column's Spark type name, the row count, null count and null share."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("null_count"))
               for i, f in enumerate(df.schema.fields)]
    out = _inline(one, structs)
    return out.withColumn("null_pct", F.try_divide(F.col("null_count") * 100.0, F.col("rows")))


def date_column_candidates(columns: list[str]) -> list[str]:
    """Columns named like dates: ``date`` or ``time``, or ``arrival`` without ``quantity``."""
    out = []
    for c in columns:
        n = c.lower()
        if "date" in n or "time" in n or ("arrival" in n and "quantity" not in n):
            out.append(c)
    return out


def detect_date_columns(df: DataFrame, reader=parse_day_first) -> DataFrame:
    """For each date-named column of text, dates or timestamps: valid values (text
    read by ``reader``, others when non-null), their share of all rows, their
    range, and whether more than half of all rows are valid."""
    types = dict(df.dtypes)
    cands = [c for c in date_column_candidates(df.columns) if types[c] in ("string", "date", "timestamp", "timestamp_ntz")]
    if not cands:
        return df.sparkSession.createDataFrame(
            [], "column_name string, valid_count long, valid_pct double, min_date date, max_date date, is_date boolean")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cands):
        d = reader(F.col(c)) if types[c] == "string" else F.to_date(F.col(c))
        aggs += [F.count(d).alias(f"_v{i}"), F.min(d).alias(f"_lo{i}"), F.max(d).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").alias("valid_count"),
                        F.try_divide(F.col(f"_v{i}") * 100.0, F.col("_rows")).alias("valid_pct"),
                        F.col(f"_lo{i}").alias("min_date"), F.col(f"_hi{i}").alias("max_date"))
               for i, c in enumerate(cands)]
    out = _inline(one, structs)
    return out.withColumn("is_date", F.coalesce(F.col("valid_pct") > 50, F.lit(False)))


def _unpivot_text(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(F.inline(pairs))


def category_values(df: DataFrame, patterns: tuple[str, ...] = ("commodity", "crop", "product"),
                    show_all: int = 50, prefix: int = 30) -> DataFrame:
    """Distinct non-null values of each category-like column, counted exactly;
    all of them in code-point order when at most ``show_all``, else the first
    ``prefix``."""
    cols = [c for c in df.columns if any(p in c.lower() for p in patterns)]
    values = _unpivot_text(df, cols).where(F.col("value").isNotNull()).distinct()
    counts = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    w = Window.partitionBy("column_name").orderBy("value")
    first = (values.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= show_all)
             .groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("_vals")))
    out = counts.join(first, "column_name", "left")
    sample = F.when(F.col("distinct_count") <= show_all, F.col("_vals")).otherwise(F.slice("_vals", 1, prefix))
    return out.select("column_name", "distinct_count", sample.alias("sample_values"))


def match_targets(df: DataFrame, col: str, targets: DataFrame) -> DataFrame:
    """For each target name (column ``target``), the distinct labels that
    contain it ignoring case; a target with none gets one row with a null
    label and ``found`` false.

    The target list is a small fixed table, so it is broadcast into a
    nested-loop theta join against the distributed distinct labels.
    """
    labels = df.select(F.col(col).alias("label")).where(F.col("label").isNotNull()).distinct()
    t = F.broadcast(targets.select("target"))
    hit = labels.join(t, F.lower(F.col("label")).contains(F.lower(F.col("target"))), "inner")
    found = hit.select("target", "label", F.lit(True).alias("found"))
    missing = (targets.select("target").join(found.select("target").distinct(), "target", "left_anti")
               .select("target", F.lit(None).cast("string").alias("label"), F.lit(False).alias("found")))
    return found.unionByName(missing)


def duplicate_count(df: DataFrame, name: str) -> DataFrame:
    """Rows and exact repeated rows beyond the first (nulls equal nulls).

    Rows are counted by the first 128 bits of the SHA-256 digest of all their
    values, so what is shuffled does not grow with their width, however many repeat.
    """
    digest = F.unhex(F.substring(F.sha2(F.concat(*[_exact_text(f) for f in df.schema.fields]), 256), 1, 32))
    groups = df.groupBy(digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_c"))
    none = F.lit(0).cast("long")
    return groups.agg(F.coalesce(F.sum("_c"), none).alias("rows"),
                      F.coalesce(F.sum(F.col("_c") - 1), none).alias("duplicate_rows")).select(
        F.lit(name).alias("table_name"), "rows", "duplicate_rows")


def _exact_text(field: T.StructField) -> Column:
    """A text that two values of a column share only if they are equal, with its
    length before it, so that texts of several columns can be joined."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        text = F.when(c == 0, "0").otherwise(c.cast("string"))  # the two zeros are equal
    elif isinstance(field.dataType, T.TimestampType):
        text = F.unix_micros(c).cast("string")  # local times repeat when clocks go back
    elif isinstance(field.dataType, (T.ArrayType, T.StructType)):
        text = F.to_json(F.struct(c), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
                                       "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    else:
        text = c.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def numeric_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Min, max, mean and zero count of each numeric column, in one pass."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"_a{i}"), F.max(c).alias(f"_b{i}"), F.avg(c).alias(f"_m{i}"),
                 F.count_if(F.col(c) == 0).alias(f"_z{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").cast("double").alias("min_value"),
                        F.col(f"_b{i}").cast("double").alias("max_value"),
                        F.col(f"_m{i}").cast("double").alias("mean_value"),
                        F.col(f"_z{i}").alias("zero_count")) for i, c in enumerate(cols)]
    return _inline(one, structs)


def key_profile(quotes: DataFrame, keys: list[str], n_varieties: int = 10) -> DataFrame:
    """Per key: rows, date range, distinct states and markets, and the first
    ``n_varieties`` distinct varieties in code-point order.

    Distinct states and markets are sizes of sets merged map-side, bounded by
    the markets of a key, so the raw rows are not expanded once per distinct
    column before the shuffle."""
    d = parse_mdy_strict(F.col("price_date"))
    base = quotes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.size(F.collect_set("state")).cast("long").alias("states"),
        F.size(F.collect_set("market")).cast("long").alias("markets"))
    v = quotes.select(*keys, "variety").where(F.col("variety").isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy("variety")
    first = (v.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_varieties)
             .groupBy(*keys).agg(F.array_sort(F.collect_list("variety")).alias("varieties")))
    out = base.join(first, keys, "left")
    return out.select(*keys, "rows", "first_date", "last_date", "states", "markets",
                      F.coalesce("varieties", F.array().cast("array<string>")).alias("varieties"))


def date_coverage(quotes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key and calendar year, with the key's first and last date and
    distinct days repeated on each of its rows."""
    d = quotes.select(*keys, parse_mdy_strict(F.col("price_date")).alias("_d"))
    per_year = d.groupBy(*keys, F.year("_d").alias("year")).agg(F.count(F.lit(1)).alias("rows_in_year"))
    totals = d.groupBy(*keys).agg(F.min("_d").alias("first_date"), F.max("_d").alias("last_date"),
                                  F.countDistinct("_d").alias("distinct_days"))
    out = per_year.join(totals, keys, "inner")
    return out.select(*keys, F.col("year").cast("int").alias("year"), "rows_in_year", "first_date",
                      "last_date", "distinct_days")


def invalid_price_audit(quotes: DataFrame, keys: list[str]) -> DataFrame:
    """Zero placeholders per price column and rows with any negative price,
    per key and overall (keys null)."""
    neg = (F.col("min_price") < 0) | (F.col("max_price") < 0) | (F.col("modal_price") < 0)
    return with_overall(quotes, keys, [
        F.count_if(F.col("min_price") == 0).alias("zero_min"),
        F.count_if(F.col("max_price") == 0).alias("zero_max"),
        F.count_if(F.col("modal_price") == 0).alias("zero_modal"),
        F.count_if(F.coalesce(neg, F.lit(False))).alias("negative_rows"),
    ])


def zero_modal_rows(quotes: DataFrame) -> DataFrame:
    """The raw rows whose modal price is 0."""
    return quotes.where(F.col("modal_price") == 0)


def out_of_bounds_rows(quotes: DataFrame) -> DataFrame:
    """Raw rows whose modal price is below their min or above their max."""
    return quotes.where((F.col("modal_price") < F.col("min_price")) | (F.col("modal_price") > F.col("max_price")))


def extreme_outliers(quotes: DataFrame, keys: list[str], hi_factor: float = 3.0,
                     lo_factor: float = 0.1) -> DataFrame:
    """Per key: modal prices above ``hi_factor`` × p99 or below ``lo_factor`` × p01
    (exact percentiles), their count and range; keys with none are omitted."""
    p01 = exact_percentile(quotes, keys, "modal_price", 0.01, "p01")
    p99 = exact_percentile(quotes, keys, "modal_price", 0.99, "p99")
    thr = sized_broadcast(p01.join(p99, keys, "inner"))
    j = quotes.select(*keys, "modal_price").join(thr, keys, "inner")
    ext = (F.col("modal_price") > hi_factor * F.col("p99")) | (F.col("modal_price") < lo_factor * F.col("p01"))
    x = j.where(ext)
    return x.groupBy(*keys, "p01", "p99").agg(
        F.count(F.lit(1)).alias("n_extreme"), F.min("modal_price").alias("min_extreme"),
        F.max("modal_price").alias("max_extreme"))


def value_distribution(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per non-null value of each column, largest first, as a percentage
    of all rows of the table (nulls included in that total)."""
    v = _unpivot_text(df, cols)
    counts = v.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    out = counts.withColumn("pct", F.col("rows") * 100.0 / total).where(F.col("value").isNotNull())
    return out.select("column_name", "value", "rows", "pct").orderBy("column_name", F.col("rows").desc())


def classify_dates(df: DataFrame, col: str) -> DataFrame:
    """Every row's raw date text and its shape class."""
    return df.select(F.col(col).alias("raw_value"), classify_date_format(F.col(col)).alias("format_class"))


def date_format_distribution(df: DataFrame, col: str, keys: list[str]) -> DataFrame:
    """Rows per shape class overall (level ``all``) and per key (level
    ``commodity``), with each row's share of its level's rows."""
    c = df.select(*keys, classify_date_format(F.col(col)).alias("format_class"))
    g = c.groupingSets([[F.col("format_class")], [*[F.col(k) for k in keys], F.col("format_class")]],
                       *keys, "format_class").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping(keys[0]).alias("_g"))
    g = g.withColumn("level", F.when(F.col("_g") == 1, "all").otherwise("commodity"))
    share = F.col("rows") * 100.0 / F.sum("rows").over(Window.partitionBy("level", *keys))
    return g.select("level", *keys, "format_class", "rows", share.alias("pct"))


def date_format_samples(df: DataFrame, col: str, order_by: list[Column], n: int = 5) -> DataFrame:
    """The first ``n`` raw values of each shape class by ``order_by``, repeats included."""
    c = df.withColumn("format_class", classify_date_format(F.col(col)))
    w = Window.partitionBy("format_class").orderBy(*order_by)
    return (c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("format_class", F.col("rank").cast("int").alias("rank"), F.col(col).alias("raw_value")))


def inferred_format(df: DataFrame, col: str, order_cols: list[str]) -> Column:
    """A scalar column: the shape class of the first non-null value in the
    order of ``order_cols`` (ascending, nulls first). A slash date that has no
    month-first reading makes the format day-first."""
    shape = classify_date_format(F.col(col))
    shape = F.when((shape == "M/D/YYYY") & parse_mdy_strict(F.col(col)).isNull(), DAY_FIRST).otherwise(shape)
    first = (df.where(F.col(col).isNotNull())
             .agg(F.min_by(shape, F.struct(*order_cols)).alias("fmt")))
    return first.scalar()


def compare_date_parsers(df: DataFrame, col: str, order_cols: list[str], n: int = 10) -> DataFrame:
    """Failures (non-null values that do not parse) and up to ``n`` failing raw
    values, first in the order of ``order_cols``, for the strict, mixed and
    inferred readings."""
    fmt = inferred_format(df, col, order_cols)
    parsed = df.select(
        F.col(col).alias("_raw"), F.struct(*order_cols).alias("_ord"),
        F.array(
            F.struct(F.lit("strict").alias("parser"), parse_mdy_strict(F.col(col)).alias("_d")),
            F.struct(F.lit("mixed").alias("parser"), parse_mixed(F.col(col)).alias("_d")),
            F.struct(F.lit("inferred").alias("parser"), parse_with_format_class(F.col(col), fmt).alias("_d")),
        ).alias("_p"))
    long = parsed.select("_raw", "_ord", F.inline("_p"))
    fails = long.where(F.col("_raw").isNotNull() & F.col("_d").isNull())
    counts = fails.groupBy("parser").agg(F.count(F.lit(1)).alias("failures"))
    w = Window.partitionBy("parser").orderBy("_ord")
    samples = (fails.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
               .groupBy("parser").agg(F.array_sort(F.collect_list(F.struct("_rn", "_raw"))).alias("_s")))
    parsers = long.select("parser").distinct()
    out = parsers.join(counts, "parser", "left").join(samples, "parser", "left")
    return out.select(
        "parser", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        F.coalesce(F.transform("_s", lambda s: s["_raw"]), F.array().cast("array<string>")).alias("samples"))


def date_parse_loss(df: DataFrame, col: str, keys: list[str]) -> DataFrame:
    """Per key under the mixed reading: rows, parsed and lost rows, lost
    share, parsed range and ``WARN`` if any row is lost."""
    d = parse_mixed(F.col(col))
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("raw_rows"), F.count(d).alias("parsed_rows"),
                              F.min(d).alias("first_date"), F.max(d).alias("last_date"))
    lost = F.col("raw_rows") - F.col("parsed_rows")
    return g.select(*keys, "raw_rows", "parsed_rows", lost.alias("lost_rows"),
                    (lost * 100.0 / F.col("raw_rows")).alias("lost_pct"), "first_date", "last_date",
                    F.when(lost > 0, "WARN").otherwise("OK").alias("status"))


def strict_vs_mixed_dates(df: DataFrame, col: str, keys: list[str]) -> DataFrame:
    """Per key: rows the strict and the mixed reading accept, strict failures,
    the mixed gain, and ``WARN`` if strict loses any."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                              F.count(parse_mdy_strict(F.col(col))).alias("strict_ok"),
                              F.count(parse_mixed(F.col(col))).alias("mixed_ok"))
    fail = F.col("rows") - F.col("strict_ok")
    return g.select(*keys, "rows", "strict_ok", "mixed_ok", fail.alias("strict_failures"),
                    (F.col("mixed_ok") - F.col("strict_ok")).alias("mixed_gain"),
                    F.when(fail > 0, "WARN").otherwise("OK").alias("status"))
