"""Typing, repair and flagging of raw batch quotes.

No row is ever dropped here: placeholder zeros become nulls, extreme modal
prices are flagged, and the modelling filter is a separate step so that the
clean table keeps every quote for audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.functions.dates import parse_mdy_or_fail

CLEAN_COLUMNS = [
    "price_date", "state", "district", "market", "commodity", "variety", "grade",
    "min_price", "max_price", "modal_price",
]

BENCHMARK_GRADE = "FAQ"


def _nonzero_or_null(c: Column) -> Column:
    # A null price counts as "not zero", as in the rules' original definition.
    return ~c.eqNullSafe(F.lit(0.0))


def _present_nonzero(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def apply_zero_rules(df: DataFrame, keep_flags: bool = False) -> DataFrame:
    """Turn placeholder zeros into nulls by four ordered rules, keeping every row.

    Each rule sees the prices left by the rules before it:

    1. max is 0 and min or modal is non-zero (or null): max becomes null;
    2. min and modal are 0 and max is 0 or null: all three become null;
    3. min is 0 and max is present and non-zero, or modal is non-zero or null:
       min becomes null;
    4. modal is 0 and min or max is present and non-zero: modal becomes null.

    The net effect is ``nullif(price, 0)`` except that a zero modal survives
    when min is null and max is null or 0. With ``keep_flags`` the boolean
    columns ``rule1`` .. ``rule4`` record which rule fired on each row.
    """
    mn, mx, md = F.col("min_price"), F.col("max_price"), F.col("modal_price")
    # A price that an earlier rule has changed never decides a later one, so every
    # rule is told from the raw prices. Were each built on the one before, a filter
    # on the result would repeat the whole chain many times over.
    rules = {
        "rule1": (mx == 0) & (_nonzero_or_null(mn) | _nonzero_or_null(md)),
        "rule2": (mn == 0) & (md == 0) & (mx.isNull() | (mx == 0)),
        "rule3": (mn == 0) & (_present_nonzero(mx) | _nonzero_or_null(md)),
        "rule4": (md == 0) & (_present_nonzero(mn) | _present_nonzero(mx)),
    }
    prices = {
        "min_price": F.when(mn != 0, mn),
        "max_price": F.when(mx != 0, mx),
        "modal_price": F.when((md != 0) | (mn.isNull() & (mx.isNull() | (mx == 0))), md),
    }
    flags = {name: F.coalesce(hit, F.lit(False)) for name, hit in rules.items()} if keep_flags else {}
    return df.withColumns(prices | flags)


def exact_percentile(df: DataFrame, keys: list[str], value: str, q: float,
                     name: str) -> DataFrame:
    """Exact, linearly interpolated percentile of non-null ``value`` per key.

    The values are first counted per (key, value) with an ordinary map-side
    combined aggregate, so a key holding a third of all rows ships one row per
    distinct price rather than its raw rows; the percentile then runs over
    those weighted distinct values.
    """
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w")))
    return counted.groupBy(*keys).agg(F.percentile(F.col(value), F.lit(q), F.col("_w")).alias(name))


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` with nulls matching nulls, keeping the left key
    columns. Both sides are aliased, so the same table may meet itself."""
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.`{k}`").eqNullSafe(F.col(f"_r.`{k}`"))
        cond = c if cond is None else cond & c
    joined = lt.join(rt, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.select(*[F.col(f"_l.`{c}`") for c in left.columns],
                         *[F.col(f"_r.`{c}`") for c in right.columns if c not in keys])


# Most rows a per-key table may have to be broadcast to every task of a
# large scan; above it the join shuffles both sides.
BROADCAST_MAX_ROWS = 100_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` as a broadcast table when it has at most ``max_rows`` rows.

    Per-key tables derived from a large scan (thresholds, percentiles) are
    usually tiny, but the optimizer estimates them at the size of their
    input and would shuffle the large side. One job computes the table and
    stops reading after ``max_rows + 1`` rows: if it fits, those rows are
    the broadcast side (a broadcast passes through the driver anyway), so
    the join never recomputes it; if not, the join shuffles both sides.
    """
    head = df.limit(max_rows + 1).collect()
    if len(head) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def outlier_thresholds(df: DataFrame, keys: list[str], q: float = 0.95, k: float = 5.0) -> DataFrame:
    """Per key: the exact ``q`` percentile of modal prices and ``k`` times it."""
    p = exact_percentile(df, keys, "modal_price", q, "p95_modal")
    return p.withColumn("outlier_threshold", F.col("p95_modal") * F.lit(k))


def flag_outliers(df: DataFrame, keys: list[str], q: float = 0.95, k: float = 5.0,
                  thresholds: DataFrame | None = None) -> DataFrame:
    """Add ``flagged_price_outlier``: modal above ``k`` times the key's ``q`` percentile.

    The percentile is over all grades, after the zero rules. A null price is
    never flagged and the flag is never null. The per-key thresholds (one
    row per key) are broadcast when their counted size allows, so the quotes
    are never shuffled for the join. A job that also reports the thresholds
    passes the table it computed once as ``thresholds``.
    """
    if thresholds is None:
        thresholds = sized_broadcast(outlier_thresholds(df, keys, q, k))
    thr = thresholds.select(*keys, "outlier_threshold")
    joined = join_on_keys(df, thr, keys, "left")
    return (joined.withColumn(
        "flagged_price_outlier",
        F.coalesce(F.col("modal_price") > F.col("outlier_threshold"), F.lit(False)))
        .drop("outlier_threshold"))


def approx_outlier_thresholds(df: DataFrame, keys: list[str], q: float = 0.95, k: float = 5.0,
                              accuracy: int = 10000) -> DataFrame:
    """Per key threshold from ``percentile_approx``: bounded memory however many
    distinct prices a key has; the rank error is at most ``1 / accuracy``."""
    return (df.where(F.col("modal_price").isNotNull()).groupBy(*keys)
            .agg(F.percentile_approx("modal_price", q, accuracy).alias("p95_estimate"))
            .withColumn("threshold", F.col("p95_estimate") * F.lit(k)))


def checked_thresholds(raw: DataFrame, keys: list[str], q: float = 0.95, k: float = 5.0,
                       date_col: str = "price_date") -> DataFrame:
    """:func:`outlier_thresholds` of the repaired raw quotes, broadcast if small.

    The same pass checks every quote date, whatever a later query reads or
    filters, and fails on one that is null or no month/day/year date.
    """
    # Bad dates are only counted here: their texts would force a sort of all quotes.
    bad = F.try_to_date(F.col(date_col), "M/d/yyyy").isNull()
    counted = (apply_zero_rules(raw).groupBy(*keys, "modal_price")
               .agg(F.count(F.lit(1)).alias("_w"), F.count_if(bad).alias("_bad")))
    found = sized_broadcast(counted.groupBy(*keys).agg(
        F.percentile("modal_price", F.lit(q), F.col("_w")).alias("p95_modal"), F.sum("_bad").alias("_bad")))
    if found.where("_bad > 0").limit(1).collect():
        wrong = raw.where(bad).agg(F.max(F.coalesce(date_col, F.lit("null")))).first()[0]
        raise ValueError(f"unparsable {date_col}: {wrong}")
    return found.select(*keys, "p95_modal", (F.col("p95_modal") * F.lit(k)).alias("outlier_threshold"))


def clean_quotes(raw: DataFrame, keys: list[str] | None = None, keep_rule_flags: bool = False,
                 q: float = 0.95, k: float = 5.0, thresholds: DataFrame | None = None) -> DataFrame:
    """Raw batch quotes to the 11-column clean table; one output row per input row.

    The quote date is read as month/day/year and any null or unreadable date
    fails the job. Text columns pass unchanged; repeats and negative prices
    stay. ``thresholds`` is an already computed :func:`checked_thresholds`
    table.
    """
    keys = keys or ["commodity"]
    if thresholds is None:
        thresholds = checked_thresholds(raw, keys, q, k)
    typed = raw.withColumn("price_date", parse_mdy_or_fail(F.col("price_date")))
    repaired = apply_zero_rules(typed, keep_flags=keep_rule_flags)
    flagged = flag_outliers(repaired, keys, q, k, thresholds)
    extra = ["rule1", "rule2", "rule3", "rule4"] if keep_rule_flags else []
    return flagged.select(*CLEAN_COLUMNS, "flagged_price_outlier", *extra)


def is_modelling_row(grade: str = BENCHMARK_GRADE) -> Column:
    """Benchmark grade exactly (null excluded), not flagged, modal present."""
    return (F.coalesce(F.col("grade") == grade, F.lit(False))
            & ~F.col("flagged_price_outlier")
            & F.col("modal_price").isNotNull())


def modelling_rows(clean: DataFrame, grade: str = BENCHMARK_GRADE) -> DataFrame:
    """The clean quotes that feed the daily series.

    The grade test is a plain equality (a null grade fails it as well), so
    the optimizer pushes it through the outlier join into the Parquet scan.
    """
    return (clean.where(F.col("grade") == grade)
            .where(~F.col("flagged_price_outlier") & F.col("modal_price").isNotNull()))


def modelling_row_counts(clean: DataFrame, keys: list[str], grade: str = BENCHMARK_GRADE) -> DataFrame:
    """Per key: rows, and rows excluded by each modelling filter (reasons overlap)."""
    non_faq = ~F.coalesce(F.col("grade") == grade, F.lit(False))
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(non_faq).alias("non_faq"),
        F.count_if(F.col("flagged_price_outlier")).alias("flagged"),
        F.count_if(F.col("modal_price").isNull()).alias("null_modal"),
        F.count_if(is_modelling_row(grade)).alias("kept"),
    )


def bounds_checks(clean: DataFrame) -> dict[str, Column]:
    """Aggregates over rows whose three prices are all present."""
    complete = (F.col("min_price").isNotNull() & F.col("max_price").isNotNull()
                & F.col("modal_price").isNotNull())
    below = complete & (F.col("modal_price") < F.col("min_price"))
    above = complete & (F.col("modal_price") > F.col("max_price"))
    return {
        "checked": F.count_if(complete),
        "below_min": F.count_if(below),
        "above_max": F.count_if(above),
    }


def bounds_violations(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Modal below min or above max, per key and overall (keys null); report only.

    A row with ``max < modal < min`` counts in both columns.
    """
    aggs = bounds_checks(clean)
    out = with_overall(clean, keys, [v.alias(k) for k, v in aggs.items()])
    return out.withColumn("total", F.col("below_min") + F.col("above_max"))


def with_overall(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate per key and once overall (keys null) in one pass over ``df``."""
    return df.groupingSets([[F.col(k) for k in keys], []], *keys).agg(*aggs)
