"""Operators on series tables ``(keys…, ds, y)``.

A series is one key's observations in date order. Every operator partitions
by the series key, so a task holds at most one series' days (bounded by the
calendar, not by data volume) and parallelism comes from the number of
series. Trailing windows count observations, not days. Tail selections
filter ``row_number() <= n`` straight over the window, which Spark plans as
a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelab.functions.numbers import safe_pct_change
from pricelab.operators.rollup import price_cells


def _w(keys: list[str], desc: bool = False):
    order = F.col("ds").desc() if desc else F.col("ds").asc()
    return Window.partitionBy(*keys).orderBy(order)


def _whole(keys: list[str]):
    return Window.partitionBy(*keys)


def market_series(rows: DataFrame, keys: list[str], date_col: str = "price_date") -> DataFrame:
    """Observed daily series per key: y is the median modal price of the day's
    modelling rows (unrounded); ``n_quotes`` counts them, repeats included."""
    return series_from_cells(price_cells(rows, keys, date_col), keys, date_col)


def series_from_cells(cells: DataFrame, keys: list[str], date_col: str = "price_date") -> DataFrame:
    """:func:`market_series` from counted price cells: the median is the
    count-weighted middle of the day's distinct prices, so a hot market's
    day never gathers its raw quotes in one task."""
    return series_from_medians(mark_medians(cells, keys, date_col), keys, date_col)


def mark_medians(cells: DataFrame, keys: list[str], date_col: str = "price_date") -> DataFrame:
    """Price cells with ``median_share``, the weight of their price in the median
    of their series' day (1, or a half each for two middle prices, else 0),
    and ``day_quotes``, the quotes of that day.

    The date leads the sort, since it tells rows apart faster than names do."""
    prices = Window.partitionBy(date_col, *keys).orderBy("modal_price")
    priced = F.when(F.col("modal_price").isNotNull(), F.col("quotes"))
    day = prices.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = F.sum(priced).over(prices.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = cells.withColumns({"_upto": upto, "_all": F.sum(priced).over(day), "day_quotes": F.sum("quotes").over(day)})

    def holds(rank):
        return F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("quotes") < rank) & priced.isNotNull(), 0.5).otherwise(0.0)
    share = holds(F.ceil(F.col("_all") / 2)) + holds(F.floor(F.col("_all") / 2) + 1)
    return counted.withColumn("median_share", share).drop("_upto", "_all")


def series_from_medians(marked: DataFrame, keys: list[str], date_col: str = "price_date") -> DataFrame:
    """:func:`market_series` from :func:`mark_medians`; cells without a share may be left out."""
    return marked.groupBy(*keys, F.col(date_col).alias("ds")).agg(
        F.sum(F.when(F.col("median_share") > 0, F.col("modal_price") * F.col("median_share"))).alias("y"),
        F.max("day_quotes").alias("n_quotes"))


def observed_series(daily: DataFrame, keys: list[str], date_col: str, value_col: str,
                    order_by: list[Column] | None = None) -> DataFrame:
    """Project a daily table to ``(keys…, ds, y)``, keeping the first row of
    each date by ``order_by`` when a date can repeat."""
    s = daily.select(*keys, F.col(date_col).alias("ds"), F.col(value_col).alias("y"))
    if order_by:
        w = Window.partitionBy(*keys, "ds").orderBy(*order_by)
        s = s.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return s


def regularize_daily(s: DataFrame, keys: list[str]) -> DataFrame:
    """Every calendar day from a series' first to last observation; missing
    days are interpolated linearly between their observed neighbours.

    Each observation emits itself and the days up to its successor, so no
    calendar is joined and a series with one observation gives one row.
    """
    w = _w(keys)
    nxt = (s.withColumn("_next_ds", F.lead("ds").over(w))
           .withColumn("_next_y", F.lead("y").over(w))
           .withColumn("_gap", F.datediff("_next_ds", "ds")))
    steps = F.sequence(F.lit(0), F.greatest(F.coalesce(F.col("_gap") - 1, F.lit(0)), F.lit(0)))
    out = nxt.select(*keys, "ds", "y", "_next_y", "_gap", F.explode(steps).alias("_pos"))
    y = F.when(F.col("_pos") == 0, F.col("y")).otherwise(
        F.col("y") + (F.col("_next_y") - F.col("y")) * F.col("_pos") / F.col("_gap"))
    return out.select(
        *keys,
        F.date_add("ds", F.col("_pos")).alias("ds"),
        y.alias("y"),
        (F.col("_pos") == 0).alias("is_observed"),
    )


def rebase_pct(s: DataFrame, keys: list[str]) -> DataFrame:
    """Percentage change from each series' first observation; null when it is 0."""
    y0 = F.first("y").over(_w(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return s.select(*keys, "ds", safe_pct_change(F.col("y"), y0).alias("pct_from_first"))


def rolling_volatility(s: DataFrame, keys: list[str], n: int = 30, min_periods: int = 15) -> DataFrame:
    """Trailing sample standard deviation over ``n`` observations, null until
    ``min_periods`` values; series with fewer than ``n`` rows give nothing."""
    frame = _w(keys).rowsBetween(-(n - 1), 0)
    out = s.select(
        *keys, "ds",
        F.when(F.count("y").over(frame) >= min_periods, F.stddev_samp("y").over(frame)).alias("volatility"),
        F.count(F.lit(1)).over(_whole(keys)).alias("_n"),
    )
    return out.where(F.col("_n") >= n).drop("_n")


def chronological_split(s: DataFrame, keys: list[str], test_frac: float = 0.2) -> DataFrame:
    """Number each series' observations from 1 and mark the first
    ``floor(n * (1 - test_frac))`` as train, the rest as test."""
    pos = F.row_number().over(_w(keys))
    n = F.count(F.lit(1)).over(_whole(keys))
    out = s.withColumn("position", pos.cast("long")).withColumn("_n", n)
    n_train = F.floor(F.col("_n") * F.lit(1.0 - test_frac))
    return (out.withColumn("part", F.when(F.col("position") <= n_train, "train").otherwise("test"))
            .withColumn("n_train", n_train.cast("long")).drop("_n"))


def tail(s: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Each series' last ``n`` observations, with ``rn_desc`` (1 = latest)."""
    return (s.withColumn("rn_desc", F.row_number().over(_w(keys, desc=True)))
            .where(F.col("rn_desc") <= n))


def latest_values(s: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Latest date of each series and the named columns at that date."""
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("ds"))
    return (s.groupBy(*keys).agg(F.max("ds").alias("last_date"), latest.alias("_l"))
            .select(*keys, "last_date", *[F.col(f"_l.{c}").alias(c) for c in cols]))


def latest_prices(daily: DataFrame, keys: list[str], universe: DataFrame,
                  date_col: str = "price_date") -> DataFrame:
    """Latest date, median price and markets per key; keys of ``universe``
    with no data get nulls."""
    s = daily.select(*keys, F.col(date_col).alias("ds"),
                     F.col("modal_price_median").alias("price"),
                     F.col("markets_reporting").alias("markets"))
    latest = latest_values(s, keys, ["price", "markets"])
    return universe.join(latest, keys, "left").select(*keys, "last_date", "price", "markets")


def price_changes(s: DataFrame, keys: list[str], lags: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Latest percentage change against ``n`` observations earlier, per lag;
    null if the series has ``n`` or fewer observations or the base is 0."""
    w = _w(keys)
    cols = {f"_b{n}": F.lag("y", n).over(w) for n in lags}
    marked = (s.withColumns(cols)
              .withColumn("_rn_desc", F.row_number().over(_w(keys, desc=True)))
              .where(F.col("_rn_desc") == 1))
    per_lag = F.array(*[
        F.struct(F.lit(n).alias("lag"), safe_pct_change(F.col("y"), F.col(f"_b{n}")).alias("change_pct"))
        for n in lags])
    out = marked.select(*keys, F.inline(per_lag))
    direction = (F.when(F.col("change_pct") > 0, "up").when(F.col("change_pct") < 0, "down")
                 .otherwise("flat"))
    return out.withColumn("direction", direction)


def recent_volatility(s: DataFrame, keys: list[str], n: int = 30) -> DataFrame:
    """Population standard deviation over mean of the last ``n`` values, in
    percent, with a band: low under 10, moderate under 25, else high."""
    agg = tail(s, keys, n).groupBy(*keys).agg(
        F.count("y").alias("_n"), F.stddev_pop("y").alias("_sd"), F.avg("y").alias("_mean"))
    vol = F.when((F.col("_n") >= n) & (F.col("_mean") != 0), F.col("_sd") / F.col("_mean") * 100.0)
    out = agg.select(*keys, vol.alias("volatility_pct"))
    v = F.col("volatility_pct")
    band = (F.when(v.isNull() | (v <= 0), F.lit(None).cast("string"))
            .when(v < 10, "low").when(v < 25, "moderate").otherwise("high"))
    return out.withColumn("band", band)


def trailing_range(s: DataFrame, keys: list[str], n: int = 365) -> DataFrame:
    """High and low over up to the last ``n`` observations."""
    return tail(s, keys, n).groupBy(*keys).agg(F.max("y").alias("high"), F.min("y").alias("low"))


def sparkline(s: DataFrame, keys: list[str], n: int = 60) -> DataFrame:
    """The last ``n`` values in date order, raw and min-max scaled (a zero
    range counts as 1; scaling needs at least 2 values)."""
    pts = tail(s, keys, n).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("ds", "y"))).alias("_pts"))
    values = F.transform(F.col("_pts"), lambda p: p["y"])
    out = pts.select(*keys, values.alias("values"))
    lo, hi = F.array_min("values"), F.array_max("values")
    rng = F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
    scaled = F.when(F.size("values") >= 2, F.transform("values", lambda v: (v - lo) / rng))
    return out.withColumn("scaled", scaled)


def recent_trend(s: DataFrame, keys: list[str], n: int = 30, half: int = 15) -> DataFrame:
    """Within the last ``n`` observations: mean of the last ``half`` against the
    first ``half`` (overlapping when there are fewer than ``n``)."""
    t = tail(s, keys, n).withColumn("_k", F.count(F.lit(1)).over(_whole(keys)))
    pos = F.col("_k") - F.col("rn_desc") + 1
    agg = t.groupBy(*keys).agg(
        F.avg(F.when(pos <= half, F.col("y"))).alias("early_mean"),
        F.avg(F.when(F.col("rn_desc") <= half, F.col("y"))).alias("late_mean"),
    )
    return agg.select(
        *keys, "early_mean", "late_mean",
        safe_pct_change(F.col("late_mean"), F.col("early_mean")).alias("change_pct"),
        F.when(F.col("late_mean") > F.col("early_mean"), "RISING").otherwise("FALLING").alias("trend"),
    )


def decline_from_peak(s: DataFrame, keys: list[str], since: str) -> DataFrame:
    """Peak since a date (earliest date of it), latest price and the decline
    from the peak in percent."""
    recent = s.where(F.col("ds") >= F.to_date(F.lit(since)))
    agg = recent.groupBy(*keys).agg(
        F.max("y").alias("peak"),
        F.min_by("ds", F.struct(-F.col("y"), F.col("ds"))).alias("peak_date"),
        F.max_by("y", "ds").alias("last_price"),
    )
    return agg.withColumn("decline_pct", safe_pct_change(F.col("last_price"), F.col("peak")))


def every_nth(s: DataFrame, keys: list[str], since: str, n: int = 15) -> DataFrame:
    """From a date, observations numbered 0, n, 2n… plus the last one."""
    recent = s.where(F.col("ds") >= F.to_date(F.lit(since)))
    out = (recent.withColumn("position", (F.row_number().over(_w(keys)) - 1).cast("long"))
           .withColumn("_rn_desc", F.row_number().over(_w(keys, desc=True))))
    return (out.where((F.col("position") % n == 0) | (F.col("_rn_desc") == 1))
            .select(*keys, "ds", "position", "y"))


def head_tail_per_key(s: DataFrame, keys: list[str], head: int = 5, tail_n: int = 20) -> DataFrame:
    """First ``head`` and last ``tail_n`` observations per key, labelled by part,
    with the English abbreviated weekday name."""
    first = (s.withColumn("_rn", F.row_number().over(_w(keys))).where(F.col("_rn") <= head)
             .select(*keys, F.lit("head").alias("part"), "ds", "y"))
    last = (s.withColumn("_rn", F.row_number().over(_w(keys, desc=True))).where(F.col("_rn") <= tail_n)
            .select(*keys, F.lit("tail").alias("part"), "ds", "y"))
    return first.unionByName(last).withColumn("weekday", F.date_format("ds", "E"))


def gap_stats(s: DataFrame, keys: list[str]) -> DataFrame:
    """Observations, calendar span (last - first + 1) and missing days."""
    agg = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"),
        (F.datediff(F.max("ds"), F.min("ds")) + 1).cast("long").alias("span_days"),
    )
    return agg.withColumn("missing_days", F.col("span_days") - F.col("observations"))
