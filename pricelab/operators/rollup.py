"""Roll-ups of quotes into daily tables.

Every roll-up runs in two aggregations. The first counts the quotes of each
(key, date, state, market, modal price) cell, with the sums the averages
need; it is combined map-side, so a market holding a third of all quotes
ships one row per distinct price of a day rather than its raw rows. The
second aggregates those cells to the (key, date) grain: averages from sums,
medians as count-weighted percentiles, distinct markets and states from
sets bounded by the markets of one day. No task ever holds a key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.functions.numbers import round_half_even
from pricelab.operators.clean import join_on_keys

DAILY_COLUMNS = [
    "modal_price_avg", "modal_price_median", "min_price_avg", "max_price_avg",
    "markets_reporting", "states_reporting",
]


def price_cells(rows: DataFrame, keys: list[str], date_col: str = "price_date",
                min_col: Column | None = None, max_col: Column | None = None,
                geo: tuple[str, ...] = ("state", "market")) -> DataFrame:
    """Count quotes per (keys, date, ``geo`` columns, modal price).

    Carries ``quotes``, and the sum and count of non-null min and max
    prices (``min_col`` / ``max_col`` override the columns read). Rows with
    a null modal price form their own cell; the roll-ups above ignore them
    as ``avg`` and ``median`` would. Missing ``geo`` columns are carried as
    nulls. Cells of several inputs merge by adding their counts and sums, so
    a store of cells can be rolled up again exactly.
    """
    cols = set(rows.columns)
    geo_cols = [F.col(c) if c in cols else F.lit(None).cast("string").alias(c)
                for c in geo if c not in keys]
    mn = F.col("min_price") if min_col is None else min_col
    mx = F.col("max_price") if max_col is None else max_col
    return rows.groupBy(*keys, date_col, *geo_cols, "modal_price").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum(mn).alias("min_sum"), F.count(mn).alias("min_n"),
        F.sum(mx).alias("max_sum"), F.count(mx).alias("max_n"),
    )


def _cell_aggs() -> dict[str, Column]:
    """Per-(key, date) aggregates over price cells, equal to the plain
    aggregates over the quotes the cells count."""
    priced = F.col("modal_price").isNotNull()
    w = F.when(priced, F.col("quotes"))
    return {
        "modal_price_avg": F.sum(F.col("modal_price") * w) / F.sum(w),
        "modal_price_median": F.percentile(F.col("modal_price"), F.lit(0.5), F.col("quotes")),
        "min_price_avg": F.sum("min_sum") / F.sum("min_n"),
        "max_price_avg": F.sum("max_sum") / F.sum("max_n"),
    }


def daily_from_cells(cells: DataFrame, keys: list[str], date_col: str = "price_date",
                     approx_distinct: bool = False, rsd: float = 0.01) -> DataFrame:
    """The national daily table from :func:`price_cells`; see :func:`daily_rollup`.

    Cells are first merged over all places to one row per price of a day, and
    over all prices to one row per place of a day. Both are plain sums and
    distinct rows, so the medians and the counts of names see few rows."""
    day = [*keys, date_col]
    prices = cells.groupBy(*day, "modal_price").agg(
        *[F.sum(c).alias(c) for c in ["quotes", "min_sum", "min_n", "max_sum", "max_n"]])
    aggs = _cell_aggs()
    figures = prices.groupBy(*day).agg(*[round_half_even(aggs[c]).alias(c) for c in DAILY_COLUMNS[:4]])
    if approx_distinct:
        names = cells.groupBy(*day).agg(F.approx_count_distinct("market", rsd).alias("markets_reporting"),
                                        F.approx_count_distinct("state", rsd).alias("states_reporting"))
    else:
        names = cells.select(*day, "state", "market").distinct().groupBy(*day).agg(
            F.count_distinct("market").alias("markets_reporting"), F.count_distinct("state").alias("states_reporting"))
    return join_on_keys(figures, names, day, "inner")


def daily_rollup(rows: DataFrame, keys: list[str], date_col: str = "price_date",
                 approx_distinct: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per key and date: mean and median modal price, mean min and max (each
    rounded to 2 places, halves to even), and distinct markets and states.

    ``rows`` should already be the modelling rows. Market and state names are
    counted as stored, so a trailing space or a different case is another
    name, and one market name in two states counts once. Distinct counts use
    a set per (key, date), bounded by the markets of that day; with
    ``approx_distinct`` they use HyperLogLog++ sketches of relative error
    ``rsd`` instead.
    """
    return daily_from_cells(price_cells(rows, keys, date_col), keys, date_col,
                            approx_distinct, rsd)


def daily_rollup_lenient(rows: DataFrame, keys: list[str], date_col: str = "price_date") -> DataFrame:
    """The refresh feed's roll-up: no grade or outlier filter and no rounding.

    ``markets_reporting`` counts rows, not distinct markets; states are
    distinct non-null names. A missing min or max column falls back to the
    modal price; a missing state column gives null.
    """
    return lenient_from_cells(lenient_cells(rows, keys, date_col), keys, date_col,
                              "state" in rows.columns)


def lenient_cells(rows: DataFrame, keys: list[str], date_col: str = "price_date") -> DataFrame:
    """Price cells of the lenient roll-up, per (keys, date, state, modal price)."""
    cols = set(rows.columns)
    min_col = F.col("min_price") if "min_price" in cols else F.col("modal_price")
    max_col = F.col("max_price") if "max_price" in cols else F.col("modal_price")
    return price_cells(rows, keys, date_col, min_col, max_col, geo=("state",))


def lenient_from_cells(cells: DataFrame, keys: list[str], date_col: str = "price_date",
                       has_state: bool = True) -> DataFrame:
    """:func:`daily_rollup_lenient` from its cells, which may come from many
    inputs (a stream's micro-batches) and repeat a cell."""
    states = (F.size(F.collect_set("state")).cast("long") if has_state
              else F.lit(None).cast("long"))
    aggs = _cell_aggs()
    return cells.groupBy(*keys, date_col).agg(
        *[aggs[c].alias(c) for c in DAILY_COLUMNS[:4]],
        F.sum("quotes").alias("markets_reporting"),
        states.alias("states_reporting"),
    )


def daily_summary(daily: DataFrame, keys: list[str], date_col: str = "price_date") -> DataFrame:
    """Per key of a daily table: days, date range and mean markets per day."""
    return daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.avg("markets_reporting").alias("mean_markets"),
    )
