"""Inputs shared by the query plans: cleaned quotes, the national daily table,
market series and the national series. The tables derived from the quotes are
stored once, see ``price_store``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators import clean as C
from pricelab.operators import rollup as R
from pricelab.operators import series as SR
from pricelab.plans.price_store import price_store
from pricelab.sources.tables import SERIES_KEYS, read_table, table_path

NATIONAL_KEYS = ["commodity"]

# The crops a card or a pivot always reports, in display order.
CROPS = ["Onion", "Potato", "Wheat", "Tomato", "Rice"]


def raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_quotes")


def as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with the columns and types it is stored with, for profiling."""
    return spark.read.parquet(table_path(data_dir, name))


def clean(spark: SparkSession, data_dir: str, keep_rule_flags: bool = False) -> DataFrame:
    """The clean quote table: typed, zero rules applied, outliers flagged."""
    return C.clean_quotes(raw_quotes(spark, data_dir), NATIONAL_KEYS, keep_rule_flags)


def daily(spark: SparkSession, data_dir: str, approx_distinct: bool = False) -> DataFrame:
    """The national daily table per commodity and date."""
    stored = price_store(spark, data_dir)
    return R.daily_from_cells(stored.cells, NATIONAL_KEYS, approx_distinct=True) if approx_distinct else stored.daily


def national_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """National series ``(commodity, ds, y)`` with y the daily median price."""
    return SR.observed_series(daily(spark, data_dir), NATIONAL_KEYS, "price_date",
                              "modal_price_median")


def market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market series ``(commodity, state, market, ds, y, n_quotes)``."""
    return price_store(spark, data_dir).series


def all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market series plus one national series per commodity with state and
    market null, as ``(commodity, state, market, ds, y)``."""
    none = F.lit(None).cast("string")
    national = national_series(spark, data_dir).select("commodity", none.alias("state"), none.alias("market"), "ds", "y")
    return market_series(spark, data_dir).select(*SERIES_KEYS, "ds", "y").unionByName(national)


def per_series(spark: SparkSession, data_dir: str, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work``, which treats every series on its own, done on :func:`all_series`.

    It runs on the market series and on the national ones apart, since a union of
    both would lose the buckets that spare the market series a shuffle."""
    none = F.lit(None).cast("string")
    national = national_series(spark, data_dir).select("commodity", none.alias("state"), none.alias("market"), "ds", "y")
    return work(market_series(spark, data_dir).select(*SERIES_KEYS, "ds", "y")).unionByName(work(national))
