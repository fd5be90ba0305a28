"""Series and daily prices, built once for each state of the raw quotes.

The raw quotes are cleaned and counted into price cells once. The daily table and
the market series are derived from the cells and stored. A later query reads
them for as long as the files of the quotes stay as they are; when one changes,
the next query builds a new version.

The market series are bucketed by series key and sorted by date, so windows and
groupings over a series run where its bucket is read, without a shuffle.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pricelab.operators import clean as C
from pricelab.operators import rollup as R
from pricelab.operators import series as SR
from pricelab.sources.io import write_table
from pricelab.sources.tables import SERIES_KEYS, read_table, table_path
from pricelab.sources.versions import current_version, new_version, publish, source_state
from pricelab.sources.workspace import shared_dir

SERIES_SCHEMA = "commodity string, state string, market string, ds date, y double, n_quotes long"
BUCKET_BYTES = 16 << 20  # raw quotes behind one bucket, about two million of them
BUCKETS = (8, 4096)


class PriceStore(NamedTuple):
    """``cells`` of the modelling rows, the national ``daily`` table, and the
    market ``series``."""

    cells: DataFrame
    daily: DataFrame
    series: DataFrame


def price_store(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("commodity",)) -> PriceStore:
    """The stored prices of ``data_dir``, built first if its quotes are new."""
    own = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    store = f"{shared_dir(spark)}/pricelab/prices/{own}"
    state, size = source_state(spark, table_path(data_dir, "price_quotes"))
    buckets = min(max(size // BUCKET_BYTES, BUCKETS[0]), BUCKETS[1])
    version = current_version(spark, store)
    if version is None or not version.startswith(f"{state}-"):
        version = new_version(state)
        _build(spark, data_dir, f"{store}/{version}", list(keys), buckets)
        publish(spark, store, version)
    path = f"{store}/{version}"
    return PriceStore(spark.read.parquet(f"{path}/cells"), spark.read.parquet(f"{path}/daily"),
                      _bucketed(spark, f"{path}/series", buckets))


def _build(spark: SparkSession, data_dir: str, path: str, keys: list[str], buckets: int) -> None:
    clean = C.clean_quotes(read_table(spark, data_dir, "price_quotes"), keys)
    # One shuffle by market and day serves the cells and the medians. A task holds
    # at least one day of a market, never all quotes of a hot one.
    rows = C.modelling_rows(clean).select(*SERIES_KEYS, "price_date", "min_price", "max_price", "modal_price")
    cells = R.price_cells(rows.repartition(*SERIES_KEYS, "price_date"), keys)
    write_table(SR.mark_medians(cells, SERIES_KEYS), f"{path}/cells")
    cells = spark.read.parquet(f"{path}/cells")
    write_table(R.daily_from_cells(cells, keys), f"{path}/daily")
    medians = cells.where("median_share > 0").repartition(buckets, *SERIES_KEYS)
    table = _bucketed(spark, f"{path}/series", buckets)
    SR.series_from_medians(medians, SERIES_KEYS).select(table.columns).write.insertInto(_table_name(f"{path}/series"))


def _table_name(path: str) -> str:
    return f"pricelab_series_{hashlib.sha256(path.encode()).hexdigest()[:32]}"


def _bucketed(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """The table at ``path``, named in this session so that Spark knows its buckets."""
    name, keys = _table_name(path), ", ".join(SERIES_KEYS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({SERIES_SCHEMA}) USING parquet CLUSTERED BY ({keys}) "
              f"SORTED BY ({keys}, ds) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
