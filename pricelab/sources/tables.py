"""Declared schemas of the stored tables and a reader for them.

Tables are Parquet, one folder or file per table under a data folder. Schemas
are declared rather than inferred so that a drifting file fails loudly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRICE_QUOTES = _schema(
    ("price_date", S), ("state", S), ("district", S), ("market", S), ("commodity", S),
    ("variety", S), ("grade", S), ("min_price", D), ("max_price", D), ("modal_price", D),
)
QUOTE_FEED = _schema(
    ("arrival_date", S), ("state", S), ("district", S), ("market", S), ("commodity", S),
    ("variety", S), ("grade", S), ("min_price", S), ("max_price", S), ("modal_price", S),
    ("ingested_at", T.TimestampNTZType()),
)
COMMODITY_ALIASES = _schema(("alias", S), ("canonical", S))
SIGNAL_POLICY = _schema(
    ("commodity", S), ("force_monitor_reason", S), ("override_signal", S),
    ("override_reason", S), ("suppress", B), ("note", S),
)
MODEL_SCORES = _schema(
    ("commodity", S), ("state", S), ("market", S), ("model", S), ("rmse", D), ("mae", D),
    ("mape", D), ("n_train", L), ("n_test", L),
)
FORECAST_PATHS = _schema(
    ("commodity", S), ("state", S), ("market", S), ("model", S), ("step", I),
    ("ds", T.DateType()), ("forecast", D), ("lower", D), ("upper", D),
)

SCHEMAS = {
    "price_quotes": PRICE_QUOTES,
    "quote_feed": QUOTE_FEED,
    "commodity_aliases": COMMODITY_ALIASES,
    "signal_policy": SIGNAL_POLICY,
    "model_scores": MODEL_SCORES,
    "forecast_paths": FORECAST_PATHS,
}

# Series keys: a market series is (commodity, state, market); a national
# series has state and market null.
SERIES_KEYS = ["commodity", "state", "market"]


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table: ``<data_dir>/<name>.parquet`` or ``<data_dir>/<name>``."""
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (where one is declared)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    df = reader.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    # Select by name and cast, so column order and integer widths are fixed.
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
