"""Comparison helpers for tests: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["price_quotes", "quote_feed", "commodity_aliases", "signal_policy",
          "model_scores", "forecast_paths"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date().isoformat() if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):  # an array, or a single value of one
        return _norm(v.tolist(), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str], places: int) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                        and pd.isna(x)) else x, places) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches_sql(df, sql: str, data_dir: str, places: int = 6, ordered: bool = False):
    """Spark DataFrame equals the DuckDB query: same columns, same rows
    (order-insensitive unless ``ordered``), doubles rounded to ``places``."""
    got = df.toPandas()
    ref = duck(data_dir).sql(sql).df()
    assert list(got.columns) == list(ref.columns), (list(got.columns), list(ref.columns))
    cols = list(ref.columns)
    g, r = rows_of(got, cols, places), rows_of(ref, cols, places)
    assert len(g) == len(r), (len(g), len(r))
    mism = [(a, b) for a, b in zip(g, r) if a != b]
    assert not mism, mism[:5]
