"""Prices stored once per state of the quotes, and stores with versions."""

import datetime as dt

import pytest

from pricelab.operators.clean import clean_quotes, modelling_rows
from pricelab.operators.profile import category_values, detect_date_columns
from pricelab.plans import common, decisions, series
from pricelab.plans.cleaning import clean_quotes_job


def test_series_windows_do_not_shuffle(spark, small_dir):
    plan = series.price_changes(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_forecasts_read_series_by_bucket(spark, small_dir):
    assert "Bucketed: true" in decisions.forecast_sma(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def test_new_quotes_make_a_new_version(spark, small_dir, tmp_path):
    path = str(tmp_path / "price_quotes.parquet")
    quotes = spark.read.parquet(f"{small_dir}/price_quotes.parquet")
    quotes.where("commodity = 'Onion'").write.parquet(path)
    first = common.market_series(spark, str(tmp_path))
    n = first.count()
    assert common.market_series(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    quotes.where("commodity = 'Potato'").write.mode("append").parquet(path)
    second = common.market_series(spark, str(tmp_path))
    assert second.count() > n == first.count()
    assert {r.commodity for r in second.select("commodity").distinct().collect()} == {"Onion", "Potato"}


def test_bad_dates_stop_the_cleaning(spark, small_dir):
    quotes = spark.read.parquet(f"{small_dir}/price_quotes.parquet")
    bad = quotes.limit(1).selectExpr(*[f"'31/31/2024' as {c}" if c == "price_date" else c for c in quotes.columns])
    with pytest.raises(ValueError, match="31/31/2024"):
        clean_quotes(quotes.unionByName(bad)).select("commodity")
    assert clean_quotes(quotes.limit(0)).count() == 0


def test_modelling_filter_stays_short(spark, small_dir):
    clean = clean_quotes(spark.read.parquet(f"{small_dir}/price_quotes.parquet"))
    plan = modelling_rows(clean)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("modal_price") < 40


def test_clean_table_is_audited_as_stored(spark, small_dir, tmp_path):
    out = str(tmp_path / "clean")
    clean = clean_quotes_job(spark, small_dir, out)
    assert "rule1" not in clean.columns
    stored = spark.read.parquet(f"{out}/clean_quotes")
    audit = spark.read.parquet(f"{out}/cleaning_audit").where("commodity is null").first()
    assert (audit.rows_in, audit.rule1_rows) == (stored.count(), stored.where("rule1").count())


def test_date_columns_and_category_values(spark):
    rows = [("1/2/2024", 5, "x", "Onion"), ("2/2/2024", 6, None, "Rice"), ("no date", None, None, "Onion"), (None, 1, "y", None)]
    df = spark.createDataFrame(rows, "arrival_date string, lead_time int, update_date string, crop string")
    got = {r.column_name: tuple(r)[1:] for r in detect_date_columns(df).collect()}
    assert got == {"arrival_date": (2, 50.0, dt.date(2024, 2, 1), dt.date(2024, 2, 2), False),
                   "update_date": (0, 0.0, None, None, False)}
    assert detect_date_columns(df.select("lead_time", "crop")).count() == 0
    assert [tuple(r) for r in category_values(df).collect()] == [("crop", 2, ["Onion", "Rice"])]
    assert [tuple(r) for r in category_values(df, show_all=1, prefix=1).collect()] == [("crop", 2, ["Onion"])]
