"""Edge cases of the jobs: bad dates, empty refreshes, the model map, hidden forecasts."""

import json
import os

import pytest
from pyspark.sql import functions as F

from pricelab.functions.numbers import plain_number
from pricelab.operators.profile import compare_date_parsers
from pricelab.plans import cleaning, decisions, profiling
from pricelab.sources.models import read_best_models_json, write_best_models_json
from pricelab.sources.tables import SERIES_KEYS


def copied(spark, source, target, changes):
    """The price tables of ``source`` under ``target``, some of them changed."""
    for name in ("price_quotes", "quote_feed", "commodity_aliases"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        changes.get(name, lambda t: t)(table).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_model_map_is_one_json_object_over_many_files(spark, tmp_path):
    rows = [("Onion", None, None, "SMA-14")] + [("Rice", f"S{i}", 'a "b" {c},', "Holt") for i in range(300)]
    best = spark.createDataFrame(rows, "commodity string, state string, market string, model string")
    write_best_models_json(best, str(tmp_path / "map"), SERIES_KEYS)
    parts = sorted(p for p in os.listdir(tmp_path / "map") if p.startswith("part"))
    found = json.loads("".join((tmp_path / "map" / p).read_text() for p in parts))
    assert found == {json.dumps(r[:3], separators=(",", ":")): r[3] for r in rows}
    assert sorted(map(str, read_best_models_json(spark, str(tmp_path / "map"), SERIES_KEYS).collect())) == sorted(map(str, best.collect()))
    (tmp_path / "plain.json").write_text('{"Onion": "SMA-7", "Wheat": "Holt"}')
    assert read_best_models_json(spark, str(tmp_path / "plain.json"), SERIES_KEYS).count() == 2
    assert read_best_models_json(spark, str(tmp_path / "absent"), SERIES_KEYS).count() == 0


@pytest.mark.parametrize("job", [cleaning.daily_rollup_job, cleaning.cleaning_audit_job, cleaning.bounds_violations])
def test_bad_date_in_an_unused_row_stops_the_job(spark, small_dir, tmp_path, job):
    bad = lambda t: t.unionByName(t.where("grade = 'Non-FAQ'").limit(1).withColumn("price_date", F.lit("31/31/2024")))
    with pytest.raises(ValueError, match="31/31/2024"):
        job(spark, copied(spark, small_dir, tmp_path, {"price_quotes": bad})).count()


def test_profile_sees_added_columns(spark, small_dir, tmp_path):
    data = copied(spark, small_dir, tmp_path, {"price_quotes": lambda t: t.withColumn("lot", F.lit(1))})
    assert "lot" in [r.column_name for r in profiling.column_profile(spark, data).collect()]


def test_hidden_forecasts_do_not_show_elsewhere(spark, small_dir):
    ends = {tuple(r[k] for k in SERIES_KEYS): r.forecast_end for r in decisions.decision_job(spark, small_dir).collect()}
    hidden = decisions.market_card_job(spark, small_dir).where("suppressed").collect()
    assert hidden
    for r in hidden:
        assert r.forecast_end is None and r.forecast_min is None and r.forecast_max is None
        assert ends[tuple(r[k] for k in SERIES_KEYS)] not in (r.forecast_lower, r.forecast_upper) or r.forecast_lower is None


def test_inferred_format_can_be_day_first(spark):
    dates = spark.createDataFrame([(1, "25/06/2024"), (2, "7/6/2024"), (3, "6/25/2024")], "n int, d string")
    found = {r.parser: r.failures for r in compare_date_parsers(dates, "d", ["n"]).collect()}
    assert found["inferred"] == 1


def test_number_with_a_line_break_is_not_plain(spark):
    prices = spark.createDataFrame([("1450",), ("1450\n",)], "p string")
    assert [r[0] for r in prices.select(plain_number("p")).collect()] == [1450.0, None]
