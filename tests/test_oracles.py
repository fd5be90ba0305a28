"""Each query plan against its DuckDB reference SQL over the sf0.01 tables."""

import pytest

from helpers import assert_matches_sql
from pricelab.plans import cleaning as PC


def test_daily_job_writes_exclusions(spark, sf_dir, tmp_path):
    out = str(tmp_path / "daily_job")
    daily = PC.daily_rollup_job(spark, sf_dir, out_dir=out)
    assert_matches_sql(daily, PC.DAILY_ROLLUP_SQL, sf_dir)
    assert_matches_sql(spark.read.parquet(f"{out}/modelling_exclusions"), PC.MODELLING_ROW_COUNTS_SQL, sf_dir)
