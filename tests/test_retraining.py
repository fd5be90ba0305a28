"""Decisions of the retraining job against reference SQL over the tables it stores."""

from helpers import duck, rows_of
from pricelab.plans import common
from pricelab.plans.decisions import DECISION_JOB_SQL
from pricelab.plans.retraining import retrain_decide_job
from pricelab.sources.models import read_best_models_json

KEYS = ["commodity", "state", "market"]


def test_decisions_follow_from_the_stored_steps(spark, small_dir, tmp_path):
    out = str(tmp_path / "retrain")
    got = retrain_decide_job(spark, small_dir, out).toPandas()
    series = common.all_series(spark, small_dir).select(*KEYS).distinct().toPandas()
    assert rows_of(got, KEYS, 6) == rows_of(series, KEYS, 6)

    con = duck(small_dir)
    con.sql(f"CREATE OR REPLACE VIEW model_scores AS SELECT * FROM read_parquet('{out}/model_scores/*.parquet')")
    con.sql("CREATE OR REPLACE VIEW forecast_paths AS SELECT * EXCLUDE (status) "
            f"FROM read_parquet('{out}/forecast_paths/*.parquet') WHERE status = 'ok'")
    expected = con.sql(DECISION_JOB_SQL).df()
    assert list(got.columns) == list(expected.columns)
    scored = got[got["model"].notna()]
    assert len(scored) and rows_of(scored, list(got.columns), 6) == rows_of(expected, list(got.columns), 6)

    unscored = got[got["model"].isna()]
    for column in ("model_mape", "threshold_pct", "move_pct"):
        assert unscored[column].isna().all()
    best = read_best_models_json(spark, f"{out}/best_models_json", KEYS).toPandas()
    assert rows_of(best, [*KEYS, "model"], 6) == rows_of(scored, [*KEYS, "model"], 6)
