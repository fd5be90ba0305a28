"""Roll-ups through counted price cells against a plain computation, on
quotes built here where one market holds a third of the rows, many of them
exact copies, with null min and max prices mixed in."""

import datetime as dt
import random

import pandas as pd

from pricelab.operators import rollup as R
from pricelab.operators import series as SR
from pricelab.plans.cleaning import tagged_cells
from pyspark.sql import functions as F

SCHEMA = ("commodity string, price_date date, state string, market string, "
          "min_price double, max_price double, modal_price double")


def _quotes():
    rng = random.Random(7)
    rows = []
    for day in range(4):
        d = dt.date(2024, 3, 1) + dt.timedelta(days=day)
        for crop in ("Onion", "Wheat"):
            # The hot market: many quotes per day over a few prices, repeated.
            for i in range(120):
                p = float(1000 + 10 * (i % 3) + day)
                rows.append((crop, d, "S1", "Hot Market", p - 50 if i % 4 else None, p + 50, p))
            rows.extend([(crop, d, "S1", "Hot Market", 990.0, 1100.0, 1005.0)] * 40)
            # Other markets, a trailing-space name and one market name in two states.
            for m, s in [("North", "S1"), ("North", "S2"), ("North ", "S1"), ("East", "S3"), ("West", "S3")]:
                for _ in range(rng.randint(1, 12)):
                    p = float(rng.choice([900, 950, 1000, 1050, 1200]))
                    rows.append((crop, d, s, m, p - 40, None if rng.random() < 0.2 else p + 40, p))
    return rows


def _plain_daily(pdf):
    def agg(g):
        return pd.Series({
            "modal_price_avg": round(g.modal_price.mean(), 2),
            "modal_price_median": round(g.modal_price.median(), 2),
            "min_price_avg": round(g.min_price.mean(), 2),
            "max_price_avg": round(g.max_price.mean(), 2),
            "markets_reporting": g.market.nunique(),
            "states_reporting": g.state.nunique(),
        })
    return pdf.groupby(["commodity", "price_date"]).apply(agg, include_groups=False).reset_index()


def test_daily_rollup_matches_plain_aggregates(spark):
    rows = _quotes()
    got = (R.daily_rollup(spark.createDataFrame(rows, SCHEMA), ["commodity"]).toPandas()
           .sort_values(["commodity", "price_date"]).reset_index(drop=True))
    want = _plain_daily(pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")]))
    want = want.sort_values(["commodity", "price_date"]).reset_index(drop=True)
    assert len(got) == len(want) == 8
    for col in ["modal_price_avg", "modal_price_median", "min_price_avg", "max_price_avg"]:
        assert (got[col] - want[col]).abs().max() < 1e-9, col
    for col in ["markets_reporting", "states_reporting"]:
        assert got[col].tolist() == want[col].astype(int).tolist(), col


def test_market_series_matches_plain_median(spark):
    rows = _quotes()
    keys = ["commodity", "state", "market"]
    got = SR.market_series(spark.createDataFrame(rows, SCHEMA), keys).toPandas()
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    want = pdf.groupby([*keys, "price_date"]).modal_price.agg(["median", "count"]).reset_index()
    merged = got.merge(want, left_on=[*keys, "ds"], right_on=[*keys, "price_date"], how="outer")
    assert len(merged) == len(got) == len(want)
    assert (merged.y - merged["median"]).abs().max() < 1e-9
    assert (merged.n_quotes == merged["count"]).all()


def test_quotes_are_spread_before_they_are_counted_into_cells(spark):
    clean = spark.createDataFrame(_quotes(), SCHEMA).withColumns(
        {"grade": F.lit("FAQ"), "flagged_price_outlier": F.col("modal_price") > 1100})
    cells = tagged_cells(clean, ["commodity"], 4)
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
    assert cells.agg(F.sum("quotes")).first()[0] == clean.count()
