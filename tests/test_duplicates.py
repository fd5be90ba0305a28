"""Repeated rows that share a fingerprint without being equal, or the other way round."""

from pricelab.operators.profile import duplicate_count


def test_only_equal_rows_count(spark):
    # A fingerprint skips nulls, so the first two rows share one.
    rows = [("a", None, 1.0), (None, "a", 1.0), ("b", "b", 0.0), ("b", "b", -0.0), ("c", "c", None), ("c", "c", None),
            ("c", "c", None), ("c ", "c", None), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    assert duplicate_count(df, "t").collect() == [("t", 10, 4)]
    assert duplicate_count(df.limit(0), "t").collect() == [("t", 0, 0)]


def test_rows_are_not_shuffled_whole(spark):
    df = spark.createDataFrame([("a:1", "b"), ("a", "1:b"), ("a", "1:b")], "x string, y string")
    counted = duplicate_count(df, "t")
    assert counted.collect() == [("t", 3, 1)]
    assert "Join" not in counted._jdf.queryExecution().executedPlan().toString()
