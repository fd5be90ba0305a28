import numpy as np
from pyspark.sql import functions as F

from pricelab.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, v string"


def test_recall_order_and_exact_scores(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((1200, 16)).astype(np.float32)
    x[700:740] = x[700]  # copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(5000, None, "x"), (5100, [0.0] * 16, "x"), (5200, [float("nan")] * 16, "x"), (5300, [None] * 16, "x"), (5400, [1.0], "x")]
    got = nearest(spark, spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0, leaf_rows=64).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1200, 100))
    hits = 0
    for q, near in found.items():
        far = np.sqrt(np.square(x.astype(np.float64) - x[q].astype(np.float64)).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(x)), far)) if i != q][:10]
        assert len(near) == 10 and near == sorted(near, key=lambda n: (n[1], n[0]))
        assert all(abs(far[i] - s) < 1e-12 for i, s in near)
        hits += len(set(order) & {i for i, _ in near})
    assert hits >= 0.9 * 120
    assert [i for i, _ in found[700]] == list(range(701, 711))


def test_few_rows_repeated_rows_and_empty_table(spark):
    rows = [(0, [1.0, 0.0], ""), (0, [1.0, 0.0], ""), (1, [0.0, 1.0], ""), (2, [1.0, 0.0], "")]
    got = nearest(spark, spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got, key=lambda r: r.rank)] == [(1, 2), (2, 1)]
    assert nearest(spark, spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
