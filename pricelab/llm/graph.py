"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.common import staged


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each pair (u, v) with the least v of its u. The minimum is combined
    before the shuffle, so a node with very many neighbours ships one row per
    task; its pairs are joined back and may be split over tasks."""
    least = pairs.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("m"))
    return pairs.join(least, F.col("u") == F.col("k")).select("u", "v", "m")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    loops do not matter. Returns ``node`` and ``root``. Each round links the
    larger neighbours of every node to its least neighbour, then the smaller
    ones, and ends when a round changes nothing; long chains shrink to stars
    in a number of rounds that grows with the logarithm of the nodes. Every
    round is a written table.
    """
    edges = staged(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_least(both).where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        small = _with_least(large)
        edges = staged(spark, small.select("u", F.col("m").alias("v"))
                       .unionByName(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                       .distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
