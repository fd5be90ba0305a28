"""Nearest neighbours of stored vectors through the forest in ``forest.py``."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.llm.common import per_batch, staged
from pricelab.llm.forest import grow
from pricelab.sources.tables import read_table

GROUP_ROWS = 16_384


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    rows = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    return np.stack(rows).astype(np.float32) if len(rows) else np.zeros((0, 0), np.float32)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``v`` of the rows that take part: an id, and a vector of
    finite components that is not zero and has the most common length."""
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"),
                          vectors[vector_col].cast("array<float>").alias("v"))
    good = rows.where("vec_id is not null and size(v) > 0 and exists(v, x -> x <> 0) and "
                      "forall(v, x -> x is not null and abs(x) < double('infinity'))")
    length = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("v") == (length.n if length else 0))


def nearest(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding", trees: int = 6, leaf_rows: int = 256, share: float = 0.2,
            sample_rows: int = 50_000) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query`` holds.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the Euclidean distance of the original
    vectors in double precision; ties go to the smaller id. The forest is fitted
    on at most ``sample_rows`` vectors and holds every vector. ``share`` is the
    part of all leaves a query visits: 0.2 reaches a recall over 0.9 even on
    vectors without any structure, clustered ones need far less.

    Equal vectors are indexed once with their ``k + 1`` smallest ids, more of
    which no result can hold. The rows of a leaf are split into groups of
    bounded size, so no task grows with the table.
    """
    usable = usable_vectors(vectors, id_col, vector_col)
    first = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    items = staged(spark, usable.distinct().withColumn("n", first).where(F.col("n") <= k + 1)
                   .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "neighbours")
    queries = staged(spark, usable.where(is_query).distinct(), "neighbours")
    total = items.count()
    sample = items.select("v").orderBy(F.xxhash64("v"), "v").limit(sample_rows).toArrow().column("v")
    levels = max(0, math.ceil(math.log2(max(1, min(total / leaf_rows, len(sample) / 8)))))
    forest = spark.sparkContext.broadcast(grow(_matrix(sample.combine_chunks()), trees, levels))
    n_leaves = trees * 2**levels
    probes, blocks = max(trees, math.ceil(share * n_leaves)), math.ceil(trees * total / GROUP_ROWS)
    # Neighbouring leaves share a group; a leaf larger than a group is split.
    per_group, parts = max(1, n_leaves // max(1, blocks)), max(1, blocks // n_leaves)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        leaf = forest.value.leaves(_matrix(batch.column(0)))
        again = pa.array(np.repeat(np.arange(len(leaf)), trees))
        part = pa.array((np.repeat(np.arange(len(leaf)), trees) % parts).astype(np.int64))
        return pa.RecordBatch.from_arrays(
            [pa.array(leaf.ravel() // per_group), part, pa.array(leaf.ravel()), *(c.take(again) for c in batch.columns)],
            ["block", "part", "leaf", "v", "ids"])

    def ask(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for i, vector in enumerate(_matrix(batch.column(0))):
            leaves = np.sort(forest.value.search(vector, probes))
            for group in np.split(leaves, np.flatnonzero(np.diff(leaves // per_group)) + 1):
                rows += [(int(group[0]) // per_group, p, group.tolist(), i) for p in range(parts)]
        block, part, leaves, at = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(block, pa.int64()), pa.array(part, pa.int64()), pa.array(leaves, pa.list_(pa.int64())),
             *(c.take(pa.array(at)) for c in batch.columns)], ["block", "part", "leaves", "v", "asked"])

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            held = held.sort_values("leaf", kind="stable")
            leaf, x = held.leaf.to_numpy(), _matrix(held.v).astype(np.float64)
            least = np.array([ids[0] for ids in held.ids])
            for query, leaves, vector in zip(asked.asked, asked.leaves, asked.v):
                own = np.flatnonzero(np.isin(leaf, leaves))
                own = own[np.unique(least[own], return_index=True)[1]]  # a vector lies in a leaf of every tree
                far = np.sqrt(np.square(x[own] - np.asarray(vector, np.float64)).sum(axis=1))
                for j in np.lexsort((least[own], far))[:k + 1]:
                    out.append((query, held.ids.iat[own[j]], far[j]))
        return pd.DataFrame(out, columns=["asked", "ids", "score"])

    index = per_batch(items.select("v", "ids"), place, "block long, part long, leaf long, v array<float>, ids array<long>")
    distinct = queries.groupBy("v").agg(F.min("vec_id").alias("asked"))
    calls = per_batch(distinct, ask, "block long, part long, leaves array<long>, v array<float>, asked long")
    found = calls.groupBy("block", "part").cogroup(index.groupBy("block", "part")).applyInPandas(
        rank, "asked long, ids array<long>, score double")
    near = found.select("asked", F.explode("ids").alias("vec_id"), "score").groupBy("asked", "vec_id").agg(
        F.min("score").alias("score"))
    best = Window.partitionBy("asked").orderBy("score", "vec_id")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    same = queries.join(distinct.withColumnRenamed("v", "w"), F.col("v") == F.col("w")).select(
        F.col("vec_id").alias("query_id"), F.col("asked").alias("like"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (same.join(near, (F.col("like") == F.col("asked")) & (F.col("query_id") != F.col("vec_id")))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth stored embedding."""
    return nearest(spark, read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
