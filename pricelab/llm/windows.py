"""Removal of word windows that an earlier document has, by doubling lengths.

Windows are searched level by level. The first level looks at windows of half
the wanted length, and only at one of those inside each full window: the one
with the least fingerprint, which equal windows share. Short windows that occur
once in the corpus end there; those that repeat are alone extended to twice the
length, capped at the wanted one, and compared again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.common import MAX_BROADCAST, packed, per_batch, small_or_shuffled, staged, unpacked, with_known, words_of
from pricelab.llm.slices import Prints, covered, least_in_reach, merged_spans, word_prints
from pricelab.sources.tables import read_table

LAST = (1 << 63) - 1


def window_runs(prints: Prints, length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share their least short window: ``first``,
    ``last``, and ``short``, the fingerprint of the short window."""
    if prints.n < length:
        return (np.zeros(0, np.int64),) * 3
    half = -(-length // 2)
    least = least_in_reach(prints.every(half), length - half + 1)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return first, np.append(first[1:], len(least)) - 1, least[first]


def later_spans(spark: SparkSession, keyed: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``h`` and ``spans``: pairs of first and last start of windows
    that a document with a smaller id has too.

    ``seen`` is the fingerprint of all words that a run's windows reach, and
    ``full`` holds that of each window."""

    def shorts(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [window_runs(word_prints(t), length)[2] for t in batch.column(2).to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["short"])

    def runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for prints in map(word_prints, batch.column(2).to_pylist()):
            first, last, short = window_runs(prints, length)
            found.append((first, last, short, prints.of(first, last + length),
                          prints.every(length) if len(first) else first))
        row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
        first, last, short, seen, full = (np.concatenate(c) for c in zip(*found))
        ends = np.cumsum(np.concatenate(([0], last - first + 1)))
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(row), batch.column(1).take(row), pa.array(first.astype(np.int32)),
             pa.array(last.astype(np.int32)), pa.array(short), pa.array(seen),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(full))],
            ["doc_id", "h", "first", "last", "short", "seen", "full"])

    twice = per_batch(keyed, shorts, "short long").groupBy(F.col("short").alias("key")).count().where("count > 1")
    known = staged(spark, twice.select("key"), "windows")
    kept = per_batch(keyed, runs, "doc_id long, h int, first int, last int, short long, seen long, full array<long>")
    kept = staged(spark, with_known(kept, "short", known), "windows")

    # One row for each surrounding of a short window, with the first and the last document that has it.
    around = staged(spark, kept.groupBy("seen").agg(
        F.min("short").alias("k"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most")), "windows")
    seen = around.where("least < most").select(F.col("seen").alias("s"), "least")
    whole = kept.select("doc_id", "h", "first", "last", "seen").join(
        seen, (F.col("seen") == F.col("s")) & (F.col("doc_id") > F.col("least")), "left_semi").drop("seen")

    # First copies are compared window by window, where a short window has several surroundings.
    several = around.groupBy(F.col("k").alias("key")).count().where("count > 1").select("key")
    firsts = staged(spark, around.join(several, F.col("k") == F.col("key"), "left_semi").select(
        F.col("seen").alias("s"), "least"), "windows")
    opened = kept.join(small_or_shuffled(firsts, MAX_BROADCAST // 2),
                       (F.col("seen") == F.col("s")) & (F.col("doc_id") == F.col("least")), "left_semi")
    opened = staged(spark, opened.select("doc_id", "h", "first", "full"), "windows")
    single = opened.select("doc_id", "h", "first", F.posexplode("full").alias("i", "print"))
    earliest = staged(spark, single.groupBy(F.col("print").alias("p")).agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("p", "a"), "windows")
    at_edges = single.join(small_or_shuffled(earliest, MAX_BROADCAST // 2),
                           (F.col("print") == F.col("p")) & (F.col("doc_id") > F.col("a")), "left_semi").select(
        "doc_id", "h", (F.col("first") + F.col("i")).alias("first")).select("doc_id", "h", "first", F.col("first").alias("last"))
    return merged_spans(whole.unionByName(at_edges))


def without_later_copies(spark: SparkSession, docs: DataFrame, length: int = 13, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Cut every word covered by a window of ``length`` words that also starts in a
    document with a smaller id.

    Returns a row for every input row: ``doc_id``, ``kept`` (the remaining words,
    joined by spaces), ``n_words`` and ``n_removed``. Windows are judged on the
    input. Null texts have no words, a null id counts as the largest, and rows of
    equal id do not remove each other's words. ``length`` is at least 4.
    """
    if length < 4:
        raise ValueError("length must be at least 4")
    rows = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(LAST)).alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text")).withColumn("h", F.hash("text"))
    spans = later_spans(spark, rows.select("doc_id", "h", "text"), length)

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, total, removed = [], [], []
        for text, found in zip(unpacked(batch.column(1)), batch.column(2).to_pylist()):
            words = words_of(text)
            start, end = covered(found, length)
            edges = [0, *np.stack([start, end], axis=1).ravel().tolist(), len(words)]
            left = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
            kept.append(b" ".join(left))
            total.append(len(words))
            removed.append(len(words) - len(left))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(total, pa.int64()),
                                           pa.array(removed, pa.int64())], ["doc_id", "kept", "n_words", "n_removed"])

    rows = packed(rows)
    joined = rows.join(spans, (rows.doc_id == spans.doc_id) & (rows.h == spans.h), "left")
    cut = per_batch(joined.select(rows.doc_id, "text", "spans"), make,
                    "doc_id long, kept binary, n_words long, n_removed long")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of 13 words that an earlier stored document has, cut from the later ones."""
    cut = without_later_copies(spark, read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
