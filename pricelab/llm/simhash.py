"""Near-duplicate documents by 64-bit SimHash fingerprints.

Pairs of fingerprints within a few bits are found with a covering code. If
two fingerprints differ in at most three bits, one of their 32-bit halves
differs in at most one bit. The anchors of a half are the codewords of the
Hamming(31, 26) code with the last bit kept as it is: every half lies within
covering radius 1 of exactly one anchor, its home. A half is also copied to
every other anchor within radius 1 plus threshold 1, so any half that is one
bit away has its home among them. Fingerprints are compared per anchor and
only links within the full distance are kept.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.common import id_and_text, per_batch, staged, words_of
from pricelab.llm.graph import connected_components
from pricelab.sources.tables import read_table

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority bits of the XXH64 hashes of a text's lower-cased word shingles.

    A text with fewer words than a shingle has one shingle, all its words; a
    text without words has fingerprint zero. Returned as a signed integer.
    """
    words = [w.lower() for w in words_of(text)]
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (signed 64-bit fingerprint), a row for every input row."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        fps = [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return per_batch(id_and_text(docs, id_col, text_col), make, "doc_id long, fp long")


def _home(half: Column) -> Column:
    """The anchor nearest to a 32-bit half. The syndrome names the bit to flip."""
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << j for j in range(31) if (j + 1) >> k & 1)
        syndrome = syndrome + (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
    flip = F.element_at(F.array(*[F.lit(0).cast("long")] + [F.lit(1 << j).cast("long") for j in range(31)]),
                        syndrome + 1)
    return half.bitwiseXOR(flip)


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp`` that differ in
    1 to ``max_bits`` bits (at most 3). The input must hold each fingerprint once.

    Halves one bit apart differ in parity, so only odd halves are copied to
    the anchors around them; the even one waits at its home.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the two halves cover distances of at most 3 bits")
    low = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fp", 32)
    halves = prints.select("fp", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), low.alias("half")),
        F.struct(F.lit(1).alias("side"), high.alias("half")))).alias("h")).select("fp", "h.side", "h.half")
    at_home = halves.select(F.col("fp").alias("a"), F.col("side").alias("a_side"), _home(F.col("half")).alias("a_anchor"))
    around = F.array_distinct(F.array(_home(F.col("half")), *[
        _home(F.col("half").bitwiseXOR(F.lit(1 << j).cast("long"))) for j in range(32)]))
    odd = F.bit_count("half") % 2 == 1
    copied = halves.select(F.col("fp").alias("b"), "side", F.explode(
        F.when(odd, around).otherwise(F.array(_home(F.col("half"))))).alias("anchor"))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return (at_home.join(copied, (F.col("a_side") == F.col("side")) & (F.col("a_anchor") == F.col("anchor")) & near)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row for every input row: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id of its group.
    Null texts count as empty, and all texts without words share one group.
    Repeated rows and ids are kept. Links are searched between distinct
    fingerprints, so copies cost nothing beyond their own row.
    """
    prints = staged(spark, fingerprints(docs, id_col, text_col, shingle), "simhash")
    distinct = staged(spark, prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "simhash")
    groups = connected_components(spark, close_pairs(distinct.select("fp"), max_bits))
    rooted = distinct.join(groups, distinct.fp == groups.node, "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy(F.col("root").alias("r")).agg(F.min("least_id").alias("component_id"))
    named = rooted.join(least, F.col("root") == F.col("r")).select(F.col("fp").alias("f"), "component_id")
    return prints.join(named, F.col("fp") == F.col("f")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, one for each
    group. Rows without an id cannot be told apart and all stay, and so do
    different texts under the id that stays."""
    groups = near_duplicates(spark, docs, id_col, text_col, shingle, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    tag = "_" + max(docs.columns, key=len)  # longer than every name in use
    kept = (docs.join(first, docs[id_col] == F.col("_first"), "left_semi").withColumn(tag, F.xxhash64(text_col))
            .dropDuplicates([id_col, tag]).drop(tag))
    return kept.unionByName(docs.where(docs[id_col].isNull()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents, three-word shingles, two bits."""
    return near_duplicates(spark, read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
