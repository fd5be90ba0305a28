"""Removal of long repeated substrings, by prefix-free parsing.

A rolling hash over the bytes of a text triggers the end of a phrase wherever
it falls in a fixed class, so equal text is cut into equal phrases wherever it
stands. All work is then done on phrases instead of byte positions:

1. Dictionary: the text from the first to the last trigger in reach of a start. If
   it occurs once in the corpus, no string around it repeats, and it is dropped.
2. Parse: a phrase with its continuation, as far as any searched string that
   starts in the phrase can reach. If that occurs again, every start in the
   phrase repeats, and one copy stands for all.
3. Blocks: where the same phrase end has different surroundings, at the edges of
   repeats, the phrase's starts are compared again in small blocks, in the same
   way: by the text that all strings of a block share, and by all they reach.
4. Order: only blocks that still differ around the same text are compared by
   single suffixes, each by its phrase suffix and continuation up to the
   searched length.

Suffixes need no total order here, since only equality up to the searched
length matters. So they are grouped by 64-bit fingerprints, which spread evenly
and combine before the shuffle, where a sort would gather all copies of a
passage in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.llm.common import packed, per_batch, staged, unpacked, with_known
from pricelab.llm.slices import Prints, byte_prints, covered, merged_spans
from pricelab.sources.tables import read_table

TRIGGER = 16  # bytes the rolling hash looks at
PHRASE = 64  # mean bytes from one trigger to the next, a power of two
BLOCK = 16  # starts that are compared together at the edges of repeats


def phrase_runs(prints: Prints, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts that share their triggers: ``first``, ``last``, ``core``, ``seen``
    and ``anchor``, the place where the core begins.

    The core of a searched string begins at its first trigger, or half a length
    before that if the trigger is further away, and ends half a length after the
    last trigger that leaves room for it. Equal strings so have equal cores.
    ``core`` is its fingerprint, ``seen`` that of all text the run's strings reach.
    Starts without a trigger in reach have core 0 and are compared one by one.
    """
    n, half = prints.n - length + 1, length // 2
    if n < 1:
        return (np.zeros(0, np.int64),) * 5
    hit = np.flatnonzero(prints.every(TRIGGER) & (PHRASE - 1) == 0)
    # The first or the last trigger in reach can only change at these starts.
    reach = length - TRIGGER
    edges = np.concatenate(([0], hit + 1, hit - half, hit - reach, hit - (length - half)))
    first = np.unique(edges[(edges >= 0) & (edges < n)])
    trigger = np.append(hit, prints.n + length)[np.searchsorted(hit, first)]
    alone = trigger - first > reach
    core = np.where(alone, 0, np.where(trigger - first <= half, trigger, trigger - half))
    final = np.concatenate(([-1], hit))[np.searchsorted(hit, first + length - half, "right")]
    end = np.where(alone, 0, np.maximum(final, core) + half)
    new = np.concatenate(([True], (core[1:] != core[:-1]) | (end[1:] != end[:-1])))
    first, core, end = first[new], core[new], end[new]
    last = np.append(first[1:], n) - 1
    return first, last, np.where(end == 0, 0, prints.of(core, end) | 1), prints.of(first, last + length), core


def blocks(first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs cut into blocks of ``BLOCK`` starts, counted from the anchor, so equal
    strings lie in equal blocks: the run of each block, its first and last
    start, and the place where the whole block would begin."""
    low = (first - anchor) // BLOCK
    size = (last - anchor) // BLOCK - low + 1
    run = np.repeat(np.arange(len(first)), size)
    begin = anchor[run] + BLOCK * (low[run] + np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size))
    return run, np.maximum(begin, first[run]), np.minimum(begin + BLOCK - 1, last[run]), begin


def _narrowed(spark: SparkSession, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What runs of starts tell without a look at each start.

    A run that is seen more than once repeats as a whole: ``first`` and ``last`` of
    these. Where a core stands in several surroundings, single starts may
    repeat too: one run for each surrounding, and how many there are."""
    place = F.struct("doc_id", "h", "first", "last", "anchor")
    contexts = staged(spark, runs.groupBy("seen", "core").agg(F.sum("n").alias("n"), F.min(place).alias("one")), "phrases")
    again = staged(spark, contexts.where("n > 1").select(F.col("seen").alias("key")), "phrases")
    edges = contexts.groupBy(F.col("core").alias("c")).count().where("count > 1")
    still_open = contexts.join(edges, F.col("core") == F.col("c"), "left_semi").select("one.*", "n")
    return with_known(runs, "seen", again).select("doc_id", "h", "first", "last"), still_open


RUNS = "doc_id long, h int, first int, last int, core long, seen long, anchor int, n long"


def _runs(batch: pa.RecordBatch, row: np.ndarray | pa.Array, *columns: np.ndarray) -> pa.RecordBatch:
    """Rows of ``RUNS``, each for the text in ``row`` of the batch."""
    kinds = [np.int32, np.int32, np.int64, np.int64, np.int32, np.int64]
    return pa.RecordBatch.from_arrays(
        [batch.column(i).take(pa.array(row)) for i in (0, 1)] + [pa.array(c.astype(k)) for c, k in zip(columns, kinds)],
        ["doc_id", "h", "first", "last", "core", "seen", "anchor", "n"])


def _same(a: DataFrame, b: DataFrame) -> F.Column:
    return a.doc_id.eqNullSafe(b.doc_id) & (a.h == b.h)


def repeated_spans(spark: SparkSession, keyed: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``h`` and ``spans``: pairs of first and last repeated start."""

    def cores(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [phrase_runs(byte_prints(t), length)[2] for t in batch.column(2).to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["core"])

    def runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [phrase_runs(byte_prints(t), length) for t in batch.column(2).to_pylist()]
        row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        return _runs(batch, row, *(np.concatenate(c) for c in zip(*found)), np.ones(len(row)))

    def smaller(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for i, (text, edges) in enumerate(zip(unpacked(batch.column(2)), batch.column(3).to_pylist())):
            first, last, anchor, n = np.array([(e["first"], e["last"], e["anchor"], e["n"]) for e in edges]).T
            run, first, last, begin = blocks(first, last, anchor)
            prints = byte_prints(text)
            found.append((np.full(len(run), i), first, last, prints.of(begin + BLOCK - 1, begin + length),
                          prints.of(first, last + length), begin, n[run]))
        return _runs(batch, *(np.concatenate(c) for c in zip(*found)))

    def starts(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, prints, places = [], [], []
        for i, (text, edges) in enumerate(zip(unpacked(batch.column(2)), batch.column(3).to_pylist())):
            p = np.concatenate([np.arange(e["first"], e["last"] + 1) for e in edges])
            n = np.concatenate([np.full(e["last"] + 1 - e["first"], e["n"]) for e in edges])
            value = byte_prints(text).of(p, p + length)
            order = np.argsort(value, kind="stable")
            p, n, value = p[order], n[order], value[order]
            cut = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
            rows.append((np.full(len(cut), i), np.add.reduceat(n, cut)))
            prints.append(value[cut])
            places += np.split(p.astype(np.int32), cut[1:])
        row, n = (np.concatenate(c) for c in zip(*rows))
        ends = np.cumsum([0, *map(len, places)])
        places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(places)))
        row = pa.array(row)
        return pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row),
                                           pa.array(np.concatenate(prints)), pa.array(n.astype(np.int64)), places],
                                          ["doc_id", "h", "print", "n", "places"])

    dictionary = per_batch(keyed, cores, "core long").groupBy("core").count().where("count > 1 and core <> 0")
    known = staged(spark, dictionary.select(F.col("core").alias("key")).unionByName(
        spark.range(1).select(F.col("id").alias("key"))), "phrases")
    parsed = staged(spark, with_known(per_batch(keyed, runs, RUNS), "core", known), "phrases")

    texts = packed(keyed)

    def with_texts(edges: DataFrame) -> DataFrame:
        listed = edges.groupBy("doc_id", "h").agg(F.collect_list(F.struct("first", "last", "anchor", "n")).alias("edges"))
        return texts.join(listed, _same(texts, listed)).select(texts.doc_id, texts.h, "text", "edges")

    whole, still_open = _narrowed(spark, parsed.where("core <> 0"))
    in_blocks = staged(spark, per_batch(with_texts(still_open), smaller, RUNS), "phrases")
    whole_blocks, still_open = _narrowed(spark, in_blocks)
    # Starts without a trigger in reach have no anchor to count blocks from.
    alone = parsed.where("core = 0").select("doc_id", "h", "first", "last", "anchor", "n")
    suffixes = staged(spark, per_batch(with_texts(still_open.unionByName(alone)), starts,
                                       "doc_id long, h int, print long, n long, places array<int>"), "phrases")
    twice = suffixes.groupBy(F.col("print").alias("key")).agg(F.sum("n").alias("total")).where("total > 1").select("key")
    single = with_known(suffixes, "print", staged(spark, twice, "phrases")).select(
        "doc_id", "h", F.explode("places").alias("first")).select("doc_id", "h", "first", F.col("first").alias("last"))
    return merged_spans(whole.unionByName(whole_blocks).unionByName(single))


def without_repeats(spark: SparkSession, docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                    text_col: str = "text", carry: list[str] | None = None,
                    whole_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Returns a row for every input row: ``doc_id``, ``kept`` (the remaining bytes),
    ``n_bytes``, ``n_removed``, ``n_spans``, and a struct ``rest`` of the columns
    in ``carry``. Strings are judged on the input and
    never cross documents; both copies of a passage go. Null texts count as
    empty. Repeated rows are copies of each other. ``length`` is at least 64.
    With ``whole_characters``, bytes left of a character that was cut in two are
    dropped from ``kept``. An empty table gives an empty one.
    """
    if length < 4 * TRIGGER:
        raise ValueError(f"length must be at least {4 * TRIGGER}")
    # A hash of the text tells rows of equal id apart.
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                       F.struct(F.lit(None).cast("int").alias("_none"), *[docs[c] for c in carry or []]).alias("rest"))
    rows = rows.withColumn("h", F.hash("text"))
    spans = repeated_spans(spark, rows.select("doc_id", "h", "text"), length)

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, size, removed, count = [], [], [], []
        for text, found in zip(unpacked(batch.column(1)), batch.column(2).to_pylist()):
            raw = text.encode("utf-8", "surrogatepass")
            start, end = covered(found, length)
            edges = [0, *np.stack([start, end], axis=1).ravel().tolist(), len(raw)]
            parts = [raw[a:b] for a, b in zip(edges[::2], edges[1::2])]
            removed.append(len(raw) - sum(map(len, parts)))
            if whole_characters and len(parts) > 1:
                parts = [p.decode("utf-8", "ignore").encode("utf-8") for p in parts]
            kept.append(b"".join(parts))
            size.append(len(raw))
            count.append(len(start))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (size, removed, count)),
             batch.column(3)], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "rest"])

    kinds = T._parse_datatype_string("doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    rows = packed(rows)
    return per_batch(rows.join(spans, _same(rows, spans), "left").select(rows.doc_id, "text", "spans", "rest"), make,
                     kinds.add(rows.schema["rest"]))


def texts_without_repeats(spark: SparkSession, docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with repeated strings cut from their texts. Bytes left
    of a character that was cut in two are dropped."""
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    cut = without_repeats(spark, docs, length, id_col, text_col, carry=others, whole_characters=True)
    text = F.col("kept").cast("string")
    return cut.select(*[F.col("doc_id").alias(c) if c == id_col else text.alias(c) if c == text_col
                        else F.col("rest")[c].alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated 400-byte strings cut from every stored document."""
    cut = without_repeats(spark, read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
