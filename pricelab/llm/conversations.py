"""Repair of conversations whose turns are damaged.

All turns are sorted by conversation and turn over all tasks, and cut into chunks
of bounded size. Most conversations lie in one chunk and are repaired there.
One that spans several is repaired in parallel: each chunk first runs without
knowing what follows it, one short pass over a few bytes per chunk tells what
does, and every chunk then mends its last costs and traces its own edits. See
``edits`` for the costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.llm.common import SLICE_BYTES, per_batch, staged
from pricelab.llm.edits import INITIALS, TRUNCATED, UNWANTED, fix_up, speculate, tables, trace
from pricelab.operators.forecast import ship_package

SPACE = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
CHUNK = "conv_id long, chunk long, turn array<long>, role array<string>, text array<string>"
REPAIRED = (f"conv_id long, chunk long, whole boolean, {', '.join(f'{c} long' for c in COUNTS)}, audit string, "
            "turns array<struct<role:string,text:string>>")
REPORT = f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"


def _chunks(limit: int):
    """Cutter of one task's sorted turns: a chunk is what one conversation has
    in a slice of ``limit`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            step = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                conv = part.column(0)
                keys = np.stack([conv.fill_null(0).to_numpy(), conv.is_null().to_numpy(zero_copy_only=False)])
                first = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0))))
                ends = pa.array(np.append(first, part.num_rows), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.concat_arrays([part.column(i)])) for i in (1, 2, 3)]
                yield pa.RecordBatch.from_arrays(
                    [conv.take(pa.array(first)), pa.array(number + np.arange(len(first))), *lists],
                    ["conv_id", "chunk", "turn", "role", "text"])
                number += len(first)

    return run


def _line_key(role: str, text: str) -> bytes:
    return hashlib.md5(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()


def judge(turns: list, roles: list[str], texts: list[str], earlier: list[bytes] | None = None) -> tuple[bytes, list[int]]:
    """Each turn's kind for ``edits``, and the chunk's gaps, blank, duplicate and
    truncated turns and illegal neighbours. ``earlier`` holds the keys of turns
    that occur in front of the chunk too."""
    kinds, seen, old = bytearray(), set(), set(earlier or ())
    blank = duplicate = truncated = 0
    for role, text in zip(roles, texts):
        end, line, fault = text.rstrip(SPACE)[-1:], (role, text), 0
        if not end:
            blank, fault = blank + 1, UNWANTED
        elif line in seen or (old and _line_key(role, text) in old):
            duplicate, fault = duplicate + 1, UNWANTED
        elif end not in ".!?":
            truncated, fault = truncated + 1, TRUNCATED
        seen.add(line)
        kinds.append(fault + (INITIALS.find(role[0]) if role and role[0] in "sua" else 3))
    initials = [r[:1] for r in roles]
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    known = [t for t in turns if t is not None]
    gaps = known[-1] - known[0] + 1 - len(set(known)) if known else 0
    return bytes(kinds), [gaps, blank, duplicate, truncated, illegal]


def _repaired(roles: list[str], texts: list[str], kinds: bytes, vectors: bytes, state: int, last: bool) -> tuple:
    """Cost, audit and repaired turns of a chunk."""
    edits, new, cost = trace(kinds, vectors, state, last)
    at, turns, fresh = 0, [], iter(new)
    for found in edits:
        for edit in found:
            if edit == "I":
                turns.append({"role": next(fresh), "text": ""})
            elif edit != "D":
                turns.append({"role": next(fresh) or roles[at], "text": texts[at]})
        at += 1
    return cost, "".join(edits), turns


def _repair_whole(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for conv, chunk, turns, roles, texts in zip(*(c.to_pylist() for c in batch.columns)):
        kinds, counts = judge(turns, roles, texts)
        cost, audit, new = _repaired(roles, texts, kinds, fix_up(kinds, 0), 0, True)
        rows.append((conv, chunk, True, *counts, cost, audit, new))
    return _record_batch(rows)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    kinds = [pa.int64(), pa.int64(), pa.bool_(), *[pa.int64()] * len(COUNTS), pa.string(), turn]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["conv_id", "chunk", "whole", *COUNTS, "audit", "turns"])


def _speculate(batch: pa.RecordBatch) -> pa.RecordBatch:
    """First pass over the chunks of long conversations."""
    rows = []
    for turns, roles, texts, earlier in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
        kinds, counts = judge(turns, roles, texts, earlier)
        known = [t for t in turns if t is not None]
        rows.append((kinds, *speculate(kinds), counts, known[0] if known else None, known[-1] if known else None,
                     roles[0][:1], roles[-1][:1]))
    types = [*[pa.binary()] * 4, pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string(), pa.string()]
    names = ["kinds", "vectors", "heads", "ends", "counts", "low", "high", "initial", "final"]
    return pa.RecordBatch.from_arrays([*batch.columns[:5], *(pa.array(c, k) for c, k in zip(zip(*rows), types))],
                                      ["conv_id", "chunk", "turn", "role", "text", *names])


def _stitch(chunks: pa.Table) -> pa.Table:
    """What stands behind and in front of every chunk of one conversation: the
    cost vector, from the last chunk to the first, then the state, from the
    first to the last; and the gaps and illegal neighbours between chunks."""
    rows = sorted(chunks.to_pylist(), key=lambda r: r["chunk"])
    behind, out = 0, []
    for row in reversed(rows):
        row["behind"] = behind
        behind = row["heads"][behind]
    state, high, final = 0, None, None
    for row in rows:
        gaps = max(0, row["low"] - high - 1) if high is not None and row["low"] is not None else 0
        illegal = int(final is not None and final + row["initial"] not in LEGAL)
        out.append((row["chunk"], row["behind"], state, row is rows[-1], gaps, illegal))
        state = row["ends"][4 * row["behind"] + state]
        high, final = (high if row["high"] is None else row["high"]), row["final"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64()]
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), types)],
                                ["at", "behind", "state", "last", "more_gaps", "more_illegal"])


def _repair_part(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Last pass over the chunks of long conversations."""
    rows = []
    for r in batch.to_pylist():
        vectors = fix_up(r["kinds"], r["behind"], r["vectors"])
        cost, audit, turns = _repaired(r["role"], r["text"], r["kinds"], vectors, r["state"], r["last"])
        gaps, *others, illegal = r["counts"]
        rows.append((r["conv_id"], r["chunk"], False, gaps + r["more_gaps"], *others, illegal + r["more_illegal"],
                     cost, audit, turns))
    return _record_batch(rows)


def repair_conversations(spark: SparkSession, turns: DataFrame, chunk_bytes: int = SLICE_BYTES) -> DataFrame:
    """Give every conversation legal turns by the cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken in order of ``turn``, nulls first, then by the start of
    role and text. Null roles and texts count as empty, rows without ``conv_id`` are one
    conversation, and repeated rows are duplicates of each other.

    Returns one row for each chunk of a conversation, in order of ``chunk``:
    counts of faults, the cost, ``audit`` (initials of the edits) and ``turns``
    (the repaired ones). ``whole`` tells that it is the only one. An empty table
    gives an empty one.
    """
    ship_package(spark)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    # Whole texts would make the sampled range bounds large; the row number lets
    # many copies of one turn span several tasks.
    ties = {"a": F.substring("role", 1, 64), "b": F.substring("text", 1, 64), "c": F.xxhash64("role", "text"),
            "d": F.monotonically_increasing_id()}
    order = ["conv_id", "turn", *ties]
    rows = rows.withColumns(ties).repartitionByRange(*order).sortWithinPartitions(*order).drop(*ties)
    chunks = staged(spark, rows.mapInArrow(_chunks(chunk_bytes), CHUNK), "conversations")
    several = staged(spark, chunks.groupBy(F.col("conv_id").alias("c")).count().where("count > 1").select("c"), "conversations")
    is_long = chunks.conv_id.eqNullSafe(several.c)
    whole = per_batch(chunks.join(several, is_long, "left_anti"), _repair_whole, REPAIRED)

    parts = chunks.join(several, is_long, "left_semi")
    pair = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))
    lines = parts.select("conv_id", "chunk", F.explode(F.array_distinct(F.transform(F.arrays_zip("role", "text"), pair))).alias("key"))
    earliest = F.min("chunk").over(Window.partitionBy("conv_id", "key"))
    earlier = lines.withColumn("first", earliest).where("chunk > first").groupBy(F.col("chunk").alias("at")).agg(
        F.collect_list(F.unhex("key")).alias("earlier"))
    known = parts.join(earlier, F.col("chunk") == F.col("at"), "left").select(*parts.columns, "earlier")
    run = staged(spark, per_batch(
        known, _speculate, f"{CHUNK}, kinds binary, vectors binary, heads binary, ends binary, counts array<long>, "
                           "low long, high long, initial string, final string"), "conversations")
    small = run.select("conv_id", "chunk", "heads", "ends", "low", "high", "initial", "final")
    places = small.groupBy("conv_id").applyInArrow(
        _stitch, "at long, behind int, state int, last boolean, more_gaps long, more_illegal long")
    stitched = run.join(places, F.col("chunk") == F.col("at"))
    return whole.unionByName(per_batch(stitched, _repair_part, REPAIRED))


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of a task's sorted chunks, kept up while they pass."""
    conv, counts, audit, digest, empty = None, None, [], None, True
    names = ["conv_id", *COUNTS, "audit", "repaired_sha256"]
    close = lambda: pa.RecordBatch.from_arrays(
        [pa.array([x], t) for x, t in zip([conv, *counts, "".join(audit), digest.hexdigest()],
                                          [pa.int64()] * (1 + len(COUNTS)) + [pa.string()] * 2)], names)
    for batch in batches:
        for row in batch.to_pylist():
            if digest is None or row["conv_id"] != conv:
                if digest is not None:
                    yield close()
                conv, counts, audit, digest, empty = row["conv_id"], [0] * len(COUNTS), [], hashlib.sha256(), True
            counts = [a + row[c] for a, c in zip(counts, COUNTS)]
            audit.append(row["audit"])
            if row["n"]:
                digest.update((row["lines"] if empty else f"\n{row['lines']}").encode("utf-8", "surrogatepass"))
                empty = False
    if digest is not None:
        yield close()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its counts, cost, whole audit, and the SHA-256 of
    its repaired turns as lines of ``role:text``.

    That checksum is taken in order, so the chunks of a long conversation pass
    one task, one after the other; only its audit is kept there.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    short = repaired.where("whole").select("conv_id", *COUNTS, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
    long = repaired.where("not whole").select("conv_id", "chunk", *COUNTS, "audit", F.size("turns").alias("n"), lines.alias("lines"))
    ordered = long.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    return short.unionByName(ordered.mapInArrow(_sum_up, REPORT))
