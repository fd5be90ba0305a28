"""Fingerprints and spans of slices of a text, in bytes or words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.common import per_batch

_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_BYTE = np.random.default_rng(3).integers(0, 1 << 64, 256, dtype=np.uint64)
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


class Prints:
    """Fingerprints of any slice of a sequence of random 64-bit units, from
    prefix sums of a polynomial."""

    def __init__(self, units: np.ndarray):
        self.n = len(units)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(units * _powers(self.n + 1)[0][:self.n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Of the slices from ``start`` to ``end``, their length included."""
        return self._mixed((self.sums[end] - self.sums[start]) * _POWERS[1][start], (end - start).astype(np.uint64))

    def every(self, width: int) -> np.ndarray:
        """Of all slices of ``width`` units, one for each start."""
        value = self.sums[width:] - self.sums[:-width]
        value *= _POWERS[1][:len(value)]
        return self._mixed(value, np.uint64(width))

    @staticmethod
    def _mixed(value: np.ndarray, length: np.ndarray | np.uint64) -> np.ndarray:
        value += length
        value ^= value >> np.uint64(32)
        value *= _MIX
        value ^= value >> np.uint64(29)
        return value.view(np.int64)


def byte_prints(text: str) -> Prints:
    """Fingerprints over the UTF-8 bytes of a text."""
    return Prints(_BYTE[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)])


def word_prints(text: str) -> Prints:
    """Fingerprints over the words of a text, as ``words_of`` cuts them."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    gap = np.concatenate(([True], _GAP[raw], [True]))
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    return Prints(Prints(_BYTE[raw]).of(edge[::2], edge[1::2]).view(np.uint64))


def least_in_reach(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - width + size], values[width - size:])


def covered(spans: list[dict] | None, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by slices of ``length`` that start in the spans."""
    if not spans:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = np.array(sorted((s["first"], s["last"] + length) for s in spans))
    ends = np.maximum.accumulate(pairs[:, 1])
    new = np.concatenate(([True], pairs[1:, 0] > ends[:-1]))
    return pairs[new, 0], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def merged_spans(starts: DataFrame) -> DataFrame:
    """``doc_id``, ``h`` and ``spans`` of rows with a ``first`` and ``last`` start.

    Rows of a document that follow each other and touch become one before they
    are shuffled.
    """

    def merge(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, h = batch.column(0), batch.column(1)
        first, last = (batch.column(i).to_numpy().astype(np.int64) for i in (2, 3))
        keys = np.stack([doc.fill_null(0).to_numpy(), doc.is_null().to_numpy(zero_copy_only=False), h.to_numpy()])
        group = np.concatenate(([0], (keys[:, 1:] != keys[:, :-1]).any(axis=0).cumsum())) << 32
        order = np.argsort(group + first, kind="stable")
        start, reach = (group + first)[order], np.maximum.accumulate((group + last)[order])
        new = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1] + 1)))
        row, end = pa.array(order[new]), reach[np.append(new[1:], len(reach)) - 1]
        return pa.RecordBatch.from_arrays(
            [doc.take(row), h.take(row), pa.array(first[order[new]].astype(np.int32)),
             pa.array((end & 0xFFFFFFFF).astype(np.int32))], ["doc_id", "h", "first", "last"])

    merged = per_batch(starts.select("doc_id", "h", "first", "last"), merge, "doc_id long, h int, first int, last int")
    return merged.groupBy("doc_id", "h").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
