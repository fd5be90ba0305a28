"""Fill-in-the-middle documents, cut at ranks found in an indexable skip list.

A language model learns to fill gaps from documents whose middle part was moved
to the end. Where a document is cut is drawn as ranks of units: code points, or
words, lines or whatever a pattern finds. A text's units lie in the lowest lane
of a skip list. Every node of a lane above spans several nodes below it and
carries their width in units and in code points, so adding up widths on the way
down leads to the exact place of a rank.
"""

from __future__ import annotations

import hashlib
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.common import id_and_text, per_batch
from pricelab.sources.tables import read_table

MARKS = ("<P>", "<S>", "<M>")  # in front of the prefix, the suffix and the middle
SPAN = 16  # nodes that one node of the lane above spans


class SkipList:
    """The units of a text, by their width in code points."""

    def __init__(self, widths: np.ndarray):
        units = np.ones(len(widths), np.uint8)
        self.n = len(widths)
        self.lanes = [(units, widths)]
        while len(units) > SPAN:
            first = np.arange(0, len(units), SPAN)
            units, widths = (np.add.reduceat(w, first, dtype=np.int64) for w in (units, widths))
            self.lanes.append((units, widths))

    def place(self, rank: int) -> int:
        """Code points in front of the unit of this rank, counted from 0."""
        at = points = 0
        for lane, (units, widths) in enumerate(reversed(self.lanes)):
            at *= SPAN if lane else 1
            while at < len(units) and units[at] <= rank:
                rank -= int(units[at])
                points += int(widths[at])
                at += 1
        return points


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit. A unit reaches from one match of the pattern to
    the next, the first from the start of the text; without a pattern every
    code point is a unit."""
    if unit is None or not text:
        return np.ones(len(text), np.uint8)
    starts = [m.start() for m in unit.finditer(text)]
    return np.diff([0, *starts[1:], len(text)])


def _check_marks(marks: tuple[str, str, str]) -> None:
    """Marks can be told from any text around them if none of their first
    characters occurs further on in one of them."""
    if len(set(marks)) < 3 or not all(marks) or any(m[0] in other[1:] for m in marks for other in marks):
        raise ValueError("marks must differ, and none may hold the first character of another further on")


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, percent_suffix_first: int = 20,
                   unit: str | None = None, marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Move the middle of documents to their end.

    Returns for every input row ``doc_id``, ``n`` (its units), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``. Of all documents,
    ``percent`` in a hundred are changed; of these, ``percent_suffix_first``
    start with the suffix (``spm``), the others with the prefix (``psm``). The
    rest is ``plain`` with null lengths, as are empty and null texts and those
    that hold a mark. Cuts depend on the seed and the id alone: repeated rows
    are cut alike, and rows without id as if it were empty text. An empty table
    gives an empty one. ``unit`` is a regular expression.
    """
    _check_marks(marks)
    before_prefix, before_suffix, before_middle = marks
    pattern = re.compile(unit) if unit else None

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            h = struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()[:16])
            units = SkipList(unit_widths(text, pattern))
            if not text or any(m in text for m in marks) or h[2] % 100 >= percent:
                rows.append((doc, units.n, "plain", None, None, text))
                continue
            a, b = (units.place(rank) for rank in sorted(x % (units.n + 1) for x in h[:2]))
            prefix, middle, suffix = text[:a], text[a:b], text[b:]
            if h[3] % 100 < percent_suffix_first:
                form, output = "spm", (before_suffix, suffix, before_prefix, prefix, before_middle, middle)
            else:
                form, output = "psm", (before_prefix, prefix, before_suffix, suffix, before_middle, middle)
            rows.append((doc, units.n, form, a, b - a, "".join(output)))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return per_batch(id_and_text(docs, id_col, text_col), make,
                     "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(marks: tuple[str, str, str] = MARKS) -> F.Column:
    """The text before its middle was moved, from the columns ``output`` and ``form``."""
    part = F.split("output", "|".join(f"\\Q{m}\\E" for m in marks), -1)
    return (F.when(F.col("form") == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col("form") == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col("output")))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the middle of the stored documents, rebuild their texts, and sum up both."""
    moved = fill_in_middle(read_table(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text(), 256).alias("restored_sha256"))
