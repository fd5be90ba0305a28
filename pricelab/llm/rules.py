"""Rule-based document quality with a ledger of failed rules.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy (a named set of rules) is a bit mask
over stored rows: changing the policy, comparing two versions or asking what
one rule costs never reads a text again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.common import id_and_text, with_text_column, words_of
from pricelab.sources.tables import read_table

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
            "n_repeat_words long, n_letters long, n_capitals long")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    one = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for j in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + one[j:n + j]
    _, back, count = np.unique(key, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(count[back] > 1)
    edges[again] += 1
    edges[again + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> dict[str, int]:
    """The figures the rules judge; all zero for a null or empty text."""
    text = text or ""
    words = words_of(text)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    capitals = int(np.count_nonzero((raw >= 65) & (raw <= 90)))
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "n_letters": capitals + int(np.count_nonzero((raw >= 97) & (raw <= 122))),
        "n_capitals": capitals,
    }


def rules(m: Column) -> dict[str, Column]:
    """Rule name to its failure condition over the measurements ``m``. A rule's
    place in this order is its bit, so new rules go to the end."""
    return {
        "few_words": m.n_words < 20,
        "repeated_words": 100 * m.n_repeat_words > 30 * m.n_words,
        "symbols": 10 * m.n_symbols > m.n_words,
        "repeated_lines": 2 * m.n_dup_lines > m.n_lines,
        "capitals": 2 * m.n_capitals > m.n_letters,
        "word_length": (m.word_chars < 2 * m.n_words) | (m.word_chars > 25 * m.n_words),
    }


BASE = ("few_words", "repeated_words")
POLICIES = {
    "v1": BASE,
    "v2": (*BASE, "symbols", "repeated_lines", "capitals", "word_length"),
}
CURRENT = "v2"


def mask_of(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = list(rules(F.col("m")))
    return sum(1 << order.index(name) for name in names)


def failed_bits(m: Column) -> Column:
    """Bits of all failed rules, as a long."""
    bits = F.lit(0).cast("long")
    for i, failed in enumerate(rules(m).values()):
        bits = bits + F.when(failed, F.lit(1 << i)).otherwise(F.lit(0))
    return bits


def passes(failed: Column, policy: str = CURRENT) -> Column:
    """Whether no rule of the policy failed."""
    return failed.bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for every input row: ``doc_id``, the measurements and ``failed``.

    Null texts count as empty; null ids and repeated rows are kept.
    """
    found, m = with_text_column(id_and_text(docs, id_col, text_col), "text", "m",
                                lambda texts: [measure(t) for t in texts], MEASURES)
    return found.select("doc_id", f"{m}.*", failed_bits(F.col(m)).alias("failed"))


def ablation(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and documents
    that only this rule rejects, which would return without it. Counted over
    the distinct bit patterns, of which there are few whatever the corpus."""
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[policy]))).alias("bits")).count()
    named = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask_of((n,))).cast("long").alias("bit"))
                                for n in POLICIES[policy]])).alias("r")
    has, alone = F.col("bits").bitwiseAND(F.col("r.bit")) > 0, F.col("bits") == F.col("r.bit")
    return patterns.select("bits", "count", named).groupBy("r.rule").agg(
        F.sum(F.when(has, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(alone, F.col("count")).otherwise(0)).alias("n_only"))


def without_failing(docs: DataFrame, text_col: str = "text", policy: str = CURRENT) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their columns."""
    found, m = with_text_column(docs, text_col, "m", lambda texts: [measure(t) for t in texts], MEASURES)
    return found.where(passes(failed_bits(F.col(m)), policy)).select(*docs.columns)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, base rules and verdict of every stored document."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed").bitwiseAND(F.lit(mask_of(BASE))) > 0).alias("base_failed"),
        passes(F.col("failed")).alias("kept"), "failed")
