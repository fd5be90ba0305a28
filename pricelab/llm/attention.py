"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every
passage is encoded, a gated attention network weighs the encodings, and the
weighted sum is scored. The attention learns from the document labels which
passages decide, so a long clean text with one spoilt passage can be told
from a clean one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.common import id_and_text, with_text_column
from pricelab.sources.tables import read_table

PASSAGE_BYTES = 512
# Kinds of bytes: space, line break, lower case, capitals, digits, each ASCII
# punctuation mark by itself, and bytes of longer UTF-8 characters.
_KIND = np.full(256, 5, np.int64)
_KIND[[9, 11, 12, 13, 32]], _KIND[10] = 0, 1
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 2, 3, 4
for _i, _c in enumerate(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"):
    _KIND[_c] = 6 + _i
KINDS = 38
FEATURES = 6 * KINDS + KINDS + 1


def passages(text: str | None) -> np.ndarray:
    """One row of features per passage of the whole text, at least one row.

    A passage is ``PASSAGE_BYTES`` of UTF-8. Its features are the shares of
    byte kinds, of kind pairs (the first of each pair in six groups), and of
    its words that occurred in the text before, all as square roots.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    n = max(1, -(-len(raw) // PASSAGE_BYTES))
    if not len(raw):
        return np.zeros((1, FEATURES), np.float32)
    kind, place = _KIND[raw], np.arange(len(raw)) // PASSAGE_BYTES
    single = np.bincount(place * KINDS + kind, minlength=n * KINDS).reshape(n, KINDS)
    pair = np.minimum(kind[:-1], 5) * KINDS + kind[1:]
    double = np.bincount(place[1:] * 6 * KINDS + pair, minlength=n * 6 * KINDS).reshape(n, 6 * KINDS)
    starts = np.flatnonzero((kind > 1) & np.concatenate(([True], kind[:-1] <= 1)))
    old = np.ones(len(starts), bool)
    if len(starts):
        words = np.fromiter(map(hash, raw.tobytes().split()), np.int64)[:len(starts)]
        old[np.unique(words, return_index=True)[1]] = False
    at = place[starts]
    again = np.bincount(at[old], minlength=n) / np.maximum(np.bincount(at, minlength=n), 1)
    size = np.bincount(place, minlength=n)[:, None]
    return np.sqrt(np.concatenate([single / size, double / size, again[:, None]], axis=1)).astype(np.float32)


@dataclass
class Model:
    """Encoder ``w, b``; attention ``v, u, a``; scorer ``c, d``."""

    w: np.ndarray
    b: np.ndarray
    v: np.ndarray
    u: np.ndarray
    a: np.ndarray
    c: np.ndarray
    d: np.ndarray

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        """Scores of bags whose passages start at rows ``first`` of ``x``."""
        h = np.tanh(x @ self.w + self.b)
        t, g = np.tanh(h @ self.v), 1 / (1 + np.exp(-(h @ self.u)))
        s = (t * g) @ self.a
        size = np.diff(np.append(first, len(x)))
        e = np.exp(s - np.repeat(np.maximum.reduceat(s, first), size))
        weight = e / np.repeat(np.add.reduceat(e, first), size)
        z = np.add.reduceat(h * weight[:, None], first)
        score = 1 / (1 + np.exp(-np.clip(z @ self.c + self.d, -30, 30)))
        return score, h, t, g, weight, z, size

    def score(self, text: str | None) -> float:
        return float(self.forward(passages(text), np.zeros(1, np.int64))[0][0])


def fit(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 24, gate: int = 12, epochs: int = 40,
        batch: int = 64, rate: float = 0.01, decay: float = 1e-5, seed: int = 7) -> Model:
    """Fit all parts together by log loss with Adam steps."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    m = Model(draw(FEATURES, hidden) * 3, np.zeros(hidden, np.float32), draw(hidden, gate), draw(hidden, gate),
              draw(gate), draw(hidden), np.zeros(1, np.float32))
    names = list(m.__dataclass_fields__)
    first, second = ({n: np.zeros_like(getattr(m, n)) for n in names} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        pace = rate * (1 - epoch / epochs)
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            x = np.concatenate([bags[i] for i in some])
            begin = np.cumsum([0, *(len(bags[i]) for i in some[:-1])])
            score, h, t, g, weight, z, size = m.forward(x, begin)
            off = ((score - labels[some]) / len(some)).astype(np.float32)
            dz = np.repeat(off[:, None] * m.c, size, axis=0)
            pull = (dz * h).sum(axis=1)
            ds = weight * (pull - np.repeat(np.add.reduceat(weight * pull, begin), size))
            dt, dg = ds[:, None] * m.a * g * (1 - t * t), ds[:, None] * m.a * t * g * (1 - g)
            dh = (dz * weight[:, None] + dt @ m.v.T + dg @ m.u.T) * (1 - h * h)
            slopes = {"w": x.T @ dh, "b": dh.sum(0), "v": h.T @ dt, "u": h.T @ dg, "a": (t * g).T @ ds,
                      "c": z.T @ off, "d": off.sum(keepdims=True)}
            step += 1
            for n in names:
                slope = slopes[n] + decay * getattr(m, n)
                first[n] = 0.9 * first[n] + 0.1 * slope
                second[n] = 0.999 * second[n] + 0.001 * slope * slope
                move = first[n] / (1 - 0.9**step) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
                setattr(m, n, (getattr(m, n) - pace * move).astype(np.float32))
    return m


def held_out(doc_id: Column) -> Column:
    """Every third document by the CRC-32 of its id; these never serve for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_documents: int, max_passages: int) -> DataFrame:
    """Documents to fit on, at most ``max_documents``: ``doc_id``, ``label`` and
    ``bag``, the features of at most ``max_passages`` passages from all over
    the text.

    Takes labelled documents outside the held-out third in the order of a hash
    of their id, so the choice is the same on every run. The ids are few, and
    so may be broadcast to the scan of the texts.
    """
    chosen = (labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels["quality"].cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_documents))

    def bags(texts: list[str]) -> list[bytes]:
        found = map(passages, texts)
        return [x[np.linspace(0, len(x) - 1, min(len(x), max_passages)).astype(int)].tobytes() for x in found]

    rows, bag = with_text_column(docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"), "text", "bag",
                                 bags, "binary")
    return rows.select("doc_id", "label", bag)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_documents: int = 4000, max_passages: int = 40, **options) -> Model:
    """Fit on a bounded sample of the labelled documents.

    Without any labelled document the model scores every text one half.
    """
    sample = labelled_sample(id_and_text(docs, id_col, text_col), labels, max_documents, max_passages)
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id, r.label, r.bag))
    if not rows:
        shapes = [(FEATURES, 1), (1,), (1, 1), (1, 1), (1,), (1,), (1,)]
        return Model(*(np.zeros(s, np.float32) for s in shapes))
    bags = [np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(bags, np.array([r.label for r in rows], np.float32), **options)


def quality_scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every input row. Null texts count
    as empty, and an empty text is one passage without content."""
    found, score = with_text_column(id_and_text(docs, id_col, text_col), "text", "score",
                                    lambda texts: [model.score(t) for t in texts], "double")
    return found.select("doc_id", score)


def above_quality(docs: DataFrame, model: Model, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with their columns."""
    found, score = with_text_column(docs, text_col, "score", lambda texts: [model.score(t) for t in texts], "double")
    return found.where(F.col(score) >= least).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every stored document, learned from the stored labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality_scores(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
