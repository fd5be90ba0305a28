import hashlib
import random
from collections import Counter

import pytest

from pricelab.llm.phrases import without_repeats


def plain_cut(texts, length):
    """Every byte covered by a string that starts at two places, by counting all strings."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(r), sum(gone), spans, bytes(b for b, g in zip(r, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [64, 150, 400])
def test_matches_counting_all_strings(spark, length):
    rng = random.Random(length)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, other = prose(200), prose(120)
    texts = [prose(300), passage, prose(50) + passage + prose(60), prose(9) + " " + passage, passage[:length], passage[5:length + 4],
             other, other[:300] + "x" + other[301:], other, "a" * 1500, "ab" * 900, "xyz " * 40, None, "", "short", prose(400) + other[37:500]]
    texts += [prose(20) + passage[100:100 + length + i] + prose(20) for i in range(-2, 4)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, n long")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(spark, docs, length).collect()}
    assert got == dict(enumerate(plain_cut(texts, length)))


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(10))
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[:-1]), (2, "alone"), (2, None)], schema)
    got = sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(spark, docs).collect())
    assert got == [(0, len(text) - 1), (1, len(text)), (1, len(text)), (2, 0), (2, 0)]
    assert without_repeats(spark, spark.createDataFrame([], schema)).count() == 0
