import random
import re

import pytest

from pricelab.llm.windows import without_later_copies


def plain_cut(rows, length):
    """Remove windows whose words start in a document of smaller id, by listing all windows."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][p:p + length]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - length + 1):
            if first[tuple(w[p:p + length])] < i:
                gone.update(range(p, p + length))
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return out


@pytest.mark.parametrize("length", [4, 13, 20])
def test_matches_listing_all_windows(spark, length):
    rng = random.Random(length)
    prose = lambda n: " ".join(f"{rng.choice('abcdeé')}{rng.randint(0, 60)}" for _ in range(n))
    passage = prose(60)
    texts = [prose(100), prose(20) + " " + passage + " " + prose(9), passage, passage + "\n\t" + passage, None, "", "a b c",
             passage.replace(" ", "\n", 7), "x " * 80, "x " * 30 + prose(5), passage.upper(), prose(30) + " " + passage[40:]]
    texts += [prose(6) + " " + " ".join(passage.split()[7:7 + length + i]) + " " + prose(6) for i in range(-2, 3)]
    rows = [(97 * i % 31, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", 2) for i, t in rows], "doc_id long, text string, spans string, h int")
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in without_later_copies(spark, docs, length).collect()}
    assert got == plain_cut(rows, length)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text, schema = " ".join(f"w{i}" for i in range(20)), "doc_id long, text string"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (4, text + " end")], schema)
    got = sorted((r.doc_id or 9, r.n_removed) for r in without_later_copies(spark, docs).collect())
    assert got == [(3, 0), (3, 0), (4, 20), (9, 20)]
    assert without_later_copies(spark, spark.createDataFrame([], schema)).count() == 0


def test_single_windows_are_not_shuffled_to_their_first_copies(spark):
    rows = [(i, " ".join(f"w{(i % 3) * 7 + k}" for k in range(40))) for i in range(9)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        cut = without_later_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"))
        plan = cut._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = set(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))
    assert shuffled == {"doc_id", "seen", "s"}
