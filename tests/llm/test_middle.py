import hashlib
import re

import numpy as np
import pytest

from pricelab.llm.middle import SkipList, document_middles, fill_in_middle, restored_text, unit_widths

TEXTS = [None, "", "x", "two words", "größe 東京 👩‍👩‍👧\n\n", "has <S> inside", "ends with <", "P><S", "same", "same", "long text " * 200_000]


@pytest.mark.parametrize("n", [0, 1, 15, 16, 17, 256, 5000])
def test_ranks_are_the_sums_of_the_widths_before_them(n):
    widths = np.random.default_rng(n).integers(1, 50, n)
    units, ends = SkipList(widths), np.concatenate(([0], np.cumsum(widths)))
    assert [units.place(rank) for rank in range(n + 1)] == ends.tolist()


def test_units_cover_the_text():
    text = "  one two,\nthree "
    assert unit_widths(text, re.compile(r"\S+")).tolist() == [6, 5, 6]
    assert unit_widths("   ", re.compile(r"\S+")).tolist() == [3]
    assert unit_widths(text, None).sum() == len(text)


@pytest.mark.parametrize("unit", [None, r"\S+"])
def test_middles_move_and_come_back(spark, unit):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(300)] + [(7, TEXTS[7], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = fill_in_middle(docs, unit=unit).withColumn("text", restored_text()).collect()
    assert len(got) == len(rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    wanted = {i: t or "" for i, t, _ in rows}
    for r in got:
        text = wanted[r.doc_id]
        assert r.text == text
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
        elif unit is None:
            digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
            a, b = sorted(int(digest[i:i + 8], 16) % (len(text) + 1) for i in (0, 8))
            parts = {"<P>": text[:a], "<S>": text[b:], "<M>": text[a:b]}
            order = ("<P>", "<S>", "<M>") if r.form == "psm" else ("<S>", "<P>", "<M>")
            assert (r.n, r.prefix_chars, r.middle_chars) == (len(text), a, b - a)
            assert r.output == "".join(m + parts[m] for m in order)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_marks_that_could_run_into_each_other_are_refused(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    for marks in (("<P>", "<P>", "<M>"), ("aa", "b", "c"), ("", "b", "c"), ("<a", "b<", "c")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, marks=marks)


def test_stored_documents_come_back(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) s")
    got = document_middles(spark, small_dir)
    assert got.join(docs, "doc_id").where("s = restored_sha256").count() == docs.count() == got.count()
