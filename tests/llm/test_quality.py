import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from pricelab.llm.attention import above_quality, document_quality, fit_quality, quality_scores
from pricelab.llm.rules import POLICIES, ablation, rule_ledger, without_failing
from pricelab.sources.tables import read_table

SCHEMA = "doc_id long, text string, failed string, score string, m string"
PROSE = " ".join(f"word{i} goes here" for i in range(40))
TEXTS = [PROSE, None, "", "few words", "a b c d e f g h " * 5, PROSE + " # * $ %" * 9, "line one x\n" * 3 + PROSE, PROSE.upper(),
         "é" * 5000 + " " + PROSE, " \n\t\n ", "x" * 30 + "\n" + PROSE + "\nx\n x\nx"]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if grams[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_measures_match_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(TEXTS)], SCHEMA)
    ledger = rule_ledger(docs)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(TEXTS)}
    assert {r.doc_id for r in without_failing(docs).collect()} == {0, 6, 10}
    assert without_failing(docs).columns == docs.columns
    effect = {r.rule: (r.n_failed, r.n_only) for r in ablation(ledger).collect()}
    assert set(effect) == set(POLICIES["v2"]) and effect["capitals"] == (1, 1)


def test_held_out_accuracy(spark, sf_dir):
    scores = document_quality(spark, sf_dir).collect()
    labels = {r.doc_id: r.quality for r in read_table(spark, sf_dir, "labels").collect()}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scores)
    judged = [r.predicted == labels[r.doc_id] for r in scores if r.held_out and r.doc_id in labels]
    assert len(judged) > 100 and sum(judged) / len(judged) > 0.95


def test_learns_from_long_documents(spark):
    # Made-up texts of 30,000 bytes; the bad ones are full of symbols in one half.
    good = [f"Line {i} tells of river and hill. " * 900 for i in range(40)]
    bad = [g[:15_000] + "# $$ || %% @@ 99 " * 900 for g in good]
    rows = [(i, t, "x", "x", "x") for i, t in enumerate([*good, *bad])]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < len(good))) for i, *_ in rows], "doc_id long, quality int")
    scores = quality_scores(docs, fit_quality(docs, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id < len(good)) for r in scores)


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(TEXTS)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality(docs, none)
    assert [r.score for r in quality_scores(docs, model).collect()] == [0.5] * len(TEXTS)
    assert above_quality(docs, model).columns == docs.columns
    assert quality_scores(docs.where(F.lit(False)), model).count() == 0
