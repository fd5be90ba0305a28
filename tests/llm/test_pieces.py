import os
import random

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pricelab.llm.pieces import NEVER, SPACE, PieceEncoder, WordCutter, decode, document_pieces, encode, piece_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def merged(text, ranks):
    """Pieces of a whole text, by merging the leftmost pair of the lowest rank until none is left."""
    parts = list(text)
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == NEVER:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def test_ids_are_those_of_the_library(spark, small_dir):
    odd = ["the", "internationalisation " * 3, "internationalisation" * 9, "if x:\n        return  y\n" + " " * 60 + "z",
           "東京都は日本の首都であり世界最大の都市の一つである。" * 4, "größe 👩‍👩‍👧 ok", "aaaaaaa", "y" * 500, " ", "", "\x00\t\r\n",
           "https://site.org/" + "some-long-path/" * 12, "first\nsecond\n" * 9]
    stored = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = stored.unionByName(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(odd)], stored.schema))
    texts = {r.doc_id: r.text for r in docs.collect()}
    library = SentencePieceProcessor(model_file=MODEL)
    found = {r.doc_id: r.ids for r in encode(spark, docs, piece_table(spark, MODEL)).collect()}
    assert found.keys() == texts.keys()
    assert [i for i, t in texts.items() if found[i] != library.encode(t)] == []


def test_long_words_are_cut_at_ends_of_pieces():
    texts = ["internationalisation" * 9, "https://site.org/" + "some-long-path/" * 12, "first\nsecond\nthird" * 5, "a b" * 30, " "]
    model = SentencePieceProcessor(model_file=MODEL)
    given = {model.id_to_piece(i): -model.get_score(i) for i in range(259, model.get_piece_size())}
    # A made-up piece with a space inside.
    for ranks in (given, given | {f"a{SPACE}": 1.0}):
        cut = WordCutter(ranks)
        for text in texts:
            text = SPACE + text.replace(" ", SPACE)
            words = cut(text)
            assert "".join(words) == text
            assert [part for w in words for part in merged(w, ranks)] == merged(text, ranks)


def test_made_up_words_have_the_ids_of_the_library(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice("  aeinrst.,é東▁👩") for _ in range(rng.randint(0, 60))) for _ in range(5000)]
    library = SentencePieceProcessor(model_file=MODEL)
    encoder = PieceEncoder(piece_table(spark, MODEL).collect())
    assert [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode(texts)] == library.encode(texts)


def test_any_order_of_merges():
    """Made-up pieces, some of which are merged before their parts."""
    rng = random.Random(3)
    texts = ["".join(rng.choice("aab c") for _ in range(rng.randint(1, 70))) for _ in range(300)]
    for _ in range(10):
        longer = {"".join(rng.choice("abc") for _ in range(rng.randint(2, 4))) for _ in range(12)}
        ranks = dict(zip([*sorted(longer), f"{SPACE}a", "a", "b", "c", SPACE], rng.sample(range(99), len(longer) + 5)))
        names = {i: p for i, p in enumerate(ranks, 256)}
        encoder = PieceEncoder([Row(piece=None, id=b, rank=None, bytes=f"{b:02X}") for b in range(256)]
                               + [Row(piece=p, id=i, rank=float(ranks[p]), bytes="") for i, p in names.items()])
        found = [[names[i] for i in np.frombuffer(ids, "<i4").tolist()] for ids in encoder.encode(texts)]
        assert found == [merged(f" {t}".replace(" ", SPACE), ranks) for t in texts]


def test_no_row_is_shuffled(spark):
    pieces = piece_table(spark, MODEL)
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    plan = decode(encode(spark, docs, pieces), pieces)._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_round_trip(spark):
    texts = ["The quick  brown\tfox.\nJumps ", " leading", "größe 東京 👩‍👩‍👧 ok", "y" * 500, None, "", " ", "same", "same", "é"]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    pieces = piece_table(spark, MODEL)
    encoded = encode(spark, docs, pieces)
    assert {r.doc_id: r.text for r in decode(encoded, pieces).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode(spark, docs.limit(0), pieces).count() == 0


def test_stored_documents_come_back_from_their_ids(spark, tmp_path):
    texts = ["def f():\n        return  1\n", "東京都" * 30, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_pieces(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert all(bool(r.ids) == bool(r.text) for r in rows)
