import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelab.llm import encoding
from pricelab.llm.encoding import TextEncoder, encoder, tokenizer_file
from pricelab.llm.packing import binary_lengths, token_pieces
from pricelab.llm.token_files import read_tokens, with_checksums, write_tokens

TEXTS = ["It's the first text, with words.", None, "", "  two  spaces \n\n and\ttabs ", "größe ΣΑΣ é ́x 東京 👩‍👩‍👧", "a " * 3000,
         "<|endoftext|> stays text", "x  y", "same words", "same words", "naïve,café;", "end "]
SCHEMA = "doc_id long, text string, tokens string"


def plain_ids(name, end):
    t = Tokenizer.from_file(tokenizer_file(name))
    return [(t.encode(x, add_special_tokens=False).ids if x else []) + [end] for x in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_as_in_the_whole_text(name):
    got = encoder(tokenizer_file(name)).encode(TEXTS)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [ids[:-1] for ids in plain_ids(name, 0)]


@pytest.mark.parametrize("name, by_line", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_new_words_of_byte_vocabularies_go_to_the_library_as_lines(name, by_line, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_CACHED", 500)  # words are forgotten on the way
    rng = random.Random(5)
    texts = ["".join(rng.choice("aeinst  \n\r\té'1.,") for _ in range(rng.randint(0, 80))) for _ in range(600)]
    found = TextEncoder(tokenizer_file(name))
    assert found.by_line == by_line
    library = Tokenizer.from_file(tokenizer_file(name))
    got = [np.frombuffer(ids, "<u4").tolist() for i in range(0, 600, 50) for ids in found.encode(texts[i:i + 50])]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip_and_prune(spark, tmp_path):
    rows = [(100 - i, t, "x") for i, t in enumerate(TEXTS)]
    path = str(tmp_path / "tokens")
    write_tokens(spark.createDataFrame(rows, SCHEMA), path, tokenizer_file("byte_bpe_50k.json"))
    wanted, start = [], 0
    for (doc, _, _), ids in sorted(zip(rows, plain_ids("byte_bpe_50k.json", 0)), key=lambda x: x[0][0]):
        wanted.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    stored = read_tokens(spark, path)
    assert sorted(map(tuple, with_checksums(stored).collect())) == wanted
    plan = stored.where("doc_id = 95")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,95)" in plan


def test_sequences_hold_every_id_once(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 2, longest=1024).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, ids in enumerate(plain_ids("word_bpe_49k.json", 2)):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert all(p.length & (p.length - 1) == 0 and len(p.ids) == 4 * p.length and p.doc_tokens == len(ids) for p in own)
    assert token_pieces(docs.limit(0), tokenizer_file("word_bpe_49k.json"), 2).count() == 0


def test_binary_lengths():
    assert binary_lengths(10_000) == [4096, 4096, 1024, 512, 256, 16]
    assert binary_lengths(4096) == [4096] and binary_lengths(1) == [1]
