import random

import numpy as np
from tokenizers import Tokenizer

from pricelab.llm.encoding import RARE, WORD, tokenizer_file
from pricelab.llm.merges import decode_ids, document_merges, encode_texts, merges

NAME = "byte_bpe_50k.json"
TEXTS = [None, "", "a", "It's the first text, with words.", "  two  spaces \n\n and\ttabs ", "größe ΣΑΣ é ́x 東京 👩‍👩‍👧 ՘y",
         "a" * 3000, "abcdefghij" * 400, " " * 500 + "x", "<|endoftext|>ends <|endoftext|><|endoftext|>", "same words", "same words",
         "\x00\x01\u0085 controls", "words " * 300_000]
SCHEMA = "doc_id long, text string, ids string"


def library(text):
    t = Tokenizer.from_file(tokenizer_file(NAME))
    ids = t.encode(text or "", add_special_tokens=False).ids
    return ids, t.decode(ids, skip_special_tokens=False)


def test_ids_and_texts_are_the_librarys(spark):
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)
    path = tokenizer_file(NAME)
    got = {r.doc_id or 0: (r.ids, r.text) for r in decode_ids(encode_texts(docs, path), path).collect()}
    assert got == {i: library(t) for i, t in enumerate(TEXTS)}
    assert encode_texts(docs.limit(0), path).count() == 0


def test_common_characters_are_cut_as_by_the_library():
    cut = merges(tokenizer_file(NAME)).cutter.pre_tokenize_str
    common = [c for c in map(chr, range(0x3000)) if not RARE.match(c)]
    assert len(common) > 600
    for text in ("".join(f"a{c}1{c}!{c} {c}a  {c}" for c in common[i:i + 50]) for i in range(0, len(common), 50)):
        assert [m.span() for m in WORD.finditer(text)] == [span for _, span in cut(text)]


def test_trees_in_step_and_alone_agree_with_plain_merging():
    found = merges(tokenizer_file(NAME))
    rng = random.Random(5)

    def plain(word):
        ids = [int(found.units[b]) for b in word]
        while True:
            ranks = [found.rank_of.get(a * found.size + b, 1 << 40) for a, b in zip(ids, ids[1:])]
            if not ranks or min(ranks) == 1 << 40:
                return ids
            at = ranks.index(min(ranks))
            ids[at:at + 2] = [int(found.merged[ranks[at]])]

    words = [bytes(rng.choices(b"aeinrst ", k=rng.randint(9, 16))) for _ in range(500)]
    in_step = found.merge_in_step(words, 16)
    for word, ids in zip(words, in_step):
        assert ids == found.merge_one(word)
        assert np.frombuffer(ids, "<u4").tolist() == plain(word)


def test_stored_documents_come_back(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) s")
    got = document_merges(spark, small_dir)
    assert got.join(docs, "doc_id").where("s = decoded_sha256").count() == docs.count() == got.count()
