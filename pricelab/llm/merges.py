"""Byte-pair encoding and decoding with segment trees.

A word starts as its bytes. The leaves of a segment tree hold the rank of each
pair of neighbouring tokens, and every node holds the least of its children, so
the root names the leftmost pair of lowest rank. That pair is merged, the three
leaves it touches are updated up to the root, and this repeats until the root
says that no pair can be merged.

The trees of many words are rows of one NumPy array and merge in step. Each
worker process keeps the ids of words it has met.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelab.llm.common import id_and_text, per_batch
from pricelab.llm.encoding import MAX_CACHED, RARE, WORD, tokenizer_file
from pricelab.sources.tables import read_table

MAX_LEAVES = 128  # words with more bytes are merged one by one
NONE = (1 << 62) - 1


def byte_alphabet() -> str:
    """The character that stands for each byte in a byte-level vocabulary:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


class Merges:
    """Merge ranks and tokens of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, odd = stored["model"], {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        cut = stored["pre_tokenizer"] or {}
        if model["type"] != "BPE" or stored["normalizer"] or any(cut.get(k) != v for k, v in odd.items()):
            raise ValueError("not a byte-level vocabulary without normalizer")
        alphabet = byte_alphabet()
        byte_of = {c: b for b, c in enumerate(alphabet)}
        vocab = model["vocab"]
        self.tokens = {i: bytes(map(byte_of.__getitem__, t)) for t, i in vocab.items()}
        self.units = np.array([vocab[c] for c in alphabet], np.int64)
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in model["merges"]], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(keys[order], NONE), np.append(order, NONE)
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int64)
        self.rank_of = dict(zip(keys.tolist(), range(len(keys))))
        # Special tokens are found in a text before it is cut into words.
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens |= {i: t.encode("utf-8") for t, i in self.special.items()}
        self.marks = re.compile(f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True)))})")
        self.cutter = Tokenizer.from_file(path).pre_tokenizer
        self.known: dict[str, bytes] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, ``NONE`` where there is no such merge."""
        key = left * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge_in_step(self, words: list[bytes], leaves: int) -> list[bytes]:
        """Ids of words of 2 to ``leaves`` bytes, a power of two: a tree for each
        word, and in each round one merge in every word that still has one."""
        n, places = len(words), np.arange(leaves, dtype=np.int32)
        size = np.fromiter(map(len, words), np.int32, n)[:, None]
        live = places < size
        raw = np.zeros((n, leaves), np.uint8)
        raw[live] = np.frombuffer(b"".join(words), np.uint8)
        token = self.units[raw]
        after = np.where(places + 1 < size, places + 1, leaves)
        before = np.tile(places - 1, (n, 1))
        tree = np.full((n, 2 * leaves), NONE)
        rank = self.pair_ranks(token[:, :-1], token[:, 1:])
        tree[:, leaves:-1] = np.where((rank < NONE) & live[:, 1:], rank * leaves + places[:-1], NONE)
        for at in range(leaves - 1, 0, -1):
            tree[:, at] = np.minimum(tree[:, 2 * at], tree[:, 2 * at + 1])
        root = np.flatnonzero(tree[:, 1] < NONE) * (2 * leaves) + 1
        # From here on all arrays are flat: a row's places start at ``base``, its tree at ``root - 1``.
        token, after, before, live, tree = (a.ravel() for a in (token, after, before, live, tree))
        while len(root):
            rank, at = np.divmod(tree[root], leaves)
            base, leaf = root >> 1, root - 1 + leaves
            gone = after[base + at]
            new, follower, leader = self.merged[rank], after[base + gone], before[base + at]
            token[base + at], after[base + at], live[base + gone] = new, follower, False
            tree[leaf + gone] = NONE
            has = follower < leaves
            before[(base + follower)[has]] = at[has]
            rank = self.pair_ranks(new, token[base + np.minimum(follower, leaves - 1)])
            tree[leaf + at] = np.where(has & (rank < NONE), rank * leaves + at, NONE)
            led = np.flatnonzero(leader >= 0)
            rank = self.pair_ranks(token[(base + leader)[led]], new[led])
            tree[(leaf + leader)[led]] = np.where(rank < NONE, rank * leaves + leader[led], NONE)
            for place in (gone, at, np.maximum(leader, 0)):
                node = leaves + place >> 1
                while node[0]:
                    child = root - 1 + 2 * node
                    tree[root - 1 + node] = np.minimum(tree[child], tree[child + 1])
                    node >>= 1
            root = root[tree[root] < NONE]
        flat, ends = token[live].astype("<u4").tobytes(), 4 * np.cumsum([0, *live.reshape(n, leaves).sum(axis=1)])
        return [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def merge_one(self, word: bytes) -> bytes:
        """Ids of one word of any length, with a tree of its own."""
        n = len(word)
        leaves = 1 << (n - 1).bit_length()
        token = array("q", self.units[np.frombuffer(word, np.uint8)].tobytes())
        after, before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))
        get, size, merged = self.rank_of.get, self.size, self.merged.tolist()
        rank = self.pair_ranks(np.array(token[:-1]), np.array(token[1:]))
        full = np.full(2 * leaves, NONE, np.int64)
        full[leaves:leaves + n - 1] = np.where(rank < NONE, rank * leaves + np.arange(n - 1), NONE)
        width = leaves
        while width > 1:
            full[width // 2:width] = full[width:2 * width].reshape(-1, 2).min(axis=1)
            width //= 2
        tree = array("q", full.tobytes())

        def put(at: int, right: int) -> None:
            rank = get(token[at] * size + token[right]) if right < n else None
            node = leaves + at
            tree[node] = NONE if rank is None else rank * leaves + at
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < NONE:
            rank, at = divmod(tree[1], leaves)
            gone = after[at]
            follower = after[gone]
            token[at], token[gone], after[at] = merged[rank], -1, follower
            if follower < n:
                before[follower] = at
            put(gone, n)
            put(at, follower)
            if before[at] >= 0:
                put(before[at], at)
        left = np.array(token)
        return left[left >= 0].astype("<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Add the ids of new words to the known ones."""
        groups: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode("utf-8", "surrogatepass")
            groups.setdefault((len(raw) - 1).bit_length(), []).append((word, raw))
        for bits, group in groups.items():
            names, raws = zip(*group)
            if bits == 0:
                ids = [self.units[r[0]].astype("<u4").tobytes() for r in raws]
            elif 1 << bits <= MAX_LEAVES:
                ids = self.merge_in_step(raws, 1 << bits)
            else:
                ids = map(self.merge_one, raws)
            self.known.update(zip(names, ids))

    def words(self, text: str) -> list[str]:
        """The text cut into words."""
        if not RARE.search(text):
            return WORD.findall(text)
        return [text[a:b] for _, (a, b) in self.cutter.pre_tokenize_str(text)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > MAX_CACHED:
            self.known.clear()
        parts = [self.marks.split(t or "") if self.special else [t or ""] for t in texts]
        words = [self.words(p) for part in parts for p in part[::2]]
        if new := set().union(*words) - self.known.keys():
            self.learn(new)
        ids = (b"".join(map(self.known.__getitem__, w)) for w in words)
        return [b"".join(self.special[p].to_bytes(4, "little") if i % 2 else next(ids) for i, p in enumerate(part))
                for part in parts]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids. Bytes that form no character become U+FFFD,
        and ids outside the vocabulary are left out."""
        return b"".join([self.tokens.get(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def merges(path: str) -> Merges:
    """The vocabulary of a file, read once in each worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Merges(path)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` for every input row.

    Special tokens in a text get their own ids; none are added. Null and empty
    texts have no ids, repeated rows are encoded each by itself, and an empty
    table gives an empty one.
    """

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = merges(tokenizer).encode(batch.column(1).to_pylist())
        ends = np.cumsum([0, *(len(x) // 4 for x in found)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        return pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return per_batch(id_and_text(docs, id_col, text_col), make, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for; null ids
    give an empty text."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        decode = merges(tokenizer).decode
        texts = pa.array([decode(ids or ()) for ids in batch.column(1).to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    return per_batch(encoded.select("doc_id", "ids"), make, "doc_id long, ids array<int>, text string")


def document_merges(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every stored document, decode its ids again, and sum up both."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    found = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), path), path)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
