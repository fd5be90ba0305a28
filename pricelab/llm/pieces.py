"""SentencePiece encoding and decoding with the piece table in every task.

Every new word becomes a lattice: its substrings are matched with the pieces, and
for each place of the word the path that leads there is kept (Viterbi). The paths
of many words grow in step, as NumPy arrays.

The model was trained by merges, and its scores are the order of the merges, so
their sum says nothing. A path is right when merging the characters of any two
neighbouring pieces would leave just these two. To see that, the merges that made
both are undone from the last to the first: none that crosses the border between
them may have come earlier. One path to each place passes, and it has the ids that
the sentencepiece library gives.

A text is cut into words only where a piece ends, so the paths of the words make
up the path of the whole text. Each worker process keeps the ids of words it has
met, so no row is shuffled or stored on the way.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.common import id_and_text, per_batch
from pricelab.llm.encoding import MAX_CACHED
from pricelab.sources.tables import read_table

SPACE = "▁"
MAX_WORD = 48  # longer words are cut into the pieces of their path
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NEVER = float("inf")
PIECES = "piece string, id int, rank double, bytes string"


def piece_table(spark: SparkSession, model: str) -> DataFrame:
    """``piece``, ``id``, ``rank`` and ``bytes`` (hexadecimal) of a model file.

    ``rank`` is the place of a piece in the order of merges. Pieces that stand for
    one byte have no ``piece`` to match. Control and unknown pieces are left out.
    """
    m = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = []
    for i in range(m.get_piece_size()):
        piece = m.id_to_piece(i)
        if m.is_byte(i):
            rows.append((None, i, None, piece[3:5]))
        elif not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i)):
            rows.append((piece, i, -float(m.get_score(i)), piece.replace(SPACE, " ").encode().hex().upper()))
    return spark.createDataFrame(rows, PIECES)


def halves(piece: str, ranks: dict[str, float]) -> tuple[str, str] | None:
    """The two parts that are merged last when the characters of ``piece`` are
    merged. None if they end up otherwise."""
    parts = list(piece)
    while len(parts) > 2:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
        if rank == NEVER:
            return None
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


class Lookup:
    """Values of many integer keys at once, -1 for a key that is not there."""

    BITS = 21

    def __init__(self, items: dict[int, int]):
        self.keys = np.array(sorted(items), np.int64)
        self.values = np.array([items[k] for k in self.keys.tolist()], np.int64)
        # Most keys asked for are not there, and this table tells so for nearly all.
        self.taken = np.zeros(1 << self.BITS, bool)
        self.taken[self._slots(self.keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.BITS)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1)
        maybe = np.flatnonzero(self.taken[self._slots(keys)])
        asked = keys[maybe]
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        same = self.keys[at] == asked
        found[maybe[same]] = self.values[at[same]]
        return found


class Lattice:
    """The pieces as arrays, to find the paths of many words in step.

    Symbol 0 stands for all characters that are in no piece. The other characters
    come next, then the longer pieces.
    """

    def __init__(self, ids: dict[str, int], ranks: dict[str, float], byte_ids: list[int]):
        made = {p: h for p in ranks if len(p) > 1 and (h := halves(p, ranks))}
        # A piece that its own characters do not merge into never comes up.
        symbols = ["", *sorted(set("".join(ranks))), *sorted(made, key=ranks.get)]
        number = {s: i for i, s in enumerate(symbols)}
        order = {r: i for i, r in enumerate(sorted({ranks[p] for p in made}), 1)}
        self.time = np.array([order[ranks[s]] if s in made else 0 for s in symbols])
        self.head, self.tail = (np.array([number[made[s][side]] if s in made else 0 for s in symbols]) for side in (0, 1))
        #: Undoing merges by their order needs parts that were made before the whole.
        self.ordered = bool((np.maximum(self.time[self.head], self.time[self.tail]) <= self.time).all())
        self.length = np.array([max(len(s), 1) for s in symbols])
        self.ids = np.array([ids.get(s, -1) for s in symbols])
        self.byte_ids = np.array(byte_ids)
        self.shorter = np.array([next((number[s[i:]] for i in range(1, len(s)) if s[i:] in number), 0) for s in symbols])
        self.pairs = Lookup({number[s[:i]] * len(symbols) + number[s[i:]]: number[s] for s in made
                             for i in range(1, len(s)) if s[:i] in number and s[i:] in number})
        nodes, steps = {"": 0}, {}
        for s in symbols[1:]:
            for i in range(1, len(s) + 1):
                if s[:i] not in nodes:
                    steps[nodes[s[:i - 1]] << 21 | ord(s[i - 1])] = nodes[s[:i]] = len(nodes)
        self.steps, self.symbol = Lookup(steps), np.array([number.get(s, -1) for s in nodes])

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the characters of both symbols leaves just these two."""
        apart, at, limit = np.ones(len(left), bool), np.arange(len(left)), np.full(len(left), 4 * len(self.time))
        while len(at):
            across = self.pairs(left * len(self.time) + right)
            crossed = (across >= 0) & (2 * self.time[across] < limit)
            apart[at[crossed]] = False
            a, b = self.time[left], self.time[right]
            more = np.flatnonzero(~crossed & (a + b > 0))
            at, left, right, a, b = at[more], left[more], right[more], a[more], b[more]
            # Of equal merges the left one comes first, so the right one is undone first.
            undo = a > b
            limit = np.where(undo, 2 * a, 2 * b + 1)
            left, right = np.where(undo, self.tail[left], left), np.where(undo, right, self.head[right])
        return apart

    def longest(self, codes: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The longest symbol that ends at each character and starts in its word."""
        found, start, node = np.zeros(len(codes), np.int64), np.arange(len(codes)), np.zeros(len(codes), np.int64)
        end = start
        while len(start):
            node = self.steps(node << 21 | codes[end])
            symbol = np.where(node < 0, -1, self.symbol[node])
            hit = symbol >= 0
            # Later rounds start further ahead, so the longest symbol stays.
            found[end[hit]] = symbol[hit]
            more = np.flatnonzero((node >= 0) & (end + 1 < stop[start]))
            start, node, end = start[more], node[more], end[more] + 1
        return found

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers. A character without
        a piece becomes its UTF-8 bytes."""
        words_by_size = np.argsort([-len(w) for w in words], kind="stable")
        size = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        begin = np.cumsum(size) - size
        last = self.longest(codes, np.repeat(begin + size, size))
        first, sizes = begin[words_by_size], size[words_by_size]
        for place in range(1, int(sizes[0]) if len(sizes) else 0):
            # ``last`` holds the last piece of the path to each place before this one.
            low = first[:np.searchsorted(-sizes, -place)]
            end = low + place
            while len(end):
                start = end - self.length[last[end]]
                inner = np.flatnonzero(start >= low)
                end, low = end[inner], low[inner]
                wrong = np.flatnonzero(~self.stay_apart(last[start[inner]], last[end]))
                end, low = end[wrong], low[wrong]
                last[end] = self.shorter[last[end]]
        ends, on_path = begin + size - 1, np.zeros(len(codes), bool)
        low = begin
        while len(ends):
            on_path[ends] = True
            ends = ends - self.length[last[ends]]
            more = np.flatnonzero(ends >= low)
            ends, low = ends[more], low[more]
        path = np.flatnonzero(on_path)
        ids = self.ids[last[path]]
        spelled, count = path[ids < 0], np.ones(len(path), np.int64)
        if len(spelled):
            c = codes[spelled]
            count[ids < 0] = 1 + (c > 0x7F) + (c > 0x7FF) + (c > 0xFFFF)
            ids = np.repeat(ids, count)
            raw = c.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
            ids[ids < 0] = self.byte_ids[np.frombuffer(raw, np.uint8)]
        before = np.concatenate(([0], np.cumsum(count)))
        cuts = 4 * before[np.searchsorted(path, np.append(begin, len(codes)))]
        flat, cuts = ids.astype("<i4").tobytes(), cuts.tolist()
        return [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


class WordCutter:
    """Cuts a text, written with ``SPACE`` for spaces, into words.

    A run of spaces stays with the word after it: no piece crosses the place
    before the run. If the table has pieces with a space after another character,
    the whole text counts as one word. A word of over ``MAX_WORD`` characters is
    cut into the pieces of its path, in time linear in its length.
    """

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self.spaces_lead = not any(SPACE in piece.lstrip(SPACE) for piece in ranks)

    def __call__(self, text: str) -> list[str]:
        words = WORDS.findall(text) if self.spaces_lead else [text]
        if max(map(len, words)) <= MAX_WORD:
            return words
        return [part for word in words for part in (self.path(word) if len(word) > MAX_WORD else (word,))]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both gives ``left`` and ``right``."""
        parts = list(left + right)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank == NEVER:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])

    def path(self, word: str) -> list[str]:
        stay_apart = lru_cache(1 << 16)(self.stay_apart)
        last = [""]  # the last piece of the path to each place
        for end in range(1, len(word) + 1):
            for start in range(max(end - self.longest, 0), end):
                part = word[start:end]
                if (start == end - 1 or part in self.ranks) and stay_apart(last[start], part):
                    last.append(part)
                    break
        parts, end = [], len(word)
        while end:
            parts.append(last[end])
            end -= len(last[end])
        return parts[::-1]


class PieceEncoder:
    """Encodes texts, each new word once."""

    def __init__(self, pieces: list):
        ranks = {r.piece: r.rank for r in pieces if r.piece is not None}
        byte_ids = {int(r.bytes, 16): r.id for r in pieces if r.piece is None}
        self.cut = WordCutter(ranks)
        self.lattice = Lattice({r.piece: r.id for r in pieces if r.piece is not None}, ranks, [byte_ids[b] for b in range(256)])
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text, each without the space that it starts with."""
        if not text:
            return []
        if not self.cut.spaces_lead:
            return [text.replace(" ", SPACE)]
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return [w[1:] for w in WORDS.findall(f" {text}".replace(" ", SPACE))]
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        if len(self.known) > MAX_CACHED:
            self.known.clear()
        words = [self.words(t) for t in texts]
        new = list(set().union(*words).difference(self.known))
        whole = MAX_WORD if self.lattice.ordered else 0
        parts = [(SPACE + w,) if len(w) < whole else self.cut.path(SPACE + w) for w in new]
        ids = iter(self.lattice.encode(list(chain.from_iterable(parts))))
        self.known.update((w, b"".join(islice(ids, len(p)))) for w, p in zip(new, parts))
        found = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for word in new:
            if len(word) >= MAX_WORD:  # seldom met again, and of any length
                del self.known[word]
        return found


def encode(spark: SparkSession, docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` for every input row; no ids for a null or empty text.

    A text gets a space in front, and every word keeps the spaces before it.
    """
    # A worker process keeps a broadcast value, and with it the known words, from task to task.
    encoder = spark.sparkContext.broadcast(PieceEncoder(pieces.collect()))

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = encoder.value.encode(batch.column(1).to_pylist())
        ends = np.cumsum([0, *(len(x) // 4 for x in found)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        return pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return per_batch(id_and_text(docs, id_col, text_col), make, "doc_id long, ids array<int>")


class Spelling:
    """Joins the bytes of each row's pieces. Ids without a piece give none."""

    def __init__(self, by_id: dict[int, bytes]):
        self.none = max(by_id, default=-1) + 1
        self.bytes = pa.array([by_id.get(i, b"") for i in range(self.none + 1)], pa.binary())

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(1)
        ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        parts = self.bytes.take(pa.array(np.where((ids < 0) | (ids > self.none), self.none, ids)))
        # The bytes of all parts lie in a row, so a text needs only its two ends.
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False))))
        cuts = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        texts = pa.Array.from_buffers(pa.binary(), len(lists), [
            None, pa.py_buffer(ends[cuts].astype(np.int32)), parts.buffers()[2] or pa.py_buffer(b"")])
        return pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])


def decode(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` of rows with ``doc_id`` and ``ids``.

    The piece table goes to every task, so no row is shuffled.
    """
    by_id = {r.id: bytes.fromhex(r.bytes) for r in pieces.select("id", "bytes").collect()}
    spelled = per_batch(encoded.select("doc_id", "ids"), Spelling(by_id), "doc_id long, ids array<int>, text binary")
    return spelled.withColumn("text", F.substring(F.col("text").cast("string"), 2, 2**31 - 1))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every stored document and the text decoded from them."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = piece_table(spark, model)
    return decode(encode(spark, read_table(spark, data_dir, "documents"), pieces), pieces)
