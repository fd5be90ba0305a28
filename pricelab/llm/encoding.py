"""Token ids of whole texts, encoded once per distinct word.

Tokenizers of the installed ``tokenizers`` library cut a text into words before
they merge anything, so a word has the same ids wherever it stands. Texts are
therefore cut by an equal pattern here, the library encodes new words in one
call, and known ones come from a bounded cache. Byte-level vocabularies take new
words as the lines of a few texts, which need not be cut into words again. The
ids equal those of the library for the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

MAX_CACHED = 600_000
LINES = 100  # words that the library gets as one text
_LETTER, _DIGIT = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
# Words of byte-level vocabularies, which keep the space in front, and of
# vocabularies in lower case, which drop white space.
WORD = re.compile(rf" ?[{_LETTER}]+|'(?:[stmd]|re|ve|ll)| ?[{_DIGIT}]+| ?[^\s{_LETTER}{_DIGIT}]+|\s+(?!\S)|\s+")
LOWER_WORD = re.compile(rf"'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[{_LETTER}]+|[{_DIGIT}]|[^\s{_LETTER}{_DIGIT}]+")
# All but Latin characters and common punctuation. The library's Unicode version
# decides what is a letter among them, so it gets texts that hold one whole.
RARE = re.compile("[^\x00-\x1b\x20-\u012f\u0131-\u024f\u2010-\u2027\u2030-\u205e\u20ac]")
_PROBE = "It's 12½ o'clock,  we'LL see!'s\n\n a (b)\tÉté 'Tis it 's"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def take_new(self) -> list[str]:
        """The words that have come up since the last call."""
        new, self.new = self.new, []
        return new


class TextEncoder:
    """Encodes texts without adding special tokens; those in a text get their
    own ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()
        whole = self._ids([_PROBE])[0]
        fits = (p for p in (WORD, LOWER_WORD) if b"".join(self._ids(p.findall(_PROBE))) == whole)
        self.pattern = next(fits, None)  # other tokenizers encode every text whole
        self.lines = Tokenizer(self.tokenizer.model)
        self.lines.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split("\n", "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.line_end = self.lines.encode("\n").ids
        self.by_line = (self.pattern is WORD and self.tokenizer.normalizer is None and len(self.line_end) == 1
                        and b"".join(self._line_ids(["It's", " 12½", " Été", "!"])) == self._ids(["It's 12½ Été!"])[0])

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]

    def _line_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words without line breaks, for a byte-level vocabulary."""
        texts = ["\n".join(words[i:i + LINES]) for i in range(0, len(words), LINES)]
        found = []
        for text in self.lines.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(text.ids, "<u4")
            ends, raw = 4 * np.flatnonzero(ids == self.line_end[0]), ids.tobytes()
            found += [raw[a:b] for a, b in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(raw)])]
        return found

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words to the stored ones."""
        lines = iter(self._line_ids([w for w in words if "\n" not in w]) if self.by_line else ())
        others = iter(self._ids([w for w in words if "\n" in w or not self.by_line]))
        ids = [next(lines if self.by_line and "\n" not in w else others) for w in words]
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        self.starts = np.concatenate((self.starts, len(self.stored) + np.cumsum(sizes, dtype=np.int32) - sizes))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.stored = np.concatenate((self.stored, np.frombuffer(b"".join(ids), "<u4")))

    def _forget(self) -> None:
        self.known, self.stored = WordNumbers(), np.zeros(0, "<u4")
        self.starts = self.sizes = np.zeros(0, np.int32)

    def _words(self, text: str) -> list[str] | None:
        """The text cut into words, or nothing where it must stay whole."""
        if self.pattern is None or RARE.search(text) or any(map(text.__contains__, self.special)):
            return None
        return self.pattern.findall(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for
        a null or empty text."""
        if len(self.known) > MAX_CACHED:
            self._forget()
        cut = [self._words(t or "") for t in texts]
        counts = [len(words or ()) for words in cut]
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(filter(None, cut))), np.int32, sum(counts))
        self._learn(self.known.take_new())
        sizes = self.sizes[numbers]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.stored[np.repeat(self.starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[np.cumsum([0, *counts])]).tolist()
        whole = iter(self._ids([t for t, words in zip(texts, cut) if words is None]))
        return [next(whole) if words is None else ids[a:b] for words, a, b in zip(cut, cuts, cuts[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a file, one for each worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
