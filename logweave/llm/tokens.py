"""Token ids of whole texts from a public tokenizer file."""

from __future__ import annotations

import os
import struct

import numpy as np

# Words a worker's id cache takes before it starts anew, keeping the last cache for
# words that still occur, and the longest word worth keeping.
CACHE_WORDS = 300_000
CACHE_WORD_CHARS = 64

# Marks that stand before or after a word and always form tokens of their own.
MARKS = ".,;:!?|&%$#*()[]{}\"-=+"


def _byte_letters() -> list[str]:
    """Byte-level vocabularies write each byte as one printable character: printable
    Latin-1 bytes as themselves, the others as the characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


BYTE_LETTERS = dict(enumerate(_byte_letters()))


class WordTokenizer:
    """Ids of a tokenizer whose tokens never span white space.

    Such a tokenizer gives a text the ids of its words one after the other, so the
    ids of frequent words are looked up instead of computed again.  The object
    carries the tokenizer's JSON and builds the tokenizer where it is used.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self._json = f.read()
        self._start()

    def _start(self) -> None:
        self._tokenizer = None
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}
        self._lower: dict[str, bytes] = {}

    def __getstate__(self):
        return self._json

    def __setstate__(self, state):
        self._json = state
        self._start()

    def _encode(self, word: str) -> bytes:
        if word in self._before:
            return self._before[word]
        core = word.strip(MARKS)
        if core.isalpha() and (core.isascii() or max(core) < "\u0100"):
            # A plain word needs neither the normaliser nor the splitter.
            if len(core) == len(word):
                return self._letters(word.lower())
            at = word.index(core)
            return self._marks(word[:at]) + self._letters(core.lower()) + self._marks(word[at + len(core) :])
        return self._whole(word)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, dtype="<u4").tobytes()

    def _marks(self, marks: str) -> bytes:
        if marks and marks not in self._known:
            self._known[marks] = self._whole(marks)
        return self._known[marks] if marks else b""

    def _letters(self, word: str) -> bytes:
        if word not in self._lower:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = [t.id for t in self._tokenizer.model.tokenize(letters)]
            self._lower[word] = struct.pack(f"<{len(ids)}I", *ids)
        return self._lower[word]

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self._tokenizer is None:
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_str(self._json)
        known = self._known
        if len(known) > CACHE_WORDS:
            self._before, self._known = known, {}
            known = self._known
        if len(self._lower) > CACHE_WORDS:
            self._lower.clear()
        words = text.replace("\n", " ").split(" ")
        long_words = {}
        for word in set(words).difference(known):
            (known if len(word) <= CACHE_WORD_CHARS else long_words)[word] = self._encode(word)
        if long_words:
            return b"".join([known[w] if w in known else long_words[w] for w in words])
        return b"".join([known[w] for w in words])


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
