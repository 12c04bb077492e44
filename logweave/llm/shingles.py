"""Word shingles of whole texts as 64-bit hashes, computed on Arrow text columns.

Words are runs without ASCII white space, with A-Z lower-cased.  All words of a
batch are hashed at once from running sums over its bytes, without a Python object
per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
POWERS, INVERSES = _powers(BASE, BLOCK), _powers(INVERSE, BLOCK)
BREAKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
CASED_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LETTERS = CASED_LETTERS.copy()
LETTERS[65:91] = LETTERS[97:123]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and where each text starts, with the end as last entry.

    Nulls count as empty texts.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, dtype="<i8")[texts.offset : texts.offset + len(texts) + 1] if starts else [0]
    starts = np.asarray(starts, dtype=np.int64)
    held = np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]] if data else np.empty(0, dtype=np.uint8)
    return held, starts - starts[0]


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the joined texts begins and ends."""
    inside = ~BREAKS[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = starts[starts < len(data)]
    begins[edges] = inside[edges]
    edges = starts[starts > 0] - 1
    ends[edges] = inside[edges]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_texts(first: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The number of the text that holds each word, from where words and texts begin."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(np.searchsorted(first, starts)))


def hash_words(data: np.ndarray, first: np.ndarray, last: np.ndarray, letters: np.ndarray = LETTERS) -> np.ndarray:
    """Hashes of the words between the given bounds, from one number per byte value."""
    hashes = np.empty(len(first), dtype=np.uint64)
    i = 0
    while i < len(first):
        j = max(i + 1, int(np.searchsorted(last, first[i] + BLOCK, side="right")))
        a, b = first[i], last[j - 1]
        powers = POWERS if b - a <= BLOCK else _powers(BASE, b - a)
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(letters[data[a:b]] * powers[: b - a], out=sums[1:])
        hashes[i:j] = (sums[last[i:j] - a] - sums[first[i:j] - a]) * INVERSES[first[i:j] - a]
        i = j
    return mix(hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words before each text."""
    data, starts = text_bytes(texts)
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    first, last = word_bounds(data, starts)
    return hash_words(data, first, last), np.searchsorted(first, starts)


def _joined(hashes: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + hashes[i : len(hashes) - size + 1 + i]
    return mix(total + np.uint64(size))


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words gives its whole word sequence as one shingle, a text
    without words none.
    """
    hashes, first = word_hashes(texts)
    runs = _joined(hashes, size) if len(hashes) >= size else None
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            yield _joined(hashes[a:b], int(b - a))
        else:
            yield np.empty(0, dtype=np.uint64)
