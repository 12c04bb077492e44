"""Find what marks toxic texts: beginnings of words that trusted texts hardly ever use.

Insults make up few of a text's words, so a toxic text is as well predicted as any other
by a model of trusted text.  The beginning of a word, four to eight bytes of it, catches
its inflected forms too.  Texts are counted in each language and in all together: the
insults of a small language are rare among all toxic texts, and a language with few
examples still profits from those of the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import stored
from logweave.llm.shingles import BASE, LETTERS, mix, text_bytes, word_bounds, word_texts

SHORTEST, LONGEST = 4, 8
# A mark stands in at least this part of a language's toxic texts, and in three of them.
SHARE, TEXTS = 0.02, 3
# A text is this many times likelier to hold a mark if it is toxic than if it is trusted.
RATIO = 100
# Stands for the number of texts among the counts of beginnings.
ALL_TEXTS = 0
# Stands for all languages together.
ALL_LANGUAGES = 0
# Beginnings that a task gathers before it passes their counts on.
FLUSH = 1 << 22
COUNTED = "language long, beginning long, texts long"


def _languages(names: pa.Array) -> np.ndarray:
    """A hash of each text's language; ``ALL_LANGUAGES`` where it has none."""
    coded = names.cast(pa.string()).dictionary_encode()
    hashes = [int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little", signed=True) for n in coded.dictionary.to_pylist()]
    return np.array([*hashes, ALL_LANGUAGES], dtype=np.int64)[coded.indices.fill_null(len(hashes)).to_numpy()]


def _beginnings(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and hashes of the beginnings of all words, for one length at a time."""
    data, starts = text_bytes(texts)
    if not len(data):
        return
    first, last = word_bounds(data, starts)
    text = word_texts(first, starts)
    hashes = np.zeros(len(first), dtype=np.uint64)
    for length in range(1, LONGEST + 1):
        longer = first + length <= last
        first, last, text, hashes = first[longer], last[longer], text[longer], hashes[longer]
        hashes = hashes * np.uint64(BASE) + LETTERS[data[first + length - 1]]
        if length >= SHORTEST:
            yield text, mix(hashes).view(np.int64)


def marked(texts: pa.Array, languages: pa.Array, marks: np.ndarray) -> np.ndarray:
    """Whether each text holds any of the ``marks`` of its language or of all languages."""
    found = np.zeros(len(texts), dtype=bool)
    if len(marks):
        language = _languages(languages)
        # Few beginnings share their last bits with a mark; only these are looked up.
        likely = np.zeros(1 << 16, dtype=bool)
        likely[marks & 0xFFFF] = True
        for text, hashes in _beginnings(texts):
            for keys in (hashes, hashes ^ language[text]):
                near = np.flatnonzero(likely[keys & 0xFFFF])
                at = np.minimum(np.searchsorted(marks, keys[near]), len(marks) - 1)
                found[text[near[marks[at] == keys[near]]]] = True
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each beginning, by language and in all of them."""
    languages, beginnings, size = [], [], 0

    def counts() -> Iterator[pa.RecordBatch]:
        language, beginning = np.concatenate(languages), np.concatenate(beginnings)
        known = language != ALL_LANGUAGES
        for of, held in ((np.zeros_like(language), beginning), (language[known], beginning[known])):
            _, first, n = np.unique(held ^ of, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(of[first]), pa.array(held[first]), pa.array(n)], names=["language", "beginning", "texts"]
            )

    for batch in batches:
        language = _languages(batch.column(1))
        found = [*_beginnings(batch.column(0))]
        text, hashes = (np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in (0, 1))
        order = np.lexsort((text, hashes))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (np.diff(text) != 0) | (hashes[1:] != hashes[:-1])
        languages += [language[text[new]], language]
        beginnings += [hashes[new], np.full(len(language), ALL_TEXTS)]
        size += len(beginnings[-2])
        if size > FLUSH:
            yield from counts()
            languages, beginnings, size = [], [], 0
    if languages:
        yield from counts()


def find_marks(toxic: DataFrame, trusted: DataFrame) -> np.ndarray:
    """What marks ``toxic(text, lang)`` texts among ``trusted(text, lang)`` ones, sorted.

    A mark is the hash of a beginning, combined with that of the language it counts in.
    All counts stay in Spark; only the marks are gathered.
    """
    keys = ["language", "beginning"]
    is_total = F.col("beginning") == ALL_TEXTS
    total = lambda counts, name: counts.where(is_total).select("language", F.col("texts").alias(name))

    def counted(texts: DataFrame) -> DataFrame:
        return texts.select("text", "lang").mapInArrow(_count, COUNTED)

    held = counted(toxic).groupBy(keys).agg(F.sum("texts").alias("texts"))
    held = stored(held.where(is_total | (F.col("texts") >= TEXTS)), "toxic-beginnings")
    frequent = held.join(total(held, "all"), "language").where(is_total | (F.col("texts") >= SHARE * F.col("all")))
    frequent = stored(frequent.select(*keys, (F.col("texts") / F.col("all")).alias("share")), "frequent-beginnings")
    usual = counted(trusted).join(frequent, keys, "left_semi").groupBy(keys).agg(F.sum("texts").alias("texts"))
    usual = stored(usual, "trusted-beginnings")
    # Half a text is added, as none may be mere luck.
    rare = F.col("share") * (F.col("all") + 1) >= RATIO * (F.coalesce("texts", F.lit(0)) + 0.5)
    marks = frequent.where(~is_total).join(usual, keys, "left").join(total(usual, "all"), "language").where(rare)
    found = marks.select(F.col("beginning").bitwiseXOR(F.col("language")).alias("mark")).toPandas()
    return np.unique(found["mark"].to_numpy(dtype=np.int64))
