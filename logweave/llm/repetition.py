"""Find stretches of text that repeat periodically, and collapse them.

A run is a stretch of words that repeats with some period at least twice and can't be
made longer.  Its first period holds a whole block of some power of two of words, which
occurs again one period later.  So the text is cut into blocks of every such size, and
each block is looked for in the window that follows it: the sum of squared differences
between the two is zero exactly where they are equal.  A number-theoretic transform
gives these sums for all places of the window at once, in whole numbers.  The distance
between the equal places is then extended both ways to the full run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import corpus_session

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHORTEST_RUN = 12
# Sums for blocks below this size, which find periods below twice the size less one,
# are compared word by word.
FIRST_BLOCK = 8
# Arithmetic is modulo this prime; 3 generates its multiplicative group.
PRIME, GENERATOR = 998_244_353, 3
# Numbers transformed at a time.
CHUNK = 1 << 19

RUNS = "array<struct<start long, length long, period long>>"


@lru_cache(maxsize=64)
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = np.ones(1, dtype=np.uint64)
    step = pow(root, -1, PRIME) if inverse else root
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), PRIME)) % PRIME])
    return powers[:, None]


def transform(columns: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every column, in bit-reversed order."""
    size, half = len(columns), len(columns) // 2
    while half:
        pairs = columns.reshape(-1, 2, half, columns.shape[-1])
        out = np.empty_like(pairs)
        out[:, 0] = (pairs[:, 0] + pairs[:, 1]) % PRIME
        out[:, 1] = (pairs[:, 0] + PRIME - pairs[:, 1]) * _powers(2 * half, False) % PRIME
        columns, half = out.reshape(size, -1), half // 2
    return columns


def inverse_transform(columns: np.ndarray) -> np.ndarray:
    """Undo ``transform``."""
    size, half = len(columns), 1
    while half < size:
        pairs = columns.reshape(-1, 2, half, columns.shape[-1])
        turned = pairs[:, 1] * _powers(2 * half, True) % PRIME
        out = np.empty_like(pairs)
        out[:, 0] = (pairs[:, 0] + turned) % PRIME
        out[:, 1] = (pairs[:, 0] + PRIME - turned) % PRIME
        columns, half = out.reshape(size, -1), half * 2
    return columns * np.uint64(pow(size, -1, PRIME)) % PRIME


class Recurrence:
    """Tells where the word at a position occurs again within a range of distances."""

    def __init__(self, words: np.ndarray):
        self.words, self.span = words.astype(np.int64), 8 * len(words)
        order = np.argsort(self.words, kind="stable")
        self.keys = np.append(self.words[order] * self.span + order, np.iinfo(np.int64).max)

    def within(self, at: np.ndarray, nearest: int, farthest: int) -> np.ndarray:
        key = self.words[at] * self.span + at
        return self.keys[np.searchsorted(self.keys, key + nearest)] <= key + farthest


def equal_blocks(words: np.ndarray, recurrence: Recurrence, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that occur again: their numbers and the distances, from
    ``2 * size - 1`` to ``4 * size - 2``."""
    near, far = 2 * size - 1, 4 * size - 2
    starts = np.arange(0, len(words) - size + 1, size)
    # A block can only match if each of its words does.
    checked = 0
    while checked < size and len(starts):
        upto = max(1, min(2 * checked, size))
        for part in range(checked, upto, 64):
            at = starts[:, None] + np.arange(part, min(part + 64, upto))
            starts = starts[recurrence.within(at, near, far).all(axis=1)]
        checked = upto
    padded = np.concatenate([words, np.full(8 * size, words.max() + 1)]).astype(np.uint64)
    squares = np.concatenate([[0], np.cumsum(padded * padded % PRIME, dtype=np.uint64)])
    numbers, distances = [], []
    for first in range(0, len(starts), max(1, CHUNK // (4 * size))):
        chosen = starts[None, first : first + max(1, CHUNK // (4 * size))]
        reversed_block = np.zeros((4 * size, chosen.shape[1]), dtype=np.uint64)
        reversed_block[-np.arange(size)] = padded[chosen + np.arange(size)[:, None]]
        window = padded[chosen + near + np.arange(4 * size)[:, None]]
        products = inverse_transform(transform(reversed_block) * transform(window) % PRIME)[: 2 * size]
        places = chosen + near + np.arange(2 * size)[:, None]
        sums = squares[chosen + size] - squares[chosen] + squares[places + size] - squares[places]
        distance, block = np.nonzero((sums + 2 * (PRIME - products)) % PRIME == 0)
        numbers.append(chosen[0, block] // size)
        distances.append(distance + near)
    return np.concatenate(numbers or [starts]), np.concatenate(distances or [starts])


def _common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many words the two have in common from their starts."""
    size, at, end = 64, 0, min(len(a), len(b))
    while at < end:
        upto = min(at + size, end)
        differ = a[at:upto] != b[at:upto]
        if differ.any():
            return at + int(differ.argmax())
        at, size = upto, 2 * size
    return end


def _stretches(words: np.ndarray, period: int, start: int, end: int) -> Iterator[tuple[int, int, int]]:
    """Runs (start, end, period) among words of ``start`` to ``end`` that equal the word
    one period later; the words around this range don't."""
    differ = np.flatnonzero(words[start:end] != words[start + period : end + period]) + start
    edges = np.concatenate([[start - 1], differ, [end]])
    least = max(period, SHORTEST_RUN - period)
    for i in np.flatnonzero(np.diff(edges) > least):
        yield int(edges[i]) + 1, int(edges[i + 1]) + period, period


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers as (start, end, smallest period), sorted."""
    total = len(words)
    runs: dict[tuple[int, int], int] = {}
    # The run that reaches farthest from a word, to skip multiples of its period.
    reach, reach_period = np.zeros(total, dtype=np.int64), np.ones(total, dtype=np.int64)

    def add(found: Iterator[tuple[int, int, int]]) -> None:
        for start, end, period in found:
            if runs.setdefault((start, end), period) == period:
                farther = reach[start:end] < end
                reach[start:end][farther] = end
                reach_period[start:end][farther] = period

    for period in range(1, min(2 * FIRST_BLOCK - 1, total // 2 + 1)):
        add(_stretches(words, period, 0, total - period))
    size = FIRST_BLOCK
    recurrence = Recurrence(words) if total >= 4 * size else None
    while 2 * (2 * size - 1) <= total:
        block, period = equal_blocks(words, recurrence, size)
        order = np.lexsort((block, period))
        block, period = block[order], period[order]
        # Neighbouring blocks that recur at one distance belong together.
        breaks = np.flatnonzero((np.diff(period) != 0) | (np.diff(block) != 1)) + 1
        for first, after in pairwise([0, *breaks.tolist(), len(block)]):
            if first == after:
                continue
            distance = int(period[first])
            start, end = int(block[first]) * size, (int(block[after - 1]) + 1) * size
            # A run holds at least this many whole blocks before its last period.
            if after - first < (distance - size + 1) // size:
                continue
            if reach[start] >= end + distance and distance % reach_period[start] == 0:
                continue
            start -= _common_length(words[:start][::-1], words[distance : start + distance][::-1])
            end += _common_length(words[end:], words[end + distance :])
            add(_stretches(words, distance, start, end))
        size *= 2
    return sorted((start, end, period) for (start, end), period in runs.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that repeat: of every run only its first period stays."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, end, period in runs:
        change[start + period] += 1
        change[end] -= 1
    return " ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of ``docs(doc_id, text, ...)``: doc_id, runs and collapsed text.

    A run has a start (word number), length and smallest period; it has at least 12
    words and two periods.  Runs are sorted by start, then period.  Null and empty texts
    have no runs and an empty collapsed text.  Texts of any length are searched whole;
    repeated rows and ids each get their row, and an empty table gives none.
    """
    corpus_session(docs.sparkSession)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [WORD.findall(text or "") for text in batch["text"]]
            # Documents are searched as one sequence.  They share no word numbers, so
            # nothing is equal across their borders.
            coded, used = [], 0
            for words in texts:
                codes, distinct = pd.factorize(np.asarray(words, dtype=object))
                coded.append(codes + used)
                used += len(distinct)
            borders = np.cumsum([0, *map(len, texts)])
            found = find_runs(np.concatenate(coded)) if used else []
            runs = [[] for _ in texts]
            owner = np.searchsorted(borders, [start for start, _, _ in found], side="right") - 1
            for i, (start, end, period) in zip(owner.tolist(), found, strict=True):
                runs[i].append((start - int(borders[i]), end - int(borders[i]), period))
            listed = [[{"start": s, "length": e - s, "period": p} for s, e, p in sorted(one, key=lambda r: (r[0], r[2]))]
                      for one in runs]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "runs": listed,
                "collapsed": list(map(collapse, texts, runs)),
            })

    return docs.select("doc_id", "text").mapInPandas(search, f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """``periodic_runs`` in one short row a document: number of runs, the longest one
    (of equals the first, then that of the smallest period), and hashes of all runs and
    of the collapsed text."""
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    listed = F.transform(
        "runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    )
    best = found.withColumn("longest", longest)
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
