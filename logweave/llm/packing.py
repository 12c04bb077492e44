"""Pack tokenised documents into training sequences of a fixed length.

Only documents longer than a sequence are cut.  How the pieces share sequences is
decided on the histogram of piece lengths, which has at most one entry per
length whatever the size of the corpus: a configuration linear program (which
fillings of a sequence to use, and how often) is solved by multiplicative
weights, with a knapsack dynamic program finding the best filling at the current
prices, and rounded to whole sequences.  Spark then hands every piece its place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import corpus_session, number_in_groups, stored
from logweave.llm.tokens import WordTokenizer, tokenizer_path
from logweave.session import table_path

SEQUENCE_TOKENS = 2048
END_ID = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

# Weight updates per solution of the program, their strength, and how far below
# the best value a filling may stay to be used.
WEIGHT_ROUNDS = 24
WEIGHT_STEP = 0.3
NEAR_BEST = 0.002
# Where that misses the lower bound, the program is solved to this gap, so many times for
# what rounding leaves, each with at most so many knapsacks.
GAP = 0.1
SOLUTIONS = 8
KNAPSACKS = 100


def best_fillings(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: per capacity, the highest value and the last length added.

    ``prices[l]`` is the value of a piece of length ``l``; 0 where there is none.
    """
    capacity = len(prices) - 1
    value = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, dtype=np.int64)
    lengths = np.flatnonzero(prices > 0).tolist()
    if sum(capacity // length for length in lengths) < capacity:
        # Few lengths: add one after another, for ranges of capacities that don't overlap.
        for length in lengths:
            for start in range(length, capacity + 1, length):
                end = min(start + length, capacity + 1)
                with_it = value[start - length : end - length] + prices[length]
                better = with_it > value[start:end]
                value[start:end][better], last[start:end][better] = with_it[better], length
        return value, last
    for room in range(1, capacity + 1):
        options = prices[1 : room + 1] + value[room - 1 :: -1]
        best = int(options.argmax())
        value[room] = options[best]
        last[room] = best + 1 if prices[best + 1] > 0 else last[room - 1]
    return value, last


def solve_program(left: np.ndarray, knapsacks: int = KNAPSACKS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Solve the linear program for ``left[l]`` pieces of each length to within ``GAP``.

    Every step uses the most valuable filling for as long as it takes to cover all pieces
    of one of its lengths, and lowers the value of what it covered.  Values only fall, so
    a known filling close to the last knapsack's best needs no new knapsack.  Returns the
    lengths, the fillings (pieces of each length), how often to use each, and their values
    at the prices that prove the best bound: at most 1, and close to it for fillings that
    an optimal solution uses.  It stops early, less exact, after ``knapsacks`` of these.
    """
    capacity, lengths = len(left) - 1, np.flatnonzero(left)
    need = left[lengths].astype(float)
    weights, covered = 1 / need, np.zeros(len(lengths))
    fillings, uses = np.zeros((0, len(lengths))), []
    best, bound, proof = np.inf, 0.0, weights
    while covered.min() < np.log(len(lengths) + 1) / GAP**2:
        values = fillings @ weights
        chosen = int(values.argmax()) if len(values) else -1
        if chosen < 0 or values[chosen] < (1 - GAP / 2) * best:
            if not knapsacks:
                break
            knapsacks -= 1
            prices = np.zeros(capacity + 1)
            prices[lengths] = weights
            value, last = best_fillings(prices)
            best = value[capacity]
            if need @ weights > bound * best:
                bound, proof = need @ weights / best, weights / best
            if chosen < 0 or values[chosen] < (1 - GAP / 2) * best:
                filling, room = np.zeros(len(lengths)), capacity
                while last[room]:
                    filling[np.searchsorted(lengths, last[room])] += 1
                    room -= int(last[room])
                chosen = len(fillings)
                fillings = np.vstack([fillings, filling])
                uses.append(0.0)
        filling = fillings[chosen]
        amount = (need[filling > 0] / filling[filling > 0]).min()
        uses[chosen] += amount
        covered += filling * amount / need
        weights = weights * np.exp(-GAP * filling * amount / need)
    return lengths, fillings.astype(np.int64), np.array(uses) / max(covered.min(), 1.0), fillings @ proof


def plan_by_program(left: np.ndarray) -> Counter[tuple[int, ...]]:
    """Sequences for ``left[l]`` pieces of each length: solutions of the program, rounded
    down, for what earlier ones left, and best fit for the rest."""
    left, plan = left.copy(), Counter()
    for turn in range(SOLUTIONS):
        if not left.any():
            break
        lengths, fillings, uses, values = solve_program(left)
        # Fillings that no optimal solution uses wait for the last solution.
        useful = np.flatnonzero((values >= 1 - GAP / 5) | (turn == SOLUTIONS - 1))
        for i in useful[np.lexsort((-uses[useful], -np.round(values[useful], 3)))]:
            held = fillings[i] > 0
            copies = int(min(uses[i], *(left[lengths[held]] // fillings[i][held])))
            if copies:
                plan[tuple(np.repeat(lengths, fillings[i])[::-1].tolist())] += copies
                left[lengths] -= copies * fillings[i]
    for filling, copies in _best_fit(left):
        plan[filling] += copies
    return plan


def _fillings(left: np.ndarray) -> list[tuple[float, int, tuple[int, ...]]]:
    """Solve the linear program for ``left[l]`` pieces of each length.

    Returns (uses, tokens filled, lengths) per filling, best filled first.
    """
    capacity = len(left) - 1
    lengths = np.flatnonzero(left)
    weights = lengths / capacity
    need = left[lengths].astype(float)
    used: Counter[tuple[int, ...]] = Counter()
    for _ in range(WEIGHT_ROUNDS):
        prices = np.zeros(capacity + 1)
        prices[lengths] = weights
        value, last = best_fillings(prices)
        covered = np.zeros(capacity + 1)
        reached = prices[lengths] + value[capacity - lengths]
        for length, wanted in zip(
            lengths[reached >= (1 - NEAR_BEST) * value[capacity]],
            need[reached >= (1 - NEAR_BEST) * value[capacity]],
            strict=True,
        ):
            filling, room = [int(length)], capacity - int(length)
            while room > 0 and last[room]:
                filling.append(int(last[room]))
                room -= int(last[room])
            uses = wanted / len(filling)
            used[tuple(sorted(filling, reverse=True))] += uses / WEIGHT_ROUNDS
            for item in filling:
                covered[item] += uses
        ratio = covered[lengths] / need
        weights = weights * np.exp(-WEIGHT_STEP * np.minimum(ratio / max(ratio.mean(), 1e-9) - 1, 3.0) / 10)
    return sorted(((n, sum(f), f) for f, n in used.items()), key=lambda x: (-x[1], -x[0]))


def _best_fit(left: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing for what the program leaves, equal sequences together."""
    capacity = len(left) - 1
    open_by_room: dict[int, Counter[tuple[int, ...]]] = {}
    rooms = np.zeros(capacity + 1, dtype=bool)
    for length in np.flatnonzero(left)[::-1]:
        length, count = int(length), int(left[length])
        while count:
            fits = np.flatnonzero(rooms[length:])
            if len(fits):
                room = length + int(fits[0])
                filling, copies = open_by_room[room].popitem()
                if not open_by_room[room]:
                    rooms[room] = False
            else:
                each = capacity // length
                room, filling, copies = capacity, (), -(-count // each)
            fitted = room // length
            full = min(copies, count // fitted)
            parts = [(full, fitted), (1, count - full * fitted)] if full < copies else [(full, fitted)]
            placed = 0
            for number, items in parts:
                if number and items and items <= fitted and placed + number <= copies:
                    key, rest = filling + (length,) * items, room - length * items
                    open_by_room.setdefault(rest, Counter())[key] += number
                    rooms[rest] = True
                    placed += number
                    count -= number * items
            if copies > placed and filling:
                open_by_room.setdefault(room, Counter())[filling] += copies - placed
                rooms[room] = True
            if full < copies and count:
                # Every open sequence of this kind took what it could.
                continue
    for fillings in open_by_room.values():
        yield from fillings.items()


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how many sequences use each, for ``histogram[length]`` pieces.

    Every piece is placed exactly once.  The program's uses are rounded down; the
    pieces this leaves are placed by best fit, equal lengths together.  Many different
    lengths fill sequences completely after a quick, rough solution.  Where the plan has
    more sequences than all tokens need, the program is solved closely.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan: Counter[tuple[int, ...]] = Counter()
    if left[capacity]:
        plan[(capacity,)] = int(left[capacity])
        left[capacity] = 0
    whole, pieces, tokens = left.copy(), int(left.sum()), int(left @ np.arange(capacity + 1))
    solved = _fillings(left) if pieces else []
    for uses, filled, filling in solved:
        items = Counter(filling)
        copies = min(int(uses), *(int(left[length]) // n for length, n in items.items()))
        if copies and filled >= capacity * (1 - NEAR_BEST):
            plan[filling] += copies
            for length, n in items.items():
                left[length] -= n * copies
    for filling, copies in _best_fit(left):
        plan[filling] += copies
    full = plan[(capacity,)]
    if plan.total() - full > -(-tokens // capacity):
        closer = plan_by_program(whole)
        if closer.total() + full < plan.total():
            closer[(capacity,)] += full
            plan = closer
    return [(filling, copies) for filling, copies in plan.items() if copies]


class Places:
    """Where the n-th piece of a length goes, as arrays sorted for binary search."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        runs, sequence, seen = [], 0, Counter()
        for filling, copies in plan:
            offset = 0
            for length, each in Counter(filling).items():
                runs.append((length, seen[length], sequence, offset, each))
                seen[length] += each * copies
                offset += length * each
            sequence += copies
        runs.sort()
        self.length, self.first, self.sequence, self.offset, self.each = (
            np.array(x, dtype=np.int64) for x in (zip(*runs, strict=True) if runs else [[]] * 5)
        )

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and number within the length."""
        shift = int(self.first.max(initial=0)) + int(number.max(initial=0)) + 1
        run = np.searchsorted(self.length * shift + self.first, length * shift + number, side="right") - 1
        inside = number - self.first[run]
        return (
            self.sequence[run] + inside // self.each[run],
            self.offset[run] + inside % self.each[run] * length,
        )


def document_pieces(docs: DataFrame, tokenizer: WordTokenizer, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs(doc_id, text)``, end each document with id 0, cut long ones.

    A null text counts as empty and gives one piece holding the end id.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.asarray([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = memoryview(tokenizer.ids(text or "") + end)
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES)


def pack_documents(docs: DataFrame, tokenizer: WordTokenizer, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place all of ``docs(doc_id, text, ...)`` in as few sequences as the plan finds.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset.  Offsets in a sequence have no gaps.  An empty table gives no rows;
    rows with equal ids or texts are packed each on their own.
    """
    corpus_session(docs.sparkSession)
    pieces = stored(document_pieces(docs, tokenizer, capacity), "pieces")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.sparkContext.broadcast(Places(plan_sequences(histogram, capacity)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = batch.pop("number").to_numpy()
            batch["sequence_id"], batch["offset"] = places.value.find(batch["length"].to_numpy(), number)
            yield batch

    numbered = number_in_groups(pieces, ["length"], ["doc_id", "piece", "start"], "number")
    columns = [*(x.split()[0] for x in PIECES.split(", ")), "number"]
    return numbered.select(*columns).mapInPandas(place, f"{PIECES}, sequence_id long, offset long")


def sequence_ids(docs: DataFrame, packed: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """The token ids of packed pieces, ready to be written in sequence order:
    (sequence_id, offset, ids as an array of int)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(tokenizer.ids(row.text or ""), dtype="<u4")
                ids = np.append(ids, END_ID)[row.start : row.start + row.length]
                rows.append((row.sequence_id, row.offset, ids.astype("int32")))
            yield pd.DataFrame(rows, columns=["sequence_id", "offset", "ids"])

    places = packed.select("doc_id", "start", "length", "sequence_id", "offset")
    joined = places.join(docs.select("doc_id", "text"), "doc_id")
    return joined.mapInPandas(cut, "sequence_id long, offset long, ids array<int>")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ``documents`` table with the tokenizer file in TOKENIZER_DIR."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return pack_documents(docs, WordTokenizer(tokenizer_path()))


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The packing stage of a corpus pipeline."""
    return pack_documents(docs, WordTokenizer(tokenizer_path()))
