"""Find benchmark items inside training documents.

An item is found when a document holds at least three quarters of the item's word
shingles.  Items are grouped by size; each is sketched by the shingles that are its
minimum under a few permutations.  A document that contains enough of an item holds
each of those minima with the probability of its containment, however long the
document is, so looking the minima up in the whole text finds the candidates.  They
are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import corpus_session
from logweave.llm.shingles import mix, shingle_sets
from logweave.session import table_path

CONTAINED_PERCENT = 75
# A document holding 75 % of an item misses all its minima with probability 0.25**12.
PERMUTATIONS = 12
# Items searched for in one pass over the documents.
PASS_ITEMS = 50_000

FOUND = "doc_id long, item_id long, shared long, item_shingles long"


class ItemIndex:
    """Benchmark items by size class, with their minima in one sorted array."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        factors = mix(np.arange(101, 101 + PERMUTATIONS, dtype=np.uint64)) | np.uint64(1)
        sets = [(i, s) for i, s in zip(ids, shingle_sets(pa.array(texts, pa.string())), strict=True) if len(s)]
        sets.sort(key=lambda x: len(x[1]))
        self.ids = np.array([i for i, _ in sets], dtype=np.int64)
        self.sets = [s for _, s in sets]
        self.sizes = np.array([len(s) for s in self.sets], dtype=np.int64)
        pairs = {(int(s[(s * f).argmin()]), at) for at, s in enumerate(self.sets) for f in factors}
        ordered = sorted(pairs)
        self.minima = np.array([m for m, _ in ordered], dtype=np.uint64)
        self.items = np.array([at for _, at in ordered], dtype=np.int64)
        self.quick = np.zeros(1 << 16, dtype=bool)
        self.quick[(self.minima >> np.uint64(48)).astype(np.int64)] = True

    def search(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item id, shingles shared, shingles of the item) of the items contained in a set."""
        hits = shingles[self.quick[(shingles >> np.uint64(48)).astype(np.int64)]]
        first = np.searchsorted(self.minima, hits)
        last = np.searchsorted(self.minima, hits, side="right")
        # Size classes too large for the document cannot be contained in it.
        fitting = np.searchsorted(self.sizes * CONTAINED_PERCENT, 100 * len(shingles), side="right")
        spans = [self.items[a:b] for a, b in zip(first, last, strict=True) if b > a]
        for at in np.unique(np.concatenate(spans)) if spans else ():
            if at < fitting:
                item = self.sets[at]
                place = np.minimum(np.searchsorted(shingles, item), len(shingles) - 1)
                shared = int((shingles[place] == item).sum())
                if 100 * shared >= CONTAINED_PERCENT * len(item):
                    yield int(self.ids[at]), shared, len(item)


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over blocks of ``items(item_id, text)`` of bounded size."""
    passes = max(1, -(-items.count() // PASS_ITEMS))
    for part in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part) if passes > 1 else items
        rows = block.select("item_id", "text").collect()
        yield ItemIndex([r[0] for r in rows], [r[1] for r in rows])


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of ``docs(doc_id, text)`` and ``items(item_id, text)`` with the item in the document.

    Returns doc_id, item_id, shared and item_shingles.  Null and wordless texts on
    either side give no pair; an item of fewer than five words is found only in a
    document of the same words.  Equal items are reported each.
    """
    spark = corpus_session(docs.sparkSession)
    found = None
    for index in _indexes(items):
        held = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc_id.as_py(), *match)
                    for doc_id, shingles in zip(batch.column(0), shingle_sets(batch.column(1)), strict=True)
                    if len(shingles)
                    for match in held.value.search(shingles)
                ]
                columns = zip(*rows, strict=True) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "shared", "item_shingles"]
                )

        part = docs.select("doc_id", "text").mapInArrow(search, FOUND)
        found = part if found is None else found.union(part)
    return found


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain none of the items, with all their columns."""
    spark = corpus_session(docs.sparkSession)
    for index in _indexes(items):
        held, text = spark.sparkContext.broadcast(index), docs.columns.index("text")

        def clean(batches: Iterator[pa.RecordBatch], held=held, text=text) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = [
                    not len(s) or next(held.value.search(s), None) is None for s in shingle_sets(batch.column(text))
                ]
                yield batch.filter(pa.array(kept, pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which ``benchmark`` items each of the ``documents`` contains."""
    docs, items = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark"))
    return contained_items(docs, items)


def decontamination_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item."""
    return without_items(docs, spark.read.parquet(table_path(folder, "benchmark")))
