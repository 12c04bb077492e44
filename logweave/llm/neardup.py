"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each permutation gives two signature values, the smallest and the largest hash of
the document's shingles, so half as many permutations are evaluated as for
min-hashing alone.  Documents that agree in a whole band are compared: first with
one document of the band, and then, where a band still holds several components,
with the documents of the other components.  Documents with equal shingle sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import corpus_session, stored
from logweave.llm.components import components
from logweave.llm.shingles import mix, shingle_sets
from logweave.session import table_path

# 64 permutations give 128 values: 32 bands of 4.  A pair at similarity 0.75 misses
# every band with probability (1 - 0.75**4) ** 32, about 5 in a million.
PERMUTATIONS = 64
BAND_VALUES = 4
SIMILAR_PERCENT = 75
CELLS = 1 << 20

# Bands of at most so many documents are compared pair by pair, larger ones in blocks.
SMALL_BAND = 12
BLOCK_DOCUMENTS = 512

FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
SKETCH = "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>"


def min_max_bands(shingles: np.ndarray) -> np.ndarray:
    """Band hashes of a non-empty shingle set."""
    low = np.full(PERMUTATIONS, np.uint64(2**64 - 1))
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    step = CELLS // PERMUTATIONS
    for i in range(0, len(shingles), step):
        permuted = shingles[i : i + step] * FACTORS[:, None]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    # A band joins smallest values of some permutations with largest ones of others.
    values = np.concatenate([low, np.roll(high, PERMUTATIONS // 4)]).reshape(BAND_VALUES, -1)
    total = np.arange(values.shape[1], dtype=np.uint64)
    for row in values:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + row)
    return total


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys1, keys2, bands = [], [], [], []
        for found in shingle_sets(batch.column(1)):
            sizes.append(len(found))
            keys1.append(mix(found).sum(dtype=np.uint64))
            keys2.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            bands.append(min_max_bands(found) if len(found) else np.empty(0, dtype=np.uint64))
        ends = np.cumsum([0, *map(len, bands)], dtype=np.int32)
        signed = lambda x: pa.array(np.asarray(x, dtype=np.uint64).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(sizes, pa.int64()), signed(keys1), signed(keys2),
                pa.ListArray.from_arrays(pa.array(ends), signed(np.concatenate(bands))),
            ],
            names=["doc_id", "n_shingles", "key1", "key2", "bands"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [found.tobytes() for found in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
            n = len(x) + len(y)
            common = 0
            if 100 * min(len(x), len(y)) >= SIMILAR_PERCENT * max(len(x), len(y)):
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
            kept.append(100 * common >= SIMILAR_PERCENT * (n - common))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose full sets in ``sets(doc_id, shingles)`` are similar."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(first, "a").join(second, "b").mapInArrow(_similar, "a long, b long")


def _links_in_block(rows: pa.Table) -> pa.Table:
    """One link for each document and each other component it is similar to.

    The documents outside the block's largest component are compared with all: the
    shared shingles of one document with every other are counted in one sweep.
    """
    nodes = rows["a"].to_numpy()
    parts = rows["component"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in rows["shingles"]]
    sizes = np.array([len(x) for x in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum([0, *sizes[:-1]])
    names, counts = np.unique(parts, return_counts=True)
    marked = np.zeros(len(values), dtype=np.int32)
    found = []
    for i in np.flatnonzero(parts != names[counts.argmax()]):
        own = flat[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[flat], starts)
        marked[own] = 0
        close = (100 * common >= SIMILAR_PERCENT * (sizes + sizes[i] - common)) & (parts != parts[i])
        _, first = np.unique(parts[close], return_index=True)
        found += [(nodes[i], b) for b in nodes[close][first]]
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _band_components(crowded: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) of the documents linked with another one of a common band.

    ``crowded(a, band, b)`` lists the documents of each shared band with one of them,
    b, which all others are compared with first.  Where a band then still holds
    different components, all its documents from different components are compared,
    so that no link is lost: pair by pair in small bands, and in large ones block by
    block, where only links leave a block.
    """
    links = stored(confirmed(crowded.where("a <> b").select("a", "b").distinct(), sets), "links")
    labels = components(links)
    placed = (
        crowded.select("band", "a")
        .join(labels.withColumnRenamed("node", "a"), "a", "left")
        .withColumn("component", F.coalesce("component", "a"))
    )
    split = (
        placed.groupBy("band")
        .agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("band", "n")
    )
    mixed = stored(placed.join(split, "band"), "mixed-bands")

    small = mixed.where(F.col("n") <= SMALL_BAND)
    other = small.select("band", F.col("a").alias("b"), F.col("component").alias("other"))
    pairs = small.join(other, "band").where("component > other").select("a", "b").distinct()

    chunks = F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int")
    blocks = (
        mixed.where(F.col("n") > SMALL_BAND)
        .withColumn("own", F.pmod(F.xxhash64("a"), chunks).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select("a", "band", "component", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))
        .join(sets.withColumnRenamed("doc_id", "a"), "a")
        .groupBy("band", "low", "high")
        .applyInArrow(_links_in_block, "a long, b long")
    )
    late = stored(confirmed(pairs, sets).union(blocks), "links")
    return labels if late.isEmpty() else components(links.union(late))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs(doc_id, text, ...)`` by links of similarity 0.75 or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, the document itself included) and kept (true for that document).  Null
    and wordless texts link with nothing.  Rows that repeat a doc_id are one document.
Other columns are ignored.
    """
    corpus_session(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketches, SKETCH), "sketches")
    with_words = sketches.where("n_shingles > 0")
    classes = stored(with_words.groupBy("key1", "key2").agg(F.min("doc_id").alias("a")), "classes")
    members = stored(
        with_words.join(classes.select(F.col("a").alias("doc_id")), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("a"), F.explode("bands").alias("band")),
        "bands",
    )
    shared = members.groupBy("band").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    crowded = stored(members.join(shared, "band"), "crowded")
    sets = stored(
        texts.join(crowded.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .mapInArrow(_full_sets, "doc_id long, shingles binary"),
        "shingle-sets",
    )
    labels = _band_components(crowded, sets)

    grouped = classes.join(labels.withColumnRenamed("node", "a"), "a", "left").select(
        "key1", "key2", F.coalesce("component", "a").alias("component_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.drop("bands")
        .join(grouped, ["key1", "key2"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
