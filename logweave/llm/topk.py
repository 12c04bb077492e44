"""Exact top-k search by inner product.

Candidates are grouped by length into blocks.  For a query and a block, the score
to beat divided by both lengths is the cosine that a candidate has to reach there.
Queries that would need a cosine above 1 skip the block.  Where the needed cosine is
low, candidates are dropped by length alone; where it is high, also by a bound from
the coordinates that carry most of the queries.  Every survivor's product is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import corpus_session, stored
from logweave.session import table_path

BLOCK_ROWS = 16_384
QUERY_ROWS = 256
TOP = 20
SCALE = 64
EVERY = 20
LENGTH_LEVELS = 32
# From this cosine on, coordinates separate candidates better than their length.
COORDINATE_COSINE = 0.5
HEAD = 16


def _packed(vectors: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold them all, after a byte with that number."""
    low, high = vectors.min(initial=0), vectors.max(initial=0)
    size = next(n for n in (1, 2, 4, 8) if -(1 << 8 * n - 1) <= low and high < 1 << 8 * n - 1)
    return bytes([size]) + vectors.astype(f"<i{size}").tobytes()


def _matrix(packed: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=f"<i{packed[0]}", offset=1).reshape(rows, -1)


def _blocks(vectors: DataFrame, group: str) -> DataFrame:
    """One row per group: ids, in order, and vectors of a few thousand rows, as bytes."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        return pd.DataFrame({
            group: [rows[group].iloc[0]],
            "n": [len(rows)],
            "ids": [rows["vec_id"].to_numpy(dtype="<i8").tobytes()],
            "data": [_packed(np.concatenate(rows["vector"].to_numpy()).astype("int64"))],
        })

    return vectors.groupBy(group).applyInPandas(pack, f"{group} long, n long, ids binary, data binary")


def close_products(
    block: np.ndarray, lengths: np.ndarray, queries: np.ndarray, least: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Products of block rows and queries that can matter: positions of the rows and of
    the queries, and their matrix.  Every left-out product is below its query's ``least``.
    """
    sizes = np.sqrt((queries * queries).sum(axis=1))
    bound = np.where(least > 0, least - 1e-6 * np.abs(least), -np.inf)
    # The length a row needs to reach the bound, and the cosine this asks of the longest.
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(bound > 0, bound / sizes, 0.0)
        cosine = needed / lengths.max()
    asked = np.flatnonzero((bound <= 0) | (cosine <= 1))
    rows = np.flatnonzero(lengths >= needed[asked].min(initial=np.inf))
    if len(rows) and len(asked) and cosine[asked].min() >= COORDINATE_COSINE and block.shape[1] > HEAD:
        wanted = queries[asked]
        head = np.argsort(-(wanted * wanted).sum(axis=0))[:HEAD]
        part, own = block[np.ix_(rows, head)], wanted[:, head]
        rest = np.sqrt(np.maximum(lengths[rows] ** 2 - (part * part).sum(axis=1), 0))
        rest_own = np.sqrt(np.maximum(sizes[asked] ** 2 - (own * own).sum(axis=1), 0))
        rows = rows[(part @ own.T + np.outer(rest, rest_own) >= bound[asked]).any(axis=1)]
    return rows, asked, block[rows] @ queries[asked].T


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Per query (column) the k-th best score, -inf where there are fewer."""
    if len(scores) < k:
        return np.full(scores.shape[1], -np.inf)
    return np.partition(scores, len(scores) - k, axis=0)[len(scores) - k]


def best_rows(scores: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of rows and queries of the k best scores per query that reach ``least``.

    Of equal scores the first rows are taken, so that no query gets more than k.
    """
    floor = np.maximum(least, kth_best(scores, k))
    above = scores > floor
    tied = (scores == floor) & (scores > -np.inf)
    room = k - above.sum(axis=0)
    return np.nonzero(above | (tied & (tied.cumsum(axis=0, dtype=np.int32) <= room)))


def top_products(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The k best partners of every query among all other rows of
    ``vectors(vec_id, vector array<long>)``: query_id, rank, vec_id, score.

    Ties go to the smaller vec_id; a query with fewer partners gets them all.
    Vectors must have one dimension; null vectors take no part.
    """
    usable = vectors.where(F.col("vector").isNotNull()).select("vec_id", "vector")
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    usable = stored(usable.withColumn("length", F.sqrt(length)), "vectors")
    bins = max(1, min(usable.count() // BLOCK_ROWS, LENGTH_LEVELS))
    edges = usable.approxQuantile("length", [i / bins for i in range(1, bins)], 0.002) if bins > 1 else []
    level = F.lit(0)
    for edge in sorted(set(edges)):
        level = level + (F.col("length") > edge).cast("int")
    levelled = usable.withColumn("level", level)
    # Vectors of equal length share a level, however many there are: each level is
    # cut into as many blocks as its rows need.
    rows = dict(levelled.groupBy("level").count().collect())
    parts = [max(1, -(-2 * rows.get(i, 0) // BLOCK_ROWS)) for i in range(max(rows, default=0) + 1)]
    first = [sum(parts[:i]) for i in range(len(parts))]
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("level") + 1)
    block = pick(first) + F.pmod(F.xxhash64("vec_id"), pick(parts))
    blocks = stored(_blocks(levelled.select("vec_id", "vector", block.alias("block")), "block"), "vector-blocks")

    query_parts = max(1, -(-usable.where(is_query).count() // QUERY_ROWS))
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_parts))
    queries = _blocks(usable.where(is_query).select("vec_id", "vector", part.alias("query_part")), "query_part")
    queries = queries.withColumnsRenamed({"n": "query_n", "ids": "query_ids", "data": "query_data"})

    def products(row, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores (rows by queries) with -inf for a query's own row, row ids, query positions."""
        block = _matrix(row.data, row.n).astype("float64")
        ids = np.frombuffer(row.ids, dtype="<i8")
        lengths = np.sqrt((block * block).sum(axis=1))
        rows, asked, scores = close_products(
            block, lengths, _matrix(row.query_data, row.query_n).astype("float64"), least
        )
        scores[ids[rows][:, None] == np.frombuffer(row.query_ids, dtype="<i8")[asked]] = -np.inf
        return scores, ids[rows], asked

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # k rows of one block reach the k-th score there, so the answer reaches it too.
        for batch in batches:
            batch["least"] = [
                kth_best(products(row, np.full(row.query_n, -np.inf))[0], k) for row in batch.itertuples(index=False)
            ]
            yield batch[["query_part", "query_n", "query_ids", "query_data", "least"]]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                least = np.asarray(row.least, dtype="float64")
                scores, ids, asked = products(row, least)
                at, query = best_rows(scores, least[asked], k)
                query_ids = np.frombuffer(row.query_ids, dtype="<i8")[asked]
                yield pd.DataFrame({
                    "query_id": query_ids[query], "vec_id": ids[at], "score": scores[at, query].astype("int64"),
                })

    held = "query_part long, query_n long, query_ids binary, query_data binary, least array<double>"
    # Vectors are joined by shuffles alone.  A plan would judge either side by its small
    # files and send it whole through the driver, the queries once for every block.
    shuffled = blocks.hint("merge")
    # Every part of the queries is probed on one of the blocks with the longest vectors.
    longest = first[-1] + F.col("query_part") % parts[-1]
    ready = queries.withColumn("block", longest).join(shuffled, "block").mapInPandas(probe, held)
    pairs = (
        stored(ready, "query-blocks")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sum(parts) - 1).cast("long"))))
        .join(shuffled, "block")
    )
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    ranked = found.groupBy("query_id").agg(
        F.slice(
            F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, k
        ).alias("best")
    )
    return ranked.select("query_id", F.posexplode("best").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.low")).alias("score")
    )


def whole_numbers(column: str, scale: int = SCALE) -> Column:
    """Vector components as floor(scale * x); null where one is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(
        F.forall(column, finite), F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners in ``embeddings`` of every vector whose vec_id divides by 20."""
    corpus_session(spark)
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select(
        "vec_id", whole_numbers("embedding").alias("vector")
    )
    return top_products(vectors, F.col("vec_id") % EVERY == 0)
