"""Whiten embeddings: uncorrelated components of unit variance.

Vectors repeat in large collections, so equal ones are grouped first.  The covariance
is fitted on the distinct vectors, weighted by their number of copies (or by one, so
that copies don't pull the fit), each distinct vector is whitened once, and the result
is joined back to all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import corpus_session, stored
from logweave.llm.topk import whole_numbers
from logweave.session import table_path

COMPONENTS = 32
# Added to every whole-number entry of the embeddings table.
SHIFT = 1_000_000
# Matrices that tasks add up before they are summed: this many a core, however many
# files there are.
SUMS_PER_CORE = 2
# Vectors with more than one row in this many are joined by broadcast: there are fewer
# such vectors than this number.
COMMON_SHARE = 1000

WHITENED = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
    "identity_error double"
)


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, columns: list[str], part: Callable[..., np.ndarray], kind: str) -> np.ndarray:
    """The sum over all Arrow batches of the matrix that ``part`` makes of ``columns``.

    Tasks send one matrix each; only the final sum, as large as one vector squared at
    most, comes to the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = part(*(batch.column(name) for name in columns))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": np.arange(len(total)), "numbers": list(total)})

    tasks = SUMS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    parts = rows.select(*columns).coalesce(tasks).mapInArrow(add, f"line long, numbers array<{kind}>")
    cells = parts.select("line", F.posexplode("numbers").alias("at", "number"))
    found = cells.groupBy("line", "at").agg(F.sum("number").alias("number")).toPandas()
    return found.pivot(index="line", columns="at", values="number").to_numpy()


def centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``vectors`` minus their mean ``sums / n``.  Whole numbers are subtracted exactly
    and only then divided."""
    return (n * vectors - sums) / n


def covariance(rows: DataFrame, column: str, weight: str, kind: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Weighted number, sums and covariance of the vectors in ``column``."""
    n = rows.agg(F.sum(weight)).first()[0]
    weights = lambda column: column.to_numpy()[:, None]
    sums = _summed(rows, [column, weight], lambda v, w: (_matrix(v) * weights(w)).sum(axis=0)[None], kind)[0]

    def products(vector: pa.Array, weight: pa.Array) -> np.ndarray:
        centre = centred(_matrix(vector), n, sums)
        return (centre * weights(weight)).T @ centre

    return n, sums, _summed(rows, [column, weight], products, "double") / n


def squared_deviation(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[Decimal]:
    """Per vector the exact sum over its entries of ``(n * x - sum)`` squared."""
    apart = n * vectors - sums
    if vectors.shape[1] * int(np.abs(apart).max(initial=0)) ** 2 >= 2**63:
        apart = apart.astype(object)
    return [Decimal(int(total)) for total in (apart * apart).sum(axis=1)]


def whiten(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = True) -> DataFrame:
    """Whitened components of ``vectors(vec_id, vector array<long>)``, one row each.

    Returns vec_id, component (from 1, by falling variance), n (weight of the fit),
    deviation (exact squared distance from the mean, times n squared), whitened,
    explained (share of the total variance) and identity_error (the largest entry by
    which the covariance of the result misses the identity).

    Null vectors, and those with a null entry, take no part, nor do vectors of another
    dimension than most have.  Directions without variance have no component, so an
    empty table, one vector, or only copies of one give no rows.  Repeated rows and ids
    each get their own rows.  Further columns are ignored.  The product of an entry and
    the number of rows must fit 64 bits.
    """
    spark = corpus_session(vectors.sparkSession)
    usable = vectors.select("vec_id", "vector").where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    )
    groups = usable.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"))
    distinct = stored(
        groups.select("vector", "copies", (F.col("copies") if weigh_copies else F.lit(1).cast("long")).alias("weight")),
        "distinct-vectors",
    )
    usual = distinct.groupBy(F.size("vector").alias("size")).agg(F.sum("copies").alias("rows"))
    usual = usual.orderBy(F.desc("rows"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], WHITENED)
    distinct = distinct.where(F.size("vector") == usual.size)
    n, sums, spread = covariance(distinct, "vector", "weight", "long")
    values, directions = np.linalg.eigh(spread)
    # Below this, an eigenvalue is rounding error.
    kept = np.flatnonzero(values > values.max() * len(values) * np.finfo(float).eps)[::-1][:components]
    if not len(kept):
        return spark.createDataFrame([], WHITENED)
    projection = directions[:, kept] / np.sqrt(values[kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vector"))
                deviation = pa.array(squared_deviation(rows, n, sums), pa.decimal128(38, 0))
                scores = pa.array(list(centred(rows, n, sums) @ projection))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in ("vector", "copies", "weight")), deviation, scores],
                    ["vector", "copies", "weight", "deviation", "scores"],
                )

    done = stored(
        distinct.mapInArrow(
            project, "vector array<long>, copies long, weight long, deviation decimal(38,0), scores array<double>"
        ),
        "whitened-vectors",
    )
    error = float(np.abs(covariance(done, "scores", "weight", "double")[2] - np.eye(len(kept))).max())

    common = F.col("copies") * COMMON_SHARE > usual.rows
    result = done.select("vector", "copies", "deviation", "scores")
    often = F.broadcast(result.where(common))
    rows = usable.join(often, "vector").unionByName(
        usable.join(often, "vector", "left_anti").join(result.where(~common), "vector")
    )
    explained = F.array(*(F.lit(float(value)) for value in values[kept] / np.trace(spread)))
    return rows.select("vec_id", "deviation", F.posexplode("scores").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table whitened, its entries in steps of 1/64."""
    entries = F.transform(whole_numbers("embedding"), lambda x: x + SHIFT)
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", entries.alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))
