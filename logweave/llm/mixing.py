"""Mix the sources of a corpus to target weights.

Documents get a random place in their source: a hash orders them, and the table is
sorted by source and hash in ranges.  Sums per range, carried from one range to the
next, tell every document how many words of its source come before it, so each source
can be cut at exactly its budget.  A source with a budget above its size is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.common import corpus_session, stored
from logweave.operators.joins import broadcast_if_small
from logweave.session import table_path

WORD = r"[^\x20\x09-\x0D]+"
# Words of the mix as a share of all words, and how often a document may be used.
MIX_SHARE = 1.5
MOST_REPEATS = 2
# Weights of the sources in alphabetical order, taken in turn.
WEIGHTS = (3, 1, 2)

# A source as two columns, so that a missing one sorts last and joins.
SOURCE = ["unnamed", "name"]


def sums_before(rows: DataFrame, groups: Sequence[str], order: Sequence[str], value: str, column: str) -> DataFrame:
    """Add ``column``: the sum of ``value`` over the rows of the group that come earlier.

    Rows are sorted into ranges and written; a group that spans many ranges is summed in
    as many tasks.  Groups must not be null, and ``range_number`` and ``range_start``
    must not be columns of ``rows``.
    """
    ranges = stored(
        rows.repartitionByRange(*groups, *order).withColumn("range_number", F.spark_partition_id()), "ranges"
    )
    keys = [*groups, "range_number"]
    earlier = Window.partitionBy(*groups).orderBy("range_number").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*keys).agg(F.sum(value).alias("range_start"))
    starts = starts.withColumn("range_start", F.coalesce(F.sum("range_start").over(earlier), F.lit(0)))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.withColumn(column, F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, keys)
        .withColumn(column, F.col(column) + F.col("range_start"))
        .drop("range_number", "range_start")
    )


def source_targets(sources: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """Add ``target`` to ``sources(source_size, weight, ...)``: words to take from each.

    ``share`` of all words is divided by weight.  No source gives more than
    ``most_repeats`` times its size; what it can't give goes to the others by weight.
    """
    most = F.col("source_size") * float(most_repeats)
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    # Words per unit of weight; it only rises, so sources that are full stay full.
    level, full = share * (total or 0) / (weights or 1), 0
    while True:
        over = most < F.col("weight") * level
        now, given, open_weight = sources.agg(
            F.count_if(over), F.sum(F.when(over, most).otherwise(0.0)), F.sum(F.when(over, 0).otherwise(F.col("weight")))
        ).first()
        if now == full:
            return sources.withColumn("target", F.least(most, F.col("weight") * level))
        level, full = (share * total - given) / open_weight if open_weight else level, now


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = MIX_SHARE,
    most_repeats: int = MOST_REPEATS,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How many words a mix takes from each of ``docs(doc_id, text, source, ...)``.

    ``weight`` is an expression over ``source`` and its ``place`` in alphabetical order
    (from 0, null last); it must not be negative.  Returns
    doc_id, the columns of ``keep``, size (words), source_size, target (of the source)
    and taken: up to ``most_repeats`` times the size.  A source gives its target, rounded
    to whole words; one document may therefore be taken in part.

    The same documents and ``seed`` give the same mix.  Null and empty texts have no
    words and give none.  Repeated rows and ids count as documents of their own.  An
    empty table gives no rows.  Columns that aren't named are ignored.
    """
    corpus_session(docs.sparkSession)
    sized = docs.select(
        F.struct("doc_id", *keep).alias("document"),
        F.col("source").isNull().alias("unnamed"),
        F.coalesce("source", F.lit("")).alias("name"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.col("doc_id").alias("tie"),
    )
    placed = sums_before(sized, SOURCE, ["draw", "tie", "size"], "size", "before")
    placed = stored(placed, "placed-documents")
    sources = placed.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"), F.lit(1).alias("one"))
    numbered = sums_before(sources, [], SOURCE, "one", "place")
    weighted = numbered.withColumn("source", F.when(~F.col("unnamed"), F.col("name")))
    weighted = stored(weighted.select(*SOURCE, "source_size", weight.cast("double").alias("weight")), "sources")
    targets = broadcast_if_small(source_targets(weighted, share, most_repeats))
    wanted = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long")
    rest = wanted - rounds * F.col("source_size")
    last = F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    return placed.join(targets, SOURCE).select(
        "document.*", "size", "source_size", "target", (rounds * F.col("size") + last).cast("long").alias("taken")
    )


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix: one row for every time that a document is taken.

    ``mixed`` is the result of ``mix_sources`` with ``text`` kept.  Adds ``copy`` (from 1).
    Where a source's budget ends inside a document, its last copy is cut after the words
    taken, which single spaces then separate.  Documents that aren't taken have no row.
    """
    taken = mixed.where(F.col("taken") > 0)
    rows = taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left.cast("int")), " ")
    return rows.withColumn("text", F.when(left < F.col("size"), start).otherwise(F.col("text")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of 150 % of the ``documents`` table takes from each document,
    its sources weighted 3, 1, 2 in turn."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    weights = F.array(*map(F.lit, WEIGHTS))
    return mix_sources(docs, F.get(weights, (F.col("place") % len(WEIGHTS)).cast("int")))
