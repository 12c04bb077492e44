"""What the corpus operators share: session set-up, written tables, gapless numbers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import prepare, scratch_path

# Rows per Arrow batch handed to Python: some texts are megabytes long, so a
# batch of the default 10,000 rows could exceed a worker's memory.
ARROW_BATCH_ROWS = 256
# Texts joined with a selection of ids are filtered by a Bloom filter of those ids
# before they are shuffled.  Spark does so for tables of 10 GB and more by default, and
# bounds the filter's size itself.
FILTER_BEFORE_SHUFFLE = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}


def corpus_session(spark: SparkSession) -> SparkSession:
    """Session settings for operators that send whole texts to Python workers."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_BATCH_ROWS))
    for key, value in FILTER_BEFORE_SHUFFLE.items():
        spark.conf.set(key, value)
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch space and read it back.

    Later steps then start from files that outlive lost executors, and read only
    the columns they need.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, each query's shuffle files are removed once it ends, not when the driver next
    collects garbage.  For jobs of many steps that are all written or gathered."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def number_in_groups(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], column: str, parts: int = 64
) -> DataFrame:
    """Add ``column``: numbers from 0 without gaps inside each group.

    A group may hold a large share of all rows, so it is cut into ``parts`` by a
    hash of ``order``; rows are numbered inside a part and start at the number of
    rows in the parts before it.  ``df`` is evaluated twice and must give the same
    rows both times.
    """
    cut = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    keys = [*groups, "_part"]
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (
        cut.withColumn("_number", F.row_number().over(inside) - 1)
        .join(starts, keys)
        .withColumn(column, (F.col("_start") + F.col("_number")).cast("long"))
        .drop("_part", "_number", "_start")
    )
