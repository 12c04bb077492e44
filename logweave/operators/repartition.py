"""Moving logs to another number of partitions, with the positions of their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.codecs import hash_partition
from logweave.operators.joins import broadcast_if_small
from logweave.operators.positions import POSITION_KEY, subscriptions
from logweave.operators.records import dedupe_records
from logweave.operators.running import number_within, position_bucket


def repartitioned(records: DataFrame, partitions: int) -> DataFrame:
    """Log records, one per identity, in new partitions: by a hash of the key, or by their
    offset where they have none.

    A partition's offsets run from 0 in the order of the old ones.  The old place stays as
    ``old_partition`` and ``old_offset``.
    """
    spread = F.pmod("old_offset", F.lit(partitions)).cast("int")
    placed = dedupe_records(records).withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"})
    placed = placed.withColumn("partition", F.when(F.col("key").isNull(), spread).otherwise(hash_partition("key", partitions)))
    return number_within(
        placed, ["topic", "partition"], ["old_offset", "old_partition"], position_bucket("old_offset"), out="offset"
    )


def moved_positions(positions: DataFrame, moved: DataFrame, partitions: int) -> DataFrame:
    """Where every consumer group goes on in the logs that ``repartitioned`` gave, so that
    it misses no record.

    One row per group, topic it has a position for and new partition: the first record it
    has not read, how many it has not, and how many it will read again.  Records are
    counted between neighbouring old positions first, so groups are joined with counts.
    """
    old = positions.select("group_id", "topic", F.col("partition").alias("old_partition"), "next_offset")
    cuts = old.groupBy("topic", "old_partition").agg(F.collect_set("next_offset").alias("cuts"))
    passed = F.array_max(F.filter("cuts", lambda cut: cut <= F.col("old_offset")))
    counts = (
        moved.select("topic", "old_partition", "old_offset", "partition", "offset")
        .join(broadcast_if_small(cuts), ["topic", "old_partition"], "left")
        .groupBy("topic", "old_partition", "partition", passed.alias("passed"))
        .agg(F.min("offset").alias("first"), F.count(F.lit(1)).alias("records"))
    )
    groups = subscriptions(positions)
    unread = F.col("next_offset").isNull() | F.coalesce(F.col("passed") >= F.col("next_offset"), F.lit(False))
    found = (
        counts.join(groups, "topic")
        .join(old, ["group_id", "topic", "old_partition"], "left")
        .groupBy(*POSITION_KEY)
        .agg(
            F.min(F.when(unread, F.col("first"))).alias("first"),
            F.sum(F.when(unread, F.col("records")).otherwise(0)).alias("pending"),
            F.sum("records").alias("records"),
        )
    )
    targets = groups.withColumn("partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    none = F.lit(0).cast("bigint")
    start = F.coalesce("first", "records", none)
    return targets.join(found, POSITION_KEY, "left").select(
        *POSITION_KEY,
        start.alias("next_offset"),
        F.coalesce("pending", none).alias("pending_records"),
        (F.coalesce("records", none) - start - F.coalesce("pending", none)).alias("reread_records"),
    )
