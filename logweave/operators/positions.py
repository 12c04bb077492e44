"""Consumer positions: what each group has still to read, how far behind it is,
and committing new positions after reading.

The positions table holds ``group_id, topic, partition, next_offset``.  A group
subscribes to every topic it has a position row for; a partition without a row
is read from the earliest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.joins import broadcast_if_small
from logweave.sources.logs import ENVELOPE_COLUMNS, IDENTITY

POSITION_KEY = ["group_id", "topic", "partition"]


def subscriptions(positions: DataFrame) -> DataFrame:
    """Distinct (group_id, topic) pairs."""
    return positions.select("group_id", "topic").distinct()


def pending_records(positions: DataFrame, logs: DataFrame) -> DataFrame:
    """Per group, every log row of a subscribed topic at or after the group's
    committed position (or all rows of a partition it has no position for).
    Repeated deliveries stay."""
    subs = broadcast_if_small(subscriptions(positions))
    pos = broadcast_if_small(positions.select(*POSITION_KEY, "next_offset"))
    rows = logs.join(subs, "topic").join(pos, ["group_id", "topic", "partition"], "left")
    keep = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    return rows.where(keep).select("group_id", *ENVELOPE_COLUMNS)


def partition_ends(logs: DataFrame) -> DataFrame:
    """Per (topic, partition): greatest offset + 1 (``end_offset``)."""
    return logs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def advance_positions(positions: DataFrame, logs: DataFrame) -> DataFrame:
    """The positions table after the groups read and committed all of ``logs``.

    In every partition of a subscribed topic the new position is the end of the
    partition; it replaces a smaller stored one or is inserted.  Positions never
    move backwards, and a second run with no new records changes nothing.
    """
    subs = subscriptions(positions)
    ends = partition_ends(logs.join(broadcast_if_small(subs.select("topic").distinct()), "topic", "left_semi"))
    merged = positions.select(*POSITION_KEY, "next_offset").join(ends.join(subs, "topic"), POSITION_KEY, "full_outer")
    return merged.select(*POSITION_KEY, F.greatest("next_offset", "end_offset").alias("next_offset"))


def consumer_lag(positions: DataFrame, logs: DataFrame) -> DataFrame:
    """Per (group, topic, partition) with a position row or with records of a
    subscribed topic: next_offset, end_offset, lag and pending record count
    (distinct identities at or after the position).

    Records are counted between neighbouring positions of their partition first,
    so groups are joined with a few counts per partition and not with records.
    """
    pos = positions.select(*POSITION_KEY, "next_offset")
    subs = subscriptions(positions)
    cuts = pos.groupBy("topic", "partition").agg(F.collect_set("next_offset").alias("cuts"))
    passed = F.array_max(F.filter("cuts", lambda cut: cut <= F.col("offset")))
    counts = (
        logs.select(*IDENTITY)
        .join(broadcast_if_small(subs.select("topic").distinct()), "topic", "left_semi")
        .distinct()
        .join(broadcast_if_small(cuts), ["topic", "partition"], "left")
        .groupBy("topic", "partition", passed.alias("passed"))
        .agg((F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("records"))
    )
    is_pending = F.col("next_offset").isNull() | (F.col("passed") >= F.col("next_offset"))
    per_group = counts.join(subs, "topic").join(pos, POSITION_KEY, "left").groupBy(*POSITION_KEY).agg(
        F.max("end_offset").alias("end_offset"), F.sum(F.when(is_pending, F.col("records"))).alias("pending_records")
    )
    return pos.join(per_group, POSITION_KEY, "full_outer").select(
        *POSITION_KEY,
        "next_offset",
        "end_offset",
        (F.col("end_offset") - F.col("next_offset")).alias("lag"),
        F.coalesce("pending_records", F.lit(0)).cast("bigint").alias("pending_records"),
    )
