"""Health reports over log dumps: shape, completeness, redeliveries and key skew.

Counting distinct records is done in two aggregation levels, first by record
identity, then by partition or key, so no exact ``count(DISTINCT ...)`` has
to hold a whole partition's offsets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.running import position_bucket, reusable, running_totals
from logweave.sources.logs import IDENTITY


def _records(logs: DataFrame) -> DataFrame:
    """One row per identity with its number of copies and its (equal) fields."""
    return logs.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.col("key").isNull()).alias("null_key"),
        F.first(F.col("value").isNull()).alias("null_value"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def describe_log(logs: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct records, offset range, null keys,
    tombstones and the time range of record timestamps."""
    return (
        _records(logs)
        .groupBy("topic", "partition")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count_if("null_key").alias("null_keys"),
            F.count_if("null_value").alias("tombstones"),
            F.min("first_ts").alias("first_timestamp"),
            F.max("last_ts").alias("last_timestamp"),
        )
        .select(
            "topic",
            "partition",
            F.col("rows").cast("bigint").alias("rows"),
            "records",
            "min_offset",
            "max_offset",
            "null_keys",
            "tombstones",
            "first_timestamp",
            "last_timestamp",
        )
    )


def duplicate_deliveries(logs: DataFrame) -> DataFrame:
    """Record identities that occur in more than one row, with their copy count."""
    counted = logs.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def offset_gaps(logs: DataFrame) -> DataFrame:
    """Maximal runs of positions missing strictly inside each partition's range.

    The successor of every offset is found in two levels (within a bucket of
    positions, then from the next non-empty bucket), so a partition with
    billions of offsets is not sorted by one task.
    """
    part = ["topic", "partition"]
    # Read twice below (rows and bucket heads), so written once.
    offsets = reusable(logs.select(*part, "offset").distinct().withColumn("__b", position_bucket("offset")))
    in_bucket = Window.partitionBy(*part, "__b").orderBy("offset")
    local = offsets.withColumn("__next", F.lead("offset").over(in_bucket))
    firsts = offsets.groupBy(*part, "__b").agg(F.min("offset").alias("__first"))
    following = firsts.select(
        *part, "__b", F.lead("__first").over(Window.partitionBy(*part).orderBy("__b")).alias("__next_bucket")
    )
    succ = local.join(following, [*part, "__b"]).select(
        *part, "offset", F.coalesce("__next", "__next_bucket").alias("next")
    )
    gaps = succ.where(F.col("next") - F.col("offset") > 1)
    return gaps.select(
        *part,
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("offset") - 1).alias("missing"),
    )


def records_per_key(logs: DataFrame) -> DataFrame:
    """Rows per (topic, key bytes) over all time, null keys dropped.  A hot key
    is combined map-side to one partial count per task."""
    return logs.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("rows")
    )


def hot_keys(logs: DataFrame, k: int = 10) -> DataFrame:
    """Each topic's ``k`` busiest keys (rows descending, key bytes ascending) with
    their share of all the topic's rows, null-key rows included.

    The rank filter is planned as a partial per-task top-k before the shuffle by
    topic, so the ranking step sees at most ``k`` rows per topic and task.
    """
    per_key = records_per_key(logs)
    ranked = per_key.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("topic").orderBy(F.col("rows").desc(), F.col("key").asc())),
    ).where(F.col("rank") <= k)
    totals = logs.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_rows"))
    return ranked.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        "rows",
        (F.col("rows") / F.col("topic_rows")).cast("double").alias("share"),
    )


def keys_split_across_partitions(logs: DataFrame) -> DataFrame:
    """Keys found in two or more partitions of a topic, with those partitions
    (ascending) and the key's number of distinct records."""
    records = logs.where(F.col("key").isNotNull()).select(*IDENTITY, "key").distinct()
    per_part = records.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_part.groupBy("topic", "key").agg(
        F.sort_array(F.collect_list("partition")).alias("partitions"),
        F.sum("n").alias("records"),
    )
    return per_key.where(F.size("partitions") > 1).select(
        "topic", "key", "partitions", F.col("records").cast("bigint").alias("records")
    )


def late_record_timestamps(logs: DataFrame) -> DataFrame:
    """Records whose producer timestamp is older than a timestamp already seen
    at an earlier offset of the same partition (late producers), with how far
    behind they are.  A partition is one group here, so the prior maximum is
    computed with the skew-safe two-level plan."""
    records = logs.select(*IDENTITY, "timestamp").distinct()
    seen = running_totals(
        records,
        by=["topic", "partition"],
        order=["offset"],
        bucket=position_bucket("offset"),
        prior_maxes={"prior_max_timestamp": F.col("timestamp")},
    )
    late = seen.where(F.col("timestamp") < F.col("prior_max_timestamp"))
    behind = (F.unix_micros("prior_max_timestamp") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return late.select(*IDENTITY, "timestamp", "prior_max_timestamp", behind.alias("seconds_behind"))


def approx_distinct_keys(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per topic; topics whose
    keys are all null give 0."""
    return logs.groupBy("topic").agg(F.approx_count_distinct("key", rsd).cast("bigint").alias("approx_keys"))
