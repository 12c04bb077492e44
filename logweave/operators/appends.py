"""Writing records into logs: position assignment for round-robin, keyed and
line-by-line appends, and the numbered-message generator.

Offsets are assigned with the skew-safe numbering of ``running``: a target
partition may receive a third of all records, and a plain ``row_number`` over
it would run in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.codecs import hash_partition
from logweave.operators.joins import broadcast_if_small
from logweave.operators.running import number_within, position_bucket

APPEND_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def generate_messages(spark: SparkSession, n: int = 101, prefix: str = "Message ") -> DataFrame:
    """``n`` unkeyed numbered messages: ``seq`` 0..n-1 and ``value`` text
    ``Message 0`` .. ``Message n-1``, generated in parallel by ``range``."""
    return spark.range(n).select(
        F.col("id").alias("seq"), F.concat(F.lit(prefix), F.col("id").cast("string")).alias("value")
    )


# Account names the transaction generator cycles through.
GENERATED_ACCOUNTS = ("john", "smith", "peter")


def generate_transactions(
    spark: SparkSession, n: int, start_micros: int, seed: int = 0, step_millis: int = 100
) -> DataFrame:
    """``n`` generated ledger records: keys cycle through ``GENERATED_ACCOUNTS``,
    the payload name equals the key, amounts are in [0, 100) from a hash of
    the seed and the row number (so they do not depend on partitioning), and
    times run ``step_millis`` apart from ``start_micros``.  Rows are generated
    in parallel by ``range``; values are pretty-printed JSON like the producer's."""
    ids = spark.range(n)
    name = F.element_at(F.array(*[F.lit(a) for a in GENERATED_ACCOUNTS]), (F.col("id") % len(GENERATED_ACCOUNTS) + 1).cast("int"))
    amount = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(100))
    when = F.timestamp_micros(F.lit(start_micros) + F.col("id") * F.lit(step_millis * 1000))
    body = F.to_json(
        F.struct(
            name.alias("name"),
            amount.alias("amount"),
            F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("time"),
        ),
        {"pretty": "true"},
    )
    return ids.select(
        F.encode(name, "UTF-8").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
        F.lit("bank-transactions").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        when.alias("timestamp"),
    )


def append_round_robin(
    rows: DataFrame, log: DataFrame | None, topic: str, partitions: int, write_time: Column | None = None
) -> DataFrame:
    """Records to append to ``topic``: row ``seq`` goes to partition
    ``seq mod partitions`` at offset ``E(p) + 1 + seq div partitions``, where
    ``E(p)`` is the partition's greatest existing offset (-1 when empty).

    ``rows`` holds ``seq`` (0, 1, 2, ... without gaps) and text ``value``.  The
    existing log is only read: one aggregate over the topic's partitions, whose
    size is bounded by the partition count.  Without ``log``, offsets start at 0 for
    ``AppendedLog.append``, which knows where each partition ends.
    """
    placed = rows.select(
        "seq",
        "value",
        F.pmod(F.col("seq"), F.lit(partitions)).cast("int").alias("partition"),
        F.floor(F.col("seq") / F.lit(partitions)).cast("bigint").alias("slot"),
    )
    if log is None:
        joined = placed.withColumn("end", F.lit(-1).cast("bigint"))
    else:
        ends = log.where(F.col("topic") == F.lit(topic)).groupBy("partition").agg(F.max("offset").alias("end"))
        joined = placed.join(broadcast_if_small(ends), "partition", "left")
    return joined.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        (F.coalesce(F.col("end"), F.lit(-1).cast("bigint")) + 1 + F.col("slot")).alias("offset"),
        (write_time if write_time is not None else F.current_timestamp()).alias("timestamp"),
    )


def keyed_append(
    rows: DataFrame,
    topic: str,
    partitions: int,
    order: list[str],
    key: str = "key",
    value: str = "value",
    bucket: Column | None = None,
) -> DataFrame:
    """Assign keyed records to ``topic``: the partition from the MD5 hash of the
    key bytes, offsets 0, 1, 2, ... within each partition in ``order``, so all
    records of one key land in one partition in their original order.

    Returns ``key, value, topic, partition, offset`` plus the ``order`` columns.
    """
    placed = rows.withColumn("partition", hash_partition(F.col(key), partitions))
    numbered = number_within(
        placed,
        by=["partition"],
        order=order,
        bucket=bucket if bucket is not None else position_bucket(order[0]),
        out="__pos",
    )
    return numbered.select(
        F.col(key).alias("key"),
        F.col(value).alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        F.col("__pos").alias("offset"),
        *[c for c in order if c not in ("partition", "topic", "offset", "key", "value", key, value)],
    )


def ingest_lines(
    lines: DataFrame, topic: str, partitions: int, write_time: Column | None = None, value: str = "value"
) -> DataFrame:
    """Lines to unkeyed records spread evenly over ``partitions``.

    Each line gets a dense global sequence number (``monotonically_increasing_id``
    is not dense, so per-task counts are accumulated), then partition ``seq mod n`` and offset
    ``seq div n``: offsets per partition run 0, 1, 2, ... and partition sizes
    differ by at most one.
    """
    # The id packs the Spark partition index above bit 33; that index is the
    # slice, so each task numbers its own lines and only per-task totals move.
    lines = lines.select(F.col(value).alias("line"))
    with_id = lines.withColumns({"__mid": F.monotonically_increasing_id(), "__all": F.lit(0)})
    numbered = number_within(
        with_id, by=["__all"], order=["__mid"], bucket=F.shiftright(F.col("__mid"), 33), out="seq"
    )
    return numbered.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("line"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.col("seq"), F.lit(partitions)).cast("int").alias("partition"),
        F.floor(F.col("seq") / F.lit(partitions)).cast("bigint").alias("offset"),
        (write_time if write_time is not None else F.current_timestamp()).alias("timestamp"),
    )
