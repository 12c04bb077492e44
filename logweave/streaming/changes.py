"""Streams that emit every intermediate result, or take back earlier ones.

One account, user or value may hold a large share of a micro-batch.  Each micro-batch is
therefore computed like a batch job, which cuts busy keys into slices of log positions.
What earlier micro-batches left behind, one row per key, enters as the key's first row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.codecs import count_to_bytes
from logweave.functions.text import decode_utf8
from logweave.operators import balances, tables, transactions
from logweave.operators.appends import keyed_append
from logweave.operators.running import position_bucket, reusable
from logweave.sources.logs import IDENTITY
from logweave.streaming.carried import CarriedTable
from logweave.streaming.runner import run_available
from logweave.streaming.seen import first_deliveries


def _position() -> Column:
    return F.struct("offset", "partition")


def _of_these_keys(carried: DataFrame, rows: DataFrame) -> DataFrame:
    return carried.join(rows.select("key").distinct(), "key", "left_semi")


def start_running_balances(
    ledger_stream: DataFrame,
    checkpoint: str,
    sink: str,
    publish: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """One row per accepted transaction with its account's balance after it, written to
    ``sink/rows``.  Micro-batches must arrive in offset order; their size doesn't matter.
    ``publish`` gets the rows of each micro-batch and its number."""
    totals = CarriedTable(f"{sink}/totals", "key", "key string, count long, balance long, time timestamp")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, new = batch.sparkSession, reusable(batch)
        opening = _of_these_keys(totals.before(spark, batch_id), new)
        rows = f"{sink}/rows/batch_id={batch_id}"
        balances.running_balances(new, opening).write.mode("overwrite").parquet(rows)
        written = spark.read.parquet(rows)
        last = written.groupBy("key").agg(F.max_by(F.struct("count", "balance", "time"), _position()).alias("last"))
        totals.store(last.select("key", "last.*"), batch_id)
        if publish:
            publish(written, batch_id)

    accepted = transactions.classify_transactions(ledger_stream).where(F.col("reason").isNull())
    rows = accepted.select(decode_utf8("key").alias("key"), "amount", "time", *IDENTITY)
    run_available(first_deliveries(rows), checkpoint, write, "append")


def start_value_changelog(
    changes: DataFrame, checkpoint: str, sink: str, publish: Callable[[DataFrame, int], None] | None = None
) -> None:
    """The changelog of how many keys hold each value, written to ``sink/rows``.

    ``changes`` streams ``key, value, topic, partition, offset`` in log order; a null
    value deletes.  ``publish`` is as in ``start_running_balances``.
    """
    held = CarriedTable(f"{sink}/held", "key", f"key {_kind(changes, 'key')}, value string")
    counts = CarriedTable(f"{sink}/counts", "value", "value string, count long")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, new = batch.sparkSession, reusable(batch)
        before = _of_these_keys(held.before(spark, batch_id), new)
        rows = f"{sink}/rows/batch_id={batch_id}"
        changelog = tables.value_changelog(new, "key", "value", before, counts.before(spark, batch_id))
        changelog.write.mode("overwrite").parquet(rows)
        written = spark.read.parquet(rows)
        last = written.groupBy("value").agg(F.max_by("count", F.struct("offset", "partition", "step")).alias("count"))
        counts.store(last, batch_id)
        now = new.groupBy("key").agg(F.max_by(F.struct("value"), _position()).alias("last"))
        held.store(now.select("key", "last.value"), batch_id)
        if publish:
            publish(written, batch_id)

    run_available(first_deliveries(changes), checkpoint, write, "append")


def start_retracting_counts(changes: DataFrame, checkpoint: str, sink: str) -> CarriedTable:
    """How many keys hold each value now, over a stream of ``key, value, partition,
    offset`` that may arrive in any order and more than once.

    Returns the table of counts: every value that was ever seen, 0 where no key holds it
    any more.  Each micro-batch stores the counts of the values it saw or changed.
    """
    held = CarriedTable(
        f"{sink}/held", "key", f"key {_kind(changes, 'key')}, value string, partition int, offset long"
    )
    counts = CarriedTable(f"{sink}/counts", "value", "value string, count long")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, new = batch.sparkSession, reusable(batch)
        latest = tables.latest_records(new, columns=tables.STORED_COLUMNS)
        before = held.before(spark, batch_id).select("key", F.struct(*tables.STORED_COLUMNS).alias("old"))
        later = F.struct("old.offset", "old.partition") < _position()
        changed = latest.join(before, "key", "left").where(F.col("old").isNull() | later)
        steps = F.array(
            F.struct(F.col("value"), F.lit(1).alias("change")), F.struct("old.value", F.lit(-1).alias("change"))
        )
        seen = new.select("value", F.lit(0).alias("change"))
        change = changed.select(F.inline(steps)).union(seen).where(F.col("value").isNotNull())
        sums = change.groupBy("value").agg(F.sum("change").alias("change"))
        total = F.coalesce("count", F.lit(0)) + F.col("change")
        counts.store(
            sums.join(counts.before(spark, batch_id), "value", "left").select("value", total.alias("count")), batch_id
        )
        held.store(changed.select("key", *tables.STORED_COLUMNS), batch_id)

    run_available(changes, checkpoint, write, "append")
    return counts


def _kind(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def publish_counts(sink: str, topic: str, partitions: int) -> Callable[[DataFrame, int], None]:
    """Publish changelog rows as keyed records of an output log: key the value's bytes,
    value its count as 8 bytes, offsets going on from batch to batch."""

    def publish(rows: DataFrame, batch_id: int) -> None:
        records = rows.select(
            F.encode("value", "UTF-8").alias("k"),
            count_to_bytes("count").alias("v"),
            F.col("offset").alias("source_offset"),
            F.col("partition").alias("source_partition"),
            "step",
        )
        order = ["source_offset", "source_partition", "step"]
        append_in_order(records, order, sink, topic, partitions, batch_id)

    return publish


def append_in_order(
    records: DataFrame, order: list[str], sink: str, topic: str, partitions: int, batch_id: int, keep: tuple = ()
) -> None:
    """Append keyed records ``k, v`` of one micro-batch to ``sink/published``, one
    partition per key, each partition going on where the last batch ended."""
    placed = keyed_append(
        records, topic, partitions, order, key="k", value="v", bucket=position_bucket("source_offset")
    ).select("key", "value", "topic", "partition", "offset", *keep)
    ends = CarriedTable(f"{sink}/ends", "partition", "partition int, next_offset long")
    # One row per partition.
    before = F.broadcast(ends.before(placed.sparkSession, batch_id))
    shifted = placed.join(before, "partition", "left").withColumn(
        "offset", F.coalesce("next_offset", F.lit(0)) + F.col("offset")
    )
    path = f"{sink}/published/batch_id={batch_id}"
    shifted.select(*placed.columns).write.mode("overwrite").parquet(path)
    written = placed.sparkSession.read.parquet(path)
    ends.store(written.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")), batch_id)
