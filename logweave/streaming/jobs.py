"""Streaming jobs over log dumps, each run until the available input is read.

Every job keeps its progress and state in a checkpoint and writes through a
replay-safe sink (``batch_id=N`` folders overwritten on replay), so it can be
stopped and restarted at any micro-batch without losing or repeating output.
The ``(spark, folder)`` functions run a job over a folder's dump and return the
resulting table; the ``start_*`` functions are the reusable jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.codecs import bytes_to_count, count_to_bytes, format_instant, json_bytes
from logweave.functions.text import decode_utf8
from logweave.operators import balances, choices, transactions, words
from logweave.operators.fold import PEAK_SEED, PEAK_STATE, fold_by_key, peak_combine, peak_step
from logweave.plans.common import log
from logweave.session import prepare, scratch_path
from logweave.sources.logs import IDENTITY, stream_log
from logweave.streaming.carried import CarriedTable
from logweave.streaming.changes import (
    append_in_order,
    publish_counts,
    start_retracting_counts,
    start_running_balances,
    start_value_changelog,
)
from logweave.streaming.replay import replay_in_slices
from logweave.streaming.runner import (
    await_all,
    batch_folder_writer,
    latest_per_key,
    read_batches,
    run_available,
    start_available,
    start_log_sink,
    stream_table,
)
from logweave.streaming.seen import first_deliveries

# ---------------------------------------------------------------- word counts


def start_word_count(lines: DataFrame, checkpoint: str, sink: str) -> None:
    """Incremental word counts: each micro-batch emits only the words whose
    count changed, as keyed records (word bytes, 8-byte count)."""
    counts = words.word_count(lines)
    encode = lambda b, _: b.select(F.encode("word", "UTF-8").alias("key"), count_to_bytes("count").alias("value"))
    run_available(counts, checkpoint, batch_folder_writer(sink, encode), "update")


def word_count_streaming(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    run = scratch_path(spark, "word-count")
    start_word_count(stream_table(spark, folder, "text_line_records"), f"{run}/checkpoint", f"{run}/out")
    latest = latest_per_key(read_batches(spark, f"{run}/out"), ["key"])
    return latest.select(decode_utf8("key").alias("word"), bytes_to_count("value").alias("count"))


# ------------------------------------------------------------------- balances


def balance_updates(ledger_stream: DataFrame) -> DataFrame:
    """Balances per account maintained over a ledger stream: accepted
    transactions, redelivered identities dropped, then a stateful aggregate."""
    accepted = transactions.classify_transactions(ledger_stream).where(F.col("reason").isNull())
    return balances.account_balances(
        first_deliveries(accepted.select(decode_utf8("key").alias("key"), "amount", "time", *IDENTITY))
    )


def start_account_balances(ledger_stream: DataFrame, checkpoint: str, sink: str, rejects: str) -> None:
    """The streaming balance job: rejects go to a quarantine table, balance
    updates to a keyed JSON output log; both exactly once per batch."""
    rejected = transactions.classify_transactions(ledger_stream).where(F.col("reason").isNotNull())
    quarantine = start_available(
        first_deliveries(rejected.select("topic", "partition", "offset", "key", "value", "reason")),
        f"{checkpoint}/rejects",
        batch_folder_writer(rejects),
        "append",
    )

    def to_records(batch, _):
        return batch.select(
            F.encode("key", "UTF-8").alias("key"),
            json_bytes(count=F.col("count"), balance=F.col("balance"), time=format_instant("time")).alias("value"),
        )

    updates = start_available(
        balance_updates(ledger_stream), f"{checkpoint}/balances", batch_folder_writer(sink, to_records)
    )
    await_all([quarantine, updates])


BALANCE_JSON = "count BIGINT, balance BIGINT, time STRING"


def read_balance_log(spark: SparkSession, sink: str) -> DataFrame:
    """The balance table described by the keyed JSON output log."""
    latest = latest_per_key(read_batches(spark, sink), ["key"])
    body = F.from_json(decode_utf8("value"), BALANCE_JSON)
    return latest.select(decode_utf8("key").alias("key"), body.alias("b")).select(
        "key", "b.count", "b.balance", F.to_timestamp("b.time").alias("time")
    )


def _run_balances(spark: SparkSession, folder: str) -> str:
    prepare(spark)
    run = scratch_path(spark, "balances")
    start_account_balances(
        stream_table(spark, folder, "ledger_records"), f"{run}/checkpoint", f"{run}/out", f"{run}/rejects"
    )
    return run


def account_balances_streaming(spark: SparkSession, folder: str) -> DataFrame:
    run = _run_balances(spark, folder)
    return read_balance_log(spark, f"{run}/out")


def read_balance_state(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming balance job, stop it, then read its aggregation state
    straight from the checkpoint as an ordinary table."""
    run = _run_balances(spark, folder)
    return balance_state_table(spark, f"{run}/checkpoint/balances")


def _balance_state(spark: SparkSession, checkpoint: str, **options: int | bool) -> DataFrame:
    """State rows of a stopped balance job, with the reader's other columns."""
    reader = spark.read.format("statestore").option("operatorId", _aggregate_operator(spark, checkpoint))
    state = reader.options(**options).load(checkpoint)
    count, total, latest = (F.col(f"value.`{name}`") for name in state.schema["value"].dataType.names[:3])
    return state.select(
        *(name for name in state.columns if name not in ("key", "value", "partition_id")),
        F.col(f"key.`{state.schema['key'].dataType.names[0]}`").alias("key"),
        count.cast("bigint").alias("count"),
        total.cast("bigint").alias("balance"),
        F.greatest(latest, balances.epoch()).alias("time"),
    )


def balance_state_table(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """The per-account state of a stopped balance job after its last micro-batch, or an
    earlier one whose state is still kept."""
    return _balance_state(spark, checkpoint, **({} if batch_id is None else {"batchId": batch_id}))


def balance_changes(spark: SparkSession, checkpoint: str, before: int, after: int) -> DataFrame:
    """Accounts whose state changed after micro-batch ``before`` and up to ``after``, with
    the state after each of the two (null if there was none).

    Reads the changes that the state store logged in between; only the old values need
    the whole state.
    """
    changes = _balance_state(
        spark, checkpoint, readChangeFeed=True, changeStartBatchId=before + 1, changeEndBatchId=after
    )
    names = ["count", "balance", "time"]
    new = latest_per_key(changes.select("batch_id", "key", *names), ["key"])
    old = balance_state_table(spark, checkpoint, before)
    return new.withColumnsRenamed({n: f"new_{n}" for n in names}).join(
        old.withColumnsRenamed({n: f"old_{n}" for n in names}), "key", "left"
    ).select("key", *(f"old_{n}" for n in names), *(f"new_{n}" for n in names))


def _aggregate_operator(spark: SparkSession, checkpoint: str) -> int:
    meta = spark.read.format("state-metadata").load(checkpoint)
    return int(meta.where(F.col("operatorName").contains("stateStore")).agg(F.max("operatorId")).first()[0])


# Record times that cut the ledger into the micro-batches of a replay.
REPLAY_BOUNDS = (datetime(2026, 3, 11, tzinfo=timezone.utc), datetime(2026, 3, 21, tzinfo=timezone.utc))


def _replay_balances(spark: SparkSession, folder: str, bounds: Sequence[datetime]) -> str:
    """Run the streaming balance job over the ledger in slices of record time."""
    run = scratch_path(spark, "balance-replay")
    job = lambda stream: start_account_balances(stream, f"{run}/checkpoint", f"{run}/out", f"{run}/rejects")
    replay_in_slices(log(spark, folder, "ledger_records"), bounds, f"{run}/inbox", job)
    return run


def balance_updates_log(spark: SparkSession, folder: str, bounds: Sequence[datetime] = REPLAY_BOUNDS) -> DataFrame:
    """The output log of the balance job, for readers that keep their own copy of the
    balances: one keyed JSON record per account that changed in a micro-batch."""
    updates = read_batches(spark, f"{_replay_balances(spark, folder, bounds)}/out")
    return updates.select(F.col("batch_id").cast("int").alias("batch"), "key", "value")


def balance_state_changes(spark: SparkSession, folder: str, bounds: Sequence[datetime] = REPLAY_BOUNDS) -> DataFrame:
    """Accounts that changed between the first and the last micro-batch of the stopped
    balance job, read from its saved state: what an audit of a run asks for."""
    return balance_changes(spark, f"{_replay_balances(spark, folder, bounds)}/checkpoint/balances", 0, len(bounds))


# ------------------------------------------------------- running balances


def running_balances_streaming(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    run = scratch_path(spark, "running")
    start_running_balances(stream_table(spark, folder, "ledger_records"), f"{run}/checkpoint", f"{run}/out")
    return read_batches(spark, f"{run}/out/rows").drop("batch_id")


# ------------------------------------------------------ latest-value tables


def latest_value_updates(changes: DataFrame) -> DataFrame:
    """Per key, the record with the greatest (offset, partition) so far,
    tombstones kept in state, in any arrival order."""
    position = F.struct("offset", "partition")
    latest = changes.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.max_by(F.struct("value", "partition", "offset"), position).alias("r")
    )
    return latest.select("key", "r.value", "r.partition", "r.offset")


def latest_value_table_streaming(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    run = scratch_path(spark, "latest")
    stream = stream_table(spark, folder, "preference_changes")
    run_available(latest_value_updates(stream), f"{run}/checkpoint", batch_folder_writer(f"{run}/out"))
    table = latest_per_key(read_batches(spark, f"{run}/out"), ["key"]).where(F.col("value").isNotNull())
    return table.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "partition", "offset")


def table_group_counts_streaming(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    run = scratch_path(spark, "group-counts")
    changes = keyed_changes(stream_table(spark, folder, "preference_changes"))
    return start_retracting_counts(changes, f"{run}/checkpoint", f"{run}/out").latest(spark)


def keyed_changes(log_stream: DataFrame) -> DataFrame:
    """Records of a keyed change log with their values as text."""
    return log_stream.where(F.col("key").isNotNull()).select("key", decode_utf8("value").alias("value"), *IDENTITY)


def choice_changes(vote_stream: DataFrame) -> DataFrame:
    """Accepted votes as changes of the choice that each user holds."""
    parsed = choices.parse_votes_columns(vote_stream).where(F.col("reason").isNull())
    return parsed.select(F.col("user").alias("key"), F.col("choice").alias("value"), *IDENTITY)


def favourite_choice_counts_streaming(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    run = scratch_path(spark, "choice-counts")
    changes = choice_changes(stream_table(spark, folder, "vote_records"))
    counts = start_retracting_counts(changes, f"{run}/checkpoint", f"{run}/out").latest(spark)
    return counts.withColumnRenamed("value", "choice")


def start_keyed_balance_log(
    ledger_stream: DataFrame, checkpoint: str, sink: str, topic: str = "ledger-balances", partitions: int = 6
) -> None:
    """Every intermediate balance appended to a keyed output log: one partition
    per account (MD5 of the key), per-key order kept across micro-batches
    because each batch continues the offsets of the previous ones."""

    def publish(rows: DataFrame, batch_id: int) -> None:
        records = rows.select(
            F.encode("key", "UTF-8").alias("k"),
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
            json_bytes(count=F.col("count"), balance=F.col("balance"), time=format_instant("time")).alias("v"),
        )
        order = ["source_offset", "source_partition"]
        append_in_order(records, order, sink, topic, partitions, batch_id, ("source_partition", "source_offset"))

    start_running_balances(ledger_stream, checkpoint, sink, publish)


def start_publish_changelog(
    changes_stream: DataFrame, checkpoint: str, sink: str, topic: str = "preference-counts", partitions: int = 3
) -> None:
    """Streaming form of the published per-value changelog of a keyed change log, with
    output offsets continuing per partition across batches and restarts."""
    publish = publish_counts(sink, topic, partitions)
    start_value_changelog(keyed_changes(changes_stream), checkpoint, sink, publish)


def favourite_choice_changelog_streaming(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    run = scratch_path(spark, "choice-changelog")
    start_value_changelog(
        choice_changes(stream_table(spark, folder, "vote_records")), f"{run}/checkpoint", f"{run}/out"
    )
    return read_batches(spark, f"{run}/out/rows").drop("batch_id").withColumnRenamed("value", "choice")


# ------------------------------------------------------------- custom folds


def custom_fold_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Example user fold over the ledger in log order: per account the count,
    the balance and the highest running balance it ever reached."""
    ledger = log(spark, folder, "ledger_records")
    # Only what the fold reads goes to Python.
    txns = transactions.decode_transactions(ledger).select("key", "amount", "offset", "partition")
    return fold_by_key(txns, "key", ["offset", "partition"], PEAK_SEED, peak_step, PEAK_STATE, combine=peak_combine)


# ------------------------------------------------------- record-level streams


def start_dedupe(log_stream: DataFrame, checkpoint: str, sink: str) -> None:
    """Copy a log to a new location with redelivered identities removed, also across
    micro-batches and restarts."""
    run_available(first_deliveries(log_stream), checkpoint, batch_folder_writer(sink), "append")


def start_uppercase(log_stream: DataFrame, checkpoint: str, sink: str) -> None:
    """Upper-cased records with their metadata; the checkpoint keeps the read
    position, so a restart continues after the last processed file or offset."""
    from logweave.operators.records import uppercase_records

    run_available(uppercase_records(log_stream), checkpoint, batch_folder_writer(sink), "append")


def start_staged_choices(vote_stream: DataFrame, checkpoint: str, staged_log: str) -> None:
    """First stage of the choice job: accepted votes appended to a keyed log (user to
    choice), partitioned by a hash of the user.

    Spark's own file sink lists the files of finished micro-batches in the log's folder,
    and its readers open no others.  A failed and repeated micro-batch is therefore read
    once, by a second job that runs at the same time too.
    """
    from logweave.plans.choices import staged_choice_log

    votes = first_deliveries(choice_changes(vote_stream)).withColumnsRenamed({"key": "user", "value": "choice"})
    staged = staged_choice_log(choices.stage_user_choices(votes))
    await_all([start_log_sink(staged, checkpoint, staged_log)])


def start_counts_from_staged(spark: SparkSession, staged_log: str, checkpoint: str, sink: str) -> CarriedTable:
    """Second stage: read the staged keyed log as a table with its own
    checkpoint and maintain users per choice, retracting old choices."""
    staged = stream_log(spark, staged_log)
    keyed = staged.select(
        decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "partition", "offset"
    )
    return start_retracting_counts(keyed, checkpoint, sink)
