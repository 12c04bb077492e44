"""Change logs read as tables: latest value per key, compaction, and aggregates
over a changing table that retract old values.

A change log row is ``key, value`` plus its position: a non-null value upserts
the key, a null value (tombstone) deletes it.  A key's current value is that of
its record with the greatest offset, ties broken by the greatest partition.
Keys are compared as exact bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from logweave.functions.text import decode_utf8
from logweave.operators.running import position_bucket, previous_value, running_totals
from logweave.sources.logs import ENVELOPE_COLUMNS

LOG_ORDER = ["offset", "partition"]
# What a stored latest-value table keeps of a key's latest record.
STORED_COLUMNS = ("value", "partition", "offset")


def latest_records(changes: DataFrame, keys=("key",), columns=tuple(ENVELOPE_COLUMNS)) -> DataFrame:
    """The latest record per key, tombstones included, with ``columns`` of it.

    Redelivered copies are equal, so no de-duplication shuffle is needed: the
    per-key maximum is combined map-side and a hot key leaves each task as one
    partial row.  Only ``columns`` travel through the shuffle.
    """
    position = F.struct(*[F.col(c) for c in LOG_ORDER])
    record = F.struct(*[F.col(c) for c in dict.fromkeys([*keys, *columns])])
    latest = (
        changes.where(F.col("key").isNotNull())
        .groupBy(*keys)
        .agg(F.max_by(record, position).alias("r"))
    )
    return latest.select("r.*")


def latest_value_table(changes: DataFrame, key_bytes: bool = False) -> DataFrame:
    """Live keys of a change log with their current value and its position.
    A key whose latest record is a tombstone has no row; an empty value is a
    value, not a delete.  With ``key_bytes`` keys stay as sent, which tells keys
    apart that are not valid UTF-8."""
    return live_values(latest_records(changes, columns=STORED_COLUMNS), key_bytes)


def live_values(stored: DataFrame, key_bytes: bool = False) -> DataFrame:
    """The live keys of a stored table (see ``merge_latest_values``), values as text."""
    key = F.col("key") if key_bytes else decode_utf8("key").alias("key")
    return stored.where(F.col("value").isNotNull()).select(
        key, decode_utf8("value").alias("value"), "partition", "offset"
    )


def compact_log(changes: DataFrame) -> DataFrame:
    """The log rewritten to its last record per (topic, partition, key bytes),
    tombstones and original offsets kept, so the table it yields is unchanged."""
    return latest_records(changes, keys=("topic", "partition", "key")).select(*ENVELOPE_COLUMNS)


def table_group_counts(changes: DataFrame) -> DataFrame:
    """For each value that any record carries, how many live keys hold it now
    (0 kept).  Values are compared exactly after UTF-8 decoding."""
    current = latest_value_table(changes).groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    seen = (
        changes.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .select(decode_utf8("value").alias("value"))
        .distinct()
    )
    return seen.join(current, "value", "left").select(
        "value", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def value_changelog(
    records: DataFrame, key: str, value: str, held: DataFrame | None = None, counts: DataFrame | None = None
) -> DataFrame:
    """Every intermediate per-value count of a changing table.

    ``records`` holds one row per change with ``key``, ``value`` (null deletes),
    ``partition`` and ``offset``.  Changes apply in (offset, partition) order.
    For each change: if the key held a value, a step-0 row for that value with
    its count after subtracting one; then, for a non-null new value, a step-1 row
    with its count after adding one.  Both levels (previous value per key,
    running count per value) are skew-safe; a value like RED may hold a third of
    all changes.

    To go on from earlier changes, give what each key ``held`` after them (key and
    value) and the ``counts`` (value and count); both enter as first rows.
    """
    before_all = [F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset")]
    changes = records.select(key, value, "partition", "offset")
    if held is not None:
        changes = changes.union(held.select(key, value, *before_all))
    with_prev = previous_value(
        changes, by=[key], order=LOG_ORDER, bucket=position_bucket("offset"), value=value
    ).where(F.col("offset") >= 0)
    events = F.filter(
        F.array(
            F.when(
                F.col("previous").isNotNull(),
                F.struct(F.lit(0).alias("step"), F.col("previous").alias("v"), F.lit(-1).cast("bigint").alias("d")),
            ),
            F.when(
                F.col(value).isNotNull(),
                F.struct(F.lit(1).alias("step"), F.col(value).alias("v"), F.lit(1).cast("bigint").alias("d")),
            ),
        ),
        lambda e: e.isNotNull(),
    )
    steps = with_prev.select("partition", "offset", F.inline(events))
    if counts is not None:
        steps = steps.union(counts.select(*before_all, F.lit(-1), value, "count"))
    counted = running_totals(
        steps,
        by=["v"],
        order=["offset", "partition", "step"],
        bucket=position_bucket("offset"),
        sums={"count": F.col("d")},
    ).where(F.col("offset") >= 0)
    return counted.select("partition", "offset", F.col("step").cast("int").alias("step"), F.col("v").alias(value), "count")


def table_group_changelog(changes: DataFrame) -> DataFrame:
    """``value_changelog`` of a raw change log: one change per record identity,
    keys as bytes, values decoded from UTF-8."""
    records = (
        changes.where(F.col("key").isNotNull())
        .select("key", decode_utf8("value").alias("value"), "topic", "partition", "offset")
        .distinct()
    )
    return value_changelog(records, key="key", value="value")


def value_history(records: DataFrame) -> DataFrame:
    """Every period in which a key held a value, to look up any past state.

    ``records`` holds one row per change: key, value (null deletes), partition, offset
    and timestamp.  A record that leaves the value as it is starts no period.  A period
    is valid from the greatest timestamp of the key so far, so a late one never turns
    time back, to that of the record that ends it; null while it runs.
    """
    bucket = position_bucket("offset")
    timed = running_totals(records, ["key"], LOG_ORDER, bucket, maxes={"valid_from": F.col("timestamp")})
    after = previous_value(timed, by=["key"], order=LOG_ORDER, bucket=bucket, value="value")
    changes = after.where(~F.col("value").eqNullSafe(F.col("previous"))).select(
        "key", "value", *LOG_ORDER, "valid_from", (-F.col("offset")).alias("back"), (-F.col("partition")).alias("side")
    )
    ended = previous_value(
        changes, by=["key"], order=["back", "side"], bucket=position_bucket("back"), value="valid_from", out="valid_to"
    )
    return ended.where(F.col("value").isNotNull()).select(
        "key", "value", "partition", "offset", "valid_from", "valid_to"
    )


def merge_latest_values(stored: DataFrame, batch_changes: DataFrame) -> DataFrame:
    """A stored latest-value table after applying a batch of keyed changes.

    The stored table holds each key's latest record as ``key, value, partition,
    offset``, keys and values as sent.  Deleted keys stay in it with a null value, so
    that an older record arriving later can't revive them; ``live_values`` leaves them
    out.  A record of the batch applies if it is later than the stored one.  The result
    doesn't depend on how the log is cut into batches, nor on repeated batches.
    """
    columns = ["key", *STORED_COLUMNS]
    return latest_records(stored.select(*columns).unionByName(batch_changes.select(*columns)), columns=STORED_COLUMNS)
