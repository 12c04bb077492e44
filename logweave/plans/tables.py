"""Latest-value table jobs over the keyed change log (``preference_changes``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.codecs import count_to_bytes
from logweave.functions.text import decode_utf8
from logweave.operators import tables
from logweave.operators.appends import keyed_append
from logweave.operators.running import position_bucket
from logweave.plans.common import DEFAULT_CUTOFF, instant, log
from logweave.session import scratch_path
from logweave.sinks.files import VersionedTable, write_log

CHANGES = "preference_changes"


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return log(spark, folder, CHANGES)


def latest_value_table(spark: SparkSession, folder: str) -> DataFrame:
    """The change log as a table: latest value per key, tombstones delete."""
    return tables.latest_value_table(changes(spark, folder))


def compact_log(spark: SparkSession, folder: str) -> DataFrame:
    """The change log compacted to its last record per key and partition."""
    return tables.compact_log(changes(spark, folder))


def write_compacted_log(spark: SparkSession, folder: str, out: str) -> None:
    """Write the compacted log to a new location; the input is not touched."""
    write_log(compact_log(spark, folder), out, mode="errorifexists")


def table_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live keys per current value, zero counts kept."""
    return tables.table_group_counts(changes(spark, folder))


def table_group_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every intermediate per-value count of the change log."""
    return tables.table_group_changelog(changes(spark, folder))


def preference_history(spark: SparkSession, folder: str) -> DataFrame:
    """Who preferred what, and from when to when."""
    records = changes(spark, folder).where(F.col("key").isNotNull()).distinct()
    return tables.value_history(records).withColumns({"key": decode_utf8("key"), "value": decode_utf8("value")})


def merge_keyed_changes(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The live keys of the table stored at ``cutoff``, after applying the changes that
    arrived at or after it."""
    log_rows = changes(spark, folder)
    table = VersionedTable(spark, scratch_path(spark, "latest-values"))
    table.create(stored_values(log_rows.where(F.col("timestamp") < instant(cutoff))))
    merge_changes_into(table, log_rows.where(F.col("timestamp") >= instant(cutoff)), "after-cutoff")
    return tables.live_values(table.current())


def stored_values(log_rows: DataFrame) -> DataFrame:
    """The first version of a stored latest-value table, deleted keys included."""
    return tables.latest_records(log_rows, columns=tables.STORED_COLUMNS)


def merge_changes_into(table: VersionedTable, batch_changes: DataFrame, batch_id: str) -> bool:
    """Apply a batch of keyed changes to a stored latest-value table; a batch
    applied before is refused and leaves the table unchanged."""
    return table.merge(batch_id, lambda stored: tables.merge_latest_values(stored, batch_changes))


def publish_changelog(spark: SparkSession, folder: str, topic: str = "preference-counts", partitions: int = 3) -> DataFrame:
    """The per-value changelog as keyed records of an output log: key the value's
    UTF-8 bytes, value its count as 8 big-endian bytes, partition by MD5 of the
    key, offsets in changelog order within each partition."""
    changelog = table_group_changelog(spark, folder).select(
        F.encode("value", "UTF-8").alias("k"),
        count_to_bytes("count").alias("v"),
        F.col("offset").alias("src_offset"),
        F.col("partition").alias("src_partition"),
        "step",
    )
    appended = keyed_append(
        changelog,
        topic=topic,
        partitions=partitions,
        order=["src_offset", "src_partition", "step"],
        key="k",
        value="v",
        bucket=position_bucket("src_offset"),
    )
    return appended.select("key", "value", "topic", "partition", "offset")


LATEST_VALUE_TABLE_SQL = """
WITH records AS (
    SELECT DISTINCT key, value, "partition", "offset" FROM preference_changes WHERE key IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM records
)
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset"
FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""

TABLE_GROUP_COUNTS_SQL = """
WITH records AS (
    SELECT DISTINCT key, value, "partition", "offset" FROM preference_changes WHERE key IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM records
),
live AS (SELECT decode(value) AS value FROM ranked WHERE rn = 1 AND value IS NOT NULL)
SELECT v.value, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (SELECT DISTINCT decode(value) AS value FROM records WHERE value IS NOT NULL) v
LEFT JOIN (SELECT value, count(*) AS n FROM live GROUP BY value) c USING (value)
"""

TABLE_GROUP_CHANGELOG_SQL = """
WITH records AS (
    SELECT DISTINCT key, decode(value) AS value, "partition", "offset"
    FROM preference_changes WHERE key IS NOT NULL
),
prev AS (
    SELECT *, lag(value) OVER (PARTITION BY key ORDER BY "offset", "partition") AS previous FROM records
),
steps AS (
    SELECT "partition", "offset", 0 AS step, previous AS value, -1 AS d FROM prev WHERE previous IS NOT NULL
    UNION ALL
    SELECT "partition", "offset", 1 AS step, value, 1 AS d FROM prev WHERE value IS NOT NULL
)
SELECT "partition", "offset", step, value,
       CAST(sum(d) OVER (PARTITION BY value ORDER BY "offset", "partition", step
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM steps
"""

PUBLISH_CHANGELOG_SQL = f"""
WITH changelog AS ({TABLE_GROUP_CHANGELOG_SQL}),
placed AS (
    SELECT encode(value) AS key,
           unhex(lpad(hex(count), 16, '0')) AS value,
           CAST(('0x' || substr(md5(encode(value)), 1, 8))::BIGINT % 3 AS INTEGER) AS target,
           "offset", "partition", step
    FROM changelog
)
SELECT key, value, 'preference-counts' AS topic, target AS "partition",
       row_number() OVER (PARTITION BY target ORDER BY "offset", "partition", step) - 1 AS "offset"
FROM placed
"""

PREFERENCE_HISTORY_SQL = """
WITH records AS (
    SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM preference_changes WHERE key IS NOT NULL
),
timed AS (
    SELECT *, max("timestamp") OVER w AS valid_from, lag(value) OVER w AS previous
    FROM records WINDOW w AS (PARTITION BY key ORDER BY "offset", "partition")
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY key ORDER BY "offset", "partition") AS valid_to
    FROM timed WHERE value IS DISTINCT FROM previous
)
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset", valid_from, valid_to
FROM periods WHERE value IS NOT NULL
"""
