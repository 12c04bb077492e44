"""Jobs over all record logs of a folder, or over the multi-topic message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import logstats, records
from logweave.plans.common import all_logs, log
from logweave.sinks.files import write_text_lines
from logweave.sources.logs import EARLIEST, LATEST, scan_from_position as scan_positions
from logweave.sources.logs import subscribe_pattern as by_pattern
from logweave.sources.logs import subscribe_topics as by_topics

MESSAGES = "message_records"

# Example start positions for ``scan_from_position``.
EXAMPLE_STARTS = {
    ("demo-orders", 0): 1000,
    ("demo-orders", 1): EARLIEST,
    ("first-topic", 2): LATEST,
}


def describe_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: rows, records, offsets, null keys, tombstones, times."""
    return logstats.describe_log(all_logs(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing positions inside each partition."""
    return logstats.offset_gaps(all_logs(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Record identities delivered more than once."""
    return logstats.duplicate_deliveries(all_logs(spark, folder))


def keys_split_across_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that occur in more than one partition of a topic."""
    return logstats.keys_split_across_partitions(all_logs(spark, folder))


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic's ten busiest keys and their share of the topic."""
    return logstats.hot_keys(all_logs(spark, folder))


def records_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per key in every topic."""
    return logstats.records_per_key(all_logs(spark, folder))


def late_record_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Records stamped earlier than an earlier offset of their partition."""
    return logstats.late_record_timestamps(all_logs(spark, folder))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys per topic."""
    return logstats.approx_distinct_keys(all_logs(spark, folder))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return log(spark, folder, MESSAGES)


def subscribe_topics(spark: SparkSession, folder: str, topics=("demo-orders", "first-topic")) -> DataFrame:
    """Rows of a chosen list of topics of the message log."""
    return by_topics(messages(spark, folder), topics)


def subscribe_pattern(spark: SparkSession, folder: str, pattern: str = "demo-.*") -> DataFrame:
    """Rows of every topic whose whole name matches ``pattern``."""
    return by_pattern(messages(spark, folder), pattern)


def scan_from_position(spark: SparkSession, folder: str, starts=None) -> DataFrame:
    """Rows of the message log from chosen start positions per partition."""
    return scan_positions(messages(spark, folder), EXAMPLE_STARTS if starts is None else starts)


def route_partitions(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Message-log rows with a target partition among ``n``."""
    return records.route_partitions(messages(spark, folder), n)


def uppercase_records(spark: SparkSession, folder: str) -> DataFrame:
    """Message-log rows with metadata and the value upper-cased."""
    return records.uppercase_records(messages(spark, folder))


def transcode_string_records(spark: SparkSession, folder: str) -> DataFrame:
    """Message-log keys and values decoded to text."""
    return records.transcode_records(messages(spark, folder))


def log_records_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """One readable line per message-log row."""
    return records.records_as_text(messages(spark, folder))


def write_records_as_text(spark: SparkSession, folder: str, out: str) -> None:
    """Write the readable lines as text files."""
    write_text_lines(log_records_as_text(spark, folder), out)


ALL_LOGS_SQL = """
SELECT * FROM ledger_records UNION ALL SELECT * FROM text_line_records
UNION ALL SELECT * FROM vote_records UNION ALL SELECT * FROM preference_changes
UNION ALL SELECT * FROM message_records
"""

DESCRIBE_LOG_SQL = f"""
WITH logs AS ({ALL_LOGS_SQL}),
records AS (
    SELECT topic, "partition", "offset", count(*) AS copies,
           bool_or(key IS NULL) AS null_key, bool_or(value IS NULL) AS null_value,
           min("timestamp") AS first_ts, max("timestamp") AS last_ts
    FROM logs GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", CAST(sum(copies) AS BIGINT) AS rows, count(*) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE null_key) AS null_keys, count(*) FILTER (WHERE null_value) AS tombstones,
       min(first_ts) AS first_timestamp, max(last_ts) AS last_timestamp
FROM records GROUP BY topic, "partition"
"""

DUPLICATE_DELIVERIES_SQL = f"""
WITH logs AS ({ALL_LOGS_SQL})
SELECT topic, "partition", "offset", count(*) AS copies FROM logs
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = f"""
WITH logs AS ({ALL_LOGS_SQL}),
offsets AS (SELECT DISTINCT topic, "partition", "offset" FROM logs),
nexts AS (
    SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM offsets
)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM nexts WHERE nxt - "offset" > 1
"""

RECORDS_PER_KEY_SQL = f"""
WITH logs AS ({ALL_LOGS_SQL})
SELECT topic, key, count(*) AS rows FROM logs WHERE key IS NOT NULL GROUP BY topic, key
"""

HOT_KEYS_SQL = f"""
WITH logs AS ({ALL_LOGS_SQL}),
per_key AS (SELECT topic, key, count(*) AS rows FROM logs WHERE key IS NOT NULL GROUP BY topic, key),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY rows DESC, key ASC) AS rank FROM per_key
),
totals AS (SELECT topic, count(*) AS n FROM logs GROUP BY topic)
SELECT r.topic, CAST(r.rank AS INTEGER) AS rank, r.key, r.rows, r.rows / t.n AS share
FROM ranked r JOIN totals t USING (topic) WHERE r.rank <= 10
"""

KEYS_SPLIT_ACROSS_PARTITIONS_SQL = f"""
WITH logs AS ({ALL_LOGS_SQL}),
records AS (SELECT DISTINCT topic, "partition", "offset", key FROM logs WHERE key IS NOT NULL)
SELECT topic, key, list_sort(list(DISTINCT "partition")) AS partitions, count(*) AS records
FROM records GROUP BY topic, key HAVING count(DISTINCT "partition") > 1
"""

LATE_RECORD_TIMESTAMPS_SQL = f"""
WITH logs AS ({ALL_LOGS_SQL}),
records AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM logs),
seen AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_timestamp
    FROM records
)
SELECT topic, "partition", "offset", "timestamp", prior_max_timestamp,
       (epoch_us(prior_max_timestamp) - epoch_us("timestamp")) / 1000000.0 AS seconds_behind
FROM seen WHERE "timestamp" < prior_max_timestamp
"""

SUBSCRIBE_TOPICS_SQL = """
SELECT * FROM message_records WHERE topic IN ('demo-orders', 'first-topic')
"""

SUBSCRIBE_PATTERN_SQL = """
SELECT * FROM message_records WHERE regexp_full_match(topic, 'demo-.*')
"""

SCAN_FROM_POSITION_SQL = """
SELECT * FROM message_records
WHERE CASE WHEN topic = 'demo-orders' AND "partition" = 0 THEN "offset" >= 1000
           WHEN topic = 'demo-orders' AND "partition" = 1 THEN true
           WHEN topic = 'first-topic' AND "partition" = 2 THEN false
           ELSE true END
"""

ROUTE_PARTITIONS_SQL = """
SELECT *, CAST(CASE WHEN key IS NOT NULL THEN ('0x' || substr(md5(key), 1, 8))::BIGINT % 4
                    ELSE "offset" % 4 END AS INTEGER) AS new_partition
FROM message_records
"""

DEDUPE_RETRIES_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM ledger_records
"""

COMPACT_LOG_SQL = """
WITH records AS (SELECT DISTINCT * FROM preference_changes WHERE key IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
    FROM records
)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM ranked WHERE rn = 1
"""
