"""Consumer-group jobs: pending records, lag and committing positions, over
all logs of a folder and its ``consumer_positions`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import positions as pos
from logweave.operators import repartition as moves
from logweave.plans.common import all_logs, positions
from logweave.session import scratch_path
from logweave.sinks.files import VersionedTable, write_table


def read_from_committed_positions(spark: SparkSession, folder: str) -> DataFrame:
    """For every group, the log rows it has not consumed yet."""
    return pos.pending_records(positions(spark, folder), all_logs(spark, folder))


def advance_committed_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The positions table after each group committed what it read."""
    return pos.advance_positions(positions(spark, folder), all_logs(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Committed position, log end, lag and pending records per group and partition."""
    return pos.consumer_lag(positions(spark, folder), all_logs(spark, folder))


def repartition_logs(spark: SparkSession, folder: str, partitions: int = 3) -> DataFrame:
    """Rewrite all logs of a folder to ``partitions`` partitions each and give every
    consumer group its positions there, before readers are switched over.

    The new logs and positions are written to the scratch space; the old ones stay.
    """
    out = scratch_path(spark, "repartitioned")
    write_table(moves.repartitioned(all_logs(spark, folder), partitions), f"{out}/logs", partition_by=["topic", "partition"])
    moved = spark.read.parquet(f"{out}/logs")
    write_table(moves.moved_positions(positions(spark, folder), moved, partitions), f"{out}/positions")
    return spark.read.parquet(f"{out}/positions")


def commit_after_processing(table: VersionedTable, logs: DataFrame, process, batch_id: str) -> bool:
    """Read each group's pending records, hand them to ``process`` (which must
    finish its writes), and only then upsert the new positions into the stored
    positions table.  A batch id committed before is refused."""
    if table.applied(batch_id):
        return False
    process(pos.pending_records(table.current(), logs))
    return table.merge(batch_id, lambda stored: pos.advance_positions(stored, logs))


_LOGS = """
SELECT * FROM ledger_records UNION ALL SELECT * FROM text_line_records
UNION ALL SELECT * FROM vote_records UNION ALL SELECT * FROM preference_changes
UNION ALL SELECT * FROM message_records
"""

READ_FROM_COMMITTED_POSITIONS_SQL = f"""
WITH logs AS ({_LOGS}),
subs AS (SELECT DISTINCT group_id, topic FROM consumer_positions)
SELECT s.group_id, l.key, l.value, l.topic, l."partition", l."offset", l."timestamp"
FROM logs l JOIN subs s ON l.topic = s.topic
LEFT JOIN consumer_positions p
  ON p.group_id = s.group_id AND p.topic = l.topic AND p."partition" = l."partition"
WHERE p.next_offset IS NULL OR l."offset" >= p.next_offset
"""

ADVANCE_COMMITTED_POSITIONS_SQL = f"""
WITH pending AS ({READ_FROM_COMMITTED_POSITIONS_SQL}),
read_to AS (
    SELECT group_id, topic, "partition", max("offset") + 1 AS read_to FROM pending
    GROUP BY group_id, topic, "partition"
)
SELECT coalesce(p.group_id, r.group_id) AS group_id, coalesce(p.topic, r.topic) AS topic,
       coalesce(p."partition", r."partition") AS "partition",
       greatest(p.next_offset, r.read_to) AS next_offset
FROM consumer_positions p FULL OUTER JOIN read_to r
  ON p.group_id = r.group_id AND p.topic = r.topic AND p."partition" = r."partition"
"""

CONSUMER_LAG_SQL = f"""
WITH logs AS ({_LOGS}),
records AS (SELECT DISTINCT topic, "partition", "offset" FROM logs),
subs AS (SELECT DISTINCT group_id, topic FROM consumer_positions),
per_group AS (
    SELECT s.group_id, r.topic, r."partition", max(r."offset") + 1 AS end_offset,
           count(*) FILTER (WHERE p.next_offset IS NULL OR r."offset" >= p.next_offset) AS pending_records
    FROM records r JOIN subs s ON r.topic = s.topic
    LEFT JOIN consumer_positions p
      ON p.group_id = s.group_id AND p.topic = r.topic AND p."partition" = r."partition"
    GROUP BY s.group_id, r.topic, r."partition"
)
SELECT coalesce(p.group_id, g.group_id) AS group_id, coalesce(p.topic, g.topic) AS topic,
       coalesce(p."partition", g."partition") AS "partition",
       p.next_offset, g.end_offset, g.end_offset - p.next_offset AS lag,
       coalesce(g.pending_records, 0) AS pending_records
FROM consumer_positions p FULL OUTER JOIN per_group g
  ON p.group_id = g.group_id AND p.topic = g.topic AND p."partition" = g."partition"
"""

REPARTITION_LOGS_SQL = f"""
WITH records AS (SELECT DISTINCT * FROM ({_LOGS})),
placed AS (
    SELECT topic, "partition" AS old_partition, "offset" AS old_offset,
           CAST(CASE WHEN key IS NULL THEN "offset" % 3
                     ELSE ('0x' || substr(md5(key), 1, 8))::BIGINT % 3 END AS INTEGER) AS target
    FROM records
),
moved AS (
    SELECT *, row_number() OVER (PARTITION BY topic, target ORDER BY old_offset, old_partition) - 1 AS place
    FROM placed
),
grid AS (
    SELECT DISTINCT group_id, topic, CAST(t.target AS INTEGER) AS target FROM consumer_positions, range(3) t(target)
),
seen AS (
    SELECT g.group_id, g.topic, g.target, m.place, coalesce(m.old_offset < p.next_offset, false) AS is_read
    FROM grid g LEFT JOIN moved m ON m.topic = g.topic AND m.target = g.target
    LEFT JOIN consumer_positions p
      ON p.group_id = g.group_id AND p.topic = g.topic AND p."partition" = m.old_partition
),
starts AS (
    SELECT group_id, topic, target, coalesce(min(place) FILTER (NOT is_read), count(place)) AS next_offset,
           count(place) FILTER (NOT is_read) AS pending_records, count(place) AS records
    FROM seen GROUP BY group_id, topic, target
)
SELECT group_id, topic, target AS "partition", next_offset, pending_records,
       records - next_offset - pending_records AS reread_records
FROM starts
"""
