"""Scans of record logs stored as Parquet dumps (or read from a broker).

A log row uses the column layout of Spark's Kafka source, so a Parquet dump and
a live topic are interchangeable::

    key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP

``(topic, partition, offset)`` is a record's identity.  Dumps read "at least
once" may hold the same identity twice; the copies are equal in every column.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
IDENTITY = ["topic", "partition", "offset"]

# The five log dumps a data folder holds.
LOG_TABLES = (
    "ledger_records",
    "text_line_records",
    "vote_records",
    "preference_changes",
    "message_records",
)

# Start-position markers, as Kafka's ``startingOffsets`` JSON spells them.
EARLIEST = -2
LATEST = -1


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of one log dump with the explicit envelope schema (never
    inferred).  Works on a single file and on a log folder written by
    ``sinks.write_log`` (topic and partition taken from the folder names), and
    always returns the envelope column order."""
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)


def read_logs(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Several log dumps as one DataFrame (an implicit ``UNION ALL``)."""
    frames = [read_log(spark, p) for p in paths]
    return reduce(lambda a, b: a.unionByName(b), frames)


def stream_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a folder (or glob) of Parquet log files.

    New files are picked up as they land.  On a cluster the same jobs can take
    ``spark.readStream.format("kafka")`` with the same column layout instead.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def subscribe_topics(logs: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Rows of the listed topics only (exact, case-sensitive names).  The filter
    reaches the Parquet scan as a pushed ``In`` predicate."""
    return logs.where(F.col("topic").isin(list(topics)))


def subscribe_pattern(logs: DataFrame, pattern: str) -> DataFrame:
    """Rows of every topic whose whole name matches a Java regular expression."""
    return logs.where(F.col("topic").rlike(f"^(?:{pattern})$"))


def scan_from_position(
    logs: DataFrame, starts: Mapping[tuple[str, int], int], default: int = EARLIEST
) -> DataFrame:
    """Rows from chosen start positions per (topic, partition).

    ``starts`` maps (topic, partition) to an offset, ``EARLIEST`` or ``LATEST``.
    Earliest keeps the whole partition, an offset ``o`` keeps ``offset >= o`` and
    latest is the end of the partition when the scan starts, so it keeps no row
    of a batch dump.  The parameter map is small and becomes one CASE
    expression, evaluated in generated code with no join.

    The end of a partition moves while a stream runs, so a stream that starts there
    needs the positions fixed first: see ``streaming.start``.
    """
    if logs.isStreaming and LATEST in {default, *starts.values()}:
        raise ValueError("a stream that starts at the latest records takes its positions from start_positions")

    def keep(position: int) -> Column:
        if position == EARLIEST:
            return F.lit(True)
        if position == LATEST:
            return F.lit(False)
        return F.col("offset") >= F.lit(position)

    cond = None
    for (topic, partition), position in starts.items():
        match = (F.col("topic") == F.lit(topic)) & (F.col("partition") == F.lit(partition))
        cond = F.when(match, keep(position)) if cond is None else cond.when(match, keep(position))
    fallback = keep(default)
    return logs.where(fallback if cond is None else cond.otherwise(fallback))


def kafka_starting_offsets(starts: Mapping[tuple[str, int], int]) -> str:
    """The same start positions as a ``startingOffsets`` option for the Kafka source."""
    spec: dict[str, dict[str, int]] = {}
    for (topic, partition), position in starts.items():
        spec.setdefault(topic, {})[str(partition)] = position
    return json.dumps(spec)
