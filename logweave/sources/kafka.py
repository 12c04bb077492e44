"""Reading and writing the same logs on a Kafka broker.

Spark's Kafka source produces exactly the envelope columns the jobs use, so
every job runs unchanged on ``read_kafka`` / ``stream_kafka`` output.  These
helpers only assemble options; they need the ``spark-sql-kafka`` package on the
classpath at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.logs import ENVELOPE_COLUMNS, kafka_starting_offsets


def kafka_options(
    servers: str,
    topics: Iterable[str] | None = None,
    pattern: str | None = None,
    starts: Mapping[tuple[str, int], int] | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Source options: a topic list or a pattern, start positions per partition
    (or earliest), a per-trigger limit and a minimum number of Spark tasks."""
    if (topics is None) == (pattern is None):
        raise ValueError("give either topics or a pattern")
    options = {"kafka.bootstrap.servers": servers}
    if topics is not None:
        options["subscribe"] = ",".join(topics)
    else:
        options["subscribePattern"] = pattern
    options["startingOffsets"] = kafka_starting_offsets(starts) if starts else "earliest"
    options["failOnDataLoss"] = "true"
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def read_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """A bounded batch read of topics, as envelope columns."""
    return spark.read.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def stream_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """An unbounded read of topics, as envelope columns."""
    return spark.readStream.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def kafka_records(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Rows shaped for the Kafka sink: ``key``, ``value`` and, unless the sink
    names one topic, ``topic``.  The partition is left to the producer, whose
    key hash keeps one key in one partition."""
    cols = [F.col("key"), F.col("value")]
    if topic is None:
        cols.append(F.col("topic"))
    return df.select(*cols)


def write_kafka(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Append rows to a topic (or to each row's ``topic``)."""
    writer = df.transform(lambda d: kafka_records(d, topic)).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    )
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()
