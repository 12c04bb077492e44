"""A log that grows by whole, recorded appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.joins import broadcast_if_small
from logweave.sinks.files import read_if_written
from logweave.sources.logs import ENVELOPE

PARTITION = ["topic", "partition"]


class AppendedLog:
    """A log of one or more segments, each written by one append.

    ``path/_segments`` lists the finished segments, where their files lie and where
    each log partition ends.  Only finished segments are read.  An append that failed
    half-way is written again from the start under the same name, and one that
    finished is refused, so a repeated append changes nothing.  Earlier segments are
    never rewritten.  One job at a time may append.
    """

    SEGMENTS = "segment string, location string, topic string, partition int, next_offset long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _segments(self) -> DataFrame:
        return read_if_written(self.spark, f"{self.path}/_segments", self.SEGMENTS)

    def ends(self) -> DataFrame:
        """The offset that follows the last record of every partition."""
        return self._segments().where("topic IS NOT NULL").groupBy(*PARTITION).agg(
            F.max("next_offset").alias("next_offset")
        )

    def has(self, segment: str) -> bool:
        return not self._segments().where(F.col("segment") == segment).isEmpty()

    def read(self, *segments: str) -> DataFrame:
        """The records of finished segments, all or those named.  A column that one of
        them lacks is null."""
        listed = self._segments()
        listed = listed.where(F.col("segment").isin(*segments)) if segments else listed
        locations = [row[0] for row in listed.select("location").distinct().collect()]
        if not locations:
            return self.spark.createDataFrame([], ENVELOPE)
        return self.spark.read.option("mergeSchema", "true").parquet(*sorted(locations))

    def adopt(self, location: str, segment: str = "existing") -> None:
        """Take an existing log dump as a segment.  Its files stay where they are."""
        if not self.has(segment):
            self._finish(segment, location)

    def append(self, segment: str, records: DataFrame) -> bool:
        """Append ``records``, whose offsets count from 0 in each partition, after the
        partitions' present ends; False if ``segment`` was appended before."""
        if self.has(segment):
            return False
        location = f"{self.path}/segment={segment}"
        placed = records.join(broadcast_if_small(self.ends()), PARTITION, "left").withColumn(
            "offset", F.coalesce("next_offset", F.lit(0)) + F.col("offset")
        )
        placed.select(*records.columns).write.mode("overwrite").parquet(location)
        self._finish(segment, location)
        return True

    def _finish(self, segment: str, location: str) -> None:
        ends = self.spark.read.parquet(location).groupBy(*PARTITION).agg((F.max("offset") + 1).alias("next_offset"))
        # The first row also lists a segment without records.
        rows = self.spark.createDataFrame([(segment, location, None, None, None)], self.SEGMENTS)
        entry = rows.union(ends.select(F.lit(segment), F.lit(location), *PARTITION, "next_offset"))
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/_segments")
