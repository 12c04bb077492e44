"""Which offsets each file of a log holds, to read only the files a consumer needs."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.joins import broadcast_if_small
from logweave.operators.positions import POSITION_KEY, pending_records, subscriptions
from logweave.sinks.files import read_if_written
from logweave.sources.logs import ENVELOPE

INDEX = "file string, topic string, partition int, first_offset long, last_offset long"


def listed_name(uri: str) -> str:
    """A file of ``inputFiles`` as its ``_metadata.file_path`` spells it."""
    return re.sub(r"^(\w+):///", r"\1:/", uri)


class LogFileIndex:
    """The range of offsets of every file of the log folder ``log``, kept at ``path``.

    ``refresh`` reads the positions of new files only.  Files must not change, and a
    file that is gone makes reads fail: rebuild the index after rewriting a log.
    """

    def __init__(self, spark: SparkSession, log: str, path: str):
        self.spark, self.log, self.path = spark, log, path

    def ranges(self) -> DataFrame:
        return read_if_written(self.spark, self.path, INDEX)

    def _read(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], ENVELOPE)
        # Spark lists files as URIs but reads paths.
        paths = [unquote(file) for file in files]
        return self.spark.read.schema(ENVELOPE).option("basePath", self.log).parquet(*paths)

    def refresh(self) -> int:
        """Add the files that came since the last time; returns their number."""
        known = {row.file for row in self.ranges().select("file").distinct().collect()}
        files = map(listed_name, self.spark.read.schema(ENVELOPE).parquet(self.log).inputFiles())
        new = [file for file in files if file not in known]
        if new:
            rows = self._read(new).select(F.col("_metadata.file_path").alias("file"), "topic", "partition", "offset")
            ranges = rows.groupBy("file", "topic", "partition").agg(
                F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
            )
            ranges.write.mode("append").parquet(self.path)
        return len(new)

    def pending(self, positions: DataFrame) -> DataFrame:
        """``pending_records`` of the groups in ``positions``, from the files that hold any."""
        wanted = (
            self.ranges()
            .join(broadcast_if_small(subscriptions(positions)), "topic")
            .join(broadcast_if_small(positions.select(*POSITION_KEY, "next_offset")), POSITION_KEY, "left")
            .where(F.col("next_offset").isNull() | (F.col("last_offset") >= F.col("next_offset")))
        )
        files = [row.file for row in wanted.select("file").distinct().collect()]
        return pending_records(positions, self._read(sorted(files)))
