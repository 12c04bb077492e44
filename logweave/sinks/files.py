"""File sinks for tables and logs.

Paths are always passed in by the caller; nothing here deletes data.  Streaming
output goes through ``idempotent_batch_writer``: each micro-batch overwrites its
own ``batch_id=N`` folder, so a batch replayed after a failure rewrites the same
rows instead of adding them again (Spark's ``foreachBatch`` alone is
at-least-once).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write a result table as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_log(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append envelope rows to a log folder laid out by topic and partition, so
    partition pruning applies to ``topic`` and ``partition`` filters.  Every file
    holds one range of offsets in order; a large partition is written by many tasks."""
    (
        df.repartitionByRange("topic", "partition", "offset")
        .sortWithinPartitions("topic", "partition", "offset")
        .write.mode(mode)
        .partitionBy("topic", "partition")
        .parquet(path)
    )


def write_text_lines(df: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """Write one text line per row (embedded newlines are written as they are)."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table, or an empty one of ``schema`` if nothing was written there yet.

    Any other failure to read is raised: taking it for an empty table would start
    counts and positions again from nothing.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VersionedTable:
    """A table that is changed only by whole, recorded merges.

    Versions live in ``path/version=N``; ``path/_manifest`` lists each version
    with the id of the batch that produced it.  A merge writes the new version
    first and records it second, so a crash in between leaves an unreferenced
    folder and the previous version current.  A batch id already in the
    manifest is refused, so applying the same batch twice changes nothing.
    """

    MANIFEST = T.StructType(
        [T.StructField("version", T.LongType(), False), T.StructField("batch_id", T.StringType(), False)]
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _manifest(self) -> list:
        return read_if_written(self.spark, f"{self.path}/_manifest", self.MANIFEST).collect()

    def version(self) -> int:
        rows = self._manifest()
        return max((r.version for r in rows), default=-1)

    def created_by(self) -> str:
        """The id of the batch that stored the first version."""
        return min(self._manifest()).batch_id

    def applied(self, batch_id: str) -> bool:
        return any(r.batch_id == batch_id for r in self._manifest())

    def current(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/version={self.version()}")

    def create(self, df: DataFrame, batch_id: str = "initial") -> None:
        """Store the first version."""
        self._commit(df, 0, batch_id)

    def merge(self, batch_id: str, change: Callable[[DataFrame], DataFrame]) -> bool:
        """Apply ``change`` to the current version as batch ``batch_id``; False
        (and no change) when that batch was applied before."""
        if self.applied(batch_id):
            return False
        self._commit(change(self.current()), self.version() + 1, batch_id)
        return True

    def _write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/version={version}")

    def _commit(self, df: DataFrame, version: int, batch_id: str) -> None:
        self._write(df, version)
        entry = self.spark.createDataFrame([(version, batch_id)], self.MANIFEST)
        entry.write.mode("append").parquet(f"{self.path}/_manifest")


class VersionedTables(VersionedTable):
    """Several tables that change together: one recorded merge gives each a new version,
    or none of them.  ``create`` and ``merge`` take and return the tables by name."""

    def __init__(self, spark: SparkSession, path: str, names: Sequence[str]):
        super().__init__(spark, path)
        self.names = names

    def current(self) -> dict[str, DataFrame]:
        version = self.version()
        return {name: self.spark.read.parquet(f"{self.path}/version={version}/{name}") for name in self.names}

    def _write(self, df: dict[str, DataFrame], version: int) -> None:
        for name in self.names:
            df[name].write.mode("overwrite").parquet(f"{self.path}/version={version}/{name}")


def idempotent_batch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing micro-batch ``N`` to ``path/batch_id=N``
    with overwrite, so a batch replayed after a failure rewrites the same rows
    instead of adding them again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write
