"""Totals carried from one micro-batch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sinks.files import read_if_written

# A whole copy of the table is written once in so many micro-batches, so that reading
# it never needs more files than that many batches wrote.
WHOLE_EVERY = 16


class CarriedTable:
    """The latest row per key, changed by whole micro-batches.

    Micro-batch N writes the rows it changed to ``path/changes/batch_id=N``.  A replayed
    batch starts from the rows of earlier batches and overwrites its own, so it changes
    nothing.
    """

    def __init__(self, path: str, key: str, schema: str):
        self.path, self.key, self.schema = path, key, schema

    def _rows(self, spark: SparkSession, whole_before: int | None, upto: int | None) -> DataFrame:
        batch, schema = F.col("batch_id"), f"{self.schema}, batch_id long"
        whole = read_if_written(spark, f"{self.path}/whole", schema)
        changes = read_if_written(spark, f"{self.path}/changes", schema)
        if whole_before is not None:
            whole = whole.where(batch < whole_before)
        last = whole.agg(F.max("batch_id")).first()[0]
        if last is not None:
            whole, changes = whole.where(batch == last), changes.where(batch > last)
        if upto is not None:
            changes = changes.where(batch <= upto)
        columns = [name for name in changes.columns if name != "batch_id"]
        rows = whole.unionByName(changes).groupBy(self.key).agg(F.max_by(F.struct(*columns), "batch_id").alias("row"))
        return rows.select("row.*")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as micro-batch ``batch_id`` finds it."""
        return self._rows(spark, batch_id, batch_id - 1)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The table after the last finished micro-batch of a stopped job."""
        return self._rows(spark, None, None)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Set the rows that micro-batch ``batch_id`` changed."""
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/batch_id={batch_id}")
        if batch_id % WHOLE_EVERY == WHOLE_EVERY - 1:
            whole = self._rows(rows.sparkSession, batch_id, batch_id)
            whole.write.mode("overwrite").parquet(f"{self.path}/whole/batch_id={batch_id}")
