"""Shared bindings of jobs to a data folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import prepare, table_path
from logweave.sources.logs import LOG_TABLES, read_log, read_logs

# Default split instant for merge jobs: the stored table covers record
# timestamps before it, the new batch those at or after it.
DEFAULT_CUTOFF = datetime(2026, 3, 16, tzinfo=timezone.utc)


def instant(value: datetime) -> Column:
    """A timezone-aware datetime as a TIMESTAMP literal (UTC micros)."""
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return read_log(spark, table_path(folder, name))


def all_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The five log dumps of a folder as one envelope DataFrame."""
    prepare(spark)
    return read_logs(spark, [table_path(folder, n) for n in LOG_TABLES])


def positions(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(folder, "consumer_positions"))
