"""Feeding a stored log to a streaming job again, in slices of record time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.sources.logs import stream_log


def replay_in_slices(
    records: DataFrame, bounds: Sequence[datetime], inbox: str, job: Callable[[DataFrame], None]
) -> None:
    """Run a streaming ``job`` over ``records`` so that each slice is one micro-batch.

    Slice 0 holds the record timestamps before the first of ``bounds``, the last slice
    those at or after the last.  Every slice is written to ``inbox`` and read by one run
    of the job, which goes on from its checkpoint; a slice without records is a
    micro-batch without records.
    """
    spark = records.sparkSession
    edges = [F.timestamp_micros(F.lit(int(bound.timestamp() * 1_000_000))) for bound in bounds]
    number = sum(((F.col("timestamp") >= edge).cast("int") for edge in edges), F.lit(0))
    for i in range(len(bounds) + 1):
        records.where(number == i).write.parquet(f"{inbox}/slice{i}")
        job(stream_log(spark, f"{inbox}/*"))
