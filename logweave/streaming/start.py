"""Where a stream starts reading its log."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.joins import broadcast_if_small
from logweave.operators.positions import partition_ends
from logweave.sinks.files import VersionedTable
from logweave.sources.logs import EARLIEST, LATEST

PARTITION = ["topic", "partition"]


def start_positions(
    present: DataFrame, starts: Mapping[tuple[str, int], int], kept_at: str, default: int = EARLIEST
) -> VersionedTable:
    """The first offset to read of every partition, decided once.

    ``starts`` and ``default`` are as in ``scan_from_position``.  ``LATEST`` becomes the
    end that the partition has in ``present``, a batch view of the log, at the first call;
    later calls read the table kept at ``kept_at``, so that a restarted stream also gets
    what arrived while it was stopped.
    """
    spark = present.sparkSession
    table = VersionedTable(spark, kept_at)
    if table.version() < 0:
        chosen = spark.createDataFrame(
            [(topic, partition, position) for (topic, partition), position in starts.items()],
            "topic string, partition int, position long",
        )
        position = F.coalesce("position", F.lit(default))
        first = F.when(position == LATEST, F.coalesce("end_offset", F.lit(0))).when(position != EARLIEST, position)
        resolved = partition_ends(present).join(chosen, PARTITION, "full_outer")
        table.create(resolved.select(*PARTITION, first.alias("first_offset")), uuid4().hex)
    return table


def from_positions(log_stream: DataFrame, positions: DataFrame) -> DataFrame:
    """The records at or after their partition's ``first_offset``; all of a partition
    without one."""
    placed = log_stream.join(broadcast_if_small(positions), PARTITION, "left")
    return placed.where(F.col("first_offset").isNull() | (F.col("offset") >= F.col("first_offset"))).select(
        *log_stream.columns
    )
