"""Follow a log from its end and append what arrives to an archive log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.running import number_within, position_bucket
from logweave.sinks.appended import AppendedLog
from logweave.sources.logs import LATEST
from logweave.streaming.runner import run_available
from logweave.streaming.seen import first_deliveries
from logweave.streaming.start import from_positions, start_positions


def archive_new_records(
    log_stream: DataFrame, present: DataFrame, archive: str, checkpoint: str, topic: str, partition: int = 0
) -> None:
    """Append every record that arrives after the first start to one archive partition.

    ``present`` is a batch view of the streamed log; where it ends at the first start is
    kept beside the checkpoint.  Records keep their key, value and timestamp, get the
    archive's next offsets, and carry their ``source_partition`` and ``source_offset``.
    Each record is appended once, whatever is delivered again, stopped or retried: every
    micro-batch is one append of the archive, under a name of its own.
    """
    starts = start_positions(present, {}, f"{checkpoint}/start", LATEST)
    run = starts.created_by()

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "key", "value", F.lit(topic).alias("topic"), F.lit(partition).alias("partition"), "timestamp",
            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        )
        numbered = number_within(
            rows,
            by=["topic", "partition"],
            order=["source_offset", "source_partition"],
            bucket=position_bucket("source_offset"),
            out="offset",
        )
        AppendedLog(batch.sparkSession, archive).append(f"{run}-{batch_id}", numbered)

    later = from_positions(log_stream, starts.current())
    run_available(first_deliveries(later), f"{checkpoint}/stream", append, "append")
