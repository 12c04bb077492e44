"""Running streaming jobs: scans of log folders, replay-safe sinks and reading
the sink back as a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql import functions as F

from logweave.sinks.files import idempotent_batch_writer
from logweave.sources.logs import ENVELOPE


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one log dump in ``folder`` (``name.parquet``
    or ``name/*.parquet``) with the envelope schema; files added later are read
    by the next micro-batch."""
    reader = spark.readStream.schema(ENVELOPE).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}*")


# Number of state-store partitions a new streaming query gets.  It is fixed in
# the checkpoint at the first start, so it is chosen here rather than taken
# from whatever ``spark.sql.shuffle.partitions`` the caller's session has.
STATE_PARTITIONS_CONF = "spark.logweave.statePartitions"


def state_partitions(spark: SparkSession) -> int:
    """``spark.logweave.statePartitions`` if set, else twice the cores of the
    cluster (enough parallelism for the state, without hundreds of idle
    state stores on a small cluster)."""
    configured = spark.conf.get(STATE_PARTITIONS_CONF, None)
    if configured:
        return int(configured)
    return max(2, 2 * spark.sparkContext.defaultParallelism)


def _start(df: DataFrame, checkpoint: str, output_mode: str, sink: Callable[[DataStreamWriter], DataStreamWriter],
           path: str | None = None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer = sink(writer.queryName(name) if name else writer)
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    # The query copies the session settings when it starts; a restart from an
    # existing checkpoint keeps the partition count recorded there.
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions(spark)))
    try:
        return writer.start(path)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_available(
    df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    name: str | None = None,
) -> StreamingQuery:
    """Start a query that processes everything available now, in as many
    micro-batches as the source's limits give, then stops.  Progress and state
    are kept in ``checkpoint``, so a later run resumes where this one stopped."""
    return _start(df, checkpoint, output_mode, lambda writer: writer.foreachBatch(write_batch), name=name)


def start_log_sink(records: DataFrame, checkpoint: str, path: str) -> StreamingQuery:
    """Append a stream of log records to a log folder, each micro-batch once: readers of
    the folder see only the files of finished ones."""
    files = lambda writer: writer.format("parquet").partitionBy("topic", "partition")
    return _start(records, checkpoint, "append", files, path)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started together; raise the first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def run_available(
    df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """``start_available`` and wait for the query to stop."""
    await_all([start_available(df, checkpoint, write_batch, output_mode, name)])


# Micro-batch N overwrites path/batch_id=N, so the sink holds each batch once.
batch_folder_writer = idempotent_batch_writer


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by ``batch_folder_writer``, with their ``batch_id``."""
    return spark.read.parquet(path)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The last update per key across micro-batches (highest ``batch_id``): the
    table an update-mode changelog describes."""
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id")).alias("r")
    )
    return latest.select(*keys, "r.*")

