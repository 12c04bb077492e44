"""Reading record logs: the envelope schema, batch and streaming scans, topic
selection, start positions, consumer positions, text ingestion and generators."""

from logweave.sources.logs import (
    ENVELOPE,
    EARLIEST,
    LATEST,
    LOG_TABLES,
    read_log,
    read_logs,
    stream_log,
    subscribe_topics,
    subscribe_pattern,
    scan_from_position,
    kafka_starting_offsets,
)

__all__ = [
    "ENVELOPE",
    "EARLIEST",
    "LATEST",
    "LOG_TABLES",
    "read_log",
    "read_logs",
    "stream_log",
    "subscribe_topics",
    "subscribe_pattern",
    "scan_from_position",
    "kafka_starting_offsets",
]
