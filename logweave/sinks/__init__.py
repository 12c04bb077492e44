"""Writing results: tables, keyed logs, text lines and replay-safe streaming sinks."""

from logweave.sinks.appended import AppendedLog
from logweave.sinks.files import (
    write_table,
    write_log,
    write_text_lines,
    read_table,
    VersionedTable,
    VersionedTables,
    idempotent_batch_writer,
)

__all__ = [
    "AppendedLog",
    "write_table",
    "write_log",
    "write_text_lines",
    "read_table",
    "VersionedTable",
    "VersionedTables",
    "idempotent_batch_writer",
]
