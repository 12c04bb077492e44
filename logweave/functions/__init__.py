"""Column expressions shared by the jobs: text decoding, tokenising, wire codecs."""

from logweave.functions.text import decode_utf8, lower_text, upper_text, space_tokens
from logweave.functions.codecs import (
    count_to_bytes,
    bytes_to_count,
    hash_partition,
    format_instant,
    json_bytes,
)

__all__ = [
    "decode_utf8",
    "lower_text",
    "upper_text",
    "space_tokens",
    "count_to_bytes",
    "bytes_to_count",
    "hash_partition",
    "format_instant",
    "json_bytes",
]
