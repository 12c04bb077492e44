"""Wire formats of the logs: 8-byte counts, key hashing, JSON payload text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_to_bytes(c) -> Column:
    """A BIGINT as 8 bytes, big-endian two's complement (``hex`` of a negative
    long already prints all 16 digits)."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("bigint")), 16, "0"))


def bytes_to_count(c) -> Column:
    """8 big-endian bytes back to a BIGINT; null unless the value has exactly 8 bytes."""
    b = _col(c)
    return F.when(
        F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint")
    )


def hash_partition(key, n: int) -> Column:
    """Target partition of a key: the first 8 hex digits of the MD5 of the key
    bytes, read as an unsigned number, modulo ``n``.  Equal keys always map to
    the same partition, on any engine that can compute MD5."""
    digits = F.substring(F.md5(_col(key)), 1, 8)
    return F.pmod(F.conv(digits, 16, 10).cast("bigint"), F.lit(n)).cast("int")


def format_instant(c) -> Column:
    """An instant as ISO-8601 UTC text: ``yyyy-MM-ddTHH:mm:ss``, then a fraction
    of 3 or 6 digits (the fewest that are exact) or none when it is zero, then
    ``Z``.  Expects the session time zone to be UTC (``session.prepare``)."""
    t = _col(c)
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.concat(F.lit("."), F.date_format(t, "SSS")))
        .otherwise(F.concat(F.lit("."), F.date_format(t, "SSSSSS")))
    )
    return F.when(t.isNotNull(), F.concat(base, fraction, F.lit("Z")))


def json_bytes(**fields: Column) -> Column:
    """UTF-8 bytes of one compact JSON object built from named columns."""
    return F.encode(F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()])), "UTF-8")
