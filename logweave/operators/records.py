"""Record-level operators over envelope rows: de-duplication, decoding,
upper-casing, text rendering and partition routing.  All are narrow
projections except ``dedupe_records``, which shuffles once on the identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.codecs import hash_partition
from logweave.functions.text import decode_utf8, upper_text
from logweave.operators.transactions import STRICT_JSON, is_json_object
from logweave.sources.logs import ENVELOPE_COLUMNS, IDENTITY


def dedupe_records(logs: DataFrame) -> DataFrame:
    """One row per record identity (topic, partition, offset).

    Redelivered copies are equal in every column, so ``distinct`` over the
    envelope is the identity de-duplication (a hash aggregate, combined before
    the shuffle); records with equal payloads but different identities differ
    in offset and are all kept.  On a stream, identities seen so far live in
    the state store, so copies are dropped across micro-batches and restarts.
    """
    if logs.isStreaming:
        return logs.dropDuplicates(IDENTITY)
    return logs.select(*ENVELOPE_COLUMNS).distinct()


def transcode_records(logs: DataFrame) -> DataFrame:
    """Keys and values decoded from UTF-8 to text without ever failing."""
    return logs.select(
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def uppercase_records(logs: DataFrame) -> DataFrame:
    """Each record with its metadata and its decoded value upper-cased
    (full Unicode mapping, so ``ß`` becomes ``SS``).  Nothing is dropped."""
    return logs.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        upper_text(decode_utf8("value")).alias("value"),
    )


def records_as_text(logs: DataFrame) -> DataFrame:
    """One readable line per record, the way a logging consumer prints it."""
    line = F.format_string(
        "Topic: %s, Partition: %d, Offset: %d, key: %s, value: %s",
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        decode_utf8("key"),
        decode_utf8("value"),
    )
    return logs.select(line.alias("line"))


def route_partitions(logs: DataFrame, n: int) -> DataFrame:
    """Add ``new_partition`` in 0..n-1: keyed records (an empty key included) by
    the MD5 hash of the key bytes, unkeyed ones round-robin by offset."""
    target = F.when(F.col("key").isNotNull(), hash_partition("key", n)).otherwise(
        F.pmod(F.col("offset"), F.lit(n)).cast("int")
    )
    return logs.select(*ENVELOPE_COLUMNS, target.alias("new_partition"))


def snake_case(name: str) -> str:
    """``transactionCount`` -> ``transaction_count`` (JSON field naming of the
    balance output)."""
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0 and not name[i - 1].isupper():
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


def decode_json_records(records: DataFrame, schema: T.StructType, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Payloads of any record type to typed rows, with an explicit schema.

    Returns ``(decoded, rejects)``.  ``decoded`` keeps the envelope columns and
    adds ``record`` (a struct of ``schema``); a null payload (a tombstone)
    stays a null record.  ``rejects`` holds payloads that are not UTF-8, not a
    JSON object, or have a field that cannot take its declared type.
    """
    marker = "_corrupt_record"
    with_marker = T.StructType([*schema.fields, T.StructField(marker, T.StringType())])
    text = F.col(value).cast("string")
    parsed = records.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    is_json_object(text).alias("__object"),
                    F.from_json(text, with_marker, STRICT_JSON | {"columnNameOfCorruptRecord": marker}).alias(
                        "__parsed"
                    ),
                )
            )
        ),
    )
    bad = F.col(value).isNotNull() & (
        ~F.col("__object") | F.col("__parsed").isNull() | F.col(f"__parsed.{marker}").isNotNull()
    )
    fields = [F.col(f"__parsed.{f.name}").alias(f.name) for f in schema.fields]
    record = F.when(F.col(value).isNotNull(), F.struct(*fields))
    decoded = parsed.where(~bad).select(*records.columns, record.alias("record"))
    rejects = parsed.where(bad).select(*records.columns)
    return decoded, rejects


def encode_json_records(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Typed rows to keyed records: ``key`` the UTF-8 bytes of the key column,
    ``value`` one compact UTF-8 JSON object of ``fields`` named in snake_case
    (timestamps written as ISO-8601 UTC with the fewest exact fraction digits)."""
    from logweave.functions.codecs import format_instant

    def field(name: str) -> Column:
        if isinstance(df.schema[name].dataType, T.TimestampType):
            return format_instant(name).alias(snake_case(name))
        return F.col(name).alias(snake_case(name))

    body = F.to_json(F.struct(*[field(n) for n in fields]))
    return df.select(F.encode(F.col(key).cast("string"), "UTF-8").alias("key"), F.encode(body, "UTF-8").alias("value"))
