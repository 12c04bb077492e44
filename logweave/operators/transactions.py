"""Decoding ledger payloads into typed transactions, with a quarantine.

A payload is a JSON object ``{"name": STRING, "amount": INTEGER, "time":
ISO-8601 STRING}``.  It is parsed with an explicit schema (never inferred) by
the JVM ``from_json`` expression.  Each record gets exactly one outcome: a
transaction, or a reject with the first reason that applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8

# Fields stay variants until their JSON type is checked.
VALUE_FIELDS = "name: VARIANT, amount: VARIANT, time: VARIANT"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# ISO-8601 date-time with seconds, an optional fraction of up to 9 digits and
# either Z or a +HH:MM / -HH:MM offset.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Reject reasons, in the order they are tested.
REASONS = ("null_key", "null_value", "bad_json", "bad_amount", "bad_time")

LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
TRANSACTION_COLUMNS = ["key", "name", "amount", "time", "topic", "partition", "offset", "timestamp"]


def parse_time(text: Column) -> Column:
    """ISO-8601 text to an instant (fraction truncated to microseconds); null
    unless the text has exactly the accepted shape and names a real date."""
    return F.when(text.rlike(ISO_DATE_TIME), F.try_to_timestamp(text))


def _end_mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _in_array(text: Column, fields: str) -> Column:
    """The text parsed as the first element of an array, before an element that holds a
    hash of the text.  Text after the object, a second object or a bracket that closes
    the array early show in what comes second."""
    array = F.concat(F.lit("["), text, F.lit(',{"end_mark":"'), _end_mark(text), F.lit('"}]'))
    return F.from_json(array, f"ARRAY<STRUCT<{fields}, end_mark: STRING>>", STRICT_JSON)


def _only_object(text: Column, array: Column) -> Column:
    """The first element of ``_in_array`` if the text is exactly one JSON object."""
    alone = F.is_valid_utf8(text) & (F.get(array, F.lit(1))["end_mark"] == _end_mark(text))
    return F.when(alone & (F.size(array) == 2), F.get(array, F.lit(0)))


def is_json_object(text: Column) -> Column:
    """Whether text is exactly one JSON object."""
    return _only_object(text, _in_array(text, "name: VARIANT")).isNotNull()


def classify_transactions(logs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every log row with its decoded fields and ``reason`` (null when accepted), and the
    further columns to ``keep``.

    Each payload is parsed once.  The parse sits in a one-row ``inline``, a plan
    node filters cannot be pushed below, so filtering on the outcome does not
    re-run the parser.  A narrow projection: it runs where the rows are read, before any
    shuffle.
    """
    columns = [*LOG_COLUMNS, *keep]
    text = F.col("value").cast("string")
    parsed = logs.select(*columns, F.inline(F.array(F.struct(_in_array(text, VALUE_FIELDS).alias("_array")))))
    typed = parsed.select(
        *columns, F.inline(F.array(F.struct(_only_object(text, F.col("_array")).alias("_object"))))
    )
    kinds = {name: F.schema_of_variant(F.col(f"_object.{name}")) for name in ("name", "amount", "time")}
    fields = {
        "name": F.when(kinds["name"] == "STRING", F.try_variant_get("_object.name", "$", "string")),
        "amount": F.when(kinds["amount"] == "BIGINT", F.try_variant_get("_object.amount", "$", "bigint")),
        "time": F.when(kinds["time"] == "STRING", parse_time(F.try_variant_get("_object.time", "$", "string"))),
    }
    # Types and fields feed the filter and the output; an inline of their own keeps
    # them to one evaluation per row.
    checked = typed.select(
        *columns,
        F.inline(
            F.array(
                F.struct(
                    F.col("_object").isNotNull().alias("_json"),
                    F.coalesce(kinds["name"].isin("STRING", "VOID"), F.lit(True)).alias("_name"),
                    F.coalesce(kinds["amount"].isin("BIGINT", "VOID"), F.lit(True)).alias("_amount"),
                    *(column.alias(name) for name, column in fields.items()),
                )
            )
        ),
    )
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_json") | ~F.col("_name"), F.lit("bad_json"))
        .when(~F.col("_amount"), F.lit("bad_amount"))
        .when(F.col("time").isNull(), F.lit("bad_time"))
    )
    return checked.select(
        *columns,
        "name",
        F.coalesce("amount", F.lit(0).cast("bigint")).alias("amount"),
        "time",
        reason.alias("reason"),
    )


def decode_transactions(logs: DataFrame) -> DataFrame:
    """Accepted transactions, one per record identity.

    Decoding happens before the identity shuffle, so only the typed columns
    (not the JSON bytes) cross the network.
    """
    classified = classify_transactions(logs).where(F.col("reason").isNull())
    accepted = classified.select(
        decode_utf8("key").alias("key"),
        "name",
        "amount",
        "time",
        "topic",
        "partition",
        "offset",
        "timestamp",
    )
    # Copies of one identity decode to equal rows, so ``distinct`` over the
    # decoded columns is the identity de-duplication, planned as a hash
    # aggregate (``dropDuplicates`` keeps a string ``first`` and sorts).
    return accepted.distinct()


def transaction_rejects(logs: DataFrame) -> DataFrame:
    """Records that cannot become transactions, one per identity, with the raw
    key and value bytes and the first reason that applies."""
    rejected = classify_transactions(logs).where(F.col("reason").isNotNull())
    return rejected.select("topic", "partition", "offset", "key", "value", "reason").distinct()
