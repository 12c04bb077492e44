"""Records that carry several values, split into one row per value."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8
from logweave.operators.transactions import classify_transactions


def json_elements(value: Column) -> Column:
    """The elements of a JSON array as JSON texts; a value that is no array is its own
    only element."""
    text = value.cast("string")
    return F.coalesce(F.from_json(text, "array<string>"), F.array(text))


def split_records(
    records: DataFrame, split: Callable[[Column], Column] | Callable[[bytes], Iterable[bytes]], python: bool = False
) -> DataFrame:
    """One row per value that ``split`` finds in a record's ``value``.

    ``split`` maps the value column to an array column.  With ``python`` it is instead a
    generator function from the bytes of one value to those of its parts, called as a
    table function on Arrow batches.  Adds ``position``, from 0; ``value`` becomes the
    part.  A record without parts gives no row.
    """
    if not python:
        at = records.select("*", F.posexplode(split(F.col("value"))).alias("position", "part"))
        return at.withColumn("value", F.col("part").cast("binary")).drop("part")

    class Parts:
        def eval(self, value):
            if value is not None:
                yield from enumerate(split(bytes(value)))

    parts = F.udtf(Parts, returnType="position int, part binary", useArrow=True)
    return records.lateralJoin(parts(F.col("value").outer())).withColumn("value", F.col("part")).drop("part")


def split_transactions(bundles: DataFrame, split: Callable = json_elements, python: bool = False) -> DataFrame:
    """Every part of bundled ledger records, decoded as a transaction of its own.

    ``reason`` is null where it is a valid one (see ``transaction_rejects``); an invalid
    part doesn't affect the others.  Redelivered bundles are split once.
    """
    once = bundles.dropDuplicates(["topic", "partition", "offset"])
    return classify_transactions(split_records(once, split, python), keep=["position"])


def valid_parts(parts: DataFrame) -> DataFrame:
    """The transactions among ``split_transactions``, with their place."""
    return parts.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "position", decode_utf8("key").alias("key"), "name", "amount", "time"
    )


def invalid_parts(parts: DataFrame) -> DataFrame:
    """The other parts, for a quarantine."""
    return parts.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "position", "key", "value", "reason"
    )
