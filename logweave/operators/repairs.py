"""Repairing quarantined transactions and bringing them into the stored balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8
from logweave.operators.balances import merge_balances
from logweave.operators.transactions import STRICT_JSON, classify_transactions
from logweave.sinks.files import VersionedTables

# A JSON number: sign, whole digits, fraction digits, exponent.
JSON_NUMBER = r"\A(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
AMOUNT_NUMBER = r'"amount"\s*:\s*(-?[0-9][0-9.eE+-]*)'
REJECT_COLUMNS = ["topic", "partition", "offset", "key", "value", "reason"]


def whole_number(text: Column) -> Column:
    """The exact value of a JSON number as a BIGINT, in whatever notation it is written;
    null where it isn't a whole number, doesn't fit or the text is anything else.

    Works on the digits, so ``5.0``, ``50e-1`` and a one with 18 zeros are exact.
    """
    sign, whole, fraction, exponent = (F.regexp_extract(text, JSON_NUMBER, i) for i in (1, 2, 3, 4))
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    significant = F.rtrim(digits, F.lit("0"))
    # How many zeros follow the significant digits; below zero there is a fraction.
    shift = F.when(exponent == "", F.lit(0).cast("long")).otherwise(exponent.try_cast("long"))
    zeros = F.try_subtract(
        F.try_add(shift, F.length(digits) - F.length(significant)), F.length(fraction).cast("long")
    )
    return F.when(
        text.rlike(JSON_NUMBER),
        F.when(significant == "", F.lit(0).cast("long")).when(
            zeros.between(0, 18), F.concat(sign, significant, F.repeat(F.lit("0"), zeros.cast("int"))).try_cast("long")
        ),
    )


def amount_text(value: Column) -> Column:
    """The amount of a JSON payload as it is written, quotes left out."""
    text = value.cast("string")
    # The parser gives fractions in double precision, so they are looked up in the text.
    parsed = F.from_json(text, "amount STRING", STRICT_JSON)["amount"]
    same = lambda number: number.try_cast("double") == parsed.try_cast("double")
    numbers = F.filter(F.regexp_extract_all(text, F.lit(AMOUNT_NUMBER), F.lit(1)), same)
    return F.coalesce(F.try_element_at(numbers, F.lit(-1)), parsed)


def repair_amounts(rejects: DataFrame) -> DataFrame:
    """Quarantined records with ``amount`` and ``time`` where they can be repaired.

    That is where only the amount was wrong, and it is a whole number written as text,
    with a fraction of zeros or with an exponent.  Both columns are null elsewhere.
    """
    records = rejects.where(F.col("reason") == "bad_amount").withColumn("timestamp", F.lit(None).cast("timestamp"))
    decoded = classify_transactions(records).where((F.col("reason") == "bad_amount") & F.col("time").isNotNull())
    repaired = decoded.select(*REJECT_COLUMNS, whole_number(amount_text(F.col("value"))).alias("amount"), "time")
    repaired = repaired.where(F.col("amount").isNotNull()).select(*REJECT_COLUMNS[:3], "amount", "time")
    return rejects.select(*REJECT_COLUMNS).join(repaired, REJECT_COLUMNS[:3], "left")


def replay_rejects(stored: VersionedTables, batch_id: str) -> bool:
    """Move repairable records from the ``rejects`` table into the ``balances`` table.

    Both tables change in one commit, so no record is counted twice or lost.  What can't
    be repaired stays in quarantine.  False if ``batch_id`` was replayed before; another
    replay finds nothing left to repair.
    """

    def replay(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        checked = repair_amounts(tables["rejects"])
        repaired = checked.where(F.col("amount").isNotNull())
        return {
            "balances": merge_balances(tables["balances"], repaired.withColumn("key", decode_utf8("key"))),
            "rejects": checked.where(F.col("amount").isNull()).select(*REJECT_COLUMNS),
        }

    return stored.merge(batch_id, replay)
