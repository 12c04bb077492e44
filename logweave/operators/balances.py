"""Per-account folds of decoded transactions: balances, running balances and
the reports derived from them.

Input is the output of ``decode_transactions``: one row per record identity with
``key, name, amount, time, topic, partition, offset, timestamp``.  Grouping is by
the record key, never by the payload name.  Sums are 64-bit and, with ANSI mode
on, overflow raises instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.running import position_bucket, running_totals

LOG_ORDER = ["offset", "partition"]
BALANCE_COLUMNS = ["key", "count", "balance", "time"]


def epoch() -> Column:
    """1970-01-01T00:00:00Z, the time of an account with no transactions."""
    return F.timestamp_micros(F.lit(0))


def account_balances(transactions: DataFrame) -> DataFrame:
    """One row per account: transaction count, summed amount and the latest
    transaction time, never before the epoch.  Late transactions still count.

    The aggregate is combined map-side before the shuffle, so a hot account
    costs one partial row per task, not one row per transaction.
    """
    return transactions.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").alias("balance"),
        F.greatest(F.max("time"), epoch()).alias("time"),
    )


def account_balances_legacy_time(transactions: DataFrame) -> DataFrame:
    """Balances whose time reads the latest transaction's epoch seconds as epoch
    milliseconds, to compare with output of the older balance application
    (2021-01-01T00:00:00Z becomes 1970-01-19T15:04:19.200Z)."""
    return transactions.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").alias("balance"),
        F.timestamp_millis(F.greatest(F.max(F.unix_seconds("time")), F.lit(0).cast("bigint"))).alias(
            "time"
        ),
    )


def merge_balances(stored: DataFrame, batch_transactions: DataFrame) -> DataFrame:
    """A stored balance table after folding in a batch of new transactions.

    Counts and balances add, times take the greatest; keys only in the batch
    start from count 0, balance 0 and the epoch; other stored keys are kept.
    """
    delta = account_balances(batch_transactions).select(
        "key",
        F.col("count").alias("d_count"),
        F.col("balance").alias("d_balance"),
        F.col("time").alias("d_time"),
    )
    merged = stored.join(delta, "key", "full_outer")
    return merged.select(
        "key",
        (F.coalesce("count", F.lit(0)) + F.coalesce("d_count", F.lit(0))).cast("bigint").alias("count"),
        (F.coalesce("balance", F.lit(0)) + F.coalesce("d_balance", F.lit(0))).cast("bigint").alias("balance"),
        F.greatest(F.coalesce("time", epoch()), F.coalesce("d_time", epoch())).alias("time"),
    )


def running_balances(transactions: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """One row per transaction with its account's count, balance and latest time
    after it, taking each account's transactions in (offset, partition) order.
    A late transaction never moves the time backwards.  Skew-safe: a hot
    account is scanned in slices of log positions in parallel.

    ``opening`` holds balances (as ``account_balances`` gives them) to start from; it
    enters as the accounts' first rows, and ``transactions`` should then be cheap to
    read more than once."""
    rows = transactions.select("key", "topic", "partition", "offset", "amount", "time", F.lit(1).alias("entries"))
    if opening is not None:
        before_all = {"topic": F.lit(None), "partition": F.lit(-1), "offset": F.lit(-1)}
        first = opening.withColumns(before_all).withColumnsRenamed({"balance": "amount", "count": "entries"})
        rows = rows.unionByName(first.select(*rows.columns))
    running = running_totals(
        rows,
        by=["key"],
        order=LOG_ORDER,
        bucket=position_bucket("offset"),
        sums={"count": F.col("entries").cast("bigint"), "balance": F.col("amount")},
        maxes={"time": F.col("time")},
        reuse=opening is None,
    )
    if opening is not None:
        running = running.where(F.col("offset") >= 0)
    return running.select(
        "key",
        "topic",
        "partition",
        "offset",
        "count",
        "balance",
        F.greatest("time", epoch()).alias("time"),
    )


def overdrawn_accounts(running: DataFrame) -> DataFrame:
    """Accounts whose running balance ever went below zero: the first
    transaction after which it did, the lowest and the final balance."""
    order = F.struct("offset", "partition")
    first_negative = F.min(F.when(F.col("balance") < 0, order))
    summary = running.groupBy("key").agg(
        first_negative.alias("first"),
        F.min("balance").alias("min_balance"),
        F.max_by("balance", order).alias("final_balance"),
    )
    return summary.where(F.col("first").isNotNull()).select(
        "key",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "min_balance",
        "final_balance",
    )


def late_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions whose time is strictly earlier than the greatest time among
    the same account's earlier transactions (out-of-order ledger entries)."""
    seen = running_totals(
        transactions,
        by=["key"],
        order=LOG_ORDER,
        bucket=position_bucket("offset"),
        prior_maxes={"prior_max_time": F.col("time")},
    )
    return seen.where(F.col("time") < F.col("prior_max_time")).select(
        "key", "topic", "partition", "offset", "time", "prior_max_time"
    )


def account_name_mismatches(transactions: DataFrame) -> DataFrame:
    """Transactions whose payload name is missing or differs (case-sensitive, no
    trimming) from the record key that balances are grouped by."""
    differs = F.col("name").isNull() | (F.col("name") != F.col("key"))
    return transactions.where(differs).select("topic", "partition", "offset", "key", "name")


def balance_quantiles(balances: DataFrame, qs=(0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of final balances, rank error at most n/accuracy.
    One mergeable sketch per task, merged into a single bounded summary."""
    sketch = balances.agg(F.percentile_approx("balance", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("balance"))
    return sketch.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("balance").cast("bigint").alias("balance")
    )


def daily_statements(txns: DataFrame) -> DataFrame:
    """Per account and UTC day of the transactions' own time: their count, credits and
    debits between an opening and a closing balance.

    Rows are summed per day first, so the running sum sees one row per account and day.
    """
    amount = F.col("amount")
    days = txns.groupBy("key", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.greatest(amount, F.lit(0))).cast("bigint").alias("credits"),
        F.sum(F.least(amount, F.lit(0))).cast("bigint").alias("debits"),
    )
    change = F.col("credits") + F.col("debits")
    upto = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("closing_balance", F.sum(change).over(upto)).select(
        "key", "day", "count", (F.col("closing_balance") - change).alias("opening_balance"),
        "credits", "debits", "closing_balance",
    )


def statement_corrections(txns: DataFrame) -> DataFrame:
    """Daily statements that transactions recorded after the day's end have changed.

    A transaction booked on one day and recorded on a later one is missing in the
    statements issued from the first to before the second.  It is added on the day it was
    booked and taken off on the day it was recorded, so running sums over an account's
    days give what each statement lacked.
    """
    booked, recorded, amount = F.to_date("time"), F.to_date("timestamp"), F.col("amount")
    late = recorded > booked
    entry = lambda day, count, total, lines, amount: F.struct(
        day.alias("day"), count.alias("late"), total.alias("late_amount"), lines.alias("lines"), amount.alias("amount")
    )
    none = F.lit(0).cast("bigint")
    entries = F.array(
        entry(booked, late.cast("bigint"), F.when(late, amount).otherwise(none), none + 1, amount),
        entry(F.when(late, recorded), none - 1, -amount, none, none),
    )
    days = txns.select("key", F.inline(entries)).where(F.col("day").isNotNull()).groupBy("key", "day").agg(
        *(F.sum(name).alias(name) for name in ("late", "late_amount", "lines", "amount"))
    )
    upto = Window.partitionBy("key").orderBy("day")
    sums = {
        "late_count": F.sum("late").over(upto),
        "closing_balance": F.sum("amount").over(upto),
        "issued_balance": F.sum("amount").over(upto) - F.sum("late_amount").over(upto),
    }
    return days.withColumns(sums).where((F.col("lines") > 0) & (F.col("late_count") > 0)).select(
        "key", "day", "late_count", "issued_balance", "closing_balance"
    )


def daily_branch_holdings(txns: DataFrame) -> DataFrame:
    """How many accounts and how much money each branch held at the end of every day.

    An account belongs to the branch (the log partition) of its latest transaction, with
    all its money.  Transactions are summed per account and day first; when an account
    moves, its money leaves one branch and enters another.
    """
    latest = F.struct("timestamp", F.col("partition").alias("branch"))
    daily = txns.groupBy("key", F.to_date("timestamp").alias("day")).agg(
        F.sum("amount").alias("change"), F.max(latest).alias("latest")
    )
    by_day = Window.partitionBy("key").orderBy("day")
    held = daily.select(
        "key", "day", F.sum("change").over(by_day).alias("balance"), F.col("latest.branch").alias("branch")
    )
    left = F.struct(F.lag("branch").over(by_day).alias("branch"), F.lag("balance").over(by_day).alias("balance"))
    moves = held.withColumn("left", left).select("day", F.inline(F.array(
        F.struct("branch", F.lit(1).alias("accounts"), "balance"),
        F.struct("left.branch", F.lit(-1).alias("accounts"), (-F.col("left.balance")).alias("balance")),
    ))).where(F.col("branch").isNotNull())
    moves = moves.groupBy("day", "branch").agg(F.sum("accounts").alias("accounts"), F.sum("balance").alias("balance"))
    # One row per day and one per branch.
    seen = txns.groupBy(F.col("partition").alias("branch")).agg(F.min(F.to_date("timestamp")).alias("first"))
    listed = daily.select("day").distinct().join(F.broadcast(seen), F.col("first") <= F.col("day"))
    so_far = Window.partitionBy("branch").orderBy("day")
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0).cast("bigint")).alias(name)
    return listed.join(moves, ["day", "branch"], "left").select("day", "branch", total("accounts"), total("balance"))
