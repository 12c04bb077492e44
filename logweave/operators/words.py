"""Word counting over text-line logs.

Words are the tokens of a line after full Unicode lower-casing and splitting on
single spaces (see ``functions.text.space_tokens``).  Counting is a built-in
aggregate: partial counts are combined in each task before the shuffle, so a
Zipf-heavy word such as "the" costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8, lower_text, space_tokens


def line_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row (``word``) per token of every line; null lines give nothing."""
    tokens = lines.select(space_tokens(lower_text(decode_utf8(value))).alias("tokens"))
    return tokens.select(F.explode("tokens").alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """``word, count`` over every row of a line log (redeliveries count again)."""
    return line_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code point order.
    Each task keeps its own top ``k`` before a single small merge."""
    best = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return best.select(rank.cast("int").alias("rank"), "word", "count")


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (relative
    standard deviation ``rsd``); one fixed-size sketch per task."""
    return line_words(lines).agg(F.approx_count_distinct("word", rsd).alias("approx_words"))


def approx_top_words(
    lines: DataFrame, support: float = 0.001, max_items_tracked: int = 100_000
) -> DataFrame:
    """Heavy-hitter words with estimated counts, in bounded memory.

    A frequent-items sketch of ``max_items_tracked`` slots per task is merged
    into one; its count error is far below ``support / 2`` of all tokens, so
    reporting estimates of at least ``0.75 * support`` of all tokens finds every
    word at or above ``support`` and none below ``support / 2``.
    """
    words = line_words(lines)
    capacity = int(1 / support) * 4
    sketch = words.agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k", F.col("word"), F.lit(capacity), F.lit(max_items_tracked)).alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("est_count")
    )
    return items.where(F.col("est_count") >= F.col("n") * F.lit(0.75 * support)).select("word", "est_count")


def trending_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of every day whose share of all words rose most against the latest
    earlier day with words.

    ``lines`` has a ``day`` beside the value.  Shares are compared as exact fractions.
    """
    tokens = lines.select("day", F.explode(space_tokens(lower_text(decode_utf8("value")))).alias("word"))
    counts = tokens.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))
    # One row per day.
    by_day = Window.orderBy("day")
    days = counts.groupBy("day").agg(F.sum("count").alias("total"))
    days = days.withColumns({"earlier": F.lag("day").over(by_day), "earlier_total": F.lag("total").over(by_day)})
    days = F.broadcast(days.where(F.col("earlier").isNotNull()))
    before = counts.withColumnsRenamed({"day": "earlier", "count": "previous_count"})
    both = counts.join(days, "day").join(before, ["earlier", "word"], "left").fillna(0, ["previous_count"])
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    gain = exact("count") * exact("earlier_total") - exact("previous_count") * exact("total")
    best = Window.partitionBy("day").orderBy(F.desc("gain"), "word")
    ranked = both.withColumn("gain", gain).where(F.col("gain") > 0).withColumn("rank", F.row_number().over(best))
    rise = F.col("count") / F.col("total") - F.col("previous_count") / F.col("earlier_total")
    return ranked.where(F.col("rank") <= k).select("day", "rank", "word", "count", "previous_count", rise.alias("rise"))


def merge_word_counts(stored: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """A stored word-count table after adding a batch's counts; new words are
    inserted."""
    merged = stored.join(batch_counts.withColumnRenamed("count", "d"), "word", "full_outer")
    return merged.select(
        "word", (F.coalesce("count", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("bigint").alias("count")
    )
