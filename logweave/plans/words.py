"""Word-count jobs over the text-line log (``text_line_records``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.codecs import bytes_to_count, count_to_bytes
from logweave.functions.text import decode_utf8
from logweave.operators import words
from logweave.plans.common import DEFAULT_CUTOFF, instant, log
from logweave.sinks.files import VersionedTable, write_table

LINES = "text_line_records"


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count every word of the line log: lower-case, split on single spaces."""
    return words.word_count(log(spark, folder, LINES))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The hundred most frequent words with their rank."""
    return words.top_words(word_count(spark, folder), k)


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """What people suddenly write about: the ten words that gained most on every day."""
    return words.trending_words(log(spark, folder, LINES).withColumn("day", F.to_date("timestamp")))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words, within a few percent."""
    return words.approx_distinct_words(log(spark, folder, LINES))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter words (at least 0.1% of all tokens) with estimated counts."""
    return words.approx_top_words(log(spark, folder, LINES))


def encode_count_records(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts as keyed records: key the word's UTF-8 bytes, value the
    count as 8 big-endian bytes (the wire form of the count output)."""
    counts = word_count(spark, folder)
    return encode_counts(counts)


def encode_counts(counts: DataFrame) -> DataFrame:
    return counts.select(F.encode("word", "UTF-8").alias("key"), count_to_bytes("count").alias("value"))


def decode_counts(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyed 8-byte count records back to ``(word, count)``, and the malformed
    records (null key, or a value that is not exactly 8 bytes)."""
    ok = F.col("key").isNotNull() & (F.coalesce(F.octet_length("value"), F.lit(-1)) == 8)
    decoded = records.where(ok).select(decode_utf8("key").alias("word"), bytes_to_count("value").alias("count"))
    rejects = records.where(~ok)
    return decoded, rejects


def load_count_records(records: DataFrame, out: str) -> None:
    """Write the counts held by keyed 8-byte records to ``out/counts`` and the
    malformed records, as they came, to ``out/rejects``."""
    decoded, rejects = decode_counts(records)
    write_table(decoded, f"{out}/counts")
    write_table(rejects, f"{out}/rejects")


def merge_word_counts(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Stored counts (lines before ``cutoff``) brought up to date with the counts
    of the lines at or after it."""
    lines = log(spark, folder, LINES)
    stored = words.word_count(lines.where(F.col("timestamp") < instant(cutoff)))
    batch = words.word_count(lines.where(F.col("timestamp") >= instant(cutoff)))
    return words.merge_word_counts(stored, batch)


def merge_word_counts_into(table: VersionedTable, batch_lines: DataFrame, batch_id: str) -> bool:
    """Merge the counts of a batch of new lines into a stored count table; a
    batch id merged before is refused, so the table stays unchanged."""
    batch = words.word_count(batch_lines)
    return table.merge(batch_id, lambda stored: words.merge_word_counts(stored, batch))
