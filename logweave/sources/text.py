"""Plain text files as a source of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of UTF-8 text files (column ``value``): the text between newline
    characters; a final empty remainder is not a line.  Only ``\\n`` separates
    lines, so a carriage return stays inside its line.  Files are split across
    tasks like any other input."""
    return spark.read.option("lineSep", "\n").text(path)


def stream_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The same lines from files as they land in ``path``."""
    return spark.readStream.option("lineSep", "\n").text(path)
