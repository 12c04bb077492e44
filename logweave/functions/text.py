"""Text columns: byte decoding, case mapping and single-space tokenising.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c) -> Column:
    """Bytes to text, never failing: each maximal invalid byte subsequence becomes
    one U+FFFD; null stays null and empty bytes give the empty string."""
    return F.make_valid_utf8(_col(c).cast("string"))


def lower_text(c) -> Column:
    """Locale-independent full Unicode lower-casing, final sigma included."""
    return F.lower(_col(c))


def upper_text(c) -> Column:
    """Locale-independent full Unicode upper-casing (``ß`` becomes ``SS``)."""
    return F.upper(_col(c))


def space_tokens(c) -> Column:
    """Split text on U+0020 only, the way a Java ``split(" ")`` does.

    Leading and inner runs of spaces give empty tokens, trailing empty tokens are
    dropped, the empty string gives one empty token and a string of spaces only
    gives none.  Tabs, newlines and punctuation stay inside tokens.  A null input
    gives an empty array, so exploding it yields nothing.
    """
    text = _col(c)
    trimmed = F.rtrim(text)  # rtrim removes U+0020 only
    return (
        F.when(text.isNull(), F.array().cast("array<string>"))
        .when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
