"""Whitespace handling and tokenizing of text lines.

Whitespace means exactly space, tab, line feed, vertical tab, form feed and
carriage return.  A no-break space or any other Unicode space is part of a
word, which is why Spark's ``trim`` (spaces only) and ``\\s`` are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six separator characters, as a Java regex character class and as text.
WS = "[ \\t\\n\\x0B\\f\\r]"
NON_WS = "[^ \\t\\n\\x0B\\f\\r]"
WS_CHARS = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for null, empty and whitespace-only text."""
    c = _col(c)
    return c.isNull() | (trim_ws(c) == "")


def trim_ws(c) -> Column:
    """Remove leading and trailing whitespace characters."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def split_ws(c) -> Column:
    """Split on runs of whitespace; may contain empty edge tokens."""
    return F.split(_col(c), f"{WS}+")


def explode_words(df: DataFrame, line_col: str = "line", word: str = "word",
                  keep: list[str] | None = None) -> DataFrame:
    """One row per whitespace-separated token of ``line_col``.

    Blank lines give no rows and empty tokens are never produced, so trimming
    first is unnecessary.  ``keep`` columns are carried along.
    """
    keep = keep or []
    return (df.where(~is_blank(line_col))
              .select(*keep, F.explode(split_ws(line_col)).alias(word))
              .where(F.col(word) != ""))


def text_columns(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Upper-cased, trimmed and code-point length columns of a text column."""
    trimmed = trim_ws(line_col)
    return df.select("*", F.upper(line_col).alias("upper_line"),
                     trimmed.alias("trimmed"),
                     F.char_length(trimmed).alias("length"))


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` holds at least one non-whitespace character."""
    return df.where(~is_blank(col))
