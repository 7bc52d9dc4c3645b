"""Delimited text records: field splitting and strict number checks.

Lines are trimmed and trailing separators are removed before splitting, so
``a,b,`` has two fields, while empty inner fields are kept.  Numbers are
accepted only in plain forms; ``try_cast`` then guards the value range.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import trim_ws

# Plain base-10 integer: optional sign, digits only.
INTEGER_RE = r"^[+-]?[0-9]+\z"
# Plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_record(c, sep: str) -> Column:
    """Trim outer whitespace and strip trailing separators."""
    return F.regexp_replace(trim_ws(c), f"(?:{re.escape(sep)})+$", "")


def split_fields(c, sep: str) -> Column:
    """Fields of a delimited record after ``normalize_record``."""
    return F.split(normalize_record(c, sep), re.escape(sep), -1)


def field(arr, i: int) -> Column:
    """The i-th (0-based) field, null when absent."""
    return F.get(_col(arr), i)


def is_integer_text(c) -> Column:
    return _col(c).rlike(INTEGER_RE)


def is_decimal_text(c) -> Column:
    return _col(c).rlike(DECIMAL_RE)


def to_long(c) -> Column:
    """A plain integer text as BIGINT, else null."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def to_int(c) -> Column:
    """A plain integer text as INT (null outside the INT range), else null."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


def to_double(c) -> Column:
    """A plain decimal text as DOUBLE, else null."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))
