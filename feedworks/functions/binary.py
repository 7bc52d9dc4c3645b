"""Decoding of binary message fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(c) -> Column:
    """Binary to text as UTF-8; invalid byte sequences become U+FFFD, null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def utf8_bytes(c) -> Column:
    """Text to its UTF-8 bytes."""
    c = F.col(c) if isinstance(c, str) else c
    return F.encode(c, "UTF-8")


def encode_delimited(key, columns: list, sep: str = ",") -> tuple[Column, Column]:
    """(key, value) message columns: fields joined by ``sep`` without quoting, nulls as empty text."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    k = F.col(key) if isinstance(key, str) else key
    return k.cast("string"), F.concat_ws(sep, *parts)


def encode_json_record(key, columns: dict) -> tuple[Column, Column]:
    """(key, value) message columns: a JSON object of ``columns`` (name -> column), nulls kept."""
    body = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])
    k = F.col(key) if isinstance(key, str) else key
    return k.cast("string"), F.to_json(body, {"ignoreNullFields": "false"})
