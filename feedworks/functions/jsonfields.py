"""Field extraction from JSON object messages.

A message is parsed once with ``from_json`` into text fields; each field is
then typed with strict text checks, so a JSON number and a string holding a
number are read alike and anything else becomes null.  A message counts as
valid only when it is exactly one JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.functions.delimited import INTEGER_RE, to_long
from feedworks.functions.text import trim_ws

END = "end_of_text"

# ``from_json`` options accepting standard JSON only (no single quotes, NaN, ...).
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
          "allowUnquotedFieldNames": "false", "allowComments": "false",
          "allowNumericLeadingZeros": "false", "allowBackslashEscapingAnyCharacter": "false",
          "allowUnquotedControlChars": "false"}


def parse_object(text, schema: T.StructType | str) -> Column:
    """A struct of ``value``, the object in ``text``, and ``ended``, which ``is_complete`` goes by.

    The parser stops at the end of the first value and ignores what follows.  So the text is put
    into an array before an element that holds the text's own hash, which no text can contain: the
    array has these two elements only if the text is one value and nothing else.
    """
    text = F.col(text) if isinstance(text, str) else text
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    end = END
    while end in schema.names:
        end += "_"
    element = T.StructType([*schema.fields, T.StructField(end, T.StringType())])
    mark = F.xxhash64(text).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{end}":"'), mark, F.lit('"}]')),
                         T.ArrayType(element), STRICT)
    return F.transform(F.array(parsed), lambda found: F.struct(
        F.get(found, F.lit(0)).alias("value"),
        ((F.size(found) == 2) & (F.get(found, F.lit(1))[end] == mark)).alias("ended")))[0]


def is_complete(parsed: Column, text) -> Column:
    """Whether ``parse_object`` found exactly one JSON object in ``text``."""
    trimmed = trim_ws(text)
    return F.coalesce(parsed["ended"] & trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))


# JSON number grammar, which a numeric string field must also follow.
JSON_NUMBER_RE = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\z"
PLAIN_NUMBER_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def with_json_fields(df: DataFrame, text_col: str, keys: list[str], prefix: str = "_j_",
                     valid_col: str = "valid") -> DataFrame:
    """Parse JSON text once and add its members as text columns ``prefix + key``.

    Numbers keep their JSON text and nested values their JSON text; missing
    and null members are null.  ``valid_col`` is true only for one complete
    JSON object; for anything else every member column is null.

    The parse and the check for completeness run inside a generator, so later
    filters and expressions work on its output columns and never repeat them.
    """
    parsed = parse_object(text_col, T.StructType([T.StructField(k, T.StringType()) for k in keys]))
    name = prefix + "value"
    out = df.select("*", F.inline(F.transform(F.array(parsed), lambda found: F.struct(
        is_complete(found, text_col).alias(valid_col), found["value"].alias(name)))))
    return out.select(*[c for c in out.columns if c != name],
                      *[F.when(F.col(valid_col), F.col(name)[k]).alias(prefix + k) for k in keys])


def as_double(c) -> Column:
    """JSON number or numeric string text to DOUBLE, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(PLAIN_NUMBER_RE), c.try_cast("double"))


def as_long(c) -> Column:
    """JSON integer or integer string text to BIGINT, else null."""
    return to_long(c)


def is_integer(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(INTEGER_RE)


def explode_json_array(df: DataFrame, text_col: str, element_schema: str,
                       keep: list[str] | None = None) -> DataFrame:
    """One row per element of a JSON array held in ``text_col``, with its 0-based ``pos``.

    Elements are typed by ``element_schema`` (e.g. ``"name STRING, amount
    DECIMAL(12,2)"``); exact decimals stay exact.  Text that is not an array
    gives no rows.
    """
    keep = keep or []
    arr = F.from_json(F.col(text_col), f"ARRAY<STRUCT<{element_schema}>>", STRICT)
    return df.select(*keep, F.posexplode(arr).alias("pos", "element")).select(*keep, "pos", "element.*")
