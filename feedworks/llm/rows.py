"""Adding columns computed from whole texts to the rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.llm.text_arrays import Texts, text_chunks


def measure_texts(docs: DataFrame, text_col: str, carried: Sequence[str],
                  measure: Callable[[Texts], Sequence[pa.Array]], fields: str) -> DataFrame:
    """(row, *fields) for each row of ``docs``; ``row`` is a struct of the carried columns.

    ``measure`` gets about two megabytes of whole texts at a time and returns one
    array per field.  Keeping the carried columns in a struct lets them have any name.
    """
    rows = docs.select(F.struct(*[docs[c] for c in carried]).alias("row"),
                       docs[text_col].alias("text"))
    measured = T._parse_datatype_string(fields)
    names = ["row", *measured.names]

    def run(batches):
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                own = batch.column("row").slice(texts.first_row, len(texts.bounds) - 1)
                yield pa.RecordBatch.from_arrays([own, *measure(texts)], names)

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], *measured.fields]))
