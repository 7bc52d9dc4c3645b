"""Mixing document sources to target weights by Poisson replication.

A source that should make up a larger share of the mixture than of the corpus has its
documents repeated, one that should make up less has some left out.  Each document draws
its number of copies from a Poisson distribution whose mean is its source's repetition
rate.  The draw inverts the distribution at a fraction hashed from the document and a
seed, so it is the same on every run and for every retried task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.session import materialize

TEMPERATURE = 0.7

# P(count <= k) for k from 0 until the rest is below a double's precision.
POISSON_STEPS = """
CASE WHEN rate > 0 THEN
  aggregate(sequence(0, int(ceil(rate + 12 * sqrt(rate) + 20))),
            named_struct('log_p', -rate, 'total', 0D, 'steps', array(0D)),
            (s, k) -> named_struct(
              'log_p', s.log_p + ln(rate) - ln(k + 1),
              'total', s.total + exp(s.log_p),
              'steps', concat(s.steps, array(s.total + exp(s.log_p)))),
            s -> slice(s.steps, 2, size(s.steps)))
ELSE array(1D) END
"""


def tempered_weights(sizes: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """(source, weight) with weight = size ** temperature, which lifts small sources."""
    return sizes.select("source", F.pow("size", F.lit(temperature)).alias("weight"))


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(source, size): characters of all texts of each source; null is a source of its own."""
    return (docs.groupBy(docs[source_col].alias("source"))
            .agg(F.coalesce(F.sum(F.length(docs[text_col])), F.lit(0)).alias("size")))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """(source, rate): copies per document that give each source its share of the characters.

    The mixture has ``epochs`` times the characters of the corpus.  A source without a
    weight, or with an empty one, is left out.
    """
    weighted = (sizes.join(weights.withColumnRenamed("source", "named"),
                           F.col("source").eqNullSafe(F.col("named")), "left")
                .select("source", "size",
                        F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")))
    totals = weighted.agg(F.sum("size").alias("chars"),
                          F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("weights"))
    share = F.col("weight") / F.col("weights") * F.col("chars") * epochs / F.col("size")
    return (weighted.join(F.broadcast(totals))
            .select("source", F.when((F.col("size") > 0) & (F.col("weights") > 0), share)
                    .otherwise(0.0).alias("rate")))


def mix_sources(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", seed: int = 1) -> DataFrame:
    """(row, rate, copy): each row of ``docs`` as often as it was drawn, in random order.

    ``row`` is a struct of the columns of ``docs``; ``copy`` counts from 1.  Copies are
    dealt to partitions and sorted within them by a hash, so any run of rows is a sample
    of the whole mixture.  Rows that repeat both id and text draw the same number.
    """
    steps = materialize(rates.select(F.col("source").alias("of"), "rate",
                                     F.expr(POISSON_STEPS).alias("steps")), "rates")
    key = F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])
    drawn = (docs.select(F.struct("*").alias("row"), docs[source_col].alias("source"),
                         key.alias("key"))
             .join(steps, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("at", F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53)))
             .withColumn("copies", F.expr("size(filter(steps, step -> step <= at))"))
             .where("copies > 0")
             .select("row", "rate", "key", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
             .withColumn("place", F.xxhash64("key", "copy")))
    return (drawn.repartition("place").sortWithinPartitions("place")
            .select("row", "rate", "copy"))


def mix_to_tempered_weights(docs: DataFrame) -> DataFrame:
    """``docs`` mixed so that small sources gain on large ones, as (row, rate, copy)."""
    sizes = materialize(source_sizes(docs), "sizes")
    return mix_sources(docs, repetition_rates(sizes, tempered_weights(sizes)))


def mixture(spark, folder: str) -> DataFrame:
    """The mixture of all documents of a tables folder, with each source's rate."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_to_tempered_weights(docs).select("row.*", "rate", "copy")
