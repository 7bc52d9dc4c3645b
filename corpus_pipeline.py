"""From raw documents to token files: the stages of a training corpus, in order.

Each stage gets what the one before it kept and returns a DataFrame.  All but the last
return documents with their columns; the last returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.llm import decontamination, mixing, near_duplicates, quality_rules, token_files
from feedworks.session import materialize, run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(
        docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix_to_tempered_weights(docs).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files in the order of the mixture, and read them back."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(docs, path, token_files.default_tokenizer(), by_id=False)
    return token_files.read_token_files(spark, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder, each to the last one's written result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
