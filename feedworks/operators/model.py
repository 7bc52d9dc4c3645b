"""Probability models trained and applied with Spark ML.

Categorical inputs are turned into smoothed failure rates (target
encoding).  Training rows are encoded out of fold, so a row never sees its
own label, and the encoded log-odds feed a logistic regression.  The
encoding tables and the fitted pipeline are saved together, so a later job
can score new rows without retraining.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.session import drop_stage, materialize, work_dir

SMOOTHING = 30.0
FOLDS = 5


def _logit(p):
    return F.log(p / (F.lit(1.0) - p))


def _encode_name(cols: list[str]) -> str:
    return "te_" + "_".join(cols)


def _add_log_odds(rows: DataFrame, path: str, groups: list[list[str]], prior: float, smoothing: float,
                  fold: str | None = None) -> DataFrame:
    """Add one log-odds column per feature group, from the encodings saved under ``path``.

    Rows with a ``fold`` are rated by the examples of all other folds.  Each group's table is
    joined on its own, so Spark broadcasts the small ones and only large ones move the rows.
    """
    for cols in groups:
        name = _encode_name(cols)
        saved = rows.sparkSession.read.parquet(f"{path}/encodings/{name}")
        known = saved.select(*[F.col(c).alias(f"_key_{c}") for c in cols], "_sums", "_counts")
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in cols])
        failed, seen = [F.aggregate(c, F.lit(0.0), lambda total, x: total + x) for c in ("_sums", "_counts")]
        if fold:
            failed, seen = failed - F.get("_sums", fold), seen - F.get("_counts", fold)
        rate = ((F.coalesce(failed, F.lit(0.0)) + smoothing * prior)
                / (F.coalesce(seen, F.lit(0.0)) + smoothing))
        rows = (rows.join(known, same, "left").withColumn(name, _logit(rate))
                    .drop(*known.columns))
    return rows


def fit_rate_model(train: DataFrame, label: str, groups: list[list[str]], path: str,
                   id_col: str, smoothing: float = SMOOTHING, folds: int = FOLDS) -> None:
    """Fit encodings and a logistic regression on ``train``; save both under ``path``.

    A group's encodings hold the sum of labels and the number of rows of each fold for every key.
    """
    spark = train.sparkSession
    work_dir(spark)
    names = [_encode_name(cols) for cols in groups]
    examples = train.select(*{c: None for g in groups for c in g}, F.col(label).cast("double").alias("_y"),
                            F.pmod(F.xxhash64(id_col), F.lit(folds)).cast("int").alias("_fold"))
    prior = float(examples.agg(F.avg("_y")).first()[0])
    in_fold = [F.col("_fold") == i for i in range(folds)]
    for cols, name in zip(groups, names):
        (examples.groupBy(*cols)
         .agg(F.array(*[F.sum(F.when(here, F.col("_y")).otherwise(0.0)) for here in in_fold]).alias("_sums"),
              F.array(*[F.count_if(here).cast("double") for here in in_fold]).alias("_counts"))
         .write.mode("overwrite").parquet(f"{path}/encodings/{name}"))
    rows = materialize(_add_log_odds(examples, path, groups, prior, smoothing, "_fold").select("_y", *names),
                       "features")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                            LogisticRegression(featuresCol="features", labelCol="_y",
                                               maxIter=30, regParam=0.001)])
    pipe.fit(rows).write().overwrite().save(f"{path}/pipeline")
    drop_stage(rows)
    spark.createDataFrame([(prior, smoothing, [",".join(g) for g in groups])],
                          "prior double, smoothing double, groups array<string>") \
         .write.mode("overwrite").parquet(f"{path}/meta")


def score_rate_model(spark: SparkSession, path: str, rows: DataFrame, id_col: str,
                     out: str = "p") -> DataFrame:
    """Apply a model saved by ``fit_rate_model`` to rows keyed by ``id_col``; adds ``out``."""
    meta = spark.read.parquet(f"{path}/meta").first()
    prior, smoothing = meta["prior"], meta["smoothing"]
    groups = [spec.split(",") for spec in meta["groups"]]
    inputs = rows.select(id_col, *{c: None for g in groups for c in g})
    feats = _add_log_odds(inputs, path, groups, prior, smoothing)
    result = PipelineModel.load(f"{path}/pipeline").transform(feats)
    return result.select(id_col, vector_to_array("probability")[1].alias(out))


def log_loss_of_constant(p: float) -> float:
    """Mean log loss of always predicting ``p`` on data whose failure rate is ``p``."""
    return -(p * math.log(p) + (1 - p) * math.log(1 - p))
