"""Hard negatives for contrastive training: close rows of another label than the anchor's.

Both searches, for an anchor's positives and then for the negatives below each of them, ask for
the highest inner products within a range.  Rows are taken in buckets of similar length, and
every bucket has a list of its rows sorted by each coordinate.

1. To reach a given inner product with an anchor, a row of at most the bucket's length needs a
   certain cosine.  Where that is over 1, the whole bucket is passed over.
2. With that cosine, each coordinate of the row's direction must lie in a range about the
   anchor's own.  The ranges of the anchor's largest coordinates are cut out of the sorted
   lists, and only rows in all of them are compared with the anchor exactly.

The score to reach rises as a task finds better rows, so later buckets are cut closer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.vectors import common_length, is_finite, matrix
from feedworks.session import drop_stage, materialize

POSITIVES = 5
NEGATIVES = 10
LOWEST_PERCENT = 30
HIGHEST_PERCENT = 90
BUCKET_ROWS = 1024
ANCHOR_ROWS = 256
ANCHOR_BLOCK = 20_000
FOCUS = 4
SLACK = 1e-9


class Searches(NamedTuple):
    """For each anchor, ``goals`` ranges of scores in which its best rows are wanted."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def feasible_ranges(anchor: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between which values a unit vector's coordinates lie if its cosine with an anchor is at least so.

    ``anchor`` holds coordinates of unit vectors.
    """
    cosine = np.maximum(cosine, 0)
    spread = np.sqrt(np.maximum(1 - cosine ** 2, 0) * np.maximum(1 - anchor ** 2, 0))
    low = np.where(-anchor >= cosine, -1, cosine * anchor - spread)
    high = np.where(anchor >= cosine, 1, cosine * anchor + spread)
    return low - SLACK, high + SLACK


class Bucket:
    """Rows of similar length with a sorted list for each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.vectors, self.longest = vectors, lengths[0]
        coordinates = (vectors / np.maximum(lengths, 1e-300)[:, None]).T
        self.coordinates = coordinates
        self.order = np.argsort(coordinates, axis=1)
        self.sorted = np.take_along_axis(coordinates, self.order, 1)

    def scores(self, anchors: np.ndarray, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(anchors, rows, their inner products), with every pair that reaches what its anchor needs."""
        lengths = np.sqrt(np.einsum("ij,ij->i", anchors, anchors))
        cosine = needed / np.maximum(lengths * self.longest, 1e-300)
        live = np.flatnonzero(cosine <= 1 + SLACK)
        cosine = np.minimum(cosine[live], 1)
        units = anchors[live] / np.maximum(lengths[live], 1e-300)[:, None]
        focus = np.argsort(-np.abs(units), axis=1)[:, :FOCUS]
        low, high = feasible_ranges(np.take_along_axis(units, focus, 1), cosine[:, None])
        begin, end = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for coordinate in np.unique(focus):
            at = focus == coordinate
            begin[at] = np.searchsorted(self.sorted[coordinate], low[at], "left")
            end[at] = np.searchsorted(self.sorted[coordinate], high[at], "right")
        narrowest = (end - begin).argmin(1)
        size = (end - begin)[np.arange(len(live)), narrowest]
        wide = live[(size > len(self.vectors) // 2) | (cosine <= 0)]
        if len(wide):
            yield wide, np.arange(len(self.vectors)), anchors[wide] @ self.vectors.T
        for i in np.flatnonzero((size > 0) & (size <= len(self.vectors) // 2) & (cosine > 0)):
            k = narrowest[i]
            rows = self.order[focus[i, k], begin[i, k]:end[i, k]]
            values = self.coordinates[focus[i][:, None], rows]
            rows = rows[((values >= low[i][:, None]) & (values <= high[i][:, None])).all(0)]
            if len(rows):
                yield live[i:i + 1], rows, anchors[live[i:i + 1]] @ self.vectors[rows].T


def keep_best(best: dict[str, np.ndarray], goal: np.ndarray, score: np.ndarray, row: np.ndarray,
              keep: int) -> None:
    """Add found rows to the best of each goal and leave the first ``keep``, equals by row id."""
    goal = np.concatenate((best["goal"], goal))
    score = np.concatenate((best["score"], score))
    row = np.concatenate((best["row"], row))
    order = np.lexsort((row, -score, goal))
    place = np.arange(len(order)) - np.searchsorted(goal[order], goal[order])
    order = order[place < keep]
    best.update(goal=goal[order], score=score[order], row=row[order])


def _search(searches, same_label: bool, keep: int, length: int):
    """(anchor_id, goal, id, score) of the best rows of a task for each goal of each anchor."""
    def run(batches):
        wanted: Searches = searches.value
        goals = wanted.lowest.shape[1]
        best = {part: {"goal": np.zeros(0, np.int64), "score": np.zeros(0), "row": np.zeros(0, np.int64)}
                for part in range(0, len(wanted.ids), ANCHOR_ROWS)}
        needed = wanted.lowest.copy()
        for batch in batches:
            vectors = matrix(batch.column("vector"), length)
            lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            by_length = np.argsort(-lengths, kind="stable")
            for at in range(0, len(by_length), BUCKET_ROWS):
                held = by_length[at:at + BUCKET_ROWS]
                bucket = Bucket(vectors[held], lengths[held])
                for part, top in best.items():
                    mine = slice(part, part + ANCHOR_ROWS)
                    found = []
                    for anchors, rows, scores in bucket.scores(wanted.vectors[mine], needed[mine].min(1)):
                        own, rows = anchors + part, held[rows]
                        fits = (((labels[rows] == wanted.labels[own][:, None]) == same_label)
                                & (ids[rows] != wanted.ids[own][:, None]))
                        for goal in range(goals):
                            i, j = np.nonzero(fits & (scores >= needed[own, goal][:, None])
                                              & (scores <= wanted.highest[own, goal][:, None]))
                            found.append((own[i] * goals + goal, scores[i, j], ids[rows[j]]))
                    if not found:
                        continue
                    keep_best(top, *(np.concatenate(x) for x in zip(*found)), keep)
                    full = np.flatnonzero(np.bincount(top["goal"] - part * goals) == keep) + part * goals
                    last = np.searchsorted(top["goal"], full, "right") - 1
                    needed.ravel()[full] = np.maximum(needed.ravel()[full], top["score"][last])
        for top in best.values():
            yield pa.RecordBatch.from_arrays(
                [pa.array(wanted.ids[top["goal"] // goals]), pa.array(top["goal"] % goals),
                 pa.array(top["row"]), pa.array(top["score"].astype(np.int64))],
                ["anchor_id", "goal", "id", "score"])
    return run


def _best(rows: DataFrame, searches: Searches, same_label: bool, keep: int, length: int) -> DataFrame:
    """(anchor_id, goal, id, score, rank) of the best of all rows, ranked from 1."""
    found = rows.mapInArrow(_search(rows.sparkSession.sparkContext.broadcast(searches), same_label, keep,
                                    length), "anchor_id long, goal long, id long, score long")
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), F.asc("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label",
                        positives: int = POSITIVES, negatives: int = NEGATIVES,
                        lowest_percent: int = LOWEST_PERCENT, highest_percent: int = HIGHEST_PERCENT,
                        anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Vectors hold whole numbers, and a score is the inner product with the anchor.  An anchor's
    positives are the best ``positives`` other rows of its label.  For each of them the best
    ``negatives`` rows of other labels are returned whose score is between ``lowest_percent`` and
    ``highest_percent`` of the positive's, so they are hard but rarely mislabelled positives.
    Equal scores are ranked by ascending id.  Rows without an id, a label or a vector take no part,
    nor do those with null or non-finite components or an unusual number of them.  Rows with an
    anchor's own id are not its partners; of anchors with one id, only one is searched for.

    Anchors go to every task in blocks of about ``anchor_block``, each in a pass of its own.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].alias("label"),
                           vectors[vector_col].alias("vector"), is_anchor.alias("is_anchor"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector"))))
    length = common_length(rows, "vector")
    rows = materialize(rows.where(F.size("vector") == length), "labelled")
    anchors = rows.where("is_anchor")
    blocks = 1 + anchors.count() // anchor_block
    found = None
    for block in range(blocks):
        part = (anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
                .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("of"))
                .select("id", "of.*").toArrow())
        ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
        nearest = Searches(matrix(part["vector"], length), ids, labels,
                           np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf))
        close = _best(rows, nearest, True, positives, length).select(
            "anchor_id", (F.col("rank") - 1).cast("long").alias("goal"), F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score")).toArrow()
        lowest, highest = np.full((2, len(ids), positives), np.inf)
        order = np.argsort(ids)
        at = order[np.searchsorted(ids[order], close["anchor_id"].to_numpy())], close["goal"].to_numpy()
        score = close["positive_score"].to_numpy()
        lowest[at], highest[at] = -(-lowest_percent * score // 100), highest_percent * score // 100
        hard = _best(rows, nearest._replace(lowest=lowest, highest=highest), False, negatives, length)
        results = materialize(
            hard.join(F.broadcast(spark.createDataFrame(close)), ["anchor_id", "goal"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")), "negatives")
        found = results if found is None else found.unionByName(results)
    drop_stage(rows)
    return found
