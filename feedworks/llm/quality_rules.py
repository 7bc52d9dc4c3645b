"""Quality rules on text statistics, with an isolation forest for what fixed limits miss.

Each document gets counts such as its symbols, repeated lines and repeated words.
Two fixed rules reject very short and very repetitive texts.  The rest are judged by
an isolation forest: random splits part unusual documents from the others after few
steps, so a short mean path marks an anomaly.  The forest is grown on a bounded sample
of labelled documents, and the score above which a document is rejected is set so
that only a small share of the labelled good ones would be lost.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.rows import measure_texts
from feedworks.llm.text_arrays import (
    U64, Texts, covered, segment_hashes, split_words, sums_by_text, window_hashes, windows_inside)

SYMBOLS = b"#*$%&|<>"
LABELLED_ROWS = 20_000
TREES = 100
ROWS_PER_TREE = 256
GOOD_LOST = 0.002
FEW_WORDS = 20
USUAL_LENGTH = 5

COUNTS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, n_marks bigint")
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
MARKS = b"!?"


def _is_in(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, np.uint8))


IS_SYMBOL, IS_MARK = _is_in(SYMBOLS), _is_in(MARKS)


def repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(equal to another, equal to an earlier one) among the hashes of the same owner."""
    with np.errstate(over="ignore"):
        keys = hashes + owner.astype(U64) * U64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, either = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    either[order[1:]] = same
    either[order[:-1]] |= same
    return either, later


def text_counts(texts: Texts) -> list[pa.Array]:
    """The statistics in COUNTS for each text."""
    data, bounds = texts.data, texts.bounds
    words = split_words(texts)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))

    first, owner = windows_inside(words.bounds, 5)
    again, _ = repeated(window_hashes(words.hashes, 5)[first], owner)
    in_repeat = covered(len(words.hashes), first[again], first[again] + 5)

    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.union1d(breaks + 1, bounds[:-1])
    ends = np.append(starts[1:], len(data))
    ends -= np.isin(ends - 1, breaks, assume_unique=True)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    _, dup_line = repeated(segment_hashes(data, starts, ends),
                           np.searchsorted(bounds, starts, "right"))
    return [pa.array(x) for x in (
        np.diff(words.bounds),
        sums_by_text(characters[words.ends] - characters[words.starts], words.bounds),
        sums_by_text(IS_SYMBOL[data], bounds),
        sums_by_text(dup_line, np.searchsorted(starts, bounds)),
        sums_by_text(in_repeat, words.bounds),
        sums_by_text(IS_MARK[data], bounds))]


def features(counts: list[np.ndarray]) -> np.ndarray:
    """Rates per word, which do not depend on a text's length.

    Repetition is left to the fixed rules: common lines such as licences repeat in good
    documents too.  FEW_WORDS keeps one odd word from standing out in a short text.
    """
    words, characters, symbols, _, _, marks = counts
    n = words + FEW_WORDS
    return np.stack([(characters + USUAL_LENGTH * FEW_WORDS) / n, symbols / n, marks / n], 1)


class Tree(NamedTuple):
    """Split column and value by node; the children of node i are 2i + 1 and 2i + 2."""

    column: np.ndarray
    value: np.ndarray
    length: np.ndarray


def mean_path(n: np.ndarray | int) -> np.ndarray:
    """Mean depth of a random binary search tree of n rows."""
    n = np.asarray(n, float)
    m = np.maximum(n - 1, 1)
    return np.where(n > 1, 2 * (np.log(m) + np.euler_gamma) - 2 * m / np.maximum(n, 1), 0.0)


def grow_forest(rows: np.ndarray, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE,
                seed: int = 7) -> list[Tree]:
    """Random trees that split small samples of the rows until each row is alone."""
    rng = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(max(2, min(rows_per_tree, len(rows))))))

    def split(tree: Tree, node: int, level: int, own: np.ndarray) -> None:
        varied = np.flatnonzero(np.ptp(own, 0) > 0) if len(own) > 1 else []
        if level == depth or not len(varied):
            tree.length[node] = level + mean_path(len(own))
            return
        column = rng.choice(varied)
        value = rng.uniform(own[:, column].min(), own[:, column].max())
        tree.column[node], tree.value[node] = column, value
        right = own[:, column] > value
        split(tree, 2 * node + 1, level + 1, own[~right])
        split(tree, 2 * node + 2, level + 1, own[right])

    forest = []
    for _ in range(trees):
        size = (1 << depth + 1) - 1
        tree = Tree(np.full(size, -1), np.zeros(size), np.zeros(size))
        split(tree, 0, 0, rows[rng.permutation(len(rows))[:rows_per_tree]])
        forest.append(tree)
    return forest


def anomaly_scores(forest: list[Tree], rows: np.ndarray,
                   rows_per_tree: int = ROWS_PER_TREE) -> np.ndarray:
    """Between 0 and 1; the shorter a row's mean path, the higher."""
    total = np.zeros(len(rows))
    each = np.arange(len(rows))
    for tree in forest:
        node = np.zeros(len(rows), np.int64)
        while (inner := tree.column[node] >= 0).any():
            right = rows[each, tree.column[node]] > tree.value[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        total += tree.length[node]
    return 2.0 ** (-total / max(len(forest), 1) / mean_path(rows_per_tree))


class Model(NamedTuple):
    forest: list[Tree]
    limit: float


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        quality_col: str = "quality", labelled_rows: int = LABELLED_ROWS,
        good_lost: float = GOOD_LOST) -> Model:
    """Grow the forest and set its limit on at most ``labelled_rows`` labelled documents.

    The labels taken are those whose ids have the smallest hashes.  Without any
    labelled good document there is nothing to set a limit by, and none is rejected.
    """
    chosen = (labels.select(F.col(id_col).alias("key"), F.col(quality_col).alias("good"))
              .dropna().orderBy(F.xxhash64("key"), "key", "good").limit(labelled_rows))
    sample = (docs.join(F.broadcast(chosen), docs[id_col] == chosen["key"])
              .select(docs[text_col], chosen["good"]))
    counted = (measure_texts(sample, text_col, ["good"], text_counts, COUNTS)
               .where(f"NOT ({BASE_FAILED})").selectExpr("row.good", "* except(row)").toArrow())
    good = counted["good"].to_numpy() > 0
    if not good.any():
        return Model([], np.inf)
    rows = features([counted[c].to_numpy() for c in counted.column_names[1:]])
    order = np.lexsort(rows.T)
    rows, good = rows[order], good[order]
    forest = grow_forest(rows)
    return Model(forest, float(np.quantile(anomaly_scores(forest, rows)[good], 1 - good_lost)))


def apply_quality_rules(docs: DataFrame, model: Model, carried: list[str],
                        text_col: str = "text") -> DataFrame:
    """(row, counts, anomaly, base_failed, kept) for each row of ``docs``.

    Words are runs of anything but ASCII white space.  n_dup_lines counts lines with a
    word that equal an earlier line; n_repeat_words counts words in five-word runs that
    occur twice or more in the text.  A null text has no words and fails.
    """
    def measure(texts):
        counts = text_counts(texts)
        rows = features([c.to_numpy() for c in counts])
        return [*counts, pa.array(anomaly_scores(model.forest, rows))]

    return (measure_texts(docs, text_col, carried, measure, f"{COUNTS}, anomaly double")
            .withColumn("base_failed", F.expr(BASE_FAILED))
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= model.limit)))


def quality_rule_report(spark, folder: str) -> DataFrame:
    """Statistics and verdict for every document of a tables folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return apply_quality_rules(docs, model, ["doc_id"]).selectExpr("row.doc_id", "* except(row)")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules."""
    return apply_quality_rules(docs, fit(docs, labels), docs.columns).where("kept").select("row.*")
