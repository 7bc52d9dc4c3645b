"""A quality classifier trained without clean labels.

Simple labellers, each right about one kind of bad document, vote on every document:
too many symbols, shouting, repetition, and abusive terms learned from labelled rows.
Expectation-maximization over the votes of the whole corpus estimates how reliable each
is.  The labels it infers train a linear scorer over hashed words and a few rates, which then
judges every document, also where no labeller spoke up.  Scripts that are written without
spaces, such as Chinese, also count by pairs of successive characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.quality_rules import text_counts
from feedworks.llm.rows import measure_texts
from feedworks.llm.text_arrays import (
    LETTERS_AND_DIGITS, SYMBOLS_ANY_CASE, U64, Texts, Words, segment_hashes, split_words,
    window_hashes)
from feedworks.llm.weak_labels import estimate, fit_linear, scores

SAMPLE_ROWS = 8_000
BUCKETS = 1 << 18
RATE_STEPS = 8
LEAST_DOCUMENTS = 3
LEAST_DEVIATION = 5


def hashed_features(texts: Texts, counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words, character pairs and rate steps of each text, and their bounds."""
    words = split_words(texts)
    n = len(words.bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(words.bounds))
    hashes = segment_hashes(texts.data, *without_punctuation(texts.data, words), SYMBOLS_ANY_CASE)
    pairs, first = character_pairs(texts.data, words)
    keys = [of * BUCKETS + (h % U64(BUCKETS)).astype(np.int64)
            for of, h in ((owner, hashes), (owner[first], pairs))]
    for column, rate in enumerate(rates(counts).T):
        step = np.minimum(np.ceil(rate * RATE_STEPS), RATE_STEPS).astype(np.int64)
        keys.append((np.arange(n) * BUCKETS + column * (RATE_STEPS + 1) + step)[step > 0])
    distinct = np.unique(np.concatenate(keys))
    return distinct % BUCKETS, np.searchsorted(distinct // BUCKETS, np.arange(n + 1))


def without_punctuation(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words without marks around them; words of marks alone stay whole.

    Marks are ASCII punctuation and the typographic quotes, dashes and dots from U+2000 to U+203F.
    """
    inside = LETTERS_AND_DIGITS[data]
    typographic = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    for k in range(3):
        inside[typographic + k] = False
    at = np.append(np.flatnonzero(inside), len(data))
    first, after = np.searchsorted(at, words.starts), np.searchsorted(at, words.ends)
    filled = after > first
    return (np.where(filled, at[first], words.starts),
            np.where(filled, at[after - 1] + 1, words.ends))


def character_pairs(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of successive characters of three or more bytes, and the word that each pair is in."""
    starts = np.flatnonzero(data >= 0xE0)
    ends = starts + 3 + (data[starts] >= 0xF0)
    word = np.searchsorted(words.starts, starts, "right") - 1
    together = (ends[:-1] == starts[1:]) & (word[:-1] == word[1:])
    hashes = window_hashes(segment_hashes(data, starts, ends), 2)
    return hashes[together], word[:-1][together]


def rates(counts: list[np.ndarray]) -> np.ndarray:
    """Symbols, marks and repeated words for each word of a text."""
    words, _, symbols, _, repeats, marks = counts
    return np.stack([symbols, marks, repeats], 1) / (words + 5)[:, None]


def vote(counts: list[np.ndarray], features: np.ndarray, bounds: np.ndarray,
         abusive: np.ndarray) -> np.ndarray:
    """One column per labeller: 1 for a bad document, else 0."""
    hits = np.concatenate(([0], np.cumsum(np.isin(features, abusive))))
    return np.column_stack([rates(counts) > (0.2, 0.3, 0.2), hits[bounds[1:]] > hits[bounds[:-1]]]
                           ).astype(np.int8)


def _votes(abusive: np.ndarray):
    def measure(texts):
        counts = [c.to_numpy() for c in text_counts(texts)]
        votes = vote(counts, *hashed_features(texts, counts), abusive)
        return [pa.array(votes @ (1 << np.arange(votes.shape[1])))]
    return measure


def _features(texts):
    counts = [c.to_numpy() for c in text_counts(texts)]
    features, bounds = hashed_features(texts, counts)
    return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                     pa.array(features.astype(np.int32))),
            *(pa.array(c) for c in counts)]


def _measured(sample: DataFrame, text_col: str) -> pa.Table:
    return measure_texts(sample, text_col, ["toxic", "good"], _features, (
        "features array<int>, n_words bigint, word_chars bigint, n_symbols bigint, "
        "n_dup_lines bigint, n_repeat_words bigint, n_marks bigint")).toArrow().combine_chunks()


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          toxic_col: str = "toxic", quality_col: str = "quality",
          sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights of the scorer, from the votes on all of ``docs``.

    Abusive terms and the scorer's examples come from at most ``sample_rows`` labelled
    documents, those whose ids have the smallest hashes.  How often the labellers are right
    about these is where the estimation starts, and weighs as much as the corpus.

    If no labelled document is there, the estimation starts from general guesses, no terms count
    as abusive, and the examples are about ``sample_rows`` documents with the votes on them.
    """
    chosen = (labels.select(F.col(id_col).alias("key"), F.col(toxic_col).alias("toxic"),
                            F.col(quality_col).alias("good"))
              .dropna().orderBy(F.xxhash64("key"), "key", "toxic", "good").limit(sample_rows))
    sample = (docs.join(F.broadcast(chosen), docs[id_col] == chosen["key"])
              .select(docs[text_col], chosen["toxic"], chosen["good"]))
    rows = _measured(sample, text_col)
    labelled = len(rows) > 0
    if not labelled:
        drawn = F.pmod(F.xxhash64(docs[text_col]), F.lit(1 << 20)) < sample_rows / max(docs.count(), 1) * (1 << 20)
        rows = _measured(docs.where(drawn).select(docs[text_col], F.lit(0).alias("toxic"), F.lit(1).alias("good"))
                         .limit(2 * sample_rows), text_col)
    if not len(rows):
        return np.zeros(BUCKETS + 1)
    lists = rows["features"].combine_chunks()
    features, bounds = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    bounds = bounds - bounds[0]
    counts = [rows[c].to_numpy() for c in rows.column_names[2:]]
    flags = rows["row"].combine_chunks()
    toxic = flags.field("toxic").to_numpy() > 0
    known = toxic | (flags.field("good").to_numpy() == 0)

    owner_toxic = np.repeat(toxic, np.diff(bounds))
    in_toxic = np.bincount(features[owner_toxic], minlength=BUCKETS)
    elsewhere = np.bincount(features[~owner_toxic], minlength=BUCKETS)
    abusive = np.flatnonzero((in_toxic >= np.maximum(2 * LEAST_DOCUMENTS, 0.02 * toxic.sum()))
                             & (in_toxic > 20 * elsewhere))

    voted = measure_texts(docs, text_col, [id_col], _votes(abusive), "votes bigint")
    seen = voted.groupBy("votes").count().orderBy("votes").toArrow()
    patterns = seen["votes"].to_numpy()
    own = vote(counts, features, bounds, abusive)
    bits = 1 << np.arange(own.shape[1])
    counted = seen["count"].to_numpy()
    hits, false_alarms = ((own[side].sum(0) + 0.1) / (side.sum() + 1) for side in (known, ~known))
    start = {"hits": hits, "false_alarms": false_alarms, "positives": (known.sum() + 0.1) / (len(known) + 1),
             "trust": float(counted.sum())} if labelled else {}
    bad = dict(zip(patterns.tolist(), estimate((patterns[:, None] & bits > 0).astype(np.int8), counted, **start)))
    labels_of = np.array([bad[p] for p in (own @ bits).tolist()])
    telling = _telling(features, bounds, labels_of)[features]
    kept = np.concatenate(([0], np.cumsum(telling)))[bounds]
    return fit_linear(features[telling], kept, labels_of, BUCKETS)


def _telling(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which features are more frequent in one class than chance explains.

    A long text has hundreds of features; summing what chance gave each would drown the few
    that matter.
    """
    seen = np.bincount(features, minlength=BUCKETS)
    bad = np.bincount(features, np.repeat(labels, np.diff(bounds)), BUCKETS)
    share = labels.mean()
    spread = np.sqrt(np.maximum(seen * share * (1 - share), 1e-12))
    return (seen >= LEAST_DOCUMENTS) & (np.abs(bad - seen * share) > LEAST_DEVIATION * spread)


def score_quality(docs: DataFrame, weights: np.ndarray, carried: list[str],
                  text_col: str = "text") -> DataFrame:
    """(row, bad, kept) for each row of ``docs``: probability of a bad document, and verdict.

    A null or wordless text has nothing in it to keep.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def measure(texts):
        counts = [c.to_numpy() for c in text_counts(texts)]
        total = scores(model.value, *hashed_features(texts, counts))
        bad = np.where(counts[0] > 0, 1 / (1 + np.exp(-total)), 1.0)
        return [pa.array(bad), pa.array(bad < 0.5)]

    return measure_texts(docs, text_col, carried, measure, "bad double, kept boolean")


def quality_model_report(spark, folder: str) -> DataFrame:
    """The classifier's verdict on every document of a tables folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    weights = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, weights, ["doc_id"]).select("row.doc_id", "bad", "kept")
