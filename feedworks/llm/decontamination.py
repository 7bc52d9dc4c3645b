"""Finding benchmark passages in documents by winnowed fingerprints.

Any ten successive words contain six five-word runs.  Winnowing keeps the run
with the smallest hash of every such window, on both sides, so two texts that
share ten words always share a kept fingerprint.  A document's kept fingerprints
are looked up among those of the benchmark, and each hit is extended by testing
the ten-word windows around it.  Items shorter than a window are looked up whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.rows import measure_texts
from feedworks.llm.text_arrays import (
    LETTERS_AND_DIGITS, SYMBOLS_ANY_CASE, covered, split_words, text_chunks,
    window_hashes, windows_inside)
from feedworks.session import materialize

FINGERPRINT_WORDS = 5
BLOCK_CHARS = 32_000_000


class Passages(NamedTuple):
    """Sorted distinct hashes of passages; passage i occurs in items[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


def found_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted table."""
    if not len(table):
        return np.zeros(len(hashes), bool)
    return table[np.minimum(np.searchsorted(table, hashes), len(table) - 1)] == hashes


def winnow(fingerprints: np.ndarray, width: int) -> np.ndarray:
    """Marks every fingerprint that is the least of some ``width`` successive ones."""
    n = len(fingerprints) - width + 1
    kept = np.zeros(len(fingerprints), bool)
    if n <= 0:
        return kept
    least = fingerprints[:n].copy()
    for k in range(1, width):
        np.minimum(least, fingerprints[k:n + k], out=least)
    for k in range(width):
        kept[k:n + k] |= fingerprints[k:n + k] == least
    return kept


def index_items(texts: pa.Array, window: int) -> tuple[np.ndarray, dict[int, Passages]]:
    """Winnowed fingerprints of the items, and their passages by length in words."""
    prints, by_length = [np.zeros(0, np.uint64)], {}
    for chunk in text_chunks(texts):
        words = split_words(chunk, LETTERS_AND_DIGITS, SYMBOLS_ANY_CASE)
        counts = np.diff(words.bounds)
        runs = window_hashes(words.hashes, FINGERPRINT_WORDS)
        prints.append(runs[winnow(runs, window - FINGERPRINT_WORDS + 1)])
        first, owner = windows_inside(words.bounds, window)
        found = [(window, first, owner)]
        for length in np.unique(counts[(counts > 0) & (counts < window)]).tolist():
            short = np.flatnonzero(counts == length)
            found.append((length, words.bounds[short], short))
        for length, first, owner in found:
            by_length.setdefault(length, []).append(
                (window_hashes(words.hashes, length)[first], owner + chunk.first_row))
    passages = {}
    for length, parts in by_length.items():
        hashes, items = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        distinct, at = np.unique(hashes[order], return_index=True)
        passages[length] = Passages(distinct, np.append(at, len(hashes)), items[order])
    return np.unique(np.concatenate(prints)), passages


def _search(index, ids: list, window: int):
    """Word count, maximal hit spans and item ids of each text."""
    def measure(texts):
        prints, passages = index.value
        words = split_words(texts, LETTERS_AND_DIGITS, SYMBOLS_ANY_CASE)
        n, owner_of = len(words.hashes), np.repeat(np.arange(len(texts.bounds) - 1),
                                                   np.diff(words.bounds))
        starts, ends, owners, items = [], [], [], []
        for length, table in passages.items():
            hashes = window_hashes(words.hashes, length)
            if length == window:
                runs = window_hashes(words.hashes, FINGERPRINT_WORDS)
                width = window - FINGERPRINT_WORDS + 1
                hits = np.flatnonzero(winnow(runs, width))
                hits = hits[found_in(prints, runs[hits])]
                near = np.unique((hits[:, None] - np.arange(width)).ravel())
                near = near[(near >= 0) & (near < len(hashes))]
            else:
                near = np.arange(len(hashes))
            near = near[found_in(table.hashes, hashes[near])]
            near = near[owner_of[near] == owner_of[near + length - 1]]
            at = np.searchsorted(table.hashes, hashes[near])
            starts.append(near)
            ends.append(near + length)
            for begin, end, owner in zip(table.bounds[at], table.bounds[at + 1], owner_of[near]):
                owners.append(np.full(end - begin, owner))
                items.append(table.items[begin:end])
        empty = [np.zeros(0, np.int64)]
        starts, ends, owners, items = (np.concatenate(empty + x)
                                       for x in (starts, ends, owners, items))
        hit = covered(n, starts, ends)
        edges = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
        edges[words.bounds[1:-1]] = 0
        inner = words.bounds[1:-1]
        inner = np.unique(inner[(inner > 0) & (inner < n)])
        before, after = hit[inner - 1], hit[inner]
        opens = np.union1d(np.flatnonzero(edges == 1), inner[after])
        closes = np.union1d(np.flatnonzero(edges == -1), inner[before])
        by_text = np.searchsorted(opens, words.bounds)
        spans = pa.StructArray.from_arrays(
            [pa.array(opens - words.bounds[owner_of[opens]]),
             pa.array(closes - words.bounds[owner_of[opens]])], ["start", "end"])
        pairs = sorted({(o, ids[i]) for o, i in zip(owners.tolist(), items.tolist())
                        if ids[i] is not None})
        item_bounds = np.searchsorted(np.array([o for o, _ in pairs], np.int64),
                                      np.arange(len(texts.bounds)))
        return [pa.array(np.diff(words.bounds)),
                pa.ListArray.from_arrays(pa.array(by_text.astype(np.int32)), spans),
                pa.ListArray.from_arrays(pa.array(item_bounds.astype(np.int32)),
                                         pa.array([i for _, i in pairs], pa.string()))]
    return measure


FIELDS = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"

HIT_WORDS = """
aggregate(array_sort(spans), named_struct('n', 0L, 'reach', 0L),
          (s, x) -> named_struct('n', s.n + greatest(0L, x.end - greatest(x.start, s.reach)),
                                 'reach', greatest(s.reach, x.end)), s -> s.n)
"""


def find_benchmark_passages(docs: DataFrame, items: DataFrame, carried: list[str],
                            text_col: str = "text", item_id_col: str = "item_id",
                            item_text_col: str = "text", window: int = 10,
                            block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(row, n_words, spans, items, n_hit) for each row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case.  ``spans`` are the runs of words inside any ``window`` successive words of
    an item; an item with fewer words counts whole.  ``items`` are the ids, as text,
    of the items found; items with one id count once, and an item without id marks
    words but is not listed.  Null and wordless texts match nothing.

    The index of the items goes to every task.  Benchmarks of more than
    ``block_chars`` characters are searched in blocks of about that size, each in a
    pass of its own over the documents, so a task's memory does not grow with them.  Results
    of the passes are put together by row and text, so rows with equal ids stay apart.
    """
    spark = docs.sparkSession
    docs = docs.select(F.struct(*[docs[c] for c in carried]).alias("row"), docs[text_col].alias("text"),
                       F.xxhash64(docs[text_col]).alias("text_key"))
    items = items.select(F.col(item_id_col).cast("string").alias("id"),
                         F.col(item_text_col).alias("text")).where(F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        index = index_items(part["text"].combine_chunks(), window)
        found.append(measure_texts(docs, "text", ["row", "text_key"], _search(
            spark.sparkContext.broadcast(index), part["id"].to_pylist(), window), FIELDS)
            .select("row.*", "n_words", "spans", "items"))
    if blocks == 1:
        return found[0].drop("text_key").withColumn("n_hit", F.expr(HIT_WORDS))
    each = [materialize(f.withColumn("block", F.lit(b)), "passages") for b, f in enumerate(found)]
    merged = each[0]
    for other in each[1:]:
        merged = merged.unionByName(other)
    return (merged.groupBy("row", "text_key", "n_words")
            .agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
                 F.count_if(F.col("block") == 0).alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("row", "n_words", "spans", "items").withColumn("n_hit", F.expr(HIT_WORDS)))


def contamination_report(spark, folder: str) -> DataFrame:
    """Benchmark words and items found in every document of a tables folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"),
                                    carried=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    found = find_benchmark_passages(docs, items, carried=docs.columns)
    return found.where("n_hit = 0").select("row.*")
