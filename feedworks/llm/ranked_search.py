"""The best documents for each query text, read from impact-sorted posting lists.

1. Every document is cut into terms once.  Of these, only those that some query holds are kept,
   with their number of occurrences; they are a small part of the text.
2. Document frequencies and the length of the corpus give each term its weight, and each posting
   its impact: what it adds to a document's score.
3. Each task builds posting lists of its own documents, highest impact first, and reads those of
   a query side by side, with no look-ups by document.  What has been read of a document is its
   lowest possible score; the next impacts of the lists in which it has not come up yet bound
   the rest.  Reading goes on until every document that can be among the best has its full score.
4. The best of all tasks are ranked together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.llm.text_arrays import (
    LETTERS_AND_DIGITS, SYMBOLS_ANY_CASE, split_words, text_chunks)
from feedworks.session import materialize

BEST = 50
BLOCK_CHARS = 8_000_000
SHARD_DOCUMENTS = 50_000
FIRST_READ = 64


def query_terms(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted hashes of all terms of the query texts, and the places there of each text's terms."""
    hashes = [np.zeros(0, np.uint64)]
    for chunk in text_chunks(texts):
        words = split_words(chunk, LETTERS_AND_DIGITS, SYMBOLS_ANY_CASE)
        hashes += np.split(words.hashes, words.bounds[1:-1])
    vocabulary = np.unique(np.concatenate(hashes))
    return vocabulary, [np.searchsorted(vocabulary, np.unique(h)) for h in hashes[1:]]


def _count_terms(vocabulary):
    """(id, n_terms, terms, counts): the terms of the vocabulary in each text."""
    def run(batches):
        known = vocabulary.value
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                words = split_words(texts, LETTERS_AND_DIGITS, SYMBOLS_ANY_CASE)
                n_terms = np.diff(words.bounds)
                owner = np.repeat(np.arange(len(n_terms)), n_terms)
                at = np.searchsorted(known, words.hashes)
                wanted = np.flatnonzero(at < len(known))
                wanted = wanted[known[at[wanted]] == words.hashes[wanted]]
                held, counts = np.unique(owner[wanted] * len(known) + at[wanted], return_counts=True)
                bounds = pa.array(np.searchsorted(
                    held, np.arange(len(n_terms) + 1) * len(known)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(texts.first_row, len(n_terms)), pa.array(n_terms),
                     pa.ListArray.from_arrays(bounds, pa.array((held % max(len(known), 1)).astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int64)))],
                    ["id", "n_terms", "terms", "counts"])
    return run


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_documents: int, k: int,
                   least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The k documents with the highest sums of impacts, of at least ``least``, and their scores.

    Each list holds documents and their impacts, highest first.  Equal scores go to the smaller
    document.  Lists are only read from the front, twice as far each time.
    """
    lists = [(docs, impacts) for docs, impacts in lists if len(docs)]
    score = np.zeros(n_documents, np.int64)
    unseen = np.ones((len(lists), n_documents), bool)
    read, depth = 0, FIRST_READ
    while True:
        ahead = np.zeros(len(lists), np.int64)
        for i, (docs, impacts) in enumerate(lists):
            now = docs[read:depth]
            score[now] += impacts[read:depth]
            unseen[i, now] = False
            if depth < len(docs):
                ahead[i] = impacts[depth]
        floor = max(least, np.partition(score, -k)[-k] if k < n_documents else 0)
        possible = np.flatnonzero(score + ahead.sum() >= floor)
        missing = ahead @ unseen[:, possible]
        open_ = score[possible] + missing >= floor
        if not (missing[open_] > 0).any():
            found = possible[open_]
            found = found[np.lexsort((found, -score[found]))][:k]
            return found, score[found]
        read, depth = depth, 2 * depth


def _search(queries, weights, documents: int, total: int, k: int):
    """(query, id, score) of each query's best documents among those of a task."""
    def search(rows: pa.Table, least: np.ndarray):
        rows = rows.take(pc.sort_indices(rows, [("id", "ascending")], null_placement="at_start"))
        terms = rows["terms"].combine_chunks()
        owner = np.repeat(np.arange(len(rows)), pc.list_value_length(terms).to_numpy())
        terms, counts = terms.flatten().to_numpy(), rows["counts"].combine_chunks().flatten().to_numpy()
        length = 100 - 50 + 50 * rows["n_terms"].to_numpy() * documents // total
        impact = weights.value[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length[owner]))
        order = np.lexsort((-impact, terms))
        bounds = np.searchsorted(terms[order], np.arange(len(weights.value) + 1))
        owner, impact = owner[order], impact[order]
        for query, own in enumerate(queries.value):
            found, scores = best_documents(
                [(owner[bounds[t]:bounds[t + 1]], impact[bounds[t]:bounds[t + 1]]) for t in own],
                len(rows), k, least[query])
            if len(found) == k:
                least[query] = max(least[query], scores[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), query)), rows["id"].combine_chunks().take(pa.array(found)),
                 pa.array(scores)], ["query", "id", "score"])

    def run(batches):
        least, waiting = np.ones(len(queries.value), np.int64), []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= SHARD_DOCUMENTS:
                yield from search(pa.Table.from_batches(waiting), least)
                waiting = []
        if sum(b.num_rows for b in waiting):
            yield from search(pa.Table.from_batches(waiting), least)
    return run


def search_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text", best: int = BEST,
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(query_id, rank, id, score): the ``best`` documents of each query with a score above 0.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case.  A term
    weighs more the fewer documents hold it, and counts more the larger a part of the document it
    makes up.  Equal scores are ranked by ascending id.  Null and empty texts hold no terms, so they
    are never found and find nothing; rows with equal ids count apiece, as documents and as
    queries.  Query texts go to every task in blocks of about ``block_chars`` characters, each in
    a pass of its own over the documents.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    asked = queries.select(queries[query_id_col].alias("query_id"), queries[query_text_col].alias("text"))
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).toArrow()
        results = _search_block(rows, part, best)
        named = spark.createDataFrame(
            pa.table({"query": pa.array(range(len(part)), pa.int64()), "query_id": part["query_id"]}),
            T.StructType([T.StructField("query", T.LongType()), asked.schema["query_id"]]))
        results = materialize(results.join(F.broadcast(named), "query")
                              .select("query_id", "rank", "id", "score"), "ranked")
        found = results if found is None else found.unionByName(results)
    return found


def _search_block(rows: DataFrame, queries: pa.Table, best: int) -> DataFrame:
    spark = rows.sparkSession
    vocabulary, by_query = query_terms(queries["text"])
    id_field = rows.schema["id"]
    counted = materialize(rows.mapInArrow(
        _count_terms(spark.sparkContext.broadcast(vocabulary)), T.StructType([
            id_field, T.StructField("n_terms", T.LongType()),
            T.StructField("terms", T.ArrayType(T.IntegerType())),
            T.StructField("counts", T.ArrayType(T.LongType()))])).where("n_terms > 0"), "terms")
    total = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("n_terms").alias("terms")).first()
    held = (counted.select(F.explode("terms").alias("term")).groupBy("term")
            .agg(F.count(F.lit(1)).alias("n")).toArrow())
    holding = np.zeros(len(vocabulary), np.int64)
    holding[held["term"].to_numpy()] = held["n"].to_numpy()
    weights = np.floor(1000 * np.log((2 * total["documents"] + 2) / (2 * holding + 1))).astype(np.int64)
    results = counted.where(F.size("terms") > 0).mapInArrow(
        _search(spark.sparkContext.broadcast(by_query), spark.sparkContext.broadcast(weights),
                total["documents"], total["terms"], best),
        T.StructType([T.StructField("query", T.LongType()), id_field, T.StructField("score", T.LongType())]))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("id"))
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def ranked_search_report(spark, folder: str) -> DataFrame:
    """The 50 best documents of a tables folder for each benchmark text."""
    found = search_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
