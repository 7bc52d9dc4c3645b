"""Ranked search against scoring every document; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedworks.llm.ranked_search import best_documents, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, id string, score long"


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(docs, queries, best):
    counted = [(i, Counter(terms(text))) for i, text, *_ in docs]
    counted = [(i, c) for i, c in counted if c]
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for query, text in queries:
        scored = []
        for i, c in counted:
            length = 50 + 50 * sum(c.values()) * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * length)) for t in set(terms(text)) if t in c)
            scored.append((-score, i))
        found += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:best]) if s < 0]
    return Counter(found)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    words = ["w%d" % i for i in range(80)] + ["Été", "ÉTÉ", "x_y", "42", "The"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.randrange(1, 90))) for _ in range(300)]
    texts += texts[:5] * 12 + ["", None, " -- ", " ".join(rng.choices(words, weights, k=150_000))]
    return [(i * 7 % 1009, text, "x", 1) for i, text in enumerate(texts)]


@pytest.mark.parametrize("block_chars", [8_000_000, 100])
def test_ranking_equals_scoring_every_document(spark, docs, block_chars):
    queries = [(i, docs[i * 3][1]) for i in range(30)] + [
        (30, None), (31, ""), (32, "absent words"), (33, "THE été x.y"), (None, "w5"), (34, "w70 w71 w72")]
    found = search_documents(spark.createDataFrame(docs, DOCS).repartition(4),
                             spark.createDataFrame(queries, "item_id long, text string"),
                             best=12, block_chars=block_chars)
    assert Counter(tuple(r) for r in found.collect()) == by_hand(docs, queries, 12)


def test_nothing_to_search(spark, docs):
    nothing = spark.createDataFrame([], DOCS)
    queries = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search_documents(nothing, queries).count() == 0
    assert search_documents(spark.createDataFrame(docs, DOCS), queries.where("false")).count() == 0


def test_lists_are_read_until_scores_are_final():
    rng = np.random.default_rng(9)
    for n in (3, 500, 5000):
        lists = []
        for _ in range(6):
            held = rng.choice(n, rng.integers(0, n), replace=False)
            impacts = rng.integers(1, 9, len(held))
            order = np.argsort(-impacts, kind="stable")
            lists.append((held[order], impacts[order]))
        scores = np.zeros(n, np.int64)
        for held, impacts in lists:
            scores[held] += impacts
        for least in (1, 20):
            wanted = [(-s, i) for i, s in enumerate(scores.tolist()) if s >= least]
            found, got = best_documents(lists, n, 10, least)
            assert list(zip((-got).tolist(), found.tolist())) == sorted(wanted)[:10]
