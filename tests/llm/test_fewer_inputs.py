"""Results that must not depend on the size of one input or the presence of another; texts are made up."""

import random

import pytest

from feedworks.llm.decontamination import find_benchmark_passages
from feedworks.llm.quality_model import score_quality, train

DOCS = "doc_id long, text string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("block_chars", [32_000_000, 100, 20])
def test_documents_of_one_id_keep_their_own_passages(spark, block_chars):
    passages = [" ".join(f"p{i}w{j}" for j in range(12)) for i in range(4)]
    texts = [passages[0] + " a b", "a b " + passages[1], "x " * 13 + "y", passages[2] + " a b"]
    docs = spark.createDataFrame([(1, t) for t in texts] + [(1, texts[0])], DOCS)
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    found = find_benchmark_passages(docs, items, ["doc_id"], block_chars=block_chars).collect()
    assert sorted((r.n_words, r.n_hit, tuple(r["items"])) for r in found) == [
        (14, 0, ()), (14, 12, ("0",)), (14, 12, ("0",)), (14, 12, ("1",)), (14, 12, ("2",))]


def test_ordinary_documents_are_kept_without_labels(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(3, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(20, 80))) for _ in range(200)]
    texts += [" ".join(rng.choices(["#$%", "&|<>", "***", "!!!"], k=60)) + f" {w}" for w in words[:30]]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    for labels in ([], [(9999, 1, 0)]):
        weights = train(docs, spark.createDataFrame(labels, LABELS))
        kept = {r.doc_id: r.kept for r in score_quality(docs, weights, ["doc_id"])
                .select("row.doc_id", "kept").collect()}
        assert all(kept[i] for i in range(200))
        assert not any(kept[i] for i in range(200, 230))
    assert len(train(docs.where("false"), spark.createDataFrame([], LABELS)))
