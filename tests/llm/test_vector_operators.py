"""Near-duplicate vectors and hard negatives against comparing all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedworks.llm.hard_negatives import Bucket, feasible_ranges, mine_hard_negatives
from feedworks.llm.near_vectors import near_vectors, tables_needed

VECTORS = "vec_id long, embedding array<double>, label int, node string, score int"


def at_cosine(rng, vector, cosine):
    """A vector of another length at the given cosine with ``vector``."""
    unit = vector / np.linalg.norm(vector)
    aside = rng.standard_normal(len(unit))
    aside -= aside @ unit * unit
    return 3 * (cosine * unit + math.sqrt(1 - cosine ** 2) * aside / np.linalg.norm(aside))


def odd_rows(first_id, length):
    """Vectors that are missing, empty, zero, too short, or hold nulls and non-finite numbers."""
    one = [1.0] * length
    vectors = [None, [], [0.0] * length, one[1:], [None, *one[1:]], [math.nan, *one[1:]],
               [math.inf, *one[1:]]]
    return [(first_id + i, v, 0, "x", 1) for i, v in enumerate(vectors)]


def links_of(rows, cosine):
    """(links, smallest id reachable) of each row with a usable vector."""
    ids = np.array([r[0] for r in rows])
    units = np.array([np.array(r[1]) / np.linalg.norm(r[1]) for r in rows])
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    group = ids.copy()
    while True:
        least = np.minimum(group, np.where(linked, group, ids.max() + 1).min(1))
        if (least == group).all():
            return {int(i): (int(n), int(g)) for i, n, g in zip(ids, linked.sum(1), group)}
        group = least


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((150, 24))
    vectors = [*base, *(at_cosine(rng, base[i % 30], 0.97) for i in range(60)),
               *(at_cosine(rng, base[0], 0.99) for _ in range(200)), *base[:20], *([base[1]] * 40),
               *(at_cosine(rng, base[i], 0.94) for i in range(100, 120))]
    order = rng.permutation(len(vectors)) + 5
    rows = [(int(i), [float(x) for x in v], 0, "x", 1) for i, v in zip(order, vectors)]
    odd = odd_rows(1000, 24)
    expected = links_of(rows, 0.95) | {r[0]: (0, r[0]) for r in odd}
    for block_rows in (8192, 60):
        found = near_vectors(spark.createDataFrame(rows + odd, VECTORS), recall=0.9999,
                             block_rows=block_rows).collect()
        assert {r.id: (r.n_links, r.component_id) for r in found} == expected
        assert len(found) == len(expected)
        assert all(r.kept == (r.id == r.component_id) for r in found)


def test_near_vectors_at_the_limit_are_found(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((400, 64))
    rows = [(i, [float(x) for x in v], 0, "x", 1) for i, v in enumerate(
        [*base, *(at_cosine(rng, v, 0.9501) for v in base)])]
    found = near_vectors(spark.createDataFrame(rows, VECTORS)).where("n_links > 0").count()
    assert found >= 0.95 * len(rows)


def test_more_tables_for_longer_keys():
    assert tables_needed(0.95, 16, 0.98) < tables_needed(0.95, 24, 0.98)
    assert tables_needed(0.99, 16, 0.98) < tables_needed(0.95, 16, 0.98)


def test_vectors_without_usable_rows(spark):
    nothing = spark.createDataFrame([], VECTORS)
    assert near_vectors(nothing).count() == 0
    assert mine_hard_negatives(nothing, F.col("vec_id") == 0).count() == 0
    odd = near_vectors(spark.createDataFrame(odd_rows(0, 4)[:3], VECTORS)).collect()
    assert [(r.n_links, r.kept) for r in odd] == [(0, True)] * 3


def test_equal_ids_are_separate_vectors(spark):
    rows = [(7, [1.0, 0.0], 0, "x", 1), (7, [0.0, 1.0], 0, "x", 1), (None, [0.0, 2.0], 0, "x", 1)]
    found = near_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r.id is None, r.n_links, r.component_id, r.kept) for r in found) == [
        (False, 0, 7, True), (False, 1, 7, True), (True, 1, 7, False)]


def hard_negatives_by_hand(rows, is_anchor, positives, negatives):
    found = []
    for anchor, vector, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score]
            found += [(anchor, positive, place + 1, i, -score, -s)
                      for place, (s, i, _) in enumerate(hard[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("anchor_block", [20_000, 7])
def test_hard_negatives_equal_all_pairs(spark, anchor_block):
    rng = np.random.default_rng(5)
    centers = rng.integers(-60, 60, (6, 12))
    rows = [(i, (centers[i % 6] * (1 + i % 4) + rng.integers(-25, 25, 12)).tolist(), int(rng.integers(4)))
            for i in range(900)]
    rows += [(900 + i, rows[i][1], rows[i][2]) for i in range(40)] + [(950, [0] * 12, 1)]
    table = [(i, [float(x) for x in v], label, "x", 1) for i, v, label in rows]
    unlabelled = [(2000, table[0][1], None, "x", 1), (None, table[0][1], 1, "x", 1)]
    found = mine_hard_negatives(
        spark.createDataFrame(table + unlabelled + odd_rows(3000, 12)[3:], VECTORS).repartition(3),
        F.col("vec_id") % 25 == 0, anchor_block=anchor_block)
    assert sorted(tuple(r) for r in found.collect()) == hard_negatives_by_hand(
        rows, lambda i: i % 25 == 0, 5, 10)


def test_an_anchor_with_few_partners(spark):
    rows = [(0, [10.0, 0.0], 1, "x", 1), (1, [10.0, 0.0], 1, "x", 1), (2, [5.0, 9.0], 2, "x", 1),
            (3, [9.5, 0.0], 2, "x", 1), (4, [1.0, 0.0], 2, "x", 1)]
    found = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 100, 50)]


@pytest.mark.parametrize("place, share", [(3, 1.0), (1, 0.5)])
def test_pruning_keeps_every_row_that_reaches_the_score(place, share):
    """Only a score that few rows come near rules out rows by single coordinates."""
    rng = np.random.default_rng(6)
    rows = rng.standard_normal((800, 16))
    rows *= rng.uniform(9.5, 10, (800, 1)) / np.linalg.norm(rows, axis=1, keepdims=True)
    lengths = np.linalg.norm(rows, axis=1)
    rows, lengths = rows[np.argsort(-lengths)], np.sort(lengths)[::-1]
    anchors = rows[:50] * (1 + 0.01 * rng.standard_normal((50, 16)))
    scores = anchors @ rows.T
    needed = np.sort(scores, 1)[:, -place] - 1e-6
    reached, compared = set(), 0
    for mine, others, found in Bucket(rows, lengths).scores(anchors, needed):
        compared += found.size
        i, j = np.nonzero(found >= needed[mine][:, None])
        reached |= set(zip(mine[i].tolist(), others[j].tolist()))
    assert reached == set(zip(*(x.tolist() for x in np.nonzero(scores >= needed[:, None]))))
    assert compared <= share * scores.size


def test_feasible_range_closes_on_the_anchor():
    low, high = feasible_ranges(np.array([0.6, 0.6]), np.array([1.0, 0.0]))
    assert low == pytest.approx([0.6, -0.8]) and high == pytest.approx([0.6, 1.0])
