"""Link ranks, related items and weak-signal episodes on small made-up data."""

import json
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedworks.operators.graph import link_ranks
from feedworks.plans.devices import weak_signal_episodes
from feedworks.plans.records import related_items


def exact_ranks(n, links):
    """The solution of the rank equations, which are linear."""
    out = Counter(u for u, _ in links)
    step = np.full((n, n), 1 / n)
    for u in out:
        step[:, u] = 0
    for u, v in links:
        step[v, u] = 1 / out[u]
    return np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))


def graphs():
    rng = random.Random(2)
    hub = {(i, 0) for i in range(1, 60)} | {(0, i) for i in range(30, 40)} | {(59, 58), (58, 59)}
    ring = {(i, (i + 1) % 25) for i in range(25)} | {(0, 12)}
    mixed = {(rng.randrange(50), min(int(rng.expovariate(0.2)), 49)) for _ in range(200)}
    return {"hub": (60, hub), "ring": (25, ring), "mixed": (50, {(u, v) for u, v in mixed if u != v}),
            "no links": (3, set())}


@pytest.mark.parametrize("name", graphs())
def test_link_ranks_equal_the_exact_solution(spark, name):
    n, links = graphs()[name]
    found = link_ranks(spark.range(n).withColumnRenamed("id", "node"),
                       spark.createDataFrame(sorted(links), "src long, dst long"))
    ranks = {r.node: r["rank"] for r in found.collect()}
    assert [ranks[i] for i in range(n)] == pytest.approx(exact_ranks(n, links).tolist(), rel=5e-4)
    assert sum(ranks.values()) == pytest.approx(1)


@pytest.mark.parametrize("share_items", [1000, 3])
def test_related_items_equal_counting_all_pairs(spark, share_items):
    rng = random.Random(3)
    rated = [(f"u{rng.randrange(25)}", f"i{min(int(rng.expovariate(0.1)), 40)}") for _ in range(400)]
    rated += [("keen", f"i{i}") for i in range(41)] + [("one", "i1")] * 3
    of_item = defaultdict(set)
    for user, item in rated:
        of_item[item].add(user)
    expected = []
    for item, users in of_item.items():
        alike = [(-len(users & others) / len(users | others), -len(users & others), other)
                 for other, others in of_item.items() if other != item and len(users & others) >= 2]
        expected += [(item, other, place + 1, -common, pytest.approx(-similarity))
                     for place, (similarity, common, other) in enumerate(sorted(alike)[:4])]
    found = related_items(spark.createDataFrame(rated, "user_id string, item_id string").repartition(3),
                          k=4, share_items=share_items).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected, key=lambda r: r[:3])


def test_weak_signals_may_last_for_days(spark):
    hour = 3_600_000
    start = 1_780_000_000_000
    # Device a is weak every hour for four days, with one stronger moment after 50 hours.
    sent = [("a", start + i * hour, 31 if i == 50 else 30 - i % 7) for i in range(96)]
    sent += [("a", start + 3 * hour, 90), ("a", start + 50 * hour, 99), ("b", start, "12.5"), ("c", start, 30.5),
             ("b", start + 1, -1), ("b", start + 2, 20), ("b", start + 3, 31), ("b", start + 4, 30)]
    values = [json.dumps({"device": d, "deviceType": "db", "signal": s, "time": t}).encode() for d, t, s in sent]
    feed = spark.createDataFrame([(b"k", v, "t", 0, i) for i, v in enumerate(values * 2)],
                                 "msg_key binary, msg_value binary, topic string, topic_partition int, "
                                 "msg_offset long").repartition(4)
    found = sorted(tuple(r) for r in weak_signal_episodes(feed).collect())
    assert found == [("a", start, start + 49 * hour, 50, 24.0),
                     ("a", start + 51 * hour, start + 95 * hour, 45, 24.0),
                     ("b", start, start + 2, 2, 12.5), ("b", start + 4, start + 4, 1, 30.0)]


def test_pairs_of_items_are_counted_by_number(spark):
    rated = spark.createDataFrame([(user, item) for user in ("u1", "u2") for item in "ab"],
                                  "user_id string, item_id string")
    found = related_items(rated)
    assert sorted(tuple(r) for r in found.collect()) == [("a", "b", 1, 2, 1.0), ("b", "a", 1, 2, 1.0)]
    assert re.search(r"keys=\[one#\d+L, two#\d+L\]", found._jdf.queryExecution().executedPlan().toString())


def test_pairs_of_items_are_counted_where_they_are_made(spark):
    rated = spark.createDataFrame([(f"u{u}", f"i{i}") for u in range(4) for i in range(u, 9)],
                                  "user_id string, item_id string")
    found = related_items(rated, share_items=2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"keys=\[task#\d+, one#\d+L, two#\d+L\]", plan)
    assert not re.search(r"Exchange hashpartitioning\((task|one|two)#\d+L?, (one|two)#", plan)
    assert len(found.collect()) == 8 * 7  # only one user rated i0


@pytest.mark.parametrize("share_items", [1000, 1])
def test_related_items_of_ratings_without_a_user_or_item(spark, share_items):
    shape = "user_id string, item_id string"
    rated = [(user, item) for user in ("u1", "u2") for item in ("a", "b", None)] * 2
    rated += [(None, "a"), (None, "b"), (None, "c"), ("u3", ""), ("u2", ""), ("u1", "")]
    found = related_items(spark.createDataFrame(rated, shape), share_items=share_items)
    # The missing user counts among those who rated an item, but never as one in common.
    assert sorted(tuple(r) for r in found.collect()) == [
        ("", "a", 1, 2, 0.5), ("", "b", 2, 2, 0.5), ("a", "", 1, 2, 0.5),
        ("a", "b", 2, 2, 0.5), ("b", "", 1, 2, 0.5), ("b", "a", 2, 2, 0.5)]
    assert related_items(spark.createDataFrame([], shape), share_items=share_items).collect() == []


def test_weak_signals_are_found_with_one_shuffle_of_the_messages(spark, tmp_path):
    values = [json.dumps({"device": d, "deviceType": "db", "signal": s, "time": t}).encode()
              for d in "ab" for t, s in [(1, 50), (2, 20), (2, 10), (3, 5), (7_200_000, 7), (7_200_001, 31)]]
    values += [None, b"", b'{"deviceType":"db","signal":1,"time":2}', b'{"device":"c","deviceType":"db","signal":1}']
    spark.createDataFrame([(v,) for v in values * 2], "msg_value binary").write.parquet(f"{tmp_path}/feed")
    found = weak_signal_episodes(spark.read.parquet(f"{tmp_path}/feed"))
    assert sorted(tuple(r) for r in found.collect()) == [(d, 2, 7_200_000, 3, 5.0) for d in "ab"]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert not re.search(r"hashpartitioning\(device#\d+, event_ms#", plan)
