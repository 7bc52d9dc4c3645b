"""The stored search index, next words and partition loads on small made-up lines."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedworks.operators.placement import partition_load
from feedworks.plans import search

LINES = [("a", "Café  au lait"), ("a", "CAFE ﬁne"), ("b", "cafe straße , ,"), ("c", "STRASSE ø"), ("c", " "),
         ("d", None), ("b", "́")]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "source string, line string").repartition(3)


def test_index_ignores_case_and_accents(spark, lines, tmp_path):
    search.build_search_index(lines, str(tmp_path / "index"))
    found = {(r.term, r.source): (r.occurrences, r.sources, r.score)
             for r in search.read_search_index(spark, str(tmp_path / "index")).collect()}
    counts = {("cafe", "a"): (2, 2), ("cafe", "b"): (1, 2), ("au", "a"): (1, 1), ("lait", "a"): (1, 1),
              ("fine", "a"): (1, 1), ("strasse", "b"): (1, 2), ("strasse", "c"): (1, 2), (",", "b"): (2, 1),
              ("ø", "c"): (1, 1)}
    assert found == {k: (n, s, pytest.approx(n * math.log(4 / s))) for k, (n, s) in counts.items()}


def test_search_reads_only_the_folders_of_its_terms(spark, lines, tmp_path):
    path = str(tmp_path / "index")
    search.build_search_index(lines, path)
    found = search.search_sources(spark, path, "Strasse CAFÉ missing")
    assert [r.source for r in found.collect()] == ["a", "b", "c"]
    assert search.search_sources(spark, path, "cafe lait").first().source == "a"
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [folder" in plan and "PushedFilters: [In(term" in plan
    assert search.search_sources(spark, path, " ").count() == 0


def test_index_of_terms_made_by_other_code(spark, lines, tmp_path):
    initials = search.count_terms(lambda line: [w[0] for w in line.split()])
    search.build_search_index(lines, str(tmp_path / "index"), initials)
    found = search.read_search_index(spark, str(tmp_path / "index")).where("source = 'a'")
    assert {r.term: r.occurrences for r in found.collect()} == {"C": 2, "a": 1, "l": 1, "ﬁ": 1}


def test_followers_of_a_frequent_word_are_spread(spark):
    lines = [(f"the w{i} the",) for i in range(300)] + [("a a a",), ("one",), ("",), (None,)]
    found = search.next_word_probabilities(spark.createDataFrame(lines, "line string"))
    rows = {(r.word, r.next_word): (r.pairs, r.probability) for r in found.collect()}
    assert rows == {("a", "a"): (2, 1.0)} | {("the", f"w{i}"): (1, 1 / 300) for i in range(300)} | {
        (f"w{i}", "the"): (1, 1.0) for i in range(300)}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = (search.next_word_probabilities(spark.createDataFrame(lines, "line string"))
                 .where("word = 'the'").select(F.spark_partition_id()).distinct().count())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert tasks > 2


@pytest.mark.parametrize("n", [1, 3, 8])
def test_partition_load_shows_where_rows_lie(spark, n):
    keys = [b"hot"] * 70 + [b"s%d" % (i % 20) for i in range(60)] + [None, b"\xff"]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "msg_key binary, x int").repartition(4)
    found = partition_load(rows, "msg_key", n).collect()
    records, held = Counter(keys), Counter()
    for r in found:
        held[r.partition] += r.records
    assert {r.msg_key and bytes(r.msg_key): r.records for r in found} == records and len(found) == len(records)
    assert all(0 <= r.partition < n and r.partition_records == held[r.partition]
               and r.partition_share == pytest.approx(held[r.partition] / len(keys)) for r in found)
    placed = rows.repartition(n, "msg_key").select("msg_key", F.spark_partition_id().alias("p")).distinct()
    assert {(r.msg_key, r.p) for r in placed.collect()} == {(r.msg_key, r.partition) for r in found}
