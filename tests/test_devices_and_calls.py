"""Device and call jobs on hand-made topic records and against brute force."""

import os
import random
import json
import math

import pandas as pd
from pyspark.sql import functions as F

from feedworks import tables
from feedworks.operators import relational as rel
from feedworks.operators.graph import connected_components
from feedworks.plans import calls, devices

TOPIC = ("msg_key binary, msg_value binary, topic string, topic_partition int, msg_offset bigint, "
         "msg_ts timestamp, ts_type int")


def topic_df(spark, values, keys=None):
    import datetime as dt
    base = dt.datetime(2026, 6, 1)
    rows = []
    for i, v in enumerate(values):
        k = keys[i] if keys else b"k"
        rows.append((k, None if v is None else v.encode("utf-8"), "t", 0, i,
                     base + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, TOPIC)


# Made-up device messages covering the dirty forms of the topic.
DEVICE_MESSAGES = [
    '{"device":"d1","deviceType":"db","signal":31.0,"time":1000}',
    '{"time":2000,"signal":"45","deviceType":"db","device":"d2"}',
    '{"device":"d3","deviceType":"DB","signal":30,"time":3000}',
    '{"device":"d4","deviceType":null,"signal":50,"time":4000}',
    '{"device":"d5","signal":60,"time":5000}',
    '{"device":"d6","deviceType":"db","signal":70',
    '{"device":"d7","deviceType":"db","signal":80,"time":7000} x',
    "{'device':'d8','deviceType':'db','signal':90,'time':8000}",
    '{"device":"d9","deviceType":"db","signal":NaN,"time":9000}',
    "",
    "   ",
    None,
    '{"device":"","deviceType":"db","signal":40,"time":1}',
    '{"device":"d10","deviceType":"db","signal":-1,"time":1}',
    '{"device":"d11","deviceType":"db","signal":40,"time":"12.5"}',
    '{"device":"d12","deviceType":"db","signal":true,"time":1, "note":{"a":[1,2]}}',
    '[1,2,3]',
]


def test_device_fields_read_by_name_and_reject_invalid_json(spark):
    rows = devices.device_fields(topic_df(spark, DEVICE_MESSAGES)).orderBy("msg_offset").collect()
    got = [(r.device, r.device_type, r.signal, r.event_ms, r.valid) for r in rows]
    assert got[0] == ("d1", "db", 31.0, 1000, True)
    assert got[1] == ("d2", "db", 45.0, 2000, True)
    assert got[3] == ("d4", None, 50.0, 4000, True)
    for i in (5, 6, 7, 8, 9, 10, 11, 16):
        assert got[i][:4] == (None, None, None, None) and got[i][4] is False, i
    assert got[14] == ("d11", "db", 40.0, None, True)
    assert got[15] == ("d12", "db", None, 1, True)


def test_device_stats_strict_threshold_and_null_group(spark):
    out = {r.device_type: (r.count_device, r.avg_signal)
           for r in devices.device_stats(topic_df(spark, DEVICE_MESSAGES)).collect()}
    assert out == {"db": (4, 39.0), None: (0, 55.0)}


def test_quarantine_reasons_in_check_order(spark):
    q = devices.device_quality(topic_df(spark, DEVICE_MESSAGES)).orderBy("msg_offset")
    got = [r.status for r in q.collect()]
    assert got == ["valid", "valid", "valid", "missing_type", "missing_type", "malformed_json",
                   "malformed_json", "malformed_json", "malformed_json", "blank_value", "blank_value",
                   "null_value", "missing_device", "bad_signal", "bad_time", "bad_signal",
                   "malformed_json"]


def test_encoded_messages_decode_to_the_same_fields(spark):
    feed = topic_df(spark, DEVICE_MESSAGES)
    records = devices.device_records(feed)
    encoded = devices.encode_device_messages(records)
    back = devices.device_records(
        encoded.select(F.encode("msg_key", "UTF-8").alias("msg_key"),
                       F.encode("msg_value", "UTF-8").alias("msg_value"),
                       "topic_partition", "msg_offset"))
    cols = ["msg_offset", "device", "device_type", "signal", "event_ms"]
    want = records.where(~F.col("corrupt") & F.col("device").isNotNull()).select(cols)
    assert sorted(back.select(cols).collect()) == sorted(want.collect())
    for r in encoded.collect():
        assert list(json.loads(r.msg_value)) == ["device", "deviceType", "signal", "time"]


def test_approximate_distincts_and_percentiles_within_bounds(spark, medium):
    feed = tables.load(spark, medium, "device_feed")
    fields = devices.device_fields(feed).where("valid").select("device_type", "device", "signal").toPandas()
    est = {r.device_type: r.est_devices for r in devices.approx_distinct_devices_by_type(feed).collect()}
    exact = fields.dropna(subset=["device"]).groupby("device_type", dropna=False)["device"].nunique()
    for group, n in exact.items():
        key = None if isinstance(group, float) and math.isnan(group) else group
        e = est[key]
        assert (e == n) if n < 100 else abs(e - n) <= 0.05 * n
    pct = devices.approx_signal_percentiles(feed).collect()
    sig = fields.dropna(subset=["signal"])
    for r in pct:
        vals = sig[sig.device_type.isna()] if r.device_type is None else sig[sig.device_type == r.device_type]
        s = sorted(vals.signal)
        n = len(s)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_subtract_keeps_left_duplicates_and_matches_nulls(spark):
    a = spark.createDataFrame([(1,), (1,), (3,), (3,), (None,)], "v int")
    b = spark.createDataFrame([(3,), (None,)], "v int")
    assert sorted(r.v for r in rel.subtract(a, b).collect()) == [1, 1]


def test_null_safe_joins(spark):
    a = spark.createDataFrame([(1, None), (2, "x")], "id int, word string")
    b = spark.createDataFrame([(None, 5), ("y", 6)], "word string, count int")
    inner = rel.join_inner(a, b, ["word"]).collect()
    assert [(r.id, r["count"]) for r in inner] == [(1, 5)]
    full = sorted(rel.join_full(a, b, ["word"]).collect(), key=lambda r: str(r.word))
    assert [(r.word, r.id, r["count"]) for r in full] == [(None, 1, 5), ("x", 2, None), ("y", None, 6)]


def test_paginate_bounds_are_inclusive(spark):
    df = spark.range(25).withColumnRenamed("id", "k")
    page = rel.paginate(df, ["k"], 10, 12).collect()
    assert [(r.k, r.total) for r in page] == [(10, 25), (11, 25), (12, 25)]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_equal_union_find(spark, medium):
    edges = (calls.calls(tables.load(spark, medium, "call_feed"))
             .where((F.col("caller") != "") & (F.col("callee") != ""))
             .select("caller", "callee").toPandas())
    expect = _union_find(edges.itertuples(index=False, name=None))
    got = {r.number: r.component for r in calls.call_graph_components(
        tables.load(spark, medium, "call_feed")).collect()}
    assert got == expect


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
                                  + [("z1", "z2"), ("z2", "z2")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert set(got.values()) == {"n0000", "z1"} and len(got) == 303


def test_top3_per_station_against_brute_force(spark, medium):
    feed = tables.load(spark, medium, "call_feed")
    c = calls.calls_with_duration(feed).select("station_id", "duration_ms").toPandas()
    want = {s: sorted(g.duration_ms, reverse=True)[:3] for s, g in c.groupby("station_id")}
    got = {r.station_id: list(r.top_durations) for r in calls.top3_durations_per_station(feed).collect()}
    assert got == want


def test_success_filter_follows_exact_status_and_field_count(spark):
    from feedworks.streaming.calls import successful_calls
    # Made-up call records.
    values = ["s,a,b,success,1,", "s,a,b,success,1,2,", " s,a,b,success,1,2 ", "s,a,b, success,1,2",
              "s,a,b,SUCCESS,1,2", "s,a,b,success,1,2,3", None]
    out = successful_calls(topic_df(spark, values)).collect()
    assert [r.value for r in out] == ["s,a,b,success,1,2,", " s,a,b,success,1,2 "]


def test_failure_model_beats_constant_rate(spark, medium):
    feed = tables.load(spark, medium, "call_feed")
    import tempfile
    scored = calls.call_failure_model(feed, tempfile.mkdtemp(prefix="model-", dir="/tmp"))
    ex = calls.failure_examples(feed).select("call_value", "failed", "call_ts")
    j = scored.join(ex, "call_value").toPandas()
    assert ((j.p_fail >= 0) & (j.p_fail <= 1)).all()
    ranks = pd.Series(j.p_fail.values).rank().values
    pos = j.failed.values.astype(bool)
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.62
    train = ex.where(F.col("call_ts") < F.to_timestamp(F.lit(calls.FAILURE_TRAIN_CUTOFF))).toPandas()
    r = train.failed.mean()
    y = j.failed.values.astype(float)
    p = j.p_fail.clip(1e-12, 1 - 1e-12).values
    model_loss = -(y * pd.Series(p).apply(math.log) + (1 - y) * pd.Series(1 - p).apply(math.log)).mean()
    const_loss = -(y * math.log(r) + (1 - y) * math.log(1 - r)).mean()
    assert model_loss < const_loss


def test_message_dedup_equals_greedy_brute_force(spark, medium):
    from feedworks.streaming.devices import run_stream_device_message_dedup
    got = sorted((r.topic_partition, r.msg_offset) for r in
                 run_stream_device_message_dedup(spark, medium).collect())
    pdf = tables.load(spark, medium, "device_feed").where("msg_value is not null").toPandas()
    pdf["k"] = pdf.msg_key.map(lambda b: None if b is None else bytes(b))
    pdf["v"] = pdf.msg_value.map(bytes)
    pdf = pdf.sort_values(["msg_ts", "topic_partition", "msg_offset"], kind="stable")
    want = []
    for _, g in pdf.groupby(["k", "v"], dropna=False, sort=False):
        last = None
        for r in g.itertuples():
            if last is None or (r.msg_ts - last) > pd.Timedelta(hours=1):
                want.append((r.topic_partition, r.msg_offset))
                last = r.msg_ts
    assert got == sorted(want)


def test_hourly_rollup_within_bounds(spark, small):
    feed = tables.load(spark, small, "device_feed")
    got = {(r.device_type, r.hour): r for r in devices.device_type_hourly_rollup(feed).collect()}
    msgs = devices.valid_device_messages(devices.first_copies(feed)).select(
        "device_type", "device", "signal", "event_ms").toPandas()
    msgs["hour"] = pd.to_datetime(msgs.event_ms, unit="ms").dt.floor("h")
    assert len(got) == msgs.groupby(["device_type", "hour"]).ngroups
    for (t, h), g in msgs.groupby(["device_type", "hour"]):
        r = got[(t, h.to_pydatetime())]
        assert r.messages == len(g)
        n = g.device.nunique()
        assert r.est_devices == n if n < 100 else abs(r.est_devices - n) <= 0.05 * n
        s = sorted(g.signal)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - math.ceil(q * len(s))) for k in ranks) <= max(1, 0.01 * len(s))


def test_archive_is_one_file_joined_from_those_of_all_tasks(spark, tmp_path):
    from feedworks.sinks.files import join_part_files
    # Made-up messages.
    values = [f"message {i} é" for i in range(100)] + [" ", None]
    feed = topic_df(spark, values).repartition(5)
    path = f"{tmp_path}/archive"
    for _ in range(2):
        kept = calls.archive_messages(feed, path)
        assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
        assert sorted(r.value for r in kept.collect()) == sorted(values[:100])
    numbers = spark.range(50).selectExpr("cast(id as string)").repartitionByRange(4, "id")
    numbers.sortWithinPartitions("id").write.text(f"{tmp_path}/lines")
    join_part_files(spark, f"{tmp_path}/lines", range_bytes=7)
    [part] = [f for f in os.listdir(f"{tmp_path}/lines") if f.startswith("part-")]
    with open(f"{tmp_path}/lines/{part}") as lines:
        assert lines.read().split() == sorted(map(str, range(50)))


def test_components_store_each_edge_once(spark, monkeypatch):
    from feedworks.operators import graph
    stored = []
    keep = graph.materialize

    def counted(df, name="stage"):
        out = keep(df, name)
        stored.append(out.count())
        return out
    monkeypatch.setattr(graph, "materialize", counted)
    edges = [("hub", f"n{i:03d}") for i in range(300)] + [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(299)]
    found = connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.component for r in found} == {"hub"} and len(found) == 301
    assert sum(stored) < 2 * len(edges)


def test_components_of_random_graphs_equal_union_find(spark):
    rng = random.Random(5)
    for links in (40, 90, 200):
        edges = [(rng.randrange(100), rng.randrange(100)) for _ in range(links)]
        found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
        assert {r.node: r.component for r in found} == _union_find(edges) and len(found) == len({*sum(edges, ())})


def test_rate_model_scores_rows_without_copying_them(spark, tmp_path):
    from feedworks.operators.model import fit_rate_model, score_rate_model
    # Made-up examples: station s1 fails most of the time.
    rows = spark.createDataFrame([(f"c{i}", f"s{i % 2}", None if i % 5 else i, i % 2 == 1 and i % 7 > 0)
                                  for i in range(400)], "id string, station string, line long, failed boolean")
    fit_rate_model(rows, "failed", [["station"], ["station", "line"]], f"{tmp_path}/model", "id")
    scored = score_rate_model(spark, f"{tmp_path}/model", rows, "id")
    p = {r.id: r.p for r in scored.collect()}
    assert len(p) == 400 and p["c1"] > 0.6 > 0.3 > p["c2"]
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Aggregate" not in plan


def test_messages_are_checked_for_completeness_once(spark):
    good = '{"device":"a","deviceType":"db","signal":4,"time":1780272000000}'
    # Made up for this test: texts that are not one complete object, and a copy of a message.
    feed = topic_df(spark, [good, good, None, "", " ", good + "{}", good[:-1], f"[{good}]", f" {good}\n"],
                    [None, None, *[b"k"] * 7])
    valid = devices.valid_device_messages(feed)
    assert "EndsWith" not in "".join(
        line for line in valid._jdf.queryExecution().executedPlan().toString().split("+- ") if line.startswith("Filter"))
    found = devices.device_daily_health(feed).collect()
    assert [(r.device, str(r.day), r.messages, r.avg_signal, r.late_messages) for r in found] == [
        ("a", "2026-06-01", 2, 4.0, 0)]
