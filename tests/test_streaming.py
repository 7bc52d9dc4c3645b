"""Streaming jobs over several triggers, restarts and replays, on small made-up files."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from feedworks.sinks.keyed import (
    create_keyed_table, read_keyed_table, read_keyed_table_with_repeats, upsert)
from feedworks.streaming import devices as sdev
from feedworks.streaming import events as sev
from feedworks.streaming.runner import run_once, stream_folder

LINES = "line_id long, source string, line_no int, arrival_ts timestamp, line string"
T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def add_batch(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def line(i, text, secs, source="hdfs://f"):
    return (i, source, i + 1, T0 + dt.timedelta(seconds=secs), text)


def test_upsert_replaces_only_updated_keys_and_replays_cleanly(spark, work):
    base = spark.createDataFrame([("a", 1), ("a", 2), (None, 5), ("b", 7), ("c", 9)], "word string, cnt long")
    create_keyed_table(base, f"{work}/t")
    updates = spark.createDataFrame([("a", 10), ("d", 4)], "word string, cnt long")
    for _ in range(2):
        upsert(updates, f"{work}/t")
        got = [(r.word, r.cnt) for r in
               read_keyed_table_with_repeats(spark, f"{work}/t", ["word"], "word string, cnt long").collect()]
        assert sorted(got, key=str) == sorted([(None, 5), ("a", 10), ("b", 7), ("c", 9), ("d", 4)], key=str)


TIMED = "line_id long, source string, arrival_ts timestamp, line string"


def test_watermark_drops_lines_behind_it(spark, work):
    def w(i, word, secs):
        return (i, "words", T0 + dt.timedelta(seconds=i), f"{word},2026-06-01 00:{secs // 60:02d}:{secs % 60:02d}")
    add_batch(spark, f"{work}/in", [w(0, "a", 100)], TIMED)
    add_batch(spark, f"{work}/in", [w(1, "a", 200)], TIMED)
    add_batch(spark, f"{work}/in", [w(2, "b", 201)], TIMED)
    add_batch(spark, f"{work}/in", [w(3, "late", 150), w(4, "a", 202)], TIMED)
    src = stream_folder(spark, f"{work}/in", TIMED, max_files_per_trigger=1)
    counts = sev.sliding_counts(sev.parse_event_lines(src), delay="10 seconds")
    from feedworks.sinks.keyed import upsert_sink
    run_once(counts, f"{work}/c", "update", sink=upsert_sink(f"{work}/t"))
    got = read_keyed_table(spark, f"{work}/t", ["window_start", "word"], "window_start timestamp, window_end timestamp, "
                                               "word string, count long").collect()
    words = {r.word for r in got}
    assert "late" not in words and {"a", "b"} <= words
    assert sum(r["count"] for r in got if r.word == "a") == 6


DEV = ("msg_key binary, msg_value binary, topic string, topic_partition int, msg_offset bigint, "
       "msg_ts timestamp, ts_type int")


def test_dedup_keeps_earliest_copy_within_an_hour(spark, work):
    v = b'{"device":"d","deviceType":"db","signal":1,"time":1}'
    def rec(off, minutes, value=v, part=0):
        return (b"d", value, "t", part, off, T0 + dt.timedelta(minutes=minutes), 0)
    add_batch(spark, f"{work}/in", [rec(5, 10), rec(1, 0), rec(2, 0, part=1)], DEV)
    add_batch(spark, f"{work}/in", [rec(3, 50), rec(4, 130), rec(6, 131, value=b"other")], DEV)
    src = stream_folder(spark, f"{work}/in", DEV, max_files_per_trigger=1)
    out = sdev.stream_first_copies(src, f"{work}/t", f"{work}/c")
    got = sorted((r.topic_partition, r.msg_offset) for r in out.collect())
    assert got == [(0, 1), (0, 4), (0, 6)]


def test_dedup_over_one_long_trigger_equals_a_walk_in_time_order(spark, work):
    import random
    rng = random.Random(5)
    rows = [(rng.choice([None, b"d"]), rng.choice([b"x", b"y", b"z"]), "t", rng.randrange(2), i,
             T0 + dt.timedelta(minutes=rng.randrange(600)), 0) for i in range(200)]
    expected, last = [], {}
    for r in sorted(rows, key=lambda r: (r[5], r[3], r[4])):
        if r[:2] not in last or r[5] - last[r[:2]] > dt.timedelta(hours=1):
            last[r[:2]] = r[5]
            expected.append((r[3], r[4]))
    add_batch(spark, f"{work}/in", [*rows, (b"d", None, "t", 0, 999, T0, 0)], DEV)
    out = sdev.stream_first_copies(stream_folder(spark, f"{work}/in", DEV), f"{work}/t", f"{work}/c")
    assert sorted((r.topic_partition, r.msg_offset) for r in out.collect()) == sorted(expected)


def test_an_older_reading_never_replaces_a_newer_one(spark, work):
    def reading(signal, event_ms):
        value = f'{{"device":"d","deviceType":"db","signal":{signal},"time":{event_ms}}}'.encode()
        return (b"d", value, "t", 0, event_ms, T0, 0)
    add_batch(spark, f"{work}/new", [reading(2.0, 2000)], DEV)
    add_batch(spark, f"{work}/old", [reading(1.0, 1000)], DEV)
    for run, part in enumerate(["new", "old", "new", "old"]):
        state = sdev.merge_latest_state(stream_folder(spark, f"{work}/{part}", DEV), f"{work}/t",
                                        f"{work}/c{run}")
        assert [tuple(r) for r in state.collect()] == [("d", "db", 2.0, 2000)]


ACTS = "line_id long, arrival_ts timestamp, line string"


def test_sessions_split_on_thirty_minutes(spark, work):
    def act(i, user, minute, kind="click"):
        ts = (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")
        return (i, T0, f'{{"eventTime": "{ts}","eventType": "{kind}","userID":"{user}"}}')
    add_batch(spark, f"{work}/in", [act(0, "u", 0), act(1, "u", 29), act(2, "u", 29)], ACTS)
    add_batch(spark, f"{work}/in", [act(3, "u", 59), act(4, "v", 5), act(5, "u", 10, "cart")], ACTS)
    src = stream_folder(spark, f"{work}/in", ACTS, max_files_per_trigger=1)
    from feedworks.sinks.keyed import read_snapshot, snapshot_sink
    run_once(sev.sessions(sev.actions(src)), f"{work}/c", "complete", sink=snapshot_sink(f"{work}/t"))
    got = sorted((r.user_id, r.session_start.minute, r.session_end.minute, r.actions)
                 for r in read_snapshot(
                     spark, f"{work}/t", "user_id string, session_start timestamp, "
                     "session_end timestamp, actions long").collect())
    assert got == [("u", 0, 29, 3), ("u", 59, 59, 1), ("v", 5, 5, 1)]


def test_each_batch_handler_sees_only_non_empty_results(spark, work):
    good = b'{"device":"d","deviceType":"db","signal":50,"time":1}'
    low = b'{"device":"d","deviceType":"db","signal":5,"time":1}'
    add_batch(spark, f"{work}/in", [(b"d", low, "t", 0, 0, T0, 0)], DEV)
    add_batch(spark, f"{work}/in", [(b"d", good, "t", 0, 1, T0, 0)], DEV)
    add_batch(spark, f"{work}/in", [(b"d", good, "t", 0, 2, T0, 0)], DEV)
    seen = []
    src = stream_folder(spark, f"{work}/in", DEV, max_files_per_trigger=1)
    run_once(sdev.running_device_stats(src), f"{work}/c", "complete",
             sink=sdev.each_batch(lambda df, bid: seen.append((bid, [tuple(r) for r in df.collect()]))))
    assert [b for b, _ in seen] == [1, 2]
    assert seen[-1][1] == [("db", 2, 50.0)]


def test_call_filter_runs_in_continuous_mode(spark, work):
    import time
    from feedworks.streaming.calls import successful_calls
    from feedworks.streaming.runner import start, stream_rate
    rate = stream_rate(spark, rows_per_second=50, partitions=2)
    status = F.when(F.col("value") % 2 == 0, F.lit("success")).otherwise(F.lit("fail"))
    feed = rate.select(F.encode(F.lit("s"), "UTF-8").alias("msg_key"),
                       F.encode(F.concat_ws(",", F.lit("s"), F.lit("1"), F.lit("2"), status,
                                            F.col("value").cast("string"), F.lit("1000")),
                                "UTF-8").alias("msg_value"))
    name = "continuous_" + uuid.uuid4().hex[:8]
    q = start(successful_calls(feed), f"{work}/c", "append", fmt="memory", name=name,
              trigger={"continuous": "1 second"})
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table(name).count() < 5:
            time.sleep(1)
    finally:
        q.stop()
    rows = spark.table(name).collect()
    assert len(rows) >= 5 and all(r.value.split(",")[3] == "success" for r in rows)


def test_files_are_taken_in_once_each(spark, work):
    from feedworks.streaming.intake import read_people, take_in_people_files
    schema = "file_name string, line_no int, line string"
    good, bad = "Ann;20;chess", "Bob;x;chess"
    deliveries = [[("f1", [good, bad, "", good])], [("f2", [bad]), ("f3", [good, "name;age;hobby"])],
                  [("f1", [good, bad, "", good]), ("f4", [good])]]
    expected = {}
    for i, files in enumerate(deliveries):
        for name, lines in files:
            add_batch(spark, f"{work}/in", [(name, n + 1, text) for n, text in enumerate(lines)], schema)
            loaded = lines.count(good)
            expected[name] = (len(lines), loaded, len(lines) - loaded)
        report = take_in_people_files(stream_folder(spark, f"{work}/in", schema), f"{work}/t", f"{work}/c")
        assert {r.file_name: (r.lines, r.loaded, r.refused) for r in report.collect()} == expected
        assert report.count() == len(expected)
    # A new checkpoint reads every file again, and still loads nothing twice.
    report = take_in_people_files(stream_folder(spark, f"{work}/in", schema), f"{work}/t", f"{work}/c2")
    assert report.count() == 4
    people = [("f1", 1), ("f1", 4), ("f3", 1), ("f4", 1)]
    assert sorted((r.file_name, r.line_no) for r in read_people(spark, f"{work}/t").collect()) == people
    # So does one that finds only new files; it leaves the earlier ones in place.
    add_batch(spark, f"{work}/in2", [("f5", 1, good)], schema)
    report = take_in_people_files(stream_folder(spark, f"{work}/in2", schema), f"{work}/t", f"{work}/c3")
    assert report.count() == 5
    assert sorted((r.file_name, r.line_no) for r in read_people(spark, f"{work}/t").collect()) == [*people, ("f5", 1)]


def test_csv_files_that_arrive_between_runs_are_read_once(spark, work):
    import os
    from feedworks.plans.records import PEOPLE_CSV_SCHEMA
    from feedworks.streaming.runner import stream_csv
    files = {"one.csv": "Ann;20;chess\nBob;24.5;chess\nCy;21;\nDi;22\n",
             "sub/two.csv": "Ed;23;Chess;extra\n\nname;age;hobby\nFay; 22;chess\n"}
    read = []
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{work}/in/{name}"), exist_ok=True)
        with open(f"{work}/in/{name}", "w") as file:
            file.write(text)
        run_once(stream_csv(spark, f"{work}/in", PEOPLE_CSV_SCHEMA), f"{work}/c", fmt="parquet", path=f"{work}/out")
        read.append(spark.read.parquet(f"{work}/out").count())
    assert read == [4, 7]
    rows = {r.name: (r.age, r.hobby, r.corrupt_line) for r in spark.read.parquet(f"{work}/out").collect()}
    assert rows == {"Ann": (20, "chess", None), "Bob": (None, "chess", "Bob;24.5;chess"), "Cy": (21, None, None),
                    "Di": (22, None, "Di;22"), "Ed": (23, "Chess", "Ed;23;Chess;extra"),
                    "name": (None, "hobby", "name;age;hobby"), "Fay": (None, "chess", "Fay; 22;chess")}


def test_device_statistics_keep_their_few_rows_of_state_together(spark, small, tmp_path):
    from feedworks.plans.devices import run_device_stats
    from feedworks.streaming.devices import stream_device_stats
    from feedworks.streaming.runner import stream_table
    found = stream_device_stats(stream_table(spark, small, "device_feed"), f"{tmp_path}/table", f"{tmp_path}/c")
    assert sorted(map(str, found.collect())) == sorted(map(str, run_device_stats(spark, small).collect()))
    assert len([f for f in (tmp_path / "c/state/0").iterdir() if f.name.isdigit()]) == 2
