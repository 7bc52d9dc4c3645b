"""Sync jobs, cell tables and physical-plan properties."""

import json
import uuid

from pyspark.sql import Observation
from pyspark.sql import functions as F

from feedworks import tables
from feedworks.operators import relational
from feedworks.plans import cells, sync, text
from feedworks.sinks.cells import store_cells, to_cells, write_cells
from feedworks.sources.cells import latest_values, read_cells, scan_cells


def spec(writer_url, cols, tables_, reader_cols=None, limit=10):
    return json.dumps({"job": {"setting": {"speed": {"channel": 2}, "errorLimit": {"record": limit}},
                               "content": [{"reader": {"name": "r", "parameter": {"column": reader_cols or []}},
                                            "writer": {"name": "w", "parameter": {
                                                "column": cols,
                                                "connection": [{"jdbcUrl": writer_url, "table": tables_}]}}}]}})


def jobs_df(spark, specs):
    import datetime as dt
    return spark.createDataFrame([(i, dt.datetime(2026, 6, 1), s) for i, s in enumerate(specs)],
                                 "job_id long, submitted_at timestamp, spec string")


def test_target_ddl_quoting_and_types(spark):
    cols = [{"name": "a", "type": "double"}, {"name": "`b`", "type": "string"}, {"name": "a", "type": "int"}]
    df = jobs_df(spark, [spec("jdbc:mysql://h/db", cols, ["t1", "`t2`"]),
                         spec("jdbc:postgresql://h/db", [{"name": '"x"', "type": "date"}], ["s.t"]),
                         spec("jdbc:mysql://h/db", [], ["empty"]), '{"job": {"content": ['])
    got = {(r.job_id, r.target_table): r.create_sql for r in sync.target_ddl(df).collect()}
    assert got == {
        (0, "t1"): "create table `t1` (`a` double precision,`b` text,`a` int)",
        (0, "`t2`"): "create table `t2` (`a` double precision,`b` text,`a` int)",
        (1, "s.t"): 'create table "s.t" ("x" date)',
    }


def test_column_mapping_orders_readers_by_index(spark):
    readers = [{"name": "r0", "type": "string"}, {"name": "r1", "type": "string", "index": 0},
               {"name": "r2", "type": "string", "index": 5}]
    writers = [{"name": "w0", "type": "int"}, {"name": "w1", "type": "bigint"}]
    df = jobs_df(spark, [spec("jdbc:mysql://h", writers, ["t"], readers)])
    got = [(r.rank, r.source_name, r.target_name, r.target_type)
           for r in sync.column_mapping(df).orderBy("rank").collect()]
    assert got == [(0, "r0", "w0", "int"), (1, "r1", "w1", "bigint"), (2, "r2", None, None)]


def test_error_budget_leaves_target_untouched_when_exceeded(spark, tmp_path):
    # Made-up rating lines; two are malformed.
    rows = ["1::2::3::4", "bad", "1::2::x::4", "5::6::4.5::7"]
    lines = spark.createDataFrame(list(enumerate(rows)), "line_id long, line string")
    over = sync.load_with_error_budget(lines, str(tmp_path / "t1"), str(tmp_path / "r1"), limit=1).first()
    assert (over.accepted, over.rejected, over.loaded) == (2, 2, False)
    assert not (tmp_path / "t1").exists()
    assert spark.read.parquet(str(tmp_path / "r1")).count() == 2
    ok = sync.load_with_error_budget(lines, str(tmp_path / "t2"), str(tmp_path / "r2"), limit=2).first()
    assert ok.loaded and spark.read.parquet(str(tmp_path / "t2")).count() == 2


def test_evolve_adds_missing_column_then_appends(spark, tmp_path):
    name = f"evolve_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (id BIGINT, word STRING) USING parquet LOCATION '{tmp_path}/t'")
    spark.createDataFrame([(1, "a")], "id long, word string").write.insertInto(name)
    incoming = spark.createDataFrame([("b", 3)], "word string, sources long")
    out = sorted(sync.evolve_and_append(spark, name, incoming).collect(), key=lambda r: r.word)
    assert [tuple(r) for r in out] == [(1, "a", None), (None, "b", 3)]


def test_sync_table_copies_to_every_target(spark, small, tmp_path):
    src = tables.load(spark, small, "word_totals").select("id", "word", "cnt", "updated_at")
    names = [f"copy_{uuid.uuid4().hex[:8]}_{i}" for i in range(2)]
    sync.sync_table(src, names, parallelism=3, location_root=str(tmp_path))
    for n in names:
        assert sorted(spark.table(n).collect()) == sorted(src.collect())
        assert spark.table(n).dtypes == src.dtypes


def test_cells_scan_reads_each_range_of_keys_in_its_own_task(spark, tmp_path):
    text = F.sha2(F.col("id").cast("string"), 256)
    export = spark.range(20_000).select(
        F.substring(text, 1, 3).cast("binary").alias("row_key"), F.lit(b"info").alias("family"),
        F.lit(b"count").alias("qualifier"), text.cast("binary").alias("cell_value"),
        F.col("id").alias("version"))
    store = str(tmp_path / "store")
    half = F.xxhash64("row_key") % 2 == 0
    for put in (export.where(half), export.where(~half)):
        store_cells(put, store, row_group_bytes=50_000)
    scan = scan_cells(spark, store, range_cells=3000)
    assert sorted(scan.drop("first_of_row").collect()) == sorted(export.collect())
    assert "Exchange" not in _plan(scan)
    tasks = scan.groupBy(F.spark_partition_id()).agg(F.min("row_key"), F.max("row_key")).collect()
    bounds = sorted((bytes(low), bytes(high)) for _, low, high in tasks)
    assert len(bounds) > 2 and all(a[1] < b[0] for a, b in zip(bounds, bounds[1:]))
    counted = Observation("keys")
    assert cells.cells_scan(spark, store, counted).count() == export.count()
    assert counted.get["row_keys"] == export.select("row_key").distinct().count()


def test_cells_scan_of_some_keys(spark, tmp_path):
    table = spark.createDataFrame(
        [(b"k%02d" % (i % 40), b"info", b"count", b"%d" % i, i) for i in range(200)]
        + [(b"k\xff", b"info", b"count", b"", 1), (b"", b"info", b"count", b"x", 1)],
        "row_key binary, family binary, qualifier binary, cell_value binary, version long")
    store = str(tmp_path / "store")
    store_cells(table, store)
    for start, stop in ((b"k05", b"k11"), (None, b"k01"), (b"k39", None), (b"x", None), (b"k05", b"k05")):
        got = scan_cells(spark, store, start, stop, range_cells=10).select("row_key", "version").collect()
        wanted = [r for r in table.select("row_key", "version").collect()
                  if (start is None or r.row_key >= start) and (stop is None or r.row_key < stop)]
        assert sorted(got) == sorted(wanted)


def test_latest_values_take_highest_version(spark, tmp_path):
    cellsdf = spark.createDataFrame([
        (b"k1", b"info", b"count", b"5", 1), (b"k1", b"info", b"count", b"7", 3),
        (b"k1", b"info", b"cout", b"n/a", 9), (b"k2", b"info", b"updated", b"12", 2),
        (b"k2", b"other", b"count", b"99", 5), (b"k\xff", b"info", b"count", b"", 1)],
        "row_key binary, family binary, qualifier binary, cell_value binary, version long")
    got = {r.row_key: (r.count_value, r.legacy_count, r.updated_ms)
           for r in latest_values(cellsdf, "info", cells.COUNT_QUALIFIERS).collect()}
    assert got == {"k1": (7, None, None), "k2": (None, None, 12), "k�": (None, None, None)}


def test_cells_written_twice_keep_same_latest_values(spark, tmp_path):
    df = spark.createDataFrame([("w", 3)], "word string, count long")
    cellsdf = to_cells(df, "word", "info", ["count"])
    write_cells(cellsdf, str(tmp_path / "store"), version=1)
    write_cells(cellsdf, str(tmp_path / "store"), version=2)
    got = latest_values(read_cells(spark, str(tmp_path / "store")), "info", {"count": "c"}).collect()
    assert [(r.row_key, r.c) for r in got] == [("w", 3)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_without_a_global_sort(spark, small):
    from feedworks.plans import calls
    plan = _plan(calls.top_k_call_durations(tables.load(spark, small, "call_feed")))
    assert "TakeOrderedAndProject" in plan


def test_filters_and_columns_reach_the_scan(spark, small):
    wt = spark.read.parquet(tables.table_path(small, "word_totals")).where(F.col("cnt") > 10).select("id")
    plan = _plan(wt)
    assert "PushedFilters: [IsNotNull(cnt), GreaterThan(cnt,10)]" in plan
    assert "ReadSchema: struct<id:bigint,cnt:bigint>" in plan


def test_word_count_stays_in_the_jvm(spark, small):
    plan = _plan(text.word_count(tables.load(spark, small, "text_lines")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan


def test_map_columns_orders_by_index_and_casts(spark):
    df = spark.createDataFrame([("1", "x", "2.5")], "a string, b string, c string")
    out = sync.map_columns(df, [{"name": "a"}, {"name": "b", "index": 0}, {"name": "c", "index": 5}],
                           [{"name": "w0", "type": "string"}, {"name": "w1", "type": "int"},
                            {"name": "w2", "type": "double"}])
    assert out.columns == ["w0", "w1", "w2"] and tuple(out.first()) == ("1", None, 2.5)


def test_device_messages_are_parsed_once_per_row(spark, small):
    from feedworks.plans import devices
    feed = tables.load(spark, small, "device_feed")
    for df in (devices.device_quality(feed).where(F.col("status") == "valid"),
               devices.device_stats(feed)):
        assert _plan(df).count("from_json(") == 1


def test_cross_join_has_no_row_limit(spark):
    assert relational.join_cross(spark.range(2), spark.range(100_001).toDF("b")).count() == 200_002


def test_specs_without_content_do_not_stop_the_others(spark):
    good = ('{"job": {"content": [{"reader": {"parameter": {"column": [{"name": "a", "type": "int"}]}},'
            ' "writer": {"parameter": {"column": [{"name": "b", "type": "int"}]}}}]}}')
    jobs = spark.createDataFrame([(1, good), (2, '{"job": {"content": []}}'), (3, good + "}")],
                                 "job_id long, spec string")
    assert [r.job_id for r in sync.expand_writer_columns(jobs).collect()] == [1]


def test_integer_mean_of_large_values_is_exact(spark):
    df = spark.createDataFrame([("k", 9007199254740993)], "k string, v long")
    assert relational.integer_avg_by_key(df, ["k"], "v").first()["avg"] == 9007199254740993


def test_text_after_the_first_json_object_makes_it_invalid(spark):
    from feedworks.functions.jsonfields import with_json_fields
    texts = ['{"a": "1"}', ' {"a": {"b": 2}} ', '{"a": 1}{"a": 2}', '{"a": 1}}', '{"a": 1} x {}', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.valid, r._j_a) for r in with_json_fields(df, "t", ["a"]).collect()}
    assert got == {0: (True, "1"), 1: (True, '{"b":2}')} | {i: (False, None) for i in range(2, 7)}


def test_text_that_would_complete_a_larger_json_value_is_invalid(spark):
    """The texts are made up to close and reopen objects and arrays around themselves."""
    from feedworks.functions.jsonfields import with_json_fields
    good = ['{"a": 1, "end_of_text": 5}', '{"end_of_text": "x"}', '{}']
    bad = ['{"a": 1},"b": {}', '{"a": 1},"after": 1,"z": {}', '{"a": 1},"after": 1},{"x": {}}',
           '{"a": 1},{"a": 2}', '{"a": 1}],[{"a": 2}', '{"a": 1},{"end_of_text": "1"}],[{}']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    for keys in (["a"], ["a", "end_of_text"]):
        got = {r.t: r.valid for r in with_json_fields(df, "t", keys).collect()}
        assert got == {t: True for t in good} | {t: False for t in bad}


def test_empty_text_counts_as_a_distinct_value(spark):
    from feedworks.operators.sketches import approx_distinct
    df = spark.createDataFrame([("g", ""), ("g", "a"), ("g", None)], "g string, v string")
    assert approx_distinct(df, "g", "v", "n").first()["n"] == 2


def test_tuple_text_keeps_unusual_line_separators(spark, tmp_path):
    from feedworks.sinks.files import read_tuple_text, write_tuple_text
    df = spark.createDataFrame([("a\u2028b", 3)], "word string, n long")
    write_tuple_text(df, str(tmp_path / "t"), ["word", "n"])
    assert [tuple(r) for r in read_tuple_text(spark, str(tmp_path / "t")).collect()] == [("a\u2028b", 3)]


def test_heavy_hitters_keep_to_their_error_bounds(spark):
    from feedworks.operators.sketches import heavy_hitters
    # 30 frequent items among 60,000 rare ones, far more than the sketch holds.
    items = spark.range(120_000).select(
        F.when(F.col("id") % 2 == 0, (F.col("id") / 2 % 30).cast("int").cast("string"))
        .otherwise(F.concat(F.lit("rare"), F.col("id"))).alias("item"))
    got = {r["item"]: r["est_count"] for r in heavy_hitters(items, "item", 0.01, 0.001).collect()}
    assert set(got) == {str(i) for i in range(30)}
    assert all(2000 <= n <= 2000 + 120 for n in got.values())
