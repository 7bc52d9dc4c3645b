"""Tokenizing, delimited records and text functions on hand-made rows."""

from pyspark.sql import functions as F

from feedworks.functions.delimited import split_fields
from feedworks.functions.text import explode_words, text_columns
from feedworks.operators.placement import initial_bucket
from feedworks.plans import records, text


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")


def test_tokens_split_on_six_whitespace_characters_only(spark):
    nbsp = " "
    df = lines_df(spark, [f"  a\tb\x0bc\x0cd\re  ", f"x{nbsp}y z", "", "   ", None, "a  a"])
    got = sorted(r.word for r in explode_words(df, "line").collect())
    assert got == sorted(["a", "b", "c", "d", "e", f"x{nbsp}y", "z", "a", "a"])


def test_word_count_is_case_sensitive_and_ranked(spark):
    df = lines_df(spark, ["Word word word", ", , .", "word"])
    rows = text.word_count(df).collect()
    assert rows[0].asDict() == {"word": "word", "count": 3}
    assert {r.word: r["count"] for r in rows} == {"word": 3, "Word": 1, ",": 2, ".": 1}


def test_rejected_tokens_are_counted(spark):
    from pyspark.sql import Observation
    obs = Observation("rejects")
    df = lines_df(spark, [", . ! # $ & ... a, word", "word"])
    counts = {r.word: r["count"] for r in
              text.word_count_excluding(df, text.PUNCTUATION_STOP_LIST, observation=obs).collect()}
    assert counts == {"...": 1, "a,": 1, "word": 2}
    assert obs.get["rejected"] == 6 and obs.get["tokens"] == 10


def test_split_fields_drops_trailing_separators_only(spark):
    df = spark.createDataFrame([("s,a,b,success,1,",), ("s,a,b,success,1,2,",), (" a,,b ",), ("",)], "v string")
    got = [r.f for r in df.select(split_fields("v", ",").alias("f")).collect()]
    assert got == [["s", "a", "b", "success", "1"], ["s", "a", "b", "success", "1", "2"], ["a", "", "b"], [""]]


def test_text_columns_upper_trim_and_length(spark):
    df = lines_df(spark, ["  straße Søren\t", " x ", "信号 "])
    rows = text_columns(df).orderBy("line_id").collect()
    assert [r.upper_line for r in rows] == ["  STRASSE SØREN\t", " X ", "信号 "]
    assert [r.trimmed for r in rows] == ["straße Søren", " x ", "信号"]
    assert [r.length for r in rows] == [12, 3, 2]


def test_initial_bucket(spark):
    df = spark.createDataFrame([("apple",), ("Apple",), ("1a",), ("école",), ("",), (None,), (",",)], "w string")
    assert [r.b for r in df.select(initial_bucket("w").alias("b")).collect()] == [0, 1, 2, 2, 2, 2, 2]


def test_words_by_initial_bucket_places_each_bucket_in_its_partition(spark):
    df = lines_df(spark, ["apple Banana 3x apple", "zeta Zeta ü"])
    out = text.words_by_initial_bucket(df)
    assert out.rdd.getNumPartitions() == 3
    placed = out.withColumn("pid", F.spark_partition_id()).collect()
    assert all(r.pid == r.bucket for r in placed)


def test_rating_lines_parse_and_reject(spark):
    # Made-up rating lines, including malformed ones.
    rows = ["1::10::4.5::100", " 2::914::3::200  ", "3::3619::five::1", "4::5::1::", "4::5::2::3::",
            "userId::movieId::rating::timestamp", "", "5::6::7", "6::7::-1::9", "7::8::.5::1"]
    df = spark.createDataFrame(list(enumerate(rows)), "line_id long, line string")
    got = {r.line_id: (r.user_id, r.item_id, r.rating, r.ts)
           for r in records.parse_rating_lines(df).collect()}
    assert got == {0: ("1", "10", 4.5, 100), 1: ("2", "914", 3.0, 200), 4: ("4", "5", 2.0, 3),
                   8: ("6", "7", -1.0, 9), 9: ("7", "8", 0.5, 1)}
    assert records.max_item_id(records.parse_rating_lines(df)).first()[0] == "914"


def test_top_rated_ties_break_on_count_then_id(spark):
    rows = ["1::b::5::1", "2::b::5::1", "1::a::5::1", "1::c::4::1", "2::c::5::1"]
    df = spark.createDataFrame(list(enumerate(rows)), "line_id long, line string")
    got = [(r.item_id, r.avg_rating, r.cnt) for r in
           records.top_rated_items(records.parse_rating_lines(df), k=2).collect()]
    assert got == [("b", 5.0, 2), ("a", 5.0, 1)]


def test_integer_average_truncates(spark):
    df = spark.createDataFrame([("f", 1, "a;75;x"), ("f", 2, "b;78;x"), ("f", 3, "c;-;x")],
                               "file_name string, line_no int, line string")
    got = records.integer_avg_age_by_hobby(records.parse_people_lines(df)).collect()
    assert [(r.hobby, r.avg_age) for r in got] == [("x", 76)]


def test_upper_udf_sql_and_dataframe_agree(spark):
    df = spark.createDataFrame([("f", 1, "Søren"), ("f", 2, "straße"), ("f", 3, None)],
                               "file_name string, line_no int, name string")
    via_sql = sorted(records.upper_names(df, via_sql=True).collect(), key=lambda r: r.line_no)
    via_df = sorted(records.upper_names(df, via_sql=False).collect(), key=lambda r: r.line_no)
    assert via_sql == via_df
    assert [r.upper_name for r in via_sql] == ["SØREN", "STRASSE", None]


def test_extension_points_equal_built_ins(spark):
    import pandas as pd
    import pyarrow.compute as pc
    import pyarrow as pa
    from feedworks.operators.udfs import (
        flat_map_rows, map_batches, table_function, udf_column, udf_sql)
    df = lines_df(spark, ["b a", "c", "", None])
    name = udf_sql(spark, "lower_len", lambda s: s.str.len(), "long")
    df.createOrReplaceTempView("ext_lines")
    via_sql = [r[0] for r in spark.sql(f"SELECT {name}(line) FROM ext_lines ORDER BY line_id").collect()]
    assert via_sql == [3, 1, 0, None]
    up = udf_column(df, lambda s: s.str.upper(), "string", "line", "up").orderBy("line_id")
    assert [r.up for r in up.collect()] == ["B A", "C", "", None]
    mapped = map_batches(df, lambda b: pa.RecordBatch.from_arrays(
        [b.column(0), pc.utf8_length(b.column(1))], ["line_id", "n"]), "line_id long, n int")
    assert sorted(tuple(r) for r in mapped.collect()) == [(0, 3), (1, 1), (2, 0), (3, None)]
    words = table_function(spark, "words_of", lambda line: ((w,) for w in (line or "").split()), "word string")
    builtin = sorted(explode_words(df, "line", keep=["line_id"]).collect())
    assert sorted(flat_map_rows(df, words, "line").select("line_id", "word").collect()) == builtin
    in_sql = spark.sql("SELECT line_id, word FROM ext_lines, LATERAL words_of(line)")
    assert sorted(in_sql.collect()) == builtin
    del pd


def test_json_arrays_expand_with_exact_decimals(spark):
    from feedworks.functions.jsonfields import explode_json_array
    df = spark.createDataFrame([(1, '[{"name":"a","amount":12.10},{"name":"b","amount":0.3}]'),
                                (2, "[]"), (3, "{bad")], "id int, doc string")
    out = explode_json_array(df, "doc", "name STRING, amount DECIMAL(12,2)", keep=["id"]).collect()
    from decimal import Decimal
    assert [(r.id, r.pos, r.name, r.amount) for r in out] == [
        (1, 0, "a", Decimal("12.10")), (1, 1, "b", Decimal("0.30"))]


def test_hadoop_text_offsets_match_running_byte_offsets(spark, tmp_path):
    from feedworks.sources.files import read_text_with_offsets
    # Made-up file lines: empty, multi-byte and carriage-return endings.
    lines = ["first", "", "zwei ü", "信号 x\r", "last"]
    path = tmp_path / "part-00000"
    path.write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    got = [(r.byte_offset, r.line) for r in read_text_with_offsets(spark, str(path)).collect()]
    table = spark.createDataFrame([("hdfs://x", i + 1, l) for i, l in enumerate(lines)],
                                  "source string, line_no int, line string")
    offsets = [r.byte_offset for r in text.line_byte_offsets(table).orderBy("line_no").collect()]
    assert [o for o, _ in got] == offsets
    assert [l for _, l in got][0] == "first"


def test_row_keys_are_md5_and_distinct_uuids(spark):
    import hashlib
    import re
    from feedworks.plans.word_totals import add_row_keys
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "ü")], "id long, word string")
    rows = {r.id: r for r in add_row_keys(df).collect()}
    assert rows[1].md5_key == rows[2].md5_key == hashlib.md5(b"a").hexdigest()
    assert rows[3].md5_key is None
    assert rows[4].md5_key == hashlib.md5("ü".encode()).hexdigest()
    uuids = [r.row_uuid for r in rows.values()]
    assert len(set(uuids)) == 4 and all(re.fullmatch("[0-9a-f]{32}", u) for u in uuids)
