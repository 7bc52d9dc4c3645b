"""Table sync: full copies, target preparation and job-spec handling as Spark jobs.

A sync job spec (JSON) names a reader, a writer with its columns and target
connections, and settings (channels, error budget).  Specs are parsed with
one ``from_json`` per row and handled with in-row array functions, so no
spec is ever grouped or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedworks import tables
from feedworks.functions.jsonfields import is_complete, parse_object
from feedworks.plans.records import rating_ok, parse_rating_lines
from feedworks.plans.text import word_counts
from feedworks.session import run_dir
from feedworks.sources.jdbc import ddl_type_col, quote_ident_col
from feedworks.functions.text import is_blank

SPEC_SCHEMA = (
    "job STRUCT<setting: STRUCT<speed: STRUCT<channel: STRING>, "
    "errorLimit: STRUCT<record: STRING>, restore: STRUCT<isRestore: STRING>>, "
    "content: ARRAY<STRUCT<"
    "reader: STRUCT<name: STRING, parameter: STRUCT<column: ARRAY<STRUCT<name: STRING, "
    "type: STRING, index: STRING>>, fieldDelimiter: STRING>>, "
    "writer: STRUCT<name: STRING, parameter: STRUCT<username: STRING, password: STRING, "
    "column: ARRAY<STRUCT<name: STRING, type: STRING>>, "
    "connection: ARRAY<STRUCT<jdbcUrl: STRING, table: ARRAY<STRING>>>>>>>>")


def parse_specs(jobs: DataFrame, observation: Observation | None = None) -> DataFrame:
    """(job_id, spec struct, valid) for every job; corrupt specs counted as ``corrupt``."""
    parsed = parse_object("spec", SPEC_SCHEMA)
    out = jobs.select("job_id", parsed["value"]["job"].alias("job"),
                      is_complete(parsed, "spec").alias("valid"))
    if observation is not None:
        out = out.observe(observation, F.count_if(~F.col("valid")).alias("corrupt"))
    return out


def _content(c: str) -> Column:
    return F.get(F.col("job.content"), F.lit(0))[c]["parameter"]


def expand_writer_columns(jobs: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per writer column with its 0-based position and the job's settings."""
    specs = parse_specs(jobs, observation).where("valid")
    return specs.select(
        "job_id", F.posexplode(_content("writer")["column"]).alias("pos", "c"),
        F.col("job.setting.errorLimit.record").try_cast("decimal(20,0)").alias("error_limit"),
        F.col("job.setting.speed.channel").try_cast("int").alias("channel"),
    ).select("job_id", F.col("pos").cast("int").alias("pos"), F.col("c.name").alias("name"),
             F.col("c.type").alias("type"), "error_limit", "channel")


def column_mapping(jobs: DataFrame) -> DataFrame:
    """Reader columns sorted by their index (default: list place) paired with writer columns.

    The sort happens inside each spec's array, so it needs no shuffle.
    """
    specs = parse_specs(jobs).where("valid")
    readers = _content("reader")["column"]
    keyed = F.transform(readers, lambda c, i: F.struct(
        F.coalesce(c["index"].try_cast("int"), i).alias("position"), i.alias("place"),
        c["name"].alias("source_name")))
    writers = _content("writer")["column"]
    return (specs.select("job_id", F.posexplode(F.array_sort(keyed)).alias("rank", "r"), writers.alias("w"))
                 .select("job_id", F.col("rank").cast("int").alias("rank"), "r.source_name",
                         F.try_element_at("w", F.col("rank") + 1)["name"].alias("target_name"),
                         F.try_element_at("w", F.col("rank") + 1)["type"].alias("target_type")))


def target_ddl(jobs: DataFrame) -> DataFrame:
    """``create table`` statements per target table with dialect quoting and type mapping."""
    specs = parse_specs(jobs).where("valid")
    writer = _content("writer")
    has_cols = F.coalesce(F.size(writer["column"]) > 0, F.lit(False))
    conns = specs.where(has_cols).select("job_id", F.explode(writer["connection"]).alias("conn"),
                                         writer["column"].alias("cols"))
    per_table = conns.select("job_id", "cols", F.col("conn.jdbcUrl").alias("url"),
                             F.explode("conn.table").alias("target_table"))
    url = F.coalesce(F.col("url"), F.lit(""))
    col_defs = F.transform("cols", lambda c: F.concat(quote_ident_col(c["name"], url), F.lit(" "),
                                                      ddl_type_col(c["type"])))
    sql = F.concat(F.lit("create table "), quote_ident_col(F.col("target_table"), url),
                   F.lit(" ("), F.array_join(col_defs, ","), F.lit(")"))
    return per_table.select("job_id", "target_table", sql.alias("create_sql"))


def sync_table(source: DataFrame, targets: list[str], parallelism: int = 1,
               location_root: str | None = None) -> DataFrame:
    """Full copy of ``source`` into every target catalog table, creating missing ones.

    A missing target gets the source's columns and types (at
    ``location_root/<name>`` when given); an existing target must be empty.
    At least ``parallelism`` tasks write; a source of more partitions keeps them
    and is not shuffled.  Returns the first target read back.
    """
    spark = source.sparkSession
    for name in targets:
        if not spark.catalog.tableExists(name):
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
            where = f" LOCATION '{location_root}/{name}'" if location_root else ""
            spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{where}")
        elif spark.table(name).limit(1).count():
            raise ValueError(f"sync target {name} is not empty")
    copy = source if source.rdd.getNumPartitions() >= parallelism else source.repartition(parallelism)
    for name in targets:
        copy.write.insertInto(name)
    return spark.table(targets[0])


def load_with_error_budget(lines: DataFrame, target: str, rejects: str,
                           limit: int = 100) -> DataFrame:
    """Type rating lines for loading within an error budget of ``limit`` rejects.

    Accepted and rejected lines are counted before anything is written.  The
    rejected lines always go to ``rejects``; the typed good rows go to
    ``target`` only when the rejects fit the budget, otherwise the target is
    left untouched.  Returns one row (accepted, rejected, loaded).
    """
    spark = lines.sparkSession
    present = lines.where(~is_blank("line"))
    ok = rating_ok("line")
    counts = present.agg(F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("rejected")).first()
    accepted, rejected = int(counts["accepted"]), int(counts["rejected"])
    present.where(~ok).select("line_id", "line").write.mode("overwrite").parquet(rejects)
    loaded = rejected <= limit
    if loaded:
        good = parse_rating_lines(present).select("user_id", "item_id", "rating", "ts")
        good.write.mode("overwrite").parquet(target)
    return spark.createDataFrame([(accepted, rejected, loaded)],
                                 "accepted BIGINT, rejected BIGINT, loaded BOOLEAN")


def evolve_and_append(spark: SparkSession, target: str, incoming: DataFrame) -> DataFrame:
    """Add incoming columns the target lacks (nullable), then append the rows by name.

    Names compare case-sensitively; no column is dropped or retyped.
    """
    existing = {f.name for f in spark.table(target).schema.fields}
    missing = [f for f in incoming.schema.fields if f.name not in existing]
    if missing:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {target} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(target)
    schema = spark.table(target).schema
    have = set(incoming.columns)
    aligned = incoming.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                                for f in schema.fields])
    aligned.write.insertInto(target)
    spark.catalog.refreshTable(target)
    return spark.table(target)


def incoming_word_counts(lines: DataFrame) -> DataFrame:
    """word, cnt (occurrences) and sources (distinct sources containing it)."""
    per_source = word_counts(lines, keys=["source"])
    return per_source.groupBy("word").agg(F.sum("count").alias("cnt"),
                                          F.count("*").alias("sources"))


def text_bytes(df: DataFrame) -> Column:
    """UTF-8 byte length of every value written as text (timestamps with microseconds)."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        parts.append(F.coalesce(F.octet_length(c.cast("string")), F.lit(0)).cast("bigint"))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def copy_with_metrics(source: DataFrame, path: str) -> DataFrame:
    """Copy ``source`` to Parquet at ``path`` and report records and bytes read and written.

    Both figures come from observed metrics of the single write job, so every
    row is counted exactly once, on the task that wrote it.
    """
    spark = source.sparkSession
    read_obs, write_obs = Observation("sync_read"), Observation("sync_write")
    observed = source.observe(read_obs, F.count(F.lit(1)).alias("records"),
                              F.sum(text_bytes(source)).alias("bytes"))
    observed = observed.observe(write_obs, F.count(F.lit(1)).alias("records"),
                                F.sum(text_bytes(source)).alias("bytes"))
    observed.write.mode("overwrite").parquet(path)
    r, w = read_obs.get, write_obs.get
    return spark.createDataFrame(
        [(r["records"], w["records"], r["bytes"] or 0, w["bytes"] or 0)],
        "records_read BIGINT, records_written BIGINT, bytes_read BIGINT, bytes_written BIGINT")


# ---- jobs over a tables folder -------------------------------------------

def _jobs(spark, folder):
    return tables.load(spark, folder, "sync_jobs")


def run_expand_json_arrays(spark, folder):
    return expand_writer_columns(_jobs(spark, folder), Observation("sync_specs"))


def run_sync_column_mapping(spark, folder):
    return column_mapping(_jobs(spark, folder))


def run_sync_target_ddl(spark, folder):
    return target_ddl(_jobs(spark, folder))


def run_sync_table(spark, folder):
    root = run_dir(spark, "sync_table")
    suffix = root.rsplit("/", 1)[-1][:12]
    source = tables.load(spark, folder, "word_totals").select("id", "word", "cnt", "updated_at")
    targets = [f"sync_target_{suffix}_a", f"sync_target_{suffix}_b"]
    return sync_table(source, targets, parallelism=2, location_root=root)


def run_sync_error_budget(spark, folder):
    root = run_dir(spark, "sync_error_budget")
    return load_with_error_budget(tables.load(spark, folder, "rating_lines"),
                                  f"{root}/target", f"{root}/rejects")


def run_sync_metrics(spark, folder):
    source = tables.load(spark, folder, "word_totals").select("id", "word", "cnt", "updated_at")
    return copy_with_metrics(source, run_dir(spark, "sync_metrics"))


# ---- expected-result SQL (DuckDB) over the tables, for testing -------------------

# Specs that are one valid JSON object.
VALID_SPECS_SQL = r"""
WITH v AS (
  SELECT job_id, CASE WHEN CASE WHEN json_valid(spec) THEN json_type(spec) = 'OBJECT' ELSE false END
                      THEN spec END AS spec
  FROM sync_jobs
), s AS (
  SELECT job_id, spec FROM v WHERE spec IS NOT NULL
)
"""

EXPAND_JSON_ARRAYS_SQL = VALID_SPECS_SQL + r"""
, c AS (
  SELECT job_id, spec, json_extract(spec, '$.job.content[0].writer.parameter.column') AS cols FROM s
), e AS (
  SELECT job_id, spec, cols,
         unnest(range(CAST(coalesce(json_array_length(cols), 0) AS BIGINT))) AS pos
  FROM c
)
SELECT job_id, CAST(pos AS INTEGER) AS pos,
       json_extract_string(cols, '$[' || pos || '].name') AS name,
       json_extract_string(cols, '$[' || pos || '].type') AS type,
       TRY_CAST(json_extract_string(spec, '$.job.setting.errorLimit.record') AS DECIMAL(20, 0)) AS error_limit,
       TRY_CAST(json_extract_string(spec, '$.job.setting.speed.channel') AS INTEGER) AS channel
FROM e
"""

SYNC_COLUMN_MAPPING_SQL = VALID_SPECS_SQL + r"""
, r AS (
  SELECT job_id, spec, unnest(range(CAST(coalesce(json_array_length(spec,
           '$.job.content[0].reader.parameter.column'), 0) AS BIGINT))) AS place
  FROM s
), k AS (
  SELECT job_id, spec, place,
    json_extract_string(spec, '$.job.content[0].reader.parameter.column[' || place || '].name') AS source_name,
    coalesce(TRY_CAST(json_extract_string(spec,
      '$.job.content[0].reader.parameter.column[' || place || '].index') AS INTEGER), place) AS position
  FROM r
), o AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY position, place) - 1 AS rank FROM k
)
SELECT job_id, CAST(rank AS INTEGER) AS rank, source_name,
  json_extract_string(spec, '$.job.content[0].writer.parameter.column[' || rank || '].name') AS target_name,
  json_extract_string(spec, '$.job.content[0].writer.parameter.column[' || rank || '].type') AS target_type
FROM o
"""

SYNC_TARGET_DDL_SQL = VALID_SPECS_SQL + r"""
, w AS (
  SELECT job_id, json_extract(spec, '$.job.content[0].writer.parameter.column') AS cols,
         json_extract(spec, '$.job.content[0].writer.parameter.connection') AS conns
  FROM s
), cn AS (
  SELECT job_id, cols, conns,
         unnest(range(CAST(coalesce(json_array_length(conns), 0) AS BIGINT))) AS ci
  FROM w WHERE coalesce(json_array_length(cols), 0) > 0
), t AS (
  SELECT job_id, cols, coalesce(json_extract_string(conns, '$[' || ci || '].jdbcUrl'), '') AS url,
         json_extract(conns, '$[' || ci || '].table') AS tabs
  FROM cn
), tt AS (
  SELECT job_id, cols, url, json_extract_string(tabs, '$[' || ti || ']') AS target_table
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(tabs), 0) AS BIGINT))) AS ti FROM t)
), q AS (
  SELECT *, CASE WHEN starts_with(url, 'jdbc:mysql') THEN '`'
                 WHEN starts_with(url, 'jdbc:oracle') OR starts_with(url, 'jdbc:postgresql')
                      OR starts_with(url, 'jdbc:pivotal:greenplum') THEN '"'
                 ELSE '' END AS qc
  FROM tt
), cq AS (
  SELECT job_id, target_table, qc, k,
         json_extract_string(cols, '$[' || k || '].name') AS cname,
         json_extract_string(cols, '$[' || k || '].type') AS ctype
  FROM (SELECT *, unnest(range(CAST(json_array_length(cols) AS BIGINT))) AS k FROM q)
), d AS (
  SELECT *,
    CASE WHEN qc = '' OR (length(cname) >= 2 AND starts_with(cname, qc) AND ends_with(cname, qc))
         THEN cname ELSE qc || cname || qc END
    || ' ' || CASE ctype WHEN 'double' THEN 'double precision' WHEN 'string' THEN 'text' ELSE ctype END
    AS def,
    CASE WHEN qc = '' OR (length(target_table) >= 2 AND starts_with(target_table, qc)
                          AND ends_with(target_table, qc))
         THEN target_table ELSE qc || target_table || qc END AS qtable
  FROM cq
)
SELECT job_id, target_table,
       'create table ' || qtable || ' (' || string_agg(def, ',' ORDER BY k) || ')' AS create_sql
FROM d GROUP BY job_id, target_table, qtable
"""

SYNC_TABLE_SQL = "SELECT id, word, cnt, timezone('UTC', updated_at) AS updated_at FROM word_totals"

SYNC_ERROR_BUDGET_SQL = r"""
WITH s AS (
  SELECT string_split(regexp_replace(regexp_replace(line,
           '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '(::)+$', ''), '::') AS f
  FROM rating_lines WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')
), k AS (
  SELECT coalesce(len(f) = 4 AND regexp_full_match(f[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL,
                  false) AS ok
  FROM s
)
SELECT count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS rejected,
       count(*) FILTER (WHERE NOT ok) <= 100 AS loaded
FROM k
"""

SYNC_METRICS_SQL = r"""
WITH b AS (
  SELECT strlen(CAST(id AS VARCHAR)) + coalesce(strlen(word), 0)
         + coalesce(strlen(CAST(cnt AS VARCHAR)), 0)
         + coalesce(strlen(strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%f')), 0) AS n
  FROM word_totals
)
SELECT count(*) AS records_read, count(*) AS records_written,
       CAST(sum(n) AS BIGINT) AS bytes_read, CAST(sum(n) AS BIGINT) AS bytes_written
FROM b
"""


def map_columns(df: DataFrame, reader_columns: list[dict], writer_columns: list[dict]) -> DataFrame:
    """Reader columns ordered by ``index`` (default: list place), renamed and cast to the writer's.

    A writer type Spark cannot parse is kept as the reader column's type;
    values that do not convert become null (``try_cast``).
    """
    order = sorted(range(len(reader_columns)),
                   key=lambda i: (reader_columns[i].get("index", i), i))
    cols = []
    for rank, i in enumerate(order):
        src = F.col(reader_columns[i]["name"])
        if rank < len(writer_columns):
            w = writer_columns[rank]
            typed = src.try_cast(w["type"]) if w.get("type") else src
            cols.append(typed.alias(w["name"]))
        else:
            cols.append(src)
    return df.select(*cols)
