"""Secrets in documents, found through a trigram index and built-in SQL functions only.

Every rule is a regular expression.  The text that a match must contain is derived from
it as alternatives of three-character pieces.  An inverted index from these pieces to
documents is intersected for each alternative, and only the documents left are searched
for that rule.  A rule without such pieces is searched for in every document.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A secret's kind and pattern; ``group`` must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
]
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]

GAP = "\0"
CHOICES = 8


def _required(parsed) -> list[str]:
    """Texts of which a match contains one, in lower case, with GAP for unknown parts."""
    found = [""]
    for kind, value in parsed:
        if kind is op.LITERAL:
            parts = [chr(value).lower()]
        elif kind is op.SUBPATTERN:
            parts = _required(value[3])
        elif kind is op.BRANCH:
            parts = [text for branch in value[1] for text in _required(branch)]
        elif kind is op.IN and len(value) <= CHOICES and all(k is op.LITERAL for k, _ in value):
            parts = [chr(v).lower() for _, v in value]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[:2] == (0, 1):
            parts = ["", *_required(value[2])]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            parts = [text + GAP + text for text in _required(value[2])]
        else:
            parts = [GAP]
        found = list(dict.fromkeys(a + b for a in found for b in parts))
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, one of which every match contains whole.

    The list is empty if some match need not contain any trigram.
    """
    alternatives = {frozenset(run[i:i + 3] for run in text.split(GAP) for i in range(len(run) - 2))
                    for text in _required(_parser.parse(pattern))}
    if frozenset() in alternatives:
        return []
    return sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted)


def matches(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of the non-overlapping matches of a rule, leftmost first, in code points.

    What lies between matches comes from splitting the text at them, so the lengths of
    both, added up in turn, give the places.
    """
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    wanted = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else hits
    steps = F.arrays_zip(
        F.transform(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(hits)),
                    F.length).alias("gap"),
        F.transform(hits, F.length).alias("size"),
        F.transform(wanted, F.length).alias("wanted"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state, x):
        begin = state["at"] + x["gap"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"),
                        (begin + x["size"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct((begin + x["size"]).alias("at"),
                        F.when(x["wanted"] >= rule.least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern),
                  F.aggregate(steps, start, step, lambda state: state["spans"])).otherwise(none)


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(id, text_key, kinds): the rules whose trigrams a document of (id, text_key, text) has."""
    queries = [(rule.kind, number, sorted(trigrams)) for rule in rules
               for number, trigrams in enumerate(trigram_query(rule.pattern))]
    wanted = docs.sparkSession.createDataFrame(
        [(kind, number, len(trigrams), t) for kind, number, trigrams in queries for t in trigrams],
        "kind string, alternative int, needed int, trigram string")
    vocabulary = F.array(*[F.lit(t) for t in sorted({t for *_, ts in queries for t in ts})])
    postings = (docs.withColumn("lower", F.lower("text"))
                .select("id", "text_key", F.explode(F.filter(
                    vocabulary, lambda t: F.contains(F.col("lower"), t))).alias("trigram")))
    return (postings.join(F.broadcast(wanted), "trigram")
            .groupBy("id", "text_key", "kind", "alternative", "needed")
            .agg(F.count_distinct("trigram").alias("found")).where("found = needed")
            .groupBy("id", "text_key").agg(F.collect_set("kind").alias("kinds")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: list[Rule] | None = None) -> DataFrame:
    """(id, spans) for each row of ``docs``: every rule's matches by start, then rule order.

    A span has start, end (exclusive) and kind; places count code points.  A null text
    has none.
    """
    rules = rules or BASE_RULES + MORE_RULES
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_key"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))
    named = candidates(rows, rules).withColumnsRenamed({"id": "of_id", "text_key": "of_key"})
    joined = rows.join(named, rows["id"].eqNullSafe(named["of_id"])
                       & (rows["text_key"] == named["of_key"]), "left")
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = [matches(F.col("text"), rule, rank) if not trigram_query(rule.pattern)
             else F.when(F.array_contains("kinds", rule.kind),
                         matches(F.col("text"), rule, rank)).otherwise(nothing)
             for rank, rule in enumerate(rules)]
    return joined.select("id", F.array_sort(F.concat(*spans)).alias("spans"))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark, folder: str) -> DataFrame:
    """Counts and places of secrets in every document of a tables folder."""
    base = [rule.kind for rule in BASE_RULES]
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        F.col("id").alias("doc_id"), *counts,
        F.sha2(span_list(of_kinds(*base)), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))
