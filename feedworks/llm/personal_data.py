"""Personal data in documents: fixed patterns, and more by weighing weak evidence.

Four kinds are found by pattern and checked by digit counts, value ranges or check digit.
Other spans that look like personal data are only candidates.  Three labellers vote on
each candidate and on each fixed find: one by its form, one by a gazetteer of endings,
titles and prefixes, one by words nearby that announce such data.  The votes are counted
over the whole corpus; expectation-maximization estimates from the counts how reliable
each labeller is.  The labels it infers train a linear classifier, and the candidates it
accepts join the fixed finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.weak_labels import ABSTAIN, estimate, fit_linear, scores
from feedworks.session import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("spoken_email", "number", "name")
KINDS = BASE_KINDS + MORE_KINDS

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATES = {
    "spoken_email": re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}"
                               r"(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]{1,63})+"),
    "number": re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "name": re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? [A-Z][a-z]+(?: [A-Z][a-z]+)?"),
}

# Gazetteer: common ends of domains, leading digits of payment cards, and given names.
ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu"}
CARD_STARTS = ("3", "4", "5", "6")
GIVEN_NAMES = {"Anna", "Carlos", "David", "Hans", "Jean", "John", "Maria", "Marie", "Mary",
               "Michael", "Peter", "Sarah", "Thomas"}
CUES = re.compile(r"(?i:mail|contact|kontakt|correo|phone|call|tel|fax|card|visa|address|"
                  r"adresse|server|host|dear|name)")
CUE_REACH = 40


class Span(NamedTuple):
    start: int
    rank: int
    end: int
    signs: int


def digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def passes_luhn(number: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(number)):
        total += int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10))
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches around each @, in time that grows with the text alone."""
    done = 0
    while (at := text.find("@", done)) >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1


def fixed_finds(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", a, b) for a, b in emails(text))
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if 12 <= len(number := digits(m[0])) <= 19 and passes_luhn(number):
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 9 <= len(digits(m[0])) <= 15:
            yield "phone", m.start(), m.end()


def votes(text: str, kind: str, start: int, end: int) -> list[int]:
    """By form, gazetteer and context: 1 for personal data, 0 against, or ABSTAIN."""
    found = text[start:end]
    around = text[start - 1:start] + text[end:end + 1]
    form = int(not any(c.isalnum() for c in around))
    if kind in ("email", "spoken_email"):
        known = int(re.split(r"[^A-Za-z]+", found.rstrip(")] "))[-1].lower() in ENDINGS)
    elif kind == "card":
        known = int(found.startswith(CARD_STARTS))
    elif kind == "name":
        known = 1 if GIVEN_NAMES & set(found.split()) else ABSTAIN
    else:
        known = ABSTAIN
    cue = 1 if CUES.search(text, max(0, start - CUE_REACH), start) else ABSTAIN
    return [form, known, cue]


def find(text: str) -> list[Span]:
    """Fixed finds and candidates by place; ``signs`` packs the three votes, each plus one."""
    spans = list(fixed_finds(text))
    taken = sorted((a, b) for _, a, b in spans)
    for kind, pattern in CANDIDATES.items():
        for m in pattern.finditer(text):
            if not any(a < m.end() and m.start() < b for a, b in taken):
                spans.append((kind, m.start(), m.end()))
    return sorted(Span(a, KINDS.index(kind), b, sum(
        (v + 1) * 3 ** i for i, v in enumerate(votes(text, kind, a, b)))) for kind, a, b in spans)


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()),
                            ("signs", pa.int32())]))


def _find_all(batches):
    for batch in batches:
        spans = [[s._asdict() for s in find(text.as_py() or "")] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, SPANS)],
                                         ["id", "spans"])


def accepted_signs(counts: pa.Table) -> list[tuple[int, int]]:
    """(rank, signs) of the candidates that the classifier accepts, from counts of all spans."""
    rank, signs, n = (counts[c].to_numpy() for c in ("rank", "signs", "n"))
    if not len(rank):
        return []
    said = np.stack([signs // 3 ** i % 3 - 1 for i in range(3)], 1)
    labels = estimate(said, n, hits=0.8, false_alarms=0.2, positives=0.5)
    names = np.column_stack([said + 1 + 3 * np.arange(3), 9 + rank])
    bounds = np.arange(len(rank) + 1) * names.shape[1]
    weights = fit_linear(names.ravel(), bounds, labels, 9 + len(KINDS), n.astype(float))
    accepted = scores(weights, names.ravel(), bounds) > 0
    return [(int(r), int(s)) for r, s, ok in zip(rank, signs, accepted)
            if ok and r >= len(BASE_KINDS)]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for each row of ``docs``, by start and then by kind as listed in KINDS.

    A span has start, end (exclusive) and kind; places count code points.  A null text has
    none.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = materialize(rows.mapInArrow(_find_all, (
        f"id {id_type}, spans array<struct<start: int, rank: int, end: int, signs: int>>")), "spans")
    counts = (found.select(F.explode("spans").alias("s")).groupBy("s.rank", "s.signs")
              .agg(F.count(F.lit(1)).alias("n")).orderBy("rank", "signs").toArrow())
    names = F.array(*[F.lit(kind) for kind in KINDS])
    accepted = [r * 27 + s for r, s in accepted_signs(counts)]
    return found.select("id", F.transform(
        F.filter("spans", lambda s: (s["rank"] < len(BASE_KINDS))
                 | (s["rank"] * 27 + s["signs"]).isin(accepted)),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                           F.get(names, s["rank"]).alias("kind"))).alias("spans"))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark, folder: str) -> DataFrame:
    """Counts and places of personal data in every document of a tables folder."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_list(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))
