"""Runs of text that occur more than once in a corpus: what byte and word removal share.

A window is a fixed number of successive bytes or words.  In every window the short run
with the smallest hash is its anchor, so equal windows have equal anchors at the same
place.  Successive windows with one anchor form a segment.  Segments are compared only
with those of the same anchor, and equal segments are counted before they are moved, so
that a passage found in a third of all documents costs one row per task.

Most repeats are settled by these counts alone.  Where different segments share an anchor,
which happens where a shared passage begins or ends, a comparison of their texts decides
window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.text_arrays import (
    INVERSE_POWERS, POWERS, SYMBOLS, U64, Texts, mix, power, split_words, text_chunks,
    window_hashes, windows_inside)
from feedworks.session import materialize


class Items(NamedTuple):
    """Hashes of bytes or words, their bounds by text, and where each starts and ends."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Unit(NamedTuple):
    """What windows are made of; ``anchor`` is the length of an anchor run."""

    items: Callable[[Texts], Items]
    split: Callable[[bytes], Sequence]
    glue: bytes
    window: int
    anchor: int


def bytes_of(texts: Texts) -> Items:
    at = np.arange(len(texts.data))
    return Items(SYMBOLS[texts.data], texts.bounds, at, at + 1)


def words_of(texts: Texts) -> Items:
    words = split_words(texts)
    return Items(words.hashes, words.bounds, words.starts, words.ends)


def least_in_windows(codes: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` successive codes, from running minima of whole blocks."""
    n = len(codes) - width + 1
    if n <= 0:
        return codes[:0]
    padded = np.full(-(-len(codes) // width) * width, np.iinfo(U64).max, U64)
    padded[:len(codes)] = codes
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


class Segments(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    place: np.ndarray


def segments(items: np.ndarray, bounds: np.ndarray, unit: Unit) -> Segments:
    """Successive windows with one anchor: first window, hashes of anchor and content, anchor's place."""
    first, owner = windows_inside(bounds, unit.window)
    if not len(first):
        none = np.zeros(0, np.int64)
        return Segments(none, none, none, none, none, none)
    runs = window_hashes(items, unit.anchor)
    codes = (runs & U64(0xFFFFFFFF00000000)) | np.arange(len(runs), dtype=U64)
    anchors = (least_in_windows(codes, unit.window - unit.anchor + 1)[first]
               & U64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1])
                                         | (owner[1:] != owner[:-1]))))
    counts = np.diff(np.append(new, len(first)))
    start = first[new]
    with np.errstate(over="ignore"):
        sums = np.zeros(len(items) + 1, U64)
        np.cumsum(items * power(POWERS, np.arange(len(items))), out=sums[1:])
        content = mix((sums[start + counts + unit.window - 1] - sums[start])
                      * power(INVERSE_POWERS, start) + counts.astype(U64))
    return Segments(owner[new], start - bounds[owner[new]], counts,
                    runs[anchors[new]].view(np.int64), content.view(np.int64), anchors[new] - start)


def _find_segments(unit: Unit):
    def run(batches):
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                items = unit.items(texts)
                found = segments(items.hashes, items.bounds, unit)
                first = items.bounds[found.text] + found.start
                at = items.starts[first] - texts.bounds[found.text]
                size = items.ends[first + found.windows + unit.window - 2] - items.starts[first]
                rows = pa.array(found.text + texts.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(rows), batch.column("text_key").take(rows),
                     pa.array(found.anchor), pa.array(found.content),
                     *(pa.array(x.astype(np.int32)) for x in (found.start, found.windows, at, size))],
                    ["id", "text_key", "anchor", "content", "start", "windows", "at", "size"])
    return run


def deal_in_blocks(members: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """``members`` with (low, high), so that any two of a group share a (low, high).

    A group of up to ``size`` members stays whole.  A larger one is cut into blocks by a
    hash of ``member``, and every pair of blocks is a task's work of its own.
    """
    blocks = (members.groupBy(F.col(group).alias("of"))
              .agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks")).where("blocks > 1"))
    return (members.join(blocks, F.col(group) == F.col("of"), "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
            .withColumn("block", F.pmod(F.xxhash64(member), "blocks"))
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("of", "blocks", "block", "other"))


BLOCK_CLASSES = 1024
SPANS = "array<struct<first: int, last: int>>"


def repeated_spans(docs: DataFrame, unit: Unit,
                   compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, text_key, spans) of the documents of (id, text_key, text) that hold repeats.

    ``spans`` are runs of window starts, first and last included.  ``compare`` gets
    (anchor, low, high, content, copies, piece) for each different segment of an anchor
    that has several; piece is the segment's text.  It returns (anchor, content, spans)
    with the windows that occur in any other segment of the same (anchor, low, high).
    """
    id_type = docs.schema["id"].dataType.simpleString()
    found = docs.mapInArrow(_find_segments(unit), f"id {id_type}, text_key bigint, anchor bigint, "
                            "content bigint, start int, windows int, at int, size int")
    shared = materialize(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                         .select("anchor"), "anchors")
    found = materialize(found.join(shared, "anchor", "left_semi"), "segments")

    classes = found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "text_key", "at", "size")).alias("of"),
        F.first("windows").alias("windows"))
    classes = materialize(classes, "classes")
    several = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    open_classes = (classes.join(several.select("anchor"), "anchor", "left_semi")
                    .select("anchor", "content", "copies", "of.*")
                    .withColumnsRenamed({"id": "of_id", "text_key": "of_key"}))
    dealt = deal_in_blocks(open_classes, "anchor", "content", BLOCK_CLASSES)
    pieces = (docs.join(dealt, docs["id"].eqNullSafe(dealt["of_id"])
                        & (docs["text_key"] == dealt["of_key"]))
              .select("anchor", "low", "high", "content", "copies",
                      F.expr("substring(cast(text AS binary), at + 1, size)").alias("piece")))

    whole = classes.where("copies > 1").select(
        "anchor", "content",
        F.expr(f"cast(array(struct(0, windows - 1)) AS {SPANS})").alias("spans"))
    repeats = materialize(whole.unionByName(compare(pieces)), "repeats")
    return (found.select("id", "text_key", "anchor", "content", "start")
            .join(repeats, ["anchor", "content"])
            .select("id", "text_key", F.expr(
                "transform(spans, s -> struct(s.first + start AS first, s.last + start AS last))")
                .alias("spans"))
            .groupBy("id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def _remove(unit: Unit):
    def run(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                items = unit.split((text.as_py() or "").encode())
                kept, at, runs, removed = [], 0, 0, 0
                for first, last in sorted((s["first"], s["last"]) for s in spans.as_py() or ()):
                    end = last + unit.window
                    if first > at or not runs:
                        kept.append(items[at:first])
                        runs += 1
                        at = first
                    if end > at:
                        removed += end - at
                        at = end
                kept.append(items[at:])
                left = (b"".join(kept) if not unit.glue
                        else unit.glue.join([word for part in kept for word in part]))
                out.append((len(items), removed, runs, left.decode(errors="replace"),
                            hashlib.sha256(left).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())))],
                ["id", "n_items", "n_removed", "n_spans", "kept", "kept_sha256"])
    return run


def remove_repeats(docs: DataFrame, unit: Unit, compare: Callable[[DataFrame], DataFrame],
                   id_col: str, text_col: str) -> DataFrame:
    """(id, n_items, n_removed, n_spans, kept, kept_sha256) for each row of ``docs``."""
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_key"),
                       docs[text_col].alias("text"))
    spans = repeated_spans(rows, unit, compare).withColumnsRenamed(
        {"id": "of_id", "text_key": "of_key"})
    joined = rows.join(spans, rows["id"].eqNullSafe(spans["of_id"])
                       & (rows["text_key"] == spans["of_key"]), "left").select("id", "text", "spans")
    id_type = rows.schema["id"].dataType.simpleString()
    return joined.mapInArrow(_remove(unit), f"id {id_type}, n_items bigint, n_removed bigint, "
                             "n_spans bigint, kept string, kept_sha256 string")
