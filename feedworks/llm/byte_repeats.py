"""Removing long byte strings that occur elsewhere, by a distributed merge of sorted suffixes.

Each task sorts the suffixes that start at its anchors and sends them as runs in which a
suffix is stored as the length of the prefix it shares with the one before, and the rest.
The receiver merges its runs with a loser tree.  The tree keeps, for every suffix in it,
the prefix it shares with the last one put out, and compares characters only beyond that.
The merged order and its shared prefixes say which texts agree to the right of an anchor
and how far; the same for the reversed texts before it gives the left.  A window occurs
again if another text agrees on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.repeated_windows import SPANS, Unit, bytes_of, remove_repeats, segments
from feedworks.llm.text_arrays import text_chunks

WINDOW, ANCHOR = 200, 32
NAME_BYTES = 24


def byte_unit(window: int = WINDOW, anchor: int = ANCHOR) -> Unit:
    return Unit(bytes_of, lambda data: data, b"", window, min(anchor, window))


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of a and b, which agree on the first ``known`` bytes."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    step = 16
    while a[known:known + step] == b[known:known + step]:
        known += step
    while a[known] == b[known]:
        known += 1
    return known


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix with the suffix before, and the rest, of each of some sorted suffixes."""
    shared = [0, *(shared_prefix(a, b) for a, b in zip(suffixes, suffixes[1:]))]
    return shared[:len(suffixes)], [s[n:] for s, n in zip(suffixes, shared)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """(run, shared prefix with the one before, suffix) in order, from front-coded sorted runs.

    Among suffixes not below the last one put out, the one that shares more with it is
    smaller.  Only at equal lengths are characters compared, and only those beyond them.
    """
    k = 1 << max(0, len(runs) - 1).bit_length()
    places = [0] * k
    current: list[bytes | None] = [None] * k
    shared = [0] * k

    def advance(run: int) -> None:
        i = places[run]
        if run >= len(runs) or i == len(runs[run][1]):
            current[run] = None
            return
        shared[run] = runs[run][0][i] if i else 0
        current[run] = (current[run] or b"")[:shared[run]] + runs[run][1][i]
        places[run] = i + 1

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared prefix is then that with the winner."""
        x, y = current[a], current[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = shared_prefix(x, y, shared[a])
        winner, loser = (a, b) if x[n:n + 1] <= y[n:n + 1] else (b, a)
        shared[loser] = n
        return winner, loser

    for run in range(k):
        advance(run)
    losers = [0] * k
    level = list(range(k))
    while len(level) > 1:
        half = len(level) // 2
        played = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    top = level[0]
    while current[top] is not None:
        yield top, shared[top], current[top]
        advance(top)
        node = (top + k) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def _sorted_runs(unit: Unit, buckets: int):
    """A front-coded run for each bucket and task; a suffix starts with its group's name."""
    def run(batches):
        for batch in batches:
            names = np.stack([batch.column(c).to_numpy() for c in ("anchor", "low", "high")], 1)
            names = names.astype(">i8")
            pieces = batch.column("piece")
            places = np.zeros(len(pieces), np.int64)
            for texts in text_chunks(pieces):
                items = unit.items(texts)
                places[texts.first_row:texts.first_row + len(texts.bounds) - 1] = anchor_places(
                    items.hashes, items.bounds, unit)
            rows = []
            for i, (piece, content, copies) in enumerate(zip(
                    pieces.to_pylist(), batch.column("content").to_pylist(),
                    batch.column("copies").to_pylist())):
                at = int(places[i])
                rows.append((int(names[i, 0]) % buckets, names[i].tobytes() + piece[at:],
                             piece[at - 1::-1] if at else b"", content, copies))
            rows.sort()
            bucket = np.array([r[0] for r in rows])
            for b in np.unique(bucket).tolist():
                own = rows[np.searchsorted(bucket, b):np.searchsorted(bucket, b, "right")]
                shared, rest = front_code([r[1] for r in own])
                yield pa.RecordBatch.from_pylist([{
                    "bucket": b, "shared": shared, "rest": rest, "before": [r[2] for r in own],
                    "content": [r[3] for r in own], "copies": [r[4] for r in own]}],
                    schema=pa.schema([
                        ("bucket", pa.int64()), ("shared", pa.list_(pa.int32())),
                        ("rest", pa.list_(pa.binary())), ("before", pa.list_(pa.binary())),
                        ("content", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64()))]))
    return run


def anchor_places(hashes: np.ndarray, bounds: np.ndarray, unit: Unit) -> np.ndarray:
    """Where the anchor run starts in each piece, whose windows all have the same anchor."""
    found = segments(hashes, bounds, unit)
    places = np.zeros(len(bounds) - 1, np.int64)
    places[found.text] = found.place
    return places


class Suffix(NamedTuple):
    """A text from its anchor on, as merged; ``group`` names the anchor."""

    group: int
    shared: int
    before: bytes
    size: int
    content: int
    copies: int
    anchor: int


def repeated_windows(merged: list[Suffix], window: int) -> np.ndarray:
    """[i, d]: whether the window that starts d bytes before anchor i occurs in another text.

    The suffixes are in order, with -1 as the shared prefix of the first of a group.  For
    each d, suffixes that share the rest of the window have one name, and so have texts
    that share the d bytes before the anchor; windows with both names in common are equal.
    """
    n = len(merged)
    right = np.array([m.shared for m in merged])
    before = np.array([len(m.before) for m in merged])
    sizes = np.array([m.size for m in merged])
    copies = np.array([m.copies for m in merged])
    order = sorted(range(n), key=lambda i: (merged[i].group, merged[i].before))
    left = np.full(n, -1)
    left[1:] = [shared_prefix(merged[a].before, merged[b].before)
                if merged[a].group == merged[b].group else -1 for a, b in zip(order, order[1:])]
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    found = np.zeros((n, int(before.max()) + 1), np.int8)
    for d in range(found.shape[1]):
        own = np.flatnonzero((before >= d) & (sizes >= window - d))
        names = np.cumsum(right < window - d)[own] * (n + 1) + np.cumsum(left < d)[rank[own]]
        _, which = np.unique(names, return_inverse=True)
        found[own, d] = np.bincount(which, copies[own])[which] > 1
    return found


SUFFIXES_AT_ONCE = 20_000


def _merge(window: int):
    def decided(merged: list[Suffix]) -> pa.RecordBatch:
        found = repeated_windows(merged, window)
        rows = []
        for i in np.flatnonzero(found.any(1)).tolist():
            if merged[i].copies == 1:
                starts = found[i, len(merged[i].before)::-1]
                edges = np.flatnonzero(np.diff(np.concatenate(([0], starts, [0])))).tolist()
                rows.append((merged[i].anchor, merged[i].content, [
                    {"first": a, "last": b - 1} for a, b in zip(edges[::2], edges[1::2])]))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows],
                      pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
            ["anchor", "content", "spans"])

    def suffixes(runs: list[dict]) -> Iterator[Suffix]:
        places, group, name, least, seen = [0] * len(runs), 0, None, 0, set()
        for run, shared, suffix in merge_runs([(r["shared"], r["rest"]) for r in runs]):
            i = places[run]
            places[run] += 1
            content = runs[run]["content"][i]
            least = min(least, shared - NAME_BYTES)
            if suffix[:NAME_BYTES] != name:
                name, group, least, seen = suffix[:NAME_BYTES], group + 1, -1, set()
            if content not in seen:
                seen.add(content)
                yield Suffix(group, least, runs[run]["before"][i], len(suffix) - NAME_BYTES,
                             content, runs[run]["copies"][i],
                             int.from_bytes(name[:8], "big", signed=True))
                least = 1 << 30

    def run(batches):
        for runs in _by_bucket(batches):
            merged: list[Suffix] = []
            for suffix in suffixes(runs):
                if len(merged) >= SUFFIXES_AT_ONCE and suffix.group != merged[-1].group:
                    yield decided(merged)
                    merged = []
                merged.append(suffix)
            if merged:
                yield decided(merged)
    return run


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    runs: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if runs and row["bucket"] != runs[0]["bucket"]:
                yield runs
                runs = []
            runs.append(row)
    if runs:
        yield runs


def compare_by_merging(unit: Unit):
    def compare(pieces: DataFrame) -> DataFrame:
        buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
        runs = pieces.mapInArrow(_sorted_runs(unit, buckets), (
            "bucket bigint, shared array<int>, rest array<binary>, before array<binary>, "
            "content array<bigint>, copies array<bigint>"))
        return (runs.repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(_merge(unit.window), f"anchor bigint, content bigint, spans {SPANS}"))
    return compare


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """(id, n_items, n_removed, n_spans, kept, kept_sha256) for each row of ``docs``.

    Every byte covered by a ``window``-byte string that also starts anywhere else, in the
    same text or another, is removed.  Strings are judged on the input.  Items are UTF-8
    bytes; a null text has none.  Repeated rows are repeats of each other.  ``kept`` shows
    a character cut in two as a replacement sign; the hash is of the bytes themselves.
    """
    unit = byte_unit(window)
    return remove_repeats(docs, unit, compare_by_merging(unit), id_col, text_col)


def repeated_byte_report(spark, folder: str) -> DataFrame:
    """Bytes removed from every document of a tables folder, with a hash of the rest."""
    found = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.col("n_items").alias("n_bytes"),
                        "n_removed", "n_spans", "kept_sha256")
