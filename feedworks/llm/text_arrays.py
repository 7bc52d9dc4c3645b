"""Vectorized word and hash arrays over Arrow batches of texts.

The helpers work on the UTF-8 bytes of many texts at once, so a Spark task
spends its time in numpy rather than in per-row Python.  A null text has no
words.  Hashes are 64 bits wide: equal strings always agree, and different
ones collide about once in 2**58 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
BLOCK = 1 << 16
CHUNK_BYTES = 2 << 20

BYTES = np.arange(256)
NOT_SPACE = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
LETTERS_AND_DIGITS = (((BYTES >= ord("0")) & (BYTES <= ord("9")))
                      | ((BYTES >= ord("A")) & (BYTES <= ord("Z")))
                      | ((BYTES >= ord("a")) & (BYTES <= ord("z"))) | (BYTES >= 0x80))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i for i below BLOCK, and base**(BLOCK * j): together any exponent below 2**32."""
    low = np.full(BLOCK, base, U64)
    low[0] = 1
    step = U64(pow(base, BLOCK, 1 << 64))
    high = np.full(BLOCK, step, U64)
    high[0] = 1
    return np.cumprod(low, dtype=U64), np.cumprod(high, dtype=U64)


BASE = 0x9E3779B97F4A7C15
POWERS = _powers(BASE)
INVERSE_POWERS = _powers(pow(BASE, -1, 1 << 64))
SYMBOLS = mix(np.arange(1, 257, dtype=U64) * U64(0xD1342543DE82EF95))
SYMBOLS_ANY_CASE = SYMBOLS.copy()
SYMBOLS_ANY_CASE[ord("A"):ord("Z") + 1] = SYMBOLS[ord("a"):ord("z") + 1]


def power(tables: tuple[np.ndarray, np.ndarray], at: np.ndarray) -> np.ndarray:
    return tables[0][at & (BLOCK - 1)] * tables[1][at >> 16]


class Texts(NamedTuple):
    """The bytes of some texts end to end; text i is data[bounds[i]:bounds[i + 1]]."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about chunk_bytes, so arrays stay small."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = (np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] is not None
            else np.zeros(0, np.uint8))
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        end = min(max(end, row + 1), n)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                   symbols: np.ndarray = SYMBOLS) -> np.ndarray:
    """Hash the byte strings data[starts[i]:ends[i]]: in order, apart, none empty."""
    at_start = np.zeros(len(starts), U64)
    at_end = np.zeros(len(starts), U64)
    total = U64(0)
    sums = np.empty(BLOCK + 1, U64)
    cuts = np.arange(0, len(data) + BLOCK, BLOCK)
    first = np.searchsorted(starts, cuts)
    last = np.searchsorted(ends, cuts, "right")
    with np.errstate(over="ignore"):
        for k, p in enumerate(cuts[:-1]):
            block = symbols[data[p:p + BLOCK]]
            block *= POWERS[0][:len(block)]
            block *= POWERS[1][k]
            sums[0] = total
            np.cumsum(block, out=sums[1:len(block) + 1])
            sums[1:len(block) + 1] += total
            total = sums[len(block)]
            i, j = first[k], first[k + 1]
            at_start[i:j] = sums[starts[i:j] - p]
            i, j = last[k], last[k + 1]
            at_end[i:j] = sums[ends[i:j] - p]
        return mix((at_end - at_start) * power(INVERSE_POWERS, starts))


class Words(NamedTuple):
    """Words of a chunk in order; text i has words bounds[i] to bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: Texts, is_word: np.ndarray = NOT_SPACE, symbols: np.ndarray = SYMBOLS,
                parted: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Find the maximal runs of word bytes in each text and hash them.

    With ``parted``, a run is also cut between two bytes if what the first table says of the one
    and the second of the other have a bit in common.
    """
    inside = is_word[texts.data]
    apart = ~inside[:-1], ~inside[1:]
    if parted:
        cut = (parted[0][texts.data[:-1]] & parted[1][texts.data[1:]]) != 0
        apart = apart[0] | cut, apart[1] | cut
    filled = np.flatnonzero(np.diff(texts.bounds))
    edge = inside.copy()
    edge[1:] &= apart[0]
    firsts = texts.bounds[:-1][filled]
    edge[firsts] = inside[firsts]
    starts = np.flatnonzero(edge)
    edge = inside
    lasts = texts.bounds[1:][filled] - 1
    at_last = inside[lasts]
    edge[:-1] = inside[:-1] & apart[1]
    edge[lasts] = at_last
    ends = np.flatnonzero(edge) + 1
    return Words(starts, ends, segment_hashes(texts.data, starts, ends, symbols),
                 np.searchsorted(starts, texts.bounds))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` successive items; windows may cross text bounds."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, U64)
    with np.errstate(over="ignore"):
        at = np.arange(len(hashes))
        sums = np.zeros(len(hashes) + 1, U64)
        np.cumsum(hashes * power(POWERS, at), out=sums[1:])
        return mix((sums[length:] - sums[:n]) * power(INVERSE_POWERS, at[:n]))


def windows_inside(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(first item, text) of every window of ``length`` items that lies within one text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    begun = np.concatenate(([0], np.cumsum(counts)))[:-1]
    return np.arange(len(owner)) - np.repeat(begun - bounds[:-1], counts), owner


def covered(n_items: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n_items lie in any of the spans [start, end)."""
    depth = np.bincount(starts, minlength=n_items + 1) - np.bincount(ends, minlength=n_items + 1)
    return np.cumsum(depth[:n_items]) > 0


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values that belong to each text."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]
