"""Array code for words and repeated stretches in batches of texts.

A batch of texts is one byte array plus offsets. Hashes are 64-bit; sums of
``symbol * r**position`` make the hash of any stretch two look-ups and a product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, U64), _INVERSE: np.ones(1, U64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base, U64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=U64)
    return _powers[base][:n]


def running_sums(symbols: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(symbols) + 1, U64)
    np.cumsum(symbols * _power(_BASE, len(symbols)), out=sums[1:])
    return sums


def stretch_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of symbols[start:end], the same wherever the stretch stands."""
    value = (sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start]
    return mix(value + (end - start).astype(U64) * U64(0xD6E8FEB86659FD93))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one more offset at the end)."""
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset:][:len(column) + 1]
    offsets = offsets.astype(np.int64)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    start: np.ndarray    # byte positions
    end: np.ndarray
    offsets: np.ndarray  # first word of each text, and the number of words
    hashes: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Maximal runs of bytes that `in_word` (256 booleans) marks, cut at the ends of texts."""
    inside = in_word[data]
    edges = np.zeros(len(data) + 1, bool)  # a word may begin or end here
    edges[1:-1] = inside[1:] != inside[:-1]
    edges[offsets] = True
    at = np.flatnonzero(edges)
    start, end = at[:-1], at[1:]
    full = inside[start] if len(data) else np.zeros(0, bool)
    start, end = start[full], end[full]
    hashes = stretch_hash(running_sums(BYTE_VALUES[data]), start, end)
    return Words(start, end, np.searchsorted(start, offsets), hashes)


#: Bytes of words that ASCII white space separates.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: A-Z to a-z, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


class Paths(NamedTuple):
    """Runs of neighbouring windows that share their anchor."""

    text: np.ndarray    # which text of the batch
    first: np.ndarray   # first window of the run: position of its first symbol in the batch
    last: np.ndarray    # last window
    anchor: np.ndarray  # hash of the anchor
    path: np.ndarray    # hash of all symbols from the first window's start to the last one's end


def window_paths(symbols: np.ndarray, offsets: np.ndarray, window: int, anchor: int) -> Paths:
    """Group the windows of `window` symbols by anchor.

    A window's anchor is the stretch of `anchor` symbols within it with the smallest hash.
    It depends on the window's symbols alone, so equal windows have equal anchors, while
    neighbouring windows mostly share one: one row then stands for many windows.
    """
    n = len(symbols)
    sizes = np.diff(offsets)
    if n < window or sizes.max(initial=0) < window:
        none = np.zeros(0, np.int64)
        return Paths(none, none, none, none.astype(U64), none.astype(U64))
    sums = running_sums(symbols)
    at = np.arange(n - anchor + 1)
    hashes = stretch_hash(sums, at, at + anchor)
    low_bits = U64((1 << int(n).bit_length()) - 1)
    chosen = _sliding_min((hashes & ~low_bits) | at.astype(U64), window - anchor + 1) & low_bits
    whole = np.arange(n - window + 1) + window <= np.repeat(offsets[1:], sizes)[:n - window + 1]
    start = np.flatnonzero(whole)
    chosen = chosen[start].astype(np.int64)
    cuts = np.flatnonzero(np.diff(chosen)) + 1
    first, last = start[np.r_[0, cuts]], start[np.r_[cuts - 1, len(start) - 1]]
    return Paths(np.searchsorted(offsets, first, side="right") - 1, first, last,
                 hashes[chosen[np.r_[0, cuts]]], stretch_hash(sums, first, last + window))


def grouped(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column: counts[i] values for row i."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(values, kind))


def signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def covered(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in any of the half-open ranges."""
    steps = np.bincount(start, minlength=n + 1)[:n + 1] - np.bincount(end, minlength=n + 1)[:n + 1]
    return np.cumsum(steps)[:n] > 0


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[i], start[i]+1, ... (count[i] values) for every i, one after the other."""
    if not len(start):
        return np.zeros(0, np.int64)
    ends = np.cumsum(count)
    return np.arange(ends[-1]) + np.repeat(start - (ends - count), count)
