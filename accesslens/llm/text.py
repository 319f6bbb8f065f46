"""Words and their fingerprints, for a whole Arrow column of texts at a time.

Tasks see texts as one run of UTF-8 bytes with an offset for each text, and
NumPy works on the run as a whole. A slab holds about a megabyte of texts, so
memory stays flat however many texts a batch has; only a text that is longer
than that by itself makes a longer slab.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 20
WHITESPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Slab(NamedTuple):
    """Consecutive texts of a batch: ``offsets`` has one more entry than there are texts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of a slab in order; ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, so that any range of them works as a hash."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(_BASE), of(_INVERSE)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, for at least ``size`` places."""
    return _powers(1 << max(20, int(size).bit_length()))


def slabs(column: pa.Array | pa.ChunkedArray, size: int = SLAB_BYTES) -> Iterator[Slab]:
    """Cut a column of texts into slabs. Null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield Slab(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def split_words(slab: Slab, gaps: np.ndarray = WHITESPACE) -> Words:
    """Maximal runs of bytes other than ``gaps``, ASCII white space by default; no word crosses two texts."""
    n = len(slab.data)
    inside = ~gaps[slab.data]
    opens = np.zeros(n + 1, bool)
    opens[slab.offsets] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    after = np.concatenate((inside[1:], [False])) if n else inside
    starts = np.flatnonzero(inside & (opens[:-1] | ~before))
    ends = np.flatnonzero(inside & (opens[1:] | ~after)) + 1
    return Words(starts, ends, np.searchsorted(starts, slab.offsets))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` gets the hash of any span in constant time."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data))[0][: len(data)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the spans; equal bytes have equal ones wherever they stand."""
    h = (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]
    return mix(h ^ ((ends - starts).astype(np.uint64) << np.uint64(40)))


def word_hashes(slab: Slab, lower: bool = True) -> tuple[Words, np.ndarray]:
    """The words of a slab and their fingerprints, by default with A-Z lower-cased."""
    words = split_words(slab)
    sums = prefix_hash(LOWER[slab.data] if lower else slab.data)
    return words, span_hash(sums, words.starts, words.ends)


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``width`` words inside each text, and their bounds by text.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    Equal runs have equal fingerprints, whatever ``width`` they were cut with.
    """
    n = len(hashes)
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(runs)))
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(out_bounds[-1]) - out_bounds[text] + bounds[text]
    length = np.minimum(counts, width)[text]
    out = length.astype(np.uint64)
    for k in range(width):
        there = np.minimum(at + k, max(n - 1, 0))
        if n:
            step = (out ^ hashes[there]) * np.uint64(_BASE)
            out = np.where(k < length, step ^ (step >> np.uint64(29)), out)
    return mix(out), out_bounds
