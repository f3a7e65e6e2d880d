"""Hashed word shingles of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
# Bytes of text hashed at once; a longer text is hashed on its own.
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.frombuffer(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)), np.uint8)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _numbers(keys: np.ndarray) -> np.ndarray:
    return _mix(_mix(keys.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


# Of the first 64 bytes of a word; longer words are rare.
_KNOWN = _numbers(np.arange(64 << 8))


def _byte_numbers(keys: np.ndarray) -> np.ndarray:
    """A random-looking number for each ``256 * place + byte``."""
    return _KNOWN[keys] if keys.max(initial=0) < len(_KNOWN) else _numbers(keys)


def _slices(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``SLICE_BYTES``."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def shingle_sets(texts: pa.Array, size: int = WORDS) -> Iterator[np.ndarray]:
    """For every text the sorted distinct hashes of its runs of ``size`` words.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    of fewer words has one shingle, all its words; a null text or one without
    words has none.
    """
    column = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    held = column.buffers()[2] if len(column) else None
    everything = np.frombuffer(held, np.uint8) if held else np.empty(0, np.uint8)
    for first, last in _slices(bounds):
        data = _LOWER[everything[bounds[first] : bounds[last]]]
        own = bounds[first : last + 1] - bounds[first]
        # Words end at blanks and where their text ends.
        inside = ~_BLANK[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = own[:-1][own[:-1] < len(data)]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        blanks = np.append(np.flatnonzero(~inside), len(data))
        ends = np.minimum(blanks[np.searchsorted(blanks, starts)], own[np.searchsorted(own, starts, side="right")]) if len(starts) else starts
        # A word's hash adds up one random-looking number for every byte and its place in the word.
        every = np.arange(len(data))
        places = every - np.maximum.accumulate(every * begins)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_numbers((places << 8) + data), out=sums[1:])
        words = _mix(sums[ends] - sums[starts])
        runs = _runs(words, size)
        limits = np.searchsorted(starts, own)
        for a, b in zip(limits[:-1], limits[1:]):
            if b - a >= size:
                found = np.sort(runs[a : b - size + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield _runs(words[a:b], int(b - a)) if b > a else words[:0]


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    count = max(0, len(words) - size + 1)
    mixed = np.full(count, size, dtype=np.uint64)
    for i in range(size if count else 0):
        mixed = _mix(mixed * np.uint64(_BASE) + words[i : i + count])
    return mixed
