"""Words and word n-grams of many texts at once, as numpy arrays over Arrow's UTF-8 bytes.

A word is a longest run of letters and digits: ASCII letters (case is ignored),
ASCII digits and every non-ASCII character. All other characters separate words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20  # bytes hashed at once
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_IN_WORD = np.zeros(256, bool)
_IN_WORD[0x80:] = True
for _first, _last in ("09", "az", "AZ"):
    _IN_WORD[ord(_first):ord(_last) + 1] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_powers = {_STEP: np.ones(1, np.uint64), _STEP_BACK: np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, _BLOCK), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


@dataclass
class Words:
    """Hash and byte range of each word; the words of text i are first[i] .. first[i + 1] - 1."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    text_start: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows in pieces of at most ``max_bytes`` of text, or of one row where that is longer."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's start in them, with the end of the last; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def hash_spans(symbols: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each span of symbols; ``value`` maps a symbol to the number that stands for it."""
    out = np.empty(len(start), np.uint64)
    low = 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(end, start[low] + _BLOCK, side="right")))
        base, stop = start[low], end[high - 1]
        sums = np.zeros(stop - base + 1, np.uint64)
        block = symbols[base:stop]
        block = value[block] if value is not None else block.astype(np.uint64) + np.uint64(1)
        np.cumsum(block * _power(_STEP, stop - base), out=sums[1:])
        at = start[low:high] - base
        out[low:high] = (sums[end[low:high] - base] - sums[at]) * _power(_STEP_BACK, stop - base)[at]
        low = high
    return mix(out)


def spans(inside: np.ndarray, text_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of marked bytes; runs end where a text does."""
    padded = np.zeros(len(inside) + 2, bool)
    padded[1:-1] = inside
    cut = text_start[(text_start > 0) & (text_start < len(inside))]
    opens, closes = inside & ~padded[:-2], inside & ~padded[2:]
    opens[cut] = inside[cut]
    closes[cut - 1] = inside[cut - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words(column: pa.Array) -> Words:
    """The words of every text of an Arrow string column."""
    data, text_start = utf8(column)
    start, end = spans(_IN_WORD[data], text_start)
    return Words(hash_spans(data, start, end, _VALUE), start, end, np.searchsorted(start, text_start), data, text_start)


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z, and nothing else, in lower case."""
    return _LOWER[data]


def joined(data: np.ndarray, inside: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans, which together hold just the bytes marked ``inside``, as an Arrow array of strings."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def word_strings(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in lower case, and where each text's begin."""
    data, text_start = utf8(column)
    inside = _IN_WORD[data]
    start, end = spans(inside, text_start)
    return joined(lower(data), inside, start, end), np.searchsorted(start, text_start)


def grams(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word n-grams in order, and where each text's begin.

    A text of fewer than ``n`` words has one n-gram, all its words; one without words has none.
    """
    padded = np.concatenate([w.hash, np.zeros(n - 1, np.uint64)])
    total = np.zeros(len(w.hash), np.uint64)
    for i in range(n):
        total += padded[i:i + len(total)] * _power(_STEP, n + 1)[i + 1]
    keep = np.ones(len(total), bool)
    counts = w.counts()
    for i in range(1, n):
        keep[w.first[1:][counts >= i] - i] = False
    for t in np.flatnonzero((counts > 0) & (counts < n)):
        own = w.hash[w.first[t]:w.first[t + 1]]
        total[w.first[t]] = np.sum(own * _power(_STEP, n + 1)[1:len(own) + 1], dtype=np.uint64)
        keep[w.first[t]] = True
    before = np.concatenate([[0], np.cumsum(keep)])
    return mix(total[keep]), before[w.first]


def distinct(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, and where each text's begin."""
    values = values.copy()
    for a, b in zip(first[:-1], first[1:]):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[first[:-1][np.diff(first) > 0]] = True
    before = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], before[first]


def per_text(ufunc: np.ufunc, values: np.ndarray, first: np.ndarray, empty: int = 0) -> np.ndarray:
    """``ufunc`` reduced over each text's values; ``empty`` where a text has none."""
    out = np.full(len(first) - 1, empty, values.dtype)
    full = np.diff(first) > 0
    if full.any():
        out[full] = ufunc.reduceat(values, first[:-1][full])
    return out


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of equal integer keys of a partition that is sorted by them, one at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)
