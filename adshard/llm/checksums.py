"""CRC-32 checksums of many byte spans at once."""

from __future__ import annotations

import zlib

import numpy as np

_LONG = 64  # bytes from which on a span is left to zlib


def _table() -> np.ndarray:
    """What a byte adds to the checksum, from the standard's reversed polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1).astype(np.uint32)
    return table


_TABLE = _table()


def crc32_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """The CRC-32 of each span of ``data``, going on from the checksum ``before`` it."""
    out = np.broadcast_to(np.asarray(before, np.uint32), len(start)).copy()
    length = end - start
    for i in np.flatnonzero(length > _LONG):
        out[i] = zlib.crc32(data[start[i]:end[i]], int(out[i]))
    order = np.flatnonzero(length <= _LONG)
    order = order[np.argsort(-length[order], kind="stable")]
    left, at, state = -length[order], start[order], ~out[order]
    for step in range(-int(left[0]) if len(left) else 0):
        n = int(np.searchsorted(left, -step))  # spans with more than ``step`` bytes come first
        state[:n] = _TABLE[(state[:n] ^ data[at[:n] + step]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    out[order] = ~state
    return out
