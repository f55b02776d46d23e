"""Byte-pair encoding of many texts at once: split into pre-tokens, encode each distinct one once.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

computed from character classes over whole arrays of code points.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from adshard.llm import words as W

_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 0
# The characters with the Unicode property White_Space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_LONG = 256  # code points
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def _classes() -> np.ndarray:
    """Each code point's class: letter, number, white space or other."""
    kind = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kind.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[_WHITE_SPACE] = _SPACE
    return table


def split(code: np.ndarray, text_start: np.ndarray) -> np.ndarray:
    """Where each pre-token begins; ``text_start`` holds the first code point of each text and the end."""
    kind = _classes()[code]
    opens = np.ones(len(code), bool)
    opens[1:] = kind[1:] != kind[:-1]
    first = np.zeros(len(code) + 1, bool)
    first[text_start] = True
    opens |= first[:-1]
    # The last white space before other characters stands alone, or leads them if it is a plain space.
    after = np.flatnonzero(opens[1:] & ~first[1:-1] & (kind[:-1] == _SPACE)) + 1
    opens[after - 1] = True
    opens[after[code[after - 1] == ord(" ")]] = False
    # A contraction is an apostrophe that begins a pre-token, and the letters right after it.
    quote = np.flatnonzero((code == ord("'")) & opens)
    padded = np.concatenate([code, np.zeros(2, code.dtype)])
    inner = np.concatenate([first, np.ones(2, bool)])
    for letters in _CONTRACTIONS:
        hit = np.ones(len(quote), bool)
        for i, letter in enumerate(letters, 1):
            hit &= (padded[quote + i] == ord(letter)) & ~inner[quote + i]
        at = quote[hit]
        opens[at + 1] = False
        rest = at + 1 + len(letters)
        opens[rest[rest < len(code)]] = True
    return np.flatnonzero(opens)


class PretokenEncoder:
    """Token ids of texts from the ids of their pre-tokens, which it remembers within a bound."""

    def __init__(self, encode_new: Callable[[Sequence[str]], Sequence[Sequence[int]]], remembered: int = 400_000):
        self._encode_new = encode_new
        self._remembered = remembered
        self._ids: dict[int, bytes] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids as unsigned 32-bit integers, and where each text's begin; null is empty."""
        data, byte_start = W.utf8(column)
        text = data.tobytes().decode("utf-8")
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(text) < len(data) else None
        text_start = byte_start if chars is None else chars[byte_start]
        del chars
        if not text:
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        start = split(code, text_start)
        end = np.append(start[1:], len(code))
        value = W.hash_spans(code, start, end)
        # Long pre-tokens can be made to share a hash, so each is encoded by itself.
        long = np.flatnonzero(end - start > _LONG)
        value[long] = np.arange(len(long))
        key, where, token = np.unique(value, return_index=True, return_inverse=True)
        if len(self._ids) > self._remembered:
            self._ids.clear()
        keys = key.tolist()
        new = [i for i, k in enumerate(keys) if k not in self._ids]
        spans = zip(start[where[new]].tolist(), end[where[new]].tolist())
        for i, ids in zip(new, self._encode_new([text[a:b] for a, b in spans])):
            self._ids[keys[i]] = np.array(ids, np.uint32).tobytes()
        known = list(map(self._ids.__getitem__, keys))
        for k in range(len(long)):
            del self._ids[k]
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        flat = np.frombuffer(b"".join(known), np.uint32)
        begin = np.cumsum(size) - size
        length = size[token]
        stop = np.cumsum(length)
        out = flat[np.repeat(begin[token] - (stop - length), length) + np.arange(stop[-1])]
        return out, np.concatenate([[0], stop])[np.searchsorted(start, text_start)]
