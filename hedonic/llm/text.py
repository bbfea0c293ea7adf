"""Word hashing over whole Arrow batches.

Tasks that look at every word of a corpus cannot afford a Python call per
word. Here the texts of a batch are one byte array, and numpy finds the words
and hashes them all at once.

A word is a maximal run of ASCII letters and digits and of characters beyond
ASCII; A-Z count as a-z, other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 512 << 10
LONG = 64  # bytes

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(x: np.ndarray, seed: int) -> np.ndarray:
    """One of many independent hashes of ``x``, chosen by ``seed``."""
    return mix(x + np.uint64((seed + 1) * _ODD & _MASK))


_CODES = np.arange(256)
_IS_WORD = ((_CODES >= 0x80) | ((_CODES >= ord("0")) & (_CODES <= ord("9")))
            | ((_CODES >= ord("a")) & (_CODES <= ord("z")))
            | ((_CODES >= ord("A")) & (_CODES <= ord("Z"))))
_LOWER = np.where((_CODES >= ord("A")) & (_CODES <= ord("Z")), _CODES + 32, _CODES)
_BYTE_VALUE = seeded(_LOWER.astype(np.uint64), 0)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse, n or more of each."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def hash_long(hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``hashes`` with a digest in place of those of long byte strings.

    Sums of powers modulo 2**64 can be equal for long strings that follow certain patterns.
    """
    for i in np.flatnonzero(ends - starts > LONG).tolist():
        hashes[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest())
    return hashes


def raw_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's bounds in them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of rows of about ``block_bytes``; no text is split."""
    _, bounds = raw_text(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(bounds, bounds[start] + block_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield slice(start, stop)
        start = stop


class Words(NamedTuple):
    """Hashes of all words; those of row i are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hash_words(texts: pa.Array, prefix_bytes: int | None = None) -> Words:
    """Hash every word; with ``prefix_bytes`` only the first bytes of each."""
    data, rows = raw_text(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(rows), np.int64))
    word = _IS_WORD[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    filled = np.diff(rows) > 0  # words do not run on from one text into the next
    first[rows[:-1][filled]] = word[rows[:-1][filled]]
    last[rows[1:][filled] - 1] = word[rows[1:][filled] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if prefix_bytes is not None:
        ends = np.minimum(ends, starts + prefix_bytes)
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
    hashes = hash_long(mix((sums[ends] - sums[starts]) * down[starts]), _LOWER.astype(np.uint8)[data], starts, ends)
    return Words(hashes, np.searchsorted(starts, rows))


def hash_ngrams(words: Words, offsets: tuple[int, ...]) -> Words:
    """Hash the words at the given offsets from each position, within one text.

    ``(0, 1, 2)`` gives runs of three words, ``(0, 2)`` pairs with a gap.
    """
    span = offsets[-1] + 1
    n = len(words.hashes) - span + 1
    counts = np.maximum(np.diff(words.bounds) - span + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0 or not bounds[-1]:
        return Words(np.zeros(0, np.uint64), bounds)
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
    value = np.full(len(at), np.uint64(len(offsets)))
    for step in offsets:
        value = mix(value * np.uint64(_ODD) + words.hashes[at + step])
    return Words(value, bounds)
