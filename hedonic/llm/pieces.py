"""Splitting texts into the pieces that byte-level BPE encodes one by one.

Pieces repeat: a corpus holds far fewer different ones than words. A batch is
split with numpy, each piece is looked up by a hash of its bytes in a table
kept by the Python worker, and only pieces not seen before are encoded.

The split is that of the pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from hedonic.llm.text import _power_tables, hash_long, mix, raw_text, seeded

SPACE, LETTER, NUMBER, OTHER = range(4)
MAX_PIECES = 1_000_000
SLOTS = 1 << 21

_BYTE_VALUE = seeded(np.arange(256, dtype=np.uint64), 1)


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            table[ord(found[0][0]):ord(found[0][-1]) + 1] = kind
    return table


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where pieces start in them, and each text's first piece.

    Both arrays of bounds have one element more than there are pieces or texts.
    """
    data, rows = raw_text(texts)
    if not len(data):
        return data, np.zeros(1, np.int64), np.zeros(len(rows), np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    n = len(chars)
    kind = _classes()[chars]
    rows = np.searchsorted(at, rows)
    opens = np.zeros(n + 1, bool)  # a text starts here, or all end
    opens[rows] = True
    start = opens.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # White space before something else: its last character stands alone, and a blank joins what follows.
    after = np.flatnonzero(start[1:n] & ~opens[1:n] & (kind[:-1] == SPACE)) + 1
    start[after - 1] = True
    start[after[chars[after - 1] == ord(" ")]] = False
    # English contractions after something other than a blank.
    for i in np.flatnonzero(start[:n] & (chars == ord("'"))):
        end = i + 1
        while end < n and end < i + 3 and not opens[end]:
            end += 1
        tail = "".join(map(chr, chars[i + 1:end]))
        size = 1 if tail[:1] in ("s", "t", "m", "d") else 2 if tail in ("re", "ve", "ll") else 0
        if tail and size:
            start[i + 1:i + 1 + size] = False
            start[i + 1 + size] = True
    starts = np.flatnonzero(start)
    return data, np.append(at, len(data))[starts], np.searchsorted(starts, rows)


class PieceEncoder:
    """Token ids of texts, given a function that encodes a list of pieces.

    Pieces are told apart by a 64-bit hash, each in the one place of the table that its hash
    names; a piece that lost its place to another is encoded again. The table is emptied
    after ``MAX_PIECES`` pieces, so a worker's memory does not grow with the corpus.
    """

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]]):
        self.encode = encode
        self._empty()

    def _empty(self) -> None:
        self.count = 0
        self.slot_hash = np.zeros(SLOTS, np.uint64)
        self.slot_entry = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, np.int32)
        self.starts, self.sizes = (np.zeros(MAX_PIECES + 1, np.int32) for _ in range(2))
        self.used = 0

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode and store new pieces."""
        for ids in self.encode(pieces):
            if self.used + len(ids) > len(self.ids):
                self.ids = np.resize(self.ids, 2 * (len(self.ids) + len(ids)))
            self.starts[self.count], self.sizes[self.count] = self.used, len(ids)
            self.count += 1
            self.ids[self.used:self.used + len(ids)] = ids
            self.used += len(ids)

    def _entries(self, data: np.ndarray, bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(43)).astype(np.int64)
        missed = np.flatnonzero(self.slot_hash[slots] != hashes)
        if len(missed):
            new, first, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            if self.count + len(new) > MAX_PIECES:
                self._empty()
                return self._entries(data, bounds, hashes)
            at, entries = missed[first], self.slot_entry[slots]
            entries[missed] = self.count + back
            self._learn([data[a:b].tobytes() for a, b in zip(bounds[at].tolist(), bounds[at + 1].tolist(), strict=True)])
            self.slot_hash[slots[missed]] = hashes[missed]
            self.slot_entry[slots[missed]] = entries[missed]
            return entries
        return self.slot_entry[slots]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the bounds of each text in them. Null texts count as empty."""
        data, bounds, rows = split_pieces(texts)
        up, down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
        hashes = hash_long(mix(np.diff(sums[bounds]) * down[bounds[:-1]]), data, bounds[:-1], bounds[1:])
        step = MAX_PIECES // 2  # so many pieces fit the table, however long a text is
        parts = [self._sized(data, bounds, hashes, slice(a, min(a + step, len(hashes))))
                 for a in range(0, max(len(hashes), 1), step)]
        ids, sizes = (np.concatenate(p) for p in zip(*parts, strict=True))
        return ids, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[rows]

    def _sized(self, data, bounds, hashes, part: slice) -> tuple[np.ndarray, np.ndarray]:
        entries = self._entries(data, bounds[part.start:part.stop + 1], hashes[part])
        return gather(self.ids, self.starts[entries], self.sizes[entries]), self.sizes[entries]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
