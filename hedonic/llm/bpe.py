"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The encoding of a byte string is the only sequence of tokens in which every
two neighbours are also the encoding of their own bytes. So a transducer can
read a piece once, from left to right. Its branches are the tokens that may be
open at a byte; it writes a token as soon as all branches agree on it, at the
latest a token's length later. Sets of branches become states of a
deterministic machine when they first occur, which is why common endings and
syllables cost one table look-up per byte.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.pieces import PieceEncoder, gather
from hedonic.llm.text import row_blocks

MAX_STATES = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids from a rank file: lines of base64 bytes and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int], below: float = float("inf")) -> list[bytes]:
    """BPE as defined: join the neighbours of lowest rank, the first of equals, while any
    have a rank under ``below``."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, below), i)
                      for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank >= below:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Transducer:
    """Encodes pieces; its table of states is built as needed and emptied when full."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.prefixes = {t[:n] for t in ranks for n in range(1, len(t))}
        self.halves = lru_cache(None)(lambda token: merge(token, ranks, ranks[token]))
        self.together = lru_cache(1 << 15)(self._together)
        self._empty()

    def _together(self, a: bytes, b: bytes) -> bool:
        """Whether BPE leaves tokens ``a`` and ``b`` as they are when they stand side by side.

        Joins happen in the order of rank. Going back in time, the younger of
        the two tokens at the border is taken apart; at no time may the two that
        meet there have been due to join before the younger one was made. Of
        joins of one rank, the one further left comes first.
        """
        made, left_first = float("inf"), False
        while True:
            rank = self.ranks.get(a + b)
            if rank is not None and (rank < made or rank == made and left_first):
                return False
            age_a, age_b = (self.ranks[x] if len(x) > 1 else -1 for x in (a, b))
            if age_a == age_b == -1:
                return True
            if age_a > age_b:
                made, left_first, a = age_a, False, self.halves(a)[1]
            else:
                made, left_first, b = age_b, True, self.halves(b)[0]

    def _empty(self) -> None:
        # A branch: the token before the open one (empty: none), the open bytes, the ids not yet written.
        self.branches: list[tuple] = [((b"", b"", ()),)]
        self.numbers = {self.branches[0]: 0}
        self.steps: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state, and the ids that all its branches share."""
        following = []
        for last, opened, ids in self.branches[state]:
            opened += bytes((byte,))
            token = self.ranks.get(opened)
            if token is not None and (not last or self.together(last, opened)):
                following.insert(0, (opened, b"", (*ids, token)))  # complete here; stands first
            if opened in self.prefixes:
                following.append((last, opened, ids))
        if not following or following[0][1]:
            raise ValueError(f"the ranks cannot encode the byte {byte}")
        shared = 0
        shortest = min(len(ids) for _, _, ids in following)
        while shared < shortest and len({ids[shared] for _, _, ids in following}) == 1:
            shared += 1
        written = following[0][2][:shared]
        key = tuple((last, opened, ids[shared:]) for last, opened, ids in following)
        number = self.numbers.setdefault(key, len(self.branches))
        if number == len(self.branches):
            self.branches.append(key)
            self.steps.append({})
        self.steps[state][byte] = number, written
        return number, written

    def __call__(self, piece: bytes) -> list[int]:
        if len(self.branches) > MAX_STATES:
            self._empty()
        state, out = 0, []
        for byte in piece:
            step = self.steps[state].get(byte)
            state, written = step or self._step(state, byte)
            if written:
                out += written
        out += self.branches[state][0][2]
        return out


class Codec:
    """Encodes and decodes batches of texts with one rank file."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        transducer = Transducer(ranks)
        self.encode = PieceEncoder(lambda pieces: [transducer(p) for p in pieces])
        size = max(ranks.values()) + 1
        self.sizes, self.starts = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for token, i in ranks.items():
            self.sizes[i] = len(token)
        by_id = sorted(ranks.items(), key=lambda x: x[1])
        self.starts[[i for _, i in by_id]] = np.cumsum([0, *(len(t) for t, _ in by_id[:-1])])
        self.bytes = np.frombuffer(b"".join(t for t, _ in by_id), np.uint8)

    def decode_stream(self, ids: np.ndarray, block: int = 1 << 16):
        """The text of ``ids``, in parts. A character may be spread over two tokens or parts:
        the decoder keeps its first bytes as its state. Bytes that are no text become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), block):
            part = ids[at:at + block]
            yield state.decode(gather(self.bytes, self.starts[part], self.sizes[part]).tobytes())
        yield state.decode(b"", final=True)


@lru_cache(2)
def codec(path: str) -> Codec:
    """One codec for each rank file and Python worker."""
    return Codec(path)


def encode_bpe(text: Column, path: str) -> Column:
    """The token ids of a text as ``array<int>``; null texts count as empty.

    Tables are kept for one task only: a reused Python worker would hold them beside
    the memory that later stages need.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Codec(path)
        for texts in batches:
            parts = [pa.array([], pa.list_(pa.int32()))]
            for block in row_blocks(texts):
                ids, bounds = own.encode(texts[block])
                parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())))
            yield pa.concat_arrays(parts)
    return F.arrow_udf(run, "array<int>")(text)


def decode_bpe(ids: Column, path: str) -> Column:
    """The text of an array of token ids; null stays null."""
    def run(rows: pa.Array) -> pa.Array:
        return pa.array([None if not x.is_valid else
                         "".join(codec(path).decode_stream(x.values.to_numpy(zero_copy_only=False)))
                         for x in rows], pa.string())
    return F.arrow_udf(run, "string")(ids)


def bpe_round_trip(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` instead of the text.

    Encodes each text, decodes the ids, and keeps digests of both, so that a
    corpus can be checked without moving it: the ids as little-endian unsigned
    32-bit numbers, and the decoded text. Null texts count as empty; other
    columns stay, but for those with the names of the new ones.
    """
    def run(texts: pa.Array) -> pa.Array:
        found = []
        for block in row_blocks(texts):
            ids, bounds = codec(path).encode(texts[block])
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own, decoded = ids[a:b], hashlib.sha256()
                for part in codec(path).decode_stream(own):
                    decoded.update(part.encode())
                found.append((b - a, hashlib.sha256(own.astype("<u4")).hexdigest(), decoded.hexdigest()))
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)],
            ["n_tokens", "ids_sha256", "decoded_sha256"])
    digest = F.arrow_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)
    made = ("n_tokens", "ids_sha256", "decoded_sha256")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (*made, text, "_digest")]
    return docs.withColumn("_digest", digest).select(*others, "_digest.*")
