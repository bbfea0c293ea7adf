"""Token ids in binary files that readers can jump about in.

A file holds one segment of the corpus: the ids of its documents, one after
the other, and where each document ends. The ends are stored by Elias and
Fano's method, in about two bits a document more than the logarithm of its
mean length, and any of them can be found without decoding the others.

Layout of a segment, all numbers little-endian:

========  =====================================================================
8 bytes   ``TOKENS01``
7 x i64   part, place in the part, documents, null keys, ids, bytes an id, low bits
i64 each  the documents' keys, nulls first (stored as 0)
u16/u32   the ids
bytes     low bits of the ends, then the high bits, then the select samples (i64)
1 byte    a line feed
========  =====================================================================
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.pieces import PieceEncoder
from hedonic.llm.text import row_blocks

MAGIC = b"TOKENS01"
SAMPLE = 256
SEGMENT_IDS = 4_000_000


class Ends:
    """Growing numbers in Elias-Fano form.

    The lowest ``low_bits`` bits of each number stand in a packed array; the
    rest, plus the number's place, is the position of a set bit in ``high``.
    Every ``SAMPLE``-th such position is kept, from where a search starts.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> Ends:
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        at = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        high[at] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8)), np.packbits(high), at[::SAMPLE])

    def tobytes(self) -> bytes:
        return self.low.tobytes() + self.high.tobytes() + self.samples.astype("<i8").tobytes()

    @classmethod
    def read(cls, data: memoryview, n: int, low_bits: int) -> Ends:
        samples = -(-n // SAMPLE)
        low, rest = -(-n * low_bits // 8), len(data) - 8 * samples
        return cls(n, low_bits, np.frombuffer(data[:low], np.uint8),
                   np.frombuffer(data[low:rest], np.uint8), np.frombuffer(data[rest:], "<i8"))

    def __getitem__(self, i: int) -> int:
        """The i-th number, from the nearest sample before it."""
        start = int(self.samples[i // SAMPLE])
        left, stop = i % SAMPLE + 1, start // 8
        while True:  # read on in steps of a few hundred bits until enough are set
            stop += 64
            found = np.flatnonzero(np.unpackbits(self.high[start // 8:stop])[start % 8:])
            if len(found) >= left:
                high = start + int(found[left - 1]) - i
                break
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(first + self.low_bits + 7) // 8])[first % 8:][:self.low_bits]
        return high << self.low_bits | int(bits @ (1 << np.arange(self.low_bits)))

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high))[:self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low)[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        return high << self.low_bits | bits @ (1 << np.arange(self.low_bits))


class Segment:
    """One file's content. ``segment[i]`` reads the ids of one document."""

    def __init__(self, data: bytes):
        data = memoryview(data)
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.part, self.place, self.n, nulls, self.n_ids, width, low_bits = np.frombuffer(data[8:64], "<i8").tolist()
        keys = 64 + 8 * self.n
        self.keys = [None] * nulls + np.frombuffer(data[64:keys], "<i8")[nulls:].tolist()
        self.ids = np.frombuffer(data[keys:keys + width * self.n_ids], f"<u{width}")
        self.ends = Ends.read(data[keys + width * self.n_ids:-1], self.n, low_bits)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0:self.ends[i]]


def pack_segment(part: int, place: int, keys: pa.Array, ids: np.ndarray, ends: np.ndarray, width: int) -> bytes:
    coded = Ends.of(ends)
    head = np.array([part, place, len(keys), keys.null_count, len(ids), width, coded.low_bits], "<i8")
    return b"".join((MAGIC, head.tobytes(), keys.fill_null(0).to_numpy().astype("<i8").tobytes(),
                     ids.astype(f"<u{width}").tobytes(), coded.tobytes()))


@lru_cache(2)
def _encoder(path: str) -> tuple[PieceEncoder, int]:
    """The tokenizer's ids for texts, and the bytes that an id needs; one for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names are plain text in a document

    def encode(pieces: list[bytes]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast([p.decode() for p in pieces],
                                                           add_special_tokens=False)]
    return PieceEncoder(encode), 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id",
                      text: str = "text", end_id: int = 0, segment_ids: int = SEGMENT_IDS) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of the key.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that every
    worker can read; ``folder`` must not exist. Null texts count as empty, null
    keys come first, rows of one key are ordered by their text, and other
    columns are ignored. A segment ends with the document with which it has
    ``segment_ids`` ids or more. Spark writes the files, so they can be in any
    store that it reaches, and a repeated task leaves no second copy.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = _encoder(tokenizer)
        part, place, held, n = TaskContext.get().partitionId(), 0, [], 0

        def segment() -> pa.RecordBatch:
            keys, ids, sizes = zip(*held, strict=True)
            return pa.RecordBatch.from_pydict({"segment": pa.array([pack_segment(
                part, place, pa.concat_arrays(keys), np.concatenate(ids),
                np.cumsum(np.concatenate(sizes)), width)], pa.binary())})

        for batch in batches:
            for block in row_blocks(batch["text"]):
                ids, bounds = encode(batch["text"][block])
                ids = np.insert(ids, bounds[1:], end_id)
                held.append((batch["key"][block], ids, np.diff(bounds) + 1))
                n += len(ids)
                if n >= segment_ids:
                    yield segment()
                    place, held, n = place + 1, [], 0
        if held:
            yield segment()

    (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", "text")
     .mapInArrow(run, "segment binary").select(F.col("segment").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("compression", "none").text(folder))


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Per document: key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                segment = Segment(content.as_buffer())
                ends = segment.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = segment.ids.astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(segment.keys, pa.int64()),
                    "part": np.full(segment.n, segment.part), "place": np.full(segment.n, segment.place),
                    "start": starts, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]})

    found = (spark.read.format("binaryFile").load(folder).select("content")
             .mapInArrow(run, "key long, part long, place long, start long, n_tokens long, ids_crc32 long")
             .checkpoint())
    # One row for each file.
    segments = found.groupBy("part", "place").agg(F.sum("n_tokens").alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("part", "place")) - F.col("n"))
    return found.join(segments, ["part", "place"]).select(
        F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
