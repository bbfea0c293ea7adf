"""Text quality by perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over runs of characters
of any script. It stays a table: runs are counted and given their costs by
joins on their contexts, and documents meet the costs in one more join. Only
the different runs of a block of documents take part in it, each with the
texts that hold it, and nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.sizes import join_counted
from hedonic.llm.text import raw_text, row_blocks
from hedonic.session import checkpoint_root

ORDER = 4
BLOCK_BYTES = 1 << 20
_FACTORS = [pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(ORDER)]


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every character's UTF-8 bytes as one number, and each text's bounds; digits count as 0."""
    data, rows = raw_text(texts)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    characters = data[at].astype(np.uint32)
    characters[(characters >= ord("0")) & (characters <= ord("9"))] = ord("0")
    characters[characters < ord(" ")] = ord("\n")
    wide = np.flatnonzero(characters >= 0xC0)
    following = np.concatenate([data, np.zeros(3, np.uint8)])
    inside = np.ones(len(wide), bool)
    for step in (1, 2, 3):
        byte = following[at[wide] + step]
        inside &= (byte & 0xC0) == 0x80
        characters[wide] |= np.where(inside, byte, 0).astype(np.uint32) << np.uint32(8 * step)
    return characters, np.searchsorted(at, rows)


def _sorted_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of ``ORDER`` characters starts, equal ones together and in order; also the
    characters, each run's text, and whether it differs from the one before."""
    characters, bounds = _characters(texts)
    n = max(len(characters) - ORDER + 1, 0)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))[:n]
    value = np.zeros(n, np.uint64)
    for step, factor in enumerate(_FACTORS):
        value += characters[step:step + n] * np.uint64(factor)
    # One sort of numbers that hold the start of a run's hash and its place.
    bits = np.uint64(max(n, 1).bit_length())
    places = np.sort(value >> bits << bits | np.arange(n, dtype=np.uint64)) & np.uint64((1 << int(bits)) - 1)
    places = places.astype(np.int64)
    places = places[places + ORDER <= bounds[rows[places] + 1]]  # not those that reach into the next text
    value = value[places]
    return places, characters, rows[places], np.append(True, value[1:] != value[:-1])[:len(value)]


def _strings(characters: np.ndarray, places: np.ndarray) -> pa.Array:
    """The runs that start at these places."""
    data = characters[places[:, None] + np.arange(ORDER)].view(np.uint8).reshape(len(places), 4 * ORDER)
    offsets = np.concatenate([[0], np.cumsum(np.count_nonzero(data, axis=1))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(data[data != 0]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different runs of each block of texts, and how often they occur in trusted ones."""
    for batch in batches:
        trusted = batch["trusted"].to_numpy(zero_copy_only=False).astype(np.int64)
        for block in row_blocks(batch["text"], BLOCK_BYTES):
            places, characters, rows, new = _sorted_runs(batch["text"][block])
            first = np.flatnonzero(new)
            if len(first):
                yield pa.RecordBatch.from_pydict({"run": _strings(characters, places[first]),
                                                  "n": np.add.reduceat(trusted[block][rows], first)})


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different runs of each block of texts, with the texts that hold them and how often each does."""
    for batch in batches:
        digests = batch["digest"].to_numpy()
        for block in row_blocks(batch["text"], BLOCK_BYTES):
            places, characters, rows, new = _sorted_runs(batch["text"][block])
            pairs = np.flatnonzero(new | (np.diff(rows, prepend=-1) != 0))
            lists = np.append(np.flatnonzero(new[pairs]), len(pairs)).astype(np.int32)
            counts = np.diff(pairs, append=len(rows)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "run": _strings(characters, places[pairs[lists[:-1]]]),
                "texts": pa.ListArray.from_arrays(lists, digests[block][rows[pairs]]),
                "counts": pa.ListArray.from_arrays(lists, counts)})


def run_costs(runs: DataFrame) -> DataFrame:
    """``(run, bits)``: what each run's last character costs after the others.

    ``runs`` holds different runs of ``ORDER`` characters and how often trusted
    text has each (``n``, 0 for those that need a cost only). With no trusted
    text at all, every character costs the same.
    """
    counts, model = runs.filter("n > 0"), []
    for size in range(ORDER, 0, -1):
        of = counts.agg(*(F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)),
                        F.count(F.lit(1)).alias("runs")).first()
        n1, n2, n3, n4 = (max(x, 1) for x in of[:4])
        y = n1 / (n1 + 2 * n2)
        less = [min(max(i - (i + 1) * y * b / a, 0.1), i) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discount = F.when(F.col("n") == 1, less[0]).when(F.col("n") == 2, less[1]).otherwise(less[2])
        own = counts.withColumns({"context": F.substring("run", 1, size - 1), "less": discount})
        contexts = own.groupBy("context").agg(F.sum("n").alias("total"), F.sum("less").alias("left"))
        model.append((size, own.select(F.col("run").alias("_run"), (F.col("n") - F.col("less")).alias("share")), contexts))
        if size > 1:  # a shorter run counts once for each character that was seen before it
            counts = (counts.groupBy(F.substring("run", 2, size).alias("run")).agg(F.count(F.lit(1)).alias("n"))
                      .checkpoint())
    costs = runs.select("run", F.lit(1 / (of["runs"] + 1)).alias("chance"))
    for size, shares, contexts in reversed(model):
        costs = (costs.join(shares, F.substring("run", -size, size) == F.col("_run"), "left")
                 .join(contexts, F.substring("run", -size, size - 1) == F.col("context"), "left")
                 .withColumn("chance", F.when(F.col("total").isNull(), F.col("chance")).otherwise(
                     (F.coalesce("share", F.lit(0.0)) + F.col("left") * F.col("chance")) / F.col("total")))
                 .select("run", "chance"))
    return costs.select("run", (-F.log2("chance")).alias("bits"))


def text_digest(text: Column) -> Column:
    """Stands for a text in joins."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_perplexity(docs: DataFrame, trusted: Column, text: str = "text") -> DataFrame:
    """``(digest, perplexity)`` per character of every different text with four characters or more.

    The model counts all texts of the rows that are ``trusted``.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(text).alias("text"), text_digest(F.col(text)).alias("digest"),
                       F.coalesce(trusted, F.lit(False)).alias("trusted"))
    runs = (docs.select("text", "trusted").mapInArrow(_count, "run string, n long")
            .groupBy("run").agg(F.sum("n").alias("n")).checkpoint())
    costs = run_costs(runs).checkpoint()
    found = docs.select("text", "digest").mapInArrow(_occurrences, "run string, texts array<long>, counts array<int>")
    n = F.get("counts", F.col("pos"))
    return (join_counted(found, costs, "run")
            .select("bits", "counts", F.posexplode("texts").alias("pos", "digest"))
            .groupBy("digest").agg(F.pow(F.lit(2.0), F.sum(n * F.col("bits")) / F.sum(n)).alias("perplexity")))


def score_quality(docs: DataFrame, trusted: Column, text: str = "text", language: str = "lang",
                  quantile: float = 0.995) -> DataFrame:
    """``docs`` with ``perplexity`` and ``accepted``.

    The model learns from four fifths of the ``trusted`` texts (null: not trusted).
    A document is accepted if its perplexity is at most the given quantile of the
    other trusted texts' in its language, which are as new to the model as it is. Texts too short for a perplexity and those in a
    language without trusted text are accepted, since nothing speaks against
    them; a null language is a language of its own. Columns of ``docs`` with
    the names of the new ones are replaced.
    """
    held_out = F.pmod(text_digest(F.col(text)), F.lit(5)) == 0
    scores = text_perplexity(docs, trusted & ~held_out, text).select(F.col("digest").alias("_digest"), "perplexity").checkpoint()

    def scored(rows: DataFrame) -> DataFrame:
        marked = rows.withColumn("_text", text_digest(F.col(text))).drop("perplexity", "accepted")
        return join_counted(marked, scores, F.col("_text") == F.col("_digest"), "left").drop("_text", "_digest")
    limits = (scored(docs.filter(trusted & held_out).select(text, F.col(language).alias("_language"))).groupBy("_language")
              .agg(F.percentile_approx("perplexity", quantile, 10_000).alias("_limit")).checkpoint())
    return (join_counted(scored(docs), limits, F.col(language).eqNullSafe(F.col("_language")), "left")
            .withColumn("accepted", F.coalesce(F.col("perplexity") <= F.col("_limit"), F.lit(True)))
            .drop("_language", "_limit"))
