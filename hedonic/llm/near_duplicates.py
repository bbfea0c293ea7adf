"""Near-duplicate documents by weighted minimum hashing of their word runs.

A document is a bag of runs of five words. For each run, points of Poisson
processes are drawn from its hash, one process for each doubling of the count
(the first occurrence, the second, the next two, the next four, ...), and a
document sees the points that lie under its own count. Each point falls into a
random component of the signature, and the earliest one wins. Two documents
agree in a component with just the probability that is their weighted Jaccard
similarity. Signatures are cut into bands; documents that share a band are
candidates. Those whose signatures agree well enough are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.llm.components import components, local_roots
from hedonic.llm.sizes import join_counted
from hedonic.llm.text import Words, hash_ngrams, hash_words, mix, row_blocks, seeded
from hedonic.session import checkpoint_root

RUN = 5
BANDS, ROWS = 25, 5  # a pair of similarity 0.8 shares no band once in 20,000 times
DOUBT = 0.12  # a pair's signatures agree less than its similarity by more than this once in 2,500 times
BLOCK, BLOCK_BYTES = 128, 1 << 20  # texts of a large bucket that are compared at a time
_SIZE = BANDS * ROWS
_ENOUGH = _SIZE * (np.log(_SIZE) + 10)  # points after which hardly a component is empty


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct run; texts of fewer words are one run."""
    words = hash_words(texts)
    runs = hash_ngrams(words, tuple(range(RUN)))
    rows, hashes = runs.rows(), runs.hashes
    sizes = np.diff(words.bounds)
    for size in range(1, RUN):
        few = np.flatnonzero(sizes == size)
        whole = np.full(len(few), np.uint64(size))
        for step in range(size):
            whole = mix(whole * np.uint64(3) + words.hashes[words.bounds[few] + step])
        rows, hashes = np.concatenate([rows, few]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])])[:len(rows)])
    return rows[new], hashes[new], np.diff(np.append(new, len(rows)))


def _uniform(x: np.ndarray, seed: int) -> np.ndarray:
    return ((seeded(x, seed) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``BANDS * ROWS`` numbers for each text; a component without a point is infinite."""
    rows, hashes, counts = _bags(texts)
    until = _ENOUGH / np.maximum(np.bincount(rows, counts, len(texts)), 1)
    first = np.full(len(texts) * _SIZE, np.inf)
    low, high = 0, 1
    while len(rows):
        # Points for the occurrences from low to high, in order of time.
        state, time, own, own_counts = seeded(hashes, high), np.zeros(len(rows)), rows, counts
        while len(own):
            time = time - np.log(_uniform(state, 1)) / (high - low)
            on = time < until[own]
            state, time, own, own_counts = state[on], time[on], own[on], own_counts[on]
            seen = low + (high - low) * _uniform(state, 2) < own_counts
            part = (seeded(state, 3) % np.uint64(_SIZE)).astype(np.int64)
            np.minimum.at(first, (own * _SIZE + part)[seen], time[seen])
            state = seeded(state, 4)
        low, high = high, 2 * high
        more = counts > low
        rows, hashes, counts = rows[more], hashes[more], counts[more]
    return first.reshape(len(texts), _SIZE)


def _sketches(texts: pa.Array) -> pa.Array:
    """For each text a hash of each band of its signature (none without words), and a byte of each component."""
    out = []
    for block in row_blocks(texts):
        signature = signatures(texts[block])
        some = np.isfinite(signature).any(axis=1)
        parts = mix(signature.view(np.uint64)).reshape(-1, BANDS, ROWS)
        value = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(parts), 1), np.uint64)
        for row in range(ROWS):
            value = mix(value * np.uint64(3) + parts[:, :, row])
        bounds = np.concatenate([[0], np.cumsum(np.where(some, BANDS, 0))])
        bands = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(value[some].ravel().view(np.int64)))
        marks = pa.array([row.tobytes() for row in parts.astype(np.uint8)], pa.binary())
        out.append(pa.StructArray.from_arrays([bands, marks], ["bands", "marks"]))
    return pa.concat_arrays(out) if out else pa.array([], pa.struct({"bands": pa.list_(pa.int64()), "marks": pa.binary()}))


def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the runs of each pair of texts."""
    out = []
    for block in row_blocks(a):
        sides, totals, n = [], [], block.stop - block.start
        for texts in (a[block], b[block]):
            rows, hashes, counts = _bags(texts)
            sides.append((mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), rows, counts))
            totals.append(np.bincount(rows, counts, n))
        _, i, j = np.intersect1d(sides[0][0], sides[1][0], assume_unique=True, return_indices=True)
        shared = np.bincount(sides[0][1][i], np.minimum(sides[0][2][i], sides[1][2][j]), n)
        out.append(shared / np.maximum(totals[0] + totals[1] - shared, 1))
    return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())


def _agreement(ours: pa.StructArray, theirs: pa.StructArray) -> np.ndarray:
    """Share of equal components of each two texts' signatures; 0 within a group."""
    marks = [np.frombuffer(b"".join(side.field("marks").to_pylist()), np.uint8).reshape(len(side), 1, _SIZE)
             for side in (ours, theirs)]
    share = (marks[0] == marks[1][:, 0]).mean(axis=2)
    share[ours.field("component").to_numpy()[:, None] == theirs.field("component").to_numpy()] = 0
    return share


def _linked(least: float, threshold: float):
    """Links between groups in two blocks: every pair whose signatures agree in ``least`` or more is compared.

    Of the links found, as many are returned as hold the linked texts together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ours, theirs = batch["ours"][i].values, batch["theirs"][i].values
                pairs = np.argwhere(_agreement(ours, theirs) >= least)
                if ours.field("digest")[0] == theirs.field("digest")[0]:  # one block with itself
                    pairs = pairs[pairs[:, 0] < pairs[:, 1]]
                if not len(pairs):
                    continue
                band, found = batch["band"][i].as_py(), []
                bands = [[set(own) for own in side.field("bands").to_pylist()] for side in (ours, theirs)]
                bags = [_split_bags(side.field("text")) for side in (ours, theirs)]
                for a, b in pairs:
                    # A pair that meets in several buckets is compared in one of them.
                    if min(bands[0][a] & bands[1][b]) == band and _similarity(bags[0][a], bags[1][b]) >= threshold:
                        found.append((a, b))
                a, b = np.array(found, int).reshape(-1, 2).T
                ids = np.concatenate([ours.field("digest").to_numpy(), theirs.field("digest").to_numpy()])
                root = local_roots(len(ids), a, b + len(ours))
                linked = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])
    return run


def _block_pairs(banded: DataFrame, about: DataFrame, groups: DataFrame) -> DataFrame:
    """``(band, ours, theirs)``: blocks of texts to compare with each other, from buckets with several groups.

    ``about`` has what a comparison needs of each text. A large bucket is the work of many tasks.
    """
    members = (banded.join(groups, F.col("digest") == F.col("id"), "left")
               .select("band", "digest", "bytes", F.coalesce("component", "digest").alias("component")))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("bytes") / BLOCK_BYTES))
    unsettled = (members.groupBy("band")
                 .agg(F.min("component").alias("low"), F.max("component").alias("high"), blocks.alias("blocks"))
                 .filter("low < high").select("band", "blocks"))
    ours = (members.join(unsettled, "band").join(about, "digest")
            .groupBy("band", F.pmod(F.xxhash64("digest"), "blocks").alias("block"))
            .agg(F.collect_list(F.struct("component", *about.columns)).alias("ours")))
    theirs = ours.select("band", F.col("block").alias("other"), F.col("ours").alias("theirs"))
    return ours.join(theirs, "band").filter("block <= other").select("band", "ours", "theirs")


def _split_bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes and counts of each text's runs."""
    rows, hashes, counts = _bags(texts)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [(hashes[i:j], counts[i:j]) for i, j in zip(bounds, bounds[1:])]


def _similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags that are not empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return shared / (a[1].sum() + b[1].sum() - shared)


def _similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar. Only texts that occur in a pair are moved."""
    ours = join_counted(texts, pairs, F.col("digest") == F.col("a")).select("a", "b", "text")
    others = pairs.select("b").distinct()
    theirs = (join_counted(texts, others, F.col("digest") == F.col("b"), "left_semi")
              .select(F.col("digest").alias("b"), F.col("text").alias("text_b")))
    return (ours.join(theirs, "b")
            .filter(F.arrow_udf(similarity, "double")("text", "text_b") >= threshold).select("a", "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``(key, digest, group, kept)`` for every row of ``docs``.

    Documents belong to one group if links of similarity ``threshold`` or more
    lead from one to the other; ``group`` is the smallest key in it, and
    ``kept`` marks the row with that key (of repeated rows, all). ``digest`` is
    a hash of the text. Equal texts are compared once. Null and empty texts, and
    texts without words, are alike only if equal, null counting as empty. Null
    keys are larger than others. Other columns are ignored.

    Texts that share a band are first compared with the first text of each of
    their buckets, which settles most groups. Then, in blocks, all pairs between
    different groups are compared whose signatures leave a similarity of
    ``threshold`` possible.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    sketches = (rows.select("digest", F.octet_length("text").alias("bytes"),
                            F.arrow_udf(_sketches, "bands array<long>, marks binary")("text").alias("sketch"))
                .dropDuplicates(["digest"]).select("digest", "bytes", "sketch.*").checkpoint())
    banded = sketches.select("digest", "bytes", F.explode("bands").alias("band"))
    # Near copies share many buckets. Of buckets that hold the same texts, one is enough.
    same = [F.bit_xor(F.xxhash64("digest", F.lit(seed))).alias(f"same{seed}") for seed in (0, 1)]
    shared = (banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("first"), *same)
              .filter("n > 1").groupBy("n", "same0", "same1")
              .agg(F.min(F.struct("band", "first")).alias("one")).select("one.*").checkpoint())
    banded = join_counted(banded, shared, "band").checkpoint()
    ours = banded.select("digest").distinct().checkpoint()
    texts = (join_counted(rows, ours, "digest", "left_semi")
             .groupBy("digest").agg(F.first("text").alias("text")).checkpoint())
    marks = join_counted(sketches.select("digest", "marks"), ours, "digest", "left_semi")

    pairs = banded.filter("digest <> first").select(F.col("digest").alias("a"), F.col("first").alias("b")).distinct()
    groups = components(_similar_pairs(pairs.checkpoint(), texts, threshold)).checkpoint()
    about = marks.join(texts, "digest").join(banded.groupBy("digest").agg(F.collect_set("band").alias("bands")), "digest")
    links = (_block_pairs(banded, about, groups)
             .mapInArrow(_linked(threshold - DOUBT, threshold), "a long, b long"))
    groups = components(links.unionByName(groups.toDF("a", "b"))).checkpoint()

    found = (rows.select("key", "digest").join(groups, F.col("digest") == F.col("id"), "left")
             .select("key", "digest", F.coalesce("component", "digest").alias("component")).checkpoint())
    least = found.groupBy("component").agg(
        F.min(F.struct(F.col("key").isNull().alias("last"), "key", "digest")).alias("least"))
    return found.join(least, "component").select(
        F.col("key").alias(key), "digest", F.col("least.key").alias("group"),
        (F.col("key").eqNullSafe(F.col("least.key")) & (F.col("digest") == F.col("least.digest"))).alias("kept"))
