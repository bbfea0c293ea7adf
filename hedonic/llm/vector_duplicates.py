"""Near-duplicate vectors by random projections.

In each pass a vector falls into a bucket by the signs of its products with
random directions, and all vectors in a bucket are compared, however many they
are. A pair may be torn apart in one pass, but hardly in all of them: the number
of passes follows from the number of signs and the share of pairs at the
threshold that may be missed. Large buckets are compared in blocks, by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.components import components, local_roots
from hedonic.session import checkpoint_root

FEW = 32  # vectors in a bucket if they are spread evenly
MISSED = 1e-4
BLOCK = 256
TILE = 16  # blocks that a task compares with as many others
_BUCKET = ("turn", "size", "bucket")


def signs_and_passes(n: int, threshold: float, missed: float = MISSED) -> tuple[int, int]:
    """Signs that name a bucket, and passes after which a pair at the threshold is missed with probability ``missed``.

    A pair at angle t agrees in one sign with probability 1 - t / pi, whatever
    the other vectors are like.
    """
    signs = min(max(0, round(math.log2(max(n, 1) / FEW))), 62)
    met = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, 1 if met == 1 else math.ceil(math.log(missed) / math.log1p(-met))


def _unit(rows: np.ndarray) -> np.ndarray:
    """The rows with length 1, in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of huge numbers stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows."""
    return _unit(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))


def _keyed(signs: int, passes: int):
    """Repeat each vector for every pass with its bucket in that pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                rows = _matrix(part["vector"])
                for turn in range(passes):
                    planes = np.random.default_rng([turn, size]).standard_normal((size, signs))
                    bucket = (rows @ planes > 0) @ (1 << np.arange(signs, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), turn, np.int32)), part["size"], pa.array(bucket.astype(np.int64)),
                         part["id"], part["vector"]], [*_BUCKET, "id", "vector"])
    return run


def _joined(near: np.ndarray, ids: np.ndarray, shift: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """As many links as hold together what is near; columns of ``near`` stand for ids from ``shift`` on."""
    a, b = np.nonzero(near)
    root = local_roots(len(ids), a, b + shift)
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return ids[linked], ids[root[linked]]


def _within_blocks(threshold: float):
    """Compare sorted rows with those of their bucket in the same block.

    Returns links and, of buckets that may have more than one block, the blocks.
    """
    kinds = {"turn": pa.int32(), "size": pa.int32(), "bucket": pa.int64(), "a": pa.list_(pa.int64()),
             "b": pa.list_(pa.int64()), "ids": pa.list_(pa.int64()), "vectors": pa.list_(pa.float32())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            keys = [batch[c].to_numpy() for c in _BUCKET]
            ids, vectors = batch["id"].to_numpy(), batch["vector"]
            changes = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            bounds = [0, *changes.tolist(), len(ids)]
            links, blocks = [(ids[:0], ids[:0])], []
            for start, end in zip(bounds, bounds[1:]):
                whole = 0 < start and end < len(ids) and end - start <= BLOCK
                for at in range(start, end, BLOCK):
                    own = slice(at, min(at + BLOCK, end))
                    if own.stop - at > 1:
                        rows = _matrix(vectors[own])
                        near = np.triu(rows @ rows.T >= threshold, 1)
                        if near.any():
                            links.append(_joined(near, ids[own]))
                    if not whole:
                        blocks.append((*(k[at] for k in keys), None, None, ids[own],
                                       vectors[own].flatten().to_numpy(zero_copy_only=False)))
            a, b = (np.concatenate(side) for side in zip(*links))
            rows = [(None, None, None, a, b, None, None), *blocks]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())], list(kinds))
    return run


def _between_blocks(threshold: float):
    """Compare the vectors of two blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = [batch[c][i].values.to_numpy() for c in ("ids", "other_ids")]
                ours, theirs = (_unit(batch[c][i].values.to_numpy().reshape(len(own), -1))
                                for c, own in zip(("vectors", "other_vectors"), ids))
                a, b = _joined(ours @ theirs.T >= threshold, np.concatenate(ids), len(ours))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _block_pairs(blocks: DataFrame, groups: DataFrame) -> DataFrame:
    """Each two blocks of a bucket, unless all their vectors are in one group already.

    The pairs of a large bucket are dealt out in tiles, so that no task has them all.
    """
    blocks = blocks.withColumn("block", F.col("ids")[0])
    own = (blocks.select(*_BUCKET, "block", F.explode("ids").alias("id")).join(groups, "id", "left")
           .withColumn("component", F.coalesce("component", "id"))
           .groupBy(*_BUCKET, "block").agg(F.min("component").alias("low"), F.max("component").alias("high")))
    unsettled = (own.groupBy(*_BUCKET).agg(F.min("low").alias("least"), F.max("high").alias("most"),
                                           F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))
                 .filter("least < most").select(*_BUCKET, "parts"))
    dealt = (blocks.join(own.join(unsettled, [*_BUCKET]), [*_BUCKET, "block"])
             .withColumn("part", F.pmod(F.xxhash64("block"), "parts")))
    ours = dealt.select(*_BUCKET, F.col("part").alias("row"), F.explode(F.expr("sequence(part, parts - 1)")).alias("column"),
                        "block", "low", "high", "ids", "vectors")
    theirs = dealt.select(*_BUCKET, F.explode(F.expr("sequence(0L, part)")).alias("row"), F.col("part").alias("column"),
                          *(F.col(c).alias(f"other_{c}") for c in ("block", "low", "high", "ids", "vectors")))
    return (ours.join(theirs, [*_BUCKET, "row", "column"])
            .filter("(row < column or block < other_block) and least(low, other_low) < greatest(high, other_high)")
            .select("ids", "vectors", "other_ids", "other_vectors"))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links_in_components(members: DataFrame, threshold: float) -> DataFrame:
    """``(id, n_links)`` from ``(id, component, copies, vector)``: all links within components.

    If two vectors' angles to the middle of their component add up to less than
    the threshold's angle, they are linked, which settles compact components
    without comparing their members. Vectors that this leaves open are compared
    with their whole component, in blocks.
    """
    unit = F.arrow_udf(lambda v: pa.array([x / np.linalg.norm(x) for x in
                                           (np.array(y, np.float64) / max(np.abs(y)) for y in v.to_pylist())],
                                          pa.list_(pa.float64())), "array<double>")
    members = members.withColumn("vector", unit("vector"))
    middle = members.groupBy("component").agg(
        vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("middle"),
        F.sum("copies").alias("total"), F.count(F.lit(1)).alias("distinct"))

    def angle(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([math.acos(min(1.0, float(np.dot(x, y) / (np.linalg.norm(y) or 1))))
                         for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())

    members = (members.join(middle, "component")
               .withColumn("angle", F.arrow_udf(angle, "double")("vector", "middle")).drop("middle")
               .checkpoint())
    widest = members.groupBy("component").agg(F.max("angle").alias("widest"))
    members = members.join(widest, "component").withColumn(
        "settled", F.col("angle") + F.col("widest") <= math.acos(threshold) - 1e-7)
    settled = members.filter("settled").select("id", (F.col("total") - 1).alias("n_links"))

    def blocks(rows: DataFrame, prefix: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.ceil(F.col("distinct") / BLOCK))
        return rows.groupBy("component", block.alias(f"{prefix}_block")).agg(
            F.collect_list(F.struct("id", "copies", "vector")).alias(prefix))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ours, theirs = batch["open"][i].values, batch["all"][i].values
                near = _matrix(ours.field("vector")) @ _matrix(theirs.field("vector")).T >= threshold
                np.logical_or(near, ours.field("id").to_numpy()[:, None] == theirs.field("id").to_numpy(),
                              out=near)
                yield pa.RecordBatch.from_arrays(
                    [ours.field("id"), pa.array(near @ theirs.field("copies").to_numpy())], ["id", "n"])

    left = members.filter("not settled")
    with_left = members.join(left.select("component").distinct(), "component", "left_semi")
    compared = (blocks(left, "open").join(blocks(with_left, "all"), "component").select("open", "all")
                .mapInArrow(count, "id long, n long")
                .groupBy("id").agg((F.sum("n") - 1).alias("n_links")))
    return settled.unionByName(compared)


def vector_duplicates(vectors: DataFrame, key: str = "id", vector: str = "vector",
                      threshold: float = 0.95, missed: float = MISSED) -> DataFrame:
    """``(key, n_links, component)`` for every row of ``vectors``.

    Two rows are linked if the cosine of their vectors is at least
    ``threshold``; ``n_links`` counts a row's links and ``component`` is the
    smallest key reachable by links, its own included. Null, empty and zero
    vectors and those with null or non-finite numbers link with nothing, nor do
    vectors of different lengths; rows with equal vectors are linked and are
    compared once. Other columns are ignored. An empty table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    usable = rows.filter("id is not null").filter(_usable(F.col("vector")))
    distinct = (usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                .withColumn("size", F.size("vector")).checkpoint())
    compared = (distinct.select("id", "size", "vector")
                .mapInArrow(_keyed(*signs_and_passes(distinct.count(), threshold, missed)),
                            "turn int, size int, bucket long, id long, vector array<float>")
                .repartitionByRange(*_BUCKET, "id").sortWithinPartitions(*_BUCKET, "id")
                .mapInArrow(_within_blocks(threshold), "turn int, size int, bucket long, a array<long>, b array<long>, "
                                                       "ids array<long>, vectors array<float>").checkpoint())
    links = compared.select(F.explode(F.arrays_zip("a", "b")).alias("link")).select("link.*")
    groups = components(links).checkpoint()
    between = (_block_pairs(compared.filter("ids is not null").drop("a", "b"), groups)
               .mapInArrow(_between_blocks(threshold), "a long, b long"))
    groups = components(between.unionByName(groups.toDF("a", "b"))).checkpoint()
    members = distinct.join(groups, "id").select("id", "component", "copies", "vector")
    counted = _links_in_components(members, threshold)
    found = (distinct.join(groups, "id", "left").join(counted, "id", "left")
             .select("vector", F.coalesce("component", "id").alias("component"),
                     F.coalesce("n_links", F.col("copies") - 1).alias("n_links")))
    usable_row = F.when(F.col("id").isNotNull() & _usable(F.col("vector")), F.col("vector"))
    return (rows.select("id", usable_row.alias("vector")).join(found, "vector", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component")))
