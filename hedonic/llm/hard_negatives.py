"""Hard negatives: rows of other labels that score nearly as high as an anchor's own kind.

Rows are dealt into buckets by length. Within a bucket, a score needs a cosine, and a cosine
bounds every coordinate of a row's direction. Each bucket has its rows sorted by
each coordinate, so the feasible ranges of an anchor's largest coordinates are
looked up, and only rows within all of them are multiplied with the anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.whole_vectors import (NONE, QUERIES, ROWS, best, block_of, matrix, products, ranked,
                                       whole_vectors)
from hedonic.session import checkpoint_root

BUCKETS = 256  # lengths are told apart this finely at most
FOCUS = 4  # coordinates looked up for each anchor
_POSITIVE = "anchor_id long, id long, score long"
_NEGATIVE = "anchor_id long, positive_id long, positive_score long, id long, score long"


class Bucket:
    """The rows of a block, sorted by each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray):
        norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.longest = norms.max(initial=0)
        self.unit = vectors / np.maximum(norms, 1e-300)[:, None]
        self.sorted_by = cache(self._sorted_by)

    def _sorted_by(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self.unit[:, coordinate])
        return order, self.unit[order, coordinate]

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Rows whose inner product with the anchor can be ``least`` or more, in order, and maybe others."""
        everything = np.arange(len(self.unit))
        norm = np.linalg.norm(anchor.astype(np.float64))
        if least <= 0:
            return everything
        if norm * self.longest * (1 + 1e-9) < least:
            return everything[:0]
        widest = np.arccos(min(least / (norm * self.longest), 1.0)) + 1e-6  # angle to the anchor
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        hits = np.zeros(len(self.unit), np.int8)
        for coordinate in focus.tolist():
            angle = np.arccos(np.clip(anchor[coordinate] / norm, -1, 1))
            low, high = np.cos(min(angle + widest, np.pi)), np.cos(max(angle - widest, 0))
            order, values = self.sorted_by(coordinate)
            hits[order[np.searchsorted(values, low - 1e-9):np.searchsorted(values, high + 1e-9, "right")]] += 1
        return np.flatnonzero(hits == len(focus))


def _positives(k: int):
    """For each anchor, the ``k`` best rows of its label in a block, if they reach its ``least``."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"])
            bucket = Bucket(vectors)
            for own, label, anchor, least in zip(anchors["anchor_id"].to_pylist(), anchors["anchor_label"].to_pylist(),
                                                 matrix(anchors["anchor"]), anchors["least"].to_pylist()):
                near = bucket.feasible(anchor, least)
                near = near[(labels[near] == label) & (ids[near] != own)]
                scores = products(anchor[None], vectors[near])
                near, scores = near[best(scores, k)[0]], scores[best(scores, k)]
                found.append((np.full(len(near), own), ids[near], scores))
        return pa.table(dict(zip(("anchor_id", "id", "score"), map(np.concatenate, zip(*found)))))
    return run


def _negatives(k: int, at_least: int, at_most: int):
    """For each anchor and positive, the ``k`` best rows of other labels in a block within the limits."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"])
            bucket = Bucket(vectors)
            for own, label, anchor, positives in zip(anchors["anchor_id"].to_pylist(), anchors["anchor_label"].to_pylist(),
                                                     matrix(anchors["anchor"]), anchors["positives"].to_pylist()):
                limits = [(-(-at_least * p["score"] // 100), at_most * p["score"] // 100) for p in positives]
                near = bucket.feasible(anchor, min(low for low, _ in limits))
                near = near[labels[near] != label]
                scores = products(anchor[None], vectors[near])
                for p, (low, high) in zip(positives, limits):
                    chosen = best(np.where((scores >= low) & (scores <= high), scores, NONE), k)[0]
                    n = int(chosen.sum())
                    found.append((np.full(n, own), np.full(n, p["id"]), np.full(n, p["score"]), ids[near[chosen]],
                                  scores[0, chosen]))
        names = ("anchor_id", "positive_id", "positive_score", "id", "score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))
    return run


def _meet(anchors: DataFrame, rows: DataFrame, buckets: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Search those buckets whose rows are long enough to reach an anchor's ``least``, block by block."""
    blocks = ["anchor_block", "bucket", "block"]
    asked = (anchors.withColumn("bucket", F.explode("buckets")).join(F.broadcast(buckets), "bucket")
             .filter("least <= 0 or norm * longest * (1 + 1e-9) >= least")
             .withColumn("anchor_block", block_of("anchor_id", F.col("anchor_blocks")))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .drop("norm", "longest", "blocks", "anchor_blocks", "buckets"))
    given = (rows.join(F.broadcast(buckets), "bucket").withColumn("block", block_of("id", F.col("blocks")))
             .withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.col("anchor_blocks") - 1)))
             .select(*blocks, "id", "label", "vector"))
    return asked.groupBy(*blocks).cogroup(given.groupBy(*blocks)).applyInArrow(search, schema)


def _by_length(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of their ``bucket``, longer vectors in later ones."""
    buckets = min(max(rows.count() // ROWS, 1), BUCKETS)
    splits = rows.approxQuantile("norm", [i / buckets for i in range(1, buckets)], 0.1 / buckets) if buckets > 1 else []
    splits = [-float("inf"), 0.0, *sorted({s for s in splits if s > 0}), float("inf")]
    found = Bucketizer(splits=splits, inputCol="norm", outputCol="bucket").transform(rows)
    return found.withColumn("bucket", F.col("bucket").cast("int"))


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "id", vector: str = "vector", label: str = "label",
                   positives: int = 5, negatives: int = 10, at_least: int = 30, at_most: int = 90,
                   scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    An anchor's positives are the ``positives`` other rows of its label with the highest
    scores. For each, the negatives are the ``negatives`` highest scoring rows of other
    labels between ``at_least`` and ``at_most`` percent of the positive's score. A score is the
    exact inner product with the anchor, where every number x of a vector counts as
    floor(``scale`` * x); equal scores go by the smaller id. Where there are fewer rows, all are
    returned, so an anchor without a positive, or with none that scores 0 or more, has no row.

    Rows with a null key, label or vector, or with a null or non-finite number in it, take no
    part; of rows that share a key one counts; shorter vectors are filled up with zeros. An
    empty table gives an empty result. Scores beyond 64 bits raise an error.
    """
    checkpoint_root(rows.sparkSession)
    known = rows.filter(F.col(label).isNotNull())
    found = _by_length(whole_vectors(known, key, vector, scale, label=F.col(label),
                                     anchor=F.coalesce(is_anchor, F.lit(False)))).checkpoint()
    asked = found.filter("anchor").select(F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"),
                                          F.col("vector").alias("anchor"), "norm")
    anchor_blocks = -(-asked.count() // QUERIES)
    buckets = (found.groupBy("bucket").agg(F.max("norm").alias("longest"),  # a bounded number of rows
                                           F.ceil(F.count(F.lit(1)) / ROWS).cast("int").alias("blocks"))
               .withColumn("anchor_blocks", F.lit(max(anchor_blocks, 1))).checkpoint())
    names = sorted(r["bucket"] for r in buckets.select("bucket").collect())

    def over(anchors: DataFrame, some: list[int]) -> DataFrame:
        return anchors.withColumn("buckets", F.lit(some).cast("array<int>"))
    # The longest rows first: they give each anchor scores to beat in the other buckets.
    first = ranked(_meet(over(asked.withColumn("least", F.lit(NONE)), names[-1:]), found, buckets,
                         _positives(positives), _POSITIVE), positives, "anchor_id").checkpoint()
    reached = first.groupBy("anchor_id").agg(F.when(F.count(F.lit(1)) == positives, F.min("score")).alias("least"))
    rest = asked.join(reached, "anchor_id", "left").withColumn("least", F.coalesce("least", F.lit(NONE)))
    others = _meet(over(rest, names[:-1]), found, buckets, _positives(positives), _POSITIVE)
    chosen = (ranked(first.select("anchor_id", "id", "score").unionByName(others), positives, "anchor_id")
              .filter("score >= 0").groupBy("anchor_id")
              .agg(F.collect_list(F.struct("id", "score")).alias("positives"),  # a fixed number for each anchor
                   (F.min("score") * (at_least / 100)).alias("least")))
    pairs = _meet(over(asked.join(chosen, "anchor_id"), names), found, buckets,
                  _negatives(negatives, at_least, at_most), _NEGATIVE)
    return ranked(pairs, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
