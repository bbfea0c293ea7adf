"""Exact search for the highest inner products with a cover tree of queries and rows.

Each level of the tree halves the distance within which its centres cover all
vectors. Queries and rows share the tree. No query of a node can score more with a
row of another than their centres and covering radii allow, so whole pairs of nodes are
left out once every query in the one has ``k`` better scores.

The upper levels are laid out on a sample and hold a bounded number of nodes; every
vector is then assigned to its leaf, and the radii cover all of them. Tasks continue the tree
inside the blocks that they compare.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.whole_vectors import (NONE, QUERIES, ROWS, best, block_of, matrix, products, ranked,
                                       whole_vectors)
from hedonic.session import checkpoint_root

SAMPLE = 4096  # vectors that the upper levels are laid out on
LEAVES = 256  # at most; one for each so many rows in smaller tables
LEAF_ROWS = 2048
INNER = 32  # nodes that a task cuts a block into, at most; one for each so many vectors
INNER_ROWS = 64
_FOUND = "query_id long, id long, score long"


class Levels(NamedTuple):
    """Centres of a cover tree; those of a level are the first so many of the next one's."""

    centres: np.ndarray
    sizes: list[int]
    parents: list[np.ndarray]  # for each level but the first, each centre's parent in the level above


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    square = (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres.T
    return np.sqrt(np.maximum(square, 0))


def lay_out(points: np.ndarray, most: int) -> Levels:
    """A cover tree of at most ``most`` leaves: each new centre is the point farthest from all before it."""
    chosen, apart = [0], []
    away = _distances(points, points[:1])[:, 0]
    while len(chosen) < most and away.max() > 0:
        chosen.append(int(away.argmax()))
        apart.append(float(away.max()))
        away = np.minimum(away, _distances(points, points[chosen[-1:]])[:, 0])
    reach = np.array(apart)
    sizes = [1]
    while sizes[-1] < len(chosen):
        covered = reach[sizes[-1] - 1] / 2  # the farthest point left sets the next level's distance
        sizes.append(1 + max(sizes[-1], int((reach > covered).sum())))
    centres = points[chosen]
    parents = [_distances(centres[:size], centres[:above]).argmin(axis=1) for above, size in zip(sizes, sizes[1:])]
    return Levels(centres, sizes, parents)


def highest(a: np.ndarray, a_radius: np.ndarray, b: np.ndarray, b_radius: np.ndarray) -> np.ndarray:
    """No vectors within these distances of the centres ``a`` and ``b`` have a higher inner product."""
    a_norm, b_norm = np.linalg.norm(a, axis=1)[:, None], np.linalg.norm(b, axis=1)
    limit = a @ b.T + a_radius[:, None] * b_norm + (a_norm + a_radius[:, None]) * b_radius
    return limit + 1e-9 * (a_norm + a_radius[:, None]) * (b_norm + b_radius) + 1e-6


def upward(tree: Levels, level: int) -> np.ndarray:
    """The ancestor of each leaf in a level of the tree."""
    nodes = np.arange(tree.sizes[-1])
    for parent in reversed(tree.parents[level:]):
        nodes = parent[nodes]
    return nodes


def node_pairs(tree: Levels, query_level: int, query_radius: np.ndarray, row_radius: np.ndarray,
               worst: np.ndarray) -> np.ndarray:
    """Pairs of a query node and a row leaf that may hold one of the scores looked for.

    Query nodes are those of ``query_level``. Radii are given for leaves, negative for those
    without queries or rows; ``worst`` is the score that some query in a leaf still has to
    beat. Queries and rows are descended together.
    """
    pairs = np.zeros((1, 2), np.int64)
    leaves = tree.centres[:tree.sizes[-1]]
    for level in range(len(tree.sizes)):
        sides = []
        for own, radius in ((min(level, query_level), query_radius), (level, row_radius)):
            nodes, centres = upward(tree, own), tree.centres[:tree.sizes[own]]
            wide = np.full(len(centres), -1.0)
            np.maximum.at(wide, nodes, np.where(radius < 0, -1.0, radius + np.linalg.norm(leaves - centres[nodes], axis=1)))
            sides.append((centres, wide))
        (queries, query_wide), (rows, row_wide) = sides
        need = np.full(len(queries), np.inf)
        np.minimum.at(need, upward(tree, min(level, query_level)), worst)
        if level:
            below = [np.flatnonzero(tree.parents[level - 1] == i) for i in range(tree.sizes[level - 1])]
            pairs = np.concatenate([np.zeros((0, 2), np.int64), *(
                np.stack(np.meshgrid(below[q] if level <= query_level else q, below[r], indexing="ij"), -1).reshape(-1, 2)
                for q, r in pairs)])
        hopeful = highest(queries, np.maximum(query_wide, 0), rows, np.maximum(row_wide, 0)) >= need[:, None]
        hopeful &= (query_wide >= 0)[:, None] & (row_wide >= 0)
        pairs = pairs[hopeful[pairs[:, 0], pairs[:, 1]]]
    return pairs


def _nodes(points: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The members, centres and covering radii of a block's nodes."""
    centres = lay_out(points, min(max(len(points) // INNER_ROWS, 1), INNER)).centres
    away = _distances(points, centres)
    own = away.argmin(axis=1)
    members = [np.flatnonzero(own == i) for i in range(len(centres))]
    used = [i for i, m in enumerate(members) if len(m)]
    return [members[i] for i in used], centres[used], np.array([away[members[i], i].max() for i in used])


def _search(k: int):
    """The ``k`` best rows of a block for each query of another, if they reach the query's ``least``."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                          "score": pa.array([], pa.int64())})
        if not len(queries) or not len(rows):
            return empty
        rows = rows.sort_by("id")
        names, ids = queries["query_id"].to_numpy(), rows["id"].to_numpy()
        asked, given = matrix(queries["query"]), matrix(rows["vector"])
        least = queries["least"].to_numpy().copy()
        ours, ours_at, ours_radius = _nodes(asked.astype(np.float64))
        theirs, theirs_at, theirs_radius = _nodes(given.astype(np.float64))
        limits = highest(ours_at, ours_radius, theirs_at, theirs_radius)
        found = [empty]
        for group, limit in zip(ours, limits):
            top = np.full((len(group), k), NONE)
            hits = []
            for node in np.argsort(-limit):
                if limit[node] < least[group].min():
                    break
                members = theirs[node]
                scores = products(asked[group], given[members])
                scores[(names[group][:, None] == ids[members]) | (scores < least[group][:, None])] = NONE
                query, at = np.nonzero(best(scores, k))
                hits.append((query, members[at], scores[query, at]))
                top = np.partition(np.concatenate([top, scores], axis=1), -k, axis=1)[:, -k:]
                least[group] = np.maximum(least[group], top[:, 0])
            if hits:
                query, at, score = map(np.concatenate, zip(*hits))
                good = score >= least[group][query]
                found.append(pa.table({"query_id": names[group][query[good]], "id": ids[at[good]], "score": score[good]}))
        return pa.concat_tables(found)
    return run


def _meet(queries: DataFrame, rows: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Search the row leaves that ``pairs`` names for each query ``node``, block by block."""
    blocks = ["node", "query_block", "leaf", "block"]
    asked = (queries.join(F.broadcast(pairs), "node")
             .withColumn("query_block", block_of("query_id", F.col("query_blocks")))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*blocks, "query_id", "query", "least"))
    given = (rows.join(F.broadcast(pairs), "leaf").withColumn("block", block_of("id", F.col("blocks")))
             .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
             .select(*blocks, "id", "vector"))
    return asked.groupBy(*blocks).cogroup(given.groupBy(*blocks)).applyInArrow(_search(k), _FOUND)


def highest_products(rows: DataFrame, is_query: Column, key: str = "id", vector: str = "vector", k: int = 10,
                     scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score``: the ``k`` best other rows for each query.

    Every number x of a vector counts as floor(``scale`` * x), and a score is the exact inner
    product. Equal scores go by the smaller id. Queries are rows as well, and no row is
    found for itself; with fewer other rows, all are returned. Rows with a null key or vector,
    or with a null or non-finite number in it, take no part; of rows that share a key one counts;
    shorter vectors are filled up with zeros. An empty table gives an empty result.
    Scores beyond 64 bits raise an error.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    vectors = whole_vectors(rows, key, vector, scale, query=F.coalesce(is_query, F.lit(False)))
    # A bounded sample, the same in every run.
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    leaves = min(max(vectors.count() // LEAF_ROWS, 1), LEAVES)
    tree = lay_out(matrix(sample["vector"]).astype(np.float64), leaves)

    def assign(vectors: pa.Array) -> pa.Array:
        away = _distances(matrix(pa.chunked_array([vectors])).astype(np.float64), tree.centres) if len(vectors) else \
            np.zeros((0, 1))
        return pa.StructArray.from_arrays([pa.array(away.argmin(axis=1).astype(np.int32)), pa.array(away.min(axis=1))],
                                          ["leaf", "away"])
    placed = (vectors.withColumn("at", F.arrow_udf(assign, "struct<leaf: int, away: double>")("vector"))
              .select("id", "vector", "query", "at.*").checkpoint())
    leaves = placed.groupBy("leaf").agg(  # at most one row for each leaf
        F.count(F.lit(1)).alias("n"), F.max("away").alias("radius"), F.count_if("query").alias("queries"),
        F.max(F.when(F.col("query"), F.col("away"))).alias("query_radius")).toPandas().set_index("leaf")
    leaves = leaves.reindex(range(len(tree.centres))).fillna({"n": 0, "queries": 0, "radius": -1.0, "query_radius": -1.0})
    asked = placed.filter("query").select("leaf", F.col("id").alias("query_id"), F.col("vector").alias("query"))

    def pairs(of: np.ndarray, queries: np.ndarray) -> DataFrame:
        counts = [(q, r, -int(-queries[q] // QUERIES), -int(-leaves["n"][r] // ROWS)) for q, r in of.tolist()]
        return spark.createDataFrame(counts, "node int, leaf int, query_blocks int, blocks int")
    # The rows in a query's own leaf give it scores that others have to beat.
    own = np.repeat(np.flatnonzero(leaves["queries"] > 0), 2).reshape(-1, 2)
    near = _meet(asked.withColumnRenamed("leaf", "node").withColumn("least", F.lit(NONE)), placed,
                 pairs(own, leaves["queries"].to_numpy()), k)
    reached = (ranked(near, k, "query_id").groupBy("query_id")
               .agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("least")))
    asked = asked.join(reached, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(NONE))).checkpoint()
    worst = np.full(len(leaves), np.inf)
    for leaf, least in asked.groupBy("leaf").agg(F.min("least")).collect():
        worst[leaf] = least
    # Every row goes to each query node that needs it, so nodes hold a whole block of queries where possible.
    level = max(i for i, size in enumerate(tree.sizes) if size <= max(leaves["queries"].sum() // QUERIES, 1))
    nodes = upward(tree, level)
    hopeful = node_pairs(tree, level, leaves["query_radius"].to_numpy(), leaves["radius"].to_numpy(), worst)
    asked = asked.withColumn("node", F.element_at(F.lit(nodes.tolist()).cast("array<int>"), F.col("leaf") + 1)).drop("leaf")
    found = _meet(asked, placed, pairs(hopeful, np.bincount(nodes, leaves["queries"])), k)
    return ranked(found, k, "query_id").select("query_id", "rank", "id", "score")
