"""Searches by inner product against brute force, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.llm import cover_tree, hard_negatives as mining
from hedonic.llm.cover_tree import highest_products, lay_out
from hedonic.llm.hard_negatives import Bucket, hard_negatives

SCHEMA = "id long, vector array<float>, label int, score string, leaf string, query string"


def whole(rows, scale):
    return [(i, label, np.floor(np.array(v, np.float64) * scale).astype(np.int64)) for i, v, label, *_ in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]


def top_by_definition(rows, every, k, scale):
    rows = whole(rows, scale)
    found = set()
    for i, _, v in rows:
        if i % every == 0:
            scores = sorted((-int(v @ w), j) for j, _, w in rows if j != i)[:k]
            found |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)}
    return found


def negatives_by_definition(rows, every, scale):
    rows = [r for r in whole(rows, scale) if r[1] is not None]
    found = set()
    for i, label, v in rows:
        if i % every == 0:
            scores = sorted((-int(v @ w), j, other) for j, other, w in rows if j != i)
            for p, positive, _ in [s for s in scores if s[2] == label][:5]:
                fits = [(j, -s) for s, j, other in scores if other != label and 30 * p >= 100 * s >= 90 * p][:10]
                found |= {(i, positive, rank, j, -p, s) for rank, (j, s) in enumerate(fits, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors, many equal ones, and rows that take no part."""
    rnd = np.random.default_rng(3)
    middle = rnd.standard_normal((8, 12))
    vectors = [middle[i % 8] * rnd.uniform(0.2, 2) + rnd.standard_normal(12) * 0.2 for i in range(500)]
    vectors += [middle[0]] * 200 + [np.zeros(12)] * 20
    found = [(i, v.astype(np.float32).tolist(), int(rnd.integers(0, 4)), "s", "l", "q") for i, v in enumerate(vectors)]
    nothing = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    found += [(1000 + i, v, 1, "s", "l", "q") for i, v in enumerate(nothing)]
    return found + [(None, [1.0] * 12, 1, "s", "l", "q"), (1010, [1.0] * 12, None, "s", "l", "q")]


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks so small that these rows need many."""
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", 60)
    monkeypatch.setattr(cover_tree, "ROWS", 50)
    monkeypatch.setattr(cover_tree, "QUERIES", 20)
    monkeypatch.setattr(mining, "ROWS", 100)
    monkeypatch.setattr(mining, "QUERIES", 30)


def test_highest_products_equal_brute_force(spark, rows, small_blocks):
    found = highest_products(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0, k=7)
    assert {tuple(r) for r in found.collect()} == top_by_definition(rows, 5, 7, 1024)


def test_hard_negatives_equal_brute_force(spark, rows, small_blocks):
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 9 == 0)
    assert {tuple(r) for r in found.collect()} == negatives_by_definition(rows, 9, 256)


def test_few_rows_none_and_other_lengths(spark):
    rows = [(0, [1.0, 2.0], 1, "", "", ""), (1, [3.0], 1, "", "", ""), (2, [1.0, 1.0], 2, "", "", ""),
            (2, [1.0, 1.0], 2, "", "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = highest_products(table, F.col("id") == 0, scale=1).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 3), (0, 2, 2, 3)]
    assert highest_products(table, F.lit(False)).count() == 0
    assert hard_negatives(table, F.col("id") == 0, scale=1, at_most=100).collect()[0][:] == (0, 1, 1, 2, 3, 3)
    for search in (highest_products, hard_negatives):
        assert search(table.limit(0), F.lit(True)).count() == 0
    with pytest.raises(Exception, match="may not fit 64 bits"):
        highest_products(table, F.lit(True), scale=10 ** 12).collect()


def test_tree_levels_cover_and_ranges_are_feasible():
    points = np.random.default_rng(5).standard_normal((300, 6))
    tree = lay_out(points, 64)
    reach = [np.linalg.norm(points[:, None] - tree.centres[:size], axis=2).min(axis=1).max() for size in tree.sizes]
    assert tree.sizes[0] == 1 and tree.sizes[-1] == 64 and reach == sorted(reach, reverse=True)
    # A bucket holds vectors of much the same length.
    vectors = (points / np.linalg.norm(points, axis=1)[:, None] * 1000).astype(np.int64)
    scores = vectors @ vectors[0]
    for least in (0, 100_000, int(scores.max()), 10 ** 7):
        feasible = Bucket(vectors).feasible(vectors[0], least)
        assert set(np.flatnonzero(scores >= least)) <= set(feasible)
    assert len(Bucket(vectors).feasible(vectors[0], int(scores.max() * 0.9))) < 30
