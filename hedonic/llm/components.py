"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.session import checkpoint_root


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and links (a, b), the smallest node that each is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (columns ``a`` and ``b``, numbers).

    The component is the smallest id that can be reached. Links are replaced
    again and again by links to the smallest neighbour, first for the larger
    and then for the smaller neighbours of each id, until they are stars around
    the smallest ids; that takes a number of steps in the order of the
    logarithm of the largest distance. A node with very many links costs no task
    more than others: minima are formed before the shuffle, and Spark splits
    the joins. Each step is checkpointed to shared storage, since a long chain
    of steps could not be recomputed in useful time after the loss of an
    executor. Null ids link nothing.
    """
    checkpoint_root(links.sparkSession)
    links = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        # To the larger neighbours of an id: the smallest of its neighbours and itself.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = (both.join(least, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        # To the smaller neighbours and the id itself: the smallest neighbour.
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(least, "a").filter("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(least.withColumnRenamed("low", "b")).distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
