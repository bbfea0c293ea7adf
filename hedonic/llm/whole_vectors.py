"""Vectors of whole numbers, whose inner products are exact.

Searches deal rows out in blocks. A block of queries and a block of rows meet in one
task, so its memory is bounded however many rows belong together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS = 8192  # rows in a block
QUERIES = 1024  # queries in a block
NONE = np.iinfo(np.int64).min  # below every score


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int, **others: Column) -> DataFrame:
    """``id``, ``vector`` (floor of ``scale`` times each number), ``norm`` and the columns ``others``.

    Leaves out rows whose key or vector is null or whose vector holds a null or non-finite
    number. Of rows that share a key, the one with the smallest vector stays. Shorter
    vectors are filled up with zeros. The result is checkpointed.
    """
    numbers = F.col(vector)
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(numbers, lambda x: F.floor(x.cast("double") * scale))
    found = (rows.filter(F.col(key).isNotNull() & F.coalesce(usable, F.lit(False)))
             .select(F.col(key).cast("long").alias("id"),
                     F.struct(whole.alias("vector"), *(c.alias(n) for n, c in others.items())).alias("row"))
             .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    found = found.withColumn("norm", norm).checkpoint()
    shortest, longest = found.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest == longest:
        return found
    return found.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), longest - F.size("vector"))))


def block_of(key: str, blocks: Column) -> Column:
    """One of the given number of blocks, by a hash of the key, so that equal vectors spread too."""
    return F.pmod(F.xxhash64(key), F.greatest(blocks, F.lit(1))).cast("int")


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    flat = vectors.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``a`` with each of ``b``."""
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (a, b)]
    most = largest[0] * largest[1] * max(a.shape[1], 1)
    if most < 2.0 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    if most < 2.0 ** 63:
        return a @ b.T
    raise OverflowError("inner products of these vectors may not fit 64 bits")


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest scores of each row, of equal ones the first. ``NONE`` is no score."""
    if scores.shape[1] <= k:
        return scores > NONE
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > least, scores == least
    room = k - above.sum(axis=1, keepdims=True)
    return (above | equal & (np.cumsum(equal, axis=1) <= room)) & (scores > NONE)


def ranked(found: DataFrame, k: int, *group: str) -> DataFrame:
    """The ``k`` rows of each group with the highest ``score``, ties by ``id``, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
