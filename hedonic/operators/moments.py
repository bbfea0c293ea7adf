"""Pairwise-complete second moments of many numeric columns in one pass.

Pearson correlation and sample covariance of a pair must use only the rows
where both values are present. For k columns that is k*(k-1)/2 separate
filtered aggregates; as Spark aggregate expressions they make a very wide,
slow plan. Instead each batch of rows gives its moments for every pair in numpy, one
small row per pair and partition, and Spark merges these.

All deviations are taken from the mean of the pair's own rows: first within the
batch, then, when moments are merged, from the mean over all partitions. So no digits are
lost where a pair's rows lie far from zero or from the rest of their columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import clamp_unit, clean_number, col

# Rows, means, sums of squared deviations and of their products.
_MOMENTS = ("n", "ma", "mb", "saa", "sbb", "sab")
_SCHEMA = "pair int, " + ", ".join(f"{m} double" for m in _MOMENTS)


def _batch_moments(x: np.ndarray, pairs: Sequence[tuple[int, int]]) -> np.ndarray:
    """One row of moments for each pair of columns."""
    known = ~np.isnan(x)
    found = np.zeros((len(pairs), len(_MOMENTS)))
    for p, (i, j) in enumerate(pairs):
        both = known[:, i] & known[:, j]
        n = np.count_nonzero(both)
        if n:
            a, b = x[both, i], x[both, j]
            first = a[0], b[0]  # taken off first, so that equal values have no deviation at all
            a, b = a - first[0], b - first[1]
            ma, mb = a.mean(), b.mean()
            a, b = a - ma, b - mb
            found[p] = n, first[0] + ma, first[1] + mb, a @ a, b @ b, a @ b
    return found


def merge_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The moments of two sets of rows taken together."""
    n = a[:, 0] + b[:, 0]
    share = np.divide(b[:, 0], n, out=np.zeros(len(n)), where=n > 0)
    apart = b[:, 1:3] - a[:, 1:3]
    weight = a[:, 0] * share
    return np.column_stack([n, a[:, 1:3] + apart * share[:, None], a[:, 3:] + b[:, 3:] + weight[:, None] * np.column_stack(
        [apart[:, 0] ** 2, apart[:, 1] ** 2, apart[:, 0] * apart[:, 1]])])


def pairwise_moments(df: DataFrame, columns: Sequence[str],
                     pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(column_a, column_b, pairs, covariance, correlation) for each wanted pair.

    ``pairs`` counts rows where both are non-null and not NaN; covariance is
    the sample covariance over them (null under two pairs); correlation is
    Pearson over them, null when either side is constant there or under two
    pairs, and clamped to [-1, 1].
    """
    spark = df.sparkSession
    out_schema = "column_a string, column_b string, pairs bigint, covariance double, correlation double"
    if not pairs:
        return spark.createDataFrame([], out_schema)
    index = {c: i for i, c in enumerate(columns)}
    wanted = [(index[a], index[b]) for a, b in pairs]

    def partition(batches):
        total = np.zeros((len(wanted), len(_MOMENTS)))
        for batch in batches:
            total = merge_moments(total, _batch_moments(batch.to_numpy(dtype=float, na_value=np.nan), wanted))
        some = np.flatnonzero(total[:, 0])
        yield pd.DataFrame(dict(zip(("pair", *_MOMENTS), (some.astype("int32"), *total[some].T))))

    types = {f.name: f.dataType for f in df.schema.fields}
    values = df.select(*[clean_number(col(c), types[c]).alias(f"v{i}") for i, c in enumerate(columns)])
    # One row for each pair and partition, merged for each pair in any order.
    parts = values.mapInPandas(partition, _SCHEMA)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((1, len(_MOMENTS)))
        for row in rows.sort_values(list(_MOMENTS))[list(_MOMENTS)].to_numpy():
            total = merge_moments(total, row[None])
        return pd.DataFrame(total, columns=list(_MOMENTS)).assign(pair=rows["pair"].iloc[0])
    merged = parts.groupBy("pair").applyInPandas(merge, _SCHEMA)
    names = spark.createDataFrame([(p, a, b) for p, (a, b) in enumerate(pairs)],
                                  "pair int, column_a string, column_b string")
    n = F.col("n")
    corr = F.when((n >= 2) & (F.col("saa") > 0) & (F.col("sbb") > 0),
                  F.col("sab") / F.sqrt("saa") / F.sqrt("sbb"))
    # One row per wanted pair on both sides: bounded by the schema.
    return (names.join(F.broadcast(merged), "pair", "left")
            .select("column_a", "column_b",
                    F.coalesce(n, F.lit(0.0)).cast("bigint").alias("pairs"),
                    F.when(n >= 2, F.col("sab") / (n - 1)).alias("covariance"),
                    clamp_unit(corr).alias("correlation")))
