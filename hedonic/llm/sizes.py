"""Joins that broadcast one side only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def join_counted(large: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join, sending ``small`` to every task if it has at most ``max_rows`` rows.

    ``small`` must have narrow rows (keys, numbers). Beyond the bound both
    sides are shuffled by key, and Spark splits keys that hold many rows.
    """
    few = small.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).first()["n"] <= max_rows
    return large.join(F.broadcast(small) if few else small.hint("merge"), on, how)
