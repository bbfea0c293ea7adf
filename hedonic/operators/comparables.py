"""Nearest-neighbour join: for each row of one table, the rows of another that are closest in one number.

Within a group, a value's neighbours are the distinct values next to it in order. So both
tables are first reduced to distinct values per group, each with the few rows that could
ever be chosen for it; a window numbers them, and an equi-join on these numbers fetches
the neighbours. However many rows a group or value has, they meet in no single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import col


def nearest_rows(rows: DataFrame, others: DataFrame, group: Sequence[str], value: str, order: Sequence[str],
                 k: int) -> DataFrame:
    """``rows`` with ``rank`` (from 1) and ``near``, a struct of ``order`` and ``value`` of another row.

    Each row gets the ``k`` rows of ``others`` with equal ``group`` columns and the smallest
    absolute difference in ``value`` (a whole number), ties by the columns ``order`` and then the value.
    Equal rows of ``others`` count each. Rows with a null in ``group`` or ``value`` match nothing; rows
    without a match are left out.
    """
    key = [*group, value]
    candidate = F.struct(*[col(c) for c in order], col(value).alias("_value"))
    first = Window.partitionBy(*key).orderBy(*order)
    # Of rows with one value, only the first k can be among the nearest to anything.
    points = (others.dropna(subset=key).withColumn("_turn", F.row_number().over(first)).filter(F.col("_turn") <= k)
              .groupBy(*key).agg(F.sort_array(F.collect_list(candidate)).alias("_rows")))
    asked = rows.select(*key).dropna().distinct()
    # One slim row for each distinct value: how many values with candidates lie up to it.
    in_order = Window.partitionBy(*group).orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    places = (points.select(*key, F.lit(1).alias("_point")).unionByName(asked.withColumn("_point", F.lit(0)))
              .groupBy(*key).agg(F.max("_point").alias("_point"), F.min("_point").alias("_asked"))
              .withColumn("_place", F.sum("_point").over(in_order)))
    points = points.join(places.filter("_point = 1").select(*key, "_place"), key).drop(value)
    near = (asked.join(places.select(*key, "_place"), key)
            .withColumn("_place", F.explode(F.sequence(F.col("_place") - (k - 1), F.col("_place") + k)))
            .join(points, [*group, "_place"]).select(*key, F.explode("_rows").alias("near")))
    apart = F.abs(F.col("near._value").cast("long") - col(value))
    closest = Window.partitionBy(*key).orderBy(apart, "near")
    lists = (near.withColumn("rank", F.row_number().over(closest)).filter(F.col("rank") <= k)
             .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("rank", "near"))).alias("_near")))
    found = rows.join(lists, key).withColumn("_near", F.explode("_near")).select(*rows.columns, "_near.*")
    return found.withColumn("near", F.struct(*[F.col(f"near.{c}") for c in order], F.col("near._value").alias(value)))
