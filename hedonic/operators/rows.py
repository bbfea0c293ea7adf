"""Ordering, positions, samples in long form and schema checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.columns import col
from hedonic.session import checkpoint_root
from hedonic.sources.tables import KEY, type_name

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Globally sort ``df`` and number its rows 1, 2, ... in that order.

    A window without partitioning would pull the whole table into one task.
    Instead the sort is range-partitioned as usual; each row's id encodes its
    partition and its place inside it, the per-partition row counts (one row
    per partition) give every partition's offset, and a broadcast join adds
    it. The sorted, numbered rows are checkpointed so both uses see the same
    partitioning.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    per_part = (ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_offset", F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")))
    # One row per partition of the sorted table: bounded by the partition count.
    return (ordered.withColumn("_pid", pid).withColumn("_local", local)
            .join(F.broadcast(per_part.select("_pid", "_offset")), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset", "_mid"))


def smallest_keys(df: DataFrame, n: int, key: str = KEY) -> DataFrame:
    """The ``n`` smallest distinct keys (a top-k: each partition keeps n)."""
    return df.select(col(key).alias(key)).distinct().orderBy(key).limit(n)


def transpose(df: DataFrame, key: str, columns: Sequence[str], positions: dict[str, int],
              value_type: str = "bigint") -> DataFrame:
    """Long form of the listed columns: one row per (key, column), nulls kept."""
    long = df.unpivot([col(key)], [col(c).cast(value_type).alias(c) for c in columns],
                      "column_name", "value")
    pos = df.sparkSession.createDataFrame(
        [(c, positions[c]) for c in columns], "column_name string, position int")
    # One row per column: bounded by the schema.
    return long.join(F.broadcast(pos), "column_name").select(key, "column_name", "position", "value")


def schema_rows(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, position, actual_type) from a table's schema."""
    rows = [(table_name, f.name, i + 1, type_name(f.dataType))
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, position int, actual_type string")


def compare_schema(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Expected (table, column, expected_type) against actual (table, column, actual_type).

    Status is ok, type_mismatch, missing (only expected) or unexpected (only
    actual); names compare exactly.
    """
    both = expected.join(actual.select("table_name", "column_name", "actual_type"),
                         ["table_name", "column_name"], "full_outer")
    status = (F.when(F.col("expected_type").isNull(), F.lit("unexpected"))
              .when(F.col("actual_type").isNull(), F.lit("missing"))
              .when(F.col("expected_type") == F.col("actual_type"), F.lit("ok"))
              .otherwise(F.lit("type_mismatch")))
    return both.select("table_name", "column_name", "expected_type", "actual_type",
                       status.alias("status"))


class SchemaMismatch(ValueError):
    """Raised when a table does not match the data dictionary."""


def require_valid(report: DataFrame) -> None:
    """Stop the job when any column of the report is not ok."""
    bad = report.filter(F.col("status") != "ok").collect()  # one row for each column at most
    if bad:
        raise SchemaMismatch("; ".join(
            f"{r['table_name']}.{r['column_name']}: {r['status']}" for r in bad))
