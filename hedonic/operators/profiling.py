"""Column profiles and missing-value audits in long form.

A table is first unpivoted into cells, one row per (column, value), with the
value held in a typed struct (text, integer or fractional part). Every
per-column measure is then a plain ``groupBy(column_name)`` aggregate: the
generated code stays the same size however wide the table is, the map side
pre-aggregates each partition to one row per column, and the shuffle is
tiny. Exact distinct counts first reduce cells to distinct values, from
which all other measures follow, so a full profile is a single scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.columns import (
    clean_number, col, is_fractional, is_integral, is_numeric, is_string, text_nan, trimmed)
from hedonic.session import checkpoint_root
from hedonic.sources.tables import type_name

MISSING_TOKENS = ("None", "NULL", "NA")


def columns_frame(df: DataFrame) -> DataFrame:
    """(column_name, position, data_type) for the schema: one row per column."""
    rows = [(f.name, i + 1, type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, position int, data_type string")


def cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot to (column_name, cell) with cell = struct(is_null, s, l, d).

    ``s`` holds text values, ``l`` integral values and ``d`` fractional
    values; the other two are null. Keeping the parts apart keeps every
    comparison exact in its own type.
    """
    names = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    vals = []
    for name in names:
        dt = types[name]
        c = col(name)
        s = c if is_string(dt) else F.lit(None).cast("string")
        l = c.cast("bigint") if is_integral(dt) else F.lit(None).cast("bigint")
        d = c.cast("double") if is_fractional(dt) else F.lit(None).cast("double")
        vals.append(F.struct(c.isNull().alias("is_null"), s.alias("s"), l.alias("l"),
                             d.alias("d")).alias(name))
    return df.unpivot([], vals, "column_name", "cell")


def _cell_nan(text: bool) -> Column:
    nan = F.coalesce(F.isnan(F.col("cell.d")), F.lit(False))
    if text:
        nan = nan | F.coalesce(text_nan(F.col("cell.s")), F.lit(False))
    return nan


# Per-cell tests over ``cells`` rows, for long-form aggregates.
def is_null_cell() -> Column:
    return F.col("cell.is_null")


def is_empty_cell() -> Column:
    return F.coalesce(F.col("cell.s") == F.lit(""), F.lit(False))


def is_nan_cell(read_text: bool = True) -> Column:
    return _cell_nan(read_text)


def has_token_cell(token: str) -> Column:
    return F.coalesce(F.col("cell.s").contains(token), F.lit(False))


# Per-column tests: f(column_name, dtype) -> boolean Column, for wide aggregates.
def null_test(name: str, dtype: T.DataType) -> Column:
    return col(name).isNull()


def empty_test(name: str, dtype: T.DataType) -> Column:
    return col(name) == F.lit("") if is_string(dtype) else F.lit(False)


def nan_test(read_text: bool = True):
    """NaN in fractional columns; with ``read_text`` also text reading as NaN."""
    def test(name: str, dtype: T.DataType) -> Column:
        if is_fractional(dtype):
            return F.isnan(col(name))
        if is_string(dtype) and read_text:
            return text_nan(col(name))
        return F.lit(False)
    return test


def token_test(token: str):
    """Text containing ``token``; numbers never contain one in their decimal text."""
    def test(name: str, dtype: T.DataType) -> Column:
        return col(name).contains(token) if is_string(dtype) else F.lit(False)
    return test


def any_row(name: str, dtype: T.DataType) -> Column:
    return F.lit(True)


def measure_columns(df: DataFrame, measures: Mapping[str, Callable]) -> DataFrame:
    """One row per column of ``df`` with each measure, a count of values
    passing a per-column test, all from one scan.

    The counts form a single aggregate with one slot per column and measure:
    each row updates fixed slots in generated code, each partition sends one
    row to the final aggregate, and the one-row result is then turned into
    one row per column.
    """
    fields = df.schema.fields
    aggs = [F.count_if(fn(f.name, f.dataType)).alias(f"c{i}_{m}")
            for i, f in enumerate(fields) for m, fn in measures.items()]
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "column_name string, position int, data_type string, "
                + ", ".join(f"{m} bigint" for m in measures))
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(type_name(f.dataType)).alias("data_type"),
                        *[F.col(f"c{i}_{m}").cast("bigint").alias(m) for m in measures])
               for i, f in enumerate(fields)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def audit_tables(tables: Mapping[str, DataFrame], measure: str, test: Callable) -> DataFrame:
    """One measure for every column of several tables, one scan per table."""
    parts = [measure_columns(df, {measure: test})
             .select(F.lit(name).alias("table_name"), "column_name", measure)
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_null_tokens(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """(column, token, hits) for every column and token, in one scan.

    Text is tested as a case-sensitive substring; numbers never contain a
    token in their decimal text and count 0.
    """
    tokens = list(tokens)
    wide = measure_columns(df, {f"t{j}": token_test(t) for j, t in enumerate(tokens)})
    structs = [F.struct(F.lit(t).alias("token"), F.col(f"t{j}").alias("hits"))
               for j, t in enumerate(tokens)]
    return (wide.select("column_name", F.explode(F.array(*structs)).alias("r"))
            .select("column_name", "r.token", "r.hits"))


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).alias("column_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_cells(df: DataFrame) -> DataFrame:
    """(column_name, cell, n): every distinct value of every column with its count.

    Exact: text compares as stored, integers as integers, and NaN is one
    value. The map side collapses repeats within each partition.
    """
    return cells(df).groupBy("column_name", "cell").agg(F.count(F.lit(1)).alias("n"))


def profile_columns(df: DataFrame) -> DataFrame:
    """The missing-value and cardinality profile of every column, in one scan.

    Per column: type, rows, SQL nulls, NaN (fractional columns), empty text,
    the three missing-value tokens as substrings, and exact distinct non-null
    values. All measures are sums over the distinct-value table.
    """
    dc = distinct_cells(df)
    n = F.col("n")
    agg = dc.groupBy("column_name").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(is_null_cell(), n).otherwise(0)).alias("nulls"),
        F.sum(F.when(is_nan_cell(read_text=False), n).otherwise(0)).alias("nans"),
        F.sum(F.when(is_empty_cell(), n).otherwise(0)).alias("empty"),
        F.sum(F.when(has_token_cell("NA"), n).otherwise(0)).alias("na_token"),
        F.sum(F.when(has_token_cell("None"), n).otherwise(0)).alias("none_token"),
        F.sum(F.when(has_token_cell("NULL"), n).otherwise(0)).alias("null_token"),
        F.count_if(~is_null_cell()).alias("distinct_values"))
    measures = ["nulls", "nans", "empty", "na_token", "none_token", "null_token",
                "distinct_values"]
    # One row per column: bounded by the schema. Every column has a cell in
    # every row, so a column without cells means an empty table.
    return (columns_frame(df).join(F.broadcast(agg), "column_name", "left")
            .select("column_name", "data_type",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures]))


def numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value double) for every non-null, non-NaN numeric value."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value double")
    return (df.unpivot([], [clean_number(col(c), types[c]).alias(c) for c in columns],
                       "column_name", "value")
            .filter(F.col("value").isNotNull()))


def _magnitude(v: Column) -> Column:
    """A number that grows with ``v`` and tells all orders of magnitude apart evenly."""
    size = F.least(F.log(F.abs(v)) + 800, F.lit(1600.0))  # the smallest double has logarithm -745
    return F.when(v > 0, size).when(v < 0, -size).otherwise(0.0)


def _itself(v: Column) -> Column:
    return v


def exact_quantiles(df: DataFrame, columns: Sequence[str],
                    probs: Sequence[float] = (0.25, 0.5, 0.75),
                    buckets: int = 4096) -> DataFrame:
    """Exact quantiles with linear interpolation, without sorting a column.

    For probability q over n values the result is the value at 0-based rank
    q * (n - 1), interpolated between its neighbours. Values are first
    reduced to (column, value, multiplicity). The range that holds a wanted rank is cut
    into buckets again and again, first by magnitude and then evenly, until one value is
    left. Each step only counts per bucket and goes on between the smallest and largest
    value in the bucket found, so crowded values cost a few more steps, but no task more
    work. Returns (column_name, q, value).
    """
    spark = df.sparkSession
    schema = "column_name string, q double, value double"
    if not columns:
        return spark.createDataFrame([], schema)
    checkpoint_root(spark)
    counts = (numeric_values(df, columns)
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
              .checkpoint())
    # One row per column; what the loop keeps is bounded by columns and probabilities.
    bounds = {r["column_name"]: r for r in counts.groupBy("column_name").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.sum("n").alias("total")).collect()}
    places = {(c, q): q * (r["total"] - 1) for c, r in bounds.items() for q in probs}
    ranges = {(c, rank): (bounds[c]["lo"], bounds[c]["hi"], 0)
              for (c, _), at in places.items() for rank in (math.floor(at), math.ceil(at))}
    scale = _magnitude
    while any(lo != hi for lo, hi, _ in ranges.values()):
        ranks: dict[tuple, list[int]] = {}
        for (c, rank), (lo, hi, below) in ranges.items():
            if lo != hi:
                ranks.setdefault((c, lo, hi, below), []).append(rank)
        wanted = spark.createDataFrame([(*r, ranks[r]) for r in ranks],
                                       "column_name string, lo double, hi double, below long, ranks array<long>")
        share = (scale(F.col("value")) - scale(F.col("lo"))) / (scale(F.col("hi")) - scale(F.col("lo")))
        # Values of one magnitude and sign may be left where the scale no longer parts them.
        bucket = F.when(scale(F.col("hi")) > scale(F.col("lo")), F.least(F.floor(share * buckets), F.lit(buckets - 1)))
        per_bucket = (counts.join(F.broadcast(wanted), "column_name").filter("value between lo and hi")
                      .groupBy("column_name", "lo", "hi", "below", "ranks", F.coalesce(bucket, F.lit(0)).alias("bucket"))
                      .agg(F.sum("n").alias("n"), F.min("value").alias("least"), F.max("value").alias("most")))
        in_order = Window.partitionBy("column_name", "lo", "hi").orderBy("bucket")
        found = (per_bucket.withColumn("start", F.col("below") + F.sum("n").over(in_order) - F.col("n"))
                 .withColumn("rank", F.explode("ranks")).filter("rank >= start and rank < start + n")
                 .select("column_name", "rank", "least", "most", "start").collect())
        ranges |= {(r["column_name"], r["rank"]): (r["least"], r["most"], r["start"]) for r in found}
        scale = _itself
    rows = []
    for (c, q), at in places.items():
        low, high = (ranges[c, rank][0] for rank in (math.floor(at), math.ceil(at)))
        rows.append((c, float(q), low if low == high else low + (at - math.floor(at)) * (high - low)))
    return spark.createDataFrame(rows, schema)


def numeric_stats(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """(column_name, count, mean, stddev, min, max) over values neither null
    nor NaN, as one wide aggregate turned into one row per column.

    Running moments lose digits when a column's mean is far larger than its
    spread (11-digit keys, say). Such columns get their deviation again in a
    second pass about the mean of the first, which only reads them.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    schema = "column_name string, count bigint, mean double, stddev double, min double, max double"
    if not numeric:
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(numeric):
        v = clean_number(col(c), types[c])
        aggs += [F.count(v).alias(f"c{i}_count"), F.avg(v).alias(f"c{i}_mean"),
                 F.stddev_samp(v).alias(f"c{i}_stddev"), F.min(v).alias(f"c{i}_min"),
                 F.max(v).alias(f"c{i}_max")]
    # One row holding every column's statistics: bounded by the schema.
    one = df.agg(*aggs).first()
    stats = {c: [one[f"c{i}_{m}"] for m in ("count", "mean", "stddev", "min", "max")]
             for i, c in enumerate(numeric)}
    wide = [c for c, (n, mean, sd, _, _) in stats.items()
            if n and n > 1 and sd is not None and mean is not None and abs(mean) > _FAR * sd]
    if wide:
        again = df.agg(*[F.stddev_samp(clean_number(col(c), types[c]) - F.lit(stats[c][1]))
                         .alias(f"c{i}") for i, c in enumerate(wide)]).first()
        for i, c in enumerate(wide):
            stats[c][2] = again[f"c{i}"]
    rows = [(c, *vals) for c, vals in stats.items()]
    return df.sparkSession.createDataFrame(rows, schema)


# A mean this many deviations from zero makes running moments lose digits.
_FAR = 1e4


def text_extremes(df: DataFrame, text: Sequence[str]) -> DataFrame:
    """(column_name, count, min_text, max_text) of text columns, by code point."""
    if not text:
        return df.sparkSession.createDataFrame(
            [], "column_name string, count bigint, min_text string, max_text string")
    aggs = []
    for i, c in enumerate(text):
        aggs += [F.count(col(c)).alias(f"c{i}_count"), F.min(col(c)).alias(f"c{i}_min"),
                 F.max(col(c)).alias(f"c{i}_max")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}_count").alias("count"),
                        F.col(f"c{i}_min").alias("min_text"), F.col(f"c{i}_max").alias("max_text"))
               for i, c in enumerate(text)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def summary_stats(df: DataFrame) -> DataFrame:
    """Typed summary of every column: count, mean, sample deviation, min,
    exact quartiles and max for numbers; smallest and largest text for text.
    Counts skip null and NaN."""
    fields = df.schema.fields
    numeric = [f.name for f in fields if is_numeric(f.dataType)]
    text = [f.name for f in fields if is_string(f.dataType)]
    stats = numeric_stats(df, numeric)
    text_stats = text_extremes(df, text)
    quart = (exact_quantiles(df, numeric)
             .groupBy("column_name").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("value"))
             .toDF("column_name", "p25", "p50", "p75"))
    # Every side has at most one row per column: bounded by the schema.
    return (columns_frame(df)
            .join(F.broadcast(stats), "column_name", "left")
            .join(F.broadcast(quart), "column_name", "left")
            .join(F.broadcast(text_stats.withColumnRenamed("count", "text_count")),
                  "column_name", "left")
            .select("column_name", "data_type",
                    F.coalesce("count", "text_count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "stddev", "min", "p25", "p50", "p75", "max", "min_text", "max_text"))


# Text that reads as a number: optional sign, digits, and perhaps a point and more digits.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def delivered_summary(df: DataFrame) -> DataFrame:
    """Summary of every column of a raw delivery, in which numbers may arrive as text.

    ``count`` is the number of values neither null nor NaN, ``numbers`` how many of these are
    numbers or read as one; mean, sample deviation, extremes and exact quartiles are
    taken over the numbers. Text columns also give their smallest and largest text.
    """
    names, types = df.columns, {f.name: f.dataType for f in df.schema.fields}
    text = [c for c in names if is_string(types[c])]

    def number(c: str) -> Column:
        if is_string(types[c]):
            return F.when(trimmed(col(c)).rlike(NUMBER_TEXT), trimmed(col(c)).try_cast("double"))
        return clean_number(col(c), types[c])
    numbers = df.select(*[number(c).alias(c) for c in names])
    quartiles = (exact_quantiles(numbers, names).groupBy("column_name").pivot("q", [0.25, 0.5, 0.75])
                 .agg(F.first("value")).toDF("column_name", "p25", "p50", "p75"))
    # Every side has at most one row per column: bounded by the schema.
    return (columns_frame(df)
            .join(F.broadcast(numeric_stats(numbers, names).withColumnRenamed("count", "numbers")), "column_name")
            .join(F.broadcast(quartiles), "column_name", "left")
            .join(F.broadcast(text_extremes(df, text)), "column_name", "left")
            .select("column_name", "data_type", F.coalesce("count", "numbers").alias("count"), "numbers", "mean",
                    "stddev", "min", "p25", "p50", "p75", "max", "min_text", "max_text"))


def describe_numeric(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column,
    over values neither null nor NaN."""
    numeric = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    stats = numeric_stats(df, numeric)
    names = columns_frame(df).filter(F.col("column_name").isin(numeric))
    return (names.join(F.broadcast(stats), "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "stddev", "min", "max"))


def approx_quantiles(df: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75),
                     rank_error: float = 0.001) -> DataFrame:
    """Approximate quantiles of every numeric column in one pass.

    Uses Spark's quantile sketch with accuracy ten times finer than
    ``rank_error``, so each result's rank lies within ``rank_error * count``
    of the wanted rank. Returns count plus one column per probability.
    """
    accuracy = int(round(10 / rank_error))
    numeric = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    qs = numeric_values(df, numeric).groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("q"))
    names = columns_frame(df).filter(F.col("column_name").isin(numeric))
    return (names.join(F.broadcast(qs), "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    *[F.col("q")[j].alias(f"p{int(round(p * 100))}")
                      for j, p in enumerate(probs)]))


def approx_distinct(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Row count and HyperLogLog++ distinct estimate of every column, one pass."""
    counted = cells(df).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(~is_null_cell(), F.col("cell")), rsd).alias("approx_distinct"))
    return (columns_frame(df).join(F.broadcast(counted), "column_name", "left")
            .select("column_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")))


def column_roles(df: DataFrame, table_name: str, key: str, label: str) -> DataFrame:
    """Each column's modelling role from the table's own types.

    Names match exactly: only the column named ``key`` is the key and only
    the one named ``label`` is the label; other text columns are categorical
    and other numeric columns numeric.
    """
    rows = []
    for i, f in enumerate(df.schema.fields):
        if f.name == key:
            role = "key"
        elif f.name == label:
            role = "label"
        elif is_string(f.dataType):
            role = "categorical"
        elif is_numeric(f.dataType):
            role = "numeric"
        else:
            role = "other"
        rows.append((table_name, f.name, i + 1, type_name(f.dataType), role))
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, role string")
