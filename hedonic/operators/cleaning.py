"""Type repair, alignment, fills, row filters and de-duplication.

These are the steps that turn raw sales into model-ready training rows and
raw homes into scoring rows. Each is a DataFrame -> DataFrame function, so a
job chains them with ``DataFrame.transform``; none brings data to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.columns import (
    col, is_fractional, is_numeric, is_string, strict_int, trimmed, INTEGER_TEXT)
from hedonic.session import checkpoint_root
from hedonic.sources.tables import KEY, LABEL, TASK_ROWS, ColumnSpec

SENT_HASHES = 2_000_000  # hashes of repeated rows that every task gets at most


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the named columns; names absent from ``df`` are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def cast_text_to_int(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert text columns to int; text that is not a 32-bit integer becomes null.

    A value converts when, after trimming white space, it is an optional
    sign followed by decimal digits that fits in 32 bits. ``NA``, empty text,
    fractions and overflow become null; nothing raises under ANSI mode.
    """
    return df.withColumns({c: strict_int(col(c)) for c in columns})


def align_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Give ``df`` the types of ``target`` for the columns both share.

    Text going to an integer type uses the strict integer reading; any other
    change is a ``try_cast``. Columns not in ``target`` keep their type, and
    column order is unchanged.
    """
    wanted = {f.name: f.dataType for f in target.fields}
    changes = {}
    for field in df.schema.fields:
        to = wanted.get(field.name)
        if to is None or to == field.dataType:
            continue
        c = col(field.name)
        if is_string(field.dataType) and isinstance(to, (T.IntegerType, T.LongType)):
            t = trimmed(c)
            changes[field.name] = F.when(t.rlike(INTEGER_TEXT), t.try_cast(to))
        else:
            changes[field.name] = c.try_cast(to)
    return df.withColumns(changes) if changes else df


def fill_nulls(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace nulls by a constant per column, refusing fills of the wrong type.

    ``na.fill`` silently skips a text fill on a numeric column; here that is
    an error, so a misconfigured fill cannot pass unnoticed.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    present = {c: v for c, v in fills.items() if c in types}
    for c, v in present.items():
        if isinstance(v, str) and not is_string(types[c]):
            raise TypeError(f"text fill {v!r} for non-text column {c}")
        if not isinstance(v, str) and not is_numeric(types[c]):
            raise TypeError(f"numeric fill {v!r} for non-numeric column {c}")
    if not present:
        return df
    return df.withColumns({c: F.coalesce(col(c), F.lit(v).cast(types[c]))
                           for c, v in present.items()})


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows holding null, or NaN in fractional columns, in any listed column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        if c not in types:
            continue
        ok = col(c).isNotNull()
        if is_fractional(types[c]):
            ok = ok & ~F.isnan(col(c))
        cond = cond & ok
    return df.filter(cond)


def dedup_rows(df: DataFrame, task_rows: int = TASK_ROWS, sent_hashes: int = SENT_HASHES) -> DataFrame:
    """Remove exact copies over all columns (null equals null, NaN equals NaN).

    In a large table, rows whose hash no other row has stay in the task that reads them. Only the
    others are moved and compared in full, copies within a task first. If there are more than
    ``sent_hashes`` repeated hashes, all rows are dealt out by hash, about ``task_rows`` to a task.
    """
    total = df.count()
    if total <= task_rows:
        return df.distinct()
    checkpoint_root(df.sparkSession)
    hashed = df.withColumn("_hash", F.xxhash64(*map(col, df.columns)))
    found = hashed.groupBy("_hash").count().filter("count > 1").select("_hash").persist()
    repeated = found.checkpoint()  # goes over its rows twice
    found.unpersist()
    if repeated.count() > sent_hashes:
        return hashed.repartition(-(-total // task_rows), "_hash").distinct().drop("_hash")
    repeated = F.broadcast(repeated)
    copies = hashed.join(repeated, "_hash", "left_semi").distinct()
    return hashed.join(repeated, "_hash", "left_anti").unionByName(copies).drop("_hash")


def clean_training_sales(sales: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Raw sales to training rows.

    Drops the columns the dictionary lists as weak predictors, removes exact
    re-sent copies, applies the configured null fills and drops rows missing
    any required attribute. Corrected re-sends (same Id, other contents) and
    rows with a null price stay; callers that fit a model filter the label.
    """
    return (sales
            .transform(lambda d: drop_columns(d, spec.drop_listed))
            .transform(dedup_rows)
            .transform(lambda d: fill_nulls(d, spec.null_fills))
            .transform(lambda d: drop_incomplete(d, spec.required)))


def align_scoring_schema(homes: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Give homes to score the types the training table delivers."""
    return align_schema(homes, spec.training_schema())


def prepare_scoring_homes(homes: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Raw homes to scoring rows: aligned types, same column drops and fills,
    one row per home. No label column is added: models never read one."""
    return (homes
            .transform(lambda d: align_scoring_schema(d, spec))
            .transform(lambda d: drop_columns(d, spec.drop_listed))
            .transform(lambda d: drop_columns(d, [LABEL]))
            .transform(dedup_rows)
            .transform(lambda d: fill_nulls(d, spec.null_fills)))


def contents_digest(df: DataFrame) -> Column:
    """128 bits that tell the rows of one key apart by all columns (null equals null, NaN equals NaN).

    Steps that need few columns can then drop copies of wide rows without moving these rows.
    Spark's hash skips nulls, so the places of nulls are hashed as well.
    """
    cells = [col(c) for c in df.columns]
    nulls = F.array(*[c.isNull() for c in cells])
    return F.struct(F.xxhash64(nulls, *cells).alias("a"), F.xxhash64(F.lit(1), *cells, nulls).alias("b"))


def conflicting_resends(sales: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Keys delivered with differing contents, with their copy and version counts.

    First collapses exact copies (map-side, so a hot key does not pile up in
    one task), then counts versions per key. Rows are reduced to key, label and a
    digest before, so no task holds their contents.
    """
    versions = (sales.select(col(key).alias(key), col(label).alias("_label"), contents_digest(sales).alias("_digest"))
                .groupBy(key, "_label", "_digest").agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy(key)
            .agg(F.sum("_n").alias("copies"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("_label").alias("min_price"),
                 F.max("_label").alias("max_price"))
            .filter(F.col("versions") >= 2))


def quarantine_unparsable(df: DataFrame, table_name: str, columns: Iterable[str],
                          key: str = KEY) -> DataFrame:
    """Long-form rows for text fields that do not read as 32-bit integers.

    One row per (key, column) with a non-null bad value; ``reason`` is
    ``missing_token`` for NA, NULL or empty text and ``malformed`` otherwise.
    Copies of a row count once.
    """
    cols = [c for c in columns if c in df.columns]
    long = df.unpivot([col(key)], [col(c).cast("string").alias(c) for c in cols],
                      "column_name", "raw_value")
    bad = long.filter(F.col("raw_value").isNotNull() & strict_int(F.col("raw_value")).isNull())
    t = trimmed(F.col("raw_value"))
    return (bad.withColumn("reason", F.when(t.isin("NA", "NULL", ""), F.lit("missing_token"))
                           .otherwise(F.lit("malformed")))
            .select(F.lit(table_name).alias("table_name"), key, "column_name",
                    "raw_value", "reason")
            .distinct())


def unseen_categories(train: DataFrame, score: DataFrame, key: str = KEY) -> DataFrame:
    """Text values of the scoring table absent from the same training column.

    Compares exactly (case and white space count) and counts distinct homes
    per value. The training side is reduced to its distinct (column, value)
    pairs before the anti-join, so it stays as small as the vocabulary.
    """
    shared = [f.name for f in score.schema.fields
              if is_string(f.dataType) and f.name != key
              and f.name in train.columns and is_string(train.schema[f.name].dataType)]
    if not shared:
        return score.sparkSession.createDataFrame(
            [], "column_name string, value string, homes bigint")
    seen = unpivot_text(train, shared).distinct()
    scored = unpivot_text(score, shared, key=key)
    return (scored.join(seen, ["column_name", "value"], "left_anti")
            .groupBy("column_name", "value")
            .agg(F.countDistinct(key).alias("homes")))


def unpivot_text(df: DataFrame, columns: list[str], key: str | None = None) -> DataFrame:
    """(key?, column_name, value) rows for the non-null values of text columns."""
    ids = [col(key)] if key else []
    return (df.unpivot(ids, [col(c) for c in columns], "column_name", "value")
            .filter(F.col("value").isNotNull()))


def template_coverage(homes: DataFrame, template: DataFrame, key: str = KEY) -> DataFrame:
    """Keys found in only one of the homes to score and the price template."""
    a = homes.select(col(key).alias(key)).distinct().withColumn("_a", F.lit(True))
    b = template.select(col(key).alias(key)).distinct().withColumn("_b", F.lit(True))
    both = a.join(b, key, "full_outer")
    return (both.filter(F.col("_a").isNull() | F.col("_b").isNull())
            .select(key, F.when(F.col("_b").isNull(), F.lit("not_in_template"))
                    .otherwise(F.lit("not_to_score")).alias("status")))
