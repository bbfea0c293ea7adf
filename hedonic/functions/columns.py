"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never raise under ANSI mode: every conversion is a
``try_`` form or guarded by a pattern test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType)

# Text that reads as a whole number: optional sign, then decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Leading and trailing white space.
EDGE_SPACE = r"^\s+|\s+$"


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL)


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, FRACTIONAL)


def is_numeric(dtype: T.DataType) -> bool:
    return is_integral(dtype) or is_fractional(dtype)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Int, bigint and double columns in table order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if is_string(f.dataType) and f.name not in exclude]


def integer_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.IntegerType) and f.name not in exclude]


def col(name: str) -> Column:
    """A column reference that is safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def trimmed(c: Column) -> Column:
    """Text with white space of any kind removed at both ends."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def strict_int(c: Column) -> Column:
    """Text to int: trimmed optional sign and digits within 32 bits, else null."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def clean_number(c: Column, dtype: T.DataType) -> Column:
    """A numeric value as double with NaN turned into null."""
    d = c.cast("double")
    if is_fractional(dtype):
        return F.when(~F.isnan(d), d)
    return d


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """Null, or NaN for fractional columns."""
    if is_fractional(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def text_nan(c: Column) -> Column:
    """True where text reads as the number NaN (any case, edge space ignored)."""
    return F.lower(trimmed(c)) == F.lit("nan")


def clamp_unit(c: Column) -> Column:
    """Clamp to [-1, 1], keeping null (``least``/``greatest`` alone skip nulls)."""
    return F.when(c.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c)))


def unit_hash(key: Column, seed: int) -> Column:
    """A value in [0, 1) from the first 8 hex digits of md5('<seed>:<key>').

    Depends only on the key, so a split built on it is the same under any
    partitioning, order or set of other rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)
