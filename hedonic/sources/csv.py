"""Headed CSV tables: export and scan.

A scan takes the declared schema when there is one, so no inference pass
reads the data first; inference stays available for exploring unknown
files. Text columns keep the difference between an empty string (written
quoted) and a missing value (written as an empty field).

Exports write line breaks inside text as two plain characters, so that every row is
one line and many tasks can read one large file. Files of other origin may hold line breaks
in quoted fields; each of them is read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.columns import col, string_columns
from hedonic.sources.tables import spark_type

# Read-side null token that never occurs in data: an unquoted empty field is
# reported as this token (and so read as null), while a quoted empty field
# stays an empty string.
_NO_TOKEN = "\u0000"

# What exports write for a character, in this order. Every backslash begins one of these
# pairs, so they are read back in reverse order without doubt.
ESCAPES = {"\\": "\\s", "\n": "\\n", "\r": "\\r"}


def _replaced(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    def replace(text: Column) -> Column:
        for old, new in pairs:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text
    return df.withColumns({c: replace(col(c)) for c in string_columns(df)})


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, one file per partition and one line per row.

    Leading and trailing spaces are kept, empty strings are written quoted
    and nulls as empty fields, so a scan can tell the three apart. ``path``
    must not exist yet.
    """
    (_replaced(df, list(ESCAPES.items())).write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_value: str | None = None, quoted_breaks: bool = False) -> DataFrame:
    """Scan a headed CSV folder; with ``schema`` there is no inference pass.

    ``null_value`` names a token to read as null in every column; leave it
    unset when a token such as NA is a real category in some columns. Set
    ``quoted_breaks`` for files that ``write_csv`` did not make: their backslashes
    mean themselves, and quoted fields may hold line breaks.
    """
    reader = (spark.read.option("header", True).option("multiLine", quoted_breaks).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    reader = reader.option("nullValue", _NO_TOKEN if null_value is None else null_value)
    found = reader.csv(path)
    return found if quoted_breaks else _replaced(found, [(new, old) for old, new in reversed(ESCAPES.items())])


def declared_schema(spark: SparkSession, path: str, types: dict[str, str | None]) -> T.StructType:
    """The columns in the files' header, with their declared types; others are text."""
    header = spark.read.option("header", True).option("escape", '"').csv(path).columns
    return T.StructType([T.StructField(c, spark_type(types.get(c) or "string")) for c in header])
