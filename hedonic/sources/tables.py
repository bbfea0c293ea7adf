"""Reading the raw tables and the data dictionary.

Tables are one Parquet dataset each under a data folder. The data
dictionary (``column_spec``) lists every sale column with its role, the
type each raw table delivers, its configured null fill and whether it is
required or listed for dropping. It has one row per column, so it is the
only table brought to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES = "home_sales"
SCORING = "homes_to_score"
TEMPLATE = "price_template"
FEED = "listing_feed"
SPEC = "column_spec"

TASK_ROWS = 200_000  # rows that one task takes before a wide de-duplication

KEY = "Id"
LABEL = "SalePrice"

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None, balance: bool = False) -> DataFrame:
    """Read one table; with ``schema`` no footer-based inference is needed.

    With ``balance``, a scan that yields fewer partitions than the session's
    parallelism is spread over that many (see ``balanced``).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    return balanced(df) if balance else df


def balanced(df: DataFrame, bound_rows: bool = True) -> DataFrame:
    """Deal a coarse scan's rows out to more tasks, each with a bounded number of rows.

    Without ``bound_rows``, only scans of fewer tasks than the session runs at once are dealt out.

    Parquet splits at row-group boundaries and by compressed size. A small table is one
    task, and a large one that compresses well gives tasks of millions of rows, which a wide
    de-duplication then holds in memory. Counting reads only the files' footers. Rows are
    dealt by their place, so copies of one row are spread as well. Column pruning and filters still reach the
    scan below. Worth it only before heavy per-row work (wide de-duplication,
    model fitting): the exchange itself costs more than a light scan-and-count saves.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if bound_rows:
        target = max(target, -(-df.count() // TASK_ROWS))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, F.monotonically_increasing_id())
    return df


def spark_type(name: str) -> T.DataType:
    return _TYPES[name]


def type_name(dtype: T.DataType) -> str:
    """Spark's short type name: int, bigint, double, string, ..."""
    return dtype.simpleString()


@dataclass(frozen=True)
class ColumnSpec:
    """The data dictionary as plain Python lists, in column order."""

    names: tuple[str, ...]
    roles: dict[str, str]
    training_types: dict[str, str]
    scoring_types: dict[str, str | None]
    null_fills: dict[str, str]
    required: tuple[str, ...]
    drop_listed: tuple[str, ...]

    def keeping(self, *columns: str) -> ColumnSpec:
        """This dictionary, with the given columns not listed for dropping."""
        return replace(self, drop_listed=tuple(c for c in self.drop_listed if c not in columns))

    def training_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, spark_type(self.training_types[n]))
                             for n in self.names])

    def scoring_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, spark_type(self.scoring_types[n]))
                             for n in self.names if self.scoring_types.get(n)])


def load_spec(spec_df: DataFrame) -> ColumnSpec:
    """Collect the dictionary (one row per column, a fixed small size)."""
    rows = sorted(spec_df.collect(), key=lambda r: r["ordinal"])
    return ColumnSpec(
        names=tuple(r["column_name"] for r in rows),
        roles={r["column_name"]: r["role"] for r in rows},
        training_types={r["column_name"]: r["training_type"] for r in rows},
        scoring_types={r["column_name"]: r["scoring_type"] for r in rows},
        null_fills={r["column_name"]: r["null_fill"] for r in rows
                    if r["null_fill"] is not None},
        required=tuple(r["column_name"] for r in rows if r["required"]),
        drop_listed=tuple(r["column_name"] for r in rows if r["drop_listed"]),
    )


def read_spec(spark: SparkSession, data_dir: str) -> ColumnSpec:
    return load_spec(read_table(spark, data_dir, SPEC))
