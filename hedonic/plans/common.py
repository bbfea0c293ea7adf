"""Inputs shared by the jobs: raw tables, the dictionary and cleaned views."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import unit_hash
from hedonic.operators import cleaning
from hedonic.operators.rows import SchemaMismatch
from hedonic.session import compile_wide_rows
from hedonic.sources import tables
from hedonic.sources.tables import KEY, LABEL

SPLIT_SEED = 42
TRAIN_FRACTION = 0.7


class Inputs:
    """Lazy access to one data folder's tables; nothing is read until used."""

    def __init__(self, spark: SparkSession, data_dir: str):
        compile_wide_rows(spark)
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def spec(self) -> tables.ColumnSpec:
        return tables.read_spec(self.spark, self.data_dir)

    @property
    def sales(self) -> DataFrame:
        return self.table(tables.SALES)

    @property
    def homes(self) -> DataFrame:
        return self.table(tables.SCORING)

    @property
    def template(self) -> DataFrame:
        return self.table(tables.TEMPLATE)

    @property
    def feed(self) -> DataFrame:
        return self.table(tables.FEED)

    def check_sales(self) -> None:
        """Stop if the sales' columns or types differ from the dictionary; reads no rows."""
        expected, actual = self.spec.training_schema(), self.sales.schema
        differing = {(f.name, f.dataType) for f in expected} ^ {(f.name, f.dataType) for f in actual}
        if differing:
            raise SchemaMismatch(f"{tables.SALES} differs from the dictionary in {sorted({n for n, _ in differing})}")

    def clean_sales(self) -> DataFrame:
        """Cleaned sales, read by all tasks that run at once."""
        return cleaning.clean_training_sales(tables.balanced(self.sales, bound_rows=False), self.spec)

    def scoring_homes(self) -> DataFrame:
        return cleaning.prepare_scoring_homes(tables.balanced(self.homes, bound_rows=False), self.spec)


def with_split(df: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION,
               key: str = KEY) -> DataFrame:
    """Add ``h`` (a hash of the key in [0, 1)) and ``part`` (train or holdout)."""
    h = unit_hash(F.col(key), seed)
    return df.withColumn("h", h).withColumn(
        "part", F.when(F.col("h") < fraction, F.lit("train")).otherwise(F.lit("holdout")))


def training_part(df: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION,
                  key: str = KEY) -> DataFrame:
    return df.filter(unit_hash(F.col(key), seed) < fraction)


def holdout_part(df: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION,
                 key: str = KEY) -> DataFrame:
    return df.filter(unit_hash(F.col(key), seed) >= fraction)


def labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.filter(F.col(label).isNotNull())
