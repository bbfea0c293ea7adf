"""Feature stages: mean imputation, category indexing, assembly, slot recoding.

The learned stages are MLlib estimators, so a fitted feature pipeline is a
``PipelineModel`` that saves, loads and applies unchanged to new rows.
Statistics are fitted on training rows only; applying a fitted stage never
looks at the rows it transforms. The index tables below are computed with
Spark aggregations, so they can be inspected or checked against the fitted
stages without collecting any data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import col, is_fractional, is_numeric, is_string
from hedonic.sources.tables import KEY, LABEL

INDEX_SUFFIX = "__index"
FEATURES = "features"
RECODED = "features_recoded"


class LabelLeak(ValueError):
    """Raised when a feature list names the label or the key."""


@dataclass(frozen=True)
class FeatureSet:
    """The feature columns of a table: numeric and text, each in table order."""

    numeric: tuple[str, ...]
    text: tuple[str, ...]

    @property
    def indexed(self) -> tuple[str, ...]:
        return tuple(f"{c}{INDEX_SUFFIX}" for c in self.text)

    @property
    def slots(self) -> tuple[str, ...]:
        """Names of the assembled slots, in slot order."""
        return self.numeric + self.indexed


def feature_set(df: DataFrame, key: str = KEY, label: str = LABEL,
                exclude: Sequence[str] = ()) -> FeatureSet:
    """Numeric (int, bigint, double) and text columns other than key and label."""
    skip = {key, label, *exclude}
    numeric = tuple(f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip)
    text = tuple(f.name for f in df.schema.fields if is_string(f.dataType) and f.name not in skip)
    return FeatureSet(numeric, text)


def guard_label(features: FeatureSet, key: str = KEY, label: str = LABEL) -> None:
    for name in features.numeric + features.text:
        if name in (key, label):
            raise LabelLeak(f"{name} cannot be a feature")


def imputer(features: FeatureSet) -> Imputer:
    """Replace null and NaN by the training mean; int columns keep int
    (the mean truncated toward zero)."""
    cols = list(features.numeric)
    return Imputer(inputCols=cols, outputCols=cols, strategy="mean")


def indexer(features: FeatureSet) -> StringIndexer:
    """One multi-column indexer: falling frequency, ties by value, and one
    spare index for null and unseen text."""
    return StringIndexer(inputCols=list(features.text), outputCols=list(features.indexed),
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def numeric_indexer(columns: Sequence[str], suffix: str = "__text_index") -> StringIndexer:
    """Index integer columns like categories, values compared as decimal
    text; applying it to a value it never saw is an error."""
    return StringIndexer(inputCols=list(columns), outputCols=[f"{c}{suffix}" for c in columns],
                         handleInvalid="error", stringOrderType="frequencyDesc")


def assembler(features: FeatureSet, output: str = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features.slots), outputCol=output, handleInvalid="error")


def recoder(limit: int = 20, input_col: str = FEATURES, output: str = RECODED) -> VectorIndexer:
    """Recode slots with at most ``limit`` distinct values as categories."""
    return VectorIndexer(inputCol=input_col, outputCol=output, maxCategories=limit,
                         handleInvalid="keep")


def feature_stages(features: FeatureSet, recode: bool = True, limit: int = 20) -> list:
    guard_label(features)
    stages = []
    if features.numeric:
        stages.append(imputer(features))
    if features.text:
        stages.append(indexer(features))
    stages.append(assembler(features))
    if recode:
        stages.append(recoder(limit))
    return stages


def fit_features(train: DataFrame, features: FeatureSet, recode: bool = True,
                 limit: int = 20) -> PipelineModel:
    return Pipeline(stages=feature_stages(features, recode, limit)).fit(train)


def as_array(df: DataFrame, vector: str, key: str = KEY, name: str = "features") -> DataFrame:
    """(key, features array<double>) from a vector column."""
    return df.select(col(key).alias(key), vector_to_array(F.col(vector)).alias(name))


def impute_fills(train: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """(column_name, fill): the mean of non-null, non-NaN training values,
    truncated toward zero for integral columns (what the imputer applies)."""
    from hedonic.operators.profiling import numeric_values
    types = {f.name: f.dataType for f in train.schema.fields}
    integral = [c for c in numeric if not is_fractional(types[c])]
    means = numeric_values(train, list(numeric)).groupBy("column_name").agg(
        F.avg("value").alias("mean"))
    truncated = F.when(F.col("mean") >= 0, F.floor("mean")).otherwise(F.ceil("mean")).cast("double")
    return means.select("column_name", F.when(F.col("column_name").isin(integral), truncated)
                        .otherwise(F.col("mean")).alias("fill"))


def category_index(train: DataFrame, columns: Sequence[str], as_text: bool = False,
                   spare: bool = True) -> DataFrame:
    """(column_name, value, frequency, index) by falling frequency, ties by value.

    Values compare as stored text (``as_text`` converts numbers to their
    decimal text first, so 10 sorts before 9). With ``spare``, each column
    also gets a null row with frequency 0 whose index is the number of seen
    values: the index that null and unseen values take.
    """
    if not columns:
        return train.sparkSession.createDataFrame(
            [], "column_name string, value string, frequency bigint, index int")
    vals = [col(c).cast("string").alias(c) if as_text else col(c).alias(c) for c in columns]
    counts = (train.unpivot([], vals, "column_name", "value")
              .filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency")))
    # One window partition per column over its vocabulary (distinct values).
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value"))
    indexed = counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))
    if not spare:
        return indexed
    sizes = indexed.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("index"))
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    spare_rows = (names.join(sizes, "column_name", "left")
                  .select("column_name", F.lit(None).cast("string").alias("value"),
                          F.lit(0).cast("bigint").alias("frequency"),
                          F.coalesce("index", F.lit(0)).alias("index")))
    return indexed.unionByName(spare_rows)


def recode_table(model) -> list[tuple[int, float, int]]:
    """(slot, value, code) rows of a fitted recoding stage (at most
    ``limit`` values per slot, held by the model itself)."""
    rows = []
    for slot, mapping in sorted(model.categoryMaps.items()):
        for value, code in sorted(mapping.items(), key=lambda kv: kv[1]):
            rows.append((int(slot), float(value), int(code)))
    return rows
