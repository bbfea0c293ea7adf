"""Regression models and their evaluation.

The linear models are MLlib's: the least-squares normal equations and the elastic-net
gradients are summed on executors and solved on the driver. Forests split their upper
nodes by sums over all rows and grow the rest in tasks. Metrics are a single Spark
aggregate valid for any model's predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import col
from hedonic.operators import features as feats
from hedonic.operators.forest import fit_forest
from hedonic.sources.tables import KEY, LABEL

PREDICTION = "prediction"

# Elastic-net settings of the configured price model.
ELASTIC_NET = {"maxIter": 10, "regParam": 0.3, "elasticNetParam": 0.8}
# Forest settings of the configured price model.
FOREST = {"numTrees": 20, "maxDepth": 20, "minInstancesPerNode": 2, "bootstrap": True,
          "maxBins": 350}
FOREST_SEED = 20240601
_ROW = "_row"


def regression_metrics(df: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """rows, rmse, mae, r2 and mean_label of predictions against labels.

    Pairs with a null label or prediction are left out. r2 is 1 minus the
    mean squared error over the population variance of the label, null when
    the label is constant.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    pairs = df.filter(y.isNotNull() & p.isNotNull()).select(y.alias("y"), p.alias("p"))
    err = F.col("p") - F.col("y")
    one = pairs.agg(F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"),
                    F.avg(F.abs(err)).alias("mae"), F.var_pop("y").alias("var"),
                    F.avg("y").alias("mean_label"))
    return one.select(F.col("rows").cast("bigint"), F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")).alias("r2"),
                      "mean_label")


def least_squares(features_col: str = feats.FEATURES, label: str = LABEL) -> LinearRegression:
    """Unregularised least squares with intercept, solved exactly."""
    return LinearRegression(featuresCol=features_col, labelCol=label, regParam=0.0,
                            elasticNetParam=0.0, solver="normal", fitIntercept=True,
                            standardization=False)


def elastic_net(features_col: str = feats.RECODED, label: str = LABEL, **overrides) -> LinearRegression:
    settings = dict(ELASTIC_NET, **overrides)
    return LinearRegression(featuresCol=features_col, labelCol=label, fitIntercept=True,
                            standardization=True, **settings)


def moment_rows(df: DataFrame, features_col: str = feats.RECODED, label: str = LABEL,
                centre: np.ndarray | None = None) -> tuple[DataFrame, np.ndarray]:
    """A few rows with the means and covariances of all rows of ``df``, and the means of its features.

    A linear model solved by normal equations, and the squared error of one, depend on nothing else. So
    one pass over the data serves any number of settings. Features are given as distances from ``centre``,
    their own means by default; rows to be scored take the centre of the rows that the model was fitted on.
    """
    def add(batches):
        total = 0
        for b in batches:
            if len(b):
                x = b["x"].flatten().to_numpy().reshape(len(b), -1)
                x = np.column_stack([np.ones(len(b)), x, b["y"].to_numpy()])
                total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "sum"])

    # One number for each pair of columns.
    sums = (df.select(vector_to_array(F.col(features_col)).alias("x"), F.col(label).cast("double").alias("y"))
            .mapInArrow(add, "cell long, sum double").groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow())
    schema = f"x array<double>, {label} double"
    if not len(sums):
        return df.sparkSession.createDataFrame([], schema).select(array_to_vector("x").alias(features_col), label), centre
    size = round(len(sums) ** 0.5)
    total = np.zeros(size * size)
    total[sums["cell"].to_numpy()] = sums["sum"].to_numpy()
    total = total.reshape(size, size) / total[0]
    means = total[0, 1:]
    spread = total[1:, 1:] - np.outer(means, means)
    constant = np.diag(spread) <= 1e-12 * np.diag(total)[1:]
    spread[constant], spread[:, constant] = 0, 0
    lengths, axes = np.linalg.eigh(spread)
    axes[constant] = 0
    steps = (axes * np.sqrt(np.maximum(lengths, 0) * len(lengths))).T
    centre = means[:-1] if centre is None else centre
    points = np.concatenate([steps, -steps]) + means - np.append(centre, 0)
    rows = df.sparkSession.createDataFrame([(p[:-1].tolist(), float(p[-1])) for p in points], schema)
    return rows.select(array_to_vector("x").alias(features_col), label), centre


def category_bins(model: PipelineModel) -> int:
    """The most values any indexed feature can take (seen values plus the spare)."""
    most = 0
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            most = max([most] + [len(labels) + 1 for labels in stage.labelsArray])
    return most


def fit_pipeline(train: DataFrame, features: feats.FeatureSet, model: str,
                 **overrides) -> PipelineModel:
    """Fit feature stages, then the model, on ``train``; returns one PipelineModel.

    ``model`` is ``elastic_net`` (on recoded slots) or ``random_forest`` (on
    the assembled slots, no recoding).
    """
    if model == "elastic_net":
        stages = feats.feature_stages(features, recode=True)
        return Pipeline(stages=stages + [elastic_net(**overrides)]).fit(train)
    if model == "random_forest":
        feature_model = feats.fit_features(train, features, recode=False)
        settings = {**FOREST, "seed": FOREST_SEED, **overrides}
        settings["maxBins"] = max(settings["maxBins"], category_bins(feature_model))
        prepared = feature_model.transform(train.withColumn(_ROW, F.xxhash64(*map(col, train.columns))))
        fitted = fit_forest(prepared, len(features.numeric), len(features.slots), feats.FEATURES, LABEL, _ROW, **settings)
        return PipelineModel(stages=list(feature_model.stages) + [fitted])
    raise ValueError(f"unknown model {model!r}")


def coefficient_rows(lr_model, names: Sequence[str]) -> list[tuple[str, float]]:
    """(term, coefficient): intercept first, then one row per feature."""
    coefs = lr_model.coefficients.toArray().tolist()
    return [("intercept", float(lr_model.intercept))] + [
        (n, float(c)) for n, c in zip(names, coefs)]


def tree_rows(forest_model) -> list[tuple[int, int, int, int]]:
    """(tree, depth, nodes, leaves) of every tree of a fitted forest."""
    return [(i, int(t.depth), int(t.numNodes), int((t.numNodes + 1) // 2))
            for i, t in enumerate(forest_model.trees)]


def shaped_predictions(scored: DataFrame, key: str, prediction: str = PREDICTION) -> DataFrame:
    """(key, SalePrice float) from a scored table."""
    return scored.select(F.col(key), F.col(prediction).cast("float").alias(LABEL))
