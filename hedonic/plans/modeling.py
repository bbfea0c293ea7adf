"""Feature, model, scoring and publishing jobs for the price models.

Training rows are the cleaned sales; a seeded hash of the Id splits them
70/30 so the split never depends on partitioning. Stages that learn
(imputation means, category indexes, slot recoding, the models) are fitted
on training rows with a price only, and applied unchanged to holdout rows
and homes to score.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import clamp_unit, col, integer_columns, unit_hash
from hedonic.operators import cleaning, features as feats, models
from hedonic.operators import rows as rows_ops
from hedonic.plans import exploration
from hedonic.plans.common import (
    SPLIT_SEED, Inputs, holdout_part, labelled, training_part)
from hedonic.session import work_folder
from hedonic.sources import csv, runs, tables
from hedonic.sources.tables import KEY, LABEL

PROFILE_FEATURES = ("GrLivArea", "OverallQual", "GarageCars")


@dataclass
class Prepared:
    """Cleaned training rows, their feature set and the homes to score."""

    clean: DataFrame
    features: feats.FeatureSet
    inputs: Inputs

    @cached_property
    def homes(self) -> DataFrame:
        return self.inputs.scoring_homes()

    @property
    def fit_rows(self) -> DataFrame:
        """Training-part rows with a price: what every stage is fitted on."""
        return labelled(training_part(self.clean))

    @property
    def holdout_rows(self) -> DataFrame:
        return labelled(holdout_part(self.clean))


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    """Clean the sales once and store them for the steps that follow.

    They are written, not cached: a cache would outlive the job, and be found
    again by path after the raw table has changed. Sales that do not match the data
    dictionary stop the job before anything is fitted.
    """
    inp = Inputs(spark, data_dir)
    inp.check_sales()
    folder = work_folder(spark, "clean_sales")
    inp.clean_sales().write.parquet(folder)
    clean = spark.read.parquet(folder)
    return Prepared(clean, feats.feature_set(clean), inp)


# ---------------------------------------------------------------- features

def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales with missing numeric attributes replaced by training means."""
    p = prepare(spark, data_dir)
    model = feats.imputer(p.features).fit(p.fit_rows)
    return model.transform(p.clean).select(KEY, *[col(c) for c in p.features.numeric])


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category index table of every text column, fitted on training rows."""
    p = prepare(spark, data_dir)
    return feats.category_index(p.fit_rows, p.features.text)


def index_numeric_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer attributes indexed like categories, values compared as text."""
    p = prepare(spark, data_dir)
    ints = integer_columns(p.clean, exclude=(KEY, LABEL))
    return (feats.category_index(p.clean, ints, as_text=True, spare=False)
            .withColumnRenamed("value", "value_text"))


def _assembled(p: Prepared) -> DataFrame:
    """All cleaned rows with imputed numbers and category indexes assembled."""
    stages = feats.fit_features(p.fit_rows, p.features, recode=False)
    return stages.transform(p.clean)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Id, features): imputed numbers then category indexes, fixed slot order."""
    p = prepare(spark, data_dir)
    return feats.as_array(_assembled(p), feats.FEATURES)


def recode_small_slots(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Codes of the feature slots with at most ``limit`` distinct values."""
    p = prepare(spark, data_dir)
    train = labelled(training_part(_assembled(p)))
    model = feats.recoder(limit).fit(train)
    return spark.createDataFrame(feats.recode_table(model), "slot int, value double, code int")


def fit_feature_stages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit the feature stages on training sales, keep them, apply them to homes."""
    p = prepare(spark, data_dir)
    stages = feats.fit_features(p.fit_rows, p.features, recode=True)
    target = output or f"{work_folder(spark, 'feature_stages')}/stages"
    stages.write().save(target)
    return feats.as_array(stages.transform(p.homes), feats.RECODED)


# ---------------------------------------------------------------- least squares

def _complete(df: DataFrame, names) -> DataFrame:
    return cleaning.drop_incomplete(df, list(names) + [LABEL])


def _least_squares(p: Prepared):
    numeric = list(p.features.numeric)
    assemble = VectorAssembler(inputCols=numeric, outputCol=feats.FEATURES)
    train = assemble.transform(_complete(training_part(p.clean), numeric))
    model = models.least_squares().fit(train)
    return model, assemble, numeric


def fit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the unregularised linear model on numeric attributes."""
    model, _, numeric = _least_squares(prepare(spark, data_dir))
    return spark.createDataFrame(models.coefficient_rows(model, numeric),
                                 "term string, coefficient double")


def baseline_linear_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on the training part; rows used and holdout error."""
    p = prepare(spark, data_dir)
    model, assemble, numeric = _least_squares(p)
    train_rows = model.summary.numInstances
    holdout = assemble.transform(_complete(holdout_part(p.clean), numeric))
    metrics = models.regression_metrics(model.transform(holdout))
    return metrics.select(F.lit(train_rows).cast("bigint").alias("train_rows"),
                          F.col("rows").alias("holdout_rows"), "rmse", "r2")


def _imputed_scoring(p: Prepared, homes: DataFrame) -> DataFrame:
    imputer = feats.imputer(p.features).fit(p.fit_rows)
    return imputer.transform(homes)


def _least_squares_prices(p: Prepared) -> DataFrame:
    model, assemble, _ = _least_squares(p)
    scored = model.transform(assemble.transform(_imputed_scoring(p, p.homes)))
    return models.shaped_predictions(scored, KEY)


def score_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares price of every home to score, as (Id, SalePrice float)."""
    return _least_squares_prices(prepare(spark, data_dir))


def prediction_by_feature(spark: SparkSession, data_dir: str,
                          feature: str = "OverallQual") -> DataFrame:
    """Least-squares predictions summarised per value of one feature."""
    p = prepare(spark, data_dir)
    prices = _least_squares_prices(p)
    joined = p.homes.select(KEY, col(feature).cast("bigint").alias("value")).join(prices, KEY)
    return joined.groupBy("value").agg(
        F.countDistinct(KEY).alias("homes"), F.avg(LABEL).alias("mean_prediction"),
        F.min(LABEL).cast("double").alias("min_prediction"),
        F.max(LABEL).cast("double").alias("max_prediction"))


# ---------------------------------------------------------------- elastic net and forest

def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net coefficients on the recoded feature slots."""
    p = prepare(spark, data_dir)
    model = models.fit_pipeline(p.fit_rows, p.features, "elastic_net")
    lr = model.stages[-1]
    names = [f"slot_{i}" for i in range(len(p.features.slots))]
    return spark.createDataFrame(models.coefficient_rows(lr, names),
                                 "term string, coefficient double")


def fit_random_forest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Grow the configured forest on all cleaned sales with a price; keep the
    fitted model and describe its trees."""
    p = prepare(spark, data_dir)
    model = models.fit_pipeline(labelled(p.clean), p.features, "random_forest")
    target = output or f"{work_folder(spark, 'random_forest')}/model"
    model.write().save(target)
    return spark.createDataFrame(models.tree_rows(model.stages[-1]),
                                 "tree int, depth int, nodes bigint, leaves bigint")


def holdout_metrics_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows, rmse and r2 of each model on one shared holdout."""
    p = prepare(spark, data_dir)
    ls, assemble, numeric = _least_squares(p)
    holdout_ls = assemble.transform(_complete(holdout_part(p.clean), numeric))
    parts = [models.regression_metrics(ls.transform(holdout_ls))
             .select(F.lit("least_squares").alias("model"), "rows", "rmse", "r2")]
    for name in ("elastic_net", "random_forest"):
        fitted = models.fit_pipeline(p.fit_rows, p.features, name)
        parts.append(models.regression_metrics(fitted.transform(p.holdout_rows))
                     .select(F.lit(name).alias("model"), "rows", "rmse", "r2"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def tune_elastic_net(spark: SparkSession, data_dir: str,
                     reg_params=(0.3, 100.0, 1000.0, 10000.0),
                     mixes=(0.0, 0.5, 0.8, 1.0), folds: int = 3,
                     parallelism: int | None = None) -> DataFrame:
    """Cross-validated holdout error of each elastic-net setting.

    Folds come from the same key hash as the split (fold = floor(3h)), so a
    row's fold never depends on partitioning. The feature stages are fitted
    once per fold on the other folds. One pass over each side of a fold gives the
    moments that every setting is fitted and scored on, concurrently.
    """
    p = prepare(spark, data_dir)
    parallelism = parallelism or max(2, spark.sparkContext.defaultParallelism)
    rows = labelled(p.clean).withColumn(
        "fold", F.floor(unit_hash(F.col(KEY), SPLIT_SEED) * folds).cast("int"))
    grid = [(r, m) for r in reg_params for m in mixes]
    results = []
    for k in range(folds):
        train = rows.filter(F.col("fold") != k)
        valid = rows.filter(F.col("fold") == k)
        stages = feats.fit_features(train, p.features, recode=True)
        train_v, centre = models.moment_rows(stages.transform(train))
        valid_v, _ = models.moment_rows(stages.transform(valid), centre=centre)

        def run(setting, train_v=train_v, valid_v=valid_v):
            reg, mix = setting
            lr = models.elastic_net(regParam=reg, elasticNetParam=mix).fit(train_v)
            rmse = models.regression_metrics(lr.transform(valid_v)).first()["rmse"]
            return reg, mix, k, rmse

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            results += list(pool.map(run, grid))
    table = spark.createDataFrame(results, "reg_param double, elastic_net_param double, fold int, rmse double")
    summary = table.groupBy("reg_param", "elastic_net_param").agg(F.avg("rmse").alias("mean_rmse"))
    best = summary.orderBy("mean_rmse", "reg_param", "elastic_net_param").first()
    return summary.withColumn("best", (F.col("reg_param") == best["reg_param"])
                              & (F.col("elastic_net_param") == best["elastic_net_param"]))


# ---------------------------------------------------------------- submissions

def _run_stamp() -> str:
    import datetime
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


@dataclass
class Submission:
    predictions: DataFrame
    model_path: str
    runs_root: str
    run: str
    metrics: DataFrame | None = None


def submit(spark: SparkSession, data_dir: str, model_name: str, root: str | None = None,
           run: str | None = None, validate: bool = True, prepared: Prepared | None = None) -> Submission:
    """Fit, save the fitted stages and model, price every home and store the run.

    The elastic net is fitted on the training part and evaluated on the
    holdout; the forest is fitted on all cleaned sales with a price. The
    input schema is saved with the model so a later scoring run can refuse
    mismatched input. Unless ``validate`` is off, both raw tables are first
    checked against the data dictionary and any missing, unexpected or
    mistyped column stops the run before fitting. ``prepared`` are the cleaned
    sales of an earlier step, so that runs over the same tables clean them once.
    """
    if validate:
        rows_ops.require_valid(exploration.validation_report(Inputs(spark, data_dir)))
    p = prepared or prepare(spark, data_dir)
    root = root or work_folder(spark, "submissions")
    run = run or _run_stamp()
    fit_rows = p.fit_rows if model_name == "elastic_net" else labelled(p.clean)
    model = models.fit_pipeline(fit_rows, p.features, model_name)
    model_path = f"{root}/models/{model_name}/{run}"
    save_model(model, model_path, p.homes)
    metrics = None
    if model_name == "elastic_net":
        metrics = models.regression_metrics(model.transform(p.holdout_rows))
        metrics.coalesce(1).write.mode("errorifexists").json(f"{root}/metrics/{model_name}/{run}")
    # Scored once: both writes below read the persisted (Id, price) rows.
    predictions = models.shaped_predictions(model.transform(p.homes), KEY).persist(
        StorageLevel.MEMORY_AND_DISK)
    runs_root = f"{root}/runs"
    runs.write_run(predictions, runs_root, model_name, run)
    runs.write_predictions_csv(predictions, f"{root}/csv/{model_name}/{run}")
    predictions.unpersist()
    stored = runs.read_run(spark, runs_root, model_name, run)
    return Submission(stored, model_path, runs_root, run, metrics)


def save_model(model: PipelineModel, path: str, scoring_input: DataFrame) -> None:
    model.write().save(f"{path}/pipeline")
    schema = scoring_input.sparkSession.createDataFrame([(scoring_input.schema.json(),)], "schema string")
    schema.coalesce(1).write.mode("errorifexists").json(f"{path}/input_schema")


class InputMismatch(ValueError):
    """Raised when scoring input differs from the input a model was fitted for."""


def load_model(spark: SparkSession, path: str, scoring_input: DataFrame) -> PipelineModel:
    """Load a saved pipeline, refusing input whose columns or types differ."""
    saved = json.loads(spark.read.json(f"{path}/input_schema").first()["schema"])
    expected = [(f["name"], f["type"]) for f in saved["fields"]]
    actual = [(f["name"], f["type"]) for f in json.loads(scoring_input.schema.json())["fields"]]
    if expected != actual:
        missing = sorted(set(expected) - set(actual))
        extra = sorted(set(actual) - set(expected))
        raise InputMismatch(f"input differs from the fitted model's: missing {missing}, unexpected {extra}")
    return PipelineModel.load(f"{path}/pipeline")


def land_csv(spark: SparkSession, sales: str, homes: str, spec: DataFrame, folder: str | None = None,
             quoted_breaks: bool = False) -> str:
    """Load CSV deliveries of both raw tables into a data folder, which every job here can take.

    Columns get the types that the data dictionary ``spec`` declares. Returns the folder.
    """
    folder = folder or work_folder(spark, "deliveries")
    declared = tables.load_spec(spec)
    for name, path, types in ((tables.SALES, sales, declared.training_types), (tables.SCORING, homes, declared.scoring_types)):
        schema = csv.declared_schema(spark, path, types)
        csv.read_csv(spark, path, schema, quoted_breaks=quoted_breaks).write.parquet(tables.table_path(folder, name))
    spec.write.parquet(tables.table_path(folder, tables.SPEC))
    return folder


def submit_from_csv(spark: SparkSession, sales: str, homes: str, spec: DataFrame, root: str | None = None,
                    quoted_breaks: bool = False) -> Submission:
    """The whole pricing flow from CSV deliveries: load, profile, clean, fit, score and publish.

    The profile of the sales is written to ``profile`` under ``root``, beside the model, its
    holdout error and the prices as CSV.
    """
    root = root or work_folder(spark, "csv_submissions")
    folder = land_csv(spark, sales, homes, spec, f"{root}/tables", quoted_breaks)
    exploration.profile_raw_sales(spark, folder, f"{root}/profile")
    return submit(spark, folder, "elastic_net", root)


def elastic_net_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net prices of every home to score, stored as a versioned run."""
    return submit(spark, data_dir, "elastic_net").predictions


def random_forest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest prices of every home to score, stored as a versioned run."""
    return submit(spark, data_dir, "random_forest").predictions


def forest_prediction_profiles(spark: SparkSession, data_dir: str,
                               output: str | None = None) -> DataFrame:
    """Forest prices summarised per value of living area, quality and garage size.

    Also writes, per feature, (Id, value, prediction) in falling prediction
    order with ties by Id, the series the summary is drawn from.
    """
    p = prepare(spark, data_dir)
    sub = submit(spark, data_dir, "random_forest", prepared=p)
    scored = p.homes.select(KEY, *PROFILE_FEATURES).join(sub.predictions, KEY)
    long = scored.unpivot([KEY, LABEL], [col(c).cast("bigint").alias(c) for c in PROFILE_FEATURES],
                          "feature", "value")
    target = output or f"{work_folder(spark, 'forest_profiles')}/series"
    (long.select("feature", KEY, "value", F.col(LABEL).alias("prediction"))
     .orderBy("feature", F.col("prediction").desc(), KEY)
     .write.mode("errorifexists").partitionBy("feature").parquet(target))
    return long.groupBy("feature", "value").agg(
        F.countDistinct(KEY).alias("homes"), F.avg(LABEL).alias("mean_prediction"),
        F.max(LABEL).cast("double").alias("max_prediction"))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score homes in a new session from the model an earlier run saved."""
    sub = submit(spark, data_dir, "elastic_net")
    fresh = spark.newSession()
    homes = Inputs(fresh, data_dir).scoring_homes()
    model = load_model(fresh, sub.model_path, homes)
    return models.shaped_predictions(model.transform(homes), KEY)


def compare_runs(a: DataFrame, b: DataFrame, key: str = KEY, price: str = LABEL) -> DataFrame:
    """Coverage, correlation, bias and negative prices of two prediction sets."""
    left = a.select(col(key).alias(key), col(price).cast("double").alias("pa"), F.lit(True).alias("in_a"))
    right = b.select(col(key).alias(key), col(price).cast("double").alias("pb"), F.lit(True).alias("in_b"))
    both = left.join(right, key, "full_outer")
    paired = F.col("in_a") & F.col("in_b")
    valid = paired & F.col("pa").isNotNull() & F.col("pb").isNotNull()
    pa = F.when(valid, F.col("pa"))
    pb = F.when(valid, F.col("pb"))
    one = both.agg(
        F.count_if(F.coalesce(paired, F.lit(False))).alias("paired"),
        F.count_if(F.col("in_a") & F.col("in_b").isNull()).alias("only_a"),
        F.count_if(F.col("in_b") & F.col("in_a").isNull()).alias("only_b"),
        F.try_divide(F.regr_sxy(pa, pb), F.sqrt(F.regr_sxx(pa, pb) * F.regr_syy(pa, pb))).alias("pearson"),
        F.avg(pa).alias("mean_a"), F.avg(pb).alias("mean_b"),
        F.count_if(pa < pb).alias("a_lower"),
        F.count_if(pa < 0).alias("negative_a"), F.count_if(pb < 0).alias("negative_b"))
    return one.select(
        F.col("paired").cast("bigint"), F.col("only_a").cast("bigint"), F.col("only_b").cast("bigint"),
        clamp_unit(F.col("pearson")).alias("pearson"),
        "mean_a", "mean_b", F.try_divide(F.col("mean_a"), F.col("mean_b")).alias("ratio_of_means"),
        F.col("a_lower").cast("bigint"), F.col("negative_a").cast("bigint"),
        F.col("negative_b").cast("bigint"))


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net run against forest run over the same homes."""
    p = prepare(spark, data_dir)
    root = work_folder(spark, "submissions")
    a = submit(spark, data_dir, "elastic_net", root=root, prepared=p).predictions
    b = submit(spark, data_dir, "random_forest", root=root, prepared=p).predictions
    return compare_runs(a, b)
