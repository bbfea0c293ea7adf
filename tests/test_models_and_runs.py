"""Models, scoring and run storage: exact checks where an exact answer exists,
laws and bounds where it does not."""

import csv
import glob
import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from hedonic.operators import features as feats, models
from hedonic.plans import modeling
from hedonic.plans.common import holdout_part, labelled
from hedonic.session import work_folder


@pytest.fixture(scope="module")
def synthetic(spark):
    rng = np.random.default_rng(11)
    n = 600
    x1 = rng.normal(50, 10, n)
    x2 = rng.integers(0, 5, n).astype(float)
    y = 1000 + 30 * x1 - 250 * x2 + rng.normal(0, 5, n)
    rows = [(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    df = spark.createDataFrame(rows, "Id bigint, x1 double, x2 double, SalePrice double")
    return VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(df), (x1, x2, y)


def test_least_squares_matches_numpy(synthetic):
    df, (x1, x2, y) = synthetic
    model = models.least_squares().fit(df)
    design = np.column_stack([np.ones_like(x1), x1, x2])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert model.intercept == pytest.approx(coef[0], rel=1e-8)
    assert list(model.coefficients) == pytest.approx(list(coef[1:]), rel=1e-8)


def test_elastic_net_without_penalty_or_cap_is_least_squares(synthetic):
    df, _ = synthetic
    exact = models.least_squares().fit(df)
    iterative = LinearRegression(featuresCol="features", labelCol="SalePrice", regParam=0.0,
                                 elasticNetParam=0.8, maxIter=500, tol=1e-12, solver="l-bfgs").fit(df)
    assert iterative.intercept == pytest.approx(exact.intercept, rel=1e-4)
    assert list(iterative.coefficients) == pytest.approx(list(exact.coefficients), rel=1e-4)


def test_regression_metrics_formulas(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0), (None, 1.0)], "SalePrice double, prediction double")
    r = models.regression_metrics(df).first()
    err = np.array([1.0, 0.0, 2.0])
    y = np.array([1.0, 2.0, 3.0])
    assert r["rows"] == 3
    assert r["rmse"] == pytest.approx(np.sqrt((err ** 2).mean()))
    assert r["mae"] == pytest.approx(1.0)
    assert r["r2"] == pytest.approx(1 - (err ** 2).mean() / y.var())
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "SalePrice double, prediction double")
    assert models.regression_metrics(const).first()["r2"] is None


def test_baseline_rmse_reproduced_from_coefficients(spark, small_dir):
    coefs = {r["term"]: r["coefficient"] for r in modeling.fit_least_squares(spark, small_dir).collect()}
    base = modeling.baseline_linear_holdout(spark, small_dir).first()
    p = modeling.prepare(spark, small_dir)
    numeric = list(p.features.numeric)
    rows = modeling._complete(holdout_part(p.clean), numeric)
    pred = F.lit(coefs["intercept"])
    for c in numeric:
        pred = pred + F.lit(coefs[c]) * F.col(c)
    got = models.regression_metrics(rows.withColumn("prediction", pred)).first()
    assert got["rows"] == base["holdout_rows"]
    assert got["rmse"] == pytest.approx(base["rmse"], rel=1e-9)


def test_predictions_ignore_any_label_column(spark, small_dir):
    p = modeling.prepare(spark, small_dir)
    model = models.fit_pipeline(p.fit_rows, p.features, "elastic_net")
    plain = {r["Id"]: r["prediction"] for r in model.transform(p.homes).select("Id", "prediction").collect()}
    noisy = p.homes.withColumn("SalePrice", F.rand(5) * 1e6)
    other = {r["Id"]: r["prediction"] for r in model.transform(noisy).select("Id", "prediction").collect()}
    assert plain == other


def test_stages_fit_on_training_rows_only(spark, small_dir):
    p = modeling.prepare(spark, small_dir)
    fitted = feats.imputer(p.features).fit(p.fit_rows)
    fills = {r["column_name"]: r["fill"] for r in feats.impute_fills(p.fit_rows, p.features.numeric).collect()}
    surrogate = fitted.surrogateDF.first().asDict()
    for c in p.features.numeric:
        if p.clean.schema[c].dataType.typeName() == "integer":
            assert math.trunc(surrogate[c]) == fills[c]
        else:
            assert surrogate[c] == pytest.approx(fills[c])
    shifted = p.clean.withColumn("LotArea", F.when(F.col("Id").isin(
        [r["Id"] for r in holdout_part(p.clean).select("Id").limit(50).collect()]), F.lit(10 ** 8))
        .otherwise(F.col("LotArea")))
    refit = feats.imputer(p.features).fit(labelled(modeling.training_part(shifted)))
    assert refit.surrogateDF.first()["LotArea"] == surrogate["LotArea"]


def test_forest_laws_and_repeatability(spark, small_dir):
    p = modeling.prepare(spark, small_dir)
    train = labelled(p.clean)
    m1 = models.fit_pipeline(train, p.features, "random_forest").stages[-1]
    m2 = models.fit_pipeline(train, p.features, "random_forest").stages[-1]
    trees1, trees2 = models.tree_rows(m1), models.tree_rows(m2)
    assert trees1 == trees2 and len(trees1) == 20
    for _, depth, nodes, leaves in trees1:
        assert depth <= 20 and nodes == 2 * leaves - 1


def test_forest_submission_bounds(spark, small_dir):
    sub = modeling.submit(spark, small_dir, "random_forest")
    p = modeling.prepare(spark, small_dir)
    lo, hi = labelled(p.clean).agg(F.min("SalePrice"), F.max("SalePrice")).first()
    got = sub.predictions.agg(F.count("*"), F.countDistinct("Id"), F.min("SalePrice"),
                              F.max("SalePrice"), F.count_if(F.col("SalePrice").isNull())).first()
    assert got[0] == got[1] == p.homes.select("Id").distinct().count()
    assert lo <= got[2] and got[3] <= hi and got[4] == 0


def test_saved_model_scores_like_its_run_and_rejects_other_input(spark, small_dir):
    sub = modeling.submit(spark, small_dir, "elastic_net")
    fresh = spark.newSession()
    homes = modeling.Inputs(fresh, small_dir).scoring_homes()
    model = modeling.load_model(fresh, sub.model_path, homes)
    again = models.shaped_predictions(model.transform(homes), "Id")
    diff = again.join(sub.predictions.withColumnRenamed("SalePrice", "before"), "Id", "full_outer")
    assert diff.filter(F.col("SalePrice").isNull() | F.col("before").isNull()
                       | (F.col("SalePrice") != F.col("before"))).count() == 0
    with pytest.raises(modeling.InputMismatch):
        modeling.load_model(fresh, sub.model_path, homes.drop("LotArea"))


def test_csv_scan_keeps_empty_null_and_spaces(spark):
    from hedonic.sources import csv as csv_source
    path = f"{work_folder(spark, 'test_csv_scan')}/t"
    df = spark.createDataFrame([(1, "", " a ", None, float("nan")), (2, 'x,y"z', "b", "NA", 1.5)],
                               "Id bigint, s string, t string, u string, d double")
    csv_source.write_csv(df, path)
    back = sorted(csv_source.read_csv(spark, path, schema=df.schema).collect())
    assert back[0]["s"] == "" and back[0]["t"] == " a " and back[0]["u"] is None
    assert math.isnan(back[0]["d"]) and back[1]["s"] == 'x,y"z' and back[1]["u"] == "NA"
    inferred = csv_source.read_csv(spark, path)
    assert dict(inferred.dtypes)["Id"] in ("int", "bigint") and dict(inferred.dtypes)["d"] == "double"
    assert csv_source.read_csv(spark, path, schema=df.schema, null_value="NA").filter("u IS NULL").count() == 2


def test_submission_stops_on_dictionary_mismatch(spark, odd_dir):
    from hedonic.operators.rows import SchemaMismatch
    with pytest.raises(SchemaMismatch):
        modeling.submit(spark, odd_dir, "elastic_net")
