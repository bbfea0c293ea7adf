"""Jobs on tables of many columns: how often they pass over the rows, and how their code is compiled."""

from types import SimpleNamespace

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from hedonic.operators import models
from hedonic.plans import modeling
from hedonic.plans.common import Inputs
from hedonic.session import METHOD_LIMIT


def test_wide_rows_are_compiled_unless_the_session_says_otherwise(spark, small_dir):
    fresh, other = spark.newSession(), spark.newSession()
    other.conf.set(METHOD_LIMIT, "9000")
    for session in (fresh, other):
        Inputs(session, small_dir)
    assert (fresh.conf.get(METHOD_LIMIT), other.conf.get(METHOD_LIMIT)) == ("8000", "9000")


def test_both_runs_of_a_comparison_take_sales_cleaned_once(spark, small_dir, monkeypatch):
    given = []

    def submit(spark, data_dir, model_name, root=None, prepared=None):
        given.append(prepared)
        return SimpleNamespace(predictions=spark.createDataFrame([(1, 5.0), (2, 7.0)], "Id long, SalePrice float"))
    monkeypatch.setattr(modeling, "submit", submit)
    assert modeling.compare_model_runs(spark, small_dir).first()["paired"] == 2
    assert given[0] is given[1] is not None


@pytest.mark.parametrize("reg,mix", [(0.3, 0.8), (100.0, 0.0), (1000.0, 1.0)])
def test_moment_rows_give_the_fit_and_the_error_of_all_rows(spark, reg, mix):
    rows = spark.range(4000).select(
        F.col("id"), (F.col("id") % 97 + 1900).cast("double").alias("year"), F.lit(3.0).alias("same"),
        F.pmod(F.xxhash64("id"), F.lit(900)).cast("double").alias("area"))
    rows = rows.withColumn("SalePrice", F.col("year") * 700 + F.col("area") * 90 + F.pmod(F.xxhash64("id", "area"), F.lit(9000)))
    rows = VectorAssembler(inputCols=["year", "same", "area"], outputCol="features_recoded").transform(rows)
    train, valid = rows.filter("id % 3 > 0"), rows.filter("id % 3 = 0")
    few, centre = models.moment_rows(train)
    scored, _ = models.moment_rows(valid, centre=centre)
    whole, brief = (models.elastic_net(regParam=reg, elasticNetParam=mix).fit(d) for d in (train, few))
    assert few.count() == 8 and brief.coefficients.toArray() == pytest.approx(whole.coefficients.toArray(), rel=1e-6, abs=1e-6)
    a, b = (models.regression_metrics(m.transform(d)).first()["rmse"] for m, d in ((whole, valid), (brief, scored)))
    assert b == pytest.approx(a, rel=1e-6)
