"""Late events, tables that are folders, inputs that change, and values at the edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hedonic.operators.models import fit_pipeline
from hedonic.operators.features import feature_set
from hedonic.operators.moments import pairwise_moments
from hedonic.operators.profiling import summary_stats
from hedonic.operators.rows import SchemaMismatch
from hedonic.plans import exploration, modeling
from hedonic.session import work_folder
from hedonic.sources.csv import read_csv, write_csv


@pytest.fixture
def folder(spark):
    return work_folder(spark, "test")


def test_new_sales_give_new_answers(spark, small_dir, folder):
    for name in ("home_sales", "homes_to_score", "column_spec"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = modeling.impute_mean(spark, folder).count()
    half = spark.read.parquet(f"{small_dir}/home_sales.parquet").filter("Id % 2 = 0")
    half.write.mode("overwrite").parquet(f"{folder}/home_sales.parquet")
    assert modeling.impute_mean(spark, folder).count() < before
    summary_stats(half).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("far", [1e7, 1e8, 1e9])
def test_correlation_of_a_pair_far_from_the_mean(spark, far):
    rows = [(far + i, float(i), 0.1) for i in range(3)] + [(0.0, None, 0.1)] * 1000
    found = {(r.column_a, r.column_b): r for r in pairwise_moments(
        spark.createDataFrame(rows, "a double, b double, c double").repartition(5), ["a", "b", "c"],
        [("a", "b"), ("a", "c")]).collect()}
    assert found["a", "b"].correlation == pytest.approx(1.0, abs=1e-12) and found["a", "b"].covariance == 1.0
    assert found["a", "c"].correlation is None and found["a", "c"].pairs == 1003


def test_csv_keeps_line_breaks_quotes_and_backslashes(spark, folder):
    rows = [(1, "a\nb"), (2, 'say "x"\\'), (3, ""), (4, None), (5, " c, ")]
    write_csv(spark.createDataFrame(rows, "id long, text string"), folder)
    back = read_csv(spark, folder, spark.createDataFrame([], "id long, text string").schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_the_forest_does_not_depend_on_how_rows_are_dealt_out(spark, small_dir):
    clean = modeling.prepare(spark, small_dir).fit_rows
    trees = [fit_pipeline(clean.repartition(n), feature_set(clean), "random_forest", numTrees=2, maxDepth=5)
             .stages[-1].toDebugString.split("\n", 1)[1] for n in (3, 7)]
    assert trees[0] == trees[1]


def test_unpriced_sales_teach_no_codes_and_wrong_types_stop_the_fit(spark, small_dir, folder):
    for name in ("homes_to_score", "column_spec"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    sales = spark.read.parquet(f"{small_dir}/home_sales.parquet").filter("FullBath is not null and SalePrice is not null")
    unpriced = sales.limit(40).withColumn("FullBath", F.lit(17)).withColumn("SalePrice", F.lit(None).cast("int"))
    sales.unionByName(unpriced).write.parquet(f"{folder}/home_sales.parquet")
    slot = modeling.prepare(spark, folder).features.slots.index("FullBath")
    codes = {r["value"] for r in modeling.recode_small_slots(spark, folder).filter(F.col("slot") == slot).collect()}
    assert codes and 17.0 not in codes
    sales.withColumn("FullBath", F.col("FullBath").cast("string")).write.mode("overwrite").parquet(f"{folder}/home_sales.parquet")
    with pytest.raises(SchemaMismatch, match="FullBath"):
        modeling.fit_least_squares(spark, folder)


def test_converted_rows_go_on_beside_the_quarantine(spark, small_dir, folder):
    bad = exploration.quarantine_unparsable_values(spark, small_dir, f"{folder}/bad", f"{folder}/converted")
    homes = spark.read.parquet(f"{folder}/converted/homes_to_score.parquet")
    assert homes.count() == spark.read.parquet(f"{small_dir}/homes_to_score.parquet").count()
    assert homes.schema["GarageArea"].dataType.simpleString() == "int"
    wrong = bad.filter("table_name = 'homes_to_score' and column_name = 'GarageArea'").select("Id")
    assert not wrong.isEmpty() and homes.join(wrong, "Id").filter("GarageArea is not null").isEmpty()


def test_features_and_prices_by_feature(spark, small_dir):
    p = modeling.prepare(spark, small_dir)
    rows = modeling.assemble_features(spark, small_dir)
    assert rows.count() == p.clean.count() and rows.filter(F.size("features") != len(p.features.slots)).isEmpty()
    assert rows.filter(F.exists("features", lambda x: x.isNull() | F.isnan(x))).isEmpty()
    prices = modeling.score_homes(spark, small_dir).join(p.homes.select("Id", "OverallQual"), "Id").collect()
    for r in modeling.prediction_by_feature(spark, small_dir).collect():
        own = [x["SalePrice"] for x in prices if x["OverallQual"] == r["value"]]
        assert (len(own), min(own), max(own)) == (r["homes"], r["min_prediction"], r["max_prediction"])
        assert r["mean_prediction"] == pytest.approx(sum(own) / len(own))
