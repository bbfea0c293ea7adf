"""Operators on small tables built here, checked against brute-force answers."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.functions.columns import strict_int, unit_hash
from hedonic.operators import cleaning, features as feats, profiling, rows
from hedonic.operators.moments import pairwise_moments

EDGE = [(1, 1, "10", "b", 10.0), (2, 2, "NA", "a", 20.0), (3, None, "1.5", "b", 30.0),
        (4, 2, "9", "a", float("nan")), (5, 0, None, None, 50.0)]
EDGE_SCHEMA = "k int, i int, t string, c string, x double"


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE, EDGE_SCHEMA)


def test_strict_int_never_raises(spark):
    df = spark.createDataFrame([(" 12 ",), ("+7",), ("-3",), ("1.5",), ("NA",), ("",), (None,),
                                ("2147483648",), ("-2147483648",), ("\t42\n",), ("0x1A",)], "t string")
    got = [r[0] for r in df.select(strict_int(F.col("t"))).collect()]
    assert got == [12, 7, -3, None, None, None, None, None, -2147483648, 42, None]


def test_try_cast_of_edge_text(edge):
    got = [r[0] for r in edge.orderBy("k").select(strict_int(F.col("t"))).collect()]
    assert got == [10, None, None, 9, None]


def test_pairwise_covariance_and_correlation(edge):
    m = pairwise_moments(edge, ["k", "i"], [("k", "i")]).first()
    assert m["pairs"] == 4
    assert m["covariance"] == pytest.approx(-0.666667, abs=1e-6)
    assert m["correlation"] == pytest.approx(-0.381385, abs=1e-6)


def test_moments_match_numpy_with_missing_and_constant(spark):
    rng = np.random.default_rng(7)
    n = 400
    a = rng.normal(1e6, 3.0, n)
    b = 2 * a + rng.normal(0, 1, n)
    c = np.full(n, 5.0)
    a[::7] = np.nan
    b[::11] = np.nan
    data = [tuple(None if np.isnan(v) else float(v) for v in r) for r in zip(a, b, c)]
    df = spark.createDataFrame(data, "a double, b double, c double").repartition(5)
    got = {(r["column_a"], r["column_b"]): r for r in
           pairwise_moments(df, ["a", "b", "c"], [("a", "b"), ("a", "c")]).collect()}
    mask = ~np.isnan(a) & ~np.isnan(b)
    assert got[("a", "b")]["pairs"] == mask.sum()
    assert got[("a", "b")]["correlation"] == pytest.approx(np.corrcoef(a[mask], b[mask])[0, 1], rel=1e-9)
    assert got[("a", "b")]["covariance"] == pytest.approx(np.cov(a[mask], b[mask])[0, 1], rel=1e-9)
    assert got[("a", "c")]["correlation"] is None


def test_drop_incomplete_drops_null_and_nan(edge):
    kept = [r["k"] for r in cleaning.drop_incomplete(edge, ["x"]).orderBy("k").collect()]
    assert kept == [1, 2, 3, 5]


def test_mean_imputation_truncates_int_columns(edge):
    fs = feats.FeatureSet(("i", "x"), ())
    out = feats.imputer(fs).fit(edge).transform(edge).orderBy("k").collect()
    assert [r["i"] for r in out] == [1, 2, 1, 2, 0]
    assert out[3]["x"] == pytest.approx(27.5)


def test_string_index_keep_puts_null_and_unseen_last(spark, edge):
    fs = feats.FeatureSet((), ("c",))
    model = feats.indexer(fs).fit(edge)
    probe = spark.createDataFrame([("a",), ("b",), (None,), ("zz",)], "c string")
    got = [r[0] for r in model.transform(probe).select("c__index").collect()]
    assert got == [0.0, 1.0, 2.0, 2.0]
    table = {(r["column_name"], r["value"]): r["index"] for r in feats.category_index(edge, ["c"]).collect()}
    assert table == {("c", "a"): 0, ("c", "b"): 1, ("c", None): 2}


def test_numeric_index_compares_as_text(spark):
    df = spark.createDataFrame([(9,), (10,), (2,), (2,)], "v int")
    got = {r["value"]: r["index"] for r in feats.category_index(df, ["v"], as_text=True, spare=False).collect()}
    assert got == {"2": 0, "10": 1, "9": 2}


def test_vector_recode_zero_first_then_ascending(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([-3.0]),), (Vectors.dense([0.0]),), (Vectors.dense([8.0]),)],
                               ["features"])
    model = feats.recoder(20).fit(df)
    assert feats.recode_table(model) == [(0, 0.0, 0), (0, -3.0, 1), (0, 8.0, 2)]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(0, 50, 500), [10_000_000]]).astype(float)
    df = spark.createDataFrame([(float(v), float(v) * 0.5) for v in vals], "a double, b double").repartition(4)
    got = {(r["column_name"], r["q"]): r["value"] for r in profiling.exact_quantiles(df, ["a", "b"]).collect()}
    for q in (0.25, 0.5, 0.75):
        assert got[("a", q)] == pytest.approx(np.quantile(vals, q))
        assert got[("b", q)] == pytest.approx(np.quantile(vals * 0.5, q))


def test_profile_handles_odd_column_names_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b", None), (2, "", 3.0)], "`1stFlrSF` int, `a.b c` string, `x y` double")
    prof = {r["column_name"]: r for r in profiling.profile_columns(df).collect()}
    assert prof["a.b c"]["empty"] == 1 and prof["x y"]["nulls"] == 1
    assert prof["1stFlrSF"]["distinct_values"] == 2
    empty = spark.createDataFrame([], "`1stFlrSF` int, s string")
    assert {r["rows"] for r in profiling.profile_columns(empty).collect()} == {0}


def test_audits_count_by_type(spark):
    # Made-up values covering each missing-value form.
    df = spark.createDataFrame([("NaN", float("nan"), 1, "NA"), (" nan ", 1.0, None, "NULL"),
                                ("", None, 2, "None")], "s string, d double, i int, t string")
    nans = {r["column_name"]: r["nans"] for r in
            profiling.measure_columns(df, {"nans": profiling.nan_test()}).collect()}
    assert nans == {"s": 2, "d": 1, "i": 0, "t": 0}
    toks = {(r["column_name"], r["token"]): r["hits"] for r in profiling.audit_null_tokens(df).collect()}
    assert toks[("t", "NA")] == 1 and toks[("t", "NULL")] == 1 and toks[("t", "None")] == 1
    assert toks[("s", "NA")] == 0 and toks[("i", "NA")] == 0


def test_positions_follow_sort_and_are_dense(spark):
    data = [(i, (i * 37) % 11 if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(data, "Id bigint, SalePrice int").repartition(7)
    out = rows.with_positions(df, [F.col("SalePrice").desc_nulls_last(), F.col("Id")]).collect()
    ordered = sorted(out, key=lambda r: r["position"])
    assert [r["position"] for r in ordered] == list(range(1, 201))
    expected = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r["Id"], r["SalePrice"]) for r in ordered] == expected


def test_split_is_stable_disjoint_and_complete(spark):
    ids = spark.range(0, 3000).withColumnRenamed("id", "Id")
    h1 = {r["Id"]: r["h"] for r in ids.repartition(3).select("Id", unit_hash(F.col("Id"), 42).alias("h")).collect()}
    h2 = {r["Id"]: r["h"] for r in ids.repartition(11).select("Id", unit_hash(F.col("Id"), 42).alias("h")).collect()}
    assert h1 == h2 and len(h1) == 3000
    assert all(0 <= v < 1 for v in h1.values())
    share = sum(v < 0.7 for v in h1.values()) / 3000
    assert 0.66 < share < 0.74


def test_label_cannot_be_a_feature():
    with pytest.raises(feats.LabelLeak):
        feats.guard_label(feats.FeatureSet(("SalePrice",), ()))


def test_fill_refuses_wrong_type(edge):
    with pytest.raises(TypeError):
        cleaning.fill_nulls(edge, {"i": "NA"})
    filled = cleaning.fill_nulls(edge, {"c": "none"}).orderBy("k").collect()
    assert filled[4]["c"] == "none"


def test_conflicting_resends_counts_copies_and_versions(spark):
    df = spark.createDataFrame([(1, 100, 0.0), (1, 100, 0.0), (1, 90, 0.0), (2, 5, float("nan")),
                                (2, 5, float("nan")), (3, None, None), (3, 7, None)],
                               "Id bigint, SalePrice int, v double")
    got = {r["Id"]: tuple(r)[1:] for r in cleaning.conflicting_resends(df).collect()}
    assert got == {1: (3, 2, 90, 100), 3: (2, 2, 7, 7)}


def test_copies_are_told_apart_without_moving_their_contents(spark):
    df = spark.createDataFrame([(1, 5, "a", None, 0.0), (1, 5, None, "a", 0.0), (2, 5, "b", "c", 0.0), (2, 5, "b", "c", -0.0)],
                               "Id bigint, SalePrice int, u string, v string, w double")
    found = cleaning.conflicting_resends(df)
    assert [tuple(r)[:3] for r in found.collect()] == [(1, 2, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert moved and not any(re.search(r"\b[uvw]#", line) for line in moved)


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(1, "NA"), (2, " 12 "), (3, "1.5"), (4, ""), (5, None), (6, "NULL")],
                               "Id bigint, v string")
    got = {r["Id"]: r["reason"] for r in cleaning.quarantine_unparsable(df, "t", ["v"]).collect()}
    assert got == {1: "missing_token", 3: "malformed", 4: "missing_token", 6: "missing_token"}


def test_template_coverage(spark):
    homes = spark.createDataFrame([(1,), (2,), (2,)], "Id bigint")
    template = spark.createDataFrame([(2,), (3,)], "Id bigint")
    got = {r["Id"]: r["status"] for r in cleaning.template_coverage(homes, template).collect()}
    assert got == {1: "not_in_template", 3: "not_to_score"}


def test_approx_quantile_rank_error(spark):
    vals = list(range(1, 5001))
    df = spark.createDataFrame([(float(v),) for v in vals], "a double")
    r = profiling.approx_quantiles(df).first()
    for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
        assert abs(got - q * 5000) <= 0.001 * 5000 + 1


def test_approx_distinct_within_bound(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7000).alias("a"), F.lit(None).cast("string").alias("b"))
    got = {r["column_name"]: r["approx_distinct"] for r in profiling.approx_distinct(df).collect()}
    assert abs(got["a"] - 7000) <= 0.15 * 7000 and got["b"] == 0


def test_drop_nothing_when_rows_complete(edge):
    assert math.isclose(cleaning.drop_incomplete(edge, ["k"]).count(), 5)


def test_neighborhood_summary_merges_spellings(spark, small_dir):
    import pandas as pd
    from hedonic.plans import exploration
    got = {r["neighborhood"]: r for r in exploration.neighborhood_price_summary(spark, small_dir).collect()}
    raw = pd.read_parquet(f"{small_dir}/home_sales.parquet", columns=["Id", "Neighborhood", "SalePrice"])
    raw = raw.drop_duplicates()
    raw["key"] = raw["Neighborhood"].str.strip().str.lower()
    for key, grp in raw.groupby("key", dropna=False):
        if isinstance(key, float):
            continue
        row = got[key]
        assert row["sales"] == len(grp) and row["spellings"] == grp["Neighborhood"].nunique()
        assert row["priced"] == grp["SalePrice"].notna().sum()
        prices = grp["SalePrice"].dropna().sort_values().to_numpy()
        if len(prices):
            assert row["mean_price"] == pytest.approx(prices.mean())
            rank = int(np.searchsorted(prices, row["median_price"], side="right"))
            assert abs(rank - 0.5 * len(prices)) <= 0.001 * len(prices) + 1


def test_numeric_indexer_agrees_with_table_and_rejects_unseen(spark):
    df = spark.createDataFrame([(9,), (10,), (2,), (2,), (None,)], "v int")
    model = feats.numeric_indexer(["v"]).fit(df.na.drop())
    table = {r["value"]: r["index"] for r in feats.category_index(df, ["v"], as_text=True, spare=False).collect()}
    assert {label: i for i, label in enumerate(model.labelsArray[0])} == table
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([(7,)], "v int")).collect()


def test_selection_drops_exactly_the_weak_columns(spark, small_dir):
    from hedonic.plans import exploration
    decisions, pruned = exploration.selection(spark, small_dir, 0.1)
    dropped = {r["column_name"] for r in decisions.collect() if not r["keep"]}
    assert dropped and set(pruned.columns) == set(exploration.Inputs(spark, small_dir).sales.columns) - dropped


def test_a_coarse_scan_is_dealt_out_by_rows_and_copies_are_spread(spark, monkeypatch):
    from hedonic.sources import tables
    monkeypatch.setattr(tables, "TASK_ROWS", 50)
    same = spark.range(0, 1000, 1, 8).select(F.lit(7).alias("a"))
    parts = [len(p) for p in tables.balanced(same).rdd.glom().collect()]
    assert len(parts) == 20 and sum(parts) == 1000 and max(parts) <= 150


@pytest.mark.parametrize("sent", [100, 1])
def test_large_tables_lose_their_copies_without_moving_other_rows(spark, sent):
    from hedonic.operators.cleaning import dedup_rows
    rows = [(i, None if i % 3 else "a", float("nan") if i % 2 else -0.0) for i in range(300)]
    copies = [rows[7]] * 50 + [(8, "a", 0.0), (8, "a", -0.0)] + rows[:5]
    table = spark.createDataFrame(rows + copies, "id int, name string, size double").repartition(6)
    left = dedup_rows(table, task_rows=50, sent_hashes=sent)
    assert left.columns == table.columns
    found, wanted = (sorted(map(str, d.withColumn("size", F.col("size") + 0.0).collect())) for d in (left, table.distinct()))
    assert found == wanted and len(found) == 301
    if sent == 100:
        again = table.exceptAll(table.distinct()).count()
        moved = [len(p) for p in left.rdd.glom().collect()]
        assert again == 56 and len(moved) > 6 and sum(moved[:6]) == 294
