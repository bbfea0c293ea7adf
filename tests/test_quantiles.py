"""Exact quantiles of crowded and widely spread numbers, made up for the test."""

import numpy as np
import pytest

from hedonic.operators.profiling import delivered_summary, exact_quantiles


@pytest.mark.parametrize("buckets", [64, 4096])
def test_quantiles_equal_numpy(spark, buckets):
    draw = np.random.default_rng(1)
    crowded = np.concatenate([1 + draw.random(900) * 1e-12, [1e300, -1e300, 0.0, -5e-324]])
    wide = np.concatenate([10.0 ** draw.uniform(-300, 300, 500), -10.0 ** draw.uniform(-300, 300, 403), [0.0]])
    whole = draw.integers(-5, 5, 904).astype(float)
    rows = list(zip(crowded.tolist(), wide.tolist(), whole.tolist()))
    table = spark.createDataFrame([*rows, (None, float("nan"), None)], "crowded double, wide double, whole double")
    found = {(r["column_name"], r["q"]): r["value"] for r in
             exact_quantiles(table, table.columns, (0.0, 0.25, 0.5, 0.9, 1.0), buckets).collect()}
    for name, values in zip(table.columns, (crowded, wide, whole)):
        for q in (0.0, 0.25, 0.5, 0.9, 1.0):
            assert found[name, q] == pytest.approx(np.quantile(values, q), rel=1e-15, abs=0)


def test_numbers_that_arrive_as_text(spark):
    table = spark.createDataFrame([(" 3 ",), ("+4.5",), ("-.5",), ("NA",), ("1e3",), ("",), (None,)], "`lot area` string")
    found = delivered_summary(table).first()
    assert (found["count"], found["numbers"], found["mean"], found["p50"], found["min_text"]) == (6, 2, 3.75, 3.75, "")
    assert delivered_summary(table.limit(0)).first()["numbers"] == 0
