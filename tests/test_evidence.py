"""Comparable rows and listing history on small rows made for the test."""

import datetime as dt
import random

from hedonic.operators.comparables import nearest_rows
from hedonic.plans import evidence


def test_nearest_rows_equal_brute_force_with_ties_and_a_hot_group(spark):
    draw = random.Random(4)
    others = [(draw.choice("aaaab") if draw.random() < 0.95 else None, draw.choice([None, *range(0, 60, 3)]),
               draw.randint(1, 40), draw.randint(1, 3)) for _ in range(600)]
    rows = [(i, draw.choice(["a", "b", "c", None]), draw.choice([None, *range(-5, 70)])) for i in range(150)]
    found = nearest_rows(spark.createDataFrame(rows, "row long, place string, area int"),
                         spark.createDataFrame(others, "place string, area int, id int, price int"),
                         ["place"], "area", ["id", "price"], 4)
    expected = set()
    for row, place, area in rows:
        if place is not None and area is not None:
            fits = sorted((abs(a - area), i, p, a) for g, a, i, p in others if g == place and a is not None)[:4]
            expected |= {(row, rank, *f[1:]) for rank, f in enumerate(fits, 1)}
    assert {(r["row"], r["rank"], *r["near"]) for r in found.collect()} == expected


def test_sales_are_compared_without_moving_their_other_attributes(spark, small_dir):
    plan = evidence.comparable_sales(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert moved and not any("LotArea#" in line for line in moved)
