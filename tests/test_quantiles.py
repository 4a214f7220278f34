"""Exact quartiles selected by rank, against pandas."""

import math
import random

import pandas as pd

from docplane.operators.profile import numeric_summary


def test_quartiles_of_skewed_columns(spark):
    rng = random.Random(0)
    # half of the first column is one value; the second has gaps and NaN
    rows = [(7 if rng.random() < 0.5 else rng.randint(-50, 50), rng.choice([None, math.nan, rng.gauss(0, 1e6)]), None) for _ in range(5003)]
    df = spark.createDataFrame(rows, "a int, b double, c float").repartition(16)
    found = {r["column"]: r for r in numeric_summary(df).collect()}
    for i, name in enumerate("ab"):
        own = pd.Series([r[i] for r in rows], dtype=float).describe()
        for ours, theirs in {"count": "count", "mean": "mean", "std": "std", "min": "min", "q25": "25%", "q50": "50%", "q75": "75%", "max": "max"}.items():
            assert math.isclose(found[name][ours], own[theirs], rel_tol=1e-12), (name, ours)
    assert tuple(found["c"]) == ("c", 0, *[None] * 7)


def test_few_values(spark):
    one, = numeric_summary(spark.createDataFrame([(3,)], "x long")).collect()
    assert tuple(one) == ("x", 1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0)
    none, = numeric_summary(spark.createDataFrame([], "x long")).collect()
    assert tuple(none) == ("x", 0, *[None] * 7)
