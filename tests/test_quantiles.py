"""Distributed exact percentiles against a brute-force computation."""

import math
import random

import pytest
from pyspark.sql import types as T

from shoplake.operators.quantiles import continuous_percentile, discrete_percentiles

FRACTIONS = [0.2, 0.25, 0.4, 0.5, 0.6, 0.75, 0.8]


def brute_discrete(values, f):
    v = sorted(values)
    n = len(v)
    for i, x in enumerate(v):
        if (i + 1) * 10**6 >= round(f * 10**6) * n:
            return x


def brute_median(values):
    v = sorted(values)
    pos = 0.5 * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def _frame(spark, groups):
    rows = [(g, float(x)) for g, vals in groups.items() for x in vals]
    schema = T.StructType([T.StructField("g", T.StringType()), T.StructField("x", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_discrete_and_median_match_brute_force(spark, seed, buckets):
    rnd = random.Random(seed)
    groups = {
        "ties": [rnd.choice([1, 2, 2, 3, 5]) for _ in range(rnd.randint(1, 40))],
        "spread": [round(rnd.uniform(0, 500), 2) for _ in range(rnd.randint(1, 60))],
        "one": [7.0],
        "hot": [1.0] * 30 + [2.0, 3.0],
    }
    df = _frame(spark, groups)
    cuts = {
        r["g"]: r["cuts"] for r in discrete_percentiles(df, ["x"], FRACTIONS, ["g"], buckets).collect()
    }
    meds = {
        r["g"]: r["percentile"] for r in continuous_percentile(df, ["x"], 0.5, ["g"], buckets).collect()
    }
    for g, vals in groups.items():
        assert cuts[g] == [brute_discrete(vals, f) for f in FRACTIONS], g
        assert meds[g] == pytest.approx(brute_median(vals)), g


def test_fraction_with_exact_boundary(spark):
    # 5 values: 60% of rows is exactly 3 rows, so the 0.6 percentile is the third value.
    df = _frame(spark, {"a": [10, 20, 30, 40, 50]})
    assert discrete_percentiles(df, ["x"], [0.6], ["g"]).first()["cuts"] == [30.0]
