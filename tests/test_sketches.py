"""Quantile sketches against exact quantiles, also after merging."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.operators.profile import numeric_profile
from holdfast.operators.sketches import merge_sketches, quantile_sketches, sketched_quantiles

PROBS = {"low": 0.01, "mid": 0.5, "high": 0.99}


@pytest.mark.parametrize("n", [1, 2, 7, 480])
def test_short_columns_are_exact(spark, n):
    values = np.random.default_rng(n).normal(size=n)
    df = spark.createDataFrame([(float(v), None) for v in values] + [(None, None)], "x double, empty double")
    found = {r.feature: r for r in numeric_profile(df, ["x", "empty"], approx=True).collect()}
    assert [found["x"][p] for p in ("p01", "p50", "p99")] == pytest.approx(list(np.quantile(values, [0.01, 0.5, 0.99])))
    assert found["empty"].p50 is None


def test_merged_months_stay_within_a_thousandth_of_the_ranks(spark):
    n = 400_000
    long = spark.range(n).select((F.col("id") % 5).alias("month"), F.lit("x").alias("feature"), ((F.col("id") * 7919) % n).cast("double").alias("value"))
    merged = sketched_quantiles(merge_sketches(quantile_sketches(long, "month")), PROBS).first()
    for name, q in PROBS.items():
        assert (q - 0.001) * n <= merged[name] <= (q + 0.001) * n
