"""Approximate quantiles from sketches that can be kept and merged, for example one per month."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import materialize, release

# Values a sketch keeps at least.  Up to that many values its quantiles are exact; beyond,
# ranks are off by less than 0.0004 of the number of values, at some 200 kB a sketch.
SKETCH_SIZE = 8192


def quantile_sketches(long: DataFrame, *keys: str) -> DataFrame:
    """One sketch of the non-missing values of ``long`` (feature, value) per feature and combination of ``keys``."""
    return long.where(F.col("value").isNotNull()).groupBy(*keys, "feature").agg(F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per feature for all values behind ``sketches``."""
    return sketches.groupBy("feature").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def sketched_quantiles(sketches: DataFrame, probs: Mapping[str, float]) -> DataFrame:
    """Quantiles per feature, interpolated between the two values around ``q * (n - 1)`` as the exact ones are.

    Spark reads a sketch at fixed ranks only, so the number of values behind each
    sketch, one per feature, is looked up first.
    """
    kept = materialize(sketches.withColumn("_n", F.kll_sketch_get_n_double("sketch")), "sketches")
    sizes = [r["_n"] for r in kept.select("_n").where("_n > 0").distinct().collect()]

    def quantile(q: float, n: int) -> Column:
        at = q * (n - 1)
        # the middle of a value's share of ranks, so that rounding can't reach its neighbours
        low, high = (F.kll_sketch_get_quantile_double("sketch", F.lit((position + 0.5) / n)) for position in (math.floor(at), math.ceil(at)))
        return low + F.lit(at - math.floor(at)) * (high - low)

    of_its_size = lambda q: F.coalesce(*[F.when(F.col("_n") == n, quantile(q, n)) for n in sizes], F.lit(None).cast("double"))
    found = materialize(kept.select("feature", *[of_its_size(q).alias(name) for name, q in probs.items()]).coalesce(1), "sketched")
    release(kept)
    return found
