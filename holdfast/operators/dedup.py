"""One row per key, and the keys that repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row that sorts first on ``order`` (ascending, nulls last).

    ``order`` defaults to every other column in table order, so the choice
    among differing copies is deterministic and exact repeats collapse.
    Spark orders NaN after every number.  ``row_number() == 1`` plans as a
    partial ``WindowGroupLimit`` before the shuffle, so a key with many
    copies is cut down map-side.
    """
    keys = list(keys)
    order = [c for c in (order if order is not None else df.columns) if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def duplicate_ids(df: DataFrame, key: str = "subs_id") -> DataFrame:
    """Keys with at least two rows and their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def distinct_ids(df: DataFrame, key: str = "subs_id") -> DataFrame:
    return df.select(key).distinct()


def assert_unique(df: DataFrame, key: str = "subs_id", limit: int = 10) -> None:
    """Raise, naming up to ``limit`` repeated keys, when any key repeats."""
    repeated = [r[key] for r in duplicate_ids(df, key).orderBy(key).limit(limit).collect()]
    if repeated:
        raise ValueError(f"repeated {key} in batch, e.g. {repeated}")
