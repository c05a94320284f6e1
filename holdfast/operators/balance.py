"""Reports on a split: strata balance, top strata and signals, segments, campaign slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .checks import CONTROL, GROUP, TEST, clean_value

MISSING = "MISSING"


def group_summary(df: DataFrame, group_col: str = GROUP, label_col: str | None = None) -> DataFrame:
    """Rows per group with their share of all rows, largest first."""
    keys = [label_col, group_col] if label_col else [group_col]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("subs_cnt"))
    total = F.sum("subs_cnt").over(Window.partitionBy())
    return counts.withColumn("subs_share", F.round(F.col("subs_cnt") / total, 6)).orderBy(
        F.col("subs_cnt").desc(), F.col(group_col).asc()
    )


def strata_balance(df: DataFrame, key: str = "strata_key", group_col: str = GROUP) -> DataFrame:
    """Control and test counts and control share per stratum."""
    g = F.col(group_col)
    counts = df.groupBy(key).agg(
        F.count_if(g == CONTROL).cast("bigint").alias("control"), F.count_if(g == TEST).cast("bigint").alias("test")
    )
    total = F.col("control") + F.col("test")
    return counts.select(
        key, "control", "test", total.alias("total"), F.try_divide(F.col("control").cast("double"), total).alias("control_share")
    )


def max_strata_deviation(balance: DataFrame, share: float) -> DataFrame:
    return balance.agg(
        F.max(F.abs(F.col("control_share") - F.lit(float(share)))).alias("max_abs_deviation"),
        F.count(F.lit(1)).cast("bigint").alias("n_strata"),
    )


def top_strata(balance: DataFrame, n: int = 15, key: str = "strata_key") -> DataFrame:
    """The ``n`` largest strata, ties by key; a top-k report."""
    w = Window.orderBy(F.col("total").desc(), F.col(key).asc())
    return (
        balance.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("rank", key, "total", "control", "control_share")
    )


def largest_ks_gaps(ks: DataFrame, n: int = 10) -> DataFrame:
    """The features with the largest KS statistics, significant or not; a top-k report."""
    w = Window.orderBy(F.col("ks_stat").desc(), F.col("feature").asc())
    ranked = ks.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("rank", "feature", "ks_stat", "fdr_q_value", "ks_significant_0_05")


def top_ks_signals(ks: DataFrame, n: int = 15) -> DataFrame:
    """Lowest q-values, scored ``-log10(max(q, 1e-12))``; a top-k report."""
    w = Window.orderBy(F.col("fdr_q_value").asc(), F.col("feature").asc())
    return (
        ks.where(F.col("fdr_q_value").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(
            "rank",
            "feature",
            "fdr_q_value",
            "ks_stat",
            (-F.log10(F.greatest(F.col("fdr_q_value"), F.lit(1e-12)))).alias("score"),
        )
    )


def segment_balance(df: DataFrame, columns: Sequence[str], group_col: str = GROUP) -> DataFrame:
    """Level shares (percent) in control and test per segment column, with the largest gap."""
    prepared = df.where(F.col(group_col).isin(CONTROL, TEST)).select(
        F.col(group_col).alias("_g"), *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in columns]
    )
    long = prepared.unpivot(["_g"], list(columns), "feature", "level")
    counts = long.groupBy("feature", "level").agg(
        F.count_if(F.col("_g") == CONTROL).alias("_c"), F.count_if(F.col("_g") == TEST).alias("_t")
    )
    # per-feature totals and the largest gap come from aggregates joined back
    # (one row per feature), not from windows over every level of a column
    totals = counts.groupBy("feature").agg(F.sum("_c").alias("_ct"), F.sum("_t").alias("_tt"))
    shares = counts.join(F.broadcast(totals), "feature").withColumns(
        {
            "control_pct": F.when(F.col("_ct") > 0, F.col("_c") * 100.0 / F.col("_ct")).otherwise(F.lit(0.0)),
            "test_pct": F.when(F.col("_tt") > 0, F.col("_t") * 100.0 / F.col("_tt")).otherwise(F.lit(0.0)),
        }
    ).withColumn("gap", F.abs(F.col("control_pct") - F.col("test_pct")))
    widest = shares.groupBy("feature").agg(F.max("gap").alias("max_gap"))
    return shares.join(F.broadcast(widest), "feature").select(
        "feature", "level", "control_pct", "test_pct", "gap", "max_gap"
    )


def campaign_slice(df: DataFrame, rule: Column, features: Sequence[str], group_col: str = GROUP) -> DataFrame:
    """Apply a campaign's targeting rule to both groups and compare feature means inside it."""
    inside = df.where(F.coalesce(rule, F.lit(False)))
    long = inside.select(F.col(group_col).alias("_g"), *[clean_value(c).alias(c) for c in features]).unpivot(
        ["_g"], list(features), "feature", "value"
    )
    g = F.col("_g")
    stats = long.groupBy("feature").agg(
        F.count(F.when(g == CONTROL, F.col("value"))).cast("bigint").alias("control_n"),
        F.count(F.when(g == TEST, F.col("value"))).cast("bigint").alias("test_n"),
        F.avg(F.when(g == CONTROL, F.col("value"))).alias("control_mean"),
        F.avg(F.when(g == TEST, F.col("value"))).alias("test_mean"),
    )
    # every feature appears even when the rule selects nobody
    spark = df.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(stats, "feature", "left").select(
        "feature",
        F.coalesce("control_n", F.lit(0)).cast("bigint").alias("control_n"),
        F.coalesce("test_n", F.lit(0)).cast("bigint").alias("test_n"),
        "control_mean",
        "test_mean",
    )
    return out.withColumn("mean_diff", F.col("test_mean") - F.col("control_mean"))
