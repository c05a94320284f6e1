"""Strata design analysis: how finely a set of columns cuts the population.

The population is counted once at the finest grain (all columns of all
designs); every design's strata then come from that aggregate, so the number
of scans does not grow with the number of designs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import MISSING, strata_key
from ..functions.stats import ks_p_value_column
from ..settings import DesignThresholds, SplitSettings
from ..sources.workspace import materialize, release
from .allocation import HEX, rank_within_stratum
from .checks import GROUP, bh_qvalues, compare_arms, long_values, value_counts

SMALL = (5, 10, 20, 50)


def finest_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cols = list(dict.fromkeys(columns))
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))


def design_sizes(finest: DataFrame, designs: Mapping[str, Sequence[str]]) -> DataFrame:
    """(design, strata_key, n) for every design, from one pass over the finest counts."""
    exploded = finest.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("design"), strata_key(cols).alias("strata_key")) for name, cols in designs.items()])
        ).alias("_d"),
    )
    return exploded.groupBy("_d.design", "_d.strata_key").agg(F.sum("_rows").cast("bigint").alias("n"))


def size_summary(sizes: DataFrame) -> DataFrame:
    """Per design: count, spread and small-strata measures of the strata sizes."""
    n = F.col("n")
    total = F.sum(n)
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("n_strata"),
        F.avg(n.cast("double")).alias("mean_strata_size"),
        F.percentile(n, 0.5).alias("median_strata_size"),
        F.percentile(n, 0.1).alias("p10_strata_size"),
        F.percentile(n, 0.9).alias("p90_strata_size"),
        F.max(n).cast("bigint").alias("largest_stratum"),
    ]
    for t in SMALL:
        aggs.append(F.count_if(n < t).cast("bigint").alias(f"strata_lt_{t}"))
        aggs.append((F.coalesce(F.sum(F.when(n < t, n)), F.lit(0)) * 100.0 / total).alias(f"rows_share_lt_{t}_pct"))
    return sizes.groupBy("design").agg(*aggs)


def design_recommendation(t: DesignThresholds = DesignThresholds()) -> Column:
    return (
        F.when(
            (F.col("rows_share_lt_10_pct") > t.reject_rows_share_lt_10_pct) | (F.col("median_strata_size") < t.reject_median_size),
            F.lit("reject"),
        )
        .when(F.col("rows_share_lt_20_pct") > t.borderline_rows_share_lt_20_pct, F.lit("borderline"))
        .otherwise(F.lit("accept"))
    )


def theoretical_groups(finest: DataFrame, designs: Mapping[str, Sequence[str]]) -> DataFrame:
    """(design, product of level counts with MISSING as a level), exact as decimal(38,0)."""
    cols = list(dict.fromkeys(c for cs in designs.values() for c in cs))
    levels = finest.agg(
        *[F.count_distinct(F.coalesce(F.col(c).cast("string"), F.lit(MISSING))).alias(c) for c in cols]
    )
    rows = []
    for name, cs in designs.items():
        prod = F.lit(1).cast("decimal(38,0)")
        for c in cs:
            prod = (prod * F.col(c).cast("decimal(38,0)")).cast("decimal(38,0)")
        rows.append(F.struct(F.lit(name).alias("design"), prod.alias("theoretical_max_groups")))
    return levels.select(F.explode(F.array(*rows)).alias("_t")).select("_t.*")


def capacity_table(finest: DataFrame, designs: Mapping[str, Sequence[str]]) -> DataFrame:
    summary = size_summary(design_sizes(finest, designs))
    theory = theoretical_groups(finest, designs)
    spark = finest.sparkSession
    meta = spark.createDataFrame(
        [(name, ", ".join(cs), len(cs), i) for i, (name, cs) in enumerate(designs.items())],
        "design string, columns string, n_columns int, _order int",
    )
    return (
        meta.join(theory, "design")
        .join(summary, "design")
        .select(
            "design",
            "columns",
            "n_columns",
            "theoretical_max_groups",
            F.col("n_strata").alias("observed_strata_in_slice"),
            "median_strata_size",
            "rows_share_lt_10_pct",
            "rows_share_lt_20_pct",
            "_order",
        )
    )


def capacity_recommendation(capacity: DataFrame, baseline: str, t: DesignThresholds = DesignThresholds()) -> DataFrame:
    """Compare each design with the baseline row; the thresholds are literal, as configured."""
    # the baseline is a single row; fold it onto every design with a window instead of a join
    stacked = capacity.withColumn("_is_base", F.col("design") == F.lit(baseline))
    everywhere = Window.partitionBy()
    b_strata = F.max(F.when(F.col("_is_base"), F.col("observed_strata_in_slice"))).over(everywhere)
    b_share = F.max(F.when(F.col("_is_base"), F.col("rows_share_lt_10_pct"))).over(everywhere)
    rec = (
        F.when(F.col("_is_base"), F.lit("baseline"))
        .when(
            (F.col("median_strata_size") < t.capacity_reject_median_size)
            | (F.col("rows_share_lt_10_pct") >= t.capacity_reject_rows_share_lt_10),
            F.lit("reject"),
        )
        .when(
            (F.col("observed_strata_in_slice") > b_strata * t.capacity_strata_growth)
            | (F.col("rows_share_lt_10_pct") > b_share + t.capacity_share_growth),
            F.lit("borderline"),
        )
        .otherwise(F.lit("allowed"))
    )
    return stacked.withColumn("recommendation", rec).drop("_is_base")


def nested_trial(hashed: DataFrame, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Split ``hashed`` once per nested strata design and find where control and test stop matching.

    Design k uses the first k of the settings' strata columns.  All designs are split
    and compared in one pass, each with q-values of its own.  ``recommended`` marks the
    finest design up to which every one is balanced.
    """
    strata = settings.strata
    designs = [
        F.struct(F.lit(k).alias("depth"), strata_key(strata[:k]).alias("strata_key"))
        for k in range(len(strata) + 1)
    ]
    units = hashed.select("subs_id", HEX, *settings.ks_features, F.explode(F.array(*designs)).alias("_d"))
    units = units.select("subs_id", HEX, *settings.ks_features, "_d.*")
    split = materialize(rank_within_stratum(units, settings.control_share, within=("depth",)), "nested-splits")
    sizes = split.groupBy("depth").agg(F.count_distinct("strata_key").alias("strata"), F.count_if(F.col("is_control") == 1).alias("control_n"))
    long = long_values(split, settings.ks_features, ("depth", GROUP))
    found = compare_arms(value_counts(long.withColumn("feature", F.concat_ws("|", "depth", "feature"))))
    p_value = ks_p_value_column(F.col("control_n"), F.col("test_n"), F.col("ks_stat"), settings.ks_exact_max_n)
    part = lambda n: F.split("feature", r"\|")[n]
    found = bh_qvalues(found.select(part(0).cast("int").alias("depth"), part(1).alias("feature"), "ks_stat", p_value.alias("p_value")), within=("depth",))
    worst = F.min(F.struct((-F.col("ks_stat")).alias("_less"), F.col("feature").alias("name")))
    checked = found.groupBy("depth").agg(
        F.max("ks_stat").alias("max_ks_stat"), worst["name"].alias("worst_feature"), F.count_if(F.col("fdr_q_value") < settings.ks_alpha).alias("ks_significant")
    )
    report = sizes.join(checked, "depth", "left").withColumn("ks_significant", F.coalesce("ks_significant", F.lit(0)))
    added = F.get(F.array(F.lit(None).cast("string"), *map(F.lit, strata)), F.col("depth"))
    report = report.withColumns({"added_column": added, "balanced": F.col("ks_significant") == 0}).withColumnRenamed("depth", "k")
    first_bad = F.min(F.when(~F.col("balanced"), F.col("k"))).over(Window.partitionBy())  # one row per design
    trial = materialize(report.withColumn("recommended", F.col("k") == F.coalesce(first_bad, F.lit(len(designs))) - 1).coalesce(1), "trial-report")
    release(split)
    return trial
