"""Balance checks: sample ratio mismatch, two-sample KS with false-discovery q-values.

Units never leave the executors: the checks aggregate counts per group and
per (feature, value), take running sums in value order, and only the
per-feature statistics meet the p-value functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from ..functions.hashing import hash_hex
from ..functions.stats import ks_p_value_column, srm_p_value_udf
from .ordering import exact_quantiles, running_totals

CONTROL, TEST = "control", "test"
GROUP = "experiment_group"

KS_SCHEMA = StructType(
    [
        StructField("feature", StringType()),
        StructField("ks_stat", DoubleType()),
        StructField("p_value", DoubleType()),
        StructField("control_mean", DoubleType()),
        StructField("test_mean", DoubleType()),
        StructField("control_median", DoubleType()),
        StructField("test_median", DoubleType()),
        StructField("control_n", LongType()),
        StructField("test_n", LongType()),
        StructField("fdr_q_value", DoubleType()),
        StructField("ks_significant_0_05", BooleanType()),
    ]
)


def clean_value(c: str) -> Column:
    """Feature as double with NaN as NULL."""
    v = F.col(c).cast("double")
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def long_values(df: DataFrame, features: Sequence[str], keep: Sequence[str] = (GROUP,)) -> DataFrame:
    """Unpivot features to (feature, value) rows; NaN becomes NULL."""
    prepared = df.select(*keep, *[clean_value(c).alias(c) for c in features])
    return prepared.unpivot(list(keep), list(features), "feature", "value")


# ---------------------------------------------------------------- SRM


def srm_chi2(control: Column, test: Column, share: float) -> Column:
    """Chi-square of two group counts against the control share; NULL without units."""
    c, t = control.cast("double"), test.cast("double")
    total = c + t
    exp_c, exp_t = total * F.lit(share), total * F.lit(1.0 - share)
    return F.when(total > 0, (c - exp_c) ** 2 / exp_c + (t - exp_t) ** 2 / exp_t)


def srm_check(df: DataFrame, share: float, group_col: str = GROUP) -> DataFrame:
    """One row: group counts and shares, chi-square and its p-value; other labels ignored."""
    g = F.col(group_col)
    counts = df.agg(
        F.count_if(g == CONTROL).cast("bigint").alias("control_count"),
        F.count_if(g == TEST).cast("bigint").alias("test_count"),
    )
    c, t = F.col("control_count").cast("double"), F.col("test_count").cast("double")
    total = c + t
    out = counts.select(
        "control_count",
        "test_count",
        F.when(total > 0, c / total).otherwise(F.lit(0.0)).alias("control_share"),
        F.when(total > 0, t / total).otherwise(F.lit(0.0)).alias("test_share"),
        srm_chi2(c, t, float(share)).alias("chi2"),
    )
    return out.withColumn("p_value", F.when(F.col("chi2").isNotNull(), srm_p_value_udf(F.col("chi2"))))


# ---------------------------------------------------------------- per-group summaries


def arm_summary(df: DataFrame, features: Sequence[str], group_col: str = GROUP) -> DataFrame:
    """Per (feature, group present): non-missing count, mean and exact median."""
    long = long_values(df, features, [group_col]).withColumnRenamed(group_col, "experiment_group")
    stats = long.groupBy("feature", "experiment_group").agg(
        F.count("value").cast("bigint").alias("n"), F.avg("value").alias("mean")
    )
    medians = exact_quantiles(long, ["feature", "experiment_group"], "value", {"median": 0.5})
    return stats.join(medians, ["feature", "experiment_group"], "left").select("feature", "experiment_group", "n", "mean", "median")


# ---------------------------------------------------------------- KS


def value_counts(long: DataFrame) -> DataFrame:
    """Per feature and value, how many control and test units have it (columns ``c`` and ``t``)."""
    g = F.col(GROUP)
    return (
        long.where(F.col("value").isNotNull() & g.isin(CONTROL, TEST))
        .groupBy("feature", "value")
        .agg(F.count_if(g == CONTROL).alias("c"), F.count_if(g == TEST).alias("t"))
    )


def compare_arms(counts: DataFrame) -> DataFrame:
    """Per feature with values in both groups: sizes, means, medians and the KS statistic.

    ``counts`` has one row per feature and distinct value.  Running counts in
    value order give both ECDFs, whose gap is compared in integers,
    ``|cum_c * n_t - cum_t * n_c|``, before dividing, and the order statistics
    around each median, so one pass over the counts answers everything.
    """
    total = lambda c: F.sum(F.when(F.col(c) > 0, F.col(c) * F.col("value")))
    ordered = running_totals(
        counts,
        "value",
        "value",
        {"c": "c", "t": "t"},
        group_col="feature",
        extra_stats={"n_c": F.sum("c"), "n_t": F.sum("t"), "sum_c": total("c"), "sum_t": total("t")},
    )
    sizes = counts.sparkSession.createDataFrame(
        [(k, r["n_c"], r["n_t"], r["sum_c"] / r["n_c"], r["sum_t"] / r["n_t"]) for k, r in ordered.stats.items() if r["n_c"] and r["n_t"]],
        "feature string, control_n bigint, test_n bigint, control_mean double, test_mean double",
    )
    gap = F.abs(F.col("c_cum") * F.col("test_n") - F.col("t_cum") * F.col("control_n"))

    def median(cumulated: str, n: str) -> Column:
        """Mean of the values of ranks (n + 1) div 2 and n div 2 + 1."""
        at = lambda rank: F.min(F.when(F.col(cumulated) >= F.expr(rank), F.col("value")))
        low, high = at(f"({n} + 1) div 2"), at(f"{n} div 2 + 1")
        return low + 0.5 * (high - low)

    per_feature = ordered.rows.join(F.broadcast(sizes), "feature").groupBy(*sizes.columns).agg(
        F.max(gap).alias("_gap"),
        median("c_cum", "control_n").alias("control_median"),
        median("t_cum", "test_n").alias("test_median"),
    )
    both = F.col("control_n").cast("double") * F.col("test_n").cast("double")
    return ordered.settled(per_feature.withColumn("ks_stat", F.col("_gap").cast("double") / both).drop("_gap"))


def ks_statistics(long: DataFrame) -> DataFrame:
    """Per feature: control and test sizes and the largest ECDF gap."""
    return compare_arms(value_counts(long)).select("feature", "control_n", "test_n", "ks_stat")


def bh_qvalues(df: DataFrame, p_col: str = "p_value", key: str = "feature", within: Sequence[str] = ()) -> DataFrame:
    """Benjamini-Hochberg q-values; NULL p-values keep NULL q and do not count.

    Each combination of the columns ``within`` is corrected on its own.  Runs on
    report tables, which have one row per test.
    """
    valid = F.col(p_col).isNotNull() & ~F.isnan(F.col(p_col))
    ranked = df.withColumn("_valid", valid)
    order = Window.partitionBy(*within, "_valid").orderBy(F.col(p_col).asc(), F.col(key).asc())
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    m = F.count(F.lit(1)).over(Window.partitionBy(*within, "_valid"))
    ranked = ranked.withColumn("_raw", F.col(p_col) * m / F.row_number().over(order))
    q = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.min("_raw").over(after)))
    return ranked.withColumn("fdr_q_value", F.when(F.col("_valid"), q)).drop("_valid", "_raw")


def ks_checks(
    df: DataFrame,
    features: Sequence[str],
    alpha: float = 0.05,
    exact_max_n: int = 10000,
    sample: DataFrame | None = None,
) -> DataFrame:
    """KS table, ordered by p-value.

    Statistic and p-value come from ``sample`` (long rows: feature,
    experiment_group, value) when given, else from all values; means,
    medians and counts always use all values.
    """
    table = compare_arms(value_counts(long_values(df, features)))
    if sample is not None:
        table = table.drop("ks_stat").join(ks_statistics(sample).toDF("feature", "_c", "_t", "ks_stat"), "feature")
    sizes = ("_c", "_t") if sample is not None else ("control_n", "test_n")
    table = table.withColumn("p_value", ks_p_value_column(*map(F.col, sizes), F.col("ks_stat"), exact_max_n))
    table = bh_qvalues(table)
    table = table.withColumn("ks_significant_0_05", F.col("fdr_q_value") < F.lit(alpha))
    return table.select(*KS_SCHEMA.fieldNames())


def sample_per_group(
    df: DataFrame,
    features: Sequence[str],
    cap: int = 100_000,
    salt: str = "ks_sample",
    id_col: str = "subs_id",
) -> DataFrame:
    """At most ``cap`` non-missing values per feature and group.

    The rows kept are those with the ``cap`` smallest salted hashes of
    (id, feature): a fixed function of the id and the feature, so reruns keep
    the same rows whatever the row order or partitioning.  Groups within the
    cap keep every row without ranking.  Larger groups are first cut by a hash
    threshold set a few standard deviations above the cap (hashes are uniform),
    checked to leave at least ``cap`` rows and widened to all rows otherwise,
    so the final ranking sees about ``cap`` rows per group, never the group.
    """
    long = long_values(df, features, [id_col, GROUP]).where(F.col("value").isNotNull())
    long = long.where(F.col(GROUP).isin(CONTROL, TEST))
    key = hash_hex(F.concat_ws("#", F.col(id_col).cast("string"), F.col("feature")), salt, "md5")
    # leading 13 hex digits as a uniform fraction in [0, 1)
    frac = F.conv(F.substring(key, 1, 13), 16, 10).cast("double") / float(16**13)
    keyed = long.withColumns({"_key": key, "_frac": frac})
    sizes = {(r["feature"], r[GROUP]): r["n"] for r in keyed.groupBy("feature", GROUP).agg(F.count(F.lit(1)).alias("n")).collect()}

    def threshold(n: int) -> float:
        return 1.0 if n <= cap else min(1.0, (cap + 6.0 * cap**0.5 + 10.0) / n)

    limits = {k: threshold(n) for k, n in sizes.items()}

    def limit_expr(lims):
        expr = F.lit(1.0)
        for (f, g), t in lims.items():
            expr = F.when((F.col("feature") == f) & (F.col(GROUP) == g), F.lit(t)).otherwise(expr)
        return expr

    if any(t < 1.0 for t in limits.values()):
        kept = keyed.where(F.col("_frac") < limit_expr(limits)).groupBy("feature", GROUP).count().collect()
        kept_n = {(r["feature"], r[GROUP]): r["count"] for r in kept}
        limits = {k: (t if kept_n.get(k, 0) >= cap else 1.0) for k, t in limits.items()}
    small = [k for k, n in sizes.items() if n <= cap]
    is_small = F.lit(False)
    for f, g in small:
        is_small = is_small | ((F.col("feature") == f) & (F.col(GROUP) == g))
    candidates = keyed.where(F.col("_frac") < limit_expr(limits))
    w = Window.partitionBy("feature", GROUP).orderBy("_key", id_col)
    ranked = candidates.where(~is_small).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap).drop("_rn")
    picked = candidates.where(is_small).unionByName(ranked)
    return picked.select("feature", GROUP, F.col(id_col).alias("subs_id"), "value")


# ---------------------------------------------------------------- verdicts


def evaluate_checks(srm: DataFrame, ks: DataFrame, alpha: float = 0.05, srm_alpha: float = 0.05) -> DataFrame:
    """One row of flags from the one-row SRM table and the KS table.

    Both inputs are tiny report tables; they are stacked and folded in one
    aggregate rather than joined.
    """
    srm_part = srm.select(
        F.col("p_value").alias("_p"), F.lit(None).cast("string").alias("_f"), F.lit(True).alias("_is_srm")
    )
    ks_part = ks.select(
        F.lit(None).cast("double").alias("_p"),
        F.when(F.col("fdr_q_value") < F.lit(alpha), F.col("feature")).alias("_f"),
        F.lit(False).alias("_is_srm"),
    )
    folded = srm_part.unionByName(ks_part).agg(
        F.max(F.when(F.col("_is_srm"), F.col("_p"))).alias("srm_p_value"),
        F.sort_array(F.collect_list("_f")).alias("significant_features"),
    )
    p = F.col("srm_p_value")
    return folded.select(
        F.coalesce(p < F.lit(srm_alpha), F.lit(False)).alias("srm_failed"),
        "srm_p_value",
        "significant_features",
        F.size("significant_features").cast("bigint").alias("n_significant"),
    )


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row report tables side by side, without a join.

    Each frame contributes its own columns; the stacked rows fold into one
    row, each column taking the single value its frame supplied.
    """
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    names = list(dict.fromkeys(c for f in frames for c in f.columns))
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])
