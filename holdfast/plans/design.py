"""Design-study jobs: bands by quarters, strata fragmentation, capacity and column review.

The design population is the month's eligible extract, one row per
subscriber (the first copy in column order), with epoch dates decoded and
quantile bands.  It is materialized once per job; every design is then
derived from one finest-grain count of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions.buckets import fixed_bucket
from ..functions.dates import decode_epoch_columns
from ..operators import allocation, balance, checks, design
from ..operators.dedup import one_row_per_key
from ..operators.profile import column_stats
from ..operators.quantiles import quantile_buckets
from ..settings import (
    ARPU_QUANTILE_LABELS,
    CANDIDATE_STRATA,
    CORE_STRATA,
    TENURE_BUCKETS,
    TRAFFIC_QUANTILE_LABELS,
    DesignThresholds,
    SplitSettings,
)
from ..sources import workspace, writers
from ..sources.tables import COLUMN_POLICY, read_table
from . import common
from .common import REPORT_MONTH, month_of
from .profiling import extract

REVENUE_CANDIDATES = ("revenue_total_interconnect", "revenue_total")


def with_quantile_buckets(df: DataFrame) -> DataFrame:
    """Tenure by fixed edges; revenue and traffic by equal-count quarters of positive values."""
    revenue = common.first_present(df, REVENUE_CANDIDATES)
    banded = quantile_buckets(
        df,
        {
            "arpu_bucket": (revenue, ARPU_QUANTILE_LABELS, "ARPU_ZERO"),
            "traffic_bucket": ("usage_internet", TRAFFIC_QUANTILE_LABELS, "TRAFFIC_ZERO"),
        },
    )
    return banded.withColumns(
        {"tenure_bucket": fixed_bucket("lifetime_total", TENURE_BUCKETS), "revenue_source": F.lit(revenue)}
    )


def design_population(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, materialized: bool = True) -> DataFrame:
    """Eligible extract, one row per subscriber, dates decoded, quantile bands added."""
    rows = one_row_per_key(extract(spark, tables_dir, report_month), ["subs_id"])
    rows = decode_epoch_columns(rows)
    if materialized:
        rows = workspace.materialize(rows)
    banded = with_quantile_buckets(rows)
    return workspace.materialize(banded) if materialized else banded


def quantile_behavior_buckets(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Design bands per subscriber of the design population."""
    pop = design_population(spark, tables_dir, report_month)
    return pop.select("subs_id", "tenure_bucket", "arpu_bucket", "traffic_bucket", "revenue_source")


def _extended(summary: DataFrame, n_features: dict[str, int]) -> DataFrame:
    nf = F.lit(None).cast("int")
    for name, n in n_features.items():
        nf = F.when(F.col("design") == name, F.lit(n)).otherwise(nf)
    return summary.select(
        "design",
        nf.alias("n_features_in_strata"),
        "n_strata",
        "median_strata_size",
        "p10_strata_size",
        "p90_strata_size",
        "strata_lt_10",
        "strata_lt_50",
        "rows_share_lt_5_pct",
        "rows_share_lt_10_pct",
        "rows_share_lt_20_pct",
        "rows_share_lt_50_pct",
    )


def strata_design_summary(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Number and size spread of the core design's strata."""
    pop = design_population(spark, tables_dir, report_month)
    designs = {"core_v1": CORE_STRATA}
    s = design.size_summary(design.design_sizes(design.finest_counts(pop, CORE_STRATA), designs))
    return s.select(
        "design", "n_strata", "mean_strata_size", "median_strata_size", "p10_strata_size", "p90_strata_size",
        "strata_lt_5", "strata_lt_10", "strata_lt_50", "largest_stratum",
    )


def strata_design_extended(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Core fragmentation including the percent of rows in small strata."""
    pop = design_population(spark, tables_dir, report_month)
    designs = {"current_core": CORE_STRATA}
    s = design.size_summary(design.design_sizes(design.finest_counts(pop, CORE_STRATA), designs))
    return _extended(s, {"current_core": len(CORE_STRATA)})


def design_verdict(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, thresholds: DesignThresholds = DesignThresholds()) -> DataFrame:
    """Accept, borderline or reject for the core design."""
    ext = strata_design_extended(spark, tables_dir, report_month)
    return ext.select("design", design.design_recommendation(thresholds).alias("recommendation"))


def comparison_designs(pop: DataFrame) -> dict[str, tuple[str, ...]]:
    present = [c for c in CANDIDATE_STRATA if c in pop.columns]
    designs = {"current_core": CORE_STRATA}
    for c in present:
        designs[f"core_plus_{c}"] = CORE_STRATA + (c,)
    designs["core_plus_all_candidates"] = CORE_STRATA + tuple(present)
    return designs


def compare_designs_from(pop: DataFrame, thresholds: DesignThresholds = DesignThresholds()) -> DataFrame:
    designs = comparison_designs(pop)
    finest = design.finest_counts(pop, [c for cs in designs.values() for c in cs])
    s = design.size_summary(design.design_sizes(finest, designs))
    ext = _extended(s, {k: len(v) for k, v in designs.items()})
    return ext.withColumn("recommendation", design.design_recommendation(thresholds))


def compare_designs(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Core design, core plus each candidate, core plus all candidates, with verdicts."""
    return compare_designs_from(design_population(spark, tables_dir, report_month))


def compare_designs_long(wide: DataFrame) -> DataFrame:
    """The same comparison as (design, metric, value) rows."""
    metrics = [c for c in wide.columns if c not in ("design", "recommendation")]
    return wide.select("design", *[F.col(c).cast("double") for c in metrics]).unpivot(["design"], metrics, "metric", "value")


def capacity_designs() -> dict[str, tuple[str, ...]]:
    return {
        "core_mandatory": CORE_STRATA,
        "core_plus_tranz_flag": CORE_STRATA + ("tranz_flag",),
        "core_plus_all_candidates": CORE_STRATA + CANDIDATE_STRATA,
    }


CAPACITY_COLUMNS = (
    "design", "columns", "n_columns", "theoretical_max_groups", "observed_strata_in_slice",
    "median_strata_size", "rows_share_lt_10_pct", "rows_share_lt_20_pct",
)


def capacity_from(pop: DataFrame, thresholds: DesignThresholds = DesignThresholds()) -> DataFrame:
    designs = {k: v for k, v in capacity_designs().items() if all(c in pop.columns for c in v)}
    finest = design.finest_counts(pop, [c for cs in designs.values() for c in cs])
    table = design.capacity_table(finest, designs)
    return design.capacity_recommendation(table, "core_mandatory", thresholds).orderBy("_order").drop("_order")


def design_capacity(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Possible against observed strata for the three capacity designs."""
    return capacity_from(design_population(spark, tables_dir, report_month)).select(*CAPACITY_COLUMNS)


def capacity_verdict(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Recommendation for each capacity design against the core baseline."""
    return capacity_from(design_population(spark, tables_dir, report_month)).select("design", "recommendation")


def _policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COLUMN_POLICY)


def annotate_policy_from(pop: DataFrame, policy: DataFrame) -> DataFrame:
    """Policy rows with presence, missing percent and distinct values measured on ``pop``."""
    names = [r["column_name"] for r in policy.select("column_name").collect()]
    present = [c for c in names if c in pop.columns]
    stats = column_stats(pop, present).select(
        F.col("feature").alias("column_name"),
        (F.col("missing") * 100.0 / F.col("rows")).alias("missing_pct"),
        "unique_values",
    )
    exists = F.col("column_name").isin(*present) if present else F.lit(False)
    return (
        policy.join(stats, "column_name", "left")
        .withColumn("exists_in_slice", exists)
        .select(
            "column_name",
            "column_type",
            "usage",
            "exists_in_slice",
            "missing_pct",
            "unique_values",
            F.when(F.col("exists_in_slice"), F.col("usage")).otherwise(F.lit("not_available")).alias("decision"),
        )
    )


def annotate_policy(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Column policy annotated with measures from the design population."""
    return annotate_policy_from(design_population(spark, tables_dir, report_month), _policy(spark, tables_dir))


def select_split_columns(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, thresholds: DesignThresholds = DesignThresholds()) -> DataFrame:
    """Pick strata and KS columns from the policy by presence, missingness and levels."""
    pop = design_population(spark, tables_dir, report_month)
    ann = annotate_policy_from(pop, _policy(spark, tables_dir))
    numeric = [f.name for f in pop.schema.fields if isinstance(f.dataType, NumericType)]
    is_num = F.col("column_name").isin(*numeric) if numeric else F.lit(False)
    strat_ok = (
        F.col("exists_in_slice")
        & (F.col("missing_pct") <= thresholds.max_missing_pct_for_strata)
        & (F.col("unique_values") <= thresholds.max_levels_for_strata)
    )
    selected = F.when(F.col("decision") == "stratify", F.coalesce(strat_ok, F.lit(False))).otherwise(
        F.col("exists_in_slice") & is_num
    )
    return ann.where(F.col("decision").isin("stratify", "ks_check")).select("column_name", "decision", selected.alias("selected"))


SUGGESTED = {
    "stratify": "mandatory_for_global_holdout",
    "candidate_stratify": "optional_candidate_or_campaign_specific",
    "ks_check": "monitor_after_split",
    "exclude": "do_not_use_in_split",
}


def field_review_from(ann: DataFrame) -> DataFrame:
    expr = F.lit("discuss")
    for usage, decision in reversed(list(SUGGESTED.items())):
        expr = F.when(F.col("usage") == usage, F.lit(decision)).otherwise(expr)
    return ann.select(
        F.col("column_name").alias("field_name"),
        F.col("column_type").alias("field_type"),
        F.col("usage").alias("current_role"),
        expr.alias("suggested_decision"),
        "exists_in_slice",
        "missing_pct",
        "unique_values",
    )


def field_review(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, out_dir: str | None = None) -> DataFrame:
    """Review sheet with a suggested decision per policy column, written as CSV."""
    review = field_review_from(annotate_policy(spark, tables_dir, report_month))
    writers.write_csv(review, f"{out_dir or workspace.new_work_dir(spark, 'field-review')}/field_review.csv")
    return review


def feature_impact_from(pop: DataFrame, policy: DataFrame, thresholds: DesignThresholds = DesignThresholds()) -> DataFrame:
    """For each non-core, non-excluded policy column: could it join the strata, at what cost."""
    rows = [r.asDict() for r in policy.select("column_name", "column_type", "usage").collect()]
    rows = [r for r in rows if r["column_name"] not in CORE_STRATA and r["usage"] != "exclude"]
    yes = [r["column_name"] for r in rows if r["column_name"] in pop.columns and r["usage"] != "ks_check"]
    designs = {"core_mandatory": CORE_STRATA}
    for c in yes:
        designs[f"add:{c}"] = CORE_STRATA + (c,)
    # over this many columns nearly every row is a stratum of its own, so each design counts the rows itself
    rows_as_counts = pop.select(*dict.fromkeys(c for cs in designs.values() for c in cs), F.lit(1).alias("_rows"))
    cap = design.capacity_recommendation(design.capacity_table(rows_as_counts, designs), "core_mandatory", thresholds)
    cap = cap.where(F.col("design") != "core_mandatory").select(
        F.substring_index(F.col("design"), ":", -1).alias("feature_name"),
        F.col("observed_strata_in_slice").alias("observed_strata_if_added"),
        F.col("theoretical_max_groups").alias("theoretical_max_groups_if_added"),
        F.col("median_strata_size").alias("median_strata_size_if_added"),
        F.col("rows_share_lt_10_pct").alias("rows_share_lt_10_pct_if_added"),
        F.col("rows_share_lt_20_pct").alias("rows_share_lt_20_pct_if_added"),
        F.col("recommendation").alias("_rec"),
    )
    spark = pop.sparkSession
    listed = spark.createDataFrame(
        [
            (
                r["column_name"],
                r["column_type"],
                r["usage"],
                "no" if r["column_name"] not in pop.columns else ("only_after_bucketing" if r["usage"] == "ks_check" else "yes"),
            )
            for r in rows
        ],
        "feature_name string, feature_type string, current_usage string, add_to_core_possible string",
    )
    possible = F.col("add_to_core_possible")
    return listed.join(cap, "feature_name", "left").select(
        "feature_name",
        "feature_type",
        "current_usage",
        "add_to_core_possible",
        "observed_strata_if_added",
        "theoretical_max_groups_if_added",
        "median_strata_size_if_added",
        "rows_share_lt_10_pct_if_added",
        "rows_share_lt_20_pct_if_added",
        F.when(possible == "yes", F.col("_rec")).when(possible == "no", F.lit("no_data")).otherwise(F.lit("bucket_or_monitor")).alias("recommendation"),
    )


def feature_addition_impact(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Fragmentation cost of adding each candidate policy column to the core strata."""
    return feature_impact_from(design_population(spark, tables_dir, report_month), _policy(spark, tables_dir))


def design_study(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, out_dir: str | None = None) -> DataFrame:
    """Design job: capacity with verdicts; comparison, impact and review written as CSV."""
    pop = design_population(spark, tables_dir, report_month)
    policy = _policy(spark, tables_dir)
    folder = out_dir or workspace.new_work_dir(spark, "design-study")
    writers.write_csv(compare_designs_from(pop), f"{folder}/compare_designs.csv")
    writers.write_csv(feature_impact_from(pop, policy), f"{folder}/feature_addition_impact.csv")
    writers.write_csv(field_review_from(annotate_policy_from(pop, policy)), f"{folder}/field_review.csv")
    return capacity_from(pop).select(*CAPACITY_COLUMNS, "recommendation")


# ---------------------------------------------------------------- design-time split


def study_rows(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """The whole month's eligible rows, history ignored, with the monthly job's bands."""
    month = month_of(report_month)
    rows = common.slice_rows(common.snapshot(spark, tables_dir), common.eligible_ids(spark, tables_dir, month), month)
    return common.with_behavior_buckets(rows, settings.revenue_source)


def study_split(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Whole-month split without history, on the monthly job's bands and core strata."""
    return allocation.stratified_assign(common.with_strata_key(study_rows(spark, tables_dir, report_month, settings), settings.strata), settings)


def strata_balance(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Control and test counts per stratum of the design split."""
    return balance.strata_balance(study_split(spark, tables_dir, report_month))


def max_strata_deviation(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Largest gap between a stratum's control share and the target."""
    return balance.max_strata_deviation(strata_balance(spark, tables_dir, report_month), settings.control_share)


def top_strata(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """The fifteen largest strata of the design split."""
    return balance.top_strata(strata_balance(spark, tables_dir, report_month))


def split_validation_study(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, out_dir: str | None = None, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Split the whole month without history, check it, save it, and return the verdict row."""
    split = workspace.materialize(study_split(spark, tables_dir, report_month, settings))
    folder = out_dir or workspace.new_work_dir(spark, "split-study")
    split.select("subs_id", "experiment_group", "split_hash", "strata_key").write.mode("errorifexists").parquet(f"{folder}/assignment")
    srm = checks.srm_check(split, settings.control_share)
    ks = checks.ks_checks(split, settings.ks_features, settings.ks_alpha, settings.ks_exact_max_n)
    dev = balance.max_strata_deviation(balance.strata_balance(split), settings.control_share)
    ks_counts = ks.agg(
        F.count(F.lit(1)).cast("bigint").alias("ks_features"),
        F.count_if(F.col("fdr_q_value") < settings.ks_alpha).cast("bigint").alias("ks_significant"),
    )
    size = split.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    merged = checks.combine_single_rows(
        size,
        srm.select("control_share", "test_share", F.col("p_value").alias("srm_p_value")),
        ks_counts,
        dev.select(F.col("max_abs_deviation").alias("max_strata_deviation")),
    )
    verdict = F.when(
        (F.col("srm_p_value") >= settings.srm_alpha) & (F.col("ks_significant") == 0), F.lit("pass")
    ).otherwise(F.lit("fail"))
    return merged.select(
        "rows", "control_share", "test_share", "srm_p_value", "ks_features", "ks_significant", "max_strata_deviation", verdict.alias("verdict")
    )


def strata_core_trial(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """How many strata columns the split can bear: the month split once per nested design, each checked for balance."""
    staged = workspace.materialize(allocation.with_split_hash(study_rows(spark, tables_dir, report_month, settings), settings), "trial")
    trial = design.nested_trial(staged, settings)
    workspace.release(staged)
    return trial.select("k", "added_column", "strata", "control_n", "max_ks_stat", "worst_feature", "ks_significant", "balanced", "recommended")


def largest_ks_gaps(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """The ten balance features on which the design split's groups differ most."""
    split = workspace.materialize(study_split(spark, tables_dir, report_month, settings), "study-split")
    gaps = balance.largest_ks_gaps(checks.ks_checks(split, settings.ks_features, settings.ks_alpha, settings.ks_exact_max_n))
    workspace.release(split)
    return gaps


def design_comparison_long(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """The design comparison as (design, metric, value) rows, for dashboards."""
    return compare_designs_long(compare_designs(spark, tables_dir, report_month))
