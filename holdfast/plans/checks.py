"""Balance check jobs over the month's current assignment (history plus new splits)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import balance, checks
from ..sources import workspace
from ..settings import SEGMENT_COLUMNS, SplitSettings
from . import assignment
from .common import REPORT_MONTH


def _current(spark, tables_dir, report_month, settings, materialized: bool = False):
    """The month's current assignment; KS jobs read it several times, so they stage it once."""
    cur = assignment.current_assignment(spark, tables_dir, report_month, settings)
    return workspace.materialize(cur, "current") if materialized else cur


def srm_check(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Sample ratio mismatch of control against test for the current assignment."""
    return checks.srm_check(_current(spark, tables_dir, report_month, settings), settings.control_share)


def ks_checks(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Two-sample KS per balance feature with q-values, on all values."""
    cur = _current(spark, tables_dir, report_month, settings, materialized=True)
    return checks.ks_checks(cur, settings.ks_features, settings.ks_alpha, settings.ks_exact_max_n)


def bh_qvalues(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """False-discovery q-values of the KS p-values."""
    return ks_checks(spark, tables_dir, report_month).select("feature", "p_value", "fdr_q_value")


def ks_sample_per_group(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings(), cap: int = 100_000) -> DataFrame:
    """At most ``cap`` values per feature and group, chosen by a fixed hash of the id."""
    return checks.sample_per_group(_current(spark, tables_dir, report_month, settings), settings.ks_features, cap)


def ks_checks_capped(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings(), cap: int = 100_000) -> DataFrame:
    """KS with statistic and p-value on the capped sample; summaries on all values."""
    cur = _current(spark, tables_dir, report_month, settings, materialized=True)
    sample = checks.sample_per_group(cur, settings.ks_features, cap)
    return checks.ks_checks(cur, settings.ks_features, settings.ks_alpha, settings.ks_exact_max_n, sample=sample)


def evaluate_checks(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """SRM and KS turned into pass/fail flags for the current assignment."""
    cur = _current(spark, tables_dir, report_month, settings, materialized=True)
    srm = checks.srm_check(cur, settings.control_share)
    ks = checks.ks_checks(cur, settings.ks_features, settings.ks_alpha, settings.ks_exact_max_n)
    return checks.evaluate_checks(srm, ks, settings.ks_alpha, settings.srm_alpha)


def arm_summary(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Count, mean and median of each balance feature per group."""
    return checks.arm_summary(_current(spark, tables_dir, report_month, settings), settings.ks_features)


def gate(rows: DataFrame, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """One row: ``ok`` when SRM passes and no KS feature is significant, on the rows to be written."""
    srm = checks.srm_check(rows, settings.control_share)
    ks = checks.ks_checks(rows, settings.ks_features, settings.ks_alpha, settings.ks_exact_max_n)
    flags = checks.evaluate_checks(srm, ks, settings.ks_alpha, settings.srm_alpha)
    size = rows.agg(F.count(F.lit(1)).cast("bigint").alias("new_rows"))
    return checks.combine_single_rows(flags, size).select(
        (~F.col("srm_failed") & (F.col("n_significant") == 0)).alias("ok"),
        "srm_failed",
        "srm_p_value",
        "significant_features",
        "new_rows",
    )


def assignment_gate(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """The blocking gate evaluated on the month's new split."""
    new = workspace.materialize(assignment.assigned_new(spark, tables_dir, report_month, settings), "new-split")
    return gate(new, settings)


def campaign_slice(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """A campaign's rule (status 'A' app users) applied to both groups, compared inside it."""
    rule = (F.col("status") == F.lit("A")) & (F.col("app_user") == 1)
    return balance.campaign_slice(_current(spark, tables_dir, report_month, settings), rule, settings.ks_features)


def segment_balance(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Level shares of key segments in control against test."""
    return balance.segment_balance(_current(spark, tables_dir, report_month, settings), SEGMENT_COLUMNS)


def top_ks_signals(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """The fifteen strongest KS signals by q-value."""
    return balance.top_ks_signals(ks_checks(spark, tables_dir, report_month))
