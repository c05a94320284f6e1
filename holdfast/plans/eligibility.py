"""Eligibility and snapshot jobs for a report month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import decode_epoch_columns
from ..operators import dedup, eligibility
from ..settings import EligibilityRules
from ..sources.tables import MSISDN_OPERATOR, SUBS_PACKS, SUBS_STATE, read_table
from . import common
from .common import REPORT_MONTH, month_of


def _state(spark, tables_dir):
    return read_table(spark, tables_dir, SUBS_STATE)


def live_subscriptions(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Month-end state rows whose subscription had not ended by the month start."""
    return eligibility.live_subscriptions(_state(spark, tables_dir), month_of(report_month))


def category_exclusion(spark: SparkSession, tables_dir: str, rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """State rows, all load dates, without staff or test categories."""
    return eligibility.exclude_categories(_state(spark, tables_dir), rules)


def active_m2m_packages(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Subscriptions holding a machine-to-machine package active at month end."""
    return eligibility.active_packages(read_table(spark, tables_dir, SUBS_PACKS), month_of(report_month))


def operator_exclusion(spark: SparkSession, tables_dir: str, rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """State rows with their operator (defaulted), the excluded brand dropped."""
    kept = eligibility.exclude_operator(_state(spark, tables_dir), read_table(spark, tables_dir, MSISDN_OPERATOR), rules)
    return kept.select("subscription_id", "eff_dt", "subs_msisdn", "operator")


def m2m_exclusion(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Month-end subscriptions holding no active machine-to-machine package."""
    month = month_of(report_month)
    ids = eligibility.month_end_ids(_state(spark, tables_dir), month)
    holders = eligibility.active_packages(read_table(spark, tables_dir, SUBS_PACKS), month)
    return eligibility.exclude_package_holders(ids, holders)


def eligible_ids(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Subscription ids eligible for the holdout in the month."""
    return common.eligible_ids(spark, tables_dir, month_of(report_month))


def eligibility_funnel(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Ids remaining after each eligibility rule, in order."""
    return eligibility.eligibility_funnel(
        _state(spark, tables_dir),
        read_table(spark, tables_dir, SUBS_PACKS),
        read_table(spark, tables_dir, MSISDN_OPERATOR),
        month_of(report_month),
    )


def eligible_base(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Snapshot rows of the month without staff or test customer levels."""
    return eligibility.eligible_base(common.snapshot(spark, tables_dir), month_of(report_month))


def restrict_to_eligible(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Snapshot rows of the month whose subscriber is eligible."""
    month = month_of(report_month)
    rows = common.snapshot(spark, tables_dir).where(F.col("dt") == F.lit(month.start))
    return eligibility.restrict_to_eligible(rows, common.eligible_ids(spark, tables_dir, month))


def snapshot_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One snapshot row per (month, subscriber), chosen deterministically."""
    return dedup.one_row_per_key(common.snapshot(spark, tables_dir), ["dt", "subs_id"])


def distinct_ids(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Distinct subscriber ids in the month's snapshot."""
    month = month_of(report_month)
    return dedup.distinct_ids(common.snapshot(spark, tables_dir).where(F.col("dt") == F.lit(month.start)))


def duplicate_ids(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Subscriber ids with more than one snapshot row in the month."""
    month = month_of(report_month)
    return dedup.duplicate_ids(common.snapshot(spark, tables_dir).where(F.col("dt") == F.lit(month.start)))


def decode_epoch_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot's epoch-coded columns as dates and timestamps."""
    snap = decode_epoch_columns(common.snapshot(spark, tables_dir))
    cols = ["dt", "subs_id", "price_change_date", "act_date", "date_abonka", "date_contract", "date_inactive", "date_lad"]
    return snap.select(*[c for c in cols if c in snap.columns])
