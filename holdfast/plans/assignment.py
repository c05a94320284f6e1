"""Monthly split jobs: slice, bands, keys, hashes, quotas and the stratified split.

All jobs report on the month given as ``report_month`` (``YYYY-MM`` or the
first of the month).  History is read from the ledger shipped with the source
tables unless a ledger DataFrame is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.buckets import fixed_bucket, threshold_bucket, zero_aware_bucket
from ..operators import allocation, history
from ..settings import ARPU_BUCKETS, SLICE_FEATURES, TENURE_BUCKETS, TRAFFIC_BUCKETS, SplitSettings
from ..sources.workspace import materialize
from . import common
from .common import REPORT_MONTH, month_of

EXISTING_COLUMNS = [f"existing_{c}" for c in history.EXISTING]


def report_slice(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, ledger: DataFrame | None = None) -> DataFrame:
    """One feature row per eligible subscriber with the latest earlier assignment attached."""
    month = month_of(report_month)
    led = ledger if ledger is not None else common.ledger_table(spark, tables_dir)
    return common.report_slice(spark, tables_dir, month, led).select("subs_id", *SLICE_FEATURES, *EXISTING_COLUMNS)


def new_units(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Eligible subscribers of the month with no earlier assignment."""
    return history.new_units(report_slice(spark, tables_dir, report_month)).select("subs_id", *SLICE_FEATURES)


def latest_assignment(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Each subscriber's newest ledger row on or before the report month."""
    latest = history.latest_assignment(common.ledger_table(spark, tables_dir), as_of=month_of(report_month).start)
    return latest.select("subs_id", *history.EXISTING, "created_at")


def attach_existing_assignment(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Every snapshot row of the month with its subscriber's latest earlier assignment."""
    month = month_of(report_month)
    rows = common.snapshot(spark, tables_dir).where(F.col("dt") == F.lit(month.start)).select("subs_id")
    latest = history.latest_assignment(common.ledger_table(spark, tables_dir), as_of=month.start)
    return history.attach_existing(rows, latest, ["experiment_group", "is_control", "assignment_dt", "split_hash"])


def tenure_bucket(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Tenure band of every slice row."""
    s = report_slice(spark, tables_dir, report_month)
    return s.select("subs_id", fixed_bucket("lifetime_total", TENURE_BUCKETS).alias("tenure_bucket"))


def zero_aware_buckets(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Revenue and traffic bands with zero kept apart."""
    s = report_slice(spark, tables_dir, report_month)
    return s.select(
        "subs_id",
        zero_aware_bucket("revenue_total", ARPU_BUCKETS).alias("arpu_bucket"),
        zero_aware_bucket("usage_internet", TRAFFIC_BUCKETS).alias("traffic_bucket"),
    )


def payment_gap_bucket(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Open-ended band of days without payment."""
    s = report_slice(spark, tables_dir, report_month)
    return s.select("subs_id", threshold_bucket("days_without_payment").alias("payment_gap_bucket"))


def behavior_buckets(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """The monthly job's three bands and the revenue column used."""
    s = common.with_behavior_buckets(report_slice(spark, tables_dir, report_month))
    return s.select("subs_id", "tenure_bucket", "arpu_bucket", "traffic_bucket", "revenue_source")


def keyed_slice(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    s = common.with_behavior_buckets(report_slice(spark, tables_dir, report_month), settings.revenue_source)
    return common.with_strata_key(s, settings.strata)


def strata_key(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Stratum key of every slice row from the core columns."""
    return keyed_slice(spark, tables_dir, report_month).select("subs_id", "strata_key")


def split_hash(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Salted 64-bit hash of every slice row's id, as decimal and hex."""
    s = report_slice(spark, tables_dir, report_month).select("subs_id")
    return allocation.with_split_hash(s, settings).select("subs_id", "split_hash", "split_hash_hex")


def new_keyed(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """The month's new units with bands and strata key."""
    return history.new_units(keyed_slice(spark, tables_dir, report_month, settings))


def allocate_quotas(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Largest-remainder control quota per stratum of the month's new units."""
    return allocation.allocate_quotas(new_keyed(spark, tables_dir, report_month, settings), settings.control_share)


def assigned_new(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """The stratified split of the month's new units, with every working column."""
    return allocation.stratified_assign(new_keyed(spark, tables_dir, report_month, settings), settings)


def stratified_assignment(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Control and test for the month's new units: hash order in strata, exact quotas."""
    return assigned_new(spark, tables_dir, report_month, settings).select(
        "subs_id", "split_hash", "strata_key", "experiment_group", "is_control"
    )


def rank_within_stratum(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Each new unit's rank inside its stratum, its stratum's quota and the resulting group."""
    return assigned_new(spark, tables_dir, report_month, settings).select(
        "subs_id", "strata_key", "stratum_rank", "k", "experiment_group"
    )


def current_assignment(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Every slice row with its current group (history first) and its features."""
    # the slice feeds both the newcomer split and the merge: build it once
    s = materialize(keyed_slice(spark, tables_dir, report_month, settings), "slice")
    new = allocation.stratified_assign(history.new_units(s), settings)
    return history.merge_existing_and_new(s, new)


def merge_existing_and_new(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Current assignment of every eligible subscriber: history wins, new splits fill the gaps."""
    return current_assignment(spark, tables_dir, report_month).select(
        "subs_id", "experiment_group", "is_control", "split_hash", "source"
    )
