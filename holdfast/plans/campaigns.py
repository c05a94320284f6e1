"""Campaign jobs: launch lists before a campaign, its lasting treatment record, and its effect afterwards."""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import campaigns, eligibility, history, program
from ..operators.asof import as_of_join
from ..operators.dedup import one_row_per_key
from ..settings import KS_FEATURES, SEGMENT_COLUMNS, SplitSettings
from ..sources import workspace
from ..sources.tables import CAMPAIGN_AUDIENCE, SUBS_STATE, add_new_rows, nan_to_null, read_table
from . import common
from .common import REPORT_MONTH, month_of

LAUNCH_SCHEMA = "campaign_id bigint, subs_id bigint, role string, current_ctn string, matched_by string"


def with_earlier_features(spark: SparkSession, tables_dir: str, treated: DataFrame, features: Sequence[str]) -> DataFrame:
    """``treated`` with ``features`` of the newest snapshot row not after ``start``, and its month as ``snapshot_dt``."""
    audience, snap = read_table(spark, tables_dir, CAMPAIGN_AUDIENCE), common.snapshot(spark, tables_dir)
    rows = one_row_per_key(snap.join(audience.select("subs_id").distinct(), "subs_id", "left_semi").select(*snap.columns), ["dt", "subs_id"])
    known = nan_to_null(rows.select("subs_id", "dt", F.col("dt").alias("snapshot_dt"), *features))
    return as_of_join(treated, known, "subs_id", "start", "dt", ["snapshot_dt", *features])


def treatment_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Who was targeted and who was held out in each campaign, with the features known before it.

    The record is a table partitioned by campaign.  A rerun adds subscribers that
    are new to a campaign and never changes a row, so the table stays what was
    known when each subscriber was first added.  Returns the whole table.
    """
    treated = campaigns.treated(read_table(spark, tables_dir, CAMPAIGN_AUDIENCE), common.ledger_table(spark, tables_dir))
    known = with_earlier_features(spark, tables_dir, treated, KS_FEATURES)
    record = known.select(*campaigns.PAIR, "experiment_group", "assignment_dt", "first_added_at", "snapshot_dt", *KS_FEATURES)
    return add_new_rows(record, history_path or workspace.new_work_dir(spark, "treatment-history"), campaigns.PAIR, "campaign_id")


def campaign_outcomes(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Subscribers first added before the month's end, with their group and whether they churned by then."""
    month = month_of(report_month)
    over = month.end_ts + dt.timedelta(days=1)
    treated = campaigns.treated(read_table(spark, tables_dir, CAMPAIGN_AUDIENCE), common.ledger_table(spark, tables_dir))
    return campaigns.churn_outcomes(treated.where(F.col("first_added_at") < F.lit(over)), read_table(spark, tables_dir, SUBS_STATE), month.end, over)


def campaign_effect_report(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Effect of every campaign on churn in the month, against the campaign's own control slice."""
    outcomes = campaign_outcomes(spark, tables_dir, report_month)
    return campaigns.campaign_effects(outcomes, read_table(spark, tables_dir, CAMPAIGN_AUDIENCE), settings.control_share)


def campaign_segment_effects(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """For whom each campaign works: its effect on churn within every level of the targeting columns.

    Levels are those known before the campaign.  Subscribers without an earlier
    snapshot row are left out.
    """
    known = with_earlier_features(spark, tables_dir, campaign_outcomes(spark, tables_dir, report_month), SEGMENT_COLUMNS)
    return campaigns.segment_effects(known.where(F.col("snapshot_dt").isNotNull()), SEGMENT_COLUMNS, settings.ks_alpha)


def program_effect_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all campaigns together change per month: revenue and activity of the targetable base against the holdout."""
    snap = common.snapshot(spark, tables_dir)
    months = [r["dt"] for r in snap.select("dt").distinct().collect()]  # one value a month
    rows = one_row_per_key(snap, ["dt", "subs_id"]).select("dt", "subs_id", "revenue_total", "active_ind")
    return program.program_effects(program.member_months(rows, common.ledger_table(spark, tables_dir)), months)


def campaign_launch_lists(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, out_dir: str | None = None) -> DataFrame:
    """Split each campaign's audience into subscribers to contact and its control slice.

    Writes ``lists/role=<role>/campaign_id=<id>`` and, for rows that can't be traced to
    one subscriber, ``quarantine``.  Returns the lists as written.
    """
    month = month_of(report_month)
    live = eligibility.live_subscriptions(read_table(spark, tables_dir, SUBS_STATE), month)
    found, unclear = campaigns.find_subscribers(read_table(spark, tables_dir, CAMPAIGN_AUDIENCE), live)
    members = history.control_members(common.ledger_table(spark, tables_dir))
    lists = campaigns.launch_roles(found, live, common.eligible_ids(spark, tables_dir, month), members)
    folder = out_dir or workspace.new_work_dir(spark, "launch-lists")
    unclear.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # ranges keep each task to a few campaigns and split a mass campaign over many tasks
    ranged = lists.repartitionByRange(n, "role", *campaigns.PAIR)
    ranged.write.mode("errorifexists").partitionBy("role", "campaign_id").parquet(f"{folder}/lists")
    return spark.read.schema(LAUNCH_SCHEMA).parquet(f"{folder}/lists").select("campaign_id", "subs_id", "role", "current_ctn", "matched_by")
