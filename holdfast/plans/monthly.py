"""The monthly holdout run and the ledger jobs around it.

A run for month M:

1. builds the report slice of M, with every subscriber's newest assignment
   from ledger months other than M as history (so a rerun of M sees the same
   history as the first run);
2. splits the subscribers without history by exact stratified quotas;
3. materializes the result once (a reliable checkpoint), so the gate, the
   write and the reports all see the same rows and never re-read the ledger
   being replaced;
4. gates the new rows (SRM and KS) and stops before any write if they fail;
5. replaces ledger month M with exactly the new rows, unless it is a dry run;
6. writes the advisory report for the run date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import with_group_labels
from ..operators import allocation, audits, balance, checks, eligibility, history
from ..operators.dedup import assert_unique
from ..settings import SLICE_FEATURES, SplitSettings
from ..sources import ledger as ledger_io
from ..sources import workspace, writers
from ..sources.tables import HOLDOUT_LEDGER, read_table, table_path
from . import assignment, common
from .checks import gate
from .common import FIRST_MONTH, REPORT_MONTH, month_of

RUN_COLUMNS = ("subs_id", "experiment_group", "is_control", "split_hash", "assignment_dt", "first_seen_dt", "strata_key", "is_new")


class GateFailed(RuntimeError):
    """The new rows failed the balance gate; nothing was written."""

    def __init__(self, verdict: dict):
        super().__init__(f"balance gate failed: {verdict}")
        self.verdict = verdict


@dataclass
class RunResult:
    rows: DataFrame  # current assignment of every slice row, with features
    gate: dict
    inserted_rows: int
    removed_rows: int
    report_dir: str | None
    ledger_path: str

    @property
    def output(self) -> DataFrame:
        return self.rows.select(*RUN_COLUMNS)


def ledger_batch(new_rows: DataFrame, month: dt.date, settings: SplitSettings, created_at: dt.datetime) -> DataFrame:
    """Ledger rows for a batch of new assignments; one ``created_at`` for the whole batch."""
    return ledger_io.conform(
        new_rows.select(
            "subs_id",
            F.lit(month).alias("first_seen_dt"),
            F.lit(month).alias("assignment_dt"),
            "experiment_group",
            "is_control",
            "split_hash",
            F.lit(float(settings.control_share)).alias("control_pct"),
            F.lit(settings.salt).alias("salt"),
            F.lit(int(settings.version)).alias("assignment_version"),
            F.lit(created_at).alias("created_at"),
        )
    )


def staged_ledger(spark: SparkSession, tables_dir: str) -> str:
    """A private, writable ledger seeded from the ledger table shipped with the sources."""
    path = workspace.new_work_dir(spark, "ledger")
    ledger_io.import_ledger(common.ledger_table(spark, tables_dir), path)
    return path


def assign_month(spark: SparkSession, tables_dir: str, month, ledger: DataFrame, settings: SplitSettings) -> DataFrame:
    """Current assignment of the month's slice: history from other months, new rows split."""
    s = common.report_slice(spark, tables_dir, month, ledger, history_rule="other_months")
    s = common.with_strata_key(common.with_behavior_buckets(s, settings.revenue_source), settings.strata)
    # the slice feeds both the newcomer split and the merge: build it once
    s = workspace.materialize(s, "slice")
    new = allocation.stratified_assign(history.new_units(s), settings)
    merged = history.merge_existing_and_new(s, new)
    is_new = F.col("source") == F.lit("new")
    return merged.select(
        "subs_id",
        "experiment_group",
        "is_control",
        "split_hash",
        F.when(is_new, F.lit(month.start)).otherwise(F.col("existing_assignment_dt")).alias("assignment_dt"),
        F.when(is_new, F.lit(month.start)).otherwise(F.col("existing_first_seen_dt")).alias("first_seen_dt"),
        "strata_key",
        is_new.alias("is_new"),
        *SLICE_FEATURES,
    )


def advisory_tables(rows: DataFrame, ledger: DataFrame, month, settings: SplitSettings, inserted_rows: int) -> dict[str, DataFrame]:
    """The advisory report of a run: status row plus the tables written beside it."""
    srm = workspace.materialize(checks.srm_check(rows, settings.control_share).coalesce(1), "srm")
    ks = workspace.materialize(
        checks.ks_checks(rows, settings.ks_features, settings.ks_alpha, settings.ks_exact_max_n).coalesce(1), "ks"
    )
    summary = workspace.materialize(run_summary_row(rows, srm, ks, month, settings, inserted_rows).coalesce(1), "summary")
    status = summary.select(
        "report_dt",
        F.when(
            F.coalesce(F.col("srm_p_value") < settings.srm_alpha, F.lit(False)) | (F.col("ks_significant") > 0),
            F.lit("warning"),
        )
        .otherwise(F.lit("ok"))
        .alias("status"),
        "srm_p_value",
        "ks_checked",
        "ks_significant",
        "eligible_rows",
        "inserted_rows",
    )
    strata = balance.strata_balance(rows)
    return {
        "advisory_status": status,
        "srm": srm,
        "ks_checks": ks,
        "run_summary": summary,
        "batch_audit": audits.batch_audit(ledger, month.start),
        "ledger_audit": audits.ledger_audit(ledger),
        "group_summary": audits.ledger_group_summary(ledger),
        "top_strata": balance.top_strata(strata),
        "top_ks_signals": balance.top_ks_signals(ks),
    }


def run_summary_row(rows: DataFrame, srm: DataFrame, ks: DataFrame, month, settings: SplitSettings, inserted_rows: int) -> DataFrame:
    """Thirteen-field summary of one run."""
    size = rows.agg(F.count(F.lit(1)).cast("bigint").alias("eligible_rows"))
    ks_counts = ks.agg(
        F.count(F.lit(1)).cast("bigint").alias("ks_checked"),
        F.count_if(F.col("fdr_q_value") < settings.ks_alpha).cast("bigint").alias("ks_significant"),
    )
    srm_part = srm.select("control_count", "test_count", "control_share", "test_share", F.col("p_value").alias("srm_p_value"))
    merged = checks.combine_single_rows(size, srm_part, ks_counts)
    return merged.select(
        F.lit(month.start).alias("report_dt"),
        F.lit(settings.split_version).alias("split_version"),
        F.lit(settings.revenue_source).alias("revenue_source"),
        "eligible_rows",
        F.lit(int(inserted_rows)).cast("bigint").alias("inserted_rows"),
        "control_count",
        "test_count",
        "control_share",
        "test_share",
        "srm_p_value",
        "ks_checked",
        "ks_significant",
        F.lit(len(settings.strata)).cast("int").alias("n_strata_columns"),
    )


def run_month(
    spark: SparkSession,
    tables_dir: str,
    report_month=REPORT_MONTH,
    ledger_path: str | None = None,
    reports_dir: str | None = None,
    dry_run: bool = True,
    settings: SplitSettings = SplitSettings(),
    write_report: bool = True,
) -> RunResult:
    """Run one month: split newcomers, gate them, replace the month in the ledger, report.

    The ledger is written only with ``dry_run=False``.

    ``ledger_path`` is the partitioned ledger to maintain; when omitted, a
    private copy seeded from the ledger table in ``tables_dir`` is used, so the
    source tables are never modified.  Raises ``GateFailed`` before any write
    when the new rows fail the gate.
    """
    month = month_of(report_month)
    path = ledger_path or staged_ledger(spark, tables_dir)
    if not dry_run:
        ledger_io.finish_switches(spark, path)
    ledger = ledger_io.read_ledger(spark, path)
    rows = workspace.materialize(assign_month(spark, tables_dir, month, ledger, settings))
    new_rows = rows.where(F.col("is_new"))
    verdict = gate(new_rows, settings).first().asDict()
    if not verdict["ok"]:
        raise GateFailed(verdict)
    inserted = removed = 0
    if not dry_run:
        created_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        batch = ledger_batch(new_rows, month.start, settings, created_at)
        assert_unique(batch)
        inserted = int(verdict["new_rows"])
        removed = ledger_io.replace_month(spark, path, month.start, batch)
    report_dir = None
    if write_report:
        after = ledger_io.read_ledger(spark, path)
        tables = advisory_tables(rows, after, month, settings, inserted) | {"ledger_write": _ledger_write(spark, month, inserted, removed)}
        report_dir = writers.write_reports(tables, reports_dir or workspace.new_work_dir(spark, "reports"), month.start)
    return RunResult(rows, verdict, inserted, removed, report_dir, path)


def _ledger_write(spark: SparkSession, month, inserted: int, removed: int) -> DataFrame:
    """One row: what the run wrote to its month and what it replaced there."""
    return spark.createDataFrame([(month.start, inserted, removed)], "assignment_dt date, inserted_rows bigint, removed_rows bigint")


# ---------------------------------------------------------------- jobs


def monthly_holdout_run(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, ledger_path: str | None = None, dry_run: bool = False) -> DataFrame:
    """The monthly run; returns one row per slice subscriber with group and ``is_new``."""
    return run_month(spark, tables_dir, report_month, ledger_path, dry_run=dry_run).output


def monthly_run_dry(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, ledger_path: str | None = None, reports_dir: str | None = None) -> DataFrame:
    """The month's assignments as a real run would return them, gated and reported, with the ledger left as it is."""
    path = ledger_path or table_path(tables_dir, HOLDOUT_LEDGER)
    return run_month(spark, tables_dir, report_month, path, reports_dir, dry_run=True).output


def ledger_initial_load(spark: SparkSession, tables_dir: str, report_month=FIRST_MONTH, ledger_path: str | None = None) -> DataFrame:
    """First run into an empty ledger: every eligible subscriber is new."""
    path = ledger_path or workspace.new_work_dir(spark, "ledger")
    return run_month(spark, tables_dir, report_month, path, dry_run=False).output


def ledger_month_rerun(
    spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, ledger_path: str | None = None, reports_dir: str | None = None
) -> DataFrame:
    """Rerun one month and return the whole ledger as read back after the write.

    The numbers of rows written and removed are reported as ``ledger_write``.
    """
    result = run_month(spark, tables_dir, report_month, ledger_path, dry_run=False, write_report=False)
    month = month_of(report_month)
    counts = _ledger_write(spark, month, result.inserted_rows, result.removed_rows)
    writers.write_reports({"ledger_write": counts}, reports_dir or workspace.new_work_dir(spark, "reports"), month.start)
    return ledger_io.read_ledger(spark, result.ledger_path)


# The next version of the holdout: a salt of its own and strata that are coarser than the first version's.
NEXT_VERSION = SplitSettings(salt="global_holdout_v2", strata=("active_ind", "region", "arpu_bucket"))


def holdout_new_version(
    spark: SparkSession,
    tables_dir: str,
    report_month=REPORT_MONTH,
    ledger_path: str | None = None,
    new_ledger_path: str | None = None,
    settings: SplitSettings = NEXT_VERSION,
) -> DataFrame:
    """Start a new holdout version beside the old one and show how every subscriber's group changes.

    The whole slice is split afresh, gated, and written to a ledger of its own; a
    rerun replaces that ledger's month.  The old ledger is only read: it gives each
    subscriber's previous group and the number of the version before.
    """
    month, old_path = month_of(report_month), ledger_path or table_path(tables_dir, HOLDOUT_LEDGER)
    path = new_ledger_path or workspace.new_work_dir(spark, "ledger-new-version")
    if path.rstrip("/") == old_path.rstrip("/"):
        raise ValueError("a new version needs a ledger of its own")
    old = ledger_io.read_ledger(spark, old_path)
    version = (old.agg(F.max("assignment_version")).first()[0] or 0) + 1
    settings = replace(settings, version=version)
    rows = common.with_behavior_buckets(common.report_slice(spark, tables_dir, month, old), settings.revenue_source)
    split = workspace.materialize(allocation.stratified_assign(common.with_strata_key(rows, settings.strata), settings), "new-version")
    verdict = gate(split, settings).first().asDict()
    if not verdict["ok"]:
        raise GateFailed(verdict)
    ledger_io.replace_month(spark, path, month.start, ledger_batch(split, month.start, settings, dt.datetime.now(dt.timezone.utc).replace(microsecond=0)))
    return split.select(
        "subs_id",
        F.col("existing_experiment_group").alias("previous_group"),
        "experiment_group",
        "is_control",
        "split_hash",
        "strata_key",
        F.lit(version).cast("bigint").alias("assignment_version"),
    )


def ledger_batch_rows(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """The month's new assignments as ledger rows; a repeated id fails the batch."""
    month = month_of(report_month)
    new = assignment.stratified_assignment(spark, tables_dir, report_month, settings)
    assert_unique(new)
    created_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return ledger_batch(new, month.start, settings, created_at)


def run_summary(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Thirteen-field summary of the month's run."""
    result = run_month(spark, tables_dir, report_month, dry_run=False, settings=settings, write_report=False)
    srm = checks.srm_check(result.rows, settings.control_share)
    ks = checks.ks_checks(result.rows, settings.ks_features, settings.ks_alpha, settings.ks_exact_max_n)
    return run_summary_row(result.rows, srm, ks, month_of(report_month), settings, result.inserted_rows)


def advisory_check_report(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, reports_dir: str | None = None) -> DataFrame:
    """Run the month and return its advisory status row; the report tables are written per run date."""
    result = run_month(spark, tables_dir, report_month, reports_dir=reports_dir, dry_run=False)
    return spark.read.json(f"{result.report_dir}/advisory_status.json", schema=ADVISORY_SCHEMA)


ADVISORY_SCHEMA = (
    "report_dt date, status string, srm_p_value double, ks_checked bigint, ks_significant bigint, "
    "eligible_rows bigint, inserted_rows bigint"
)


def ledger_with_labels(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """The typed ledger with its four group labels; an absent ledger reads as empty."""
    path = ledger_path or table_path(tables_dir, "holdout_ledger")
    return with_group_labels(ledger_io.read_ledger(spark, path))


def batch_audit(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Size and control share of the month's ledger batch."""
    return audits.batch_audit(common.ledger_table(spark, tables_dir), month_of(report_month).start)


def ledger_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-ledger size, control count and share, and repeated-id rows."""
    return audits.ledger_audit(common.ledger_table(spark, tables_dir))


def group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows per group with their share."""
    return audits.ledger_group_summary(common.ledger_table(spark, tables_dir))


def group_persistence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers whose ledger rows disagree on group."""
    return audits.group_persistence_audit(common.ledger_table(spark, tables_dir))


def control_member_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current control members, written as Parquet for campaign tools; returns what was written."""
    path = out_dir or workspace.new_work_dir(spark, "control-members")
    audits.control_member_list(common.ledger_table(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.schema(CONTROL_LIST_SCHEMA).parquet(path)


CONTROL_LIST_SCHEMA = "subs_id bigint, assignment_dt date, first_seen_dt date, split_hash decimal(20,0)"
AUDIENCE_SCHEMA = "campaign_id bigint, subs_id bigint, ctn string, channel string, added_at timestamp"


def suppress_holdout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Campaign audiences without control members, written per campaign; returns what was written."""
    audience = read_table(spark, tables_dir, "campaign_audience")
    kept = audits.suppress_holdout(audience, common.ledger_table(spark, tables_dir))
    path = out_dir or workspace.new_work_dir(spark, "suppressed-audience")
    # range partitioning on (campaign, subscriber, number) keeps each task to a few campaigns and splits
    # a mass campaign over many tasks, also where all its rows came by number only
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept.repartitionByRange(n, "campaign_id", "subs_id", "ctn").write.mode("errorifexists").partitionBy("campaign_id").parquet(path)
    back = spark.read.schema(AUDIENCE_SCHEMA).parquet(path)
    return back.select("campaign_id", "subs_id", "ctn", "channel", "added_at")


def holdout_leak_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign, how many control members its audience holds before suppression."""
    return audits.holdout_leak_audit(read_table(spark, tables_dir, "campaign_audience"), common.ledger_table(spark, tables_dir))


def snapshot_export(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, out_dir: str | None = None) -> DataFrame:
    """Write one month of the snapshot as Parquet in id order; one row with the count written."""
    month = month_of(report_month)
    path = out_dir or workspace.new_work_dir(spark, "snapshot-export")
    rows = common.snapshot(spark, tables_dir).where(F.col("dt") == F.lit(month.start))
    written = writers.export_sorted(rows, path, "subs_id")
    return writers.snapshot_export_row(spark, month.start, written)


def eligible_extract(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, out_dir: str | None = None) -> DataFrame:
    """Save the eligible snapshot rows (customer-level filter applied) and the eligible ids.

    Returns the saved rows, read back; later profiling and design jobs start
    from this extract.
    """
    month = month_of(report_month)
    root = out_dir or workspace.new_work_dir(spark, "eligible-extract")
    ids = common.eligible_ids(spark, tables_dir, month)
    ids.write.mode("errorifexists").parquet(f"{root}/eligible_ids")
    ids_back = spark.read.parquet(f"{root}/eligible_ids")
    rows = eligibility.restrict_to_eligible(eligibility.eligible_base(common.snapshot(spark, tables_dir), month), ids_back)
    rows.write.mode("errorifexists").parquet(f"{root}/rows")
    return spark.read.schema(common.snapshot(spark, tables_dir).schema).parquet(f"{root}/rows")
