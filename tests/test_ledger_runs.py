"""Monthly runs against a private ledger: persistence, reruns, dry runs and the gate."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.plans import common, monthly
from holdfast.settings import SplitSettings
from holdfast.sources import ledger as ledger_io
from holdfast.sources import workspace


def _ledger_copy(spark, tables):
    return monthly.staged_ledger(spark, tables)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


LEDGER_KEY = ["subs_id", "assignment_dt", "experiment_group", "is_control", "split_hash", "first_seen_dt"]


def test_run_keeps_history_and_replaces_only_its_month(spark, small_dir):
    path = _ledger_copy(spark, small_dir)
    before = ledger_io.read_ledger(spark, path)
    other_before = _rows(before.where(F.col("assignment_dt") != F.lit("2026-02-01").cast("date")), LEDGER_KEY)
    known_ids = {r.subs_id for r in before.where(F.col("assignment_dt") != F.lit("2026-02-01").cast("date")).select("subs_id").collect()}
    result = monthly.run_month(spark, small_dir, "2026-02", ledger_path=path, dry_run=False, write_report=False)
    out = result.output
    assert out.count() == out.select("subs_id").distinct().count()
    after = ledger_io.read_ledger(spark, path)
    feb = after.where(F.col("assignment_dt") == F.lit("2026-02-01").cast("date"))
    assert _rows(after.where(F.col("assignment_dt") != F.lit("2026-02-01").cast("date")), LEDGER_KEY) == other_before
    new = out.where("is_new")
    assert _rows(feb, ["subs_id", "experiment_group"]) == _rows(new, ["subs_id", "experiment_group"])
    assert feb.select("created_at").distinct().count() <= 1
    # history rows are exactly the ids assigned in other months
    assert {r.subs_id for r in out.where("not is_new").select("subs_id").collect()} <= known_ids
    assert not ({r.subs_id for r in new.select("subs_id").collect()} & known_ids)


def test_rerun_is_stable_and_dry_run_writes_nothing(spark, small_dir):
    path = _ledger_copy(spark, small_dir)
    first = _rows(monthly.run_month(spark, small_dir, "2026-02-01", ledger_path=path, dry_run=False, write_report=False).output, ["subs_id", "experiment_group", "is_new"])
    snapshot = _rows(ledger_io.read_ledger(spark, path), LEDGER_KEY)
    dry = monthly.run_month(spark, small_dir, "2026-02", ledger_path=path, dry_run=True, write_report=False)
    assert dry.inserted_rows == 0
    assert _rows(dry.output, ["subs_id", "experiment_group", "is_new"]) == first
    assert _rows(ledger_io.read_ledger(spark, path), LEDGER_KEY) == snapshot
    again = monthly.run_month(spark, small_dir, "2026-02", ledger_path=path, dry_run=False, write_report=False)
    assert _rows(again.output, ["subs_id", "experiment_group", "is_new"]) == first
    assert _rows(ledger_io.read_ledger(spark, path), LEDGER_KEY) == snapshot


def test_failed_gate_leaves_ledger_unchanged(spark, small_dir):
    path = _ledger_copy(spark, small_dir)
    snapshot = _rows(ledger_io.read_ledger(spark, path), LEDGER_KEY)
    strict = SplitSettings(ks_alpha=1.0)  # every feature with q < 1 counts as significant
    with pytest.raises(monthly.GateFailed):
        monthly.run_month(spark, small_dir, "2026-02", ledger_path=path, settings=strict, dry_run=False, write_report=False)
    assert _rows(ledger_io.read_ledger(spark, path), LEDGER_KEY) == snapshot


def test_interrupted_replacement_is_finished(spark, small_dir):
    path = tempfile.mkdtemp(prefix="holdfast-ledger-") + "/ledger"
    ledger_io.import_ledger(common.ledger_table(spark, small_dir), path)
    january = dt.date(2026, 1, 1)
    old = ledger_io.read_ledger(spark, path)
    others = _rows(old.where(F.col("assignment_dt") != F.lit(january)), LEDGER_KEY)
    batch = workspace.materialize(old.where((F.col("assignment_dt") == F.lit(january)) & (F.col("subs_id") % 2 == 0)))
    ledger_io.replace_month(spark, path, january, batch)
    # as a run leaves it that ends between setting the old month aside and putting the new one in place
    replaced = next(Path(path).glob("_replaced-2026-01-01-*"))
    Path(ledger_io.month_path(path, january)).rename(replaced.with_name(replaced.name.replace("_replaced", "_incoming")))
    assert _rows(ledger_io.read_ledger(spark, path), LEDGER_KEY) == others
    assert ledger_io.finish_switches(spark, path) == ["assignment_dt=2026-01-01"]
    assert _rows(ledger_io.read_ledger(spark, path), LEDGER_KEY) == sorted(others + _rows(batch, LEDGER_KEY))
    assert ledger_io.finish_switches(spark, path) == []


def test_initial_load_creates_ledger(spark, small_dir):
    path = tempfile.mkdtemp(prefix="holdfast-ledger-") + "/ledger"
    assert ledger_io.read_ledger(spark, path).count() == 0
    out = monthly.run_month(spark, small_dir, "2025-12", ledger_path=path, dry_run=False, write_report=False).output
    assert out.where("not is_new").count() == 0
    stored = ledger_io.read_ledger(spark, path)
    assert _rows(stored, ["subs_id", "experiment_group"]) == _rows(out, ["subs_id", "experiment_group"])
    n, c = out.count(), out.where("experiment_group = 'control'").count()
    assert c == round(n * 0.1)


def test_empty_batch_clears_month(spark, small_dir):
    path = _ledger_copy(spark, small_dir)
    month = ledger_io.read_ledger(spark, path).where(F.col("assignment_dt") == F.lit("2026-01-01").cast("date")).count()
    empty = spark.createDataFrame([], ledger_io.LEDGER_SCHEMA)

    removed = ledger_io.replace_month(spark, path, dt.date(2026, 1, 1), empty)
    assert removed == month
    assert ledger_io.read_ledger(spark, path).where(F.col("assignment_dt") == F.lit("2026-01-01").cast("date")).count() == 0


def test_failed_write_leaves_the_month(spark, small_dir):
    path = _ledger_copy(spark, small_dir)
    ledger = ledger_io.read_ledger(spark, path)
    before = _rows(ledger, LEDGER_KEY)
    month = ledger.select(F.max("assignment_dt")).first()[0]
    broken = ledger.withColumn("salt", F.when(F.col("subs_id") > 0, F.raise_error(F.lit("made to fail by the test"))).otherwise(F.col("salt")))
    with pytest.raises(Exception, match="made to fail"):
        ledger_io.replace_month(spark, path, month, broken)
    assert _rows(ledger_io.read_ledger(spark, path), LEDGER_KEY) == before


def test_rerun_reports_removed_rows(spark, small_dir):
    path, reports = _ledger_copy(spark, small_dir), tempfile.mkdtemp(prefix="holdfast-reports-")
    in_month = F.col("assignment_dt") == F.lit("2026-02-01").cast("date")
    held = ledger_io.read_ledger(spark, path).where(in_month).count()
    after = monthly.ledger_month_rerun(spark, small_dir, "2026-02", path, reports)
    report = spark.read.json(f"{reports}/2026-02-01/ledger_write.json").first()
    assert (report.removed_rows, report.inserted_rows) == (held, after.where(in_month).count())


def test_repeated_id_is_refused(spark):
    from holdfast.operators.dedup import assert_unique

    df = spark.createDataFrame([(1,), (2,), (2,)], "subs_id bigint")
    with pytest.raises(ValueError, match="2"):
        assert_unique(df)


def test_report_folder(spark, small_dir):
    reports = tempfile.mkdtemp(prefix="holdfast-reports-")
    result = monthly.run_month(spark, small_dir, "2026-02", reports_dir=reports, dry_run=False)
    status = spark.read.json(f"{result.report_dir}/advisory_status.json").first()
    assert status.status in ("ok", "warning")
    for name in ("srm", "ks_checks", "run_summary", "batch_audit", "ledger_audit", "group_summary", "top_strata", "top_ks_signals", "ledger_write"):
        assert spark.read.option("header", True).csv(f"{result.report_dir}/{name}.csv").columns


def test_slice_with_absent_ledger_has_no_history(spark, small_dir):
    from holdfast.plans import assignment

    missing = tempfile.mkdtemp(prefix="holdfast-empty-") + "/no-ledger"
    s = assignment.report_slice(spark, small_dir, "2026-02", ledger=ledger_io.read_ledger(spark, missing))
    assert s.count() > 0
    assert s.where(F.col("existing_experiment_group").isNotNull()).count() == 0


def test_passport_agrees_with_standalone_profiles(spark, odd_dir):
    from holdfast.plans import profiling

    passport = {r.feature: r for r in profiling.passport_from(profiling.population(spark, odd_dir)).collect()}
    for r in profiling.numeric_profile(spark, odd_dir).collect():
        p = passport[r.feature]
        for f in ("pct_zero", "mean", "p01", "p50", "p99", "min", "max", "skew", "kurtosis"):
            assert (p[f] is None and r[f] is None) or p[f] == pytest.approx(r[f], rel=1e-9, abs=1e-12), (r.feature, f)
    for r in profiling.outlier_stats(spark, odd_dir).collect():
        p = passport[r.feature]
        assert p.iqr_outlier_pct == r.iqr_outlier_pct and p.z_outlier_pct == r.z_outlier_pct
