"""Segment effects, the churn model, new holdout versions and the trial of nested strata."""

import datetime as dt
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from holdfast.functions.stats import fisher_p_value
from holdfast.operators import campaigns
from holdfast.plans import assignment, common, design, monthly
from holdfast.plans.campaigns import campaign_effect_report, campaign_segment_effects
from holdfast.sources import ledger as ledger_io

JANUARY, FEBRUARY, MARCH = (dt.date(2026, m, 1) for m in (1, 2, 3))


def test_fisher_equals_the_summed_probabilities():
    draw = random.Random(5)
    for _ in range(300):
        n, m = draw.randint(1, 40), draw.randint(1, 40)
        a, b = draw.randint(0, n), draw.randint(0, m)
        ways = {k: math.comb(n, k) * math.comb(m, a + b - k) for k in range(max(0, a + b - m), min(n, a + b) + 1)}
        expected = sum(w for w in ways.values() if w <= ways[a] * (1 + 1e-7)) / sum(ways.values())
        assert fisher_p_value(n, m, a, b) == pytest.approx(expected, rel=1e-9)
    assert fisher_p_value(10**8, 9 * 10**8, 10**6, 9 * 10**6) == pytest.approx(1.0, abs=1e-6)
    assert fisher_p_value(10**8, 9 * 10**8, 2 * 10**6, 9 * 10**6) == 0.0


def test_segments_of_a_small_campaign(spark):
    # made up: (group, churned, region, app_user)
    subs = [("control", True, "n", 1), ("control", True, "n", None), ("control", False, "s", 1), ("test", False, "n", 1), ("test", True, "n", None), ("test", False, "w", 1)]
    outcomes = spark.createDataFrame([(1, i, *s) for i, s in enumerate(subs)], "campaign_id long, subs_id long, experiment_group string, churned boolean, region string, app_user short")
    found = {(r.feature, r.level): r for r in campaigns.segment_effects(outcomes, ["region", "app_user"]).collect()}
    assert set(found) == {("region", "n"), ("app_user", "1"), ("app_user", "MISSING")}
    north = found["region", "n"]
    assert (north.control_n, north.test_n, north.control_churned, north.test_churned, north.effect) == (2, 2, 2, 1, -0.5)
    assert north.p_value == pytest.approx(fisher_p_value(2, 2, 2, 1)) and not north.reduces_churn


def test_segments_add_up_to_their_campaign(spark, small_dir):
    whole = {r.campaign_id: r for r in campaign_effect_report(spark, small_dir).collect()}
    sums = campaign_segment_effects(spark, small_dir).groupBy("campaign_id", "feature").agg(F.sum("control_n").alias("c"), F.sum("test_n").alias("t")).collect()
    assert sums and all(r.c <= whole[r.campaign_id].control_n and r.t <= whole[r.campaign_id].test_n for r in sums)


def test_new_version_has_its_own_ledger(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="holdfast-version-")
    old, new = f"{folder}/old", f"{folder}/new"
    ledger_io.import_ledger(common.ledger_table(spark, small_dir), old)
    rows = lambda df: sorted(map(str, df.collect()))
    before = rows(ledger_io.read_ledger(spark, old))
    found = monthly.holdout_new_version(spark, small_dir, ledger_path=old, new_ledger_path=new)
    again = monthly.holdout_new_version(spark, small_dir, ledger_path=old, new_ledger_path=new)
    assert rows(found) == rows(again) and rows(ledger_io.read_ledger(spark, old)) == before
    held = ledger_io.read_ledger(spark, new)
    same = ("subs_id", "experiment_group", "split_hash", "assignment_version")
    assert rows(held.select(*same)) == rows(found.select(*same))
    slice_rows = assignment.report_slice(spark, small_dir).select("subs_id", F.col("existing_experiment_group").alias("previous_group"))
    assert rows(found.select("subs_id", "previous_group")) == rows(slice_rows)
    assert found.where("is_control = 1").count() == round(found.count() * 0.1)
    with pytest.raises(ValueError):
        monthly.holdout_new_version(spark, small_dir, ledger_path=old, new_ledger_path=old + "/")


def test_deepest_trial_is_the_split_in_use(spark, small_dir):
    trial = {r.k: r for r in design.strata_core_trial(spark, small_dir).collect()}
    assert sorted(trial) == list(range(11)) and trial[0].strata == 1 and trial[0].added_column is None
    study = design.split_validation_study(spark, small_dir).first()
    gaps = design.largest_ks_gaps(spark, small_dir).collect()
    assert trial[10].ks_significant == study.ks_significant
    assert trial[10].max_ks_stat == max(g.ks_stat for g in gaps)
    bad = [k for k, r in trial.items() if not r.balanced]
    assert [k for k, r in trial.items() if r.recommended] == [k for k in [min(bad, default=11) - 1] if k >= 0]
