"""Campaign and monitoring jobs: worked examples made up here, and runs over the tables."""

import datetime as dt
import tempfile

import pytest

from holdfast.operators import campaigns, eligibility
from holdfast.operators.checks import ks_checks
from holdfast.plans import common, monthly
from holdfast.plans.campaigns import treatment_history
from holdfast.sources import ledger as ledger_io
from holdfast.sources.tables import add_new_rows, read_table

UTC = dt.timezone.utc


def moment(day, hour=0):
    return dt.datetime(2026, 2, day, hour, tzinfo=UTC)


def ledger_rows(spark, rows):
    """Ledger rows from (subs_id, month, group)."""
    made = [(s, m, m, g, int(g == "control"), 1, 0.1, "s", 1, moment(1)) for s, m, g in rows]
    return ledger_io.conform(spark.createDataFrame(made, "subs_id long, first_seen_dt date, assignment_dt date, experiment_group string, is_control int, split_hash int, control_pct double, salt string, assignment_version int, created_at timestamp"))


def test_effect_of_a_small_campaign(spark):
    audience = [(1, s, moment(10)) for s in range(1, 9)] + [(1, 1, moment(3)), (1, None, moment(3)), (2, 9, moment(4))]
    audience = spark.createDataFrame(audience, "campaign_id long, subs_id long, added_at timestamp")
    january = dt.date(2026, 1, 1)
    # 7 moves to control only after it was targeted; 8 is in neither group; 9 is unknown
    ledger = ledger_rows(spark, [(s, january, "control" if s < 3 else "test") for s in range(1, 8)] + [(7, dt.date(2026, 3, 1), "control"), (8, january, "unknown")])
    ends = [(1, moment(20)), (2, None), (2, dt.datetime(2999, 1, 1, tzinfo=UTC)), (3, moment(20)), (4, moment(20)), (5, moment(9)), (6, dt.datetime(2026, 3, 1, tzinfo=UTC)), (7, moment(28, 23))]
    state = spark.createDataFrame([(s, dt.date(2026, 2, 28), e) for s, e in ends] + [(6, dt.date(2026, 1, 31), moment(12))], "subscription_id long, eff_dt date, subs_termination_time timestamp")
    outcomes = campaigns.churn_outcomes(campaigns.treated(audience, ledger), state, dt.date(2026, 2, 28), dt.datetime(2026, 3, 1, tzinfo=UTC))
    found = {r.campaign_id: r for r in campaigns.campaign_effects(outcomes, audience).collect()}
    one, two = found[1], found[2]
    # control: 1 churned, 2 stayed; test: 3, 4 and 7 churned, 6 stayed, 5 had left before
    assert (one.control_n, one.test_n, one.control_churned, one.test_churned) == (2, 4, 1, 3)
    assert (one.control_churn_rate, one.test_churn_rate, one.effect) == (0.5, 0.75, 0.25)
    half = 1.96 * (0.5 * 0.5 / 2 + 0.75 * 0.25 / 4) ** 0.5
    assert (one.ci_low, one.ci_high) == pytest.approx((0.25 - half, 0.25 + half))
    assert (two.control_n, two.test_n, two.effect, two.ci_low, two.srm_p_value) == (0, 0, None, None, None)


def test_numbers_find_one_subscriber_or_none(spark):
    audience = spark.createDataFrame([(1, 5, "old"), (1, None, "n1"), (1, None, "n2"), (1, None, "n3"), (1, None, "n1"), (2, None, "n4")], "campaign_id long, subs_id long, ctn string")
    live = spark.createDataFrame([(6, "n1"), (6, "n1"), (7, "n2"), (8, "n2"), (5, "n5"), (9, "n4"), (9, None)], "subscription_id long, subs_msisdn string")
    found, unclear = campaigns.find_subscribers(audience, live)
    assert {(r.ctn, r.reason) for r in unclear.collect()} == {("n2", "several subscribers"), ("n3", "no subscriber")}
    ids = lambda *i: spark.createDataFrame([(x,) for x in i], "subs_id long")
    roles = campaigns.launch_roles(found, live, ids(5, 6), ids(6, 9)).collect()
    assert {tuple(r) for r in roles} == {(1, 5, "contact", "n5", "id"), (1, 6, "control", "n1", "number"), (2, 9, "ineligible", "n4", "number")}


def test_new_rows_only_are_added(spark):
    path = tempfile.mkdtemp(prefix="holdfast-history-") + "/table"
    rows = lambda *r: spark.createDataFrame(r, "g long, k long, v string")
    assert add_new_rows(rows((1, 1, "a"), (2, 1, "b")), path, ["g", "k"], "g").count() == 2
    held = add_new_rows(rows((1, 1, "changed"), (1, 2, "c")), path, ["g", "k"], "g").collect()
    assert {tuple(r) for r in held} == {(1, 1, "a"), (2, 1, "b"), (1, 2, "c")}


def test_treatment_record_is_the_same_after_a_rerun(spark, small_dir):
    path = tempfile.mkdtemp(prefix="holdfast-history-") + "/table"
    first = sorted(map(tuple, treatment_history(spark, small_dir, path).collect()))
    assert first and sorted(map(tuple, treatment_history(spark, small_dir, path).collect())) == first


def test_eligibility_of_all_months_equals_each_month(spark, odd_dir):
    tables = [read_table(spark, odd_dir, t) for t in ("subs_state", "subs_packs", "msisdn_operator")]
    got = {(r.dt, r.subs_id) for r in eligibility.eligible_by_month(*tables).collect()}
    for month in ("2025-12", "2026-01", "2026-02"):
        m = common.month_of(month)
        assert {s for d, s in got if d == m.start} == {r.subs_id for r in common.eligible_ids(spark, odd_dir, m).collect()}


def test_dry_run_shows_the_real_run_and_leaves_the_ledger(spark, small_dir):
    path = tempfile.mkdtemp(prefix="holdfast-ledger-") + "/ledger"
    ledger_io.import_ledger(common.ledger_table(spark, small_dir), path)
    rows = lambda df: sorted(map(str, df.collect()))
    before = rows(ledger_io.read_ledger(spark, path))
    dry = rows(monthly.monthly_run_dry(spark, small_dir, ledger_path=path))
    assert rows(ledger_io.read_ledger(spark, path)) == before
    assert rows(monthly.monthly_run_dry(spark, small_dir, ledger_path=path)) == dry
    assert rows(monthly.monthly_holdout_run(spark, small_dir, ledger_path=path)) == dry
