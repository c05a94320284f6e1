"""Reports on a split, held against worked examples."""

import pytest
from pyspark.sql import functions as F

from holdfast.operators import balance, checks


@pytest.fixture(scope="module")
def split(spark):
    rows = [
        (1, "a", "control", 10.0, "north"),
        (2, "a", "test", 20.0, "north"),
        (3, "a", "test", 40.0, None),
        (4, "a", "test", None, "south"),
        (5, "b", "control", 30.0, "south"),
        (6, "b", "test", 60.0, "north"),
        (7, "c", "test", 0.0, "south"),
    ]
    return spark.createDataFrame(rows, "subs_id long, strata_key string, experiment_group string, spend double, region string")


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_strata_balance_and_largest_deviation(split):
    strata = balance.strata_balance(split)
    got = {r.strata_key: (r.control, r.test, r.total, r.control_share) for r in strata.collect()}
    assert got == {"a": (1, 3, 4, 0.25), "b": (1, 1, 2, 0.5), "c": (0, 1, 1, 0.0)}
    worst = balance.max_strata_deviation(strata, 0.1).first()
    assert worst.max_abs_deviation == pytest.approx(0.4) and worst.n_strata == 3


def test_top_strata_orders_ties_by_key(split):
    more = split.union(split.where("strata_key = 'c'"))
    top = balance.top_strata(balance.strata_balance(more), 2)
    assert [(r["rank"], r.strata_key, r.total) for r in top.orderBy("rank").collect()] == [(1, "a", 4), (2, "b", 2)]


def test_arm_summary_counts_means_and_medians(split):
    got = _by(checks.arm_summary(split, ["spend"]), "feature", "experiment_group")
    control, test = got["spend", "control"], got["spend", "test"]
    assert (control.n, control["mean"], control.median) == (2, 20.0, 20.0)
    assert (test.n, test["mean"], test.median) == (4, 30.0, 30.0)


def test_campaign_slice_compares_means_inside_the_rule(split):
    inside = _by(balance.campaign_slice(split, F.col("region") == "north", ["spend"]), "feature")["spend",]
    assert (inside.control_n, inside.test_n, inside.control_mean, inside.test_mean, inside.mean_diff) == (1, 2, 10.0, 40.0, 30.0)
    nobody = balance.campaign_slice(split, F.col("region") == "west", ["spend"]).first()
    assert (nobody.control_n, nobody.test_n, nobody.control_mean, nobody.mean_diff) == (0, 0, None, None)


def test_top_signals_by_q_value_or_statistic(spark):
    ks = spark.createDataFrame(
        [("x", 0.01, 0.2), ("y", 0.0, 0.1), ("z", 0.5, 0.9), ("untested", None, None)], "feature string, fdr_q_value double, ks_stat double"
    )
    by_q = balance.top_ks_signals(ks, 2).orderBy("rank").collect()
    assert [(r.feature, round(r.score, 6)) for r in by_q] == [("y", 12.0), ("x", 2.0)]
    table = ks.where("ks_stat is not null").withColumn("ks_significant_0_05", F.col("fdr_q_value") < 0.05)
    by_stat = balance.largest_ks_gaps(table.unionByName(table.limit(1).selectExpr("'no q' as feature", "null as fdr_q_value", "0.3D as ks_stat", "null as ks_significant_0_05")), 3)
    assert [(r["rank"], r.feature) for r in by_stat.orderBy("rank").collect()] == [(1, "z"), (2, "no q"), (3, "x")]
