"""Every value of the column reports and of the run summary, on small made-up tables."""

import datetime as dt

import pytest

from holdfast.operators import profile
from holdfast.plans import common, monthly
from holdfast.settings import SplitSettings


@pytest.fixture(scope="module")
def passport(spark):
    rows = [
        # feature, family, unique_values, missing_pct, iqr_outlier_pct, skew, pct_1970
        ("subs_id", "identifier", 900, 0.0, None, None, None),
        ("gender", "categorical", 2, 0.0, None, None, None),
        ("act_date", "date", 50, 31.0, None, None, 4.0),
        ("one_value", "numeric", 1, 0.0, 0.0, None, None),
        ("plan", "categorical", 201, 0.0, None, None, None),
        ("region", "categorical", 200, 30.0, None, None, None),
        ("revenue_total", "numeric", 700, 29.9, 5.0, -2.0, None),
        ("fee", "numeric", 70, 40.0, 4.9, 1.9, None),
        ("gaps", "numeric", 70, 40.1, 6.0, 3.0, None),
        ("flag", "binary_numeric", 2, 0.0, None, 0.5, 0.0),
        ("odd", "other", 5, 0.0, None, None, None),
    ]
    return spark.createDataFrame(rows, "feature string, family string, unique_values long, missing_pct double, iqr_outlier_pct double, skew double, pct_1970 double")


def test_modeling_actions(passport):
    assert {r.feature: (r.action, r.usage_code) for r in profile.modeling_actions(passport).collect()} == {
        "subs_id": ("exclude_identifier", "identifier"),
        "gender": ("exclude_sensitive", "categorical"),
        "act_date": ("transform_to_recency", "date"),
        "one_value": ("exclude_constant", "numeric"),
        "plan": ("transform_high_cardinality", "categorical_high"),
        "region": ("use_in_model", "categorical"),
        "revenue_total": ("use_in_model", "heavy_tailed"),
        "fee": ("use_with_missing_flag", "numeric"),
        "gaps": ("use_with_missing_flag", "high_missing"),
        "flag": ("use_in_model", "binary"),
        "odd": ("review_manually", "numeric"),
    }


def test_quality_risks(passport):
    assert {r.risk: (r.n_features, r.features) for r in profile.quality_risks(passport).collect()} == {
        "missing_ge_30": (4, ["act_date", "fee", "gaps", "region"]),
        "iqr_outliers_ge_5": (2, ["gaps", "revenue_total"]),
        "abs_skew_ge_2": (2, ["gaps", "revenue_total"]),
        "placeholder_dates": (1, ["act_date"]),
    }
    assert {(r.n_features, tuple(r.features)) for r in profile.quality_risks(passport.where("false")).collect()} == {(0, ())}


def test_top_features(passport):
    assert {(r.metric, r["rank"], r.feature, r.value) for r in profile.top_features(passport, 2).collect()} == {
        ("missing_pct", 1, "gaps", 40.1),
        ("missing_pct", 2, "fee", 40.0),
        ("iqr_outlier_pct", 1, "gaps", 6.0),
        ("iqr_outlier_pct", 2, "revenue_total", 5.0),
        ("abs_skew", 1, "gaps", 3.0),
        ("abs_skew", 2, "revenue_total", 2.0),
        ("pct_1970", 1, "act_date", 4.0),
        ("pct_1970", 2, "flag", 0.0),
    }


@pytest.mark.parametrize("srm_p, q, status", [(0.3, [0.2, 0.05, None], "ok"), (0.04, [0.2, 0.05, None], "warning"), (0.3, [0.01, 0.049, None], "warning"), (None, [0.2], "ok")])
def test_run_summary_and_advisory_status(spark, monkeypatch, srm_p, q, status):
    rows = spark.createDataFrame([(i, "control" if i < 2 else "test", int(i < 2), "s") for i in range(10)], "subs_id long, experiment_group string, is_control int, strata_key string")
    srm = spark.createDataFrame([(2, 8, 0.2, 0.8, srm_p)], "control_count long, test_count long, control_share double, test_share double, p_value double")
    ks = spark.createDataFrame([(f"f{i}", 0.1, v) for i, v in enumerate(q)], "feature string, ks_stat double, fdr_q_value double")
    monkeypatch.setattr(monthly.checks, "srm_check", lambda *a: srm)
    monkeypatch.setattr(monthly.checks, "ks_checks", lambda *a: ks)
    ledger = monthly.ledger_io.empty_ledger(spark)
    tables = monthly.advisory_tables(rows, ledger, common.month_of("2026-02"), SplitSettings(), 7)
    significant = sum(v is not None and v < 0.05 for v in q)
    assert tables["run_summary"].first().asDict() == {
        "report_dt": dt.date(2026, 2, 1), "split_version": SplitSettings().split_version, "revenue_source": "revenue_total",
        "eligible_rows": 10, "inserted_rows": 7, "control_count": 2, "test_count": 8, "control_share": 0.2, "test_share": 0.8,
        "srm_p_value": srm_p, "ks_checked": len(q), "ks_significant": significant, "n_strata_columns": 10,
    }
    assert tuple(tables["advisory_status"].first()) == (dt.date(2026, 2, 1), status, srm_p, len(q), significant, 10, 7)
