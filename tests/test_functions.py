"""Unit vectors for bands, keys, hashes, quotas and the statistics helpers."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from holdfast.functions.buckets import fixed_bucket, threshold_bucket, zero_aware_bucket
from holdfast.functions.dates import parse_report_month
from holdfast.functions.hashing import blake2b_hex_text, hash_hex, hex_to_decimal
from holdfast.functions.keys import strata_key
from holdfast.functions.stats import kolmogorov_sf, ks_2samp_exact_p, ks_2samp_p, srm_p_value
from holdfast.operators.allocation import allocate_quotas, stratified_assign
from holdfast.operators.checks import bh_qvalues, ks_statistics, srm_check
from holdfast.operators.profile import numeric_profile, outlier_stats
from holdfast.settings import ARPU_BUCKETS, TENURE_BUCKETS, SplitSettings

INF = float("inf")
NAN = float("nan")


def test_tenure_bands(spark):
    cases = [(-1, "0-30d"), (0, "0-30d"), (30, "0-30d"), (31, "31-90d"), (730, "1-2y"), (731, "2y+"), (10000, "2y+"),
             (-2, "UNKNOWN"), (10001, "UNKNOWN"), (36500, "UNKNOWN"), (None, "UNKNOWN")]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v int")
    got = [r[0] for r in df.select(fixed_bucket("v", TENURE_BUCKETS)).collect()]
    assert got == [e for _, e in cases]


def test_revenue_bands(spark):
    cases = [(0.0, "ARPU_ZERO"), (10.0, "ARPU_0_10"), (10.01, "ARPU_10_300"), (2000.0, "ARPU_1000_2000"),
             (INF, "ARPU_2000_PLUS"), (-1.0, "UNKNOWN"), (NAN, "UNKNOWN"), (None, "UNKNOWN")]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v double")
    got = [r[0] for r in df.select(zero_aware_bucket("v", ARPU_BUCKETS)).collect()]
    assert got == [e for _, e in cases]


def test_payment_gap_bands(spark):
    cases = [(0, "0d"), (3, "1-3d"), (-1, "1-3d"), (30, "16-30d"), (31, "30d+"), (None, "30d+")]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v bigint")
    assert [r[0] for r in df.select(threshold_bucket("v")).collect()] == [e for _, e in cases]


def test_strata_key_text(spark):
    df = spark.createDataFrame([(1, " B2C", None)], "a smallint, b string, c string")
    assert df.select(strata_key(["a", "b", "c"])).first()[0] == "1| B2C|MISSING"
    assert df.select(strata_key([])).first()[0] == "ALL"


def test_hash_vectors(spark):
    # Spark's hashes equal hashlib's: 8-byte BLAKE2b of '<id>|<salt>', and md5's first 16 hex digits
    salt = "global_holdout_v1"
    ids = [1, 2, 1001, None]
    texts = [f"{'MISSING' if i is None else i}|{salt}" for i in ids]
    want_blake = [hashlib.blake2b(t.encode(), digest_size=8).hexdigest() for t in texts]
    want_md5 = [hashlib.md5(t.encode()).hexdigest()[:16] for t in texts]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    rows = df.select(hash_hex("id", salt).alias("h")).select("h", hex_to_decimal("h").alias("d")).collect()
    assert [r.h for r in rows] == want_blake
    assert [int(r.d) for r in rows] == [int(h, 16) for h in want_blake]
    assert [r[0] for r in df.select(hash_hex("id", salt, "md5")).collect()] == want_md5
    assert blake2b_hex_text("1|x") == hashlib.blake2b(b"1|x", digest_size=8).hexdigest()
    # a full-length digest cut to 8 bytes is a different hash
    assert blake2b_hex_text("1|x") != hashlib.blake2b(b"1|x").hexdigest()[:16]


@pytest.mark.parametrize(
    "sizes,expected",
    [
        ({"A": 6, "B": 4}, {"A": 1, "B": 0}),
        ({"A": 5}, {"A": 0}),
        ({"A": 25}, {"A": 2}),
        ({"A": 5, "B": 5}, {"A": 1, "B": 0}),
        ({"A": 5, "B": 15}, {"A": 0, "B": 2}),
        ({"A": 3, "B": 43}, {"A": 1, "B": 4}),
    ],
)
def test_quota_vectors(spark, sizes, expected):
    rows = [(k,) for k, n in sizes.items() for _ in range(n)]
    q = allocate_quotas(spark.createDataFrame(rows, "strata_key string"), 0.1).collect()
    assert {r.strata_key: r.k for r in q} == expected


def test_split_example_and_properties(spark):
    # ids 1..6 in A, 7..10 in B: one control seat, which goes to the smallest hash in A
    salt = "global_holdout_v1"
    rows = [(i, "A" if i <= 6 else "B") for i in range(1, 11)]
    df = spark.createDataFrame(rows, "subs_id bigint, strata_key string")
    for algo, fn in (("blake2b", lambda t: hashlib.blake2b(t, digest_size=8).hexdigest()), ("md5", lambda t: hashlib.md5(t).hexdigest()[:16])):
        want = min(range(1, 7), key=lambda i: (fn(f"{i}|{salt}".encode()), i))
        got = stratified_assign(df, SplitSettings(salt=salt, hash_algorithm=algo)).where("is_control = 1").collect()
        assert [r.subs_id for r in got] == [want]


def test_split_ignores_partitioning_and_skew(spark):
    # one stratum holds most rows; the split must not depend on partitioning
    rows = [(i, "BIG" if i % 10 else f"S{i % 7}") for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "subs_id bigint, strata_key string")
    a = stratified_assign(df).select("subs_id", "experiment_group", "stratum_rank").collect()
    b = stratified_assign(df.repartition(13)).select("subs_id", "experiment_group", "stratum_rank").collect()
    assert sorted(a) == sorted(b)
    control = sum(1 for r in a if r.experiment_group == "control")
    assert control == 300
    big = sorted(r.stratum_rank for r in a if r.subs_id % 10)
    assert big == list(range(1, len(big) + 1))


def test_srm_vectors(spark):
    def run(c, t):
        rows = [("control",)] * c + [("test",)] * t + [("unknown",)]
        return srm_check(spark.createDataFrame(rows, "experiment_group string"), 0.1).first()

    r = run(100, 900)
    assert r.chi2 == pytest.approx(0.0) and r.p_value == pytest.approx(1.0)
    r = run(130, 870)
    assert r.chi2 == pytest.approx(10.0) and r.p_value == pytest.approx(0.0015654, abs=1e-7)
    r = run(5000, 5000)
    assert r.p_value < 0.05
    empty = srm_check(spark.createDataFrame([], "experiment_group string"), 0.1).first()
    assert (empty.control_count, empty.test_count, empty.control_share, empty.chi2, empty.p_value) == (0, 0, 0.0, None, None)
    assert srm_p_value(10.0) == pytest.approx(0.0015654, abs=1e-7)


def test_ks_statistic_and_exact_p(spark):
    rows = [("f", "control", v) for v in (1.0, 2.0, 3.0)] + [("f", "test", v) for v in (4.0, 5.0, 6.0)]
    rows += [("g", "control", v) for v in (0.0, 0.0, 1.0, 2.0)] + [("g", "test", v) for v in (0.0, 1.0, 1.0, 3.0)]
    long = spark.createDataFrame(rows, "feature string, experiment_group string, value double")
    got = {r.feature: r.ks_stat for r in ks_statistics(long).collect()}
    assert got["f"] == pytest.approx(1.0) and got["g"] == pytest.approx(0.25)
    assert ks_2samp_exact_p(3, 3, 1.0) == pytest.approx(0.1)


def test_ks_exact_p_by_enumeration():
    import itertools

    x, y = [1, 5, 9, 2, 3], [4, 6, 7, 8, 10, 11]
    pooled = x + y

    def stat(a, b):
        return max(abs(sum(v <= t for v in a) / len(a) - sum(v <= t for v in b) / len(b)) for t in pooled)

    d = stat(x, y)
    hits = total = 0
    for idx in itertools.combinations(range(len(pooled)), len(x)):
        a = [pooled[i] for i in idx]
        b = [pooled[i] for i in range(len(pooled)) if i not in idx]
        total += 1
        hits += stat(a, b) >= d - 1e-12
    assert ks_2samp_exact_p(len(x), len(y), d) == pytest.approx(hits / total)


def test_kolmogorov_tail_is_monotone_and_bounded():
    vals = [kolmogorov_sf(1800, x) for x in (0.005, 0.01, 0.02, 0.04, 0.08)]
    assert all(0 <= v <= 1 for v in vals)
    assert vals == sorted(vals, reverse=True)
    assert ks_2samp_p(20000, 2000, 0.0) == 1.0


def test_bh_vector(spark):
    rows = [("a", 0.01), ("b", 0.02), ("c", 0.021), ("d", 0.5), ("e", None)]
    got = {r.feature: r.fdr_q_value for r in bh_qvalues(spark.createDataFrame(rows, "feature string, p_value double")).collect()}
    assert got["a"] == pytest.approx(0.028) and got["b"] == pytest.approx(0.028) and got["c"] == pytest.approx(0.028)
    assert got["d"] == pytest.approx(0.5) and got["e"] is None


def test_moments_and_outliers(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 10, 50)], "x double")
    r = numeric_profile(df, ["x"]).first()
    assert r.skew == pytest.approx(2.306746, abs=1e-6) and r.kurtosis == pytest.approx(5.405650, abs=1e-6)
    few = spark.createDataFrame([(float(v),) for v in range(19)], "x double")
    assert tuple(outlier_stats(few, ["x"]).first())[1:] == (None, None)
    flat = spark.createDataFrame([(7.0,)] * 20, "x double")
    assert tuple(outlier_stats(flat, ["x"]).first())[1:] == (0.0, 0.0)


def test_report_month_parsing():
    assert str(parse_report_month("2026-02")) == "2026-02-01"
    assert parse_report_month("2026-02-01").end.isoformat() == "2026-02-28"
    with pytest.raises(ValueError):
        parse_report_month("2026-02-15")


def test_exact_rank_with_heavy_ties_matches_sorting(spark):
    import random

    from holdfast.operators.ordering import exact_rank

    rnd = random.Random(11)
    rows = []
    for i in range(1, 6001):
        g = "a" if i % 3 else "b"
        v = 42.0 if rnd.random() < 0.35 else round(rnd.lognormvariate(3, 1.5), 2)
        rows.append((g, v, rnd.randrange(10**12, 10**13)))
    df = spark.createDataFrame(rows, "g string, v double, id bigint").dropDuplicates(["g", "id"])
    ranked, _ = exact_rank(df, "v", "id", group_col="g", rows_per_block=100)
    got = {(r.g, r.id): r["rank"] for r in ranked.collect()}
    for grp in ("a", "b"):
        members = sorted((v, i) for (g, v, i) in {(r.g, r.v, r.id) for r in df.collect()} if g == grp)
        for pos, (v, i) in enumerate(members, start=1):
            assert got[(grp, i)] == pos


def test_ks_statistic_same_in_one_and_many_blocks(spark, monkeypatch):
    import random

    from holdfast.operators import ordering

    rnd = random.Random(5)
    rows = [(f, "control" if rnd.random() < 0.1 else "test", float(rnd.choice([0, 0, 1, 2, 3]) if f == "a" else round(rnd.gauss(0, 1), 3)))
            for f in ("a", "b") for _ in range(3000)]
    long = spark.createDataFrame(rows, "feature string, experiment_group string, value double")
    one = {r.feature: r.ks_stat for r in ks_statistics(long).collect()}
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 10)
    blocks = {r.feature: r.ks_stat for r in ks_statistics(long).collect()}
    assert one == pytest.approx(blocks)
    for f in ("a", "b"):
        c = sorted(v for g, s, v in [(r[0], r[1], r[2]) for r in rows] if g == f and s == "control")
        t = sorted(v for g, s, v in [(r[0], r[1], r[2]) for r in rows] if g == f and s == "test")
        pts = sorted(set(c + t))
        import bisect

        d = max(abs(bisect.bisect_right(c, x) / len(c) - bisect.bisect_right(t, x) / len(t)) for x in pts)
        assert one[f] == pytest.approx(d)


def test_sample_per_group_keeps_smallest_hashes(spark):
    import hashlib

    from holdfast.operators.checks import sample_per_group

    rows = [(i, "control" if i % 5 == 0 else "test", float(i % 97), None if i % 11 == 0 else float(i)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "subs_id bigint, experiment_group string, a double, b double")
    got = sample_per_group(df, ["a", "b"], cap=150).collect()
    picked = {(r.feature, r.experiment_group): set() for r in got}
    for r in got:
        picked[(r.feature, r.experiment_group)].add(r.subs_id)
    for feat, col in (("a", 2), ("b", 3)):
        for grp in ("control", "test"):
            ids = [r[0] for r in rows if r[1] == grp and r[col] is not None]
            want = sorted(ids, key=lambda i: (hashlib.md5(f"{i}#{feat}|ks_sample".encode()).hexdigest()[:16], i))[:150]
            assert picked[(feat, grp)] == set(want)


def test_exact_quantiles_match_numpy(spark, monkeypatch):
    import numpy as np

    from holdfast.operators import ordering

    rnd = np.random.default_rng(3)
    rows = []
    for f in ("x", "y"):
        for g in ("control", "test"):
            vals = np.round(rnd.lognormal(2, 1, size=700), 1) if f == "x" else rnd.integers(0, 4, size=300).astype(float)
            rows += [(f, g, float(v)) for v in vals]
    rows += [("x", "control", None)]
    df = spark.createDataFrame(rows, "feature string, experiment_group string, value double")
    probs = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p99": 0.99}
    for limit in (None, 20):
        if limit:
            monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", limit)
        got = {(r.feature, r.experiment_group): r for r in ordering.exact_quantiles(df, ["feature", "experiment_group"], "value", probs).collect()}
        for (f, g), r in got.items():
            vals = np.array([v for ff, gg, v in rows if ff == f and gg == g and v is not None])
            for name, q in probs.items():
                assert r[name] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)


def test_segment_balance_shares(spark):
    from holdfast.operators.balance import segment_balance

    rows = [("control", "N"), ("control", "S"), ("test", "N"), ("test", "N"), ("test", None), ("test", "S"), ("other", "N")]
    df = spark.createDataFrame(rows, "experiment_group string, region string")
    got = {r.level: r for r in segment_balance(df, ["region"]).collect()}
    assert got["N"].control_pct == pytest.approx(50.0) and got["N"].test_pct == pytest.approx(50.0)
    assert got["MISSING"].control_pct == 0.0 and got["MISSING"].test_pct == pytest.approx(25.0)
    assert all(r.max_gap == pytest.approx(25.0) for r in got.values())


def test_kolmogorov_tail_methods_agree():
    from holdfast.functions.stats import _durbin_cdf, _large_sample_sf, _smirnov_sf, kolmogorov_sf

    # Durbin's matrix is exact; the large-sample law and the doubled one-sided tail must match it where they are used
    for n, x in [(20000, 0.004), (20000, 0.006), (20000, 0.009), (30000, 0.005)]:
        assert _large_sample_sf(n, x) == pytest.approx(1 - _durbin_cdf(n, x), abs=2e-6)
    for n, x in [(300, 0.1), (1000, 0.05), (2000, 0.04)]:
        assert n * x * x >= 2.2
        assert 2 * _smirnov_sf(n, x) == pytest.approx(1 - _durbin_cdf(n, x), rel=1e-3, abs=1e-9)
    assert kolmogorov_sf(10**15, 1.36 / 10**7.5) == pytest.approx(0.0495, abs=1e-4)


def test_zero_and_minus_zero_are_one_value(spark):
    from holdfast.operators.profile import missing_report

    row = missing_report(spark.createDataFrame([(0.0,), (-0.0,), (None,)], "x double")).first()
    assert row.unique_values == 1 and row.is_constant


def test_histogram_bins_follow_their_own_edges(spark):
    from holdfast.operators.profile import clipped_histogram

    values = [i * 1.1 for i in range(51)]
    bins = clipped_histogram(spark.createDataFrame([(v,) for v in values], "x double"), ["x"]).orderBy("bin").collect()
    low, high = bins[0].lower, bins[-1].upper
    clipped = [min(max(v, low), high) for v in values]
    for b in bins:
        assert b["count"] == sum(b.lower <= v and (v < b.upper or b is bins[-1]) for v in clipped)


def test_quota_properties_on_random_cohorts(spark):
    import random

    for seed in (1, 2, 3):
        rnd = random.Random(seed)
        sizes = {f"S{i}": rnd.choice([1, 2, 3, 5, 7, 13, 40, 97, 250]) for i in range(rnd.randint(5, 40))}
        share = rnd.choice([0.05, 0.1, 0.37])
        rows = [(k,) for k, n in sizes.items() for _ in range(n)]
        q = {r.strata_key: r for r in allocate_quotas(spark.createDataFrame(rows, "strata_key string"), share).collect()}
        total = sum(sizes.values())
        assert sum(r.k for r in q.values()) == round(total * share)
        for k, n in sizes.items():
            assert q[k].k in (math.floor(n * share), math.floor(n * share) + 1)
            assert q[k].n == n
