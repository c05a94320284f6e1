"""Hard negatives and near duplicates of vectors against comparing all pairs, on vectors made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import hard_negatives, vector_dedup

SCHEMA = "vec_id long, label int, embedding array<float>"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, a large group around one of them, exact copies, and odd ones."""
    rng = np.random.default_rng(4)
    unit = lambda v: (v / np.linalg.norm(v)).astype(np.float32).tolist()
    made = [(i, i % 3, unit(rng.normal(size=20))) for i in range(400)]
    centre = np.array(made[7][2])
    made += [(400 + i, 1, unit(centre + rng.normal(size=20) * 0.02)) for i in range(150)]
    made += [(550 + i, i % 2, made[7][2]) for i in range(30)]
    odd = [None, [], [0.0] * 20, [None] + [0.5] * 19, [math.nan] * 20, [math.inf] + [0.1] * 19, [0.5] * 3, [-1e4] * 20]
    return made + [(600 + i, 1, v) for i, v in enumerate(odd)] + [(650 + i, None, made[7][2]) for i in range(2)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns({"group": F.lit(1), "planes": F.lit("x"), "copies": F.lit(0)}).repartition(3)


def usable(rows):
    return [(i, label, v) for i, label, v in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]


def test_scores_from_subset_sums_are_exact():
    rng = np.random.default_rng(1)
    for largest in (1, 200, 1 << 20):
        rows, anchors = rng.integers(-largest, largest + 1, (50, 24)), rng.integers(-largest, largest + 1, (9, 24))
        planes = hard_negatives.bit_planes(rows)
        assert (hard_negatives.whole_numbers(planes) == rows).all()
        assert (hard_negatives.scores(hard_negatives.subset_sums(anchors), planes) == rows @ anchors.T).all()


def test_hard_negatives_match_all_pairs(vectors, rows, monkeypatch):
    known = [(i, label, np.floor(256 * np.pad(np.array(v, float), (0, 20 - len(v)))).astype(int)) for i, label, v in usable(rows)]
    expected = set()
    for anchor, label, own in known:
        if anchor % 10 == 0:
            ranked = sorted((-int(own @ v), i, other) for i, other, v in known if i != anchor)
            for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
                near = [r for r in ranked if r[2] != label and -50 * score <= -100 * r[0] <= -95 * score][:3]
                expected |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(near)}
    for block in (8192, 100):
        monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", block)
        monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block // 4)
        assert {tuple(r) for r in hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0).collect()} == expected
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def all_links(rows):
    """(n_links, component) of every vector by comparing all pairs."""
    known = [(i, label, np.array(v, float) / np.linalg.norm(v)) for i, label, v in usable(rows) if any(v)]
    near = {i: [j for j, other, w in known if i != j and label == other and len(v) == len(w) and v @ w >= 0.98] for i, label, v in known}
    component = {i: i for i, *_ in rows}
    changed = True
    while changed:
        changed = False
        for i, others in near.items():
            least = min([component[i], *(component[j] for j in others)])
            changed |= least < component[i]
            component[i] = least
    return {i: (len(near.get(i, ())), component[i], component[i] == i) for i, *_ in rows}


def test_near_duplicate_vectors_match_all_pairs(vectors, rows):
    expected = all_links(rows)
    assert {r.vec_id: tuple(r)[1:] for r in vector_dedup.near_duplicates(vectors).collect()} == expected
    assert vector_dedup.near_duplicates(vectors.limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(spark, rows, monkeypatch):
    """Links are counted once each when a group takes many blocks."""
    monkeypatch.setattr(vector_dedup, "BLOCK", 20)
    some = [r for r in rows if 380 <= r[0] < 560]
    got = vector_dedup.near_duplicates(spark.createDataFrame(some, SCHEMA)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == all_links(some)


def test_pairs_at_the_threshold_share_a_key():
    rng = np.random.default_rng(9)
    one, other = rng.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = 0.98 * one + math.sqrt(1 - 0.98**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    hashes, tables = vector_dedup.plan(1_000_000, 64)
    met = np.zeros(len(one), bool)
    for table in range(tables):
        a, b = (vector_dedup.table_keys(v, table, hashes) for v in (one, other))
        met |= (a[:, :, None] == b[:, None, :]).any(axis=(1, 2))
    assert met.mean() > 0.999
