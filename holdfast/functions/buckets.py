"""Banding expressions for tenure, revenue, traffic and payment gaps.

All bands are ``when`` chains, so they stay inside whole-stage codegen.  NaN is
treated as missing: Spark orders NaN above every number, which would otherwise
send it to the top band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..settings import PAYMENT_GAP_BOUNDS, PAYMENT_GAP_OTHERWISE, BucketSpec


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c.cast("double"))


def fixed_bucket(c: Column | str, spec: BucketSpec) -> Column:
    """Right-closed bands ``(lo, hi]`` with the lowest edge included.

    Values below the first edge, above the last edge, NULL or NaN take the
    missing label.
    """
    c = F.col(c) if isinstance(c, str) else c
    v = c.cast("double")
    edges = spec.edges
    expr = F.when(_missing(c), F.lit(spec.missing_label))
    expr = expr.when((v >= edges[0]) & (v <= edges[1]), F.lit(spec.labels[0]))
    for lo, hi, label in zip(edges[1:-1], edges[2:], spec.labels[1:]):
        expr = expr.when((v > lo) & (v <= hi), F.lit(label))
    return expr.otherwise(F.lit(spec.missing_label))


def zero_aware_bucket(c: Column | str, spec: BucketSpec) -> Column:
    """Zero gets its own label; positives go to ``(lo, hi]``; the rest is missing."""
    if spec.zero_label is None:
        raise ValueError("zero_aware_bucket needs a zero label")
    c = F.col(c) if isinstance(c, str) else c
    v = c.cast("double")
    expr = F.when(_missing(c), F.lit(spec.missing_label)).when(v == 0, F.lit(spec.zero_label))
    for lo, hi, label in zip(spec.edges[:-1], spec.edges[1:], spec.labels):
        expr = expr.when((v > lo) & (v <= hi), F.lit(label))
    return expr.otherwise(F.lit(spec.missing_label))


def threshold_bucket(c: Column | str, bounds=PAYMENT_GAP_BOUNDS, otherwise: str = PAYMENT_GAP_OTHERWISE) -> Column:
    """Open-ended ladder: the first bound the value meets wins; NULL falls through."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for bound, label, op in bounds:
        cond = (c == bound) if op == "eq" else (c <= bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))
