"""p-values for the balance checks, evaluated on aggregated rows.

Spark has neither ``erfc`` nor a Kolmogorov-Smirnov distribution, so the
checks aggregate counts and statistics on the executors and then apply these
functions to the few resulting rows through Arrow-batched pandas UDFs.  They
are plain Python/NumPy so that they can be unit-tested directly.

Two-sample KS p-values follow the usual convention: exact under the null
(ties ignored) when both samples have at most ``exact_max_n`` values, else
the survival function of the one-sample two-sided statistic at the effective
size ``round(n*m/(n+m))``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


# ---------------------------------------------------------------- SRM


def srm_p_value(chi2: float | None) -> float | None:
    """Upper tail of chi-square with one degree of freedom: erfc(sqrt(chi2 / 2))."""
    if chi2 is None or (isinstance(chi2, float) and math.isnan(chi2)):
        return None
    return math.erfc(math.sqrt(chi2 / 2.0))


@pandas_udf(DoubleType())
def srm_p_value_udf(chi2: pd.Series) -> pd.Series:
    return chi2.map(lambda v: np.nan if pd.isna(v) else srm_p_value(float(v))).astype("float64")


# ---------------------------------------------------------------- Fisher


def fisher_p_value(control_n: int, test_n: int, control_hits: int, test_hits: int) -> float:
    """Two-sided exact test that two groups have the same rate.

    Given the totals, the control hits are hypergeometric; the p-value is the
    summed probability of all outcomes no likelier than the one seen.  Outcomes
    are weighed relative to the likeliest.  Those more than 45 standard deviations
    and 5,000 hits away from it have a probability of zero in double precision.
    """
    hits, total = control_hits + test_hits, control_n + test_n
    low, high = max(0, hits - test_n), min(hits, control_n)
    mode = min(high, max(low, (hits + 1) * (control_n + 1) // (total + 2)))
    spread = math.sqrt(hits / total * (total - hits) / total * control_n / total * test_n) if total else 0.0
    reach = int(45 * spread) + 5000
    if abs(control_hits - mode) > reach:
        return 0.0
    low, high = max(low, mode - reach), min(high, mode + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(control_n - k) + np.log(hits - k) - np.log(k + 1) - np.log(test_n - hits + k + 1)
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    weights = np.exp(logs - logs[mode - low])
    unlikely = weights <= weights[control_hits - low] * (1 + 1e-7)
    return float(min(1.0, weights[unlikely].sum() / weights.sum()))


@pandas_udf(DoubleType())
def fisher_p_value_udf(control_n: pd.Series, test_n: pd.Series, control_hits: pd.Series, test_hits: pd.Series) -> pd.Series:
    rows = zip(control_n, test_n, control_hits, test_hits)
    return pd.Series([fisher_p_value(*map(int, row)) for row in rows], dtype="float64")


# ---------------------------------------------------------------- exact two-sample KS


def ks_2samp_exact_p(n1: int, n2: int, d: float) -> float:
    """P(D >= d) for two samples of sizes n1, n2 under the null, ties ignored.

    Lattice-path count done as a probability recursion over anti-diagonals:
    a uniformly random path from (0, 0) to (n1, n2) steps right with
    probability (n1 - i) / (remaining steps).  The statistic is snapped to
    the lattice of attainable values, h / lcm(n1, n2).
    """
    n1, n2 = int(n1), int(n2)
    if n1 <= 0 or n2 <= 0:
        return float("nan")
    g = math.gcd(n1, n2)
    lcm = (n1 // g) * n2
    h = int(round(d * lcm))
    if h == 0:
        return 1.0
    a, b = lcm // n1, lcm // n2  # step weights of the two samples
    # Only cells with |i*a - j*b| < h are inside; on diagonal s = i + j that is a
    # band of i values, so each step touches O(h / (a + b)) cells.
    u = np.zeros(n1 + 2)
    u[0] = 1.0
    plo, phi = 0, 0
    total = n1 + n2
    for s in range(1, total + 1):
        remaining = total - s + 1
        lo = max(0, s - n2, (s * b - h) // (a + b) + 1)
        hi = min(n1, s, -((-(s * b + h)) // (a + b)) - 1)
        if lo > hi:
            return 1.0
        i = np.arange(lo, hi + 1, dtype=np.float64)
        from_left = np.where(i >= 1, u[max(lo - 1, 0) : hi] if lo >= 1 else np.concatenate(([0.0], u[0:hi])), 0.0)
        from_below = u[lo : hi + 1]
        vals = from_left * (n1 - i + 1) / remaining + from_below * (n2 - (s - 1 - i)) / remaining
        u[plo : phi + 1] = 0.0
        u[lo : hi + 1] = vals
        plo, phi = lo, hi
    inside = float(u[n1])
    return min(1.0, max(0.0, 1.0 - inside))


# ---------------------------------------------------------------- one-sample two-sided KS


#: Up to this many values the tail is exact; beyond, the large-sample law is within about 1e-6 of it.
EXACT_TAIL_N = 20000


def _smirnov_sf(n: int, d: float) -> float:
    """One-sided P(D+_n >= d), Birnbaum-Tingey sum in log space."""
    if d <= 0:
        return 1.0
    if d >= 1:
        return 0.0
    jmax = int(math.floor(n * (1 - d) + 1e-12))
    j = np.arange(0, jmax + 1, dtype=np.float64)
    log_comb = np.array([math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) for k in range(jmax + 1)])
    base1 = 1 - d - j / n
    base2 = d + j / n
    with np.errstate(divide="ignore", invalid="ignore"):
        t1 = np.where(n - j == 0, 0.0, (n - j) * np.log(np.clip(base1, 1e-300, None)))
        t1 = np.where((base1 <= 0) & (n - j > 0), -np.inf, t1)
        t2 = (j - 1) * np.log(base2)
    terms = np.exp(log_comb + t1 + t2)
    return float(min(1.0, max(0.0, d * terms.sum())))


def _durbin_cdf(n: int, d: float) -> float:
    """Exact P(D_n < d) by the Durbin matrix (Marsaglia, Tsang and Wang 2003)."""
    k = int(math.floor(n * d)) + 1
    m = 2 * k - 1
    h = k - n * d
    H = np.zeros((m, m))
    for i in range(m):
        for j in range(m):
            if i - j + 1 >= 0:
                H[i, j] = 1.0
    powers = np.array([h ** (i + 1) for i in range(m)])
    H[:, 0] -= powers
    H[m - 1, :] -= powers[::-1]
    if 2 * h - 1 > 0:
        H[m - 1, 0] += (2 * h - 1) ** m
    over_factorial = np.cumprod(1.0 / np.arange(1, m + 1))  # 1/1!, 1/2!, ... by recurrence
    for i in range(m):
        H[i, : i + 1] *= over_factorial[i::-1]
    # H^n with exponent tracking to avoid overflow
    result = np.eye(m)
    r_exp = 0
    base = H.copy()
    b_exp = 0
    e = n
    while e > 0:
        if e & 1:
            result = result @ base
            r_exp += b_exp
            s = np.abs(result).max()
            if s > 0:
                shift = int(math.floor(math.log2(s)))
                result /= 2.0**shift
                r_exp += shift
        e >>= 1
        if e:
            base = base @ base
            b_exp *= 2
            s = np.abs(base).max()
            if s > 0:
                shift = int(math.floor(math.log2(s)))
                base /= 2.0**shift
                b_exp += shift
    value = result[k - 1, k - 1]
    if value <= 0:
        return 0.0
    log_p = math.log(value) + r_exp * math.log(2.0) + math.lgamma(n + 1) - n * math.log(n)
    return float(min(1.0, math.exp(log_p)))


def _limit_sf(z: float) -> float:
    """Survival of Kolmogorov's limiting distribution at z, by the series that converges fast there."""
    if z < 1.0:
        theta = sum(math.exp(-((2 * k - 1) * math.pi / z) ** 2 / 8) for k in range(1, 6))
        return 1.0 - math.sqrt(2 * math.pi) / z * theta
    return 2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * z) ** 2) for k in range(1, 8))


def _large_sample_sf(n: int, x: float) -> float:
    """P(D_n > x) for large n: the limiting law at a corrected point (Vrbik 2018), at a cost that doesn't depend on n."""
    z = math.sqrt(n) * x
    return _limit_sf(z + 1 / (6 * math.sqrt(n)) + (z - 1) / (4 * n))


def kolmogorov_sf(n: int, x: float) -> float:
    """Survival of the one-sample two-sided KS statistic D_n at x."""
    n = int(n)
    if n <= 0 or math.isnan(x):
        return float("nan")
    if x >= 1.0:
        return 0.0
    if x <= 0.0:
        return 1.0
    t = n * x
    if t <= 1.0:
        if t <= 0.5:
            return 1.0
        log_cdf = math.lgamma(n + 1) - n * math.log(n) + n * math.log(2 * t - 1)
        return 1.0 - math.exp(log_cdf)
    if n > EXACT_TAIL_N:
        return min(1.0, max(0.0, _large_sample_sf(n, x)))
    if x >= 0.5 or t * x >= 2.2:  # both one-sided events at once are out of reach or negligible
        return min(1.0, 2 * _smirnov_sf(n, x))
    return min(1.0, max(0.0, 1.0 - _durbin_cdf(n, x)))


def ks_2samp_p(n1: int, n2: int, d: float, exact_max_n: int = 10000) -> float:
    """Two-sided two-sample KS p-value: exact for small samples, else asymptotic."""
    if n1 <= 0 or n2 <= 0 or d is None or math.isnan(d):
        return float("nan")
    if max(n1, n2) <= exact_max_n:
        return ks_2samp_exact_p(n1, n2, d)
    big, small = sorted([float(n1), float(n2)], reverse=True)
    en = big * small / (big + small)
    return kolmogorov_sf(int(round(en)), d)


def ks_p_value_column(n1: Column, n2: Column, d: Column, exact_max_n: int = 10000) -> Column:
    """Column form of ``ks_2samp_p`` for the per-feature KS table."""

    @pandas_udf(DoubleType())
    def _ks(a: pd.Series, b: pd.Series, s: pd.Series) -> pd.Series:
        out = [
            np.nan if (pd.isna(x) or pd.isna(y) or pd.isna(v)) else ks_2samp_p(int(x), int(y), float(v), exact_max_n)
            for x, y, v in zip(a, b, s)
        ]
        return pd.Series(out, dtype="float64")

    return _ks(n1, n2, d)
