"""Frozen settings for the holdout jobs.

Every job takes its parameters from these dataclasses so that a run is fully
described by values that can be logged next to its output.  The defaults are
the telecom preset the jobs were designed for; other deployments override them
with ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Strata columns of the monthly split, in key order.
CORE_STRATA = (
    "active_ind",
    "cust_level",
    "region",
    "periodicity",
    "flag_4g",
    "flag_abonka",
    "tenure_bucket",
    "arpu_bucket",
    "traffic_bucket",
    "app_user",
)

# Candidate strata columns studied on top of the core, in the order they are appended.
CANDIDATE_STRATA = ("tranz_flag", "balance_user", "multiplay", "first_sim")

# Balance features compared between control and test.
KS_FEATURES = (
    "revenue_total_interconnect",
    "revenue_total",
    "total_recharge",
    "balance_end",
    "usage_internet",
    "total_mou",
    "lifetime_total",
    "days_without_payment",
)

# Snapshot columns the monthly run reads, in output order after subs_id.
SLICE_FEATURES = (
    "active_ind",
    "status",
    "cust_level",
    "region",
    "periodicity",
    "flag_4g",
    "flag_abonka",
    "lifetime_total",
    "revenue_total_interconnect",
    "revenue_total",
    "usage_internet",
    "tranz_flag",
    "balance_user",
    "multiplay",
    "app_user",
    "first_sim",
    "days_without_payment",
    "total_recharge",
    "balance_end",
    "total_mou",
)

# Segment columns whose level shares are compared between the groups.
SEGMENT_COLUMNS = (
    "region",
    "cust_level",
    "periodicity",
    "status",
    "active_ind",
    "flag_4g",
    "flag_abonka",
    "app_user",
)

# Epoch-coded date columns of the snapshot: seconds decode to timestamps, days to dates.
EPOCH_SECOND_COLUMNS = ("price_change_date", "act_date", "date_abonka", "date_contract")
EPOCH_DAY_COLUMNS = ("date_inactive", "date_lad")
DATE_COLUMNS = ("dt", "date_inactive", "date_lad", "price_change_date", "act_date", "date_abonka", "date_contract")

# Columns that identify a subscriber or a device rather than describe one.
IDENTIFIER_COLUMNS = ("subs_id", "ctn", "imei", "tac")
SENSITIVE_COLUMNS = ("gender", "age")

# Metrics known to be heavy tailed; profiling flags them for a log or rank transform.
HEAVY_TAILED_COLUMNS = ("revenue_total", "total_recharge", "balance_end", "usage_internet", "total_mou", "gm")


@dataclass(frozen=True)
class BucketSpec:
    """Edges and labels of one banded feature."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    zero_label: str | None = None
    missing_label: str = "UNKNOWN"

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError(f"{len(self.edges)} edges need {len(self.edges) - 1} labels, got {len(self.labels)}")
        if list(self.edges) != sorted(self.edges):
            raise ValueError("bucket edges must ascend")


INF = float("inf")

# Tenure in days on the network: right-closed bands, the lowest edge included.
TENURE_BUCKETS = BucketSpec(
    edges=(-1, 30, 90, 180, 365, 730, 10000),
    labels=("0-30d", "31-90d", "91-180d", "181-365d", "1-2y", "2y+"),
)

# Monthly revenue bands; zero is its own band.
ARPU_BUCKETS = BucketSpec(
    edges=(0, 10, 300, 500, 700, 1000, 2000, INF),
    labels=("ARPU_0_10", "ARPU_10_300", "ARPU_300_500", "ARPU_500_700", "ARPU_700_1000", "ARPU_1000_2000", "ARPU_2000_PLUS"),
    zero_label="ARPU_ZERO",
)

# Data traffic bands; zero is its own band.
TRAFFIC_BUCKETS = BucketSpec(
    edges=(0, 500, 2000, 8000, INF),
    labels=("TRAFFIC_LIGHT", "TRAFFIC_MID", "TRAFFIC_HEAVY", "TRAFFIC_TOP"),
    zero_label="TRAFFIC_ZERO",
)

# Equal-count quarter labels used by the design study.
ARPU_QUANTILE_LABELS = ("ARPU_LOW", "ARPU_MID", "ARPU_HIGH", "ARPU_TOP")
TRAFFIC_QUANTILE_LABELS = ("TRAFFIC_LIGHT", "TRAFFIC_MID", "TRAFFIC_HEAVY", "TRAFFIC_TOP")

# Days-without-payment ladder: upper bounds checked in order, then the open-ended label.
PAYMENT_GAP_BOUNDS = ((0, "0d", "eq"), (3, "1-3d", "le"), (7, "4-7d", "le"), (15, "8-15d", "le"), (30, "16-30d", "le"))
PAYMENT_GAP_OTHERWISE = "30d+"


@dataclass(frozen=True)
class EligibilityRules:
    """Who may enter the holdout in a month."""

    excluded_operator: str = "lowcost"
    default_operator: str = "home"
    excluded_category_substrings: tuple[str, ...] = ("employee", "test")
    excluded_package: str = "M2M"
    excluded_levels: tuple[str, ...] = ("employee", "TEST")


@dataclass(frozen=True)
class SplitSettings:
    """How newcomers are split and checked."""

    control_share: float = 0.1
    salt: str = "global_holdout_v1"
    version: int = 1
    hash_algorithm: str = "blake2b"
    strata: tuple[str, ...] = CORE_STRATA
    ks_features: tuple[str, ...] = KS_FEATURES
    srm_alpha: float = 0.05
    ks_alpha: float = 0.05
    ks_exact_max_n: int = 10000
    split_version: str = "core_v4_interconnect_arpu_traffic_app_py"
    revenue_source: str = "revenue_total"


@dataclass(frozen=True)
class DesignThresholds:
    """Small-strata rules for judging a strata design."""

    reject_rows_share_lt_10_pct: float = 10.0
    reject_median_size: float = 10.0
    borderline_rows_share_lt_20_pct: float = 15.0
    # Capacity rules compare 0-100 percentages with these literal values.
    capacity_reject_median_size: float = 5.0
    capacity_reject_rows_share_lt_10: float = 0.50
    capacity_strata_growth: float = 1.15
    capacity_share_growth: float = 0.03
    max_missing_pct_for_strata: float = 35.0
    max_levels_for_strata: int = 100


@dataclass(frozen=True)
class ProfileSettings:
    """Limits of the data-quality profile."""

    high_cardinality_levels: int = 200
    top_levels: int = 5
    histogram_bins: int = 50
    outlier_min_values: int = 20
    high_missing_pct: float = 40.0
    report_missing_pct: float = 30.0
    report_outlier_pct: float = 5.0
    report_abs_skew: float = 2.0


@dataclass(frozen=True)
class GroupLabels:
    """Display labels derived from the stored group text."""

    labels: dict = field(
        default_factory=lambda: {
            "control": ("UCG", "***", "Universal control group", "Permanent holdout kept out of every marketing campaign."),
            "test": ("TARGET", "TARGETABLE_BASE", "Targetable base", "Subscribers campaigns may target; compared against the holdout."),
        }
    )
    unknown: tuple[str, str, str, str] = (
        "UNKNOWN_GROUP",
        "UNKNOWN_GROUP",
        "Unknown group",
        "Group text not recognised; check the row before using it.",
    )
