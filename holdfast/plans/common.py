"""Building blocks shared by the jobs: inputs, the report slice, bands and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType, StringType

from ..functions.buckets import fixed_bucket, zero_aware_bucket
from ..functions.dates import ReportMonth, parse_report_month
from ..functions.keys import strata_key
from ..operators import eligibility, history
from ..operators.dedup import one_row_per_key
from ..settings import (
    ARPU_BUCKETS,
    ARPU_QUANTILE_LABELS,
    CORE_STRATA,
    SLICE_FEATURES,
    TENURE_BUCKETS,
    TRAFFIC_BUCKETS,
    TRAFFIC_QUANTILE_LABELS,
    EligibilityRules,
)
from ..sources import ledger as ledger_io
from ..sources.tables import (
    HOLDOUT_LEDGER,
    MSISDN_OPERATOR,
    SUBS_PACKS,
    SUBS_STATE,
    SUBSCRIBER_MONTH,
    nan_to_null,
    read_table,
    require_columns,
    table_path,
)

# The month the bundled example data is reported for.
REPORT_MONTH = "2026-02"
# The first month of the bundled example, when the ledger starts empty.
FIRST_MONTH = "2025-12"



def month_of(report_month) -> ReportMonth:
    return report_month if isinstance(report_month, ReportMonth) else parse_report_month(report_month)


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SUBSCRIBER_MONTH)


def ledger_table(spark: SparkSession, root: str) -> DataFrame:
    """The ledger rows shipped with the source tables, typed; empty when there is none yet."""
    return ledger_io.read_ledger(spark, table_path(root, HOLDOUT_LEDGER))


def eligible_ids(spark: SparkSession, root: str, month: ReportMonth, rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    return eligibility.eligible_ids(
        read_table(spark, root, SUBS_STATE),
        read_table(spark, root, SUBS_PACKS),
        read_table(spark, root, MSISDN_OPERATOR),
        month,
        rules,
    )


def check_slice_columns(snap: DataFrame) -> None:
    """The slice reads these snapshot columns; fail before any work if one is unusable."""
    integral, numeric, text = (IntegralType,), (NumericType,), (StringType,)
    wanted = {"subs_id": integral}
    for c in SLICE_FEATURES:
        if c in ("status", "cust_level", "region", "periodicity"):
            wanted[c] = text
        else:
            wanted[c] = numeric
    require_columns(snap, wanted, "subscriber_month")


def slice_rows(snap: DataFrame, ids: DataFrame, month: ReportMonth) -> DataFrame:
    """One feature row per eligible id with a snapshot row this month.

    Differing copies resolve to the one sorting first on the features in
    listed order (nulls last), after NaN became NULL.
    """
    check_slice_columns(snap)
    rows = snap.where(F.col("dt") == F.lit(month.start)).select("subs_id", *SLICE_FEATURES)
    rows = nan_to_null(rows)
    rows = eligibility.restrict_to_eligible(rows, ids)
    return one_row_per_key(rows, ["subs_id"], list(SLICE_FEATURES))


def report_slice(
    spark: SparkSession,
    root: str,
    month: ReportMonth,
    ledger: DataFrame,
    history_rule: str = "as_of",
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """The month's eligible feature rows with the latest earlier assignment attached.

    ``history_rule`` is ``as_of`` (ledger rows dated on or before the month) or
    ``other_months`` (every month but this one, used when a month is rerun).
    """
    ids = eligible_ids(spark, root, month, rules)
    rows = slice_rows(snapshot(spark, root), ids, month)
    if history_rule == "as_of":
        latest = history.latest_assignment(ledger, as_of=month.start)
    elif history_rule == "other_months":
        latest = history.latest_assignment(ledger, exclude_month=month.start)
    else:
        raise ValueError(f"unknown history rule {history_rule!r}")
    return history.attach_existing(rows, latest)


def with_behavior_buckets(df: DataFrame, revenue_col: str = "revenue_total") -> DataFrame:
    """The monthly job's fixed bands: tenure, revenue and traffic."""
    return df.withColumns(
        {
            "tenure_bucket": fixed_bucket("lifetime_total", TENURE_BUCKETS),
            "arpu_bucket": zero_aware_bucket(revenue_col, ARPU_BUCKETS),
            "traffic_bucket": zero_aware_bucket("usage_internet", TRAFFIC_BUCKETS),
            "revenue_source": F.lit(revenue_col),
        }
    )


def with_strata_key(df: DataFrame, columns=CORE_STRATA) -> DataFrame:
    return df.withColumn("strata_key", strata_key(columns))


def first_present(df: DataFrame, candidates) -> str:
    for c in candidates:
        if c in df.columns:
            return c
    raise ValueError(f"none of {list(candidates)} is present")


def is_float_type(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (DoubleType, FloatType))


QUANTILE_LABELS = {"arpu": ARPU_QUANTILE_LABELS, "traffic": TRAFFIC_QUANTILE_LABELS}
