"""Earlier assignments: the newest per subscriber, attached to the month's rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXISTING = (
    "experiment_group",
    "is_control",
    "assignment_dt",
    "first_seen_dt",
    "split_hash",
    "control_pct",
    "salt",
    "assignment_version",
)


def latest_assignment(
    ledger: DataFrame,
    as_of: dt.date | None = None,
    exclude_month: dt.date | None = None,
) -> DataFrame:
    """Newest ledger row per subscriber: latest ``assignment_dt``, then ``created_at``.

    Remaining ties go to the smallest group text, then the smallest hash.
    ``as_of`` keeps rows dated on or before it; ``exclude_month`` drops one
    month, which is how a rerun of that month sees every other month as
    history.  Both filters prune ledger partitions.
    """
    rows = ledger
    if as_of is not None:
        rows = rows.where(F.col("assignment_dt") <= F.lit(as_of))
    if exclude_month is not None:
        rows = rows.where(F.col("assignment_dt") != F.lit(exclude_month))
    w = Window.partitionBy("subs_id").orderBy(
        F.col("assignment_dt").desc_nulls_last(),
        *newest_first(),
    )
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_first() -> list[Column]:
    """Order of a subscriber's ledger rows of one month: the last written one counts."""
    return [F.col("created_at").desc_nulls_last(), F.col("experiment_group").asc_nulls_last(), F.col("split_hash").asc_nulls_last()]


def assignment_per_month(ledger: DataFrame) -> DataFrame:
    """The ledger row that counts for each subscriber and assignment month."""
    w = Window.partitionBy("subs_id", "assignment_dt").orderBy(*newest_first())
    return ledger.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def month_history(ledger: DataFrame, present: DataFrame, group: str = "control") -> DataFrame:
    """Per assignment month: subscribers first seen then, and how many are still ``present`` (subs_id) and still in ``group``.

    The first and the newest row of a subscriber come from one aggregate over
    the ledger; a subscriber counts in the month of its first row only.
    """
    # descending keys as negated numbers, so that equal rows go to the smallest group in both orders
    back = lambda c, number: -F.coalesce(number(F.col(c)), F.lit(-(1 << 62)))
    first = F.min(F.struct("assignment_dt", "created_at", "experiment_group"))
    newest = F.min(F.struct(back("assignment_dt", F.unix_date), back("created_at", F.unix_micros), F.col("experiment_group")))
    subs = ledger.groupBy("subs_id").agg(first.alias("first"), newest["experiment_group"].alias("now"))
    here = present.select("subs_id").distinct().withColumn("_here", F.lit(True))
    flags = subs.join(here, "subs_id", "left").select(
        F.col("first.assignment_dt").alias("assignment_dt"),
        (F.col("first.experiment_group") == group).alias("was"),
        F.coalesce("_here", F.lit(False)).alias("here"),
        (F.col("now") == group).alias("is"),
    )
    counts = flags.groupBy("assignment_dt").agg(
        F.count(F.lit(1)).alias("first_seen_subs"),
        F.count_if("was").alias("first_control_subs"),
        F.count_if("here").alias("still_present_subs"),
        F.count_if(F.col("was") & F.col("here") & F.col("is")).alias("still_control_subs"),
    )
    names = counts.columns[1:]
    return ledger.select("assignment_dt").distinct().join(counts, "assignment_dt", "left").select("assignment_dt", *[F.coalesce(c, F.lit(0)).alias(c) for c in names])


def control_members(ledger: DataFrame, group: str = "control") -> DataFrame:
    """Subscribers whose newest row over all months is in ``group``."""
    return latest_assignment(ledger).where(F.col("experiment_group") == F.lit(group))


def attach_existing(df: DataFrame, latest: DataFrame, columns: Sequence[str] = EXISTING) -> DataFrame:
    """Left join of ``existing_*`` columns; one ledger row per id, so rows never multiply."""
    right = latest.select("subs_id", *[F.col(c).alias(f"existing_{c}") for c in columns])
    return df.join(right, "subs_id", "left")


def new_units(slice_df: DataFrame) -> DataFrame:
    """Rows with no earlier assignment."""
    return slice_df.where(F.col("existing_experiment_group").isNull())


def merge_existing_and_new(slice_df: DataFrame, assigned: DataFrame) -> DataFrame:
    """History wins for group, flag and hash; new assignments fill the gaps; a missing flag is 0."""
    new = assigned.select(
        "subs_id",
        F.col("experiment_group").alias("_new_group"),
        F.col("is_control").alias("_new_flag"),
        F.col("split_hash").alias("_new_hash"),
    )
    has_history = F.col("existing_experiment_group").isNotNull()
    return (
        slice_df.join(new, "subs_id", "left")
        .withColumns(
            {
                "experiment_group": F.coalesce("existing_experiment_group", "_new_group"),
                "is_control": F.coalesce("existing_is_control", "_new_flag", F.lit(0)).cast("int"),
                "split_hash": F.coalesce("existing_split_hash", "_new_hash").cast("decimal(20,0)"),
                "source": F.when(has_history, F.lit("history")).otherwise(F.lit("new")),
            }
        )
        .drop("_new_group", "_new_flag", "_new_hash")
    )
