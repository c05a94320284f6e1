"""Who may enter the holdout in a report month.

The state table is read at the month's last day.  A subscription is eligible
when it had not ended by the month start, its number does not belong to the
excluded brand, its category is not staff or test, and it holds no active
machine-to-machine package.  All rules are column predicates or joins on
the id, so Catalyst pushes the date filter into the scans and the id-level
steps share one hash partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import ReportMonth
from ..settings import EligibilityRules

ID = "subscription_id"


def at_month_end(state: DataFrame, month: ReportMonth) -> DataFrame:
    """State rows loaded on the month's last day."""
    return state.where(F.col("eff_dt") == F.lit(month.end))


def is_live(month: ReportMonth) -> Column:
    """Termination known and on a UTC date after the month's first day."""
    term = F.col("subs_termination_time")
    return term.isNotNull() & (term >= F.lit(month.day_after_start_ts))


def live_subscriptions(state: DataFrame, month: ReportMonth) -> DataFrame:
    """Month-end state rows whose subscription had not ended by the month start."""
    return at_month_end(state, month).where(is_live(month))


def category_allowed(rules: EligibilityRules = EligibilityRules(), column: str = "subs_category") -> Column:
    """Category present and free of the excluded substrings, in any letter case."""
    c = F.col(column)
    cond = c.isNotNull()
    lowered = F.lower(c)
    for s in rules.excluded_category_substrings:
        cond = cond & ~lowered.contains(s.lower())
    return cond


def exclude_categories(df: DataFrame, rules: EligibilityRules = EligibilityRules(), column: str = "subs_category") -> DataFrame:
    return df.where(category_allowed(rules, column))


def with_operator(state: DataFrame, dictionary: DataFrame, rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """Attach the operator of ``subs_msisdn``, defaulting when the number is unknown.

    The dictionary is unique on its number, so the left join never multiplies
    rows.  It is population-sized, so no broadcast is forced; AQE picks one
    at run time only when its filtered size allows.
    """
    d = dictionary.select(F.col("msisdn").alias("_msisdn"), F.col("operator").alias("_operator"))
    # rows without a number cannot match; they skip the shuffle instead of all
    # hashing to one partition, and take the default like any unknown number
    known = state.where(F.col("subs_msisdn").isNotNull())
    unknown = state.where(F.col("subs_msisdn").isNull()).withColumn("_operator", F.lit(None).cast("string"))
    joined = known.join(d, known["subs_msisdn"] == d["_msisdn"], "left").drop("_msisdn").unionByName(unknown)
    return joined.withColumn("operator", F.coalesce(F.col("_operator"), F.lit(rules.default_operator))).drop("_operator")


def operator_allowed(rules: EligibilityRules = EligibilityRules()) -> Column:
    return F.col("operator") != F.lit(rules.excluded_operator)


def exclude_operator(state: DataFrame, dictionary: DataFrame, rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    return with_operator(state, dictionary, rules).where(operator_allowed(rules))


def active_packages(packs: DataFrame, month: ReportMonth, rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """Distinct ids holding the excluded package, not deactivated by the month's last day."""
    off = F.col("subspack_deactivated_at")
    return (
        packs.where((F.col("package_code") == F.lit(rules.excluded_package)) & (off.isNull() | (off > F.lit(month.end_ts))))
        .select(ID)
        .distinct()
    )


def exclude_package_holders(df: DataFrame, holders: DataFrame, id_col: str = ID) -> DataFrame:
    """Anti join on the id; the holder set is one row per id."""
    h = holders.select(F.col(ID).alias(id_col))
    return df.join(h, id_col, "left_anti")


def month_end_ids(state: DataFrame, month: ReportMonth) -> DataFrame:
    return at_month_end(state, month).select(ID).distinct()


def eligible_ids(
    state: DataFrame,
    packs: DataFrame,
    dictionary: DataFrame,
    month: ReportMonth,
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """Distinct eligible ids as ``subs_id``; an id passes if any of its rows passes."""
    rows = live_subscriptions(state, month).where(category_allowed(rules))
    rows = exclude_operator(rows.select(ID, "subs_msisdn"), dictionary, rules)
    ids = exclude_package_holders(rows.select(ID), active_packages(packs, month, rules))
    return ids.distinct().select(F.col(ID).cast("bigint").alias("subs_id"))


def eligible_by_month(
    state: DataFrame,
    packs: DataFrame,
    dictionary: DataFrame,
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """Distinct (dt, subs_id) eligible in each month, for all months that the state table has an end of.

    The same rules as ``eligible_ids``, with the month's bounds taken from each
    row, so the number of scans does not grow with the number of months.
    """
    day = lambda d: F.timestamp_seconds(F.unix_date(d) * F.lit(86400).cast("long"))
    ends = state.where(F.col("eff_dt") == F.last_day("eff_dt")).withColumn("dt", F.trunc("eff_dt", "month"))
    rows = ends.where((F.col("subs_termination_time") >= day(F.date_add("dt", 1))) & category_allowed(rules))
    rows = exclude_operator(rows.select("dt", "eff_dt", ID, "subs_msisdn"), dictionary, rules).select("dt", "eff_dt", ID).distinct()
    forever = F.lit(dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc))
    held = packs.where(F.col("package_code") == F.lit(rules.excluded_package))
    held = held.groupBy(ID).agg(F.max(F.coalesce("subspack_deactivated_at", forever)).alias("_held_until"))
    free = F.col("_held_until").isNull() | (F.col("_held_until") <= day(F.col("eff_dt")))
    return rows.join(held, ID, "left").where(free).select("dt", F.col(ID).cast("bigint").alias("subs_id"))


def eligibility_funnel(
    state: DataFrame,
    packs: DataFrame,
    dictionary: DataFrame,
    month: ReportMonth,
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """Ids remaining after each rule, in order, from one pass over the month-end rows.

    Each row gets cumulative pass flags; an id keeps a step when any of its
    rows passes that step and all earlier ones.  The package rule applies per
    id.  Everything is summed in a single aggregate.
    """
    rows = with_operator(at_month_end(state, month), dictionary, rules)
    live = is_live(month)
    op = live & operator_allowed(rules)
    cat = op & category_allowed(rules)
    per_id = rows.groupBy(ID).agg(
        F.max(live.cast("int")).alias("live"),
        F.max(op.cast("int")).alias("operator"),
        F.max(cat.cast("int")).alias("category"),
    )
    holders = active_packages(packs, month, rules).withColumn("_holder", F.lit(1))
    per_id = per_id.join(holders, ID, "left")
    totals = per_id.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.sum("live").alias("live"),
        F.sum("operator").alias("operator"),
        F.sum("category").alias("category"),
        F.sum(F.when(F.col("_holder").isNull(), F.col("category")).otherwise(0)).alias("m2m"),
    )
    steps = ["loaded", "live", "operator", "category", "m2m"]
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("step_order"), F.lit(s).alias("step"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("remaining"))
                    for i, s in enumerate(steps)
                ]
            )
        ).alias("s")
    ).select("s.*")
    from pyspark.sql import Window

    prev = F.lag("remaining").over(Window.orderBy("step_order"))
    return stacked.withColumn("removed", F.coalesce(prev - F.col("remaining"), F.lit(0)).cast("bigint"))


def eligible_base(snapshot: DataFrame, month: ReportMonth, rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """Snapshot rows of the month whose customer level is present and not excluded (exact match)."""
    lvl = F.col("cust_level")
    return snapshot.where(
        (F.col("dt") == F.lit(month.start)) & lvl.isNotNull() & ~lvl.isin(*rules.excluded_levels)
    )


def restrict_to_eligible(snapshot_rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi join: each snapshot row at most once, never multiplied by the id list."""
    return snapshot_rows.join(ids.select("subs_id"), "subs_id", "left_semi").select(*snapshot_rows.columns)
