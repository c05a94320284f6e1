"""Campaign audiences against the holdout: who is contacted, who is held out, and what a campaign changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import MISSING
from ..functions.stats import fisher_p_value_udf, srm_p_value_udf
from .asof import as_of_join
from .checks import CONTROL, TEST, bh_qvalues, srm_chi2
from .history import assignment_per_month

PAIR = ("campaign_id", "subs_id")


def utc_date(moment: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def treated(audience: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each campaign's subscribers with the group they were in when they were first added.

    (campaign_id, subs_id, first_added_at, start, experiment_group, assignment_dt).
    Later ledger months have no effect; subscribers in neither group are left out.
    """
    pairs = audience.where(F.col("subs_id").isNotNull()).groupBy(*PAIR).agg(F.min("added_at").alias("first_added_at"))
    pairs = pairs.withColumn("start", utc_date("first_added_at"))
    months = assignment_per_month(ledger).withColumn("since", F.col("assignment_dt"))
    known = as_of_join(pairs, months, "subs_id", "start", "since", ["experiment_group", "assignment_dt"])
    return known.where(F.col("experiment_group").isin(CONTROL, TEST))


def churn_outcomes(treated_subs: DataFrame, state: DataFrame, month_end: dt.date, churned_before: dt.datetime) -> DataFrame:
    """``treated_subs`` still subscribed when first added, with ``churned``.

    The end of a subscription is the latest one that the state of ``month_end``
    knows; without one a subscriber's outcome is unknown and the row is left out.
    """
    ends = state.where((F.col("eff_dt") == F.lit(month_end)) & F.col("subs_termination_time").isNotNull())
    ends = ends.groupBy(F.col("subscription_id").cast("long").alias("subs_id")).agg(F.max("subs_termination_time").alias("_end"))
    known = treated_subs.join(ends, "subs_id").where(F.col("_end") > F.col("first_added_at"))
    return known.withColumn("churned", F.col("_end") < F.lit(churned_before)).drop("_end")


def campaign_effects(outcomes: DataFrame, campaigns: DataFrame, share: float = 0.1) -> DataFrame:
    """Churn of each campaign's targeted subscribers against its own control slice, with a 95 % interval.

    Every campaign of ``campaigns`` has a row, also without outcomes.
    """
    group, churned = F.col("experiment_group"), F.col("churned")
    counts = outcomes.groupBy("campaign_id").agg(
        F.count_if(group == CONTROL).alias("control_n"),
        F.count_if(group == TEST).alias("test_n"),
        F.count_if((group == CONTROL) & churned).alias("control_churned"),
        F.count_if((group == TEST) & churned).alias("test_churned"),
    )
    names = counts.columns[1:]
    every = campaigns.select("campaign_id").distinct().join(counts, "campaign_id", "left").select("campaign_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in names])
    control, test = F.col("control_churn_rate"), F.col("test_churn_rate")
    rates = every.withColumns({
        "control_churn_rate": F.try_divide("control_churned", "control_n"),
        "test_churn_rate": F.try_divide("test_churned", "test_n"),
    })
    spread = 1.96 * F.sqrt(control * (1 - control) / F.col("control_n") + test * (1 - test) / F.col("test_n"))
    known = (F.col("control_n") > 0) & (F.col("test_n") > 0)
    chi2 = srm_chi2(F.col("control_n"), F.col("test_n"), share)
    return rates.withColumns({
        "effect": test - control,
        "ci_low": F.when(known, test - control - spread),
        "ci_high": F.when(known, test - control + spread),
        "srm_p_value": F.when(F.col("control_n") + F.col("test_n") > 0, srm_p_value_udf(chi2)),
    })


def segment_effects(outcomes: DataFrame, columns: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Effect on churn per campaign, column and level that both groups have, with Fisher's exact test.

    ``outcomes`` has one row per campaign and subscriber with its group, ``churned``
    and the segment ``columns``.  q-values correct for all segments of a campaign.
    """
    group, churned = F.col("experiment_group"), F.col("churned")
    levels = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in columns]
    # equal subscribers are counted before they are multiplied by the number of columns
    alike = outcomes.groupBy("campaign_id", *levels).agg(
        F.count_if(group == CONTROL).alias("control_n"),
        F.count_if(group == TEST).alias("test_n"),
        F.count_if((group == CONTROL) & churned).alias("control_churned"),
        F.count_if((group == TEST) & churned).alias("test_churned"),
    )
    counts = ["control_n", "test_n", "control_churned", "test_churned"]
    segments = alike.unpivot(["campaign_id", *counts], list(columns), "feature", "level")
    segments = segments.groupBy("campaign_id", "feature", "level").agg(*[F.sum(c).alias(c) for c in counts])
    both = segments.where((F.col("control_n") > 0) & (F.col("test_n") > 0)).withColumns({
        "effect": F.col("test_churned") / F.col("test_n") - F.col("control_churned") / F.col("control_n"),
        "p_value": fisher_p_value_udf(*counts),
    })
    found = bh_qvalues(both, within=("campaign_id",))
    return found.withColumn("reduces_churn", (F.col("fdr_q_value") < alpha) & (F.col("effect") < 0))


def find_subscribers(audience: DataFrame, live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audience rows with their subscriber, and those without exactly one.

    A row uploaded by number only belongs to the one live subscription with that
    number.  The second table holds the rows that match none or several, with a
    ``reason``.
    """
    by_id = audience.where(F.col("subs_id").isNotNull()).withColumn("matched_by", F.lit("id"))
    owners = live.where(F.col("subs_msisdn").isNotNull()).groupBy(F.col("subs_msisdn").alias("ctn")).agg(
        F.min("subscription_id").cast("long").alias("_owner"), (F.min("subscription_id") != F.max("subscription_id")).alias("_several")
    )
    by_number = audience.where(F.col("subs_id").isNull()).join(owners, "ctn", "left")
    sure = F.col("_owner").isNotNull() & ~F.col("_several")
    found = by_number.where(sure).withColumns({"subs_id": F.col("_owner"), "matched_by": F.lit("number")}).select(*by_id.columns)
    reason = F.when(F.col("_several"), F.lit("several subscribers")).otherwise(F.lit("no subscriber"))
    unclear = by_number.where(~F.coalesce(sure, F.lit(False))).select(*audience.columns, reason.alias("reason"))
    return by_id.unionByName(found), unclear


def launch_roles(found: DataFrame, live: DataFrame, eligible: DataFrame, members: DataFrame) -> DataFrame:
    """One row per campaign and subscriber: contact, control or ineligible, with the current number.

    ``members`` are the control members of the holdout; they are never contacted,
    however they were uploaded.
    """
    pairs = found.groupBy(*PAIR).agg(F.min("matched_by").alias("matched_by"))
    numbers = live.groupBy(F.col("subscription_id").cast("long").alias("subs_id")).agg(F.min("subs_msisdn").alias("current_ctn"))
    known = (
        pairs.join(eligible.select("subs_id", F.lit(True).alias("_eligible")), "subs_id", "left")
        .join(members.select("subs_id", F.lit(True).alias("_control")), "subs_id", "left")
        .join(numbers, "subs_id", "left")
    )
    role = F.when(F.col("_eligible").isNull(), F.lit("ineligible")).when(F.col("_control"), F.lit("control")).otherwise(F.lit("contact"))
    return known.select(*PAIR, role.alias("role"), "current_ctn", "matched_by")
