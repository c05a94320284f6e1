"""Effect of the whole campaign programme: the targetable base against the holdout, month by month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .checks import CONTROL, GROUP, TEST, clean_value
from .dedup import one_row_per_key

COHORT = ("entered", "population", GROUP)
METRICS = ("revenue", "active")


def member_months(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per month and cohort: present members with mean and variance of revenue and activity.

    ``rows`` has one row per month and subscriber (dt, subs_id, revenue_total,
    active_ind).  A cohort is made of the members with the same month of entry, group
    and population.  The first ledger row of a subscriber decides month and group,
    activity in the month of entry the population; without a row for that month a
    member is in no cohort.  The result has a row for each pair of months at most.
    """
    first = one_row_per_key(ledger, ["subs_id"], ["assignment_dt", "created_at", GROUP])
    members = first.where(F.col(GROUP).isin(CONTROL, TEST)).select("subs_id", GROUP, F.trunc("assignment_dt", "month").alias("entered"))
    active = F.coalesce((F.col("active_ind") == 1).cast("double"), F.lit(0.0))
    values = rows.select("subs_id", "dt", F.coalesce(clean_value("revenue_total"), F.lit(0.0)).alias("revenue"), active.alias("active"))
    known = values.join(members, "subs_id").where(F.col("dt") >= F.col("entered"))
    at_entry = F.max(F.when(F.col("dt") == F.col("entered"), F.col("active"))).over(Window.partitionBy("subs_id"))
    cohorts = known.withColumn("population", F.when(at_entry == 1, F.lit("active")).when(at_entry == 0, F.lit("inactive")))
    spread = [f(m).alias(f"{m}_{name}") for m in METRICS for name, f in (("mean", F.avg), ("var", F.var_pop))]
    return cohorts.where(F.col("population").isNotNull()).groupBy("dt", *COHORT).agg(F.count(F.lit(1)).alias("present"), *spread)


def program_effects(cells: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Effect per month, population and metric, and over both populations, from the table of ``member_months``.

    Everyone who entered before a month counts in it; who is gone since counts as
    0.  Means and variances of the cohorts are combined without going back to the
    members.  Both populations together are weighted by their targetable members.
    """
    every = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    sizes = cells.where(F.col("dt") == F.col("entered")).select(*COHORT, F.col("present").alias("n"), F.explode(every).alias("dt"))
    due = sizes.where(F.col("dt") > F.col("entered")).join(cells, ["dt", *COHORT], "left")
    per_metric = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}_mean").alias("mean"), F.col(f"{m}_var").alias("var")) for m in METRICS]))
    parts = due.select("dt", "population", GROUP, "n", F.coalesce("present", F.lit(0)).alias("k"), per_metric.alias("m")).select(
        "dt", "population", GROUP, "n", "k", "m.metric", F.coalesce("m.mean", F.lit(0.0)).alias("mean"), F.coalesce("m.var", F.lit(0.0)).alias("var")
    )
    group = Window.partitionBy("dt", "population", GROUP, "metric")
    whole = parts.withColumn("all_mean", F.sum(F.col("k") * F.col("mean")).over(group) / F.sum("n").over(group))
    squares = F.col("k") * (F.col("var") + (F.col("mean") - F.col("all_mean")) ** 2) + (F.col("n") - F.col("k")) * F.col("all_mean") ** 2
    arms = whole.groupBy("dt", "population", "metric", GROUP, "all_mean").agg(F.sum("n").alias("n"), F.sum(squares).alias("squares"))
    variance_of_mean = F.when(F.col("n") > 1, F.col("squares") / (F.col("n") - 1) / F.col("n"))
    of = lambda g, c: F.max(F.when(F.col(GROUP) == g, c))
    pairs = arms.groupBy("dt", "population", "metric").agg(
        of(CONTROL, F.col("n")).alias("control_n"),
        of(TEST, F.col("n")).alias("test_n"),
        of(CONTROL, F.col("all_mean")).alias("control_mean"),
        of(TEST, F.col("all_mean")).alias("test_mean"),
        F.sqrt(of(CONTROL, variance_of_mean) + of(TEST, variance_of_mean)).alias("se"),
    )
    found = pairs.where(F.col("control_n").isNotNull() & F.col("test_n").isNotNull()).withColumn("effect", F.col("test_mean") - F.col("control_mean"))
    weight = F.col("test_n") / F.sum("test_n").over(Window.partitionBy("dt", "metric"))
    weighted = found.withColumn("w", weight)
    mean = lambda c: F.sum(F.col("w") * F.col(c)).alias(c)
    both = weighted.groupBy("dt", "metric").agg(
        F.sum("control_n").alias("control_n"),
        F.sum("test_n").alias("test_n"),
        mean("control_mean"),
        mean("test_mean"),
        mean("effect"),
        F.when(F.count("se") == F.count(F.lit(1)), F.sqrt(F.sum((F.col("w") * F.col("se")) ** 2))).alias("se"),
    )
    columns = ["dt", "population", "metric", "control_n", "test_n", "control_mean", "test_mean", "effect", "se"]
    return found.select(*columns).unionByName(both.withColumn("population", F.lit("all")).select(*columns))
