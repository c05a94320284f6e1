"""Mixing sources to target weights.

Sizes are summed per source, every source gets a target, and target / size is
the source's repetition rate.  A document is taken floor(rate) times, plus once
more when a hash of its id, seeded per source, falls under the fraction of the
rate.  The hash makes reruns agree whatever the partitioning.

One seed can land well off target where a source has few or very uneven
documents, so ``SEEDS`` candidate seeds are summed in one pass and each source
keeps the one that comes nearest.

Defined cases: a null text has size 0; a null source is a source of its own,
last in order; a source of size 0 has rate 0; repeated rows count one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.text import words

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 32


def sized(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by ``size``, its number of words."""
    return docs.select(*[c for c in docs.columns if c != text], F.size(words(F.col(text))).cast("long").alias("size"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: source, source_size, target, rate.

    Targets share the whole size by weight and stop at MAX_REPEATS times the
    source's own size, the excess going to the others.  With the sources in the
    order in which they reach that stop as the common level rises, the level is
    the highest value of (size left to share) / (weight left).  The windows run
    over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), ((F.row_number().over(in_order) - 1) % len(WEIGHTS) + 1).cast("int"))
    cap = F.col("source_size") * float(MAX_REPEATS)
    weighted = per_source.withColumn("weight", weight).withColumn("cap", cap)
    everything = Window.partitionBy()
    by_stop = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(by_stop), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before("cap")) / (F.sum("weight").over(everything) - before("weight"))
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(everything))
    return (
        weighted.withColumn("level", level)
        .withColumn("target", target)
        .select("source", "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"))
    )


def _extra(seed: Column, key: str) -> Column:
    """1 when the seeded hash of the key, as a fraction of its range, is under the rate's fraction."""
    draw = F.xxhash64(F.col(key), seed).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return F.when(draw < F.col("rate") - F.floor("rate"), F.lit(1)).otherwise(F.lit(0)).cast("long")


def repetitions(sizes: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add source_size, target, rate and ``copies`` to rows of (key, source, size).

    ``sizes`` is read three times, so pass a stored table rather than a plan over texts.
    """
    rates = source_targets(sizes).withColumnRenamed("source", "_source")
    joined = lambda other: sizes.join(other, sizes["source"].eqNullSafe(other["_source"])).drop("_source")
    trials = [F.sum(F.col("size") * (F.floor("rate") + _extra(F.lit(s), key))).alias(f"seed_{s}") for s in range(SEEDS)]
    per_source = [F.col("source").alias("_source"), "source_size", "target", "rate"]
    misses = F.array(*[F.struct(F.abs(F.col(f"seed_{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in range(SEEDS)])
    chosen = joined(rates).groupBy(*per_source).agg(*trials).select("_source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed"))
    copies = F.floor("rate") + _extra(F.col("seed"), key)
    return joined(chosen).withColumn("copies", copies).drop("seed")


def repeat(docs: DataFrame, copies: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every document as many times as ``copies`` says, with its own columns."""
    taken = copies.where("copies > 0").select(F.col(key).alias("_key"), F.col("copies").alias("_copies"))
    emitted = docs.join(taken, docs[key] == taken["_key"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return emitted.select(*[emitted[c] for c in docs.columns])
