"""Exact ranks and running totals without putting a whole group in one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(v))`` sends every
row of a group to one task.  Here Spark's range partitioning first deals the
rows, in (group, value, id) order, to as many blocks as their number asks for, so
a heavy value is split by id like any other run.  A window inside each block plus
the block's offset, from a small table of block totals, then gives the exact
global position.  All sizes take this one path; a small input is one block.

The input is staged first, so it is computed once however many passes read it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ..sources.workspace import materialize, release

# Rows that one task orders.  The number of blocks follows from it and the row count.
ROWS_PER_BLOCK = 1_000_000


class Ordered(NamedTuple):
    """Rows with their running totals, the statistics of every group, and the copy that the rows are read from."""

    rows: DataFrame
    stats: dict[str, Row]
    staged: DataFrame

    def settled(self, summary: DataFrame) -> DataFrame:
        """A small table derived from the rows, computed now; the copy behind the rows is deleted."""
        done = materialize(summary.coalesce(1), "summary")
        release(self.staged)
        return done


def running_totals(
    df: DataFrame,
    value_col: str,
    id_col: str,
    weights: Mapping[str, str],
    group_col: str | None = None,
    extra_stats: Mapping[str, Column] | None = None,
    rows_per_block: int | None = None,
) -> Ordered:
    """Inclusive running sums of the columns ``weights`` in (value, id) order within each group.

    The rows get one ``<name>_cum`` column per weight ``name -> column``; the
    statistics hold ``extra_stats`` and the number of ``_rows`` per group.
    """
    rows = materialize(df.withColumn("_g", F.col(group_col).cast("string") if group_col else F.lit("_all")), "unordered")
    aggs = [F.count(F.lit(1)).alias("_rows"), *[expr.alias(name) for name, expr in (extra_stats or {}).items()]]
    stats = {r["_g"]: r for r in rows.groupBy("_g").agg(*aggs).collect()}
    n_blocks = max(1, math.ceil(sum(r["_rows"] for r in stats.values()) / (rows_per_block or ROWS_PER_BLOCK)))
    order = ["_g", *dict.fromkeys((value_col, id_col))]
    blocks = materialize(rows.repartitionByRange(n_blocks, *order).withColumn("_block", F.spark_partition_id()), "ordered")
    release(rows)
    totals = blocks.groupBy("_g", "_block").agg(*[F.sum(c).alias(f"_t_{n}") for n, c in weights.items()])
    before = Window.partitionBy("_g").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_g", "_block", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in weights])
    # One row per block and group: a millionth of the rows.
    placed = blocks.join(F.broadcast(offsets), ["_g", "_block"])
    within = Window.partitionBy("_g", "_block").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumns({f"{n}_cum": F.sum(c).over(within) + F.col(f"_o_{n}") for n, c in weights.items()})
    return Ordered(summed.drop("_g", "_block", *[f"_o_{n}" for n in weights]), stats, blocks)


def exact_rank(
    df: DataFrame,
    value_col: str,
    id_col: str,
    group_col: str | None = None,
    rank_col: str = "rank",
    extra_stats: Mapping[str, Column] | None = None,
    rows_per_block: int | None = None,
) -> tuple[DataFrame, dict[str, Row]]:
    """Position 1..n of each row within its group in (value, id) order, and the statistics of every group."""
    found = running_totals(df.withColumn("_one", F.lit(1)), value_col, id_col, {rank_col: "_one"}, group_col, extra_stats, rows_per_block)
    return found.rows.drop("_one").withColumnRenamed(f"{rank_col}_cum", rank_col), found.stats


def exact_quantiles(long: DataFrame, keys: Sequence[str], value_col: str, probs: Mapping[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation, per group of ``keys``.

    Values are counted per (group, value), so a repeated value is one row;
    running counts in value order give each distinct value its rank interval,
    and the two order statistics around ``q * (n - 1)`` are picked by a join with
    a small table of target ranks.  No task holds a whole group's values, unlike
    a percentile buffer.  Returns one row per group present: the key columns and
    one column per named probability.  The number of groups must be small
    (features x arms).
    """
    spark = long.sparkSession
    keys = list(keys)
    grp = F.concat_ws("\u0001", *[F.col(k).cast("string") for k in keys])
    values = long.where(F.col(value_col).isNotNull()).withColumn("_grp", grp)
    counts = values.groupBy("_grp", *keys, F.col(value_col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ordered = running_totals(counts, "_v", "_v", {"_n": "_c"}, group_col="_grp", extra_stats={"_total": F.sum("_c")})
    targets = []
    for g, row in ordered.stats.items():
        for name, q in probs.items():
            pos = q * (row["_total"] - 1)
            targets.append((g, name, math.floor(pos) + 1, "lo", pos - math.floor(pos)))
            targets.append((g, name, math.ceil(pos) + 1, "hi", pos - math.floor(pos)))
    if not targets:
        release(ordered.staged)
        return spark.createDataFrame([], ", ".join([f"`{k}` string" for k in keys] + [f"`{n}` double" for n in probs]))
    wanted = spark.createDataFrame(targets, "_grp string, _name string, _rank bigint, _side string, _frac double")
    hit = ordered.rows.join(F.broadcast(wanted), "_grp").where(
        (F.col("_n_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_n_cum"))
    )
    sides = hit.groupBy("_grp", *keys, "_name").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v").cast("double"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v").cast("double"))).alias("_hi"),
        F.max("_frac").alias("_f"),
    )
    interpolated = sides.withColumn("_q", F.col("_lo") + F.col("_f") * (F.col("_hi") - F.col("_lo")))
    return ordered.settled(interpolated.groupBy(*keys).pivot("_name", list(probs)).agg(F.first("_q")))
