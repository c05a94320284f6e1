"""Exact stratified split: largest-remainder quotas and hash order within strata.

With N rows and share p the control total is ``round_half_even(N * p)``.  A
stratum of n rows gets ``floor(n * p)`` seats (double arithmetic); the seats
left over go one each to strata ordered by fraction, size and key.  Inside a
stratum the k rows smallest by (hash, id) are control.  A unit's group thus
depends on its whole cohort, which is why the ledger, not the hash, makes it
permanent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash_hex, hex_to_decimal
from ..settings import SplitSettings
from ..sources.workspace import materialize

KEY = "strata_key"
HEX = "split_hash_hex"


def allocate_quotas(df: DataFrame, share: float, key: str = KEY, counts: DataFrame | None = None, within: Sequence[str] = ()) -> DataFrame:
    """One row per stratum with its size and control quota ``k``.

    The stratum table is an aggregate, one row per stratum; the remainder
    ranking runs over that table, never over units.  ``counts`` (strata_key,
    n) may be passed when the sizes are already known.  Each combination of the
    columns ``within`` is a population of its own.
    """
    p = F.lit(float(share)).cast("double")
    if counts is None:
        counts = df.groupBy(*within, key).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*within)
    tf = F.col("n").cast("double") * p
    with_floor = counts.withColumns({"target_float": tf, "target_floor": F.floor(tf).cast("bigint")})
    with_floor = with_floor.withColumn("fractional", F.col("target_float") - F.col("target_floor").cast("double"))
    target = F.bround(F.sum("n").over(whole).cast("double") * p, 0).cast("bigint")
    leftover = target - F.sum("target_floor").over(whole)
    order = whole.orderBy(F.col("fractional").desc(), F.col("n").desc(), F.col(key).asc())
    ranked = with_floor.withColumns({"remainder_rank": F.row_number().over(order).cast("int"), "_leftover": leftover})
    k = F.col("target_floor") + F.when(F.col("remainder_rank") <= F.col("_leftover"), 1).otherwise(0)
    return ranked.withColumn("k", k.cast("bigint")).select(
        *within, key, "n", "target_float", "target_floor", "fractional", "remainder_rank", "k"
    )


def with_split_hash(df: DataFrame, settings: SplitSettings = SplitSettings(), id_col: str = "subs_id") -> DataFrame:
    """Add the salted hash as hex (for ordering) and as decimal(20,0) (for storage)."""
    hashed = df.withColumn(HEX, hash_hex(id_col, settings.salt, settings.hash_algorithm))
    return hashed.withColumn("split_hash", hex_to_decimal(HEX))


def rank_within_stratum(
    hashed: DataFrame,
    share: float,
    key: str = KEY,
    id_col: str = "subs_id",
    prefix_digits: int = 2,
    within: Sequence[str] = (),
) -> DataFrame:
    """Exact rank by (hash, id) inside each stratum, the stratum's quota, and the group.

    Strata are cut into 16**prefix_digits blocks by the hash's leading hex
    digits; hex order is the hash order, so each block is contiguous.  Block
    sizes give both the stratum sizes for the quotas and each block's offset,
    and a window inside each block gives the exact rank.  A stratum holding
    most of the population is spread over that many tasks.  Each combination of
    the columns ``within`` is split on its own.
    """
    keyed = hashed.withColumn("_sub", F.substring(HEX, 1, prefix_digits))
    stratum = [*within, key]
    sizes = keyed.groupBy(*stratum, "_sub").agg(F.count(F.lit(1)).alias("_c"))
    quotas = allocate_quotas(hashed, share, key, counts=sizes.groupBy(*stratum).agg(F.sum("_c").alias("n")), within=within)
    before = Window.partitionBy(*stratum).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        sizes.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
        .join(quotas.select(*stratum, "k"), stratum)
        .drop("_c")
    )
    w = Window.partitionBy(*stratum, "_sub").orderBy(HEX, id_col)
    ranked = keyed.join(blocks, [*stratum, "_sub"]).withColumn(
        "stratum_rank", (F.row_number().over(w) + F.col("_off")).cast("bigint")
    )
    control = F.col("stratum_rank") <= F.col("k")
    return ranked.withColumns(
        {
            "experiment_group": F.when(control, F.lit("control")).otherwise(F.lit("test")),
            "is_control": control.cast("int"),
        }
    ).drop("_sub", "_off")


def stratified_assign(
    df: DataFrame,
    settings: SplitSettings = SplitSettings(),
    id_col: str = "subs_id",
    key: str = KEY,
    stage: bool = True,
) -> DataFrame:
    """Split ``df`` (one row per unit, with ``strata_key``) into control and test.

    Adds ``split_hash``, ``split_hash_hex``, ``stratum_rank``, ``k``,
    ``experiment_group`` and ``is_control``.  Row order and partitioning never
    change the result.  With ``stage`` the hashed units are written once to
    the checkpoint folder, so the upstream plan and the hash run once although
    the ranking reads the units twice.
    """
    hashed = with_split_hash(df, settings, id_col)
    if stage:
        hashed = materialize(hashed, "hashed-units")
    return rank_within_stratum(hashed, settings.control_share, key, id_col)
