"""Connected components of links between documents."""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.sources.workspace import materialize, release


#: Rows of two ids that are sent to all tasks at most; more are joined by a shuffle.
SENT_ROWS = 200_000


def sender(rows: int) -> Callable[[DataFrame], DataFrame]:
    """How to join a table of so many rows: sent to all tasks if it is small, else as Spark sees fit."""
    return F.broadcast if rows <= SENT_ROWS else lambda table: table


def roots(moves: DataFrame) -> DataFrame:
    """(node, root, moved) of a forest (node, root) that names each node's parent; ``moved`` is false throughout.

    Every pass follows the pointers twice, so a chain takes a quarter of its
    length from pass to pass.  Roots themselves have no row.
    """
    moves, old = moves.select("node", "root"), None
    sent = sender(moves.count())
    while True:
        for _ in range(2):
            above = sent(moves.select(F.col("node").alias("root"), F.col("root").alias("above")))
            moves = moves.select("node", "root").join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved"))
        moves = materialize(moves, "roots")
        if old is not None:
            release(old)
        if moves.where("moved").isEmpty():
            return moves
        old = moves


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of a link (a, b); the component is its smallest node.

    In each pass every node points to the neighbour that comes first in a new
    random order, if that is before itself, and joins the root it leads to.  At
    least half of the connected nodes go in each pass on average, so long chains
    take few passes.  XOR with a random mask serves as the order because it can
    be undone.
    """
    draw = random.Random(20240501)
    edges = materialize(links.select(F.col("a").alias("u"), F.col("b").alias("v")).where("u != v"), "edges")
    labels = materialize(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")), "labels")
    while not edges.isEmpty():
        mask = F.lit(draw.getrandbits(62))
        ranks = F.col("u").bitwiseXOR(mask), F.col("v").bitwiseXOR(mask)
        first = edges.groupBy(F.greatest(*ranks).alias("node")).agg(F.min(F.least(*ranks)).alias("root"))
        moves = materialize(first.select(F.col("node").bitwiseXOR(mask).alias("node"), F.col("root").bitwiseXOR(mask).alias("root")), "moves")
        ends = roots(moves)
        sent = sender(ends.count())
        of = lambda end: sent(ends.select(F.col("node").alias(end), F.col("root").alias(f"to_{end}")))
        led = edges.join(of("u"), "u", "left").join(of("v"), "v", "left").select(F.coalesce("to_u", "u").alias("u"), F.coalesce("to_v", "v").alias("v"))
        moved = labels.join(of("label"), "label", "left").select("node", F.coalesce("to_label", "label").alias("label"))
        old = edges, labels, moves, ends
        edges, labels = materialize(led.where("u != v").distinct(), "edges"), materialize(moved, "labels")
        release(*old)
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    found = materialize(labels.join(smallest, "label").select("node", "component"), "components")
    release(edges, labels)
    return found
