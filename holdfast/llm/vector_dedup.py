"""Near duplicates among embeddings by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms; the axis it then lies
closest to, with its direction, is one hash.  A key joins the hashes of several
turns, and every vector is filed under its few likeliest keys in each of several
tables (multiprobe).  Chance partners stay few because the number of hashes in a key
grows with the logarithm of the rows, and the number of tables follows from the rate
at which random vectors at the threshold meet, which is measured when planning:
a pair at the threshold is missed with a chance of ``MISSED``.

Vectors that share a key are compared by their cosines in double precision, in
blocks that bound the size of a task.  A task returns links that connect what it
found, not all pairs.  Links are then counted within each connected component, again
in blocks, so a large group of similar vectors never yields all its pairs as rows.

Defined cases: equal vectors of a label are one class throughout; vectors that are
null, zero or hold a null, NaN or infinite component, rows without a label and vectors of
different lengths are linked with nothing; ids are unique; other columns are ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.components import components
from holdfast.sources.workspace import materialize, release

COSINE = 0.98
MISSED = 1e-5
PROBES = 4
#: Axes per turn that may take part in a probe.
NEXT_AXES = 3
#: Vectors of one key or component that a task holds against as many others.
BLOCK = 4096
MOST_BLOCKS = 1 << 31
SEED = 20240611


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row, scaled to keep lengths."""
    n, step = rows.shape[1], 1
    while step < n:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), n)
        step *= 2
    return rows / np.sqrt(n)


@cache
def _signs(width: int, turn: int) -> np.ndarray:
    return np.random.default_rng((SEED, width, turn)).choice([-1.0, 1.0], (3, width))


def table_keys(vectors: np.ndarray, table: int, hashes: int) -> np.ndarray:
    """The ``PROBES`` likeliest keys (row, probe) of unit vectors in one table."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    axes, losses = [], []
    for turn in range(table * hashes, (table + 1) * hashes):
        turned = padded
        for signs in _signs(width, turn):
            turned = hadamard(turned * signs)
        sizes = np.abs(turned)
        near = np.argpartition(-sizes, min(NEXT_AXES, width) - 1, axis=1)[:, :NEXT_AXES]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(sizes, near, 1), axis=1, kind="stable"), 1)
        reach = np.take_along_axis(sizes, near, 1)
        axes.append(2 * near + (np.take_along_axis(turned, near, 1) > 0))
        losses.append(reach[:, :1] - reach)
    choices = np.array([c for c in itertools.product(range(axes[0].shape[1]), repeat=hashes) if sum(c) <= NEXT_AXES])
    loss = sum(own[:, choices[:, k]] for k, own in enumerate(losses))
    best = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
    keys = np.full(best.shape, table, np.uint64)
    for k, own in enumerate(axes):
        keys = (keys ^ np.take_along_axis(own, choices[best, k], 1).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys


def plan(n_rows: int, width: int, cosine: float = COSINE) -> tuple[int, int]:
    """How many hashes a key joins and how many tables are needed for so many vectors."""
    hashes = max(1, int(np.ceil(np.log(max(n_rows, 2) * PROBES**2) / np.log(2 * max(width, 2)))))
    draw = np.random.default_rng(SEED)
    one, other = draw.normal(size=(2, 4000, max(width, 2)))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = cosine * one + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    met = (table_keys(one, 0, hashes)[:, :, None] == table_keys(other, 0, hashes)[:, None, :]).any(axis=(1, 2)).mean()
    return hashes, max(1, int(np.ceil(np.log(MISSED) / np.log(1 - min(max(met, 0.01), 0.99)))))


def _unit(vectors: pa.Array, length: int) -> np.ndarray:
    """Rows of unit length from vectors of one length."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(hashes: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, kinds, vectors = batch.columns
            lengths = np.array([len(v) for v in vectors], np.int64)
            for length in np.unique(lengths):
                own = pa.array(np.flatnonzero(lengths == length))
                unit, kind = _unit(vectors.take(own), int(length)), kinds.take(own).to_numpy().astype(np.uint64)
                for table in range(tables):
                    keys = table_keys(unit, table, hashes) ^ kind[:, None]
                    yield pa.RecordBatch.from_arrays([ids.take(own).take(pa.array(np.repeat(np.arange(len(unit)), keys.shape[1]))), pa.array(keys.ravel().view(np.int64))], ["vec_id", "group"])

    return run


def connecting(unit: np.ndarray, cosine: float = COSINE) -> list[tuple[int, int]]:
    """Links that connect all vectors which any chain of links connects.

    From a first vector on, those found are held against those not found yet, so a
    group of near copies takes one comparison a vector.
    """
    links, waiting = [], np.arange(len(unit))
    while len(waiting):
        found, waiting = waiting[:1], waiting[1:]
        while len(found) and len(waiting):
            # a few at first: they usually reach nearly all
            some, found = found[:16], found[16:]
            close = unit[waiting] @ unit[some].T >= cosine
            met = close.any(axis=1)
            links += zip(some[close[met].argmax(axis=1)].tolist(), waiting[met].tolist(), strict=True)
            found, waiting = np.concatenate([found, waiting[met]]), waiting[~met]
    return links


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (group, cell), which follow one another."""
    held = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = np.stack([table["group"].to_numpy(), table["cell"].to_numpy()], axis=1)
        if held and len(keys) and (held[-1]["group"][0].as_py(), held[-1]["cell"][0].as_py()) != tuple(keys[0].tolist()):
            yield pa.concat_tables(held)
            held = []
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for start, end in itertools.pairwise(starts):
            if start:
                yield pa.concat_tables(held)
                held = []
            if end > start:
                held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held)


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first, second = [], []
    for table in _groups(batches):
        ids, vectors = table["vec_id"].to_numpy(), table["embedding"].combine_chunks()
        for a, b in connecting(_unit(vectors, len(vectors[0]))):
            first.append(ids[a])
            second.append(ids[b])
    yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(second, pa.int64())], ["a", "b"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many vectors each one is linked with in a cell: inside one block, or between two."""
    for table in _groups(batches):
        ids, blocks, copies = (table[c].to_numpy() for c in ("vec_id", "block", "copies"))
        vectors, cell = table["embedding"].combine_chunks(), table["cell"][0].as_py()
        unit = _unit(vectors, len(vectors[0]))
        low, high = blocks == cell % MOST_BLOCKS, blocks == cell // MOST_BLOCKS
        linked = unit[low] @ unit[high].T >= COSINE
        if cell % MOST_BLOCKS == cell // MOST_BLOCKS:
            np.fill_diagonal(linked, False)
            n = linked @ copies
        else:
            ids, n = np.concatenate([ids[low], ids[high]]), np.concatenate([linked @ copies[high], linked.T @ copies[low]])
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n)], ["vec_id", "n"])


def _in_cells(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Members (group, vec_id) of groups with company and their ``vectors``, with the rows of a cell in sequence.

    A large group is dealt to blocks; a cell holds one of them or two.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("long")
    placed = members.join(sizes, "group").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = F.greatest("block", "other") * MOST_BLOCKS + F.least("block", "other")
    rows = met.select("group", cell.alias("cell"), "vec_id", "block").join(vectors, "vec_id")
    return rows.repartition("group", "cell").sortWithinPartitions("group", "cell")


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, label, embedding): vec_id, n_links, component_id, kept."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    able = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Two independent hashes tell equal vectors; one that can't be linked has its id instead.
    x = F.when(able, F.xxhash64("label", "embedding")).otherwise(F.col("vec_id"))
    y = F.when(able, F.xxhash64(F.lit(1), "embedding", "label"))
    described = materialize(vectors.select("vec_id", F.size("embedding").alias("width"), x.alias("x"), y.alias("y")), "vectors")
    classes = described.where("y is not null").groupBy("x", "y").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.max("width").alias("width"))
    classes = materialize(classes, "classes")
    n_rows, width = classes.agg(F.count("*"), F.max("width")).first()
    one_each = vectors.where(able).select("vec_id", F.xxhash64("label", F.size("embedding")).alias("kind"), "embedding")
    one_each = materialize(one_each.join(classes.select(F.col("class_id").alias("vec_id"), "copies"), "vec_id"), "class-vectors")
    keys = one_each.select("vec_id", "kind", "embedding").mapInArrow(_keys(*plan(n_rows, width or 1)), "vec_id long, group long")
    keys = materialize(keys, "vector-keys")
    links = materialize(_in_cells(keys, one_each.select("vec_id", "embedding")).mapInArrow(_link, "a long, b long").distinct(), "vector-links")
    found = components(links)
    grouped = found.select(F.col("node").alias("vec_id"), F.col("component").alias("group"))
    counts = _in_cells(grouped, one_each.select("vec_id", "copies", "embedding")).mapInArrow(_count, "vec_id long, n long")
    linked = counts.groupBy(F.col("vec_id").alias("class_id")).agg(F.sum("n").alias("others"))
    linked = linked.join(found.select(F.col("node").alias("class_id"), "component"), "class_id")
    grown = classes.join(linked, "class_id", "left").where("copies > 1 or others is not null")
    result = described.join(grown.drop("width"), ["x", "y"], "left")
    component = F.coalesce("component", "class_id", "vec_id")
    result = materialize(
        result.select("vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")),
        "vector-groups",
    )
    release(described, classes, one_each, keys, links, found)
    return result
