"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Components are scaled to whole numbers, so scores are exact.  A candidate is held as
bit planes: one bit of every component at a time, eight components to a byte.
For an anchor, the sums of all 256 subsets of eight components are tabulated, so a
byte of a candidate is an index into such a table and a full score takes one lookup,
shift and addition for every eight components of a plane.

Anchors are held against all rows: both are dealt out in blocks, every pair of
blocks is scored once in one task, and only each anchor's best rows leave it.

Defined cases: rows with a null label or vector, or a null, NaN or infinite component,
or one that exceeds ``LARGEST`` when scaled, take no part; shorter vectors count as
filled up with zeros; ids are unique; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.sources.workspace import materialize, release

SCALE = 256
#: Products of scaled components up to this size add up exactly in 64 bits.
LARGEST = 1 << 26
POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these percentages of the positive.
CLOSEST, FARTHEST = 95, 50

CANDIDATE_BLOCK = 8192
ANCHOR_BLOCK = 16384
#: Anchors whose tables and scores are held at once.
TILE = 128
_NONE = np.iinfo(np.int64).min


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Two's complement planes (row, plane, byte) of whole numbers (row, component), the sign first."""
    size = int(max(values.max(initial=0), -1 - values.min(initial=0))).bit_length() + 1
    shifts = np.arange(size - 1, -1, -1)
    bits = (values[:, None, :] >> shifts[None, :, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little")


def whole_numbers(planes: np.ndarray) -> np.ndarray:
    """The numbers (row, component) that ``bit_planes`` packed."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    values = -bits[:, 0]
    for plane in range(1, bits.shape[1]):
        values = 2 * values + bits[:, plane]
    return values


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables (byte, subset, anchor) of the sums over every subset of eight components."""
    groups = anchors.shape[1] // 8
    most = 8 * groups * int(np.abs(anchors).max(initial=0))
    kind = next(t for t in (np.int16, np.int32, np.int64) if most <= np.iinfo(t).max)
    tables = np.zeros((groups, 256, len(anchors)), kind)
    for group in range(groups):
        for bit in range(8):
            tables[group, 1 << bit : 2 << bit] = tables[group, : 1 << bit] + anchors[:, 8 * group + bit].astype(kind)
    return tables


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products (candidate, anchor) by lookups, shifts and additions."""
    total = np.zeros((len(planes), tables.shape[2]), np.int64 if tables.dtype != np.int16 or planes.shape[1] > 16 else np.int32)
    subset = np.empty(total.shape, tables.dtype)
    for plane in range(planes.shape[1]):
        of_plane = np.zeros(total.shape, tables.dtype)
        for group, table in enumerate(tables):
            of_plane += np.take(table, planes[:, plane, group], axis=0, out=subset, mode="clip")
        total <<= 1
        total += of_plane if plane else -of_plane.astype(total.dtype)
    return total


def _best(found: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and scores of each row's highest entries, the first of equal ones first; overwrites ``found``."""
    rows = np.arange(len(found))
    for _ in range(min(count, found.shape[1])):
        at = found.argmax(axis=1)
        yield at, found[rows, at].astype(np.int64)
        found[rows, at] = np.iinfo(found.dtype).min


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, labels, vectors = batch.columns
        rows, planes = [], []
        whole = []
        for at, vector in enumerate(vectors):
            values = vector.values
            if values is None or values.null_count:
                continue
            values = np.floor(SCALE * values.to_numpy(zero_copy_only=False).astype(np.float64))
            if np.isfinite(values).all() and (np.abs(values) <= LARGEST).all():
                rows.append(at)
                whole.append(values.astype(np.int64))
        if rows:
            width = -(-max(map(len, whole)) // 8) * 8 or 8
            packed = bit_planes(np.stack([np.pad(v, (0, width - len(v))) for v in whole]))
            planes = [p.tobytes() for p in packed]
            size = pa.array(np.full(len(rows), width // 8, np.int32))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), labels.take(pa.array(rows)), size, pa.array(planes, pa.binary())], ["vec_id", "label", "bytes", "planes"])


def _unpack(table: pa.Table, count: int, size: int) -> np.ndarray:
    """Planes of all rows, brought to ``count`` planes of ``size`` bytes by repeating the sign and adding zeros."""
    out = np.zeros((table.num_rows, count, size), np.uint8)
    widths, packed = table["bytes"].to_numpy(), table["planes"].to_pylist()
    for at, (width, own) in enumerate(zip(widths, packed, strict=True)):
        own = np.frombuffer(own, np.uint8).reshape(-1, width)
        out[at, count - len(own) :, :width] = own
        out[at, : count - len(own), :width] = own[0]
    return out


def _shape(*tables: pa.Table) -> tuple[int, int]:
    """The most planes and bytes of the tables' rows."""
    sizes = [(len(p) // w, w) for t in tables for w, p in zip(t["bytes"].to_pylist(), t["planes"].to_pylist(), strict=True)]
    return max(s[0] for s in sizes), max(s[1] for s in sizes)


def _score_blocks(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray]]:
    """The rows by id, some anchors, and their scores (anchor, row), for all anchors of a block."""
    if not rows.num_rows or not anchors.num_rows:
        return
    rows = rows.sort_by("vec_id")
    count, size = _shape(rows, anchors)
    planes = _unpack(rows, count, size)
    for at in range(0, anchors.num_rows, TILE):
        some = anchors.slice(at, TILE)
        yield rows, some, np.ascontiguousarray(scores(subset_sums(whole_numbers(_unpack(some, count, size))), planes).T)


def _positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """Each anchor's best other rows of its label within a block."""
    out = {"anchor_id": [], "positive_id": [], "positive_score": []}
    for rows, some, found in _score_blocks(rows, anchors):
        ids, own = rows["vec_id"].to_numpy(), some["vec_id"].to_numpy()
        nothing = np.iinfo(found.dtype).min
        found[ids[None, :] == own[:, None]] = nothing
        for at, score in _best(found, POSITIVES):
            real = score > nothing
            for name, values in (("anchor_id", own), ("positive_id", ids[at]), ("positive_score", score)):
                out[name].append(values[real])
    return pa.table({name: np.concatenate(parts) if parts else np.empty(0, np.int64) for name, parts in out.items()})


def _negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """For each anchor and positive, the best rows of other labels in the positive's range within a block."""
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    out = {name: [] for name in names}
    for rows, some, found in _score_blocks(rows, anchors):
        ids, own = rows["vec_id"].to_numpy(), some["vec_id"].to_numpy()
        nothing = np.iinfo(found.dtype).min
        found[rows["label"].to_numpy()[None, :] == some["label"].to_numpy()[:, None]] = nothing
        listed = [[(p["positive_id"], p["positive_score"]) for p in own_positives] for own_positives in some["positives"].to_pylist()]
        for rank in range(POSITIVES):
            who = np.array([at for at, own_positives in enumerate(listed) if len(own_positives) > rank], np.int64)
            if not len(who):
                break
            positive, score = np.array([listed[at][rank] for at in who], np.int64).T
            low, high = -(-FARTHEST * score // 100), CLOSEST * score // 100
            in_range = np.where(found[who] <= high[:, None], found[who], nothing)
            for at, best in _best(in_range, NEGATIVES):
                real = (best >= low) & (best > nothing)
                for name, values in zip(names, (own[who], positive, score, ids[at], best), strict=True):
                    out[name].append(values[real])
    return pa.table({name: np.concatenate(parts) if parts else np.empty(0, np.int64) for name, parts in out.items()})


def _first(rows: DataFrame, keys: list[str], what: str, count: int) -> DataFrame:
    """The ``count`` highest scores per key with their ``rank``, equal ones by id."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{what}_score"), f"{what}_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, label, embedding)."""
    read = vectors.where("label is not null and embedding is not null").select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    packed = materialize(read.mapInArrow(_pack, "vec_id long, label long, bytes int, planes binary"), "bit-planes")
    anchors = packed.where(is_anchor)
    n_rows, n_anchors = packed.count(), anchors.count()
    row_blocks, anchor_blocks = -(-n_rows // CANDIDATE_BLOCK) or 1, -(-n_anchors // ANCHOR_BLOCK) or 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    to_all = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = packed.withColumns({"row_block": dealt(row_blocks), "anchor_block": to_all(anchor_blocks)})

    def against(anchors: DataFrame) -> DataFrame:
        return anchors.withColumns({"anchor_block": dealt(anchor_blocks), "row_block": to_all(row_blocks)})

    blocks = ["row_block", "anchor_block"]
    alike = rows.groupBy("label", *blocks).cogroup(against(anchors).groupBy("label", *blocks))
    positives = _first(alike.applyInArrow(_positives, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive", POSITIVES)
    listed = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    ready = materialize(anchors.join(listed, "vec_id"), "anchors")
    unlike = rows.groupBy(*blocks).cogroup(against(ready).groupBy(*blocks))
    negatives = unlike.applyInArrow(_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    found = materialize(_first(negatives, ["anchor_id", "positive_id"], "negative", NEGATIVES), "hard-negatives")
    release(packed, ready)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
