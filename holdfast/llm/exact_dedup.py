"""Exact duplicates by an exchange of compressed fingerprints.

1. Each partition sorts short fingerprints of its texts and sends one
   Golomb-Rice coded sheet to each owner of a fingerprint range.
2. Owners merge their sheets and answer each with a bitmap of the fingerprints
   that another sheet, or another row of the same one, also has.
3. Only those suspects have their texts shuffled, and texts are compared byte
   for byte by grouping on the text itself.

Fingerprints are just long enough that about one text in 2**SPARE_BITS is a
false suspect, which step 3 clears, so a document costs a few bytes of network
before its text is moved.

Defined cases: a null text equals the empty text; texts that differ only in
white space are equal; of equal texts the smallest id stays; ids are unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.text import WHITE_SPACE
from holdfast.sources.workspace import materialize, release

SPARE_BITS = 8
#: Rows of one sheet, over all owners; bounds the memory of a task.
SHEET_ROWS = 1 << 18
#: Fingerprints that one owner is meant to receive.
OWNER_ROWS = 1 << 20

SHEETS = "sheet string, owner int, n int, rice int, codes binary, repeated binary, ids binary, runs binary"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space turned into one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def rice_encode(values: np.ndarray, rice: int) -> bytes:
    """Golomb-Rice code of the gaps of a strictly rising list: the quotient in unary, then ``rice`` low bits."""
    gaps = np.diff(values, prepend=np.uint64(0))
    quotients = (gaps >> np.uint64(rice)).astype(np.int64)
    starts = np.cumsum(quotients + 1 + rice) - (quotients + 1 + rice)
    bits = np.zeros(int((quotients + 1 + rice).sum()), np.uint8)
    marks = starts + quotients  # the 1 that ends the unary part
    bits[marks] = 1
    for k in range(rice):
        bits[marks + 1 + k] = (gaps >> np.uint64(rice - 1 - k)) & np.uint64(1)
    return np.packbits(bits).tobytes()


def rice_decode(codes: bytes, n: int, rice: int) -> np.ndarray:
    """The list that ``rice_encode`` packed."""
    bits = np.unpackbits(np.frombuffer(codes, np.uint8))
    ones = np.flatnonzero(bits).tolist()
    marks, at, position = np.empty(n, np.int64), 0, 0
    for i in range(n):
        while ones[at] < position:  # ones inside the low bits of the value before
            at += 1
        marks[i] = ones[at]
        position = ones[at] + 1 + rice
    quotients = np.diff(marks, prepend=-1 - rice) - 1 - rice
    gaps = quotients.astype(np.uint64)
    for k in range(rice):
        gaps = (gaps << np.uint64(1)) | bits[marks + 1 + k].astype(np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def _sheets(bits: int, owners: int):
    """Sheets of a partition's (id, fingerprint) rows."""
    span = -(-(1 << bits) // owners)

    def build(ids: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        import uuid

        name, rows = uuid.uuid4().hex, []
        order = np.argsort(prints, kind="stable")
        ids, prints = ids[order], prints[order]
        for owner in np.unique(prints // np.uint64(span)).tolist():
            lo, hi = np.searchsorted(prints, [np.uint64(owner * span), np.uint64((owner + 1) * span)])
            values, runs = np.unique(prints[lo:hi] - np.uint64(owner * span), return_counts=True)
            rice = max(0, int(np.log2(max(1.0, span / len(values)))))
            rows.append((name, owner, len(values), rice, rice_encode(values, rice), np.packbits(runs > 1).tobytes(), ids[lo:hi].tobytes(), runs.astype(np.int32).tobytes()))
        types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), *[pa.binary()] * 4]
        names = [field.split()[0] for field in SHEETS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
            size += batch.num_rows
            if size >= SHEET_ROWS:
                yield build(*(np.concatenate(c) for c in zip(*held, strict=True)))
                held, size = [], 0
        if size:
            yield build(*(np.concatenate(c) for c in zip(*held, strict=True)))

    def as_unsigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run(pa.RecordBatch.from_arrays([b.column(0), pa.array(b.column(1).to_numpy(zero_copy_only=False).astype(np.uint64))], ["id", "print"]) for b in batches if b.num_rows)

    return as_unsigned


def _answer(sheets: pa.Table) -> pa.Table:
    """An owner's bitmaps: which fingerprints of each sheet occur more than once over all its sheets."""
    n, rice = sheets["n"].to_pylist(), sheets["rice"].to_pylist()
    codes, repeated = sheets["codes"].to_pylist(), sheets["repeated"].to_pylist()
    lists = [rice_decode(c, k, r) for c, k, r in zip(codes, n, rice, strict=True)]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = values[counts > 1]
    maps = [np.packbits(np.isin(v, shared) | np.unpackbits(np.frombuffer(r, np.uint8), count=len(v)).astype(bool)).tobytes() for v, r in zip(lists, repeated, strict=True)]
    return pa.table({"sheet": sheets["sheet"], "owner": sheets["owner"], "shared": pa.array(maps, pa.binary())})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids whose fingerprint the answer marks."""
    for batch in batches:
        for ids, runs, shared in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            runs = np.frombuffer(runs, np.int32)
            marked = np.unpackbits(np.frombuffer(shared, np.uint8), count=len(runs)).astype(bool)
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(ids, np.int64)[np.repeat(marked, runs)])], ["suspect"])


def suspects(prints: DataFrame, n: int) -> DataFrame:
    """Ids of ``prints`` (id long, sha256 hex) that may have a twin: all that have one, and few others."""
    bits = min(52, max(16, int(n).bit_length() + SPARE_BITS))
    owners = max(1, -(-n // OWNER_ROWS), prints.sparkSession.sparkContext.defaultParallelism)
    short = F.conv(F.substring("text_sha256", 1, 13), 16, 10).cast("long").bitwiseAND(F.lit((1 << bits) - 1))
    sheets = materialize(prints.select("doc_id", short.alias("print")).mapInArrow(_sheets(bits, owners), SHEETS), "sheets")
    answers = sheets.select("sheet", "owner", "n", "rice", "codes", "repeated").groupBy("owner").applyInArrow(_answer, "sheet string, owner int, shared binary")
    found = sheets.join(answers, ["sheet", "owner"]).select("ids", "runs", "shared").mapInArrow(_suspects, "suspect long")
    staged = materialize(found, "suspects")
    release(sheets)
    return staged


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256."""
    body = normalised(F.col("text"))
    prints = materialize(docs.select("doc_id", F.sha2(body, 256).alias("text_sha256")), "fingerprints")
    suspected = suspects(prints, prints.count())
    compared = (
        docs.join(suspected, docs["doc_id"] == suspected["suspect"], "left_semi")
        .groupBy(body.alias("body"))
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    groups = materialize(compared, "duplicate-groups")
    release(suspected)
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
