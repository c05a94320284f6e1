"""Near duplicates by a chosen-path set similarity join with an exact end.

Documents are sets of word shingles.  Every tree starts by dealing the
documents to nodes by one minwise token, so similar sets tend to stay together:
a pair at the threshold shares no first node of ``TREES`` trees less than once
in a million times.  A small node is compared exhaustively.  A large one
compares all its members with one of them, its hub, and branches once more,
which connects most groups of copies by a few comparisons a document.

Last nodes that are still large and hold documents of different components may
hide more links.  Their members go to an exact prefix-filter join on the full
sets: a similar pair shares one of the rarest shingles of both.

Candidates of the trees first pass a test of their sizes and one-bit sketches,
and then links are confirmed on the full sets.  Equal sets are one class
throughout, and a candidate whose ends are already connected needs no
confirmation, so a group of thousands of copies never costs all its pairs.

Defined cases: texts without words have an empty set and are linked with
nothing; texts shorter than a shingle are one shingle; ids are unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.components import components, roots, sender
from holdfast.sources.workspace import materialize, release

SHINGLE_WORDS = 5
SIMILARITY = 0.75
TOKENS = 64
TREES = 12
SMALL_NODE = 16
#: Depth of the trees; what still shares a large node then is left to the exact join.
LEVELS = 2
#: Ways on from a large node: a pair at the threshold parts on all of them once in 64 times.
PATHS = 3
#: Shingles are counted in so many groups, by their first bits, to tell rare ones.
COUNT_BITS = 20
#: Documents of one shingle that a task holds against as many others.
BLOCK = 2048
#: Ids that are sent to all tasks at most, 8 bytes each.
SENT_IDS = 2_000_000
#: So many open candidates are all confirmed at once; that costs less than to choose among them again.
FEW_PAIRS = 20_000
#: Of 64 one-bit tokens 8 differ on average at the threshold; 14 more are over five standard deviations.
SKETCH_BITS = 22

_draw = np.random.default_rng(20240501)
_WORD_FACTORS = _draw.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_FACTORS = (_draw.integers(1, 1 << 63, TOKENS, np.uint64) | np.uint64(1))[:, None]
_OFFSETS = _draw.integers(0, 1 << 63, TOKENS, np.uint64)[:, None]


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; A-Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed += hashes[k : k + count] * _WORD_FACTORS[k]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * np.uint64(0xD6E8FEB86659FD93))


def minwise(hashes: np.ndarray) -> np.ndarray:
    """``TOKENS`` minwise tokens of a set, in blocks that bound the memory for long texts."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 4096):
        block = hashes[None, at : at + 4096] * _FACTORS
        block += _OFFSETS
        np.minimum(least, block.min(axis=1), out=least)
    return least


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            own = shingles(text.as_py())
            least = minwise(own)
            sketch = int(np.packbits((least >> np.uint64(20)).astype(np.uint8) & 1).view(np.int64)[0])
            rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), sketch, (least >> np.uint64(32)).astype(np.uint32).view(np.int32)))
        sizes, sets, sketches, tokens = zip(*rows, strict=True) if rows else ((), (), (), ())
        flat = pa.array(np.concatenate(tokens) if tokens else np.empty(0, np.int32))
        starts = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * TOKENS)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int32()), pa.array(sets, pa.binary()), pa.array(sketches, pa.int64()), pa.ListArray.from_arrays(starts, flat)],
            ["doc_id", "n", "set_id", "sketch", "tokens"],
        )


def describe(docs: DataFrame) -> DataFrame:
    """(doc_id, n, set_id, sketch, tokens) of every document: set size, digest, one-bit sketch and minwise tokens."""
    return docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, n int, set_id binary, sketch long, tokens array<int>")


def _alike(a: str, b: str) -> Column:
    """Whether sizes and sketches of two rows allow the similarity."""
    sizes = F.least(f"{a}.n", f"{b}.n") >= SIMILARITY * F.greatest(f"{a}.n", f"{b}.n")
    return sizes & (F.bit_count(F.col(f"{a}.sketch").bitwiseXOR(F.col(f"{b}.sketch"))) <= SKETCH_BITS)


def _members(rows: DataFrame) -> DataFrame:
    """Rows of nodes with company, with the node's size and its hub, the first document.

    Similar documents meet the same hub in most trees, so a group of copies has
    about one candidate a document, however many trees there are.
    """
    nodes = rows.groupBy("node").agg(F.count("*").alias("size"), F.min("doc_id").alias("hub")).where("size > 1")
    return rows.join(nodes, "node")


def _pairs(members: DataFrame) -> DataFrame:
    """Candidates a > b: all pairs of small nodes, and members with the hub in large ones."""
    partners = members.where((F.col("size") <= SMALL_NODE) | (F.col("hub") == F.col("doc_id")))
    small = F.col("a.size") <= SMALL_NODE
    apart = F.when(small, F.col("a.doc_id") > F.col("b.doc_id")).otherwise(F.lit(True)) & (F.col("a.component") != F.col("b.component"))
    met = members.alias("a").join(partners.alias("b"), (F.col("a.node") == F.col("b.node")) & apart & _alike("a", "b"))
    ends = F.col("a.doc_id"), F.col("b.doc_id")
    return met.select(F.greatest(*ends).alias("a"), F.least(*ends).alias("b"), F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))).alias("gap"))


def _branch(members: DataFrame, described: DataFrame, level: int) -> DataFrame:
    """Deal the members of large nodes to new nodes, once by each of ``PATHS`` more tokens that the node chooses."""
    choice = lambda n: F.pmod(F.xxhash64("node", F.lit(level), F.lit(n)), F.lit(TOKENS)).cast("int")
    chosen = F.array(*map(choice, range(PATHS)))
    large = members.where(F.col("size") > SMALL_NODE).select("node", "doc_id", "component", "n", "sketch")
    dealt = large.join(described.select("doc_id", "tokens"), "doc_id").withColumn("at", F.explode(chosen))
    return dealt.select(F.xxhash64("node", "at", F.get("tokens", F.col("at"))).alias("node"), "doc_id", "component", "n", "sketch")


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets (doc_id, hashes) of the documents with these ids.

    Up to ``SENT_IDS`` ids are sent to the texts, so that no text is shuffled for it.
    """
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    return materialize(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, hashes binary"), "sets")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()).tobytes() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "hashes"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first two columns of rows whose sets, in the other two, reach the similarity."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
            keep.append(100 * common >= round(100 * SIMILARITY) * (len(x) + len(y) - common))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["from", "to"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b, from, to) whose full sets reach the similarity."""
    first = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("of_b")), "b")
    both = first.join(sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("of_a")), "a")
    return both.select("from", "to", "of_a", "of_b").mapInArrow(_confirm, "from long, to long")


def _across(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs whose ends are not connected yet; ``from`` and ``to`` are the components of the ends, the greater first."""
    of = lambda end: found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
    joined = pairs.join(of("a"), "a").join(of("b"), "b").where("of_a != of_b")
    return joined.select("a", "b", "gap", F.greatest("of_a", "of_b").alias("from"), F.least("of_a", "of_b").alias("to"))


def _renamed(rows: DataFrame, moved: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the components in ``columns`` replaced by the ones they were merged into, as ``moved`` (old, new) tells."""
    for c in columns:
        rows = rows.join(moved.withColumnRenamed("old", c), c, "left").withColumn(c, F.coalesce("new", c)).drop("new")
    return rows


def connect(pairs: DataFrame, docs: DataFrame, found: DataFrame) -> DataFrame:
    """Merge the components ``found`` (node, component) that any confirmed candidate connects.

    Twice, or once if few candidates are left then, every component is held against
    the closest one before it, which connects most of a large group by one comparison
    a document.  What is still unconnected is then confirmed in full.
    """
    pairs = materialize(_across(pairs, found), "open-candidates")
    ends = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ends")
    sets = _sets_of(docs, ends)
    rest, used = pairs, [found]
    for turn, choice in enumerate(("closest", "closest", "all")):
        if turn == 1 and rest.count() <= FEW_PAIRS:
            choice = "all"
        tried = rest
        if choice == "closest":
            tried = rest.groupBy("from").agg(F.min(F.struct("gap", "a", "b", "to")).alias("pair")).select("from", "pair.*")
        tried = materialize(tried, "tried")
        links = materialize(_confirmed(sender(tried.count())(tried), sets), "links")
        if not links.isEmpty():
            if choice == "closest":
                merged = roots(links.select(F.col("from").alias("node"), F.col("to").alias("root")))
            else:
                merged = components(links.select(F.col("from").alias("a"), F.col("to").alias("b")))
            used.append(merged)
            moved = sender(merged.count())(merged.toDF("old", "new", *merged.columns[2:]).select("old", "new"))
            found = _renamed(found, moved, "component")
            apart = _renamed(rest, moved, "from", "to").where("from != to")
            rest = apart.withColumns({"from": F.greatest("from", "to"), "to": F.least("from", "to")})
        release(tried, links)
        if choice == "all":
            break
    found = materialize(found.select("node", "component"), "components")
    release(sets, ends, pairs, *used)
    return found


def _unconnected(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of large nodes that hold documents of different components, with those components."""
    large = members.where(F.col("size") > SMALL_NODE).drop("component")
    known = large.join(found.withColumnRenamed("node", "doc_id"), "doc_id")
    mixed = known.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return known.join(mixed, "node", "left_semi")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's shingles begin with the same bits."""
    total = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for own in batch.column(0):
            np.add.at(total, (np.frombuffer(own.as_buffer(), np.uint64) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
    held = np.flatnonzero(total)
    for at in range(0, len(held), 65536):
        some = held[at : at + 65536]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bits", "n"])


def _postings(sets: DataFrame) -> DataFrame:
    """Each document under its rarest shingles, as many as a similar set cannot all lack.

    ``left`` counts the document's shingles from this one on, the commoner ones.
    """
    counts = sets.select("hashes").mapInArrow(_count, "bits long, n long").groupBy("bits").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(1 << COUNT_BITS, np.int64)
    common[counts["bits"].to_numpy()] = counts["n"].to_numpy()
    # Powers of two suffice as an order and keep what is sent to the tasks small.
    common = np.log2(common + 1).astype(np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest, lengths = [], []
            for own in batch.column(1):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                size = len(own) - int(np.ceil(SIMILARITY * len(own))) + 1
                rarest.append(own[np.lexsort((own, common[(own >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]))[:size]])
                lengths.append((len(own), size))
            if rarest:
                of = np.repeat(np.arange(len(rarest)), [size for _, size in lengths])
                left = np.concatenate([np.arange(n, n - size, -1, dtype=np.int32) for n, size in lengths])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rarest).view(np.int64)), pa.array(left), batch.column(0).take(pa.array(of))], ["shingle", "left", "doc_id"])

    return sets.select("doc_id", "hashes").mapInArrow(run, "shingle long, left int, doc_id long")


def exact_candidates(docs: DataFrame, unsettled: DataFrame) -> DataFrame:
    """All pairs (a, b, gap) of ``unsettled`` (doc_id, component, n, sketch) that may be similar and are not connected.

    The largest component of a shingle's documents is only held against the
    others, never against itself, and common shingles are dealt out in blocks.
    """
    sets = _sets_of(docs, unsettled.select("doc_id"))
    sizes = unsettled.groupBy("component").agg(F.count("*").alias("members"))
    known = materialize(unsettled.join(sizes, "component"), "unsettled")
    postings = materialize(_postings(sets).join(known, "doc_id"), "postings")
    release(sets)
    main = F.max(F.struct("members", "component"))["component"]
    mixed = postings.groupBy("shingle").agg(F.count("*").alias("size"), main.alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    shared = materialize(postings.join(mixed.where("low != high").drop("low", "high"), "shingle").drop("members"), "shared-shingles")
    release(postings, known)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own, every = F.pmod(F.xxhash64("doc_id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    first = shared.where("component != main").withColumn("row", own).withColumn("column", every)
    second = shared.withColumn("column", own).withColumn("row", every)
    same = lambda c: F.col(f"a.{c}") == F.col(f"b.{c}")
    once = (F.col("b.component") == F.col("b.main")) | (F.col("a.doc_id") > F.col("b.doc_id"))
    # From their first common shingle on, similar sets have enough left to share.
    enough = F.least("a.left", "b.left") * (1 + SIMILARITY) >= SIMILARITY * (F.col("a.n") + F.col("b.n"))
    met = first.alias("a").join(second.alias("b"), same("shingle") & same("row") & same("column") & ~same("component") & once & enough)
    ends = F.col("a.doc_id"), F.col("b.doc_id")
    gap = F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch")))
    pairs = materialize(met.select(F.greatest(*ends).alias("a"), F.least(*ends).alias("b"), gap.alias("gap")).distinct(), "exact-candidates")
    release(shared)
    return pairs


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept."""
    described = materialize(describe(docs), "shingle-sets")
    classes = described.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    classes = materialize(classes, "classes")
    one_each = materialize(described.join(classes, described["doc_id"] == classes["class_id"], "left_semi").drop("set_id"), "representatives")
    trees = F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token")
    rows = one_each.select("doc_id", F.col("doc_id").alias("component"), "n", "sketch", trees).select(F.xxhash64("tree", "token").alias("node"), "doc_id", "component", "n", "sketch")
    candidates = []
    for level in range(1, LEVELS + 1):
        members = materialize(_members(rows), "nodes")
        candidates.append(materialize(_pairs(members).distinct(), "candidates"))
        rows = _branch(members, one_each, level)
    found = one_each.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    found = connect(reduce(DataFrame.union, candidates).distinct(), docs, found)
    release(*candidates)
    unsettled = materialize(_unconnected(members, found).select("doc_id", "component", "n", "sketch").distinct(), "unsettled")
    if not unsettled.isEmpty():
        pairs = exact_candidates(docs, unsettled)
        found = connect(pairs, docs, found)
        release(pairs)
    of_class = classes.join(found, classes["class_id"] == found["node"]).select("set_id", F.col("component").alias("component_id"))
    return described.join(of_class, "set_id", "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
