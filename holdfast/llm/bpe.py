"""Byte-level BPE encoding and decoding with a given rank file.

A pre-token that is itself in the vocabulary is found by a minimal perfect
hash.  Any other is merged pair by pair: its bytes form a linked list and a
heap holds the possible merges by rank.  Each worker remembers the ids of the
last words it has met, at least ``REMEMBERED`` of them, so most text costs one
lookup a word.

Defined cases: a null text is the empty text and has no tokens; special-token
strings are ordinary text; texts of any length are encoded whole; repeated rows
are encoded one by one.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

#: How the vocabulary expects text to be cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids are remembered up to a length; twice as many at times.
REMEMBERED, REMEMBERED_CHARS = 250_000, 64
#: Longest text cut at once; longer ones are cut in pieces that end before white space.
PIECE_CHARS = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a ``.tiktoken`` file in rank order."""
    pairs = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens[rank] for rank in range(len(tokens))]


class PerfectHash:
    """Minimal perfect hash of n keys: every key has its own slot in 0..n-1.

    Keys fall into buckets; each bucket, largest first, gets the first
    displacement that puts all its keys into free slots.  Buckets of one key
    take the slots that are left and keep the slot itself, as a negative number.
    """

    def __init__(self, keys: list[bytes]) -> None:
        n = self.n = len(keys)
        self.buckets = max(1, n // 2)
        hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, h in enumerate(hashes):
            members[h % self.buckets].append(i)
        self.displace = [0] * self.buckets
        self.ids = [0] * n
        taken = bytearray(n)
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        single = [b for b in order if len(members[b]) == 1]
        for bucket in order[: len(order) - len(single)]:
            own, d = members[bucket], 0
            if len(own) < 2:
                continue
            while True:
                slots = [self._slot(hashes[i], d) for i in own]
                if len(set(slots)) == len(slots) and not any(taken[s] for s in slots):
                    break
                d += 1
            self.displace[bucket] = d
            for i, s in zip(own, slots, strict=True):
                taken[s], self.ids[s] = 1, i
        free = (s for s in range(n) if not taken[s])
        for bucket, s in zip(single, free, strict=False):
            self.displace[bucket], self.ids[s] = -1 - s, members[bucket][0]

    def _slot(self, h: int, d: int) -> int:
        mixed = (h ^ (d * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
        return (mixed >> 32) % self.n

    def candidate(self, key: bytes) -> int:
        """The only key number that ``key`` can have; the caller compares the key."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displace[h % self.buckets]
        return self.ids[-1 - d if d < 0 else self._slot(h, d)]


class Memory(dict):
    """What a function gave for the last short keys, at least ``size`` of them; a missing key is worked out on first use."""

    def __init__(self, work: Callable[[str], bytes], size: int) -> None:
        super().__init__()
        self.work, self.size, self.older = work, size, {}

    def __missing__(self, key: str) -> bytes:
        if len(key) > REMEMBERED_CHARS:
            return self.work(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        found = self.older.get(key)
        self[key] = found = self.work(key) if found is None else found
        return found


class Encoder:
    """Turns text into ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, tokens: list[bytes], whole: PerfectHash) -> None:
        self.tokens, self.whole = tokens, whole
        self.words = Memory(self.word, REMEMBERED)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.packed = [rank.to_bytes(4, "little") for rank in range(len(tokens))]
        self.bytes = [self.ranks.get(bytes([b])) for b in range(256)]
        #: Rank of every two bytes, by the first and the second.
        self.two = [[self.ranks.get(bytes([a, b])) for b in range(256)] for a in range(256)]
        self.cut = regex.compile(SPLIT_PATTERN).findall
        #: White space runs of two or more with the word behind them: what single spaces don't separate.
        self.wide = re.compile(r"(\s\s+\S*)")
        self.piece_end = re.compile(r"(?<=\S)(?=\s)")

    def word(self, word: str) -> bytes:
        """Ids of a word.  Its pre-tokens, where there are several, are remembered like words of their own."""
        letters = word[1:] if word[0] == " " else word
        if letters.isascii() and letters.isalpha():
            return self.pre_token(word)
        pieces = self.cut(word)
        return self.pre_token(word) if len(pieces) == 1 else b"".join(map(self.words.__getitem__, pieces))

    def pre_token(self, piece: str) -> bytes:
        raw = piece.encode()
        rank = self.whole.candidate(raw)
        return self.packed[rank] if self.tokens[rank] == raw else self.merge(raw)

    def merge(self, raw: bytes) -> bytes:
        """Merge the pair of lowest rank, leftmost first, until no pair is in the vocabulary."""
        n, rank_of, push, pop = len(raw), self.ranks.get, heapq.heappush, heapq.heappop
        width = n.bit_length()
        low = (1 << width) - 1
        end = list(range(1, n + 1))  # of the part that starts here
        before = list(range(-1, n))
        part = list(map(self.bytes.__getitem__, raw))  # rank of the part that starts here
        two = self.two
        pair = [two[a][b] for a, b in zip(raw, raw[1:], strict=False)]  # rank of that part and the next one together
        pair.append(None)
        # A heap entry is one number: rank and start of a pair.
        heap = [rank << width | i for i, rank in enumerate(pair) if rank is not None]
        heapq.heapify(heap)
        while heap:
            entry = pop(heap)
            i = entry & low
            if pair[i] != entry >> width:
                continue  # one of the two parts has changed since
            middle = end[i]
            end[i] = stop = end[middle]
            part[i], pair[middle], before[stop] = pair[i], None, i
            if stop < n:
                pair[i] = rank = rank_of(raw[i : end[stop]])
                if rank is not None:
                    push(heap, rank << width | i)
            else:
                pair[i] = None
            left = before[i]
            if left >= 0:
                pair[left] = rank = rank_of(raw[left:stop])
                if rank is not None:
                    push(heap, rank << width | left)
        out, i = [], 0
        while i < n:
            out.append(self.packed[part[i]])
            i = end[i]
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of a text.  No pre-token reaches from a word into the white space behind it, so words are encoded alone."""
        out, start, words = [], 0, self.words
        while start < len(text):
            stop = len(text)
            if stop - start > PIECE_CHARS and (found := self.piece_end.search(text, start + PIECE_CHARS)):
                stop = found.start()
            for odd, part in enumerate(self.wide.split(text[start:stop])):
                if odd % 2:
                    out.append(words[part])
                elif part:
                    first, *rest = part.split(" ")
                    out.append(words[first] if first else b"")
                    out.extend(map(words.__getitem__, [" " + word for word in rest]))
            start = stop
        return b"".join(out)


_encoders: dict[str, Encoder] = {}


def _encoder(name: str, tokens: list[bytes], whole: PerfectHash) -> Encoder:
    """One encoder a worker process, kept between tasks for the words it remembers."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(tokens, whole)
    return _encoders[name]


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, token_ids, n_tokens) per row; token_ids are little-endian unsigned 32-bit integers."""
    tokens = read_ranks(rank_file)
    name = xxhash.xxh3_64_hexdigest(b"\n".join(tokens))
    shared = docs.sparkSession.sparkContext.broadcast((tokens, PerfectHash(tokens)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, *shared.value)
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") for t in batch.column(1)]
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), counts], [key, "token_ids", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, token_ids binary, n_tokens long")


def _joined(vocabulary: pa.LargeBinaryArray, ids: pa.Buffer) -> bytes:
    """The tokens with these ids, one behind the other, as a column of them holds its values."""
    return vocabulary.take(pa.array(np.frombuffer(ids, "<u4"))).buffers()[2].to_pybytes() if ids.size else b""


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    at = encoded.columns.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            raw = pa.array([_joined(vocabulary, ids.as_buffer()) for ids in batch.column(at)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, raw], [*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{columns}, decoded binary")
