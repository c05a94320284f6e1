"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weights of hashed
character n-grams, trained online by follow-the-regularised-leader with
elastic-net penalties, and calibrated by one temperature on rows kept aside.

Document frequencies cover all training rows.  The regression itself is fitted
in one task on about ``PER_LANGUAGE`` rows of each language, chosen by a hash of
the id; that bound holds at any corpus size.

Defined cases: a null text or one without letters is ``und`` with score 0; rows
with a null language don't train; without training rows every text is ``und``;
whole texts count, however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PER_LANGUAGE = 1000
BUCKETS = 1 << 15
LONGEST = 3
EPOCHS = 4
#: Learning rate and its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.01
_FACTOR = np.uint32(2654435761)
_LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's character n-grams and how often each occurs; letter case and kinds of white space don't matter."""
    counts = np.zeros(BUCKETS, np.int64)
    words = " ".join(text.lower().split())
    for start in range(0, len(words), 1 << 20):
        part = words[start : start + (1 << 20) + LONGEST - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        hashed = np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST, len(codes))):
            hashed = (hashed[: len(codes) - n] ^ codes[n:]) * _FACTOR
            hashed ^= hashed >> np.uint32(15)
            counts += np.bincount(hashed % np.uint32(BUCKETS), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at, counts[at]


def _weights(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF of unit length."""
    x = (1 + np.log(counts)) * idf[at]
    return x / max(float(np.sqrt(x @ x)), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int) -> np.ndarray:
    """Coefficients (classes x buckets) from rows of (class, buckets, weights)."""
    z, n = np.zeros((2, classes, BUCKETS))

    def coefficients(at):
        return np.where(np.abs(z[:, at]) > L1, (np.sign(z[:, at]) * L1 - z[:, at]) / ((BETA + np.sqrt(n[:, at])) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for kind, at, x in rows:
            w = coefficients(at)
            error = _softmax(w @ x)
            error[kind] -= 1
            gradient = error[:, None] * x
            rate = (np.sqrt(n[:, at] + gradient**2) - np.sqrt(n[:, at])) / ALPHA
            z[:, at] += gradient - rate * w
            n[:, at] += gradient**2
    return coefficients(slice(None))


def temperature(scores: np.ndarray, kinds: np.ndarray) -> float:
    """The divisor of the scores under which the true classes are likeliest."""
    tried = np.geomspace(0.02, 20, 120)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(kinds)), kinds] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's texts have each n-gram; bucket -1 counts the texts."""
    seen, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            seen[ngram_counts(text.as_py() or "")[0]] += 1
            texts += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS, dtype=np.int32)), pa.array(np.concatenate([[texts], seen]))], ["bucket", "texts"])


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray, float] | None:
    """(languages, idf, coefficients, temperature) from rows of (doc_id, text, lang)."""
    labelled = labelled.where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    found = labelled.select("text").mapInArrow(_frequencies, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).collect()
    frequency = np.zeros(BUCKETS + 1)
    for bucket, texts in found:
        frequency[bucket + 1] = texts
    idf = np.log((1 + frequency[0]) / (1 + frequency[1:])) + 0.1
    kind = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    share = F.get(F.array(*[F.lit(PER_LANGUAGE / sizes[lang]) for lang in languages]), kind)
    order = F.xxhash64("doc_id", F.lit("language sample")).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    sample = labelled.where(order < share).select(order.alias("draw"), kind.alias("kind"), "text")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for draw, kind, text in zip(*batch.columns, strict=True):
                at, counts = ngram_counts(text.as_py() or "")
                rows.append((draw.as_py(), kind.as_py(), at, _weights(at, counts, idf).astype(np.float32)))
        rows = [r[1:] for r in sorted(rows, key=lambda r: r[0])]
        kept = rows[::5] if len(rows) >= 50 else rows
        w = train([r for i, r in enumerate(rows) if i % 5] if len(rows) >= 50 else rows, len(languages))
        t = temperature(np.array([w[:, at] @ x for _, at, x in kept]), np.array([k for k, _, _ in kept])) if kept else 1.0
        yield pa.RecordBatch.from_arrays([pa.array([w.astype(np.float32).tobytes()], pa.binary()), pa.array([t])], ["coefficients", "temperature"])

    model = sample.repartition(1).mapInArrow(learn, "coefficients binary, temperature double").first()
    return languages, idf, np.frombuffer(model[0], np.float32).reshape(len(languages), BUCKETS), model[1]


def identify(docs: DataFrame, model) -> DataFrame:
    """(doc_id, lang_pred, score) of every document; the score is the calibrated probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                text, name, score = text.as_py() or "", "und", 0.0
                if shared.value and _LETTER.search(text):
                    languages, idf, w, t = shared.value
                    at, counts = ngram_counts(text)
                    chance = _softmax(w[:, at] @ _weights(at, counts, idf) / t)
                    name, score = languages[int(chance.argmax())], float(chance.max())
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
