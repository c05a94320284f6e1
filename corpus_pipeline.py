"""Pipeline from raw documents to encoded training data.

Every stage takes the documents that the stage before kept, and its decisions
take effect.  Between stages the documents are written as Parquet and read back,
so a stage starts from stored data, whatever executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import bpe, exact_dedup, mixing, near_dedup, quality_rules
from holdfast.llm.queries import rank_file
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import materialize, release


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    ledger = quality_rules.record(quality_rules.measure(whole))
    return ledger.where(quality_rules.passes("full")).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of documents with the same text."""
    return _keep(docs, exact_dedup.duplicate_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of each group of near duplicates."""
    return _keep(docs, near_dedup.near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    sizes = materialize(mixing.sized(docs.select("doc_id", "source", "text")), "sizes")
    return mixing.repeat(docs, mixing.repetitions(sizes))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, rank_file())


STAGES = [
    ("quality rules", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        before, docs = docs, materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        release(before)
    return docs
