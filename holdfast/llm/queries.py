"""The text operators over the tables of a folder, one function of (spark, tables_dir) each.

Training rows are told from held-out ones by a checksum of the document id, so
that accuracy can be measured on rows the models have never seen.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import bpe, exact_dedup, language, mixing, near_dedup, pseudonyms, quality_model, quality_rules, url_reputation, vector_dedup, wrappers
from holdfast.llm.text import documents
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import materialize

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def rank_file(folder: str | None = None) -> str:
    """The vocabulary in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang")
    model = language.fit(docs.where(_fold(4) != 2))
    return language.identify(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of them stays."""
    return exact_dedup.duplicate_groups(documents(spark, tables_dir, "doc_id", "text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = wrappers.extract(read_table(spark, tables_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the full policy."""
    ledger = quality_rules.record(quality_rules.measure(documents(spark, tables_dir, "doc_id", "text")))
    return ledger.select(
        "doc_id",
        *quality_rules.MEASURES,
        "failed_rules",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("full").alias("kept"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = rank_file(tokenizer_dir)
    decoded = bpe.decode(bpe.encode(documents(spark, tables_dir, "doc_id", "text"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_dedup.near_duplicates(documents(spark, tables_dir, "doc_id", "text"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the rules for its url, else by its host's reputation.

    A page's path ends in the id of the document that it shows, whose quality
    label is the page's outcome.
    """
    urls = read_table(spark, tables_dir, "pages").select("page_id", url_reputation.url_host(F.col("url")).alias("host"), url_reputation.url_path(F.col("url")).alias("path"))
    labels = read_table(spark, tables_dir, "labels").where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    shown = F.regexp_extract("path", r"/(\d{1,18})(?:\.html)?/?$", 1).try_cast("long")
    outcomes = urls.select("host", shown.alias("doc_id")).join(labels, "doc_id").select("host", "good")
    judged = url_reputation.judge(urls, url_reputation.reputations(outcomes))
    rule = url_reputation.rule_for(F.col("host"), F.col("path"), list(URL_RULES))
    by_rule = F.lit(None).cast("string")
    for name, verdict in URL_RULES.items():
        by_rule = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(by_rule)
    by_reputation = F.when(F.col("reputable"), F.lit("allow")).otherwise(F.lit("block"))
    return judged.withColumn("rule", rule).select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_reputation).alias("verdict"), "good_share", "good_bound")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes every document so that each source comes near its target."""
    sizes = materialize(mixing.sized(documents(spark, tables_dir, "doc_id", "source", "text")), "sizes")
    mixed = mixing.repetitions(sizes)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "rate", "copies")


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    The key comes from the setting ``spark.holdfast.pseudonyms.key``.  Without it every
    run draws its own, so equal values are linked within the run only.
    """
    key = key or spark.conf.get("spark.holdfast.pseudonyms.key", None) or secrets.token_hex(16)
    return pseudonyms.pseudonymise(documents(spark, tables_dir, "doc_id", "text"), key)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    measured = quality_rules.measure(documents(spark, tables_dir, "doc_id", "text"))
    columns = [c.alias(name) for name, c in quality_model.statistics().items()]
    described = materialize(measured.select("doc_id", *columns), "statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    score = quality_model.fit(described.join(labels, "doc_id").where(_fold(5) != 0))
    scored = described.select("doc_id", (_fold(5) == 0).alias("held_out"), score.cast("double").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label that point nearly the same way."""
    return vector_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"))
