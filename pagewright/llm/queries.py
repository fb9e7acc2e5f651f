"""The corpus operators applied to whole stored tables, one function per job."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.llm import (
    bpe, centroids, exact_dedup, license_scan, mixing, quality_model, quality_rules, simhash_dedup, source_divergence,
    toxicity, url_filter,
)
from pagewright.sources.tables import read_table

#: Hosts and paths that are listed by hand; the longest that fits a url decides.
URL_LISTINGS = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def vocabulary_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored page's url judged by the listings, then by the word rules."""
    rules = [url_filter.listing(verdict, prefix) for verdict, prefix in URL_LISTINGS]
    rules += map(url_filter.blocked_word, url_filter.BLOCKED_WORDS)
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return bpe.encode_texts(docs, vocabulary_file(), keep=["doc_id"], decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash and the smallest doc_id of its near-duplicate group."""
    return simhash_dedup.simhash_groups(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and whether the current policy keeps it."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"),
        "n_lines", "failed")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the labels of one fold in five."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scored = toxicity.score_texts(docs, toxicity.train(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "passages")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents, with the wording differences from the standard text."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


#: Shares of tokens wanted per domain: the languages of good text, and whatever is labelled bad or toxic.
DOMAIN_TARGETS = {"en": 0.50, "de": 0.16, "es": 0.16, "fr": 0.16, "junk": 0.02}


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: its language, or junk when its text is bad or toxic."""
    junk = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return docs.select("doc_id", "lang").join(labels.select("doc_id", "quality", "toxic"), "doc_id").select(
        "doc_id", F.when(junk, "junk").otherwise(F.col("lang")).alias("domain"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that the domains reach their target shares of tokens."""
    docs = read_table(spark, tables_dir, "documents")
    domains = labelled_domains(docs, read_table(spark, tables_dir, "labels"))
    return mixing.document_rates(docs, domains, DOMAIN_TARGETS)


#: What ``divergent_sources`` returns, in DuckDB's dialect.
SOURCE_DIVERGENCE_SQL = Path(__file__).with_name("source_divergence.sql").read_text(encoding="utf-8")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding with its centroid, after five rounds over 40 centroids."""
    return centroids.centroid_clusters(read_table(spark, tables_dir, "embeddings"), size=64, k=40, rounds=5)


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words are from the other sources of its language, and the words that set it apart."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"), top_terms=200)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, from a model that never saw the labels of one fold in five."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scored = quality_model.score_texts(docs, quality_model.train(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))
