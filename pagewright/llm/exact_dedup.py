"""Exact deduplication that no single text can overload.

Equal texts are combined three times, comparing the full text each time: within
every input partition, within salted digest groups, and among the few winners
the salts leave per text. However often a text is repeated, a task of the last
step meets it at most ``SALTS`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewright.llm.common import ascii_lower, stored

SALTS = 16


def sha256_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def text_winners(docs: DataFrame, text: Column, digest=sha256_digest) -> DataFrame:
    """One row per distinct text: digest, text, keep_id (largest doc_id), group_size."""
    rows = docs.select(F.col("doc_id"), text.alias("text")).select(
        "doc_id", "text", digest(F.col("text")).alias("digest"),
        (F.spark_partition_id() % SALTS).alias("salt"),
    )
    # The salt is one value per input partition, so the map-side half of this aggregation
    # leaves one row per partition and text; only those rows are shuffled.
    salted = rows.groupBy("salt", "digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def mark_exact_duplicates(docs: DataFrame, digest=sha256_digest) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; a null text counts as
    empty. The row with the largest doc_id of each group is kept. Rows repeated
    with the same doc_id and text keep one of them; a null doc_id is lower than
    every other id. Other columns of ``docs`` are ignored.

    ``digest`` only routes rows. Texts that share a digest are told apart by their
    content: such digests are joined on the text as well.
    """
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    winners = text_winners(docs, text, digest)
    per_digest = stored(
        winners.groupBy("digest").agg(
            F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"),
            F.max("group_size").alias("group_size")),
        "exact_dedup_digests")
    rows = docs.select("doc_id", text.alias("text")).withColumn("digest", digest(F.col("text")))
    result = rows.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256")).join(
        per_digest.filter("texts = 1").drop("texts"), "digest")
    shared = per_digest.filter("texts > 1").select("digest")
    if not shared.isEmpty():
        told_apart = rows.join(shared, "digest", "left_semi").join(winners, ["digest", "text"])
        result = result.unionByName(told_apart.withColumn("text_sha256", F.sha2("text", 256)).drop("text"))
    same_row = Window.partitionBy("doc_id", "text_sha256").orderBy("digest")
    return result.select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(same_row) == 1)).alias("kept"),
        "text_sha256",
    )
