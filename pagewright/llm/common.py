"""Expressions and storage shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright.workspace import run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Space, tab, newline, vertical tab, form feed and carriage return end a word.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def hashed_sample(rows: DataFrame, most: int) -> DataFrame:
    """All of ``rows`` when there are no more than ``most``, else about so many, chosen by a hash of their doc_id."""
    share = int(1_000_000 * min(1.0, most / max(rows.count(), 1)))
    return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)


#: Deletes the shuffle files of a query when it ends, not when the driver next collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared run folder and read back.

    The files replace the lineage: a lost executor costs one re-read, not a
    recomputation, and ids given to rows stay the same for every later reader. With
    them written, the shuffle files behind them are deleted.
    """
    spark = df.sparkSession
    path, before = f"{run_dir(spark, name)}/{name}", spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
