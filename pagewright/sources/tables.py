"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
