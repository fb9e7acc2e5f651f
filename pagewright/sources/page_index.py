"""A small lasting index of a page table, so that finding current pages never reads their html.

The index has one row ``(page_id, url, fetched_at)`` per successful fetch. A crawler only adds files to its
page table; ``refresh`` reads the files that came since the last time and adds one part to the index::

    <root>/parts/<part>    the entries of some files
    <root>/_current        the parts in use, with the names of the files they cover
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.sources import fs

ENTRY = "page_id long, url string, fetched_at timestamp_ntz"


class PageIndex:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _parts(self) -> dict[str, list[str]]:
        return json.loads(fs.read_text(self.spark, f"{self.root}/_current") or "{}")

    def refresh(self, pages: DataFrame) -> int:
        """Index the files of the table ``pages`` that are new; returns their number. A stop leaves the index as it was."""
        parts = self._parts()
        new = sorted(set(pages.inputFiles()).difference(*parts.values()))
        if new:
            path = f"{self.root}/parts/{uuid.uuid4().hex}"
            self.spark.read.schema(pages.schema).parquet(*new).where(F.col("html").isNotNull()).select(
                "page_id", "url", "fetched_at").write.parquet(path)
            fs.write_text(self.spark, f"{self.root}/_current", json.dumps(parts | {path: new}))
        return len(new)

    def entries(self) -> DataFrame:
        """``page_id, url, fetched_at`` of every successful fetch indexed so far."""
        paths = sorted(self._parts())
        return self.spark.read.schema(ENTRY).parquet(*paths) if paths else self.spark.createDataFrame([], ENTRY)
