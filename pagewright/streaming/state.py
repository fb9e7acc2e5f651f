"""Versioned state tables for streaming jobs."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pagewright.sources import fs


class VersionedTable:
    """A Parquet table of which every micro-batch writes and publishes a new version.

    The pointer file names the epoch that published last, its version and the one before. An epoch
    that is processed again -- the stream stopped after publishing, before it noted the epoch as
    done -- reads what it read the first time and writes to a new folder.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _published(self) -> dict:
        text = fs.read_text(self.spark, f"{self.root}/_current")
        return json.loads(text) if text else {"epoch": None, "path": None, "before": None}

    def _path_before(self, epoch: int | None) -> str | None:
        last = self._published()
        return last["before"] if epoch is not None and last["epoch"] == epoch else last["path"]

    def read(self, epoch: int | None = None) -> DataFrame:
        """The last published version, or the one that ``epoch`` starts from."""
        path = self._path_before(epoch)
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def write(self, df: DataFrame, epoch: int) -> str:
        path = f"{self.root}/v={epoch}-{uuid.uuid4().hex}"
        df.select(*self.schema.fieldNames()).write.parquet(path)
        return path

    def publish(self, path: str, epoch: int) -> None:
        fs.write_text(self.spark, f"{self.root}/_current", json.dumps(
            {"epoch": epoch, "path": path, "before": self._path_before(epoch)}))


BATCH_CONFS = ("spark.sql.adaptive.enabled",)


def restore_batch_conf(stream_session: SparkSession, batch_session: SparkSession) -> None:
    """Give the stream's session the batch settings it turns off (adaptive execution).

    A streaming query runs its micro-batches in a cloned session with adaptive
    execution disabled; the batch plans a ``foreachBatch`` handler runs after
    landing the micro-batch are ordinary batch plans and should be re-planned
    at run time like any other.
    """
    for key in BATCH_CONFS:
        value = batch_session.conf.get(key, None)
        if value is not None:
            stream_session.conf.set(key, value)
