"""Where jobs keep the tables they write: staging, history appends, exports, state.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a real cluster), so that lost executors and restarted
drivers find the same files. When the setting is unset -- a laptop or a test
session -- a fresh local folder is created and set, once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (a unique subfolder of ``spark.checkpoint.dir``).

    A local session without the setting gets a new local folder; a cluster's
    executors could not share one, so there the setting is required.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagewright-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/runs/{job}/{uuid.uuid4().hex}"
