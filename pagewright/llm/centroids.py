"""Clusters of vectors around centroids, each vector's centroid found by a tournament of bisectors.

Two centroids are divided by the plane halfway between them. Its normal and threshold are
integers made once per round for every pair, so one linear sign test tells which of the two is
nearer. A vector's best centroid so far meets the others in order: after k - 1 tests the winner is
the nearest, and only its distance is computed. All arithmetic is on integers, so the result does not
depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.llm.common import stored

#: Components are whole multiples of one over this.
SCALE = 256

#: Integer components stay under this size, so that squared distances fit a long.
LARGEST = 1 << 27


def integer_points(vectors: DataFrame, id_column: str, vector_column: str, size: int) -> DataFrame:
    """``id`` and ``point`` (array of int, floor(SCALE * x)) of the vectors with ``size`` finite components.

    Vectors that are null, of another size, or have a null, non-finite or too large component are left out.
    """
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * SCALE < LARGEST))  # not so for NaN
    return vectors.filter((F.size(vector) == size) & usable).select(
        F.col(id_column).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("point"))


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid of every point (rows of int64), the smaller number on ties."""
    squares = (centroids * centroids).sum(axis=1)
    normals = 2 * (centroids[None, :] - centroids[:, None])  # [i, j]: from centroid i towards j
    thresholds = squares[None, :] - squares[:, None]
    winner = np.zeros(len(points), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("nd,nd->n", points, normals[winner, rival]) - thresholds[winner, rival]
        winner[side > 0] = rival
    return winner


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The points of an Arrow batch, one row each."""
    return batch.column("point").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)


def _cluster_sums(points: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Members and component sums of every non-empty cluster; a task hands on one row per cluster."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch)
                cluster = nearest(rows, centroids)
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                sums[found] += np.add.reduceat(rows[order], first)
                members += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_pydict(
            {"cluster": used, "members": members[used], "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    size = centroids.shape[1]
    totals = points.select("point").mapInArrow(tally, "cluster long, members long, sums array<long>").groupBy("cluster").agg(
        F.sum("members"), *[F.sum(F.get("sums", F.lit(d))) for d in range(size)])
    return {row[0]: (row[1], list(row[2:])) for row in totals.collect()}


def centroid_clusters(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    size: int = 64, k: int = 40, rounds: int = 5, salt: str = "2",
) -> DataFrame:
    """One row per usable vector: its id, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    The centroids start as the ``k`` vectors of smallest SHA-256 of ``<salt>:<id>`` (all, when there are fewer; a
    null id hashes as empty; equal ids are ordered by their components). Each round replaces every centroid that has
    vectors by their mean, rounded down. Repeated rows count each time. A table without usable vectors gives no rows.
    """
    spark = vectors.sparkSession
    points = stored(integer_points(vectors, id_column, vector_column, size), "integer_points")
    salted = F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    starts = points.orderBy(F.sha2(salted, 256), "point").limit(k).collect()
    centroids = np.array([r["point"] for r in starts], np.int64).reshape(-1, size)
    for _ in range(rounds):
        for cluster, (members, sums) in _cluster_sums(points, centroids).items():
            centroids[cluster] = [total // members for total in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch)
                cluster = nearest(rows, centroids)
                gap = rows - centroids[cluster]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(cluster, pa.int32()), pa.array((gap * gap).sum(axis=1))], ["id", "cluster", "distance"])

    kind = points.schema["id"].dataType.simpleString()
    assigned = stored(points.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "assigned_points")
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    clusters = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(  # k rows at most
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
