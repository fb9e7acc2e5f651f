"""Text quality learned from labelled documents: boosted trees over statistics of the text.

Spark trains the trees on histograms of the statistics. The trained trees are laid out as flat arrays of
split, threshold and children, so that a batch of documents walks all trees at once, one level per step,
in the same task that measures the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.llm.common import hashed_sample, stored
from pagewright.workspace import run_dir

#: About so many labelled documents at most, chosen by a hash of their id, train the model.
MAX_LABELLED = 50_000

#: Boosting: number and depth of the trees, histogram bins of a statistic, and weight of each further tree.
TREES, DEPTH, BINS, STEP = 20, 4, 64, 0.2

#: Groups of characters whose share of the text is measured.
CHARACTERS = {
    "upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "digit": b"0123456789", "newline": b"\n",
    "blank": b" \t\v\f\r", "symbol": b"#*$%&|<>", "sentence": b".,;:", "exclaim": b"!?", "beyond_ascii": bytes(range(128, 256)),
}

#: One row of 0 and 1 per group, one column per byte.
_MEMBERS = np.array([[b in group for b in range(256)] for group in CHARACTERS.values()], np.int64)


def statistics(text: str) -> list[float]:
    """The statistics of a whole text: length, shares of characters, words, and repetition of words and lines."""
    data = text.encode("utf-8")
    size = max(len(data), 1)
    shares = _MEMBERS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / size
    words, lines = data.split(), data.split(b"\n")
    n = max(len(words), 1)
    return [
        np.log1p(len(data)), *shares, np.log1p(len(words)), sum(map(len, words)) / n, max(map(len, words), default=0) / size,
        len(set(words)) / n, len(set(zip(words, words[1:]))) / n, len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class Forest:
    """Trees as flat arrays, one entry per node. A leaf is its own child; ``value`` holds its weighted prediction."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    constant: float | None = None

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for every row of statistics."""
        if self.constant is not None:
            return np.full(len(rows), self.constant)
        node = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        at = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            node = np.where(rows[at, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * self.value[node].sum(axis=1)))


def flatten(nodes: DataFrame, weights: list[float]) -> Forest:
    """The arrays of a trained model, from the node table that Spark saves with it (a few hundred rows)."""
    rows = nodes.select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    place = {(r["treeID"], r["id"]): i for i, r in enumerate(rows)}
    inner = [r["leftChild"] >= 0 for r in rows]

    def column(kind, value, leaf) -> np.ndarray:
        return np.array([value(r) if split else leaf(r, i) for i, (r, split) in enumerate(zip(rows, inner))], kind)

    return Forest(
        roots=np.array([place[tree, 0] for tree in range(len(weights))]),
        feature=column(np.int64, lambda r: r["split"]["featureIndex"], lambda r, i: 0),
        threshold=column(np.float64, lambda r: r["split"]["leftCategoriesOrThreshold"][0], lambda r, i: 0.0),
        left=column(np.int64, lambda r: place[r["treeID"], r["leftChild"]], lambda r, i: i),
        right=column(np.int64, lambda r: place[r["treeID"], r["rightChild"]], lambda r, i: i),
        value=column(np.float64, lambda r: 0.0, lambda r, i: r["prediction"] * weights[r["treeID"]]),
    )


def measured(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``label`` and ``features`` of the labelled documents, about ``MAX_LABELLED`` at most.

    A document labelled both ways counts as poor.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t or "") for t in texts], dtype=object)

    return docs.select("doc_id", "text").join(F.broadcast(hashed_sample(known, MAX_LABELLED)), "doc_id").select("label", array_to_vector(measure("text")).alias("features"))


def train(docs: DataFrame, labels: DataFrame) -> Forest:
    """Learn quality from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Without labelled documents every text scores one half; with labels of one kind only, that kind.
    """
    spark = docs.sparkSession
    rows = stored(measured(docs, labels), "labelled_statistics")
    poor, good = rows.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    if not poor or not good:
        return Forest(*[np.zeros(0, np.int64)] * 6, constant=good / (poor + good) if poor + good else 0.5)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=STEP, seed=1).fit(rows)
    path = f"{run_dir(spark, 'quality_model')}/model"
    model.save(path)
    return flatten(spark.read.parquet(f"{path}/data"), list(model.treeWeights))


def score_texts(docs: DataFrame, forest: Forest) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1, higher is better) in place of any column of that name.

    Whole texts are measured. Null counts as empty; empty texts are scored like any other.
    """

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(forest.probability(np.array([statistics(t or "") for t in texts]).reshape(len(texts), -1)), dtype=float)

    return docs.withColumn("quality", quality("text"))
