"""Centroid clusters, source divergence and the quality model over small made-up inputs."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import duckdb
import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from pagewright.llm import centroids, quality_model, source_divergence
from pagewright.llm.queries import SOURCE_DIVERGENCE_SQL


def lloyd(rows, k, rounds):
    """Clusters by comparing every vector with every centroid."""
    middle = [p for _, p in sorted((hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest(), p) for i, p in rows)[:k]]

    def best(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, m)), c) for c, m in enumerate(middle))

    for _ in range(rounds):
        members = {}
        for _, p in rows:
            members.setdefault(best(p)[1], []).append(p)
        for c, found in members.items():
            middle[c] = [sum(x) // len(found) for x in zip(*found)]
    return Counter((i, best(p)[1], best(p)[0], hashlib.sha256(",".join(map(str, middle[best(p)[1]])).encode()).hexdigest()) for i, p in rows)


def test_clusters_match_comparing_all_centroids(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.251, 1.0]) for _ in range(3)]) for i in range(150)]  # coarse values: many ties
    vectors += [vectors[0], vectors[0], (None, [0.1, 0.1, 0.1]), (7, [9.0, 9.0, 9.0])]
    unusable = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [math.nan, 0.0, 0.0]),
                (905, [-math.inf, 0.0, 0.0]), (906, [1e30, 0.0, 0.0])]
    table = spark.createDataFrame([(*v, 1, "x") for v in vectors + unusable], "vec_id long, embedding array<double>, cluster int, point string")
    got = centroids.centroid_clusters(table, size=3, k=6, rounds=4).collect()
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors]
    expected = lloyd(rows, 6, 4)
    assert Counter((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in got) == expected
    assert {r.inertia for r in got} == {sum(d * n for (_, _, d, _), n in expected.items())}
    for r in got:
        assert r.cluster_inertia == sum(x.distance for x in got if x.cluster == r.cluster)


def test_fewer_vectors_than_centroids_and_none(spark):
    one = spark.createDataFrame([(3, [0.5, -0.5])], "vec_id long, embedding array<float>")
    row = centroids.centroid_clusters(one, size=2).first()
    assert (row.vec_id, row.cluster, row.distance, row.inertia) == (3, 0, 0, 0)
    assert centroids.centroid_clusters(one, size=3).collect() == []


def by_sql(docs):
    con = duckdb.connect()
    con.execute("create table documents (doc_id bigint, text varchar, lang varchar, source varchar)")
    con.executemany("insert into documents values (?, ?, ?, ?)", docs)
    return Counter(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def test_source_divergence_matches_sql(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "COLUMNS", 12)  # several blocks
    monkeypatch.setattr(source_divergence, "COUNTS_HELD", 40)
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdeé" for b in "xyzÄ"]
    docs = [(i, " ".join(rng.choices(words, range(1, 25), k=rng.randint(0, 60))), rng.choice(["en", "de", None]), rng.choice(["p", "q", "ü", None]))
            for i in range(120)]
    docs += [docs[0], docs[0], (None, None, "en", "silent"), (5, "", "xx", "a"), (6, "rare", "xx", "b"), (7, "It's 3rd-rate, İ ſ", "en", "p")]
    docs += [(8, "long " * 30_000, "en", "q")]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, lang string, source string, n int, rank int")
    got = Counter(map(tuple, source_divergence.source_divergence(table).collect()))
    assert got == by_sql(docs)
    assert got[("xx", "a", "pair", "b", 0, 1)] == 1
    assert source_divergence.source_divergence(table.filter("false")).collect() == []


def test_source_divergence_of_stored_documents(spark, data_root):
    for folder in ("odd", "sf0.001"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
        rows = docs.select("doc_id", "text", "lang", "source").collect()
        assert Counter(map(tuple, source_divergence.source_divergence(docs).collect())) == by_sql([tuple(r) for r in rows])


def made_up_texts(rng, n):
    """Texts invented for the test: good ones vary their words, poor ones repeat them or are full of symbols."""
    out = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 80))]
        poor = i % 3 == 0
        if poor:
            words = words[:4] * 15 if i % 2 else [w + "###" for w in words]
        out.append((i, " ".join(words), int(not poor)))
    return out


def test_quality_model_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "TREES", 5)
    rows = made_up_texts(random.Random(4), 400)
    docs = spark.createDataFrame([(i, t, "clash", 0.5) for i, t, _ in rows] + [(1000, None, "", 0.1), (1001, "", "", 0.1), (1002, "x" * 2_000_000, "", 0.1)],
                                 "doc_id long, text string, quality string, features double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5] + [(None, 1), (3, None)], "doc_id long, quality int")
    forest = quality_model.train(docs, labels)
    scores = {r.doc_id: r.quality for r in quality_model.score_texts(docs, forest).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001] and len(scores) == 403
    held_out = [(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i % 5 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)


def test_flat_trees_predict_like_the_trained_model(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4)).round(1)
    rows = spark.createDataFrame([(float(a[0] * a[1] > a[2]), a.tolist()) for a in x], "label double, f array<double>").select(
        "label", array_to_vector("f").alias("features"))
    model = GBTClassifier(maxIter=6, maxDepth=quality_model.DEPTH, seed=2).fit(rows)
    model.save(str(tmp_path / "model"))
    forest = quality_model.flatten(spark.read.parquet(str(tmp_path / "model" / "data")), list(model.treeWeights))
    expected = [r.p for r in model.transform(rows).select(F.get(vector_to_array("probability"), F.lit(1)).alias("p")).collect()]
    assert np.allclose(forest.probability(x), expected)


def test_quality_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for known, score in ((labels, 1.0), (labels.filter("false"), 0.5)):
        assert [r.quality for r in quality_model.score_texts(docs, quality_model.train(docs, known)).collect()] == [score, score]
    assert quality_model.score_texts(docs.filter("false"), quality_model.train(docs, labels)).collect() == []
