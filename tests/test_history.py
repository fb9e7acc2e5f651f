"""The price-history merge on the hand-made cases of every rule (new, repriced, ties, nulls, case)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pagewright.operators.history import latest_offer_version, merge_delta, with_surrogate_ids
from pagewright.schemas import OFFER_COLUMNS, offer_schema
from pagewright.workspace import run_dir

T1, T2, T3 = (dt.datetime(2024, 1, d, 6, 0, 0) for d in (1, 2, 3))


def offer(link, price, when, id_=None):
    values = {c: None for c in OFFER_COLUMNS}
    values.update(link=link, price=None if price is None else Decimal(price), upload_date=when)
    row = [values[c] for c in OFFER_COLUMNS]
    return row if id_ is None else [id_, *row]


def frames(spark):
    # Offer links and prices made up for the test.
    history = [
        offer("a", 100, T1, 1009), offer("a", 110, T2, 1010),
        offer("b", 200, T1, 1011),
        offer("c", 300, T1, 1012),
        offer("d", None, T1, 1013),
        offer("e", 500, T2, 1014), offer("e", 510, T2, 1015),
        offer("f", 600, None, 1016),
    ]
    staged = [
        offer("a", 100, T3), offer("B", 200, T3), offer("c", 0, T3), offer("d", 400, T3),
        offer("e", 500, T3), offer("f", 650, T3), offer("g", 700, T3), offer("g", 700, T3),
        offer("h", 800, T3), offer("h", 810, T3),
    ]
    return (spark.createDataFrame(history, offer_schema(with_id=True)),
            spark.createDataFrame(staged, offer_schema()))


def test_latest_version_keeps_ties(spark):
    history, _ = frames(spark)
    got = sorted(r["id"] for r in latest_offer_version(history).collect())
    assert got == [1010, 1011, 1012, 1013, 1014, 1015]


def test_merge_delta_cases(spark):
    history, staged = frames(spark)
    got = sorted((r["link"], int(r["price"])) for r in merge_delta(history, staged).collect())
    assert got == [("a", 100), ("c", 0), ("e", 500), ("g", 700), ("h", 800), ("h", 810)]


def test_surrogate_ids_dense_and_unique(spark):
    rows = spark.range(0, 1000, numPartitions=7).withColumn("x", F.col("id") * 2).drop("id")
    path = f"{run_dir(spark, 'test_ids')}/rows"
    rows.write.parquet(path)
    got = [r["id"] for r in with_surrogate_ids(spark.read.parquet(path), 1008).collect()]
    assert sorted(got) == list(range(1009, 2009))
