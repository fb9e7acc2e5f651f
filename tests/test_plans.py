"""Plan shapes: no pair-producing joins, and Python only in the single parsing stage."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from pagewright.jobs import staged_batch
from pagewright.operators.history import merge_delta
from pagewright.operators.offers import offer_parts, offer_values
from pagewright.plans import offer_ingest
from pagewright.sources.pages import current_pages
from pagewright.sources.tables import read_table
from pagewright.workspace import run_dir

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_offer_values_plan(spark, sf001):
    parts = offer_parts(current_pages(read_table(spark, sf001, "offer_pages")))
    values = offer_values(parts, read_table(spark, sf001, "known_boroughs"), F.lit("2024-12-31 00:00:00"))
    text = plan_text(values)
    assert not any(j in text for j in PAIR_JOINS)
    assert text.count("MapInArrow") == 1


def test_merge_plan_has_no_python_or_pair_joins(spark, sf001):
    _, staged = staged_batch(read_table(spark, sf001, "offer_batches"))
    text = plan_text(merge_delta(read_table(spark, sf001, "offer_history"), staged))
    assert not any(j in text for j in PAIR_JOINS)
    assert "MapInArrow" not in text and "ArrowEvalPython" not in text


def html_exchanges(df) -> list[str]:
    """The exchanges of a plan whose rows carry html."""
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    steps = re.findall(r"^\(\d+\) (\w+)[^\n]*\n((?:[^\n]+\n)+)", text, re.M)
    return [body for name, body in steps if name == "Exchange" and "html#" in body.split("Arguments")[0]]


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_offer_ingest_moves_offer_html_once(spark, sf001, no_broadcasts, monkeypatch):
    plans = []
    real = offer_ingest.materialise
    monkeypatch.setattr(offer_ingest, "materialise", lambda s, df, path: plans.append(html_exchanges(df)) or real(s, df, path))
    t = {n: read_table(spark, sf001, n) for n in ("search_seeds", "listing_pages", "offer_pages", "known_boroughs")}
    offer_ingest.offer_ingest(spark, *t.values(), F.lit("2025-01-01 00:00:00"), run_dir(spark, "test_plans"))
    assert [len(p) for p in plans] == [1, 0, 1, 0]  # listing parts, lookup, offer parts, values
