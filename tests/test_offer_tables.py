"""The lasting offer tables: column rules, rejects, and a second process that finds them."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pagewright import jobs
from pagewright.schemas import HISTORY_COLUMNS, TEXT_LIMITS, offer_schema
from pagewright.sources.offer_tables import DATABASE, OfferTables, open_tables, recreate_tables
from pagewright.workspace import run_dir

DAY = dt.datetime(2024, 5, 1, 6)


def rows(spark, offers, with_id=True):
    """Offers made up for the test: (id, link, title, price), the other columns null."""
    schema = offer_schema(with_id=with_id)
    data = []
    for id_, link, title, price in offers:
        known = {"id": id_, "link": link, "offer_title": title, "price": price and Decimal(price), "upload_date": DAY}
        data.append([known.get(c) for c in schema.fieldNames()])
    path = f"{run_dir(spark, 'offer_rows')}/rows"
    spark.createDataFrame(data, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


@pytest.fixture
def tables(spark):
    history = rows(spark, [(1009, "a", "x" * 100, 5), (1010, None, "no link", 5), (1011, "b", "y" * 101, 5), (None, "c", "no id", 5)])
    staged = rows(spark, [(0, "a", None, 7), (0, "d" * 201, None, 7), (0, "e", None, None)], with_id=False)
    return recreate_tables(spark, history, staged, f"{run_dir(spark, 'offer_tables')}/store")


def test_rows_that_break_a_rule_are_set_aside(tables):
    assert [(r.id, r.link) for r in tables.table("offers").collect()] == [(1009, "a")]
    staged = sorted((r.link, r.price) for r in tables.table("offers_tmp").collect())
    assert staged == [("a", Decimal(7)), ("e", None)]  # an explicit null stays null
    assert min(r.id for r in tables.table("offers_tmp").collect()) > 1011
    rejects = sorted((r.table_name, r.reason) for r in tables.rejects().collect())
    assert rejects == [("offers", "missing:id"), ("offers", "missing:link"), ("offers", "too_long:offer_title"), ("offers_tmp", "too_long:link")]


def test_omitted_price_is_zero_and_the_catalog_refuses_long_texts(spark, tables):
    tables.load("offers", rows(spark, [(2000, "new", None, 9)]).drop("price"))
    assert [r.price for r in tables.table("offers").where("id = 2000").collect()] == [Decimal(0)]
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"insert into {DATABASE}.offers (id, link) values (1, repeat('x', 201))")


def test_a_stopped_set_up_leaves_the_earlier_tables(spark, tables, monkeypatch):
    root = tables.path.rsplit("/", 1)[0]
    monkeypatch.setattr(OfferTables, "load", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        recreate_tables(spark, rows(spark, []), rows(spark, [], with_id=False), root)
    assert open_tables(spark, root).path == tables.path
    assert open_tables(spark, root).table("offers").count() == 1


def test_a_second_process_finds_the_tables(spark, tables):
    root = tables.path.rsplit("/", 1)[0]
    script = (
        "import sys; from pyspark.sql import SparkSession; from pagewright.sources.offer_tables import open_tables\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        f".config('spark.sql.warehouse.dir', {run_dir(spark, 'warehouse')!r}).getOrCreate()\n"
        f"t = open_tables(spark, {root!r})\n"
        "print('found', t.table('offers').count(), t.table('offers_tmp').count())")
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300, env=dict(os.environ, PYTHONPATH=":".join(sys.path)))
    assert "found 1 2" in done.stdout, done.stderr[-2000:]


def test_column_report_of_stored_offers(spark, odd):
    root = f"{run_dir(spark, 'offer_tables')}/store"
    report = jobs.offer_tables(spark, odd, root)
    first = sorted(map(tuple, report.collect()))
    assert first == sorted(map(tuple, jobs.offer_tables(spark, odd, root).collect()))
    history = spark.read.parquet(f"{odd}/offer_history.parquet")
    fits = F.lit(True)
    for c, n in TEXT_LIMITS.items():
        fits &= F.coalesce(F.length(c) <= n, F.lit(True))
    filled = history.where(fits).agg(*[F.count(c).alias(c) for c in HISTORY_COLUMNS]).first().asDict()
    offers = {r.column_name: r for r in report.where("table_name = 'offers'").collect()}
    assert {c: r.filled for c, r in offers.items()} == filled
    assert [c for c, r in offers.items() if r.required] == ["id", "link"]
    assert (offers["price"].default_value, offers["link"].default_value) == (Decimal(0), None)
    assert (offers["link"].max_length, offers["link"].column_type, offers["surface"].column_type) == (200, "string", "decimal(5,2)")
    assert [offers[c].position for c in HISTORY_COLUMNS] == list(range(1, 23))
