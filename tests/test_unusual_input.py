"""Input that is rare but legal: broken markup, large numbers, odd letters, empty tables, repeated work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pagewright.functions.text import link_key
from pagewright.operators.extract import quote_table
from pagewright.operators.htmltree import parse, tag_is
from pagewright.operators.quotes import typed_quotes
from pagewright.operators.reports import history_quality_report
from pagewright.plans.offer_ingest import default_batch_ts
from pagewright.plans.price_model import unpriced_offers
from pagewright.sources.tables import read_table


def test_thousands_of_unclosed_tags_have_text():
    page = parse("<div>" + "<p>a" * 5000 + "</div>")
    assert page.find(tag_is("p")).text() == "a" * 5000


def test_table_cells_of_unusual_markup():
    table = '<table class="qTableFull"><tr>{}</tr></table>'
    assert quote_table(table.format('<td title="a</table>b">x</td><td>y</td>')) == [["x", "y"]]
    assert quote_table(table.format("<td>1</th><td>2</td>")) == [["12", "2"]]
    assert quote_table(table.format("<td>1</td><td>2</td>") + "<p>rest") == [["1", "2"]]


def test_a_volume_too_large_to_store_is_null(spark):
    rows = spark.createDataFrame([(["", "1", "1", "1", "1", "9" * 20, "1"], None)], "cells array<string>, reason string")
    quotes = typed_quotes(rows.withColumn("date", F.lit(dt.date(2024, 1, 2))), keep=())
    assert quotes.first().volume is None


def test_links_with_combining_and_rare_accents_are_one_offer(spark):
    links = spark.createDataFrame([("/Tiế-e",), ("/tié-ê",), ("/tie-e ",)], "link string")
    assert {r[0] for r in links.select(link_key(F.col("link"))).collect()} == {"/tie-e"}


def test_counts_of_an_empty_history_are_zero(spark, sf001):
    report = history_quality_report(read_table(spark, sf001, "offer_history").limit(0)).first()
    assert set(report) == {0}


def test_batch_time_does_not_follow_the_session_zone(spark):
    at = dt.datetime(2024, 3, 10, 2, 30, 5, 7000)
    pages = spark.createDataFrame([(at,)], "fetched_at timestamp_ntz")
    history = spark.createDataFrame([(at.replace(microsecond=0),)], "upload_date timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert spark.range(1).select(default_batch_ts(pages)).first()[0] == at.replace(microsecond=0)
        assert spark.range(1).select(default_batch_ts(pages, history)).first()[0] == at.replace(second=6, microsecond=0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unpriced_offers_without_a_surface_are_estimated(spark, sf001):
    batches = read_table(spark, sf001, "offer_batches").withColumns({"price": F.lit(0).cast("decimal(10,2)"), "surface": F.lit(None).cast("decimal(5,2)")})
    history = read_table(spark, sf001, "offer_history").limit(0)
    assert unpriced_offers(history, batches).count() == batches.count()
