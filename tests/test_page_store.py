"""The crawl work list and the rebuilt history on hand-made rows."""

from __future__ import annotations

from datetime import datetime

from pagewright import jobs
from pagewright.plans.page_store import price_steps, without_stored_page


def test_only_urls_without_content_are_missing(spark):
    at = [datetime(2024, 1, day) for day in range(1, 5)]
    pages = spark.createDataFrame(
        [(1, "good", at[0], "<p>"), (2, "good", at[1], None), (3, "failed", at[2], None), (4, "failed", at[1], None)],
        "page_id long, url string, fetched_at timestamp_ntz, html string")
    needed = spark.createDataFrame([("good",), ("failed",), ("failed",), ("never",), (None,)], "url string")
    rows = {tuple(r) for r in without_stored_page("offer", needed, pages).collect()}
    assert rows == {("offer", "failed", 2, at[2]), ("offer", "never", 0, None)}


def test_price_steps_keep_first_sightings_and_changes(spark):
    def at(day, hour=0):
        return datetime(2024, 3, day, hour)

    sightings = [
        (1, "https://example.net/A", at(1), 10), (2, "https://example.net/a ", at(1, 5), 10),
        (3, "https://example.net/a", at(1, 5), 0), (4, "https://example.net/a", at(2), 0),
        (5, "https://example.net/a", at(9), 10), (6, "https://example.net/a", at(9), 10),
        (7, "https://example.net/b", at(4), None), (8, "https://example.net/b", at(5), None),
        (9, "https://example.net/b", at(6), 3),
    ]
    rows = spark.createDataFrame(sightings, "page_id long, link string, fetched_at timestamp_ntz, price int")
    assert {r["page_id"] for r in price_steps(rows).collect()} == {1, 3, 5, 7, 9}


def test_rebuilt_history_starts_with_each_offers_first_record(spark, odd):
    history = jobs.history_backfill(spark, odd)
    rows = history.collect()
    assert rows and len({r["page_id"] for r in rows}) == len(rows)
    assert all(r["upload_date"].microsecond == 0 for r in rows)
    current = jobs.offer_record(spark, odd)
    links = {r["link"].rstrip().lower() for r in current.select("link").collect()}
    assert links <= {r["link"].rstrip().lower() for r in rows}


def test_missing_pages_have_no_current_page(spark, odd):
    missing = jobs.missing_pages(spark, odd)
    stored = jobs.page_snapshot_scan(spark, odd)
    assert missing.count() == missing.select("kind", "url").distinct().count() > 0
    assert missing.join(stored, "url", "left_semi").isEmpty()
