"""Jobs over pages and history on small tables made up for the test, with the rows each rule asks for."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from pagewright import jobs
from pagewright.functions.text import link_key
from pagewright.schemas import OFFER_COLUMNS, offer_schema
from pagewright.workspace import run_dir
from pyspark.sql import functions as F

PAGE = "page_id long, url string, fetched_at timestamp_ntz, html string"
LISTING = "https://offers.example.net/search?page="
HEAD = ["Start", "Mieszkania", "mazowieckie", "Warszawa"]


def day(n, **kw):
    return dt.datetime(2024, 6, n, **kw)


def offer_page(items=("Powierzchnia: 50,5 m²", "Liczba pokoi: 2"), crumbs=(*HEAD, "Mokotów", "Stegny", "ul. Długa"), title="Dwa pokoje", labels=("450 000 zł",)):
    """An invented offer page; None leaves a part out."""
    html = "<header class='css-jcl595'>" + "".join(f"<div class='css-1vr19r7'>{x}</div>" for x in labels) + "</header>"
    if crumbs is not None:
        html += "<ul class='breadcrumb css-1ry41wf'>" + "".join(f"<li><a href='/x'>{c}</a></li>" for c in crumbs) + f"<li><span>{title}</span></li></ul>"
    if items is not None:
        html += "<section class='big section-overview'><ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul></section>"
    return html


def listing_page(links, following=None, marker=True):
    blocks = "".join(f"<div class='offer-item-details'><a href='{x}'>offer</a></div>" for x in links)
    pager = f"<li class='pager-next'><a href='{following}'>next</a></li>" if following else ""
    return "<p>promoted</p>" + ("<div class=\"listing-title\">" if marker else "") + blocks + pager


def quote_page(*rows):
    cells = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"menu<table class=\"qTableFull\"><tr><th>Data</th></tr>{cells}</table>"


QUOTE = ["1 020.50", "1 030", "1 000", "1 010", "5 000", "5 000 000"]
QUOTES_URL = "https://quotes.example.net/notowania-historyczne/"

TABLES = {
    "quote_pages": (PAGE, [
        (1, QUOTES_URL + "AAA", day(1), quote_page(["3.6.2024", *QUOTE], ["31.02.2024", *QUOTE], ["4.6.2024", *QUOTE, "x"], ["short"])),
        (2, QUOTES_URL + "AAA", day(2), quote_page(["03.06.2024", *QUOTE[:-1], "6 000 000"], ["5.6.2024", *QUOTE], [" 6.6.2024", *QUOTE], ["7.6.2024", *QUOTE, "8th"])),
        (3, QUOTES_URL + "BBB", day(1), "no table here"),
        (4, QUOTES_URL + "AAA", day(3), None),
    ]),
    "listing_pages": (PAGE, [
        (11, LISTING + "1", day(1), listing_page(["o1", "o2", "o1"], LISTING + "2")),
        (12, LISTING + "2", day(1), listing_page(["o3", "gone", "o4"], LISTING + "1", marker=False)),  # back to page 1
        (13, LISTING + "3", day(1), listing_page(["o9"], LISTING + "never-stored")),
    ]),
    "search_seeds": ("seed_id long, url string", [(1, LISTING + "1"), (2, LISTING + "3"), (3, LISTING + "4")]),
    "offer_pages": (PAGE, [
        (21, "o1", day(1), offer_page()),
        (22, "o1", day(2, hour=5, microsecond=7), offer_page(
            ["Powierzchnia: 50,5 m²", "Liczba pokoi: 3 pokoje", "Piętro: parter", "Rynek:  wtórny ", "Rynek: pierwotny:x", "Winda: tak", "bez dwukropka",
             "Obsługa zdalna: tak", "Dostępne od: 2024-7-1", "Czynsz: 1 200,50 zł", "Rok budowy: 1999 r."], labels=("1 zł", "500 000,50 zł", "Zapytaj"))),
        (23, "o2", day(1), offer_page(items=None)),
        (24, "o3", day(1), offer_page(crumbs=HEAD)),
        (25, "o4", day(1), offer_page(title="t" * 101, items=["Powierzchnia: 5 000 m²", "Rynek: pierwotny"])),
        (26, "o5", day(1), offer_page(items=["bez dwukropka"])),
        (27, "o6", day(1), offer_page(crumbs=None)),
        (28, "o7", day(1), None),
        (29, "o8", day(1), offer_page(crumbs=(*HEAD, "Wola"), labels=())),
    ]),
    "known_boroughs": ("district string, borough string", [("Mokotów", "Stegny")]),
}


@pytest.fixture(scope="module")
def stored(spark):
    root = run_dir(spark, "page_jobs")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([], offer_schema(with_id=True)).write.parquet(f"{root}/offer_history.parquet")
    return root


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_marker_slice(spark, stored):
    got = {(r.kind, r.page_id): r.sliced for r in jobs.marker_slice_job(spark, stored).collect()}
    assert sorted(got) == [("listing", 11), ("listing", 12), ("listing", 13), ("quote", 2)]
    assert got["quote", 2].startswith('<table class="qTableFull"><tr><th>') and got["listing", 11].startswith('<div class="listing-title">')
    assert got["listing", 12].startswith("<p>promoted")


def test_offer_attributes(spark, stored):
    got = {r.page_id: r.attrs for r in jobs.offer_attributes(spark, stored).collect()}
    assert got[22]["Rynek"] == " pierwotny" and got[22]["Liczba pokoi"] == " 3 pokoje" and len(got[22]) == 9
    assert got[23] is None and got[26] == {} and 21 not in got and 28 not in got


def test_attributes_to_columns(spark, stored):
    got = {r.page_id: r for r in jobs.attributes_to_columns(spark, stored).collect()}
    assert (got[22].market, got[22].floor_num, got[22].available_from, got[22].windows) == ("pierwotny", "parter", "2024-7-1", None)
    assert got[22].extra == {"Winda": " tak"} and got[26].extra == {} and 23 not in got


def test_rejects_are_written_beside_the_accepted(spark, stored):
    out = f"{run_dir(spark, 'rejects')}/offers"
    expected = [(23, "o2", "no_overview"), (24, "o3", "short_breadcrumb"), (26, "o5", "no_attributes"), (27, "o6", "no_breadcrumb")]
    assert rows(jobs.reject_bad_offers(spark, stored, out), "page_id", "url", "reason") == expected
    written = spark.read.parquet(out)
    assert rows(written.where("rejected = 'true'"), "page_id") == [(23,), (24,), (26,), (27,)]
    assert rows(written.where("rejected = 'false' and size(tokens) >= 6"), "page_id") == [(22,), (25,), (29,)]


def test_conform_offer_schema(spark, stored):
    got = rows(jobs.conform_offer_schema(spark, stored), "page_id", "column_name", "reason")
    assert got == [(25, "offer_title", "too_long"), (25, "surface", "out_of_range")]


FIRST = dict(surface=D("50.50"), num_rooms=3, market="pierwotny", year_built=1999, floor_num=0, rent=D("1200.50"), available_from=dt.date(2024, 7, 1),
             link="o1", district="Mokotów", borough="Stegny", street="Długa", offer_title="Dwa pokoje", price=D("500000.50"))


def test_offer_record(spark, stored):
    got = {r.page_id: r.asDict() for r in jobs.offer_record(spark, stored).collect()}
    assert sorted(got) == [22, 29]
    assert got[22] == dict.fromkeys(OFFER_COLUMNS) | FIRST | dict(page_id=22, upload_date=day(2, hour=5))
    assert (got[29]["price"], got[29]["borough"], got[29]["street"], got[29]["district"]) == (0, "", "", "Wola")


def test_offer_count_and_lookup(spark, stored):
    assert rows(jobs.offer_count(spark, stored), "seed_id", "offer_count") == [(1, 6), (2, 1), (3, 0)]
    got = rows(jobs.offer_page_lookup(spark, stored), "seed_id", "chain_position", "link_position", "link", "page_id")
    assert got == [(1, 1, 0, "o1", 22), (1, 1, 1, "o2", 23), (1, 1, 2, "o1", 22), (1, 2, 0, "o3", 24), (1, 2, 2, "o4", 25)]


def test_offer_ingest(spark, stored):
    result, work = jobs._ingest(spark, stored, "test_ingest")
    expected = dict.fromkeys(OFFER_COLUMNS) | FIRST | dict(upload_date=day(2, hour=5))
    assert [r.asDict() for r in result.batch.collect()] == [expected, expected]  # listed twice
    assert [r.asDict() for r in spark.read.parquet(f"{work}/staging").collect()] == [expected, expected]
    assert rows(result.rejects, "page_id", "reason") == [(23, "no_overview"), (24, "short_breadcrumb"), (25, "too_long:offer_title")]


def test_offer_ingest_and_merge(spark, stored):
    merged = jobs.offer_ingest_and_merge(spark, stored).collect()
    assert [(r.id, r.link, r.price) for r in merged] == [(1009, "o1", D("500000.50"))]


def test_quote_rejects(spark, stored):
    got = rows(jobs.quote_rejects(spark, stored), "page_id", "row_pos", "reason")
    assert got == [(2, 3, "bad_date"), (2, 4, "width")]


def test_quote_snapshot_conflicts(spark, stored):
    assert rows(jobs.quote_snapshot_conflicts(spark, stored), "ticker", "date", "versions", "pages") == [("AAA", dt.date(2024, 6, 3), 2, 2)]


def test_approximate_reports_stay_within_their_error(spark, sf001):
    history = spark.read.parquet(f"{sf001}/offer_history.parquet")
    exact = {r[0]: r[1] for r in history.where("district is not null").groupBy("district").agg(F.count_distinct(link_key(F.col("link")))).collect()}
    got = {r.district: r.approx_offers for r in jobs.approx_distinct_offers_by_district(spark, sf001).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.02 * n for k, n in exact.items())

    latest = jobs.latest_offer_version(spark, sf001).where("price > 0 and surface > 0 and district is not null")
    values = {r[0]: sorted(r[1]) for r in latest.groupBy("district").agg(F.collect_list(F.expr("double(price) / double(surface)"))).collect()}
    for r in jobs.approx_price_per_m2_quantiles(spark, sf001).collect():
        found = values.pop(r.district)
        assert r.n == len(found)
        for share, q in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            below, upto = sum(v < q * (1 - 1e-9) for v in found), sum(v <= q * (1 + 1e-9) for v in found)
            assert below - 1 <= share * r.n + 0.01 * r.n and upto + 1 >= share * r.n - 0.01 * r.n
    assert not values

    links = Counter(r.link for r in jobs.offer_links(spark, sf001).collect())
    total, top = sum(links.values()), jobs.approx_top_listed_offers(spark, sf001).collect()
    assert len(top) == 20 and all(abs(r.approx_count - links[r.link]) <= 0.001 * total for r in top)
    least = sorted(links.values())[-20]
    assert {x for x, n in links.items() if n > least + 0.002 * total} <= {r.link for r in top}


def test_history_append_keeps_rows_and_adds_the_delta_once(spark, sf001):
    before = Counter(map(tuple, spark.read.parquet(f"{sf001}/offer_history.parquet").collect()))
    after = Counter(map(tuple, jobs.history_append(spark, sf001).collect()))
    added = after - before
    assert not before - after and len(added) == jobs.price_history_merge(spark, sf001).count() and set(added.values()) == {1}
