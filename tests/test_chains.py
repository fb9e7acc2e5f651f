"""Pagination chains against a plain walk, including cycles and missing pages."""

from __future__ import annotations

import pyarrow.parquet as pq

from pagewright import jobs
from pagewright.operators.chains import pagination_chain
from pagewright.operators.extract import LISTING_MARKER, listing_parts
from pagewright.workspace import run_dir


def walk(start, nxt):
    seen, order, url = set(), [], start
    while url is not None and url in nxt and url not in seen:
        seen.add(url)
        order.append(url)
        url = nxt[url]
    return order


def test_cycle_and_missing_pages(spark):
    # A chain 1..5 whose last page links back to 2, a chain broken by an unstored page, and a lone page.
    edges = [("p1", 1, "p2"), ("p2", 2, "p3"), ("p3", 3, "p4"), ("p4", 4, "p5"), ("p5", 5, "p2"),
             ("q1", 6, "q2"), ("q2", 7, "missing"), ("r1", 8, None)]
    parts = spark.createDataFrame(edges, "url string, page_id long, next_url string")
    seeds = spark.createDataFrame([(1, "p1"), (2, "q1"), (3, "r1"), (4, "nowhere"), (5, "p3")], "seed_id long, url string")
    got = sorted(tuple(r) for r in pagination_chain(seeds, parts, run_dir(spark, "test_chain")).collect())
    nxt = {u: n for u, _, n in edges}
    ids = {u: i for u, i, _ in edges}
    expected = sorted((s, pos + 1, u, ids[u]) for s, start in [(1, "p1"), (2, "q1"), (3, "r1"), (4, "nowhere"), (5, "p3")]
                      for pos, u in enumerate(walk(start, nxt)))
    assert got == expected


def test_chain_job_matches_walk(spark, data_root):
    for tables in ("sf0.01", "odd"):
        folder = f"{data_root}/{tables}"
        pages = pq.read_table(f"{folder}/listing_pages.parquet").to_pylist()
        current = {}
        for p in pages:
            if p["html"] is None:
                continue
            best = current.get(p["url"])
            if best is None or (p["fetched_at"], p["page_id"]) > (best["fetched_at"], best["page_id"]):
                current[p["url"]] = p
        nxt, ids = {}, {}
        for url, p in current.items():
            doc = p["html"]
            at = doc.find(LISTING_MARKER)
            nxt[url] = listing_parts(doc[at:] if at >= 0 else doc)[0]
            ids[url] = p["page_id"]
        seeds = pq.read_table(f"{folder}/search_seeds.parquet").to_pylist()
        expected = sorted((s["seed_id"], i + 1, u, ids[u]) for s in seeds for i, u in enumerate(walk(s["url"], nxt)))
        got = sorted(tuple(r) for r in jobs.pagination_chain(spark, folder).collect())
        assert got == expected, tables
