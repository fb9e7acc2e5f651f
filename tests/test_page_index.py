"""The lasting page index finds current pages without their html and reads only new files."""

from __future__ import annotations

import datetime as dt

from pagewright import jobs
from pagewright.sources.page_index import PageIndex
from pagewright.sources.pages import current_page_ids, current_pages
from pagewright.workspace import run_dir

SCHEMA = "page_id long, url string, fetched_at timestamp_ntz, html string"


def test_index_follows_new_files(spark):
    root = run_dir(spark, "test_index")
    times = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    # Pages made up for the test: a failed fetch, a tie and a url of other case.
    loads = [[(1, "u", times[0], "old"), (2, "u", times[3], None), (3, "v", times[1], "x")],
             [(4, "u", times[2], "tie"), (5, "u", times[2], "new"), (6, "U", times[0], "other"), (7, "w", times[0], None)]]
    index, expected = PageIndex(spark, f"{root}/index"), ([1, 3], [3, 5, 6])
    for load, ids in zip(loads, expected):
        spark.createDataFrame(load, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/pages")
        pages = spark.read.parquet(f"{root}/pages")
        assert index.refresh(pages) == 1 and index.refresh(pages) == 0
        assert sorted(r.page_id for r in current_pages(pages, index.entries()).collect()) == ids
        assert sorted(r.page_id for r in current_pages(pages).collect()) == ids
    assert "html" not in current_page_ids(index.entries())._jdf.queryExecution().toString()


def test_snapshot_scan_with_an_index(spark, odd):
    root = f"{run_dir(spark, 'test_index')}/index"
    plain = sorted(r.page_id for r in jobs.page_snapshot_scan(spark, odd).collect())
    for _ in range(2):
        assert sorted(r.page_id for r in jobs.page_snapshot_scan(spark, odd, index_root=root).collect()) == plain
