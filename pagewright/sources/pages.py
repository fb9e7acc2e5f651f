"""The current-page scan and content slicing over stored page tables.

A page table holds every fetch a crawler stored: ``(page_id, url, fetched_at,
html)``, with a null html for a failed fetch and repeated fetches of one url.
Jobs read the *current* page of each url: its latest successful fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Stored bytes of pages that one parsing task takes.
TASK_BYTES = 32 << 20


def current_page_ids(pages: DataFrame) -> DataFrame:
    """``url, page_id`` of each url's latest fetch with non-null html; ties on fetched_at go to the larger page_id.

    The aggregate reads ``(url, fetched_at, page_id)`` only and combines map-side, so a url
    fetched millions of times never lands in one task. ``pages`` may be a page index, which has no html.
    """
    ok = pages.where(F.col("html").isNotNull()) if "html" in pages.columns else pages
    return ok.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("w")).select("url", F.col("w.page_id").alias("page_id"))


def current_pages(pages: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The rows of each url's current page, picked by their unique page_id.

    With an ``index`` of the pages (see :mod:`pagewright.sources.page_index`) the html is read once, not twice.
    """
    winners = current_page_ids(pages if index is None else index).select("page_id")
    return pages.where(F.col("html").isNotNull()).join(winners, "page_id", "left_semi")


def dealt_pages(pages: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``pages`` dealt by page_id to tasks of about ``TASK_BYTES``, so that parsing, which is slow, runs in parallel.

    The size is that of the stored table ``stored`` (default: ``pages`` itself). There are never fewer tasks than
    shuffle partitions, so a join on page_id moves the html no second time.
    """
    plan = (pages if stored is None else stored)._jdf.queryExecution().optimizedPlan()
    tasks = int(plan.stats().sizeInBytes()) // TASK_BYTES
    return pages.repartition(max(tasks, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "page_id")


def pages_to_parse(pages: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The rows of ``wanted`` (page_id and what else is known of a page) with their ``html``, ready to be parsed.

    By default the current pages are wanted. Which pages are wanted is settled first; the html moves once.
    """
    html = dealt_pages(pages.where(F.col("html").isNotNull()).select("page_id", "html"), stored=pages)
    return html.join(current_page_ids(pages) if wanted is None else wanted, "page_id")


def marker_slice(pages: DataFrame, marker: str, keep_unmarked: bool, html_col: str = "html") -> DataFrame:
    """Add ``sliced``: the html from the first exact occurrence of ``marker`` to the end.

    Pages without the marker are dropped, or kept whole when ``keep_unmarked``.
    """
    at = F.instr(F.col(html_col), marker)
    sliced = F.when(at > 0, F.substr(F.col(html_col), at))
    if keep_unmarked:
        return pages.withColumn("sliced", F.coalesce(sliced, F.col(html_col)))
    return pages.where(at > 0).withColumn("sliced", sliced)
