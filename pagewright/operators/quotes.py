"""Quote tables: from stored quote pages to typed daily quote rows.

A quote page holds one full-history table, newest day first, with seven
cells per row: day.month.year, open, high, low, close, volume, turnover.
Numbers use spaces between digit groups and a dot as decimal mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.functions.dates import parse_day_month_year
from pagewright.functions.numbers import parse_spaced_number
from pagewright.operators.extract import QUOTE_TABLE_MARKER, extract_quote_tables
from pagewright.sources.pages import marker_slice

QUOTE_WIDTH = 7
PRICE_TYPE = "decimal(18,4)"
TURNOVER_TYPE = "decimal(20,2)"

# Quote page urls: ``.../notowania-historyczne/TICKER`` for page 1, ``TICKER,N`` for page N.
QUOTE_PATH = "/notowania-historyczne/"
TICKER_IN_URL = r"/notowania-historyczne/([^,]*)"
PAGE_IN_URL = r"/notowania-historyczne/[^,]*,(.*)$"

REPORT_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "turnover"]


def ticker_of(url):
    """The ticker part of a quote page url: after the path, up to an optional comma."""
    return F.regexp_extract(url, TICKER_IN_URL, 1)


def page_no_of(url):
    """The page number after the comma of a quote page url, else 1."""
    after = F.regexp_extract(url, PAGE_IN_URL, 1)
    return F.when(after == "", F.lit(1)).otherwise(after.try_cast("int"))


def planned_quote_urls(base_url: str, tickers: DataFrame, max_pages: int = 14) -> DataFrame:
    """``(ticker, page_no, url)`` of the pages 1..max_pages planned for each ticker."""
    return tickers.select(
        "*", F.posexplode(F.sequence(F.lit(1), F.lit(max_pages))).alias("_i", "page_no")
    ).drop("_i").withColumn(
        "url",
        F.when(F.col("page_no") == 1, F.concat(F.lit(base_url), F.col("ticker"))).otherwise(
            F.concat(F.lit(base_url), F.col("ticker"), F.lit(","), F.col("page_no").cast("string"))
        ),
    )


def html_table_rows(quote_pages: DataFrame, keep=("page_id",)) -> DataFrame:
    """One row per ``tr`` of each page's quote table: ``row_pos`` (0-based) and raw ``cells``.

    Pages without the literal table marker give nothing; so do pages with the
    marker but no table. ``keep`` columns pass through the extraction stage.
    """
    sliced = marker_slice(quote_pages, QUOTE_TABLE_MARKER, keep_unmarked=False)
    tables = extract_quote_tables(sliced, "sliced", keep=list(keep))
    return tables.select(*keep, F.posexplode("rows").alias("row_pos", "cells"))


def classify_rows(rows: DataFrame) -> DataFrame:
    """Drop rows shorter than a quote; add ``reason`` (null, 'width' or 'bad_date') and ``date``."""
    width = F.size("cells")
    date = parse_day_month_year(F.get("cells", 0))
    return (
        rows.where(width >= QUOTE_WIDTH)
        .withColumn("date", F.when(width == QUOTE_WIDTH, date))
        .withColumn(
            "reason",
            F.when(width > QUOTE_WIDTH, F.lit("width")).when(F.col("date").isNull(), F.lit("bad_date")),
        )
    )


def typed_quotes(classified: DataFrame, keep=("page_id",)) -> DataFrame:
    """Typed quote columns of the rows ``classify_rows`` kept."""

    def cell(i):
        return F.get("cells", i)

    return classified.where(F.col("reason").isNull()).select(
        *keep,
        "date",
        parse_spaced_number(cell(1), PRICE_TYPE).alias("open"),
        parse_spaced_number(cell(2), PRICE_TYPE).alias("high"),
        parse_spaced_number(cell(3), PRICE_TYPE).alias("low"),
        parse_spaced_number(cell(4), PRICE_TYPE).alias("close"),
        parse_spaced_number(cell(5), "decimal(38,4)").try_cast("bigint").alias("volume"),
        parse_spaced_number(cell(6), TURNOVER_TYPE).alias("turnover"),
    )


def quote_rows_and_rejects(quote_pages: DataFrame, keep=("page_id", "url")) -> tuple[DataFrame, DataFrame]:
    """Typed quote rows and rejected rows (with reason and cells) of quote pages.

    Both come from one classified row set; callers that use both should
    persist it, or the pages are parsed twice.
    """
    classified = classify_rows(html_table_rows(quote_pages, keep=keep))
    rejects = classified.where(F.col("reason").isNotNull()).select(*keep, "row_pos", "reason", "cells")
    return typed_quotes(classified, keep=keep), rejects


def daily_quote_series(quote_pages: DataFrame) -> DataFrame:
    """One row per ticker and date from all given fetches, taken whole from one page: page_id, fetched_at, values.

    A row with a close goes before one without, then the latest fetch, the larger page_id, and the row that
    stands first in its page. It is one maximum per day, combined before rows are shuffled.
    """
    keep = ("page_id", "url", "fetched_at")
    rows = typed_quotes(classify_rows(html_table_rows(quote_pages, keep=keep)), keep=(*keep, "row_pos"))
    values = ["open", "high", "low", "close", "volume", "turnover"]
    best = F.max(F.struct(F.col("close").isNotNull().alias("priced"), "fetched_at", "page_id", (-F.col("row_pos")).alias("up"), *values))
    days = rows.groupBy(ticker_of(F.col("url")).alias("ticker"), "date").agg(best.alias("best"))
    return days.select("ticker", "date", *[f"best.{c}" for c in (*values, "page_id", "fetched_at")])
