"""Jobs over the whole page store: pages still to be crawled, and the history rebuilt from old fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewright.functions.text import link_key
from pagewright.operators import chains as ch
from pagewright.operators import offers as of
from pagewright.operators.history import KEY
from pagewright.operators.quotes import planned_quote_urls
from pagewright.plans.offer_ingest import materialise
from pagewright.plans.stock_report import MAX_PAGES, QUOTE_BASE_URL
from pagewright.schemas import OFFER_COLUMNS
from pagewright.sources.pages import dealt_pages, pages_to_parse


def without_stored_page(kind: str, needed: DataFrame, pages: DataFrame) -> DataFrame:
    """``kind, url, failed_fetches, last_attempt`` of the needed urls that have no page with content."""
    fetches = pages.groupBy("url").agg(
        F.count("html").alias("good"), F.count("*").alias("failed_fetches"), F.max("fetched_at").alias("last_attempt"))
    return needed.where(F.col("url").isNotNull()).distinct().join(fetches, "url", "left").where(
        F.coalesce("good", F.lit(0)) == 0
    ).select(F.lit(kind).alias("kind"), "url", F.coalesce("failed_fetches", F.lit(0)).alias("failed_fetches"), "last_attempt")


def missing_pages(spark: SparkSession, requests: DataFrame, quote_pages: DataFrame, seeds: DataFrame,
                  listing_pages: DataFrame, offer_pages: DataFrame, work: str) -> DataFrame:
    """Every page that the stock report and the offer ingest need and the store lacks: the next crawl's work list."""
    parts = materialise(spark, ch.listing_parts(pages_to_parse(listing_pages)), f"{work}/listing_parts")
    visited = ch.pagination_chain(seeds, parts, f"{work}/chain").select("page_id").distinct()
    seen = parts.join(visited, "page_id", "left_semi")
    quotes = planned_quote_urls(QUOTE_BASE_URL, requests.select("ticker").distinct(), MAX_PAGES).select("url")
    listings = seeds.select("url").unionByName(seen.select(F.col("next_url").alias("url")))
    offers = seen.select(F.explode("links").alias("url"))
    return without_stored_page("quote", quotes, quote_pages).unionByName(
        without_stored_page("listing", listings, listing_pages)).unionByName(
        without_stored_page("offer", offers, offer_pages))


def price_steps(sightings: DataFrame) -> DataFrame:
    """Each link's first sighting and every later one at another price than the sighting just before it.

    ``sightings`` has link, fetched_at, page_id and price. The sighting before is found within the day, and for
    the first of a day in a window over one row per day, so no task sorts all sightings of one link.
    """
    keyed = sightings.withColumns({KEY: link_key(F.col("link")), "_day": F.to_date("fetched_at")})
    in_day = Window.partitionBy(KEY, "_day").orderBy("fetched_at", "page_id")
    boxed = F.struct("price")  # a null price before differs from no sighting before
    days = keyed.groupBy(KEY, "_day").agg(F.max(F.struct("fetched_at", "page_id", "price")).alias("_last"))
    days = days.select(KEY, "_day", F.lag(F.struct("_last.price")).over(Window.partitionBy(KEY).orderBy("_day")).alias("_day_before"))
    ranked = keyed.withColumn("_before", F.lag(boxed).over(in_day)).join(days, [KEY, "_day"])
    before = F.coalesce("_before", "_day_before")
    return ranked.where(before.isNull() | ~before["price"].eqNullSafe(F.col("price"))).select(sightings.columns)


def history_backfill(spark: SparkSession, offer_pages: DataFrame, known_boroughs: DataFrame, work: str) -> DataFrame:
    """The price history that all stored offer pages tell, old fetches included; ``page_id`` and the offer columns.

    The history is written to ``work/history``, pages that give no record, with the reason, to ``work/rejects``.
    """
    pages = offer_pages.where(F.col("html").isNotNull())
    parts = materialise(spark, of.offer_parts(dealt_pages(pages), keep=("page_id", "url")), f"{work}/offer_parts")
    values = materialise(spark, of.offer_values(parts, known_boroughs, F.lit(None)), f"{work}/values")
    of.rejects(parts, values).write.parquet(f"{work}/rejects")
    fetched = pages.select("page_id", "fetched_at")
    steps = price_steps(of.typed_records(values).drop("upload_date").join(fetched, "page_id"))
    second = F.col("fetched_at") - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), "fetched_at") % 1)
    return materialise(spark, steps.withColumn("upload_date", second).select("page_id", *OFFER_COLUMNS), f"{work}/history")
