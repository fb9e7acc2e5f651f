"""Offer ingest: stored search chains and offer pages to one typed batch of offers.

Steps: walk each seed's chain of result pages; list the offer links of each
visited page in order; pair each link occurrence with the current stored
page of exactly that url; parse each needed offer page once; build typed
records; drop pages that are rejected or violate the stored column limits
(they go to a reject table with the reason); give one row per surviving link
occurrence; overwrite staging with the batch, or save it to the dated
fallback folder if staging cannot be written.

Intermediate tables (parsed listing parts, the chain, parsed offer parts)
are written under the run's work folder and read back: they are reused by
several later steps, and writing them cuts lineage so that a lost executor
costs one stage, not the whole job.
"""

from __future__ import annotations

from datetime import timedelta

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators import chains as ch
from pagewright.operators import offers as of
from pagewright.schemas import OFFER_COLUMNS
from pagewright.sources.pages import current_page_ids, pages_to_parse
from pagewright.sources.sinks import stage_batch


@dataclass
class IngestResult:
    batch: DataFrame  # the 21 offer columns, one row per surviving link occurrence
    rejects: DataFrame  # page_id, url, reason
    lookup: DataFrame  # seed_id, chain_position, link_position, link, page_id
    staged_to: str | None = None
    batch_key: int | None = None  # identifies the batch in the history commits


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def default_batch_ts(offer_pages: DataFrame, history: DataFrame | None = None) -> Column:
    """A batch time from the data: the last fetch (whole seconds), and after the last stored upload."""
    ts = offer_pages.agg(F.max("fetched_at")).collect()[0][0]
    if ts is not None and history is not None:
        last_upload = history.agg(F.max("upload_date")).collect()[0][0]
        if last_upload is not None and last_upload >= ts.replace(microsecond=0):
            ts = last_upload + timedelta(seconds=1)
    # As text, so that no time zone of the session or the machine moves it.
    return F.lit(ts and ts.replace(microsecond=0).isoformat(sep=" ")).cast("timestamp_ntz")


def chain_lookup(spark: SparkSession, seeds: DataFrame, listing_pages: DataFrame, offer_pages: DataFrame,
                 work: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(lookup, chain, links)``: link occurrences along every chain paired with current offer pages."""
    parts = materialise(spark, ch.listing_parts(pages_to_parse(listing_pages)), f"{work}/listing_parts")
    chain = ch.pagination_chain(seeds, parts, f"{work}/chain")
    links = ch.offer_links(parts)
    lookup = ch.offer_page_lookup(ch.link_occurrences(chain, links), current_page_ids(offer_pages))
    return lookup, chain, links


def offer_ingest(spark: SparkSession, seeds: DataFrame, listing_pages: DataFrame, offer_pages: DataFrame,
                 known_boroughs: DataFrame, batch_ts: Column, work: str) -> IngestResult:
    lookup = materialise(spark, chain_lookup(spark, seeds, listing_pages, offer_pages, work)[0], f"{work}/lookup")
    needed = pages_to_parse(offer_pages, lookup.select("page_id", F.col("link").alias("url")).distinct())
    parts = materialise(spark, of.offer_parts(needed), f"{work}/offer_parts")
    # Stored once: later filters would otherwise be pushed below the location
    # rules and repeat their regular expressions for every reference.
    values = materialise(spark, of.offer_values(parts, known_boroughs, batch_ts), f"{work}/values")
    records = of.typed_records(values)
    rejects = of.rejects(parts, values)
    batch = lookup.select("page_id").join(records, "page_id").select(*OFFER_COLUMNS)
    return IngestResult(batch=batch, rejects=rejects, lookup=lookup)


def run_offer_ingest(spark: SparkSession, seeds: DataFrame, listing_pages: DataFrame, offer_pages: DataFrame,
                     known_boroughs: DataFrame, batch_ts: Column, work: str, staging_path: str,
                     fallback_root: str, write_staging=None) -> IngestResult:
    """The ingest job: writes rejects, the batch to staging (or the dated fallback), returns the result."""
    result = offer_ingest(spark, seeds, listing_pages, offer_pages, known_boroughs, batch_ts, work)
    result.rejects.write.mode("overwrite").parquet(f"{work}/rejects")
    batch = materialise(spark, result.batch, f"{work}/batch")
    kwargs = {} if write_staging is None else {"write_staging": write_staging}
    result.staged_to = stage_batch(batch, staging_path, fallback_root, **kwargs)
    result.batch = batch
    result.rejects = spark.read.parquet(f"{work}/rejects")
    return result
