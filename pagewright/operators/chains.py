"""Search-result pages: next-page links, offer links and the pagination chains.

Each stored search-result page names at most one next page, so the pages
form a functional graph. A seed's chain is the walk from its first page
along next-page links, stopping at a null link, a url with no current page,
or a url already visited from that seed (a cycle).

Chains are found by pointer doubling (see :func:`pagination_chain`), in
about log2(chain length) rounds of joins rather than one round per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.operators.extract import LISTING_MARKER, extract_listing_parts
from pagewright.sources.pages import marker_slice


def listing_parts(current_listing_pages: DataFrame) -> DataFrame:
    """``page_id, url, next_url, links`` of each current search-result page (after the marker)."""
    sliced = marker_slice(current_listing_pages.select("page_id", "url", "html"), LISTING_MARKER, keep_unmarked=True)
    return extract_listing_parts(sliced, "sliced", keep=("page_id", "url"))


def offer_links(parts: DataFrame) -> DataFrame:
    """``page_id, position, link``: offer links of each page in page order, repeats kept."""
    return parts.select("page_id", F.posexplode("links").alias("position", "link"))


def pagination_chain(seeds: DataFrame, parts: DataFrame, work_dir: str, max_rounds: int = 62) -> DataFrame:
    """``seed_id, position, url, page_id``: every page visited from each seed, positions from 1.

    Pointer doubling over the functional graph of next-page links: round k
    knows, for every page, the page 2^k links ahead (``jump``), and for every
    seed, the pages at distances below 2^k. Each round extends every known
    (seed, distance, page) by 2^k and keeps, per (seed, page), only the
    smallest distance -- a walk that meets a page again is in a cycle and
    stops there, so the first visit is the only one. The loop ends when a
    round finds no new page, after about log2(chain length) rounds.

    Each round's tables are written under ``work_dir`` and read back, so
    lineage never grows with the chain.
    """
    spark = parts.sparkSession
    nodes = parts.select("url", "page_id", "next_url")
    stored = nodes.select(F.col("url").alias("next_url"))
    jump = nodes.where(F.col("next_url").isNotNull()).join(stored, "next_url", "left_semi").select(
        F.col("url").alias("node"), F.col("next_url").alias("jump")
    )
    reached = seeds.select("seed_id", "url").join(nodes.select("url"), "url").select(
        "seed_id", F.lit(0).cast("bigint").alias("d"), F.col("url").alias("node")
    )

    def keep(df, name):
        path = f"{work_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    reached = keep(reached, "reached-0")
    known = reached.count()
    jump = keep(jump, "jump-0")
    step = 1
    for k in range(1, max_rounds + 1):
        if jump.isEmpty():
            break
        ahead = reached.join(jump, "node").select("seed_id", (F.col("d") + F.lit(step)).alias("d"), F.col("jump").alias("node"))
        reached = keep(
            reached.unionByName(ahead).groupBy("seed_id", "node").agg(F.min("d").alias("d")), f"reached-{k}"
        )
        found = reached.count()
        if found == known:
            break
        known = found
        twice = jump.alias("a").join(jump.alias("b"), F.col("a.jump") == F.col("b.node")).select(
            F.col("a.node").alias("node"), F.col("b.jump").alias("jump")
        )
        jump = keep(twice, f"jump-{k}")
        step *= 2
    return reached.join(nodes.select(F.col("url").alias("node"), "url", "page_id"), "node").select(
        "seed_id", (F.col("d") + 1).cast("int").alias("position"), "url", "page_id"
    )


def offer_count(seeds: DataFrame, chain: DataFrame, links: DataFrame) -> DataFrame:
    """``seed_id, offer_count``: links collected along each seed's chain, repeats included; 0 when none."""
    per_page = links.groupBy("page_id").agg(F.count("*").alias("n"))
    per_seed = chain.join(per_page, "page_id").groupBy("seed_id").agg(F.sum("n").alias("offer_count"))
    return seeds.select("seed_id").join(per_seed, "seed_id", "left").select(
        "seed_id", F.coalesce(F.col("offer_count"), F.lit(0)).cast("bigint").alias("offer_count")
    )


def link_occurrences(chain: DataFrame, links: DataFrame) -> DataFrame:
    """``seed_id, chain_position, link_position, link`` for every link on every chain page."""
    return chain.join(links.withColumnRenamed("position", "link_position"), "page_id").select(
        "seed_id", F.col("position").alias("chain_position"), "link_position", "link"
    )


def offer_page_lookup(occurrences: DataFrame, current_offer_pages: DataFrame) -> DataFrame:
    """Each link occurrence paired with the current offer page of exactly that url; unpaired ones drop out."""
    pages = current_offer_pages.select(F.col("url").alias("link"), "page_id")
    return occurrences.join(pages, "link").select("seed_id", "chain_position", "link_position", "link", "page_id")
