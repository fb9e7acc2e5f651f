"""Reports over the offer history and staged batches: quality, validation, price paths, search.

Every per-link question is a map-side-combining aggregate keyed by the link
key, so a link holding a large share of all rows is reduced before it
reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewright.functions.text import link_key
from pagewright.operators.history import KEY, latest_offer_version
from pagewright.schemas import OFFER_COLUMNS

# The saved search of the scraper: price, price per square metre, surface, rooms, districts.
SEARCH_MAX_PRICE = 500_000
SEARCH_MAX_PRICE_PER_M2 = 10_000
SEARCH_MIN_SURFACE = 40
SEARCH_ROOMS = (2, 3)
SEARCH_DISTRICTS = ("Wrzosogród", "Sosnołęka", "Bursztynowo", "Kamieniczki Dolne", "Zielonodwór", "Jaśminów")


def offer_search_filter(history: DataFrame, districts=SEARCH_DISTRICTS, max_price=SEARCH_MAX_PRICE,
                        max_price_per_m2=SEARCH_MAX_PRICE_PER_M2, min_surface=SEARCH_MIN_SURFACE,
                        rooms=SEARCH_ROOMS) -> DataFrame:
    """Stored offers meeting every criterion; bounds inclusive, nulls and a zero surface fail."""
    price, surface = F.col("price"), F.col("surface")
    per_m2 = F.try_divide(price, surface)
    ok = (
        (price <= max_price)
        & (surface >= min_surface)
        & (surface != 0)
        & (per_m2 <= max_price_per_m2)
        & F.col("num_rooms").isin(list(rooms))
        & F.col("district").isin(list(districts))
    )
    # A null comparison drops the row like a false one, and plain comparisons
    # reach the Parquet scan as pushed filters.
    return history.where(ok)


def offer_price_changes(history: DataFrame) -> DataFrame:
    """Each link's distinct (upload_date, price) points in order, with the previous price and the change.

    The previous point is found in two steps, so no task holds all points
    of one link: within a (link, day) group by a window lag; for the first
    point of a day, the last point of the link's latest earlier day, from a
    per-link window over one row per day (a calendar-bounded number).
    """
    points = (
        history.where(F.col("upload_date").isNotNull() & F.col("price").isNotNull())
        .select(link_key(F.col("link")).alias(KEY), "upload_date", "price")
        .distinct()
        .withColumn("_day", F.to_date("upload_date"))
    )
    in_day = Window.partitionBy(KEY, "_day").orderBy("upload_date", "price")
    ranked = points.select(
        "*", F.lag("price").over(in_day).alias("_prev_in_day"), F.row_number().over(in_day).alias("_rn")
    )
    day_last = points.groupBy(KEY, "_day").agg(F.max(F.struct("upload_date", "price")).alias("_last"))
    by_day = Window.partitionBy(KEY).orderBy("_day")
    day_prev = day_last.select(KEY, "_day", F.lag(F.col("_last.price")).over(by_day).alias("_prev_day"))
    joined = ranked.join(day_prev, [KEY, "_day"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_prev_day")).otherwise(F.col("_prev_in_day"))
    return joined.select(
        KEY, "upload_date", "price", prev.alias("prev_price"), (F.col("price") - prev).cast("decimal(11,2)").alias("price_change")
    )


def history_quality_report(history: DataFrame) -> DataFrame:
    """One row of defect counts over the whole history (per-link aggregate, then a global one)."""
    keyed = history.withColumn(KEY, link_key(F.col("link")))
    dated = F.when(F.col("upload_date").isNotNull(), F.struct("upload_date", "price"))
    dated_neg = F.when(F.col("upload_date").isNotNull(), F.struct("upload_date", (-F.col("price")).alias("neg")))
    per_link = keyed.groupBy(KEY).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("upload_date").isNull()).alias("null_upload_date"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price") == 0).alias("zero_price"),
        F.count_distinct("link").alias("spellings"),
        F.max(dated).alias("hi"),
        F.max(dated_neg).alias("lo"),
    )
    tied = F.col("hi.price").isNotNull() & (F.col("hi.price") != -F.col("lo.neg"))
    return per_link.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("null_upload_date"), F.lit(0)).cast("bigint").alias("null_upload_date"),
        F.coalesce(F.sum("null_price"), F.lit(0)).cast("bigint").alias("null_price"),
        F.coalesce(F.sum("zero_price"), F.lit(0)).cast("bigint").alias("zero_price"),
        F.count("*").alias("link_groups"),
        F.count_if(F.col("spellings") > 1).alias("respelled_groups"),
        F.count_if(tied).alias("tied_groups"),
        F.count_if(F.col("hi").isNull()).alias("undated_groups"),
    )


def offer_batch_validation(batches: DataFrame) -> DataFrame:
    """Per batch: rows, upload times, null links, repeated rows, links staged at several prices, zero prices."""
    cols = ["batch_id", *OFFER_COLUMNS]
    keyed = batches.withColumn(KEY, link_key(F.col("link")))
    per_link = keyed.groupBy("batch_id", KEY).agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
        F.count_distinct("price").alias("prices"),
        F.count_if(F.col("price") == 0).alias("zero_price"),
        F.count_if(F.col("link").isNull()).alias("null_links"),
    )
    per_batch = per_link.groupBy("batch_id").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.sum("null_links").cast("bigint").alias("null_links"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("prices") >= 2).alias("multi_price_links"),
        F.coalesce(F.sum("zero_price"), F.lit(0)).cast("bigint").alias("zero_price"),
    )
    times = batches.groupBy("batch_id").agg(F.count_distinct("upload_date").alias("upload_times"))
    return per_batch.join(times, "batch_id").select(
        "batch_id", "rows", "upload_times", "null_links", "repeated_rows", "multi_price_links", "zero_price",
        ((F.col("upload_times") == 1) & (F.col("null_links") == 0)).alias("ok"),
    )


def approx_distinct_offers_by_district(history: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct link groups per district (relative standard error ``rsd``)."""
    return (
        history.where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.approx_count_distinct(link_key(F.col("link")), rsd).cast("double").alias("approx_offers"))
    )


def approx_price_per_m2_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of current price per m2 per district."""
    latest = latest_offer_version(history)
    values = latest.where((F.col("price") > 0) & (F.col("surface") > 0) & F.col("district").isNotNull()).select(
        "district", (F.col("price") / F.col("surface")).cast("double").alias("v")
    )
    q = F.percentile_approx("v", [0.1, 0.5, 0.9], accuracy)
    return values.groupBy("district").agg(F.count("*").alias("n"), q.alias("q")).select(
        "district", "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90")
    )


def top_listed_offers(links: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` links listed most often, with their counts (combined map-side, top-k per partition)."""
    counts = links.groupBy("link").agg(F.count("*").cast("double").alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), "link").limit(k)
