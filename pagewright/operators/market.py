"""Market reports: district price index, comparable offers, probably delisted offers, time on the market.

A district, a surface or an offer link can hold a large share of all rows, so each report first
sums its rows by a key of bounded range -- whole prices, distinct surfaces, link groups -- and
only these sums meet in a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewright.functions.text import link_key
from pagewright.operators.history import KEY, latest_offer_version, latest_upload_per_link


def priced(offers: DataFrame) -> DataFrame:
    """Offers with a price and a surface above 0 and a district, with ``price_per_m2``."""
    known = (F.col("price") > 0) & (F.col("surface") > 0) & F.col("district").isNotNull()
    return offers.where(known).withColumn("price_per_m2", F.col("price").cast("double") / F.col("surface").cast("double"))


def district_price_index(history: DataFrame) -> DataFrame:
    """``district, month, median_price_per_m2, prices``: the exact median over every stored version.

    Values are counted by their whole part first. The running counts show which whole part holds the
    middle values, and only that part is sorted.
    """
    group = ["district", "month"]
    values = priced(history.where(F.col("upload_date").isNotNull())).select(
        "district", F.trunc("upload_date", "month").alias("month"), F.col("price_per_m2").alias("v"),
        F.floor("price_per_m2").alias("whole"))
    counts = values.groupBy(*group, "whole").agg(F.count("*").alias("n"))
    running = Window.partitionBy(*group).orderBy("whole").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.select(
        *group, "whole", (F.sum("n").over(running) - F.col("n")).alias("before"), "n",
        F.sum("n").over(Window.partitionBy(*group)).alias("prices"))
    low, high = F.expr("(prices + 1) div 2"), F.expr("prices div 2 + 1")
    middle = placed.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).drop("n")
    rank = F.row_number().over(Window.partitionBy(*group, "whole").orderBy("v")) + F.col("before")
    ranked = values.join(middle, [*group, "whole"]).withColumn("rank", rank)
    return ranked.where(F.col("rank").between(low, high)).groupBy(*group).agg(
        F.avg("v").alias("median_price_per_m2"), F.max("prices").alias("prices"))


def offer_comparables(history: DataFrame) -> DataFrame:
    """Each current offer's price per square metre against similar flats.

    Similar flats have the same district and number of rooms and 0.9 to 1.1 times the surface. Their number
    and sum are differences of running totals over the distinct surfaces, so no two offers are paired.
    """
    group, money = ["district", "num_rooms"], "decimal(34,14)"
    offers = priced(latest_offer_version(history)).where(F.col("num_rooms").isNotNull()).select(
        "id", *group, "surface", "price_per_m2", F.col("price_per_m2").cast("decimal(24,14)").alias("exact"))
    sums = offers.groupBy(*group, "surface").agg(
        F.count("*").alias("n"), F.sum("exact").alias("total"))

    def row(at, order, sign, n, total):
        return F.struct(
            at.cast("decimal(9,3)").alias("at"), F.lit(order).alias("order"), F.lit(sign).alias("sign"),
            n.alias("n"), total.cast(money).alias("total"))

    surface, none = F.col("surface"), F.lit(0).cast("bigint")
    marks = F.array(
        row(surface * F.lit(0.9).cast("decimal(2,1)"), 0, -1, none, none),  # all that is smaller
        row(surface, 1, 0, F.col("n"), F.col("total")),
        row(surface * F.lit(1.1).cast("decimal(2,1)"), 2, 1, none, none))  # all up to the upper bound
    running = Window.partitionBy(*group).orderBy("at", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sums.select(*group, "surface", F.inline(marks)).select(
        *group, "surface", "sign", F.sum("n").over(running).alias("n"), F.sum("total").over(running).alias("total"))
    near = totals.groupBy(*group, "surface").agg(
        F.sum(F.col("sign") * F.col("n")).alias("n"),
        F.sum(F.when(F.col("sign") == 1, F.col("total"))).cast(money).alias("upper"),
        F.sum(F.when(F.col("sign") == -1, F.col("total"))).cast(money).alias("lower"))
    others = F.col("n") - 1
    mean = F.when(others > 0, (F.col("upper") - F.col("lower") - F.col("exact")).cast("double") / others)
    return offers.join(near, [*group, "surface"]).select(
        "id", "price_per_m2", others.alias("comparables"), mean.alias("mean_price_per_m2"),
        (F.col("price_per_m2") / mean).alias("price_ratio"))


def listing_spans(visits: DataFrame) -> DataFrame:
    """``search_url``, link key, ``first`` and ``last``: when each search listed each offer."""
    listed = visits.select("search_url", "run_at", F.explode("links").alias("link")).where(F.col("link").isNotNull())
    return listed.groupBy("search_url", link_key(F.col("link")).alias(KEY)).agg(
        F.min("run_at").alias("first"), F.max("run_at").alias("last"))


def stale_offers(visits: DataFrame, history: DataFrame, days: int = 30) -> DataFrame:
    """Offers no search has listed, and no upload has renewed, for ``days`` while their search stayed active.

    A search's cutoff is its last listing of any offer minus ``days``. ``relisted_offers`` counts the offers it
    listed both before the cutoff and since; a search without one gives no rows.
    """
    spans = listing_spans(visits)
    cutoffs = spans.groupBy("search_url").agg((F.max("last") - F.make_dt_interval(F.lit(days))).alias("cutoff"))
    cut = spans.join(cutoffs, "search_url")
    active = cut.groupBy("search_url").agg(
        F.count_if((F.col("first") < F.col("cutoff")) & (F.col("last") >= F.col("cutoff"))).alias("relisted_offers"))
    anywhere = spans.groupBy(KEY).agg(F.max("last").alias("last_listed"))
    uploads = latest_upload_per_link(history.where(F.col("link").isNotNull())).withColumnRenamed("upload_date", "latest_upload")
    return (
        cut.where(F.col("last") < F.col("cutoff"))
        .join(active.where(F.col("relisted_offers") > 0), "search_url")
        .join(anywhere, KEY)
        .join(uploads, KEY)
        .where((F.col("last_listed") < F.col("cutoff")) & (F.col("latest_upload") < F.col("cutoff")))
        .select("search_url", KEY, "latest_upload", "last_listed", "relisted_offers")
    )


def time_on_market(visits: DataFrame, history: DataFrame, days: int = 30) -> DataFrame:
    """The share of each district's offers still listed after so many days (Kaplan-Meier), at every age some went.

    An offer lasts from its first upload to its last listing. It is gone when one of its searches went on
    listing offers for over ``days`` after that; until then nobody knows, so it only counts as
    listed up to its age. Offers uploaded before the first search are left out: searches show only
    those of them that lasted.
    """
    spans = listing_spans(visits)
    active = spans.groupBy("search_url").agg(F.max("last").alias("active"))
    seen = spans.join(active, "search_url").groupBy(KEY).agg(F.max("last").alias("ended"), F.max("active").alias("active"))
    placed = F.when(F.col("district").isNotNull(), F.struct("id", "district"))
    uploaded = history.where(F.col("link").isNotNull()).groupBy(link_key(F.col("link")).alias(KEY)).agg(
        F.min("upload_date").alias("started"), F.min(placed)["district"].alias("district"))
    opened = visits.agg(F.min("run_at")).scalar()
    offers = seen.join(uploaded, KEY).where(
        (F.col("started") >= opened) & (F.col("ended") >= F.col("started")) & F.col("district").isNotNull())
    ages = offers.groupBy("district", F.datediff("ended", "started").alias("age_days")).agg(
        F.count("*").alias("offers"), F.count_if(F.col("active") > F.col("ended") + F.make_dt_interval(F.lit(days))).alias("gone"))
    district = Window.partitionBy("district")
    at_risk = F.sum("offers").over(district.orderBy(F.desc("age_days")))
    left = F.product(1 - F.col("gone") / F.col("at_risk")).over(district.orderBy("age_days"))
    return ages.withColumn("at_risk", at_risk).where(F.col("gone") > 0).select(
        "district", "age_days", "at_risk", "gone", left.alias("still_listed"))
