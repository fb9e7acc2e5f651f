"""The offer price history: latest versions, repriced and new offers, the merge delta.

The history is append-only: one row per stored version of an offer, its first
sighting and each later price change. Offer links are compared under a
collation that ignores case, accents and trailing spaces (:func:`link_key`).

Scale notes. One link (a development with many units) can hold a large share
of all rows. Every per-link question is therefore answered by an aggregate
that combines map-side (``max``, ``min``, ``distinct``), producing one row per
link before any join, so no join ever pairs the hot link's rows with each
other. Joins against those one-row-per-link tables are plain equi-joins on
the link key, which adaptive execution can split when the staged side is
skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewright.functions.text import link_key, text_key
from pagewright.schemas import EMPTY_HISTORY_MAX_ID, OFFER_COLUMNS, OFFER_STRING_COLUMNS

KEY = "link_key"


def with_link_key(df: DataFrame) -> DataFrame:
    return df.withColumn(KEY, link_key(F.col("link")))


def latest_upload_per_link(history: DataFrame) -> DataFrame:
    """``(link_key, upload_date)``: each link group's greatest non-null upload time (null if none)."""
    return with_link_key(history).groupBy(KEY).agg(F.max("upload_date").alias("upload_date"))


def distinct_links(history: DataFrame) -> DataFrame:
    """``(link_key)``: one row per link group ever stored, dated or not."""
    return with_link_key(history).select(KEY).distinct()


def latest_offer_version(history: DataFrame) -> DataFrame:
    """Every history row dated at its link group's latest upload time, ties included."""
    keyed = with_link_key(history)
    latest = (
        keyed.where(F.col("upload_date").isNotNull())
        .groupBy(KEY)
        .agg(F.max("upload_date").alias("_latest"))
    )
    return keyed.join(
        latest, (keyed[KEY] == latest[KEY]) & (keyed["upload_date"] == latest["_latest"]), "left_semi"
    ).drop(KEY)


def latest_price_range(history: DataFrame) -> DataFrame:
    """``(link_key, lo_price, hi_price)``: least and greatest non-null price at each link's latest time.

    One aggregate: the latest time wins in a struct ordering, and among rows
    of that time the greatest price (``hi``) or greatest negated price (``lo``).
    A null price sorts below every price, so it only survives when the latest
    time has no priced row.
    """
    dated = with_link_key(history).where(F.col("upload_date").isNotNull())
    return dated.groupBy(KEY).agg(
        F.max(F.struct("upload_date", "price")).alias("_hi"),
        F.max(F.struct("upload_date", (-F.col("price")).alias("neg"))).alias("_lo"),
    ).select(KEY, (-F.col("_lo.neg")).alias("lo_price"), F.col("_hi.price").alias("hi_price"))


def link_state(history: DataFrame) -> DataFrame:
    """``(link_key, hi, lo)``: one row per link group ever stored, dated or not.

    ``hi`` is the greatest ``(upload_date, price)`` and ``lo`` the greatest
    ``(upload_date, -price)`` over the group's dated rows (null when it has
    none). Both are maxima, so the state of a history plus new rows is the
    same aggregate over the old state rows and the new rows:
    :func:`fold_link_state`.
    """
    keyed = with_link_key(history)
    dated = F.col("upload_date").isNotNull()
    return keyed.groupBy(KEY).agg(
        F.max(F.when(dated, F.struct("upload_date", "price"))).alias("hi"),
        F.max(F.when(dated, F.struct("upload_date", (-F.col("price")).alias("price")))).alias("lo"),
    )


def fold_link_state(state: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The link state after appending ``new_rows`` to the history ``state`` describes."""
    return state.unionByName(link_state(new_rows)).groupBy(KEY).agg(F.max("hi").alias("hi"), F.max("lo").alias("lo"))


def ranges_from_state(state: DataFrame) -> DataFrame:
    """``(link_key, lo_price, hi_price)`` at each dated link's latest time, from a link state."""
    return state.where(F.col("hi").isNotNull()).select(
        KEY, (-F.col("lo.price")).alias("lo_price"), F.col("hi.price").alias("hi_price")
    )


def price_changed_offers(staged: DataFrame, history: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Staged rows whose price differs from some latest stored version of the same offer.

    A null price on either side never differs; a staged row is output once
    however many latest versions differ; price 0 is an ordinary price.
    ``state`` (from :func:`link_state`) replaces reading the whole history.
    """
    ranges = latest_price_range(history) if state is None else ranges_from_state(state)
    keyed = with_link_key(staged)
    p = keyed["price"]
    differs = (
        (keyed[KEY] == ranges[KEY])
        & p.isNotNull()
        & ranges["lo_price"].isNotNull()
        & ((ranges["lo_price"] != p) | (ranges["hi_price"] != p))
    )
    return keyed.join(ranges, differs, "left_semi").drop(KEY)


def new_offers(staged: DataFrame, history: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Staged rows whose link matches no history row at all (undated and unpriced rows count)."""
    known = distinct_links(history) if state is None else state.select(KEY)
    keyed = with_link_key(staged)
    return keyed.join(known, KEY, "left_anti").drop(KEY)


def union_distinct(*parts: DataFrame, columns=OFFER_COLUMNS) -> DataFrame:
    """Set union over ``columns``; strings compare under the link collation, nulls equal nulls.

    Which spelling of equal rows survives is not specified.
    """
    stacked = parts[0].select(*columns)
    for part in parts[1:]:
        stacked = stacked.unionByName(part.select(*columns))
    keys = [f"_k_{c}" for c in columns]
    keyed = stacked.select(
        *columns, *[(text_key(F.col(c)) if c in OFFER_STRING_COLUMNS else F.col(c)).alias(k) for c, k in zip(columns, keys)]
    )
    return keyed.dropDuplicates(keys).select(*columns)


def merge_delta(history: DataFrame, staged: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """The rows a merge appends: repriced and new staged offers, as a set over the 21 columns."""
    return union_distinct(price_changed_offers(staged, history, state), new_offers(staged, history, state))


def max_id(history: DataFrame) -> int:
    """The largest stored id (a single scalar), or the empty-history base."""
    value = history.agg(F.max("id")).collect()[0][0]
    return EMPTY_HISTORY_MAX_ID if value is None else int(value)


def with_surrogate_ids(rows: DataFrame, above: int) -> DataFrame:
    """``rows`` with distinct ids, dense from ``above + 1``, in place of any ``id`` column.

    Ids are numbered within each partition and offset by the row counts of
    the partitions before it, so no data moves: the tasks look their offset up
    in a table of one row per partition. ``rows`` must be deterministic -- read
    from files, not recomputed from a shuffle -- since the counts and the
    numbering are two passes over it.
    """
    columns = [c for c in rows.columns if c != "id"]
    tagged = rows.select(*columns, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mono"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_pid").count().select(
        "_pid", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (F.lit(above + 1).cast("bigint") + F.col("_offset") + within).alias("id"), *columns)
