"""Offer pages: from stored html to typed offer records, rejects and violations.

One extraction stage returns each page's raw parts (overview item texts,
breadcrumb tokens, price labels, description paragraphs); everything below is
column expressions over those arrays:

* attributes  -- overview items split on ':' into a label -> value map;
* location    -- district, borough, street and title from the breadcrumb,
                 title and description (see :mod:`pagewright.functions.location`);
* values      -- typed overview values, price, link and location;
* rejects     -- pages that cannot give a record, with the first reason;
* violations  -- values that do not fit the stored column types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright.functions import location as loc
from pagewright.functions.dates import parse_year_month_day
from pagewright.functions.numbers import (
    first_digit_run,
    fits,
    parse_floor,
    parse_grouped_number,
    price_from_labels,
)
from pagewright.functions.text import trim_unicode
from pagewright.operators.extract import extract_offer_parts
from pagewright.schemas import DROPPED_LABEL, NUMERIC_TYPES, OFFER_COLUMNS, OVERVIEW_LABELS, TEXT_LIMITS
from pagewright.sources.small import broadcast_if_small

MIN_BREADCRUMB_TOKENS = 6
LABEL = dict(OVERVIEW_LABELS)
TEXT_ATTRIBUTES = ["market", "building_type", "building_material", "heating", "windows", "finishing_state", "ownership"]


def offer_parts(current_offer_pages: DataFrame, keep=("page_id", "url")) -> DataFrame:
    """``keep`` columns + ``overview_items, tokens, labels, paragraphs`` of each page (parsed once)."""
    return extract_offer_parts(current_offer_pages.select(*keep, "html"), "html", keep=tuple(keep))


def attributes_map(items: Column) -> Column:
    """Overview items as a map: text before the first ':' to the text after it, untrimmed.

    Items without ':' are skipped, pieces after a second ':' are dropped, and
    a repeated label keeps its last value. Null items give a null map.
    """
    with_colon = F.filter(items, lambda x: F.instr(x, ":") > 0)
    entries = F.transform(
        with_colon,
        lambda x: F.struct(F.get(F.split(x, ":", -1), 0).alias("key"), F.get(F.split(x, ":", -1), 1).alias("value")),
    )
    last_of_key = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]),
    )
    return F.map_from_entries(last_of_key)


def with_attributes(parts: DataFrame) -> DataFrame:
    return parts.withColumn("attrs", attributes_map(F.col("overview_items")))


def attribute(name: str) -> Column:
    """The raw overview text of a stored column's label, null when absent."""
    return F.try_element_at(F.col("attrs"), F.lit(LABEL[name]))


def reject_reason() -> Column:
    """The first reason a page cannot give a record, or null."""
    return (
        F.when(F.col("overview_items").isNull(), F.lit("no_overview"))
        .when(F.size("attrs") == 0, F.lit("no_attributes"))
        .when(F.col("tokens").isNull(), F.lit("no_breadcrumb"))
        .when(F.size("tokens") < MIN_BREADCRUMB_TOKENS, F.lit("short_breadcrumb"))
    )


def title_and_district(parts: DataFrame) -> DataFrame:
    """Pages with at least 6 breadcrumb tokens: add offer_title, crumbs, crumb_count, district."""
    n = F.size("tokens")
    return (
        parts.where(F.col("tokens").isNotNull() & (n >= MIN_BREADCRUMB_TOKENS))
        .withColumn("offer_title", F.element_at("tokens", -1))
        .withColumn("crumbs", F.slice("tokens", 1, n - 1))
        .withColumn("crumb_count", (n - 1).cast("int"))
        .withColumn("district", F.get("crumbs", 4))
    )


def with_location(parts: DataFrame, known_boroughs: DataFrame) -> DataFrame:
    """Add the location steps of each page with a usable breadcrumb.

    Columns: offer_title, crumbs, crumb_count, district, street_breadcrumb,
    street_title, borough, street_description, street (cleaned).
    """
    boroughs = broadcast_if_small(
        known_boroughs.select(F.col("borough").alias("_borough")).distinct().withColumn("_known", F.lit(True)),
        max_rows=100_000,
    )
    titled = title_and_district(parts).withColumn("_last", F.element_at("crumbs", -1))
    flagged = titled.join(boroughs, titled["_last"] == boroughs["_borough"], "left").drop("_last", "_borough")
    return (
        flagged.withColumn(
            "street_breadcrumb", loc.street_from_breadcrumb(F.col("crumbs"), F.col("crumb_count"), F.col("_known"))
        )
        .drop("_known")
        .withColumn("street_title", loc.street_from_title(F.col("street_breadcrumb"), F.col("offer_title")))
        .withColumn("borough", loc.resolve_borough(F.col("crumbs"), F.col("crumb_count"), F.col("street_title")))
        .withColumn("street_description", loc.street_from_description(F.col("street_title"), F.col("paragraphs")))
        .withColumn("street", loc.clean_street(F.col("street_description")))
    )


def offer_values(parts: DataFrame, known_boroughs: DataFrame, batch_ts: Column) -> DataFrame:
    """Wide (unconstrained) values of every page that passes the reject rules.

    Numbers are wide decimals here so that :func:`violations` can tell a value
    that does not fit its stored type from a missing one.
    """
    attributed = with_attributes(parts)
    accepted = attributed.where(reject_reason().isNull())
    located = with_location(accepted, known_boroughs)
    text = {name: trim_unicode(attribute(name)) for name in TEXT_ATTRIBUTES}
    return located.select(
        "page_id",
        parse_grouped_number(attribute("surface")).alias("surface"),
        first_digit_run(attribute("num_rooms")).alias("num_rooms"),
        text["market"].alias("market"),
        text["building_type"].alias("building_type"),
        first_digit_run(attribute("year_built")).alias("year_built"),
        parse_floor(attribute("floor_num")).alias("floor_num"),
        first_digit_run(attribute("num_building_floors")).alias("num_building_floors"),
        text["building_material"].alias("building_material"),
        text["heating"].alias("heating"),
        parse_grouped_number(attribute("rent")).alias("rent"),
        text["windows"].alias("windows"),
        text["finishing_state"].alias("finishing_state"),
        text["ownership"].alias("ownership"),
        parse_year_month_day(trim_unicode(attribute("available_from"))).alias("available_from"),
        F.col("url").alias("link"),
        trim_unicode(F.col("district")).alias("district"),
        trim_unicode(F.col("borough")).alias("borough"),
        trim_unicode(F.col("street")).alias("street"),
        trim_unicode(F.col("offer_title")).alias("offer_title"),
        price_from_labels(F.col("labels")).alias("price"),
        batch_ts.cast("timestamp_ntz").alias("upload_date"),
    )


def _violation_list() -> Column:
    checks = [
        F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("reason")))
        for c, n in TEXT_LIMITS.items()
    ] + [
        F.when(~fits(F.col(c), t), F.struct(F.lit(c).alias("column_name"), F.lit("out_of_range").alias("reason")))
        for c, t in NUMERIC_TYPES.items()
    ]
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def violations(values: DataFrame) -> DataFrame:
    """``(page_id, column_name, reason)`` for each value that does not fit its stored column."""
    return values.select("page_id", F.inline(_violation_list()))


def typed_records(values: DataFrame) -> DataFrame:
    """``page_id`` + the 21 stored offer columns of pages without violations, cast to storage types."""
    ok = values.where(F.size(_violation_list()) == 0)
    return ok.select(
        "page_id", *[F.col(c).cast(NUMERIC_TYPES[c]).alias(c) if c in NUMERIC_TYPES else F.col(c) for c in OFFER_COLUMNS]
    )


def rejects(parts: DataFrame, values: DataFrame) -> DataFrame:
    """``(page_id, url, reason)``: pages failing the reject rules, then pages with violations.

    A page with violations is named by its first violation, as ``reason:column``.
    """
    rejected = with_attributes(parts).select("page_id", "url", reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )
    first = values.select("page_id", "link", F.get(_violation_list(), 0).alias("v")).where(F.col("v").isNotNull())
    violating = first.select(
        "page_id", F.col("link").alias("url"), F.concat(F.col("v.reason"), F.lit(":"), F.col("v.column_name")).alias("reason")
    )
    return rejected.unionByName(violating)


def split_rejects(parts: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """``(accepted parts, rejects)`` of parsed offer pages, written side by side under ``out`` in one pass.

    Rejects are ``(page_id, url, reason)``; the accepted keep every extracted part.
    """
    judged = with_attributes(parts).withColumn("reason", reject_reason())
    judged.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(out)
    written = parts.sparkSession.read.schema(judged.schema.add("rejected", "boolean")).parquet(out)
    return written.where("not rejected").select(parts.columns), written.where("rejected").select("page_id", "url", "reason")


def attributes_to_columns(parts: DataFrame) -> DataFrame:
    """Fourteen known overview labels as trimmed text columns; other labels kept in ``extra``."""
    attributed = with_attributes(parts).where(F.col("attrs").isNotNull())
    known = [label for _, label in OVERVIEW_LABELS] + [DROPPED_LABEL]
    extra = F.map_filter("attrs", lambda k, v: ~k.isin(known))
    return attributed.select(
        "page_id", *[trim_unicode(attribute(name)).alias(name) for name, _ in OVERVIEW_LABELS], extra.alias("extra")
    )
