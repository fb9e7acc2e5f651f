"""The named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one ``<name>.parquet`` per stored table
(quote_pages, quote_requests, listing_pages, search_seeds, offer_pages,
offer_history, offer_batches, known_boroughs, search_visits). Jobs that write -- staging,
history appends, exports, stream state -- write under a fresh folder of the
session's checkpoint root (see :mod:`pagewright.workspace`) and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.functions.dates import parse_day_month_year, parse_year_month_day
from pagewright.functions.numbers import parse_spaced_number, round_half_even
from pagewright.functions.text import link_key
from pagewright.operators import history as hist
from pagewright.operators import market
from pagewright.operators import quotes as qt
from pagewright.operators.extract import LISTING_MARKER, QUOTE_TABLE_MARKER
from pagewright.operators.trailing import trailing_mean_at as trailing_mean_at_op
from pagewright.operators.trailing import trailing_month_avg as trailing_month_avg_op
from pagewright.plans import stock_report as sr
from pagewright.schemas import HISTORY_COLUMNS, OFFER_COLUMNS
from pagewright.sources.history_store import HistoryStore
from pagewright.sources.pages import current_pages, dealt_pages, marker_slice, pages_to_parse
from pagewright.sources.tables import read_table
from pagewright.workspace import run_dir

PAGE_TABLES = ("quote_pages", "listing_pages", "offer_pages")


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def latest_batch_id(batches: DataFrame) -> int:
    """The largest batch id (one scalar)."""
    return int(batches.agg(F.max("batch_id")).collect()[0][0])


def staged_batch(batches: DataFrame, batch_id: int | None = None) -> tuple[int, DataFrame]:
    """``(B, rows of batch B without batch_id)``; B defaults to the largest batch id."""
    b = latest_batch_id(batches) if batch_id is None else batch_id
    return b, batches.where(F.col("batch_id") == F.lit(b)).select(*OFFER_COLUMNS)


# ------------------------------------------------------------------ pages


def page_snapshot_scan(spark: SparkSession, d: str, tables: tuple[str, ...] = PAGE_TABLES, index_root: str | None = None) -> DataFrame:
    """Current page of every stored url of the given page tables.

    With ``index_root``, a lasting folder, each run indexes only the files that came since the last one.
    """
    from pagewright.sources.page_index import PageIndex

    parts = []
    for name in tables:
        pages, entries = _t(spark, d, name), None
        if index_root is not None:
            index = PageIndex(spark, f"{index_root.rstrip('/')}/{name}")
            index.refresh(pages)
            entries = index.entries()
        parts.append(current_pages(pages, entries))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("page_id", "url", "fetched_at", "html")


def marker_slice_job(spark: SparkSession, d: str) -> DataFrame:
    """Quote pages cut at the table marker (unmarked dropped); listing pages at the listing marker (kept)."""
    quotes = marker_slice(current_pages(_t(spark, d, "quote_pages")), QUOTE_TABLE_MARKER, keep_unmarked=False)
    listings = marker_slice(current_pages(_t(spark, d, "listing_pages")), LISTING_MARKER, keep_unmarked=True)
    return quotes.select(F.lit("quote").alias("kind"), "page_id", "url", "sliced").unionByName(
        listings.select(F.lit("listing").alias("kind"), "page_id", "url", "sliced")
    )


# ------------------------------------------------------------------ quotes


def html_table_rows(spark: SparkSession, d: str) -> DataFrame:
    return qt.html_table_rows(pages_to_parse(_t(spark, d, "quote_pages")))


def _current_quote_rows(spark: SparkSession, d: str, job: str = "quote_rows"):
    """Typed rows and rejects of current quote pages, from one parse written to a run folder."""
    from pagewright.plans.offer_ingest import materialise

    pages = pages_to_parse(_t(spark, d, "quote_pages"))
    classified = qt.classify_rows(qt.html_table_rows(pages, keep=("page_id", "url")))
    classified = materialise(spark, classified, f"{run_dir(spark, job)}/table_rows")
    rejects = classified.where(F.col("reason").isNotNull()).select("page_id", "url", "row_pos", "reason", "cells")
    return qt.typed_quotes(classified, keep=("page_id", "url")), rejects


def quote_table_rows(spark: SparkSession, d: str) -> DataFrame:
    rows, _ = _current_quote_rows(spark, d, "quote_table_rows")
    return rows.select(
        "page_id",
        qt.ticker_of(F.col("url")).alias("ticker"),
        qt.page_no_of(F.col("url")).alias("page_no"),
        "date", "open", "high", "low", "close", "volume", "turnover",
    )


def quote_rejects(spark: SparkSession, d: str) -> DataFrame:
    _, rejects = _current_quote_rows(spark, d, "quote_rejects")
    return rejects.select("page_id", "url", "row_pos", "reason", "cells")


def trailing_month_avg(spark: SparkSession, d: str) -> DataFrame:
    rows = quote_table_rows(spark, d)
    out = trailing_month_avg_op(rows, keys=("ticker",))
    return out.select(
        "page_id", "ticker", "page_no", "date", "open", "high", "low", "close", "volume", "turnover",
        "avg_1m", "avg_3m", "avg_6m", "avg_12m",
    )


def trailing_mean_at(spark: SparkSession, d: str, first_probe: str = "2024-01-01", last_probe: str = "2024-12-31") -> DataFrame:
    return trailing_mean_at_op(quote_table_rows(spark, d), first_probe, last_probe)


def stock_price_report(spark: SparkSession, d: str) -> DataFrame:
    """The stock report; rejects and the per-ticker report are written under a run folder."""
    from pagewright.plans.exports import write_stock_report

    out = run_dir(spark, "stock_price_report")
    return write_stock_report(spark, _t(spark, d, "quote_pages"), _t(spark, d, "quote_requests"), out)


def partitioned_export(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.plans.exports import export_report, read_report_text, staged_at

    out = run_dir(spark, "partitioned_export")
    report, _ = sr.stock_price_report(
        _t(spark, d, "quote_pages"), _t(spark, d, "quote_requests"), stage=staged_at(spark, f"{out}/table_rows")
    )
    export_report(report, out)
    return read_report_text(spark, out)


def quote_page_plan(spark: SparkSession, d: str) -> DataFrame:
    return sr.quote_page_plan(_t(spark, d, "quote_requests"), _t(spark, d, "quote_pages"))


def quote_request_validation(spark: SparkSession, d: str) -> DataFrame:
    return sr.quote_request_validation(_t(spark, d, "quote_requests"), _t(spark, d, "quote_pages"))


def parse_dates(spark: SparkSession, d: str) -> DataFrame:
    rows = html_table_rows(spark, d).where(F.size("cells") == qt.QUOTE_WIDTH)
    days = rows.select(F.lit("quote_day").alias("kind"), F.get("cells", 0).alias("raw")).distinct()
    days = days.withColumn("parsed", parse_day_month_year(F.col("raw")))
    starts = _t(spark, d, "quote_requests").select(F.lit("start").alias("kind"), F.col("start_date").alias("raw")).distinct()
    starts = starts.withColumn("parsed", parse_year_month_day(F.col("raw")))
    return days.unionByName(starts)


def parse_spaced_number_job(spark: SparkSession, d: str) -> DataFrame:
    rows = html_table_rows(spark, d).where(F.size("cells") == qt.QUOTE_WIDTH)
    raws = rows.select(F.explode(F.slice("cells", 2, 6)).alias("raw")).distinct()
    return raws.select("raw", parse_spaced_number(F.col("raw"), "decimal(20,4)").alias("value"))


def round_half_even_job(spark: SparkSession, d: str) -> DataFrame:
    closes = quote_table_rows(spark, d).where(F.col("close").isNotNull()).select("close").distinct()
    return closes.select("close", round_half_even(F.col("close") / F.lit(8), 3).alias("rounded"))


def quote_snapshot_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Ticker days whose quoted values differ between stored snapshots (all fetches, not only current)."""
    pages = _t(spark, d, "quote_pages").where(F.col("html").isNotNull()).select("page_id", "url", "html")
    rows, _ = qt.quote_rows_and_rejects(dealt_pages(pages), keep=("page_id", "url"))
    values = F.struct("open", "high", "low", "close", "volume", "turnover")
    return (
        rows.withColumn("ticker", qt.ticker_of(F.col("url")))
        .groupBy("ticker", "date")
        .agg(F.count_distinct(values).alias("versions"), F.count_distinct("page_id").alias("pages"))
        .where(F.col("versions") >= 2)
    )


def daily_quote_series(spark: SparkSession, d: str) -> DataFrame:
    """Each ticker's trading days once, from all stored fetches of its quote pages."""
    pages = _t(spark, d, "quote_pages").where(F.col("html").isNotNull())
    return qt.daily_quote_series(dealt_pages(pages))


# ------------------------------------------------------------------ history


def latest_offer_version(spark: SparkSession, d: str) -> DataFrame:
    return hist.latest_offer_version(_t(spark, d, "offer_history")).select(*HISTORY_COLUMNS)


def latest_upload_per_link(spark: SparkSession, d: str) -> DataFrame:
    return hist.latest_upload_per_link(_t(spark, d, "offer_history"))


def distinct_links(spark: SparkSession, d: str) -> DataFrame:
    return hist.distinct_links(_t(spark, d, "offer_history"))


def _with_batch(rows: DataFrame, b: int) -> DataFrame:
    return rows.select(F.lit(b).cast("bigint").alias("batch_id"), *OFFER_COLUMNS)


def price_changed_offers(spark: SparkSession, d: str) -> DataFrame:
    b, staged = staged_batch(_t(spark, d, "offer_batches"))
    return _with_batch(hist.price_changed_offers(staged, _t(spark, d, "offer_history")), b)


def new_offers(spark: SparkSession, d: str) -> DataFrame:
    b, staged = staged_batch(_t(spark, d, "offer_batches"))
    return _with_batch(hist.new_offers(staged, _t(spark, d, "offer_history")), b)


def union_distinct(spark: SparkSession, d: str) -> DataFrame:
    _, staged = staged_batch(_t(spark, d, "offer_batches"))
    history = _t(spark, d, "offer_history")
    return hist.union_distinct(hist.price_changed_offers(staged, history), hist.new_offers(staged, history))


def union_by_name(spark: SparkSession, d: str) -> DataFrame:
    both = _t(spark, d, "offer_history").unionByName(_t(spark, d, "offer_batches"), allowMissingColumns=True)
    return both.select("id", "batch_id", *OFFER_COLUMNS)


def surrogate_ids(spark: SparkSession, d: str) -> DataFrame:
    """Ids above every stored id for the rows of the latest batch (materialised first, so ids are stable)."""
    history = _t(spark, d, "offer_history")
    _, staged = staged_batch(_t(spark, d, "offer_batches"))
    out = run_dir(spark, "surrogate_ids")
    staged.write.parquet(f"{out}/staged")
    rows = spark.read.parquet(f"{out}/staged")
    return hist.with_surrogate_ids(rows, hist.max_id(history)).select(*HISTORY_COLUMNS)


def collated_link_groups(spark: SparkSession, d: str) -> DataFrame:
    links = (
        _t(spark, d, "offer_history").select("link")
        .unionByName(_t(spark, d, "offer_batches").select("link"))
        .distinct()
        .withColumn("group_key", link_key(F.col("link")))
    )
    sizes = links.groupBy("group_key").agg(F.count("*").alias("group_size"))
    return links.join(sizes, "group_key").select("link", "group_key", "group_size")


def price_history_merge(spark: SparkSession, d: str) -> DataFrame:
    """Merge the latest staged batch into a history store over offer_history; return the appended rows."""
    b, staged = staged_batch(_t(spark, d, "offer_batches"))
    store = HistoryStore(spark, _t(spark, d, "offer_history"), run_dir(spark, "price_history_merge"))
    store.merge(b, staged)
    return store.batch_rows(b)


def history_append(spark: SparkSession, d: str) -> DataFrame:
    """Append the latest batch's delta, commit the same batch again, and read the history back."""
    b, staged = staged_batch(_t(spark, d, "offer_batches"))
    store = HistoryStore(spark, _t(spark, d, "offer_history"), run_dir(spark, "history_append"))
    store.merge(b, staged)
    store.merge(b, staged)
    return store.table()


def history_batch_replay(spark: SparkSession, d: str) -> DataFrame:
    """Merge every staged batch in ascending batch id, each seeing the earlier appends."""
    from pagewright.plans.history_merge import replay_batches

    store = HistoryStore(spark, _t(spark, d, "offer_history"), run_dir(spark, "history_batch_replay"))
    replay_batches(store, _t(spark, d, "offer_batches"))
    replay_batches(store, _t(spark, d, "offer_batches"))
    return store.appended()


# ------------------------------------------------------------------ reports over the history


def offer_search_filter(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.reports import offer_search_filter as search

    return search(_t(spark, d, "offer_history")).select(*HISTORY_COLUMNS)


def offer_price_changes(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.reports import offer_price_changes as changes

    return changes(_t(spark, d, "offer_history"))


def history_quality_report(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.reports import history_quality_report as report

    return report(_t(spark, d, "offer_history"))


def offer_batch_validation(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.reports import offer_batch_validation as validation

    return validation(_t(spark, d, "offer_batches"))


def approx_distinct_offers_by_district(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.reports import approx_distinct_offers_by_district as approx

    return approx(_t(spark, d, "offer_history"))


def approx_price_per_m2_quantiles(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.reports import approx_price_per_m2_quantiles as approx

    return approx(_t(spark, d, "offer_history"))


def approx_top_listed_offers(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.reports import top_listed_offers

    return top_listed_offers(_listing_links(spark, d))


def district_price_index(spark: SparkSession, d: str) -> DataFrame:
    return market.district_price_index(_t(spark, d, "offer_history"))


def offer_comparables(spark: SparkSession, d: str) -> DataFrame:
    return market.offer_comparables(_t(spark, d, "offer_history"))


def stale_offers(spark: SparkSession, d: str) -> DataFrame:
    return market.stale_offers(_t(spark, d, "search_visits"), _t(spark, d, "offer_history"))


def time_on_market(spark: SparkSession, d: str) -> DataFrame:
    """How long offers stay listed in each district."""
    return market.time_on_market(_t(spark, d, "search_visits"), _t(spark, d, "offer_history"))


# ------------------------------------------------------------------ the page store


def missing_pages(spark: SparkSession, d: str) -> DataFrame:
    """Needed pages without stored content, over all requests and searches."""
    from pagewright.plans.page_store import missing_pages as missing

    tables = [_t(spark, d, n) for n in ("quote_requests", "quote_pages", "search_seeds", "listing_pages", "offer_pages")]
    return missing(spark, *tables, run_dir(spark, "missing_pages"))


def history_backfill(spark: SparkSession, d: str) -> DataFrame:
    """The price history rebuilt from every stored offer page."""
    from pagewright.plans.page_store import history_backfill as backfill

    return backfill(spark, _t(spark, d, "offer_pages"), _t(spark, d, "known_boroughs"), run_dir(spark, "history_backfill"))


# ------------------------------------------------------------------ listing pages and chains


def _listing_parts(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.chains import listing_parts

    return listing_parts(pages_to_parse(_t(spark, d, "listing_pages")))


def _listing_links(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.chains import offer_links as links

    return links(_listing_parts(spark, d))


def next_page_link(spark: SparkSession, d: str) -> DataFrame:
    return _listing_parts(spark, d).select("page_id", "url", "next_url")


def offer_links(spark: SparkSession, d: str) -> DataFrame:
    return _listing_links(spark, d)


def _chain(spark: SparkSession, d: str, job: str):
    from pagewright.operators.chains import offer_links as links
    from pagewright.operators.chains import pagination_chain as walk
    from pagewright.plans.offer_ingest import materialise

    work = run_dir(spark, job)
    parts = materialise(spark, _listing_parts(spark, d), f"{work}/listing_parts")
    return walk(_t(spark, d, "search_seeds"), parts, f"{work}/chain"), links(parts)


def pagination_chain(spark: SparkSession, d: str) -> DataFrame:
    chain, _ = _chain(spark, d, "pagination_chain")
    return chain


def offer_count(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.chains import offer_count as count

    chain, links = _chain(spark, d, "offer_count")
    return count(_t(spark, d, "search_seeds"), chain, links)


def offer_page_lookup(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.plans.offer_ingest import chain_lookup

    lookup, _, _ = chain_lookup(
        spark, _t(spark, d, "search_seeds"), _t(spark, d, "listing_pages"), _t(spark, d, "offer_pages"),
        run_dir(spark, "offer_page_lookup"),
    )
    return lookup


# ------------------------------------------------------------------ offer pages


def _offer_parts(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.offers import offer_parts

    return offer_parts(pages_to_parse(_t(spark, d, "offer_pages")))


def offer_attributes(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.offers import with_attributes

    return with_attributes(_offer_parts(spark, d)).select("page_id", "url", "attrs")


def breadcrumb_tokens(spark: SparkSession, d: str) -> DataFrame:
    return _offer_parts(spark, d).select("page_id", "tokens")


def price_labels(spark: SparkSession, d: str) -> DataFrame:
    return _offer_parts(spark, d).select("page_id", "labels")


def description_paragraphs(spark: SparkSession, d: str) -> DataFrame:
    return _offer_parts(spark, d).select("page_id", "paragraphs")


def attributes_to_columns(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.offers import attributes_to_columns as widen

    return widen(_offer_parts(spark, d))


def trim_strings(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.functions.text import trim_unicode

    attrs = offer_attributes(spark, d).where(F.col("attrs").isNotNull())
    return attrs.select("page_id", F.explode("attrs").alias("attr_key", "raw")).withColumn(
        "trimmed", trim_unicode(F.col("raw"))
    )


def _raw_attribute(spark: SparkSession, d: str, label: str) -> DataFrame:
    attrs = offer_attributes(spark, d)
    raw = F.try_element_at(F.col("attrs"), F.lit(label))
    return attrs.where(raw.isNotNull()).select("page_id", raw.alias("raw"))


def parse_surface(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.functions.numbers import parse_grouped_number

    raw = _raw_attribute(spark, d, "Powierzchnia")
    return raw.withColumn("surface", parse_grouped_number(F.col("raw")).try_cast("decimal(5,2)"))


def parse_rent(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.functions.numbers import parse_grouped_number

    raw = _raw_attribute(spark, d, "Czynsz")
    return raw.withColumn("rent", parse_grouped_number(F.col("raw")).try_cast("decimal(6,2)"))


def parse_floor(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.functions.numbers import parse_floor as floor

    raw = _raw_attribute(spark, d, "Piętro")
    return raw.withColumn("floor_num", floor(F.col("raw")).try_cast("int"))


def parse_first_int(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.functions.numbers import first_digit_run

    attrs = offer_attributes(spark, d).where(F.col("attrs").isNotNull())
    labels = ["Liczba pokoi", "Liczba pięter", "Rok budowy"]
    picked = attrs.select("page_id", F.explode(F.map_filter("attrs", lambda k, v: k.isin(labels))).alias("attr_key", "raw"))
    return picked.withColumn("value", first_digit_run(F.col("raw")).try_cast("int"))


def parse_price(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.functions.numbers import price_from_labels

    return _offer_parts(spark, d).select("page_id", price_from_labels(F.col("labels")).try_cast("decimal(10,2)").alias("price"))


def reject_bad_offers(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Pages that cannot give an offer record, with the reason; the parts of all others are written beside them.

    ``out`` (default: a run folder) receives ``rejected=true`` and ``rejected=false``.
    """
    from pagewright.operators.offers import split_rejects

    return split_rejects(_offer_parts(spark, d), out or run_dir(spark, "reject_bad_offers"))[1]


def _located(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.offers import with_location

    return with_location(_offer_parts(spark, d), _t(spark, d, "known_boroughs"))


def title_and_district(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.offers import title_and_district as split

    return split(_offer_parts(spark, d)).select("page_id", "offer_title", "crumbs", "crumb_count", "district")


def street_from_breadcrumb(spark: SparkSession, d: str) -> DataFrame:
    return _located(spark, d).select("page_id", F.col("street_breadcrumb").alias("street"))


def street_from_title(spark: SparkSession, d: str) -> DataFrame:
    return _located(spark, d).select("page_id", F.col("street_title").alias("street"))


def resolve_borough(spark: SparkSession, d: str) -> DataFrame:
    return _located(spark, d).select("page_id", "borough")


def street_from_description(spark: SparkSession, d: str) -> DataFrame:
    return _located(spark, d).select("page_id", F.col("street_description").alias("street"))


def clean_street(spark: SparkSession, d: str) -> DataFrame:
    return _located(spark, d).select("page_id", F.col("street_description").alias("raw"), "street")


def offer_location(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.functions.text import trim_unicode

    return _located(spark, d).select(
        "page_id",
        trim_unicode(F.col("district")).alias("district"),
        trim_unicode(F.col("borough")).alias("borough"),
        trim_unicode(F.col("street")).alias("street"),
        trim_unicode(F.col("offer_title")).alias("offer_title"),
    )


def _offer_values(spark: SparkSession, d: str, work: str):
    from pagewright.operators.offers import offer_values
    from pagewright.plans.offer_ingest import default_batch_ts, materialise

    pages = _t(spark, d, "offer_pages")
    parts = materialise(spark, _offer_parts(spark, d), f"{work}/offer_parts")
    values = offer_values(parts, _t(spark, d, "known_boroughs"), default_batch_ts(pages))
    return parts, materialise(spark, values, f"{work}/values")


def conform_offer_schema(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.operators.offers import violations

    _, values = _offer_values(spark, d, run_dir(spark, "conform_offer_schema"))
    return violations(values)


def offer_record(spark: SparkSession, d: str) -> DataFrame:
    """Typed records of current offer pages; upload_date is the last fetch time of the table (whole seconds)."""
    from pagewright.operators.offers import typed_records

    _, values = _offer_values(spark, d, run_dir(spark, "offer_record"))
    return typed_records(values)


# ------------------------------------------------------------------ ingest and sinks


def _ingest(spark: SparkSession, d: str, job: str, batch_ts=None):
    from pagewright.plans.offer_ingest import default_batch_ts, run_offer_ingest

    work = run_dir(spark, job)
    pages = _t(spark, d, "offer_pages")
    ts = default_batch_ts(pages, _t(spark, d, "offer_history")) if batch_ts is None else batch_ts
    result = run_offer_ingest(
        spark, _t(spark, d, "search_seeds"), _t(spark, d, "listing_pages"), pages, _t(spark, d, "known_boroughs"),
        ts, work, f"{work}/staging", f"{work}/fallback",
    )
    result.batch_key = int(spark.range(1).select(F.date_format(ts, "yyyyMMddHHmmss")).collect()[0][0])
    return result, work


def offer_ingest(spark: SparkSession, d: str) -> DataFrame:
    """One batch from the stored chains; batch time is after the last fetch and the last stored upload."""
    result, _ = _ingest(spark, d, "offer_ingest")
    return result.batch


def offer_ingest_and_merge(spark: SparkSession, d: str) -> DataFrame:
    """Ingest one batch, then merge it into a history store over offer_history; run twice, append once."""
    from pagewright.sources.sinks import read_staging

    result, work = _ingest(spark, d, "offer_ingest_and_merge")
    staged = read_staging(spark, result.staged_to) if result.staged_to == f"{work}/staging" else result.batch
    batch_key = result.batch_key
    store = HistoryStore(spark, _t(spark, d, "offer_history"), f"{work}/history")
    store.merge(batch_key, staged)
    store.merge(batch_key, staged)
    return store.batch_rows(batch_key)


def staging_overwrite(spark: SparkSession, d: str) -> DataFrame:
    from pagewright.sources.sinks import overwrite_staging, read_staging

    batches = _t(spark, d, "offer_batches")
    first = int(batches.agg(F.min("batch_id")).collect()[0][0])
    _, batch_a = staged_batch(batches, first)
    _, batch_b = staged_batch(batches)
    path = f"{run_dir(spark, 'staging_overwrite')}/staging"
    overwrite_staging(batch_a, path)
    overwrite_staging(batch_b, path)
    return read_staging(spark, path)


def fallback_export(spark: SparkSession, d: str) -> DataFrame:
    """Stage the latest batch where staging cannot be written; it lands in its dated fallback folder."""
    from pagewright.sources.sinks import batch_date_of, read_fallback, stage_batch

    _, batch = staged_batch(_t(spark, d, "offer_batches"))
    work = run_dir(spark, "fallback_export")

    def unavailable_staging(df, path):
        raise ConnectionError(f"staging table at {path} is not reachable")

    stage_batch(batch, f"{work}/staging", f"{work}/fallback", write_staging=unavailable_staging)
    return read_fallback(spark, f"{work}/fallback", batch_date_of(batch))


def jdbc_load(spark: SparkSession, d: str) -> DataFrame:
    """Load the latest batch into an embedded in-process Derby table and read it back."""
    from pagewright.sources.sinks import load_jdbc, read_jdbc

    _, batch = staged_batch(_t(spark, d, "offer_batches"))
    url = "jdbc:derby:memory:pagewright_staging;create=true"
    load_jdbc(batch, url, "OFFERS_TMP")
    rows = read_jdbc(spark, url, "OFFERS_TMP")
    out = f"{run_dir(spark, 'jdbc_load')}/readback"
    rows.write.parquet(out)
    return spark.read.parquet(out)


def offer_tables(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Set the lasting offer tables up anew, load them, and report the rules and contents of every column."""
    from pagewright.sources.offer_tables import HISTORY, STAGING, recreate_tables

    _, staged = staged_batch(_t(spark, d, "offer_batches"))
    tables = recreate_tables(spark, _t(spark, d, "offer_history"), staged, root)
    return tables.column_report(HISTORY).unionByName(tables.column_report(STAGING))


# ------------------------------------------------------------------ streams


def offer_batch_stream_merge(spark: SparkSession, d: str) -> DataFrame:
    """offer_batches read as a stream and merged batch by batch; restarted once from its checkpoint."""
    from pagewright.streaming.batches import run_batch_merge

    work = run_dir(spark, "offer_batch_stream_merge")
    store = HistoryStore(spark, _t(spark, d, "offer_history"), f"{work}/history")
    run_batch_merge(spark, d, store, f"{work}/checkpoint", file_glob="offer_batches.parquet")
    return run_batch_merge(spark, d, store, f"{work}/checkpoint", file_glob="offer_batches.parquet")


def quote_page_stream_report(spark: SparkSession, d: str) -> DataFrame:
    """quote_pages read as a stream; the per-ticker report is kept current and read back at the end."""
    from pagewright.streaming.pages import QuoteReportStream, page_stream, run_page_stream

    work = run_dir(spark, "quote_page_stream_report")
    processor = QuoteReportStream(spark, _t(spark, d, "quote_requests"), work)
    run_page_stream(page_stream(spark, d, "quote_pages.parquet"), processor, f"{work}/checkpoint")
    return processor.report()


def offer_page_stream_upsert(spark: SparkSession, d: str) -> DataFrame:
    """offer_pages read as a stream; one record per offer link, upserted from each url's current page."""
    from pagewright.streaming.pages import OfferUpsertStream, page_stream, run_page_stream

    work = run_dir(spark, "offer_page_stream_upsert")
    processor = OfferUpsertStream(spark, _t(spark, d, "known_boroughs"), work)
    run_page_stream(page_stream(spark, d, "offer_pages.parquet"), processor, f"{work}/checkpoint")
    return processor.records()


# ------------------------------------------------------------------ price model


def offer_price_model(spark: SparkSession, d: str) -> DataFrame:
    """Price per m2 learned from current priced offers, estimated for unpriced current and staged ones."""
    from pagewright.plans.price_model import offer_price_model as model

    return model(_t(spark, d, "offer_history"), _t(spark, d, "offer_batches"))
