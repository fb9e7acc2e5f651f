"""Page extraction: the one Python stage of the library.

Spark has no HTML parser (``xpath`` functions reject ordinary HTML), so each
page is parsed once inside ``mapInArrow``: Arrow batches of ``(keys..., html)``
go to the Python worker, which returns only raw strings and arrays of strings.
Everything after that -- splitting, trimming, typing, the street rules -- is
done with built-in column expressions in the JVM.

Callers should filter and prune pages *before* calling these functions:
filters do not cross a ``mapInArrow`` boundary, and every byte of html shipped
to Python costs serialisation. Pages are parsed where they lie;
:func:`pagewright.sources.pages.pages_to_parse` deals them to enough tasks.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pagewright.operators import htmltree
from pagewright.operators.htmltree import (
    link_with_href,
    link_with_href_and_no_class,
    parse,
    tag_is,
    tag_with_class,
    tag_with_exact_class,
)

# Ship the per-page helpers with the tasks, so executors need no install.
cloudpickle.register_pickle_by_value(htmltree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Literal content markers: the html before them is navigation and adverts.
QUOTE_TABLE_MARKER = '<table class="qTableFull">'
LISTING_MARKER = '<div class="listing-title">'

# Selectors of the quote, listing and offer page layouts.
QUOTE_TABLE_CLASS = "qTableFull"
PAGER_NEXT_CLASS = "pager-next"
OFFER_ITEM_CLASS = "offer-item-details"
OVERVIEW_SECTION_CLASS = "section-overview"
BREADCRUMB_CLASS = "breadcrumb css-1ry41wf"
PRICE_HEADER_CLASS = "css-jcl595"
PRICE_LABEL_CLASS = "css-1vr19r7"
DESCRIPTION_SECTION_CLASS = "section-description"

STRING_ARRAY = T.ArrayType(T.StringType())

_TABLE_END = re.compile(r"</table\s*>", re.I)


# ---------------------------------------------------------------- page helpers


def quote_table(html: str, table_class: str = QUOTE_TABLE_CLASS):
    """Rows of td texts of the first ``table`` whose class list holds ``table_class``.

    Returns None when there is no such table. A ``tr`` without ``td`` gives [].
    When everything from the start to the first ``</table>`` proves to be a plain
    table, the rest of the page cannot change it, so it is not parsed.
    """
    if html.startswith("<table"):
        end = _TABLE_END.search(html)
        rows = htmltree.plain_table_rows(html[: end.end()]) if end is not None else None
        if rows is not None and parse(html[: html.index(">") + 1]).find(tag_with_class("table", table_class)):
            return rows
    table = parse(html).find(tag_with_class("table", table_class))
    if table is None:
        return None
    return [[td.text() for td in tr.find_all(tag_is("td"))] for tr in table.find_all(tag_is("tr"))]


def listing_parts(html: str):
    """(next_url, offer_links) of a search-result page."""
    root = parse(html)
    next_url = None
    for li in root.find_all(tag_with_class("li", PAGER_NEXT_CLASS)):
        link = li.find(link_with_href_and_no_class)
        if link is not None:
            next_url = link.attrs["href"]
    links = []
    for block in root.find_all(tag_with_class("div", OFFER_ITEM_CLASS)):
        link = block.find(link_with_href)
        if link is not None:
            links.append(link.attrs["href"])
    return next_url, links


def offer_parts(html: str):
    """(overview item texts, breadcrumb tokens, price labels, description paragraphs).

    Each part is None when its container is missing.
    """
    root = parse(html)
    overview = root.find(tag_with_class("section", OVERVIEW_SECTION_CLASS))
    items = None if overview is None else [li.text() for li in overview.find_all(tag_is("li"))]

    crumbs_list = root.find(tag_with_exact_class("ul", BREADCRUMB_CLASS))
    tokens = None
    if crumbs_list is not None:
        tokens = []
        for li in crumbs_list.find_all(tag_is("li")):
            link = li.find(link_with_href)
            if link is not None:
                tokens.append(link.text())
            span = li.find(tag_is("span"))
            if span is not None:
                tokens.append(span.text())

    header = root.find(tag_with_class("header", PRICE_HEADER_CLASS))
    labels = None if header is None else [d.text() for d in header.find_all(tag_with_class("div", PRICE_LABEL_CLASS))]

    description = root.find(tag_with_class("section", DESCRIPTION_SECTION_CLASS))
    paragraphs = None if description is None else [p.text() for p in description.find_all(tag_is("p"))]
    return items, tokens, labels, paragraphs


# ---------------------------------------------------------------- Spark stages


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    raise TypeError(f"unsupported extracted type {dt}")


def _map_pages(pages: DataFrame, html_col: str, keep: list[str], out_fields: list[T.StructField], page_fn) -> DataFrame:
    """Run ``page_fn(html) -> tuple`` over every row; keep columns pass through untouched.

    A null html gives a tuple of nulls.
    """
    keep_fields = [pages.schema[c] for c in keep]
    out_schema = T.StructType(keep_fields + out_fields)
    out_names = [f.name for f in out_fields]
    out_types = [_arrow_type(f.dataType) for f in out_fields]
    width = len(out_fields)

    def run(batches):
        for batch in batches:
            html = batch.column(batch.schema.get_field_index(html_col)).to_pylist()
            columns = [[] for _ in range(width)]
            for doc in html:
                parts = (None,) * width if doc is None else page_fn(doc)
                if width == 1:
                    parts = (parts,)
                for i in range(width):
                    columns[i].append(parts[i])
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            arrays += [pa.array(col, type=t) for col, t in zip(columns, out_types)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + out_names)

    return pages.select(*keep, html_col).mapInArrow(run, out_schema)


def extract_quote_tables(pages: DataFrame, html_col: str = "sliced", keep=("page_id",)) -> DataFrame:
    """Add ``rows: array<array<string>>``, the td texts of each tr of the quote table."""
    fields = [T.StructField("rows", T.ArrayType(STRING_ARRAY))]
    return _map_pages(pages, html_col, list(keep), fields, quote_table)


def extract_listing_parts(pages: DataFrame, html_col: str = "sliced", keep=("page_id", "url")) -> DataFrame:
    """Add ``next_url: string`` and ``links: array<string>`` of each search-result page."""
    fields = [T.StructField("next_url", T.StringType()), T.StructField("links", STRING_ARRAY)]
    return _map_pages(pages, html_col, list(keep), fields, listing_parts)


def extract_offer_parts(pages: DataFrame, html_col: str = "html", keep=("page_id", "url")) -> DataFrame:
    """Add the raw offer parts: ``overview_items``, ``tokens``, ``labels``, ``paragraphs``."""
    fields = [
        T.StructField("overview_items", STRING_ARRAY),
        T.StructField("tokens", STRING_ARRAY),
        T.StructField("labels", STRING_ARRAY),
        T.StructField("paragraphs", STRING_ARRAY),
    ]
    return _map_pages(pages, html_col, list(keep), fields, offer_parts)
