"""Page extraction: round trips through rendered html, the fast path, and foreign pages."""

from __future__ import annotations

import html as html_lib
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pagewright.operators import htmltree
from pagewright.operators.extract import QUOTE_TABLE_MARKER, extract_quote_tables, listing_parts, offer_parts, quote_table


def render_table(rows):
    cells = "".join("<tr>" + "".join(f"<td>{html_lib.escape(c)}</td>" for c in row) + "</tr>" for row in rows)
    return f'<div>menu</div>{QUOTE_TABLE_MARKER}<tr><th>Data</th></tr>{cells}</table><p>after</p>'


def test_quote_table_round_trip(spark):
    rnd = random.Random(3)
    pages = []
    for page_id in range(20):
        rows = [[f"{rnd.randint(1, 28)}.{rnd.randint(1, 12)}.2024", "1 020.50", "a & b", "<x>", "", " ", "-"]
                for _ in range(rnd.randint(0, 5))]
        pages.append((page_id, render_table(rows), rows))
    df = spark.createDataFrame([(p, h) for p, h, _ in pages], "page_id long, html string")
    sliced = df.select("page_id", F.substr("html", F.instr("html", QUOTE_TABLE_MARKER)).alias("sliced"))
    got = {r["page_id"]: r["rows"] for r in extract_quote_tables(sliced).collect()}
    for page_id, _, rows in pages:
        assert got[page_id] == [[]] + rows


def test_fast_path_equals_tree(data_root):
    table = pq.read_table(f"{data_root}/odd/quote_pages.parquet", columns=["html"]).column("html").to_pylist()
    for doc in table:
        if doc is None or QUOTE_TABLE_MARKER not in doc:
            continue
        sliced = doc[doc.index(QUOTE_TABLE_MARKER):]
        tree = htmltree.parse(sliced).find(htmltree.tag_with_class("table", "qTableFull"))
        slow = [[td.text() for td in tr.find_all(htmltree.tag_is("td"))] for tr in tree.find_all(htmltree.tag_is("tr"))]
        assert quote_table(sliced) == slow


def test_tree_rules():
    doc = ("<ul class='breadcrumb css-1ry41wf'><li><a href='/a'>A</a></li><li><a>no href</a><span>T</span></li></ul>"
           "<section class='section-overview x'><ul><li>Rynek: wtórny</li><li>bez dwukropka</li></ul></section>"
           "<header class='css-jcl595'><div class='css-1vr19r7'>1 zł</div><div class='css-m2'>2 zł/m²</div></header>"
           "<script>var s = '</p>';</script><!-- <p>comment</p> -->")
    items, tokens, labels, paragraphs = offer_parts(doc)
    assert items == ["Rynek: wtórny", "bez dwukropka"]
    assert tokens == ["A", "T"]
    assert labels == ["1 zł"]
    assert paragraphs is None
    nxt, links = listing_parts(
        "<div class='offer-item-details'><a>x</a><a href='/o1'>y</a></div><div class='offer-item-details'><b>no link</b></div>"
        "<li class='pager-next'><a class='disabled' href='/bad'>›</a></li><li class='pager-next'><a href='/p2'>›</a></li>"
        "<li class='pager-next disabled'><span>›</span></li>"
    )
    assert links == ["/o1"] and nxt == "/p2"


def test_foreign_pages_parse(data_root):
    # Pages from another site with unclosed tags, entities and comments must parse without error.
    table = pq.read_table(f"{data_root}/sf0.001/pages.parquet", columns=["html"]).column("html").to_pylist()
    for doc in table[:200]:
        if doc is not None:
            offer_parts(doc)
            listing_parts(doc)


def test_plain_table_path_declines_other_shapes():
    assert htmltree.plain_table_rows('<table class="q"><tr><td>1 &amp; 2</td><th>h</th></tr></table>') == [["1 & 2"]]
    # Markup outside the plain shape must go to the tree builder.
    assert htmltree.plain_table_rows('<table class="q"><tr><td a="1>2">x</td></tr></table>') is None
    assert htmltree.plain_table_rows('<table class="q"><tr><td><b>x</b></td></tr></table>') is None
    assert htmltree.plain_table_rows('<table class="q"><tr><td>x</tr></table>') is None
    assert quote_table('<table class="qTableFull"><tr><td><b>x</b> y</td></tr></table>') == [["x y"]]
