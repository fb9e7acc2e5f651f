"""A small element tree over the standard library's ``html.parser`` tokenizer.

This is the per-page helper that runs inside the Arrow-batched extraction
stage (see :mod:`pagewright.operators.extract`). It builds the same tree a
lenient HTML tree builder does: a start tag opens an element, void elements
close at once, an end tag closes the most recent open element of that name
(and everything opened after it), and an end tag with no open element of its
name is ignored. Text is the concatenation of descendant text nodes with
entities decoded; comments and the contents of ``script``, ``style`` and
``template`` elements are not text.

Only the selections the page extractors need are offered: first / all
descendants matching a predicate, in document order.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Elements that never have content, so their start tag also closes them.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source "
    "track wbr basefont bgsound command frame image isindex nextid spacer".split()
)

# Elements whose text content is code or markup, not page text.
NON_TEXT_CONTAINERS = frozenset(["script", "style", "template"])


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return value.split() if value else []

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def text(self) -> str:
        out: list[str] = []
        _collect_text(self, out)
        return "".join(out)

    def iter_descendants(self):
        """Descendant elements in document order (pre-order)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            kids = [c for c in node.children if isinstance(c, Element)]
            stack.extend(reversed(kids))

    def find(self, pred):
        for node in self.iter_descendants():
            if pred(node):
                return node
        return None

    def find_all(self, pred) -> list["Element"]:
        return [node for node in self.iter_descendants() if pred(node)]


class _Text(str):
    """A visible text node."""

    __slots__ = ()


class _HiddenText(str):
    """Text inside script, style or template elements; kept in the tree, not in text()."""

    __slots__ = ()


def _collect_text(node: Element, out: list[str]) -> None:
    stack = node.children[::-1]
    while stack:
        child = stack.pop()
        if isinstance(child, Element):
            stack += child.children[::-1]
        elif isinstance(child, _Text):
            out.append(child)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack: list[Element] = [self.root]
        self.hidden_depth = 0

    def _open(self, tag, attrs, self_closing):
        element = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(element)
        if tag in VOID_ELEMENTS or self_closing:
            return
        self.stack.append(element)
        if tag in NON_TEXT_CONTAINERS:
            self.hidden_depth += 1

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        if tag in VOID_ELEMENTS:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                for closed in self.stack[i:]:
                    if closed.tag in NON_TEXT_CONTAINERS:
                        self.hidden_depth -= 1
                del self.stack[i:]
                return

    def handle_data(self, data):
        node = _HiddenText(data) if self.hidden_depth else _Text(data)
        self.stack[-1].children.append(node)


def parse(html: str) -> Element:
    """Parse an HTML document (or fragment) into an element tree."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def tag_with_class(tag: str, class_name: str):
    """Predicate: element ``tag`` whose class list contains ``class_name``."""
    return lambda e: e.tag == tag and class_name in e.classes()


def tag_with_exact_class(tag: str, class_value: str):
    """Predicate: element ``tag`` whose class attribute equals ``class_value``."""
    return lambda e: e.tag == tag and e.attrs.get("class") == class_value


def tag_is(tag: str):
    return lambda e: e.tag == tag


def link_with_href(e: Element) -> bool:
    return e.tag == "a" and "href" in e.attrs


def link_with_href_and_no_class(e: Element) -> bool:
    return e.tag == "a" and "href" in e.attrs and not e.attrs.get("class", "").strip()


# ------------------------------------------------------------ plain tables
#
# A table made only of tr / td / th tags with double-quoted attributes and
# cells holding plain text (no '<') has one reading: each tr's td texts. A
# validating full match proves that shape, after which two findall calls give
# exactly what the tree builder gives.

_ATTR = r'(?:\s+[a-zA-Z_:][-a-zA-Z0-9_:.]*="[^"<>]*")*\s*'
_PLAIN_TABLE = re.compile(
    r"<table" + _ATTR + r">(?:\s*<tr" + _ATTR + r">(?:\s*<(t[dh])" + _ATTR + r">[^<]*</\1>)*\s*</tr>)*\s*</table\s*>"
)
_TR_BODY = re.compile(r"<tr[^>]*>(.*?)</tr>", re.S)
_TD_TEXT = re.compile(r"<td[^>]*>([^<]*)</td>")


def plain_table_rows(table_html: str):
    """td texts per tr of a table in the plain shape above, or None when it has another shape."""
    if _PLAIN_TABLE.fullmatch(table_html) is None:
        return None
    return [[unescape(text) for text in _TD_TEXT.findall(body)] for body in _TR_BODY.findall(table_html)]
