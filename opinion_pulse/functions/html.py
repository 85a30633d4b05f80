"""Headline extraction from archive pages.

Pages are parsed leniently with the standard library's ``html.parser`` into a
small node tree (elements, text nodes, comments); script and style contents
are text, never markup. Arrow UDFs expose what the Spark jobs need: the items of
a list-layout container, and the visible text of a page. They hand on a few pages
at a time, so a worker's memory does not follow the size of its input. Everything
after that (splitting, cutting, keyword tests, joins) runs as native Spark
expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinion_pulse.config import LIST_CHILD_INDEX, LIST_CONTAINER_CLASS, LIST_CONTAINER_TAG

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose text is not part of the visible page text.
NON_VISIBLE = frozenset({"script", "style"})


class _Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]) -> None:
        self.tag = tag
        self.attrs = attrs
        self.children: list = []


class _Comment(str):
    """A comment node; it has no text content."""


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Element("#document", {})
        self.stack = [self.root]

    def _append(self, node) -> None:
        self.stack[-1].children.append(node)

    def handle_starttag(self, tag, attrs):
        el = _Element(tag, {k: (v or "") for k, v in attrs})
        self._append(el)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._append(_Element(tag, {k: (v or "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and type(children[-1]) is str:
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self._append(_Comment(data))


def parse_html(html: str) -> _Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _text_content(node) -> str:
    if isinstance(node, _Comment):
        return ""
    if isinstance(node, str):
        return node
    if node.tag in NON_VISIBLE:
        return ""
    parts: list[str] = []
    stack = [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, _Comment):
            continue
        elif isinstance(child, str):
            parts.append(child)
        elif child.tag not in NON_VISIBLE:
            stack.append(iter(child.children))
    return "".join(parts)


def _find_container(root: _Element, tag: str, css_class: str | None) -> _Element | None:
    stack = [iter(root.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, _Element):
            if child.tag == tag and (css_class is None or css_class in child.attrs.get("class", "").split()):
                return child
            stack.append(iter(child.children))
    return None


def list_items(
    html: str | None,
    tag: str = LIST_CONTAINER_TAG,
    css_class: str | None = LIST_CONTAINER_CLASS,
    child: int = LIST_CHILD_INDEX,
) -> list[tuple[int, str]]:
    """``(position, text)`` of each child node of the container's ``child``-th child node.

    The container is the first ``tag`` element whose class has the token
    ``css_class``. Text nodes count as child nodes; children whose text is
    empty or white space give nothing.
    """
    if html is None:
        return []
    container = _find_container(parse_html(html), tag, css_class)
    if container is None or len(container.children) <= child:
        return []
    node = container.children[child]
    if not isinstance(node, _Element):
        return []
    out = []
    for pos, item in enumerate(node.children):
        text = _text_content(item)
        if text and not text.isspace():
            out.append((pos, text))
    return out


def page_text(html: str | None) -> str | None:
    """All visible text nodes of the page in order, entities decoded, nothing added between."""
    if html is None:
        return None
    return _text_content(parse_html(html))


ITEMS = T.ArrayType(
    T.StructType([T.StructField("position", T.IntegerType()), T.StructField("title", T.StringType())])
)
PAGE_PARTS = T.StructType([T.StructField("items", ITEMS), T.StructField("text", T.StringType())])
_ARROW_ITEMS = pa.list_(pa.struct([("position", pa.int32()), ("title", pa.string())]))
_ARROW_PAGE_PARTS = pa.struct([("items", _ARROW_ITEMS), ("text", pa.string())])
#: Pages whose texts and results a worker holds as Python objects.
PAGES_AT_ONCE = 64


def parse_pages(batches: Iterator[pa.Array], parse: Callable, kind: pa.DataType) -> Iterator[pa.Array]:
    """``parse`` of every value, in arrays of at most ``PAGES_AT_ONCE``."""
    for batch in batches:
        for first in range(0, len(batch), PAGES_AT_ONCE):
            yield pa.array([parse(page) for page in batch.slice(first, PAGES_AT_ONCE).to_pylist()], kind)


def _items(html: str | None, *rule) -> list[dict]:
    return [{"position": p, "title": t} for p, t in list_items(html, *rule)]


def list_items_udf_for(tag: str = LIST_CONTAINER_TAG, css_class: str | None = LIST_CONTAINER_CLASS, child: int = LIST_CHILD_INDEX):
    """Arrow UDF returning ``array<struct<position, title>>`` for a container rule.

    ``css_class=None`` takes the first ``tag`` element whatever its class.
    """

    def items(html: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return parse_pages(html, lambda h: _items(h, tag, css_class, child), _ARROW_ITEMS)

    return F.arrow_udf(items, ITEMS).asNondeterministic()


list_items_udf = list_items_udf_for()


@F.arrow_udf(T.StringType())
def page_text_udf(html: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return parse_pages(html, page_text, pa.string())


page_text_udf = page_text_udf.asNondeterministic()


def _page_parts(page: dict) -> dict:
    html, layout = page["html"], page["layout"]
    return {"items": _items(html) if layout == "list" else None, "text": page_text(html) if layout == "delimited" else None}


@F.arrow_udf(PAGE_PARTS)
def page_parts_udf(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Of structs of ``html`` and ``layout``: the container's items of list-layout pages and the text of delimited ones."""
    return parse_pages(pages, _page_parts, _ARROW_PAGE_PARTS)


page_parts_udf = page_parts_udf.asNondeterministic()
