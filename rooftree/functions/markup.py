"""Extract elements from possibly malformed HTML. This is the only Python code that runs per row.

Comments, scripts and styles are skipped. Tag and attribute names are case-insensitive. An unclosed element ends with
its parent or the page, and unmatched end tags are ignored. Entities are decoded in both text and attributes.
"""

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from html.entities import html5
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of pages whose results are buffered as Python objects before conversion to Arrow.
PAGES_PER_CHUNK = 64

# HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Splits a page on all markup, capturing only the start and end tags of ordinary elements.
_MARKUP = re.compile(
    r"""<(?: (?i: script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*>|\Z)
                | style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*>|\Z) )
           | (/?[A-Za-z][^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+>?)
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"/?([^\s/>]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ENTITY_NAME = re.compile(r"&([A-Za-z][A-Za-z0-9]*[;=]?)")
_WORD = re.compile(r"\S+", re.ASCII)

# A matched element: (start text node index, exclusive end index, value of the selector's ``read`` attribute).
Element = tuple[int, int, str | None]


@dataclass(frozen=True)
class Selector:
    """Match elements by ``tag``. If set, ``attribute`` must be present and contain ``token`` or equal ``equals``.

    An element's value is its inner text, concatenated without a separator, or the attribute named by ``read``.
    """

    tag: str
    attribute: str | None = None
    token: str | None = None
    equals: str | None = None
    read: str | None = None

    def accepts(self, attributes: Mapping[str, str]) -> bool:
        """Return whether the attributes satisfy this selector. The tag name is not checked."""
        if self.attribute is None:
            return True
        value = attributes.get(self.attribute.lower())
        return (
            value is not None
            and self.equals in (None, value)
            and self.token in (None, *_WORD.findall(value))
        )


@dataclass(frozen=True)
class CardLayout:
    """Selectors for a site's listing cards and for the descendant element that holds each field."""

    card: Selector
    fields: Mapping[str, Selector]


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Out-of-range numeric entities are truncated first, as Python rejects very long integers."""
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text


def _decode_attribute(value: str) -> str:
    """Like ``_decode_entities``, but match only complete entity names, so ``?a=1&copy=2&region=5`` is unchanged."""
    return _decode_entities(
        _ENTITY_NAME.sub(
            lambda match: match[0] if match[1] in html5 else f"&amp;{match[1]}", value
        )
    )


def _build_scanner(
    selectors: Sequence[Selector],
) -> Callable[[str], tuple[list[str], list[list[Element]]]]:
    """Build a function that returns a page's text nodes and, per selector, the node range of each match."""

    @lru_cache(maxsize=4096)
    def parse_tag(tag: str) -> tuple[str, bool, bool, Sequence]:
        """Return the tag name, whether it opens an element, whether it closes one, and its selector matches."""
        name_match = _TAG_NAME.match(tag)
        name = name_match[1].lower()
        is_complete = tag.endswith(">")
        if tag.startswith("/") or not is_complete:
            return name, False, is_complete, ()
        attributes, unquoted = {}, ""
        for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            tag, name_match.end()
        ):
            attributes[key.lower()] = _decode_attribute(
                double_quoted or single_quoted or unquoted
            )
        matches = [
            (index, selector.read and attributes.get(selector.read.lower()))
            for index, selector in enumerate(selectors)
            if selector.tag.lower() == name and selector.accepts(attributes)
        ]
        return (
            name,
            True,
            name in VOID_TAGS or (tag.endswith("/>") and not unquoted.endswith("/")),
            matches,
        )

    def scan(html: str) -> tuple[list[str], list[list[Element]]]:
        tokens = _MARKUP.split(html)
        text_nodes = tokens[::2]
        ends = [len(text_nodes)] * len(text_nodes)
        starts = [[] for _ in selectors]
        ancestors, open_counts = [], defaultdict(int)
        for position, tag in enumerate(tokens[1::2], 1):
            if tag is None:
                continue
            name, is_opening, is_closing, matches = parse_tag(tag)
            if is_opening:
                ancestors.append((name, position))
                open_counts[name] += 1
                for index, attribute in matches:
                    starts[index].append((position, attribute))
            if is_closing and open_counts[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, start = ancestors.pop()
                    open_counts[closed_name] -= 1
                    ends[start] = position
        return text_nodes, [
            [(start, ends[start], attribute) for start, attribute in matched]
            for matched in starts
        ]

    return scan


def _get_element_value(
    selector: Selector, element: Element, text_nodes: list[str]
) -> str | None:
    start, end, attribute = element
    if selector.read:
        return attribute
    text = "".join(text_nodes[start:end])
    return (
        "".join(map(_decode_entities, text_nodes[start:end])) if "&" in text else text
    )


def _first_value_in_card(
    card: Element, selector: Selector, elements: list[Element], text_nodes: list[str]
) -> str | None:
    index = bisect_right(elements, card[0], key=itemgetter(0))
    is_in_card = index < len(elements) and elements[index][0] < card[1]
    return (
        _get_element_value(selector, elements[index], text_nodes)
        if is_in_card
        else None
    )


def _parse_pages(
    pages: pa.Array,
    parse_page: Callable[[str | None], list | None],
    item_type: pa.DataType,
) -> pa.Array:
    """Apply ``parse_page`` to each page. Pages are converted to Python strings one at a time to limit memory use."""
    list_type = pa.list_(item_type)
    chunks = (
        pages.slice(start, PAGES_PER_CHUNK)
        for start in range(0, len(pages), PAGES_PER_CHUNK)
    )
    results = [
        pa.array([parse_page(page.as_py()) for page in chunk], list_type)
        for chunk in chunks
    ]
    return pa.chunked_array(results, list_type).combine_chunks()


def make_values_extractor(selector: Selector) -> Callable:
    """Create an Arrow UDF that extracts the values of all matching elements in document order. Null returns null."""

    def select_values(pages: pa.Array) -> pa.Array:
        scan = _build_scanner([selector])

        def parse_values(html: str | None) -> list[str | None] | None:
            if html is None:
                return None
            text_nodes, (elements,) = scan(html)
            return [
                _get_element_value(selector, element, text_nodes)
                for element in elements
            ]

        return _parse_pages(pages, parse_values, pa.string())

    return F.arrow_udf(select_values, "array<string>")


def make_cards_extractor(layout: CardLayout) -> Callable:
    """Create an Arrow UDF that extracts one struct per card in document order. Null returns an empty array."""
    names = list(layout.fields)
    selectors = list(layout.fields.values())

    def select_cards(pages: pa.Array) -> pa.Array:
        scan = _build_scanner([layout.card, *selectors])

        def parse_cards(html: str | None) -> list[tuple]:
            text_nodes, (cards, *fields) = scan(html or "")
            return [
                tuple(
                    _first_value_in_card(card, *field, text_nodes)
                    for field in zip(selectors, fields)
                )
                for card in cards
            ]

        return _parse_pages(
            pages, parse_cards, pa.struct([(name, pa.string()) for name in names])
        )

    return F.arrow_udf(
        select_cards,
        f"array<struct<{', '.join(f'`{name}`: string' for name in names)}>>",
    )
