"""Naive reference implementations of field and HTML parsing, written independently to cross-check the library."""

import re
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

Listing = namedtuple(
    "Listing", "house_id price street city state zip_code bedrooms bathrooms sqft"
)


def parse_int(text: str) -> int | None:
    """Parse a 32-bit integer, or return None if it is invalid. A blank string or bare sign parses as 0."""
    text = text.strip(" ")
    digits = text[1:] if text[:1] in ("+", "-") else text
    if any(char not in "0123456789" for char in digits):
        return None
    value = int(text) if digits else 0
    return value if -(2**31) <= value < 2**31 else None


def house_id(link: str | None) -> str | None:
    """Extract the house ID from a listing link."""
    path, *rest = re.split("_zpid", link or "", flags=re.IGNORECASE | re.ASCII)
    return (path.rpartition("/")[2] or None) if rest and "/" in path else None


def price(text: str | None) -> int | None:
    """Parse a price string into whole dollars."""
    return (
        None
        if text is None
        else parse_int(
            "".join("000" if c in "kK" else c for c in text if c not in "$,+")
        )
    )


def parse_address(text: str | None) -> tuple:
    """Split an address into street, city, state and zip code."""
    if text is None:
        return None, None, None, None
    street, *rest = text.split(",", 2)
    city, state = (
        (rest[0].lstrip(" "), rest[1][:3].lstrip(" "))
        if len(rest) == 2
        else (None, None)
    )
    return street, city, state, text[-5:] if len(text) >= 5 else None


def details(text: str | None) -> tuple:
    """Parse bedrooms, bathrooms and square footage from the details text."""
    text = "".join(char.lower() if char.isascii() else char for char in text or "")
    before, separator, after = text.partition(" ba")
    first_word = text.partition(" ")[0]
    if " bd" in text and first_word.isascii() and first_word.isdigit():
        bedrooms = parse_int(first_word)
    else:
        bedrooms = 0 if separator and "studio" in before else None
    bathrooms = parse_int(before[-1]) if separator and before else None
    has_area = "sqft" in after and "sqft" not in before and "--" not in after
    return (
        bedrooms,
        bathrooms,
        parse_int(after.partition("sqft")[0].replace(",", "")) if has_area else None,
    )


def clean_listings(cards: Iterable[tuple]) -> list[Listing]:
    """Parse (price, address, details, link) cards, keep the first per house ID, then drop listings with nulls.

    The cards must be in arrival order.
    """
    first_by_id = {}
    for price_text, address_text, details_text, link in cards:
        listing = Listing(
            house_id(link),
            price(price_text),
            *parse_address(address_text),
            *details(details_text)
        )
        first_by_id.setdefault(listing.house_id, listing)
    return [listing for listing in first_by_id.values() if None not in listing]


def clean_raw_listings(raw_rows: Iterable[tuple]) -> list[Listing]:
    """Apply ``clean_listings`` to rows of the raw table, in arrival order."""
    return clean_listings(row[1:5] for row in sorted(raw_rows, key=lambda row: row[0]))


def normalize_place_name(name: str) -> str:
    """Lowercase a place name and strip trailing spaces for matching."""
    return name.rstrip(" ").lower()


@dataclass
class Node:
    """An HTML element with its child elements and text nodes."""

    tag: str
    attributes: dict[str, str]
    children: list = field(default_factory=list)

    def descendants(self, tag: str) -> Iterator["Node"]:
        """Yield the descendants with the given tag, in document order."""
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag:
                    yield child
                yield from child.descendants(tag)

    def first(self, tag: str, predicate: Callable[[dict], bool]) -> "Node | None":
        """Return the first descendant with the given tag whose attributes satisfy the predicate, or None."""
        return next(
            (node for node in self.descendants(tag) if predicate(node.attributes)), None
        )

    def text(self) -> str:
        """Return the concatenated text of this element and its descendants."""
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("", {})]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(node)
        if tag not in ("br", "img", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse_html(html: str | None) -> Node:
    """Parse a page with the standard library's HTML parser and return the root node."""
    builder = _TreeBuilder()
    # HTMLParser would decode the "&copy" in an attribute's "&copy=2", which the HTML spec leaves undecoded.
    builder.feed(
        re.sub(
            "<[A-Za-z][^>]*",
            lambda match: re.sub("&(?=[A-Za-z0-9]+=)", "&amp;", match[0]),
            html or "",
        )
    )
    builder.close()
    return builder.path[0]


def extract_listing_cards(html: str | None) -> list[tuple]:
    """Extract the price, address, details and link of each listing card."""
    rows = []
    for card in parse_html(html).descendants("div"):
        if "home-card" in card.attributes.get("class", "").split():
            nodes = (
                card.first(
                    "span", lambda attrs: attrs.get("data-test") == "card-price"
                ),
                card.first(
                    "address", lambda attrs: attrs.get("data-test") == "card-addr"
                ),
                card.first(
                    "ul", lambda attrs: "home-facts" in attrs.get("class", "").split()
                ),
            )
            link = card.first("a", lambda attrs: "href" in attrs)
            rows.append(
                (
                    *(node and node.text() for node in nodes),
                    link and link.attributes["href"],
                )
            )
    return rows


def extract_list_links(html: str | None) -> list[tuple]:
    """Extract the href and text of the first link in each list item."""
    links = (
        item.first("a", lambda attrs: "href" in attrs)
        for item in parse_html(html).descendants("li")
    )
    return [
        (link.attributes["href"], link.text()) if link else (None, None)
        for link in links
    ]


def extract_facts(html: str | None) -> list[str] | None:
    """Extract the text of each fact on a detail page."""
    spans = parse_html(html).descendants("span")
    texts = [
        span.text()
        for span in spans
        if span.attributes.get("class") == "fact-text fact-value"
    ]
    return None if html is None else texts


def get_successful_searches(log: list) -> list:
    """Return the search fetches with HTTP status 200, in arrival order."""
    return sorted(
        row
        for row in log
        if row.url_template is not None and row.page is not None and row.status == 200
    )


def get_searches_before_refusal(log: list) -> list:
    """Return the successful searches with no HTTP 403 on an earlier page of the same crawl and URL template."""

    def precedes(refusal, row) -> bool:
        return (refusal.crawl_id, refusal.url_template) == (
            row.crawl_id,
            row.url_template,
        ) and refusal.page < row.page

    refusals = [row for row in log if row.status == 403 and row.page is not None]
    return [
        row
        for row in get_successful_searches(log)
        if not any(precedes(refusal, row) for refusal in refusals)
    ]


def build_card_rows(fetches: list) -> list[tuple]:
    """Build one row per listing card, prefixed with its fetch ID and 1-based position on the page."""
    return [
        (row.fetch_id, position, *card)
        for row in fetches
        for position, card in enumerate(extract_listing_cards(row.html), 1)
    ]
