"""Tests for the jobs that parse stored pages, checked against a brute-force reference parser."""

import re
from collections import defaultdict
from datetime import datetime
from statistics import fmean

import pytest

from rooftree.functions.markup import CardLayout, Selector
from rooftree.operators.crawl import (
    LISTING_CARD_LAYOUT,
    ForbiddenPageCutoffs,
    explode_cards,
    parse_reachable_pages,
)
from rooftree.plans import crawl
from rooftree.sources.schemas import FETCH_LOG, PAGES, PROPERTIES, RAW_LISTINGS
from rooftree.sources.warehouse import Warehouse
from tests import brute_force
from tests.awkward import build_card_html
from tests.compare import assert_rows_equal, assert_scalable_plan, get_physical_plan
from tests.tables import make_raw_row, read_rows


def make_search_fetch(
    fetch_id: int,
    page: int,
    status: int | None = 200,
    html: str | None = None,
    template: str = "a",
) -> tuple:
    html = build_card_html(f"${fetch_id}", None, None, None) if html is None else html
    return fetch_id, 1, template, page, "url", status, datetime(2024, 1, 1), html


def read_detail_pages(data_dir: str) -> list:
    return sorted(
        row
        for row in read_rows(data_dir, FETCH_LOG)
        if row.url_template is None and row.status == 200
    )


def extract_selected_facts(html: str | None) -> tuple:
    facts = (brute_force.extract_facts(html) or []) + [None] * 5
    return facts[0], facts[1], facts[4]


def expected_typed_facts(data_dir: str) -> list[tuple]:
    rows = []
    for house_id, page in {
        brute_force.house_id(row.url): row for row in read_detail_pages(data_dir)
    }.items():
        property_type, year_built, price_per_sqft = (
            (text or "").strip(" ").lower()
            for text in extract_selected_facts(page.html)
        )
        year_match = re.fullmatch("built in ([0-9]{4})", year_built)
        price_match = re.fullmatch(
            r"\$([0-9]{1,9})/sqft", price_per_sqft.replace(",", "")
        )
        if house_id:
            rows.append(
                (
                    house_id,
                    page.fetch_id,
                    property_type or None,
                    year_match and int(year_match[1]),
                    price_match and int(price_match[1]),
                )
            )
    return rows


def test_search_page_cards_match_brute_force(spark, data_dir):
    expected = brute_force.build_card_rows(
        brute_force.get_searches_before_refusal(read_rows(data_dir, FETCH_LOG))
    )
    assert_rows_equal(crawl.crawl_search_pages(spark, data_dir), expected)


def test_crawl_yield_matches_brute_force(spark, data_dir):
    pages_by_crawl = defaultdict(list)
    for row in brute_force.get_searches_before_refusal(read_rows(data_dir, FETCH_LOG)):
        pages_by_crawl[row.crawl_id].append(brute_force.extract_listing_cards(row.html))
    expected = []
    for crawl_id, pages in pages_by_crawl.items():
        cards = [card for page in pages for card in page]
        null_counts = (sum(card[field] is None for card in cards) for field in range(4))
        expected.append(
            (crawl_id, len(pages), pages.count([]), len(cards), *null_counts)
        )
    result_df = crawl.crawl_yield(spark, data_dir)
    assert_scalable_plan(result_df, python_steps=1)
    assert_rows_equal(result_df, expected)


def test_extracts_cards_from_any_site_via_python_and_sql(spark, data_dir):
    expected = [
        (page.page_id, position, *link)
        for page in read_rows(data_dir, PAGES)
        for position, link in enumerate(brute_force.extract_list_links(page.html), 1)
    ]
    result_df = crawl.extract_cards_any_site(spark, data_dir)
    assert_scalable_plan(result_df, python_steps=1)
    assert_rows_equal(result_df, expected)
    Warehouse(spark, data_dir).create_views(PAGES)
    sql_df = spark.sql(
        "SELECT page_id, href, link_text FROM pages, LATERAL inline(page_cards(html))"
    )
    assert_rows_equal(sql_df, [(page_id, *link) for page_id, _, *link in expected])


def test_fact_texts_match_brute_force(spark, data_dir):
    expected = [
        (row.fetch_id, row.url, brute_force.extract_facts(row.html))
        for row in read_detail_pages(data_dir)
    ]
    assert_rows_equal(crawl.select_fact_texts(spark, data_dir), expected)


def test_joins_latest_facts_to_every_linked_listing(spark, data_dir):
    latest_facts = {
        row.url: extract_selected_facts(row.html) for row in read_detail_pages(data_dir)
    }
    linked_rows = [
        row for row in read_rows(data_dir, RAW_LISTINGS) if row.links is not None
    ]
    result_df = crawl.crawl_detail_pages(spark, data_dir)
    assert_scalable_plan(result_df, python_steps=1)
    assert_rows_equal(
        result_df,
        [
            (row.ingest_seq, row.links, *latest_facts.get(row.links, [None] * 3))
            for row in linked_rows
        ],
    )


def test_typed_facts_match_brute_force(spark, data_dir):
    result_df = crawl.type_listing_facts(spark, data_dir)
    assert_scalable_plan(result_df, python_steps=1)
    assert_rows_equal(result_df, expected_typed_facts(data_dir))


def test_price_by_property_type_matches_brute_force(spark, data_dir):
    prices = {row.house_id: row.price for row in read_rows(data_dir, PROPERTIES)}
    groups = defaultdict(list)
    for house_id, _, property_type, year, sqft_price in expected_typed_facts(data_dir):
        if property_type is not None and year is not None and house_id in prices:
            groups[property_type, year // 10 * 10].append(
                (prices[house_id], sqft_price)
            )
    expected = []
    for key, houses in groups.items():
        sqft_prices = [sqft_price for _, sqft_price in houses if sqft_price is not None]
        expected.append(
            (
                *key,
                len(houses),
                fmean(price for price, _ in houses),
                fmean(sqft_prices) if sqft_prices else None,
            )
        )
    assert_rows_equal(crawl.price_by_property_type(spark, data_dir), expected)


def test_http_403_stops_only_the_affected_search(spark, make_dir, out):
    log_rows = [
        make_search_fetch(page, page, status)
        for page, status in enumerate([200, 500, 200, 403, 200], 1)
    ]
    cards_df = crawl.crawl_search_pages(
        spark,
        make_dir(fetch_log=[*log_rows, make_search_fetch(6, 5, template="b")]),
        out.root,
    )
    assert_rows_equal(cards_df.select("fetch_id"), [(1,), (3,), (6,)])
    failed_df = out.read(crawl.FAILED_FETCHES).select("fetch_id", "outcome")
    assert_rows_equal(failed_df, [(2, "skipped"), (4, "forbidden"), (5, "unreached")])


def test_reruns_append_each_fetch_once_and_keep_existing_rows(spark, make_dir, out):
    crawl.crawl_search_pages(
        spark,
        make_dir(
            fetch_log=[
                make_search_fetch(1, 1),
                make_search_fetch(5, 2),
                make_search_fetch(3, 3, html=""),
            ]
        ),
        out.root,
    )
    next_batch_dir = make_dir(
        fetch_log=[
            make_search_fetch(5, 2),
            make_search_fetch(3, 3, html=""),
            make_search_fetch(2, 4),
            make_search_fetch(9, 5),
        ]
    )
    for _ in range(2):
        cards_df = crawl.crawl_search_pages(spark, next_batch_dir, out.root)
        assert_rows_equal(
            cards_df.select("fetch_id", "price"),
            [(1, "$1"), (2, "$2"), (5, "$5"), (9, "$9")],
        )


def test_selectors_are_configurable(spark, make_dir):
    input_dir = make_dir(
        fetch_log=[make_search_fetch(1, 1, html="<article><em>$7</em></article>")]
    )
    layout = CardLayout(Selector("article"), {"price": Selector("em")})
    assert_rows_equal(
        crawl.crawl_search_pages(spark, input_dir, layout=layout),
        [(1, 1, "$7", None, None, None)],
    )


def test_failed_links_are_reported(spark, make_dir, out):
    raw_rows = [
        make_raw_row(seq, house_id)
        for seq, house_id in enumerate(["failed", "failed", "retried", "untried"])
    ]
    fetches = [
        (raw_rows[0][4], 500),
        (raw_rows[0][4], 404),
        (raw_rows[2][4], None),
        (raw_rows[2][4], 200),
        ("unlisted", 500),
    ]
    log_rows = [
        (n, 1, None, None, url, status, datetime(2024, 1, 1), None)
        for n, (url, status) in enumerate(fetches)
    ]
    assert (
        crawl.crawl_detail_pages(
            spark, make_dir(raw_listings=raw_rows, fetch_log=log_rows), out.root
        ).count()
        == 4
    )
    assert_rows_equal(
        out.read(crawl.FAILED_LINKS).select("links", "attempts", "last_status"),
        [(raw_rows[0][4], 2, 404)],
    )


def test_duplicates_do_not_count_towards_link_batch_limit(spark, make_dir):
    raw_rows = (
        [make_raw_row(0, 0)] * 500
        + [make_raw_row(1, None)]
        + [make_raw_row(seq, seq) for seq in range(2, 40)]
    )
    batch_df = crawl.detail_link_batch(spark, make_dir(raw_listings=raw_rows))
    assert sorted(row.ingest_seq for row in batch_df.collect()) == [0, *range(2, 20)]


def test_html_column_is_parsed_once_and_pruned_when_unused(spark, sample_dir):
    log_df = Warehouse(spark, sample_dir).read(FETCH_LOG)
    assert_scalable_plan(
        explode_cards(
            parse_reachable_pages(
                log_df, ForbiddenPageCutoffs(log_df), LISTING_CARD_LAYOUT
            )
        ),
        python_steps=1,
    )
    for job in (
        crawl.triage_fetches,
        crawl.crawl_resume_list,
        crawl.url_frontier,
        crawl.detail_backlog,
    ):
        assert "html" not in get_physical_plan(job(spark, sample_dir))


def test_rejects_layout_field_missing_from_raw_schema(spark, empty_dir):
    layout = CardLayout(
        LISTING_CARD_LAYOUT.card, {**LISTING_CARD_LAYOUT.fields, "agent": Selector("b")}
    )
    with pytest.raises(ValueError, match="agent"):
        crawl.crawl_search_pages(spark, empty_dir, layout=layout)
