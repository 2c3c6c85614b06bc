"""Tests that Python worker memory stays bounded however many pages a task reads. All pages are synthetic."""

import tracemalloc
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rooftree.functions.markup import (
    Selector,
    make_cards_extractor,
    make_values_extractor,
)
from rooftree.operators.crawl import LISTING_CARD_LAYOUT
from rooftree.plans import crawl, loading
from rooftree.sources import warehouse
from tests.awkward import build_card_html

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_COUNT = 120
MAX_BYTES = 3_000_000


def build_page_html(listing_id: int) -> str:
    link = f"https://listings.example/home/{listing_id}_zpid/"
    return (
        build_card_html(
            "$300,000", "1 Elm St, Ashby, QA 12345", "3 bds2 ba1,500 sqft", link
        )
        + "x" * 100_000
    )


@pytest.fixture(scope="module")
def long_pages_dir(make_dir) -> str:
    fetched_at = datetime(2024, 1, 1)
    search_fetches = [
        (i, 1, "a", i, "url", 200, fetched_at, build_page_html(i))
        for i in range(PAGE_COUNT)
    ]
    detail_fetches = [
        (PAGE_COUNT + i, 2, None, None, "url", 200, fetched_at, build_page_html(i))
        for i in range(PAGE_COUNT)
    ]
    pages = [(i, "url", build_page_html(i) + "<li>") for i in range(PAGE_COUNT)]
    return make_dir(
        fetch_log=search_fetches + detail_fetches,
        pages=pages,
        model_house_types=[(1, "Any", 0.0, 1e9)],
    )


@pytest.fixture
def large_batches_fail(spark, monkeypatch) -> Iterator[None]:
    """Make Arrow UDFs fail on batches over ``MAX_BYTES``, with Spark's default batch size and all pages in one task."""
    original_arrow_udf = F.arrow_udf

    def size_checked_udf(func, return_type):
        def wrapper(pages: pa.Array) -> pa.Array:
            if pages.nbytes > MAX_BYTES:
                raise ValueError(f"a batch of {pages.nbytes} bytes")
            return func(pages)

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_checked_udf)
    monkeypatch.setattr(warehouse, "SMALL_TABLE_BYTES", 0)
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def test_crawl_to_model_uses_small_batches(spark, long_pages_dir, large_batches_fail):
    assert loading.crawl_to_model(spark, long_pages_dir).count() == PAGE_COUNT


def test_crawl_search_pages_uses_small_batches(
    spark, long_pages_dir, large_batches_fail
):
    assert crawl.crawl_search_pages(spark, long_pages_dir).count() == PAGE_COUNT


def test_large_batch_is_decoded_incrementally(spark):
    pages = pa.array([build_page_html(i) for i in range(PAGE_COUNT)])
    for extractor in (
        make_cards_extractor(LISTING_CARD_LAYOUT),
        make_values_extractor(Selector("a", read="href")),
    ):
        expected = pa.concat_arrays(
            [extractor.func(pages.slice(i, 1)) for i in range(PAGE_COUNT)]
        )
        tracemalloc.start()
        try:
            actual, (_, peak_bytes) = (
                extractor.func(pages),
                tracemalloc.get_traced_memory(),
            )
        finally:
            tracemalloc.stop()
        assert actual == expected and peak_bytes < MAX_BYTES


def test_crawl_yield_uses_small_batches(spark, long_pages_dir, large_batches_fail):
    counts_df = crawl.crawl_yield(spark, long_pages_dir).select("pages", "cards")
    assert counts_df.collect() == [(PAGE_COUNT, PAGE_COUNT)]


@pytest.mark.parametrize(
    "job",
    [crawl.select_fact_texts, crawl.extract_cards_any_site],
    ids=lambda job: job.__name__,
)
def test_page_extraction_jobs_use_small_batches(
    spark, long_pages_dir, large_batches_fail, job
):
    assert len({row[0] for row in job(spark, long_pages_dir).collect()}) == PAGE_COUNT


def test_user_configured_batch_size_is_preserved(
    spark, long_pages_dir, large_batches_fail
):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "1m")
    crawl.crawl_yield(spark, long_pages_dir)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1m"
