"""Jobs over stored web pages: extract listing cards and facts, and plan the next crawl."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.concurrency import run_concurrently
from rooftree.functions.markup import CardLayout, Selector, make_cards_extractor
from rooftree.operators import crawl
from rooftree.operators.cleaning import CARD_ORDER
from rooftree.operators.crawl import (
    LAST_PAGE,
    LISTING_CARD_LAYOUT,
    LISTING_FACT_SELECTOR,
)
from rooftree.operators.joins import filter_new_rows
from rooftree.operators.ordered import with_row_number
from rooftree.operators.rows import top_k_distinct
from rooftree.session import use_small_batches
from rooftree.sources.schemas import (
    FETCH_LOG,
    PAGES,
    PROPERTIES,
    RAW_CARDS,
    RAW_LISTINGS,
)
from rooftree.sources.scratch import staged
from rooftree.sources.warehouse import BATCH_PREFIX, Warehouse

FAILED_FETCHES = "failed_fetches"
FAILED_LINKS = "failed_links"

# Matches every list item on a page and extracts its first link.
LINK_LIST_LAYOUT = CardLayout(
    Selector("li"),
    {"href": Selector("a", "href", read="href"), "link_text": Selector("a", "href")},
)


def _read_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read_spread(FETCH_LOG)


@contextmanager
def _unprocessed_pages(pages: DataFrame, cards: DataFrame) -> Iterator[DataFrame]:
    """Yield the pages whose cards are not stored yet, without shuffling their HTML.

    Pages above the high-water mark (the highest stored ``fetch_id``) need no join. The missing ids below it are staged
    first, so that Spark has an accurate size estimate when it plans the join.
    """
    stored_ids = cards.select("fetch_id")
    max_fetch_id = (
        stored_ids.agg(F.max("fetch_id")).first()[0]
        if stored_ids.inputFiles()
        else None
    )
    if max_fetch_id is None:
        yield pages
        return
    newer_pages = pages.filter(F.col("fetch_id") > max_fetch_id)
    older_pages = pages.filter(F.col("fetch_id") <= max_fetch_id)
    candidate_ids = crawl.filter_successful_fetches(
        crawl.filter_search_fetches(older_pages)
    ).select("fetch_id")
    with staged(
        filter_new_rows(candidate_ids, stored_ids.distinct(), ["fetch_id"])
    ) as missing_ids:
        yield newer_pages.unionByName(
            older_pages.join(missing_ids, "fetch_id", "left_semi")
        )


def url_frontier(
    spark: SparkSession, data_dir: str, first_page: int = 1, last_page: int = LAST_PAGE
) -> DataFrame:
    """Expand every known search URL template into the page URLs that a full crawl visits."""
    templates = (
        Warehouse(spark, data_dir)
        .read(FETCH_LOG)
        .select("url_template")
        .dropna()
        .distinct()
    )
    return crawl.with_page_urls(templates, first_page, last_page)


def triage_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each search fetch as parsed, skipped, forbidden, or unreached (after a forbidden page)."""
    fetch_log = Warehouse(spark, data_dir).read(FETCH_LOG)
    return crawl.classify_search_fetches(
        fetch_log, crawl.ForbiddenPageCutoffs(fetch_log)
    )


def crawl_resume_list(
    spark: SparkSession, data_dir: str, last_page: int = LAST_PAGE
) -> DataFrame:
    """List each crawl's missing search pages that are not blocked by a 403, so an interrupted crawl can resume."""
    return crawl.find_pages_to_resume(
        Warehouse(spark, data_dir).read(FETCH_LOG), last_page
    )


def crawl_search_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: CardLayout = LISTING_CARD_LAYOUT,
) -> DataFrame:
    """Parse stored search pages, append their cards to ``raw_cards`` and return that table.

    The job is idempotent: the append is atomic, and fetches whose cards are already stored are skipped. Forbidden,
    failed and unreached fetches are written to ``failed_fetches``.
    """
    crawl.validate_layout_fields(layout)
    target = Warehouse.for_output(spark, out_dir)
    fetch_log = Warehouse(spark, data_dir).read(FETCH_LOG)
    cutoffs = crawl.ForbiddenPageCutoffs(fetch_log)
    target.create(RAW_CARDS)
    with _unprocessed_pages(
        _read_fetch_log(spark, data_dir), target.read(RAW_CARDS)
    ) as pending_pages:
        run_concurrently(
            spark,
            lambda: target.append(
                RAW_CARDS,
                crawl.explode_cards(
                    crawl.parse_reachable_pages(pending_pages, cutoffs, layout)
                ),
            ),
            lambda: target.replace(
                FAILED_FETCHES,
                crawl.classify_search_fetches(fetch_log, cutoffs).filter(
                    F.col("outcome") != "parsed"
                ),
            ),
        )
    return target.read(RAW_CARDS).drop("scraped_at")


def append_cards_to_raw_listings(warehouse: Warehouse) -> None:
    """Append new ``raw_cards`` batches to ``raw_listings``, continuing ``ingest_seq`` in fetch and card order.

    Each batch is appended atomically under its own name, so a rerun neither duplicates nor renumbers rows.
    """
    batch_names = (
        path.rpartition(f"/{BATCH_PREFIX}")[2] for path in warehouse.batches(RAW_CARDS)
    )
    pending_batches = {
        name: warehouse.read_batches(RAW_CARDS, name)
        for name in batch_names
        if not warehouse.has_batch(RAW_LISTINGS, name)
    }
    min_fetch_ids = {
        name: cards.agg(F.min("fetch_id")).first()[0]
        for name, cards in pending_batches.items()
    }
    for name in sorted(
        (name for name in pending_batches if min_fetch_ids[name] is not None),
        key=min_fetch_ids.get,
    ):
        max_seq = warehouse.read(RAW_LISTINGS).agg(F.max("ingest_seq")).first()[0] or 0
        warehouse.append(
            RAW_LISTINGS,
            with_row_number(pending_batches[name], CARD_ORDER, "ingest_seq", max_seq),
            name,
        )


def crawl_yield(
    spark: SparkSession, data_dir: str, layout: CardLayout = LISTING_CARD_LAYOUT
) -> DataFrame:
    """Count pages, cards and missing fields per crawl. A sudden shift indicates that the site's markup has changed."""
    cutoffs = crawl.ForbiddenPageCutoffs(Warehouse(spark, data_dir).read(FETCH_LOG))
    return crawl.summarise_crawl_yield(
        crawl.parse_reachable_pages(_read_fetch_log(spark, data_dir), cutoffs, layout),
        layout,
    )


def extract_cards_any_site(
    spark: SparkSession,
    data_dir: str,
    layout: CardLayout = LINK_LIST_LAYOUT,
    sql_name: str = "page_cards",
) -> DataFrame:
    """Extract one row per card from any site's pages, using the given layout.

    The extractor UDF stays registered in the session as ``sql_name``, so it can also be called from SQL.
    """
    use_small_batches(spark)
    spark.udf.register(sql_name, make_cards_extractor(layout))
    pages = Warehouse(spark, data_dir).read_spread(PAGES)
    cards = pages.selectExpr(
        "page_id", f"posexplode(`{sql_name}`(html)) AS (position, card)"
    )
    return cards.selectExpr("page_id", "position + 1 AS card_no", "card.*")


def detail_link_batch(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the links of the first ``size`` distinct raw listings, for one run of the detail crawler.

    Null links are dropped after the limit is applied, so the batch may be smaller than ``size``.
    """
    listing_links = (
        Warehouse(spark, data_dir).read(RAW_LISTINGS).select("ingest_seq", "links")
    )
    return top_k_distinct(listing_links, "ingest_seq", size).dropna(subset="links")


def detail_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links whose detail page is still missing, with their attempt counts, so the detail crawl can resume."""
    warehouse = Warehouse(spark, data_dir)
    return crawl.find_unfetched_links(
        warehouse.read(RAW_LISTINGS), warehouse.read(FETCH_LOG)
    )


def select_fact_texts(
    spark: SparkSession, data_dir: str, fact: Selector = LISTING_FACT_SELECTOR
) -> DataFrame:
    """Return the text of all elements that match the selector, as one array per stored detail page."""
    return crawl.parse_detail_pages(_read_fetch_log(spark, data_dir), fact)


def crawl_detail_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fact: Selector = LISTING_FACT_SELECTOR,
) -> DataFrame:
    """Add property type, year built and price per square foot, as strings, to every raw listing that has a link.

    Listings without a detail page are kept. Links that were requested but never fetched successfully are written to
    ``failed_links``.
    """
    warehouse = Warehouse(spark, data_dir)
    raw_listings = warehouse.read(RAW_LISTINGS)
    Warehouse.for_output(spark, out_dir).replace(
        FAILED_LINKS, crawl.find_failed_links(raw_listings, warehouse.read(FETCH_LOG))
    )
    return crawl.with_facts(raw_listings, _read_fetch_log(spark, data_dir), fact)


def type_listing_facts(
    spark: SparkSession, data_dir: str, fact: Selector = LISTING_FACT_SELECTOR
) -> DataFrame:
    """Return each house's facts as typed columns, parsed from its latest detail page."""
    return crawl.get_latest_house_facts(_read_fetch_log(spark, data_dir), fact)


def price_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored prices by property type and decade built, both taken from the detail pages."""
    facts = type_listing_facts(spark, data_dir).dropna(
        subset=["property_type", "year_built"]
    )
    decade = (F.col("year_built") - F.col("year_built") % 10).alias("decade")
    return (
        facts.join(Warehouse(spark, data_dir).read(PROPERTIES), "house_id")
        .groupBy("property_type", decade)
        .agg(
            F.count("*").alias("houses"),
            F.avg("price").alias("avg_price"),
            F.avg("price_per_sqft").alias("avg_price_per_sqft"),
        )
    )
