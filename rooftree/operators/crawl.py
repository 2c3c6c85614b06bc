"""Process the crawler's fetch log: classify fetches, parse their pages, and find the pages still to be fetched.

HTML is parsed into cards or facts in the task that scans it, so only the small parsed results are joined or grouped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.facts import FACT_POSITIONS, extract_fact_texts, parse_facts
from rooftree.functions.fields import house_id
from rooftree.functions.markup import (
    CardLayout,
    Selector,
    make_cards_extractor,
    make_values_extractor,
)
from rooftree.operators.joins import fits_broadcast, find_hot_keys, skew_join
from rooftree.operators.rows import keep_last, alias_columns, with_columns_no_pushdown
from rooftree.session import use_small_batches

HTTP_OK = 200
HTTP_FORBIDDEN = 403
PAGE_PLACEHOLDER = "{page}"
LAST_PAGE = 20

# Identifies a search: one city within one crawler run.
SEARCH_KEY = ("crawl_id", "url_template")

# HTML selectors for the listing site's search and detail pages.
LISTING_CARD_LAYOUT = CardLayout(
    card=Selector("div", "class", token="home-card"),
    fields={
        "price": Selector("span", "data-test", equals="card-price"),
        "address": Selector("address", "data-test", equals="card-addr"),
        "details": Selector("ul", "class", token="home-facts"),
        "links": Selector("a", "href", read="href"),
    },
)
LISTING_FACT_SELECTOR = Selector("span", "class", equals="fact-text fact-value")


def filter_search_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return the fetches of numbered search result pages."""
    return fetch_log.filter(F.isnotnull("url_template") & F.isnotnull("page"))


def filter_detail_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return the fetches of house detail pages."""
    return fetch_log.filter(F.isnull("url_template"))


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches with an HTTP 200 response."""
    return fetches.filter(F.col("status") == HTTP_OK)


def with_page_urls(
    searches: DataFrame, first_page: int = 1, last_page: int = LAST_PAGE
) -> DataFrame:
    """Explode each search to one row per page number, with the ``url`` built from its template."""
    if first_page > last_page:
        raise ValueError(
            f"the first page ({first_page}) lies after the last ({last_page})"
        )
    pages = searches.withColumn(
        "page", F.explode(F.sequence(F.lit(first_page), F.lit(last_page)))
    )
    return pages.withColumn(
        "url",
        F.replace(
            "url_template", F.lit(PAGE_PLACEHOLDER), F.col("page").cast("string")
        ),
    )


class ForbiddenPageCutoffs:
    """The first page of each search to return HTTP 403. A 403 ends the search, so all later pages are unreached."""

    def __init__(self, fetch_log: DataFrame):
        forbidden = filter_search_fetches(fetch_log).filter(
            F.col("status") == HTTP_FORBIDDEN
        )
        self._first = forbidden.groupBy(*SEARCH_KEY).agg(
            F.min("page").alias("refused_page")
        )
        self.are_few = fits_broadcast(self._first)
        self._hot = (
            []
            if self.are_few
            else find_hot_keys(filter_search_fetches(fetch_log), SEARCH_KEY)
        )

    def with_outcome(self, fetches: DataFrame) -> DataFrame:
        """Add an ``outcome`` to search fetches. They are shuffled only if the cutoffs are too large to broadcast."""
        outcome = (
            F.when(F.col("page") > F.col("refused_page"), "unreached")
            .when(F.col("status") == HTTP_OK, "parsed")
            .when(F.col("status") == HTTP_FORBIDDEN, "forbidden")
            .otherwise("skipped")
        )
        cutoffs = F.broadcast(self._first) if self.are_few else self._first
        return (
            skew_join(fetches, cutoffs, SEARCH_KEY, "left", self._hot)
            .withColumn("outcome", outcome)
            .drop("refused_page")
        )


def classify_search_fetches(
    fetch_log: DataFrame, cutoffs: ForbiddenPageCutoffs
) -> DataFrame:
    """Return every search fetch with its outcome: parsed, skipped, forbidden or unreached."""
    columns = ("fetch_id", *SEARCH_KEY, "page", "status")
    return cutoffs.with_outcome(
        filter_search_fetches(fetch_log).select(*columns)
    ).select(*columns, "outcome")


def validate_layout_fields(layout: CardLayout) -> None:
    """Raise ``ValueError`` if the layout has fields with no matching column in the raw tables."""
    if extra_fields := sorted(set(layout.fields) - set(LISTING_CARD_LAYOUT.fields)):
        raise ValueError(
            f"the raw tables cannot store the fields {extra_fields}; extract_cards_any_site takes any"
        )


def parse_search_pages(fetches: DataFrame, layout: CardLayout) -> DataFrame:
    """Parse successful search fetches, replacing the HTML with a ``cards`` array."""
    use_small_batches(fetches.sparkSession)
    return (
        filter_successful_fetches(filter_search_fetches(fetches))
        .withColumn("cards", make_cards_extractor(layout)("html"))
        .drop("html", "url")
    )


def parse_reachable_pages(
    fetches: DataFrame, cutoffs: ForbiddenPageCutoffs, layout: CardLayout
) -> DataFrame:
    """Parse pages like ``parse_search_pages``, excluding those after a search's first HTTP 403.

    If the cutoffs can be broadcast, pages are filtered before parsing. Otherwise they are parsed first, so that the
    join shuffles the cards rather than the HTML.
    """

    def filter_reachable(pages: DataFrame) -> DataFrame:
        return cutoffs.with_outcome(pages).filter(F.col("outcome") == "parsed")

    if cutoffs.are_few:
        return parse_search_pages(
            filter_reachable(filter_successful_fetches(filter_search_fetches(fetches))),
            layout,
        )
    return filter_reachable(parse_search_pages(fetches, layout))


def explode_cards(pages: DataFrame) -> DataFrame:
    """Explode each page to one raw listing row per card, numbered from 1."""
    # With a non-outer explode, Spark would first filter out pages with no cards and so parse the HTML twice.
    cards = pages.select(
        "*", F.posexplode_outer("cards").alias("index", "card")
    ).dropna(subset="index")
    card_no = (F.col("index") + 1).alias("card_no")
    return cards.select(
        "fetch_id", card_no, "card.*", F.col("fetched_at").alias("scraped_at")
    )


def summarise_crawl_yield(pages: DataFrame, layout: CardLayout) -> DataFrame:
    """Count the pages, empty pages, cards and missing values of each field per crawl."""

    def count_missing(field: str) -> Column:
        return F.sum(
            F.size("cards") - F.size(F.array_compact(F.col("cards")[field]))
        ).alias(f"no_{field}")

    return pages.groupBy("crawl_id").agg(
        F.count("*").alias("pages"),
        F.count_if(F.size("cards") == 0).alias("empty_pages"),
        F.sum(F.size("cards")).alias("cards"),
        *map(count_missing, layout.fields),
    )


def find_pages_to_resume(fetch_log: DataFrame, last_page: int = LAST_PAGE) -> DataFrame:
    """Return the pages before each search's first HTTP 403 that have no successful fetch, with their attempt counts."""
    page_stats = (
        filter_search_fetches(fetch_log)
        .groupBy(*SEARCH_KEY, "page")
        .agg(
            F.struct(
                F.count("*").alias("attempts"),
                F.count_if(F.col("status") == HTTP_OK).alias("answers"),
            ).alias("tries"),
            F.bool_or(F.col("status") == HTTP_FORBIDDEN).alias("refused"),
        )
    )
    # Collect only in-range pages, so each search's map has at most last_page entries.
    in_range_entry = F.when(
        F.col("page").between(1, last_page), F.struct("page", "tries")
    )
    searches = page_stats.groupBy(*SEARCH_KEY).agg(
        F.map_from_entries(F.collect_list(in_range_entry)).alias("tries"),
        F.min(F.when(F.col("refused"), F.col("page"))).alias("refused_page"),
    )
    fetch_counts = F.try_element_at("tries", "page")
    is_reachable = F.isnull("refused_page") | (F.col("page") < F.col("refused_page"))
    return (
        with_page_urls(searches, last_page=last_page)
        .filter(is_reachable & (F.zeroifnull(fetch_counts["answers"]) == 0))
        .select(
            *SEARCH_KEY,
            "page",
            "url",
            F.zeroifnull(fetch_counts["attempts"]).alias("attempts"),
        )
    )


def _summarise_detail_attempts(fetch_log: DataFrame) -> DataFrame:
    return (
        filter_detail_fetches(fetch_log)
        .groupBy(F.col("url").alias("links"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status") == HTTP_OK).alias("answers"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.max_by("status", "fetch_id").alias("last_status"),
        )
    )


def find_unfetched_links(raw: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return the distinct links whose detail page has no successful fetch, with their attempt counts."""
    links = (
        raw.filter(F.isnotnull("links"))
        .groupBy("links")
        .agg(F.min("ingest_seq").alias("first_seq"))
    )
    return (
        links.join(_summarise_detail_attempts(fetch_log), "links", "left")
        .fillna(0, ["attempts", "answers"])
        .filter(F.col("answers") == 0)
        .select("links", "first_seq", "attempts", "last_attempt_at")
    )


def find_failed_links(raw: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return the listing links that were requested but never fetched successfully, with their latest HTTP status."""
    failed = (
        _summarise_detail_attempts(fetch_log)
        .filter(F.col("answers") == 0)
        .drop("answers")
    )
    return failed.join(raw.select("links").distinct(), "links", "left_semi")


def parse_detail_pages(fetch_log: DataFrame, fact_selector: Selector) -> DataFrame:
    """Parse successful detail fetches, replacing the HTML with a ``facts`` array of strings."""
    use_small_batches(fetch_log.sparkSession)
    return filter_successful_fetches(filter_detail_fetches(fetch_log)).select(
        "fetch_id", "url", make_values_extractor(fact_selector)("html").alias("facts")
    )


def with_facts(
    raw: DataFrame, fetch_log: DataFrame, fact_selector: Selector
) -> DataFrame:
    """Join each raw row that has a link to the fact texts from its latest detail page, or nulls if there is none."""
    pages = parse_detail_pages(fetch_log, fact_selector).select(
        F.col("url").alias("links"),
        "fetch_id",
        *alias_columns(extract_fact_texts(F.col("facts"))),
    )
    with_links = raw.filter(F.isnotnull("links")).select("ingest_seq", "links")
    joined = skew_join(
        with_links,
        keep_last(pages, ["links"], ["fetch_id"]),
        ["links"],
        "left",
        find_hot_keys(with_links, ["links"]),
    )
    return joined.select("ingest_seq", "links", *FACT_POSITIONS)


def get_latest_house_facts(fetch_log: DataFrame, fact_selector: Selector) -> DataFrame:
    """Return one row of typed facts per house, parsed from its latest detail page."""
    pages = parse_detail_pages(fetch_log, fact_selector).select(
        "url", "fetch_id", *alias_columns(extract_fact_texts(F.col("facts")))
    )
    with_ids = with_columns_no_pushdown(
        pages, {"house_id": house_id(F.col("url"))}
    ).dropna(subset="house_id")
    latest = keep_last(
        with_ids.select("house_id", "fetch_id", *FACT_POSITIONS),
        ["house_id"],
        ["fetch_id"],
    )
    return latest.withColumns(parse_facts())
