"""Tests for extracting elements from malformed HTML. All pages are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.functions.markup import (
    CardLayout,
    Selector,
    make_cards_extractor,
    make_values_extractor,
)
from rooftree.plans.crawl import LINK_LIST_LAYOUT
from tests import brute_force
from tests.tables import create_df

HTML_FRAGMENTS = [
    *(
        "<li>",
        "<LI class=x>",
        "</li>",
        "<li/>",
        "<ul>",
        "</ul>",
        "</UL >",
        "<b>",
        "</b>",
        "<br>",
        "</br>",
    ),
    *(
        '<a href="/x?a=1&amp;b>2">',
        "<A HREF='y'>",
        "<a href=z/>",
        "<a data-href=no>",
        "<a>",
        "</a>",
    ),
    *('<img alt="<li>">', "<!DOCTYPE x>"),
    *(
        "<!-- <li> -->",
        "<script>'<li></ul>'</script>",
        "<STYLE>li>a{}</style>",
        "text",
        " ",
        "1 < 2",
        "&eacute;",
        "🏡",
    ),
]


def apply(spark, extractor, pages: list) -> list:
    result_df = create_df(spark, [(page,) for page in pages], "html string").select(
        extractor("html")
    )
    return [row[0] for row in result_df.collect()]


def test_extracts_descendant_text_excluding_comments_scripts_and_styles(spark):
    cases = {
        "<p> a<b>b</b><!-- c -->&amp;&#36;<script>d</script><style>e</style> </p>": [
            " ab&$ "
        ],
        "<div><p>ends with its parent</div>outside<p>or the page": [
            "ends with its parent",
            "or the page",
        ],
        "<p>stray</em> tags</p></p><p></p>": ["stray tags", ""],
        "<p>outer<p>inner</p>rest": ["outerinnerrest", "inner"],
        "<p>&am<b>p;</b></p>": ["&amp;"],
        f"<p title='&#{'9' * 5000};'>&#{'9' * 5000};&#{'0' * 5000}65;&#xD800;": [
            "\ufffdA\ufffd"
        ],
        '<p>cut off<a href="x': ["cut off"],
        "<p>open comment<!-- <p>": ["open comment"],
        "<p>open script<script><p>": ["open script"],
        "<pre>no match</pre>": [],
        "": [],
        None: None,
    }
    assert apply(spark, make_values_extractor(Selector("p")), list(cases)) == list(
        cases.values()
    )


def test_selectors_match_by_tag_and_attribute(spark):
    page = '<div><i class="ab">1</i><i class="b\ta">2</i><I CLASS="a b">3</I><i class="A b" id>4</i></div>'
    fields = {
        "any": Selector("I"),
        "token": Selector("i", "class", token="a"),
        "whole": Selector("i", "class", equals="a b"),
        "present": Selector("i", "ID"),
        "attribute": Selector("i", "id", read="class"),
        "missing": Selector("i", "title"),
        "itself": Selector("div"),
    }
    cards = apply(
        spark, make_cards_extractor(CardLayout(Selector("div"), fields)), [page, None]
    )
    assert cards == [[("1", "2", "3", "4", "A b", None, None)], []]


def test_long_and_deeply_nested_pages_are_fully_parsed(spark):
    page = "<b>" * 100_000 + "</em>" * 100_000 + "<p>last</p>"
    assert apply(spark, make_values_extractor(Selector("p")), [page]) == [["last"]]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    pages=st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=6, max_size=25).map("".join),
        min_size=60,
        max_size=60,
    )
)
def test_extracted_cards_match_reference_parser(spark, pages):
    assert apply(spark, make_cards_extractor(LINK_LIST_LAYOUT), pages) == [
        brute_force.extract_list_links(page) for page in pages
    ]


def test_url_query_params_are_not_decoded_as_html_entities(spark):
    cases = {
        "?a=1&region=5&copy=2": "?a=1&region=5&copy=2",
        "?a=1&amp;copy=2&amp;amp;": "?a=1&copy=2&amp;",
        "&copy &eacute;&#38;&notit;&copy": "© é&&notit;©",
    }
    pages = [f'<a href="{link}">' for link in cases]
    assert apply(spark, make_values_extractor(Selector("a", read="href")), pages) == [
        [link] for link in cases.values()
    ]
