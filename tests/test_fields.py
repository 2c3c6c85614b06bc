"""Example-based and property-based tests for the field parsers."""

import re
from decimal import Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rooftree.functions import fields, repaired
from rooftree.functions.facts import parse_facts
from rooftree.operators.rows import alias_columns
from tests import brute_force
from tests.tables import create_df

# Fragments that Hypothesis combines into deliberately malformed strings.
FRAGMENTS = [
    *"0129 ,.$+-/kKmM\n\tİ🏡１",
    "--",
    " bd",
    " BA",
    " ba",
    "sqft",
    "Studio",
    "_zpid",
    "_ZPID",
    ", QA 12345",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join),
    min_size=150,
    max_size=150,
)


def read(spark, texts, *columns) -> dict:
    rows = (
        create_df(spark, [(text,) for text in texts], "text string")
        .select("text", *columns)
        .collect()
    )
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def assert_parsed_cases(spark, cases: dict, *columns) -> None:
    assert read(spark, cases, *columns) == cases


def test_extracts_house_id(spark):
    cases = {
        "https://x.example/home/a/123_zpid/": "123",
        "/a/007_zpid?next=/8_zpid": "007",
        "/a/9_ZPID/": "9",
        "/İ🏡/a_b_zpid": "a_b",
        "/a/_zpid/1_zpid": None,
        "/community/x/": None,
        "123_zpid/4_zpid": None,
        "/" + "x" * 200_000 + "/5_zpid": "5",
        "": None,
        None: None,
    }
    assert_parsed_cases(spark, cases, fields.house_id(F.col("text")))
    assert_parsed_cases(
        spark,
        {"/a/1.id/": "1", "/a/1xid/": None},
        fields.house_id(F.col("text"), marker=".id"),
    )


def test_parses_price_with_standard_and_repaired_rules(spark):
    cases = {
        "$450,000": (450_000, 450_000),
        "$450,000+": (450_000, 450_000),
        " $450k ": (450_000, 450_000),
        "$1.2M": (None, 1_200_000),
        "$2M": (None, 2_000_000),
        "$1.0019999999999999999999999999999999999999999K": (None, 1_001),
        "$,.5": (None, 0),
        "$3,000,000,000": (None, 3_000_000_000),
        "$9,223,372,036,854,776K": (None, None),
        "-$5": (-5, None),
        "$": (0, None),
        "$--": (None, None),
        "Est. $300,000": (None, None),
        "$１２": (None, None),
        None: (None, None),
    }
    assert_parsed_cases(
        spark, cases, fields.price(F.col("text")), repaired.price(F.col("text"))
    )


def test_parses_address_with_standard_rules(spark):
    cases = {
        "12 Oak St, Ashby, QA 80525": ("12 Oak St", "Ashby", "QA", "80525"),
        "12 Oak St,Ashby,QA 77002": ("12 Oak St", "Ashby", "QA ", "77002"),
        "12 Oak St, Unit 4, Ashby, QA 77002": ("12 Oak St", "Unit 4", "As", "77002"),
        "12 Oak St, Ashby, QA 77002-1234": ("12 Oak St", "Ashby", "QA", "-1234"),
        "Ashby, QA 77002": ("Ashby", None, None, "77002"),
        "Undisclosed": ("Undisclosed", None, None, "losed"),
        ",,🏡": ("", "", "🏡", None),
        None: (None, None, None, None),
    }
    assert_parsed_cases(
        spark, cases, *fields.parse_address_fields(F.col("text")).values()
    )


def test_parses_address_with_repaired_rules(spark):
    cases = {
        "12 Oak St,Ashby,qa 77002": ("12 Oak St", "Ashby", "QA", "77002"),
        "12 Oak St, Unit 4, Ashby , QA 77002-1234 ": (
            "12 Oak St, Unit 4",
            "Ashby",
            "QA",
            "77002",
        ),
        ", Ashby, QA 77002": ("", "Ashby", "QA", "77002"),
        "Ashby, QA 77002": (None, None, None, None),
        "12 Oak St,, QA 77002": (None, None, None, None),
    }
    assert_parsed_cases(spark, cases, *repaired.address_fields(F.col("text")).values())


def test_parses_details_with_standard_and_repaired_rules(spark):
    cases = {
        "3 bds2 ba1,500 sqft": (3, 2, 1500, 3, 2.0, 1500),
        "Studio1 ba450 sqft": (0, 1, 450, 0, 1.0, 450),
        "8 BDS12 BA9,000 SQFT": (8, 2, 9000, 8, 12.0, 9000),
        "3 bds2.5 ba1,800 sqft": (3, 5, 1800, 3, 2.5, 1800),
        "3 bds-- ba1,200 sqft": (3, 0, 1200, 3, None, 1200),
        "-- bds2 ba900 sqft": (None, 2, 900, None, 2.0, 900),
        "3 bds2 ba900 sqft -- open": (3, 2, None, 3, 2.0, 900),
        "5,000 sqft lot": (None, None, None, None, None, None),
        "900 sqft 2 ba": (None, 2, None, None, 2.0, None),
        "9" * 200_000 + "x" + "9" * 400 + " ba": (None, 9, None, None, None, None),
    }
    assert_parsed_cases(
        spark,
        cases,
        *fields.parse_detail_fields(F.col("text")).values(),
        *repaired.detail_fields(F.col("text")).values(),
    )


def test_parses_facts_into_typed_columns(spark):
    texts = [
        (" Condo ", "BUILT IN 1998 ", "$1,300/SQFT"),
        (" ", "Built in 1998\n", "$1234567890/sqft"),
        (None,) * 3,
    ]
    facts_df = create_df(
        spark, texts, "property_type string, year_built string, price_per_sqft string"
    )
    assert facts_df.select(alias_columns(parse_facts())).collect() == [
        ("condo", 1998, 1300),
        (None,) * 3,
        (None,) * 3,
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_standard_rules_match_brute_force(spark, texts):
    def parse_expected_fields(text: str) -> tuple:
        price = brute_force.price(text)
        asking_price = price if price and price > 0 else None
        return (
            brute_force.house_id(text),
            price,
            asking_price,
            *brute_force.parse_address(text),
            *brute_force.details(text),
        )

    columns = [
        fields.house_id(F.col("text")),
        fields.price(F.col("text")),
        fields.parse_asking_price(F.col("text")),
    ]
    columns += [
        *fields.parse_address_fields(F.col("text")).values(),
        *fields.parse_detail_fields(F.col("text")).values(),
    ]
    assert_parsed_cases(
        spark, {text: parse_expected_fields(text) for text in texts}, *columns
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_repaired_rules_match_reference_regexes(spark, texts):
    def parse_price(text: str) -> int | None:
        match = re.match(r"(?ai)\s*\$?([\d,]+(?:\.\d+)?)([km]?)\+?\s*$", text)
        digits = match and match[1].replace(",", "")
        with localcontext(prec=60):
            return (
                int(Decimal(digits) * {"": 1, "k": 10**3, "m": 10**6}[match[2].lower()])
                if digits
                else None
            )

    def parse_address(text: str) -> tuple:
        match = re.match(
            r"(?ai)(.*),\s*([^,]+?)\s*,\s*([a-z]{2})\s+(\d{5})(?:-\d{4})?\s*$", text
        )
        return match.groups() if match else (None,) * 4

    texts = texts + [f"{text}, QA 12345" for text in texts]
    cases = {text: (parse_price(text), *parse_address(text)) for text in texts}
    assert_parsed_cases(
        spark,
        cases,
        repaired.price(F.col("text")),
        *repaired.address_fields(F.col("text")).values(),
    )
