"""Small edge-case tables with many ties, nulls and (near-)duplicates. All data, even corrupted text, is synthetic."""

from datetime import datetime, timedelta
from html import escape
from random import Random

PRICES = [
    *(
        "$150,000",
        "$199,999",
        "$200,000",
        "$450K",
        "$451k+",
        " $761,000 ",
        "$999,999",
        "$2,500,000",
        "$20,000,000",
    )
    * 4,
    *(
        "$99,000,000",
        "$99,000,001",
        "$2,147,483,647",
        "$2,147,483,648",
        "$0",
        "$",
        "",
        "-$5",
        "$--",
        "$1.25M",
        "$2M",
    ),
    *(
        "$1.9999999K",
        "$,",
        "$,.5",
        "Price on request",
        "$１２３",
        "\t5",
        "5\n",
        "K",
        "$" + "9" * 25,
        None,
    ),
]
STREETS = [
    "1 Elm St",
    "2 Oak Rd",
    " 2  OAK rd",
    "3 Cañón Way",
    "",
    "4 Long" + " via Row" * 30,
    "5 Ash Ln, Unit 4",
]
CITIES = [
    "Port Velmora",
    "PORT VELMORA ",
    "Drennick",
    "Cañavrel",
    "Canavrel",
    "Newby",
    "newby",
    "All",
    "",
    "İzby",
]
STATES = ["QA", "QA", "qa", "ZE", "XO", "ZZ", "NW", "N"]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    "N/A",
    "Undisclosed",
    "Drennick, ZE 99231",
    ",,",
    "a,b,QA 12345",
    "a,  , ZE 12345-6789 ",
]
DETAILS = [
    *(
        "3 bds2 ba1,500 sqft",
        "1 bd1 ba700 sqft",
        "Studio1 ba450 sqft",
        "12 BDS12 BA9,000 SQFT - House",
    )
    * 8,
    *(
        "3 bds2.5 ba1,800 sqft",
        "3 bds-- ba700 sqft",
        "-- bds2 ba900 sqft",
        "3 bds2 ba-- sqft",
        "5,000 sqft lot",
    ),
    *(
        "900 sqft 2 ba",
        "2 bds  ba sqft",
        "2 bds\n1 ba\n700 sqft",
        "2 bds1 baths700 sqft",
        " ba700 sqft",
        "",
        None,
    ),
    *(
        "99999999999 bds studio 1 ba1 sqft",
        "2 bds1 ba700 sqft -- open Sunday",
        "2 bds1 ba-700 sqft",
        "1 ba studio",
    ),
]
EDGE_CASE_LINKS = [
    None,
    "",
    "/x/",
    "7_zpid",
    "7_zpid/8_zpid/",
    "/a/_zpid/",
    "/İ🏡/9_ZPID?x=/1_zpid",
    "/a\n/x_y_zpid",
]
SECURABLES = [
    "OBJECT::homes",
    "object::HOMES",
    "OBJECT::cities",
    "OBJECT::cities ",
    None,
]
PERMISSIONS = ["SELECT", "select", "INSERT", "EXECUTE", "CONTROL", None]
DATABASES = [
    "listings_db",
    "listings_db",
    "Listings_DB",
    "listings_db ",
    "other_db",
    None,
]
URL_TEMPLATES = [
    "https://listings.example/a/{page}_p/",
    "https://listings.example/{page}/{page}",
    "no marker",
    "",
]


def _random_timestamp(rng: Random) -> datetime:
    """Pick from a small set of timestamps so that ties are common. One falls in the daylight saving time gap."""
    days = (0, 1, 31, 69, 70, 100, 150, 182, 200, 250, 274, 276, 336, 365)
    minutes = (0, 0, 1, 150, 151, 1439)
    return datetime(2024, 1, 1) + timedelta(
        days=rng.choice(days), minutes=rng.choice(minutes)
    )


def _random_house_id(rng: Random) -> str:
    return rng.choice(
        ["1", f"{rng.randrange(260)}", f"{rng.randrange(260)}", f"0{rng.randrange(9)}"]
    )


def _random_link(rng: Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_LINKS)
        if rng.random() < 0.08
        else f"/home/{_random_house_id(rng)}_zpid/?a=1&b=2"
    )


def _random_card(rng: Random) -> tuple:
    address = f"{rng.choice(STREETS)}, {rng.choice(CITIES)}, {rng.choice(STATES)} 12345"
    address = rng.choice(
        [
            *[address] * 9,
            f"{address} 🏡",
            f"x\n{address}",
            rng.choice(EDGE_CASE_ADDRESSES),
        ]
    )
    return rng.choice(PRICES), address, rng.choice(DETAILS), _random_link(rng)


def _shuffle_with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def build_card_html(
    price: str | None, address: str | None, details: str | None, link: str | None
) -> str:
    """Build the HTML for a listing card, omitting elements whose value is None."""
    elements = (
        ('<a href="{}">photo</a>', link),
        ("<address data-test=card-addr>{}</address>", address),
        ("<SPAN data-test='card-price'><b>{}</SPAN>", price),
        ('<ul class="row home-facts"><li>{}<li></em></ul>', details),
    )
    inner_html = "".join(
        template.format(escape(value))
        for template, value in elements
        if value is not None
    )
    return f'<div class="tile home-card"><img alt="a > b">{inner_html}</div>'


def _generate_fetch_log(rng: Random) -> list:
    rows = []
    facts = [
        "Condo",
        " CONDO ",
        "",
        "Built in 1998",
        "built in 2004 ",
        "Built in 98",
        "$1,300/sqft",
        "$--/sqft",
    ]
    for fetch_id in range(1, 241):
        status = rng.choice([*[200] * 12, 403, 500, None])
        if fetch_id % 2:
            template = rng.choice(URL_TEMPLATES)
            page = rng.choice([*range(1, 8), 0, 20, 21, None])
            url = "search"
            html = "".join(
                build_card_html(*_random_card(rng)) for _ in range(rng.randrange(6))
            )
        else:
            template = None
            page = None
            url = _random_link(rng) or "none"
            texts = [
                rng.choice(facts[:3]),
                rng.choice(facts[3:6]),
                "lot",
                "",
                rng.choice(facts[6:]),
                "dues",
            ]
            page_facts = texts[: rng.choice([0, 1, 4, 6, 6, 6])]
            html = "".join(
                f'<p><span class="fact-text fact-value">{text}</p>'
                for text in page_facts
            )
        html = rng.choice(
            [*[html] * 9, html[: len(html) // 2].rpartition(">")[0] + ">", None]
        )
        rows.append(
            (
                fetch_id,
                rng.randrange(3),
                template,
                page,
                url,
                status,
                _random_timestamp(rng),
                html,
            )
        )
    return rng.sample(rows, len(rows))


def _generate_model_tables(rng: Random) -> dict[str, list]:
    states = [(1, "QA"), (2, "ZE"), (3, "XO"), (5, "qa "), (6, "ZE"), (9, "S" * 101)]
    city_names = [*CITIES[:5], "All", "🏡" * 100, "C" * 101]
    state_ids = [1, 1, 2, 3, 5, 6, 77, None]
    cities = [
        (city_id, rng.choice(city_names), rng.choice(state_ids))
        for city_id in range(3, 40, 2)
    ]
    price_bands = [
        (1, "Entry-level House", 0.0, 199_999.0),
        (2, "Mid-tier House", 200_000.0, 499_999.0),
        (3, "Upper Mid-tier House", 450_000.0, 999_999.0),
        (4, "Luxury House", 1_000_000.0, None),
        (5, "Mid-tier House", 2_000_000.0, 3_000_000.0),
        (6, "Palace" * 9, 20_000_000.0, 99_000_000.0),
    ]
    properties = [
        (
            house_id,
            rng.choice(
                [
                    0.0,
                    100_000.0,
                    199_999.5,
                    200_000.0,
                    450_000.0,
                    999_999.0,
                    20_000_000.0,
                    1e8,
                    -1.0,
                ]
            ),
            rng.choice([0.0, 450.0, 700.0, 1500.0, 1500.5, 4000.0]),
            rng.choice([1, 1, 2, 3, 5, 6, 9, 77, None]),
            rng.choice([*range(3, 40, 2), 2, None]),
            rng.choice([1, 2, 3, 4, 5, 6, 7, None]),
            rng.choice([*STREETS, None]),
        )
        for house_id in [*map(str, range(2, 170)), "01", "12345678901", ""]
    ]
    details = [
        (
            rng.choice([_random_house_id(rng), _random_house_id(rng), None]),
            rng.choice([0, 1, 3, 9, 10]),
            rng.randrange(4),
        )
        for _ in range(300)
    ]
    addresses = [
        f"{street}, {city}, {state}"
        for street in STREETS
        for city in CITIES[:4]
        for state in ("QA", "ZE")
    ]
    gazetteer = [
        (
            entry_id,
            rng.choice(
                [
                    address,
                    address.upper(),
                    f" {address}  ".replace(", ", ",  "),
                    f"\t{address}",
                    None,
                ]
            ),
            rng.choice([*[rng.uniform(-3, 3)] * 8, -0.125, None]),
            rng.choice([*[rng.uniform(-3, 3)] * 8, 2.0, None]),
        )
        for entry_id, address in enumerate(rng.choices(addresses, k=200))
    ]
    return {
        "model_states": states,
        "model_cities": cities,
        "model_house_types": price_bands[::-1],
        "model_properties": properties,
        "model_details": _shuffle_with_duplicates(rng, details),
        "gazetteer": gazetteer[::-1],
    }


def _generate_server_logs(rng: Random) -> dict[str, list]:
    def random_principal_id() -> int | None:
        return rng.choice([*range(1, 13), None])

    def random_nullable_timestamp() -> datetime | None:
        return _random_timestamp(rng) if rng.random() < 0.9 else None

    backup_sets = [
        (
            set_id,
            rng.choice(DATABASES),
            rng.choice(["D", "d", "I", "I", "i", "L", None]),
            random_nullable_timestamp(),
            random_nullable_timestamp(),
            rng.choice([1, None]),
            "set",
            None,
            rng.choice([None, [], ["a"], ["a", "a", None]]),
        )
        for set_id in range(120)
    ]
    run_dates = (
        20231231,
        20240101,
        20240107,
        20240108,
        20240229,
        20240311,
        20240230,
        20241301,
        0,
        -20240101,
        240101,
    )
    job_names = (
        "Weekly Differential Backup",
        "WEEKLY differential backup",
        "Weekly Differential Backup ",
    )
    job_runs = [
        (
            run_id,
            run_id % 5,
            rng.choice(job_names),
            rng.choice(run_dates),
            rng.choice([5, 30000]),
            run_id % 7 - 1,
            None,
        )
        for run_id in range(100)
    ]
    actions = [
        *["GRANT"] * 8,
        *["REVOKE"] * 4,
        *["ADD_MEMBER"] * 4,
        "DROP_MEMBER",
        "CREATE",
        "CREATE",
        "grant",
    ]
    security_log = [
        (
            seq,
            _random_timestamp(rng),
            "DROP_ROLE" if seq % 60 == 0 else rng.choice(actions),
            random_principal_id(),
            rng.choice(["admin_user", "ADMIN_USER", "guest", None]),
            rng.choice(["SQL_USER", None]),
            rng.choice([1, 2, 3, 4, 5, None]),
            rng.choice(SECURABLES),
            rng.choice([*[rng.choices(PERMISSIONS, k=rng.randrange(4))] * 9, None]),
        )
        for seq in range(300)
    ]
    commands = [
        "SELECT",
        "select",
        "INSERT",
        "Execute",
        "DELETE",
        " SELECT",
        "BACKUP LOG",
        "backup",
        "LOGIN",
        None,
    ]
    activity_log = [
        (
            request_id,
            _random_timestamp(rng),
            rng.randrange(9),
            random_principal_id(),
            rng.choice(DATABASES),
            rng.choice(commands),
            rng.choice(SECURABLES),
            rng.choice(["text", "", None]),
            rng.choice([None, (random_nullable_timestamp(), 12.5, None, 40)]),
        )
        for request_id in range(500)
    ]
    return {
        "backup_sets": backup_sets,
        "job_runs": job_runs,
        "security_log": security_log,
        "activity_log": _shuffle_with_duplicates(rng, activity_log),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    pages = [
        '<ul><li>one<li><a>no link</a><A HREF="/x?a=1&copy=2&amp;b">t&eacute;<b>xt</ul><a href="/outside">',
        "<li><script>'<li>'</script><!-- <li> --><a href>empty<style>a{}</style></a></li></li><li/><li>",
        "no cards",
        None,
    ]
    return {
        "fetch_log": _generate_fetch_log(rng),
        "pages": [(page_id, None, html) for page_id, html in enumerate(pages * 2)],
        "raw_listings": _shuffle_with_duplicates(
            rng,
            [
                (3 * seq - 9, *_random_card(rng), _random_timestamp(rng))
                for seq in range(700)
            ],
        ),
        **_generate_model_tables(rng),
        **_generate_server_logs(rng),
    }
