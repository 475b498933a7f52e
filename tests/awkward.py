"""Generators for small random tables of edge cases. All data, including the corrupted text, is synthetic.

A single hot key (listing, URL, make or feature) accounts for about a third of each table, timestamps and
prices often tie, and the stored tables violate their check, unique and foreign key constraints.
"""

import random
from datetime import date
from decimal import Decimal
from html import escape

from forecourt.functions.text import MISSING_MARKERS
from forecourt.operators.extraction import LABELS
from forecourt.schema import FIELDS, LISTING_TABLES
from tests.helpers import make_advert, timestamp_at, listing_url

HOT_LISTING_ID = 17
PADDING = [
    " ",
    "\t",
    "\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE} ",
    "\N{THIN SPACE}",
]
MAKES = ["Toyota", "Toyota", "Kia", "Kia", "BMW", "ГАЗ", "Արագիլ"]
EDGE_CASE_MAKES = [
    None,
    "",
    " ",
    "TOYOTA",
    "toyota ",
    "Toyta",
    "Toyotaa",
    "Toyoat",
    "Kia.",
    "Kya",
    "ГАС",
    "K😀a",
    "ｚ",
    "😀",
]
MODELS = ["Corolla", "Corolla", "RIO X", "Priora", "3"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " NA",
    'a, "b"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nline",
    "cr\ronly",
    "#1",
    '"',
    "é" * 3000,
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "-1",
    "+7",
    "17.0",
    "2.5",
    "3.5",
    ".5",
    "5.",
    "1.005",
    "2.675",
    "1.2E1",
    "1e-3",
    "2d",
    "0x1p3",
    "inf",
    "Infinity",
    "1e999",
    "$5",
    "2,5",
    "1 2",
    "1-2",
    "1.2.3",
    "-.",
    "٣",
    "1_0",
    "1949",
    "1950",
    "2026",
    "2027",
    " ",
]
OUT_OF_RANGE_NUMBERS = [
    "0.004",
    "999.995",
    "1000",
    "1e13",
    "999999999999.995",
    "2147483648",
    "9223372036854775808",
    "1e300",
]
FLAGS = [
    "True",
    "FALSE",
    "1",
    "0",
    "Yes",
    "no",
    "y",
    "N",
    "ԱՅՈ",
    "ոչ",
    "t",
    "1.0",
    "Glass Roof",
]
EDGE_CASE_RAW_VALUES = {
    "price": [
        None,
        "",
        "$",
        "€9",
        " $5",
        "$ 5,500\n",
        "$0",
        "$-0",
        "$-500",
        "$1.005",
        "$1e300",
        "$1e999",
        "$2d",
        "$NaN",
        "$1.2e7",
    ],
    "engine_size": [
        None,
        "",
        "L",
        "1.6L",
        " 2.0 L",
        "3,0 L",
        "0.004 L",
        "1000 L",
        "-2 L",
        "2😀😀",
    ],
    "mileage": [
        None,
        "",
        " ",
        "80000",
        "80 000 km",
        "1.5 km",
        "0 km",
        "-40 miles",
        "10 Miles",
        "5 nautical_miles",
        " 95,000\N{NO-BREAK SPACE}miles\n",
        "3,000,000,000 km",
        "9000000000000000000 miles",
        "99999999999999999999 km",
    ],
    "condition": [None, "", " ", "Damaged"],
    "wheel_size": [None, "", "R", "16", "R16.5", "R 17 ", "R0", "R1000", "😀15"],
    "year": [None, "", " 2015 ", "2015.0", "1949", "2027", "+2018", "-5", "3000000000"],
    "make": EDGE_CASE_MAKES,
    "model": [*EDGE_CASE_TEXTS, " Corolla\t", "NA"],
    "url": [
        None,
        "",
        "/item/x",
        "/ITEM/3",
        "/item/x/item/4",
        "/item/99999999999999999999",
        "/item/0000000000000000000005",
    ],
}
FEATURES = [
    "Air conditioner",
    "Heated seats",
    "Navigation",
    "Tow bar",
    "Heated seats",
    "Unused",
    "",
]


class EdgeCaseRandom(random.Random):
    """A random generator that returns mostly typical values and occasional edge cases."""

    def mostly(self, typical_values, edge_cases, edge_case_rate=0.1):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def listing(self):
        return HOT_LISTING_ID if self.random() < 1 / 3 else self.randrange(0, 1400, 7)

    def url(self, listing_id):
        variants = [
            listing_url(listing_id, "ru"),
            listing_url(f"00{listing_id}?a=1&b=2#top"),
        ]
        return self.mostly([listing_url(listing_id)], variants, 0.3)

    def moment(self, day_offsets):
        return timestamp_at(
            days=self.choice(day_offsets),
            minutes=self.choice([0, 0, 30, 60, 61, 1439]),
            microseconds=self.choice([0, 0, 1, -1]),
        )

    def cell(self, typical_values, edge_cases):
        value = self.mostly(
            typical_values, [*edge_cases, *self.sample(MISSING_MARKERS, 3), None], 0.3
        )
        return (
            self.choice(PADDING) + value + self.choice(PADDING)
            if value and self.random() < 0.1
            else value
        )

    def with_copies(self, rows):
        return (
            rows
            + self.choices(rows, k=len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 3)
        )


def _generate_store(rng):
    def random_ids():
        return [listing_id for listing_id in range(-20, 1000) if rng.random() < 0.93]

    def random_price():
        typical_values = [
            rng.randrange(7000, 22000, 500),
            rng.choice([9025, 9500, 10000]),
        ]
        return rng.mostly(
            typical_values,
            [None, 0, -5, 1, "4999.99", 5000, "9499.99", 40000, "999999999999.99"],
        )

    def to_decimal(value):
        return None if value is None else Decimal(value)

    def random_mileage():
        return rng.mostly(
            [50_000, rng.randrange(40_000, 70_000, 500)],
            [None, 0, -1, 51_001, 60_001, 2**31 - 1],
        )

    def random_year():
        return rng.mostly(
            [2016, 2016, 2016, 2019, 2020],
            [None, -5, 1949, 1950, 2009, 2010, 2022, 2026, 2027, 2030],
            0.2,
        )

    def random_size(typical_value):
        return to_decimal(rng.mostly([typical_value], [None, 0, -1], 0.05))

    def random_text(typical_value):
        return rng.mostly([typical_value], [None, "", "Battery"], 0.04)

    return {
        "core": [
            (
                key,
                rng.mostly(
                    [listing_url(key)], [listing_url(rng.randrange(0, 1400, 7))], 0.03
                ),
            )
            for key in random_ids()
        ],
        "pricing": [
            (key, to_decimal(random_price()), random_year(), random_mileage())
            for key in random_ids()
        ],
        "vehicle": [
            (
                key,
                rng.mostly(MAKES, EDGE_CASE_MAKES),
                rng.mostly(MODELS, EDGE_CASE_TEXTS),
            )
            for key in random_ids()
        ],
        "specs": [
            (
                key,
                random_size("1.6"),
                random_text("Petrol"),
                random_text("Auto"),
                random_text("Front"),
                "True",
                random_size(16),
                "3",
            )
            for key in random_ids()
        ],
        "appearance": [
            (
                key,
                random_text("Saloon"),
                random_text("Red"),
                random_text("Cloth"),
                rng.choice([True, False, None]),
            )
            for key in random_ids()
        ],
        "status": [
            (key, rng.choice([True, False, None]), random_text("True"))
            for key in random_ids()
        ],
        "feature": [(3 * index - 3, name) for index, name in enumerate(FEATURES)],
        "listing_feature": [
            (rng.randrange(1100), rng.choice([-3, -3, -3, 0, 3, 6, 9, 100]))
            for _ in range(2000)
        ],
    }


def _generate_raw_record(rng, record_id):
    record = make_advert(
        record_id,
        scraped_at=rng.moment([0, 1, 2, 7, 8, 14, 29, 30, 37, 60]),
        url=rng.url(rng.listing()),
        make=rng.choice(MAKES),
        model=rng.choice(MODELS),
        year=rng.choice(["2016", "2019", "2024"]),
        price=f"${rng.choice([8000, 9025, 9400, 9400, 12000]):,}",
        mileage=f"{rng.choice([49_000, 49_001, 50_000, 80_000]):,} {rng.choice(['km', 'km', 'miles'])}",
        steering_wheel=rng.choice(["Left", "left", None]),
        cleared_customs=rng.choice(["Yes", "No", None]),
        sunroof=rng.choice(FLAGS),
        comfort=rng.mostly(
            [
                ",".join(
                    rng.choices(
                        [*FEATURES, " Fog lamps\t", "fog lamps", "😀", "ｚ"], k=3
                    )
                )
            ],
            [None, ""],
        ),
    )
    record |= {
        name: rng.choice(edge_cases)
        for name, edge_cases in EDGE_CASE_RAW_VALUES.items()
        if rng.random() < 0.08
    }
    return record | {
        "color": (
            rng.choice(["Red", " ", None])
            if record["scraped_at"] < timestamp_at(days=8)
            else ""
        )
    }


def _generate_cells(rng, out_of_range_rate):
    def random_number(*typical_values):
        return (
            rng.choice(OUT_OF_RANGE_NUMBERS)
            if rng.random() < out_of_range_rate
            else rng.cell(typical_values, EDGE_CASE_NUMBERS)
        )

    def random_size(typical_value):
        value = random_number(typical_value)
        return (
            value
            if out_of_range_rate
            or not (value and value.strip()[:3] in ("194", "195", "202"))
            else typical_value
        )

    cells = {name: rng.cell(["Kia", "Rio"], EDGE_CASE_TEXTS) for name in FIELDS}
    return cells | {
        "price": random_number("9400.0", "1.2E7"),
        "year": random_number("2017", "2017.0"),
        "mileage": random_number("80000", "1e5"),
        "engine_size": random_size("1.6"),
        "wheel_size": random_size("16"),
        "sunroof": rng.cell(FLAGS, []),
        "cleared_customs": rng.cell(FLAGS, []),
    }


def _generate_delivery(rng, delivery_date, defect):
    """Generate staged rows in file order. Without a ``defect``, there are no orphan rows or out-of-range values."""
    listing_ids = rng.sample(range(2000, 2090), 40)
    rows = [
        {"file_name": "core", "listing_id": str(key), "url": listing_url(key)}
        for key in listing_ids
    ]

    def make_row(file_name, listing_id):
        raw_id = rng.mostly(
            [str(listing_id)],
            [
                f"{listing_id}.0",
                f" {listing_id}\t",
                f"{listing_id}0e-1",
                "1.5",
                "abc",
                None,
            ],
            0.2,
        )
        return _generate_cells(rng, 0.05 * (defect == "misfits")) | {
            "file_name": file_name,
            "listing_id": raw_id,
            "url": rng.cell(
                [rng.url(rng.listing()), listing_url(rng.randrange(3000, 3020))], [" "]
            ),
            "feature_id": rng.choice(["0", "3", "3.0", "4", "x", None]),
        }

    rows += [make_row("core", rng.listing()) for _ in range(60)]
    for file_name in [*(table.name for table in LISTING_TABLES[1:]), "listing_feature"]:
        if not (defect == "no status" and file_name == "status"):
            rows += [
                make_row(
                    file_name,
                    rng.listing() if defect == "orphans" else rng.choice(listing_ids),
                )
                for _ in range(50)
            ]
    return [row | {"delivered_on": delivery_date} for row in rows]


def detail_html(record):
    """Render a raw record's fields as a detail page."""
    fields = [
        (label, record[name])
        for name, label in LABELS.items()
        if record.get(name) is not None
    ]
    rows_html = "".join(
        f"<div class=c><DIV>{label}</DIV><div></div><div>{escape(value)}</div></div>"
        for label, value in fields
    )
    price_html = f'<span id="xprice" class="xprice"><span>{escape(record.get("price") or "")}</span></span>'
    return f"<html><script>'<div>Make</div><div>x</div>'</script><body>{price_html}<br>{rows_html}"


def index_html(cards, next_href=None, next_label="Next"):
    """Render an index page with a card for each ``(href, price)`` pair."""
    cards_html = "".join(
        f'<a href="{escape(href)}"><div class=p>{price}</div><div class=l>Kia</div></a>'
        for href, price in cards
    )
    pagination_html = (
        f'<a href="{next_href}">{next_label} &gt;</a>' if next_href else ""
    )
    return f'<div class="dl"><div class="wide gl">{cards_html}</div></div>{pagination_html}'


def _generate_page(rng, fetch_id):
    def random_category_path():
        language = rng.choice(["/en", "/en", ""])
        page_number = rng.choice(["", "/2", "/3", "/4", "/5"])
        return f"{language}/category/{rng.randrange(4)}{page_number}"

    page = {
        "fetch_id": fetch_id,
        "fetched_at": rng.moment([0, 1]),
        "http_status": rng.mostly([200], [404, 410, 429, 503], 0.2),
    }
    if rng.random() < 0.25:
        url = "https://cars.example" + random_category_path()
        cards = [
            (
                f"/item/{rng.mostly([rng.listing()], ['x'])}?s=1&t=2",
                rng.choice(["$9,400", "$8,000", "€7"]),
            )
            for _ in range(5)
        ]
        html = index_html(
            cards,
            rng.mostly([random_category_path()], [None]),
            "Next" if "/en/" in url else "Հաջորդը",
        )
        page |= {"page_kind": "index", "url": url}
    else:
        record = _generate_raw_record(rng, fetch_id)
        html = detail_html(record)
        page |= {"page_kind": "detail", "url": record["url"] or ""}
    return page | {
        "html": rng.mostly(
            [html],
            [None, "", '{"wait": 30}', html[: html.rfind("<", 0, len(html) // 2)]],
        )
    }


def generate_edge_case_tables(seed):
    """Generate rows for every table, keyed by table name."""
    rng = EdgeCaseRandom(seed)
    defects = [None, "orphans", "no status", "misfits", None]
    staged_rows = [
        row
        for month, defect in enumerate(defects, 1)
        for row in _generate_delivery(rng, date(2025, 6 - month, 1), defect)
    ]
    wide_rows = [
        _generate_cells(rng, 0.02)
        | {"url": rng.cell([rng.url(rng.listing())], EDGE_CASE_RAW_VALUES["url"])}
        for _ in range(600)
    ]
    return _generate_store(rng) | {
        "raw_adverts": rng.with_copies(
            [_generate_raw_record(rng, 3 * i - 100) for i in range(1500)]
        ),
        "crawl_pages": rng.with_copies(
            [_generate_page(rng, 5 * i) for i in range(500)]
        ),
        "wide_rows": rng.sample(
            [row | {"line_id": 2 * i} for i, row in enumerate(wide_rows)],
            len(wide_rows),
        ),
        "staged_rows": rng.sample(
            [row | {"line_id": 2 * i} for i, row in enumerate(staged_rows)],
            len(staged_rows),
        ),
    }
