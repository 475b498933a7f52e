"""Example-based tests for value parsing, normalization and validation rules."""

import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.functions import numbers
from forecourt.functions.dates import utc_day, utc_week
from forecourt.functions.names import name_key
from forecourt.functions.text import (
    SPACE,
    WHITE_SPACE,
    cell_value,
    strip,
    strip_to_null,
)
from forecourt.functions.urls import listing_id_of
from forecourt.operators import records
from forecourt.operators.frames import create_small_df
from forecourt.sources.store import open_tables
from tests.helpers import make_advert, timestamp_at, to_tuples

CASES = {
    "dollar price": (
        records.dollar_price,
        {
            "$9,400": 9400.0,
            "$0": 0.0,
            "$ 5,500.50\n": 5500.5,
            "$1e3": 1000.0,
            "$-5": -5.0,
        }
        | dict.fromkeys(
            [
                "€9,400",
                "9400",
                " $5",
                ",$5",
                "$",
                "$ask",
                "$2d",
                "$NaN",
                "$1e999",
                "$7 100",
                "$1_0",
            ]
        ),
    ),
    "engine size": (
        records.engine_litres,
        {"1.6 L": 1.6, "1.6L": 1.0, " 2.7 L": 2.7, "L": None, "3,0 L": None},
    ),
    "kilometres": (
        records.kilometres,
        {
            "80,000 km": 80000,
            "95,000 miles": 152887,
            "1 miles": 1,
            "-1 miles": -1,
            "10 Miles": 10,
            " 0\xa0km\n": 0,
        }
        | {"5 seamiles": 5, "9007199254740993 km": 9007199254740993}
        | dict.fromkeys(
            [
                "80000",
                "80 000 km",
                "1.5 km",
                "1-2 km",
                ", km",
                "+ km",
                "9000000000000000000 miles",
            ]
        ),
    ),
    "wheel size": (
        records.wheel_inches,
        {"R16": 16, "16": 6, "R 17": 17, "R16.5": None, "R": None},
    ),
    "comfort count": (
        records.comfort_count,
        {"a, b": 2, "a,,b,": 4, " ": 1, "": 0, None: 0},
    ),
    "trimmed text": (
        strip_to_null,
        {"\t Kia\N{IDEOGRAPHIC SPACE}": "Kia", "a  b": "a  b", "\t": None, "": None},
    ),
    "cell": (
        cell_value,
        {"NA": None, "": None, "1.#IND": None, " NA": " NA", "na": "na"},
    ),
    "loose number": (
        lambda text: numbers.extract_number_text_lenient(text).cast("double"),
        {
            "3,400,000 AMD": 3400000.0,
            "$7 250": 7250.0,
            "2,5": 25.0,
            "R17": 17.0,
            "-5": -5.0,
            "1.2E7": 12000000.0,
        }
        | dict.fromkeys(["1.2.3", "1-2", "-.", "ask", "inf"]),
    ),
    "half to even": (
        numbers.round_half_even,
        {"2.5": 2, "3.5": 4, "-0.5": 0, "1e5": 100000, "1e19": None},
    ),
    "whole number": (
        numbers.parse_whole,
        {
            "17": 17,
            " 17.0 ": 17,
            "1.7e1": 17,
            "1700e-2": 17,
            "0e999999999": 0,
            "9223372036854775807.0": 2**63 - 1,
        }
        | dict.fromkeys(
            [
                "17.5",
                "1e-999999999",
                "9223372036854775808",
                "9007199254740993.5",
                "abc",
                "2d",
                "\x0017",
            ]
        ),
    ),
    "price from its digits": (
        lambda text: numbers.to_decimal(text, "decimal(14,2)"),
        {
            "1.005": Decimal("1.01"),
            "-2.675": Decimal("-2.68"),
            "1.00499999999999999999": Decimal("1.00"),
        }
        | {
            "1e-999999999": Decimal(0),
            "999999999999.994": Decimal("999999999999.99"),
            "999999999999.995": None,
        },
    ),
    "listing id": (
        listing_id_of,
        {"/en/item/101?x=2": 101, "/item/007": 7, "/item/x/item/4": 4}
        | dict.fromkeys(
            ["/item/abc", "/ITEM/3", "/item/9223372036854775808/item/1", None]
        ),
    ),
    "name key": (
        name_key,
        {
            ' COROLLA-X, "Sport"': "corolla x sport",
            "Škarna": "skarna",
            "Вема": "vema",
            "Ռիո": "rio",
        },
    ),
}


@pytest.mark.parametrize("rule", CASES)
def test_value_rule_returns_expected_values(spark, rule):
    transform, expected = CASES[rule]
    input_df = create_small_df(spark, zip(expected), "text string")
    assert (
        dict(to_tuples(input_df.select("text", transform(F.col("text"))))) == expected
    )


def test_strip_and_space_regex_match_python_whitespace(spark):
    assert set(WHITE_SPACE) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }
    chars_df = create_small_df(spark, zip(map(chr, range(0x3100))), "char string")
    for is_space in (strip("char") == "", F.col("char").rlike(SPACE)):
        assert {char for (char,) in to_tuples(chars_df.filter(is_space))} == set(
            WHITE_SPACE
        )


def test_rounded_mean_avoids_double_rounding(spark):
    # The mean is 0.00499975. Spark's built-in avg returns 0.005000, which would then round up.
    prices_df = spark.range(20_001).selectExpr(
        "CAST(if(id < 10000, 0.01, 0) AS decimal(14,2)) AS price"
    )
    assert prices_df.agg(numbers.rounded_mean("price")).first()[0] == 0


def test_day_and_week_boundaries_use_utc(spark):
    timestamps_df = create_small_df(
        spark, zip([timestamp_at(microseconds=-1), timestamp_at()]), "moment timestamp"
    )
    assert to_tuples(timestamps_df.select(utc_day("moment"), utc_week("moment"))) == [
        (date(2025, 10, 5), date(2025, 9, 29)),
        (date(2025, 10, 6), date(2025, 10, 6)),
    ]


def test_validate_records_reports_first_failing_field(spark, tables):
    raw_adverts = [
        make_advert(1, price="€5", mileage=None),
        make_advert(2, price="$ask", mileage=None),
        make_advert(3, engine_size="L", condition=""),
        make_advert(4, engine_size="", mileage="", year="x"),
        make_advert(5, condition=None, wheel_size=None),
        make_advert(6, wheel_size=None, year=None),
        make_advert(7, year="2017.0"),
        make_advert(8, engine_size=None, url=None),
    ]
    validated_df = records.validate_records(
        open_tables(spark, tables(raw_adverts=raw_adverts))["raw_adverts"]
    )
    assert to_tuples(validated_df.select(*records.FAILURE_COLUMNS)) == [
        ("price", "drop", "€5"),
        ("price", "error", "$ask"),
        ("engine_size", "error", "L"),
        ("mileage", "drop", ""),
        ("condition", "drop", None),
        ("wheel_size", "error", None),
        ("year", "error", "2017.0"),
        (None, None, None),
    ]
