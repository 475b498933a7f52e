"""Small cases with hand-computed results, to catch logic errors shared by a query and its reference SQL."""

from datetime import date
from decimal import Decimal

import pytest

from forecourt.jobs import curating, scraping
from forecourt.plans import quality, reports
from forecourt.schema import FULL_COLUMNS
from tests.helpers import make_advert, assert_rows, timestamp_at, listing_url

FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 8)


def create_listing_tables(*rows):
    """Build listing tables from (make, price, year, mileage) tuples, with listing IDs starting at 0."""
    return {
        "core": [
            (listing_id, listing_url(listing_id)) for listing_id in range(len(rows))
        ],
        "vehicle": [(listing_id, row[0], "M") for listing_id, row in enumerate(rows)],
        "pricing": [
            (listing_id, price and Decimal(price), *rest)
            for listing_id, (_, price, *rest) in enumerate(rows)
        ],
    }


def create_raw_records(*rows):
    """Build raw advert records from (listing_id, day, price) tuples."""
    return [
        make_advert(i, listing_id, timestamp_at(days=day), price=price)
        for i, (listing_id, day, price) in enumerate(rows)
    ]


def create_staged_lines(*lines):
    """Build staged lines from (day, file name, listing_id, other fields) tuples, with line IDs starting at 0."""
    return [
        {
            "line_id": line_id,
            "delivered_on": day,
            "file_name": file_name,
            "listing_id": listing_id,
            **fields,
        }
        for line_id, (day, file_name, listing_id, fields) in enumerate(lines)
    ]


def test_mileage_metrics(spark, tables):
    source = tables(
        **create_listing_tables(
            ("A", 100, 2000, 100),
            ("A", 100, 2000, 400),
            ("A", 7, 2000, 0),
            ("A", 7, 2000, None),
        )
    )
    # Expected metrics: 500 / 4, 500 / 3, and the mean of 1 and 0.25 rounded half up.
    expected = [("A", 4, Decimal(125), Decimal("166.67"), Decimal("0.63"))]
    assert_rows(reports.mileage_metrics(spark, source, min_listings=4), expected)


def test_price_trend_skips_years_below_min_listings_and_compares_rounded_means(
    spark, tables
):
    prices = {2010: ["10.00", "10.01"], 2011: ["99"], 2013: ["8", "9"]}
    source = tables(
        **create_listing_tables(
            *((None, price, year) for year in prices for price in prices[year])
        )
    )
    expected = [(None, 2013, Decimal("8.50"), Decimal("10.01"), Decimal("-1.51"))]
    assert_rows(reports.price_trend(spark, source, min_listings=2), expected)


def test_premium_makes_exceed_market_mean_including_unknown_vehicles(spark, tables):
    table_rows = create_listing_tables(
        ("Cheap", 10), ("Level", 30), ("Dear", "30.01"), ("Dear", 30)
    )
    table_rows["pricing"] += [(8, Decimal("49.99")), (9, None)]
    # The market mean is exactly 30, and the "Dear" mean of 30.005 rounds up.
    assert_rows(
        reports.premium_makes(spark, tables(**table_rows)), [("Dear", Decimal("30.01"))]
    )


def test_ascii_separators_delimit_mileage_but_are_invalid_numeric_padding(
    spark, tables
):
    records = [
        make_advert(1, mileage="\x1c5\x1fkm", year="\xa02017"),
        make_advert(2, year="\x1c2017"),
        make_advert(3, price="$5\x1e"),
    ]
    valid_df = scraping.clean_advert_records(spark, tables(raw_adverts=records))
    assert_rows(valid_df.select("record_id", "mileage", "year"), [(1, 5, 2017)])


def test_currency_mix(spark, tables):
    source = tables(
        raw_adverts=create_raw_records(
            (1, 0, "$100"), (1, 1, "€1"), (1, 2, "€90"), (2, 0, "€50"), (3, 0, "ask")
        )
    )
    assert_rows(
        quality.currency_mix(spark, source), [("$", 1, 0, 1.0), ("€", 2, 1, 0.9)]
    )


def test_curated_listings(spark, tables, tmp_path):
    baseline_rows = [("Kia", 100, 2010, 10_000 * step) for step in range(2, 11)]
    table_rows = create_listing_tables(
        ("Kia", 101, 2010, 20_000),
        *baseline_rows,
        ("KIA", 100, 2010, 20_900),
        ("Kia", 0, 2010, 5),
        ("", 5, None, 5),
    )
    result_df = curating.build_curated_listings(
        spark, tables(**table_rows), str(tmp_path)
    )
    # The price spread is 0, so listing 0 is an outlier and can't be the canonical record for near-duplicate listing 1.
    excluded_rows = [
        (0, "Kia", "outlier", None),
        (10, "Kia", "repost", 1),
        (11, "Kia", "unpriced", None),
    ]
    retained_rows = [
        *((listing_id, "Kia", "kept", listing_id) for listing_id in range(1, 10)),
        (12, "", "kept", 12),
    ]
    assert_rows(
        result_df.select("listing_id", "make", "outcome", "kept_id"),
        excluded_rows + retained_rows,
    )
    output_df = spark.read.parquet(f"{tmp_path}/curated_listings")
    assert (tuple(output_df.columns), output_df.count()) == (
        FULL_COLUMNS,
        len(retained_rows),
    )
