"""Tests that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from forecourt.functions import values_sql
from forecourt.plans import reports_sql, sketches
from tests.helpers import (
    timestamp_at,
    read_rows,
    run_sql,
    to_tuples,
    listing_url,
    write_tables,
)


@pytest.fixture(scope="module")
def long_tail(tmp_path_factory):
    """Write a dataset with more distinct listings and models than the sketches can represent exactly."""
    records = [
        {
            "record_id": record_id,
            "scraped_at": timestamp_at(days=record_id % 3 * 5),
            "url": listing_url(record_id // 2),
            "make": "Kia",
            "model": (
                f"model {record_id % 150}"
                if record_id % 3 == 0
                else f"free text {record_id}"
            ),
        }
        for record_id in range(90_000)
    ]
    core_rows = [
        (listing_id, listing_url(listing_id)) for listing_id in range(0, 60_000, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long_tail"), raw_adverts=records, core=core_rows
    )


@pytest.fixture(params=["sample", "awkward", "long_tail", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_listings_within_error_bounds(spark, source):
    query = f"""
        SELECT {values_sql.utc_day("scraped_at")}, {values_sql.listing_id("url")} AS id
        FROM raw_adverts WHERE id IS NOT NULL
    """
    ids_by_day = defaultdict(set)
    for day, listing_id in to_tuples(run_sql(source, query)):
        ids_by_day[day].add(listing_id)
    estimates = to_tuples(sketches.approx_distinct_listings(spark, source))
    assert sorted(row[:2] for row in estimates) == [
        (day, days) for day in sorted(ids_by_day) for days in (1, 7, 30)
    ]
    for day, days, estimate in estimates:
        exact_count = len(
            set().union(
                *(
                    ids
                    for seen_on, ids in ids_by_day.items()
                    if 0 <= (day - seen_on).days < days
                )
            )
        )
        assert estimate == pytest.approx(exact_count, rel=0.03, abs=1)


def test_approx_price_quantiles_within_rank_error_bounds(spark, source):
    prices_by_group = defaultdict(list)
    for make, price in to_tuples(
        run_sql(
            source,
            f"SELECT make, price FROM ({reports_sql.PRICED_LISTINGS}) ORDER BY price",
        )
    ):
        prices_by_group["make", make].append(price)
        prices_by_group["all", None].append(price)
    estimates = to_tuples(sketches.approx_price_quantiles(spark, source))
    assert (
        len({row[:3] for row in estimates})
        == len(estimates)
        == 7 * len(prices_by_group)
    )
    for scope, make, percentile, count, price in estimates:
        prices = prices_by_group[scope, make]
        low_rank = bisect_left(prices, price)
        high_rank = bisect_right(prices, price)
        assert count == len(prices) and low_rank < high_rank
        assert (
            low_rank <= (percentile / 100 + 0.002) * count + 1
            and high_rank >= (percentile / 100 - 0.002) * count - 1
        )


def test_approx_frequent_models_within_error_bounds(spark, source):
    pairs = [
        ((row["make"] or "").strip(), (row["model"] or "").strip())
        for row in read_rows(source, "raw_adverts")
    ]
    exact_counts = Counter(filter(all, pairs))
    total = sum(exact_counts.values())
    estimates = {
        (make, model): estimate
        for make, model, estimate in to_tuples(
            sketches.approx_frequent_models(spark, source)
        )
    }
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for pair, estimate in estimates.items():
        assert exact_counts[pair] >= 0.004 * total
        assert abs(estimate - exact_counts[pair]) <= 0.0005 * total


def test_approx_known_url_filter_within_error_and_size_bounds(spark, source, tmp_path):
    stored_urls = {row["url"] for row in read_rows(source, "core")}
    results = to_tuples(sketches.approx_known_url_filter(spark, source, str(tmp_path)))
    assert sorted(url for url, _ in results) == sorted(
        {row["url"] for row in read_rows(source, "raw_adverts")} - {None}
    )
    assert all(is_known for url, is_known in results if url in stored_urls)
    false_positive_flags = [
        is_known for url, is_known in results if url not in stored_urls
    ]
    assert sum(false_positive_flags) <= 0.004 * len(false_positive_flags) + 3
    assert (
        sum(file.stat().st_size for file in (tmp_path / "known_urls").iterdir())
        <= 3 * len(stored_urls) + 4000
    )
