"""Test crawled-page processing against plain Python reference implementations that use each page's DOM."""

import re
from collections import defaultdict
from datetime import timedelta
from functools import cached_property

import pytest

from forecourt.jobs import ingesting, ingesting_sql, scraping
from forecourt.operators import records_sql
from forecourt.operators.extraction import LABELS
from forecourt.plans import crawl
from forecourt.schema import FIELDS, LISTING_TABLES
from forecourt.streaming import pages
from tests.dom import Document
from tests.helpers import assert_rows, read_rows, run_sql, write_tables

SITE = "https://cars.example"


def parse_listing_id(url):
    match = re.search(r"/item/([0-9]+)", url)
    return int(match[1]) if match and int(match[1]) < 2**63 else None


def parse_dollar_price(card):
    if re.fullmatch(r"\$\s*-?[0-9][0-9,]*(\.[0-9]+)?\s*", card.get("price", "")):
        return float(card["price"].strip("$").replace(",", ""))
    return None


class Archive:
    """Deduplicated fetches from a directory of tables, with their parsed page content."""

    def __init__(self, folder, tmp_path_factory):
        self.folder = folder
        self.scratch = tmp_path_factory
        fetches_by_id = {
            page["fetch_id"]: page for page in read_rows(folder, "crawl_pages")
        }
        self.fetches = [
            page | {"listing_id": parse_listing_id(page["url"])}
            for page in fetches_by_id.values()
        ]
        parsed_pages = [
            page | {"document": Document(page["html"])}
            for page in self.fetches
            if page["http_status"] == 200
        ]
        self.index = [page for page in parsed_pages if page["page_kind"] == "index"]
        self.detail = [page for page in parsed_pages if page["page_kind"] == "detail"]
        self.cards = [
            page
            | card
            | {"position": position, "listing_id": parse_listing_id(card["href"])}
            for page in self.index
            for position, card in enumerate(page["document"].cards(), 1)
        ]
        for page in self.index:
            href = page["document"].link("Next" if "/en/" in page["url"] else "Հաջ")
            page["next_url"] = None if href is None else SITE + href
        for page in self.detail:
            values = page["document"].labelled_values(LABELS.values())
            page.update(
                {name: values.get(label) for name, label in LABELS.items()},
                price=page["document"].price(),
            )

    @cached_property
    def feed(self):
        raw_records = [
            page | {"record_id": page["fetch_id"], "scraped_at": page["fetched_at"]}
            for page in self.detail
        ]
        return run_sql(
            write_tables(self.scratch.mktemp("raw"), raw_adverts=raw_records),
            records_sql.CLEAN_RECORDS,
        )

    @cached_property
    def ingested(self):
        """Result of the wide-file ingestion SQL on storable feed records, using fetch IDs as line IDs."""
        stored_tables = {
            table.name: read_rows(self.folder, table.name) for table in LISTING_TABLES
        }
        mismatched_urls = {
            row["url"]
            for row in stored_tables["core"]
            if parse_listing_id(row["url"]) != row["listing_id"]
        }
        wide_rows = [
            {name: None if row[name] is None else str(row[name]) for name in FIELDS}
            | {"line_id": row["record_id"]}
            for row in self.feed.to_pylist()
            if row["url"] not in mismatched_urls
            and row["price"] < 1e12
            and row["mileage"] < 2**31
            if all(
                size <= 0 or 0.005 <= size < 999.995
                for size in (row["engine_size"] or 0, row["wheel_size"])
            )
        ]
        folder = write_tables(
            self.scratch.mktemp("wide"), wide_rows=wide_rows, **stored_tables
        )
        return run_sql(folder, ingesting_sql.INGESTED_WIDE_LISTINGS)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def archive(request, tmp_path_factory):
    return Archive(request.getfixturevalue(request.param), tmp_path_factory)


def test_scrape_index_cards(spark, archive):
    expected = [
        (
            card["fetch_id"],
            card["position"],
            *map(card.get, ("name", "price", "address")),
            "cars.example" + card["href"],
        )
        for card in archive.cards
    ]
    assert_rows(scraping.scrape_index_cards(spark, archive.folder), expected)


def test_extract_detail_links(spark, archive):
    referrers_by_url = defaultdict(list)
    for card in archive.cards:
        referrers_by_url[SITE + card["href"]].append(card["url"])
    expected = [
        (url, min(page_urls), len(page_urls))
        for url, page_urls in referrers_by_url.items()
    ]
    assert_rows(crawl.extract_detail_links(spark, archive.folder), expected)


def test_extract_next_links(spark, archive):
    expected = [
        (page["fetch_id"], page["url"], page["next_url"]) for page in archive.index
    ]
    assert_rows(crawl.extract_next_links(spark, archive.folder), expected)


def test_extract_raw_records(spark, archive):
    expected = [(page["fetch_id"], *map(page.get, FIELDS)) for page in archive.detail]
    assert_rows(crawl.extract_raw_records(spark, archive.folder), expected)


def test_extract_page_attributes(spark, archive):
    labels = ["Make", "Interior Color", "Warranty"]
    expected = [
        (page["fetch_id"], page["url"], *attribute)
        for page in archive.detail
        for attribute in page["document"].labelled_values(labels).items()
    ]
    assert_rows(crawl.extract_page_attributes(spark, archive.folder, labels), expected)


def test_scrape_advert_feed(spark, archive, tmp_path):
    assert_rows(
        scraping.scrape_advert_feed(spark, archive.folder, str(tmp_path)),
        archive.feed.drop_columns("scraped_at"),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/rejected").count()
        == len(archive.detail) - archive.feed.num_rows
    )


def test_crawl_frontier(spark, archive):
    stored_ids = {row["listing_id"] for row in read_rows(archive.folder, "core")}
    expected = []
    for listing_id in (
        {card["listing_id"] for card in archive.cards} - stored_ids - {None}
    ):
        fetch_times = [
            card["fetched_at"]
            for card in archive.cards
            if card["listing_id"] == listing_id
        ]
        statuses = [
            p["http_status"]
            for p in archive.fetches
            if (p["page_kind"], p["listing_id"]) == ("detail", listing_id)
        ]
        if not {200, 404, 410}.intersection(statuses):
            expected.append(
                (
                    listing_id,
                    len(fetch_times),
                    min(fetch_times),
                    max(fetch_times),
                    len(statuses),
                )
            )
    assert_rows(crawl.crawl_frontier(spark, archive.folder), expected)


def test_card_detail_price_check(spark, archive):
    expected = []
    for record in archive.feed.to_pylist():
        if (listing_id := parse_listing_id(record["url"])) is None:
            continue
        candidates = [
            (
                card["fetched_at"],
                card["fetch_id"],
                -card["position"],
                parse_dollar_price(card),
            )
            for card in archive.cards
            if card["listing_id"] == listing_id
            and card["fetched_at"] <= record["scraped_at"]
            if parse_dollar_price(card) is not None
        ]
        _, fetch_id, _, card_price = max(candidates, default=[None] * 4)
        price_differs = card_price != record["price"] if candidates else None
        expected.append(
            (
                record["record_id"],
                listing_id,
                record["price"],
                fetch_id,
                card_price,
                price_differs,
            )
        )
    assert_rows(crawl.card_detail_price_check(spark, archive.folder), expected)


def test_card_prices_by_address(spark, archive):
    sorted_cards = sorted(
        archive.cards,
        key=lambda card: (card["fetched_at"], card["fetch_id"], -card["position"]),
    )
    prices_by_address = defaultdict(list)
    expected = []
    for card in {
        card["listing_id"]: card
        for card in sorted_cards
        if card["listing_id"] is not None
    }.values():
        prices_by_address[card.get("address", "").strip() or None].append(
            parse_dollar_price(card)
        )
    for address, nullable_prices in prices_by_address.items():
        prices = [price for price in nullable_prices if price is not None]
        expected.append(
            (
                address,
                len(nullable_prices),
                len(prices),
                sum(prices) / len(prices) if prices else None,
            )
        )
    assert_rows(crawl.card_prices_by_address(spark, archive.folder), expected)


def test_follow_pagination(spark, archive):
    sorted_pages = sorted(
        archive.index, key=lambda page: (page["fetched_at"], page["fetch_id"])
    )
    links = {page["url"]: page["next_url"] for page in sorted_pages}
    expected = []
    for start_url in filter(re.compile(r"/category/[0-9]+\Z").search, links):
        path = [start_url]
        while (next_url := links[path[-1]]) in links and next_url not in path:
            path.append(next_url)
        stop_reason = (
            "last_page"
            if next_url is None
            else "loop" if next_url in path else "not_fetched"
        )
        expected += [
            (start_url, url, hops, stop_reason if url == path[-1] else None)
            for hops, url in enumerate(path)
        ]
    assert_rows(crawl.follow_pagination(spark, archive.folder), expected)


def test_stream_link_fetch_delay(spark, archive):
    expected = []
    for fetch_id, listing_id, seen_at in {
        (c["fetch_id"], c["listing_id"], c["fetched_at"]) for c in archive.cards
    }:
        delays = [
            (page["fetched_at"] - seen_at, page["fetch_id"])
            for page in archive.detail
            if page["listing_id"] == listing_id
        ]
        delay, detail_fetch_id = min(
            (pair for pair in delays if timedelta(0) <= pair[0] <= timedelta(hours=1)),
            default=(None, None),
        )
        if listing_id is not None:
            expected.append(
                (
                    fetch_id,
                    listing_id,
                    detail_fetch_id,
                    None if delay is None else delay // timedelta(milliseconds=1),
                )
            )
    assert_rows(pages.stream_link_fetch_delay(spark, archive.folder), expected)


@pytest.mark.parametrize(
    "ingest", [ingesting.ingest_pages_to_store, pages.stream_pages_to_store]
)
def test_ingest_pages(spark, archive, ingest):
    assert_rows(ingest(spark, archive.folder), archive.ingested)
