"""End-to-end tests of the CLI commands, from crawled pages to published reports."""

from decimal import Decimal

import pytest

from forecourt import cli
from forecourt.sources.catalog import CatalogStore
from forecourt.sources.store import FolderStore
from tests.awkward import detail_html, index_html
from tests.helpers import make_advert, assert_rows, timestamp_at, listing_url


@pytest.mark.parametrize(
    "catalog",
    ["", "--namespace from_the_command_line --buckets 2"],
    ids=["folder", "catalog"],
)
def test_pipeline_end_to_end(spark, tables, tmp_path, catalog):
    records = [
        make_advert(1, 1, comfort="Tow bar"),
        make_advert(2, 2, price="$12,000,000", make="ГАЗ"),
        make_advert(3, 3, price="€5"),
        make_advert(4, 4),
    ]
    fetches = [
        (
            record["record_id"],
            timestamp_at(),
            "detail",
            200,
            record["url"],
            detail_html(record),
        )
        for record in records
    ]
    fetches += [
        (5, timestamp_at(days=1), "detail", 410, listing_url(4), None),
        (6, timestamp_at(), "index", 200, "/en/", index_html([("/item/1", "$5")])),
    ]
    source = tables(
        crawl_pages=fetches,
        raw_adverts=[
            records[0],
            make_advert(9, 1, timestamp_at(days=2), price="$4,000"),
        ],
    )
    pages_args = f"--pages {source}/crawl_pages.parquet"
    records_args = f"--records {source}/raw_adverts.parquet"
    store_args = f"--store {tmp_path}/store {catalog}"
    output_args = f"--output {tmp_path}/out"
    for command in (
        f"scrape-cards {pages_args} {output_args} --site-prefix site",
        f"scrape-feed {pages_args} {output_args} --formats csv",
        f"split --wide {tmp_path}/out/feed.csv --output {tmp_path}/delivery",
        f"load {store_args} --deliveries {tmp_path}/delivery",
        f"ingest-pages {store_args} {pages_args} {output_args}",
        f"link-features {store_args} {records_args}",
        f"upsert-pricing {store_args} {records_args}",
        f"delete-removed {store_args} {pages_args}",
        f"refresh-fact {store_args}",
        f"compact {store_args}",
        f"audit {store_args} {output_args}",
        f"publish {store_args} {output_args} --as-of 2025-10-06T00:00",
    ):
        assert cli.main(command.split()) == 0, command
    assert cli.main(f"delete-features {store_args} --feature-ids 1".split()) == 1

    expected = [
        ("Kia", "Rio", 2017, Decimal(4000)),
        ("ГАЗ", "Rio", 2017, Decimal(12_000_000)),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out/top_per_make"), expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/refresh_stamp"),
        [(timestamp_at(), timestamp_at(), 2025, 10)],
    )
    store_path = f"{tmp_path}/store"
    store = (
        CatalogStore(spark, "from_the_command_line", store_path)
        if catalog
        else FolderStore(spark, store_path)
    )
    assert_rows(store["listing_fact_part"].select("listing_id"), [(1,), (2,)])
    assert_rows(
        spark.read.json(f"{tmp_path}/out/cards.json").select("url"), [("site/item/1",)]
    )


def test_query_command_writes_or_prints_result(spark, awkward, tmp_path, capsys):
    assert (
        cli.main(
            f"query --name top_makes --source {awkward} --output {tmp_path}".split()
        )
        == 0
    )
    assert cli.main(f"query --name top_makes --source {awkward}".split()) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/top_makes").first().make
        in capsys.readouterr().out
    )


@pytest.mark.usefixtures("spark")
def test_failures_return_nonzero_exit_codes(awkward, tmp_path):
    assert cli.main(f"audit --store {awkward} --output {tmp_path}".split()) == 1
    assert cli.main(f"query --name top_makes --source {tmp_path}/absent".split()) == 2
    assert (
        cli.main(
            f"load --store {tmp_path}/store --deliveries {tmp_path}/absent".split()
        )
        == 2
    )
