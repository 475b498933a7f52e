"""Test the on-disk output for CSV files, feeds, the fact table and sorted layouts."""

import csv
import json
import random
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from forecourt.errors import InputError
from forecourt.jobs import indexing, refreshing, scraping
from forecourt.jobs.splitting import split_csv
from forecourt.plans import reports, reports_sql
from forecourt.sources.fact import clear_year, read_fact
from forecourt.sources.feeds import read_feed
from forecourt.sources.store import open_tables
from tests.awkward import EDGE_CASE_TEXTS
from tests.helpers import (
    make_advert,
    assert_rows,
    explain_plan,
    run_sql,
    to_tuples,
    listing_url,
)


def test_split_csv_trims_headers_fills_missing_columns_and_overwrites(spark, tmp_path):
    wide_path = tmp_path / "wide.csv"
    output_dir = f"{tmp_path}/tables"
    wide_path.write_text(f"url\n{listing_url(9)}\n")
    split_csv(spark, str(wide_path), output_dir)
    wide_path.write_text(
        "\N{ZERO WIDTH NO-BREAK SPACE} make ,notes.1,\turl,sunroof\r\n"
        f'"K,""a""",x,{listing_url(1)},Glass\r\nBMW,,{listing_url(1, "ru")},no\r\n'
    )
    output_tables = split_csv(spark, str(wide_path), output_dir, true_words=["glass"])
    assert to_tuples(output_tables["core"]) == [(1, listing_url(1))]
    assert to_tuples(output_tables["pricing"]) == [(1, None, None, None)]
    expected = {"vehicle": ["1", 'K,"a"', ""], "appearance": ["1", "", "", "", "True"]}
    for name, row in expected.items():
        (file,) = tmp_path.glob(f"tables/{name}.csv/*.csv")
        assert list(csv.reader(file.read_text().splitlines())) == [
            output_tables[name].columns,
            row,
        ]


@pytest.mark.parametrize("content", ["link,make\n/item/1,Kia\n", ""])
def test_split_csv_raises_on_missing_url_column(spark, tmp_path, content):
    (tmp_path / "wide.csv").write_text(content)
    with pytest.raises(InputError, match="columns: url"):
        split_csv(spark, f"{tmp_path}/wide.csv", f"{tmp_path}/tables")


def test_feeds_round_trip_as_json_lines_json_arrays_and_csv(spark, tables, tmp_path):
    source = tables(
        raw_adverts=[
            make_advert(record_id, model=text)
            for record_id, text in enumerate(EDGE_CASE_TEXTS)
        ]
    )
    for _ in range(2):
        feed_df = scraping.clean_advert_records(
            spark, source, str(tmp_path), formats=("json", "csv")
        )
    assert_rows(feed_df.select("record_id", "model"), list(enumerate(EDGE_CASE_TEXTS)))

    lines = [
        line
        for file in tmp_path.glob("feed.json/*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert any("é".encode() in line for line in lines)
    (tmp_path / "array.json").write_text(
        json.dumps(list(map(json.loads, lines)), indent=1)
    )
    assert_rows(
        read_feed(spark, f"{tmp_path}/array.json", "json-array"),
        feed_df.drop("record_id", "scraped_at"),
    )

    csv_df = read_feed(spark, f"{tmp_path}/feed.csv", "csv", feed_df.schema)
    assert_rows(csv_df.filter("model != ''"), feed_df.filter("model != ''"))
    assert_rows(
        read_feed(spark, f"{tmp_path}/feed.csv", "csv"),
        csv_df.drop("record_id", "scraped_at"),
    )


def test_fact_assigns_year_bands_and_supports_partition_pruning(
    spark, tables, tmp_path
):
    year_bands = {
        2009: "other",
        2010: "2010s",
        2019: "2010s",
        2020: "2020s",
        2029: "2020s",
        2030: "other",
    }
    reports.build_partitioned_fact(
        spark, tables(pricing=[(0, None, 1999, None)]), str(tmp_path)
    )
    source = tables(pricing=[(year, Decimal(9000), year, None) for year in year_bands])
    fact_df = reports.build_partitioned_fact(spark, source, str(tmp_path))
    assert dict(to_tuples(fact_df.select("year", "year_band"))) == year_bands

    # Corrupt the partitions that should be pruned, so the summary fails if it reads any of them.
    for file in tmp_path.glob("*/*/*.parquet"):
        if file.parent.name != "year=2020":
            file.write_bytes(b"not parquet")
    assert to_tuples(
        reports.segment_summary(spark, source, fact_path=str(tmp_path))
    ) == [(1, 9000.0)]


def test_refresh_rewrites_only_changed_partitions_and_recovers_from_interruption(
    spark, tables, tmp_path
):
    def get_partition_mtimes(year):
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob(f"*/year={year}/*.parquet")
        }

    def refresh_and_get_changed_years():
        years_df = refreshing.refresh_fact(
            spark, open_tables(spark, updated_source), str(tmp_path)
        )
        assert_rows(
            read_fact(spark, str(tmp_path)),
            run_sql(updated_source, reports_sql.PARTITIONED_FACT),
        )
        return {year for year, _, changed in to_tuples(years_df) if changed}

    unchanged_row = (1, Decimal(1), 2011, 1)
    initial_source = tables(
        pricing=[
            unchanged_row,
            (2, None, 2012, 5),
            (3, None, 2013, 5),
            (4, None, 2014, 5),
            (5, None, None, 5),
        ]
    )
    updated_source = tables(
        pricing=[
            unchanged_row,
            (2, Decimal("0.05"), 2012, None),
            (3, None, 2023, 5),
            (4, None, None, 5),
            (5, None, 1999, 5),
        ]
    )
    reports.build_partitioned_fact(spark, initial_source, str(tmp_path))
    initial_mtimes = get_partition_mtimes(2011)
    assert refresh_and_get_changed_years() == {2012, 2013, 2023, 2014, 1999}
    assert refresh_and_get_changed_years() == set()
    clear_year(spark, str(tmp_path), "2020s", 2023)
    assert refresh_and_get_changed_years() == {2023}
    assert get_partition_mtimes(2011) == initial_mtimes


def test_layouts_preserve_rows_in_range_partitioned_files(spark, awkward, tmp_path):
    store = open_tables(spark, awkward)
    for layout, layout_df in indexing.write_layouts(
        spark, store, str(tmp_path), file_count=6
    ).items():
        table, columns = indexing.LAYOUTS[layout]
        assert_rows(layout_df, store[table])
        keys_per_file = [
            [
                [(value is not None, value) for value in key]
                for key in to_tuples(pq.read_table(file, columns=columns))
            ]
            for file in sorted(tmp_path.glob(f"by_{layout}/*.parquet"))
        ]
        assert all(
            max(prev_keys) <= min(next_keys)
            for prev_keys, next_keys in pairwise(keys_per_file)
        )
        assert max(map(len, keys_per_file)) < sum(map(len, keys_per_file)) / 4


def test_lookup_predicates_are_pushed_down_to_parquet(spark, awkward):
    plan = explain_plan(indexing.write_lookup_layouts(spark, awkward))
    for predicate in (
        "LessThanOrEqual(year,2022)",
        "LessThanOrEqual(price,20000",
        "EqualTo(model,Corolla)",
        "LessThanOrEqual(feature_id,",
    ):
        assert predicate in plan
