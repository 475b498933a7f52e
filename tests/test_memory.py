"""Check that data scaling with table size is never broadcast or fully loaded by one task. All rows are synthetic."""

import re
import tracemalloc
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from forecourt.jobs import curating
from forecourt.learning import classification
from forecourt.operators import extraction, skew
from forecourt.plans import reports, similarity
from tests.helpers import MONDAY, explain_plan, listing_url, write_tables

IDS = range(1, 41)
DAY = MONDAY.date()
LINES = [
    {"file_name": "vehicle", "listing_id": "1", "make": "Kia", "model": "Ceed"},
    {"file_name": "core", "listing_id": "41", "url": listing_url(41)},
    {"file_name": "core", "listing_id": "42", "url": listing_url(2)},
]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("market"),
        core=[(n, listing_url(n)) for n in IDS],
        pricing=[
            {
                "listing_id": n,
                "price": Decimal(9000 + 50 * n),
                "year": 2017,
                "mileage": 700 * n,
            }
            for n in IDS
        ],
        vehicle=[(n, "Kia", "Rio") for n in IDS],
        specs=[{"listing_id": n, "engine_size": Decimal("1.6")} for n in IDS],
        appearance=[{"listing_id": n, "body_type": "Sedan"} for n in IDS],
        status=[{"listing_id": n, "cleared_customs": True} for n in IDS],
        listing_feature=[{"listing_id": n, "feature_id": 1} for n in IDS],
        staged_rows=[
            {"line_id": n, "delivered_on": DAY, **line} for n, line in enumerate(LINES)
        ],
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every Parquet write during the test, including intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(explain_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def broadcast_keys(*plans):
    return set(
        re.findall(
            r"\) BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(\w+)", "".join(plans)
        )
    )


def assert_no_listings_broadcast(result_df, written_plans):
    assert "listing_id" not in broadcast_keys(*written_plans, explain_plan(result_df))
    assert sorted(row.listing_id for row in result_df.collect()) == list(IDS)


def test_curation_does_not_broadcast_listings(spark, market, written_plans):
    assert_no_listings_broadcast(
        curating.build_curated_listings(spark, market), written_plans
    )


def test_body_type_imputation_does_not_broadcast_listings(spark, market, written_plans):
    assert_no_listings_broadcast(
        classification.impute_body_type(spark, market), written_plans
    )


def test_dashboard_view_does_not_broadcast_listings(spark, market, written_plans):
    assert_no_listings_broadcast(reports.listings_full(spark, market), written_plans)
    assert_no_listings_broadcast(spark.table("listings_full"), written_plans)


def test_repost_clustering_does_not_broadcast_listings_or_all_cells(
    spark, market, written_plans
):
    assert_no_listings_broadcast(
        similarity.repost_clusters(spark, market), written_plans
    )
    assert not {"car", "cell_id"} & broadcast_keys(*written_plans)


@pytest.mark.parametrize("heavy_rows", [3, 1000])
@pytest.mark.parametrize(("limit", "expected"), [(10, {"key"}), (9, set())])
def test_aggregate_is_broadcast_only_within_group_limit(
    spark, monkeypatch, heavy_rows, limit, expected
):
    monkeypatch.setattr(skew, "HEAVY_ROWS", heavy_rows)
    monkeypatch.setattr(skew, "BROADCAST_GROUPS", limit)
    df = spark.range(100).selectExpr("id", "id % 10 AS key")
    joined_df = skew.join_skewed_groups(
        df, df.groupBy("key").count(), ["key"], size="count", spread_by="id", how="left"
    )
    assert broadcast_keys(explain_plan(joined_df)) == expected
    assert sorted((row.id, row["count"]) for row in joined_df.collect()) == [
        (n, 10) for n in range(100)
    ]


def assert_store_not_sorted(written_plans):
    lookup_plans = [plan for plan in written_plans if "listing_core.parquet" in plan]
    assert len(lookup_plans) == 2 and not any(") Sort" in plan for plan in lookup_plans)


def test_page_parser_peak_memory_does_not_scale_with_batch_size(spark, monkeypatch):
    html = (
        '<div class="dl"><div class="gl">'
        + '<a href="/item/1"><div class="p">$9,400</div></a>' * 3
    )
    columns = (
        "id AS fetch_id",
        "now() AS fetched_at",
        "'index' AS page_kind",
        "200 AS http_status",
        "'/' AS url",
    )
    peak_bytes, card_counts = [], []

    def profile_map_in_arrow(pages_df, func, schema):
        batches = pages_df.toArrow().combine_chunks().to_batches()
        next(func(batches))
        tracemalloc.start()
        try:
            card_counts.append(sum(map(len, func(batches))))
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
        return spark.createDataFrame([], schema)

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", profile_map_in_arrow)
    for page_count in (500, 4000):
        extraction.extract_cards(
            spark.range(page_count).selectExpr(*columns, f"'{html}' AS html"), ""
        )
    assert card_counts == [1500, 12_000] and peak_bytes[1] < 2 * peak_bytes[0]
