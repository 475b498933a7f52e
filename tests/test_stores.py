"""Tests that loads and maintenance are atomic, idempotent and safe to interrupt on all three store backends."""

import uuid
from decimal import Decimal

import pytest

from forecourt.errors import IntegrityError
from forecourt.jobs import features, refreshing
from forecourt.operators.constraints import enforce_constraints
from forecourt.operators.frames import create_small_df
from forecourt.schema import LISTING, LISTING_TABLES
from forecourt.sources import catalog
from forecourt.sources.store import copy_store
from tests.helpers import timestamp_at

YEAR = 2026
parametrize_all_stores = pytest.mark.parametrize(
    "store", ["folder", "catalog", "database"], indirect=True
)
parametrize_parquet_stores = pytest.mark.parametrize(
    "store", ["folder", "catalog"], indirect=True
)


def new_namespace():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def delivery(tmp_path_factory):
    """Return a function that writes a delivery of CSV files. Unspecified tables get a header-only file."""

    def write_delivery(**csv_by_table):
        delivery_dir = tmp_path_factory.mktemp("delivery")
        for table in LISTING_TABLES:
            if (
                content := csv_by_table.get(table.name, ",".join(table.columns))
            ) is not None:
                (delivery_dir / f"{table.name}.csv").write_text(content + "\n")
        return str(delivery_dir)

    return write_delivery


def test_bucket_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(catalog, "BYTES_PER_BUCKET", 10)
    (tmp_path / "input").write_bytes(bytes(5001))
    assert (
        catalog.estimate_bucket_count(
            spark, [f"{tmp_path}/input", f"{tmp_path}/absent"]
        )
        == 501
    )


def test_integrity_error_lists_violated_constraints(spark):
    listings_df = create_small_df(
        spark, [(1, "a", Decimal(-1)), (1, "b"), (2, "b"), (3, None)], LISTING.ddl
    )
    enforce_constraints(listings_df.filter("listing_id = 2"), LISTING, YEAR)
    with pytest.raises(IntegrityError) as exc_info:
        enforce_constraints(listings_df, LISTING, YEAR)
    assert all(
        name in str(exc_info.value)
        for name in ("price_check", "primary_key", "url_unique", "url_not_null")
    )


def test_upsert_pricing_and_link_features_are_idempotent(spark, awkward):
    store = copy_store(spark, awkward)
    for is_rerun in (False, True):
        feature_count_before = store["feature"].count()
        assert (
            refreshing.upsert_pricing(store, store["raw_adverts"], YEAR).isEmpty()
            == is_rerun
        )
        new_links_df = features.link_features(store, store["raw_adverts"])
        assert (
            new_links_df.isEmpty()
            == is_rerun
            == (store["feature"].count() == feature_count_before)
        )
        assert new_links_df.join(store["feature"], "feature_id", "left_anti").isEmpty()
        assert new_links_df.join(store["core"], "listing_id", "left_anti").isEmpty()
