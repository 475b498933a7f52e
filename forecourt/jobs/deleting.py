"""Deletes that enforce foreign keys: ON DELETE CASCADE for listings and ON DELETE RESTRICT for features."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.errors import IntegrityError
from forecourt.operators.dedupe import keep_last
from forecourt.operators.extraction import (
    FINAL_STATUSES,
    HTTP_OK,
    filter_detail_fetches,
)
from forecourt.operators.frames import union_all
from forecourt.plans.reports import build_partitioned_fact
from forecourt.schema import (
    CORE,
    FACT,
    FEATURE,
    LISTING_FEATURE,
    LISTING_FK,
    STORE_TABLES,
    TABLES,
)
from forecourt.sources.store import ParquetStore, Source, copy_store, open_tables
from forecourt.workspace import materialize, observe_metrics, run_concurrently

log = logging.getLogger(__name__)

CASCADE_TABLES = [
    table.name for table in STORE_TABLES if LISTING_FK in table.foreign_keys
]
MAX_NAMES_IN_ERROR = 100


class FeaturesInUseError(IntegrityError):
    """Raised when a delete is rejected because listings still reference the features in ``blockers``."""

    def __init__(self, blockers: DataFrame, names: list[str]):
        suffix = ", and more" if len(names) > MAX_NAMES_IN_ERROR else ""
        super().__init__(
            f"Features still in use: {', '.join(names[:MAX_NAMES_IN_ERROR])}{suffix}"
        )
        self.blockers = blockers


def find_removed_listings(pages: DataFrame) -> DataFrame:
    """Return the listing_id of each advert whose latest terminal HTTP status reports it as missing."""
    terminal_fetches = filter_detail_fetches(pages).filter(
        F.col("http_status").isin(*FINAL_STATUSES)
    )
    latest = keep_last(terminal_fetches, ["listing_id"], ["fetched_at", "fetch_id"])
    return latest.filter(F.col("http_status") != HTTP_OK).select("listing_id")


def delete_listings(
    store: ParquetStore, listings: DataFrame
) -> dict[str, tuple[int, int]]:
    """Delete the listings from core and its child tables, and return (rows before, rows deleted) per table.

    Core is processed last, so an interrupted run leaves no orphan rows and a rerun completes the delete.
    Each table is read once, with row counts collected in the same pass.
    """
    ids_to_delete = materialize(listings.select("listing_id").distinct()).withColumn(
        "doomed", F.lit(True)
    )

    def delete_from_table(name: str) -> tuple[int, int]:
        flagged = store[name].join(ids_to_delete, "listing_id", "left")
        flagged, metrics = observe_metrics(
            flagged, before=F.count("*"), deleted=F.count("doomed")
        )
        store.replace(name, flagged.filter("doomed IS NULL"))
        rows_before = metrics.get["before"]
        rows_deleted = metrics.get["deleted"]
        log.info("%s: %d of %d rows deleted", name, rows_deleted, rows_before)
        return rows_before, rows_deleted

    counts = dict(
        zip(
            CASCADE_TABLES,
            run_concurrently(store.spark, delete_from_table, CASCADE_TABLES),
        )
    )
    return {CORE.name: delete_from_table(CORE.name), **counts}


def delete_removed_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Delete adverts the site has removed from a copy of the store, and return row counts per table.

    The fact table has no foreign key, so it keeps the deleted listings until it is refreshed.
    """
    store = copy_store(spark, source)
    fact = build_partitioned_fact(spark, store, store.fact_path)
    counts = {
        FACT.name: (fact.count(), 0),
        **delete_listings(store, find_removed_listings(store["crawl_pages"])),
    }
    return union_all(
        store[name].agg(
            F.lit(TABLES[name].dataset).alias("table_name"),
            F.lit(rows_before).cast("bigint").alias("rows_before"),
            F.lit(rows_deleted).cast("bigint").alias("rows_deleted"),
            F.count("*").alias("rows_after"),
            F.expr("coalesce(sum(CAST(listing_id AS decimal(38,0))), 0) AS id_sum"),
        )
        for name, (rows_before, rows_deleted) in counts.items()
    )


def delete_features_if_unused(store: ParquetStore, features: DataFrame) -> None:
    """Delete ``features`` by feature_id. If any is in use, raise ``FeaturesInUseError`` and delete nothing."""
    stored_features = store[FEATURE.name]
    requested_ids = features.select("feature_id")
    used_ids = store[LISTING_FEATURE.name].select("feature_id").distinct()
    blockers = stored_features.join(requested_ids, "feature_id", "left_semi").join(
        used_ids, "feature_id", "left_semi"
    )
    if blocker_rows := blockers.orderBy("feature_id").take(MAX_NAMES_IN_ERROR + 1):
        raise FeaturesInUseError(blockers, [row.feature_name for row in blocker_rows])
    store.replace(
        FEATURE.name, stored_features.join(requested_ids, "feature_id", "left_anti")
    )


def delete_features(spark: SparkSession, source: Source) -> DataFrame:
    """Try deleting all features, and only unused ones, on separate store copies, and report which were deleted."""
    tables = open_tables(spark, source)
    usage = (
        tables[LISTING_FEATURE.name]
        .groupBy("feature_id")
        .agg(F.count("*").alias("listings"))
    )
    features = materialize(
        tables[FEATURE.name].join(usage, "feature_id", "left").fillna({"listings": 0})
    )
    requests = {"all": features, "unused": features.filter(F.col("listings") == 0)}

    def try_delete(request: str) -> DataFrame:
        store = copy_store(spark, tables)
        try:
            delete_features_if_unused(store, requests[request])
        except FeaturesInUseError as error:
            log.warning("Request %r refused. %s", request, error)
        remaining = store[FEATURE.name].select(
            "feature_id", F.lit(False).alias("deleted")
        )
        outcome = features.join(remaining, "feature_id", "left").fillna(
            {"deleted": True}
        )
        return outcome.select(F.lit(request).alias("request"), "*")

    return union_all(run_concurrently(spark, try_delete, requests))
