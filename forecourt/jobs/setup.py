"""Create and populate the catalog store. Setup is idempotent."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.frames import hint_shuffle_join, union_all
from forecourt.operators.listings import Tables, fact_rows
from forecourt.schema import BASE_TABLES, FACT, TABLES, VIEWS
from forecourt.sources.catalog import CatalogStore, estimate_bucket_count
from forecourt.sources.store import FolderStore, Source, open_tables
from forecourt.workspace import new_folder


def _find_complete_tables(source_tables: Tables, target_tables: Tables) -> set[str]:
    """Return the names of the target tables that are populated and already contain every source key."""

    def find_missing_keys(name: str) -> DataFrame:
        key_columns = list(TABLES[name].key)
        return (
            source_tables[name]
            .select(key_columns)
            .join(hint_shuffle_join(target_tables[name]), key_columns, "left_anti")
        )

    populated_names = [
        name for name in source_tables if target_tables[name].inputFiles()
    ]
    if not populated_names:
        return set()
    incomplete_df = union_all(
        find_missing_keys(name).select(F.lit(name).alias("table_name"))
        for name in populated_names
    )
    return set(populated_names) - {
        row.table_name for row in incomplete_df.distinct().collect()
    }


def _insert_missing_rows(store: CatalogStore, source_tables: Tables) -> None:
    """Insert source rows whose keys are not in the store. For complete tables, only key columns are read."""
    target_tables = store.frozen(list(source_tables))
    complete_names = _find_complete_tables(source_tables, target_tables)

    def find_missing_rows(name: str) -> DataFrame:
        return source_tables[name].join(
            target_tables[name], list(TABLES[name].key), "left_anti"
        )

    store.insert(
        {
            name: find_missing_rows(name)
            for name in source_tables
            if name not in complete_names
        }
    )


def populate_store(store: CatalogStore, tables: Tables) -> None:
    """Insert rows with new keys from ``tables`` into the base tables, then insert any missing fact rows."""
    _insert_missing_rows(
        store, {table.name: tables[table.name] for table in BASE_TABLES}
    )
    _insert_missing_rows(store, {FACT.name: fact_rows(store)})


def set_up_store(
    spark: SparkSession,
    namespace: str,
    location: str,
    tables: Tables,
    buckets: int | None = None,
) -> CatalogStore:
    """Create any missing store objects and load ``tables``. By default, ``buckets`` is estimated from their files."""
    if buckets is None and isinstance(tables, FolderStore):
        buckets = max(
            estimate_bucket_count(spark, tables.folder(table.name).paths())
            for table in BASE_TABLES
        )
    store = CatalogStore(spark, namespace, location, buckets).create()
    populate_store(store, tables)
    return store


def describe_store(store: CatalogStore) -> DataFrame:
    """Return the row count and, where applicable, the distinct listing count of each table and view."""

    def describe(name: str, kind: str) -> DataFrame:
        df = store[name]
        listing_count = (
            F.count_distinct("listing_id")
            if "listing_id" in df.columns
            else F.lit(None).cast("bigint")
        )
        return df.agg(
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("object_kind"),
            F.count("*").alias("row_count"),
            listing_count.alias("listings"),
        )

    return union_all(
        [
            *(describe(name, "table") for name in store),
            *(describe(name, "view") for name in VIEWS),
        ]
    )


def create_listing_store(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Set up a store from ``source``, rerun the setup to confirm idempotency, and return the store summary."""
    namespace = namespace or f"forecourt_{uuid.uuid4().hex}"
    location = location or new_folder(spark, "warehouse")
    tables = open_tables(spark, source)
    set_up_store(spark, namespace, location, tables, buckets)
    return describe_store(set_up_store(spark, namespace, location, tables, buckets))
