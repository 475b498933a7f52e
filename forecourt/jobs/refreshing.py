"""Upsert stored prices, which the insert-only loaders never update, and refresh the fact table to match."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.clock import AS_OF
from forecourt.operators.dedupe import keep_last
from forecourt.operators.frames import filter_by_listings
from forecourt.operators.listings import Tables, fact_rows
from forecourt.operators.records import SIGHTING_ORDER, extract_sightings
from forecourt.operators.table_files import in_range, stored_value
from forecourt.plans.reports import build_partitioned_fact
from forecourt.schema import PRICING
from forecourt.sources import files
from forecourt.sources.fact import (
    band_for_year,
    clear_year,
    fact_exists,
    read_fact,
    write_fact,
)
from forecourt.sources.store import ParquetStore, Source, copy_store, open_tables
from forecourt.workspace import (
    materialize,
    materialize_measured,
    new_folder,
    run_concurrently,
)

log = logging.getLogger(__name__)


def compute_pricing_changes(
    tables: Tables, raw: DataFrame, current_year: int
) -> DataFrame:
    """Return the pricing rows to upsert from stored listings' latest sightings, with ``action`` and ``old_year``.

    A value that is out of range or doesn't fit its stored type becomes null.
    """
    value_columns = list(PRICING.checks)
    latest = (
        keep_last(
            extract_sightings(raw, *value_columns), ["listing_id"], SIGHTING_ORDER
        )
        .withColumn("price", F.col("price").cast("string"))
        .withColumns({name: in_range(name, current_year) for name in value_columns})
        .withColumns({name: stored_value(name) for name in value_columns})
    )
    stored = tables["pricing"].select(
        "listing_id", F.struct(*value_columns).alias("stored")
    )
    joined = latest.join(tables["core"].select("listing_id"), "listing_id").join(
        stored, "listing_id", "left"
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .otherwise("updated")
        .alias("action")
    )
    changes = joined.filter(~F.col("stored").eqNullSafe(F.struct(*value_columns)))
    return changes.select(
        *PRICING.columns, action, F.col("stored.year").alias("old_year")
    )


def merge_pricing(pricing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``pricing`` with ``changes`` upserted by listing_id."""
    return pricing.join(changes, "listing_id", "left_anti").unionByName(
        changes.select(*PRICING.columns)
    )


def upsert_pricing(store: ParquetStore, raw: DataFrame, current_year: int) -> DataFrame:
    """Upsert the latest sightings in ``raw`` into the store's pricing table and return the changes.

    The fact table, if it exists, is updated first, so rerunning an interrupted job detects the same changes.
    """
    changes, metrics = materialize_measured(
        compute_pricing_changes(store, raw, current_year), rows=F.count("*")
    )
    if metrics["rows"]:
        if fact_exists(store.spark, store.fact_path):
            patch_fact(store.spark, store, changes, store.fact_path)
            store.register_fact_partitions()
        store.replace(PRICING.name, merge_pricing(store[PRICING.name], changes))
    log.info("%d pricing rows inserted or updated", metrics["rows"])
    return changes


def upsert_latest_pricing(
    spark: SparkSession, source: Source, current_year: int = AS_OF.year
) -> DataFrame:
    """Upsert the archived records into a copy of the store and return its pricing with each row's ``action``."""
    store = copy_store(spark, source)
    actions = upsert_pricing(store, store["raw_adverts"], current_year).select(
        "listing_id", "action"
    )
    return (
        store[PRICING.name]
        .join(actions, "listing_id", "left")
        .fillna({"action": "unchanged"})
    )


def _overwrite_year_partitions(
    df: DataFrame,
    fact_path: str,
    years_to_write: Collection[int],
    years_to_clear: Collection[int],
) -> None:
    spark = df.sparkSession
    if years_to_write:
        write_fact(
            df.filter(F.col("year").isin(list(years_to_write))),
            fact_path,
            keep_other_years=True,
        )
    run_concurrently(
        spark,
        lambda year: clear_year(spark, fact_path, band_for_year(year), year),
        years_to_clear,
    )
    log.info("%d years rewritten, %d emptied", len(years_to_write), len(years_to_clear))


def patch_fact(
    spark: SparkSession, tables: Tables, changes: DataFrame, fact_path: str
) -> list[int]:
    """Apply the output of ``compute_pricing_changes`` to the affected year partitions and return those years.

    The operation is idempotent. It reads neither other partitions nor the pricing table, and reads the
    vehicle table only to look up the changed listings' makes.
    """
    affected_years = changes.agg(
        F.array_union(F.collect_set("old_year"), F.collect_set("year"))
    ).first()[0]
    unchanged = (
        read_fact(spark, fact_path)
        .filter(F.col("year").isin(affected_years))
        .join(changes, "listing_id", "left_anti")
    )
    upserts = fact_rows(
        {"pricing": changes, "vehicle": filter_by_listings(tables["vehicle"], changes)}
    )
    merged, metrics = materialize_measured(
        upserts.unionByName(unchanged.drop("year_band")), years=F.collect_set("year")
    )
    _overwrite_year_partitions(
        merged,
        fact_path,
        metrics["years"],
        set(affected_years).difference(metrics["years"]),
    )
    return affected_years


def _compute_year_checksums(fact: DataFrame, output_column: str) -> DataFrame:
    """Return a struct of the row count and the sum of row hashes for each year, for change detection."""
    # xxhash64 skips nulls, so include null indicators to distinguish which column is null.
    row_hash = F.xxhash64(
        "listing_id", F.isnull("price"), "price", F.isnull("mileage"), "mileage", "make"
    )
    checksum = F.struct(
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("hashes"),
    )
    return fact.groupBy("year").agg(checksum.alias(output_column))


def refresh_fact(spark: SparkSession, tables: Tables, fact_path: str) -> DataFrame:
    """Rewrite only the year partitions of the fact table that are out of sync with ``tables``.

    All partitions are compared, so this also handles the initial build, loads, deletes and recovery from
    an interrupted run. Returns each year with ``rows_before`` and a ``changed`` flag.
    """
    expected = fact_rows(tables)
    current = (
        read_fact(spark, fact_path)
        if files.exists(spark, fact_path)
        else expected.limit(0)
    )
    checksums = _compute_year_checksums(current, "before").join(
        _compute_year_checksums(expected, "after"), "year", "full"
    )
    years = materialize(
        checksums.withColumn("changed", ~F.col("before").eqNullSafe(F.col("after")))
    )
    stale_years = dict(
        years.filter("changed").select("year", F.isnotnull("after")).collect()
    )
    years_to_write = {year for year, has_rows in stale_years.items() if has_rows}
    _overwrite_year_partitions(
        expected, fact_path, years_to_write, stale_years.keys() - years_to_write
    )
    return years.select(
        "year", F.coalesce("before.rows", F.lit(0)).alias("rows_before"), "changed"
    )


def refresh_fact_partitions(
    spark: SparkSession, source: Source, current_year: int = AS_OF.year
) -> DataFrame:
    """Build the fact table, apply the archived records' pricing changes to it, and return a summary per year."""
    tables = open_tables(spark, source)
    fact_path = new_folder(spark, "fact")
    before = materialize(
        build_partitioned_fact(spark, tables, fact_path).groupBy("year").count()
    )
    changes = materialize(
        compute_pricing_changes(tables, tables["raw_adverts"], current_year)
    )
    is_changed = F.col("year").isin(patch_fact(spark, tables, changes, fact_path))
    after = (
        read_fact(spark, fact_path)
        .groupBy("year")
        .agg(F.count("*").alias("rows"), F.sum("price").alias("total"))
    )
    return (
        before.join(after, "year", "full")
        .withColumn("changed", is_changed)
        .selectExpr(
            "year",
            "coalesce(count, 0) AS rows_before",
            "coalesce(rows, 0) AS rows_after",
            "CAST(coalesce(total, 0) AS decimal(38,2)) AS price_sum",
            "changed",
        )
    )
