"""Common joins of the stored tables, used as the base for most queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import (
    join_all,
    filter_by_listings,
    hint_shuffle_join,
    union_all,
)
from forecourt.schema import FACT, LISTING_TABLES
from forecourt.workspace import materialize

Tables = Mapping[str, DataFrame]

DETAIL_TABLES = ("vehicle", "specs", "appearance", "status")
# Columns that define a peer group of comparable cars.
PEER_KEYS = ["make", "model", "year"]


class Snapshot(dict):
    """Listing tables with a materialized join of pricing and vehicle that is reused across queries."""

    def __init__(self, tables: Tables):
        super().__init__(tables)
        vehicles = tables["vehicle"].withColumn("has_vehicle", F.lit(True))
        self.joined = materialize(
            tables["pricing"].join(vehicles, "listing_id", "left")
        )


def full_listings(
    tables: Tables, detail_tables: Sequence[str] = DETAIL_TABLES
) -> DataFrame:
    """Inner join core and pricing, then left join each of ``detail_tables``."""
    listings = tables["core"].join(hint_shuffle_join(tables["pricing"]), "listing_id")
    return join_all(
        [listings, *(hint_shuffle_join(tables[name]) for name in detail_tables)], "left"
    )


def priced_listings(tables: Tables) -> DataFrame:
    """Return listings in both vehicle and pricing that have a non-null price, including 0."""
    if isinstance(tables, Snapshot):
        return tables.joined.filter("has_vehicle AND price IS NOT NULL").drop(
            "has_vehicle"
        )
    return hint_shuffle_join(tables["vehicle"]).join(
        tables["pricing"].filter(F.col("price").isNotNull()), "listing_id"
    )


def identified_cars(tables: Tables) -> DataFrame:
    """Return listings with a positive price and a non-null make, model and year."""
    return priced_listings(tables).filter(
        "price > 0 AND make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL"
    )


def listing_equipment(tables: Tables) -> DataFrame:
    """Collect sorted, distinct feature IDs per listing into ``equipment``, bounded by the feature dictionary size."""
    features = F.sort_array(F.collect_set("feature_id"))
    return (
        tables["listing_feature"].groupBy("listing_id").agg(features.alias("equipment"))
    )


def fact_rows(tables: Tables) -> DataFrame:
    """Build the fact table from pricing rows that have a year, adding the make where available."""
    if isinstance(tables, Snapshot):
        return tables.joined.filter("year IS NOT NULL").select(*FACT.columns)
    pricing_with_year = tables["pricing"].filter(F.col("year").isNotNull())
    return pricing_with_year.join(tables["vehicle"], "listing_id", "left").select(
        *FACT.columns
    )


def stored_listings(tables: Tables) -> DataFrame:
    """Return one row per listing found in any of the six tables, with all their columns."""
    unioned = union_all(tables[table.name] for table in LISTING_TABLES)
    # A listing has at most one row per table, so partial aggregation before the shuffle would not help.
    agg_exprs = (
        F.first(name, ignorenulls=True).alias(name) for name in unioned.columns[1:]
    )
    return unioned.repartition("listing_id").groupBy("listing_id").agg(*agg_exprs)


def stored_values(tables: Tables, listings: DataFrame) -> DataFrame:
    """Look up the columns of all six tables for each row of ``listings``, which must be unique on listing_id."""
    ids = listings.select("listing_id")
    return join_all(
        [
            ids,
            *(filter_by_listings(tables[table.name], ids) for table in LISTING_TABLES),
        ],
        "left",
    )
