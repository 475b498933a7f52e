"""Build a curated listings table for analysts, with normalized makes, valid prices and no reposts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.frames import join_all, hint_shuffle_join
from forecourt.operators.listings import Tables, full_listings
from forecourt.operators.skew import Lookup
from forecourt.plans.names import make_spelling_map
from forecourt.plans.pricing import price_outliers
from forecourt.plans.similarity import repost_clusters
from forecourt.schema import FULL_COLUMNS
from forecourt.sources.files import write_parquet
from forecourt.sources.store import Source, snapshot_listings
from forecourt.workspace import materialize, new_folder, run_concurrently


def curate(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the dashboard view with normalized makes, each listing's ``outcome`` and its canonical ``kept_id``.

    The outcome is the first match among 'unpriced', 'outlier', 'repost' and 'kept'. Repost detection runs
    only on listings with valid prices, so a car's canonical listing is always kept.
    """
    make_corrections = (
        make_spelling_map(spark, tables)
        .filter("make != canonical_make")
        .drop("listings")
    )
    vehicles = Lookup(make_corrections, ["make"]).join(
        tables["vehicle"], spread_by="listing_id", how="left"
    )
    vehicles = vehicles.selectExpr(
        "listing_id", "coalesce(canonical_make, make) AS make", "model"
    )
    normalized = {**tables, "vehicle": materialize(vehicles)}

    outliers = materialize(
        price_outliers(spark, normalized).select("listing_id", "side")
    )
    filtered = normalized | {
        "pricing": tables["pricing"].join(
            hint_shuffle_join(outliers), "listing_id", "left_anti"
        )
    }
    reposts = repost_clusters(spark, filtered).filter("cluster_id < listing_id")
    outcome = (
        F.when(F.expr("coalesce(price <= 0, true)"), "unpriced")
        .when(F.isnotnull("side"), "outlier")
        .when(F.isnotnull("cluster_id"), "repost")
        .otherwise("kept")
    )
    joined = join_all(
        [
            full_listings(normalized),
            hint_shuffle_join(outliers),
            hint_shuffle_join(reposts),
        ],
        "left",
    )
    kept_id = F.when(outcome == "kept", F.col("listing_id")).otherwise(
        F.col("cluster_id")
    )
    return joined.select(
        *FULL_COLUMNS, outcome.alias("outcome"), kept_id.alias("kept_id")
    )


def build_curated_listings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write kept listings to ``curated_listings`` and the rest to ``set_aside_listings``, and return their union."""
    output = output or new_folder(spark, "curated")
    classified = materialize(curate(spark, snapshot_listings(spark, source)))
    tables = {
        "curated_listings": classified.filter("outcome = 'kept'").select(*FULL_COLUMNS),
        "set_aside_listings": classified.filter("outcome != 'kept'"),
    }
    curated, excluded = run_concurrently(
        spark, lambda name: write_parquet(tables[name], f"{output}/{name}"), tables
    )
    combined = curated.selectExpr(
        "*", "'kept' AS outcome", "listing_id AS kept_id"
    ).union(excluded)
    return combined.select(
        "listing_id", "make", "model", "year", "price", "mileage", "outcome", "kept_id"
    )
