"""Comfort feature analyses: price premiums, co-occurrence and faceted search."""

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.frames import join_all, filter_by_listings
from forecourt.operators.listings import PEER_KEYS, identified_cars, listing_equipment
from forecourt.operators.skew import Lookup, repartition_small_scan
from forecourt.plans.reports import MID_PRICES
from forecourt.schema import TABLE_BY_COLUMN
from forecourt.sources.store import Source, open_tables
from forecourt.workspace import materialize, materialize_measured

FACETS = ("make", "body_type", "engine_type", "transmission", "color")


def feature_price_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the prices of cars with and without each feature, within the same make, model and year."""
    tables = open_tables(spark, source)
    cars = identified_cars(tables).join(listing_equipment(tables), "listing_id", "left")
    # Add a null feature to every car so the same aggregation also produces the peer group totals.
    feature_totals = (
        cars.selectExpr(
            *PEER_KEYS,
            "price",
            "explode(concat(array(null), coalesce(equipment, array()))) AS feature_id"
        )
        .groupBy(*PEER_KEYS, "feature_id")
        .agg(F.count("*").alias("owners"), F.sum(F.ln("price")).alias("owner_total"))
    )
    peer_total_cols = {
        peer_col: F.max(F.when(F.col("feature_id").isNull(), F.col(feature_col))).over(
            Window.partitionBy(*PEER_KEYS)
        )
        for peer_col, feature_col in (
            ("peers", "owners"),
            ("peer_total", "owner_total"),
        )
    }
    # Derive totals for peers without the feature by subtraction, to avoid generating rows for them.
    log_premium = F.expr(
        "owner_total - owners * (peer_total - owner_total) / (peers - owners)"
    )
    premiums = (
        feature_totals.withColumns(peer_total_cols)
        .filter("owners < peers")
        .groupBy("feature_id")
        .agg(
            F.sum("owners").alias("compared"),
            F.exp(F.sum(log_premium) / F.sum("owners")).alias("price_ratio"),
        )
    )
    return (
        tables["feature"].join(premiums, "feature_id", "left").fillna({"compared": 0})
    )


def feature_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listing count and lift for each pair of co-occurring features."""
    # Aggregate by feature set first, so each distinct set is exploded only once.
    set_counts = (
        listing_equipment(open_tables(spark, source)).groupBy("equipment").count()
    )
    exploded = set_counts.selectExpr("*", "posexplode(equipment) AS (place, feature_a)")
    pairs = exploded.selectExpr(
        "*", "explode(slice(equipment, place + 1, size(equipment))) AS feature_b"
    )
    # Self-pairs give per-feature totals. Summing only each set's first self-pair counts every listing once.
    pair_counts = pairs.groupBy("feature_a", "feature_b").agg(
        F.sum("count").alias("listings_both"),
        F.expr("sum(if(place = 0 AND feature_a = feature_b, count, 0)) AS listings"),
    )
    pair_counts, metrics = materialize_measured(pair_counts, listings=F.sum("listings"))
    feature_counts = pair_counts.filter("feature_a = feature_b").select(
        "feature_a", "listings_both"
    )
    lift = (
        F.col("listings_both")
        / F.col("listings_a")
        * metrics["listings"]
        / F.col("listings_b")
    )
    return (
        pair_counts.filter("feature_a < feature_b")
        .join(feature_counts.toDF("feature_a", "listings_a"), "feature_a")
        .join(feature_counts.toDF("feature_b", "listings_b"), "feature_b")
        .select(
            "feature_a",
            "feature_b",
            "listings_both",
            "listings_a",
            "listings_b",
            lift.alias("lift"),
        )
    )


def frequent_feature_sets(
    spark: SparkSession, source: Source, min_percent: float = 1, min_listings: int = 5
) -> DataFrame:
    """Find frequent feature sets with FP-Growth.

    A set must occur in at least ``min_percent`` percent of the listings that have any features,
    and in at least ``min_listings`` listings.
    """
    equipment, metrics = materialize_measured(
        listing_equipment(open_tables(spark, source)).select("equipment"),
        listings=F.count("*"),
    )
    min_count = max(math.ceil(metrics["listings"] * min_percent / 100), min_listings)
    # Subtract 0.5 so floating-point rounding of the support fraction cannot shift the count threshold.
    support = min(1.0, (min_count - 0.5) / max(metrics["listings"], 1))
    itemsets = (
        FPGrowth(itemsCol="equipment", minSupport=support)
        .fit(repartition_small_scan(equipment))
        .freqItemsets
    )
    return itemsets.filter(F.col("freq") >= min_count).selectExpr(
        "array_join(sort_array(items), ',') AS feature_ids",
        "size(items) AS set_size",
        "freq AS listings",
    )


def faceted_feature_search(
    spark: SparkSession,
    source: Source,
    wanted: Sequence[str] = ("Air conditioner", "Heated seats"),
    prices: tuple[int, int] = MID_PRICES,
    facets: Sequence[str] = FACETS,
) -> DataFrame:
    """Return facet counts and minimum prices for listings within ``prices`` that have all ``wanted`` features."""
    tables = open_tables(spark, source)
    hits = filter_by_listings(
        tables["pricing"].filter(F.col("price").between(*prices)), tables["core"]
    )
    if wanted:
        feature_lookup = Lookup(
            tables["feature"].filter(F.col("feature_name").isin(list(wanted))),
            ["feature_id"],
        )
        by_listing = feature_lookup.join(
            tables["listing_feature"], spread_by="listing_id"
        ).groupBy("listing_id")
        has_feature = [F.bool_or(F.col("feature_name") == name) for name in wanted]
        hits = filter_by_listings(
            hits,
            by_listing.agg(F.array_min(F.array(*has_feature)).alias("has_all")).filter(
                "has_all"
            ),
        )
    hits = materialize(hits.select("listing_id", F.col("price").alias("hit_price")))
    details = [
        filter_by_listings(tables[name], hits)
        for name in dict.fromkeys(TABLE_BY_COLUMN[facet] for facet in facets)
    ]
    return (
        join_all([hits, *details], "left")
        .unpivot(
            "hit_price",
            [F.col(facet).cast("string").alias(facet) for facet in facets],
            "facet",
            "facet_value",
        )
        .groupBy("facet", "facet_value")
        .agg(F.count("*").alias("listings"), F.min("hit_price").alias("min_price"))
    )
