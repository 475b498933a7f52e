"""Listing similarity: repost detection and nearest-neighbour recommendations."""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import to_cents
from forecourt.operators.components import connected_components
from forecourt.operators.frames import hint_shuffle_join
from forecourt.operators.listings import PEER_KEYS, full_listings, priced_listings
from forecourt.operators.neighbours import nearest_neighbours
from forecourt.operators.skew import join_skewed_groups
from forecourt.sources.store import Source, open_tables
from forecourt.workspace import materialize

# Blocking key: reposts of the same car must match on all of these columns.
CAR_COLUMNS = (
    *PEER_KEYS,
    "color",
    "body_type",
    "interior_material",
    "engine_type",
    "engine_size",
    "transmission",
    "drive_type",
)
CELL_KEYS = ["car", "strip", "band"]
MAX_CENTS = 10**14
# With about 600 price bands, neither a tile nor all tile borders for one blocking key exceed two million cells.
STRIPS_PER_TILE = 2048


def price_bands(min_percent: int) -> list[int]:
    """Return band boundaries in cents. Prices in the same band always match; prices two bands apart never do."""
    boundaries = [1]
    while boundaries[-1] <= MAX_CENTS:
        boundaries.append(boundaries[-1] * 100 // min_percent + 1)
    return boundaries


def _find_linked_cells(cells: DataFrame, within_km: int, min_percent: int) -> DataFrame:
    """Return edges between adjacent grid cells that have at least one matching pair of listings."""
    candidates = cells.selectExpr(
        "car",
        "cell_id AS left",
        "strip AS left_strip",
        "spots AS left_spots",
        "stack(4, strip, band + 1, strip + 1, band - 1, strip + 1, band, strip + 1, band + 1) AS (strip, band)",
    )
    is_linked = f"""exists(left_spots, a -> exists(spots, b ->
        abs(a.mileage - b.mileage) <= {within_km}
        AND 100 * least(a.high, b.high) >= {min_percent} * greatest(a.low, b.low)
    ))"""
    return (
        candidates.join(hint_shuffle_join(cells), CELL_KEYS)
        .filter(is_linked)
        .selectExpr(
            "left",
            "cell_id AS right",
            f"left_strip div {STRIPS_PER_TILE} AS left_tile",
            f"strip div {STRIPS_PER_TILE} AS right_tile",
            "car AS region",
        )
    )


def repost_clusters(
    spark: SparkSession, source: Source, within_km: int = 1000, min_percent: int = 95
) -> DataFrame:
    """Transitively cluster listings with identical ``CAR_COLUMNS`` and similar mileage and price.

    Two listings match if their mileages differ by at most ``within_km`` and the lower price is at least
    ``min_percent`` percent of the higher. Mileage strips and price bands form a grid in which all listings
    in a cell match each other, so only adjacent cells are compared, avoiding a pairwise join of listings.
    """
    listings = full_listings(
        open_tables(spark, source), ("vehicle", "specs", "appearance")
    )
    cars = (
        listings.dropna(subset=PEER_KEYS)
        .filter("price > 0 AND mileage > 0")
        .select(
            "listing_id",
            "mileage",
            to_cents("price").alias("cents"),
            F.unhex(F.md5(F.to_json(F.struct(*CAR_COLUMNS)))).alias("car"),
            F.expr(f"mileage div {within_km + 1}").alias("strip"),
        )
    )
    banded = Bucketizer(
        splits=price_bands(min_percent), inputCol="cents", outputCol="band"
    ).transform(cars)
    cars = materialize(banded.withColumn("band", F.col("band").cast("int")))

    mileage_stats = cars.groupBy(*CELL_KEYS, "mileage").agg(
        F.min("listing_id").alias("cell_id"),
        F.count("*").alias("cars"),
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
    )
    # The collected array is bounded: at most one entry per kilometre of the strip, regardless of listing count.
    cells = materialize(
        mileage_stats.groupBy(*CELL_KEYS).agg(
            F.min("cell_id").alias("cell_id"),
            F.sum("cars").alias("cars"),
            F.collect_list(F.struct("mileage", "low", "high")).alias("spots"),
        )
    )
    components = connected_components(
        _find_linked_cells(cells, within_km, min_percent)
    ).toDF("cell_id", "component")
    labelled = materialize(
        cells.join(hint_shuffle_join(components), "cell_id", "left").select(
            *CELL_KEYS, "cars", F.coalesce("component", "cell_id").alias("cluster_id")
        )
    )
    clusters = labelled.groupBy("cluster_id").agg(
        F.sum("cars").alias("cluster_size"), F.count("*").alias("cells")
    )
    # Most listings are singletons, so join back only the cells of clusters with multiple listings.
    reposts = join_skewed_groups(
        labelled,
        clusters,
        ["cluster_id"],
        size="cells",
        spread_by="strip",
        only="cluster_size > 1",
    )
    return join_skewed_groups(
        cars, reposts, CELL_KEYS, size="cars", spread_by="listing_id", how="left"
    ).selectExpr(
        "listing_id",
        "coalesce(cluster_id, listing_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def approx_similar_listings(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Find each listing's approximate nearest neighbours within the same make.

    Features are scaled so that two model years, 25,000 km and a price difference of about 20% have equal weight.
    """
    cars = (
        priced_listings(open_tables(spark, source))
        .dropna(subset=["make", "year", "mileage"])
        .filter("price > 0")
    )
    points = cars.selectExpr(
        "listing_id AS id",
        "make AS group",
        "year / 2 AS year",
        "mileage / 25000 AS mileage",
        "ln(price) * 5 AS price",
    )
    neighbours = nearest_neighbours(points, ["year", "mileage", "price"], count)
    return neighbours.toDF("listing_id", "rank", "neighbour_id", "distance")
