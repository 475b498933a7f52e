"""Approximate queries using mergeable sketches with known error bounds."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import utc_day
from forecourt.functions.text import strip
from forecourt.functions.urls import listing_id_of
from forecourt.operators import bloom
from forecourt.operators.listings import priced_listings
from forecourt.sources.files import write_parquet
from forecourt.sources.store import Source, open_tables
from forecourt.workspace import new_folder

# 2 ** 15 registers use at most 32 KB per day and have a standard error of 0.6 percent.
HLL_BITS = 15
# The rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000
# Tracking this many models keeps the count error below 0.05 percent of all records.
TRACKED_MODELS = 5000
MERGE_TASKS = 256
BLOCKS_PER_FILE = 4_000_000


def approx_distinct_listings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    windows: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Write daily HyperLogLog sketches to ``daily_listings`` and estimate distinct adverts per trailing window."""
    listing_ids = open_tables(spark, source)["raw_adverts"].select(
        utc_day("scraped_at").alias("day"), listing_id_of("url").alias("listing_id")
    )
    daily_sketches = listing_ids.groupBy("day").agg(
        F.hll_sketch_agg("listing_id", HLL_BITS).alias("sketch")
    )
    daily_sketches = daily_sketches.filter(F.hll_sketch_estimate("sketch") > 0)
    return estimate_rolling_distinct(
        write_parquet(
            daily_sketches, f"{output or new_folder(spark, 'sketches')}/daily_listings"
        ),
        windows,
    )


def estimate_rolling_distinct(
    daily_sketches: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Merge daily sketches into a distinct count estimate for each window ending on a day that has a sketch."""
    return (
        daily_sketches.withColumn("window_days", F.explode(F.lit(list(windows))))
        .withColumn(
            "scrape_day",
            F.expr("explode(sequence(day, date_add(day, window_days - 1)))"),
        )
        .groupBy("scrape_day", "window_days")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listings"),
            F.max("day").alias("last_day"),
        )
        .filter("last_day = scrape_day")
        .drop("last_day")
    )


def approx_price_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate price percentiles per make and overall. Each estimate is an observed price."""
    prices = F.percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    groups = (
        priced_listings(open_tables(spark, source))
        .rollup("make")
        .agg(
            F.when(F.grouping("make") == 1, "all").otherwise("make").alias("scope"),
            F.count("*").alias("listings"),
            F.map_from_arrays(F.lit(list(percentiles)), prices).alias("prices"),
        )
    )
    estimates = groups.select("*", F.explode("prices").alias("percentile", "price"))
    return estimates.select("scope", "make", "percentile", "listings", "price")


def approx_frequent_models(
    spark: SparkSession, source: Source, min_share: float = 0.0045
) -> DataFrame:
    """Return make/model pairs with an estimated share of at least ``min_share``, without shuffling the long tail."""
    models = open_tables(spark, source)["raw_adverts"].select(
        strip("make").alias("make"), strip("model").alias("model")
    )
    pairs = models.filter("make != '' AND model != ''").select(
        F.to_json(F.struct("make", "model")).alias("pair"),
        (F.spark_partition_id() % MERGE_TASKS).alias("merger"),
    )
    # Merge the per-partition sketches in two stages so that no single task has to read them all.
    sketches = pairs.groupBy("merger").agg(
        F.expr(f"approx_top_k_accumulate(pair, {TRACKED_MODELS}) AS sketch"),
        F.count("*").alias("total"),
    )
    return (
        sketches.groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_MODELS}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
        )
        .filter(F.col("count") >= min_share * F.col("total"))
        .select(
            F.from_json("item", "make string, model string").alias("pair"),
            F.col("count").alias("records"),
        )
        .select("pair.*", "records")
    )


def approx_known_url_filter(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the ``known_urls`` Bloom filter (about 2.5 bytes per stored URL) and probe it with each scraped URL."""
    tables = open_tables(spark, source)
    block_count = bloom.estimate_block_count(tables["core"].count())
    bloom_filter = bloom.build_filter(tables["core"], "url", block_count).repartition(
        math.ceil(block_count / BLOCKS_PER_FILE), "block"
    )
    saved_filter = write_parquet(
        bloom_filter, f"{output or new_folder(spark, 'sketches')}/known_urls"
    )
    return bloom.probe_filter(
        tables["raw_adverts"].select("url").dropna().distinct(),
        "url",
        saved_filter,
        "maybe_known",
    )
