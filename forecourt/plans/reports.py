"""Market reports and two temporary views.

Each reads from the store given as ``source``. Makes are matched exactly, and null makes form their own group.
Every sort includes a tie-breaker, so limited results are deterministic.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import clock
from forecourt.functions.dates import SECONDS_PER_DAY, period_start, utc_day
from forecourt.functions.numbers import exact_mean, mean, rounded_mean
from forecourt.operators.frames import join_all, filter_by_listings
from forecourt.operators.listings import (
    DETAIL_TABLES,
    fact_rows,
    full_listings,
    priced_listings,
)
from forecourt.schema import FULL_COLUMNS
from forecourt.sources.fact import fact_exists, read_fact, write_fact
from forecourt.sources.store import ParquetStore, Source, open_tables
from forecourt.workspace import materialize, new_folder, scratch_folder

OVERVIEW_COLUMNS = tuple(
    name
    for name in FULL_COLUMNS
    if name not in ("engine_size", "drive_type", "interior_material", "sunroof")
)
# Price buckets with their exclusive upper bounds in dollars, followed by the unbounded top bucket.
PRICE_BUCKETS = {
    "under_5k": 5_000,
    "5k_10k": 10_000,
    "10k_20k": 20_000,
    "20k_40k": 40_000,
}
TOP_BUCKET = "40k_plus"
# Default market segment for searches and summaries.
MID_PRICES = (8_000, 20_000)
SEGMENT_MAKES = ("Toyota", "Hyundai", "Kia", "BMW", "Mercedes-Benz")
SEGMENT_MODEL_WORDS = ("corolla", "elantra", "rio")


def _listing_count() -> Column:
    return F.count("*").alias("listings")


def listings_full(spark: SparkSession, source: Source) -> DataFrame:
    """Return listings with attributes from all six tables and register the ``listings_full`` temp view."""
    view = full_listings(open_tables(spark, source)).select(*FULL_COLUMNS)
    view.createOrReplaceTempView("listings_full")
    return view


def avg_price_make_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return listing count and mean price per make and year, and register the ``avg_price_make_year`` temp view."""
    listings_with_year = priced_listings(open_tables(spark, source)).filter(
        F.col("year").isNotNull()
    )
    view = listings_with_year.groupBy("make", "year").agg(
        _listing_count(), mean("price").alias("avg_price")
    )
    view.createOrReplaceTempView("avg_price_make_year")
    return view


def listing_overview(spark: SparkSession, source: Source, top: int = 20) -> DataFrame:
    """Return the most expensive listings with their main attributes."""
    tables = open_tables(spark, source)
    sort_keys = (F.desc("price"), "listing_id")
    priced = tables["pricing"].filter(F.col("price").isNotNull())
    # Apply the limit to narrow rows first, then scan the wide tables for only those listings.
    top_listings = materialize(
        filter_by_listings(priced, tables["core"]).orderBy(*sort_keys).limit(top)
    )
    details = [
        filter_by_listings(tables[name], top_listings)
        for name in ("core", *DETAIL_TABLES)
    ]
    return (
        join_all([top_listings, *details], "left")
        .orderBy(*sort_keys)
        .limit(top)
        .select(*OVERVIEW_COLUMNS)
    )


def top_makes(
    spark: SparkSession, source: Source, min_listings: int = 100, top: int = 15
) -> DataFrame:
    """Return the top makes by listing count, with their mean, minimum and maximum price."""
    return (
        priced_listings(open_tables(spark, source))
        .groupBy("make")
        .agg(
            _listing_count(),
            rounded_mean("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter(F.col("listings") >= min_listings)
        .orderBy(F.desc("listings"), F.desc("avg_price"), F.asc_nulls_last("make"))
        .limit(top)
    )


def price_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Count listings per model year and price bucket."""
    bucket_exprs = (
        F.when(F.col("price") < bound, name) for name, bound in PRICE_BUCKETS.items()
    )
    return (
        open_tables(spark, source)["pricing"]
        .filter("price IS NOT NULL AND year IS NOT NULL")
        .groupBy(
            "year", F.coalesce(*bucket_exprs, F.lit(TOP_BUCKET)).alias("price_bucket")
        )
        .agg(_listing_count())
        .orderBy("year", "price_bucket")
    )


def segment_search(
    spark: SparkSession,
    source: Source,
    years: tuple[int, int] = (2015, 2020),
    prices: tuple[int, int] = MID_PRICES,
    makes: Sequence[str] = SEGMENT_MAKES,
    model_words: Sequence[str] = SEGMENT_MODEL_WORDS,
    offset: int = 0,
    page_size: int = 50,
) -> DataFrame:
    """Return one page of listings matching ``years``, ``prices`` and ``makes``, cheapest first.

    The model must contain one of ``model_words`` (case-insensitive).
    """
    matches_model = reduce(
        or_,
        (F.lower("model").contains(word.lower()) for word in model_words),
        F.lit(False),
    )
    return (
        priced_listings(open_tables(spark, source))
        .filter(
            F.col("year").between(*years)
            & F.col("price").between(*prices)
            & F.col("make").isin(list(makes))
        )
        .filter(matches_model)
        .orderBy("price", "listing_id")
        .offset(offset)
        .limit(page_size)
        .select("make", "model", "year", "price", "mileage")
    )


def mileage_metrics(
    spark: SparkSession, source: Source, min_listings: int = 200, top: int = 10
) -> DataFrame:
    """Return mean mileage and mean price per kilometre for the top makes by listing count."""
    mileage = F.col("mileage").cast("decimal(10,0)")
    price_per_km = F.try_divide(F.col("price").cast("decimal(17,5)"), mileage)
    return (
        priced_listings(open_tables(spark, source))
        .groupBy("make")
        .agg(
            _listing_count(),
            rounded_mean(F.coalesce(mileage, F.lit(0))).alias(
                "avg_mileage_assuming_zero_if_null"
            ),
            rounded_mean(mileage).alias("avg_mileage_ignore_nulls"),
            rounded_mean(price_per_km).alias("avg_price_per_km_excluding_zero_mileage"),
        )
        .filter(F.col("listings") >= min_listings)
        .orderBy(F.desc("listings"), F.asc_nulls_last("make"))
        .limit(top)
    )


def top_per_make(spark: SparkSession, source: Source, top: int = 3) -> DataFrame:
    """Return the most expensive listings for each make."""
    price_rank = F.row_number().over(
        Window.partitionBy("make").orderBy(F.desc("price"), "listing_id")
    )
    # Spark applies the row_number limit in each task before the shuffle, so no task receives all rows of a make.
    return (
        priced_listings(open_tables(spark, source))
        .withColumn("place", price_rank)
        .filter(F.col("place") <= top)
        .orderBy(F.asc_nulls_last("make"), "place")
        .select("make", "model", "year", "price")
    )


def price_trend(
    spark: SparkSession, source: Source, min_listings: int = 20
) -> DataFrame:
    """Return each make's change in mean price between successive model years with at least ``min_listings``."""
    return (
        priced_listings(open_tables(spark, source))
        .filter(F.col("year").isNotNull())
        .groupBy("make", "year")
        .agg(_listing_count(), rounded_mean("price").alias("avg_price"))
        .filter(F.col("listings") >= min_listings)
        .withColumn(
            "prev_avg_price",
            F.lag("avg_price").over(Window.partitionBy("make").orderBy("year")),
        )
        .filter(F.col("prev_avg_price").isNotNull())
        .withColumn("delta_vs_prev_year", F.col("avg_price") - F.col("prev_avg_price"))
        .drop("listings")
        .orderBy(F.asc_nulls_last("make"), "year")
    )


def premium_makes(spark: SparkSession, source: Source, top: int = 15) -> DataFrame:
    """Return makes whose mean price exceeds the market mean, which includes listings without a vehicle record."""
    tables = open_tables(spark, source)
    price_aggs = (F.sum("price").alias("total"), F.count("price").alias("listings"))
    market_totals = tables["pricing"].agg(F.struct(*price_aggs)).scalar()
    return (
        priced_listings(tables)
        .groupBy("make")
        .agg(*price_aggs, rounded_mean("price").alias("make_avg_price"))
        .withColumn("market", market_totals)
        # Cross-multiply to compare the two means without rounding error.
        .filter("total * market.listings > market.total * listings")
        .orderBy(F.desc("make_avg_price"), F.asc_nulls_last("make"))
        .limit(top)
        .select("make", "make_avg_price")
    )


def build_partitioned_fact(
    spark: SparkSession, source: Source, fact_path: str | None = None
) -> DataFrame:
    """Write the fact table, overwriting any existing table at ``fact_path``, and read it back."""
    fact_path = fact_path or new_folder(spark, "fact")
    write_fact(fact_rows(open_tables(spark, source)), fact_path)
    return read_fact(spark, fact_path)


def _load_fact_for_years(
    spark: SparkSession, source: Source, fact_path: str | None, years: tuple[int, int]
) -> DataFrame:
    """Read ``years`` from the fact table at ``fact_path``, defaulting to the store's fact table.

    If no path is given and the store has no fact table, build a temporary one for only those years.
    """
    if not fact_path:
        tables = open_tables(spark, source)
        if isinstance(tables, ParquetStore) and fact_exists(spark, tables.fact_path):
            fact_path = tables.fact_path
        else:
            fact_path = scratch_folder(spark)
            write_fact(
                fact_rows(tables).filter(F.col("year").between(*years)), fact_path
            )
    return read_fact(spark, fact_path, years)


def make_prices_for_years(
    spark: SparkSession,
    source: Source,
    years: tuple[int, int] = (2015, 2019),
    top: int = 10,
    fact_path: str | None = None,
) -> DataFrame:
    """Return the top makes by mean price within ``years``, from ``fact_path`` or the store's fact table."""
    return (
        _load_fact_for_years(spark, source, fact_path, years)
        .filter(F.col("price").isNotNull())
        .groupBy("make")
        .agg(
            mean("price").alias("avg_price"),
            _listing_count(),
            exact_mean("price").alias("exact"),
        )
        .orderBy(F.desc("exact"), F.asc_nulls_last("make"))
        .limit(top)
        .drop("exact")
    )


def segment_summary(
    spark: SparkSession,
    source: Source,
    years: tuple[int, int] = (2020, 2022),
    prices: tuple[int, int] = MID_PRICES,
    fact_path: str | None = None,
) -> DataFrame:
    """Return a segment's listing count and mean price, from ``fact_path`` or the store's fact table."""
    segment = _load_fact_for_years(spark, source, fact_path, years).filter(
        F.col("price").between(*prices)
    )
    return segment.agg(_listing_count(), mean("price").alias("avg_price"))


def refresh_timestamp_columns(refreshed_at: datetime) -> list[Column]:
    """Return the dashboard refresh columns: the timestamp and its UTC day, year and month."""
    timestamp_col = F.lit(refreshed_at)
    return [
        timestamp_col.alias("refreshed_at"),
        period_start(timestamp_col, SECONDS_PER_DAY).alias("refreshed_day"),
        F.year(utc_day(timestamp_col)).alias("current_year"),
        F.month(utc_day(timestamp_col)).alias("current_month"),
    ]


def refresh_metadata(spark: SparkSession, as_of: datetime | None = None) -> DataFrame:
    """Return a single row of refresh metadata for ``as_of``, defaulting to the current time."""
    return spark.range(1, numPartitions=1).select(
        *refresh_timestamp_columns(as_of or clock.now())
    )
