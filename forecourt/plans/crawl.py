"""Queries on the stored crawl pages: records, links, coverage gaps and stale cards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import utc_day
from forecourt.functions.text import strip_to_null
from forecourt.functions.urls import SITE_URL
from forecourt.operators import extraction
from forecourt.operators.dedupe import keep_last
from forecourt.operators.frames import union_all
from forecourt.operators.records import dollar_price, select_valid_listings
from forecourt.operators.sequences import time_slice, with_earlier_max
from forecourt.operators.walks import traverse_links
from forecourt.sources.files import write_parquet
from forecourt.sources.store import Source, open_tables
from forecourt.workspace import materialize, new_folder

START_PAGE_PATTERN = r"/category/[0-9]+\z"


def _read_crawl_pages(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)["crawl_pages"]


def extract_raw_records(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the advert's 19 raw string fields from each detail page. Missing fields are null."""
    return extraction.extract_records(_read_crawl_pages(spark, source)).drop(
        "fetched_at"
    )


def extract_page_attributes(
    spark: SparkSession,
    source: Source,
    labels: Sequence[str] = tuple(extraction.LABELS.values()),
) -> DataFrame:
    """Return one row per detail page and label found. Useful for exploring labels not yet in the record schema."""
    attributes = extraction.extract_attributes(_read_crawl_pages(spark, source), labels)
    return attributes.select(
        "fetch_id", "url", F.explode("attributes").alias("label", "value")
    )


def extract_detail_links(
    spark: SparkSession, source: Source, site_url: str = SITE_URL
) -> DataFrame:
    """Return each distinct advert URL with its card count and the first index page, by URL, that links to it."""
    cards = extraction.extract_cards(_read_crawl_pages(spark, source), site_url)
    return cards.groupBy("url").agg(
        F.min("page_url").alias("page_url"), F.count("*").alias("cards")
    )


def extract_next_links(
    spark: SparkSession, source: Source, site_url: str = SITE_URL
) -> DataFrame:
    """Extract the next-page link from each English or Armenian index page. The link is null on a last page."""
    return extraction.extract_next_link(
        _read_crawl_pages(spark, source), site_url
    ).drop("fetched_at")


def crawl_frontier(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the ``frontier`` table: adverts seen on cards that are not stored and have no fetch with a final status."""
    tables = open_tables(spark, source)
    cards = extraction.extract_listing_cards(tables["crawl_pages"]).select(
        "listing_id", F.col("fetched_at").alias("shown_at")
    )
    fetches = extraction.filter_detail_fetches(tables["crawl_pages"]).distinct()
    outcomes = fetches.select(
        "listing_id",
        F.col("http_status").isin(*extraction.FINAL_STATUSES).alias("is_final"),
    )
    frontier = (
        union_all([cards, outcomes])
        .groupBy("listing_id")
        .agg(
            F.count("shown_at").alias("cards"),
            F.min("shown_at").alias("first_seen_at"),
            F.max("shown_at").alias("last_seen_at"),
            F.count_if(~F.col("is_final")).alias("failed_fetches"),
            F.count_if("is_final").alias("final_fetches"),
        )
        .filter("cards > 0 AND final_fetches = 0")
        .drop("final_fetches")
        .join(tables["core"], "listing_id", "left_anti")
    )
    return write_parquet(frontier, f"{output or new_folder(spark, 'crawl')}/frontier")


def card_detail_price_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each valid detail page's price with the listing's latest card price as of that fetch."""
    pages = _read_crawl_pages(spark, source)
    card = F.struct(
        "fetched_at", "fetch_id", (-F.col("position")).alias("precedence"), "price"
    )
    cards = (
        extraction.extract_listing_cards(pages)
        .withColumn("price", dollar_price(F.col("price")))
        .filter(F.col("price").isNotNull())
        .select("listing_id", "fetched_at", card.alias("card"))
    )
    details = select_valid_listings(
        extraction.extract_records(pages), "fetched_at", "fetch_id", "price"
    )
    timeline = with_earlier_max(
        materialize(union_all([cards, details])),
        "last_card",
        F.col("card"),
        keys=["listing_id"],
        slice_by=time_slice("fetched_at"),
        order=["fetched_at", F.col("card").isNull()],
    )
    return timeline.filter(F.col("card").isNull()).selectExpr(
        "fetch_id",
        "listing_id",
        "price AS detail_price",
        "last_card.fetch_id AS card_fetch_id",
        "last_card.price AS card_price",
        "price != last_card.price AS differs",
    )


def follow_pagination(
    spark: SparkSession, source: Source, site_url: str = SITE_URL
) -> DataFrame:
    """Follow next-page links from each category's first page, setting ``end_reason`` on the last page reached."""
    links = extraction.extract_next_link(_read_crawl_pages(spark, source), site_url)
    latest = keep_last(links, ["page_url"], ["fetched_at", "fetch_id"])
    pages = materialize(latest.selectExpr("page_url AS node", "next_url AS successor"))
    fetched = pages.selectExpr("node AS successor", "true AS is_fetched")
    pages = pages.join(fetched, "successor", "left")

    visits = traverse_links(
        pages.filter(F.col("node").rlike(START_PAGE_PATTERN)).selectExpr(
            "node AS start"
        ),
        pages.filter("is_fetched"),
    )
    last_pages = visits.groupBy("start").agg(
        F.max("hops").alias("hops"), F.max_by("node", "hops").alias("node")
    )
    reason = (
        F.when(F.col("successor").isNull(), "last_page")
        .when(F.col("is_fetched"), "loop")
        .otherwise("not_fetched")
    )
    end_reasons = last_pages.join(pages, "node").select(
        "start", "hops", reason.alias("end_reason")
    )
    visits_with_reason = visits.join(end_reasons, ["start", "hops"], "left")
    return visits_with_reason.selectExpr(
        "start AS start_url", "node AS page_url", "hops", "end_reason"
    )


def card_prices_by_address(spark: SparkSession, source: Source) -> DataFrame:
    """Count listings and average dollar prices by address from each listing's latest card. Only cards have an address."""
    cards = extraction.extract_listing_cards(_read_crawl_pages(spark, source)).drop(
        "page_url", "name", "url"
    )
    latest = keep_last(
        cards, ["listing_id"], ["fetched_at", "fetch_id", -F.col("position")]
    )
    return (
        latest.withColumn("price", dollar_price(F.col("price")))
        .groupBy(strip_to_null("address").alias("address"))
        .agg(
            F.count("*").alias("listings"),
            F.count("price").alias("priced"),
            F.avg("price").alias("avg_price"),
        )
    )


def crawl_health(spark: SparkSession, source: Source) -> DataFrame:
    """Count served, gone and failed fetches per day and page kind. Does not read the HTML."""
    fetches = _read_crawl_pages(spark, source).select(
        "fetch_id", utc_day("fetched_at").alias("fetch_day"), "page_kind", "http_status"
    )
    is_served = F.col("http_status") == extraction.HTTP_OK
    is_final = F.col("http_status").isin(*extraction.FINAL_STATUSES)
    daily_counts = (
        fetches.distinct()
        .groupBy("fetch_day", "page_kind")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(is_served).alias("served"),
            F.count_if(is_final & ~is_served).alias("gone"),
            F.count_if(~is_final).alias("failed"),
        )
    )
    return daily_counts.withColumn("failure_rate", F.col("failed") / F.col("fetches"))
