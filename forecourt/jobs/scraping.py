"""Jobs that build feeds from crawled pages and raw records.

Each job writes under ``output``, which defaults to a new folder in the shared workspace. A rerun
overwrites the job's previous output at that path.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.urls import SITE
from forecourt.operators.extraction import extract_cards, extract_records
from forecourt.operators.frames import select_where
from forecourt.operators.records import (
    FAILURE_COLUMNS,
    validate_records,
    split_valid_rejected,
)
from forecourt.sources.feeds import FORMATS, read_feed, write_feed
from forecourt.sources.files import write_parquet
from forecourt.sources.store import Source, open_tables
from forecourt.workspace import materialize_measured, new_folder, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedExport:
    """An exported feed, read back from its first format, with total, valid and rejected record counts."""

    feed: DataFrame
    records: int
    kept: int
    rejected: int


def export_feed(
    raw_df: DataFrame, key: str, output: str, formats: Sequence[str] = FORMATS
) -> FeedExport:
    """Clean ``raw_df`` and write it to ``feed.<format>`` and ``rejected``. ``key`` is the record ID column."""
    validated_df, counts = materialize_measured(
        validate_records(raw_df), records=F.count("*"), rejected=F.count("field")
    )
    valid_df, rejected_df = split_valid_rejected(validated_df)
    write_tasks = [
        lambda fmt=fmt: write_feed(valid_df, f"{output}/feed.{fmt}", fmt)
        for fmt in formats
    ]
    write_tasks.append(
        lambda: write_parquet(
            rejected_df.select(key, "url", *FAILURE_COLUMNS), f"{output}/rejected"
        )
    )
    run_concurrently(raw_df.sparkSession, lambda task: task(), write_tasks)
    feed_df = read_feed(
        raw_df.sparkSession, f"{output}/feed.{formats[0]}", formats[0], valid_df.schema
    )
    return FeedExport(feed_df, kept=counts["records"] - counts["rejected"], **counts)


def scrape_index_cards(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    site_prefix: str = SITE,
) -> DataFrame:
    """Write the advert cards from all index pages to the JSON feed ``cards.json`` and read it back."""
    path = f"{output or new_folder(spark, 'cards')}/cards.json"
    cards_df = extract_cards(
        open_tables(spark, source)["crawl_pages"], site_prefix
    ).drop("fetched_at", "page_url")
    write_feed(cards_df, path)
    return read_feed(spark, path, schema=cards_df.schema)


def scrape_advert_feed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Extract and clean the adverts from all detail pages, export them as a feed, and read it back."""
    records_df = extract_records(open_tables(spark, source)["crawl_pages"]).drop(
        "fetched_at"
    )
    export = export_feed(
        records_df, "fetch_id", output or new_folder(spark, "feed"), formats
    )
    log.info(
        "%d detail pages: %d records kept, %d rejected",
        export.records,
        export.kept,
        export.rejected,
    )
    return export.feed


def clean_advert_records(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    formats: Sequence[str] = ("json",),
) -> DataFrame:
    """Clean the raw scraped records into a typed feed, quarantine invalid records, and read the feed back."""
    records_df = open_tables(spark, source)["raw_adverts"].distinct()
    export = export_feed(
        records_df, "record_id", output or new_folder(spark, "feed"), formats
    )
    log.info(
        "%d distinct records: %d kept, %d rejected",
        export.records,
        export.kept,
        export.rejected,
    )
    return export.feed


def rejected_records(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write records that fail validation to the ``rejected`` table, with the invalid field and value."""
    validated_df = validate_records(open_tables(spark, source)["raw_adverts"])
    rejected_df = select_where(
        validated_df, F.col("field").isNotNull(), "record_id", "url", *FAILURE_COLUMNS
    ).distinct()
    return write_parquet(rejected_df, f"{output or new_folder(spark, 'feed')}/rejected")
