"""Streaming jobs that ingest crawled pages into the store and measure link-to-fetch latency."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import clock
from forecourt.functions.dates import SECONDS_PER_HOUR, MICROS_PER_SECOND, period_number
from forecourt.jobs.ingesting import plan_page_ingest
from forecourt.operators.extraction import (
    filter_detail_fetches,
    extract_listing_cards,
    filter_successful_fetches,
)
from forecourt.operators.listings import stored_values
from forecourt.operators.sequences import time_slice, with_earlier_max
from forecourt.schema import CRAWL_PAGES
from forecourt.sources.folders import TableFolder
from forecourt.sources.store import Source, Store, copy_store
from forecourt.streaming.inbox import Inbox, replay
from forecourt.streaming.state import CurrentTable, commit
from forecourt.workspace import materialize, materialize_measured, run_concurrently


def ingest_arriving_pages(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    store: Store,
    checkpoint: str | None = None,
    current_year: int | None = None,
) -> DataFrame:
    """Ingest adverts from incoming pages into ``store``, keeping the first valid version of each listing.

    Rejected records are written to ``quarantine`` under ``output``. Returns the ``gained`` table, which
    holds the IDs of listings with newly inserted rows. ``current_year`` defaults to the year each batch runs in.
    """
    inserted_ids_table = TableFolder(spark, f"{output}/gained", "listing_id bigint")

    def ingest_batch(pages_df: DataFrame, batch_id: int) -> None:
        plan = plan_page_ingest(store, pages_df, current_year or clock.now().year)
        quarantine_table = TableFolder(
            spark, f"{output}/quarantine", plan.quarantined.schema
        )
        writes = [
            partial(quarantine_table.append, plan.quarantined, batch_id),
            # A retried batch finds some of its listings already stored, so keep the IDs from the first attempt.
            partial(
                inserted_ids_table.append_once,
                plan.listings.select("listing_id"),
                batch_id,
            ),
        ]
        run_concurrently(spark, call, writes)
        plan.insert_into(store)

    inbox.run(
        filter_successful_fetches(inbox.read(spark, CRAWL_PAGES), "detail"),
        ingest_batch,
        checkpoint or f"{output}/checkpoints/ingest",
    )
    return inserted_ids_table.read()


def _first_fetches(events_df: DataFrame, within_seconds: int) -> DataFrame:
    """Match each link to its listing's first fetch at or after the link time, or null if none is within the limit."""
    # Negate the timestamps so that a running max over the preceding rows finds the next fetch.
    reversed_time_df = events_df.withColumn("until", -F.unix_micros("fetched_at"))
    next_fetch_df = with_earlier_max(
        reversed_time_df,
        "next",
        F.expr("if(is_link, null, struct(until, ~fetch_id AS precedence, fetch_id))"),
        keys=["listing_id"],
        slice_by=-time_slice("fetched_at"),
        order=["until", "is_link"],
    )
    is_within_limit = f"until - next.until <= {within_seconds * MICROS_PER_SECOND}"
    return next_fetch_df.filter("is_link").selectExpr(
        "fetch_id",
        "listing_id",
        "fetched_at",
        f"if({is_within_limit}, next.fetch_id, null) AS detail_fetch_id",
        f"if({is_within_limit}, until - next.until, null) AS delay_micros",
    )


def _best_matches(matches_df: DataFrame) -> DataFrame:
    best_match = F.expr(
        "min(struct(delay_micros, detail_fetch_id)) FILTER (WHERE detail_fetch_id IS NOT NULL) AS best"
    )
    return (
        matches_df.groupBy("fetch_id", "listing_id", "fetched_at")
        .agg(best_match)
        .select("*", "best.*")
    )


def match_links(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    within_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Maintain ``link_fetches``, matching each index page link to the next successful fetch within the time limit.

    A stream-stream join would pair every link to a promoted advert with every fetch of it.
    Instead, each micro-batch is combined with stored events from nearby periods and matched in
    time order. A match is replaced when a late-arriving page provides a better one.
    """
    time_partition = inbox.layout.by_time("fetched_at")
    base_schema = "listing_id bigint, fetched_at timestamp, fetch_id bigint"
    events_table = CurrentTable(
        spark,
        output,
        "link_events",
        f"{base_schema}, is_link boolean, period bigint",
        time_partition,
    )
    matches_table = CurrentTable(
        spark,
        output,
        "link_fetches",
        f"{base_schema}, detail_fetch_id bigint, delay_micros bigint",
        time_partition,
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The match window extends forward from a link to candidate fetches, and backward from a fetch to links.
        window_bound = F.expr(
            f"timestamp_seconds(unix_seconds(fetched_at) + if(is_link, 1, -1) * {within_seconds})"
        )
        partition_spans = F.collect_set(
            F.sequence(time_partition, inbox.layout.by_time(window_bound))
        )
        incoming_df, metrics = materialize_measured(
            batch_df.distinct(), spans=partition_spans
        )
        affected_partitions = {
            partition for span in metrics["spans"] for partition in span
        }
        join_keys_df = incoming_df.selectExpr(
            "listing_id",
            "explode(array(period, period + if(is_link, 1, -1))) AS period",
        )
        nearby_events_df = materialize(
            events_table.read(affected_partitions).join(
                join_keys_df.distinct(), join_keys_df.columns, "left_semi"
            )
        )
        new_matches_df = _first_fetches(
            incoming_df.unionByName(nearby_events_df), within_seconds
        )
        updates = {
            events_table: events_table.read(affected_partitions)
            .unionByName(incoming_df)
            .distinct(),
            matches_table: _best_matches(
                matches_table.read(affected_partitions).unionByName(new_matches_df)
            ),
        }
        commit(batch_id, updates)

    pages_df = inbox.read(spark, CRAWL_PAGES)
    event_columns = ("listing_id", "fetched_at", "fetch_id")
    links_df = extract_listing_cards(pages_df).selectExpr(
        *event_columns, "true AS is_link"
    )
    fetches_df = filter_detail_fetches(
        filter_successful_fetches(pages_df, "detail")
    ).selectExpr(*event_columns, "false AS is_link")
    stream_df = links_df.union(fetches_df).withColumn(
        "period", period_number("fetched_at", within_seconds)
    )
    inbox.run(stream_df, match_batch, f"{output}/checkpoints/link_fetches")
    return matches_table.read().selectExpr(
        "fetch_id", "listing_id", "detail_fetch_id", "delay_micros div 1000 AS delay_ms"
    )


def stream_pages_to_store(
    spark: SparkSession, source: Source, current_year: int = clock.AS_OF.year
) -> DataFrame:
    """Replay the archived pages into a copy of the store and return the stored values of listings with new rows."""
    store = copy_store(spark, source)
    inserted_ids_df = replay(
        spark,
        source,
        CRAWL_PAGES,
        partial(ingest_arriving_pages, store=store, current_year=current_year),
    )
    return stored_values(store, inserted_ids_df)


def stream_link_fetch_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the archived pages through ``match_links``."""
    return replay(spark, source, CRAWL_PAGES, match_links)
