"""Incremental aggregations of raw records that handle out-of-order and arbitrarily late data.

Each job stores its tables and checkpoint under ``output`` and returns its current summary.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    period_number,
    period_start,
)
from forecourt.functions.text import strip_to_null
from forecourt.operators.dedupe import keep_last
from forecourt.operators.frames import filter_by_listings
from forecourt.operators.records import (
    FAILURE_COLUMNS,
    SIGHTING_ORDER,
    validate_records,
    extract_sightings,
    split_valid_rejected,
)
from forecourt.schema import FEED_COLUMNS, RAW_ADVERTS, ddl
from forecourt.sources.folders import TableFolder
from forecourt.sources.store import Source
from forecourt.streaming.inbox import Inbox, replay
from forecourt.streaming.state import CurrentTable, commit

# Maps each hourly count column to a SQL predicate on the validation outcome.
OUTCOME_COUNTS = {
    "records": "true",
    "kept": "outcome IS NULL",
    "dropped": "outcome = 'drop'",
    "errors": "outcome = 'error'",
}


def _seen_records_table(
    spark: SparkSession, inbox: Inbox, output: str, job_name: str
) -> CurrentTable:
    # Duplicates share a timestamp, so deduplication only needs to read the matching time partition.
    schema = "record_id bigint, scraped_at timestamp"
    return CurrentTable(
        spark,
        output,
        f"{job_name}_record_ids",
        schema,
        inbox.layout.by_time("scraped_at"),
    )


def _deduplicate_batch(
    batch_df: DataFrame, seen_table: CurrentTable
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's distinct unseen records and the updated rows for the affected ``seen_table`` partitions."""
    records_df, seen_df = seen_table.meet(batch_df.distinct())
    return (
        records_df.join(seen_df, "record_id", "left_anti"),
        seen_df.union(records_df.select(*seen_df.columns)).distinct(),
    )


def count_outcomes(spark: SparkSession, inbox: Inbox, output: str) -> DataFrame:
    """Clean each record once, route it to ``feed`` or ``quarantine``, and update the counts in ``hourly_outcomes``."""
    feed_table = TableFolder(
        spark, f"{output}/feed", ddl(RAW_ADVERTS.columns | FEED_COLUMNS)
    )
    quarantine_columns = {"record_id": "bigint", "url": "string"} | dict.fromkeys(
        FAILURE_COLUMNS, "string"
    )
    quarantine_table = TableFolder(
        spark, f"{output}/quarantine", ddl(quarantine_columns)
    )
    hourly_schema = ddl(
        {"hour_start": "timestamp"} | dict.fromkeys(OUTCOME_COUNTS, "bigint")
    )
    hourly_table = CurrentTable(
        spark,
        output,
        "hourly_outcomes",
        hourly_schema,
        period_number("hour_start", 365 * SECONDS_PER_DAY),
    )
    seen_table = _seen_records_table(spark, inbox, output, "outcomes")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df, seen_df = _deduplicate_batch(batch_df, seen_table)
        validated_df, existing_df = hourly_table.meet(
            validate_records(records_df).withColumn(
                "hour_start", period_start("scraped_at", SECONDS_PER_HOUR)
            )
        )
        valid_df, rejected_df = split_valid_rejected(validated_df.drop("hour_start"))
        indicator_columns = (
            F.coalesce(F.expr(f"bigint({predicate})"), F.lit(0)).alias(name)
            for name, predicate in OUTCOME_COUNTS.items()
        )
        grouped_by_hour = (
            validated_df.select("hour_start", *indicator_columns)
            .unionByName(existing_df)
            .groupBy("hour_start")
        )
        commit(
            batch_id,
            {
                seen_table: seen_df,
                hourly_table: grouped_by_hour.agg(
                    *(F.sum(name).alias(name) for name in OUTCOME_COUNTS)
                ),
            },
            partial(feed_table.append_once, valid_df, batch_id),
            partial(
                quarantine_table.append_once,
                rejected_df.select(*quarantine_columns),
                batch_id,
            ),
        )

    inbox.run(
        inbox.read(spark, RAW_ADVERTS),
        process_batch,
        f"{output}/checkpoints/hourly_outcomes",
    )
    return hourly_table.read()


def merge_spells(spells_df: DataFrame, silence_hours: int) -> DataFrame:
    """Merge each listing's spells (sessions) that overlap or are at most ``silence_hours`` apart."""
    aggregates = [
        F.min("started_at"),
        F.max("last_seen_at"),
        F.sum("sightings"),
        F.min("min_price"),
        F.max("max_price"),
    ]

    def aggregate_spells(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("listing_id", "spell")
            .agg(*aggregates)
            .drop("spell")
            .toDF(*spells_df.columns)
        )

    # Spells starting in the same silence_hours bucket always merge, so pre-aggregate to shrink the window's input.
    preaggregated_df = aggregate_spells(
        spells_df.withColumn(
            "spell", period_number("started_at", silence_hours * SECONDS_PER_HOUR)
        )
    )
    listing_window = Window.partitionBy("listing_id").orderBy("started_at")
    previous_end = F.max("last_seen_at").over(
        listing_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = preaggregated_df.withColumn(
        "resumes",
        F.unix_micros("started_at") - F.unix_micros(previous_end)
        > silence_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND,
    )
    return aggregate_spells(
        flagged_df.withColumn("spell", F.count_if("resumes").over(listing_window))
    )


def track_spells(
    spark: SparkSession, inbox: Inbox, output: str, silence_hours: int = 168
) -> DataFrame:
    """Sessionize each listing's sightings into the ``spells`` table. A late record may extend a spell or merge two."""
    schema = (
        "listing_id bigint, started_at timestamp, last_seen_at timestamp, "
        "sightings bigint, min_price double, max_price double"
    )
    spells_table = CurrentTable(
        spark, output, "spells", schema, inbox.layout.by_listing()
    )
    seen_table = _seen_records_table(spark, inbox, output, "spells")

    def update_spells(batch_df: DataFrame, batch_id: int) -> None:
        records_df, seen_df = _deduplicate_batch(batch_df, seen_table)
        records_df, existing_df = spells_table.meet(records_df)
        new_spells_df = records_df.selectExpr(
            "listing_id", "scraped_at", "scraped_at", "1L", "price", "price"
        )
        commit(
            batch_id,
            {
                seen_table: seen_df,
                spells_table: merge_spells(
                    existing_df.union(new_spells_df), silence_hours
                ),
            },
        )

    inbox.run(
        extract_sightings(inbox.read(spark, RAW_ADVERTS), "price"),
        update_spells,
        f"{output}/checkpoints/spells",
    )
    return spells_table.read()


def _net_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("make", "year", "price").agg(
        F.sum("listings").alias("listings")
    )


def track_make_year_prices(spark: SparkSession, inbox: Inbox, output: str) -> DataFrame:
    """Maintain ``make_year_prices``: count and mean price per make and year, using each listing's latest sighting."""
    group_keys = ["make", "year"]
    decade_partition = F.expr("pmod(year div 10, 16)")
    sighting_schema = "listing_id bigint, scraped_at timestamp, record_id bigint, make string, year int, price double"
    latest_table = CurrentTable(
        spark, output, "latest_sightings", sighting_schema, inbox.layout.by_listing()
    )
    # Counts per price can be retracted exactly. A running sum would permanently lose precision after an extreme price.
    price_counts_table = CurrentTable(
        spark,
        output,
        "price_counts",
        "make string, year int, price double, listings bigint",
        decade_partition,
    )
    summary_schema = "make string, year int, listings bigint, avg_price double"
    summary_table = CurrentTable(
        spark, output, "make_year_prices", summary_schema, F.lit(0)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, existing_df = latest_table.meet(
            keep_last(batch_df, ["listing_id"], SIGHTING_ORDER)
        )
        matched_df = filter_by_listings(existing_df, incoming_df)
        latest_df = keep_last(
            incoming_df.unionByName(matched_df), ["listing_id"], SIGHTING_ORDER
        )
        deltas_df = latest_df.withColumn("listings", F.lit(1)).unionByName(
            matched_df.withColumn("listings", F.lit(-1))
        )
        deltas_df, counts_df = price_counts_table.meet(_net_counts(deltas_df))
        # Keep a count that drops to 0 for one batch, so that its partition is rewritten even if it has no other rows.
        counts_df = _net_counts(counts_df.filter("listings != 0").union(deltas_df))
        recomputed_summary_df = (
            counts_df.filter("listings != 0")
            .groupBy(*group_keys)
            .agg(
                F.sum("listings").alias("listings"),
                F.expr("sum(price * listings) / sum(listings) AS avg_price"),
            )
        )
        previous_summary_df = summary_table.read()
        changed_keys_df = counts_df.select(
            F.struct(*group_keys).alias("changed")
        ).distinct()
        unchanged_summary_df = previous_summary_df.join(
            changed_keys_df, F.struct(*group_keys) == F.col("changed"), "left_anti"
        )
        unmatched_df = existing_df.join(incoming_df, "listing_id", "left_anti")
        commit(
            batch_id,
            {
                latest_table: unmatched_df.unionByName(latest_df),
                price_counts_table: counts_df,
                summary_table: unchanged_summary_df.union(recomputed_summary_df),
            },
        )

    sightings_df = extract_sightings(
        inbox.read(spark, RAW_ADVERTS),
        strip_to_null("make").alias("make"),
        "year",
        "price",
    )
    inbox.run(sightings_df, upsert_batch, f"{output}/checkpoints/make_year_prices")
    return summary_table.read()


def stream_hourly_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the archived records through ``count_outcomes``."""
    return replay(spark, source, RAW_ADVERTS, count_outcomes)


def stream_listing_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the archived records through ``track_spells``."""
    return replay(spark, source, RAW_ADVERTS, track_spells)


def stream_make_year_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the archived records through ``track_make_year_prices``."""
    return replay(spark, source, RAW_ADVERTS, track_make_year_prices)
