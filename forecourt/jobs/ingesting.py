"""Ingest crawled pages or the wide CSV directly into the store, without intermediate files.

Invalid listings are quarantined with a reason instead of failing the run. Only missing listings
are inserted into each of the six tables, core first, so a rerun completes an interrupted run.
"""

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.clock import AS_OF
from forecourt.functions.urls import listing_id_of
from forecourt.operators.constraints import enforce_constraints
from forecourt.operators.dedupe import keep_first
from forecourt.operators.extraction import extract_records
from forecourt.operators.inserts import Incoming, held_by, with_holders
from forecourt.operators.listings import stored_values
from forecourt.operators.records import (
    FAILURE_COLUMNS,
    failure_struct,
    validate_records,
)
from forecourt.operators.skew import join_skewed_groups
from forecourt.operators.table_files import clean_retyped, conform
from forecourt.operators.wide import normalize_wide, parse_cells
from forecourt.schema import LISTING, LISTING_TABLES
from forecourt.sources.csv_files import read_wide_csv
from forecourt.sources.files import write_parquet
from forecourt.sources.store import Source, Store, copy_store, read_table
from forecourt.workspace import materialize_measured, new_folder, observe_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestPlan:
    """Rows to insert and rows to quarantine, computed and validated before any write to the store.

    ``listings`` holds the listings missing from at least one table, ``additions`` counts the rows to
    insert per table, and ``stages`` counts the rows remaining after each stage.
    """

    listings: DataFrame
    quarantined: DataFrame
    stages: dict[str, int]
    additions: dict[str, int]

    def insert_into(self, store: Store) -> None:
        """Insert the missing listings into each table."""
        store.insert(
            {
                name: self.listings.filter(~held_by(name))
                for name, count in self.additions.items()
                if count
            }
        )
        log.info("Rows per stage: %s; rows inserted: %s", self.stages, self.additions)


def _flag_url_conflicts(
    candidates: DataFrame, url_owners: DataFrame, source_key: str
) -> DataFrame:
    """Set ``failure`` where a candidate's url is stored under a listing_id other than the one parsed from it."""
    mismatched = url_owners.filter(F.col("listing_id") != listing_id_of("url"))
    if mismatched.isEmpty():
        return candidates
    valid = candidates.filter("failure IS NULL")
    invalid = candidates.filter("failure IS NOT NULL")
    owners = mismatched.groupBy("url").agg(F.min("listing_id").alias("owner"))
    urls = (
        valid.groupBy("url")
        .agg(F.count("*").alias("claims"))
        .join(owners, "url", "left")
    )
    joined = join_skewed_groups(
        valid,
        urls,
        ["url"],
        size="claims",
        spread_by=source_key,
        how="left",
        only="owner IS NOT NULL",
    )
    flagged = joined.withColumn(
        "failure",
        F.when(F.col("owner").isNotNull(), failure_struct("url", "url_taken")),
    )
    return flagged.drop("claims", "owner").unionByName(invalid)


def _plan_ingest(
    store: Store, candidates: DataFrame, source_key: str, current_year: int
) -> IngestPlan:
    """Build an ingest plan, keeping the valid row with the lowest ``source_key`` for each listing.

    ``candidates`` must have the stored columns and ``failure``.
    """
    candidates, stage_counts = materialize_measured(
        candidates, candidates=F.count("*"), valid=F.count_if(F.col("failure").isNull())
    )
    existing_keys, url_owners = Incoming(
        candidates, stage_counts["candidates"]
    ).look_up(store)
    flagged = _flag_url_conflicts(candidates, url_owners, source_key)
    deduplicated = keep_first(
        flagged.filter("failure IS NULL").drop("failure"), ["listing_id"], [source_key]
    )
    missing_conditions = {table.name: ~held_by(table.name) for table in LISTING_TABLES}
    listings, insert_counts = materialize_measured(
        with_holders(deduplicated, existing_keys),
        listings=F.count("*"),
        **{
            name: F.count_if(is_missing)
            for name, is_missing in missing_conditions.items()
        },
    )
    stage_counts["listings"] = insert_counts.pop("listings")
    to_insert = listings.filter(reduce(or_, missing_conditions.values()))
    enforce_constraints(to_insert, LISTING, current_year)
    quarantined = flagged.filter("failure IS NOT NULL").select(
        *dict.fromkeys([source_key, "listing_id", "url"]), "failure.*"
    )
    return IngestPlan(
        to_insert,
        quarantined.withColumnRenamed("outcome", "reason"),
        stage_counts,
        insert_counts,
    )


def plan_page_ingest(store: Store, pages: DataFrame, current_year: int) -> IngestPlan:
    """Extract and clean the detail pages, keeping each listing's valid record with the lowest fetch_id."""
    records = validate_records(extract_records(pages)).withColumn(
        "listing_id", listing_id_of("url")
    )
    typed = conform(clean_retyped(parse_cells(records), current_year), current_year)
    failure = F.coalesce(
        F.when(F.col("field").isNotNull(), F.struct(*FAILURE_COLUMNS)),
        F.when(F.col("listing_id").isNull(), failure_struct("url", "no_listing_id")),
        "misfit",
    )
    return _plan_ingest(
        store,
        typed.select("fetch_id", *LISTING.columns, failure.alias("failure")),
        "fetch_id",
        current_year,
    )


def plan_wide_ingest(store: Store, lines: DataFrame, current_year: int) -> IngestPlan:
    """Normalize and clean wide CSV lines, using only each listing's first line, even if it is invalid."""
    lines, read_metrics = observe_metrics(lines, lines=F.count("*"))
    typed = conform(clean_retyped(normalize_wide(lines), current_year), current_year)
    plan = _plan_ingest(
        store, typed.withColumnRenamed("misfit", "failure"), "listing_id", current_year
    )
    return IngestPlan(
        plan.listings, plan.quarantined, read_metrics.get | plan.stages, plan.additions
    )


def _commit(plan: IngestPlan, store: Store, output: str) -> IngestPlan:
    write_parquet(plan.quarantined, f"{output}/quarantine")
    plan.insert_into(store)
    return plan


def ingest_pages(
    store: Store, pages: str | DataFrame, output: str, current_year: int
) -> IngestPlan:
    """Insert the adverts from ``pages`` into the store, and write rejected records to ``output``/quarantine."""
    return _commit(
        plan_page_ingest(
            store, read_table(store.spark, "crawl_pages", pages), current_year
        ),
        store,
        output,
    )


def ingest_wide(
    store: Store,
    wide: str | DataFrame,
    output: str,
    current_year: int,
    multiline: bool = True,
) -> IngestPlan:
    """Ingest a wide CSV or a DataFrame of its lines, and write rejected records to ``output``/quarantine."""
    lines = (
        wide
        if isinstance(wide, DataFrame)
        else read_wide_csv(store.spark, wide, multiline)
    )
    return _commit(plan_wide_ingest(store, lines, current_year), store, output)


def ingest_pages_to_store(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    current_year: int = AS_OF.year,
) -> DataFrame:
    """Ingest the archived pages into a copy of the store and return the stored values of listings with new rows."""
    store = copy_store(spark, source)
    plan = ingest_pages(
        store, store["crawl_pages"], output or new_folder(spark, "ingest"), current_year
    )
    return stored_values(store, plan.listings)


def ingest_wide_csv_to_store(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    current_year: int = AS_OF.year,
) -> DataFrame:
    """Ingest the archived wide rows into a copy of the store and return the stored values of listings with new rows."""
    store = copy_store(spark, source)
    plan = ingest_wide(
        store, store["wide_rows"], output or new_folder(spark, "ingest"), current_year
    )
    return stored_values(store, plan.listings)
