"""Command-line interface. Command parameters map to CLI options; a truthy return value signals a data error."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from forecourt import clock
from forecourt.errors import ConfigurationError, InputError, IntegrityError
from forecourt.functions.urls import SITE
from forecourt.jobs import (
    auditing,
    curating,
    deleting,
    exporting,
    features,
    indexing,
    ingesting,
    loading,
    publishing,
    refreshing,
    scraping,
    setup,
    splitting,
)
from forecourt.operators.frames import create_small_df
from forecourt.queries import QUERIES
from forecourt.schema import BASE_TABLES, STORE_TABLES
from forecourt.session import build_session
from forecourt.sources import files
from forecourt.sources.catalog import CatalogStore, estimate_bucket_count
from forecourt.sources.database import (
    CONNECTIONS,
    URL_VARIABLE,
    Database,
    DatabaseStore,
)
from forecourt.sources.feeds import FORMATS
from forecourt.sources.store import (
    FolderStore,
    ParquetStore,
    Source,
    Store,
    open_tables,
    read_table,
)
from forecourt.streaming import alerts, summaries
from forecourt.streaming import pages as page_streams
from forecourt.streaming.inbox import Inbox
from forecourt.workspace import run_concurrently

log = logging.getLogger(__name__)


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


OPTIONS = {
    "name": {"help": "the query", "choices": sorted(QUERIES), "metavar": "NAME"},
    "source": {"help": "a folder of Parquet tables"},
    "pages": {"help": "Parquet data of fetched pages"},
    "records": {"help": "Parquet data of raw scraped records"},
    "wide": {"help": "the wide CSV file, or a folder of them"},
    "deliveries": {
        "help": "folders of six table files each, oldest first",
        "nargs": "+",
    },
    "output": {"help": "the folder to write to"},
    "checkpoint": {
        "help": "where the stream records its progress (default: in the output folder)"
    },
    "site_prefix": {"help": "what to put in front of each card's link"},
    "formats": {"help": "the feed formats", "nargs": "+", "choices": FORMATS},
    "single_line": {
        "help": "no cell holds a line break, which saves a scan of large files",
        "action": "store_true",
    },
    "reports": {
        "help": "the reports to run (default: all)",
        "nargs": "+",
        "choices": publishing.REPORTS,
    },
    "parameters": {
        "help": "values, as JSON or plain text, such as offset=50; for a report, segment_search.offset=50",
        "nargs": "+",
        "type": _parameter,
        "metavar": "NAME=VALUE",
    },
    "connections": {
        "help": "the most connections to the database per table",
        "type": int,
    },
    "current_year": {
        "help": "the latest possible model year (default: this year)",
        "type": int,
    },
    "as_of": {
        "help": "the refresh stamp, in UTC unless it has an offset (default: now)",
        "type": _moment,
    },
    "feature_ids": {"help": "the features to delete", "nargs": "+", "type": int},
}
COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register ``function`` as a CLI subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _resolve_year(current_year: int | None) -> int:
    return current_year or clock.now().year


def _validate_parameters(function: Callable, parameters: dict) -> dict:
    """Validate ``parameters`` against the query's signature, excluding the session and source, and return them."""
    if unknown := parameters.keys() - list(inspect.signature(function).parameters)[2:]:
        raise ConfigurationError(
            f"{function.__name__} has no parameter {', '.join(sorted(unknown))}"
        )
    return parameters


@command
def query(spark, name, source, output=None, parameters=()):
    """Run a named query, and write its result or show its first rows."""
    result_df = QUERIES[name](
        spark, source, **_validate_parameters(QUERIES[name], dict(parameters))
    )
    if output:
        files.write_parquet(result_df, f"{output}/{name}")
    else:
        result_df.show()


@command
def scrape_cards(spark, pages, output, site_prefix=SITE):
    """Parse stored index pages into a feed of advert cards."""
    scraping.scrape_index_cards(
        spark,
        {"crawl_pages": read_table(spark, "crawl_pages", pages)},
        output,
        site_prefix,
    )


@command
def scrape_feed(spark, pages, output, formats=FORMATS):
    """Parse stored detail pages into a typed feed of adverts."""
    scraping.scrape_advert_feed(
        spark, {"crawl_pages": read_table(spark, "crawl_pages", pages)}, output, formats
    )


@command
def clean_records(spark, records, output, formats=FORMATS):
    """Clean raw scraped records and write a typed feed of adverts."""
    scraping.clean_advert_records(
        spark,
        {"raw_adverts": read_table(spark, "raw_adverts", records)},
        output,
        formats,
    )


@command
def split(spark, wide, output, single_line=False):
    """Split the wide CSV into a delivery of six table files."""
    splitting.split_csv(spark, wide, output, multiline=not single_line)


@command
def create_store(spark, store: CatalogStore, source=None):
    """Create the namespace, its tables and its views, and populate the tables from a source if one is given."""
    if source:
        setup.populate_store(store, open_tables(spark, source))


@command
def load(spark, store: Store, deliveries, current_year=None, single_line=False):
    """Load each delivery into the store atomically."""
    reports = loading.load_deliveries(
        store, deliveries, _resolve_year(current_year), multiline=not single_line
    )
    return not all(report.committed for report in reports)


@command
def ingest_pages(spark, store: Store, pages, output, current_year=None):
    """Ingest adverts from stored pages into the store."""
    ingesting.ingest_pages(store, pages, output, _resolve_year(current_year))


@command
def ingest_wide(
    spark, store: Store, wide, output, current_year=None, single_line=False
):
    """Ingest listings from the wide CSV into the store."""
    ingesting.ingest_wide(
        store, wide, output, _resolve_year(current_year), multiline=not single_line
    )


@command
def publish(
    spark,
    store: Source,
    output,
    as_of=None,
    reports=tuple(publishing.REPORTS),
    parameters=(),
):
    """Write the market reports and their refresh timestamp from a single snapshot of the store."""
    report_parameters = {name: {} for name in reports}
    for name, value in parameters:
        report, _, parameter = name.partition(".")
        if report not in report_parameters:
            raise ConfigurationError(
                f"{name} doesn't start with the name of a report that is run"
            )
        report_parameters[report] |= _validate_parameters(
            publishing.REPORTS[report], {parameter: value}
        )
    publishing.publish_reports(spark, store, output, as_of, report_parameters).show(
        truncate=False
    )


@command
def export(
    spark, store: ParquetStore, output, current_year=None, connections=CONNECTIONS
):
    """Create the full schema in the database configured in the environment, and copy the store into it."""
    target = DatabaseStore(
        spark, Database.from_environment(), connections=connections, tables=STORE_TABLES
    )
    exporting.export_store(store, target, output, _resolve_year(current_year)).groupBy(
        "table_name", "reason"
    ).count().show()


@command
def curate(spark, store: Source, output):
    """Write the cleaned market table and the excluded listings."""
    curating.build_curated_listings(spark, store, output)


@command
def upsert_pricing(spark, store: ParquetStore, records, current_year=None):
    """Upsert the latest scraped prices, years and mileages into the store."""
    refreshing.upsert_pricing(
        store, read_table(spark, "raw_adverts", records), _resolve_year(current_year)
    )


@command
def refresh_fact(spark, store: ParquetStore):
    """Build the store's partitioned fact table, or overwrite the year partitions that have changed."""
    refreshing.refresh_fact(spark, store, store.fact_path)
    store.register_fact_partitions()


@command
def compact(spark, store: ParquetStore):
    """Compact each table after many small loads."""
    run_concurrently(
        spark, lambda table: store.replace(table.name, store[table.name]), BASE_TABLES
    )


@command
def link_features(spark, store: ParquetStore, records):
    """Add newly scraped comfort features to the store and link existing listings to them."""
    features.link_features(store, read_table(spark, "raw_adverts", records))


@command
def delete_removed(spark, store: ParquetStore, pages):
    """Delete adverts that have been removed from the site."""
    deleting.delete_listings(
        store, deleting.find_removed_listings(read_table(spark, "crawl_pages", pages))
    )


@command
def delete_features(spark, store: ParquetStore, feature_ids):
    """Delete comfort features, unless a listing still references one of them."""
    deleting.delete_features_if_unused(
        store, create_small_df(spark, zip(feature_ids), "feature_id bigint")
    )


@command
def audit(spark, store: ParquetStore, output, current_year=None):
    """Check the store against its constraints."""
    auditing.audit_store_integrity(
        spark, store, output, _resolve_year(current_year)
    ).show(truncate=False)
    return not spark.read.parquet(f"{output}/violations").isEmpty()


@command
def write_layouts(spark, store: ParquetStore, output):
    """Write the sorted copies that serve the five common lookups."""
    indexing.write_layouts(spark, store, output)


@command
def stream_pages(
    spark, inbox, store: Store, output, checkpoint=None, current_year=None
):
    """Ingest a stream of pages into the store."""
    page_streams.ingest_arriving_pages(
        spark, inbox, output, store, checkpoint, current_year
    )


@command
def stream_link_delays(spark, inbox, output):
    """Match incoming links to their subsequent fetches."""
    page_streams.match_links(spark, inbox, output)


@command
def stream_new_listings(spark, inbox, store: Store, output):
    """Emit an alert for each incoming advert that is not in the store."""
    alerts.announce_new_listings(spark, inbox, output, store)


@command
def stream_bargains(spark, inbox, store: Store, output):
    """Emit an alert for each incoming advert that is underpriced for its make, model and year."""
    alerts.announce_bargains(spark, inbox, output, alerts.bargain_guide(store))


@command
def stream_price_drops(spark, inbox, output):
    """Emit an alert for each price drop."""
    alerts.announce_price_drops(spark, inbox, output)


@command
def stream_outcomes(spark, inbox, output):
    """Clean incoming records and count the outcomes per hour."""
    summaries.count_outcomes(spark, inbox, output)


@command
def stream_spells(spark, inbox, output):
    """Track the periods during which each advert is online."""
    summaries.track_spells(spark, inbox, output)


@command
def stream_prices(spark, inbox, output):
    """Maintain running mean prices per make and model year."""
    summaries.track_make_year_prices(spark, inbox, output)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "store":
        store_group = parser.add_mutually_exclusive_group(required=True)
        store_group.add_argument("--store", help="the folder of the store")
        if parameter.annotation in (Store, Source):
            store_group.add_argument(
                "--database",
                action="store_true",
                help=f"use the database that {URL_VARIABLE} names",
            )
            parser.add_argument(
                "--connections", default=CONNECTIONS, **OPTIONS["connections"]
            )
        parser.set_defaults(only_reads=parameter.annotation is Source)
        requires_catalog = parameter.annotation is CatalogStore
        parser.add_argument(
            "--namespace",
            required=requires_catalog,
            help="keep the store as catalog tables in this namespace",
        )
        parser.add_argument(
            "--buckets",
            type=int,
            help="the buckets of a new catalog store (default: by input size)",
        )
    elif parameter.name == "inbox":
        parser.add_argument(
            "--inbox", required=True, help="the folder that Parquet files arrive in"
        )
        parser.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '5 minutes'",
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="take at most this many files at a time"
        )
    elif parameter.name != "spark":
        kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **kwargs, **OPTIONS[parameter.name]
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Used-car adverts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(command=function)
        for parameter in inspect.signature(function).parameters.values():
            _add_option(subparser, parameter)
    return parser


def _resolve_argument(spark: SparkSession, options: argparse.Namespace, name: str):
    if name == "spark":
        return spark
    if name == "inbox":
        return Inbox(options.inbox, options.interval, options.files_per_batch)
    if name != "store":
        return getattr(options, name)
    if options.store is None:
        store = DatabaseStore(
            spark, Database.from_environment(), connections=options.connections
        )
        return (
            store
            if options.only_reads
            else store.create(getattr(options, "current_year", None))
        )
    if options.namespace:
        input_paths = [
            getattr(options, name, None) for name in ("source", "wide", "pages")
        ]
        num_buckets = options.buckets or estimate_bucket_count(
            spark, filter(None, input_paths + getattr(options, "deliveries", []))
        )
        return CatalogStore(
            spark, options.namespace, options.store, num_buckets
        ).create()
    return FolderStore(spark, options.store)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for data errors, 2 for configuration or input errors."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        kwargs = {
            name: _resolve_argument(spark, options, name)
            for name in inspect.signature(options.command).parameters
        }
        return int(bool(options.command(**kwargs)))
    except (ConfigurationError, InputError, IntegrityError) as error:
        log.error("%s", error)
        return 1 if isinstance(error, IntegrityError) else 2
