"""Extract cards, links and raw records from a table of stored pages.

Each page is parsed once, in the task that reads it, and only the extracted fields are passed
downstream. Repeated fetches are deduplicated after parsing to avoid shuffling the HTML.
"""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.functions import pages as page_reader
from forecourt.functions.pages import Page
from forecourt.functions.urls import listing_id_of
from forecourt.operators.skew import repartition_small_scan
from forecourt.schema import FIELDS

# Pickle the page reader by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(page_reader)

HTTP_OK = 200
# Statuses that determine whether an advert is online: OK, Not Found, Gone. Any other is a failed fetch.
FINAL_STATUSES = (HTTP_OK, 404, 410)
# Text of the next-page link. Pages that are not in English are in Armenian.
NEXT_LABEL_ENGLISH = "Next"
NEXT_LABEL_ARMENIAN = "Հաջ"
# Maps each field name to its label on a detail page.
LABELS = {
    name: name.replace("_", " ").title()
    for name in FIELDS
    if name not in ("url", "price")
}
# Maximum pages converted at once: pages and results use far more memory as Python objects than in Arrow.
PAGE_BATCH_SIZE = 128


def filter_successful_fetches(pages: DataFrame, page_kind: str) -> DataFrame:
    """Return the successful fetches for ``page_kind``, either 'index' or 'detail'."""
    return pages.where(
        (F.col("page_kind") == page_kind) & (F.col("http_status") == HTTP_OK)
    )


def filter_detail_fetches(pages: DataFrame) -> DataFrame:
    """Return detail page fetches whose URL contains a listing ID, regardless of status. Does not read the HTML."""
    fetches = pages.where(F.col("page_kind") == "detail").withColumn(
        "listing_id", listing_id_of("url")
    )
    return fetches.where(F.col("listing_id").isNotNull()).select(
        "listing_id", "fetched_at", "fetch_id", "http_status"
    )


def _parse_pages(
    pages: DataFrame, parse_page: Callable[[Page, str], Iterable[dict]], result_ddl: str
) -> DataFrame:
    """Return one row per ``parse_page(page, url)`` result: fetch_id, fetched_at, page_url and ``result_ddl`` fields."""
    pages = repartition_small_scan(
        pages.select("fetch_id", "fetched_at", F.col("url").alias("page_url"), "html")
    )
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def parse_batches(batches):
        chunks = (
            batch.slice(i, PAGE_BATCH_SIZE)
            for batch in batches
            for i in range(0, len(batch), PAGE_BATCH_SIZE)
        )
        for chunk in chunks:
            page_indices, results = [], []
            for index, (html, url) in enumerate(
                zip(chunk["html"].to_pylist(), chunk["page_url"].to_pylist())
            ):
                for result in parse_page(Page(html), url):
                    page_indices.append(index)
                    results.append(result)
            meta = chunk.drop_columns("html").take(pa.array(page_indices, pa.int32()))
            parsed = pa.RecordBatch.from_pylist(results, arrow_schema)
            yield pa.RecordBatch.from_arrays(
                meta.columns + parsed.columns, meta.schema.names + parsed.schema.names
            )

    return pages.mapInArrow(
        parse_batches,
        StructType(pages.drop("html").schema.fields + result_schema.fields),
    )


def _deduplicate_if_batch(df: DataFrame) -> DataFrame:
    """Deduplicate batch input. Streams are deduplicated later, per micro-batch, to avoid holding every row in state."""
    return df if df.isStreaming else df.distinct()


def extract_cards(pages: DataFrame, prefix: str) -> DataFrame:
    """Return one row per card on each index page, with its ``position`` and ``url`` (``prefix`` + href)."""
    cards = _parse_pages(
        filter_successful_fetches(pages, "index"),
        lambda page, _: [
            {"position": position, **card}
            for position, card in enumerate(page.cards(), 1)
        ],
        "position int, name string, price string, address string, href string",
    )
    return _deduplicate_if_batch(
        cards.withColumn("url", F.concat(F.lit(prefix), "href")).drop("href")
    )


def extract_listing_cards(pages: DataFrame) -> DataFrame:
    """Return the cards that link to a listing, with ``listing_id`` added."""
    cards = extract_cards(pages, prefix="").withColumn(
        "listing_id", listing_id_of("url")
    )
    return cards.where(F.col("listing_id").isNotNull())


def extract_next_link(pages: DataFrame, prefix: str) -> DataFrame:
    """Return one row per index page with ``next_url`` (``prefix`` + href), which is null if there is no next page."""
    links = _parse_pages(
        filter_successful_fetches(pages, "index"),
        lambda page, url: [
            {
                "href": page.link(
                    NEXT_LABEL_ENGLISH if "/en/" in url else NEXT_LABEL_ARMENIAN
                )
            }
        ],
        "href string",
    )
    return _deduplicate_if_batch(
        links.withColumn("next_url", F.concat(F.lit(prefix), "href")).drop("href")
    )


def extract_attributes(pages: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one row per detail page with ``attributes``, a label-to-value map of the ``labels`` found on it."""
    parsed = _parse_pages(
        filter_successful_fetches(pages, "detail"),
        lambda page, _: [{"attributes": list(page.labelled_values(labels).items())}],
        "attributes map<string,string>",
    )
    return parsed.select(
        "fetch_id", F.col("page_url").alias("url"), "attributes"
    ).dropDuplicates(["fetch_id"])


def extract_records(pages: DataFrame) -> DataFrame:
    """Return one raw record per detail page: fetch_id, fetched_at and the 19 fields as strings."""
    labels = list(LABELS.values())

    def parse_record(page: Page, _: str) -> list[dict]:
        values = page.labelled_values(labels)
        return [
            {
                "price": page.price(),
                **{name: values.get(label) for name, label in LABELS.items()},
            }
        ]

    records = _parse_pages(
        filter_successful_fetches(pages, "detail"),
        parse_record,
        ", ".join(f"{name} string" for name in ("price", *LABELS)),
    )
    return _deduplicate_if_batch(
        records.withColumnRenamed("page_url", "url").select(
            "fetch_id", "fetched_at", *FIELDS
        )
    )
