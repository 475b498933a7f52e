"""Key, deduplicate and parse the wide table, where each row holds a whole advert as strings.

Prices and sizes are returned as numeric strings so that a later step can round them exactly.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import extract_number_text_lenient, round_half_even
from forecourt.functions.text import (
    to_csv_cell,
    cell_value,
    parse_boolean,
    strip_to_null,
)
from forecourt.functions.urls import listing_id_of
from forecourt.operators.dedupe import keep_first
from forecourt.schema import FIELDS, LISTING, LISTING_TABLES

# Lowercase boolean values accepted in a wide file; the last of each is Armenian.
TRUE_WORDS = ("true", "1", "yes", "y", "այո")
FALSE_WORDS = ("false", "0", "no", "n", "ոչ")


@cache
def _parse_cell(name: str, given_kind: str, true_words: tuple[str, ...]) -> Column:
    target_type = LISTING.columns[name]
    if given_kind != "string":
        return (
            F.col(name)
            if target_type in ("boolean", "int")
            else to_csv_cell(F.col(name), given_kind)
        )
    cell = cell_value(F.col(name))
    if target_type == "string":
        return strip_to_null(cell)
    if target_type == "boolean":
        return parse_boolean(cell, true_words, FALSE_WORDS)
    return extract_number_text_lenient(cell)


def parse_cells(df: DataFrame, true_words: Sequence[str] = TRUE_WORDS) -> DataFrame:
    """Parse the 19 string fields leniently, ignoring units and converting invalid values to null.

    A field that is already typed, as in a cleaned record, keeps its value and is not parsed again.
    """
    dtypes = dict(df.dtypes)
    parsed = df.withColumns(
        {name: _parse_cell(name, dtypes[name], tuple(true_words)) for name in FIELDS}
    )
    columns_to_round = (
        name for name in ("year", "mileage") if dtypes[name] == "string"
    )
    return parsed.withColumns(
        {name: round_half_even(F.col(name)) for name in columns_to_round}
    )


def normalize_wide(df: DataFrame, true_words: Sequence[str] = TRUE_WORDS) -> DataFrame:
    """Return one parsed row per listing, keeping the lowest ``line_id``. Drop rows whose URL has no listing ID."""
    keyed = df.withColumn("listing_id", listing_id_of("url")).filter(
        F.col("listing_id").isNotNull()
    )
    return parse_cells(
        keep_first(keyed, ["listing_id"], ["line_id"]), true_words
    ).select(*LISTING.columns)


def split_tables(listings: DataFrame) -> dict[str, DataFrame]:
    """Split ``listings`` into the six listing tables, each with one row per listing."""
    return {table.name: listings.select(*table.columns) for table in LISTING_TABLES}
