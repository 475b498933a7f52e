"""Validate raw scraped records and convert them to typed feed records.

A record is rejected at its first failing field. The outcome is 'drop' if the advert is out of
scope (not priced in dollars, no mileage, no condition) and 'error' if a value can't be parsed.
"""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import parse_integer, parse_number
from forecourt.functions.text import NOT_SPACE, SPACE, capture, is_missing
from forecourt.functions.urls import listing_id_of
from forecourt.operators.frames import select_where

KM_PER_MILE = 1.60934
# The exact string that maps to true for each boolean field.
TRUE_TEXT = {
    "condition": "Car is not damaged",
    "steering_wheel": "Left",
    "cleared_customs": "Yes",
}


class ValidationRule(NamedTuple):
    """A rule that rejects records matching the SQL predicate ``fails``, where ``_price`` is the parsed ``price``."""

    field: str
    outcome: str
    fails: str


VALIDATION_RULES = (
    ValidationRule("price", "drop", "price IS NULL OR NOT startswith(price, '$')"),
    ValidationRule("price", "error", "_price IS NULL"),
    ValidationRule(
        "engine_size", "error", "engine_size != '' AND _engine_size IS NULL"
    ),
    ValidationRule("mileage", "drop", "mileage IS NULL OR mileage = ''"),
    ValidationRule("mileage", "error", "_mileage IS NULL"),
    ValidationRule("condition", "drop", "condition IS NULL OR condition = ''"),
    ValidationRule("wheel_size", "error", "_wheel_size IS NULL"),
    ValidationRule("year", "error", "_year IS NULL"),
)
FAILURE_COLUMNS = ("field", "outcome", "raw_value")
SIGHTING_ORDER = ("scraped_at", "record_id")


def dollar_price(text: Column) -> Column:
    """Parse a price like '$9,400' to a double. Return null for other currencies and invalid values."""
    return F.when(
        text.startswith("$"),
        parse_number(F.replace(F.substr(text, F.lit(2)), F.lit(","))),
    )


def engine_litres(text: Column) -> Column:
    """Parse an engine size like '1.6 L' to a double, assuming the last two characters are the unit."""
    return parse_number(F.left(text, F.length(text) - 2))


def kilometres(text: Column) -> Column:
    """Parse '95,000 miles' or '80,000 km' to whole kilometres. Any unit other than 'miles' is treated as km."""
    amount = capture(text, rf"\A{SPACE}*+([0-9,+-]++){SPACE}++{NOT_SPACE}++{SPACE}*+\z")
    number = F.replace(amount, F.lit(",")).try_cast("bigint")
    in_miles = text.contains("miles") & text.rlike(rf"{SPACE}miles{SPACE}*+\z")
    return F.when(in_miles, (number * KM_PER_MILE).try_cast("bigint")).otherwise(number)


def wheel_inches(text: Column) -> Column:
    """Parse a wheel size like 'R16' to an integer, assuming the first character is a prefix."""
    return parse_integer(F.substr(text, F.lit(2)), "int")


def comfort_count(text: Column) -> Column:
    """Count the items in a comma-separated list, including empty ones. Return 0 if the list is missing."""
    return F.when(is_missing(text), 0).otherwise(
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","))) + 1
    )


@cache
def _parsed_fields() -> dict[str, Column]:
    """Return the numeric columns used by the validation rules, keyed by underscore-prefixed field name."""
    return {
        "_price": dollar_price(F.col("price")),
        "_engine_size": engine_litres(F.col("engine_size")),
        "_mileage": kilometres(F.col("mileage")),
        "_wheel_size": wheel_inches(F.col("wheel_size")),
        "_year": parse_integer(F.col("year"), "int"),
    }


@cache
def _typed_fields() -> dict[str, Column]:
    return {
        **{name.removeprefix("_"): F.col(name) for name in _parsed_fields()},
        **{name: F.col(name).eqNullSafe(text) for name, text in TRUE_TEXT.items()},
        "comfort": comfort_count(F.col("comfort")),
    }


def failure_struct(field: str, outcome: Column | str) -> Column:
    """Build a ``FAILURE_COLUMNS`` struct from the field name, the validation outcome and the field's raw value."""
    values = (F.lit(field), F.lit(outcome), F.col(field).cast("string"))
    return F.struct(
        *(value.alias(name) for value, name in zip(values, FAILURE_COLUMNS))
    )


@cache
def _first_failure() -> Column:
    return F.coalesce(
        *(
            F.when(F.expr(rule.fails), failure_struct(rule.field, rule.outcome))
            for rule in VALIDATION_RULES
        )
    )


def validate_records(raw: DataFrame) -> DataFrame:
    """Parse every record and add the ``field``, ``outcome`` and ``raw_value`` of its first failed rule, if any."""
    validated = raw.withColumns(_parsed_fields()).withColumns(
        {**_typed_fields(), "_failure": _first_failure()}
    )
    return validated.select(*raw.columns, "_failure.*")


def split_valid_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the materialized output of ``validate_records`` into valid and rejected rows."""
    is_valid = F.col("field").isNull()
    return validated.filter(is_valid).drop(*FAILURE_COLUMNS), validated.filter(
        ~is_valid
    )


def select_valid_listings(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``listing_id`` and ``columns`` from records that pass validation and have a listing ID in their URL."""
    validated = validate_records(raw).withColumn("listing_id", listing_id_of("url"))
    return select_where(
        validated,
        F.expr("field IS NULL AND listing_id IS NOT NULL"),
        "listing_id",
        *columns,
    )


def extract_sightings(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Return listing_id, scraped_at, record_id and ``columns`` for each valid scrape of a listing.

    A record that was delivered twice appears twice, so callers that count sightings must deduplicate.
    """
    return select_valid_listings(raw, *SIGHTING_ORDER, *columns)
