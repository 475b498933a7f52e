"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from forecourt.schema import ARCHIVE_TABLES, BASE_TABLES, TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}
MONDAY = datetime(2025, 10, 6, tzinfo=UTC)


def timestamp_at(**offset):
    """Return ``MONDAY`` (midnight UTC) plus the given ``timedelta`` offset."""
    return MONDAY + timedelta(**offset)


def listing_url(listing_id, language="en"):
    return f"https://cars.example/{language}/item/{listing_id}"


def make_advert(record_id, listing_id=1, scraped_at=MONDAY, **overrides):
    """Build a raw advert record that passes cleaning unless ``overrides`` make it invalid."""
    return {
        "record_id": record_id,
        "scraped_at": scraped_at,
        "url": listing_url(listing_id),
        "make": "Kia",
        "model": "Rio",
        "price": "$9,400",
        "year": "2017",
        "engine_size": "1.6 L",
        "mileage": "80,000 km",
        "condition": "Car is not damaged",
        "wheel_size": "R16",
    } | overrides


def arrow_table(table_name, rows):
    """Build an Arrow table with the schema of ``table_name`` from dicts or from tuples in column order."""
    columns = TABLES[table_name].columns
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def write_tables(data_dir, **rows):
    for table in (*BASE_TABLES, *ARCHIVE_TABLES):
        pq.write_table(
            arrow_table(table.name, rows.get(table.name, [])),
            Path(data_dir) / f"{table.dataset}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{TABLES[table_name].dataset}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in (*BASE_TABLES, *ARCHIVE_TABLES):
            connection.read_parquet(f"{data_dir}/{table.dataset}.parquet").create_view(
                table.dataset
            )
        return pa.table(connection.sql(query))


def to_tuples(result):
    """Convert a DataFrame or Arrow table to tuples, preserving row order. Lists are returned unchanged."""
    if isinstance(result, list):
        return result
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row):
    return [
        (isinstance(value, float), value is None, 0 if value is None else value)
        for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(actual, expected, ordered=False):
    """Assert that the rows are equal, allowing a small tolerance for floats."""
    actual, expected = to_tuples(actual), to_tuples(expected)
    if not ordered:
        actual, expected = sorted(actual, key=_row_sort_key), sorted(
            expected, key=_row_sort_key
        )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if len(left) != len(right) or not all(map(_values_match, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first: {mismatches[0][0]} != {mismatches[0][1]}"
    assert len(actual) == len(expected)


def explain_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner, method, should_stop):
    """Temporarily patch a method to raise ``SimulatedCrash`` when ``should_stop`` returns true for its arguments."""
    original = getattr(owner, method)

    def patched_method(*args):
        if should_stop(*args):
            raise SimulatedCrash("stopped on purpose")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, patched_method)
        yield
