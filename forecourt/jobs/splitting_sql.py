"""DuckDB SQL reference implementation of the wide CSV split, used by the tests."""

from forecourt.functions.values_sql import cell, listing_id, extract_number_text_lenient
from forecourt.schema import TABLE_BY_COLUMN


def _parse_boolean(name: str) -> str:
    return f"""CASE WHEN lower({name}) IN ('true', '1', 'yes', 'y', 'այո') THEN true
        WHEN lower({name}) IN ('false', '0', 'no', 'n', 'ոչ') THEN false END"""


WIDE_LISTINGS = f"""
    SELECT * REPLACE (
        {", ".join(f"{extract_number_text_lenient(name)} AS {name}" for name in ("price", "engine_size", "wheel_size"))},
        TRY_CAST(round_even({extract_number_text_lenient("year")}::DOUBLE, 0) AS BIGINT) AS year,
        TRY_CAST(round_even({extract_number_text_lenient("mileage")}::DOUBLE, 0) AS BIGINT) AS mileage,
        {_parse_boolean("sunroof")} AS sunroof, {_parse_boolean("cleared_customs")} AS cleared_customs
    )
    FROM (
        SELECT {listing_id("url")} AS listing_id, {", ".join(f"nullif({cell(name)}, '') AS {name}" for name in TABLE_BY_COLUMN)}
        FROM wide_rows WHERE listing_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY line_id) = 1
    )
"""

SPLIT_LISTINGS = f"""
    SELECT * REPLACE (price::DOUBLE AS price, engine_size::DOUBLE AS engine_size, wheel_size::DOUBLE AS wheel_size)
    FROM ({WIDE_LISTINGS})
"""
