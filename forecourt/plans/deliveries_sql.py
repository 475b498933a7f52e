"""DuckDB reference SQL for cleaning and validating delivered table files, used in tests."""

from forecourt.functions.values_sql import (
    cell,
    to_decimal,
    extract_number_text,
    parse_whole_number,
)
from forecourt.schema import CHECKS, LISTING, TABLE_BY_COLUMN


def clean_values_sql(raw_query: str) -> str:
    """Build SQL that cleans the 19 text fields of ``raw_query``. Prices and sizes remain numeric strings."""
    boolean_exprs = (
        f"CASE WHEN lower({name}) IN ('true', '1', 'yes') THEN true "
        f"WHEN lower({name}) IN ('false', '0', 'no') THEN false END AS {name}"
        for name in ("sunroof", "cleared_customs")
    )
    return f"""
        SELECT * REPLACE (
            CASE WHEN ({extract_number_text("price")})::DOUBLE >= 0 THEN price END AS price,
            CASE WHEN ({extract_number_text("engine_size")})::DOUBLE > 0 THEN engine_size END AS engine_size,
            CASE WHEN ({extract_number_text("wheel_size")})::DOUBLE > 0 THEN wheel_size END AS wheel_size,
            CASE WHEN {parse_whole_number("year")} BETWEEN 1950 AND 2026 THEN {parse_whole_number("year")} END AS year,
            CASE WHEN {parse_whole_number("mileage")} >= 0 THEN {parse_whole_number("mileage")} END AS mileage,
            {", ".join(boolean_exprs)}
        )
        FROM (SELECT * REPLACE ({", ".join(f"{cell(name)} AS {name}" for name in TABLE_BY_COLUMN)}) FROM ({raw_query}))
    """


def conform_types_sql(cleaned_query: str) -> str:
    """Build SQL that casts ``cleaned_query`` to the storage types and flags rows that don't fit as ``invalid``."""
    casts = {
        name: to_decimal(f"{name}::VARCHAR", LISTING.columns[name]) for name in CHECKS
    }
    has_overflow = " OR ".join(
        f"({name} IS NOT NULL AND {expr} IS NULL)" for name, expr in casts.items()
    )
    return f"""
        SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in casts.items())}),
            coalesce({has_overflow} OR {casts["engine_size"]} = 0 OR {casts["wheel_size"]} = 0, false) AS invalid
        FROM ({cleaned_query})
    """


LINE_KEYS = f"""
    SELECT * REPLACE ({parse_whole_number("listing_id")} AS listing_id, {parse_whole_number("feature_id")} AS feature_id)
    FROM (
        SELECT line_id, delivered_on, file_name,
            {cell("listing_id")} AS listing_id, {cell("feature_id")} AS feature_id, {cell("url")} AS url
        FROM staged_rows
    )
"""

FIRST_LINES = f"""
    SELECT k.delivered_on, k.file_name, line_id, k.listing_id,
        {", ".join(f"if(k.file_name = '{table}', s.{name}, NULL) AS {name}" for name, table in TABLE_BY_COLUMN.items())}
    FROM ({LINE_KEYS}) k JOIN staged_rows s USING (line_id)
    WHERE k.listing_id IS NOT NULL AND k.file_name IN ('core', 'pricing', 'vehicle', 'specs', 'appearance', 'status')
    QUALIFY row_number() OVER (PARTITION BY k.delivered_on, k.file_name, k.listing_id ORDER BY line_id) = 1
"""

CLEANED_LINES = f"SELECT * FROM ({clean_values_sql(FIRST_LINES)}) WHERE file_name <> 'core' OR url IS NOT NULL"

CLEAN_TABLE_CSVS = f"""
    SELECT * REPLACE (price::DOUBLE AS price, engine_size::DOUBLE AS engine_size, wheel_size::DOUBLE AS wheel_size)
    FROM ({CLEANED_LINES})
"""

KEY_VIOLATIONS = f"""
    WITH lines AS (
        SELECT *, if(file_name = 'listing_feature', feature_id, 0) AS second_key,
            listing_id IS NOT NULL AND second_key IS NOT NULL AS complete
        FROM ({LINE_KEYS})
    ), judged AS (
        SELECT *, [
            if(NOT complete, 'key_not_null', NULL),
            if(complete AND count(*) OVER same_key > 1, 'primary_key', NULL),
            if(file_name = 'core' AND url IS NULL, 'url_not_null', NULL),
            if(file_name = 'core' AND (
                EXISTS (SELECT 1 FROM listing_core c WHERE c.url = l.url AND c.listing_id <> l.listing_id)
                OR EXISTS (
                    SELECT 1 FROM lines o
                    WHERE o.file_name = 'core' AND o.delivered_on = l.delivered_on
                        AND o.url = l.url AND o.listing_id <> l.listing_id
                )
            ), 'url_unique', NULL)
        ] AS rules
        FROM lines l
        WINDOW same_key AS (PARTITION BY delivered_on, file_name, listing_id, second_key)
    )
    SELECT * FROM (SELECT line_id, unnest(rules) AS rule, delivered_on, file_name, listing_id FROM judged)
    WHERE rule IS NOT NULL
"""


def _column_violations(column: str, violation_condition: str) -> str:
    dtype = LISTING.columns[column]
    parse_expr = (
        f"({parse_whole_number('text')})::VARCHAR"
        if dtype == "int"
        else extract_number_text("text")
    )
    return f"""
        SELECT line_id, '{column}' AS column_name, delivered_on, if(value IS NULL, 'overflow', 'check') AS rule,
            {column} AS raw_value
        FROM (
            SELECT *, {cell(column)} AS text, {parse_expr} AS parsed, {to_decimal("parsed", dtype)} AS value
            FROM staged_rows WHERE file_name = '{TABLE_BY_COLUMN[column]}'
        )
        WHERE parsed IS NOT NULL AND (value IS NULL OR {violation_condition})
    """


CHECK_VIOLATIONS = " UNION ALL ".join(
    [
        _column_violations("price", "value < 0"),
        _column_violations("year", "value NOT BETWEEN 1950 AND 2026"),
        _column_violations("mileage", "value < 0"),
        _column_violations("engine_size", "value <= 0"),
        _column_violations("wheel_size", "value <= 0"),
    ]
)

ORPHAN_ROWS = f"""
    WITH lines AS ({LINE_KEYS}), parents AS (SELECT * FROM ({CLEANED_LINES}) WHERE file_name = 'core')
    SELECT line_id, 'core' AS parent, delivered_on, file_name, listing_id AS missing_id
    FROM lines l
    WHERE file_name IN ('pricing', 'vehicle', 'specs', 'appearance', 'status', 'listing_feature')
        AND listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM listing_core)
        AND NOT EXISTS (SELECT 1 FROM parents p WHERE p.listing_id = l.listing_id AND p.delivered_on <= l.delivered_on)
    UNION ALL
    SELECT line_id, 'feature', delivered_on, file_name, feature_id
    FROM lines
    WHERE file_name = 'listing_feature'
        AND feature_id IS NOT NULL AND feature_id NOT IN (SELECT feature_id FROM comfort_feature)
"""

IGNORED_CHANGES = (
    f"WITH delivered AS MATERIALIZED ({conform_types_sql(CLEANED_LINES)})"
    + " UNION ALL ".join(f"""
    SELECT delivered_on, '{name}' AS column_name, count(*) AS known_rows,
        count(*) FILTER (d.{name} <> s.{name}) AS changed,
        count(d.{name}) FILTER (s.{name} IS NULL) AS added, count(s.{name}) FILTER (d.{name} IS NULL) AS removed
    FROM delivered d JOIN listing_{table} s USING (listing_id)
    WHERE file_name = '{table}' AND NOT invalid GROUP BY delivered_on
    """ for name, table in TABLE_BY_COLUMN.items())
)
