"""DuckDB reference SQL for testing the database objects created by an export."""

from forecourt.plans.reports_sql import (
    AVG_PRICE_MAKE_YEAR,
    LISTINGS_FULL,
    PARTITIONED_FACT,
)
from forecourt.schema import BASE_TABLES

_COPIED_LISTING_FILTER = "listing_id IN (SELECT listing_id FROM listing_core)"

# CTEs that select the exported rows, named to shadow their source tables.
COPIED_TABLES = f"""
    listing_core AS (SELECT min(listing_id) AS listing_id, url FROM main.listing_core WHERE url NOT NULL GROUP BY url),
    comfort_feature AS (
        SELECT min(feature_id) AS feature_id, feature_name FROM main.comfort_feature
        WHERE feature_name NOT NULL GROUP BY feature_name
    ), listing_pricing AS (
        SELECT DISTINCT * FROM main.listing_pricing
        WHERE {_COPIED_LISTING_FILTER} AND (price >= 0 AND mileage >= 0 AND year BETWEEN 1950 AND 2026) IS NOT FALSE
    ), listing_specs AS (
        SELECT DISTINCT * FROM main.listing_specs
        WHERE {_COPIED_LISTING_FILTER} AND (engine_size > 0 AND wheel_size > 0) IS NOT FALSE
    ),
    listing_vehicle AS (SELECT DISTINCT * FROM main.listing_vehicle WHERE {_COPIED_LISTING_FILTER}),
    listing_appearance AS (SELECT DISTINCT * FROM main.listing_appearance WHERE {_COPIED_LISTING_FILTER}),
    listing_status AS (SELECT DISTINCT * FROM main.listing_status WHERE {_COPIED_LISTING_FILTER}),
    listing_feature AS (
        SELECT DISTINCT * FROM main.listing_feature
        WHERE {_COPIED_LISTING_FILTER} AND feature_id IN (SELECT feature_id FROM comfort_feature)
    )
"""


def _build_describe_query(
    name: str, kind: str, relation: str, has_ids: bool = True
) -> str:
    id_sum = "coalesce(sum(listing_id), 0)" if has_ids else "NULL"
    return f"""
        SELECT '{name}' AS object_name, '{kind}' AS object_kind, count(*) AS row_count,
            {id_sum}::DECIMAL(38,0) AS id_sum, NULL::VARCHAR AS index_columns
        FROM {relation}
    """


DATABASE_OBJECTS = f"WITH {COPIED_TABLES}" + " UNION ALL ".join(
    [
        *(
            _build_describe_query(
                table.name, "table", table.dataset, "listing_id" in table.columns
            )
            for table in BASE_TABLES
        ),
        _build_describe_query("listing_fact_part", "table", f"({PARTITIONED_FACT})"),
        _build_describe_query("vw_listings_full", "view", f"({LISTINGS_FULL})"),
        _build_describe_query(
            "vw_avg_price_make_year", "view", f"({AVG_PRICE_MAKE_YEAR})", has_ids=False
        ),
        "SELECT 'idx_pricing_year', 'index', NULL, NULL, 'year'",
        "SELECT 'idx_pricing_price', 'index', NULL, NULL, 'price'",
        "SELECT 'idx_vehicle_make_model', 'index', NULL, NULL, 'make,model'",
        "SELECT 'idx_specs_engine_type', 'index', NULL, NULL, 'engine_type'",
        "SELECT 'idx_listing_feature_feature_id', 'index', NULL, NULL, 'feature_id'",
    ]
)
