"""DuckDB SQL reference implementation of the populated store's summary, used by the tests."""

from forecourt.plans.reports_sql import (
    AVG_PRICE_MAKE_YEAR,
    LISTINGS_FULL,
    PARTITIONED_FACT,
)
from forecourt.schema import BASE_TABLES


def _build_describe_query(
    name: str, kind: str, relation: str, has_listings: bool = True
) -> str:
    listing_count = "count(DISTINCT listing_id)" if has_listings else "NULL::BIGINT"
    return f"""
        SELECT '{name}' AS object_name, '{kind}' AS object_kind, count(*) AS row_count, {listing_count} AS listings
        FROM {relation}
    """


STORE_OBJECTS = " UNION ALL ".join(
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
            "vw_avg_price_make_year",
            "view",
            f"({AVG_PRICE_MAKE_YEAR})",
            has_listings=False,
        ),
    ]
)
