"""DuckDB reference SQL for testing the curated listings."""

from forecourt.plans.names_sql import MAKE_SPELLING_MAP
from forecourt.plans.pricing_sql import PRICE_OUTLIERS
from forecourt.plans.reports_sql import LISTINGS_FULL
from forecourt.plans.similarity_sql import REPOST_CLUSTERS


def _use_unified_makes(query: str) -> str:
    return query.replace("listing_vehicle", "unified")


CURATED_LISTINGS = f"""
    WITH unified AS MATERIALIZED (
        SELECT listing_id, coalesce(canonical_make, make) AS make, model
        FROM listing_vehicle LEFT JOIN ({MAKE_SPELLING_MAP}) USING (make)
    ), outliers AS MATERIALIZED (
        SELECT listing_id, side FROM ({_use_unified_makes(PRICE_OUTLIERS)})
    ), believable AS MATERIALIZED (
        SELECT * FROM listing_pricing ANTI JOIN outliers USING (listing_id)
    )
    SELECT listing_id, make, model, year, price, mileage,
        CASE WHEN price IS NULL OR price <= 0 THEN 'unpriced' WHEN side NOT NULL THEN 'outlier'
            WHEN cluster_id < listing_id THEN 'repost' ELSE 'kept' END AS outcome,
        CASE outcome WHEN 'kept' THEN listing_id WHEN 'repost' THEN cluster_id END AS kept_id
    FROM ({_use_unified_makes(LISTINGS_FULL)})
    LEFT JOIN outliers USING (listing_id)
    LEFT JOIN ({_use_unified_makes(REPOST_CLUSTERS).replace("listing_pricing", "believable")}) USING (listing_id)
"""
