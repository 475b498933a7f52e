"""DuckDB reference SQL for testing the pricing upsert and the fact table refresh."""

from forecourt.functions.values_sql import to_decimal
from forecourt.operators.records_sql import LATEST_SIGHTINGS

MERGED_PRICING = f"""
    WITH latest AS (
        SELECT listing_id, if(price >= 0, {to_decimal("price::VARCHAR", "DECIMAL(14,2)")}, NULL) AS price,
            if(year BETWEEN 1950 AND 2026, year, NULL) AS year,
            if(mileage >= 0, TRY_CAST(mileage AS INTEGER), NULL) AS mileage
        FROM ({LATEST_SIGHTINGS}) SEMI JOIN listing_core USING (listing_id)
    )
    SELECT l.*,
        CASE
            WHEN p.listing_id IS NULL THEN 'inserted'
            WHEN (l.price, l.year, l.mileage) IS DISTINCT FROM (p.price, p.year, p.mileage) THEN 'updated'
            ELSE 'unchanged'
        END AS action
    FROM latest l LEFT JOIN listing_pricing p ON p.listing_id = l.listing_id
    UNION ALL
    SELECT *, 'unchanged' FROM listing_pricing ANTI JOIN latest USING (listing_id)
"""

REFRESHED_YEARS = f"""
    WITH versions AS (
        SELECT *, 1 AS earlier, 0 AS later FROM listing_pricing
        UNION ALL SELECT * EXCLUDE (action), 0, 1 FROM ({MERGED_PRICING})
    ), compared AS (
        SELECT listing_id, price, year, mileage, sum(earlier) AS earlier, sum(later) AS later FROM versions GROUP BY ALL
    )
    SELECT year, sum(earlier)::BIGINT AS rows_before, sum(later)::BIGINT AS rows_after,
        coalesce(sum(price) FILTER (later = 1), 0)::DECIMAL(38,2) AS price_sum, bool_or(earlier <> later) AS changed
    FROM compared WHERE year IS NOT NULL GROUP BY year
"""
