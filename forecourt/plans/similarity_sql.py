"""DuckDB SQL reference implementation of repost clustering, used in tests."""

from forecourt.plans.reports_sql import LISTINGS_FULL

REPOST_CLUSTERS = f"""
    WITH RECURSIVE cars AS (
        SELECT listing_id, price, mileage, dense_rank() OVER (
            ORDER BY make, model, year, color, body_type, interior_material, engine_type, engine_size, transmission,
                drive_type
        ) AS car
        FROM ({LISTINGS_FULL})
        WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND price > 0 AND mileage > 0
    ), links AS MATERIALIZED (
        SELECT a.listing_id, b.listing_id AS other_id
        FROM cars a JOIN cars b ON a.car = b.car
        WHERE abs(a.mileage - b.mileage) <= 1000 AND 100 * least(a.price, b.price) >= 95 * greatest(a.price, b.price)
    ), reached(listing_id, root_id) AS (
        SELECT listing_id, listing_id FROM cars
        UNION
        SELECT other_id, root_id FROM reached JOIN links USING (listing_id) WHERE root_id < other_id
    )
    SELECT listing_id, min(root_id) AS cluster_id, count(*) OVER (PARTITION BY min(root_id)) AS cluster_size
    FROM reached GROUP BY listing_id
"""
