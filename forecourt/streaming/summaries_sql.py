"""DuckDB reference queries that the tests use to verify the final output of the streaming summaries."""

from forecourt.operators.records_sql import (
    VALIDATED_RECORDS,
    LATEST_SIGHTINGS,
    SIGHTINGS,
)

HOURLY_OUTCOMES = f"""
    SELECT to_timestamp(floor(epoch_us(scraped_at) / 3600e6) * 3600) AS hour_start, count(*) AS records,
        count(*) FILTER (failure IS NULL) AS kept, count(*) FILTER (failure[2] = 'drop') AS dropped,
        count(*) FILTER (failure[2] = 'error') AS errors
    FROM ({VALIDATED_RECORDS}) GROUP BY hour_start
"""

LISTING_SPELLS = f"""
    WITH gaps AS (
        SELECT *, epoch_us(scraped_at) - epoch_us(lag(scraped_at) OVER in_order) > 168 * 3600e6 AS resumes
        FROM ({SIGHTINGS}) WINDOW in_order AS (PARTITION BY listing_id ORDER BY scraped_at, record_id)
    ), numbered AS (
        SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS spell FROM gaps
    )
    SELECT listing_id, min(scraped_at) AS started_at, max(scraped_at) AS last_seen_at, count(*) AS sightings,
        min(price) AS min_price, max(price) AS max_price
    FROM numbered GROUP BY listing_id, spell
"""

MAKE_YEAR_PRICES = f"""
    SELECT trimmed_make AS make, year, count(*) AS listings, avg(price) AS avg_price
    FROM ({LATEST_SIGHTINGS}) GROUP BY trimmed_make, year
"""
