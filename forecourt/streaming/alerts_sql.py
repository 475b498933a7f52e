"""DuckDB reference queries that the tests use to verify the final output of the streaming alerts."""

from forecourt.functions.values_sql import strip
from forecourt.operators.records_sql import SIGHTINGS
from forecourt.plans.pricing_sql import MODEL_PRICE_GUIDE

NEW_LISTINGS = f"""
    SELECT listing_id, record_id, scraped_at, make, model, year, price
    FROM ({SIGHTINGS}) ANTI JOIN listing_core USING (listing_id)
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY record_id) = 1
"""

BARGAINS = f"""
    SELECT listing_id, record_id, g.make, g.model, g.year, price, lower_price
    FROM ({SIGHTINGS}) s JOIN ({MODEL_PRICE_GUIDE}) g
        ON g.make = {strip("s.make")} AND g.model = {strip("s.model")} AND g.year = s.year
    WHERE price > 0 AND price < lower_price
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY record_id) = 1
"""

PRICE_DROPS = f"""
    WITH accepted AS (
        SELECT * FROM ({SIGHTINGS})
        WINDOW earlier AS (PARTITION BY listing_id ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY coalesce(scraped_at > max(scraped_at) OVER earlier, true)
    )
    SELECT record_id, listing_id, scraped_at,
        lag(price) OVER (PARTITION BY listing_id ORDER BY record_id) AS old_price, price AS new_price
    FROM accepted QUALIFY new_price < old_price
"""
