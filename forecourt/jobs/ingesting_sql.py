"""DuckDB reference SQL for testing wide CSV ingestion."""

from forecourt.jobs.loading_sql import STORED_KEYS, build_final_store_query
from forecourt.jobs.splitting_sql import WIDE_LISTINGS
from forecourt.plans.deliveries_sql import clean_values_sql, conform_types_sql
from forecourt.schema import LISTING_TABLES

WIDE_LISTING_CELLS = f"SELECT listing_id, COLUMNS(* EXCLUDE (listing_id))::VARCHAR FROM ({WIDE_LISTINGS})"

INGESTED_WIDE_LISTINGS = f"""
    WITH offered AS (
        SELECT *, unnest({[table.name for table in LISTING_TABLES]}) AS file_name
        FROM ({conform_types_sql(clean_values_sql(WIDE_LISTING_CELLS))}) w
        WHERE NOT invalid
            AND NOT EXISTS (SELECT 1 FROM listing_core c WHERE c.url = w.url AND c.listing_id <> w.listing_id)
    ), inserted AS MATERIALIZED (SELECT * FROM offered ANTI JOIN ({STORED_KEYS}) USING (file_name, listing_id))
    SELECT * FROM ({build_final_store_query()}) SEMI JOIN inserted USING (listing_id)
"""
