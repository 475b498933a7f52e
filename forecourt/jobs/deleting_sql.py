"""DuckDB reference SQL for testing the delete jobs."""

from forecourt.functions.values_sql import listing_id
from forecourt.plans.reports_sql import PARTITIONED_FACT
from forecourt.schema import FACT, STORE_TABLES

_DELETE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table.dataset}' AS table_name, count(*) AS rows_before, count(r.listing_id) AS rows_deleted,
        rows_before - rows_deleted AS rows_after,
        coalesce(sum(t.listing_id) FILTER (r.listing_id IS NULL), 0)::DECIMAL(38,0) AS id_sum
    FROM {table.dataset} t LEFT JOIN removed r ON r.listing_id = t.listing_id AND {table is not FACT}
    """ for table in STORE_TABLES if "listing_id" in table.columns)

DELETED_LISTINGS = f"""
    WITH removed AS (
        SELECT {listing_id("url")} AS listing_id FROM crawl_pages
        WHERE page_kind = 'detail' AND http_status IN (200, 404, 410)
        GROUP BY listing_id HAVING last(http_status ORDER BY fetched_at, fetch_id) <> 200
    ), listing_fact_part AS ({PARTITIONED_FACT})
    {_DELETE_COUNTS}
"""

DELETED_FEATURES = """
    WITH used AS (
        SELECT feature_id, feature_name, count(listing_id) AS listings
        FROM comfort_feature LEFT JOIN listing_feature USING (feature_id) GROUP BY ALL
    )
    SELECT 'all' AS request, *, max(listings) OVER () = 0 AS deleted FROM used
    UNION ALL
    SELECT 'unused', *, listings = 0 FROM used
"""
