"""DuckDB SQL reference implementation of the crawl health query, used by the tests."""

from forecourt.functions.values_sql import utc_day

CRAWL_HEALTH = f"""
    SELECT {utc_day("fetched_at")} AS fetch_day, page_kind, count(DISTINCT fetch_id) AS fetches,
        count(DISTINCT fetch_id) FILTER (http_status = 200) AS served,
        count(DISTINCT fetch_id) FILTER (http_status IN (404, 410)) AS gone,
        fetches - served - gone AS failed, failed / fetches AS failure_rate
    FROM crawl_pages GROUP BY fetch_day, page_kind
"""
