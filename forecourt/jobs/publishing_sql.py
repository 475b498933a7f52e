"""DuckDB reference SQL for testing the published reports."""

from forecourt.jobs.exporting_sql import COPIED_TABLES
from forecourt.plans import reports_sql

REPORTS = {
    "listing_overview": reports_sql.LISTING_OVERVIEW,
    "top_makes": reports_sql.TOP_MAKES,
    "price_buckets": reports_sql.PRICE_BUCKETS,
    "segment_search": reports_sql.SEGMENT_SEARCH,
    "mileage_metrics": reports_sql.MILEAGE_METRICS,
    "top_per_make": reports_sql.TOP_PER_MAKE,
    "price_trend": reports_sql.PRICE_TREND,
    "premium_makes": reports_sql.PREMIUM_MAKES,
    "make_prices_for_years": reports_sql.MAKE_PRICES_FOR_YEARS,
    "segment_summary": reports_sql.SEGMENT_SUMMARY,
}

REPORT_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in REPORTS.items()
)

PUBLISHED_REPORTS = f"""
    SELECT *, TIMESTAMPTZ '2026-01-15 12:00:00+00' AS refreshed_at,
        TIMESTAMPTZ '2026-01-15 00:00:00+00' AS refreshed_day, 2026 AS current_year, 1 AS current_month
    FROM ({REPORT_SIZES})
"""

REPORT_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS report, row_number() OVER () AS position, * FROM ({query})"
    for name, query in REPORTS.items()
)

DATABASE_REPORT_ROWS = f"""
    WITH {COPIED_TABLES}
    SELECT report, position, make, model, year, listings,
        coalesce(price, avg_price, make_avg_price, avg_price_per_km_excluding_zero_mileage)::DOUBLE AS amount
    FROM ({REPORT_ROWS})
"""
