"""DuckDB reference SQL for the data quality profiles, used in tests."""

from forecourt.functions.values_sql import (
    cell,
    listing_id,
    extract_number_text_lenient,
    strip,
    utc_day,
)
from forecourt.schema import FIELDS

_CELLS = f"unnest({list(FIELDS)}) AS field, unnest([{', '.join(FIELDS)}]) AS text"

FIELD_FILL_BY_DAY = f"""
    WITH daily AS (
        SELECT scrape_day, field, count(*) AS records, count(nullif(text, '')) AS filled
        FROM (SELECT {utc_day("scraped_at")} AS scrape_day, {_CELLS} FROM (SELECT DISTINCT * FROM raw_adverts))
        GROUP BY ALL
    )
    SELECT d.scrape_day, d.field, d.records, d.filled, d.filled / d.records AS fill_rate,
        sum(p.filled) / sum(p.records) AS prior_rate,
        coalesce(2 * d.filled * sum(p.records) < d.records * sum(p.filled), false) AS alert
    FROM daily d LEFT JOIN daily p ON p.field = d.field AND d.scrape_day - p.scrape_day BETWEEN 1 AND 7
    GROUP BY d.scrape_day, d.field, d.records, d.filled
"""

WIDE_COLUMN_PROFILE = f"""
    WITH cells AS (SELECT field, nullif({cell("text")}, '') AS value FROM (SELECT {_CELLS} FROM wide_rows)),
    counts AS (SELECT field, value, count(*) AS cells FROM cells WHERE value IS NOT NULL GROUP BY ALL)
    SELECT field AS column_name, (SELECT count(*) FROM wide_rows) AS row_count,
        ((SELECT count(*) FROM wide_rows) - coalesce(sum(cells), 0))::BIGINT AS missing_cells,
        count(value) AS distinct_values, first(value ORDER BY cells DESC, value) AS top_value,
        max(cells) AS top_count, max(length(value))::INTEGER AS max_length
    FROM (SELECT unnest({list(FIELDS)}) AS field) LEFT JOIN counts USING (field)
    GROUP BY field
"""

CURRENCY_MIX = rf"""
    WITH prices AS (
        SELECT {listing_id("url")} AS listing_id, regexp_extract(price, '\p{{Sc}}') AS currency,
            {strip("price")} AS text, {extract_number_text_lenient("text")}::DOUBLE AS amount, scraped_at, record_id
        FROM raw_adverts
    ), latest AS (
        SELECT listing_id, currency, last(amount ORDER BY scraped_at, record_id) AS amount
        FROM prices WHERE listing_id IS NOT NULL AND currency <> '' AND amount > 0 GROUP BY ALL
    )
    SELECT l.currency, count(*) AS listings, count(*) - count(d.amount) AS never_in_dollars,
        geomean(l.amount / d.amount) AS units_per_dollar
    FROM latest l LEFT JOIN latest d ON d.listing_id = l.listing_id AND d.currency = '$'
    GROUP BY l.currency
"""
