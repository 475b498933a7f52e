"""DuckDB reference SQL for the listing history analyses, used in tests."""

from forecourt.operators.records_sql import SIGHTINGS

_SIGHTING_WINDOW = (
    "WINDOW in_order AS (PARTITION BY listing_id ORDER BY scraped_at, record_id)"
)

PRICE_HISTORY = f"""
    WITH marked AS (
        SELECT *, price IS DISTINCT FROM lag(price) OVER in_order AS changed FROM ({SIGHTINGS}) {_SIGHTING_WINDOW}
    ), numbered AS (SELECT *, (sum(changed::INTEGER) OVER in_order)::INTEGER AS version FROM marked {_SIGHTING_WINDOW})
    SELECT listing_id, version, min(price) AS price, min(scraped_at) AS valid_from,
        lead(min(scraped_at)) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to, count(*) AS sightings
    FROM numbered GROUP BY listing_id, version
"""

MILEAGE_ROLLBACKS = f"""
    SELECT record_id, listing_id, scraped_at, mileage,
        lag(record_id) OVER in_order AS previous_record_id, lag(mileage) OVER in_order AS previous_mileage
    FROM ({SIGHTINGS}) WHERE mileage > 0 {_SIGHTING_WINDOW}
    QUALIFY previous_mileage - mileage >= 1000
"""

WEEKLY_LISTING_TURNOVER = f"""
    WITH seen AS (SELECT DISTINCT listing_id, week_start FROM ({SIGHTINGS})),
    linked AS (
        SELECT *, lag(week_start) OVER weeks AS earlier, lead(week_start) OVER weeks AS later
        FROM seen WINDOW weeks AS (PARTITION BY listing_id ORDER BY week_start)
    )
    SELECT week_start, count(*) AS seen, count(*) FILTER (earlier IS NULL) AS first_seen,
        count(*) FILTER (earlier = week_start - 7) AS carried_over,
        count(*) FILTER (earlier < week_start - 7) AS returned,
        (
            SELECT count(*) FROM linked p
            WHERE p.week_start = l.week_start - 7 AND p.later IS DISTINCT FROM l.week_start
        ) AS gone
    FROM linked l GROUP BY week_start
"""

TIME_ON_MARKET = f"""
    WITH listings AS (
        SELECT first(trimmed_make ORDER BY scraped_at, record_id) AS make,
            (max(scrape_day) - min(scrape_day))::INTEGER AS days_listed,
            max(max(scrape_day)) OVER () - max(scrape_day) > 14 AS has_ended
        FROM ({SIGHTINGS}) GROUP BY listing_id
    ), steps AS (
        SELECT make, days_listed,
            (sum(count(*)) OVER (PARTITION BY make ORDER BY days_listed DESC))::BIGINT AS at_risk,
            count(*) FILTER (has_ended) AS ended
        FROM listings GROUP BY make, days_listed
    )
    SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY make ORDER BY days_listed) AS survival FROM steps
"""

DAILY_ACTIVE_INVENTORY = f"""
    WITH seen AS ({SIGHTINGS}),
    spans AS (SELECT listing_id, min(scrape_day) AS first_day, max(scrape_day) AS last_day FROM seen GROUP BY ALL),
    days AS (
        SELECT listing_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS active_day FROM spans
    ), states AS (
        SELECT active_day, trimmed_make AS make, price
        FROM days d JOIN seen s ON s.listing_id = d.listing_id AND s.scrape_day <= d.active_day
        QUALIFY row_number() OVER (PARTITION BY d.listing_id, active_day ORDER BY scraped_at DESC, record_id DESC) = 1
    )
    SELECT active_day, make, count(*) AS listings, avg(price) AS avg_price FROM states GROUP BY ALL
"""

MATCHED_PRICE_INDEX = f"""
    WITH weekly AS (
        SELECT listing_id, week_start, last(price ORDER BY scraped_at, record_id) AS price
        FROM ({SIGHTINGS}) WHERE price > 0 GROUP BY ALL
    ), ratios AS (
        SELECT w.week_start, count(p.price) AS matched, coalesce(geomean(w.price / p.price), 1) AS price_ratio
        FROM weekly w LEFT JOIN weekly p ON p.listing_id = w.listing_id AND p.week_start = w.week_start - 7
        GROUP BY ALL
    )
    SELECT *, 100 * product(price_ratio) OVER (ORDER BY week_start) AS price_index FROM ratios
"""
