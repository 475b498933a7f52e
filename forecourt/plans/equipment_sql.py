"""DuckDB reference SQL for the comfort feature analyses, used in tests."""

from forecourt.plans.pricing_sql import IDENTIFIED_CARS
from forecourt.plans.reports_sql import LISTINGS_FULL

_DISTINCT_LISTING_FEATURES = "(SELECT DISTINCT * FROM listing_feature)"

FEATURE_PRICE_PREMIUM = f"""
    WITH offered AS (
        SELECT *, unnest((SELECT list(feature_id) FROM comfort_feature)) AS feature_id FROM ({IDENTIFIED_CARS})
    ), quotients AS (
        SELECT feature_id, owned,
            price / exp(avg(if(owned, NULL, ln(price))) OVER (PARTITION BY make, model, year, feature_id)) AS quotient
        FROM offered LEFT JOIN (SELECT *, true AS owned FROM {_DISTINCT_LISTING_FEATURES}) USING (listing_id, feature_id)
    )
    SELECT feature_id, feature_name, count(quotient) AS compared, geomean(quotient) AS price_ratio
    FROM comfort_feature LEFT JOIN (SELECT * FROM quotients WHERE owned) USING (feature_id) GROUP BY ALL
"""

FEATURE_PAIRS = f"""
    WITH owned AS (SELECT *, count(*) OVER (PARTITION BY feature_id) AS listings FROM {_DISTINCT_LISTING_FEATURES})
    SELECT a.feature_id AS feature_a, b.feature_id AS feature_b, count(*) AS listings_both,
        a.listings AS listings_a, b.listings AS listings_b,
        count(*) / a.listings * (SELECT count(DISTINCT listing_id) FROM owned) / b.listings AS lift
    FROM owned a JOIN owned b ON a.listing_id = b.listing_id AND a.feature_id < b.feature_id
    GROUP BY a.feature_id, b.feature_id, a.listings, b.listings
"""

FREQUENT_FEATURE_SETS = f"""
    WITH RECURSIVE holders(features, listing_id) AS (
        SELECT DISTINCT []::BIGINT[], listing_id FROM listing_feature
        UNION ALL
        SELECT list_append(features, feature_id), listing_id
        FROM holders JOIN {_DISTINCT_LISTING_FEATURES} USING (listing_id)
        WHERE coalesce(feature_id > features[-1], true)
        QUALIFY 100 * count(*) OVER (PARTITION BY features, feature_id)
            >= (SELECT greatest(count(DISTINCT listing_id), 500) FROM listing_feature)
    )
    SELECT array_to_string(features, ',') AS feature_ids, len(features)::INTEGER AS set_size, count(*) AS listings
    FROM holders WHERE len(features) > 0 GROUP BY features
"""

FACETED_FEATURE_SEARCH = f"""
    WITH equipped AS (
        SELECT listing_id FROM listing_feature JOIN comfort_feature USING (feature_id)
        WHERE feature_name IN ('Air conditioner', 'Heated seats')
        GROUP BY listing_id HAVING count(DISTINCT feature_name) = 2
    ), facets AS (
        SELECT price, unnest(['make', 'body_type', 'engine_type', 'transmission', 'color']) AS facet,
            unnest([make, body_type, engine_type, transmission, color]) AS facet_value
        FROM ({LISTINGS_FULL}) JOIN equipped USING (listing_id) WHERE price BETWEEN 8000 AND 20000
    )
    SELECT facet, facet_value, count(*) AS listings, min(price) AS min_price FROM facets GROUP BY ALL
"""
