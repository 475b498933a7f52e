"""DuckDB reference SQL for testing the feature and bridge tables."""

from forecourt.functions.values_sql import strip
from forecourt.operators.records_sql import SIGHTINGS

LISTED_FEATURES = f"""
    SELECT DISTINCT record_id, {strip("piece")} AS feature_name
    FROM (SELECT record_id, unnest(string_split(comfort, ',')) AS piece FROM raw_adverts) WHERE feature_name <> ''
"""

EXTENDED_FEATURES = f"""
    SELECT *, false AS is_new FROM comfort_feature
    UNION ALL
    SELECT (SELECT coalesce(max(feature_id), 0) FROM comfort_feature) + row_number() OVER (ORDER BY feature_name),
        feature_name, true
    FROM (SELECT feature_name FROM ({LISTED_FEATURES}) EXCEPT SELECT feature_name FROM comfort_feature)
"""

LISTING_FEATURES = f"""
    SELECT listing_id, min(feature_id) AS feature_id, feature_name
    FROM (SELECT listing_id, min(record_id) AS record_id FROM ({SIGHTINGS}) GROUP BY listing_id)
    JOIN ({LISTED_FEATURES}) USING (record_id)
    JOIN ({EXTENDED_FEATURES}) USING (feature_name)
    GROUP BY listing_id, feature_name
"""
