"""DuckDB reference SQL for testing the five lookups."""

LOOKUP_ANSWERS = """
    SELECT 'year' AS lookup, listing_id FROM listing_pricing WHERE year BETWEEN 2020 AND 2022
    UNION SELECT 'price', listing_id FROM listing_pricing WHERE price BETWEEN 8000 AND 20000
    UNION SELECT 'make_model', listing_id FROM listing_vehicle WHERE make = 'Toyota' AND model = 'Corolla'
    UNION SELECT 'engine_type', listing_id FROM listing_specs WHERE engine_type = 'Battery'
    UNION SELECT 'feature_id', listing_id
    FROM listing_feature JOIN comfort_feature USING (feature_id) WHERE feature_name = 'Heated seats'
"""
