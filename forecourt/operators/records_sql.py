"""DuckDB SQL reference implementation of record cleaning, used by the tests."""

from forecourt.functions.values_sql import (
    PADDING,
    SPACE,
    extract_number_text,
    parse_integer,
    listing_id,
    strip,
    utc_day,
)

VALIDATED_RECORDS = f"""
    WITH pieces AS (
        SELECT DISTINCT *,
            {strip("replace(price[2:], ',', '')", PADDING)} AS price_text,
            {strip("left(engine_size, -2)", PADDING)} AS engine_text,
            regexp_split_to_array({strip("mileage")}, '{SPACE}+') AS tokens,
            {strip("wheel_size[2:]", PADDING)} AS wheel_text,
            {strip("year", PADDING)} AS year_text
        FROM raw_adverts
    ), parsed AS (
        SELECT *,
            ({extract_number_text("price_text")})::DOUBLE AS dollars,
            ({extract_number_text("engine_text")})::DOUBLE AS litres,
            CASE WHEN len(tokens) = 2 THEN {parse_integer("replace(tokens[1], ',', '')", "BIGINT")} END AS distance,
            if(tokens[2] = 'miles', TRY_CAST(trunc(distance::DOUBLE * 1.60934::DOUBLE) AS BIGINT), distance) AS km,
            {parse_integer("wheel_text", "INTEGER")} AS inches,
            {parse_integer("year_text", "INTEGER")} AS model_year
        FROM pieces
    )
    SELECT *,
        CASE
            WHEN NOT starts_with(coalesce(price, ''), '$') THEN ['price', 'drop', price]
            WHEN dollars IS NULL THEN ['price', 'error', price]
            WHEN engine_size <> '' AND litres IS NULL THEN ['engine_size', 'error', engine_size]
            WHEN coalesce(mileage, '') = '' THEN ['mileage', 'drop', mileage]
            WHEN km IS NULL THEN ['mileage', 'error', mileage]
            WHEN coalesce(condition, '') = '' THEN ['condition', 'drop', condition]
            WHEN inches IS NULL THEN ['wheel_size', 'error', wheel_size]
            WHEN model_year IS NULL THEN ['year', 'error', year]
        END AS failure
    FROM parsed
"""

CLEAN_RECORDS = f"""
    SELECT record_id, scraped_at, url, make, model, dollars AS price, body_type, model_year AS year, engine_type,
        litres AS engine_size, transmission, drive_type, km AS mileage,
        condition = 'Car is not damaged' AS condition,
        coalesce(steering_wheel = 'Left', false) AS steering_wheel,
        coalesce(cleared_customs = 'Yes', false) AS cleared_customs,
        color, inches AS wheel_size, interior_material, sunroof,
        if(comfort <> '', len(string_split(comfort, ',')), 0)::INTEGER AS comfort
    FROM ({VALIDATED_RECORDS})
    WHERE failure IS NULL
"""

REJECTED_RECORDS = f"""
    SELECT record_id, url, failure[1] AS field, failure[2] AS outcome, failure[3] AS raw_value
    FROM ({VALIDATED_RECORDS})
    WHERE failure IS NOT NULL
"""

SIGHTINGS = f"""
    SELECT *,
        {listing_id("url")} AS listing_id,
        nullif({strip("make")}, '') AS trimmed_make,
        {utc_day("scraped_at")} AS scrape_day,
        date_trunc('week', scrape_day)::DATE AS week_start
    FROM ({CLEAN_RECORDS})
    WHERE listing_id IS NOT NULL
"""

LATEST_SIGHTINGS = f"""
    SELECT * FROM ({SIGHTINGS})
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, record_id DESC) = 1
"""
