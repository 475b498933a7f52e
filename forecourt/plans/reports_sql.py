"""DuckDB SQL reference implementations of the market reports, used in tests."""

from forecourt.functions.values_sql import rounded_mean

PRICED_LISTINGS = "SELECT * FROM listing_vehicle JOIN listing_pricing USING (listing_id) WHERE price IS NOT NULL"

LISTINGS_FULL = """
    SELECT listing_id, url, make, model, year, price, mileage, engine_size, engine_type, transmission, drive_type,
        body_type, color, interior_material, sunroof, cleared_customs, condition
    FROM listing_core
    JOIN listing_pricing USING (listing_id)
    LEFT JOIN listing_vehicle USING (listing_id)
    LEFT JOIN listing_specs USING (listing_id)
    LEFT JOIN listing_appearance USING (listing_id)
    LEFT JOIN listing_status USING (listing_id)
"""

AVG_PRICE_MAKE_YEAR = f"""
    SELECT make, year, count(*) AS listings, sum(price)::DOUBLE / count(*) AS avg_price
    FROM ({PRICED_LISTINGS}) WHERE year IS NOT NULL GROUP BY make, year
"""

LISTING_OVERVIEW = f"""
    SELECT * EXCLUDE (engine_size, drive_type, interior_material, sunroof)
    FROM ({LISTINGS_FULL}) WHERE price IS NOT NULL ORDER BY price DESC, listing_id LIMIT 20
"""

TOP_MAKES = f"""
    SELECT make, count(*) AS listings, {rounded_mean("price")} AS avg_price,
        min(price) AS min_price, max(price) AS max_price
    FROM ({PRICED_LISTINGS}) GROUP BY make HAVING count(*) >= 100
    ORDER BY listings DESC, avg_price DESC, make NULLS LAST LIMIT 15
"""

PRICE_BUCKETS = """
    SELECT year,
        CASE WHEN price >= 40000 THEN '40k_plus' WHEN price >= 20000 THEN '20k_40k' WHEN price >= 10000 THEN '10k_20k'
            WHEN price >= 5000 THEN '5k_10k' ELSE 'under_5k' END AS price_bucket,
        count(*) AS listings
    FROM listing_pricing WHERE price IS NOT NULL AND year IS NOT NULL GROUP BY ALL ORDER BY ALL
"""

SEGMENT_SEARCH = f"""
    SELECT make, model, year, price, mileage
    FROM ({PRICED_LISTINGS})
    WHERE year BETWEEN 2015 AND 2020 AND price BETWEEN 8000 AND 20000
        AND make IN ('Toyota', 'Hyundai', 'Kia', 'BMW', 'Mercedes-Benz')
        AND regexp_matches(lower(model), 'corolla|elantra|rio')
    ORDER BY price, listing_id LIMIT 50
"""

MILEAGE_METRICS = f"""
    SELECT make, count(*) AS listings,
        {rounded_mean("coalesce(mileage, 0)")} AS avg_mileage_assuming_zero_if_null,
        {rounded_mean("mileage")} AS avg_mileage_ignore_nulls,
        favg(price / nullif(mileage, 0))::DECIMAL(14,2) AS avg_price_per_km_excluding_zero_mileage
    FROM ({PRICED_LISTINGS}) GROUP BY make HAVING count(*) >= 200
    ORDER BY listings DESC, make NULLS LAST LIMIT 10
"""

TOP_PER_MAKE = f"""
    SELECT make, model, year, price FROM ({PRICED_LISTINGS})
    QUALIFY row_number() OVER (PARTITION BY make ORDER BY price DESC, listing_id) <= 3
    ORDER BY make NULLS LAST, price DESC, listing_id
"""

PRICE_TREND = f"""
    SELECT *, lag(avg_price) OVER (PARTITION BY make ORDER BY year) AS prev_avg_price,
        (avg_price - prev_avg_price)::DECIMAL(15,2) AS delta_vs_prev_year
    FROM (
        SELECT make, year, {rounded_mean("price")} AS avg_price
        FROM ({PRICED_LISTINGS}) WHERE year IS NOT NULL GROUP BY make, year HAVING count(*) >= 20
    )
    QUALIFY prev_avg_price IS NOT NULL
    ORDER BY make NULLS LAST, year
"""

PREMIUM_MAKES = f"""
    SELECT make, {rounded_mean("price")} AS make_avg_price
    FROM ({PRICED_LISTINGS}) GROUP BY make
    HAVING sum(price) * (SELECT count(price) FROM listing_pricing) > (SELECT sum(price) FROM listing_pricing) * count(*)
    ORDER BY make_avg_price DESC, make NULLS LAST LIMIT 15
"""

PARTITIONED_FACT = """
    SELECT listing_id, year, price, mileage, make,
        if(year BETWEEN 2010 AND 2029, (year // 10) || '0s', 'other') AS year_band
    FROM listing_pricing LEFT JOIN listing_vehicle USING (listing_id) WHERE year IS NOT NULL
"""

MAKE_PRICES_FOR_YEARS = f"""
    SELECT make, sum(price)::DOUBLE / count(*) AS avg_price, count(*) AS listings
    FROM ({PARTITIONED_FACT}) WHERE year BETWEEN 2015 AND 2019 AND price IS NOT NULL GROUP BY make
    ORDER BY avg_price DESC, make NULLS LAST LIMIT 10
"""

SEGMENT_SUMMARY = f"""
    SELECT count(*) AS listings, sum(price)::DOUBLE / count(*) AS avg_price
    FROM ({PARTITIONED_FACT}) WHERE year BETWEEN 2020 AND 2022 AND price BETWEEN 8000 AND 20000
"""
