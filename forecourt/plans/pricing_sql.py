"""DuckDB reference SQL for the price analyses, used in tests."""

from forecourt.plans.reports_sql import LISTINGS_FULL, PRICED_LISTINGS

IDENTIFIED_CARS = f"{PRICED_LISTINGS} AND price > 0 AND make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL"

MARKET_CUBE = f"""
    SELECT grouping(make, body_type, engine_type)::INTEGER AS rolled_up, make, body_type, engine_type,
        count(*) AS listings, count(price) AS priced, sum(price)::DOUBLE / count(price) AS avg_price,
        min(price) AS min_price, max(price) AS max_price
    FROM ({LISTINGS_FULL}) GROUP BY CUBE (make, body_type, engine_type) HAVING count(*) > 0
"""

QUARTILES_IN_CENTS = f"""
    SELECT make, model, year, count(*) AS listings,
        quantile_cont((price * 100)::BIGINT::DOUBLE, [0.25, 0.5, 0.75]) AS cents,
        quantile_cont(mileage::DOUBLE, 0.5) AS median_mileage
    FROM ({IDENTIFIED_CARS}) GROUP BY ALL HAVING count(*) >= 5
"""

MODEL_PRICE_GUIDE = f"""
    SELECT make, model, year, listings,
        cents[1] / 100 AS lower_price, cents[2] / 100 AS median_price, cents[3] / 100 AS upper_price, median_mileage
    FROM ({QUARTILES_IN_CENTS})
"""

PRICE_OUTLIERS = f"""
    WITH fences AS (
        SELECT make, model, year, 2.5 * cents[1] - 1.5 * cents[3] AS low, 2.5 * cents[3] - 1.5 * cents[1] AS high
        FROM ({QUARTILES_IN_CENTS})
    )
    SELECT listing_id, make, model, year, price, low / 100 AS lower_fence, high / 100 AS upper_fence,
        if((price * 100)::BIGINT < low, 'low', 'high') AS side
    FROM ({PRICED_LISTINGS}) JOIN fences USING (make, model, year)
    WHERE (price * 100)::BIGINT NOT BETWEEN low AND high
"""

COMPARABLE_PRICES = f"""
    WITH cars AS ({IDENTIFIED_CARS} AND mileage IS NOT NULL)
    SELECT a.listing_id, a.price, count(b.price) AS comparables,
        sum(b.price)::DOUBLE / count(b.price) AS avg_comparable_price,
        a.price::DOUBLE / avg_comparable_price AS price_ratio
    FROM cars a LEFT JOIN cars b
        ON a.make = b.make AND a.model = b.model AND a.year = b.year
        AND a.listing_id <> b.listing_id AND abs(a.mileage::BIGINT - b.mileage) <= 10000
    GROUP BY a.listing_id, a.price
"""

DEPRECIATION_BY_MODEL = f"""
    SELECT make, model, count(*) AS listings, exp(regr_intercept(ln(price), 2026 - year)) AS new_price,
        exp(regr_slope(ln(price), 2026 - year)) AS yearly_retention
    FROM ({IDENTIFIED_CARS}) WHERE year BETWEEN 1950 AND 2026
    GROUP BY make, model HAVING count(*) >= 20 AND count(DISTINCT year) >= 2
"""
