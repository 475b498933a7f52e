"""DuckDB reference SQL for the make spelling map, used in tests."""

from forecourt.functions.values_sql import strip

# DuckDB's levenshtein counts bytes, so check substitution, deletion and insertion explicitly on code points.
MAKE_SPELLING_MAP = f"""
    WITH makes AS (
        SELECT make, count(*) AS listings, lower({strip("make")}) AS text
        FROM listing_vehicle WHERE {strip("make")} <> '' GROUP BY make
    ), candidates AS (
        SELECT a.make, b.make AS candidate, b.listings AS weight, a.text AS x, b.text AS y,
            unnest(range(length(a.text) + 1)) AS i
        FROM makes a JOIN makes b ON b.listings >= 10 * a.listings
    ), near AS (
        SELECT * FROM candidates
        WHERE left(x, i) = left(y, i) AND (x[i + 2:] = y[i + 2:] OR x[i + 2:] = y[i + 1:] OR x[i + 1:] = y[i + 2:])
    )
    SELECT make, listings, coalesce(first(candidate ORDER BY weight DESC, candidate), make) AS canonical_make
    FROM makes LEFT JOIN near USING (make) GROUP BY make, listings
"""
