"""DuckDB reference SQL for testing the loaders."""

from forecourt.plans.deliveries_sql import CLEANED_LINES, conform_types_sql
from forecourt.schema import LISTING_TABLES

STORED_KEYS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS file_name, listing_id, {'url' if table.unique else 'NULL'} AS url FROM {table.dataset}"
    for table in LISTING_TABLES
)


def build_final_store_query(keeps_stored_rows: bool = True) -> str:
    """Build a query that full-joins the six tables after appending their rows from the ``inserted`` relation."""
    first, *others = (f"""(
            SELECT * FROM {table.dataset} WHERE {keeps_stored_rows}
            UNION ALL SELECT {", ".join(table.columns)} FROM inserted WHERE file_name = '{table.name}'
        )""" for table in LISTING_TABLES)
    return f"SELECT * FROM {first} " + " ".join(
        f"FULL JOIN {other} USING (listing_id)" for other in others
    )


def _build_delivery_ctes(keeps_stored_rows: bool) -> str:
    """Build the CTEs that define ``inserted``. Each recursive step loads one delivery."""
    return f"""
        WITH RECURSIVE days AS (
            SELECT delivered_on, row_number() OVER (ORDER BY delivered_on) AS step
            FROM staged_rows GROUP BY delivered_on
        ), cleaned AS MATERIALIZED (
            SELECT * FROM ({conform_types_sql(CLEANED_LINES)}) JOIN days USING (delivered_on)
        ), progress(step, line_id, failed_step) AS (
            SELECT 0::BIGINT, NULL::BIGINT, NULL::BIGINT
            UNION ALL (
                WITH turn AS (SELECT step FROM days WHERE step - 1 IN (SELECT step FROM progress)),
                offered AS (SELECT * FROM cleaned JOIN turn USING (step)),
                held AS (
                    SELECT * FROM ({STORED_KEYS}) WHERE {keeps_stored_rows}
                    UNION ALL SELECT file_name, listing_id, url FROM cleaned JOIN progress USING (line_id)
                ), fresh AS (
                    SELECT * FROM (SELECT * FROM offered ANTI JOIN held USING (file_name, listing_id))
                    ANTI JOIN held USING (url)
                    QUALIFY url IS NULL OR row_number() OVER (PARTITION BY url ORDER BY line_id) = 1
                ), faults AS (
                    SELECT step FROM offered WHERE invalid
                    UNION
                    SELECT step FROM fresh
                    WHERE listing_id NOT IN (SELECT listing_id FROM held WHERE file_name = 'core')
                        AND listing_id NOT IN (SELECT listing_id FROM fresh WHERE file_name = 'core')
                )
                SELECT (SELECT step FROM turn), * FROM (
                    SELECT line_id, failed_step FROM progress
                    UNION ALL SELECT line_id, NULL FROM fresh ANTI JOIN faults USING (step)
                    UNION ALL SELECT NULL, step FROM faults
                )
                WHERE EXISTS (SELECT 1 FROM turn)
            )
        ), inserted AS (SELECT * FROM cleaned SEMI JOIN progress USING (line_id))
    """


LOADED_STORE = _build_delivery_ctes(keeps_stored_rows=True) + build_final_store_query()

LOADED_DATABASE = _build_delivery_ctes(
    keeps_stored_rows=False
) + build_final_store_query(keeps_stored_rows=False)

LOAD_ROW_COUNTS = f"""
    {_build_delivery_ctes(keeps_stored_rows=True)}
    SELECT delivered_on, file_name,
        (
            SELECT count(*) FROM staged_rows r WHERE r.delivered_on = f.delivered_on AND r.file_name = f.file_name
        ) AS rows_read,
        (SELECT count(*) FROM cleaned r WHERE r.step = f.step AND r.file_name = f.file_name) AS rows_cleaned,
        (SELECT count(*) FROM inserted r WHERE r.step = f.step AND r.file_name = f.file_name) AS rows_inserted,
        (SELECT count(*) FROM inserted r WHERE r.step <= f.step AND r.file_name = f.file_name)
            + (SELECT count(*) FROM ({STORED_KEYS}) r WHERE r.file_name = f.file_name) AS rows_stored,
        NOT EXISTS (SELECT 1 FROM progress WHERE failed_step = f.step) AS committed
    FROM (SELECT *, unnest({[table.name for table in LISTING_TABLES]}) AS file_name FROM days) f
"""

QUARANTINE_OUTCOMES = f"""
    WITH cleaned AS MATERIALIZED ({conform_types_sql(CLEANED_LINES)}),
    unknown AS (SELECT * FROM cleaned ANTI JOIN ({STORED_KEYS}) USING (file_name, listing_id) WHERE NOT invalid),
    firsts AS (
        SELECT * FROM unknown
        QUALIFY row_number() OVER (PARTITION BY file_name, listing_id ORDER BY delivered_on, line_id) = 1
    ), new_core AS (
        SELECT * FROM firsts ANTI JOIN listing_core USING (url) WHERE file_name = 'core'
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY delivered_on, line_id) = 1
    )
    SELECT line_id, file_name, listing_id,
        CASE
            WHEN invalid THEN 'invalid'
            WHEN line_id NOT IN (SELECT line_id FROM unknown) THEN 'known'
            WHEN line_id NOT IN (SELECT line_id FROM firsts) THEN 'repeat'
            WHEN file_name = 'core' AND line_id NOT IN (SELECT line_id FROM new_core) THEN 'url_taken'
            WHEN listing_id NOT IN (SELECT listing_id FROM listing_core UNION SELECT listing_id FROM new_core)
                THEN 'orphan'
            ELSE 'inserted'
        END AS outcome
    FROM cleaned
"""
