"""DuckDB reference SQL for testing the integrity audit."""

_ORPHAN_CONDITION = "listing_id NOT IN (SELECT listing_id FROM listing_core)"


def _build_audit_query(
    table: str,
    unique: tuple[str, ...] = ("listing_id",),
    breaks_check: str = "false",
    is_orphan: str = _ORPHAN_CONDITION,
    covers_listings: bool = True,
) -> str:
    is_duplicate = " OR ".join(
        f"count(*) OVER (PARTITION BY {columns}) > 1" for columns in unique
    )
    uncovered_count_sql = (
        f"SELECT count(*) FROM listing_core ANTI JOIN {table} USING (listing_id)"
        if covers_listings
        else "0"
    )
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, count(*) FILTER (is_repeated) AS unique_violations,
            count(*) FILTER ({breaks_check}) AS check_violations, count(*) FILTER (is_orphan) AS orphans,
            ({uncovered_count_sql}) AS uncovered_listings
        FROM (SELECT *, {is_duplicate} AS is_repeated, {is_orphan} AS is_orphan FROM {table})
    """


STORE_INTEGRITY = " UNION ALL ".join(
    [
        _build_audit_query("listing_core", unique=("listing_id", "url")),
        _build_audit_query(
            "listing_pricing",
            breaks_check="price < 0 OR mileage < 0 OR year NOT BETWEEN 1950 AND 2026",
        ),
        _build_audit_query("listing_vehicle"),
        _build_audit_query(
            "listing_specs", breaks_check="engine_size <= 0 OR wheel_size <= 0"
        ),
        _build_audit_query("listing_appearance"),
        _build_audit_query("listing_status"),
        _build_audit_query(
            "comfort_feature",
            unique=("feature_id", "feature_name"),
            is_orphan="false",
            covers_listings=False,
        ),
        _build_audit_query(
            "listing_feature",
            unique=("listing_id, feature_id",),
            is_orphan=f"{_ORPHAN_CONDITION} OR feature_id NOT IN (SELECT feature_id FROM comfort_feature)",
        ),
    ]
)
