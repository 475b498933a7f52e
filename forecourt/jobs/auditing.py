"""Audit the stored tables against the constraints that file storage doesn't enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.clock import AS_OF
from forecourt.operators.constraints import (
    find_foreign_key_violations,
    find_unique_violations,
    find_value_violations,
)
from forecourt.operators.frames import create_small_df, union_all
from forecourt.operators.listings import Tables
from forecourt.schema import (
    BASE_TABLES,
    CHILD_TABLES,
    CORE,
    FEATURE,
    LISTING_FEATURE,
    Table,
)
from forecourt.sources.files import write_parquet
from forecourt.sources.store import Source, open_tables
from forecourt.workspace import materialize, new_folder, run_concurrently

# Maps each violation kind to its count column in the summary.
VIOLATION_COUNT_COLUMNS = {
    "unique": "unique_violations",
    "check": "check_violations",
    "orphan": "orphans",
}


def profile_key_counts(tables: Tables) -> DataFrame:
    """Count ``listings`` for each combination of per-table row counts, shuffling all keys only once.

    A listing_id that is duplicated or orphaned in a child table gets its own row.
    """
    table_names = [table.name for table in BASE_TABLES]
    keys_df = union_all(
        tables[table.name].selectExpr(
            "listing_id" if table is not FEATURE else "bigint(null) AS listing_id",
            f"{index} AS origin",
        )
        for index, table in enumerate(BASE_TABLES)
    )
    count_exprs = (
        F.expr(f"count_if(origin = {index}) AS {name}")
        for index, name in enumerate(table_names)
    )
    max_child_count = f"greatest({', '.join(table.name for table in CHILD_TABLES)})"
    violating_id = F.expr(
        f"if({max_child_count} > least({CORE.name}, 1), listing_id, null) AS listing_id"
    )
    return (
        keys_df.groupBy("listing_id")
        .agg(*count_exprs)
        .groupBy(violating_id, *table_names)
        .agg(F.count("*").alias("listings"))
    )


def _unpivot_key_counts(key_counts_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Unpivot the key counts for ``tables`` into ``table_name`` and ``row_count``, keeping the core table's count."""
    count_columns = [F.col(table.name).alias(table.dataset) for table in tables]
    return key_counts_df.unpivot(
        ["listing_id", "listings", CORE.name], count_columns, "table_name", "row_count"
    )


def _child_key_findings(key_counts_df: DataFrame) -> DataFrame:
    """Return the duplicate-key and orphan violations for all five child tables."""
    child_counts_df = _unpivot_key_counts(
        key_counts_df.filter("listing_id IS NOT NULL"), CHILD_TABLES
    )
    checks_df = child_counts_df.selectExpr(
        "table_name",
        f"""stack(
            2, 'unique', array('primary_key'), row_count > 1,
            'orphan', array('{CORE.name}_foreign_key'), row_count > 0 AND {CORE.name} = 0
        ) AS (kind, rules, is_broken)""",
        "to_json(struct(listing_id)) AS key",
        "row_count",
    )
    return checks_df.filter("is_broken").drop("is_broken")


def _compute_coverage(key_counts_df: DataFrame) -> DataFrame:
    is_uncovered = f"row_count = 0 AND table_name != '{FEATURE.dataset}'"
    return (
        _unpivot_key_counts(key_counts_df, BASE_TABLES)
        .groupBy("table_name")
        .agg(
            F.expr("sum(listings * row_count) AS row_count"),
            F.expr(
                f"sum(if({is_uncovered}, listings * {CORE.name}, 0)) AS uncovered_listings"
            ),
        )
    )


def audit_store_integrity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    current_year: int = AS_OF.year,
) -> DataFrame:
    """For each table, count constraint violations and core rows with no matching row.

    Violation details are written to the ``violations`` table, which is created even if empty.
    """
    source_tables = open_tables(spark, source)
    tables = {table.name: source_tables[table.name] for table in BASE_TABLES}
    key_counts_df = materialize(profile_key_counts(tables))

    def find_table_violations(table: Table) -> DataFrame:
        """Find the violations that the key counts do not cover."""
        df = tables[table.name]
        violation_dfs = [find_value_violations(df, table, current_year)]
        if table not in CHILD_TABLES:
            violation_dfs.append(find_unique_violations(df, table))
        if table is LISTING_FEATURE:
            violation_dfs.append(find_foreign_key_violations(df, table, tables))
        return union_all(violation_dfs)

    violation_dfs = [
        _child_key_findings(key_counts_df),
        *run_concurrently(spark, find_table_violations, BASE_TABLES),
    ]
    violations_df = write_parquet(
        union_all(violation_dfs), f"{output or new_folder(spark, 'audit')}/violations"
    )

    violation_counts_df = violations_df.groupBy("table_name").agg(
        *(
            F.expr(f"sum(if(kind = '{kind}', row_count, 0)) AS {name}")
            for kind, name in VIOLATION_COUNT_COLUMNS.items()
        )
    )
    table_names_df = create_small_df(
        spark, [(table.dataset,) for table in BASE_TABLES], "table_name string"
    )
    summary_df = (
        table_names_df.join(_compute_coverage(key_counts_df), "table_name", "left")
        .join(violation_counts_df, "table_name", "left")
        .fillna(0)
    )
    return summary_df.select(
        "table_name",
        "row_count",
        *VIOLATION_COUNT_COLUMNS.values(),
        "uncovered_listings",
    )
