"""Key, check and foreign key constraints, implemented as queries that return the violating rows.

Parquet enforces none of these. Every query returns violations with the same schema:
``table_name``, ``kind``, ``rules`` (all rules of that kind that the row violates), ``key`` as JSON,
and ``row_count``, the number of rows that the violation covers.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.errors import IntegrityError
from forecourt.operators.frames import union_all
from forecourt.operators.skew import Lookup, join_skewed_groups
from forecourt.schema import LISTING_FK, Table

MAX_ERROR_EXAMPLES = 5


def _select_violations(
    df: DataFrame,
    table: Table,
    kind: str,
    conditions: Mapping[str, Column],
    row_count: Column,
) -> DataFrame:
    violated_rules = [
        F.when(is_violated, rule) for rule, is_violated in conditions.items()
    ]
    return df.filter(F.coalesce(*violated_rules).isNotNull()).select(
        F.lit(table.dataset).alias("table_name"),
        F.lit(kind).alias("kind"),
        F.array_compact(F.array(*violated_rules)).alias("rules"),
        F.to_json(F.struct(*table.key)).alias("key"),
        row_count.cast("bigint").alias("row_count"),
    )


def find_value_violations(df: DataFrame, table: Table, current_year: int) -> DataFrame:
    """Find rows with a null in a key or unique column, or with an out-of-range value."""
    null_checks = {
        f"{name}_not_null": F.col(name).isNull() for name in (*table.key, *table.unique)
    }
    range_checks = {
        f"{name}_check": ~check.holds(F.col(name), current_year)
        for name, check in table.checks.items()
    }
    by_kind = {"not_null": null_checks, "check": range_checks}
    return union_all(
        _select_violations(df, table, kind, conditions, F.lit(1))
        for kind, conditions in by_kind.items()
        if conditions
    )


def _unique_rules(table: Table) -> dict[str, tuple[str, ...]]:
    return {
        "primary_key": table.key,
        **{f"{name}_unique": (name,) for name in table.unique},
    }


def _find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], count_column: str
) -> DataFrame:
    key_counts = (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias(count_column))
    )
    return key_counts.filter(F.col(count_column) > 1)


def find_unique_violations(df: DataFrame, table: Table) -> DataFrame:
    """Find rows with a duplicate primary key or a duplicate value in a unique column."""
    if not table.unique:
        return _select_violations(
            _find_duplicate_keys(df, table.key, "rows"),
            table,
            "unique",
            {"primary_key": F.lit(True)},
            F.col("rows"),
        )
    flagged = df.withColumn("_row", F.hash(*df.columns))
    rules = _unique_rules(table)
    for rule, columns in rules.items():
        flagged = join_skewed_groups(
            flagged,
            _find_duplicate_keys(df, columns, rule),
            columns,
            size=rule,
            spread_by="_row",
            how="left",
        )
    return _select_violations(
        flagged,
        table,
        "unique",
        {rule: F.col(rule).isNotNull() for rule in rules},
        F.lit(1),
    )


def find_foreign_key_violations(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Find rows whose foreign key is missing from the referenced table in ``parents``. Nulls are allowed."""
    conditions = {}
    for foreign_key in table.foreign_keys:
        match_column = f"_in_{foreign_key.parent}"
        parent_keys = (
            parents[foreign_key.parent]
            .select(foreign_key.column)
            .distinct()
            .withColumn(match_column, F.lit(True))
        )
        if foreign_key is LISTING_FK:
            df = df.join(parent_keys, foreign_key.column, "left")
        else:
            df = Lookup(parent_keys, [foreign_key.column]).join(
                df, spread_by=table.key[0], how="left"
            )
        conditions[f"{foreign_key.parent}_foreign_key"] = (
            F.col(foreign_key.column).isNotNull() & F.col(match_column).isNull()
        )
    return _select_violations(df, table, "orphan", conditions, F.lit(1))


def enforce_constraints(df: DataFrame, table: Table, current_year: int) -> None:
    """Raise ``IntegrityError``, with examples, if ``df`` violates a key or check constraint of ``table``."""
    violations = [find_value_violations(df, table, current_year).select("key", "rules")]
    for rule, columns in _unique_rules(table).items():
        key_json = F.to_json(F.struct(*columns))
        violations.append(
            _find_duplicate_keys(df, columns, "rows").select(
                key_json.alias("key"), F.lit([rule]).alias("rules")
            )
        )
    if examples := union_all(violations).orderBy("key").take(MAX_ERROR_EXAMPLES):
        raise IntegrityError(
            "; ".join(f"{row.key} breaks {', '.join(row.rules)}" for row in examples)
        )
