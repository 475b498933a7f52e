"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as counts or coefficients."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(1)


def select_where(df: DataFrame, condition: Column, *columns: Column | str) -> DataFrame:
    """Return ``df.where(condition).select(*columns)`` without recomputing expensive columns.

    Predicate pushdown moves a filter below the projection it depends on, so Spark evaluates those
    columns twice. The generator used here blocks pushdown of this condition and of any later filter.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the number of listings.

    Spark estimates size from compressed files, and a few MB can hold millions of listings that a
    broadcast would expand in driver memory. A sort-merge join is distributed and can spill to disk.
    """
    return df.hint("merge")


def join_all(dfs: Iterable[DataFrame], how: str) -> DataFrame:
    """Join the DataFrames on ``listing_id``, from left to right."""
    return reduce(lambda left, right: left.join(right, "listing_id", how), dfs)


def filter_by_listings(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the rows whose ``listing_id`` appears in ``listings``.

    Pre-filtering a large table before an outer or anti join avoids shuffling it whenever
    ``listings`` is small enough for Spark to broadcast.
    """
    return df.join(listings.select("listing_id"), "listing_id", "left_semi")
