"""Deduplicate to one row per key, using an explicit ordering.

These functions use aggregates rather than window functions: each task partially aggregates its rows
before the shuffle, so a skewed key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Order, *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any ``aggregates`` computed over all of the key's rows."""
    return _deduplicate(F.min_by, df, keys, order_by, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Order, *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus any ``aggregates`` computed over all of the key's rows."""
    return _deduplicate(F.max_by, df, keys, order_by, aggregates)


def _deduplicate(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Sequence[Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_kept"),
        *aggregates,
    )
    original_columns = [
        name if name in keys else f"_kept.{name}" for name in df.columns
    ]
    return deduplicated.select(
        *original_columns, *deduplicated.columns[len(keys) + 1 :]
    )
