"""Clustered copies of a table that act as indexes through Parquet data skipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.sources.files import write_parquet


def write_clustered(
    df: DataFrame, path: str, columns: Sequence[str], file_count: int | None = None
) -> DataFrame:
    """Write ``df`` range-partitioned and sorted by ``columns``, and read it back.

    Filters on those columns can then skip files and row groups using min/max statistics. The range key
    also includes ``listing_id``, so a skewed value is spread across several files and tasks.
    """
    sort_keys = [*columns, "listing_id"]
    partitioned = (
        df.repartitionByRange(file_count, *sort_keys)
        if file_count
        else df.repartitionByRange(*sort_keys)
    )
    return write_parquet(partitioned.sortWithinPartitions(*sort_keys), path)
