"""Split the wide CSV into six normalised table files, which together form one input batch for the loader."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.frames import join_all
from forecourt.operators.table_files import with_doubles
from forecourt.operators.wide import TRUE_WORDS, normalize_wide, split_tables
from forecourt.schema import FIELDS
from forecourt.sources.csv_files import (
    read_typed_csv,
    read_wide_csv,
    table_path,
    write_lines,
    write_table_csvs,
)
from forecourt.sources.store import Source, open_tables
from forecourt.workspace import materialize_measured, new_folder, scratch_folder

log = logging.getLogger(__name__)


def split_csv(
    spark: SparkSession,
    wide_csv_path: str,
    output: str,
    multiline: bool = True,
    true_words: Sequence[str] = TRUE_WORDS,
) -> dict[str, DataFrame]:
    """Add keys to the wide CSV, deduplicate and cast it, overwrite the six files in ``output``, and read them back.

    Extend ``true_words`` to parse values such as 'panoramic sunroof' as true instead of null.
    """
    normalized_df = with_doubles(
        normalize_wide(read_wide_csv(spark, wide_csv_path, multiline), true_words)
    )
    listings_df, counts = materialize_measured(normalized_df, listings=F.count("*"))
    tables = split_tables(listings_df)
    write_table_csvs(tables, output)
    log.info("%d unique listings written to %s", counts["listings"], output)
    return {
        name: read_typed_csv(spark, table_path(output, name), df.schema)
        for name, df in tables.items()
    }


def split_wide_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the archived wide rows to CSV, split them, and return the join of the six output tables."""
    wide_csv_path = table_path(scratch_folder(spark), "wide")
    write_lines(open_tables(spark, source)["wide_rows"], FIELDS, wide_csv_path)
    return join_all(
        split_csv(spark, wide_csv_path, output or new_folder(spark, "tables")).values(),
        "inner",
    )
