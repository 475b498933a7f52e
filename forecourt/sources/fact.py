"""Read and write the fact table, partitioned by model year band and then by year.

Spark prunes only on partition columns, so the table must be partitioned by year for year filters to skip files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.frames import create_small_df
from forecourt.schema import FACT
from forecourt.sources import files

# Inclusive model year ranges. All other years fall into the default band.
YEAR_BANDS = {"2010s": (2010, 2019), "2020s": (2020, 2029)}
DEFAULT_BAND = "other"
PARTITION_COLUMNS = ("year_band", "year")


def year_band(year: Column) -> Column:
    """Return the name of the band containing ``year``."""
    return F.coalesce(
        *(F.when(year.between(*years), name) for name, years in YEAR_BANDS.items()),
        F.lit(DEFAULT_BAND),
    )


def band_for_year(year: int) -> str:
    """Return the band name for a single year. Scalar equivalent of ``year_band``."""
    return next(
        (name for name, (start, end) in YEAR_BANDS.items() if start <= year <= end),
        DEFAULT_BAND,
    )


def write_fact(df: DataFrame, path: str, keep_other_years: bool = False) -> None:
    """Overwrite the fact table, or only the year partitions present in ``df`` if ``keep_other_years`` is set."""
    # Rebalancing coalesces small year partitions into one task and splits skewed ones across several.
    banded = df.withColumn("year_band", year_band(F.col("year"))).hint(
        "rebalance", "year"
    )
    writer = banded.write.partitionBy(*PARTITION_COLUMNS).mode("overwrite")
    writer.option(
        "partitionOverwriteMode", "dynamic" if keep_other_years else "static"
    ).parquet(path)


def clear_year(spark: SparkSession, path: str, band: str, year: int) -> None:
    """Overwrite one year's partition with an empty DataFrame."""
    empty_df = create_small_df(spark, [], FACT.ddl).drop("year")
    empty_df.write.mode("overwrite").parquet(f"{path}/year_band={band}/year={year}")


def fact_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a fact table exists at ``path``."""
    return any(
        name.startswith(f"{PARTITION_COLUMNS[0]}=")
        for name in files.children(spark, path)
    )


def read_fact(
    spark: SparkSession, path: str, years: tuple[int, int] | None = None
) -> DataFrame:
    """Read the fact table including ``year_band``, optionally pruned to the inclusive range ``years``."""
    df = (
        spark.read.schema(f"{FACT.ddl}, year_band string")
        .parquet(path)
        .select(*FACT.columns, "year_band")
    )
    return df.filter(F.col("year").between(*years)) if years else df
