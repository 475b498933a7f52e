"""Write clustered copies of the stored tables to speed up five common lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.frames import union_all
from forecourt.operators.listings import Tables
from forecourt.operators.skew import Lookup
from forecourt.plans.reports import MID_PRICES
from forecourt.sources.layouts import write_clustered
from forecourt.sources.store import Source, open_tables
from forecourt.workspace import new_folder, run_concurrently

# Source table and sort columns for each layout.
LAYOUTS = {
    "year": ("pricing", ["year"]),
    "price": ("pricing", ["price"]),
    "make_model": ("vehicle", ["make", "model"]),
    "engine_type": ("specs", ["engine_type"]),
    "feature_id": ("listing_feature", ["feature_id"]),
}


def write_layouts(
    spark: SparkSession, tables: Tables, output: str, file_count: int | None = None
) -> dict[str, DataFrame]:
    """Write the five sorted copies as ``by_<layout>`` under ``output``, and read them back."""

    def write_layout(layout: str) -> DataFrame:
        table, sort_columns = LAYOUTS[layout]
        return write_clustered(
            tables[table], f"{output}/by_{layout}", sort_columns, file_count
        )

    return dict(zip(LAYOUTS, run_concurrently(spark, write_layout, LAYOUTS)))


def write_lookup_layouts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    years: tuple[int, int] = (2020, 2022),
    prices: tuple[int, int] = MID_PRICES,
    make: str = "Toyota",
    model: str = "Corolla",
    engine_type: str = "Battery",
    feature_name: str = "Heated seats",
) -> DataFrame:
    """Write the five layouts, run one lookup against each, and return the matching listings per lookup."""
    tables = open_tables(spark, source)
    layouts = write_layouts(spark, tables, output or new_folder(spark, "layouts"))
    matching_features = tables["feature"].filter(F.col("feature_name") == feature_name)
    # Parquet predicate pushdown needs literal bounds, so collect the id range first.
    min_id, max_id = matching_features.agg(
        F.min("feature_id"), F.max("feature_id")
    ).first()
    candidate_pairs = layouts["feature_id"].filter(
        F.col("feature_id").between(min_id, max_id)
    )
    feature_lookup = Lookup(
        matching_features.select("feature_id").distinct(), ["feature_id"]
    )
    results = {
        "year": layouts["year"].filter(F.col("year").between(*years)),
        "price": layouts["price"].filter(F.col("price").between(*prices)),
        "make_model": layouts["make_model"].filter(
            (F.col("make") == make) & (F.col("model") == model)
        ),
        "engine_type": layouts["engine_type"].filter(
            F.col("engine_type") == engine_type
        ),
        "feature_id": feature_lookup.join(candidate_pairs, spread_by="listing_id")
        .select("listing_id")
        .distinct(),
    }
    return union_all(
        df.select(F.lit(lookup).alias("lookup"), "listing_id")
        for lookup, df in results.items()
    )
