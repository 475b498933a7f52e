"""Data quality profiles of the raw inputs, for detecting extraction failures and bad supplier exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import utc_day
from forecourt.functions.numbers import extract_number_text_lenient
from forecourt.functions.text import capture, cell_value, strip_to_null
from forecourt.functions.urls import listing_id_of
from forecourt.operators.dedupe import keep_last
from forecourt.operators.frames import select_where, create_small_df
from forecourt.operators.records import SIGHTING_ORDER
from forecourt.schema import FIELDS
from forecourt.sources.store import Source, open_tables


def field_fill_by_day(
    spark: SparkSession, source: Source, prior_days: int = 7
) -> DataFrame:
    """Compute each field's daily fill rate, flagging rates below half that of the preceding ``prior_days`` days."""
    # Use one bit per field so deduplication shuffles three numbers per record instead of the full text.
    fill_bitmask = " | ".join(
        f"if({name} != '', {1 << index}, 0)" for index, name in enumerate(FIELDS)
    )
    records = open_tables(spark, source)["raw_adverts"].select(
        "record_id",
        utc_day("scraped_at").alias("scrape_day"),
        F.expr(fill_bitmask).alias("bits"),
    )
    fill_counts = (
        F.expr(f"sum(getbit(bits, {index})) AS {name}")
        for index, name in enumerate(FIELDS)
    )
    daily_counts = (
        records.distinct()
        .groupBy("scrape_day")
        .agg(F.count("*").alias("records"), *fill_counts)
    )
    lookback_window = (
        Window.partitionBy("field")
        .orderBy(F.unix_date("scrape_day"))
        .rangeBetween(-prior_days, -1)
    )
    return (
        daily_counts.unpivot(["scrape_day", "records"], list(FIELDS), "field", "filled")
        .withColumns(
            {
                f"prior_{name}": F.sum(name).over(lookback_window)
                for name in ("records", "filled")
            }
        )
        .selectExpr(
            "scrape_day",
            "field",
            "records",
            "filled",
            "filled / records AS fill_rate",
            "prior_filled / prior_records AS prior_rate",
            "coalesce(2BD * filled * prior_records < 1BD * prior_filled * records, false) AS alert",
        )
    )


def wide_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column of the wide file: missing and distinct counts, most frequent value and maximum length."""
    cells = open_tables(spark, source)["wide_rows"].unpivot(
        [], list(FIELDS), "column_name", "cell"
    )
    counts = cells.groupBy(
        "column_name", strip_to_null(cell_value(F.col("cell"))).alias("value")
    ).count()
    # Add a zero-count row per column so every column appears in the profile even if the file is empty.
    counts = counts.union(
        create_small_df(
            spark, [(name, None, 0) for name in FIELDS], counts.schema.toDDL()
        )
    )
    most_common = F.min(
        F.when(
            F.col("value").isNotNull(),
            F.struct((-F.col("count")).alias("order"), "value"),
        )
    )
    return counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias(
            "missing_cells"
        ),
        F.count("value").alias("distinct_values"),
        most_common["value"].alias("top_value"),
        (-most_common["order"]).alias("top_count"),
        F.max(F.length("value")).alias("max_length"),
    )


def currency_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count listings per currency symbol, and those never priced in dollars, to measure loss from dollar-only prices.

    ``units_per_dollar`` is the implied exchange rate: the geometric mean, over listings priced in both
    currencies, of the latest amount in that currency divided by the latest dollar amount.
    """
    prices = open_tables(spark, source)["raw_adverts"].select(
        listing_id_of("url").alias("listing_id"),
        capture("price", r"(\p{Sc})").alias("currency"),
        extract_number_text_lenient(F.col("price")).cast("double").alias("amount"),
        *SIGHTING_ORDER,
    )
    valid_prices = select_where(
        prices,
        F.expr("listing_id IS NOT NULL AND currency IS NOT NULL AND amount > 0"),
        "*",
    )
    dollar_amount = F.max(F.when(F.col("currency") == "$", F.col("amount"))).over(
        Window.partitionBy("listing_id")
    )
    return (
        keep_last(valid_prices, ["listing_id", "currency"], SIGHTING_ORDER)
        .withColumn("dollars", dollar_amount)
        .groupBy("currency")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("dollars").isNull()).alias("never_in_dollars"),
            F.exp(F.avg(F.ln("amount") - F.ln("dollars"))).alias("units_per_dollar"),
        )
    )
