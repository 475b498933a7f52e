"""Read and write feeds of typed records as UTF-8 JSON or CSV with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.schema import FEED_COLUMNS, ddl
from forecourt.sources.csv_files import read_lines, write_csv

FORMATS = ("json", "csv")
FEED_SCHEMA = ddl(FEED_COLUMNS)


def write_feed(df: DataFrame, path: str, feed_format: str = "json") -> None:
    """Write a feed, overwriting existing output. JSON is written as JSON Lines with explicit nulls."""
    if feed_format == "json":
        df.write.mode("overwrite").json(
            path,
            encoding="UTF-8",
            ignoreNullFields=False,
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )
    elif feed_format == "csv":
        write_csv(df, path)
    else:
        raise ValueError(f"Unknown feed format {feed_format!r}; use one of {FORMATS}")


def read_feed(
    spark: SparkSession,
    path: str,
    feed_format: str = "json",
    schema: StructType | str = FEED_SCHEMA,
) -> DataFrame:
    """Read a feed in 'json' (JSON Lines), 'json-array' (one array per file) or 'csv' format."""
    if feed_format in ("json", "json-array"):
        return spark.read.schema(schema).json(
            path, multiLine=feed_format == "json-array", mode="FAILFAST"
        )
    if feed_format == "csv":
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        raw_df = read_lines(spark, path, fields.names, required=fields.names)
        return raw_df.select(
            *(F.col(field.name).cast(field.dataType) for field in fields)
        )
    raise ValueError(
        f"Unknown feed format {feed_format!r}; use 'json-array' or one of {FORMATS}"
    )
