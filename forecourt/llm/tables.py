"""Shared DataFrame helpers for input cleaning, materializing intermediate results and size-aware joins."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.skew import repartition_small_scan
from forecourt.workspace import materialize_measured

BROADCAST_BYTES = 16 << 20
BYTES_PER_ROW = 48

WRITE_SETTINGS = {
    # Shuffle files are never reread once the result is written, so Spark can clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep text batches small, as each is copied several times during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep the row that sorts last by ``order_by`` for each non-null ``key``, breaking ties on the other columns.

    The keys are checked for duplicates first, to avoid shuffling full rows when they are already unique.
    """
    df = df.filter(F.col(key).isNotNull())
    max_count = df.groupBy(key).count().agg(F.max("count")).first()[0]
    if not max_count or max_count == 1:
        return df
    last_row = F.max_by(F.struct("*"), F.struct(*order_by, F.to_json(F.struct("*"))))
    return df.groupBy(key).agg(last_row.alias("row")).select("row.*")


def prepare_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and ``extra_cols``, deduplicated by ID and partitioned across all cores."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )
    return repartition_small_scan(deduplicate_by_key(texts, "doc_id", "text"))


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def materialize_with_metrics(
    df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` to shared storage and return it with its row count (``rows``) and ``aggregates``."""
    with _temporary_conf(df.sparkSession, WRITE_SETTINGS):
        materialized, metrics = materialize_measured(
            df, rows=F.count("*"), **aggregates
        )
    return materialized, {
        name: metrics.get(name) or 0 for name in ("rows", *aggregates)
    }


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that the result survives executor loss."""
    return materialize_with_metrics(df)[0]


def prepare_join_side(df: DataFrame, payload_bytes: Column | None = None) -> DataFrame:
    """Materialize the smaller side of a join. It is broadcast if within ``BROADCAST_BYTES``, otherwise shuffled.

    ``payload_bytes`` is the per-row size of any string and array columns.
    """
    row_bytes = F.lit(BYTES_PER_ROW) + F.coalesce(
        F.lit(0) if payload_bytes is None else payload_bytes, F.lit(0)
    )
    materialized, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
    return (
        F.broadcast(materialized)
        if metrics["size"] <= BROADCAST_BYTES
        else materialized
    )


def in_fold(key: str, n_folds: int, fold: int) -> Column:
    """Return a predicate for membership in ``fold``, assigned by the CRC-32 of column ``key`` cast to string."""
    return F.crc32(F.col(key).cast("string")) % n_folds == fold
