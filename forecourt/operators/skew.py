"""Join and repartitioning helpers for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import hint_shuffle_join
from forecourt.workspace import materialize_measured

# A key is salted if it has more rows than this and more than 1 / MAX_SHARDS of all rows.
HEAVY_ROWS = 20_000
MAX_SHARDS = 2000
# An aggregate with more groups than this is never broadcast, regardless of file size.
BROADCAST_GROUPS = 200_000
# Lookup tables up to BROADCAST_BYTES are broadcast; larger ones are replicated to LOOKUP_SHARDS shards.
BROADCAST_BYTES = 64 << 20
LOOKUP_SHARDS = 32
BYTES_PER_ID = 16
# Approximate maximum number of IDs per partition when there are too many to broadcast.
IDS_PER_TASK = 500_000
# Target number of rows per partition for an aggregation that sorts whole rows.
ROWS_PER_SORT_TASK = 250_000


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    spread_by: str,
    how: str = "inner",
    only: str = "true",
) -> DataFrame:
    """Join ``rows`` to their per-key aggregates, salting hot keys.

    ``groups`` has one row per key, with the key's row count in column ``size``. Only hot keys are
    salted, using column ``spread_by`` of ``rows``; there are fewer than ``MAX_SHARDS`` of them.
    Groups that fail the predicate ``only`` match nothing, but their rows are still salted if the key is hot.
    """
    candidates = groups.filter(F.expr(only) | (F.col(size) > HEAVY_ROWS))
    groups, metrics = materialize_measured(
        candidates, total=F.sum(size), largest=F.max(size), groups=F.count("*")
    )
    if metrics["groups"] > BROADCAST_GROUPS:
        groups = hint_shuffle_join(groups)
    rows_per_shard = max(HEAVY_ROWS, math.ceil((metrics["total"] or 0) / MAX_SHARDS))
    num_shards = math.ceil((metrics["largest"] or 0) / rows_per_shard)
    if num_shards <= 1:
        return rows.join(groups.filter(only), list(keys), how)
    key_hash = F.xxhash64(*keys)
    hot_key_hashes = [
        row[0]
        for row in groups.filter(F.col(size) > rows_per_shard)
        .select(key_hash)
        .collect()
    ]
    shards_per_key = F.when(key_hash.isin(hot_key_hashes), num_shards).otherwise(1)
    return _join_salted(rows, groups.filter(only), keys, shards_per_key, spread_by, how)


def has_hot_key(rows: DataFrame, keys: Sequence[str], total: int) -> Column:
    """Flag rows whose key holds too many of the ``total`` rows for one task. Fewer than ``MAX_SHARDS`` keys do.

    Keys are counted by hash, so collisions can cause false positives, but all rows of a key get the same result.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        rows.groupBy(key_hash)
        .count()
        .filter(F.col("count") > max(HEAVY_ROWS, total / MAX_SHARDS))
    )
    return key_hash.isin([row[0] for row in hot_keys.collect()])


class Lookup:
    """A static lookup table for joining to a large DataFrame or a stream.

    The table is materialized once and its size is measured. A small table is broadcast; otherwise
    every key is salted, because the key distribution of the other side is not known in advance.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, metrics = materialize_measured(
            table, size=F.sum(F.octet_length(F.to_json(F.struct("*"))))
        )
        self.is_small = (metrics["size"] or 0) <= BROADCAST_BYTES

    def join(self, rows: DataFrame, *, spread_by: str, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        return _join_salted(
            rows, self.table, self.keys, F.lit(LOOKUP_SHARDS), spread_by, how
        )


def _join_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    num_shards: Column,
    spread_by: str,
    how: str,
) -> DataFrame:
    salted = rows.withColumn("_shard", F.pmod(F.hash(spread_by), num_shards))
    replicated = table.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def filter_by_ids(rows: DataFrame, ids: DataFrame, max_ids: int) -> DataFrame:
    """Filter ``rows`` to the IDs in ``ids``, a DataFrame with one bigint column and at most ``max_ids`` values.

    ``rows`` is the streamed side of a hash join and is never sorted, so its row count doesn't affect task memory.
    """
    (id_col,) = ids.columns
    # A semi join would be pushed into each branch of a union, where Spark 4.1 can infer the wrong partitioning.
    if max_ids * BYTES_PER_ID <= BROADCAST_BYTES:
        return rows.join(F.broadcast(ids.distinct()), id_col)
    num_partitions = max(
        int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(max_ids / IDS_PER_TASK),
    )
    return rows.repartition(num_partitions, id_col).join(
        ids.distinct().repartition(num_partitions, id_col).hint("shuffle_hash"), id_col
    )


def repartition_for_sort(
    rows: DataFrame, keys: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Repartition ``rows`` for a sort-based aggregation on ``keys``, scaling the partition count with the row count.

    Spark sizes partitions by compressed bytes, which can represent millions of rows, so the rows are counted first.
    If a key is too large for one task, partition by ``spread_by`` instead so each task computes a partial aggregate.
    """
    shard_counts = rows.groupBy(F.pmod(F.xxhash64(*keys), F.lit(MAX_SHARDS))).count()
    total, max_shard_rows = shard_counts.agg(F.sum("count"), F.max("count")).first()
    if (total or 0) <= ROWS_PER_SORT_TASK:
        return rows
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total / ROWS_PER_SORT_TASK),
    )
    is_skewed = max_shard_rows - total / MAX_SHARDS > ROWS_PER_SORT_TASK
    return rows.repartition(num_partitions, *([spread_by] if is_skewed else keys))


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to use every core. Larger scans and streams are returned unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.isStreaming or 2 * rows.rdd.getNumPartitions() > cores
        else rows.repartition(cores)
    )
