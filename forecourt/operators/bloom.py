"""A blocked Bloom filter stored as a table, so it can be built and probed without fitting on one machine.

Each value sets eight bits within one block of four 64-bit words. Building aggregates by block,
and probing joins on it. At 16 values per block, the false positive rate is about 0.15 percent.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUES_PER_BLOCK = 16
WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def _block_index(column: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(block_count)).alias("block")


def _bit_mask(column: str, word_index: int) -> Column:
    """Return the mask of the two bits that a value sets in one word."""
    positions = (
        f"int(shiftright(xxhash64({column}, 'bits'), {12 * word_index + offset}) & 63)"
        for offset in (0, 6)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))


def estimate_block_count(value_count: int) -> int:
    """Return the number of blocks needed for a filter of ``value_count`` values."""
    return value_count // VALUES_PER_BLOCK + 1


def build_filter(df: DataFrame, column: str, block_count: int) -> DataFrame:
    """Build a filter over ``column`` with one row per non-empty block. Each row stores the block count in ``blocks``."""
    words = (
        F.bit_or(_bit_mask(column, index)).alias(word)
        for index, word in enumerate(WORD_COLUMNS)
    )
    return (
        df.groupBy(_block_index(column, block_count))
        .agg(*words)
        .withColumn("blocks", F.lit(block_count).cast("bigint"))
    )


def probe_filter(
    df: DataFrame, column: str, bloom: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``: true for every value in the filter, and false otherwise except for rare false positives."""
    metadata = bloom.select("blocks").first()
    bit_checks = (
        _bit_mask(column, index).bitwiseAND(F.bitwise_not(word)) == 0
        for index, word in enumerate(WORD_COLUMNS)
    )
    joined = df.select(
        "*", _block_index(column, metadata.blocks if metadata else 1)
    ).join(bloom, "block", "left")
    return joined.select(
        *df.columns,
        F.coalesce(reduce(and_, bit_checks), F.lit(False)).alias(output_column),
    )
