"""Array work inside tasks: batches of bounded size, rows of unequal length, and hashes of sliding windows."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# The multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def map_batches(
    rows: DataFrame, kernel: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a kernel that yields plain columns, in the order of ``schema``."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def typed(batches: Batches) -> Batches:
        for columns in kernel(batches):
            arrays = [
                (
                    column.cast(field.type)
                    if isinstance(column, pa.Array)
                    else pa.array(column, field.type)
                )
                for column, field in zip(columns, arrow_schema)
            ]
            if arrays:
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    typed.__name__ = kernel.__name__
    return rows.mapInArrow(typed, struct)


def split_batches(
    batches: Batches, column: str, max_bytes: int = 2 << 20, max_rows: int = 4096
) -> Batches:
    """The same rows in batches of about ``max_bytes`` of ``column``. A longer row is a batch of its own."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            fitting = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            size = int(np.clip(fitting, 1, max_rows))
            yield batch.slice(start, size)
            start += size


def rebatch_by_group(batches: Batches, key: str, min_rows: int) -> Batches:
    """Rows that arrive sorted by ``key``, in batches that end with the first group to reach ``min_rows``."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        keys, start = held[key].to_numpy(), 0
        borders = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        while (place := np.searchsorted(borders, start + min_rows)) < len(borders):
            yield held.slice(start, borders[place] - start)
            start = borders[place]
        held = held.slice(start)
    if held is not None and held.num_rows:
        yield held


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts``, none of them null, end to end, and the offsets between them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The memory of ``data`` cut into one binary value per size, which counts elements."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """``values`` cut into one list per size."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where rows of these sizes start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of rows of these sizes, the number of its row."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_rows(
    sizes: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and size of the parts that rows fall into when cut every ``limit`` elements; at least one each."""
    parts = np.maximum(-(-sizes // limit), 1)
    row = parent_indices(parts)
    start = concat_ranges(0, parts) * limit
    return row, start, np.minimum(sizes[row] - start, limit)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits spread evenly."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values ^= values >> np.uint64(27)
    values *= MIX_2
    values ^= values >> np.uint64(31)
    return values


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """One value for each ``width`` consecutive ones, from spans that double in length and may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of one hashed thing followed by another."""
    chained = left * GOLDEN
    chained ^= chained >> np.uint64(29)
    chained += right
    return chained


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` consecutive values."""
    return mix_bits(
        reduce_windows(values.astype(np.uint64, copy=False), width, chain_hashes)
    )
