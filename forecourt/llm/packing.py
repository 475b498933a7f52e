"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing.

Each piece goes into the fullest open sequence that has room for it. When the limit on open sequences is exceeded,
the fullest one is closed (Csirik and Johnson, "Bounded space on-line bin packing: best is better than first",
2001). Documents are split only if they exceed the sequence capacity.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from forecourt.llm.arrays import (
    Batches,
    to_binary_array,
    chunk_rows,
    map_batches,
    split_batches,
)
from forecourt.llm.tables import materialize_with_metrics, prepare_texts
from forecourt.llm.tokenizing import WORD_BPE, TokenizerFile

PLACEMENT_COLUMNS = ("sequence_id", "offset")


class BestFitPacker:
    """Best-fit bin packer that keeps at most ``open_bins`` bins open.

    Bins are indexed by a bitset in which bit ``n`` is set if some open bin has exactly ``n`` free space.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity = capacity
        self.open_bins = open_bins
        self.bitset = 0
        self.bins_by_space = defaultdict(list)
        self.open, self.opened = 0, 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item of ``size`` and return its zero-based bin id and its offset within the bin."""
        if self.bitset >> size:
            bin_id, free_space = self._take_fullest(size)
        else:
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        if free_space > size:
            self.bins_by_space[free_space - size].append(bin_id)
            self.bitset |= 1 << (free_space - size)
            self.open += 1
            if self.open > self.open_bins:
                self._take_fullest(0)
        return bin_id, self.capacity - free_space

    def _take_fullest(self, min_space: int) -> tuple[int, int]:
        """Close the fullest bin with at least ``min_space`` free, and return its id and free space."""
        eligible_bits = self.bitset >> min_space
        free_space = min_space + (eligible_bits & -eligible_bits).bit_length() - 1
        bins = self.bins_by_space[free_space]
        if len(bins) == 1:
            self.bitset ^= 1 << free_space
        self.open -= 1
        return bins.pop(), free_space


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 4096,
    tokenizer: TokenizerFile = WORD_BPE,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only ``end_id``.
    """
    encode = tokenizer.encoder(docs.sparkSession)

    def tokenize(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text"):
            ids, offsets = encode(batch["text"])
            row, start, length = chunk_rows(np.diff(offsets) + 1, capacity)
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield batch["doc_id"].take(
                row
            ), start // capacity, start, length, to_binary_array(ids_with_eos, length)

    return map_batches(
        prepare_texts(docs),
        tokenize,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    open_bins: int = 1024,
    buckets_per_partition: int = 4,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which have a ``length`` and are keyed by ``doc_id`` and ``piece``.

    Pieces are hashed into evenly sized partitions (``stream``) that are packed independently. This avoids skew from
    a single source or long document and keeps reruns deterministic. Each partition is processed in buckets (``wave``)
    sized to fill ``open_bins`` sequences, each sorted longest first so that short pieces fill the remaining gaps.
    Other columns pass through; existing placements are overwritten. Raises ``ValueError`` if a length is null or
    not between 1 and ``capacity``.
    """
    length = F.col("length")
    is_invalid = ~F.coalesce(length.between(1, capacity), F.lit(False))
    pieces, metrics = materialize_with_metrics(
        pieces.drop(*PLACEMENT_COLUMNS),
        tokens=F.sum(length),
        misfits=F.count_if(is_invalid),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}"
        )
    num_partitions = max(
        round(metrics["tokens"] / (capacity * open_bins * buckets_per_partition)), 1
    )
    num_buckets = max(
        math.ceil(metrics["tokens"] / (capacity * open_bins * num_partitions)), 1
    )

    def pack_partition(batches: Batches) -> Batches:
        current_partition, packer = None, None
        for batch in batches:
            placements = []
            for partition_id, size in zip(
                batch["stream"].to_pylist(), batch["row"].field("length").to_pylist()
            ):
                if partition_id != current_partition:
                    current_partition = partition_id
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(size)
                placements.append((bin_id * num_partitions + partition_id, offset))
            yield pa.record_batch(
                [batch["row"], *np.array(placements, np.int64).reshape(-1, 2).T],
                ["row", *PLACEMENT_COLUMNS],
            )

    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_partitions * num_buckets))
    bucketed = pieces.select(
        F.struct("*").alias("row"),
        (bucket % num_partitions).alias("stream"),
        bucket.alias("wave"),
    )
    sorted_pieces = bucketed.repartitionById(
        num_partitions, F.col("stream").cast("int")
    ).sortWithinPartitions(
        "stream", "wave", F.desc("row.length"), "row.doc_id", "row.piece"
    )
    schema = StructType(
        [
            bucketed.schema["row"],
            *(StructField(name, LongType()) for name in PLACEMENT_COLUMNS),
        ]
    )
    return sorted_pieces.mapInArrow(pack_partition, schema).select(
        "row.*", *PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces from ``tokenize_into_pieces`` into sequences.

    Returns one row per sequence with its ``ids``, its ``length`` and its ``pieces`` in order.
    """
    piece_struct = F.struct("offset", "doc_id", "piece", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(piece_struct)).alias("members")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.aggregate(
            "members.length", F.lit(0).cast("bigint"), lambda acc, length: acc + length
        ).alias("length"),
        F.transform("members", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
