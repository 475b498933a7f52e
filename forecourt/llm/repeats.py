"""Exact substring deduplication using longest previous factors over sorted suffixes.

A *window* is the first ``min_bytes`` bytes of a suffix, within one document. It is a duplicate if its longest
previous factor covers it entirely. A single task cannot sort all suffixes of a corpus, so they are partitioned by
*anchor* (minimizer), the minimum hash of the window's shorter substrings. Identical windows have the same anchor,
and adjacent windows usually share one, so they are shuffled together as a single *piece* of text.

1. Shuffle only the anchors. A window with a unique anchor cannot be a duplicate; the rest are candidates.
2. Extract the candidates' pieces and deduplicate them before the shuffle, keeping the first occurrence.
3. Repartition skewed anchors, such as those at the edge of a common passage, by longer anchors and finally by
   the whole window, so that every group fits in a task.
4. Sort the suffixes in each task and rule out candidates whose longest previous factor is too short.
5. Remove the bytes covered by the remaining candidates.

Hashes only determine which suffixes are compared. Matching uses the actual bytes, so the result is exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    Batches,
    to_binary_array,
    chain_hashes,
    chunk_rows,
    flatten_bytes,
    reduce_windows,
    map_batches,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches,
    rebatch_by_group,
    window_hashes,
)
from forecourt.llm.prefixes import find_longest_previous_prefix
from forecourt.llm.tables import (
    prepare_join_side,
    deduplicate_by_key,
    materialize,
    prepare_texts,
)
from forecourt.operators.frames import select_where, union_all
from forecourt.operators.skew import Lookup

SPANS = "spans array<struct<start: int, end: int>>"
WINDOWS_PER_PIECE, PIECES_PER_ANCHOR = 160, 500
# Batch sizes that keep hashing and sorting within the CPU cache.
HASHED_BYTES, SORTED_PIECES = 64 << 10, 128
ANCHORS_PER_FLUSH = 500_000
# Longer spans of candidate windows are split across multiple rows.
WINDOWS_PER_ROW = 1 << 20


class Pieces(NamedTuple):
    """Runs of windows sharing an anchor, each with its text's row index, start offset and window count."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    periodic: np.ndarray


def _find_pieces(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> Pieces:
    """Group consecutive windows by anchor, marking pieces that may contain internal repeats as periodic."""
    hashes = window_hashes(data, anchor_bytes).view(np.int64)
    anchors = reduce_windows(hashes, width - anchor_bytes + 1, np.minimum)
    has_window = np.diff(offsets) >= width
    starts = offsets[:-1][has_window]
    ends = offsets[1:][has_window] - width + 1
    boundaries = np.unique(
        np.concatenate([np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, starts, ends])
    )
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + width <= offsets[row + 1]
    run_idx, chunk_offsets, n_windows = chunk_rows(
        np.diff(boundaries)[in_bounds], WINDOWS_PER_PIECE
    )
    row = row[in_bounds][run_idx]
    pos = boundaries[:-1][in_bounds][run_idx] + chunk_offsets

    # A piece can only contain identical windows if its anchor occurs at more than one position.
    n_hashes = n_windows + width - anchor_bytes
    is_anchor = hashes[concat_ranges(pos, n_hashes)] == np.repeat(
        anchors[pos], n_hashes
    )
    is_periodic = (
        np.diff(np.searchsorted(np.flatnonzero(is_anchor), sizes_to_offsets(n_hashes)))
        > 1
    )
    return Pieces(anchors[pos], row, pos - offsets[row], n_windows, is_periodic)


def _extract_excerpts(df: DataFrame, spans: Column, width: int) -> DataFrame:
    """Extract the ``bytes`` of ``text`` covered by each span of windows, split into rows of bounded length."""

    def split_span(span: Column) -> Column:
        chunk_starts = F.sequence(
            span["start"], span["end"] - 1, F.lit(WINDOWS_PER_ROW)
        )
        return F.transform(chunk_starts, lambda start: span.withField("start", start))

    def slice_chunks(data: Column) -> Column:
        def slice_chunk(chunk: Column) -> Column:
            size = (
                F.least(chunk["end"] - chunk["start"], F.lit(WINDOWS_PER_ROW))
                + width
                - 1
            )
            return F.struct(
                chunk["start"].alias("start"),
                data.substr(chunk["start"] + 1, size).alias("bytes"),
            )

        return F.transform(F.flatten(F.transform(spans, split_span)), slice_chunk)

    # Pass the text as a lambda argument so it is cast to binary once, not once per excerpt.
    return df.select(
        "doc_id",
        F.inline(
            F.flatten(F.transform(F.array(F.col("text").cast("binary")), slice_chunks))
        ),
    )


def _find_candidate_runs(texts: DataFrame, width: int, anchor_bytes: int) -> DataFrame:
    """Return the ``[start, end)`` runs of windows whose anchor occurs more than once."""

    def flush(buffer: list[tuple]) -> tuple:
        anchor, doc_id, start, end, repeated = map(np.concatenate, zip(*buffer))
        _, first_idx, inverse, counts = np.unique(
            anchor, return_index=True, return_inverse=True, return_counts=True
        )
        # Key only one row per anchor by that anchor. The rest are known repeats and can go to any partition.
        key = chain_hashes(doc_id.view(np.uint64), start.view(np.uint64)).view(np.int64)
        key[first_idx] = anchor[first_idx]
        return key, doc_id, start, end, repeated | (counts[inverse] > 1)

    def emit_anchors(batches: Batches) -> Iterator[tuple]:
        buffer, n_buffered = [], 0
        for batch in split_batches(batches, "bytes", HASHED_BYTES):
            pieces = _find_pieces(*flatten_bytes(batch["bytes"]), width, anchor_bytes)
            doc_id = batch["doc_id"].to_numpy()[pieces.row]
            start = batch["start"].to_numpy()[pieces.row] + pieces.start
            buffer.append(
                (pieces.anchor, doc_id, start, start + pieces.windows, pieces.periodic)
            )
            n_buffered += len(start)
            if n_buffered >= ANCHORS_PER_FLUSH:
                yield flush(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield flush(buffer)

    n_windows = F.octet_length("text") - width + 1
    # Sort so that a task retried after executor loss sends each row to the same partition as before.
    texts = texts.filter(n_windows > 0).sortWithinPartitions("doc_id")
    excerpts = _extract_excerpts(
        texts, F.array(F.struct(F.lit(0).alias("start"), n_windows.alias("end"))), width
    )
    anchors = map_batches(
        excerpts,
        emit_anchors,
        "key bigint, doc_id bigint, start int, end int, repeated boolean",
    )
    with_counts = anchors.withColumn(
        "places", F.count("*").over(Window.partitionBy("key"))
    )
    return with_counts.filter(F.col("repeated") | (F.col("places") > 1)).select(
        "doc_id", "start", "end"
    )


def _deduplicate_pieces(
    excerpts: DataFrame, width: int, anchor_bytes: int
) -> DataFrame:
    """Split excerpts into pieces and deduplicate them, keeping the first occurrence and a count of ``copies``."""

    def extract_pieces(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "bytes", HASHED_BYTES):
            data, offsets = flatten_bytes(batch["bytes"])
            anchor, row, start, n_windows, _ = _find_pieces(
                data, offsets, width, anchor_bytes
            )
            sizes = n_windows + width - 1
            doc_id, base, copies = (
                batch[name].to_numpy()[row] for name in ("doc_id", "start", "copies")
            )
            yield anchor, to_binary_array(
                data[concat_ranges(offsets[row] + start, sizes)], sizes
            ), doc_id, base + start, copies

    pieces = map_batches(
        excerpts,
        extract_pieces,
        "anchor bigint, bytes binary, doc_id bigint, start int, copies bigint",
    )
    first_occurrence = F.min(F.struct("doc_id", "start")).alias("first")
    deduplicated = pieces.groupBy("anchor", "bytes").agg(
        first_occurrence, F.sum("copies").alias("copies")
    )
    return materialize(deduplicated.select("anchor", "bytes", "first.*", "copies"))


def _find_retained_runs(pieces: DataFrame, width: int, keep_first: bool) -> DataFrame:
    """Return the runs of windows to retain, found by sorting the suffixes of each anchor's ``pieces``."""

    def emit_retained_runs(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_group(batches, "anchor", SORTED_PIECES):
            batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            data, offsets = flatten_bytes(batch["bytes"])
            n_windows = np.diff(offsets) - width + 1
            piece_idx = parent_indices(n_windows)
            pos = concat_ranges(offsets[:-1], n_windows)
            match_len, match_idx = find_longest_previous_prefix(
                np.lib.stride_tricks.sliding_window_view(data, width)[pos]
            )
            is_duplicate = match_len == width
            if not keep_first:
                is_duplicate[match_idx[is_duplicate]] = True
                is_duplicate |= batch["copies"].to_numpy()[piece_idx] > 1

            piece_idx = piece_idx[~is_duplicate]
            pos = pos[~is_duplicate]
            run_starts = np.flatnonzero(np.diff(pos + piece_idx, prepend=-2) != 1)
            piece_idx = piece_idx[run_starts]
            sizes = np.diff(run_starts, append=len(pos))
            start = (
                batch["start"].to_numpy()[piece_idx]
                + pos[run_starts]
                - offsets[piece_idx]
            )
            yield batch["doc_id"].to_numpy()[piece_idx], start, start + sizes

    by_anchor = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(
        by_anchor, emit_retained_runs, "doc_id bigint, start int, end int"
    )


def _merge_runs(runs: DataFrame, end_padding: int) -> DataFrame:
    """Merge each document's runs into maximal ``spans`` of positive total ``weight``, extended by ``end_padding``."""

    def merge_intervals(doc_runs: list[dict]) -> list[tuple[int, int]]:
        events = sorted(
            event
            for run in doc_runs
            for event in ((run["start"], run["weight"]), (run["end"], -run["weight"]))
        )
        spans, total_weight = [], 0
        for (start, delta), (end, _) in zip(events, events[1:]):
            total_weight += delta
            if total_weight > 0 and start < end:
                spans.append(
                    (
                        spans.pop()[0] if spans and start <= spans[-1][1] else start,
                        end + end_padding,
                    )
                )
        return spans

    def merge_runs(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield batch["doc_id"], [
                merge_intervals(doc_runs.as_py()) for doc_runs in batch["runs"]
            ]

    runs_by_doc = runs.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "weight")).alias("runs")
    )
    return map_batches(runs_by_doc, merge_runs, f"doc_id bigint, {SPANS}").filter(
        F.size("spans") > 0
    )


def _find_removal_spans(
    texts: DataFrame, width: int, keep_first: bool, pieces_per_anchor: int
) -> DataFrame:
    """Return the byte ``spans`` to remove from each affected document, materialized for joining."""
    anchor_sizes = sorted({max(width // 3, 1), width - width // 16, width})
    span_bytes = F.size("spans") * 32
    candidate_runs = _find_candidate_runs(texts, width, anchor_sizes[0]).withColumn(
        "weight", F.lit(1)
    )
    candidates = prepare_join_side(_merge_runs(candidate_runs, 0), span_bytes)
    runs = [candidates.select("doc_id", F.inline("spans"), F.lit(1).alias("weight"))]

    excerpts = _extract_excerpts(
        texts.join(candidates, "doc_id"), F.col("spans"), width
    ).withColumn("copies", F.lit(1))
    for anchor_bytes in anchor_sizes:
        pieces = _deduplicate_pieces(excerpts, width, anchor_bytes)
        hot_anchors = Lookup(
            pieces.groupBy("anchor").count().filter(F.col("count") > pieces_per_anchor),
            ["anchor"],
        )
        is_last_pass = anchor_bytes == width or hot_anchors.table.isEmpty()
        if not is_last_pass:
            with_counts = hot_anchors.join(pieces, spread_by="doc_id", how="left")
            pieces = with_counts.filter(F.isnull("count"))
            excerpts = with_counts.filter(F.isnotnull("count"))
        runs.append(
            _find_retained_runs(pieces, width, keep_first).withColumn(
                "weight", F.lit(-1)
            )
        )
        if is_last_pass:
            break
    return prepare_join_side(_merge_runs(union_all(runs), width - 1), span_bytes)


def _slice_outside_spans(text: bytes, spans: list[dict]) -> list[bytes]:
    boundaries = [
        0,
        *(boundary for span in spans for boundary in (span["start"], span["end"])),
        None,
    ]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
) -> DataFrame:
    """Remove from each ``text`` every substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset, and may overlap. If ``keep_first`` is false, the
    first occurrence is removed too. Matches are computed on the original input and never cross document
    boundaries. ``pieces_per_anchor`` bounds task memory and does not affect the result.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``spans`` (maximal removed ``[start, end)`` ranges)
    and ``kept`` (the remaining bytes). Nothing is removed from texts that are null, empty or shorter than
    ``min_bytes``, and duplicate rows for one ``doc_id`` do not count as repeats.
    """

    def remove_byte_spans(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text"):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            retained = [
                b"".join(_slice_outside_spans(*pair))
                for pair in zip(texts, batch["spans"].to_pylist())
            ]
            yield batch["doc_id"], list(map(len, texts)), batch["spans"], retained

    texts = prepare_texts(docs)
    with_spans = texts.join(
        _find_removal_spans(texts, min_bytes, keep_first, pieces_per_anchor),
        "doc_id",
        "left",
    )
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    return map_batches(
        with_spans,
        remove_byte_spans,
        f"doc_id bigint, n_bytes bigint, {SPANS}, kept binary",
    )


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, pieces_per_anchor: int = PIECES_PER_ANCHOR
) -> DataFrame:
    """Remove repeats from ``text`` as in ``remove_repeats``, preserving first occurrences and all other columns.

    Multi-byte characters split by a span boundary are removed. Documents that removal leaves blank are dropped.
    """

    def remove_spans(text: str, spans: list[dict]) -> str:
        return "".join(
            part.decode(errors="ignore")
            for part in _slice_outside_spans(text.encode(), spans)
        )

    @F.arrow_udf("string")
    def clean_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                ranges and remove_spans(text.as_py(), ranges)
                for text, ranges in zip(texts, spans.to_pylist())
            ],
            pa.string(),
        )

    docs = deduplicate_by_key(docs, "doc_id", "text")
    spans = _find_removal_spans(prepare_texts(docs), min_bytes, True, pieces_per_anchor)
    with_spans = docs.select("doc_id", F.struct("*").alias("row")).join(
        spans, "doc_id", "left"
    )
    cleaned = with_spans.withColumn(
        "rest", clean_texts(F.when(F.isnotnull("spans"), F.col("row.text")), "spans")
    )
    should_keep = F.isnull("rest") | F.col("rest").rlike(r"\S")
    updated_row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    return select_where(cleaned, should_keep, updated_row.alias("row")).select("row.*")
