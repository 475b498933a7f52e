"""Find benchmark items in documents, including copies with changed numbers, names or units.

Items and documents are converted to templates and joined on the hashes of their token windows. For each document
and item, the aligned matching windows map the document's values to the item's slots. A re-parameterised question
maps them one to one: a repeated name stays repeated in the copy, and distinct names stay distinct. Windows are also
joined on their literal tokens, which finds copies with different capitalisation and items that contain only numbers.
No window is excluded for having too many placeholders: the plain-word threshold that guards against false positives
is applied to the whole passage.

A replacement value may have more or fewer words than the original, so texts also get a *joined* view, which merges
adjacent placeholders of the same kind into one slot. It can't replace the unmerged view, because adjacent
placeholders may be unrelated.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm import templates
from forecourt.llm.arrays import (
    Batches,
    to_list_array,
    map_batches,
    split_batches,
    window_hashes,
)
from forecourt.llm.tables import deduplicate_by_key, materialize, prepare_texts
from forecourt.llm.words import CachedWordEncoder
from forecourt.operators.skew import Lookup

# Document windows are prefiltered with a Bloom filter of the benchmark's windows, capped at 32 MiB.
BITS_PER_WINDOW, MAX_BITMAP_BITS = 512, 1 << 28
WORD_CACHE_SIZE = 1 << 19
SPELLED, TEMPLATE, JOINED = range(3)

# Takes the window hashes, window width and text offsets, and returns the positions of the windows to emit.
WindowSelector = Callable[[np.ndarray, int, np.ndarray], np.ndarray]


def _iter_token_views(
    tokens: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (view ID, normalised tokens to hash, tokens, offsets) for each view of the texts."""
    yield SPELLED, templates.to_literal_tokens(tokens), tokens, offsets
    yield TEMPLATE, templates.to_template_tokens(tokens), tokens, offsets
    tokens, offsets = templates.merge_value_tokens(tokens, offsets)
    yield JOINED, templates.to_template_tokens(tokens), tokens, offsets


def _extract_windows(
    texts: DataFrame, widths: list[int], selector: WindowSelector
) -> DataFrame:
    """Return the ``key``, ``start`` and ``tokens`` of the selected windows for each (id, text) and ``view``."""

    def generate_windows(batches: Batches) -> Iterator[tuple]:
        tokenize = CachedWordEncoder(templates.typed_tokens, slots=WORD_CACHE_SIZE)
        for batch in split_batches(batches, "text"):
            for view, normalized, tokens, offsets in _iter_token_views(
                *tokenize(batch["text"])
            ):
                for width in widths:
                    # Mix in the width: in a run of identical placeholders, different widths would otherwise collide.
                    keys = window_hashes(normalized, width) ^ np.uint64(
                        width << 2 | view
                    )
                    starts = selector(keys, width, offsets)
                    rows = np.searchsorted(offsets, starts, "right") - 1
                    content = tokens[starts[:, None] + np.arange(width)]
                    valid = starts + width <= offsets[rows + 1]
                    if view == TEMPLATE:
                        # A template window without placeholders duplicates the literal window.
                        valid &= (content & templates.KIND_MASK).any(axis=1)
                    starts, rows = starts[valid], rows[valid]
                    content = to_list_array(
                        content[valid].view(np.int64).ravel(),
                        np.full(len(starts), width),
                    )
                    location = (
                        batch["id"].take(rows),
                        starts - offsets[rows],
                        np.diff(offsets)[rows],
                    )
                    yield keys[starts].view(np.int64), np.full(
                        len(starts), view
                    ), content, *location

    schema = (
        "key bigint, view int, tokens array<bigint>, id bigint, start int, size int"
    )
    return map_batches(texts.toDF("id", "text"), generate_windows, schema)


def _extract_item_windows(
    items: DataFrame, window: int, min_item_tokens: int
) -> DataFrame:
    """Return all windows of the benchmark items. An item shorter than ``window`` forms a single window."""

    def select_item_windows(
        keys: np.ndarray, width: int, offsets: np.ndarray
    ) -> np.ndarray:
        return (
            np.arange(len(keys))
            if width == window
            else offsets[:-1][np.diff(offsets) == width]
        )

    windows = _extract_windows(
        items,
        list(range(min(min_item_tokens, window), window + 1)),
        select_item_windows,
    )
    return windows.toDF(
        "key", "item_view", "item_tokens", "item_id", "item_start", "item_size"
    )


def _extract_candidate_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return document windows that may be in ``item_windows``, with no false negatives and few false positives."""
    count, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("item_tokens"))
    ).first()
    num_words = (
        min(1 << (BITS_PER_WINDOW * (count + 1)).bit_length(), MAX_BITMAP_BITS) // 64
    )
    # Blocked Bloom filter: each key sets two bits in one 64-bit word of the bitmap.
    bits = F.expr(
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    word_idx = F.shiftright("key", 12).bitwiseAND(num_words - 1)
    nonzero_words = (
        item_windows.groupBy(word_idx.alias("place"))
        .agg(F.bit_or(bits).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_words, np.uint64)
    bitmap[nonzero_words["place"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def probe_bloom_filter(keys: np.ndarray, *_) -> np.ndarray:
        word = broadcast_bitmap.value[((keys >> 12) & (num_words - 1)).view(np.int64)]
        return np.flatnonzero((word >> (keys & 63)) & (word >> ((keys >> 6) & 63)) & 1)

    return _extract_windows(
        texts, sorted(widths), probe_bloom_filter
    ).withColumnRenamed("id", "doc_id")


def _is_plain_word(token: Column) -> Column:
    return token.bitwiseAND(int(templates.KIND_MASK)) == templates.WORD


def _match_windows(index: Lookup, windows: DataFrame) -> DataFrame:
    """Join the document ``windows`` to the matching item windows.

    Placeholder-only windows would explode the join by matching every position in a numeric table to every such
    position in the items. A passage needs a plain word, so they are joined only at alignments found by other windows.
    """

    def is_placeholder_only(view_col: str, tokens_col: str) -> Column:
        return (F.col(view_col) != SPELLED) & ~F.exists(tokens_col, _is_plain_word)

    placeholder_item_windows = index.table.filter(
        is_placeholder_only("item_view", "item_tokens")
    )
    placeholder_only = is_placeholder_only("view", "tokens")
    if placeholder_item_windows.isEmpty():
        return index.join(windows, spread_by="doc_id")
    windows = materialize(windows)
    hits = index.join(windows.filter(~placeholder_only), spread_by="doc_id")
    shifts = hits.select(
        "doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("shift")
    ).distinct()
    expected = shifts.join(placeholder_item_windows, "item_id").withColumn(
        "start", F.col("shift") + F.col("item_start")
    )
    return hits.unionByName(
        expected.drop("shift").join(
            windows.filter(placeholder_only), ["doc_id", "start", "key"]
        )
    )


def _aggregate_passages(hits: DataFrame) -> DataFrame:
    """Compute matched token counts, plain-word counts and slot consistency per document, item, joined flag and shift."""
    token_pairs = hits.select(
        "doc_id",
        "item_id",
        "item_size",
        "item_start",
        "view",
        (F.col("start") - F.col("item_start")).alias("shift"),
        F.posexplode(F.arrays_zip("item_tokens", "tokens")).alias("step", "pair"),
    )
    position = F.col("item_start") + F.col("step")
    is_literal = F.col("view") == SPELLED
    is_plain = _is_plain_word(F.col("pair.item_tokens"))
    slot_pair = F.when(~is_literal & ~is_plain, F.col("pair"))
    is_joined = (F.col("view") == JOINED).alias("joined")
    passages = token_pairs.groupBy(
        "doc_id", "item_id", "item_size", is_joined, "shift"
    ).agg(
        F.size(F.collect_set(position)).alias("matched"),
        F.size(F.collect_set(F.when(is_literal, position))).alias("verbatim"),
        F.size(F.collect_set(F.when(is_plain, position))).alias("plain"),
        F.collect_set(slot_pair).alias("fillings"),
    )

    def count_distinct_values(field: str) -> Column:
        return F.size(F.array_distinct(f"fillings.{field}"))

    # The mapping is one to one if and only if each side has as many distinct values as there are distinct pairs.
    consistency = F.try_divide(
        F.least(count_distinct_values("item_tokens"), count_distinct_values("tokens")),
        F.size("fillings"),
    )
    num_changed = F.size(
        F.filter("fillings", lambda pair: pair["item_tokens"] != pair["tokens"])
    )
    return passages.withColumns(
        {
            "consistency": F.coalesce(consistency, F.lit(1.0)),
            "changed_slots": num_changed,
        }
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.5,
    min_consistency: float = 0.9,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Find full or partial occurrences of ``benchmark`` items (``item_id``, ``text``) in documents.

    Matching windows of ``window`` tokens must cover ``min_tokens`` tokens of the item, or the fraction ``min_share``
    of it, either literally or as templates with a slot consistency of at least ``min_consistency`` (1 means one to
    one). Placeholders alone match any list of numbers or names, so a template match must either contain half a
    window of plain words, or cover an entire item that is at least one window long and contains a plain word.
    Items shorter than ``min_item_tokens`` tokens, including null and empty ones, are ignored as too generic.
    Items are deduplicated by text, keeping the lowest ID.

    Returns one row per match: ``doc_id``, ``item_id``, ``start`` (the document token offset where the item would
    begin), ``matched_tokens``, ``item_tokens``, ``changed_slots`` (distinct replaced values) and ``consistency``. If
    the joined view covers more of an item, its matches are reported, and a multi-word value counts as one token.
    """
    items = deduplicate_by_key(
        benchmark.select(F.col("item_id").cast("bigint"), "text"), "item_id", "text"
    )
    items = (
        items.filter(F.isnotnull("text"))
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    index = Lookup(
        _extract_item_windows(items.select("item_id", "text"), window, min_item_tokens),
        ["key"],
    )
    passages = _aggregate_passages(
        _match_windows(
            index, _extract_candidate_windows(prepare_texts(docs), index.table)
        )
    )

    threshold = F.least(F.lit(min_tokens), F.col("item_size") * min_share)
    is_full_match = F.col("matched") >= F.greatest("item_size", F.lit(window))
    has_enough_words = (2 * F.col("plain") >= F.least("item_size", F.lit(window))) | (
        is_full_match & (F.col("plain") > 0)
    )
    is_template_match = (
        has_enough_words
        & (F.col("matched") >= threshold)
        & (F.col("consistency") >= min_consistency)
    )
    matches = passages.filter((F.col("verbatim") >= threshold) | is_template_match)
    use_joined_view = F.max_by(
        "joined", F.struct(F.col("matched") / F.col("item_size"), ~F.col("joined"))
    )
    matches = matches.withColumn(
        "reported", use_joined_view.over(Window.partitionBy("doc_id", "item_id"))
    )
    return matches.filter("joined = reported").select(
        "doc_id",
        "item_id",
        F.col("shift").alias("start"),
        F.col("matched").alias("matched_tokens"),
        F.col("item_size").alias("item_tokens"),
        "changed_slots",
        "consistency",
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Run ``find_benchmark_matches`` with ``settings`` and aggregate the matches by document.

    Returns one row per document: ``doc_id``, ``contaminated``, the matched ``item_ids``, the ``matched_tokens`` of
    its longest match, and whether any match is ``reparameterised``. Null and empty texts are never flagged.
    """
    doc_matches = (
        find_benchmark_matches(docs, benchmark, **settings)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.max("changed_slots").alias("changed_slots"),
        )
    )
    doc_ids = docs.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    return doc_ids.join(doc_matches, "doc_id", "left").select(
        "doc_id",
        F.isnotnull("item_ids").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("matched_tokens", F.lit(0)).alias("matched_tokens"),
        (F.coalesce("changed_slots", F.lit(0)) > 0).alias("reparameterised"),
    )
