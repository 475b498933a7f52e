"""Encode documents as bags of passages, each with shape features (text statistics) and hashed word features."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    chain_hashes,
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from forecourt.llm.words import fingerprints, split_words

WORD_BUCKETS = 1 << 16

# The fraction of a passage's bytes in each class is a feature. Lower-case letters are the implicit remainder.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "other scripts": bytes(range(128, 256)),
}
SHORT_WORD, LONG_WORD = 3, 15
SHAPE_SIZE = len(BYTE_CLASSES) + 9


class Bags(NamedTuple):
    """Passage features for a batch of documents.

    ``passages`` holds each document's passage count, ``shapes`` and ``words`` each passage's shape features and
    word count, and ``buckets`` each word's hash bucket.
    """

    passages: np.ndarray
    shapes: np.ndarray
    words: np.ndarray
    buckets: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Bags":
        """Return the bags of the documents at ``doc_indices``."""
        passage_indices = concat_ranges(
            sizes_to_offsets(self.passages)[doc_indices], self.passages[doc_indices]
        )
        buckets = self.buckets[
            concat_ranges(
                sizes_to_offsets(self.words)[passage_indices],
                self.words[passage_indices],
            )
        ]
        return Bags(
            self.passages[doc_indices],
            self.shapes[passage_indices],
            self.words[passage_indices],
            buckets,
        )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def _count_distinct_per_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count the distinct 32-bit ``values`` in each group."""
    sorted_keys = np.sort((group_ids << 32) | values)
    return np.bincount(
        sorted_keys[np.diff(sorted_keys, prepend=-1) != 0] >> 32, minlength=num_groups
    )


def encode_passages(texts: pa.Array, passage_words: int) -> Bags:
    """Split each text evenly into passages of at most ``passage_words`` words and extract their features.

    A blank text yields one empty passage.
    """
    words = split_words(texts)
    passage_counts = np.maximum(-(-words.sizes // passage_words), 1)
    doc_idx = parent_indices(passage_counts)
    boundaries = (
        words.offsets[doc_idx]
        + concat_ranges(0, passage_counts)
        * words.sizes[doc_idx]
        // passage_counts[doc_idx]
    )
    boundaries = np.append(boundaries, len(words.ids))
    sizes = np.diff(boundaries)

    def sum_per_passage(vocab_values: np.ndarray) -> np.ndarray:
        return _segment_sums(vocab_values[words.ids], boundaries)

    data, offsets = flatten_bytes(words.vocabulary)
    lengths = np.diff(offsets)
    n_words = np.maximum(sizes, 1)
    n_bytes = np.maximum(sum_per_passage(lengths), 1)
    class_masks = (
        np.isin(np.arange(256), list(class_bytes))[data]
        for class_bytes in BYTE_CLASSES.values()
    )
    normalized_vocab = pc.ascii_lower(
        pc.ascii_trim(words.vocabulary, string.punctuation)
    )
    hashes = fingerprints(normalized_vocab)[words.ids]
    prev_hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
    prev_hashes[words.offsets] = 0
    bigrams = (chain_hashes(prev_hashes[:-1], hashes) >> 32).view(np.int64)
    unique_bigram_ratio = _count_distinct_per_group(
        bigrams, parent_indices(words.sizes), len(texts)
    ) / np.maximum(words.sizes, 1)
    shape_features = [
        *(
            sum_per_passage(_segment_sums(mask, offsets)) / n_bytes
            for mask in class_masks
        ),
        np.log1p(sizes),
        np.log(passage_counts)[doc_idx],
        np.log1p(n_bytes / n_words),
        sum_per_passage(lengths <= SHORT_WORD) / n_words,
        sum_per_passage(lengths >= LONG_WORD) / n_words,
        sum_per_passage(pc.binary_length(normalized_vocab).to_numpy() == 0) / n_words,
        _count_distinct_per_group(words.ids, parent_indices(sizes), len(sizes))
        / n_words,
        _segment_sums(prev_hashes[:-1] == hashes, boundaries) / n_words,
        unique_bigram_ratio[doc_idx],
    ]
    buckets = (hashes % WORD_BUCKETS).astype(np.uint16)
    return Bags(
        passage_counts,
        np.column_stack(shape_features).astype(np.float32),
        sizes,
        buckets,
    )
