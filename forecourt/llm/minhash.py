"""Word shingling, MinHash labels for an LSH forest, and exact Jaccard similarity checks."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    GOLDEN,
    chain_hashes,
    mix_bits,
    sizes_to_offsets,
    concat_ranges,
    window_hashes,
)
from forecourt.llm.words import split_lowercase_words

# Number of one-byte MinHash values that follow the root prefix in a label.
BRANCH_DEPTH = 6
# Target per-tree collision probability for a pair exactly at the similarity threshold. Determines the root depth.
ROOT_SHARE = 0.36
SAMPLES_PER_VALUE = 7


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two documents match if their sets of ``words``-word shingles have at least ``percent`` Jaccard similarity.
    The number of trees is chosen so that a matching pair shares no root (LSH bucket) with probability at most
    ``miss``. Shingles are compared by 64-bit fingerprints.
    """

    percent: int = 80
    words: int = 5
    miss: float = 1e-6

    @property
    def root_depth(self) -> int:
        """The minimum number of leading MinHash values that a candidate pair must share."""
        return max(int(math.log(ROOT_SHARE) / math.log(min(self.percent, 95) / 100)), 1)

    @property
    def trees(self) -> int:
        """The number of trees in the LSH forest."""
        return math.ceil(
            math.log(self.miss)
            / math.log1p(-((min(self.percent, 99) / 100) ** self.root_depth))
        )

    def links(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard threshold. ``total_size`` is the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text shorter than the shingle size yields one shingle, and a text with no words yields none.
        """
        words = split_lowercase_words(texts)
        # Zero padding keeps shingles from crossing text boundaries and completes the single shingle of a short text.
        starts = words.offsets[:-1] + self.words * np.arange(len(texts))
        padded = np.zeros(len(words.ids) + self.words * len(texts), np.uint64)
        padded[concat_ranges(starts, words.sizes)] = words.fingerprints()
        shingles = window_hashes(padded, self.words)
        counts = np.maximum(words.sizes - self.words + 1, words.sizes > 0)
        sorted_hashes = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        )
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_hashes
        ]

    def labels(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the root hash and the branch bytes (packed into one integer) for each set and tree.

        Each round hashes the shingles into signature bins, and a bin keeps the minimum hash from the earliest
        round (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017). The cost therefore scales with
        the sum of the set and signature sizes rather than their product.
        """
        depth = self.root_depth + BRANCH_DEPTH
        num_bins = self.trees * depth
        signatures = np.full(
            (len(shingle_sets), num_bins), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(signatures, shingle_sets):
            if len(shingles):
                rounds = np.arange(
                    math.ceil(SAMPLES_PER_VALUE * num_bins / len(shingles)),
                    dtype=np.uint64,
                )[:, None]
                hashes = mix_bits(shingles + rounds * GOLDEN)
                bin_ids = (((hashes & 0xFFFFFFFF) * num_bins) >> 32).view(np.int64)
                np.minimum.at(
                    signature,
                    bin_ids.ravel(),
                    ((rounds << 48) | (hashes >> 16)).ravel(),
                )

        values = mix_bits(signatures).reshape(len(shingle_sets), self.trees, depth)
        root = np.arange(self.trees, dtype=np.uint64)
        branch = np.uint64(0)
        for level in range(self.root_depth):
            root = chain_hashes(
                np.broadcast_to(root, values.shape[:2]), values[:, :, level]
            )
        for level in range(self.root_depth, depth):
            branch = (branch << 8) | (values[:, :, level] & 0xFF)
        return root.view(np.int64), branch.view(np.int64)

    def joining_links(
        self, texts: pa.Array, component_ids: np.ndarray, split_index: int
    ) -> list[tuple[int, int]]:
        """Return a minimal set of edges that connects the components containing matching texts.

        Only texts that share a root are compared. If ``split_index`` is nonzero, they must also be on opposite
        sides of that index.
        """
        shingle_sets = self.shingle_sets(texts)
        roots, component_ids = self.labels(shingle_sets)[0], component_ids.copy()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_ids = np.split(shingle_ids, sizes_to_offsets(sizes)[1:-1])
        in_current_set = np.zeros(len(vocabulary), bool)
        edges = []
        for row in range(split_index, len(shingle_sets)):
            earlier = slice(split_index or row)
            can_match = self.links(
                np.minimum(sizes[earlier], sizes[row]), sizes[earlier] + sizes[row]
            )
            candidates = np.flatnonzero(
                can_match & (component_ids[earlier] != component_ids[row])
            )
            candidates = candidates[(roots[candidates] == roots[row]).any(axis=1)]
            if not len(candidates):
                continue
            in_current_set[shingle_ids[row]] = True
            hits = in_current_set[
                np.concatenate(
                    [shingle_ids[candidate] for candidate in candidates.tolist()]
                )
            ]
            in_current_set[shingle_ids[row]] = False
            overlaps = np.add.reduceat(
                hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matched_ids = np.unique(
                component_ids[
                    candidates[self.links(overlaps, sizes[candidates] + sizes[row])]
                ]
            )
            edges += [
                (int(component_ids[row]), matched_id)
                for matched_id in matched_ids.tolist()
            ]
            component_ids[np.isin(component_ids, matched_ids)] = component_ids[row]
        return edges
