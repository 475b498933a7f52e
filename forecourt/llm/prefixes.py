"""Find each string's longest common prefix (LCP) with any earlier string by sorting.

Among the strings that come earlier in the input, the one sharing the longest prefix with a given string is its
nearest predecessor or successor in sorted order (Crochemore and Ilie, "Computing longest previous factor in
linear time and applications", 2008).
"""

import numpy as np


def _find_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each rank, return the nearest preceding rank with a smaller position, and their LCP length.

    ``adjacent_lcp[rank]`` is the LCP length with ``rank - 1``. Uses pointer jumping until each pointer reaches a
    smaller position or its LCP length drops to 0.
    """
    pointers = np.arange(len(positions)) - 1
    lcp = adjacent_lcp.copy()
    active = np.flatnonzero((lcp > 0) & (positions[pointers] > positions))
    while len(active):
        targets = pointers[active]
        lcp[active], pointers[active] = (
            np.minimum(lcp[active], lcp[targets]),
            pointers[targets],
        )
        active = active[
            (lcp[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
    return pointers, lcp


def find_longest_previous_prefix(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of bytes, return its maximum LCP length with an earlier row, and the index of one such row.

    The index is undefined where the length is 0.
    """
    num_rows, width = strings.shape
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{width}").ravel())
    sorted_strings = strings[order]
    mismatches = np.ones((num_rows + 1, width + 1), bool)
    np.not_equal(
        sorted_strings[1:], sorted_strings[:-1], out=mismatches[1:num_rows, :width]
    )
    adjacent_lcp = mismatches.argmax(axis=1)

    prev_rank, prev_lcp = _find_previous_smaller(order, adjacent_lcp[:-1])
    next_rank, next_lcp = (
        result[::-1]
        for result in _find_previous_smaller(order[::-1], adjacent_lcp[:0:-1])
    )
    lengths = np.empty_like(order)
    match_indices = np.empty_like(order)
    lengths[order] = np.maximum(prev_lcp, next_lcp)
    match_indices[order] = np.where(
        prev_lcp >= next_lcp, order[prev_rank], order[::-1][next_rank]
    )
    return lengths, match_indices
