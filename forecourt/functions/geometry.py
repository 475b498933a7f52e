"""Array routines for the nearest-neighbour search, run inside tasks on one cell's points."""

import numpy as np

LEAF_SIZE = 12
QUERY_BATCH_SIZE = 2048


def choose_kd_splits(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Halve ``sample`` again and again along its widest axis. Node n has the children 2n and 2n + 1."""
    axes = np.zeros(1 << depth, int)
    cuts = np.full(1 << depth, np.inf)
    parts = {1: sample}
    for node in range(1, 1 << depth):
        part = parts.pop(node)
        if len(part) > 1:
            axes[node] = np.ptp(part, axis=0).argmax()
            values = np.sort(part[:, axes[node]])
            if len(steps := np.flatnonzero(np.diff(values))):
                middle = steps[np.abs(steps + 1 - len(values) / 2).argmin()]
                cuts[node] = values[middle : middle + 2].mean()
        is_low = part[:, axes[node]] <= cuts[node]
        parts[2 * node], parts[2 * node + 1] = part[is_low], part[~is_low]
    return axes, cuts


def find_overlapping_cells(
    axes: np.ndarray, cuts: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a box's index and a cell that it touches. The boxes run from ``low`` to ``high``."""
    box = np.arange(len(low))
    node = np.ones(len(low), int)
    for _ in range(len(cuts).bit_length() - 1):
        left = low[box, axes[node]] <= cuts[node]
        right = high[box, axes[node]] > cuts[node]
        box = np.r_[box[left], box[right]]
        node = np.r_[2 * node[left], 2 * node[right] + 1]
    return box, node


def _build_bounding_box_tree(
    points: np.ndarray, leaf_size: int
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Halve the points level by level: each level's bounding boxes, and each leaf's points, padded with -1."""
    order, levels = np.arange(len(points)), []
    while True:
        edges = (np.arange((1 << len(levels)) + 1) * len(points)) >> len(levels)
        low, high = (
            extreme.reduceat(points[order], edges[:-1])
            for extreme in (np.minimum, np.maximum)
        )
        levels.append((low, high))
        sizes = np.diff(edges)
        if sizes.min() < 2 * leaf_size:
            places = edges[:-1, None] + np.arange(sizes.max())
            return levels, np.where(
                places < edges[1:, None], order.take(places, mode="clip"), -1
            )
        box = np.repeat(np.arange(len(sizes)), sizes)
        order = order[
            np.lexsort((points[order, (high - low).argmax(axis=1)[box]], box))
        ]


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return sum(vectors[..., axis] ** 2 for axis in range(vectors.shape[-1]))


def _squared_distance_to_box(
    spots: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return _squared_norm(np.clip(spots, low, high) - spots)


def nearest(queries: np.ndarray, points: np.ndarray, count: int) -> np.ndarray:
    """One row per query: the indices of its ``count`` nearest points, or of all if there are fewer."""
    count = min(count, len(points))
    levels, leaves = _build_bounding_box_tree(points, max(LEAF_SIZE, count))
    padded = np.vstack([points, np.full(points.shape[1], np.inf)])[leaves]

    def search(spots: np.ndarray) -> np.ndarray:
        # The most promising leaf bounds the distance; then every box within that bound is opened.
        box = np.zeros(len(spots), int)
        for low, high in levels[1:]:
            box = 2 * box + (
                _squared_distance_to_box(spots, low[2 * box + 1], high[2 * box + 1])
                < _squared_distance_to_box(spots, low[2 * box], high[2 * box])
            )
        bound = np.sort(_squared_norm(padded[box] - spots[:, None]))[:, count - 1]
        query = np.arange(len(spots))
        box = np.zeros(len(spots), int)
        for low, high in levels[1:]:
            query = np.repeat(query, 2)
            box = (2 * box[:, None] + [0, 1]).ravel()
            at = spots.take(query, 0)
            low = low.take(box, 0)
            high = high.take(box, 0)
            np.minimum.at(bound, query, _squared_norm(np.maximum(at - low, high - at)))
            is_near = _squared_distance_to_box(at, low, high) <= bound[query]
            query, box = query[is_near], box[is_near]
        squares = _squared_norm(padded[box] - spots[query, None])
        pair, place = np.nonzero(squares <= bound[query, None])
        ranked = leaves[box[pair], place][
            np.lexsort((squares[pair, place], query[pair]))
        ]
        return ranked[
            np.searchsorted(query[pair], np.arange(len(spots)))[:, None]
            + np.arange(count)
        ]

    return np.vstack(
        [
            search(queries[at : at + QUERY_BATCH_SIZE])
            for at in range(0, len(queries), QUERY_BATCH_SIZE)
        ]
    )
