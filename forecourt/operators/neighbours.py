"""Find each point's k nearest neighbours within its group, without comparing all pairs.

A k-d tree built from a sample partitions the points into cells of roughly equal size, so a large
group is distributed across many tasks. Each point searches its own cell first. The few points
that are closer to a cell boundary than to those neighbours then search the cells beyond it.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import geometry
from forecourt.operators.frames import union_all
from forecourt.workspace import materialize, materialize_measured

cloudpickle.register_pickle_by_value(geometry)

CELL_POINTS = 200_000
SAMPLES_PER_CELL = 32
# Caps the sample collected to the driver. At 2 ** MAX_DEPTH cells, more data means larger cells.
MAX_DEPTH = 17
# Upper bound on the offset added to coordinates during search, so identical points can be split across cells.
JITTER = 1e-7
PAIR_SCHEMA = "id bigint, neighbour bigint, distance double"


def _choose_cells(
    points: DataFrame, axes: list[str], total: int
) -> tuple[np.ndarray, np.ndarray]:
    num_cells = max(
        total / CELL_POINTS,
        min(4 * points.sparkSession.sparkContext.defaultParallelism, total / 1000),
        1,
    )
    depth = min(math.ceil(math.log2(num_cells)), MAX_DEPTH)
    sample = (
        points.select(*axes)
        .sample(min(1.0, (SAMPLES_PER_CELL << depth) / max(total, 1)), seed=0)
        .toArrow()
    )
    return geometry.choose_kd_splits(
        np.column_stack([axis.to_numpy() for axis in sample.columns]), depth
    )


def _make_knn_search(
    coords: list[str], jittered_coords: list[str], count: int
) -> Callable:
    def search(queries: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        """Find each query point's nearest targets in its group. ``reach`` is the distance in jittered coordinates."""
        query_points = queries[jittered_coords].to_numpy()
        target_points = targets[jittered_coords].to_numpy()
        index_pairs = [np.empty((2, 0), int)]
        targets_by_group = targets.groupby("group").indices
        for group, query_rows in queries.groupby("group").indices.items():
            if (target_rows := targets_by_group.get(group)) is not None:
                nearest_idx = geometry.nearest(
                    query_points[query_rows], target_points[target_rows], count + 1
                )
                index_pairs.append(
                    (
                        np.repeat(query_rows, nearest_idx.shape[1]),
                        target_rows[nearest_idx].ravel(),
                    )
                )
        query_idx, target_idx = np.concatenate(index_pairs, axis=1)
        pairs = pd.DataFrame(
            {
                "id": queries["id"].to_numpy()[query_idx],
                "neighbour": targets["id"].to_numpy()[target_idx],
                "distance": np.linalg.norm(
                    queries[coords].to_numpy()[query_idx]
                    - targets[coords].to_numpy()[target_idx],
                    axis=1,
                ),
                "reach": np.linalg.norm(
                    query_points[query_idx] - target_points[target_idx], axis=1
                ),
            }
        )
        return pairs[pairs["id"] != pairs["neighbour"]]

    return search


def _make_local_cell_search(
    search: Callable, kd_splits: Broadcast, axes: list[str], count: int
) -> Callable:
    def search_local_cell(points: pd.DataFrame) -> pd.DataFrame:
        """Return neighbour pairs within a cell, plus a ``visit`` row for each other cell that may hold a nearer point.

        ``rank`` is final for points that need no cross-cell search, and 0 for the rest.
        """
        pairs = search(points, points).sort_values(["distance", "neighbour"])
        radius = (
            pairs.groupby("id")["reach"]
            .max(min_count=count)
            .reindex(points["id"])
            .fillna(np.inf)
        )
        positions = points[axes].to_numpy()
        margin = np.column_stack(
            [np.zeros(len(positions)), *[radius] * (len(axes) - 1)]
        )
        point_idx, cell_ids = geometry.find_overlapping_cells(
            *kd_splits.value, positions - margin, positions + margin
        )
        probes = pd.DataFrame(
            {"id": points["id"].to_numpy()[point_idx], "visit": cell_ids}
        )
        probes = probes[cell_ids != points["cell"].iloc[0]].assign(
            neighbour=0, distance=0.0, rank=0
        )
        rank = (pairs.groupby("id").cumcount() + 1).mask(
            pairs["id"].isin(probes["id"]), 0
        )
        return pd.concat(
            [pairs.drop(columns="reach").assign(rank=rank, visit=0), probes]
        )

    return search_local_cell


def nearest_neighbours(
    points: DataFrame, coords: Sequence[str], count: int
) -> DataFrame:
    """Return ``rank``, ``neighbour`` and ``distance`` for each ``id``'s ``count`` nearest neighbours in its ``group``.

    Distances are Euclidean and use the original coordinates. Neighbours whose distances differ by
    no more than a few times ``JITTER`` are effectively tied, and any of them may be chosen.
    """
    jittered = {
        f"shaken_{name}": F.col(name) + F.xxhash64("id", F.lit(name)) * (JITTER / 2**64)
        for name in coords
    }
    # The first axis separates groups: its range is far wider than the others, so it is split first.
    axes = {"group_axis": F.xxhash64("group").cast("double"), **jittered}
    with_axes, metrics = materialize_measured(
        points.withColumns(axes), total=F.count("*")
    )
    kd_splits = points.sparkSession.sparkContext.broadcast(
        _choose_cells(with_axes, list(axes), metrics["total"])
    )

    @F.pandas_udf("bigint")
    def assign_cell(*columns: pd.Series) -> pd.Series:
        positions = np.column_stack(columns)
        point_idx, cell_ids = geometry.find_overlapping_cells(
            *kd_splits.value, positions, positions
        )
        return pd.Series(cell_ids, index=point_idx).sort_index()

    search = _make_knn_search(list(coords), list(jittered), count)
    with_cells = materialize(with_axes.withColumn("cell", assign_cell(*axes)))
    local_results = materialize(
        with_cells.groupBy("cell").applyInPandas(
            _make_local_cell_search(search, kd_splits, list(axes), count),
            f"{PAIR_SCHEMA}, rank int, visit bigint",
        )
    )
    probes = with_cells.drop("cell").join(
        local_results.where("visit != 0").selectExpr("id", "visit AS cell"), "id"
    )
    targets = with_cells.toDF(*with_cells.columns).groupBy("cell")
    cross_cell_results = (
        probes.groupBy("cell")
        .cogroup(targets)
        .applyInPandas(search, f"{PAIR_SCHEMA}, reach double")
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour")
    )
    reranked = union_all(
        [local_results.where("visit = 0 AND rank = 0"), cross_cell_results]
    ).withColumn("rank", rank)
    return (
        union_all([local_results, reranked])
        .where(F.col("rank").between(1, count))
        .select("id", "rank", "neighbour", "distance")
    )
