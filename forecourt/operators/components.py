"""Connected components of a graph that is partitioned into tiles of bounded size.

Edges within each tile are merged first, with all tiles processed in parallel. The remaining cross-tile
edges are then merged per region. Two passes suffice regardless of the graph's diameter.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.workspace import materialize, materialize_measured

EDGES_PER_TASK = 2_000_000


def _label_components(
    edges: DataFrame, partition_keys: list[str], edge_count: int
) -> DataFrame:
    """Label each node with the lowest node id in its component. A component's edges must share ``partition_keys``."""

    def label_partition(partition: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [partition["left"].to_numpy(), partition["right"].to_numpy()],
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        return pa.table({"node": nodes, "component": nodes[parent]})

    task_count = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edge_count / EDGES_PER_TASK),
    )
    partitioned = edges.select(
        F.pmod(F.xxhash64(*partition_keys), F.lit(task_count)).alias("task"),
        "left",
        "right",
    )
    return partitioned.groupBy("task").applyInArrow(
        label_partition, "node bigint, component bigint"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with the lowest node id in its component as ``component``.

    ``edges`` has the endpoints ``left`` and ``right``, their tiles ``left_tile`` and ``right_tile``, and the
    ``region`` that contains both. Each tile, and each region's cross-tile edges, must fit in a single task.
    """
    same_tile = F.col("left_tile") == F.col("right_tile")
    edges, counts = materialize_measured(
        edges, inside=F.count_if(same_tile), across=F.count_if(~same_tile)
    )
    tile_labels = _label_components(
        edges.filter(same_tile), ["region", "left_tile"], counts["inside"]
    )
    if not counts["across"]:
        return tile_labels

    tile_labels = materialize(tile_labels)
    cross_tile_edges = edges.filter(~same_tile)
    for endpoint in ("left", "right"):
        joined = cross_tile_edges.join(
            tile_labels.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        cross_tile_edges = joined.withColumn(
            endpoint, F.coalesce("component", endpoint)
        ).drop("component")
    region_labels = materialize(
        _label_components(cross_tile_edges, ["region"], counts["across"])
    )
    relabelled = tile_labels.join(
        region_labels.toDF("component", "overall"), "component", "left"
    )
    return (
        relabelled.select("node", F.coalesce("overall", "component").alias("component"))
        .union(region_labels)
        .distinct()
    )
