"""Compute the connected components of an arbitrary graph by contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import Batches, map_batches
from forecourt.llm.tables import materialize, materialize_with_metrics
from forecourt.operators.skew import Lookup

EDGES_PER_TASK = 1_000_000


def _merge_share(batches: Batches) -> Iterator[tuple]:
    """Label each node in a partition with the smallest node ID reachable through that partition's edges."""
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            [edges["left"].to_numpy(), edges["right"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        labels = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
            while (labels[labels] != labels).any():
                labels = labels[labels]
            endpoints = labels[endpoints]
        yield nodes, nodes[labels]


def relabel(members: DataFrame, mapping: DataFrame, spread_by: str) -> DataFrame:
    """Remap ``component`` in ``members`` using ``mapping`` (``node``, ``component``), keeping unmapped values."""
    joined = Lookup(mapping.toDF("component", "merged"), ["component"]).join(
        members, spread_by=spread_by, how="left"
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        *members.columns
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return each ``node`` in ``edges`` (``left``, ``right``) with its ``component``, the smallest reachable node ID.

    Each task contracts a bounded partition of the edges. Nodes shared between partitions connect the local
    components into a smaller graph, which is solved recursively. Each edge is keyed by a random endpoint, so chains
    shrink by a constant factor per round. Range partitioning splits a high-degree node's edges across tasks.
    """
    edges, metrics = materialize_with_metrics(edges.select("left", "right"))
    num_partitions = max(math.ceil(metrics["rows"] / links_per_task), 1)
    endpoint_hashes = F.xxhash64("left", F.lit(seed)), F.xxhash64("right", F.lit(seed))
    partitioned = edges.repartitionByRange(
        num_partitions, F.least(*endpoint_hashes), F.greatest(*endpoint_hashes)
    )
    local_labels = materialize(
        map_batches(partitioned, _merge_share, "node bigint, component bigint")
    )
    if num_partitions == 1:
        return local_labels

    min_labels = materialize(
        local_labels.groupBy("node").agg(F.min("component").alias("component"))
    )
    contracted_edges = local_labels.toDF("node", "left").join(
        min_labels.toDF("node", "right"), "node"
    )
    contracted_edges = (
        contracted_edges.filter(F.col("left") != F.col("right"))
        .select("left", "right")
        .distinct()
    )
    return materialize(
        relabel(
            min_labels,
            connected_components(contracted_edges, links_per_task, seed + 1),
            "node",
        )
    )
