"""Traverse chains of links by pointer jumping, in O(log n) iterations for a chain of length n."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import union_all
from forecourt.operators.skew import join_skewed_groups
from forecourt.workspace import materialize_measured


def traverse_links(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``start``, with the minimum number of ``hops`` to it.

    ``start_nodes`` has a ``start`` column; ``links`` maps each ``node`` to its single ``successor``.
    Each iteration jumps ahead from all nodes visited so far, then doubles the stride. A traversal
    adds no new nodes once it reaches the end of its chain or completes a cycle.
    """
    # Visits and jumps are advanced by the same join, so they share one DataFrame.
    visits = start_nodes.selectExpr(
        "true AS is_visit", "start AS origin", "start AS node", "0 AS hops"
    )
    jumps = links.filter("successor IS NOT NULL").selectExpr(
        "false", "node", "successor", "1"
    )
    paths = visits.union(jumps)
    stride = 1
    max_hops = 0
    while max_hops == stride - 1:
        jumps = paths.filter("NOT is_visit").selectExpr(
            "origin AS node", "node AS target"
        )
        advanced = paths.join(jumps, "node").selectExpr(
            "is_visit", "origin", "target AS node", f"hops + {stride} AS hops"
        )
        grouped_paths = advanced.unionByName(paths.filter("is_visit")).groupBy(
            "is_visit", "origin", "node"
        )
        paths, metrics = materialize_measured(
            grouped_paths.agg(F.min("hops").alias("hops")),
            longest=F.expr("max(if(is_visit, hops, null))"),
        )
        stride, max_hops = 2 * stride, metrics["longest"]
    return paths.filter("is_visit").selectExpr("origin AS start", "node", "hops")


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Return each ``node`` with the terminal node of its chain as its ``successor``. ``links`` must be acyclic.

    Many chains may converge on one node, so resolved chains leave the active set and remaining hot keys are salted.
    """
    active = links.select("node", "successor")
    resolved = []
    jumps = active.toDF("successor", "further")
    while True:
        successors = (
            active.groupBy("successor").count().join(jumps, "successor", "left")
        )
        advanced = join_skewed_groups(
            active, successors, ["successor"], size="count", spread_by="node"
        )
        advanced, metrics = materialize_measured(advanced, going=F.count("further"))
        resolved.append(advanced.filter("further IS NULL").select("node", "successor"))
        if not metrics["going"]:
            return union_all(resolved)
        active = advanced.filter("further IS NOT NULL").selectExpr(
            "node", "further AS successor"
        )
        jumps = union_all([active, *resolved]).toDF("successor", "further")
