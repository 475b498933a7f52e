"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from a table of counts.

A byte is eight binary decisions. Each decision, given the bits before it, has a tree whose nodes are the
contexts of 0 to ``depth`` preceding bytes. A node holds a Krichevsky-Trofimov estimate, and weighs it against its
children's by how well each explains the training counts. A byte's probability is that mixture over all depths.

A *gram* is a byte with its context as one integer, the byte lowest and the farthest context byte highest. A node
is written alike, with a leading 1 and the bits decided so far in place of the byte. So masking the top byte of a
node gives its parent.

The two deepest levels hold most nodes. Tasks weigh them, in subtrees that the number of byte values bounds whatever
the corpus. The levels above are tables: each is summed from the one below, and then mixed by a join to the one
above. A node has at most 256 children, so neither step has a hot key.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import Batches, map_batches, rebatch_by_group
from forecourt.llm.tables import materialize

TASK_LEVELS, MAX_DEPTH = 2, 6
GRAMS_PER_BATCH = 20_000
# Stirling's series is taken this far up, where it is exact to ten digits.
STIRLING_SHIFT = 10

Numbers = np.ndarray | Column


class Nodes(NamedTuple):
    """Nodes with their counts of zeros and ones, and the log of the weighted probability of those bits."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None


class Level(NamedTuple):
    """The nodes of one depth: each deeper node's ``parent`` here, their ``weight`` and ``estimates`` of 0 and 1."""

    parent: np.ndarray
    weight: np.ndarray
    estimates: np.ndarray


def _log_gamma(x: Numbers, log: Callable) -> Numbers:
    y = x + STIRLING_SHIFT
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (y * y)) / (y * y)) / y
    skipped = math.prod(x + step for step in range(STIRLING_SHIFT))
    return (y - 0.5) * log(y) - y + math.log(2 * math.pi) / 2 + series - log(skipped)


def _log_kt_probability(zeros: Numbers, ones: Numbers, log: Callable) -> Numbers:
    """The log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    of_counts = _log_gamma(zeros + 0.5, log) + _log_gamma(ones + 0.5, log)
    return of_counts - _log_gamma(zeros + ones + 1, log) - math.log(math.pi)


def _weight_ancestors(nodes: Nodes, depths: range) -> tuple[list[Level], Nodes]:
    """Weigh the ancestors of ``nodes`` at each of the falling ``depths``; returns them, and the last as nodes."""
    levels = []
    for depth in depths:
        keys, parent = np.unique(
            nodes.keys & (256 ** (depth + 1) - 1), return_inverse=True
        )
        zeros = np.bincount(parent, nodes.zeros)
        ones = np.bincount(parent, nodes.ones)
        own = _log_kt_probability(zeros, ones, np.log)
        deeper = (
            own
            if nodes.log_weighted is None
            else np.bincount(parent, nodes.log_weighted)
        )
        both = np.logaddexp(own, deeper)
        weight = np.ones_like(own) if nodes.log_weighted is None else np.exp(own - both)
        levels.append(
            Level(
                parent, weight, np.array([zeros + 0.5, ones + 0.5]) / (zeros + ones + 1)
            )
        )
        nodes = Nodes(keys, zeros, ones, both - math.log(2))
    return levels, nodes


def _mixture(levels: list[Level]) -> tuple[np.ndarray, np.ndarray]:
    """For each node below ``levels``: their weighted estimates of 0 and 1, and the weight left for deeper ones."""
    mixed, rest = 0.0, 1.0
    for parent, weight, estimates in reversed(levels):
        mixed = (mixed + rest * weight * estimates).take(parent, axis=1)
        rest = (rest * (1 - weight))[parent]
    return mixed, rest


def _iter_bit_decisions(batch: pa.RecordBatch) -> Iterator[tuple[Nodes, np.ndarray]]:
    """For each of a byte's eight decisions, the deepest node of every gram and the bit that the gram has there."""
    grams = batch["gram"].to_numpy()
    counts = batch["count"].to_numpy().astype(np.float64)
    for shift in range(8, 0, -1):
        bit = (grams >> (shift - 1)) & 1
        yield Nodes(
            (grams & ~0xFF) | ((grams & 0xFF | 0x100) >> shift),
            counts * (1 - bit),
            counts * bit,
            None,
        ), bit


def _upper_mixture(children: DataFrame, depth: int) -> DataFrame:
    """``_mixture`` as a table: ``of_zero``, ``of_one`` and ``rest`` for the parents of ``children``, at ``depth``."""
    sums = (F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
    level = children.groupBy((F.col("node") % 256 ** (depth + 1)).alias("node")).agg(
        *sums
    )
    level = level.withColumn(
        "own", _log_kt_probability(F.col("zeros"), F.col("ones"), F.ln)
    )
    level = level.selectExpr(
        "*",
        "greatest(own, log_weighted) + log1p(exp(-abs(own - log_weighted))) AS total",
    )
    level = materialize(
        level.selectExpr(
            "node",
            "zeros",
            "ones",
            "exp(own - total) weight",
            "total - ln(2) log_weighted",
        )
    )
    if depth:
        above = _upper_mixture(level, depth - 1).withColumnRenamed("node", "parent")
        level = level.withColumn("parent", F.col("node") % 256**depth).join(
            above, "parent"
        )
    else:
        level = level.selectExpr("*", "0D AS of_zero", "0D AS of_one", "1D AS rest")
    return level.selectExpr(
        "node",
        "of_zero + rest * weight * (zeros + 0.5) / (zeros + ones + 1) AS of_zero",
        "of_one + rest * weight * (ones + 0.5) / (zeros + ones + 1) AS of_one",
        "rest * (1 - weight) AS rest",
    )


def gram_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """For each distinct ``gram`` with its training ``count``, which may be 0, the ``log10`` probability of its byte.

    The column ``seen`` is handed through.
    """
    if not TASK_LEVELS <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from {TASK_LEVELS} to {MAX_DEPTH} bytes")
    upper_depth = depth - TASK_LEVELS
    task_depths = range(depth, upper_depth, -1)
    upper_nodes = 256 ** (upper_depth + 1)

    def by_subtree(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("subtree", F.shiftright(F.col("gram") % upper_nodes, 8))
        return rows.repartition("subtree").sortWithinPartitions("subtree")

    def weigh_subtrees(batches: Batches) -> Iterator[Nodes]:
        for batch in rebatch_by_group(batches, "subtree", GRAMS_PER_BATCH):
            for leaves, _ in _iter_bit_decisions(batch):
                yield _weight_ancestors(leaves, task_depths)[1]

    def mix_depths(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_group(batches, "subtree", GRAMS_PER_BATCH):
            above, batch = batch.filter(batch["rest"].is_valid()).sort_by(
                "gram"
            ), batch.filter(batch["rest"].is_null())
            nodes, rest, *estimates = (
                above[name].to_numpy() for name in ("gram", "rest", "of_zero", "of_one")
            )
            probability, estimates = 1.0, np.array(estimates)
            for leaves, bit in _iter_bit_decisions(batch):
                of_zero, of_one = _mixture(_weight_ancestors(leaves, task_depths)[0])[0]
                node = np.searchsorted(nodes, leaves.keys % upper_nodes)
                probability *= estimates[bit, node] + rest[node] * np.where(
                    bit, of_one, of_zero
                )
            yield batch["gram"], batch["seen"], np.log10(probability)

    tops = map_batches(
        by_subtree(grams),
        weigh_subtrees,
        "node bigint, zeros double, ones double, log_weighted double",
    )
    above = _upper_mixture(tops, upper_depth).withColumnRenamed("node", "gram")
    together = by_subtree(grams.unionByName(above, allowMissingColumns=True))
    return map_batches(together, mix_depths, "gram bigint, seen bigint, log10 double")
