"""Near-duplicate detection with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each distinct shingle set gets one MinHash label per tree, and each tree is represented by its sorted labels.

1. Partition each tree into regions by label prefix. The prefix is just the root (the LSH bucket) where
   documents are sparse, and is extended where they are dense.
2. Sort each region and pair each document with the earlier document that shares its longest prefix in any
   tree. One candidate per document is enough to connect a duplicate cluster of any size.
3. Verify candidates against their full shingle sets and merge the matches into connected components.
4. If a root still contains several components, compare its documents across components in blocks of bounded
   size, so no candidate is dropped by a size limit.

Only the last step can be superlinear, and only for large groups of similar documents that miss the threshold.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    Batches,
    to_list_array,
    map_batches,
    split_batches,
    rebatch_by_group,
)
from forecourt.llm.components import connected_components
from forecourt.llm.minhash import BRANCH_DEPTH, SimilarityConfig
from forecourt.llm.prefixes import find_longest_previous_prefix
from forecourt.llm.tables import (
    prepare_join_side,
    materialize,
    materialize_with_metrics,
    prepare_texts,
)
from forecourt.operators.frames import union_all
from forecourt.operators.skew import Lookup, join_skewed_groups

DEPTH_STEP = 2
UNITS_PER_BLOCK = 4
# A document's weight is its shingle count plus this fixed overhead, which also bounds the documents per block.
DOCUMENT_WEIGHT = 100


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set digest and label in each tree."""

    def hash_batches(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text"):
            sets = similarity.shingle_sets(batch["text"])
            label_counts = np.full(len(sets), similarity.trees)
            labels = (
                to_list_array(part.ravel(), label_counts)
                for part in similarity.labels(sets)
            )
            yield batch["doc_id"], list(map(len, sets)), list(
                map(xxhash.xxh3_128_digest, sets)
            ), *labels

    schema = "doc_id bigint, n_shingles bigint, digest binary, roots array<bigint>, branches array<bigint>"
    return materialize(map_batches(texts, hash_batches, schema))


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as an earlier one, with the lowest ``doc_id`` as ``original``."""
    digests = signatures.filter("n_shingles > 0").select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("original")
    )
    members = join_skewed_groups(
        digests, groups, ["digest"], size="size", spread_by="doc_id", only="size > 1"
    )
    return materialize(
        members.filter("doc_id != original").select("doc_id", "original")
    )


def _find_colliding_leaves(signatures: DataFrame) -> DataFrame:
    """Return the leaves (one per document and tree) that share a root, with the root's ``size`` and ``first``."""
    labels = F.arrays_zip(
        F.col("roots").alias("root"), F.col("branches").alias("branch")
    )
    leaves = signatures.select("doc_id", "n_shingles", F.inline(labels))
    root_stats = leaves.groupBy("root").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("first")
    )
    return join_skewed_groups(
        leaves, root_stats, ["root"], size="size", spread_by="doc_id", only="size > 1"
    )


def _assign_regions(
    leaves: DataFrame, max_root_size: int, region_size: int
) -> DataFrame:
    """Assign each leaf a ``region``: its shortest label prefix shared by at most ``region_size`` leaves.

    ``above`` is the first document under the deepest oversized prefix, and ``above_depth`` is that prefix's depth.
    That document is the fallback for leaves with no candidate in their own region. Oversized groups with identical
    labels are split by salting.
    """
    fits = F.col("size").isNull() | (F.col("size") <= region_size)
    leaves = leaves.withColumns(
        {"region": F.col("root"), "above": F.col("first"), "above_depth": F.lit(0)}
    )
    if max_root_size <= region_size:
        return leaves
    assigned = [leaves.filter(fits)]
    pending = leaves.filter(~fits)

    prefixes = {
        depth: F.xxhash64(
            "root", F.lit(depth), F.shiftright("branch", 8 * (BRANCH_DEPTH - depth))
        )
        for depth in range(DEPTH_STEP, BRANCH_DEPTH + 1, DEPTH_STEP)
    }
    label_stats = pending.groupBy("root", "branch").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("first")
    )
    prefix_stats = label_stats.select(
        F.explode(F.array(*prefixes.values())).alias("region"), "size", "first"
    )
    prefix_stats = prefix_stats.groupBy("region").agg(
        F.sum("size").alias("size"), F.min("first").alias("first")
    )
    oversized = Lookup(prefix_stats.filter(~fits), ["region"])
    for depth, prefix in prefixes.items():
        joined = oversized.join(
            pending.drop("size", "first").withColumn("region", prefix),
            spread_by="doc_id",
            how="left",
        )
        assigned.append(joined.filter(fits))
        pending = joined.filter(~fits).withColumns(
            {"above": F.col("first"), "above_depth": F.lit(depth)}
        )
    salt = F.pmod(F.xxhash64("doc_id", "root"), F.ceil(F.col("size") / region_size))
    return union_all(
        [*assigned, pending.withColumn("region", F.xxhash64("region", salt))]
    )


def _find_candidate_pairs(regions: DataFrame) -> DataFrame:
    """Pair each document (``left``) with the earlier one (``right``) that shares its longest prefix in any tree."""

    def find_prefix_neighbours(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_group(batches, "region", 8192):
            region, branch, doc_id, fallback_id, fallback_depth = (
                column.to_numpy() for column in batch.columns
            )
            labels = (
                np.column_stack([region, branch << 8 * (8 - BRANCH_DEPTH)])
                .astype(">i8")
                .view(np.uint8)
            )
            prefix_len, neighbour = find_longest_previous_prefix(
                labels[:, : region.itemsize + BRANCH_DEPTH]
            )
            in_region = prefix_len >= region.itemsize
            right = np.where(in_region, doc_id[neighbour], fallback_id)
            found = right < doc_id
            yield doc_id[found], right[found], np.where(
                in_region, prefix_len - region.itemsize, fallback_depth
            )[found]

    leaves = regions.select("region", "branch", "doc_id", "above", "above_depth")
    leaves = leaves.repartition("region").sortWithinPartitions("region", "doc_id")
    neighbours = map_batches(
        leaves, find_prefix_neighbours, "left bigint, right bigint, depth int"
    )
    return neighbours.groupBy("left").agg(
        F.min_by("right", F.struct(-F.col("depth"), "right")).alias("right")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""

    def filter_matches(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(split_batches(batches, "left_text"), "right_text"):
            pairs = list(
                zip(
                    *(
                        similarity.shingle_sets(batch[side])
                        for side in ("left_text", "right_text")
                    )
                )
            )
            overlaps = np.array(
                [
                    len(np.intersect1d(left, right, assume_unique=True))
                    for left, right in pairs
                ]
            )
            is_match = similarity.links(
                overlaps, np.array([len(left) + len(right) for left, right in pairs])
            )
            yield batch["left"].filter(is_match), batch["right"].filter(is_match)

    candidates = materialize(candidates)
    right_texts = (
        candidates.groupBy("right")
        .count()
        .join(texts.toDF("right", "right_text"), "right")
    )
    pairs = candidates.join(texts.toDF("left", "left_text"), "left")
    pairs = join_skewed_groups(
        pairs, right_texts, ["right"], size="count", spread_by="left"
    )
    return map_batches(pairs, filter_matches, "left bigint, right bigint")


def _find_unresolved_leaves(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Return the leaves of roots that contain several components, each with its ``component``.

    ``stray`` flags leaves outside their root's largest component.
    """
    leaves = leaves.join(components.toDF("doc_id", "component"), "doc_id", "left")
    leaves = materialize(
        leaves.drop("branch", "size").withColumn(
            "component", F.coalesce("component", "doc_id")
        )
    )
    root_stats = (
        leaves.groupBy("root", "component")
        .count()
        .groupBy("root")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
    )
    unresolved = join_skewed_groups(
        leaves,
        root_stats,
        ["root"],
        size="size",
        spread_by="doc_id",
        only="largest.count < size",
    )
    return unresolved.select(
        *leaves.columns,
        (F.col("component") != F.col("largest.component")).alias("stray"),
    )


def _assign_blocks(leaves: DataFrame, block_weight: int) -> DataFrame:
    """Group similar documents into units, then hash-partition the units into blocks of about ``block_weight``.

    Documents are grouped by the lowest ``doc_id`` under any of their roots. Documents flagged ``stray`` get
    separate units so that they span few blocks.
    """
    group_key = F.xxhash64(F.min("first"), F.bool_or("stray")).alias("home")
    docs = leaves.groupBy(
        "doc_id", "component", (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    ).agg(group_key)
    docs, metrics = materialize_with_metrics(docs, weight=F.sum("weight"))
    num_units = F.ceil(UNITS_PER_BLOCK * F.sum("weight") / block_weight).alias("units")
    groups = docs.groupBy("home").agg(F.count("*").alias("size"), num_units)
    docs = join_skewed_groups(
        docs,
        groups,
        ["home"],
        size="size",
        spread_by="doc_id",
        how="left",
        only="units > 1",
    )
    unit = F.xxhash64(
        "home", F.pmod(F.xxhash64("doc_id"), F.coalesce("units", F.lit(1)))
    )
    block = F.pmod(unit, F.lit(math.ceil(metrics["weight"] / block_weight)))
    return docs.select("doc_id", "component", unit.alias("unit"), block.alias("block"))


def _remaining_links(
    leaves: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Find edges between components that share a root, replicating each unit to every block it may match in."""

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by(
            [("block", "ascending"), ("doc_id", "ascending")]
        )
        split = int(np.argmax(block_pair["block"].to_numpy()))
        edges = similarity.joining_links(
            block_pair["text"].combine_chunks(),
            block_pair["component"].to_numpy(),
            split,
        )
        return pa.table(
            dict(zip(("left", "right"), np.array(edges, np.int64).reshape(-1, 2).T))
        )

    docs = _assign_blocks(leaves, block_weight)
    grouped = (
        leaves.select("root", "doc_id", "stray")
        .join(docs, "doc_id")
        .groupBy("root", "unit", "block")
    )
    units = materialize(grouped.agg(F.bool_or("stray").alias("stray")))
    blocks = materialize(
        units.groupBy("root", F.col("block").alias("host")).agg(
            F.bool_or("stray").alias("stray")
        )
    )
    # A cross-component pair always has a document outside the largest component, so skip that component's self-join.
    unit_targets = (
        units.filter("stray")
        .join(blocks, "root")
        .union(units.join(blocks.filter("stray"), "root"))
    )
    replicated = docs.join(texts, "doc_id").join(
        unit_targets.select("unit", "host").distinct(), "unit"
    )
    block_pairs = replicated.withColumns(
        {"lower": F.least("block", "host"), "upper": F.greatest("block", "host")}
    )
    return block_pairs.groupBy("lower", "upper").applyInArrow(
        compare_blocks, "left bigint, right bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    region_size: int = 512,
    block_weight: int = 300_000,
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates, as defined by ``similarity``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ``doc_id`` in its
    component) and ``kept`` (whether the two ids are equal). Text is split on ASCII whitespace, with A to Z
    lower-cased. A text shorter than the shingle size has one shingle; a null or blank text has none and never
    matches. ``region_size`` and ``block_weight`` (in shingles) bound per-task memory and don't affect the result.
    """
    texts = prepare_texts(docs)
    signatures = _compute_signatures(texts, similarity)
    exact_duplicates = _find_exact_duplicates(signatures)
    unique_signatures = signatures.filter("n_shingles > 0").join(
        exact_duplicates, "doc_id", "left_anti"
    )
    leaves, leaf_metrics = materialize_with_metrics(
        _find_colliding_leaves(unique_signatures), largest=F.max("size")
    )
    texts = materialize(
        texts.join(
            prepare_join_side(leaves.select("doc_id").distinct()), "doc_id", "left_semi"
        )
    )

    candidates = _find_candidate_pairs(
        _assign_regions(leaves, leaf_metrics["largest"], region_size)
    )
    components = connected_components(_verify_candidates(candidates, texts, similarity))
    unresolved, unresolved_metrics = materialize_with_metrics(
        _find_unresolved_leaves(leaves, components)
    )
    edges = [exact_duplicates.toDF("left", "right"), components.toDF("left", "right")]
    if unresolved_metrics["rows"]:
        edges.append(_remaining_links(unresolved, texts, similarity, block_weight))

    clusters = connected_components(union_all(edges)).toDF("doc_id", "component_id")
    clustered = signatures.select("doc_id", "n_shingles").join(
        clusters, "doc_id", "left"
    )
    clustered = clustered.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    return clustered.withColumn("kept", F.col("component_id") == F.col("doc_id"))
