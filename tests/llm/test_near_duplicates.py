"""Tests for LSH forest near-duplicate detection against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import near_duplicates as forest
from forecourt.llm.components import connected_components
from forecourt.llm.minhash import SimilarityConfig
from forecourt.operators.frames import create_small_df
from tests.helpers import to_tuples
from tests.llm.corpus import (
    by_id,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts, threshold_percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    pairs = [(a, b) for a in shingles for b in shingles if a < b and shingles[a]]
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return {
        node: [node, len(shingles[node]), component_id, node == component_id]
        for node, component_id in find_connected_components(shingles, edges).items()
    }


def collect_results(result_df):
    return {doc_id: list(row.values()) for doc_id, row in by_id(result_df).items()}


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def test_prefix_neighbours_connect_large_cluster_without_fallback_search(
    spark, monkeypatch
):
    monkeypatch.setattr(
        forest,
        "_remaining_links",
        lambda *_: pytest.fail("the family needed the wide search"),
    )
    rng = random.Random(3)
    docs = create_documents_df(
        spark, [apply_random_edits(generate_text(1, 300), rng, 1) for _ in range(300)]
    )
    assert {
        row["component_id"]
        for row in by_id(forest.find_near_duplicates(docs, region_size=16)).values()
    } == {0}


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{index}" for index in range(300)]
    texts = [
        " ".join(words[start:end])
        for start, end in [(0, 104), (0, 89), (150, 254), (150, 238)]
    ]
    rows = by_id(
        forest.find_near_duplicates(
            create_documents_df(spark, texts), SimilarityConfig(85)
        )
    )
    assert [
        (rows[doc_id]["n_shingles"], rows[doc_id]["component_id"])
        for doc_id in range(4)
    ] == [(100, 0), (85, 0), (100, 2), (84, 3)]


@pytest.mark.parametrize("size", [20, 200, 5000])
def test_root_collision_rate_at_threshold_matches_expected_probability(size):
    config = SimilarityConfig(85)
    rng = np.random.default_rng(size)
    shingle_sets = list(rng.integers(2**63, size=(300, size), dtype=np.uint64))
    collisions = (
        config.labels(shingle_sets)[0]
        == config.labels([shingles[: size * 85 // 100] for shingles in shingle_sets])[0]
    )
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.85**config.root_depth, abs=0.02)


def test_short_texts_produce_single_shingle():
    shingle_sets = SimilarityConfig().shingle_sets(
        pa.array(["a b", "A\tb ", "b a", "", "a b c d e", "a a a a a a a"])
    )
    assert (
        list(map(len, shingle_sets)) == [1, 1, 1, 0, 1, 1]
        and shingle_sets[0] == shingle_sets[1] != shingle_sets[2]
    )


def test_handles_edge_case_rows(spark):
    docs, texts = create_edge_case_documents(spark)
    assert collect_results(
        forest.find_near_duplicates(docs)
    ) == brute_force_near_duplicates(texts, 80)


def test_finds_components_spanning_multiple_tasks(spark):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, node) for node in range(900, 1000)
    ]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(70)]
    components_df = connected_components(
        create_small_df(spark, edges, "left bigint, right bigint"), links_per_task=60
    )
    assert sorted(to_tuples(components_df)) == sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )
