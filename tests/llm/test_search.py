"""Test M-tree search against brute-force inner product search."""

import math
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.metric_trees import (
    NO_SCORE,
    Search,
    build_tree,
    group_queries_by_root_entry,
)
from forecourt.llm.search import MetricIndex, quantize
from forecourt.operators.frames import create_small_df
from tests.helpers import assert_rows


def brute_force_top_k(vectors, query_ids, k):
    hits = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(mul, vectors[query_id], vec))
            for vec_id, vec in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return hits


def get_search_hits(search, query_ids):
    hit_indices = zip(*np.nonzero(search.scores != NO_SCORE))
    return [
        (query_ids[row], rank + 1, search.ids[row, rank], search.scores[row, rank])
        for row, rank in hit_indices
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-4, 4), min_size=2, max_size=2), min_size=1, max_size=60
    ),
    st.sampled_from([1, 2**28 + 1]),
)
def test_tree_search_matches_brute_force_with_ties(rows, scale):
    ids = np.arange(len(rows))
    vectors = np.array(rows) * scale
    search = Search(build_tree(ids, vectors, page_size=3), vectors, ids, k=3).run()
    assert get_search_hits(search, ids) == brute_force_top_k(
        dict(enumerate(vectors.tolist())), ids, 3
    )


def test_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    ids = np.arange(4000)
    vectors = rng.integers(-200, 200, (40, 8))[ids % 40] + rng.integers(
        -8, 8, (4000, 8)
    )
    pages = build_tree(ids, vectors, page_size=32)
    query_groups = group_queries_by_root_entry(pages[0], vectors[:40])
    searches = [
        (Search(pages, vectors[query_ids], query_ids, 5).run(), query_ids)
        for query_ids in query_groups
    ]
    assert sum(search.computed for search, _ in searches) < 0.25 * 40 * 4000
    hits = [
        hit
        for search, query_ids in searches
        for hit in get_search_hits(search, query_ids)
    ]
    assert sorted(hits) == brute_force_top_k(
        dict(enumerate(vectors.tolist())), range(40), 5
    )


def test_top_k_handles_edge_case_vectors_across_shards_and_blocks(spark):
    valid = dict(enumerate(np.random.default_rng(1).normal(size=(120, 4)).tolist()))
    valid |= {vec_id: [0.5, -0.5, 2.0, 0.0] for vec_id in range(200, 260)} | {
        -1: [],
        -2: [3.0],
        -3: [-0.001] * 6,
    }
    invalid = {
        300: None,
        301: [1.0, None],
        302: [math.nan, 1.0],
        303: [-math.inf],
        None: [1.0],
    }
    rows = [
        (vec_id, vector, "clash")
        for vec_id, vector in [*valid.items(), *invalid.items(), (5, valid[5])]
    ]
    vectors_df = quantize(
        create_small_df(
            spark, rows, "vec_id bigint, embedding array<double>, shard string"
        )
    )
    result_df = MetricIndex.build(vectors_df, shard_rows=40, page_size=4).top_k(
        vectors_df, block_rows=50
    )
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid.items()
    }
    assert_rows(result_df, brute_force_top_k(quantized, valid, 5))


def create_quantized_vectors_df(spark, embeddings):
    return quantize(
        create_small_df(
            spark, list(enumerate(embeddings)), "vec_id bigint, embedding array<double>"
        )
    )


def test_supports_large_norm_vectors_as_queries_and_candidates(spark):
    embeddings = [
        *np.random.default_rng(2).normal(size=(30, 2)).tolist(),
        [9e6, 1.0],
        [0.5, 1e12],
        [0.0, -1e12],
    ]
    vectors_df = create_quantized_vectors_df(spark, embeddings)
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in enumerate(embeddings)
    }
    result_df = MetricIndex.build(vectors_df, shard_rows=20, page_size=4).top_k(
        vectors_df
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        quantized, quantized, 5
    )


@pytest.mark.parametrize(
    "embeddings", [[[1e30], [1.0]], [[1e9], [1e9]], [[1e9], [-1e9]]]
)
def test_raises_on_int64_overflow(spark, embeddings):
    vectors_df = create_quantized_vectors_df(spark, embeddings)
    with pytest.raises(Exception, match="overflows 64 bits"):
        MetricIndex.build(vectors_df).top_k(vectors_df).collect()


def test_top_k_with_fewer_than_k_vectors(spark):
    vectors_df = quantize(
        create_small_df(
            spark, [(1, [1.0]), (2, [-1.0])], "vec_id bigint, embedding array<float>"
        )
    )
    assert_rows(
        MetricIndex.build(vectors_df).top_k(vectors_df),
        [(1, 1, 2, -65536), (2, 1, 1, -65536)],
    )
    assert MetricIndex.build(vectors_df.limit(0)).top_k(vectors_df).isEmpty()
    assert MetricIndex.build(vectors_df).top_k(vectors_df.limit(0)).isEmpty()
