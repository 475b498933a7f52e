"""Tests for the quality classifier's gradients, held-out accuracy and attention weights."""

import random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import queries
from forecourt.llm.attention import AttentionNetwork
from forecourt.llm.passages import encode_passages
from forecourt.llm.quality import QualityModel, fit_quality
from forecourt.llm.tables import read_table
from forecourt.operators.frames import create_small_df
from tests.llm.corpus import (
    by_id,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    targets = np.array([1, 0, 1])
    bags = encode_passages(
        pa.array([generate_text(1, 25), "BUY!! 42 " * 9 + generate_text(2, 12), ""]), 10
    )
    network = AttentionNetwork.untrained(bags.shapes, rng)
    network.weights = {
        name: rng.normal(0, 0.3, value.shape) for name, value in network.weights.items()
    }

    def compute_loss(name, delta):
        perturbed_network = AttentionNetwork(
            network.weights | {name: network.weights[name] + delta},
            network.centre,
            network.scale,
        )
        return -np.log(
            np.abs(1 - targets - perturbed_network.forward(bags).scores)
        ).mean()

    for name, gradient in network.gradients(bags, targets).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_batch_encoding_matches_individual_encoding():
    texts = [
        generate_text(1, 70),
        "",
        "same same same",
        "same " + generate_text(2, 130),
    ]
    bags = encode_passages(pa.array(texts), 48)
    for index, text in enumerate(texts):
        for batched, individual in zip(
            bags.take(np.array([index])), encode_passages(pa.array([text]), 48)
        ):
            np.testing.assert_array_equal(batched, individual)


def test_attention_is_highest_on_corrupted_passage(spark, tmp_path):
    rng = random.Random(1)
    texts = []
    corrupted_indices = {}
    for doc_id in range(400):
        passages = [generate_text(1000 * doc_id + index, 20) for index in range(12)]
        if doc_id % 2:
            corrupted_indices[doc_id] = rng.randrange(12)
            passages[corrupted_indices[doc_id]] = (
                passages[corrupted_indices[doc_id]].upper().replace(" ", "!! ")
            )
        texts.append(" ".join(passages))
    docs = create_documents_df(spark, texts)
    model = fit_quality(
        docs,
        labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(300)]),
        passage_words=20,
    )
    model.save(spark, f"{tmp_path}/model")
    rows = by_id(QualityModel.load(spark, f"{tmp_path}/model").score(docs))
    assert all(
        (rows[doc_id]["score"] < 0.3) == (doc_id in corrupted_indices)
        for doc_id in range(300, 400)
    )
    assert all(
        np.argmax(rows[doc_id]["attention"]) == passage_index
        for doc_id, passage_index in corrupted_indices.items()
    )


def test_held_out_accuracy_on_sample(spark, sample):
    scored_df = queries.quality_scores(spark, sample).filter("held_out")
    rows = scored_df.join(read_table(spark, sample, "labels"), "doc_id").collect()
    assert (
        len(rows) > 50
        and np.mean([row.predicted == row.quality for row in rows]) > 0.95
    )


def test_scores_are_independent_of_partitioning_for_edge_case_rows_and_labels(spark):
    docs, texts = create_edge_case_documents(spark)
    labels_df = labels(
        spark,
        [
            (0, 0),
            (1, 0),
            (5, 1),
            (6, 0),
            (8, 1),
            (8, 0),
            (9, None),
            (3, 7),
            (None, 1),
            (404, 0),
        ],
    )
    scores = [
        {
            doc_id: row["score"]
            for doc_id, row in by_id(
                fit_quality(df, labels_df, steps=100).score(df)
            ).items()
        }
        for df in (docs, docs.coalesce(1))
    ]
    assert set(scores[0]) == set(texts) and scores[0] == pytest.approx(scores[1])
    assert (
        0 <= scores[0][0] == pytest.approx(scores[0][2])
        and scores[0][0] < 0.1
        and 0.9 < scores[0][8] <= 1
    )


def test_filter_returns_full_rows_meeting_min_score(spark):
    docs, texts = create_edge_case_documents(spark)
    model = fit_quality(
        docs, labels(spark, [(0, 0), (1, 0), (5, 1), (6, 0), (8, 1)]), steps=100
    )
    expected_ids = {
        doc_id
        for doc_id, row in by_id(model.score(docs)).items()
        if row["score"] >= 0.3
    }
    accepted_df = model.accepted(docs)
    assert accepted_df.dtypes == docs.dtypes and {5, 8} <= expected_ids < set(texts)
    assert {doc_id: row["text"] for doc_id, row in by_id(accepted_df).items()} == {
        doc_id: texts[doc_id] for doc_id in expected_ids
    }
    assert by_id(model.accepted(docs, min_score=0))[0]["text"] is None


def test_scores_default_to_half_without_labels(spark):
    docs = create_documents_df(spark, [generate_text(1, 9), None])
    assert [
        row["score"]
        for row in by_id(fit_quality(docs, labels(spark, [])).score(docs)).values()
    ] == [0.5, 0.5]
