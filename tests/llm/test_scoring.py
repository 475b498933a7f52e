"""Test the language models against reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries, scoring
from forecourt.llm.context_trees import gram_probabilities
from forecourt.operators.frames import create_small_df
from tests.llm.corpus import (
    by_id,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)


def get_bit_contexts(text, depth):
    """Yield (context path, bit) for each bit of the text, with the path ordered from root to leaf."""
    data = b"\n" * depth + b" ".join(text.encode().lower().split()) + b"\n"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_idx in range(8):
            yield [
                (bits[:bit_idx], data[offset - order : offset])
                for order in range(depth + 1)
            ], int(bits[bit_idx])


class SequentialContextTreeWeighting:
    """Original bit-by-bit context-tree weighting, where a bit's probability is a ratio of root probabilities."""

    def __init__(self):
        self.counts = defaultdict(lambda: [0, 0])
        self.estimated = defaultdict(float)
        self.children = defaultdict(float)
        self.weighted = defaultdict(float)

    def log10(self, path, bit, learn):
        log_ratio = None
        for node in reversed(path):
            estimated = self.estimated[node] + math.log(
                (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            )
            children = (
                estimated if log_ratio is None else self.children[node] + log_ratio
            )
            weighted = max(estimated, children) + math.log(
                (1 + math.exp(-abs(estimated - children))) / 2
            )
            log_ratio = weighted - self.weighted[node]
            if learn:
                self.counts[node][bit] += 1
                self.estimated[node], self.children[node], self.weighted[node] = (
                    estimated,
                    children,
                    weighted,
                )
        return log_ratio / math.log(10)


def expected_word_scores(texts, train_ids):
    tokens = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    total = counts.total()
    return {
        doc_id: {
            "held_out": doc_id not in train_ids,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": total,
            "base_score": pytest.approx(
                sum(
                    math.log10((counts[t] + 1) / (total + len(counts) + 1))
                    for t in doc_tokens
                )
            ),
        }
        for doc_id, doc_tokens in tokens.items()
    }


def assert_word_scores(rows, texts, train_ids):
    expected = expected_word_scores(texts, train_ids)
    assert {
        doc_id: {name: row[name] for name in expected[doc_id]}
        for doc_id, row in rows.items()
    } == expected


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 0), (5, 300), (6, 10**6)])
def test_scores_match_sequential_context_tree_weighting(
    spark, monkeypatch, depth, broadcast_keys
):
    monkeypatch.setattr(scoring, "KEYS_PER_FLUSH", 200)
    texts = dict(
        enumerate(
            [
                *(generate_text(seed, 30) for seed in range(14)),
                "Ab " * 150,
                "",
                "never SEEN ✓\tbefore",
            ]
        )
    )
    train_ids = [doc_id for doc_id in texts if doc_id % 4]
    model = SequentialContextTreeWeighting()
    for doc_id in train_ids:
        for path, bit in get_bit_contexts(texts[doc_id], depth):
            model.log10(path, bit, learn=True)
    rows = by_id(
        scoring.score_documents(
            create_documents_df(spark, texts),
            F.col("doc_id") % 4 > 0,
            depth,
            broadcast_keys,
        )
    )
    assert_word_scores(rows, texts, train_ids)
    for doc_id, text in texts.items():
        log_probs = [
            model.log10(path, bit, learn=False)
            for path, bit in get_bit_contexts(text, depth)
        ]
        assert rows[doc_id]["score"] == pytest.approx(sum(log_probs), rel=1e-8)
        assert rows[doc_id]["bits_per_byte"] == pytest.approx(
            -sum(log_probs) / math.log10(2) / (len(log_probs) / 8)
        )


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    rng = random.Random(1)
    contexts = [0x616263, 0x7A6263, 0x616163, 0x000001]
    rows = [
        (c << 8 | byte, 1, rng.choice([0, 0, 3, 10**6]) * (c > 1))
        for c in contexts
        for byte in range(256)
    ]
    probabilities_df = gram_probabilities(
        create_small_df(spark, rows, "gram bigint, seen bigint, count bigint"), 3
    )
    totals = (
        probabilities_df.groupBy(F.shiftright("gram", 8))
        .agg(F.sum(F.pow(10, "log10")))
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx([1] * 4)


def test_held_out_text_has_higher_likelihood_than_shuffled_text(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(150)}
    held_out_ids = [
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    texts[held_out_ids[1]] = "".join(
        random.Random(0).sample(texts[held_out_ids[0]], len(texts[held_out_ids[0]]))
    )
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = by_id(queries.language_model_scores(spark, str(tmp_path)))
    assert_word_scores(rows, texts, set(texts) - set(held_out_ids))
    assert (
        2 * rows[held_out_ids[0]]["bits_per_byte"]
        < 5
        < rows[held_out_ids[1]]["bits_per_byte"]
    )


def test_scores_edge_case_documents_without_training_data(spark):
    docs_df, texts = create_edge_case_documents(spark)
    rows = by_id(scoring.score_documents(docs_df, F.col("training") == "yes"))
    assert_word_scores(rows, texts, [])
    assert [row["bits_per_byte"] for row in rows.values()] == pytest.approx(
        [8] * len(texts)
    )


def test_empty_input_returns_no_scores(spark):
    assert scoring.score_documents(create_documents_df(spark, [])).isEmpty()
