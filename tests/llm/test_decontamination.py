"""Tests for benchmark decontamination, using synthetic questions inserted into documents."""

import pyarrow.parquet as pq

from forecourt.llm import queries
from forecourt.llm.decontamination import find_benchmark_matches, flag_contaminated
from forecourt.operators.frames import create_small_df
from tests.llm.corpus import (
    by_id,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market, and {1} walks {3} {4} to the harbour. If {0} then rests for {5} minutes "
    "while {1} covers another {2} {4}, how much farther than {0} has {1} gone?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Alice", "Bob", 12, 7, "km", 30)
ARITHMETIC_TEXT = "17 + 25 = 42, 8 + 9 = 17, 40 + 2 = 42, 11 + 12 = 23, 5 + 6 = 11"


def create_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def test_matches_slot_values_with_different_word_counts(spark):
    multiword_item = QUESTION_TEMPLATE.format(
        "Mary Ann",
        "Jean-Luc Moreau",
        "twenty-five",
        "two hundred",
        "miles",
        "forty five",
    )
    items = create_benchmark_df(spark, [(1, BENCHMARK_ITEM), (2, multiword_item)])
    docs = create_documents_df(
        spark,
        [
            f"{generate_text(1, 30)} {question} {generate_text(2, 30)}"
            for question in (BENCHMARK_ITEM, multiword_item)
        ],
    )
    matches = find_benchmark_matches(docs, items).collect()
    assert all(
        row.matched_tokens == row.item_tokens and row.consistency == 1
        for row in matches
    )
    assert sorted((row.doc_id, row.item_id, row.changed_slots) for row in matches) == [
        (0, 1, 0),
        (0, 2, 6),
        (1, 1, 6),
        (1, 2, 0),
    ]


def test_heading_is_excluded_from_leading_name_slot(spark):
    docs = create_documents_df(
        spark,
        ["Question: " + QUESTION_TEMPLATE.format("Priya", "Omar", 3, 20, "miles", 15)],
    )
    (match,) = find_benchmark_matches(
        docs, create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    ).collect()
    assert (match.start, match.matched_tokens, match.consistency) == (
        1,
        match.item_tokens,
        1,
    )


def test_matches_do_not_cross_document_boundaries(spark):
    words = generate_text(1, 14).split()
    docs = create_documents_df(
        spark,
        [" ".join(words[:7]), " ".join(words[7:]), "so " + " ".join(words)],
        partitions=1,
    )
    assert find_benchmark_matches(
        docs, create_benchmark_df(spark, [(5, " ".join(words))])
    ).collect() == [(2, 5, 1, 14, 14, 0, 1.0)]


def test_sample_contamination_is_consistent_with_substring_search(spark, sample):
    items = pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    rows = by_id(queries.benchmark_contamination(spark, sample))
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        matched_ids, lowercase_text = (
            set(rows[doc["doc_id"]]["item_ids"]),
            doc["text"].lower(),
        )
        assert {
            item["item_id"] for item in items if item["text"] in doc["text"]
        } <= matched_ids
        for item in (item for item in items if item["item_id"] in matched_ids):
            assert (
                sum(
                    word.strip(".,") in lowercase_text
                    for word in item["text"].lower().split()
                )
                >= 8
            )
    assert 0 < sum(row["contaminated"] for row in rows.values()) < 0.05 * len(rows)


def test_handles_edge_case_rows(spark):
    docs, texts = create_edge_case_documents(spark)
    suffix = texts[5][-200:]
    items = create_benchmark_df(
        spark,
        [(3, suffix), (2, suffix), (2, suffix), (4, None), (5, ""), (None, texts[8])],
    )
    rows = by_id(flag_contaminated(docs, items))
    assert set(rows) == set(texts)
    assert {
        doc_id: row["item_ids"] for doc_id, row in rows.items() if row["contaminated"]
    } == {5: [2]}
    assert (
        flag_contaminated(docs, create_benchmark_df(spark, []))
        .filter("contaminated")
        .isEmpty()
    )
