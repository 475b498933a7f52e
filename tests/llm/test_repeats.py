"""Tests for substring deduplication against a brute-force index of all sliding windows."""

import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries, repeats
from forecourt.llm.prefixes import find_longest_previous_prefix
from tests.llm.corpus import (
    CLASHING_COLUMN_NAMES,
    by_id,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)


def brute_force_remove_repeats(texts, window_size, keep_first):
    """Return the removed spans and remaining bytes for each document ID."""
    doc_bytes = {doc_id: text.encode() for doc_id, text in texts.items()}
    occurrences_by_window = defaultdict(list)
    for doc_id in sorted(doc_bytes):
        for start in range(len(doc_bytes[doc_id]) - window_size + 1):
            occurrences_by_window[
                doc_bytes[doc_id][start : start + window_size]
            ].append((doc_id, start))
    removal_masks = {
        doc_id: np.zeros(len(text), bool) for doc_id, text in doc_bytes.items()
    }
    for occurrences in occurrences_by_window.values():
        for doc_id, start in occurrences[keep_first:] if len(occurrences) > 1 else ():
            removal_masks[doc_id][start : start + window_size] = True
    spans = {
        doc_id: np.flatnonzero(np.diff([0, *mask, 0])).reshape(-1, 2)
        for doc_id, mask in removal_masks.items()
    }
    return {
        key: (
            spans[key].tolist(),
            np.frombuffer(doc_bytes[key], np.uint8)[~removal_masks[key]].tobytes(),
        )
        for key in doc_bytes
    }


def collect_results(result_df):
    return {
        doc_id: ([list(span.values()) for span in row["spans"]], row["kept"])
        for doc_id, row in by_id(result_df).items()
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5),
        min_size=1,
        max_size=40,
    )
)
def test_longest_previous_prefix_matches_brute_force(rows):
    lengths, source_indices = find_longest_previous_prefix(np.array(rows, np.uint8))
    for index, row in enumerate(rows):
        assert lengths[index] == max(
            (len(commonprefix([row, previous_row])) for previous_row in rows[:index]),
            default=0,
        )
        if lengths[index]:
            assert (
                source_indices[index] < index
                and rows[source_indices[index]][: lengths[index]]
                == row[: lengths[index]]
            )


def test_query_removes_all_200_byte_repeats_but_keeps_199_byte_repeats(spark, tmp_path):
    passage = generate_text(0, 200).encode("ascii", "ignore").decode()
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[300:499]}>",
        f"[{passage[300:499]}]",
    ]
    texts += [passage[600:700], passage[700:800], passage[600:800], None]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = by_id(queries.repeated_bytes(spark, str(tmp_path)))
    assert [rows[doc_id]["n_removed"] for doc_id in range(8)] == [
        200,
        200,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert list(rows[1].values()) == [1, 202, 200, 1, hashlib.sha256(b"[]").hexdigest()]
    assert list(rows[7].values()) == [7, 0, 0, 0, hashlib.sha256().hexdigest()]


def test_handles_edge_case_rows(spark):
    docs, texts = create_edge_case_documents(spark)
    assert collect_results(repeats.remove_repeats(docs)) == brute_force_remove_repeats(
        texts, 200, True
    )
    deduplicated = by_id(repeats.deduplicate_substrings(docs))
    assert set(texts) - set(deduplicated) == {2**63 - 1} and list(
        deduplicated[8]
    ) == ["doc_id", "text", *CLASHING_COLUMN_NAMES]
    assert [deduplicated[doc_id]["text"] for doc_id in (0, 1, 2, 6, 8)] == [
        None,
        "",
        texts[2],
        "x",
        texts[8],
    ]


def test_deduplication_leaves_no_partial_utf8_characters(spark):
    passage = generate_text(0, 60)
    deduplicated = by_id(
        repeats.deduplicate_substrings(
            create_documents_df(spark, [f"1 {passage} é", f"2{passage} è!"])
        )
    )
    assert [deduplicated[0]["text"], deduplicated[1]["text"]] == [
        f"1 {passage} é",
        "2!",
    ]


def test_handles_empty_input(spark):
    assert repeats.remove_repeats(create_documents_df(spark, [])).isEmpty()
