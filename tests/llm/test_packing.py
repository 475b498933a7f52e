"""Tests for sequence packing against the reference tokenizer and a naive best-fit implementation."""

import math
import zlib
from collections import defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import packing, queries
from forecourt.llm.tokenizing import BYTE_BPE, WORD_BPE
from forecourt.llm.words import CachedWordEncoder
from forecourt.operators.frames import create_small_df
from tests.llm.corpus import create_edge_case_documents, generate_text


@cache
def tokenizer_of(file):
    tokenizer = Tokenizer.from_str(file.definition())
    tokenizer.encode_special_tokens = file.plain_specials
    return tokenizer


def expected_pieces(file, texts, capacity):
    encodings = tokenizer_of(file).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {
        (doc_id, piece): np.array(ids[start : start + capacity], "<u4").tobytes()
        for doc_id, ids in zip(texts, ([*encoding.ids, 1] for encoding in encodings))
        for piece, start in enumerate(range(0, len(ids), capacity))
    }


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan(sizes, max_open_bins):
    packer, free_capacities, used_by_bin = (
        packing.BestFitPacker(20, max_open_bins),
        [],
        defaultdict(int),
    )
    for size in sizes:
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= size), default=20
        )
        if best_fit in free_capacities:
            free_capacities.remove(best_fit)
        free_capacities = sorted(
            capacity for capacity in [*free_capacities, best_fit - size] if capacity
        )[-max_open_bins:]
        bin_id, offset = packer.place(size)
        assert offset == 20 - best_fit == used_by_bin[bin_id]
        used_by_bin[bin_id] += size


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE], ids=["word ends", "bytes"])
def test_fast_path_preserves_token_ids(file):
    tokenizer = tokenizer_of(file)
    words = [
        f"{prefix}{chr(code_point)}b"
        for code_point in range(0x500)
        for prefix in ("", " ", " a")
    ]
    pretokens = {word: pretoken for word in words if (pretoken := file.shortcut(word))}
    assert len(pretokens) >= 26
    for word, pretoken in pretokens.items():
        ids = [token.id for token in tokenizer.model.tokenize(pretoken)]
        assert ids == tokenizer.encode(word, add_special_tokens=False).ids


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE], ids=["word ends", "bytes"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*" \n\t\xa0\x1c\u0301\u030caJΣé1!.,'s😀", "  ", "<|endoftext|>"]
        )
    ).map("".join)
)
def test_word_splitting_preserves_token_ids(file, text):
    def encode(segment):
        return tokenizer_of(file).encode(segment, add_special_tokens=False).ids

    words = file.split(pa.array([text]))
    assert [
        token
        for word in words.vocabulary.take(words.ids).to_pylist()
        for token in encode(word)
    ] == encode(text)


def test_word_cache_eviction_preserves_encodings():
    def encode(words):
        return np.array(
            [ord(char) for word in words for char in word], np.int64
        ), np.array(list(map(len, words)))

    encoder = CachedWordEncoder(encode, slots=64)
    for seed in range(60):
        texts = [generate_text(seed % 7, 5), "", f" {generate_text(seed, seed)} "]
        tokens, offsets = encoder(pa.array(texts))
        assert [
            "".join(map(chr, text_tokens))
            for text_tokens in np.split(tokens, offsets[1:-1])
        ] == [text.replace(" ", "") for text in texts]


def test_sample_packing_is_lossless_and_near_optimal(spark, sample):
    texts = dict(
        zip(
            *pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    rows = queries.packed_pieces(spark, sample).orderBy("offset").collect()
    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    ) == sorted(
        (doc_id, piece, 4096 * piece, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, piece), ids in expected_pieces(WORD_BPE, texts, 4096).items()
    )
    sequence_lengths = defaultdict(int)
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) == 4096
        and len(sequence_lengths)
        <= math.ceil(sum(sequence_lengths.values()) / 4096) + 1
    )


@pytest.mark.parametrize(
    "file", [WORD_BPE, replace(BYTE_BPE, split=None)], ids=["by word", "whole texts"]
)
def test_sequences_preserve_all_tokens_for_edge_case_rows(spark, file):
    docs, texts = create_edge_case_documents(spark)
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(docs, 100, file), 100, open_bins=16
    )
    actual_pieces = [
        (
            (piece.doc_id, piece.piece),
            bytes(row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]),
        )
        for row in packing.assemble_sequences(packed_df)
        .filter("length <= 100 AND octet_length(ids) = 4 * length")
        .collect()
        for piece in row.pieces
    ]
    assert sorted(actual_pieces) == sorted(expected_pieces(file, texts, 100).items())


def test_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    schema = "doc_id bigint, piece int, length bigint, stream string, row string, offset string"
    pieces_df = create_small_df(
        spark, [(1, 0, 6, "a", "b", "c"), (2, 0, 4, "d", "e", "f")], schema
    )
    assert sorted(packing.pack_pieces(pieces_df, 10).collect()) == [
        (1, 0, 6, "a", "b", 0, 0),
        (2, 0, 4, "d", "e", 0, 6),
    ]
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(pieces_df, 5)
