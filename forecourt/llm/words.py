"""Split a batch of texts into words, dictionary-encoded against a per-batch vocabulary.

Anything that depends only on a word's spelling can then be computed once per distinct word.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forecourt.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)


def _to_bytes_array(words: pa.Array) -> np.ndarray:
    return words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def fingerprints(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, _to_bytes_array(words)), np.uint64, len(words)
    )


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of the ``vocabulary`` entries ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word in each text."""
        return fingerprints(self.vocabulary)[self.ids]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D). ``texts`` must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(word_lists.values).to_numpy() > 0
    encoded = pc.dictionary_encode(word_lists.values)
    offsets = word_lists.offsets.to_numpy()
    empty_before = np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty].astype(np.int64),
        offsets - empty_before,
    )


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, then apply ``split_words``."""
    return split_words(pc.ascii_lower(texts))


def bare_words(texts: pa.Array) -> Words:
    """Split like ``split_words``, lowercasing initial capitals and splitting off periods and commas.

    This shrinks the vocabulary. Both rules apply only between ASCII characters, so accents and special tokens
    are unaffected.
    """
    data, offsets = flatten_bytes(texts)
    padded = np.pad(data, 1)
    prev_byte, next_byte = padded[:-2], padded[2:]
    is_capital = (data - ord("A") < 26) & (prev_byte <= ord(" ")) & (next_byte < 128)
    punct_indices = np.flatnonzero(
        ((data == ord(".")) | (data == ord(","))) & (prev_byte - ord("a") < 26)
    )
    normalized = np.insert(
        data + is_capital * np.uint8(ord("a") - ord("A")), punct_indices, ord(" ")
    )
    return split_words(
        to_binary_array(
            normalized, np.diff(offsets + np.searchsorted(punct_indices, offsets))
        ).cast(pa.string())
    )


def spaced_words(texts: pa.Array) -> Words:
    """Pre-tokenize texts at boundaries that a byte-level tokenizer uses, keeping every byte.

    Texts are split before a space that follows a visible ASCII character, before a period or comma that follows
    a lowercase ASCII letter, and after a line feed between two visible ASCII characters.
    """
    data, offsets = flatten_bytes(texts)
    is_visible = data - ord("!") <= ord("~") - ord("!")
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & (data[1:] == ord(" "))) | (
        (data[:-1] - ord("a") < 26) & is_punct[1:]
    )
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    # Two-byte UTF-8 characters from U+00C0 up are never whitespace, so a space after one also starts a word.
    is_boundary[2:-1] |= (
        (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF) & (data[2:] == ord(" "))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = pc.dictionary_encode(
        to_binary_array(data, np.diff(boundaries)).cast(pa.large_string())
    )
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        np.searchsorted(boundaries, offsets),
    )


Splitter = Callable[[pa.Array], Words]


class CachedWordEncoder:
    """Tokenizes texts word by word, storing each word's tokens in a fixed-size, direct-mapped cache.

    ``encode`` takes a list of words and returns their concatenated tokens and the token count of each word. The
    cache key is the word's 128-bit digest, which also determines its slot. A collision evicts the previous entry.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple],
        split: Splitter = split_words,
        slots: int = 1 << 21,
    ):
        self.encode, self.split = encode, split
        self.digests = np.zeros((slots, 2), np.uint64)
        self.places = np.zeros((slots, 2), np.int32)
        self.tokens = np.empty(4 * slots, encode([])[0].dtype)
        self.used = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of ``texts`` and the offsets that delimit each text."""
        words = self.split(texts)
        digests = b"".join(
            map(xxhash.xxh3_128_digest, _to_bytes_array(words.vocabulary))
        )
        digests = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        slot_ids = (digests[:, 0] % len(self.digests)).view(np.int64)
        spans = self.places.take(slot_ids, axis=0)
        mismatch = self.digests.take(slot_ids, axis=0) != digests
        misses = np.flatnonzero(mismatch[:, 0] | mismatch[:, 1])

        new_tokens, sizes = self.encode(words.vocabulary.take(misses).to_pylist())
        spans[misses] = np.column_stack(
            [self.used + sizes_to_offsets(sizes)[:-1], sizes]
        )
        if self.used + len(new_tokens) <= len(self.tokens):
            tokens = self.tokens
            tokens[self.used : self.used + len(new_tokens)] = new_tokens
            self.used += len(new_tokens)
            inserts = misses[np.unique(slot_ids[misses], return_index=True)[1]]
            self.digests[slot_ids[inserts]], self.places[slot_ids[inserts]] = (
                digests[inserts],
                spans[inserts],
            )
        else:
            tokens = np.concatenate([self.tokens[: self.used], new_tokens])
            self.digests[:], self.used = 0, 0

        starts, sizes = (column.astype(np.int64).take(words.ids) for column in spans.T)
        return (
            tokens.take(concat_ranges(starts, sizes)),
            sizes_to_offsets(sizes)[words.offsets],
        )
