"""Pretrained tokenizers, loaded once from JSON and broadcast to the executors."""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forecourt.errors import ConfigurationError
from forecourt.llm.arrays import sizes_to_offsets, concat_ranges
from forecourt.llm.words import Splitter, CachedWordEncoder, bare_words, spaced_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORDS_PER_CALL = 512
TOKEN_ID = np.dtype("<u4")

# Maps texts to their flattened token IDs and per-text offsets.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Maps a word to its normalized, pre-tokenized form, or None if it needs the full tokenizer pipeline.
FastPath = Callable[[str], str | None]

# Latin and Cyrillic letters with an optional leading space.
LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſА-я]+")
# Byte-level vocabularies map printable bytes to Latin-1, and unprintable ones to consecutive code points from U+0100.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = [
    chr(0x100 + UNPRINTABLE_BYTES.index(n) if n in UNPRINTABLE_BYTES else n)
    for n in range(256)
]


def _lowercase_word_shortcut(word: str) -> str | None:
    return word if word.isascii() and word.isalpha() and word.islower() else None


def _byte_level_word_shortcut(word: str) -> str | None:
    return (
        word.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
        if LETTERS.fullmatch(word)
        else None
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID), sizes_to_offsets(
        list(map(len, ids))
    )


def _encode_words(
    tokenizer: Tokenizer, shortcut: FastPath | None, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``words``. Those handled by ``shortcut`` go directly to the tokenizer's model, which is 3x faster."""
    pretokenized = list(map(shortcut, words)) if shortcut else [None] * len(words)
    fast_path_mask = list(map(bool, pretokenized))
    fallback_words = [
        word for word, is_fast_path in zip(words, fast_path_mask) if not is_fast_path
    ]
    ids, sizes = [], []
    for tokens in map(tokenizer.model.tokenize, compress(pretokenized, fast_path_mask)):
        ids += [token.id for token in tokens]
        sizes.append(len(tokens))
    for batch in batched(fallback_words, WORDS_PER_CALL):
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoded.ids
        sizes += np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(batch)
        ).tolist()
    inverse_order = np.argsort(
        np.argsort(np.logical_not(fast_path_mask), kind="stable")
    )
    starts = sizes_to_offsets(sizes)[inverse_order]
    sizes = np.array(sizes, np.int64)[inverse_order]
    return np.array(ids, TOKEN_ID)[concat_ranges(starts, sizes)], sizes


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file and its encoding options. A relative ``path`` is resolved against ``$TOKENIZER_DIR``.

    ``split`` splits texts at boundaries this tokenizer never merges across, so token IDs can be cached per word;
    without it, texts are tokenized whole. ``shortcut`` lets simple words skip normalization and pre-tokenization.
    If ``plain_specials`` is set, special-token strings are encoded as ordinary text.
    """

    path: str
    split: Splitter | None = None
    shortcut: FastPath | None = None
    plain_specials: bool = False

    def definition(self) -> str:
        """Read the tokenizer's JSON definition. Only the driver needs access to the file, not the executors."""
        path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / self.path
        if not path.is_file():
            raise ConfigurationError(
                f"There is no tokenizer at {path}; give its full path or set {TOKENIZER_DIR_ENV_VAR}"
            )
        return path.read_text(encoding="utf-8")

    def size(self) -> int:
        """Return the vocabulary size."""
        return Tokenizer.from_str(self.definition()).get_vocab_size()

    def encoder(self, spark: SparkSession) -> Encoder:
        """Return an encoder for use in Spark tasks. It does not add special tokens."""
        broadcast_state = spark.sparkContext.broadcast(
            {"definition": self.definition()}
        )
        split = self.split
        shortcut = self.shortcut
        plain_specials = self.plain_specials

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            # Workers reuse broadcast values across tasks, so the encoder and its word cache persist too.
            cache = broadcast_state.value
            if "encoder" not in cache:
                tokenizer = Tokenizer.from_str(cache["definition"])
                tokenizer.encode_special_tokens = plain_specials
                tokenizer.no_truncation()
                tokenizer.no_padding()
                word_encoder = split and CachedWordEncoder(
                    partial(_encode_words, tokenizer, shortcut), split
                )
                cache["encoder"] = word_encoder or partial(_encode_texts, tokenizer)
            return cache["encoder"](texts)

        return encode


WORD_BPE = TokenizerFile("word_bpe_49k.json", bare_words, _lowercase_word_shortcut)
BYTE_BPE = TokenizerFile(
    "byte_bpe_50k.json", spaced_words, _byte_level_word_shortcut, plain_specials=True
)
