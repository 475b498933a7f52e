"""Score documents with a byte-level context-tree model and a word-level unigram model.

Both models are tables with one row per *key* (a byte n-gram or a word), and a document's score is a sum over its
keys. The tables are built from the whole corpus and grow with it. Scoring broadcasts a bounded number of the most
frequent keys and joins the rest. The remaining keys are rare, so the join is small and has no hot keys, and the
texts are never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    Batches,
    flatten_bytes,
    to_list_array,
    map_batches,
    split_batches,
)
from forecourt.llm.context_trees import gram_probabilities
from forecourt.llm.tables import materialize, materialize_with_metrics, prepare_texts
from forecourt.llm.words import split_lowercase_words

# Words never contain a newline, so it serves as both the end-of-text marker and the initial context padding.
END = "\n"
# Word keys are fingerprints with the sign bit set; n-gram keys are non-negative.
SIGN_BIT = np.uint64(1 << 63)
END_TOKEN = -1
BATCH_BYTES = 1 << 20
KEYS_PER_FLUSH = 1_200_000
SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "n_bytes", "score")
PARTIAL_SCHEMA = (
    "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, n_bytes bigint, "
    "score double, rare_words array<bigint>, rare_grams array<bigint>"
)


def _extract_keys(texts: pa.Array, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the token keys and the byte n-gram keys of ``texts``, each with per-text offsets."""
    words = split_lowercase_words(texts)
    tokens = np.insert(
        (words.fingerprints() | SIGN_BIT).view(np.int64), words.offsets[1:], END_TOKEN
    )

    normalized = pc.binary_join(
        to_list_array(words.vocabulary.cast(pa.string()).take(words.ids), words.sizes),
        " ",
    )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(END * depth, normalized, END, "")
    )
    int64_windows = np.ndarray(
        len(data), ">i8", np.concatenate([np.zeros(7, np.uint8), data]), strides=(1,)
    )
    ngrams = np.delete(
        int64_windows & (256 ** (depth + 1) - 1),
        (offsets[:-1, None] + np.arange(depth)).ravel(),
    )
    row_idx = np.arange(len(offsets))
    return [(tokens, words.offsets + row_idx), (ngrams, offsets - depth * row_idx)]


def _count_keys(texts: DataFrame, depth: int) -> DataFrame:
    """Count occurrences of each ``key`` in all documents (``seen``) and in training documents (``count``)."""

    def merge_counts(buffer: list[tuple]) -> tuple:
        keys = np.concatenate([part[0] for part in buffer])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sums = (
            np.add.reduceat(
                np.concatenate([part[i] for part in buffer])[order], group_starts
            )
            for i in (1, 2)
        )
        return keys[group_starts], *sums

    def count_keys(batches: Batches) -> Iterator[tuple]:
        buffer = []
        for batch in split_batches(batches, "text", BATCH_BYTES):
            for training in (False, True):
                if len(
                    subset := batch["text"].filter(
                        pc.equal(batch["training"], training)
                    )
                ):
                    for keys, _ in _extract_keys(subset, depth):
                        unique_keys, counts = np.unique(keys, return_counts=True)
                        buffer.append((unique_keys, counts, counts * training))
            if sum(len(part[0]) for part in buffer) > 1.5 * KEYS_PER_FLUSH:
                buffer = [merge_counts(buffer)]
                if len(buffer[0][0]) > KEYS_PER_FLUSH:
                    yield buffer.pop()
        if buffer:
            yield merge_counts(buffer)

    partials = map_batches(texts, count_keys, "key bigint, seen bigint, count bigint")
    return (
        partials.repartition("key")
        .groupBy("key")
        .agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))
    )


def _hot_key_condition(model: DataFrame, key_budget: int) -> Column:
    """Return a predicate selecting at most ``key_budget`` of the most frequent keys in ``model``."""
    frequency_band = F.floor(F.log2("seen") * 4)
    for row in (
        model.groupBy(frequency_band.alias("band"))
        .count()
        .orderBy(F.desc("band"))
        .collect()
    ):
        key_budget -= row["count"]
        if key_budget < 0:
            return frequency_band > row["band"]
    return F.lit(True)


def _aggregate_scores(
    texts: DataFrame, model: DataFrame, depth: int, broadcast_keys: int
) -> DataFrame:
    """Look up each document's keys in ``model`` and aggregate ``SUM_COLUMNS`` per document."""
    is_hot = _hot_key_condition(model, broadcast_keys)
    hot_table = (
        model.filter(is_hot).select("key", "known", "log10").toArrow().sort_by("key")
    )
    # Append a sentinel with the maximum key so that binary search always returns a valid index.
    sentinels = np.iinfo(np.int64).max, False, 0.0
    hot_table = [
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(hot_table.columns, sentinels)
    ]
    hot_table = texts.sparkSession.sparkContext.broadcast(hot_table)

    def look_up_keys(keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the broadcast table. Rare keys map to the sentinel, which contributes zero."""
        encoded = pc.dictionary_encode(keys)
        hot_keys = hot_table.value[0]
        unique_keys = encoded.dictionary.to_numpy()
        order = np.argsort(unique_keys)
        row_idx = np.empty(len(unique_keys), np.int64)
        row_idx[order] = np.searchsorted(hot_keys, unique_keys[order])
        return np.where(hot_keys[row_idx] == unique_keys, row_idx, -1).take(
            encoded.indices.to_numpy()
        )

    def score_hot_keys(batches: Batches) -> Iterator[tuple]:
        _, known, log10 = hot_table.value
        for batch in split_batches(batches, "text", BATCH_BYTES):
            sums, rare_keys = [], []
            for (keys, offsets), columns in zip(
                _extract_keys(batch["text"], depth), ([known, log10], [log10])
            ):
                row_idx = look_up_keys(keys)
                sums += [
                    np.diff(offsets),
                    *(
                        np.add.reduceat(column[row_idx], offsets[:-1])
                        for column in columns
                    ),
                ]
                missing = np.flatnonzero(row_idx < 0)
                rare_keys.append(
                    to_list_array(
                        keys[missing], np.diff(np.searchsorted(missing, offsets))
                    )
                )
            yield batch["doc_id"], batch["training"], *sums, *rare_keys

    partial_scores = materialize(map_batches(texts, score_hot_keys, PARTIAL_SCHEMA))
    is_word = F.col("key") < 0
    rare_keys = partial_scores.select(
        "doc_id", F.explode(F.concat("rare_words", "rare_grams")).alias("key")
    )
    rare_keys = rare_keys.join(model.filter(~is_hot), "key").select(
        "doc_id",
        F.when(is_word & F.col("known"), 1).alias("n_known"),
        F.when(is_word, F.col("log10")).alias("base_score"),
        F.when(~is_word, F.col("log10")).alias("score"),
    )
    scores = partial_scores.unionByName(rare_keys, allowMissingColumns=True)
    return scores.groupBy("doc_id").agg(
        F.max("training").alias("training"),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
    )


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    depth: int = 5,
    broadcast_keys: int = 2_000_000,
) -> DataFrame:
    """Train on the documents where ``training`` is true (all by default) and score every document.

    Each text is split into words, with A-Z lowercased, followed by an end-of-text marker. The byte model joins the
    words with single spaces and uses a context of ``depth`` bytes. The word model uses add-one smoothing and
    identifies words by 63-bit fingerprints. ``broadcast_keys`` bounds task memory and does not affect the result.

    Returns one row per document: ``doc_id``, ``held_out``, ``n_tokens`` (words plus the end marker), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` and ``score`` (log10 probabilities under the word
    and context-tree models, respectively), ``n_bytes`` and ``bits_per_byte``. A null or blank text consists of the
    end marker only. With no training documents, every byte costs eight bits.
    """
    training = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    texts = prepare_texts(docs, training.alias("training"))
    is_word = F.col("key") < 0
    is_known = F.col("count") > 0
    counts, totals = materialize_with_metrics(
        _count_keys(texts, depth),
        tokens=F.sum(F.when(is_word, F.col("count"))),
        words=F.count_if(is_word & is_known),
    )

    word_log10 = F.log10(F.col("count") + 1) - math.log10(
        totals["tokens"] + totals["words"] + 1
    )
    words = counts.filter(is_word).select(
        "key", "seen", word_log10.alias("log10"), is_known.alias("known")
    )
    ngrams = materialize(
        gram_probabilities(
            counts.filter(~is_word).withColumnRenamed("key", "gram"), depth
        )
    )
    model = words.union(ngrams.select("gram", "seen", "log10", F.lit(False)))
    return _aggregate_scores(texts, model, depth, broadcast_keys).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(totals["tokens"]).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
