"""A quality classifier that learns passage-level attention from document-level labels.

It is fitted on a bounded sample of labelled documents, and scores every passage of every document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    Batches,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_batches,
    split_batches,
)
from forecourt.llm.attention import AttentionNetwork, train
from forecourt.llm.passages import SHAPE_SIZE, Bags, encode_passages
from forecourt.llm.tables import deduplicate_by_key, prepare_texts
from forecourt.operators.frames import create_small_df
from forecourt.operators.skew import repartition_small_scan

# Documents that score below this are rejected. Dropping a good one is assumed to cost more than keeping a bad one.
MIN_QUALITY = 0.3
MODEL_SCHEMA = "name string, shape array<int>, values array<double>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted attention network and the passage length it was trained with."""

    network: AttentionNetwork
    passage_words: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``score`` (the probability of label 1) and per-passage ``attention``.

        Scores depend only on ``text``. A null or blank text is scored as one empty passage.
        """
        network = self.network
        passage_words = self.passage_words

        def score_batches(batches: Batches) -> Iterator[tuple]:
            for batch in split_batches(batches, "text"):
                bags = encode_passages(batch["text"], passage_words)
                output = network.forward(bags)
                yield batch["doc_id"], output.scores, to_list_array(
                    output.attention.astype(np.float32), bags.passages
                )

        return map_batches(
            prepare_texts(docs),
            score_batches,
            "doc_id bigint, score double, attention array<float>",
        )

    def accepted(self, docs: DataFrame, min_score: float = MIN_QUALITY) -> DataFrame:
        """Return the documents that score at least ``min_score``, with all columns unchanged.

        The filter is applied map-side, so it shuffles no text regardless of how many documents are rejected.
        """
        network = self.network
        passage_words = self.passage_words

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = split_batches(
                [pa.record_batch({"text": texts.fill_null("")})], "text"
            )
            scores = [
                network.forward(encode_passages(batch["text"], passage_words)).scores
                for batch in batches
            ]
            return pa.array(np.concatenate([[], *scores]))

        # Marking the UDF nondeterministic prevents predicate pushdown, so it runs after small inputs are repartitioned.
        score = score_texts.asNondeterministic()("text")
        return repartition_small_scan(
            deduplicate_by_key(docs, "doc_id", "text")
        ).filter(score >= min_score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a small Parquet table."""
        settings = {
            "centre": self.network.centre,
            "scale": self.network.scale,
            "passage_words": self.passage_words,
        }
        arrays = {
            name: np.asarray(value, float)
            for name, value in (self.network.weights | settings).items()
        }
        rows = [(name, array.shape, array.ravel()) for name, array in arrays.items()]
        create_small_df(spark, rows, MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        arrays = {
            name: np.reshape(values, shape)
            for name, shape, values in spark.read.parquet(path).collect()
        }
        centre, scale, passage_words = (
            arrays.pop(name) for name in ("centre", "scale", "passage_words")
        )
        return cls(AttentionNetwork(arrays, centre, scale), int(passage_words))


def _sample_labelled_documents(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample labelled documents in ``doc_id`` hash order, up to ``max_documents`` and ``max_bytes``."""
    sizes = texts.select("doc_id", F.octet_length("text").alias("bytes")).filter(
        F.col("bytes") <= max_bytes
    )
    candidates = (
        sizes.join(labels, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        .toArrow()
    )
    sample_size = int(
        np.searchsorted(np.cumsum(candidates["bytes"].to_numpy()), max_bytes, "right")
    )
    sample = zip(
        candidates["doc_id"][:sample_size].to_pylist(),
        candidates["label"][:sample_size].to_pylist(),
    )
    return texts.join(
        F.broadcast(
            create_small_df(texts.sparkSession, sample, "doc_id bigint, label int")
        ),
        "doc_id",
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 12_000,
    max_bytes: int = 48 << 20,
    passage_words: int = 48,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts the binary column ``label_col`` of ``labels`` from full document texts.

    The training sample has at most ``max_documents`` labelled documents and ``max_bytes`` of text in total.
    Sampling and training are deterministic. Labels that are null, are not 0 or 1, or have no matching document are
    ignored, and conflicting labels resolve to 1. With no labels, the model scores every document 0.5.
    """

    def encode_batches(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text"):
            bags = encode_passages(batch["text"], passage_words)
            word_counts = np.add.reduceat(
                bags.words, np.cumsum(bags.passages) - bags.passages
            )
            shapes = to_binary_array(bags.shapes.ravel(), bags.passages * SHAPE_SIZE)
            serialized = (
                shapes,
                to_binary_array(bags.words, bags.passages),
                to_binary_array(bags.buckets, word_counts),
            )
            yield batch["doc_id"], batch["label"], bags.passages, *serialized

    def deserialize(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
        return flatten_bytes(column.combine_chunks())[0].view(dtype)

    labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = _sample_labelled_documents(
        prepare_texts(docs), labels, max_documents, max_bytes
    )
    schema = "doc_id bigint, label int, passages bigint, shapes binary, words binary, buckets binary"
    examples = map_batches(sample, encode_batches, schema).toArrow().sort_by("doc_id")
    bags = Bags(
        examples["passages"].to_numpy(),
        deserialize(examples["shapes"], np.float32).reshape(-1, SHAPE_SIZE),
        deserialize(examples["words"], np.int64),
        deserialize(examples["buckets"], np.uint16),
    )
    return QualityModel(
        train(bags, examples["label"].to_numpy(), steps, seed), passage_words
    )
