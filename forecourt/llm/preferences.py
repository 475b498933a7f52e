"""Format chosen/rejected conversation pairs as examples for preference training.

The common prefix of the two conversations is the prompt, which is rendered and tokenised once. The remaining turns
on each side form its completion, with a loss mask that is 1 on assistant text and its end-of-turn token.

Turns are grouped by pair and *section*, a fixed range of turn numbers, so long conversations can't overload a task.
The texts are shuffled once. Only multi-section pairs are read a second time, to find where the sides diverge.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    Batches,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
)
from forecourt.llm.tables import materialize_with_metrics
from forecourt.llm.tokenizing import BYTE_BPE, Encoder, TokenizerFile
from forecourt.operators.skew import HEAVY_ROWS, Lookup

SIDES = ("chosen", "rejected")
EXAMPLE_SCHEMA = (
    "pair_id bigint, section bigint, prompt_turns int, prompt string, chosen string, rejected string, "
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<tinyint>, "
    "rejected_ids array<int>, rejected_mask array<tinyint>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, its role, a newline, its text, ``end`` and a newline.

    The two special tokens use the first two ids after the tokenizer's vocabulary, so input text can't spoof them.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        newline = F.lit("\n")

        def render_turn(turn: Column) -> Column:
            return F.concat(
                F.lit(self.start),
                turn["role"],
                newline,
                turn["text"],
                F.lit(self.end),
                newline,
            )

        return F.array_join(F.transform(turns, render_turn), "")


def _tokenize(
    conversations: pa.Array, encode: Encoder, start_id: int, trained_role: str
) -> list[pa.Array]:
    """Return the token ids and loss mask of each conversation.

    The segments of a turn are tokenised separately, so the mask aligns exactly with token boundaries.
    """
    turns = conversations.flatten()
    roles = pc.dictionary_encode(turns.field("role"))
    text_ids, text_offsets = encode(turns.field("text"))
    line_ids, line_offsets = encode(
        pa.array(["\n", *(f"{role}\n" for role in roles.dictionary.to_pylist())])
    )
    segment_tokens = np.concatenate(
        [[start_id, start_id + 1], line_ids, text_ids]
    ).astype(np.int32)
    segment_sizes = np.concatenate(
        [[1, 1], np.diff(line_offsets), np.diff(text_offsets)]
    )

    # Build each turn from five segments: start token, role line, text, end token and newline.
    role_idx = 3 + roles.indices.to_numpy()
    text_idx = 3 + len(roles.dictionary) + np.arange(len(turns))
    segment_idx = np.column_stack(np.broadcast_arrays(0, role_idx, text_idx, 1, 2))
    sizes = segment_sizes[segment_idx]
    ids = segment_tokens[
        concat_ranges(
            sizes_to_offsets(segment_sizes)[segment_idx].ravel(), sizes.ravel()
        )
    ]
    is_trained = pc.equal(turns.field("role"), trained_role).to_numpy(
        zero_copy_only=False
    )
    mask = np.repeat(
        np.outer(is_trained, np.array([0, 0, 1, 1, 0], np.int8)), sizes.ravel()
    )
    boundaries = conversations.offsets.to_numpy()
    lengths = np.diff(sizes_to_offsets(sizes.sum(axis=1))[boundaries - boundaries[0]])
    return [to_list_array(ids, lengths), to_list_array(mask, lengths)]


def _align_turns(turns: DataFrame) -> DataFrame:
    """Pivot the sides into one row per pair and turn, setting ``fork`` to the turn number where they differ."""
    message = F.struct("turn", "text", "role")
    sides = (
        F.max(F.when(F.col("side") == side, message)).alias(side) for side in SIDES
    )
    aligned = turns.groupBy("pair_id", "section", "turn").agg(*sides)
    return aligned.withColumn(
        "fork", F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))
    )


def split_at_fork(turns: DataFrame, section_turns: int = 1024) -> DataFrame:
    """Return the ``prompt``, ``chosen`` and ``rejected`` turn arrays for each ``pair_id`` and ``section``."""
    turns = turns.filter(
        F.isnotnull("pair_id") & F.isnotnull("turn") & F.col("side").isin(*SIDES)
    )
    turns = turns.fillna({"role": "unknown", "text": ""}).withColumn(
        "section", F.floor(F.col("turn") / section_turns)
    )
    pairs = turns.groupBy("pair_id", "section").count().groupBy("pair_id")
    pairs = pairs.agg(
        (F.count("*") > 1).alias("is_long"),
        (F.max("count") > HEAVY_ROWS).alias("is_crowded"),
    )
    outliers, metrics = materialize_with_metrics(
        pairs.filter("is_long OR is_crowded"),
        long=F.count_if("is_long"),
        crowded=F.count_if("is_crowded"),
    )

    # If duplicate turns skew a section, deduplicate them in a separate shuffle before one task collects the section.
    partitioned = (
        turns if metrics["crowded"] else turns.repartition("pair_id", "section")
    )
    sides = (F.array_sort(F.collect_list(side)).alias(side) for side in SIDES)
    sections = (
        _align_turns(partitioned)
        .groupBy("pair_id", "section")
        .agg(F.min("fork").alias("fork"), *sides)
    )
    if metrics["long"]:
        long_turns = Lookup(
            outliers.filter("is_long").select("pair_id"), ["pair_id"]
        ).join(turns, spread_by="turn")
        forks = (
            _align_turns(long_turns)
            .groupBy("pair_id")
            .agg(F.min("fork").alias("first_fork"))
        )
        sections = Lookup(forks, ["pair_id"]).join(
            sections, spread_by="section", how="left"
        )
        sections = sections.withColumn("fork", F.coalesce("first_fork", "fork"))

    def is_prompt_turn(turn: Column) -> Column:
        return F.coalesce(turn["turn"] < F.col("fork"), F.lit(True))

    completions = (
        F.filter(side, lambda turn: ~is_prompt_turn(turn)).alias(side) for side in SIDES
    )
    return sections.select(
        "pair_id",
        "section",
        F.filter("chosen", is_prompt_turn).alias("prompt"),
        *completions,
    )


def format_preferences(
    turns: DataFrame,
    tokenizer: TokenizerFile = BYTE_BPE,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 1024,
) -> DataFrame:
    """Build examples from rows of ``pair_id``, ``side`` ('chosen' or 'rejected'), ``turn``, ``role`` and ``text``.

    The prompt ends before the first turn that differs in role or text, or that is missing from one side.
    Returns one row per pair: ``pair_id``, ``section``, ``prompt_turns``, the rendered ``prompt``, ``chosen`` and
    ``rejected``, their ``_ids``, the two ``_mask`` columns, and ``trainable`` (whether both masks contain a 1).
    A pair with identical sides or a missing side is therefore not trainable. Each row covers at most
    ``section_turns`` turn numbers; longer pairs span several rows, to be concatenated in ``section`` order.

    Null roles default to 'unknown' and null texts to an empty string. Rows missing a pair, side or turn number are
    dropped. Rows are deduplicated on those three columns, keeping the one whose text sorts last.
    """
    encode = tokenizer.encoder(turns.sparkSession)
    start_id = tokenizer.size()
    trained_role = template.trained_role

    def tokenize_examples(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(
            split_batches(split_batches(batches, "prompt"), "chosen"), "rejected"
        ):
            prompt, *sides = (
                _tokenize(column, encode, start_id, trained_role)
                for column in batch.columns[-3:]
            )
            yield *batch.columns[:-3], prompt[0], *chain.from_iterable(sides)

    parts = ("prompt", *SIDES)
    rendered = split_at_fork(
        turns.select("pair_id", "side", "turn", "role", "text"), section_turns
    ).select(
        "pair_id",
        "section",
        F.size("prompt"),
        *(template.render(F.col(part)).alias(part) for part in parts),
        *(F.col(part).alias(f"{part}_turns") for part in parts),
    )
    examples = map_batches(rendered, tokenize_examples, EXAMPLE_SCHEMA)
    return examples.withColumn(
        "trainable",
        F.array_contains("chosen_mask", 1) & F.array_contains("rejected_mask", 1),
    )
