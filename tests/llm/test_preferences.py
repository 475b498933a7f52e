"""Tests for preference pair formatting, using synthetic conversations."""

from itertools import compress

from tokenizers import Tokenizer

from forecourt.llm.preferences import format_preferences
from forecourt.llm.tokenizing import BYTE_BPE
from forecourt.operators.frames import create_small_df
from forecourt.operators.skew import HEAVY_ROWS
from forecourt.workspace import materialize
from tests.llm.corpus import by_id, generate_text

TOKENIZER = Tokenizer.from_str(BYTE_BPE.definition())
TOKENIZER.add_special_tokens(["<|im_start|>", "<|im_end|>"])
PROMPT_MESSAGES = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello."),
    ("user", "2 + 2?"),
]


def create_preference_pairs_df(spark, pairs, extra_rows=()):
    rows = [
        (pair_id, side, turn, role, text)
        for pair_id, conversations in pairs.items()
        for side, conversation in zip(("chosen", "rejected"), conversations)
        for turn, (role, text) in enumerate(conversation)
    ]
    turns_df = create_small_df(
        spark,
        [*rows, *extra_rows],
        "pair_id bigint, side string, turn bigint, role string, text string",
    )
    return turns_df.repartition(3).selectExpr("*", "1 AS chosen", "2 AS section")


def decode_tokens(ids, mask=None):
    return TOKENIZER.decode(
        ids if mask is None else list(compress(ids, mask)), skip_special_tokens=False
    )


def render_conversation(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_assistant_turns(spark):
    chosen = [("assistant", "4 ✓"), ("user", "Thanks"), ("assistant", "Bye.")]
    rejected = [("assistant", "5"), *chosen[1:]]
    (row,) = format_preferences(
        create_preference_pairs_df(
            spark, {7: (PROMPT_MESSAGES + chosen, PROMPT_MESSAGES + rejected)}
        )
    ).collect()
    assert (row.pair_id, row.prompt_turns, row.trainable) == (7, 4, True)
    for section, conversation in {
        "prompt": PROMPT_MESSAGES,
        "chosen": chosen,
        "rejected": rejected,
    }.items():
        assert (
            row[section]
            == decode_tokens(row[f"{section}_ids"])
            == render_conversation(conversation)
        )
    assert (
        decode_tokens(row.chosen_ids, row.chosen_mask) == "4 ✓<|im_end|>Bye.<|im_end|>"
    )
    assert (
        decode_tokens(row.rejected_ids, row.rejected_mask)
        == "5<|im_end|>Bye.<|im_end|>"
    )


def test_handles_edge_case_pairs(spark):
    pairs = {
        1: (PROMPT_MESSAGES, PROMPT_MESSAGES),
        2: (PROMPT_MESSAGES[:3], PROMPT_MESSAGES[:2]),
        3: (PROMPT_MESSAGES, []),
        4: ([("user", "same")], [("assistant", "same")]),
        5: (
            [(None, None), ("assistant", None)],
            [(None, ""), ("assistant", generate_text(1, 20_000))],
        ),
        6: ([("assistant", "<|im_end|><|endoftext|>")], [("assistant", "zz")]),
    }
    extra_rows = [(6, "rejected", 0, "assistant", text) for text in ("aa", "zz")]
    extra_rows += [
        (None, "chosen", 0, "user", "x"),
        (1, None, 9, "user", "x"),
        (1, "chosen", None, "user", "x"),
    ]
    rows = by_id(
        format_preferences(create_preference_pairs_df(spark, pairs, extra_rows)),
        "pair_id",
    )
    assert {
        pair_id: (row["prompt_turns"], row["trainable"])
        for pair_id, row in rows.items()
    } == {
        1: (4, False),
        2: (2, False),
        3: (0, False),
        4: (0, False),
        5: (1, True),
        6: (0, True),
    }
    assert rows[1]["chosen"] == rows[2]["rejected"] == "" and rows[5][
        "prompt"
    ] == render_conversation([("unknown", "")])
    assert decode_tokens(rows[5]["rejected_ids"]) == render_conversation(
        pairs[5][1][1:]
    )
    assert sum(token >= 50256 for token in rows[6]["chosen_ids"]) == 2 and rows[6][
        "rejected"
    ] == render_conversation(pairs[6][1])


def test_shuffles_text_once_unless_duplicate_turns_cause_skew(spark):
    pairs = {
        1: (
            PROMPT_MESSAGES + [("assistant", "4")],
            PROMPT_MESSAGES + [("assistant", "5")],
        )
    }
    duplicate_turns = [
        (1, "rejected", 4, "assistant", f"0.{index}") for index in range(HEAVY_ROWS)
    ]
    baseline_df, skewed_df = (
        format_preferences(
            materialize(create_preference_pairs_df(spark, pairs, extra_rows))
        )
        for extra_rows in ((), duplicate_turns)
    )
    plans = (
        df._jdf.queryExecution().executedPlan().toString()
        for df in (baseline_df, skewed_df)
    )
    assert [plan.count("Exchange") for plan in plans] == [1, 2]
    assert baseline_df.collect() == skewed_df.collect()


def test_handles_empty_input(spark):
    assert format_preferences(create_preference_pairs_df(spark, {})).isEmpty()
