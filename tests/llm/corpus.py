"""Helpers for building small synthetic test corpora."""

import random

from forecourt.operators.frames import create_small_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ßé ñö".split()
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMN_NAMES = "key start end size count score root row spans rest length piece offset label training component".split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark, texts, partitions=3):
    """Create a documents DataFrame from a list of texts or a dict keyed by document ID."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def create_edge_case_documents(spark):
    """Return a DataFrame of edge-case documents and the text that operators should use for each document ID."""
    texts = {
        -(2**63): generate_text(1, 60),
        0: None,
        1: "",
        2: " \t\r\n ",
        3: "one",
        4: "One",
        5: generate_text(2, 40_000),
        6: "x" * 30_000,
        7: "nul\x00byte   no-break 😀 İ <|endoftext|> á ́b \x1c it's",
        8: generate_text(3, 80),
        9: "zz sorts last",
        2**63 - 1: generate_text(3, 80),
    }
    rows = [
        *texts.items(),
        (8, texts[8]),
        (9, "aa sorts first"),
        (9, None),
        (None, generate_text(1, 60)),
    ]
    docs = create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    docs_with_clashing_columns = docs.selectExpr(
        "*", *(f"string(null) AS `{name}`" for name in CLASHING_COLUMN_NAMES)
    )
    return docs_with_clashing_columns, {
        doc_id: text or "" for doc_id, text in texts.items()
    }


def by_id(result, key="doc_id"):
    """Collect rows as dicts indexed by ``key``, asserting that the key is unique."""
    rows = result.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
