"""Decision list classifier that assigns each listing the majority class of its highest-confidence context.

The model is a table with one row per context (a combination of feature values), so there is no limit on the number
of contexts or classes, and scoring cost is independent of the number of classes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import Lookup


def _explode_contexts(
    listings_df: DataFrame, contexts: Sequence[Sequence[str]], *passthrough_columns: str
) -> DataFrame:
    context_keys = (
        F.xxhash64(F.lit(index), *map(F.expr, exprs))
        for index, exprs in enumerate([[], *contexts])
    )
    return listings_df.select(
        *passthrough_columns, F.explode(F.array(*context_keys)).alias("context")
    )


def fit_decision_table(
    train_df: DataFrame,
    target: str,
    contexts: Sequence[Sequence[str]],
    smoothing: float,
) -> DataFrame:
    """Return the majority class of each ``context`` as ``decision`` and its smoothed share as ``confidence``.

    A context is a list of SQL expressions; the empty context is always included. ``smoothing`` is a pseudocount
    added to the denominator so that contexts with few rows don't outrank well-supported ones.
    """
    counts_df = (
        _explode_contexts(train_df, contexts, target).groupBy("context", target).count()
    )
    return counts_df.groupBy("context").agg(
        F.min_by(target, F.struct(-F.col("count"), target)).alias("decision"),
        (F.max("count") / (F.sum("count") + smoothing)).alias("confidence"),
    )


def predict_classes(
    listings_df: DataFrame, decisions_df: DataFrame, contexts: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the predicted ``decision`` for each ``listing_id``, or no rows if the training set was empty."""
    candidates_df = Lookup(decisions_df, ["context"]).join(
        _explode_contexts(listings_df, contexts, "listing_id"), spread_by="listing_id"
    )
    best_decision = F.min_by("decision", F.struct(-F.col("confidence"), "decision"))
    return candidates_df.groupBy("listing_id").agg(best_decision.alias("decision"))
