"""Find the most frequent spelling within edit distance 1 of each string, without pairwise comparison.

Each string generates one pattern for every way of masking a character or a gap between characters.
Two strings share a pattern if and only if they differ by at most one insertion, deletion or
substitution, so aggregating by pattern finds each string's best match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import join_skewed_groups
from forecourt.workspace import materialize


def _typo_patterns(swaps: bool) -> Column:
    def build_mask_expr(width: int, mask: str) -> str:
        pattern = (
            f"md5(concat(i, {mask}, left(text, i), substr(text, i + {width + 1})))"
        )
        return f"transform(sequence(0, length(text)), i -> {pattern})"

    patterns = [build_mask_expr(0, "':'"), build_mask_expr(1, "':'")]
    if swaps:
        pair = "substr(text, i + 1, 1), substr(text, i + 2, 1)"
        patterns.append(build_mask_expr(2, f"'~', least({pair}), greatest({pair})"))
    return F.expr(f"array_distinct(concat({', '.join(patterns)}))")


def _filter_match_candidates(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep strings that share a half with an eligible match, since pattern generation is quadratic in string length.

    A single edit leaves either the first or the last half unchanged, measured on the longer of the two strings.
    """
    halves = texts.selectExpr(
        "*", "explode(array(length(text), length(text) + 1)) AS longer"
    ).selectExpr(
        *keys,
        "text_id",
        "offer",
        "explode(array(xxhash64(longer, left(text, (longer - 1) div 2)), "
        "xxhash64(-longer, right(text, (longer - 1) div 2)))) AS half",
    )
    counts = halves.groupBy(*keys, "half").agg(
        F.count("*").alias("texts"), F.count("offer").alias("offers")
    )
    is_shared = "texts > 1 AND offers > 0"
    candidates = join_skewed_groups(
        halves,
        counts,
        [*keys, "half"],
        size="texts",
        spread_by="text_id",
        only=is_shared,
    )
    return texts.join(candidates, [*keys, "text_id"], "left_semi")


def find_best_fuzzy_match(
    texts: DataFrame, keys: Sequence[str], min_weight: int, swaps: bool = False
) -> DataFrame:
    """Find the highest-weight match within one edit of each distinct ``text``, grouped by ``keys``.

    Only rows with a weight of at least ``min_weight`` are eligible, including the text's own; ties go to
    the lowest label. With ``swaps``, transposing two adjacent characters also counts as one edit.
    ``best`` holds the match's ``label`` and ``weight``, or is null if there is no match.
    """
    candidate = F.when(
        F.col("weight") >= min_weight,
        F.struct((-F.col("weight")).alias("order"), "label", "weight"),
    )
    distinct = (
        texts.groupBy(*keys, "text")
        .agg(F.min(candidate).alias("offer"))
        .withColumn("text_id", F.md5("text"))
    )
    distinct = materialize(distinct)
    patterns = materialize(
        _filter_match_candidates(distinct, keys).select(
            *keys, "text_id", "offer", F.explode(_typo_patterns(swaps)).alias("pattern")
        )
    )
    pattern_stats = patterns.groupBy(*keys, "pattern").agg(
        F.min("offer").alias("best"), F.count("*").alias("texts")
    )
    matched = join_skewed_groups(
        patterns,
        pattern_stats,
        [*keys, "pattern"],
        size="texts",
        spread_by="text_id",
        only="texts > 1",
    )
    best_matches = matched.groupBy(*keys, "text_id").agg(F.min("best").alias("best"))
    best = F.coalesce("best", "offer").dropFields("order")
    return distinct.join(best_matches, [*keys, "text_id"], "left").select(
        *keys, "text", best.alias("best")
    )
