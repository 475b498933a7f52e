"""Map make and model spelling variants to canonical names so reports group them together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.names import name_key
from forecourt.functions.text import strip
from forecourt.functions.urls import listing_id_of
from forecourt.operators.dedupe import keep_last
from forecourt.operators.frames import join_all, union_all
from forecourt.operators.listings import Tables
from forecourt.operators.skew import Lookup
from forecourt.operators.spelling import find_best_fuzzy_match
from forecourt.operators.walks import resolve_chain_ends
from forecourt.sources.store import Source, open_tables
from forecourt.workspace import materialize, materialize_measured

# A spelling is replaced by a fuzzy match that is at least this many times as frequent.
DOMINANCE_RATIO = 10
# Minimum listing count for a target model name, and its minimum frequency relative to a typo mapped to it.
MIN_MODEL_LISTINGS = 3
MODEL_DOMINANCE_RATIO = 3
# Below this length, a one-character difference indicates a different model rather than a typo.
MIN_TYPO_LENGTH = 4
# A trim candidate is a separate model if its mean engine size differs from the base's by more than this fraction.
ENGINE_TOLERANCE = 0.15


def make_spelling_map(spark: SparkSession, source: Source) -> DataFrame:
    """Map case variants and typos of stored makes to a much more frequent spelling; other makes map to themselves."""
    vehicles = open_tables(spark, source)["vehicle"]
    counts = vehicles.groupBy(F.col("make").alias("label")).agg(
        F.count("*").alias("weight")
    )
    makes = materialize(
        counts.withColumn("text", F.lower(strip("label"))).filter("text != ''")
    )
    return makes.join(
        find_best_fuzzy_match(makes, [], DOMINANCE_RATIO), "text", "left"
    ).selectExpr(
        "label AS make",
        "weight AS listings",
        f"if(best.weight >= {DOMINANCE_RATIO} * weight, best.label, label) AS canonical_make",
    )


def _aggregate_spellings(tables: Tables) -> DataFrame:
    """Count listings per raw make and model, with body type and total engine size from stored listings."""
    stored = join_all(
        [tables[name] for name in ("vehicle", "specs", "appearance")], "left"
    )
    scraped = tables["raw_adverts"].select(
        listing_id_of("url").alias("listing_id"), "make", "model"
    )
    per_listing = (
        union_all(
            [
                stored.select(
                    "listing_id", "make", "model", "body_type", "engine_size"
                ),
                scraped.distinct(),
            ]
        )
        .groupBy("listing_id", "make", "model")
        .agg(
            F.max("body_type").alias("body_type"),
            F.max("engine_size").alias("engine_size"),
        )
    )
    counts = per_listing.groupBy(
        "make", "model", F.nullif("body_type", F.lit("")).alias("body_type")
    ).agg(
        F.count("*").alias("listings"),
        F.count("engine_size").alias("engines"),
        F.sum("engine_size").alias("litres"),
    )
    return materialize(
        counts.withColumns({"make_key": name_key("make"), "text": name_key("model")})
    ).filter("make_key != '' AND text != ''")


def _select_most_common_spelling(
    spellings: DataFrame, keys: list[str], column: str
) -> DataFrame:
    """Return each key's total ``weight`` and its most frequent non-null value of ``column`` as ``label``."""
    counts = spellings.groupBy(*keys, strip(column).alias("label")).agg(
        F.sum("listings").alias("weight")
    )
    most_common = F.expr(
        "min_by(label, struct(label IS NULL, -weight, label)) AS label"
    )
    return counts.groupBy(*keys).agg(most_common, F.sum("weight").alias("weight"))


def _with_canonical_make(spellings: DataFrame) -> DataFrame:
    makes = materialize(
        _select_most_common_spelling(spellings, ["make_key"], "make").withColumnRenamed(
            "make_key", "text"
        )
    )
    make_mapping = makes.join(
        find_best_fuzzy_match(makes, [], DOMINANCE_RATIO, swaps=True), "text", "left"
    ).selectExpr(
        "text AS make_key",
        f"if(best.weight >= {DOMINANCE_RATIO} * weight, best.label, label) AS canonical_make",
    )
    return Lookup(make_mapping, ["make_key"]).join(spellings, spread_by="text")


def _find_typos(models: DataFrame) -> DataFrame:
    """Find model names within one edit of a much more frequent ``target`` name that has the same digits."""
    fuzzy_matches = find_best_fuzzy_match(
        models.withColumn("label", F.col("text")),
        ["canonical_make"],
        MIN_MODEL_LISTINGS,
        swaps=True,
    )
    digits, target_digits = (
        F.sort_array(F.regexp_extract_all(column, F.lit("([0-9])")))
        for column in ("text", "best.label")
    )
    return (
        models.join(fuzzy_matches, ["canonical_make", "text"])
        .filter(f"best.weight >= {MODEL_DOMINANCE_RATIO} * weight")
        .filter(
            f"weight < {MIN_MODEL_LISTINGS} OR best.weight >= {DOMINANCE_RATIO} * weight"
        )
        .filter(f"greatest(length(text), length(best.label)) >= {MIN_TYPO_LENGTH}")
        .filter(digits == target_digits)
        .selectExpr(
            "canonical_make", "text", "best.label AS target", "'typo' AS method"
        )
    )


def _find_trim_variants(models: DataFrame, max_words: int) -> DataFrame:
    """Find model names prefixed by a more frequent name, returning the longest such prefix as ``target``.

    Skip matches where the body type or engine size indicates a separate model.
    """
    base_models = models.filter(F.col("weight") >= MIN_MODEL_LISTINGS).selectExpr(
        "canonical_make",
        "text AS target",
        "struct(weight, body_type, engine_size) AS stem",
    )
    prefix_lengths = f"sequence(1, least(size(split(text, ' ')), {max_words}))"
    prefixes = f"transform({prefix_lengths}, n -> substring_index(text, ' ', n))"
    candidates = models.selectExpr(
        "*", f"explode(array_distinct({prefixes})) AS target"
    )
    is_separate_model = f"""
        weight >= {MIN_MODEL_LISTINGS} AND {DOMINANCE_RATIO} * weight > stem.weight
        AND (body_type != stem.body_type OR abs(engine_size - stem.engine_size) > {ENGINE_TOLERANCE} * stem.engine_size)
    """
    return (
        Lookup(base_models, ["canonical_make", "target"])
        .join(candidates, spread_by="text")
        .filter(f"stem.weight > weight AND ({is_separate_model}) IS NOT TRUE")
        .groupBy("canonical_make", "text")
        .agg(F.max("target").alias("target"), F.lit("trim").alias("method"))
    )


def unify_model_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per stored or scraped make and model, with its canonical make and model.

    The ``method`` column is 'spelling' for variants that differ only in case, punctuation, accents or
    script, 'typo' for misspellings of a more frequent name, and 'trim' for names that append a trim
    level to a more frequent name. A trim candidate stays separate if it is frequent itself and its typical
    body type or engine size indicates a different model. All other names are 'canonical'.
    Rows whose make or model contains no letters or digits are dropped.
    """
    keys = ["canonical_make", "text"]
    spellings = materialize(
        _with_canonical_make(_aggregate_spellings(open_tables(spark, source)))
    )
    engine_sizes = spellings.groupBy(*keys).agg(
        F.try_divide(F.sum("litres"), F.sum("engines")).alias("engine_size")
    )
    body_types = _select_most_common_spelling(spellings, keys, "body_type").select(
        *keys, F.col("label").alias("body_type")
    )
    models, metrics = materialize_measured(
        _select_most_common_spelling(spellings, keys, "model")
        .join(body_types, keys)
        .join(engine_sizes, keys),
        max_words=F.expr(
            f"max(if(weight >= {MIN_MODEL_LISTINGS}, size(split(text, ' ')), 1))"
        ),
    )
    edges = keep_last(
        _find_trim_variants(models, metrics["max_words"] or 1).unionByName(
            _find_typos(models)
        ),
        keys,
        ["method"],
    )
    edge_exprs = (
        "struct(canonical_make, text) AS node",
        "struct(canonical_make, target AS text) AS successor",
    )
    edges = materialize(edges.selectExpr(*edge_exprs, "method"))

    # Every edge points to a more frequent name, so a chain such as typo -> trim terminates at the base model.
    chain_ends = resolve_chain_ends(edges).join(edges.select("node", "method"), "node")
    resolved = chain_ends.selectExpr("node.*", "successor.text AS target", "method")
    label_lookup = Lookup(
        models.selectExpr("canonical_make", "text AS target", "label"),
        ["canonical_make", "target"],
    )
    spelling_counts = spellings.groupBy("make", "model", *keys).agg(
        F.sum("listings").alias("listings")
    )
    with_target = spelling_counts.join(resolved, keys, "left").withColumn(
        "target", F.coalesce("target", "text")
    )
    return label_lookup.join(with_target, spread_by="model").selectExpr(
        "make",
        "model",
        "listings",
        "canonical_make",
        "label AS canonical_model",
        "coalesce(method, if(model = label, 'canonical', 'spelling')) AS method",
    )
