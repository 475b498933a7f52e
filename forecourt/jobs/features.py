"""Build the comfort feature lookup table and the listing-feature bridge table from raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import strip
from forecourt.operators.dedupe import keep_first
from forecourt.operators.numbering import with_row_number
from forecourt.operators.records import extract_sightings
from forecourt.operators.skew import Lookup
from forecourt.schema import FEATURE, LISTING_FEATURE
from forecourt.sources.files import write_parquet
from forecourt.sources.store import Source, Store, copy_store, open_tables
from forecourt.workspace import materialize, new_folder


def find_new_features(raw: DataFrame, features: DataFrame) -> DataFrame:
    """Return the feature names in ``raw`` missing from ``features``, numbered in name order after its max id."""
    tokens = raw.select(F.explode(F.split("comfort", ",")).alias("piece")).distinct()
    names = tokens.select(strip("piece").alias("feature_name")).distinct()
    new_names = names.join(features, "feature_name", "left").filter(
        "feature_id IS NULL AND feature_name != ''"
    )
    max_id = features.agg(F.coalesce(F.max("feature_id"), F.lit(0))).scalar()
    numbered = with_row_number(
        new_names.select("feature_name"), "place", "feature_name"
    )
    return numbered.select(
        (max_id + F.col("place")).alias("feature_id"), "feature_name"
    )


def listing_features(raw: DataFrame, features: DataFrame) -> DataFrame:
    """Return the distinct features in each listing's first valid record, with their ids from ``features``."""
    sightings = extract_sightings(
        raw.withColumn("comfort_list", F.col("comfort")), "comfort_list"
    )
    names = F.array_distinct(
        F.array_remove(F.transform(F.split("comfort_list", ","), strip), "")
    )
    pairs = keep_first(sightings, ["listing_id"], ["record_id"]).select(
        "listing_id", F.explode(names).alias("feature_name")
    )
    id_lookup = Lookup(
        features.groupBy("feature_name").agg(F.min("feature_id").alias("feature_id")),
        ["feature_name"],
    )
    return id_lookup.join(pairs, spread_by="listing_id").select(
        "listing_id", "feature_id", "feature_name"
    )


def extend_features(store: Store, raw: DataFrame) -> DataFrame:
    """Insert new features into the store's feature table and return them. Existing ids are unchanged."""
    new_features = find_new_features(raw, store[FEATURE.name])
    store.insert({FEATURE.name: new_features})
    return new_features


def link_features(store: Store, raw: DataFrame) -> DataFrame:
    """Extend the feature table, then insert and return the missing bridge table rows for stored listings."""
    extend_features(store, raw)
    pairs = listing_features(raw, store[FEATURE.name]).join(
        store["core"], "listing_id", "left_semi"
    )
    new_pairs = materialize(
        pairs.join(store[LISTING_FEATURE.name], list(LISTING_FEATURE.key), "left_anti")
    )
    store.insert({LISTING_FEATURE.name: new_pairs})
    return new_pairs


def build_features(spark: SparkSession, source: Source) -> DataFrame:
    """Extend the feature table in a copy of the store and return it with an ``is_new`` flag."""
    store = copy_store(spark, source)
    new_features = extend_features(store, store["raw_adverts"]).select(
        "feature_name", F.lit(True).alias("is_new")
    )
    flagged = (
        store[FEATURE.name]
        .join(new_features, "feature_name", "left")
        .fillna({"is_new": False})
    )
    return flagged.select(*FEATURE.columns, "is_new")


def build_listing_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the extended feature table, then the bridge table for every scraped listing, stored or not."""
    tables = open_tables(spark, source)
    output = output or new_folder(spark, "features")
    raw = tables["raw_adverts"]
    existing = tables[FEATURE.name]
    features = write_parquet(
        existing.unionByName(find_new_features(raw, existing)),
        f"{output}/{FEATURE.name}",
    )
    return write_parquet(listing_features(raw, features), f"{output}/bridge")
