"""Impute missing body types and predict price cuts.

Each job saves its model under ``output``, scores every listing with the reloaded model, and
writes its holdout metrics to the ``evaluation`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.learning.additive import AdditiveModel, Logistic, fit_additive
from forecourt.learning.decisions import predict_classes, fit_decision_table
from forecourt.learning.evaluation import area_under_curve, report
from forecourt.learning.features import (
    Description,
    car_names,
    described_listings,
    folded,
    with_held_out,
)
from forecourt.operators.dedupe import keep_first
from forecourt.operators.frames import hint_shuffle_join
from forecourt.operators.records import SIGHTING_ORDER, extract_sightings
from forecourt.operators.skew import repartition_small_scan
from forecourt.sources.files import write_parquet
from forecourt.sources.store import Source, open_tables
from forecourt.workspace import materialize, new_folder

# Body type features: the car's name, plus its specifications for when the name is uninformative.
NAME_FEATURES = car_names(["make", "model"])
SPEC_FEATURES = [folded(name) for name in ("drive_type", "wheel_size", "engine_size")]
BODY_CONTEXTS = [
    *([name] for name in NAME_FEATURES),
    [NAME_FEATURES[0], *SPEC_FEATURES],
    [NAME_FEATURES[0], SPEC_FEATURES[0]],
    SPEC_FEATURES[:2],
]
RISK_ATTRIBUTES = (
    "price",
    "year",
    "mileage",
    "engine_size",
    "make",
    "body_type",
    "engine_type",
    "transmission",
    "steering_wheel",
    "cleared_customs",
    "condition",
)


def impute_body_type(
    spark: SparkSession, source: Source, output: str | None = None, doubt: float = 0.5
) -> DataFrame:
    """Predict a body type for every listing so that searches and facets can include those missing one.

    Any body type in the training set can be predicted. ``doubt`` is the smoothing term of ``fit_decision_table``.
    """
    output = output or new_folder(spark, "body-type")
    listings_df = described_listings(open_tables(spark, source))
    train_df = listings_df.filter("NOT held_out AND body_type != ''")
    model_df = write_parquet(
        fit_decision_table(train_df, "body_type", BODY_CONTEXTS, doubt),
        f"{output}/model",
    )
    predictions_df = hint_shuffle_join(
        predict_classes(listings_df, model_df, BODY_CONTEXTS).withColumnRenamed(
            "decision", "predicted_body_type"
        )
    )
    scored_df = materialize(
        listings_df.select("listing_id", "held_out", "body_type").join(
            predictions_df, "listing_id", "left"
        )
    )
    majority_class_df = (
        train_df.groupBy("body_type")
        .count()
        .agg(F.expr("min_by(body_type, struct(-count, body_type))"))
    )
    accuracy_df = (
        scored_df.filter("held_out AND body_type != ''")
        .withColumn("baseline", majority_class_df.scalar())
        .agg(
            F.count("*").alias("held_out"),
            F.expr("avg(int(body_type = predicted_body_type)) AS accuracy"),
            F.expr("avg(int(body_type = baseline)) AS baseline_accuracy"),
        )
    )
    report(accuracy_df, output)
    return scored_df


def label_price_cuts(raw_df: DataFrame) -> DataFrame:
    """Label each listing's first sighting with ``was_cut``: true if a later price was lower, null if seen once."""
    sightings_df = extract_sightings(raw_df, *RISK_ATTRIBUTES)
    aggregates = (
        F.min("price").alias("lowest_price"),
        (F.min("record_id") < F.max("record_id")).alias("seen_again"),
    )
    first_sightings_df = keep_first(
        sightings_df, ["listing_id"], SIGHTING_ORDER, *aggregates
    )
    return first_sightings_df.select(
        *sightings_df.columns,
        F.expr("if(seen_again, lowest_price < price, null) AS was_cut"),
    )


def learn_price_cut_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    loss: Logistic = Logistic(),
    description: Description = Description(),
) -> DataFrame:
    """Predict the probability of a price cut for each observed listing, using only its first sighting."""
    output = output or new_folder(spark, "cut-risk")
    listings_df = materialize(
        with_held_out(label_price_cuts(open_tables(spark, source)["raw_adverts"]))
    )
    train_df = repartition_small_scan(
        listings_df.filter("NOT held_out AND was_cut IS NOT NULL")
    )
    fit_additive(
        train_df.selectExpr("*", "double(was_cut) AS label"), loss, description, 0
    ).save(f"{output}/model")
    predictions_df = AdditiveModel.load(spark, f"{output}/model").transform(
        listings_df, "log_odds"
    )
    probability = F.expr("1 / (1 + exp(-log_odds)) AS cut_probability")
    scored_df = materialize(
        predictions_df.select("listing_id", "held_out", "was_cut", probability)
    )
    report(
        area_under_curve(scored_df.filter("held_out"), "was_cut", "cut_probability"),
        output,
    )
    return scored_df
