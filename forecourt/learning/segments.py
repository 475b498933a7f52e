"""Cluster listings into market segments by price, model year and mileage."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.learning.features import save_and_reload, sql_stage
from forecourt.sources.files import write_parquet
from forecourt.sources.store import Source, open_tables
from forecourt.workspace import materialize, new_folder

# Maps each standardised feature column to its source SQL expression.
SEGMENT_FEATURES = {
    "price_score": "ln(price)",
    "year_score": "double(year)",
    "mileage_score": "ln(mileage)",
}


def fit_scaler(cars_df: DataFrame) -> SQLTransformer:
    """Fit a stage that adds the features scaled to zero mean and unit variance. Constant features become 0."""
    stats = cars_df.selectExpr(
        *(
            f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
            for expr in SEGMENT_FEATURES.values()
        )
    ).first()
    z_scores = (
        f"({expr} - {mean!r}D) / {stddev!r}D AS {name}" if stddev else f"0D AS {name}"
        for (name, expr), (mean, stddev) in zip(SEGMENT_FEATURES.items(), stats)
    )
    return sql_stage(*z_scores)


def fit_segments(cars_df: DataFrame, segments: int, tolerance: float) -> PipelineModel:
    """Fit a k-means pipeline on all of ``cars_df`` that adds the standardised features and ``segment``."""
    scaler = fit_scaler(cars_df)
    assembler = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="features")
    point = F.struct("price", "year", "mileage")
    if not cars_df.agg(F.min(point) < F.max(point)).first()[0]:
        return PipelineModel([scaler, sql_stage("0 AS segment")])
    k_means = KMeans(
        k=segments,
        predictionCol="segment",
        seed=1,
        initSteps=5,
        maxIter=100,
        tol=tolerance,
    )
    return PipelineModel(
        [scaler, assembler, k_means.fit(assembler.transform(scaler.transform(cars_df)))]
    )


def learn_market_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    segments: int = 8,
    tolerance: float = 5e-3,
) -> DataFrame:
    """Return each listing's segment and its distance from the segment centroid.

    Training converges when no centroid moves by more than ``tolerance`` standard deviations.
    Saves the scaling and clustering pipeline as ``model`` for scoring new listings, and writes each
    segment's centroid and size to the ``segments`` table.
    """
    output = output or new_folder(spark, "segments")
    cars_df = open_tables(spark, source)["pricing"].filter(
        "price > 0 AND mileage > 0 AND year IS NOT NULL"
    )
    model = save_and_reload(
        fit_segments(cars_df, segments, tolerance), f"{output}/model"
    )
    clustered_df = materialize(model.transform(cars_df).drop("features"))
    centroids_df = clustered_df.groupBy("segment").agg(
        F.count("*").alias("listings"),
        F.struct(*(F.avg(name).alias(name) for name in SEGMENT_FEATURES)).alias(
            "centre"
        ),
        F.expr("exp(avg(ln(price))) AS typical_price"),
        F.expr("avg(year) AS typical_year"),
        F.expr("exp(avg(ln(mileage))) AS typical_mileage"),
    )
    squared_distance = " + ".join(
        f"pow({name} - centre.{name}, 2)" for name in SEGMENT_FEATURES
    )
    joined_df = clustered_df.join(
        F.broadcast(write_parquet(centroids_df, f"{output}/segments")), "segment"
    )
    return joined_df.selectExpr(
        "listing_id", "segment", f"sqrt({squared_distance}) AS distance"
    )
