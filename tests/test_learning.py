"""Test model accuracy on held-out listings and check that every row gets a prediction."""

import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from forecourt.learning import classification, segments
from forecourt.operators import records_sql
from forecourt.sources.store import open_tables
from tests.helpers import assert_rows, run_sql, to_tuples, listing_url, write_tables


def to_pandas(df):
    pdf = df.toArrow().to_pandas()
    return pdf.astype({"price": float}) if "price" in pdf else pdf


def read_evaluation(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/evaluation").first()


def test_body_type_imputation_outperforms_majority_class_baseline(spark, sample):
    result_pdf = to_pandas(classification.impute_body_type(spark, sample))
    labelled_pdf = result_pdf[result_pdf.body_type.fillna("") != ""]
    test_pdf = labelled_pdf[labelled_pdf.held_out]
    train_labels = labelled_pdf[~labelled_pdf.held_out].body_type
    assert set(result_pdf.predicted_body_type) <= set(train_labels)
    assert (test_pdf.predicted_body_type != test_pdf.body_type).mean() < 0.45 * (
        test_pdf.body_type != train_labels.mode()[0]
    ).mean()


def test_price_cut_risk(spark, sample, tmp_path):
    result_df = classification.learn_price_cut_risk(spark, sample, str(tmp_path))
    labels_query = f"""
        SELECT listing_id, listing_id % 5 = 0,
            if(count(*) > 1, min(price) < first(price ORDER BY scraped_at, record_id), NULL)
        FROM ({records_sql.SIGHTINGS}) GROUP BY listing_id
    """
    assert_rows(result_df.drop("cut_probability"), run_sql(sample, labels_query))
    pos_scores, neg_scores = (
        np.array(to_tuples(result_df.where(f"held_out AND was_cut = {label}")))[:, 3]
        for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc > 0.7
    assert read_evaluation(spark, tmp_path).area_under_curve == pytest.approx(
        auc, abs=1e-12
    )


def test_market_segments(spark, sample, tmp_path):
    query = """
        SELECT listing_id, ln(price), year, ln(mileage)
        FROM listing_pricing WHERE price > 0 AND mileage > 0 AND year IS NOT NULL
    """
    ids, *features = np.array(sorted(to_tuples(run_sql(sample, query)))).T
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std() for feature in features]
    )
    result_df = segments.learn_market_segments(spark, sample, str(tmp_path))
    actual_ids, segment, distance = np.array(sorted(to_tuples(result_df))).T
    assert (actual_ids == ids).all() and set(segment) == set(range(8))

    centroid_distances = np.column_stack(
        [
            np.linalg.norm(points - points[segment == k].mean(axis=0), axis=1)
            for k in range(8)
        ]
    )
    np.testing.assert_allclose(
        distance,
        centroid_distances[np.arange(len(ids)), segment.astype(int)],
        atol=1e-8,
    )
    assert (centroid_distances.argmin(axis=1) == segment).mean() > 0.97
    assert (distance**2).sum() < 0.22 * (points**2).sum()
    assert dict(
        to_tuples(
            spark.read.parquet(f"{tmp_path}/segments").select("segment", "listings")
        )
    ) == Counter(segment)
    rescored_df = PipelineModel.load(f"{tmp_path}/model").transform(
        open_tables(spark, sample)["pricing"].join(result_df, "listing_id", "semi")
    )
    assert_rows(rescored_df.select("listing_id", "segment"), result_df.drop("distance"))


@pytest.fixture(scope="module")
def varied(tmp_path_factory):
    """Generate 40,000 listings for 3,001 models, each with a base price, annual mileage and one of 151 body types."""
    rng = random.Random(1)
    table_rows = {name: [] for name in ("core", "vehicle", "pricing", "appearance")}
    model_profiles = [
        (rng.lognormvariate(10, 0.8), rng.lognormvariate(9, 0.7)) for _ in range(3001)
    ]
    for listing_id in range(40_000):
        model_id = listing_id % 3001
        age = rng.randrange(1, 15)
        price = (
            1
            if rng.random() < 0.01
            else model_profiles[model_id][0] * 0.93**age * rng.lognormvariate(0, 0.1)
        )
        mileage = model_profiles[model_id][1] * age * rng.lognormvariate(0, 0.1)
        table_rows["core"].append((listing_id, listing_url(listing_id)))
        table_rows["vehicle"].append(
            (listing_id, f"Make {model_id % 40}", f"M{model_id}")
        )
        table_rows["pricing"].append(
            (listing_id, Decimal(round(price)), 2026 - age, round(mileage))
        )
        table_rows["appearance"].append((listing_id, f"Body {model_id % 151}"))
    return write_tables(tmp_path_factory.mktemp("varied"), **table_rows)
