"""Test model name normalization on spelling variants with known canonical names. The typos are synthetic."""

from collections import Counter

import pytest

from forecourt.plans.names import unify_model_names
from tests.helpers import assert_rows, run_sql, to_tuples

# (make, raw model name, listing count, body type, expected model, expected match method)
SPELLING_CASES = [
    ("Toyota", "Corolla", 300, "Saloon", "Corolla", "canonical"),
    ("Toyota", " COROLLA", 9, "Saloon", "Corolla", "spelling"),
    ("Toyota", "Corolal", 2, "Saloon", "Corolla", "typo"),
    ("Toyota", "Королла", 4, "Saloon", "Corolla", "typo"),
    ("Toyoat", "Corolla", 3, "Saloon", "Corolla", "canonical"),
    ("Toyota", "Corolla LE", 60, "Saloon", "Corolla", "trim"),
    ("Toyota", "Corola LE", 1, "Saloon", "Corolla", "typo"),
    (
        "Toyota",
        "Corolla, " + "one careful owner " * 300,
        1,
        "Estate",
        "Corolla",
        "trim",
    ),
    ("Toyota", "Corolla Cross", 80, "Crossover", "Corolla Cross", "canonical"),
    ("Toyota", "Corolla-Cross hybrid", 2, None, "Corolla Cross", "trim"),
    ("Toyota", "Mark 200", 90, "Saloon", "Mark 200", "canonical"),
    ("Toyota", "Mark 300", 2, "Saloon", "Mark 300", "canonical"),
    ("Toyota", "GS", 90, "Saloon", "GS", "canonical"),
    ("Toyota", "GX", 2, "Crossover", "GX", "canonical"),
]


def test_merges_long_tail_names_into_canonical_models(spark, sample):
    rows = to_tuples(unify_model_names(spark, sample))
    raw_names_query = r"""
        SELECT * FROM (SELECT make, model FROM listing_vehicle UNION SELECT make, model FROM raw_adverts)
        WHERE regexp_matches(make, '[\pL\pN]') AND regexp_matches(model, '[\pL\pN]')
    """
    assert_rows([row[:2] for row in rows], run_sql(sample, raw_names_query))
    listings_per_model = Counter()
    for _, _, listing_count, make, model, _ in rows:
        listings_per_model[make, model] += listing_count
    assert sum(count < 3 for count in listings_per_model.values()) < 0.1 * sum(
        row[2] < 3 for row in rows
    )


def test_empty_input_returns_no_names(spark, empty):
    assert unify_model_names(spark, empty).isEmpty()
