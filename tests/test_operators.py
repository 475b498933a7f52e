"""Test the generic operators against brute-force results on data with skewed keys, ties and long chains."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from forecourt.operators import neighbours, skew
from forecourt.operators.frames import create_small_df
from forecourt.operators.spelling import find_best_fuzzy_match
from forecourt.operators.walks import traverse_links
from forecourt.plans import similarity
from tests.helpers import assert_rows, explain_plan, run_sql, settings, to_tuples


@pytest.mark.parametrize("only", ["true", "key != 0"])
def test_skew_join_distributes_hot_key_across_partitions(spark, monkeypatch, only):
    monkeypatch.setattr(skew, "HEAVY_ROWS", 100)
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = skew.join_skewed_groups(
            df,
            df.groupBy("key").count(),
            ["key"],
            size="count",
            spread_by="id",
            how="left",
            only=only,
        )
        partition_sizes = [
            count
            for _, count in to_tuples(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 5


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    df = spark.range(100).selectExpr("id", "id % 3 AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "-id AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_join_df = skew.Lookup(lookup_df, ["key"]).join(
            df, spread_by="id", how="left"
        )
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 10)
        shuffle_join_df = skew.Lookup(lookup_df, ["key"]).join(
            df, spread_by="id", how="left"
        )
        assert "Broadcast" in explain_plan(
            broadcast_join_df
        ) and "Broadcast" not in explain_plan(shuffle_join_df)
        assert_rows(broadcast_join_df, shuffle_join_df)


@pytest.mark.parametrize("swaps", [False, True])
def test_best_fuzzy_match_agrees_with_brute_force_on_short_strings(spark, swaps):
    def generate_edits(text):
        for i in range(len(text) + 1):
            head, tail = text[:i], text[i:]
            yield from (
                head + char + rest
                for char in ("", *"aб😀")
                for rest in (tail, tail[1:])
            )
            if swaps:
                yield head + tail[:2][::-1] + tail[2:]

    rng = random.Random(6)
    weights = {
        "".join(rng.choices("aб😀", k=rng.randint(1, 8))): rng.randrange(20)
        for _ in range(400)
    }
    texts_df = create_small_df(
        spark,
        [(text, text, weight) for text, weight in weights.items()],
        "text string, label string, weight int",
    )
    expected = [
        (
            text,
            min(
                (e for e in generate_edits(text) if weights.get(e, 0) >= 18),
                key=lambda e: (-weights[e], e),
                default=None,
            ),
        )
        for text in weights
    ]
    assert_rows(
        find_best_fuzzy_match(texts_df, [], 18, swaps).select("text", "best.label"),
        expected,
    )


def test_traverse_links_handles_long_chains_and_cycles(spark):
    links = [
        *((node, node + 1) for node in range(300)),
        (300, 250),
        (500, 500),
        (600, None),
    ]
    visits_df = traverse_links(
        create_small_df(spark, zip([0, 270, 500, 600]), "start int"),
        create_small_df(spark, links, "node int, successor int"),
    )
    paths = {
        0: range(301),
        270: [*range(270, 301), *range(250, 270)],
        500: [500],
        600: [600],
    }
    assert_rows(
        visits_df,
        [
            (start, node, hops)
            for start, path in paths.items()
            for hops, node in enumerate(path)
        ],
    )


def assert_nearest_neighbours(actual_rows, points, k=5):
    """Check k-nearest neighbours against brute force. ``points`` maps each ID to its group and coordinates."""
    neighbours_by_id = defaultdict(list)
    ids_by_group = defaultdict(list)
    for point_id, rank, neighbour_id, distance in sorted(actual_rows):
        assert (
            neighbour_id != point_id and points[neighbour_id][0] == points[point_id][0]
        )
        assert distance == pytest.approx(
            math.dist(points[point_id][1:], points[neighbour_id][1:]), abs=1e-9
        )
        neighbours_by_id[point_id].append((distance, neighbour_id))
        assert rank == len(neighbours_by_id[point_id])
    for point_id, (group, *_) in points.items():
        ids_by_group[group].append(point_id)
    for member_ids in ids_by_group.values():
        group_coords = np.array([points[point_id][1:] for point_id in member_ids])
        for point_id, coords in zip(member_ids, group_coords):
            expected = np.sort(np.linalg.norm(group_coords - coords, axis=1))[1 : k + 1]
            assert neighbours_by_id[point_id] == sorted(set(neighbours_by_id[point_id]))
            np.testing.assert_allclose(
                [distance for distance, _ in neighbours_by_id[point_id]],
                expected,
                atol=1e-6,
                rtol=0,
            )


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_similar_listings_match_exact_nearest_neighbours(spark, request, folder):
    source = request.getfixturevalue(folder)
    query = """
        SELECT listing_id, make, year / 2, mileage / 25000, ln(price) * 5
        FROM listing_vehicle JOIN listing_pricing USING (listing_id)
        WHERE price > 0 AND make IS NOT NULL AND year IS NOT NULL AND mileage IS NOT NULL
    """
    points = {row[0]: row[1:] for row in to_tuples(run_sql(source, query))}
    assert_nearest_neighbours(
        to_tuples(similarity.approx_similar_listings(spark, source)), points
    )


def test_nearest_neighbours_handles_many_cells_and_duplicate_points(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 20)
    rng = random.Random(4)
    points = [("a", 1000.5, 3.0)] * 500 + [
        ("a", 1000 + rng.random(), rng.randrange(50) / 10) for _ in range(900)
    ]
    points += [
        (f"rare {rng.randrange(40)}", rng.gauss(0, 1e4), rng.random())
        for _ in range(100)
    ]
    points.append(("a", -1e6, 0.0))
    points_df = create_small_df(
        spark,
        [(point_id, *point) for point_id, point in enumerate(points)],
        "id bigint, group string, x double, y double",
    )
    assert_nearest_neighbours(
        to_tuples(neighbours.nearest_neighbours(points_df, ["x", "y"], 5)),
        dict(enumerate(points)),
    )
