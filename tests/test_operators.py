"""Tests for the generic operators against brute-force or hand-computed results."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, spark_partition_id

from skyledger import schemas
from skyledger.operators import nearest_vectors as vector_search
from skyledger.operators.components import connected_components
from skyledger.operators.nearest_places import nearest_places
from skyledger.operators.nearest_vectors import nearest_vectors
from skyledger.operators.salted_join import salted_join
from skyledger.operators.spread_join import sharded_range_join
from skyledger.operators.upsert import upsert
from skyledger.plans.history import apply_snapshot
from skyledger.plans.staging import clean
from tests.brute_force import find_components
from tests.compare import row_multiset, listed
from tests.rows import at, make_df, raw_row


def table(schema: str, *rows: tuple):
    return make_df(
        [dict(zip(schemas.column_names(schema), row)) for row in rows], schema
    )


def test_upsert_overwrites_with_nulls_keeps_target_duplicates_and_is_idempotent(spark):
    target_df = table("day INT, mean INT", (1, 10), (2, 11), (2, 12))
    updates_df = table("day INT, mean INT", (2, None), (3, 12))
    merged_df = upsert(target_df, updates_df, ["day"])
    assert listed(merged_df, "day", "mean") == [(1, 10), (2, None), (2, None), (3, 12)]
    assert row_multiset(upsert(merged_df, updates_df, ["day"])) == row_multiset(
        merged_df
    )


def test_upsert_shuffles_each_side_once_and_distributes_hot_key(
    spark, monkeypatch, without_coalescing
):
    target_df = spark.range(3000).selectExpr(
        "int(IF(id < 2700, -1, id)) AS day", "int(id) AS mean"
    )
    updates_df = table("day INT, mean INT", (-1, 7), (2700, None), (5000, 1))
    expected = Counter(
        [(-1, 7)] * 2700
        + [(2700, None), (5000, 1)]
        + [(n, n) for n in range(2701, 3000)]
    )
    assert (
        upsert(target_df, updates_df, ["day"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )

    monkeypatch.setattr("skyledger.operators.upsert.HOT_COPIES", 50)
    merged_df = upsert(target_df, updates_df, ["day"])
    assert row_multiset(merged_df) == expected
    assert (
        max(
            row_multiset(
                merged_df.withColumn("task", spark_partition_id()), "task"
            ).values()
        )
        < 1500
    )


def test_only_tracked_column_changes_create_scd_versions(spark):
    snapshots = [
        [raw_row(9, 10.0, is_forecast=True, precipitation_hours=1.0)],
        [
            raw_row(
                9, 10.0, is_forecast=True, precipitation_hours=2.0, ingested_at=at(2)
            )
        ],
        [raw_row(9, 11.0, is_forecast=True)],
        [raw_row(9, 11.0, is_forecast=True, wind_speed_max=5.0)],
        [raw_row(9, 11.0, wind_speed_max=5.0)],
        [],
    ]
    history_df = make_df([], schemas.HISTORY)
    for day, rows in [*enumerate(snapshots, 1), (3, snapshots[0]), (5, snapshots[0])]:
        history_df = spark.createDataFrame(
            apply_snapshot(history_df, clean(make_df(rows)), at(day)).toArrow(),
            history_df.schema,
        )
    assert listed(history_df, "valid_from", "valid_to", "precipitation_hours") == [
        (at(1), at(3), 1.0),
        (at(3), at(4), 0.0),
        (at(4), at(5), 0.0),
        (at(5), None, 0.0),
    ]
    assert len(row_multiset(history_df, "scd_id")) == 4


def test_sharded_range_join_matches_plain_join_and_distributes_hot_key(
    spark, without_coalescing
):
    ranges = [(n, "hot", n % 7 or None, n % 11 or None) for n in range(2000)] + [
        (-1, "cold", 2, 3),
        (-2, "none", 1, 9),
    ]
    series = [(key, day) for key in ("hot", "cold", "unasked") for day in range(10)]
    joined_df = sharded_range_join(
        table("id INT, key STRING, low INT, high INT", *ranges),
        table("key STRING, day INT", *series),
        "key",
        between=("day", "low", "high"),
    )
    assert row_multiset(joined_df, "id", "day") == Counter(
        (n, day)
        for n, range_key, low, high in ranges
        for series_key, day in series
        if range_key == series_key and (low or 0) <= day <= (high or 9)
    )
    partition_sizes = row_multiset(joined_df.select(spark_partition_id()))
    assert max(partition_sizes.values()) < 0.5 * partition_sizes.total()


def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, without_coalescing, without_broadcasts
):
    skewed_df = spark.range(20_000).selectExpr(
        "id", "CASE id % 10 WHEN 0 THEN id WHEN 1 THEN NULL ELSE -1 END AS key"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    lookup_df = key_counts_df.where("key < 500")
    joined_df = salted_join(skewed_df, lookup_df, key_counts_df, "id", "left")
    assert row_multiset(joined_df) == row_multiset(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert max(row_multiset(joined_df.select(spark_partition_id())).values()) < 10_000


def test_nearest_places_distributes_identical_coordinates_across_partitions(
    spark, without_coalescing, without_broadcasts
):
    places_df = spark.range(6000).selectExpr(
        "id AS name", "IF(id = 0, 0.01D, 0D) AS latitude", "0D AS longitude"
    )
    neighbours = (
        nearest_places(places_df, "name", 1, 50_000)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter((row.neighbour, row.distance_m) for row in neighbours) == {
        (1, 0): 5998,
        (2, 0): 1,
        (1, 1112): 1,
    }
    assert max(Counter(row.task for row in neighbours).values()) < 3600


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = Random(1)
    edges = (
        [(n, n + 1) for n in range(1000)]
        + [(2000, n) for n in range(2001, 2500)]
        + [(-1, -2), (-2, -1)]
    )
    edges += [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(200)]
    components_df = connected_components(table("a BIGINT, b BIGINT", *edges, (7, 7)))
    component_nodes_df = components_df.groupBy("component").agg(collect_list("node"))
    assert sorted(sorted(nodes) for _, nodes in component_nodes_df.collect()) == sorted(
        map(sorted, find_components(edges))
    )


def test_nearest_places_is_exact_in_dense_clusters_at_poles_and_across_antimeridian(
    spark,
):
    rng = Random(2)
    clusters = [
        (48, 11, 1e-5),
        (48, 11, 0.01),
        (48, 11, 2),
        (0, 180, 0.5),
        (89.9, 0, 0.2),
        (10, 10, 0),
    ]
    places = [
        (
            f"{rng.random():.6f}",
            min(rng.gauss(lat, stddev), 90),
            (rng.gauss(lon, stddev) + 180) % 360 - 180,
        )
        for lat, lon, stddev in clusters
        for _ in range(70)
    ]
    places += [(f"polar {n}", -89.8, n * 36.0 - 180) for n in range(10)]

    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    points = {name: to_unit_vector(lat, lon) for name, lat, lon in places}
    expected = []
    for name, query_point in points.items():
        distances_m = {
            other: round(
                12_742_000 * math.asin(math.dist(query_point, points[other]) / 2)
            )
            for other in points
        }
        ranked = sorted(
            (distances_m[other], other) for other in points if other != name
        )
        expected += [
            (name, rank, other, distance)
            for rank, (distance, other) in enumerate(ranked[:3], 1)
            if distance <= 50_000
        ]
    neighbours_df = nearest_places(
        table("name STRING, latitude DOUBLE, longitude DOUBLE", *places),
        "name",
        3,
        50_000,
    )
    assert row_multiset(neighbours_df) == Counter(expected)


def test_nearest_vectors_approximates_exact_search_with_multiple_splits_and_duplicates(
    spark,
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 30)).repeat(50, axis=0) * 2 + rng.normal(
        size=(2000, 30)
    )
    vectors = np.vstack([vectors, np.zeros((1000, 30)), np.full((1, 30), 500.0)])
    vectors_df = table(
        "name STRING, vector ARRAY<DOUBLE>",
        *[(str(n), list(v)) for n, v in enumerate(vectors)],
    )
    neighbours = (
        nearest_vectors(vectors_df, 5, cell_size=128)
        .toArrow()
        .to_pandas()
        .astype({"name": int, "other": int})
    )

    assert (
        len(neighbours.drop_duplicates(["name", "other"]).query("name != other"))
        == len(neighbours)
        == 5 * len(vectors)
    )
    assert np.allclose(
        neighbours["distance"],
        np.linalg.norm(
            vectors[neighbours["name"]] - vectors[neighbours["other"]], axis=1
        ),
    )
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
            for vector in vectors
        ]
    )
    assert (
        neighbours["distance"] <= 1.1 * kth_distances[neighbours["name"]]
    ).mean() >= 0.95


@pytest.mark.parametrize("shape", ["cloud", "star"])
def test_nearest_vectors_maintains_recall_at_any_depth_and_terminates_on_hubs(
    spark, monkeypatch, shape
):
    rng = np.random.default_rng(5)
    original_split = vector_search._split
    split_calls = []
    monkeypatch.setattr(vector_search, "_MAX_PIVOTS", 10)
    monkeypatch.setattr(
        vector_search,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    vectors = rng.normal(size=(4000, 6)) @ rng.normal(size=(6, 30))
    if shape == "star":
        vectors = np.diag(rng.uniform(1, 1.1, 400))
    vectors_df = table(
        "name STRING, vector ARRAY<DOUBLE>",
        *[(str(n), list(v)) for n, v in enumerate(vectors)],
    )
    neighbours = (
        nearest_vectors(vectors_df, 5, cell_size=100)
        .toArrow()
        .to_pandas()
        .astype({"name": int})
    )

    assert len(split_calls) >= 4 if shape == "cloud" else len(split_calls) <= 4
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
            for vector in vectors
        ]
    )
    assert (
        neighbours["distance"] <= 1.1 * kth_distances[neighbours["name"]]
    ).mean() >= 0.95


@pytest.mark.parametrize("points", [1, 3, 6])
def test_nearest_vectors_returns_all_pairs_for_small_inputs(spark, points):
    vectors_df = table(
        "name STRING, vector ARRAY<DOUBLE>",
        *[(str(n), [n, 0.0]) for n in range(points)],
    )
    assert nearest_vectors(vectors_df, 5).count() == points * (points - 1)
