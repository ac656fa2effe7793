from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, cos, desc, sin, when

from stayline.operators import oversampling
from stayline.operators.neighbors import SearchLayout, nearest_neighbors
from stayline.operators.oversampling import MinorityClass, generate_smote_samples
from tests.support import assert_same_rows, collect_rows

DEEP_LAYOUT = SearchLayout(block_rows=16, fanout=4)


def brute_force_neighbors(ids, points, k=5):
    rows = []
    for i, point in enumerate(points):
        squared_distances = ((points - point) ** 2).sum(axis=1)
        nearest = squared_distances.round(6).argsort(kind="stable")[: k + 1]
        neighbor_indices = [j for j in nearest if j != i]
        rows += [
            {"id": ids[i], "place": rank, "neighbor_id": ids[j], "distance": distance}
            for rank, j in enumerate(neighbor_indices[:k], start=1)
            for distance in [float(np.sqrt(squared_distances[j]))]
        ]
    return rows


def create_points_df(spark, points):
    return spark.createDataFrame(
        list(enumerate(points.tolist())), "id long, point array<double>"
    )


def make_point_clouds():
    rng = np.random.default_rng(7)
    mixed_scale = rng.normal(size=(600, 6)) * [1000, 30, 1, 1, 1e-3, 0]
    return {
        "uneven scales": mixed_scale,
        "a lattice full of ties": rng.integers(0, 3, (600, 5)).astype(float),
        "a third are copies": np.vstack(
            [mixed_scale[:400], np.tile(mixed_scale[3], (200, 1))]
        ),
        "closer than the tie width": rng.random((200, 3)) * 1e-3,
        "far outliers": np.vstack([mixed_scale[:300], [[1e15] * 6, [-1e150] * 6]]),
        "far from the origin": mixed_scale[:300] + 1e9,
        "all the same": np.ones((40, 3)),
        "fewer than six": mixed_scale[:4],
        "one": mixed_scale[:1],
        "none": mixed_scale[:0],
    }


@pytest.mark.parametrize("shape", make_point_clouds())
def test_nearest_neighbors_match_brute_force(spark, shape):
    points = make_point_clouds()[shape]
    neighbors_df = nearest_neighbors(
        create_points_df(spark, points), 5, layout=DEEP_LAYOUT
    )
    assert_same_rows(
        collect_rows(neighbors_df), brute_force_neighbors(range(len(points)), points)
    )


def test_finds_neighbors_of_duplicate_points_without_broadcast(spark, no_broadcast):
    points = make_point_clouds()["a third are copies"]
    neighbors_df = nearest_neighbors(create_points_df(spark, points), 5)
    assert_same_rows(
        collect_rows(neighbors_df), brute_force_neighbors(range(len(points)), points)
    )


def test_approximate_distances_are_within_slack_bound(spark):
    points = np.random.default_rng(3).normal(size=(800, 8))
    exact = {
        (row["id"], row["place"]): row["distance"]
        for row in brute_force_neighbors(range(800), points)
    }
    actual = collect_rows(
        nearest_neighbors(
            create_points_df(spark, points), 5, slack=0.5, layout=DEEP_LAYOUT
        )
    )
    assert len(actual) == len(exact)
    assert all(
        row["distance"] <= 1.5001 * exact[row["id"], row["place"]] for row in actual
    )


def create_labeled_df(spark, minority_size, size, minority_label=1):
    label = when(col("id") < minority_size, minority_label).otherwise(
        1 - minority_label
    )
    point = array(sin("id"), cos(col("id") * 3))
    return spark.range(size).select("id", label.alias("label"), point.alias("point"))


def test_smote_sampling_is_uniform(spark):
    synthetic = generate_smote_samples(
        MinorityClass.of(create_labeled_df(spark, 10, 10020, 0)), 5, 42
    ).toPandas()
    assert set(synthetic.label) == {0}
    assert set(Counter(synthetic.base_id).values()) == {1000}
    pair_counts = Counter(zip(synthetic.base_id, synthetic.neighbor_id))
    assert (
        len(pair_counts) == 50
        and 150 < min(pair_counts.values())
        and max(pair_counts.values()) < 250
    )
    assert np.abs(np.sort(synthetic.gap) - np.linspace(0, 1, 10000)).max() < 0.02


def test_smote_samples_depend_on_seed_not_partitioning(spark, monkeypatch):
    labeled_df = create_labeled_df(spark, 60, 200)
    baseline = collect_rows(generate_smote_samples(MinorityClass.of(labeled_df), 5, 42))
    monkeypatch.setattr(oversampling, "_DRAWS_PER_ROW", 1)
    reordered = MinorityClass.of(labeled_df.orderBy(desc("id")).repartition(3))
    assert_same_rows(collect_rows(generate_smote_samples(reordered, 5, 42)), baseline)
    reseeded_gaps = {
        row["gap"] for row in collect_rows(generate_smote_samples(reordered, 5, 43))
    }
    assert reseeded_gaps.isdisjoint(row["gap"] for row in baseline)


@pytest.mark.parametrize(
    ("minority_size", "wanted"), [(0, 0), (1, 0), (2, 16), (10, 0)]
)
def test_smote_sample_count_for_tiny_or_balanced_classes(spark, minority_size, wanted):
    assert (
        generate_smote_samples(
            MinorityClass.of(create_labeled_df(spark, minority_size, 20)), 5, 42
        ).count()
        == wanted
    )
