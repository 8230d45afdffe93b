import random

import numpy as np
import pytest

from hazeline.operators.components import connected_components
from hazeline.operators.proximity import find_connected_regions
from tests.builders import make_df, collect_sorted


def compute_regions(spark, positions):
    points_df = make_df(
        spark,
        "id bigint, latitude double, longitude double",
        [(n, *coords) for n, coords in enumerate(positions)],
    )
    return collect_sorted(
        find_connected_regions(points_df, "id", 50.0), "id", "region_id", "region_size"
    )


def brute_force_regions(positions):
    latitude, longitude = np.radians(np.array(positions)).T[:, :, None]
    haversine = np.sin((latitude - latitude.T) / 2) ** 2
    haversine += (
        np.cos(latitude)
        * np.cos(latitude.T)
        * np.sin((longitude - longitude.T) / 2) ** 2
    )
    adjacency = 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(max=1))) <= 50
    labels, previous_labels = np.arange(len(positions)), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(labels)).min(axis=1),
            labels,
        )
    return [
        (point_id, label, (labels == label).sum())
        for point_id, label in enumerate(labels)
    ]


def test_long_chain_with_shuffled_ids_forms_one_component(spark):
    nodes = random.Random(0).sample(range(10, 10_000), 300)
    edges = [*zip(nodes, nodes[1:], strict=False), (1, 2), (2, 1), (3, 3)]
    roots = dict(
        connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    )
    assert roots == {node: min(nodes) for node in nodes if node != min(nodes)} | {2: 1}


def test_regions_match_brute_force_including_poles_and_antimeridian(spark):
    uniform = random.Random(1).uniform
    positions = [(uniform(-3, 3), uniform(-3, 3)) for _ in range(250)]
    positions += [(uniform(88, 90), uniform(-180, 180)) for _ in range(80)]
    positions += [
        (uniform(59, 61), (uniform(177, 183) + 180) % 360 - 180) for _ in range(50)
    ]
    positions += [(10.0, 10.0)] * 3 + [(-90.0, 0.0), (-90.0, 120.0)]
    assert compute_regions(spark, positions) == brute_force_regions(positions)


@pytest.mark.parametrize(("gap_degrees", "n_regions"), [(0.449, 1), (0.450, 2)])
def test_dense_clusters_merge_only_if_nearest_points_are_within_radius(
    spark, gap_degrees, n_regions
):
    uniform = random.Random(2).uniform
    south_cluster = [
        (45 - uniform(0.01, 0.1), 45 + uniform(-0.1, 0.1)) for _ in range(20_000)
    ] + [(45.0, 45.0)]
    north_cluster = [
        (90 - latitude + gap_degrees, longitude)
        for latitude, longitude in south_cluster
    ]
    assert (
        len(
            {
                region
                for _, region, _ in compute_regions(
                    spark, south_cluster + north_cluster
                )
            }
        )
        == n_regions
    )
