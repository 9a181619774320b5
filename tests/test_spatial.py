"""Tests comparing spatial searches and connected components with brute-force reference implementations."""

import itertools
import random

import pytest

from staypipe.operators.components import with_components
from staypipe.operators.spatial import find_nearest_points, with_clusters
from tests import plain
from tests.comparison import assert_same_rows
from tests.datasets import HIGHEST_ID, LOWEST_ID

PLACES_SCHEMA = "place_id bigint, lat double, lng double"


def random_points_near(
    rng: random.Random, lat: float, lng: float, spread_deg: float, count: int
) -> list[tuple[float, float]]:
    offsets = (
        (rng.uniform(-spread_deg, spread_deg), rng.uniform(-spread_deg, spread_deg))
        for _ in range(count)
    )
    return [
        (min(lat + delta_lat, 90.0), (lng + delta_lng + 180) % 360 - 180)
        for delta_lat, delta_lng in offsets
    ]


@pytest.mark.parametrize(
    "edges_per_task", [10_000, 300], ids=["one task", "several passes"]
)
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    frame, edges_per_task
):
    rng = random.Random(5)
    chain = rng.sample(range(2000), 2000)
    edges = [
        *itertools.pairwise(chain),
        *((2999, leaf) for leaf in range(2000, 2999)),
        (LOWEST_ID, HIGHEST_ID),
    ]
    edges += (
        [(rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(400)]
        + [(4000, 4000)]
        + edges[:9]
    )
    nodes = [*range(4002), LOWEST_ID, HIGHEST_ID]
    nodes_df = frame([(node,) for node in nodes], "n bigint")
    components_df = with_components(
        nodes_df, "n", frame(edges, "a bigint, b bigint"), edges_per_task
    )
    labeled_nodes = components_df.collect()
    assert len(labeled_nodes) == len(nodes)
    assert plain.groups_by_label(labeled_nodes) == plain.connected_components(
        nodes, edges
    )


def test_nearest_points_in_dense_regions_at_pole_and_across_antimeridian(frame):
    rng = random.Random(6)
    regions = [
        (48.0, 2.0, 0.3),
        (48.0, 2.0, 3.0),
        (89.8, 0.0, 0.5),
        (-10.0, 180.0, 2.0),
    ]
    points = {
        point for region in regions for point in random_points_near(rng, *region, 80)
    }
    points |= {
        (0.0, 0.25),
        (0.0, -0.25),
        *((90.0, float(lng)) for lng in range(-170, 170, 5)),
    }
    places = [
        place for region in regions for place in random_points_near(rng, *region, 40)
    ] + [(0.0, 0.0), (-60.0, 0.0)]

    expected = []
    for place_id, place in enumerate(places):
        candidates = {
            point: km
            for point in points
            if (km := plain.distance_km(place, point)) <= 100
        }
        nearest = [
            (*point, km)
            for point, km in candidates.items()
            if km - min(candidates.values()) < 1e-6
        ]
        expected += [(place_id, *min(nearest))] if nearest else []

    places_df = frame(
        [(idx, *place) for idx, place in enumerate(places)], PLACES_SCHEMA
    )
    assert_same_rows(
        find_nearest_points(
            places_df, frame(sorted(points), "lat double, lng double"), 100.0
        ),
        expected,
    )


def test_clusters_link_nearby_points_transitively(frame):
    rng = random.Random(8)
    dense_regions = [
        (48.0, 2.0, 0.001, 150),
        (48.0108, 2.0, 0.001, 150),
        (48.0222, 2.0, 0.001, 150),
    ]
    sparse_regions = [(10.0, 180.0, 0.06, 150), (89.99, 0.0, 0.02, 30)]
    places = [
        place
        for region in dense_regions + sparse_regions
        for place in random_points_near(rng, *region)
    ] + [(5.0, 5.0)] * 40
    pairs = itertools.combinations(range(len(places)), 2)
    edges = [(i, j) for i, j in pairs if plain.distance_km(places[i], places[j]) <= 1]
    clusters_df = with_clusters(
        frame([(idx, *place) for idx, place in enumerate(places)], PLACES_SCHEMA), 1.0
    )
    assert plain.groups_by_label(clusters_df.collect()) == plain.connected_components(
        range(len(places)), edges
    )
