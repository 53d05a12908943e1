"""Tests for geospatial neighbourhood operators against brute-force pairwise distances."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from motefield.functions.geo import to_cartesian
from motefield.operators.spatial import add_connected_components, neighbour_summary
from tests.comparison import approx_rows, collect_rows


def generate_sites() -> list[tuple[int, float, float, float]]:
    """Generate clustered, co-located, antimeridian, polar, chained and isolated sites."""
    uniform = random.Random(1).uniform
    positions = (
        [(uniform(48, 48.5), uniform(9, 9.7)) for _ in range(120)]
        + [(0.0, 0.0)] * 15
        + [(0.0, 0.01), (30.0, 30.0)]
    )
    positions += [
        (uniform(-3, -2.95), sign * uniform(179.97, 180))
        for sign in (-1, 1)
        for _ in range(8)
    ]
    positions += [(uniform(89.95, 90), uniform(-180, 180)) for _ in range(12)] + [
        (10 + 0.044 * k, 5.0) for k in range(12)
    ]
    return [
        (site_id, *position, float(round(uniform(0, 30))))
        for site_id, position in enumerate(positions)
    ]


SITES = generate_sites()


def haversine_km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:3], *b[1:3]))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
            )
        )
    )


def find_neighbours(site: tuple) -> list[tuple]:
    return [
        other for other in SITES if other != site and haversine_km(site, other) <= 5
    ]


@pytest.fixture
def sites(data):
    df = data.write(
        "sites", SITES, "site BIGINT, latitude DOUBLE, longitude DOUBLE, level DOUBLE"
    )
    return df.withColumns(to_cartesian(F.col("latitude"), F.col("longitude")))


def test_neighbour_summary_computes_count_median_and_nearest_distance(
    sites, either_plan
):
    expected = []
    for site in SITES:
        neighbours = find_neighbours(site)
        median = (
            statistics.median(other[3] for other in neighbours) if neighbours else None
        )
        expected.append(
            (
                site[0],
                len(neighbours),
                median,
                min((haversine_km(site, other) for other in neighbours), default=None),
            )
        )
    summary_df = neighbour_summary(sites, "site", "level", 5.0)
    assert collect_rows(
        summary_df, "site", "neighbours", "neighbour_median", "nearest_km"
    ) == approx_rows(expected)


def test_connected_components_match_breadth_first_search(sites, either_plan):
    expected, unvisited = [], set(SITES)
    while unvisited:
        component = [unvisited.pop()]
        for site in component:
            new_neighbours = unvisited.intersection(find_neighbours(site))
            unvisited -= new_neighbours
            component += new_neighbours
        expected.append(sorted(site[0] for site in component))

    sites_by_component = {}
    for site, component in collect_rows(
        add_connected_components(sites.withColumn("day", F.lit(1)), ["day"], 5.0),
        "site",
        "area",
    ):
        sites_by_component.setdefault(component, []).append(site)
    assert sorted(sites_by_component.values()) == sorted(expected)
