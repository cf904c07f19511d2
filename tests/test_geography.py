"""Check robust centers, city aliases and delivery zones against brute-force implementations."""

from collections import defaultdict
from itertools import combinations

import numpy as np

from orderloom.plans.geography import queries, zones
from orderloom.plans.geography.positions import prefix_positions
from orderloom.sources.inputs import RawTables
from tests.brute_force import component_roots, distance_sum, folded, min_distance_sum
from tests.support import assert_same_rows, make_df, rows, sql_rows

VALID_COORDINATES_SQL = """(
    SELECT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng
    FROM raw_geolocation WHERE abs(lat) <= 90 AND abs(lng) <= 180)"""


def test_robust_centers_minimize_distance_sum_within_tolerance(spark, data_dir):
    points_by_prefix = dict(
        sql_rows(
            data_dir,
            f"SELECT prefix, list([lat, lng]) FROM {VALID_COORDINATES_SQL} GROUP BY 1",
        )
    )
    for prefix, count, *center in queries.geolocation_robust_center(
        spark, data_dir
    ).collect():
        points = points_by_prefix.pop(prefix)
        assert count == len(points)
        assert (
            distance_sum(points, center)
            <= 1.001 * min_distance_sum(points) + 1e-6 * count
        )
    assert not points_by_prefix


def test_alias_groups_match_connected_components_of_pairwise_edges(spark, data_dir):
    labels_by_place = defaultdict(list)
    places_by_prefix_state = defaultdict(set)
    for prefix, _, _, city, state in sql_rows(
        data_dir, "SELECT * FROM raw_geolocation"
    ):
        if (city or "").strip(" ") and (state or "").strip(" "):
            labels_by_place[folded(state), folded(city)].append((state, city))
            places_by_prefix_state[prefix, folded(state)].add(
                (folded(state), folded(city))
            )
    edges = [
        pair
        for places in places_by_prefix_state.values()
        for pair in combinations(places, 2)
    ]
    groups = defaultdict(list)
    for place, root in component_roots(
        edges + [(place, place) for place in labels_by_place]
    ).items():
        states, cities = zip(*labels_by_place[place], strict=True)
        groups[root].append((min(states), min(cities), len(cities)))
    expected = [
        (
            *place,
            len(group),
            min((-point_count, city) for _, city, point_count in group)[1],
        )
        for group in groups.values()
        for place in group
    ]
    assert_same_rows(queries.city_alias_groups(spark, data_dir).collect(), expected)


def test_zones_converge_to_compact_clusters(spark, data_dir):
    actual = rows(queries.delivery_zones(spark, data_dir))
    prefixes_sql = f"""
        SELECT * FROM (SELECT prefix, avg(lat), avg(lng) FROM {VALID_COORDINATES_SQL} GROUP BY 1)
        JOIN (SELECT customer_zip_code_prefix AS prefix, count(*) FROM raw_customers GROUP BY 1)
            USING (prefix)"""
    assert_same_rows([row[:4] for row in actual], sql_rows(data_dir, prefixes_sql))
    if not actual:
        return

    _, lat, lng, weight, zone, zone_lat, zone_lng = np.array(actual).T
    position = lat + 1j * lng
    center = zone_lat + 1j * zone_lng
    assert len(set(zone)) == len(set(center)) <= 20
    for zone_mask in (zone == zone_id for zone_id in set(zone)):
        centroid = np.average(position[zone_mask], weights=weight[zone_mask])
        assert max(abs(center[zone_mask] - centroid)) <= 0.01
    min_distance = abs(position[:, None] - np.unique(center)).min(axis=1)
    assert max(abs(position - center) - min_distance) <= 0.02
    global_centroid = np.average(position, weights=weight)
    assert (
        weight @ abs(position - center) ** 2
        <= 0.12 * weight @ abs(position - global_centroid) ** 2
    )


def test_zones_are_independent_of_input_partitioning(spark, sample_dir):
    raw = RawTables(spark, sample_dir)
    positions_df = prefix_positions(raw["geolocation"].repartition(5)).repartition(3)
    zones_df = zones.delivery_zones(positions_df, raw["customers"].repartition(5))
    assert_same_rows(
        zones_df.collect(), queries.delivery_zones(spark, sample_dir).collect()
    )


def test_prefixes_with_identical_coordinates_form_one_zone(spark):
    positions_df = make_df(
        spark, "zip_code_prefix int, lat double, lng double", [(1, 2, 3), (4, 2, 3)]
    )
    customers_df = make_df(
        spark, "customer_zip_code_prefix bigint", [(1,), (1,), (4,), (5,), (None,)]
    )
    actual = rows(zones.delivery_zones(positions_df, customers_df))
    assert actual == [(1, 2, 3, 2, 0, 2, 3), (4, 2, 3, 1, 0, 2, 3)]
