"""Check the generic operators against brute-force implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.model.clean import CLEAN
from orderloom.model.raw import ORDER_ITEMS, SELLERS
from orderloom.operators.components import connected_components
from orderloom.operators.constraints import count_key_violations
from orderloom.operators.geometric_median import geometric_medians
from orderloom.operators.learning import with_target_encoding
from orderloom.operators.merge import deduplicate_by_rank, lowest_first
from orderloom.operators.quantiles import (
    histogram,
    percentile_of_days,
    bucketed_percentile,
)
from tests.brute_force import component_roots, distance_sum, min_distance_sum
from tests.support import make_df, rows, table


def test_deduplicate_by_rank_keeps_whole_row_and_ranks_nulls_lowest(spark):
    versions = [("a", None, -(2**63), "x"), ("a", 1, 5, None), ("a", 1, 7, "z")]
    versions.append(("b", None, 1, "y"))
    rank_columns = ["time", lowest_first("id")]
    source_df = make_df(spark, "key string, time int, id bigint, text string", versions)
    deduplicated_df = deduplicate_by_rank(
        source_df, ["key"], rank_columns, versions=F.count("*")
    )
    assert rows(deduplicated_df) == [("a", 1, 5, None, 3), ("b", None, 1, "y", 1)]


def test_key_violations_count_duplicates_and_orphans_but_not_null_foreign_keys(spark):
    tables = {
        "sellers": table(spark, SELLERS, ["a"], ["a"], ["a"], ["b"], ["B"]),
        "order_items": table(
            spark,
            ORDER_ITEMS,
            *[("o", 1, "p", seller) for seller in ("a", "x", "x", "b ", None)],
        ),
    }
    assert rows(count_key_violations(tables, SELLERS, CLEAN.values())) == [
        ("FK_items_seller", 3),
        ("PK_sellers", 1),
    ]
    assert rows(count_key_violations(tables, ORDER_ITEMS)) == [("PK_order_items", 1)]


@pytest.mark.parametrize("percent", [0, 50, 95, 100])
def test_bucketed_percentile_matches_numpy(spark, percent):
    rng = random.Random(percent)
    groups = {
        "single": [7],
        "across buckets": [4095, 4096],
        "far apart": [-(10**9), 10**9],
        "mostly equal": [5] * 60 + [10**6] * 3,
        None: [rng.randint(-50_000, 50_000) for _ in range(500)],
    }
    values = [
        (name, value) for name, group in groups.items() for value in [*group, None]
    ]
    source_df = make_df(
        spark, "name string, seconds bigint", [*values, ("only nulls", None)]
    )
    actual_df = bucketed_percentile(
        histogram(source_df, ["name"], F.col("seconds")), ["name"], percent, "p"
    )
    expected = {name: np.percentile(group, percent) for name, group in groups.items()}
    assert dict(actual_df.collect()) == pytest.approx(expected)


def test_percentile_of_days_has_no_floating_point_error(spark):
    days_df = make_df(spark, "days int", [(0,), (0,), (0,), (20,)])
    assert days_df.agg(percentile_of_days("days", 95)).first()[0] == 17


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    chain = rng.sample(range(150), 150)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(500, leaf) for leaf in range(200, 400)] + [
        (601, 602),
        (602, 603),
        (603, 601),
    ]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)]
    edges += [(999, 999), (602, 601)]
    actual_df = connected_components(make_df(spark, "a int, b int", edges))
    expected = [
        (node, root) for node, root in component_roots(edges).items() if node != root
    ]
    assert rows(actual_df) == sorted(expected)


def test_geometric_medians_minimize_distance_sum_within_tolerance(spark):
    rng = np.random.default_rng(5)
    cluster = rng.normal(0, 0.01, (300, 2))
    groups = [
        [(3, 4)],
        [(0, 0), (1, 1)],
        [(2, 2)] * 5,
        [(0, 0), (1, 0), (5, 0), (100, 0)],
        [(0, 0), (10, 0), (5, 0.01)],
        [(0, 0), (2, 0), (1, 3**-0.5)],
        [(0, 50)] * 1000 + [(50, 0)] * 1001,
        [(0, 1)] * 34 + [(1, 0)] * 33 + [(-1, -1)] * 33,
        [(0, 0)] * 49 + [(40, 41)] * 26 + [(41, 40)] * 25,
        [*cluster + (-23, -46), (23, 46), (-46, -23), (0, 0)],
        [*cluster, *cluster[:299] + (80, -170)],
        cluster * 1e-6 + 90,
        *(rng.standard_cauchy((size, 2)) for size in (3, 4, 5, 8, 30, 3000)),
    ]
    points = [
        (key, float(x), float(y)) for key, group in enumerate(groups) for x, y in group
    ]
    actual = rows(
        geometric_medians(make_df(spark, "key int, x double, y double", points))
    )
    for group, (_, count, *center) in zip(groups, actual, strict=True):
        assert count == len(group)
        assert (
            distance_sum(group, center)
            <= 1.001 * min_distance_sum(group) + 1e-6 * count
        )


def test_target_encoding_is_leave_one_out_and_fits_only_on_training_rows(spark):
    values = [
        (1, "a", True, 4.0),
        (2, "a", True, 2.0),
        (3, "a", False, 99.0),
        (4, "b", False, 9.0),
    ]
    source_df = make_df(
        spark, "id int, level string, is_training boolean, value double", values
    )
    encoded_df = with_target_encoding(
        source_df, "level", F.col("value"), "history", prior_rows=1
    )
    assert rows(encoded_df, "id", "history") == [(1, 1.0), (2, 2.0), (3, 2.0), (4, 0.0)]
