import math
from itertools import product

import numpy as np
import pytest

from orderloom.llm.inputs import read_table
from orderloom.llm.kd_tree import KdTree
from orderloom.llm.neighbours import (
    ProjectionIndex,
    SearchSettings,
    chi_square_quantile,
    nearest_neighbours,
)
from orderloom.llm.queries import embedding_neighbours
from tests.support import assert_same_rows, make_df, rows


def make_vectors_df(spark, records):
    vectors = make_df(spark, "vec_id long, embedding array<double>", records)
    return vectors.selectExpr("*", "0 as shard", "0 as score", "0 as query_id")


@pytest.mark.parametrize(
    ("degrees", "tabulated"), [(1, 3.841), (2, 5.991), (7, 14.067), (16, 26.296)]
)
def test_chi_square_quantiles(degrees, tabulated):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(tabulated, abs=1e-3)


@pytest.mark.parametrize("count", [1, 3, 65, 2000])
def test_kd_tree_yields_each_point_once_in_its_distance_ring(count):
    points = np.random.default_rng(count).normal(size=(count + 1, 4))
    query = points[0]
    points = points[1:]
    radii = [0.3, 1, 4, 1000]
    ring_ids = np.searchsorted(radii, ((points - query) ** 2).sum(axis=1))
    for ring_id, ring in enumerate(
        KdTree(points, leaf_size=8).rings(query, iter(radii))
    ):
        assert sorted(ring) == np.flatnonzero(ring_ids == ring_id).tolist()


def test_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(0)
    points = rng.normal(np.repeat(rng.normal(size=(400, 64)), 20, axis=0), 0.2)
    index = ProjectionIndex(np.arange(8000), points, SearchSettings())
    for query in range(0, 8000, 80):
        assert (index.search(query, points[query], 5)[0] // 20 == query // 20).all()
    assert index.verified < 0.01 * 100 * 8000


def test_recall_and_scores_on_sample_embeddings(spark, data_root):
    vectors = read_table(spark, f"{data_root}/sf0.1", "embeddings")
    ids, points = map(np.array, zip(*rows(vectors, "vec_id", "embedding"), strict=True))
    assert (ids == np.arange(len(ids))).all()
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(ids))
    expected = {
        (query, neighbour)
        for query in ids[::50]
        for neighbour in np.argsort(-cosines[query])[:5]
    }
    tiled_settings = SearchSettings(shard_size=500, block_size=15)
    for result in (
        embedding_neighbours(spark, f"{data_root}/sf0.1"),
        nearest_neighbours(
            vectors, vectors.filter("vec_id % 50 = 0"), 5, tiled_settings
        ),
    ):
        actual = rows(result)
        assert [row[:2] for row in actual] == list(product(ids[::50], range(1, 6)))
        assert all(
            abs(score - cosines[query, neighbour]) < 1e-12
            for query, _, neighbour, score in actual
        )
        assert len(
            expected & {(query, neighbour) for query, _, neighbour, _ in actual}
        ) >= 0.95 * len(expected)


def test_edge_case_vectors_ties_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    vectors = make_vectors_df(
        spark,
        [
            *[(0, [1.0, 0.0])] * 2,
            (3, [1e300, 0.0]),
            (2, [1e-300, 0.0]),
            (4, [-1.0, 0.0]),
            (5, [1.0, 0.0, 0.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    actual = nearest_neighbours(vectors, vectors.filter("vec_id = 0 or vec_id >= 5"), 5)
    assert_same_rows(rows(actual), [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, -1.0)])
    assert nearest_neighbours(vectors.limit(0), vectors, 5).count() == 0
    assert nearest_neighbours(vectors, vectors.limit(0), 5).count() == 0


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = make_vectors_df(
        spark, [(n, [0.3, -0.7, 0.1, 0.9, 0.2]) for n in range(900)]
    )
    actual = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1"), 3, SearchSettings(shard_size=100)
    )
    assert rows(actual, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]
