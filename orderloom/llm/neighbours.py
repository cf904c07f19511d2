"""Approximate nearest neighbours by cosine similarity, using low-dimensional stable projections.

The method follows Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High
Dimensional Euclidean Space with a Tiny Index" (2014). Unit vectors are projected onto m Gaussian
directions. A pair at distance d then has a squared projected distance of d^2 times a chi-square
variable with m degrees of freedom. A kd-tree yields candidates by increasing projected distance,
and each is verified on the full vectors. The search stops once a vector as close as the k-th best
would, with the configured confidence, already have been returned. Each true neighbour is therefore
found with at least that probability, regardless of the data distribution.

Every vector is indexed. Vectors are hash-partitioned by id into shards of bounded size, so even a
large group of duplicates causes no skew. Each shard is searched by blocks of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.inputs import deduplicate_by_id
from orderloom.llm.kd_tree import KdTree
from orderloom.llm.tasks import map_groups

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Upper bound on float32 rounding error in a cosine or squared distance of unit vectors.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. More `projections` mean fewer vectors to verify but less tree pruning."""

    projections: int = 16
    confidence: float = 0.97
    shard_size: int = 1 << 15
    block_size: int = 1 << 13
    seed: int = 0


DEFAULT_SETTINGS = SearchSettings()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each query's `k` nearest vectors: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding`. `score` is the double-precision cosine similarity,
    with ties broken by the smaller id. A query is compared with all vectors of the same dimension
    except the one with its own id, and all are returned if there are fewer than `k`. Rows are
    ignored if the id or vector is null, or the vector is empty, zero, or has a null or non-finite
    component. For duplicate ids, the smallest vector is used.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(vectors.count() // settings.shard_size + 1, parallelism)
    num_blocks = queries.count() // settings.block_size + 1

    def assign_tiles(df: DataFrame, num_buckets: int, num_replicas: int) -> DataFrame:
        return df.select(
            "*",
            F.size("embedding").alias("dimensions"),
            F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int").alias("own"),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias("other"),
        )

    vector_tiles = assign_tiles(vectors, num_shards, num_blocks).withColumnsRenamed(
        {"own": "shard", "other": "block"}
    )
    query_tiles = assign_tiles(queries, num_blocks, num_shards).withColumnsRenamed(
        {"own": "block", "other": "shard"}
    )
    tiles = vector_tiles.withColumn("is_query", F.lit(False)).unionByName(
        query_tiles.withColumn("is_query", F.lit(True))
    )
    candidates = map_groups(
        tiles,
        ["shard", "block", "dimensions"],
        lambda tile: _search_tile(tile, k, settings),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the CDF by the incomplete gamma recurrence, starting at 1 or 2 degrees of freedom."""
    if value <= 0:
        return 0.0
    half = value / 2
    probability = math.erf(math.sqrt(half)) if dof % 2 else 1 - math.exp(-half)
    for k in range(2 - dof % 2, dof, 2):
        probability -= math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1))
    return probability


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        if chi_square_cdf(middle, dof) < probability:
            low = middle
        else:
            high = middle
    return high


class ProjectionIndex:
    """A random projection index over one shard's vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings
    ) -> None:
        shape = vectors.shape[1], settings.projections
        self._directions = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        self._critical_value = chi_square_quantile(
            settings.confidence, settings.projections
        )
        self._ids = ids
        self._exact = _rescale_vectors(vectors)
        self._norms = _norms(self._exact)
        self._units = (self._exact / self._norms[:, None]).astype(np.float32)
        self._tree = KdTree(self._units @ self._directions)
        self.verified = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top `k` neighbours found, nearest first."""
        scaled_query = _rescale_vectors(query[None])
        unit_query = (scaled_query[0] / _norms(scaled_query)).astype(np.float32)
        candidates = np.zeros(0, np.int64)
        cosines = np.zeros(0, np.float32)
        kth_cosine = -1.0

        def iter_squared_radii() -> Iterator[float]:
            """Grow the radius until its ratio to the k-th distance passes the chi-square test."""
            squared_radius = 0.0
            while squared_radius < (
                limit := self._critical_value
                * (2 - 2 * kth_cosine + _ROUNDING_TOLERANCE)
            ):
                squared_radius = min(
                    max(2 * squared_radius, self._critical_value / 8), limit
                )
                yield squared_radius

        for ring in self._tree.rings(
            unit_query @ self._directions, iter_squared_radii()
        ):
            ring = ring[self._ids[ring] != query_id]
            self.verified += len(ring)
            candidates = np.append(candidates, ring)
            cosines = np.append(cosines, self._units.take(ring, axis=0) @ unit_query)
            if len(candidates) >= k:
                kth_cosine = float(np.partition(cosines, -k)[-k])
                is_close = cosines >= kth_cosine - _ROUNDING_TOLERANCE
                candidates = candidates[is_close]
                cosines = cosines[is_close]
        scores = (self._exact[candidates] * scaled_query).sum(axis=1) / (
            self._norms[candidates] * _norms(scaled_query)
        )
        top_k = np.lexsort((self._ids[candidates], -scores))[:k]
        return self._ids[candidates[top_k]], scores[top_k]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two so that squares cannot overflow. Cosine similarity is unaffected."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    # Spark orders NaN above infinity, so the upper bound also filters out NaN.
    return deduplicate_by_id(
        df.filter((max_abs > 0) & (max_abs < math.inf) & has_no_nulls)
    )


def _search_tile(tile: pa.Table, k: int, settings: SearchSettings) -> pa.Table:
    is_query = tile["is_query"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    if is_query.all() or not is_query.any():
        return _NEIGHBOURS_SCHEMA.empty_table()
    vectors = (
        tile["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    index = ProjectionIndex(ids[~is_query], vectors[~is_query], settings)
    results = [
        index.search(ids[row], vectors[row], k) for row in np.flatnonzero(is_query)
    ]
    query_ids = np.repeat(
        ids[is_query], [len(neighbour_ids) for neighbour_ids, _ in results]
    )
    return pa.table(
        [query_ids, *map(np.concatenate, zip(*results, strict=True))],
        schema=_NEIGHBOURS_SCHEMA,
    )
