"""Verify near-duplicate candidates against their full shingle sets, in tiles of bounded size.

A tile is a group of documents compared pairwise by a single task. Instead of every matching pair,
it emits at most one edge per document, to the smallest id in its connected component in that tile.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.arrays import changes, find_equal_runs, lengths_to_run_ids
from orderloom.llm.shingles import ShingleSets
from orderloom.llm.tasks import (
    Batches,
    map_partitions,
    slice_batches,
    repartition_without_coalescing,
    rebatch_by_key,
)

_MAX_MATMUL_CELLS = 1 << 22


def tile_links(
    seats: DataFrame, docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the edges of a spanning forest of each tile's near-duplicate graph.

    `seats` assigns documents to tiles and has the columns `tile` and `doc_id`.
    """

    def verify_candidates(batches: Batches) -> Batches:
        for batch in rebatch_by_key(slice_batches(batches, "text"), "tile"):
            batch = batch.filter(
                changes(batch["tile"].to_numpy(), batch["doc_id"].to_numpy())
            )
            sets = ShingleSets.of(batch["text"], width)
            ids = batch["doc_id"].to_numpy()
            roots = ids.copy()
            for start, count in zip(
                *find_equal_runs(batch["tile"].to_numpy()), strict=True
            ):
                offsets = sets.offsets[start : start + count + 1]
                hashes = sets.hashes[offsets[0] : offsets[-1]]
                sizes = np.diff(offsets)
                roots[start : start + count] = ids[
                    start + _find_component_roots(hashes, sizes, threshold)
                ]
            yield pa.record_batch({"doc_id": ids, "other": roots}).filter(ids != roots)

    tiled_docs = seats.join(docs.select("doc_id", "text"), "doc_id")
    sorted_docs = repartition_without_coalescing(
        tiled_docs, ["tile"]
    ).sortWithinPartitions("tile", "doc_id")
    return map_partitions(sorted_docs, verify_candidates, "doc_id long, other long")


def _find_component_roots(
    hashes: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the smallest index in each set's connected component."""
    intersection = _count_intersections(hashes, sizes)
    union = sizes[:, None] + sizes - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    roots = np.arange(len(sizes), dtype=np.int32)
    while True:
        min_roots = np.where(is_similar, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        np.minimum.at(min_roots, roots, min_roots.copy())
        roots = min_roots[min_roots]


def _count_intersections(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles each pair of sets shares, as the incidence matrix times its transpose."""
    order = np.argsort(hashes)
    _, doc_freqs = find_equal_runs(hashes[order])
    rows = lengths_to_run_ids(sizes)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    columns = lengths_to_run_ids(doc_freqs[doc_freqs > 1])
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    block_size = max(_MAX_MATMUL_CELLS // len(sizes), 1)
    for start, count in zip(*find_equal_runs(columns // block_size), strict=True):
        block_columns = columns[start : start + count] % block_size
        incidence = np.zeros((len(sizes), block_columns[-1] + 1), np.float32)
        incidence[rows[start : start + count], block_columns] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
