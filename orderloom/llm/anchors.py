"""Prefilter that discards text that cannot be part of a duplicate substring before suffix sorting.

A window is a substring of the target length. Its anchor is the minimum-hash substring of about a
third of that length, as in Schleimer et al., "Winnowing" (2003). Identical windows have identical
anchors, and adjacent windows usually share one. A window whose anchor is selected only once in the
corpus is therefore unique, and detecting this takes one small record per few dozen bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.arrays import (
    combine_hashes,
    find_equal_runs,
    argsort_hashes,
    mix_hashes,
    lengths_to_run_ids,
    concat_ranges,
)
from orderloom.llm.inputs import count_text_bytes
from orderloom.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    hash_to_bucket,
    unpack_payloads,
)
from orderloom.llm.tasks import (
    Batches,
    coalesce_arrays,
    map_groups,
    map_partitions,
    slice_batches,
)
from orderloom.llm.texts import Texts, sliding_uint64

MIN_WINDOW_LENGTH = 8
UNCOUNTED = 0

_RECORDS_PER_STEP = 1 << 19
_TEXT_BYTES_PER_BUCKET = 16 << 20
_BYTES_PER_SCAN = 1 << 15
# An anchor that exceeds this count in one step is a hot key. It is already known to repeat, so its
# records are not shuffled to a single bucket.
_MAX_COUNTED_OCCURRENCES = 16

_REPEATED_ANCHORS_SCHEMA = (
    "doc_id long, start long, windows long, anchor long, occurrences long"
)


def find_repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Find runs of consecutive windows whose `anchor` occurs more than once.

    Each row is a run of `windows` windows beginning at `start`. `occurrences` is the number of runs
    with that anchor in the corpus, or `UNCOUNTED` for a hot key.
    """
    router = ShuffleRouter(count_text_bytes(docs) // _TEXT_BYTES_PER_BUCKET + 1)

    def partition_anchors(batches: Batches) -> Batches:
        anchor_arrays = map(
            partial(_compute_anchors, length=length), slice_batches(batches, "text")
        )
        return (
            _partition_by_anchor(records, router)
            for records in coalesce_arrays(anchor_arrays, _RECORDS_PER_STEP)
        )

    payloads_df = router.delivered(
        map_partitions(docs, partition_anchors, PAYLOAD_SCHEMA)
    )
    return map_groups(
        payloads_df, ["bucket"], _filter_repeated_anchors, _REPEATED_ANCHORS_SCHEMA
    )


def _compute_anchors(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """Return one array column per run: `doc_id`, start offset, window count and anchor hash."""
    texts = Texts.of(batch["text"])
    words = sliding_uint64(texts.data)
    shifts = range(0, max(length // 3 - 7, 1), 8)
    num_candidates = length - 8 * len(shifts) + 1
    window_counts = np.maximum(np.diff(texts.offsets) - length + 1, 0)
    anchor_offsets = np.full(len(texts.data), -1, np.int32)
    for scan_start in range(0, len(texts.data) - length + 1, _BYTES_PER_SCAN):
        count = min(_BYTES_PER_SCAN, len(texts.data) - length + 1 - scan_start)
        word_hashes = mix_hashes(words[scan_start : scan_start + count + length - 8])
        hashes = combine_hashes(
            [
                word_hashes[shift : shift + count + num_candidates - 1]
                for shift in shifts
            ]
        )
        anchor_offsets[scan_start : scan_start + count] = scan_start + _sliding_argmin(
            hashes, num_candidates
        )
    anchor_offsets[
        concat_ranges(
            texts.offsets[:-1] + window_counts, np.diff(texts.offsets) - window_counts
        )
    ] = -1
    starts, counts = find_equal_runs(anchor_offsets)
    starts, counts = (
        starts[anchor_offsets[starts] >= 0],
        counts[anchor_offsets[starts] >= 0],
    )
    doc_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    # Minimum hashes skew toward small values. Rehash them to distribute evenly across buckets.
    anchors = mix_hashes(
        combine_hashes(
            [mix_hashes(words[anchor_offsets[starts] + shift]) for shift in shifts]
        )
    )
    doc_ids = batch["doc_id"].to_numpy()[doc_indices]
    return np.stack(
        [doc_ids, starts - texts.offsets[doc_indices], counts, anchors.view(np.int64)]
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, by upper 32 bits."""
    minima = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.int32)


def _partition_by_anchor(records: np.ndarray, post: ShuffleRouter) -> pa.RecordBatch:
    """Hash-partition records by anchor, salting hot keys to avoid skew.

    One record per hot key stays unsalted to flag the anchor as repeated in its original bucket.
    """
    anchors = records[3].view(np.uint64)
    order = argsort_hashes(anchors)
    starts, counts = find_equal_runs(anchors[order])
    is_hot_key, is_salted = np.zeros((2, len(order)), bool)
    is_hot_key[order] = is_salted[order] = np.repeat(
        counts > _MAX_COUNTED_OCCURRENCES, counts
    )
    is_salted[order[starts]] = False
    bucket_ids = hash_to_bucket(
        np.where(is_salted, mix_hashes(records[0] + records[1]), anchors), post.buckets
    )
    bucket_order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(post.buckets)), kind="stable"
    )
    return post.packed(
        np.vstack([records, is_hot_key]).take(bucket_order, axis=1),
        bucket_ids[bucket_order],
    )


def _filter_repeated_anchors(parcels: pa.Table) -> pa.Table:
    records = unpack_payloads(parcels)
    order = argsort_hashes(records[3].view(np.uint64))
    starts, counts = find_equal_runs(records[3][order])
    is_hot_key = np.maximum.reduceat(records[4][order], starts)
    occurrences = np.where(is_hot_key, UNCOUNTED, counts)[lengths_to_run_ids(counts)]
    is_repeated = occurrences != 1
    column_names = ["doc_id", "start", "windows", "anchor", "occurrences"]
    return pa.table(
        [*records[:4].take(order[is_repeated], axis=1), occurrences[is_repeated]],
        column_names,
    )
