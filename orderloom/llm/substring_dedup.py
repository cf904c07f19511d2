"""Exact substring deduplication using suffix arrays.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
A window is a substring of `length` UTF-8 bytes within one document. It is a duplicate if the same
bytes also start earlier: in a document with a smaller id, or at a smaller offset in the same one.

1. Extract candidate spans that may contain duplicates; see `anchors`. There are no false negatives.
2. Partition the candidates into bounded-size shards, co-locating similar ones where possible.
3. Group equal windows in each shard using its suffix array and longest common prefix (LCP) array.
   All but the first occurrence in each group are duplicates.
4. Emit first occurrences that may also appear in another shard as sorted runs. Merge runs across
   shards by binary search, again keeping only the first occurrence of each window.

Hashes are used only to route text. Every removal is based on an exact byte comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.anchors import MIN_WINDOW_LENGTH, find_repeated_anchors
from orderloom.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from orderloom.llm.expressions import let
from orderloom.llm.inputs import deduplicate_documents
from orderloom.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from orderloom.llm.tasks import (
    Batches,
    to_list_array,
    map_partitions,
    map_slices,
    materialized,
    slice_batches,
)
from orderloom.llm.texts import Texts
from orderloom.operators.joins import lookup

SHARD_BYTES = 1 << 18
# To avoid skew, anchors with more pieces than this have each window partitioned by its own hash.
HOT_ANCHOR_THRESHOLD = 1024

_PIECES_SCHEMA = (
    "doc_id long, start long, windows long, is_repeat boolean, anchor long, shard long, "
    "bytes binary, ranks array<int>"
)
_REPEATS_SCHEMA = "doc_id long, start long, windows long"
_MERGE_BYTES = 1 << 19


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = SHARD_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove duplicate substrings, returning `doc_id`, `n_bytes`, `spans` and `kept` per document.

    `spans` lists the maximal removed byte ranges as ascending `start` and `end` offsets. Duplicates
    may overlap their earlier occurrence and are detected in the original input, not the remaining
    text. `kept` holds the remaining bytes and is binary because a span may end inside a character.

    Null text is treated as empty, and text shorter than `length` is unchanged. Rows with a null id
    are dropped; for duplicate ids, the smallest text is used. `shard_bytes` and `crowd` (the hot
    anchor threshold) do not affect the result.
    """
    if length < MIN_WINDOW_LENGTH:
        raise ValueError(f"repeats must be at least {MIN_WINDOW_LENGTH} bytes long")
    docs = deduplicate_documents(docs)
    pieces = materialized(
        _sort_shards(
            _find_candidate_spans(docs, length, shard_bytes), length, shard_bytes
        )
    )
    within_shards = pieces.filter("is_repeat").select("doc_id", "start", "windows")
    across_shards = _merge_shards(pieces.filter("not is_repeat"), length, crowd)
    return _remove_spans(
        docs, materialized(_spans(within_shards.union(across_shards), length))
    )


def _find_candidate_spans(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    runs = F.sort_array(
        F.collect_list(F.struct("start", "windows", "anchor", "occurrences"))
    )
    candidates = (
        find_repeated_anchors(docs, length).groupBy("doc_id").agg(runs.alias("runs"))
    )
    schema = (
        "route long, doc_id long, start long, bytes binary, "
        "runs array<struct<start: long, windows: long, anchor: long, occurrences: long>>"
    )
    extract = partial(_extract_spans, length=length, longest=max(shard_bytes // 16, 1))
    return map_slices(
        docs.join(candidates.hint("shuffle_hash"), "doc_id"), extract, schema
    )


def _extract_spans(batch: pa.RecordBatch, length: int, longest: int) -> pa.RecordBatch:
    """Merge adjacent runs of windows into candidate spans.

    The partition key, `route`, is the span's smallest anchor, so copies of a span share a key.
    """
    texts = Texts.of(batch["text"])
    runs = batch["runs"].flatten()
    starts, windows, anchors, _ = (field.to_numpy() for field in runs.flatten())
    doc_index = lengths_to_run_ids(batch["runs"].value_lengths().to_numpy())
    skipped = starts - lengths_to_offsets(windows)[:-1]
    first, count = find_equal_runs(doc_index, skipped, starts // longest)
    byte_offsets = texts.offsets[doc_index[first]] + starts[first]
    return pa.record_batch(
        {
            "route": np.minimum.reduceat(anchors, first),
            "doc_id": batch["doc_id"].take(doc_index[first]),
            "start": starts[first],
            "bytes": texts.take(
                byte_offsets, np.add.reduceat(windows, first) + length - 1
            ),
            "runs": to_list_array(count, runs),
        }
    )


def _sort_shards(candidates: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Split candidate spans into shards and find the duplicate windows within each.

    The final result is independent of shard boundaries, so Spark may split a skewed `route` key.
    """

    def process_partition(batches: Batches) -> Batches:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard in enumerate(
            slice_batches(batches, "bytes", shard_bytes), first_shard_id
        ):
            yield _build_shard_pieces(shard, shard_id, length)

    clustered = candidates.hint("rebalance", "route").sortWithinPartitions("route")
    return map_partitions(clustered, process_partition, _PIECES_SCHEMA)


def _build_shard_pieces(
    shard: pa.RecordBatch, shard_id: int, length: int
) -> pa.RecordBatch:
    """Return runs of duplicate windows and runs of first occurrences that may be in other shards."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = Texts.of(shard["bytes"])
    runs = shard["runs"].flatten()
    starts, windows, anchors, occurrences = (
        field.to_numpy() for field in runs.flatten()
    )
    span_ids = lengths_to_run_ids(shard["runs"].value_lengths().to_numpy())
    doc_to_shard_offset = (texts.offsets[:-1] - shard["start"].to_numpy())[span_ids]
    positions = concat_ranges(starts + doc_to_shard_offset, windows)
    run_ids = lengths_to_run_ids(windows)
    is_duplicate, ranks = _flag_duplicate_windows(texts.data, positions, length)

    _, anchor_index, local_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    in_other_shards = local_counts[anchor_index] != occurrences
    needs_merge = ~is_duplicate & in_other_shards[run_ids]
    first, count = find_equal_runs(
        span_ids[run_ids], is_duplicate, np.where(needs_merge, run_ids, -1)
    )
    should_emit = is_duplicate[first] | needs_merge[first]
    first = first[should_emit]
    count = count[should_emit]
    merge_counts = count * needs_merge[first]
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(span_ids[run_ids[first]]),
            "start": positions[first] - doc_to_shard_offset[run_ids[first]],
            "windows": count,
            "is_repeat": is_duplicate[first],
            "anchor": anchors[run_ids[first]],
            "shard": np.full(len(first), shard_id),
            "bytes": texts.take(
                positions[first], np.where(merge_counts, merge_counts + length - 1, 0)
            ),
            "ranks": to_list_array(
                merge_counts, ranks[concat_ranges(first, merge_counts)]
            ),
        }
    )


def _flag_duplicate_windows(
    text: bytes, positions: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return whether the window at each position duplicates an earlier one, and its suffix rank."""
    order, group_ids = build_suffix_array(text, length)
    group_starts = np.flatnonzero(
        build_lcp_array(text, order, group_ids, length) < length
    )
    ranks = np.empty(len(text), np.int32)
    ranks[order] = np.arange(len(text))
    window_at_rank = np.full(len(text), len(text))
    window_at_rank[ranks[positions]] = positions
    is_duplicate = np.ones(len(text) + 1, bool)
    is_duplicate[np.minimum.reduceat(window_at_rank, group_starts)] = False
    return is_duplicate[positions], ranks[positions]


def _merge_shards(pieces: DataFrame, length: int, crowd: int) -> DataFrame:
    """Find windows that are the first occurrence in their shard but not in the corpus."""
    shared_anchors = (
        pieces.groupBy("anchor")
        .agg(
            F.count("*").alias("pieces"),
            (F.min("shard") < F.max("shard")).alias("is_shared"),
        )
        .filter("is_shared")
    )

    def build_piece(
        route: Column, start: Column, content: Column, ranks: Column
    ) -> Column:
        return F.struct(
            route.alias("route"),
            start.alias("start"),
            content.alias("bytes"),
            ranks.alias("ranks"),
        )

    def build_window_piece(rank: Column, index: Column) -> Column:
        content = F.substring("bytes", index + 1, length)
        return build_piece(
            F.xxhash64(content), F.col("start") + index, content, F.array(rank)
        )

    unsplit = F.array(build_piece(*map(F.col, ("anchor", "start", "bytes", "ranks"))))
    parts = F.when(
        F.col("pieces") > crowd, F.transform("ranks", build_window_piece)
    ).otherwise(unsplit)
    routed = lookup(pieces, shared_anchors, ["anchor"], "inner").select(
        "doc_id", "shard", F.inline(parts)
    )
    sorted_pieces = routed.repartition("route").sortWithinPartitions(
        "route", "doc_id", "start"
    )
    return map_partitions(
        sorted_pieces, partial(merged_repeats, length=length), _REPEATS_SCHEMA
    )


def merged_repeats(pieces: Batches, length: int) -> Batches:
    """Yield duplicate windows from pieces sorted by `route`, processing bounded-size batches."""
    carryover = []
    for batch in slice_batches(pieces, "bytes", _MERGE_BYTES):
        duplicates, last_route_pieces = _merge_step(
            pa.concat_batches([*carryover, batch]), length
        )
        carryover = [last_route_pieces]
        yield duplicates


def _merge_step(
    pieces: pa.RecordBatch, length: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return this batch's duplicates and the last route's pieces that later batches may duplicate.

    Equal windows share a route, and each route's pieces arrive in corpus order, so the first
    occurrence of a window has the smallest index.
    """
    texts = Texts.of(pieces["bytes"])
    windows = pieces["ranks"].value_lengths().to_numpy()
    piece_ids = lengths_to_run_ids(windows)
    offset = concat_ranges(0, windows)
    strings = np.ndarray(
        len(texts.data) - length + 1, f"S{length}", texts.data, strides=(1,)
    )
    shard_ids = pieces["shard"].to_numpy()[piece_ids]
    by_rank = np.lexsort((pieces["ranks"].flatten().to_numpy(), shard_ids))
    per_shard = np.split(by_rank, find_equal_runs(shard_ids[by_rank])[0][1:])
    positions = texts.offsets[piece_ids] + offset
    _, first_occurrences = merge_runs(
        [(strings[positions[indices]], indices) for indices in per_shard]
    )

    is_duplicate = np.ones(len(piece_ids), bool)
    is_duplicate[first_occurrences] = False
    first, count = find_equal_runs(piece_ids, is_duplicate)
    first, count = first[is_duplicate[first]], count[is_duplicate[first]]
    duplicates = {
        "doc_id": pieces["doc_id"].take(piece_ids[first]),
        "start": pieces["start"].to_numpy()[piece_ids[first]] + offset[first],
        "windows": count,
    }
    routes = pieces["route"].to_numpy()
    retained = np.unique(piece_ids[first_occurrences])
    return pa.record_batch(duplicates), pieces.take(
        retained[routes[retained] == routes[-1]]
    )


def _spans(duplicates: DataFrame, length: int) -> DataFrame:
    """Merge adjacent or overlapping duplicate byte ranges into spans for each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    end = F.col("start") + F.col("windows") + length - 1
    is_span_start = F.coalesce(
        F.col("start") > F.lag(end).over(doc_window), F.lit(True)
    )
    return (
        duplicates.select(
            "doc_id", "start", end.alias("end"), is_span_start.alias("opens_span")
        )
        .withColumn("span", F.count_if("opens_span").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    docs_with_spans = docs.join(spans.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    n_bytes = F.length("bytes").cast("long")

    def concat_retained_bytes(content: Column) -> Column:
        parts = F.zip_with(
            F.array_prepend("spans.end", F.lit(0).cast("long")),
            F.array_append("spans.start", n_bytes),
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "").cast("binary")

    retained = let(F.col("bytes"), concat_retained_bytes)
    return docs_with_spans.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", retained.alias("kept")
    )
