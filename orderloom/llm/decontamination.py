"""Detect benchmark contamination in a corpus, including variants with other numbers, names or units.

Questions and documents are normalized to templates and joined on the hashes of their sliding word
windows. The windows shared by a document and a question are aligned into passages. A passage is a
leak if it is long enough and its slots are consistent: a value repeated in the question maps to a
repeated value in the document, and distinct names stay distinct. For example, "Tom has 5 apples and
gives Ann 2; how many has Tom left?" matches with Lea, Omar, 9 and 4, but not with a third name at
the end, which would be a different question. Case and punctuation are ignored.

Documents are not shuffled. A fixed-size Bloom filter selects the few candidate windows. A common
phrase can occur in many questions and in a large share of all documents, so `find_leaks` first
prunes the text spans that match too few words to be a leak of any question.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import concat_ranges
from orderloom.llm.inputs import select_id_and_text
from orderloom.llm.tasks import (
    Batches,
    to_list_array,
    map_partitions,
    map_slices,
    materialized,
)
from orderloom.llm.templates import Slot, Templates
from orderloom.operators.joins import lookup

# Bloom filter size in 64-bit words (8 MB). Each window sets two bits in a single word.
_FILTER_WORDS = 1 << 20
_FILTER_SHIFTS = (20, 26)

_WINDOWS = "window long, position long, text_words long, values array<long>, slots array<tinyint>"
_PASSAGES = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "is_leak": pa.bool_(),
        "matched_words": pa.int64(),
        "consistency": pa.float64(),
        "changed_slots": pa.int64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds. A leak must match `least_words` words, or all of a shorter question.

    Questions with fewer than `shortest_question` words are skipped as too generic.
    """

    window: int = 8
    least_words: int = 13
    shortest_question: int = 5
    least_consistency: float = 0.6


DEFAULT_MATCHING = MatchConfig()


class _Passage(NamedTuple):
    is_leak: bool
    matched_words: int
    consistency: float
    changed_slots: int


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCHING
) -> DataFrame:
    """Return the best passage per document and question (`item_id`, `text`) that share a window.

    Columns: `doc_id`, `item_id`, `is_leak`, `matched_words`, `consistency` (0 to 1) and
    `changed_slots` (0 for a verbatim copy). Null and empty texts match nothing, and long texts are
    not truncated. Documents with a null id are dropped, while questions with a null id are kept.
    Duplicate rows count once, and different texts with the same id are scored separately.
    """
    return _judged(*_candidate_windows(docs, benchmark, matching), matching)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCHING
) -> DataFrame:
    """Return the `find_overlaps` rows that are leaks, pruning short matches before the join."""
    found, wanted = _candidate_windows(docs, benchmark, matching)
    return _judged(
        _filter_long_spans(found, wanted, matching), wanted, matching
    ).filter("is_leak")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCHING
) -> DataFrame:
    """Drop rows whose text contains a leak, keeping all columns. Document ids are ignored."""
    hashed_docs = docs.select(
        F.xxhash64(F.col("text").cast("string")).alias("doc_id"), "text"
    )
    leaks = materialized(
        find_leaks(hashed_docs, benchmark, matching).select("doc_id").distinct()
    )
    return docs.join(
        leaks, F.xxhash64(docs["text"].cast("string")) == leaks["doc_id"], "left_anti"
    )


def _candidate_windows(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document windows that pass the Bloom filter, and all question windows."""
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    items = items.select("item_id", F.xxhash64("text").alias("item_text"), "text")
    item_widths = range(
        min(matching.shortest_question, matching.window), matching.window + 1
    )

    def extract_item_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows = _extract_windows(batch, item_widths, None)
        width = np.minimum(windows["text_words"].to_numpy(), matching.window)
        return windows.filter(windows["values"].value_lengths().to_numpy() == width)

    wanted = materialized(
        map_slices(
            items, extract_item_windows, f"item_id long, item_text long, {_WINDOWS}"
        )
    )
    widths = wanted.agg(F.collect_set(F.size("values"))).first()[0] or [matching.window]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bit_filter(wanted))

    def extract_doc_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _extract_windows(batch, widths, bloom_filter.value)

    docs = select_id_and_text(docs).filter("doc_id is not null")
    docs = docs.select("doc_id", F.xxhash64("text").alias("doc_text"), "text")
    found = map_slices(
        docs, extract_doc_windows, f"doc_id long, doc_text long, {_WINDOWS}"
    ).selectExpr(
        "doc_id", "doc_text", "window", "position as found_at", "values as found"
    )
    return found, wanted


def _filter_long_spans(
    found: DataFrame, wanted: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Keep the document windows in spans that match enough words, counted across all questions.

    A span ends at a gap too wide for any passage to cross. Each window joins to one aggregated row,
    however many questions contain it, and duplicates are reduced map-side before the shuffle.
    """
    lengths = wanted.groupBy("window").agg(
        F.least(F.min("text_words"), F.lit(matching.least_words)).alias("needed"),
        F.max("text_words").alias("longest"),
    )
    by_doc = Window.partitionBy("doc_id", "doc_text")
    ordered = by_doc.orderBy("found_at")
    by_span = Window.partitionBy("doc_id", "doc_text", "stretch")
    start = F.col("found_at")
    end = F.col("found_at") + F.size("found")
    is_span_start = (
        start - F.col("reached") > F.max("longest").over(by_doc) + matching.window
    )
    new_words = F.greatest(end - F.greatest("reached", start), F.lit(0))
    return (
        lookup(found, lengths, ["window"], "inner")
        .distinct()
        .withColumn(
            "reached",
            F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("is_first", is_span_start)
        .withColumn("stretch", F.count_if("is_first").over(ordered))
        .withColumn(
            "is_long", F.sum(new_words).over(by_span) >= F.min("needed").over(by_span)
        )
        .filter("is_long")
        .select(found.columns)
    )


def _judged(found: DataFrame, wanted: DataFrame, matching: MatchConfig) -> DataFrame:
    match = F.struct(
        F.expr("found_at - position as shift"), "position", "slots", "values", "found"
    )
    candidate_pairs = (
        found.join(wanted, "window")
        .groupBy("doc_id", "doc_text", "item_id", "item_text", "text_words")
        .agg(F.collect_set(match).alias("windows"))
    )

    def score_pairs(batches: Batches) -> Batches:
        for batch in batches:
            passages = [
                _find_best_passage(windows.as_py(), word_count.as_py(), matching)
                for windows, word_count in zip(
                    batch["windows"], batch["text_words"], strict=True
                )
            ]
            columns = [batch["doc_id"], batch["item_id"], *zip(*passages, strict=True)]
            yield pa.record_batch(columns, schema=_PASSAGES)

    schema = (
        "doc_id long, item_id long, is_leak boolean, matched_words long, consistency double, "
        "changed_slots long"
    )
    return map_partitions(candidate_pairs, score_pairs, schema)


def _build_bit_filter(windows: DataFrame) -> np.ndarray:
    mask_sql = " | ".join(
        f"shiftleft(1L, int(window >> {shift} & 63))" for shift in _FILTER_SHIFTS
    )
    words = (
        windows.groupBy(F.col("window").bitwiseAND(_FILTER_WORDS - 1).alias("word"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(_FILTER_WORDS, np.int64)
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom_filter


def _may_match(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    words = bloom_filter[hashes & (_FILTER_WORDS - 1)]
    hits = np.flatnonzero(words)
    for shift in _FILTER_SHIFTS:
        hits = hits[words[hits] >> (hashes[hits] >> shift & 63) & 1 == 1]
    return hits


def _extract_windows(
    batch: pa.RecordBatch, widths: Iterable[int], bloom_filter: np.ndarray | None
) -> pa.RecordBatch:
    """Explode `text` into one row per window, keeping the batch's other columns."""
    templates, parts = Templates.of(batch["text"]), []
    for width in widths:
        hashes, starts = templates.windows(width)
        hashes = hashes.view(np.int64)
        if bloom_filter is not None:
            hits = _may_match(hashes, bloom_filter)
            hashes, starts = hashes[hits], starts[hits]
        row_indices = np.searchsorted(templates.offsets, starts, side="right") - 1
        lengths = np.full(len(starts), width)
        word_indices = concat_ranges(starts, lengths)
        keys = batch.drop_columns("text").take(row_indices)
        columns = {
            "window": hashes,
            "position": starts - templates.offsets[row_indices],
            "text_words": np.diff(templates.offsets)[row_indices],
            "values": to_list_array(
                lengths, templates.values[word_indices].view(np.int64)
            ),
            "slots": to_list_array(lengths, templates.slots[word_indices]),
        }
        parts.append(
            pa.record_batch(dict(zip(keys.column_names, keys, strict=True)) | columns)
        )
    return pa.concat_batches(parts)


def _find_best_passage(
    windows: list[dict], item_words: int, matching: MatchConfig
) -> _Passage:
    passages = []
    for aligned, matched in _align_passages(
        windows, drift=min(matching.window, item_words // 2)
    ):
        slots = [
            (slot, value, found) for slot, value, found in aligned if slot != Slot.NONE
        ]
        consistency = _slot_consistency(slots)
        is_long_enough = matched >= min(matching.least_words, item_words)
        is_leak = is_long_enough and consistency >= matching.least_consistency
        changed_slots = sum(value != found for _, value, found in slots)
        passages.append(_Passage(is_leak, matched, consistency, changed_slots))
    return max(passages, key=lambda passage: (*passage[:3], -passage.changed_slots))


def _align_passages(
    windows: list[dict], drift: int
) -> Iterator[tuple[list[tuple[int, ...]], int]]:
    """Yield each passage's (slot, question value, document value) tuples and matched word count.

    Windows belong to the same passage if their shifts differ by a few inserted or deleted words.
    Conflicts over a word are resolved in favour of the shift with the most windows. Each document
    word counts once, even if it matches several positions in a repetitive question.
    """
    by_shift = defaultdict(list)
    for window in windows:
        by_shift[window["shift"]].append(window)
    shifts = np.array(sorted(by_shift))
    for passage_shifts in np.split(shifts, np.flatnonzero(np.diff(shifts) > drift) + 1):
        aligned, doc_positions = {}, set()
        for shift in sorted(
            passage_shifts.tolist(), key=lambda shift: len(by_shift[shift])
        ):
            for window in by_shift[shift]:
                matches = zip(
                    window["slots"], window["values"], window["found"], strict=True
                )
                aligned.update(enumerate(matches, window["position"]))
                start = window["position"] + shift
                doc_positions.update(range(start, start + len(window["found"])))
        yield list(aligned.values()), min(len(aligned), len(doc_positions))


def _slot_consistency(slots: list[tuple[int, int, int]]) -> float:
    """Return the fraction of repeated slot values that map consistently, or 1 if none repeat."""
    mapping_counts: dict[tuple, Counter] = defaultdict(Counter)
    for slot, value, found in slots:
        mapping_counts["asked", slot, value][found] += 1
        if slot == Slot.NAME:
            mapping_counts["found", slot, found][value] += 1
    repeats = sum(counts.total() - 1 for counts in mapping_counts.values())
    consistent_repeats = sum(
        max(counts.values()) - 1 for counts in mapping_counts.values()
    )
    return consistent_repeats / repeats if repeats else 1.0
