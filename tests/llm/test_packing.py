from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.bin_search import (
    assign_bins,
    best_fit_decreasing,
    improve_packing,
    lower_bound,
)
from orderloom.llm.inputs import tokenizer_file
from orderloom.llm.packing import split_into_pieces, pack, build_sequences
from orderloom.llm.queries import packed_pieces
from tests.llm.corpus import (
    deduplicate_by_id,
    documents,
    edge_case_rows,
    generate_prose,
)


def min_bin_count(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    options = [
        (*loads[:n], load + sizes[0], *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    ]
    return min(
        min_bin_count(sizes[1:], capacity, option)
        for option in options
        if max(option) <= capacity
    )


def validate_and_group_by_sequence(pieces, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    grouped = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in grouped[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        grouped[piece.sequence_id].append(piece)
    return grouped


@given(st.integers(1, 21), st.lists(st.integers(0, 20), max_size=8))
def test_bins_are_valid_and_count_is_between_optimum_and_best_fit(capacity, numbers):
    sizes = np.array(numbers, np.int64) % capacity + 1
    loads = np.bincount(assign_bins(sizes, capacity), sizes)
    assert ((loads > 0) & (loads <= capacity)).all()
    optimum = min_bin_count(sizes.tolist(), capacity)
    assert (
        lower_bound(sizes, capacity)
        <= optimum
        <= len(loads)
        <= len(best_fit_decreasing(sizes, capacity))
    )


def test_improve_packing_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing(np.array([4, 4, 3, 3, 3, 3]), 10)
    assert len(initial_bins) == 3
    assert [sorted(items) for items in improve_packing(initial_bins, 10)] == [
        [3, 3, 4]
    ] * 2


def test_search_reduces_gap_to_lower_bound_for_items_near_one_third_capacity():
    sizes = np.random.default_rng(0).integers(250, 480, 1500)
    best_fit_count = len(best_fit_decreasing(sizes, 1024))
    min_bins = lower_bound(sizes, 1024)
    assert assign_bins(sizes, 1024).max() + 1 - min_bins < 0.7 * (
        best_fit_count - min_bins
    )


@pytest.mark.parametrize("group_size", [None, 25])
def test_packing_preserves_all_document_tokens(spark, group_size):
    path = tokenizer_file("byte_bpe_50k.json")
    at_capacity = (500, " a" * 63)
    over_capacity = (501, " a" * 64)
    records = (
        [(n, generate_prose(n, n % 40)) for n in range(300)]
        + [at_capacity, over_capacity]
        + edge_case_rows()
    )
    packed_df = pack(
        split_into_pieces(documents(spark, records), path, 2, 64), 64, group_size
    )
    pieces = sorted(packed_df.collect())
    ids_by_doc = defaultdict(bytes)
    for piece in pieces:
        assert (4 * piece.start, 4 * piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(piece.ids),
        )
        assert piece.piece == -(-piece.start // 64) and (
            piece.length == 64 or piece.piece == 0
        )
        ids_by_doc[piece.doc_id] += piece.ids
    encode = Tokenizer.from_file(path).encode
    assert ids_by_doc == {
        doc_id: np.array(
            [*encode(text, add_special_tokens=False).ids, 2], "<u4"
        ).tobytes()
        for doc_id, text in deduplicate_by_id(records).items()
    }
    expected = {
        n: b"".join(p.ids for p in group)
        for n, group in validate_and_group_by_sequence(pieces, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    } == expected


def test_handles_empty_input(spark):
    pieces_df = split_into_pieces(
        documents(spark, []), tokenizer_file("byte_bpe_50k.json"), 2, 64
    )
    assert pack(pieces_df, 64).count() == 0


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).collect()
    min_bins = lower_bound(np.array([piece.length for piece in pieces]), 1024)
    # The lower bound is not tight: it assumes small pieces can be split across nearly full bins.
    assert len(validate_and_group_by_sequence(pieces, 1024)) <= min_bins + 2
