import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.substring_dedup import merged_repeats, remove_repeats
from orderloom.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.corpus import (
    deduplicate_by_id,
    documents,
    edge_case_rows,
    generate_prose,
)

PARTS = [b"a", b"ab", b"\0", b"\xff", b"abracadabra" * 3]
REPETITIVE_BYTES = st.lists(st.sampled_from(PARTS)).map(b"".join)


def brute_force_substring_dedup(records, length):
    seen, results = set(), {}
    for doc_id, text in deduplicate_by_id(records).items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
            deduplicated,
        )
    return results


def run_substring_dedup(spark, records, length, **options):
    results = remove_repeats(documents(spark, records), length, **options).collect()
    assert len(results) == len(deduplicate_by_id(records))
    return {
        row.doc_id: (row.n_bytes, [*map(tuple, row.spans)], row.kept) for row in results
    }


@given(REPETITIVE_BYTES)
def test_full_depth_suffix_array_sorts_all_suffixes(text):
    suffix_array, _ = build_suffix_array(text, len(text))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(REPETITIVE_BYTES, st.integers(1, 70))
def test_lcp_array_is_correct_at_any_depth(text, depth):
    suffix_array, groups = build_suffix_array(text, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        len(commonprefix(pair))
        for pair in zip([b"", *prefixes], prefixes, strict=False)
    ]
    assert build_lcp_array(text, suffix_array, groups, depth).tolist() == expected


@given(st.lists(st.sets(st.binary(min_size=2, max_size=2), min_size=1), min_size=1))
def test_merge_runs_keeps_smallest_label(key_sets):
    runs = [
        (np.array(sorted(keys), "S2"), np.full(len(keys), n))
        for n, keys in enumerate(key_sets)
    ]
    all_keys = sorted(set().union(*key_sets))
    expected = [
        min(n for n, keys in enumerate(key_sets) if key in keys) for key in all_keys
    ]
    assert merge_runs(runs)[1].tolist() == expected


def test_rows_with_same_route_are_merged_across_batches():
    pieces = [
        {
            "doc_id": n,
            "shard": n,
            "route": 7,
            "start": 10,
            "bytes": text,
            "ranks": [0, 1],
        }
        for n, text in enumerate([b"abcdefghi", b"mnopqrstu", b"bcdefghij"])
    ]
    batches = (pa.RecordBatch.from_pylist([piece]) for piece in pieces)
    actual = pa.Table.from_batches(merged_repeats(batches, length=8)).to_pylist()
    assert actual == [{"doc_id": 2, "start": 10, "windows": 1}]


def test_handles_exact_duplicates_repeated_passages_and_edge_cases(spark):
    passage = generate_prose(1, 80)
    at_threshold = "é" * 20 + "0123456789" * 6
    below_threshold = "x" * 99
    records = [
        (5, generate_prose(3, 200)),
        (4, generate_prose(3, 200)),
        *[
            (
                10 + n,
                f"{generate_prose(10 + n, 30)} {passage} {generate_prose(50 + n, 30)}",
            )
            for n in range(30)
        ],
        (60, f"<{at_threshold}>"),
        (61, f"[{at_threshold}]"),
        (62, f"<{below_threshold}>"),
        (63, f"[{below_threshold}]"),
        (64, passage[:60]),
        (65, passage[60:130]),
        *edge_case_rows(),
    ]
    actual = run_substring_dedup(spark, records, 100)
    assert actual == brute_force_substring_dedup(records, 100)
    assert actual[5][2] == b"" and not actual[4][1] and not actual[63][1]
    assert actual[61] == (102, [(1, 101)], b"[]")
    assert actual[2**63 - 1] == (5000, [(1, 5000)], b"y")


@pytest.mark.parametrize(("length", "crowd"), [(100, 1024), (30, 2), (8, 5)])
def test_small_shards_match_brute_force(spark, length, crowd):
    rng = random.Random(length)
    source = generate_prose(7, 500)
    records = [
        (
            n,
            "".join(
                source[(start := rng.randrange(3000)) : start + 250] for _ in range(3)
            ),
        )
        for n in rng.sample(range(1000), 120)
    ]
    actual = run_substring_dedup(spark, records, length, shard_bytes=600, crowd=crowd)
    assert actual == brute_force_substring_dedup(records, length)


@pytest.mark.parametrize("values", [[], [(1, None), (2, "short")]])
def test_handles_empty_null_and_short_input(spark, values):
    assert run_substring_dedup(spark, values, 100) == brute_force_substring_dedup(
        values, 100
    )
