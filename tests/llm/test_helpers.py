import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.arrays import argsort_hashes, mix_hashes
from orderloom.llm.files import new_file
from orderloom.llm.hash_tables import HashTable, Shard, write_shard
from orderloom.llm.parcels import ShuffleRouter, hash_to_bucket, unpack_payloads
from orderloom.llm.tasks import slice_batches, rebatch_by_key
from orderloom.llm.texts import hash_whitespace_tokens
from orderloom.llm.words import Words

LONGS = st.integers(-(2**63), 2**63 - 1)


@given(st.lists(st.none() | st.text("aAbé\0 \n\t\xa0", max_size=40), min_size=1))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    expected = [
        re.findall(r"[^ \t-\r]+", (text or "").replace("A", "a")) for text in texts
    ]
    hashes, counts = hash_whitespace_tokens(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    words = [word for text in expected for word in text]
    assert counts.tolist() == [len(text) for text in expected]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_tokenization_strips_punctuation_and_preserves_numbers():
    words = Words.of(
        pa.array(["“Größe”—1,024.5 km.\xa0¿qué?".encode(), None, b"bad \xff byte"])
    )
    assert words.counts.tolist() == [4, 0, 3]
    assert words.folded().take(words.codes[:4]).to_pylist() == [
        "grösse",
        "1,024.5",
        "km",
        "qué",
    ]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5)))
def test_argsort_hashes_is_stable(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


@given(st.lists(st.tuples(LONGS, LONGS, st.integers(0, 3)), min_size=1))
def test_shuffle_payloads_round_trip(records):
    table = np.array(records).T
    assert (
        unpack_payloads(ShuffleRouter(4).packed(table, table[2])).tolist()
        == table.tolist()
    )


@pytest.mark.parametrize("fan_out", [4, 7, 37])
def test_routes_records_to_buckets_for_any_fan_out(spark, fan_out):
    hashes = np.sort(mix_hashes(np.arange(5000) // 2))
    router = ShuffleRouter(37, fan_out)
    table = np.stack(
        [hashes.view(np.int64), hash_to_bucket(hashes, 37), -np.arange(5000) // 3]
    )
    payloads = router.packed(table, table[1])
    assert len(payloads) <= fan_out
    shuffled = router.delivered(spark.createDataFrame(pa.table(payloads))).toArrow()
    assert sorted(unpack_payloads(shuffled).T.tolist()) == sorted(table.T.tolist())
    for n, bucket in enumerate(shuffled["bucket"].to_pylist()):
        assert set(unpack_payloads(shuffled.slice(n, 1))[1]) == {bucket}


@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4))
def test_rebatch_never_splits_key_across_batches(keys, size):
    batch = pa.record_batch({"key": sorted(keys), "text": ["x"] * len(keys)})
    groups = [
        chunk["key"].to_pylist()
        for chunk in rebatch_by_key(slice_batches([batch], "text", size), "key")
    ]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))


@pytest.mark.parametrize("key_bytes", [4, 8])
@pytest.mark.parametrize("file_count", [1, 2, 3])
def test_hash_table_lookup_finds_exactly_the_stored_keys(
    tmp_path, file_count, key_bytes
):
    hashes = mix_hashes(np.arange(6000))
    shard_ids = hash_to_bucket(hashes, 3)
    is_stored = (np.arange(6000) % 2 == 0) & (shard_ids > 0)
    # Shard 0 is empty; row indices take one byte in shard 1 and two bytes in shard 2.
    counts = (
        np.stack([np.arange(6000) * (shard_ids == 2) + 1, np.arange(6000) % 7])
        * is_stored
    )
    folder = tmp_path.as_uri()
    files = [None] * file_count
    shards = [Shard()] * 3
    for file_index, group in groupby((1, 2), lambda shard: shard % file_count):
        with new_file(folder, ".counts") as (files[file_index], file):
            for shard in group:
                in_shard = is_stored & (shard_ids == shard)
                shards[shard] = write_shard(
                    file, hashes[in_shard], counts[:, in_shard], 3, key_bytes
                )
    table = HashTable(folder, 2, key_bytes, tuple(files), tuple(shards))
    indices, actual = table.lookup(hashes)
    assert [shard.code_bytes for shard in shards] == [0, 1, 2]
    assert actual.tolist() == counts.tolist()
    assert sorted(indices[is_stored]) == list(range(len(table)))
    assert (indices[~is_stored] == -1).all()
