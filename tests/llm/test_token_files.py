import math
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from orderloom.llm.elias_fano import EliasFano
from orderloom.llm.inputs import tokenizer_file
from orderloom.llm.token_files import TokenShard, read_token_files, write_token_files
from orderloom.llm.tokenizing import Encoder
from tests.llm.corpus import (
    deduplicate_by_id,
    documents,
    edge_case_rows,
    generate_prose,
)
from tests.support import rows

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,!'\"|0aZéßİǅªΣ̸́<東🙂\0",
    *["  ", "'s", "'ll", "word", " Word", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x24F)).map(
    "".join
)


@cache
def both_ways(name):
    path = tokenizer_file(name)
    return Encoder(path, remembered_ids=300), Tokenizer.from_file(path)


def assert_same_ids(encoder, tokenizer, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts, pa.string()), 2)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400)
@given(st.lists(TEXTS | st.text(), min_size=1, max_size=5))
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    assert_same_ids(*both_ways(name), texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encodes_latin_characters_in_every_word_position(name):
    texts = [f"{c} {c}a a{c} a{c}a {c}{c}" for c in map(chr, range(0x300))]
    assert_same_ids(*both_ways(name), texts)


def test_encodes_whole_texts_when_tokenizer_does_not_support_chunking(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "spaced.json"))
    assert_same_ids(Encoder(path), tokenizer, ["One, two.\nThree", ""])


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), min_size=1, max_size=400)
)
def test_elias_fano_round_trip(numbers):
    encoded = EliasFano.of(np.array(sorted(numbers), np.uint64))
    assert encoded.take(np.arange(len(numbers))[::-1]).tolist() == sorted(
        numbers, reverse=True
    )


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(
        np.random.default_rng(0).lognormal(6, 1.5, 50_000).astype(np.int64)
    )
    encoded = EliasFano.of(offsets)
    assert (encoded.take(np.arange(50_000)) == offsets).all()
    bits_per_value = 8 * sum(array.nbytes for array in encoded.arrays()) / 50_000
    assert bits_per_value < math.log2(offsets[-1] / 50_000) + 2.5


@pytest.mark.parametrize(("end_id", "id_bytes"), [(2, 2), (70_000, 4)])
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, end_id, id_bytes):
    records = [
        (n * n % 1009, generate_prose(n, n)) for n in range(150)
    ] + edge_case_rows()
    path = tokenizer_file(VOCABULARIES[0])
    output_dir = str(tmp_path / "token files")
    manifest = write_token_files(
        documents(spark, records), output_dir, path, end_id
    ).collect()
    expected, offset = [], 0
    for doc_id, text in deduplicate_by_id(records).items():
        ids = [
            *both_ways(VOCABULARIES[0])[1].encode(text, add_special_tokens=False).ids,
            end_id,
        ]
        expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    assert rows(read_token_files(spark, output_dir)) == expected
    assert len(manifest) > 1
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.ids"))
        == id_bytes * offset
    )

    entry = next(row for row in manifest if row.first_doc_id <= 9001 <= row.last_doc_id)
    shard = TokenShard(output_dir, entry.asDict())
    assert shard.find(9001).tolist() == [end_id]
    with pytest.raises(KeyError):
        shard.find(9000)


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file(VOCABULARIES[0]), 2
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
