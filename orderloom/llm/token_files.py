"""Store a tokenized corpus as flat binary files that can be memory-mapped for training.

The corpus is range-partitioned into shards sorted by `doc_id`. Each shard has two files:

- `*.ids`: the concatenated token ids of its documents, as little-endian uint16 if the vocabulary
  fits and uint32 otherwise;
- `*.index`: the document boundaries in that array and the document ids, both Elias-Fano encoded.
  A boundary takes about 12 bits instead of 64.

The Parquet table `manifest` lists the shards and their offsets in the corpus. It is written last,
so its presence marks the output as complete.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm.arrays import find_equal_runs, lengths_to_offsets
from orderloom.llm.elias_fano import EliasFano
from orderloom.llm.files import mapped, mmap_arrays, write_arrays, write_file
from orderloom.llm.inputs import deduplicate_documents, count_text_bytes
from orderloom.llm.tasks import Batches, map_partitions, slice_batches
from orderloom.llm.texts import Texts
from orderloom.llm.tokenizing import encoder
from orderloom.sources.folders import qualify_path

_SHARDS_SCHEMA = (
    "first_doc_id long, last_doc_id long, documents long, tokens long, id_bytes long, "
    "ids_file string, index_file string"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TEXT_BYTES_PER_STEP = 2 << 20
_TOKENS_PER_STEP = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = 128 << 20,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, write shards to a new folder and return the manifest.

    Each shard holds about `shard_bytes` of text, or less if needed to keep executors busy. Null or
    empty text is stored as just `eos_id`, and there is no limit on text length. Rows with a null id
    are dropped; for duplicate ids, the smallest text is stored. Empty input produces an empty
    manifest.
    """
    spark = docs.sparkSession
    docs = deduplicate_documents(docs)
    folder = qualify_path(spark, folder)
    max_token_id = max(
        eos_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_bytes = 2 if max_token_id < 1 << 16 else 4

    def write_partition(batches: Batches) -> Batches:
        slices = slice_batches(batches, "text", _TEXT_BYTES_PER_STEP)
        if (first := next(slices, None)) is not None:
            yield _write_shard(
                chain([first], slices), folder, tokenizer_path, eos_id, id_bytes
            )

    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(shuffle_partitions, count_text_bytes(docs) // shard_bytes)
    sorted_docs = docs.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    token_offset = F.sum("tokens").over(Window.orderBy("first_doc_id")) - F.col(
        "tokens"
    )
    manifest = map_partitions(sorted_docs, write_partition, _SHARDS_SCHEMA).withColumn(
        "start", token_offset
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per shard. `start` is the shard's token offset in the corpus."""
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus token offset), `n_tokens` and `ids`.

    `ids` holds little-endian uint32 values, regardless of their width on disk.
    """
    folder = qualify_path(spark, folder)

    def read_shards(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenShard(folder, entry).batches()

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "first_doc_id"
    )
    return map_partitions(partitioned_manifest, read_shards, _DOCUMENTS_SCHEMA)


class TokenShard:
    """Reader for the shard described by a manifest entry. Data loaders can use it without Spark."""

    def __init__(self, folder: str, entry: dict) -> None:
        index = mmap_arrays(folder, entry["index_file"])
        self.boundaries = EliasFano(*index[:4])
        self._id_offsets = EliasFano(*index[4:])
        self.ids = mapped(folder, entry["ids_file"]).view(f"<u{entry['id_bytes']}")
        self._first_doc_id = entry["first_doc_id"]
        self._start = entry["start"]

    def __len__(self) -> int:
        return len(self._id_offsets)

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index` in this shard."""
        return self.ids[self.boundaries[index] : self.boundaries[index + 1]]

    def find(self, doc_id: int) -> np.ndarray:
        """Return the token ids for `doc_id`, raising `KeyError` if it is not in this shard."""
        id_offset = doc_id - self._first_doc_id
        index = bisect_left(self._id_offsets, id_offset)
        if index == len(self) or self._id_offsets[index] != id_offset:
            raise KeyError(doc_id)
        return self[index]

    def batches(self) -> Batches:
        doc_ids = (
            self._id_offsets.take(np.arange(len(self))).view(np.int64)
            + self._first_doc_id
        )
        boundaries = self.boundaries.take(np.arange(len(self) + 1)).view(np.int64)
        for first, count in zip(
            *find_equal_runs(boundaries[:-1] // _TOKENS_PER_STEP), strict=True
        ):
            token_offsets = boundaries[first : first + count + 1]
            data = (
                self.ids[token_offsets[0] : token_offsets[-1]].astype("<u4").tobytes()
            )
            byte_offsets = 4 * (token_offsets - token_offsets[0])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[first : first + count],
                    "start": self._start + token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                    "ids": Texts(data, byte_offsets)
                    .cut(byte_offsets)
                    .cast(pa.binary()),
                }
            )


def _write_shard(
    batches: Batches, folder: str, tokenizer_path: str, eos_id: int, id_bytes: int
) -> pa.RecordBatch:
    doc_ids, token_counts = [], []

    def encode_batches() -> Iterator[np.ndarray]:
        for batch in batches:
            ids, batch_counts = encoder(tokenizer_path).encode(batch["text"], eos_id)
            doc_ids.append(np.array(batch["doc_id"]))
            token_counts.append(batch_counts)
            yield ids.astype(f"<u{id_bytes}")

    ids_file = write_file(folder, ".ids", encode_batches())
    doc_ids, boundaries = np.concatenate(doc_ids), lengths_to_offsets(
        np.concatenate(token_counts)
    )
    index = (
        EliasFano.of(boundaries).arrays() + EliasFano.of(doc_ids - doc_ids[0]).arrays()
    )
    entry = {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "documents": len(doc_ids),
        "tokens": boundaries[-1],
        "id_bytes": id_bytes,
        "ids_file": ids_file,
        "index_file": write_arrays(folder, ".index", index),
    }
    return pa.RecordBatch.from_pylist([entry])
