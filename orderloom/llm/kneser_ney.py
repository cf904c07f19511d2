"""An n-gram language model with interpolated, modified Kneser-Ney smoothing.

The estimator follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). For a word w after a context h,

    p(w | h) = (c(hw) - D(c(hw)) + sum of D(c(hx)) over all x * p(w | shorter h)) / sum of c(hx).

At the highest order, c counts occurrences. At lower orders it is the continuation count: the number
of distinct words preceding an n-gram. Each order has three discounts D, for counts of 1, 2 and 3+.
The recursion ends in a uniform distribution over the vocabulary plus one unknown token.

Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
Each text is left-padded with start tokens as its initial context. No n-grams are pruned.

Orders are counted from highest to lowest. N-grams are pre-aggregated within each task and then
partitioned by n-gram hash, so frequent words or phrases do not cause skew.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    combine_hashes,
    find_equal_runs,
    argsort_hashes,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
)
from orderloom.llm.files import new_file
from orderloom.llm.hash_tables import HashTable, Shard, write_shard
from orderloom.llm.inputs import select_id_and_text, count_text_bytes
from orderloom.llm.parcels import (
    FAN_OUT,
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    hash_to_bucket,
    unpack_payloads,
)
from orderloom.llm.tasks import (
    Batches,
    coalesce_arrays,
    map_partitions,
    map_slices,
    materialized,
    slice_batches,
    rebatch_by_key,
)
from orderloom.llm.texts import hash_whitespace_tokens
from orderloom.operators.tally import union_by_name
from orderloom.sources.folders import qualify_path, scratch_space

NGRAMS_PER_SHARD = 1 << 19
MAX_FILES = 128

_END_TOKEN_HASH = np.uint64(0x454E44)
_UNKNOWN, _BEGINNING, _FIRST_KNOWN = range(3)
# This many of each shard's most frequent words get small token ids, which compress well in shuffles.
_RANKED_WORDS = 1024
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_TEXT_BYTES_PER_STEP = 3 << 20
_BYTES_PER_WORD_RECORD = 32
# Materialized payloads are shuffled in this many sequential passes to reduce peak disk usage.
_WAVES = 2

# Indices of the per-n-gram statistics. All but the first describe the longer n-grams that have it
# as their context: the sum of their counts, and how many have a count of 1, 2 and 3+.
_COUNT, _FOLLOWING, _BY_ONES, _BY_TWOS, _BY_MORE = range(5)
_SUMMARY_SCHEMA = "file string, shard array<long>, total long, frequencies array<long>"

# A shard's distinct hashes, their counts, and its payloads for the next lower order.
type _Counted = tuple[np.ndarray, np.ndarray, list[pa.RecordBatch]]


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of one order. `frequencies` holds the counts of counts for 1, 2, 3, 4 and 5+."""

    table: HashTable
    total: int
    frequencies: tuple[int, ...]

    @property
    def discounts(self) -> np.ndarray:
        """Discounts for counts of 0, 1, 2 and 3+, with fixed fallbacks if the corpus is too small."""
        n = self.frequencies
        if all(n[:4]):
            ratio = n[0] / (n[0] + 2 * n[1])
            estimated = [k - (k + 1) * ratio * n[k] / n[k - 1] for k in (1, 2, 3)]
            if min(estimated) > 0:
                return np.array([0, *estimated])
        return np.array([0, *_FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: token counts and ranks in `vocabulary`, and orders 1 to n in `levels`."""

    vocabulary: NgramLevel
    levels: tuple[NgramLevel, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model saved by `train` from `folder`, which may have been moved since training."""
        metadata = json.loads(spark.read.text(f"{folder}/model").first().value)
        path_override = {"folder": qualify_path(spark, folder)}
        vocabulary, *levels = (
            NgramLevel(**level | {"table": HashTable(**level["table"] | path_override)})
            for level in (metadata["vocabulary"], *metadata["levels"])
        )
        return cls(vocabulary, tuple(levels))

    def probabilities(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's conditional probability in concatenated texts of these `lengths`."""
        padded, positions = _pad_tokens(token_ids, lengths, len(self.levels))
        unigrams = self.levels[0]
        context = [
            0,
            unigrams.total,
            *unigrams.frequencies[:2],
            sum(unigrams.frequencies[2:]),
        ]
        probability = np.full(len(token_ids), 1 / (len(self.vocabulary.table) + 1))
        token_hashes = mix_hashes(padded)
        for order, level in enumerate(self.levels, 1):
            ngram_hashes = combine_hashes(
                [np.roll(token_hashes, lag) for lag in reversed(range(order))]
            )
            counts, discounts = (
                _lookup_deduplicated(level.table, ngram_hashes, order == 1),
                level.discounts,
            )
            ngram_counts = counts[_COUNT][positions]
            backoff_mass = sum(map(np.multiply, discounts[1:], context[_BY_ONES:]))
            mass = (
                ngram_counts
                - discounts[np.minimum(ngram_counts, 3)]
                + backoff_mass * probability
            )
            np.divide(
                mass,
                context[_FOLLOWING],
                out=probability,
                where=context[_FOLLOWING] > 0,
            )
            context = [column[positions - 1] for column in counts]
        return probability


def train(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    grams_per_shard: int = NGRAMS_PER_SHARD,
    most_files: int = MAX_FILES,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Count all n-grams in the `text` column and save the model to a new folder on shared storage.

    A null or empty text contributes only its end token, and duplicate rows are counted each time.
    With no input rows, the model gives every token a probability of 1.

    The last three arguments do not affect the counts. They limit memory per task, files per order
    (each written by one task, one shard at a time), and the shuffle fan-out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    folder = qualify_path(spark, folder)
    word_router = ShuffleRouter(
        count_text_bytes(texts) // (_BYTES_PER_WORD_RECORD * grams_per_shard) + 1,
        fan_out,
    )
    build_level = partial(_build_level, folder=folder, most_files=most_files)
    with scratch_space(spark):
        words = map_partitions(
            texts, partial(_partition_words, post=word_router), PAYLOAD_SCHEMA
        )
        vocabulary, _ = build_level(
            words, word_router, _count_words, columns=2, key_bytes=8
        )

        router = ShuffleRouter(vocabulary.total // grams_per_shard + 1, fan_out)
        partition_fn = partial(
            _partition_ngrams, vocabulary=vocabulary.table, order=order, post=router
        )
        payloads, levels = (
            map_slices(
                texts, partition_fn, PAYLOAD_SCHEMA, slice_bytes=_TEXT_BYTES_PER_STEP
            ),
            [],
        )
        for n in range(order, 0, -1):
            next_router = router if n > 2 else word_router
            columns, waves = (1, 1) if n == order else (5, _WAVES)
            count_fn = partial(_count_ngrams, n, next_router)
            level, payloads = build_level(
                payloads, router, count_fn, columns=columns, waves=waves
            )
            levels.insert(0, level)
            router = next_router
    model = LanguageModel(vocabulary, tuple(levels))
    metadata = spark.range(0, 1, 1, 1).select(F.lit(json.dumps(asdict(model))))
    metadata.write.text(f"{folder}/model")
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity` per row.

    `score` is the log10 probability of the whole text. `unigram_score` is the same measure under a
    unigram baseline with add-one smoothing. A null or empty text has only its end token. Rows are
    scored independently, without a shuffle, so null ids and duplicate rows pass through.
    """
    vocabulary = model.vocabulary

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, counts, lengths = encode_tokens(batch["text"], vocabulary.table)
        sum_per_doc = partial(np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1])
        unigram_probability = (counts + 1) / (
            vocabulary.total + len(vocabulary.table) + 1
        )
        log_probability = sum_per_doc(np.log10(model.probabilities(token_ids, lengths)))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_known": sum_per_doc((counts > 0).astype(np.int64)),
                "unigram_score": sum_per_doc(np.log10(unigram_probability)),
                "score": log_probability,
                "perplexity": 10 ** (-log_probability / lengths),
            }
        )

    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double, "
        "perplexity double"
    )
    return map_slices(
        select_id_and_text(docs), score_batch, schema, slice_bytes=_TEXT_BYTES_PER_STEP
    )


def _hash_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, counts = hash_whitespace_tokens(column)
    return np.insert(word_hashes, np.cumsum(counts), _END_TOKEN_HASH), counts + 1


def encode_tokens(column: pa.Array, vocabulary: HashTable) -> tuple[np.ndarray, ...]:
    """Return each token's id and vocabulary count, and the number of tokens in each text."""
    hashes, lengths = _hash_tokens(column)
    encoded = pa.array(hashes).dictionary_encode()
    word_hashes = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    entries, (counts, rank) = vocabulary.lookup(word_hashes)
    num_shards = len(vocabulary.shards)
    offset = np.where(
        rank < _RANKED_WORDS, hash_to_bucket(word_hashes, num_shards), entries
    )
    token_ids = np.where(counts, _FIRST_KNOWN + rank * num_shards + offset, _UNKNOWN)
    return token_ids[codes], counts[codes], lengths


def _lookup_deduplicated(
    table: HashTable, hashes: np.ndarray, deduplicate: bool
) -> np.ndarray:
    if not deduplicate:
        return table.lookup(hashes)[1]
    encoded = pa.array(hashes).dictionary_encode()
    return table.lookup(encoded.dictionary.to_numpy())[1].take(
        encoded.indices.to_numpy(), axis=1
    )


def _pad_tokens(
    token_ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with start tokens; return the result and the input tokens' positions."""
    starts = lengths_to_offsets(lengths + order - 1)
    padded = np.full(starts[-1], _BEGINNING)
    positions = concat_ranges(starts[:-1] + order - 1, lengths)
    padded[positions] = token_ids
    return padded, positions


def _sum_by_hash(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one record index and the summed counts per distinct hash, in ascending hash order."""
    order = argsort_hashes(hashes)
    starts, lengths = find_equal_runs(hashes[order])
    sums = np.empty((len(counts), len(starts)), np.int64)
    for column, total in zip(counts, sums, strict=True):
        total[:] = np.diff(np.cumsum(column[order])[starts + lengths - 1], prepend=0)
    return order[starts], sums


def _partition_words(batches: Batches, post: ShuffleRouter) -> Batches:
    tables = (
        _hash_tokens(batch["text"])[0][None] for batch in slice_batches(batches, "text")
    )
    for table in coalesce_arrays(tables, 4 * NGRAMS_PER_SHARD):
        hashes = np.sort(table[0])
        starts, counts = find_equal_runs(hashes)
        word_hashes = hashes[starts]
        yield post.packed(
            np.stack([word_hashes.view(np.int64), counts]),
            hash_to_bucket(word_hashes, post.buckets),
        )


def _count_words(table: np.ndarray) -> _Counted:
    hashes = table[0].view(np.uint64)
    unique_idx, counts = _sum_by_hash(hashes, table[1:])
    rank = np.minimum(
        np.argsort(np.argsort(-counts[_COUNT], kind="stable")), _RANKED_WORDS
    )
    return hashes[unique_idx], np.vstack([counts, rank]), []


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return combine_hashes([mix_hashes(token_ids) for token_ids in ngrams])


def _pack_ngrams(
    ngrams: np.ndarray, counts: np.ndarray, post: ShuffleRouter
) -> pa.RecordBatch:
    hashes = _hash_ngrams(ngrams)
    unique_idx, counts = _sum_by_hash(hashes, counts)
    bucket = hash_to_bucket(hashes[unique_idx], post.buckets)
    # Sort by first token within each payload so that column compresses well.
    order = np.argsort(bucket << 36 | ngrams[0][unique_idx])
    table = np.vstack(
        [ngrams.take(unique_idx[order], axis=1), counts.take(order, axis=1)]
    )
    return post.packed(table, bucket[order])


def _partition_ngrams(
    batch: pa.RecordBatch, vocabulary: HashTable, order: int, post: ShuffleRouter
) -> pa.RecordBatch:
    token_ids, _, lengths = encode_tokens(batch["text"], vocabulary)
    padded, positions = _pad_tokens(token_ids, lengths, order)
    ngrams = np.stack([padded[positions - lag] for lag in reversed(range(order))])
    return _pack_ngrams(ngrams, np.ones((1, len(positions)), np.int8), post)


def _count_ngrams(order: int, onward: ShuffleRouter, table: np.ndarray) -> _Counted:
    """Aggregate one shard's counts and emit suffix and context payloads for the next lower order."""
    hashes = _hash_ngrams(table[:order])
    unique_idx, counts = _sum_by_hash(hashes, table[order:])
    if order == 1:
        return hashes[unique_idx], counts, []
    is_seen = counts[_COUNT] > 0
    ngrams = table[:order].take(unique_idx[is_seen], axis=1)
    ngram_counts = counts[_COUNT][is_seen]
    zeros = np.zeros(len(ngram_counts), bool)
    suffix_payloads = _pack_ngrams(
        ngrams[1:], [~zeros, zeros, zeros, zeros, zeros], onward
    )
    context_payloads = _pack_ngrams(
        ngrams[:-1],
        [zeros, ngram_counts, ngram_counts == 1, ngram_counts == 2, ngram_counts > 2],
        onward,
    )
    return hashes[unique_idx], counts, [suffix_payloads, context_payloads]


def _build_shard_summary(
    bucket: int,
    file_name: str,
    shard: Shard,
    counts: np.ndarray,
    onward: list[pa.RecordBatch],
) -> pa.Table:
    """Return a summary row for a written shard, followed by its payloads for the next lower order."""
    frequencies = np.bincount(np.minimum(counts[_COUNT], 5), minlength=6)[1:]
    row = {
        "bucket": pa.array([bucket], pa.int32()),
        "parcel": pa.nulls(1, pa.binary()),
        "file": [file_name],
        "shard": [list(shard)],
        "total": [counts[_COUNT].sum()],
        "frequencies": [frequencies],
    }
    return pa.concat_tables(
        [pa.table(row), *map(pa.table, onward)], promote_options="default"
    )


def _group_by_bucket(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in rebatch_by_key(batches, "bucket"):
        for start, length in zip(
            *find_equal_runs(batch["bucket"].to_numpy()), strict=True
        ):
            yield batch["bucket"][start].as_py(), batch.slice(start, length)


def _build_level(
    parcels: DataFrame,
    post: ShuffleRouter,
    count: Callable[[np.ndarray], _Counted],
    folder: str,
    most_files: int,
    columns: int,
    key_bytes: int = 4,
    waves: int = 1,
) -> tuple[NgramLevel, DataFrame]:
    """Run `count` on each shard and write the result. Collects one small summary row per shard."""
    files: list[str | None] = [None] * min(post.buckets, most_files)

    def write_partition(batches: Batches) -> Batches:
        for _, group in groupby(
            _group_by_bucket(batches), lambda shard: shard[0] % most_files
        ):
            with new_file(folder, ".counts") as (name, file):
                for bucket, batch in group:
                    hashes, counts, next_payloads = count(unpack_payloads(batch))
                    shard = write_shard(file, hashes, counts, post.buckets, key_bytes)
                    yield from _build_shard_summary(
                        bucket, name, shard, counts, next_payloads
                    ).to_batches()

    def write_wave(wave: int) -> DataFrame:
        wave_payloads = routed.filter(F.col("number") % waves == wave)
        by_file = wave_payloads.repartitionById(
            len(files[wave::waves]), F.expr(f"int(number div {waves})")
        )
        sorted_payloads = by_file.sortWithinPartitions("number", "bucket")
        return materialized(
            map_partitions(
                sorted_payloads, write_partition, f"{PAYLOAD_SCHEMA}, {_SUMMARY_SCHEMA}"
            )
        )

    routed = post.delivered(parcels).withColumn("number", F.col("bucket") % most_files)
    results = union_by_name(map(write_wave, range(min(waves, len(files)))))
    shards = [Shard()] * post.buckets
    total = 0
    frequencies = np.zeros(5, np.int64)
    for row in results.filter("file is not null").drop("parcel").collect():
        files[row.bucket % most_files], shards[row.bucket] = row.file, Shard(*row.shard)
        total += row.total
        frequencies += row.frequencies
    table = HashTable(folder, columns, key_bytes, tuple(files), tuple(shards))
    next_payloads = results.filter("file is null").select("bucket", "parcel")
    return NgramLevel(table, total, tuple(frequencies.tolist())), next_payloads
