"""Multi-label toxicity scoring for documents using a classifier chain.

A document's features are its distinct lowercase words, their stems, and a few coarse style
features. Word features encode presence and repetition rather than relative frequency, so a long
text cannot dilute an insult. The chain is trained on a bounded sample of the labelled documents
and then applied to all documents without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import find_equal_runs, mix_hashes, lengths_to_run_ids
from orderloom.llm.inputs import deduplicate_documents, select_id_and_text
from orderloom.llm.linear_chain import (
    DEFAULT_TRAINING_CONFIG,
    ClassifierChain,
    Features,
    TrainingConfig,
    score_features,
)
from orderloom.llm.tasks import (
    Batches,
    to_list_array,
    map_partitions,
    map_slices,
    materialized,
    prepare,
    slice_batches,
)
from orderloom.llm.texts import Texts
from orderloom.llm.words import STOP_WORDS, Words
from orderloom.sources.folders import scratch_space

MAX_TRAINING_ROWS = 20_000

_PREFIX_LENGTHS = (3, 5, 7)
# XOR mask that flips a feature key's lowest bit to derive its "occurs more than once" feature.
_REPEATED = 1
_STOP_WORDS = pa.array(sorted(STOP_WORDS), pa.large_string())


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. `accuracy` is the out-of-fold accuracy per category (None if unlabelled)."""

    categories: tuple[str, ...]
    chain: ClassifierChain
    accuracy: dict[str, float | None]

    def probabilities(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Predict probabilities per category. A text without words scores 0 in every category."""
        features = extract_text_features(texts)
        has_words = np.bincount(features.rows, minlength=features.count) > 0
        predictions = (
            probability * has_words for probability in self.chain.predict(features)
        )
        return dict(zip(self.categories, predictions, strict=True))


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ToxicityModel:
    """Train one classifier per category, in order, on at most `max_rows` labelled documents.

    `labels` has `doc_id` and a 0/1 column per category. A null label is treated as unknown for that
    category only, and duplicate labels resolve to their maximum. Labels without a document and
    documents without an id or without words are excluded. Documents are sampled by id hash and
    assigned to folds by text hash, so duplicate texts cannot leak across folds.
    """
    label_exprs = [
        F.max(F.col(category).cast("int") > 0).cast("double") for category in categories
    ]
    sampled_labels = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.array(*label_exprs).alias("truths"))
        .filter(F.col("doc_id").isNotNull() & F.array_max("truths").isNotNull())
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_df = deduplicate_documents(docs).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    labelled_df = labelled_df.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(config.folds))
    )
    schema = "doc_id long, truths array<double>, fold long, keys array<int>"
    with scratch_space(docs.sparkSession):
        features_df = materialized(
            map_slices(labelled_df, _featurize_batch, schema).filter("size(keys) > 0")
        )
        selected_keys = _select_feature_keys(features_df, len(categories), config)

        def filter_features(batches: Batches) -> Batches:
            return (
                _with_feature_keys(batch, _rows_to_features(batch).among(selected_keys))
                for batch in batches
            )

        table = (
            map_partitions(features_df, filter_features, schema)
            .toArrow()
            .sort_by("doc_id")
        )
    targets = (
        pc.list_flatten(table["truths"])
        .to_numpy()
        .reshape(len(table), len(categories))
        .T
    )
    chain, oof_probs = ClassifierChain.fit(
        _rows_to_features(table), targets, table["fold"].to_numpy(), config
    )
    accuracy = (
        np.ma.array((oof_probs >= 0.5) == targets, mask=np.isnan(targets))
        .mean(axis=1)
        .tolist()
    )
    return ToxicityModel(
        tuple(categories), chain, dict(zip(categories, accuracy, strict=True))
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and one `<category>_probability` column per category for each row.

    Texts are never truncated; a null text or one without words scores 0. Rows are scored
    independently, so null ids and duplicate rows are preserved.
    """
    columns = ["doc_id", *(f"{category}_probability" for category in model.categories)]

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        probabilities = model.probabilities(batch["text"])
        return pa.record_batch([batch["doc_id"], *probabilities.values()], columns)

    schema = ", ".join(["doc_id long", *(f"`{name}` double" for name in columns[1:])])
    return map_slices(select_id_and_text(docs), score_batch, schema)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Keep rows that score below `threshold` in all of `categories`, preserving all columns."""
    prepare(docs.sparkSession)

    @F.arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        masks = []
        for batch in slice_batches([pa.record_batch({"text": texts})], "text"):
            probabilities = model.probabilities(batch["text"])
            masks.append(
                np.max([probabilities[name] for name in categories], axis=0) < threshold
            )
        return pa.array(np.concatenate(masks))

    return docs.filter(is_clean(F.col("text").cast("string")))


def extract_text_features(texts: pa.Array) -> Features:
    words = Words.of(texts)
    casefolded = words.folded()
    row_ids = lengths_to_run_ids(words.counts)
    word_lengths = pc.utf8_length(casefolded).to_numpy()[words.codes]

    def hash_prefixes(length: int) -> tuple[np.ndarray, np.ndarray]:
        keys = mix_hashes(
            Texts.of(pc.utf8_slice_codeunits(casefolded, 0, length)).hashes()
        )
        long_enough = np.flatnonzero(word_lengths >= length)
        return row_ids[long_enough], keys[words.codes[long_enough]]

    def bucketize_word_ratio(vocab_mask: pa.Array) -> np.ndarray:
        match_counts = np.bincount(
            row_ids[np.asarray(vocab_mask)[words.codes]], minlength=len(texts)
        )
        return 10 * match_counts // np.maximum(words.counts, 1)

    style_features = (
        np.frexp(words.counts)[1],
        bucketize_word_ratio(pc.is_in(casefolded, _STOP_WORDS)),
        bucketize_word_ratio(pc.utf8_is_upper(words.spellings)),
    )
    nonempty_rows = np.flatnonzero(words.counts)
    entries = [
        (row_ids, Texts.of(casefolded).hashes()[words.codes]),
        *map(hash_prefixes, _PREFIX_LENGTHS),
        *(
            (nonempty_rows, mix_hashes(feature[nonempty_rows] + 100 * i))
            for i, feature in enumerate(style_features, 1)
        ),
    ]
    pairs = np.sort(
        np.concatenate([row << 32 | keys.astype(np.uint32) for row, keys in entries])
    )
    starts, counts = find_equal_runs(pairs)
    repeated = pairs[starts[counts > 1]] ^ _REPEATED
    pairs = np.sort(np.concatenate([pairs[starts], repeated]), kind="stable")
    return Features(len(texts), pairs >> 32, pairs.astype(np.int32))


def _featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    return _with_feature_keys(batch, extract_text_features(batch["text"]))


def _with_feature_keys(batch: pa.RecordBatch, features: Features) -> pa.RecordBatch:
    keys = to_list_array(
        np.bincount(features.rows, minlength=len(batch)), features.keys
    )
    return batch.select(["doc_id", "truths", "fold"]).append_column("keys", keys)


def _rows_to_features(rows: pa.RecordBatch | pa.Table) -> Features:
    lengths = pc.list_value_length(rows["keys"]).to_numpy()
    return Features(
        len(rows), lengths_to_run_ids(lengths), pc.list_flatten(rows["keys"]).to_numpy()
    )


def _select_feature_keys(
    features_df: DataFrame, num_categories: int, config: TrainingConfig
) -> np.ndarray:
    """Return the union of each model's top feature keys, so only those features are collected.

    Each category has one model per held-out fold, plus one trained on all folds.
    """
    label_counts = F.array(
        *(
            F.expr(
                f"count_if(truths[{category}] = {label} and fold != {held_out_fold})"
            )
            for category in range(num_categories)
            for held_out_fold in range(config.folds + 1)
            for label in (0, 1)
        )
    )
    totals = np.reshape(features_df.agg(label_counts).first()[0], (-1, 2))

    def score_feature_batches(batches: Batches) -> Batches:
        for batch in batches:
            presence = batch["presence"].flatten().to_numpy().reshape(len(batch), -1, 2)
            for model_index, model_totals in enumerate(totals):
                scores = score_features(
                    presence[:, model_index].T, model_totals, config
                )
                columns = {
                    "key": batch["key"],
                    "model": np.full(len(batch), model_index),
                }
                yield pa.record_batch(columns | {"strength": scores}).filter(scores > 0)

    counts_df = (
        features_df.select("truths", "fold", F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(label_counts.alias("presence"), F.count("*").alias("rows"))
        .filter(F.col("rows") >= config.least_rows)
    )
    rank = F.row_number().over(
        Window.partitionBy("model").orderBy(F.desc("strength"), "key")
    )
    scores_df = map_partitions(
        counts_df, score_feature_batches, "key int, model long, strength double"
    )
    selected_df = scores_df.withColumn("place", rank).filter(
        F.col("place") <= config.most_features
    )
    return np.unique(selected_df.select("key").toArrow()["key"].to_numpy())
