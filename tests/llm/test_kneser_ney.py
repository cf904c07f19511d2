import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import kneser_ney
from orderloom.llm.inputs import read_table
from orderloom.llm.queries import language_model_scores
from tests.llm.corpus import documents, edge_case_rows, generate_prose
from tests.support import assert_same_rows, rows

BEGINNING, END = " beginning", " end"


def tokens(text):
    return [*re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode()), END]


def padded_ngrams(text, order):
    padded = [BEGINNING] * (order - 1) + tokens(text)
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in padded_ngrams(text, order)
        )
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimated = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimated) > 0:
                    self.discounts[length] = [0, *estimated]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                next_counts.total(),
                sum(self.discount(context, count) for count in next_counts.values()),
            )
            for context, next_counts in self.followers.items()
        }

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        backoff_prob = self.probability(ngram[1:])
        if context not in self.sums:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[context][ngram[-1]],
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * backoff_prob
        ) / total

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(ngram))
            for ngram in padded_ngrams(text, self.order)
        )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_and_probabilities_sum_to_one(spark, tmp_path, order):
    train_rows = [(n, generate_prose(n % 170, 5 + n % 30)) for n in range(400)]
    unseen_rows = [
        (n, f"{generate_prose(n, 20)} NEVER seen The of") for n in range(1000, 1020)
    ]
    kneser_ney.train(
        documents(spark, train_rows), str(tmp_path), order, grams_per_shard=1000
    )
    model = kneser_ney.LanguageModel.load(spark, str(tmp_path))
    reference = ReferenceModel([text for _, text in train_rows], order)
    actual = kneser_ney.score(documents(spark, train_rows + unseen_rows), model)
    expected = [
        (doc_id, reference.score(text)) for doc_id, text in train_rows + unseen_rows
    ]
    assert_same_rows(rows(actual, "doc_id", "score"), expected)

    vocabulary = [word for word in reference.followers[()] if word != END] + [
        "unknown",
        "",
    ]
    for context in ("", "the", "unknown of", generate_prose(1, 3)):
        texts = pa.array([f"{context} {word}" for word in vocabulary])
        token_ids, _, lengths = kneser_ney.encode_tokens(texts, model.vocabulary.table)
        next_positions = np.cumsum(lengths) - lengths + len(context.split())
        assert model.probabilities(token_ids, lengths)[
            next_positions
        ].sum() == pytest.approx(1)


def test_scores_match_reference_with_multi_shard_files_and_multi_hop_shuffle(
    spark, tmp_path
):
    train_rows = [(n, generate_prose(n % 170, 5 + n % 30)) for n in range(400)]
    eval_rows = train_rows + [(n, generate_prose(n, 20)) for n in range(1000, 1020)]
    layout = {"grams_per_shard": 200, "most_files": 3, "fan_out": 4}
    model = kneser_ney.train(documents(spark, train_rows), str(tmp_path), **layout)
    assert (
        len(model.levels[-1].table.shards) > 16
        and len([*tmp_path.glob("*.counts")]) == 4 * 3
    )
    reference = ReferenceModel([text for _, text in train_rows], 3)
    actual = rows(
        kneser_ney.score(documents(spark, eval_rows), model), "doc_id", "score"
    )
    assert_same_rows(
        actual, [(doc_id, reference.score(text)) for doc_id, text in eval_rows]
    )


def test_trains_on_and_scores_edge_case_rows(spark, tmp_path):
    docs = documents(spark, edge_case_rows())
    reference = ReferenceModel([text for _, text in edge_case_rows()], 3)
    actual = kneser_ney.score(docs, kneser_ney.train(docs, str(tmp_path)))
    expected = [
        (doc_id, len(tokens(text)), reference.score(text))
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(rows(actual, "doc_id", "n_known", "score"), expected)


def test_empty_training_corpus(spark, tmp_path):
    model = kneser_ney.train(documents(spark, []), str(tmp_path))
    assert rows(kneser_ney.score(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert kneser_ney.score(documents(spark, []), model).count() == 0


def test_sample_corpus_matches_reference_unigram_counts(spark, sample_dir):
    texts = dict(rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    unigrams = Counter(
        token for n, text in texts.items() if not held_out[n] for token in tokens(text)
    )
    total, expected = unigrams.total(), []
    for doc_id, text in texts.items():
        counts = [unigrams[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 1) / (total + len(unigrams) + 1)) for count in counts
        )
        num_known = sum(map(bool, counts))
        expected.append(
            (doc_id, held_out[doc_id], len(counts), num_known, total, base_score)
        )
    actual = language_model_scores(spark, sample_dir).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
