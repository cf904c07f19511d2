import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import toxicity
from orderloom.llm.inputs import read_table
from orderloom.llm.linear_chain import (
    ClassifierChain,
    Features,
    BinaryClassifier,
    TrainingConfig,
)
from tests.llm.corpus import documents, edge_case_rows, generate_prose
from tests.support import make_df, rows

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, severe int, text string"


def labelled(number):
    """Generate a synthetic labelled row, marked severe if it has both an insult and a threat."""
    rng = random.Random(number)
    insult = rng.random() < 0.3
    threat = rng.random() < 0.3
    toxic_words = rng.sample(["Blorg!", "snarf"], insult) + rng.sample(
        ["zap", "SMITE"], threat
    )
    text = " ".join(
        [generate_prose(number, 30), *toxic_words, generate_prose(number + 5000, 30)]
    )
    return number, int(insult), int(threat), int(insult and threat), text


@pytest.fixture(scope="module")
def model(spark):
    train_rows = [*map(labelled, range(600))]
    edge_case_labels = [
        (None, 1, 1, 1, ""),
        (9001, 1, 1, 1, ""),
        (9005, None, 0, None, ""),
    ]
    edge_case_labels.append((77777, 1, 0, 0, "has no document"))
    docs_df = documents(
        spark, [(row[0], row[-1]) for row in train_rows] + edge_case_rows()
    )
    return toxicity.train(
        docs_df,
        make_df(spark, LABELS_SCHEMA, train_rows + train_rows[:9] + edge_case_labels),
        CATEGORIES,
    )


def test_per_category_accuracy_on_unseen_texts(spark, model):
    test_rows = [*map(labelled, range(1000, 1300))]
    scores = rows(
        toxicity.score(
            documents(spark, [(row[0], row[-1]) for row in test_rows]), model
        )
    )
    is_correct = (np.array(scores)[:, 1:] >= 0.5) == np.array(
        [row[1:4] for row in test_rows]
    )
    assert is_correct.mean(axis=0).min() >= 0.99
    assert min(model.accuracy.values()) >= 0.99


def test_downstream_classifier_uses_upstream_probabilities(model):
    assert model.chain.links[2].dense_weights[1:].min() > 2


def test_downstream_classifiers_train_on_out_of_fold_probabilities():
    """Each fold's positives share a fold-specific feature, which can only be memorized."""
    folds = np.arange(200) % 5
    y_true = np.arange(200) < 50
    features = Features(200, np.flatnonzero(y_true), folds[y_true].astype(np.int32))
    chain, oof_probs = ClassifierChain.fit(
        features, np.array([y_true, y_true], float), folds, TrainingConfig()
    )
    in_sample_probs = chain.predict(features)[0]
    assert in_sample_probs[y_true].min() > 0.8
    assert oof_probs[0].max() < 0.1
    oof_model = BinaryClassifier.fit(
        features, [oof_probs[0]], y_true * 1.0, TrainingConfig()
    )
    leaky_model = BinaryClassifier.fit(
        features, [in_sample_probs], y_true * 1.0, TrainingConfig()
    )
    assert (
        chain.links[1].dense_weights[1]
        == oof_model.dense_weights[1]
        < leaky_model.dense_weights[1] / 50
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    toxic_suffix_doc = (1, generate_prose(1, 50_000) + " blorg")
    docs_df = documents(
        spark, [*edge_case_rows(), toxic_suffix_doc, (None, labelled(0)[-1] + " snarf")]
    )
    scores = rows(toxicity.score(docs_df, model))
    assert len(scores) == len(edge_case_rows()) + 2
    assert [row[1:] for row in scores if row[0] in (9001, 9002, 9003)] == [
        (0, 0, 0)
    ] * 3
    filtered_df = toxicity.drop_toxic(docs_df, model, ["insult", "threat"])
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df) == rows(documents(spark, edge_case_rows()))


def test_model_trained_without_labels_flags_nothing(spark):
    docs_df = documents(spark, [(1, "blorg")])
    model = toxicity.train(docs_df, make_df(spark, LABELS_SCHEMA, []), CATEGORIES)
    assert model.accuracy == dict.fromkeys(CATEGORIES)
    assert toxicity.drop_toxic(docs_df, model, CATEGORIES).count() == 1
    assert toxicity.score(documents(spark, []), model).count() == 0


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs_df = read_table(spark, folder, "documents")
    labels_df = read_table(spark, folder, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    model = toxicity.train(
        docs_df, labels_df.filter(~is_held_out), ["quality", "toxic"]
    )
    scored_df = toxicity.score(docs_df, model).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    y_true, y_prob = np.array(rows(scored_df, "toxic", "toxic_probability")).T
    # The labels are noisy: about 5% of the texts labelled toxic are harmless.
    assert ((y_prob >= 0.5) == y_true).mean() >= 0.98
    assert y_true[y_prob >= 0.5].mean() >= 0.95
    assert (y_prob[y_true == 1] >= 0.5).mean() >= 0.9
