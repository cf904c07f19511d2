"""A chain of logistic regressions on sparse features, one per category.

Each classifier takes the features and the probabilities predicted by the preceding classifiers
(Read et al., "Classifier Chains for Multi-label Classification", 2011). Training uses out-of-fold
probabilities to avoid target leakage: in-sample ones would look more reliable than they are on new
rows, and later classifiers would give them too much weight.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class Features:
    """Sparse binary features for `count` rows in COO format: row `rows[i]` has feature `keys[i]`."""

    count: int
    rows: np.ndarray
    keys: np.ndarray

    def among(self, keys: np.ndarray) -> "Features":
        indices = np.flatnonzero(pc.is_in(self.keys, pa.array(keys)))
        return Features(self.count, self.rows[indices], self.keys[indices])


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Features must meet the minimum row count, G statistic and log odds ratio."""

    folds: int = 5
    most_features: int = 384
    least_rows: int = 3
    least_evidence: float = 12.0
    least_log_odds: float = 1.5
    ridge: float = 0.01
    tolerance: float = 0.01


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class BinaryClassifier:
    """A logistic regression for one category.

    `keys` is sorted ascending. `dense_weights` holds the intercept, followed by one weight per
    preceding classifier's probability.
    """

    keys: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        previous_probs: list[np.ndarray],
        target: np.ndarray,
        config: TrainingConfig,
    ) -> Self:
        """Fit on rows whose `target` is not NaN. If only one class is present, always predict it."""
        is_labelled = ~np.isnan(target)
        is_positive = target == 1
        dense = np.array([np.ones(features.count), *previous_probs])
        if not is_positive.any() or (is_positive == is_labelled).all():
            intercept = 20.0 if is_positive.any() else -20.0
            return cls(
                features.keys[:0], np.zeros(0), intercept * (np.arange(len(dense)) == 0)
            )
        keys, columns = np.unique(features.keys, return_inverse=True)
        rows = features.rows.astype(np.int64)
        num_sparse = len(keys)

        def transpose_dot(row_values: np.ndarray) -> np.ndarray:
            return np.append(
                np.bincount(columns, row_values[rows], num_sparse), dense @ row_values
            )

        def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
            margins = weights[num_sparse:] @ dense + np.bincount(
                rows, weights[columns], features.count
            )
            loss = (np.logaddexp(0, margins) - is_positive * margins) @ is_labelled
            grad = transpose_dot(is_labelled * (_sigmoid(margins) - is_positive))
            return (
                loss + config.ridge * weights @ weights / 2,
                grad + config.ridge * weights,
            )

        scale = 1 / np.sqrt(1 + transpose_dot(is_labelled))
        weights = _minimize_lbfgs(loss_and_grad, scale, config.tolerance)
        return cls(keys, weights[:num_sparse], weights[num_sparse:])

    def predict(
        self, features: Features, previous_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        selected = features.among(self.keys)
        margins = self.dense_weights @ np.array(
            [np.ones(selected.count), *previous_probs]
        )
        weights = self.weights[np.searchsorted(self.keys, selected.keys)]
        return _sigmoid(margins + np.bincount(selected.rows, weights, selected.count))


@dataclass(frozen=True)
class ClassifierChain:
    links: tuple[BinaryClassifier, ...]

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        folds: np.ndarray,
        config: TrainingConfig,
    ) -> tuple[Self, np.ndarray]:
        """Fit the chain and return it with each classifier's out-of-fold probabilities.

        `labels` has a row of 1, 0 or NaN for each category. Each classifier trains only on rows
        labelled for its category. Held-out labels are also excluded from feature selection.
        """
        encoded = pa.array(features.keys).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()

        def count_by_class(target: np.ndarray) -> np.ndarray:
            """Count the negative and positive rows that contain each feature key."""
            by_class = (codes[(target == label)[features.rows]] for label in (0, 1))
            return np.array(
                [
                    np.bincount(class_codes, minlength=len(keys))
                    for class_codes in by_class
                ]
            )

        classifiers, out_of_fold = [], []
        for target in labels:
            # Hold out each fold in turn. The last mask is empty, so the final model uses all rows.
            holdout_masks = [
                *(folds == fold for fold in np.unique(folds)),
                np.zeros(len(target), bool),
            ]
            train_targets = [
                np.where(is_holdout, np.nan, target) for is_holdout in holdout_masks
            ]
            total_counts = count_by_class(target)
            selected_keys = []
            for is_holdout, train_target in zip(
                holdout_masks, train_targets, strict=True
            ):
                holdout_counts = count_by_class(np.where(is_holdout, target, np.nan))
                selected_keys.append(
                    _select_features(
                        keys, total_counts - holdout_counts, train_target, config
                    )
                )
            candidates = features.among(np.concatenate(selected_keys))
            holdout_probs = np.zeros(len(target))
            for is_holdout, train_target, fold_keys in zip(
                holdout_masks, train_targets, selected_keys, strict=True
            ):
                classifier = BinaryClassifier.fit(
                    candidates.among(fold_keys), out_of_fold, train_target, config
                )
                holdout_probs[is_holdout] = classifier.predict(candidates, out_of_fold)[
                    is_holdout
                ]
            classifiers.append(classifier)
            out_of_fold.append(holdout_probs)
        return cls(tuple(classifiers)), np.array(out_of_fold)

    def predict(self, features: Features) -> list[np.ndarray]:
        selected = features.among(
            np.concatenate([classifier.keys for classifier in self.links])
        )
        probabilities = []
        for classifier in self.links:
            probabilities.append(classifier.predict(selected, probabilities))
        return probabilities


def score_features(
    feature_counts: np.ndarray, totals: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return each feature's G statistic, or 0 if the feature fails a selection threshold.

    `feature_counts` holds the number of negative and positive rows that contain each feature, and
    `totals` holds the number of rows in each class.
    """
    totals = np.reshape(totals, (2, 1))
    observed = np.stack([feature_counts, totals - feature_counts])
    expected = observed.sum(axis=1, keepdims=True) * totals / max(totals.sum(), 1)
    statistic = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=(0, 1)
    )
    log_odds = np.log((observed[0] + 0.5) / (observed[1] + 0.5))
    is_discriminative = np.abs(log_odds[1] - log_odds[0]) >= config.least_log_odds
    has_min_support = feature_counts.sum(axis=0) >= config.least_rows
    return statistic * (
        is_discriminative & has_min_support & (statistic >= config.least_evidence)
    )


def _select_features(
    keys: np.ndarray,
    feature_counts: np.ndarray,
    target: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Return the most discriminative feature keys, breaking ties by the smaller key."""
    scores = score_features(
        feature_counts, np.array([np.sum(target == 0), np.sum(target == 1)]), config
    )
    top_idx = np.lexsort((keys, -scores))[: config.most_features]
    return keys[top_idx[scores[top_idx] > 0]]


def _minimize_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    scale: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise a strictly convex loss by L-BFGS. `scale` estimates the inverse Hessian diagonal."""
    point = np.zeros(len(scale))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = loss_and_grad(point)
    while np.abs(grad).max() > tolerance:
        direction, alphas = grad.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction *= scale
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ (scale * grad_diff))
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        while (trial := loss_and_grad(point - direction))[
            0
        ] > loss - 1e-4 * grad @ direction:
            direction /= 2
        history.append((-direction, trial[1] - grad))
        point, (loss, grad) = point - direction, trial
    return point


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
