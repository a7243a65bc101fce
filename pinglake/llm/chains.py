"""Logistic classifier chains, based on Read et al., "Classifier chains for multi-label classification" (2011).

Each classifier predicts one label from the features and the predicted probabilities of the preceding labels. It is
trained on *out-of-fold* probabilities, each produced by a model that was not fitted on that row. This avoids target
leakage: the weights reflect how well the preceding classifiers perform on unseen documents, not on their training data.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-4


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]


def _compute_margins(
    features: SparseFeatures, previous_probs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each row's logit. ``weights`` has one entry per feature, then one per preceding label, then the intercept."""
    n_rows, n_columns = features.shape
    weighted_sums = np.bincount(
        features.row, features.value * weights[features.column], n_rows
    )
    return weighted_sums + previous_probs @ weights[n_columns:-1] + weights[-1]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _descent_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over the latest (step, gradient delta) pairs."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def _fit_logistic(
    features: SparseFeatures,
    previous_probs: np.ndarray,
    targets: np.ndarray,
    train_mask: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights that minimise the log loss on the ``train_mask`` rows plus ``l2_penalty / 2 * ||weights||^2``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = _compute_margins(features, previous_probs, weights)
        errors = (_sigmoid(margins) - targets) * train_mask
        feature_gradient = np.bincount(
            features.column, features.value * errors[features.row], features.shape[1]
        )
        loss = (
            np.logaddexp(0, margins) - targets * margins
        ) @ train_mask + l2_penalty / 2 * weights @ weights
        return (
            loss,
            np.concatenate((feature_gradient, errors @ previous_probs, [errors.sum()]))
            + l2_penalty * weights,
        )

    weights, history = np.zeros(features.shape[1] + previous_probs.shape[1] + 1), []
    loss, gradient = objective(weights)
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(gradient) <= _TOLERANCE * (1 + train_mask.sum()):
            break
        step = _descent_direction(gradient, history)
        while (trial_result := objective(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step = step / 4
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (step, trial_result[1] - gradient),
        ]
        weights, (loss, gradient) = weights + step, trial_result
    return weights


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain. ``links`` holds each classifier's weights in chain order."""

    links: tuple[np.ndarray, ...]

    def predict(self, features: SparseFeatures) -> np.ndarray:
        """Predict one probability per row and label."""
        probs = np.empty((features.shape[0], 0))
        for weights in self.links:
            probs = np.column_stack(
                (probs, _sigmoid(_compute_margins(features, probs, weights)))
            )
        return probs


def fit_classifier_chain(
    features: SparseFeatures,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    l2_penalty: float,
) -> tuple[ClassifierChain, np.ndarray]:
    """Fit one classifier per column of ``targets`` (0, 1, or NaN if unlabelled). ``fold_ids`` gives each row's fold.

    Returns the chain and the out-of-fold probabilities, which can be used to estimate its accuracy.
    """
    links = []
    oof_probs = np.empty((features.shape[0], 0))
    for target in targets.T:
        is_labelled = ~np.isnan(target)
        target = np.nan_to_num(target)
        held_out_probs = np.empty(len(target))
        for fold_id in np.unique(fold_ids):
            weights = _fit_logistic(
                features,
                oof_probs,
                target,
                is_labelled & (fold_ids != fold_id),
                l2_penalty,
            )
            held_out_probs[fold_ids == fold_id] = _sigmoid(
                _compute_margins(features, oof_probs, weights)
            )[fold_ids == fold_id]
        links.append(
            _fit_logistic(features, oof_probs, target, is_labelled, l2_penalty)
        )
        oof_probs = np.column_stack((oof_probs, held_out_probs))
    return ClassifierChain(tuple(links)), oof_probs
