"""Sparse logistic regression with counterfactual logit pairing (Garg et al., 2019).

The objective is the sum of the log loss, an elastic net penalty, and the squared logit difference
between each sentence and its counterfactual. It is minimized by coordinate descent.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SWEEPS = 60
TOLERANCE = 1e-3
# Every Nth sweep updates all weights, including those that are currently zero.
FULL_SWEEP_INTERVAL = 10


class TrainingExamples(NamedTuple):
    """Feature ID lists, their labels, and the number of texts with each (features, label) pair."""

    features: pa.ChunkedArray
    labels: np.ndarray
    counts: np.ndarray


class FeatureSwap(NamedTuple):
    """The features that a counterfactual removes and adds, and its penalty weight."""

    lost: Sequence[int]
    gained: Sequence[int]
    weight: float


def fit_paired_logits(
    examples: TrainingExamples,
    swaps: Sequence[FeatureSwap],
    num_features: int,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Fit the model and return the feature weights and bias. Features are updated in ID order."""
    labels = examples.labels.astype(float)
    sample_weights = examples.counts.astype(float)
    penalties = np.array([swap.weight for swap in swaps], float)
    bias_index = num_features
    list_type = pa.list_(pa.int32())
    rows_by_feature = [
        *_build_inverted_index(examples.features, num_features),
        np.arange(len(labels)),
    ]
    removals_by_feature = _build_inverted_index(
        pa.array([swap.lost for swap in swaps], list_type), num_features + 1
    )
    additions_by_feature = _build_inverted_index(
        pa.array([swap.gained for swap in swaps], list_type), num_features + 1
    )
    weights = np.zeros(num_features + 1)
    logits = np.zeros(len(labels))
    logit_diffs = np.zeros(len(swaps))

    def update_weight(feature: int) -> float:
        """Apply a soft-thresholded, clipped Newton step and return its magnitude."""
        rows = rows_by_feature[feature]
        removals = removals_by_feature[feature]
        additions = additions_by_feature[feature]
        probs = 0.5 + 0.5 * np.tanh(logits[rows] / 2)
        gradient = sample_weights[rows] @ (probs - labels[rows]) + l2 * weights[feature]
        gradient += 2 * (
            penalties[additions] @ logit_diffs[additions]
            - penalties[removals] @ logit_diffs[removals]
        )
        hessian = sample_weights[rows] @ (probs * (1 - probs)) + l2
        hessian += 2 * (penalties[additions].sum() + penalties[removals].sum())

        proposed_weight = weights[feature] - gradient / hessian
        if feature != bias_index:
            proposed_weight = np.sign(proposed_weight) * max(
                0.0, abs(proposed_weight) - l1 / hessian
            )
        step = min(1.0, max(-1.0, proposed_weight - weights[feature]))
        weights[feature] += step
        logits[rows] += step
        logit_diffs[additions] += step
        logit_diffs[removals] -= step
        return abs(step)

    for sweep in range(MAX_SWEEPS):
        is_full_sweep = sweep % FULL_SWEEP_INTERVAL == 0
        active_features = (
            range(num_features)
            if is_full_sweep
            else np.flatnonzero(weights[:num_features])
        )
        if (
            max(map(update_weight, [bias_index, *active_features])) < TOLERANCE
            and is_full_sweep
        ):
            break
    return weights[:num_features], float(weights[bias_index])


def _build_inverted_index(
    feature_lists: pa.Array | pa.ChunkedArray, num_features: int
) -> list[np.ndarray]:
    """Map each feature ID to the indices of the lists that contain it."""
    feature_ids = pc.list_flatten(feature_lists).to_numpy()
    rows = (
        pc.list_parent_indices(feature_lists)
        .cast(pa.int32())
        .to_numpy()[feature_ids.argsort(kind="stable")]
    )
    return np.split(rows, np.bincount(feature_ids, minlength=num_features).cumsum())[
        :-1
    ]
