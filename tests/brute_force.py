"""Brute-force reference implementations used to validate the distributed metrics."""

import math
from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def column_values(rows: Iterable[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def auc(scores: np.ndarray, labels: np.ndarray) -> float | None:
    """Compute ROC AUC by comparing every positive (booking) with every negative (search)."""
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def class_weights(labels: np.ndarray) -> np.ndarray:
    return np.where(labels == 1, len(labels) / max(labels.sum(), 1), 1.0)


def log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    likelihood = np.maximum(
        np.where(labels == 1, probabilities, 1 - probabilities), 1e-15
    )
    return float(np.average(-np.log(likelihood), weights=class_weights(labels)))


def isotonic_regression(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray, eval_scores: np.ndarray
):
    """Fit isotonic regression with the max-min formula and interpolate at ``eval_scores``."""
    knots, knot_indices = np.unique(scores, return_inverse=True)
    cum_weights = np.append(0, np.bincount(knot_indices, weights).cumsum())
    cum_positives = np.append(0, np.bincount(knot_indices, weights * labels).cumsum())
    fitted = np.zeros(len(knots))
    for start in range(len(knots)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_weights[start + 1 :] - cum_weights[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return np.interp(eval_scores, knots, fitted)


def path(tree: dict, features: dict) -> list[int]:
    """Return the node indices on one event's root-to-leaf decision path in a serialized tree."""
    node_indices = [0]
    while (node := tree["nodes"][node_indices[-1]])["feature"]:
        value = features[node["feature"]]
        if node["threshold"] is not None:
            goes_left = value <= node["threshold"]
        else:
            goes_left = value is not None and value in node["codes"]
        node_indices.append(node["left_child" if goes_left else "right_child"])
    return node_indices


def predict_booking_probability(trees: list[dict], features: dict) -> float:
    margin = sum(
        tree["nodes"][path(tree, features)[-1]]["leaf_value"] for tree in trees
    )
    return 1 / (1 + math.exp(-margin))
