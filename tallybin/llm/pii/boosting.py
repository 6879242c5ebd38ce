"""Gradient-boosted trees for binary classification (Friedman, 2001), with Newton steps for the leaf values."""

from typing import NamedTuple

import numpy as np

SHRINKAGE = 0.4
LEAF_PENALTY = 1.0
MIN_GAIN = 1.0


class Split(NamedTuple):
    """A tree node that routes rows with a feature value <= `bound` to `below`. Leaves are log-odds increments."""

    feature: int
    bound: float
    below: "Split | float"
    above: "Split | float"


def boost(
    features: np.ndarray,
    counts: np.ndarray,
    positives: np.ndarray,
    num_trees: int,
    max_depth: int,
) -> list:
    """Fit trees that predict log-odds from distinct `features` rows, their `counts` and their number of `positives`."""
    values, codes = zip(
        *(np.unique(column, return_inverse=True) for column in features.T)
    )
    num_bins = max(map(len, values))
    bin_indices = np.stack(codes, axis=1) + num_bins * np.arange(len(values))
    log_odds = np.zeros(len(features))

    def cumulative_histogram(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each feature and value, sum `weights` over the rows at or below that value."""
        histogram = np.bincount(
            bin_indices[rows].ravel(),
            weights[rows].repeat(len(values)),
            num_bins * len(values),
        )
        return histogram.reshape(-1, num_bins).cumsum(axis=1)

    def grow_tree(
        rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
    ) -> Split | float:
        residual = residuals[rows].sum()
        hessian = hessians[rows].sum()
        if depth:
            left_residual = cumulative_histogram(residuals, rows)
            left_hessian = cumulative_histogram(hessians, rows)
            gains = (
                _newton_gain(left_residual, left_hessian)
                + _newton_gain(residual - left_residual, hessian - left_hessian)
                - _newton_gain(residual, hessian)
            )
            feature, code = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, code] > MIN_GAIN:
                is_left = codes[feature][rows] <= code
                children = [
                    grow_tree(side, residuals, hessians, depth - 1)
                    for side in (rows[is_left], rows[~is_left])
                ]
                return Split(int(feature), float(values[feature][code]), *children)
        leaf_value = float(SHRINKAGE * residual / (hessian + LEAF_PENALTY))
        log_odds[rows] += leaf_value
        return leaf_value

    trees = []
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        all_rows = np.arange(len(features))
        trees.append(
            grow_tree(
                all_rows,
                positives - counts * probs,
                counts * probs * (1 - probs),
                max_depth,
            )
        )
    return trees


def _newton_gain(residual, hessian):
    """Return twice the loss reduction from a Newton step on a set of rows."""
    return residual**2 / (hessian + LEAF_PENALTY)
