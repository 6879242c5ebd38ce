"""Forward-backward for a linear-chain conditional random field with the tags 0 and 1 (Lafferty et al., 2001).

With two tags, a message is a scalar r (the odds of tag 1), and each step maps it to (a r + b) / (c r + 1). These maps
compose, so a parallel prefix scan computes all messages for any number of sequences in O(log n) array operations.
Every sequence has an implicit start and end tag of 0.
"""

from typing import NamedTuple

import numpy as np

from tallybin.llm.common.ragged import Ragged

# Clipping bound for logits: large enough to make a tag effectively certain, small enough to avoid overflow in products of odds.
SATURATION_LOGIT = 40.0


class Marginals(NamedTuple):
    tags: np.ndarray
    """Marginal probability of tag 1 for each token."""
    transitions: np.ndarray
    """Expected transition count for each pair of tags, summed over all sequences."""


def forward_backward(scores: Ragged, transitions: np.ndarray) -> Marginals:
    """Compute marginals. `scores` holds each sequence's per-token logits of tag 1; `transitions[i, j]` scores i -> j."""
    odds = np.exp(np.clip(scores.values, -SATURATION_LOGIT, SATURATION_LOGIT))
    potentials = np.exp(transitions)
    n_tokens = len(odds)
    non_empty = scores.lengths > 0
    first_indices = scores.bounds[:-1][non_empty]
    last_indices = scores.bounds[1:][non_empty] - 1
    forward = _forward_messages(odds, potentials, first_indices)
    backward = _forward_messages(odds[::-1], potentials.T, n_tokens - 1 - last_indices)[
        ::-1
    ]
    posterior_odds = forward * backward / odds
    tag_probs = posterior_odds / (1 + posterior_odds)

    next_weights = potentials[1, 1] * np.roll(backward, -1)
    next_weights[last_indices] = 0
    count_11 = tag_probs @ (next_weights / (potentials[1, 0] + next_weights))
    count_10 = tag_probs.sum() - count_11
    count_00 = n_tokens + len(scores) - count_11 - 2 * count_10
    return Marginals(tag_probs, np.array([[count_00, count_10], [count_10, count_11]]))


def _forward_messages(
    odds: np.ndarray, potentials: np.ndarray, first_indices: np.ndarray
) -> np.ndarray:
    """Return the odds of tag 1 at each token, given its sequence up to and including that token."""
    potentials = potentials / potentials[0, 0]
    a = odds * potentials[1, 1]
    b = odds * potentials[0, 1]
    c = np.full(len(odds), potentials[1, 0])
    a[first_indices] = c[first_indices] = 0
    return _solve_recurrence(a, b, c)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return all iterates of r -> (a r + b) / (c r + 1) from r = 0 by recursively composing adjacent maps."""
    if len(a) < 2:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty(len(a))
    values[0] = b[0]
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values
