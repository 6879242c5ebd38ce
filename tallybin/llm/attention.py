"""A single-block causal self-attention language model in numpy (Vaswani et al., 2017).

The output layer is a two-level hierarchical softmax, first over token classes and then within a class (Goodman, 2001).
This gives an exact distribution over the full vocabulary at the cost of two small matrix products per token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallybin.llm.common.ragged import Ragged, lengths_to_offsets, concat_ranges

# Logits are clipped to this magnitude so that their exponentials neither overflow nor underflow.
LOGIT_LIMIT = 15.0

# Batch sizes, in windows, for the attention block (whose arrays should fit in the CPU cache) and the output layer.
ATTENDED_AT_ONCE, DECIDED_AT_ONCE = 128, 512

# Maximum number of tokens per class, and approximate maximum number of logits in memory at once.
LARGEST_CLASS, LOGITS_AT_ONCE = 8192, 2**16

# Learning rate multiplier for the weights shared by all tokens, whose first updates would otherwise overshoot.
SHARED_RATE = 0.25


@dataclass(frozen=True)
class NetworkConfig:
    """A window holds `window` tokens. The first `overlap` are context, already scored by the previous window."""

    width: int = 16
    hidden: int = 16
    window: int = 24
    overlap: int = 8


class FrequencyClasses(NamedTuple):
    """Hierarchical softmax layout. The output units are the tokens by descending frequency, then the classes."""

    chances: np.ndarray
    """Unigram probability of each token."""
    numbers: np.ndarray
    """Class id of each token."""
    seats: np.ndarray
    """Index of each token within its class."""
    bounds: list[int]
    """Offsets into the output units: the start of each class's tokens, the start of the classes, and the end."""
    shares: np.ndarray
    """Prior probability of each output unit within its softmax, based only on token counts."""


class Windows(NamedTuple):
    inputs: np.ndarray
    targets: np.ndarray
    """The next token for each input position after the overlap, or -1 past the end of the text."""
    owners: np.ndarray

    def take(self, rows) -> "Windows":
        return Windows(*(field[rows] for field in self))


def build_frequency_classes(counts: np.ndarray) -> FrequencyClasses:
    """Bin tokens into frequency classes, given one positive count per token.

    The square roots of the token probabilities sum to about 1 in each class, which minimizes the number of logits
    computed per token of text (Zweig and Makarychev, 2013).
    """
    order = np.argsort(-counts, kind="stable")
    probs = counts[order] / counts.sum()
    bins = np.floor(np.cumsum(np.maximum(np.sqrt(probs), 1 / LARGEST_CLASS)))
    _, starts, sorted_class_ids = np.unique(
        bins, return_index=True, return_inverse=True
    )
    class_probs = np.bincount(sorted_class_ids, probs)
    ranks = np.argsort(order)
    offsets = [*starts.tolist(), len(counts), len(counts) + len(class_probs)]
    priors = np.append(probs / class_probs[sorted_class_ids], class_probs).astype(
        np.float32
    )
    class_ids = sorted_class_ids[ranks].astype(np.min_scalar_type(len(class_probs)))
    return FrequencyClasses(
        probs[ranks], class_ids, ranks - starts[class_ids], offsets, priors
    )


def build_windows(tokens: Ragged, config: NetworkConfig, eos_id: int) -> Windows:
    """Build overlapping windows in which each token is a target exactly once. Texts are left-padded with `eos_id`."""
    stride = config.window - config.overlap
    counts = -(-tokens.lengths // stride)
    offsets = lengths_to_offsets(counts * stride + config.overlap + 1)
    stream = np.full(offsets[-1] + config.window + 1, -1, np.int32)
    stream[concat_ranges(offsets[:-1], np.full(len(tokens), config.overlap + 1))] = (
        eos_id
    )
    stream[concat_ranges(offsets[:-1] + config.overlap + 1, tokens.lengths)] = (
        tokens.values
    )
    doc_indices = np.repeat(np.arange(len(tokens)), counts)
    spans = np.lib.stride_tricks.sliding_window_view(stream, config.window + 1)
    spans = spans[offsets[doc_indices] + concat_ranges(0, counts) * stride]
    return Windows(
        np.maximum(spans[:, :-1], 0), spans[:, config.overlap + 1 :], doc_indices
    )


class Network:
    """The language model. All parameters are rows of one `weights` matrix, which allows sparse row updates."""

    def __init__(
        self,
        config: NetworkConfig,
        classes: FrequencyClasses,
        weights: np.ndarray | None = None,
        seed: int = 0,
    ):
        self.shape = config
        self.classes = classes
        width = config.width
        sizes = {
            "options": len(classes.shares),
            "tokens": len(classes.seats),
            "places": config.window,
        }
        sizes |= {
            "query": width,
            "key": width,
            "value": width,
            "expand": config.hidden,
            "contract": config.hidden,
        }
        offsets = lengths_to_offsets(list(sizes.values())).tolist()
        self.rows = {name: slice(*span) for name, span in zip(sizes, pairwise(offsets))}
        *self.rivals, self.all_classes = (
            slice(*span) for span in pairwise(classes.bounds)
        )
        self.shared = slice(self.rows["places"].start, None)
        if weights is None:
            # Zero output weights make the untrained network equivalent to the unigram model.
            weights = (
                np.random.default_rng(seed).standard_normal(
                    (offsets[-1], width), np.float32
                )
                / width**0.5
            )
            weights[self.rows["options"]] = 0
        self.weights = weights
        self.visible = np.tri(config.window, dtype=weights.dtype)[config.overlap :]

    def __getitem__(self, name: str) -> np.ndarray:
        return self.weights[self.rows[name]]

    @property
    def end_id(self) -> int:
        """The end-of-sequence (EOS) token id, which is the last in the vocabulary."""
        return len(self.classes.seats) - 1

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log-probability of each window's targets."""
        log_probs = np.zeros(len(windows.owners))
        priors = self.classes.shares
        for rows in _batch_slices(0, len(log_probs), DECIDED_AT_ONCE):
            inputs, targets, _ = windows.take(rows)
            batches = _batch_slices(0, len(inputs), ATTENDED_AT_ONCE)
            output = np.concatenate(
                [self._forward(inputs[batch])["output"] for batch in batches]
            )
            positions, softmaxes = self._softmaxes(targets)
            states = output.take(positions, axis=0)
            probs = self.classes.chances.take(targets.take(positions))
            for units, batch, _, flat_indices in softmaxes:
                exp_logits = _clipped_exp(self.weights[units] @ states[batch].T)
                probs[batch] *= exp_logits.take(flat_indices) / (
                    priors[units] @ exp_logits
                )
            log_probs[rows] = np.bincount(
                positions // targets.shape[1], np.log(probs), len(targets)
            )
        return log_probs

    def train(
        self, windows: Windows, learning_rate: float, batch_windows: int, seed: int
    ) -> None:
        """Run one epoch of row-wise AdaGrad over the windows, shuffled with `seed`."""
        order = np.random.default_rng(seed).permutation(len(windows.owners))
        sum_squares = np.full(len(self.weights), self.shape.width, np.float32)
        learning_rates = np.full_like(
            sum_squares, learning_rate * self.shape.width**0.5
        )
        learning_rates[self.shared] *= SHARED_RATE
        for batch in _batch_slices(0, len(order), batch_windows):
            for rows, gradient in self.gradients(windows.take(order[batch])):
                sum_squares[rows] = sums = sum_squares[rows] + np.einsum(
                    "nd,nd->n", gradient, gradient
                )
                gradient *= (learning_rates[rows] / np.sqrt(sums))[:, None]
                self.weights[rows] += gradient

    def gradients(self, windows: Windows) -> list[tuple]:
        """Return the gradient of the windows' log-probability as (distinct rows of `weights`, values) pairs."""
        activations = self._forward(windows.inputs)
        width = self.shape.width
        batch_shape = (len(windows.inputs), -1, width)
        d_output, d_output_weights = self._output_gradients(
            activations["output"], windows.targets
        )

        d_hidden = d_output @ _transpose_copy(self["contract"])
        d_hidden *= activations["inner"] > 0
        d_residual = d_output + d_hidden @ self["expand"]
        d_context = (d_residual @ _transpose_copy(self["value"])).reshape(batch_shape)
        d_logits = d_context @ activations["inputs"].mT
        d_logits -= np.einsum(
            "bqd,bqd->bq", d_context, activations["context"].reshape(batch_shape)
        )[..., None]
        d_logits *= activations["attention"]
        d_queries = (d_logits @ activations["inputs"]).reshape(-1, width)
        d_query_key = activations["own"].T @ d_queries / width**0.5
        d_inputs = (
            activations["attention"].mT @ d_context
            + d_logits.mT @ activations["probes"]
        )
        d_inputs[:, self.shape.overlap :] += (
            d_residual + d_queries @ _transpose_copy(self._match())
        ).reshape(batch_shape)

        d_shared = [
            d_inputs.sum(axis=0),
            d_query_key @ self["key"],
            d_query_key.T @ self["query"],
            activations["context"].T @ d_residual,
            d_hidden.T @ activations["mixed"],
            activations["inner"].T @ d_output,
        ]
        d_tokens = _sum_by_row(
            self.rows["tokens"].start + windows.inputs.ravel(),
            d_inputs.reshape(-1, width),
        )
        return [*d_output_weights, d_tokens, (self.shared, np.concatenate(d_shared))]

    def _output_gradients(
        self, output: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return the gradients for the block's `output` and for the output weights, the latter as in `gradients`."""
        positions, softmaxes = self._softmaxes(targets)
        states = output.take(positions, axis=0)
        priors = self.classes.shares
        d_states = np.zeros((len(positions) + 1, self.shape.width), output.dtype)
        d_weights = {}
        for units, batch, labels, flat_indices in softmaxes:
            unit_weights = self.weights[units]
            batch_states = states[batch]
            unit_priors = priors[units]
            # These errors are divided by the priors, which are multiplied back in on the smaller arrays.
            errors = _clipped_exp(unit_weights @ batch_states.T)
            errors *= -1 / (unit_priors @ errors)
            errors.ravel()[flat_indices] += 1 / unit_priors.take(labels)
            d_states[batch] += errors.T @ (unit_priors[:, None] * unit_weights)
            previous = d_weights.get(units.start)
            d_weights[units.start] = (
                errors @ batch_states
                if previous is None
                else previous + errors @ batch_states
            )
        # Padding positions past the end of a text map to the last row, which stays zero.
        inverse = np.full(len(output), len(positions))
        inverse[positions] = np.arange(len(positions))
        return d_states.take(inverse, axis=0), [
            (rows, priors[rows, None] * block)
            for rows, block in _merge_adjacent_blocks(d_weights)
        ]

    def _softmaxes(self, targets: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Return the non-padding positions, sorted by target class, and the softmax batches needed to score them.

        Each batch holds a slice of output units, a slice of those positions, the label for each position, and the
        flat indices of the labels in a (units, positions) matrix.
        """
        positions = np.flatnonzero(targets >= 0)
        class_ids = self.classes.numbers.take(targets.take(positions))
        order = np.argsort(class_ids, kind="stable")
        offsets = lengths_to_offsets(np.bincount(class_ids)).tolist()
        positions, columns = positions.take(order), np.arange(len(positions))
        token_labels = self.classes.seats.take(targets.take(positions))
        softmaxes = [
            (units, span, token_labels)
            for units, span in zip(self.rivals, pairwise(offsets))
        ]
        softmaxes.append(
            (
                self.all_classes,
                (0, len(positions)),
                class_ids.take(order).astype(np.intp),
            )
        )
        return positions, [
            (
                units,
                batch,
                labels[batch],
                labels[batch] * (batch.stop - batch.start)
                + columns[: batch.stop - batch.start],
            )
            for units, span, labels in softmaxes
            for batch in _batch_slices(
                *span, LOGITS_AT_ONCE // (units.stop - units.start)
            )
        ]

    def _match(self) -> np.ndarray:
        """Fuse the query and key projections into one matrix to avoid a separate product for the keys."""
        return self["query"] @ self["key"].T / self.shape.width**0.5

    def _forward(self, token_ids: np.ndarray) -> dict[str, np.ndarray]:
        """Apply causal attention and a feed-forward layer, with residual connections, to positions after the overlap."""
        width = self.shape.width
        inputs = self["tokens"].take(token_ids, axis=0) + self["places"]
        query_inputs = inputs[:, self.shape.overlap :].reshape(-1, width)
        queries = (query_inputs @ self._match()).reshape(len(token_ids), -1, width)
        attention = _clipped_exp(queries @ inputs.mT)
        attention *= self.visible
        attention *= (1 / np.einsum("bqk->bq", attention))[..., None]
        context = (attention @ inputs).reshape(-1, width)
        residual = query_inputs + context @ self["value"]
        hidden = residual @ _transpose_copy(self["expand"])
        hidden.clip(0, np.inf, out=hidden)
        output = residual + hidden @ self["contract"]
        return {
            "inputs": inputs,
            "own": query_inputs,
            "probes": queries,
            "attention": attention,
            "context": context,
            "mixed": residual,
            "inner": hidden,
            "output": output,
        }


def _batch_slices(start: int, stop: int, size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    )


def _transpose_copy(matrix: np.ndarray) -> np.ndarray:
    """Return a contiguous copy of the transpose, so that BLAS need not pack the other, much larger operand."""
    return np.ascontiguousarray(matrix.T)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=logits), out=logits)


def _merge_adjacent_blocks(
    blocks: dict[int, np.ndarray],
) -> Iterator[tuple[slice, np.ndarray]]:
    """Merge adjacent row blocks, keyed by start row, into (slice, values) pairs. Consumes `blocks`."""
    while blocks:
        start = stop = next(iter(blocks))
        adjacent = []
        while stop in blocks:
            adjacent.append(blocks.pop(stop))
            stop += len(adjacent[-1])
        yield slice(start, stop), np.concatenate(adjacent)


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `rows` and the sum of `values` for each."""
    packed_keys = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows)))
    rows = packed_keys >> 32
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    return rows[starts], np.add.reduceat(
        values.take(packed_keys & 0xFFFFFFFF, axis=0), starts
    )
