"""Helpers for sparse integer vectors and conversion between Arrow list arrays and numpy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallybin.llm.common.ragged import Ragged, lengths_to_offsets


def sum_by_index(
    indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum `values` by index and return the sorted indices and their sums, omitting zero sums."""
    totals = np.zeros(indices.max(initial=0) + 1, np.int64)
    np.add.at(totals, indices, values)
    nonzero_indices = np.flatnonzero(totals != 0)
    return nonzero_indices, totals[nonzero_indices]


def positions_by_value(values: np.ndarray, min_rows: int = 0) -> Ragged:
    """Build an inverted index with at least `min_rows` rows, in which row i holds the positions of value i."""
    return Ragged(
        np.argsort(values, kind="stable"),
        lengths_to_offsets(np.bincount(values, minlength=min_rows)),
    )


def split_by(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct value of `column`, which must not contain nulls."""
    positions = positions_by_value(batch[column].dictionary_encode().indices.to_numpy())
    return (batch.take(positions[value]) for value in range(len(positions)))


def from_list_array(list_array: pa.Array) -> Ragged:
    return Ragged(
        list_array.flatten().to_numpy(),
        lengths_to_offsets(list_array.value_lengths().to_numpy()),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
