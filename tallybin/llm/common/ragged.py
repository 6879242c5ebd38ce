"""Ragged arrays: variable-length numeric lists stored flat to allow vectorized numpy operations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths.take(indices)
        return Ragged(
            self.values.take(concat_ranges(self.bounds.take(indices), lengths)),
            lengths_to_offsets(lengths),
        )

    def take_or(self, indices: np.ndarray, fallback: "Ragged") -> "Ragged":
        """Like `take`, but each negative index selects the next row of `fallback`."""
        selected = self.take(indices[indices >= 0])
        combined = Ragged(
            np.append(selected.values, fallback.values),
            lengths_to_offsets(np.append(selected.lengths, fallback.lengths)),
        )
        return combined.take(
            np.where(
                indices >= 0,
                np.cumsum(indices >= 0),
                len(selected) + np.cumsum(indices < 0),
            )
            - 1
        )

    def look_up(self, table: np.ndarray) -> "Ragged":
        """Map each value to `table[value]`, preserving row boundaries."""
        return Ragged(table.take(self.values, axis=0), self.bounds)

    def expand(self, table: "Ragged") -> "Ragged":
        """Flat-map each value to the list `table[value]` within its row."""
        expanded = table.take(self.values)
        return Ragged(expanded.values, expanded.bounds[self.bounds])

    def followed_by(self, value: int) -> "Ragged":
        return Ragged(
            np.insert(self.values, self.bounds[1:], value),
            lengths_to_offsets(self.lengths + 1),
        )

    def sums(self, dtype=None) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        is_nonempty = self.lengths > 0
        totals = np.zeros(
            (len(self), *self.values.shape[1:]), dtype or self.values.dtype
        )
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.bounds[:-1][is_nonempty], dtype=dtype
        )
        return totals


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(flags: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start offset and exclusive end offset of each run of true values within a row."""
    continues_run = np.concatenate(
        [[False], flags.values[1:] & flags.values[:-1], [False]]
    )
    continues_run[flags.bounds] = False
    size = len(flags.values)
    starts = np.flatnonzero(flags.values & ~continues_run[:size])
    ends = np.flatnonzero(flags.values & ~continues_run[1 : size + 1]) + 1
    return np.searchsorted(flags.bounds, starts, side="right") - 1, starts, ends


def to_byte_view(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of each string or binary value."""
    _, offset_buffer, data_buffer = texts.buffers()
    if not len(texts):
        return Ragged(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return Ragged(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string array from a `data` buffer and its `offsets`."""
    offset_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )
