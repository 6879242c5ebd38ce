"""Helpers for running NumPy code on executors in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.llm.common.ragged import to_byte_view
from tallybin.sources.shipping import distribute_package

# Target bytes of text per slice. A text that exceeds this gets its own slice.
SLICE_BYTES = 2 << 20


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices containing about `target_bytes` of text each."""
    offsets, start = to_byte_view(texts).bounds, 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + target_bytes, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of texts. `func` must return one value per text."""
    distribute_package(spark)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_bytes(texts)] or [func(texts)]
        )

    return F.arrow_udf(apply_to_slices, return_type)


def map_batches(df: DataFrame, func: Callable, schema) -> DataFrame:
    """Distribute this package to the executors, then apply `func` with `mapInArrow`."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    text_col: str,
    func: Callable,
    schema,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Slice the rows by the byte size of `text_col` and map each slice to one output batch with `func`."""

    def apply_to_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[rows])
            for batch in batches
            for rows in slice_by_bytes(batch[text_col], target_bytes)
        )

    return map_batches(df, apply_to_slices, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable,
    schema,
    rows: int = 1,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to sorted batches of complete groups, adding groups to a batch until it reaches `rows` rows.

    Unlike `applyInArrow`, this has no per-group overhead, so it scales to millions of small groups. `keys` must be
    non-null integer columns, and the caller must ensure that no group is large.
    """

    def apply_to_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            offset = 0
            starts = group_starts(batch, keys)
            while (next_group := np.searchsorted(starts, offset + rows)) < len(starts):
                yield func(batch[offset : starts[next_group]])
                offset = starts[next_group]
            pending = [batch[offset:]]
        yield from map(func, pending)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        apply_to_groups,
        schema,
    )


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group of consecutive rows with equal `keys`."""
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1])
