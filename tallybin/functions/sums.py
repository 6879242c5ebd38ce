"""Deterministic sums of quantities, independent of row order and grouping.

Adding doubles rounds at every step. Here each quantity is split into its nearest integer and a remainder in
billionths. Both parts sum exactly, up to about nine quadrillion units. Unlike with decimals, no quantity overflows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

FRACTION_SCALE = 1e9


def sum_part_names(names: Sequence[str]) -> list[str]:
    """Return the names of the columns produced by `split_sum_parts`, which can be summed in any number of stages."""
    return [*names, *map(_remainder_name, names)]


def split_sum_parts(names: Sequence[str]) -> dict[str, Column]:
    integers = {name: F.rint(name) for name in names}
    return integers | {
        _remainder_name(name): F.rint(
            (F.col(name) - integers[name]) * FRACTION_SCALE
        ).cast("long")
        for name in names
    }


def combine_sum_parts(names: Sequence[str]) -> list[Column]:
    return [
        (F.col(name) + F.col(_remainder_name(name)) / FRACTION_SCALE).alias(name)
        for name in names
    ]


def exact_sum(name: str, window: WindowSpec) -> Column:
    """Sum a column over a window without accumulating rounding error."""
    integer_sum, remainder_sum = (
        F.sum(part).over(window) for part in split_sum_parts([name]).values()
    )
    return integer_sum + remainder_sum / FRACTION_SCALE


def _remainder_name(name: str) -> str:
    return f"{name}_rest"
