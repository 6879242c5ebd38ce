"""Expressions over one article's time series, stored as an array whose length is bounded by the calendar.

Higher-order functions are interpreted, so they are only used once per series. Expressions evaluated once per
forecast origin are unrolled into plain array indexing, which supports code generation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sorted(*fields: Column | str) -> Column:
    """Aggregate a group into an array of structs, sorted by their fields from first to last."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def scan(
    values: Column | str, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return every state of a left fold: element i is the state after i values, so element 0 is `initial`."""
    return F.aggregate(
        values,
        F.array(initial),
        lambda states, value: F.concat(
            states, F.array(step(F.element_at(states, -1), value))
        ),
    )


def running_totals(values: Column | str) -> Column:
    """Return the prefix sums: element i is the sum of the first i values."""
    return scan(values, F.lit(0.0), lambda acc, value: acc + value)


def running_total_diff(totals: str, start: str, end: str) -> Column:
    """Return `totals[end] - totals[start]`, or null if `end` is out of bounds. Arguments are SQL expressions."""
    return F.expr(f"get({totals}, {end}) - {totals}[{start}]")


def trailing_mean(periods: int) -> Column:
    """Return the mean of the last `periods` elements of `units` before index `t`."""
    return (
        F.expr(" + ".join(f"units[t - {lag}]" for lag in range(periods, 0, -1)))
        / periods
    )


def population_stddev(values: Sequence[str], mean: str) -> Column:
    """Return the population standard deviation of a short list of values. Arguments are SQL expressions."""
    return F.sqrt(
        F.expr(" + ".join(f"pow({value} - {mean}, 2)" for value in values))
        / len(values)
    )
