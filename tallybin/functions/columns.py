"""General-purpose aggregate and conditional expressions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def texts(values: Iterable[str]) -> Column:
    """Build an array of string literals."""
    return F.array([F.lit(value) for value in values])


def fill_null(value: Column | str, default) -> Column:
    return F.coalesce(value, F.lit(default))


def clip_lower(value: Column | str, lower_bound) -> Column:
    """Clip `value` to at least `lower_bound`. Nulls also become `lower_bound`."""
    return F.greatest(value, F.lit(lower_bound))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`; 0 if there are none."""
    return fill_null(
        F.sum(value if where is None else F.when(where, column(value))), 0.0
    )


def tally(counts: Column | str, where: Column | None = None) -> Column:
    """Sum integer `counts` over the rows matching `where`; 0 if there are none."""
    return fill_null(
        F.sum(counts if where is None else F.when(where, column(counts))), 0
    )


def share(condition: Column, among: Column | None = None) -> Column:
    """Return the fraction of rows matching `condition`, optionally within `among`; null if no rows are in scope."""
    if among is None:
        return F.try_divide(F.count_if(condition), F.count("*"))
    return F.try_divide(F.count_if(condition & among), F.count_if(among))


def weighted_share(weight: Column | str, condition: Column) -> Column:
    """Return the fraction of total `weight` in rows matching `condition`; null if the total is 0."""
    return F.try_divide(total(weight, condition), F.sum(weight))


def fast_round(value: Column | str, decimals: int) -> Column:
    """Round off floating-point noise cheaply, avoiding the decimal arithmetic of `F.round`."""
    scale = 10.0**decimals
    return F.rint(column(value) * scale) / scale + 0.0


def is_finite(value: Column | str) -> Column:
    """Check whether `value` is finite; false for null, NaN and positive or negative infinity."""
    return fill_null(F.abs(value) < float("inf"), False)


def first_match(conditions: Mapping[str, Column], otherwise=None) -> Column:
    """Return the first label whose condition is true, or `otherwise` if none is."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()],
        F.lit(otherwise)
    )


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up the literal or column for `key` in `mapping`; null if the key is missing."""
    key = column(key)
    return F.coalesce(*[F.when(key == name, value) for name, value in mapping.items()])


def index_of(key: Column | str, labels: Sequence[str]) -> Column:
    """Return the 0-based index of `key` in `labels`."""
    return map_lookup(key, {label: index for index, label in enumerate(labels)})
