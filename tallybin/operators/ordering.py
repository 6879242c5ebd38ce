"""Ranks, running totals, lags and exact quantiles over groups of any size.

A window function processes each group in a single task. These operators range-partition the rows into slices of
roughly equal size, so a large group spans many slices. The window is evaluated per slice, after prepending a
carry-over row that holds the state needed from the preceding slices.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null
from tallybin.operators.frames import sum_by, union_all
from tallybin.sources.storage import materialize

SLICE_COLUMN = "_slice"
IS_ROW_COLUMN = "_is_row"


def _range_partition(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition `frame` and tag each row with its slice ID.

    The result is materialized because range bounds are sampled, so recomputing could partition rows differently.
    """
    partitioned = frame.repartitionByRange(*group, *order)
    return materialize(
        partitioned.withColumns(
            {SLICE_COLUMN: F.spark_partition_id(), IS_ROW_COLUMN: F.lit(True)}
        )
    )


def _slice_window(group: Sequence[str], order: Sequence[Column | str]):
    """Return a window per group and slice. The carry-over row has a null `IS_ROW_COLUMN`, so it sorts first."""
    return Window.partitionBy(*group, SLICE_COLUMN).orderBy(IS_ROW_COLUMN, *order)


def with_running_totals(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """For each weight, add its running total including the current row as `<name>` and group total as `<name>_total`.

    `order` must uniquely identify the rows within a group.
    """
    partitioned = _range_partition(frame.withColumns(dict(weights)), group, order)
    group_window = Window.partitionBy(IS_ROW_COLUMN, *group)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_over = sum_by(
        partitioned, [IS_ROW_COLUMN, *group, SLICE_COLUMN], *weights
    ).select(
        *group,
        SLICE_COLUMN,
        *[
            fill_null(F.sum(name).over(preceding_window), 0).alias(name)
            for name in weights
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in weights],
    )
    running_window = _slice_window(group, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {name: F.sum(name).over(running_window) for name in weights}
    group_totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in weights
    }
    return (
        union_all([partitioned, carry_over])
        .withColumns(running_totals | group_totals)
        .filter(IS_ROW_COLUMN)
        .drop(SLICE_COLUMN, IS_ROW_COLUMN)
    )


def with_rank(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add the 1-based row number within the group as `<name>` and the group size as `<name>_total`."""
    return with_running_totals(frame, group, order, {name: F.lit(1)})


def with_previous(
    frame: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row in the group, or null for the first row."""
    partitioned = _range_partition(frame, group, order)
    last_row = F.max(F.struct(*dict.fromkeys([*group, *order, *columns])))
    next_slice = F.lead(SLICE_COLUMN).over(
        Window.partitionBy(IS_ROW_COLUMN).orderBy(SLICE_COLUMN)
    )
    carry_over = (
        partitioned.groupBy(IS_ROW_COLUMN, SLICE_COLUMN)
        .agg(last_row.alias("last"))
        .select("last.*", next_slice.alias(SLICE_COLUMN))
    )
    previous = F.lag(F.struct(*columns)).over(_slice_window(group, order))
    return (
        union_all([partitioned, carry_over])
        .withColumn("previous", previous)
        .filter(IS_ROW_COLUMN)
        .drop(SLICE_COLUMN, IS_ROW_COLUMN)
    )


def value_counts(frame: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Return each group's distinct values as `value`, with their counts as `rows`."""
    return frame.groupBy(*group, F.col(value).alias("value")).agg(
        F.count("*").alias("rows")
    )


def compute_quantiles(
    frame: DataFrame, group: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of non-null values, one row per group and one column per level.

    The built-in `percentile` holds all distinct values of a group in one task's memory. That is fine for
    whole-day values, whose cardinality is bounded by the calendar. Use this operator for everything else.
    """
    return compute_quantiles_from_counts(
        value_counts(frame, group, value), group, levels
    )


def compute_quantiles_from_counts(
    counts: DataFrame, group: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles like `compute_quantiles`, from data already in the `value_counts` format."""
    non_null_counts = counts.filter(F.col("value").isNotNull()).select(
        *group, "value", "rows"
    )
    cumulative_counts = with_running_totals(
        non_null_counts, group, ["value"], {"rows": F.col("rows")}
    )
    return cumulative_counts.groupBy(*group).agg(
        *[_quantile(level).alias(name) for name, level in levels.items()]
    )


def _quantile(level: float) -> Column:
    """Build the aggregate expression for the quantile at `level`.

    Positions use integer arithmetic, so a quantile that falls on a data point returns exactly that value.
    """
    numerator, denominator = (
        Fraction(level).limit_denominator(10_000).as_integer_ratio()
    )
    position = f"{numerator} * (rows_total - 1)"
    lower = f"min(if(rows * {denominator} > {position}, value, null))"
    upper = f"min(if((rows - 1) * {denominator} >= {position}, value, null))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * (max({position}) % {denominator} / {denominator})"
    )
