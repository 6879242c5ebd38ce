"""Reshaping and summarising DataFrames."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Grouping or sorting this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by(df: DataFrame, keys: Sequence[Column | str], *columns: str) -> DataFrame:
    """Sum `columns` per key, preserving the column names."""
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in columns])


def repartition_by_size(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Repartition `df`, which has at most `max_rows` rows, for grouping or joining on high-cardinality `keys`.

    By default, Spark holds all keys of a file split or shuffle partition in memory at once, and both grow with
    the table. This scales the number of tasks instead. Inputs that fit in one task are returned unchanged.
    """
    if max_rows <= ROWS_PER_TASK:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(max_rows / ROWS_PER_TASK)), *keys)


def row_counts(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return the `row_count` of each table, with the table name in `label_col`."""
    return union_all(
        df.agg(F.lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def collect_records(summary: DataFrame) -> list[dict]:
    """Collect a small, fixed-size summary as dicts in a deterministic order for JSON output."""
    return [row.asDict() for row in sorted(summary.collect(), key=str)]


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row DataFrame `totals` to every row using a scalar subquery."""
    totals_struct = totals.select(F.struct(*totals.columns)).scalar()
    return df.withColumn("_totals", totals_struct).select(*df.columns, "_totals.*")


def with_binary_search(
    df: DataFrame, name: str, array_col: str, predicate: str, max_size: int
) -> DataFrame:
    """Add `name`, the number of elements in the sorted `array_col` that satisfy `predicate`, e.g. "<= value".

    Matching elements must come first. The binary search is unrolled, so it stays in generated code.
    """
    offset, step_exprs = "0", []
    for power in reversed(range(max_size.bit_length())):
        stride = 2**power
        step_col = f"{name}_{power}" if power else name
        step_exprs.append(
            f"{offset} + if(get({array_col}, {offset} + {stride - 1}) {predicate}, {stride}, 0) AS {step_col}"
        )
        offset = step_col
    return df.selectExpr("*", *step_exprs).select(*df.columns, name)


def explode_labelled_rows(schema: str, rows: Mapping) -> Column:
    """Generate one row per label, containing the label and its value or tuple of values, cast to `schema`."""
    return F.inline(_row_array(schema, rows))


def create_literal_frame(spark: SparkSession, schema: str, rows: Mapping) -> DataFrame:
    """Create a small literal DataFrame. Unlike `createDataFrame`, this starts no Python workers.

    See `explode_labelled_rows` for the format of `rows`.
    """
    return spark.range(1, numPartitions=1).select(explode_labelled_rows(schema, rows))


def summarise(
    df: DataFrame, schema: str, aggregates: Mapping, by: Sequence[str] = ()
) -> DataFrame:
    """Compute labelled aggregates, globally or grouped by `by`, in the format of `explode_labelled_rows`.

    Runs in a single pass. Every label appears even if no rows contribute to it.
    """
    return (
        df.groupBy(*by)
        .agg(_row_array(schema, aggregates).alias("rows"))
        .select(*by, F.inline("rows"))
    )


def _row_array(schema: str, rows: Mapping) -> Column:
    def build_struct(label, values) -> Column:
        fields = (label, *values) if isinstance(values, tuple) else (label, values)
        return F.struct([F.lit(field) for field in fields]).cast(f"struct<{schema}>")

    return F.array([build_struct(label, values) for label, values in rows.items()])


def explode_dimensions(df: DataFrame, *dimensions: str) -> DataFrame:
    """Emit each row once for 'all' and once per non-null dimension, adding `dimension` and `group_name`."""
    groups = {"all": "all"} | {name: F.col(name) for name in dimensions}
    exploded = df.select(
        "*", explode_labelled_rows("dimension string, group_name string", groups)
    )
    return exploded.filter(F.col("group_name").isNotNull())


def with_total_row(
    df: DataFrame, label_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Sum `measures` by `label_col` and add an 'all' grand total row, which is present even for empty input."""
    exploded = df.select(
        F.explode(F.array(label_col, F.lit("all"))).alias(label_col),
        *[measures[name].alias(name) for name in measures],
    )
    zero_row = df.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias(label_col), *[F.lit(0).alias(name) for name in measures]
    )
    return sum_by(exploded.unionByName(zero_row), [label_col], *measures).fillna(0)
