"""Helpers for adding result columns to a DataFrame while preserving its input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.operators.joins import lookup_join


def document_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def document_key() -> Column:
    """Return a null-safe join key that distinguishes different texts with the same id."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to `candidate` until it no longer collides with a column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct `result` as a column."""
    struct_col = unused_column_name(df, "_result")
    return _flatten_struct(df.withColumn(struct_col, result), struct_col)


def join_results(
    df: DataFrame, key: Column, results: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Left join `results` to `df` on `key`. The first column of `results` is its join key and must be unique.

    Unmatched rows get nulls. For skewed keys, `spread_by` names a column that distinguishes rows with the same key
    and is used to distribute them across tasks.
    """
    key_col = unused_column_name(df, "_key")
    struct_col = unused_column_name(df, "_result")
    lookup_df = results.select(
        F.col(results.columns[0]).alias(key_col),
        F.struct(*results.columns[1:]).alias(struct_col),
    )
    if spread_by is None:
        return _flatten_struct(
            df.withColumn(key_col, key).join(lookup_df, key_col, "left").drop(key_col),
            struct_col,
        )
    # Pack each row into a struct so that its column names cannot collide with those used by `lookup_join`.
    packed_df = df.select(
        key.alias(key_col),
        F.col(spread_by).alias("identity"),
        F.struct("*").alias("row"),
    )
    return _flatten_struct(
        lookup_join(packed_df, lookup_df, key_col, identity="identity").select(
            "row.*", struct_col
        ),
        struct_col,
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often `body` or its lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
