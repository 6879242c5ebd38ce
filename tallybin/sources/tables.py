"""Read and validate source tables stored as Parquet, staged tables or CSV extracts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallybin.sources.bucketed import read_staged
from tallybin.sources.extracts import read_extract
from tallybin.sources.schemas import SCHEMAS, STAGING_COLUMN_RENAMES
from tallybin.sources.storage import exists


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return any(
        exists(spark, f"{data_dir}/{table}{suffix}")
        for suffix in (".parquet", "", ".csv")
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the declared columns from `<table>.parquet`, falling back to staged folder `<table>`, then `<table>.csv`."""
    path = f"{data_dir}/{table}"
    if exists(spark, f"{path}.parquet"):
        return spark.read.schema(SCHEMAS[table]).parquet(f"{path}.parquet")
    if exists(spark, path):
        columns = StructType.fromDDL(SCHEMAS[table]).names
        renames = STAGING_COLUMN_RENAMES.get(table, {})
        return (
            read_staged(spark, path)
            .select([renames.get(name, name) for name in columns])
            .toDF(*columns)
        )
    if exists(spark, f"{path}.csv"):
        return read_extract(spark, data_dir, table, SCHEMAS[table])
    raise FileNotFoundError(f"{data_dir} holds no table {table}")


def check_schemas(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> None:
    """Raise `SchemaMismatchError` if any declared column is missing or has the wrong type.

    Reading with an explicit schema would silently return nulls for a missing column.
    """
    mismatches = []
    for table in tables:
        path = f"{data_dir}/{table}.parquet"
        dtypes = dict(
            (
                spark.read.parquet(path)
                if exists(spark, path)
                else read_table(spark, data_dir, table)
            ).dtypes
        )
        for field in StructType.fromDDL(SCHEMAS[table]):
            expected_type = field.dataType.simpleString()
            actual_type = dtypes.get(field.name, "missing")
            if actual_type != expected_type:
                mismatches.append(
                    f"{table}.{field.name} is {actual_type}, expected {expected_type}"
                )
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
