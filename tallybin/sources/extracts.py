"""Read and write ERP CSV extracts: header row, ISO dates, True/False booleans, doubled quotes, empty nulls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from tallybin.sources.quoted_lines import read_records
from tallybin.sources.storage import get_max_file_size

OPERATIONAL_TABLES = (
    "inventory_transactions",
    "item_master",
    "supplier_master",
    "purchase_orders",
    "production_orders",
    "bill_of_materials",
    "cycle_counts",
    "buyer_spreadsheet",
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Splitting a multiline CSV file takes extra passes, so keep each file small enough for a single task.
ROWS_PER_FILE = 250_000

# A valid field is either fully quoted, with embedded quotes doubled, or contains no quotes.
CSV_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
CSV_RECORD_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"


class InvalidValuesError(ValueError):
    """Raised when an extract contains values that are invalid for their declared types."""


def write_extract(df: DataFrame, folder: str, name: str) -> None:
    columns = [
        (
            F.when(F.col(column), "True").when(~F.col(column), "False").alias(column)
            if dtype == "boolean"
            else column
        )
        for column, dtype in df.dtypes
    ]
    writer = df.select(columns).write.options(
        maxRecordsPerFile=ROWS_PER_FILE, **CSV_OPTIONS
    )
    writer.csv(f"{folder}/{name}.csv", mode="overwrite")


def read_extract(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read `<folder>/<name>.csv` and cast it to `schema`. Fails on a wrong header, malformed row or invalid value."""
    return cast_to_schema(read_text(spark, folder, name, schema), name, schema)


def cast_to_schema(raw_df: DataFrame, name: str, schema: str) -> DataFrame:
    """Cast the string columns from `read_text` to their declared types. Fails on an invalid value."""
    target_schema = StructType.fromDDL(schema)

    def cast_or_raise(field: StructField) -> Column:
        if field.dataType == StringType():
            return F.col(field.name)
        message = F.concat(
            F.lit(f"{name}.{field.name} is not {field.dataType.simpleString()}: "),
            field.name,
        )
        return (
            F.when(_is_invalid_value(field), F.raise_error(message))
            .otherwise(_try_cast_field(field))
            .alias(field.name)
        )

    return raw_df.select([cast_or_raise(field) for field in target_schema])


def find_invalid_values(raw_df: DataFrame, name: str, schema: str) -> DataFrame:
    """Return one row per value that is invalid for its type, with the extract's first column as `row_key`."""
    target_schema = StructType.fromDDL(schema)
    checks = [
        F.when(
            _is_invalid_value(field),
            F.struct(
                F.lit(field.name).alias("column"), F.col(field.name).alias("text")
            ),
        )
        for field in target_schema
        if field.dataType != StringType()
    ]
    invalid_values = F.array(checks).cast(
        "array<struct<column_name: string, value: string>>"
    )
    exploded_df = raw_df.select(
        F.lit(name).alias("table_name"),
        F.col(target_schema.names[0]).alias("row_key"),
        F.inline(invalid_values),
    )
    return exploded_df.filter(F.col("column_name").isNotNull())


def read_text(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read `<folder>/<name>.csv` with every column as a raw string.

    Spark's multiline CSV reader cannot split a file across tasks, so files larger than
    `spark.sql.files.maxPartitionBytes` are split into records in parallel by `read_records` instead. This returns
    the same rows, but fails on a quote inside an unquoted field.
    """
    path = f"{folder}/{name}.csv"
    string_schema = StructType(
        [
            StructField(column, StringType())
            for column in StructType.fromDDL(schema).names
        ]
    )
    if (
        get_max_file_size(spark, path)
        > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    ):
        return _parse_records(read_records(spark, path), name, string_schema)
    return spark.read.options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS
    ).csv(path, string_schema)


def _parse_records(
    records_df: DataFrame, name: str, string_schema: StructType
) -> DataFrame:
    def raise_parse_error(reason: str) -> Column:
        return F.raise_error(
            F.concat(F.lit(f"{name} has {reason}: "), F.left("record", F.lit(200)))
        )

    is_expected_header = (
        F.lower(F.replace("record", F.lit('"')))
        == ",".join(string_schema.names).lower()
    )
    is_data_row = (
        F.when(
            F.col("is_header"),
            F.when(is_expected_header, False).otherwise(
                raise_parse_error("the wrong header")
            ),
        )
        .when(F.col("record").rlike(CSV_RECORD_PATTERN), True)
        .otherwise(raise_parse_error("a stray quote"))
    )
    fields = F.from_csv(
        "record", string_schema.toDDL(), {"mode": "FAILFAST", **CSV_OPTIONS}
    )
    # Unlike star expansion, `inline` parses each record only once for all of its fields.
    return records_df.filter(is_data_row).select(F.inline(F.array(fields)))


def _try_cast_field(field: StructField) -> Column:
    """Cast a column to its declared type, or to null if invalid. A plain cast would accept "2025" or "NaN"."""
    raw_value = F.col(field.name)
    cast_value = raw_value.try_cast(field.dataType)
    if field.dataType == DateType():
        return F.when(F.length(raw_value) == len("yyyy-mm-dd"), cast_value)
    if field.dataType == DoubleType():
        return F.when(F.abs(cast_value) < float("inf"), cast_value)
    return cast_value


def _is_invalid_value(field: StructField) -> Column:
    return F.col(field.name).isNotNull() & _try_cast_field(field).isNull()
