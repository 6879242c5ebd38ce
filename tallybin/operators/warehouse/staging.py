"""Staging layer: rename source columns and add the derived columns that operators expect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.sources.schemas import STAGING_COLUMN_RENAMES
from tallybin.terms import GENERIC_ITEMS


def stage(table: str, df: DataFrame) -> DataFrame:
    """Apply a source table's column renames and derived columns; most tables need neither."""
    return df.withColumnsRenamed(STAGING_COLUMN_RENAMES.get(table, {})).select(
        "*", *_derived_columns(table)
    )


def _derived_columns(table: str) -> list[Column]:
    match table:
        case "inventory_transactions":
            return [F.trunc("txn_date", "week").alias("txn_week")]
        case "purchase_orders":
            return [
                F.col("item_number").isin(*GENERIC_ITEMS).alias("is_generic_item"),
                F.datediff("received_date", "order_date").alias("actual_lead_days"),
            ]
        case "cycle_counts":
            return [
                (F.col("counted_qty") - F.col("system_qty")).alias("count_variance")
            ]
    return []
