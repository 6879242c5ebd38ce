"""Warehouse jobs: item resolution, ledger corrections, usage, classification, balances and supplier metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.operators.warehouse import (
    balances,
    classification,
    corrections,
    purchasing,
    resolution,
)
from tallybin.plans.warehouse import WarehousePlan
from tallybin.settings import DEFAULTS, Settings
from tallybin.sources import storage


def item_resolution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map every item record to its article's surviving record and flag dead records, without dropping any."""
    return WarehousePlan(spark, data_dir, settings).described_records.select(
        *resolution.RESOLUTION_COLUMNS
    )


@storage.releases_scratch
def correction_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return one parsed correction per posting and kind, writing valid and invalid ones to separate tables."""
    folder = storage.resolve_output_folder(spark, out_dir, "correction_log")
    parsed = storage.write_table(
        WarehousePlan(spark, data_dir, settings).correction_log,
        folder,
        "parsed_corrections",
    )
    storage.write_table(
        corrections.to_log_entries(parsed.filter("is_valid")),
        folder,
        "valid_corrections",
    )
    storage.write_table(
        parsed.filter(~F.col("is_valid")), folder, "invalid_corrections"
    )
    return parsed


@storage.releases_scratch
def corrected_ledger(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a corrected copy of the ledger with each posting's article, partitioned by month."""
    folder = storage.resolve_output_folder(spark, out_dir, "corrected_ledger")
    corrected = WarehousePlan(spark, data_dir, settings).corrected_ledger
    return storage.write_by_month(corrected, folder, "corrected_ledger")


def monthly_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly usage per article in four measures: own record, all records, fully cleaned and ground truth."""
    return WarehousePlan(spark, data_dir, settings).monthly_usage


def weekly_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fully cleaned weekly usage per article, the training data for the weekly forecasts."""
    return WarehousePlan(spark, data_dir, settings).weekly_usage


def demand_patterns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each article's demand as smooth, erratic, intermittent or lumpy by frequency and variability."""
    return WarehousePlan(spark, data_dir, settings).patterned_articles.select(
        *classification.PATTERN_COLUMNS
    )


def abc_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank articles by trailing twelve-month demand value and assign ABC classes."""
    return WarehousePlan(spark, data_dir, settings).classed_articles.select(
        *classification.ABC_COLUMNS
    )


def item_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each article's cost, class, demand pattern, ABC class, lead time and annual demand, with no nulls."""
    return WarehousePlan(spark, data_dir, settings).item_attributes


def inventory_position(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current stock on hand, its value and the quantity actually on order, per article."""
    return WarehousePlan(spark, data_dir, settings).inventory_position


def stock_unit_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each record's stock balance, converting receipts posted in packs to stock units."""
    return WarehousePlan(spark, data_dir, settings).stock_unit_balance


def month_end_balances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each live record's month-end book balances, with its latest count and count variance."""
    plan = WarehousePlan(spark, data_dir, settings)
    return balances.compute_month_end_balances(
        plan.ledger, plan.counts, plan.records, plan.calendar
    )


def count_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct the book quantity at each physical count and compute the adjustment to post."""
    plan = WarehousePlan(spark, data_dir, settings)
    return balances.reconcile_counts(plan.counts, plan.ledger)


def lead_time_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each item's observed lead time from receipts and flag stale lead times in the master data."""
    return WarehousePlan(spark, data_dir, settings).lead_time_stats


def supplier_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lead time, on-time performance, rush share and spend per supplier, including its alias records."""
    return WarehousePlan(spark, data_dir, settings).supplier_performance


def approx_supplier_leads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate lead-time quantiles per supplier, by order year and overall."""
    plan = WarehousePlan(spark, data_dir, settings)
    return purchasing.approximate_lead_time_quantiles(
        plan.purchases, plan.supplier_aliases
    )
