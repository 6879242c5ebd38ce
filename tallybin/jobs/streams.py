"""Backfill jobs for the tables maintained incrementally from the ledger. Each needs a fresh `out_dir`.

To continue with live postings afterwards, pass the same consumer to `tallybin.streaming.feed.start_posting_stream`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.plans.warehouse import WarehousePlan
from tallybin.settings import DEFAULTS, Settings
from tallybin.sources import storage
from tallybin.streaming import consumers, feed
from tallybin.streaming.increments import CleanWeeklyUsage

# Inclusive end dates of the initial load and the first incremental load; the second increment covers the rest.
LOAD_CUTOFFS = (date(2025, 11, 30), date(2026, 3, 31))


def _backfill(plan: WarehousePlan, folder: str, consumer) -> DataFrame:
    feed.replay(plan.source("inventory_transactions"), folder, consumer.apply)
    return consumer.read()


@storage.releases_scratch
def stream_ledger_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream postings exactly once into a ledger partitioned by month, quarantining those that fail validation."""
    plan = WarehousePlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "stream_ledger_ingest")
    return _backfill(plan, folder, consumers.LedgerIngest(plan.items, folder))


@storage.releases_scratch
def stream_weekly_usage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Update recorded weekly usage per article from the stream, including arbitrarily late postings."""
    plan = WarehousePlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "stream_weekly_usage")
    return _backfill(plan, folder, consumers.RecordedWeeklyUsage(plan.records, folder))


@storage.releases_scratch
def stream_duplicate_postings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each duplicate posting in the stream, including duplicates across micro-batches."""
    plan = WarehousePlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "stream_duplicate_postings")
    return _backfill(plan, folder, consumers.DuplicateAlerts(spark, folder))


@storage.releases_scratch
def stream_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Update each article's book balance from the stream, and flag those at or below the reorder point."""
    plan = WarehousePlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "stream_stock_alerts")
    return _backfill(plan, folder, consumers.StockAlerts(plan.records, folder))


@storage.releases_scratch
def weekly_usage_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Build clean weekly usage from initial and incremental loads of postings and back-dated corrections.

    This job can be rerun on the same `out_dir`: it then processes only records entered since its last load.
    """
    plan = WarehousePlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "weekly_usage_merge")
    plan.keep("unrecorded_usage")
    usage = CleanWeeklyUsage(plan.records, plan.unrecorded_usage, folder)
    dates = plan.ledger.select("txn_date").union(
        plan.correction_entries.select("corrected_date")
    )
    latest_date = dates.agg(F.max("txn_date")).first()[0]
    for cutoff in filter(None, [*cutoffs, latest_date]):
        with storage.scratch_scope(spark):
            usage.merge(plan.ledger, plan.correction_entries, cutoff)
    return usage.read()
