"""Ongoing controls that maintain data quality after the cleanup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.operators.audit import controls
from tallybin.plans.audit import AuditPlan
from tallybin.settings import DEFAULTS, Settings
from tallybin.sources import storage


def entry_control_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find postings since go-live that violate entry controls: no stock, no reason, no named user or the wrong unit."""
    plan = AuditPlan(spark, data_dir, settings)
    return controls.find_control_breaches(plan.ledger, plan.records, plan.calendar)


@storage.releases_scratch
def ledger_reconciliation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Reconcile the corrected ledger with completed jobs, shipments and receipts. Write mismatches to `to_review`."""
    plan = AuditPlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "ledger_reconciliation")
    plan.publish(folder, "ledger_reconciliation")
    storage.write_table(
        plan.ledger_reconciliation.filter(F.col("outcome") != "matched"),
        folder,
        "to_review",
    )
    return plan.ledger_reconciliation


def cycle_count_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Schedule the next twelve months of cycle counts on working days, by ABC class with unreliable balances first."""
    plan = AuditPlan(spark, data_dir, settings)
    return controls.plan_cycle_counts(
        plan.balance_reliability, plan.counts, plan.calendar, settings.audit
    )
