"""Aggregate the ledger in a single pass for all rules that need only per-item totals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import total
from tallybin.functions.dates import in_period
from tallybin.settings import AuditRules, Calendar
from tallybin.terms import SERVICE_ORDER_PREFIX


def item_activity(
    ledger: DataFrame, calendar: Calendar, rules: AuditRules
) -> DataFrame:
    """Return activity metrics per item number in the ledger. Usage quantities are null if no posting qualifies."""
    dormancy_start = F.add_months(F.lit(calendar.cleanup_end), -rules.dormant_months)
    is_recent_write_off = erp.is_write_off() & (
        F.col("txn_date") >= calendar.cleanup_end - timedelta(rules.chronic_days)
    )
    in_report_period = in_period("txn_date", calendar.report_period)
    is_recent_service = F.col("job_id").startswith(SERVICE_ORDER_PREFIX) & in_period(
        "txn_date", calendar.last_years(2)
    )
    return ledger.groupBy("item_number").agg(
        F.count("*").alias("postings"),
        F.count_if(
            F.col("txn_date").between(dormancy_start, calendar.cleanup_end)
        ).alias("recent_postings"),
        F.count_if(is_recent_service).alias("service_postings"),
        F.count_if(erp.is_adjustment()).alias("adjustments"),
        F.count_if(is_recent_write_off).alias("write_off_count"),
        total("qty", is_recent_write_off).alias("write_off_qty"),
        F.sum(F.when(erp.is_usage(), F.abs("qty"))).alias("units_used"),
        F.sum(F.when(erp.is_usage() & in_report_period, F.abs("qty"))).alias(
            "year_used"
        ),
        total(F.abs("qty"), erp.is_txn_type("BACKFLUSH") & in_report_period).alias(
            "year_backflushed"
        ),
        total(erp.on_hand_change(), F.col("txn_date") <= calendar.as_of).alias(
            "balance"
        ),
    )
