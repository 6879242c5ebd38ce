"""Audit checks for purchase order lines and jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import clip_lower
from tallybin.operators.frames import union_all
from tallybin.operators.warehouse.findings import get_findings
from tallybin.settings import AuditRules, Calendar

LINE_KEY = ["po_id", "line"]


def free_text_purchases(purchases: DataFrame, review_log: DataFrame) -> DataFrame:
    """Return purchase lines entered under a generic item code, with the matched stock item, if any."""
    return (
        purchases.filter("is_generic_item")
        .join(get_findings(review_log, "FREE_TEXT", "po_id"), LINE_KEY, "left")
        .select(
            *LINE_KEY,
            F.col("item_number").alias("generic_code"),
            "description_text",
            "order_date",
            "qty_ordered",
            "unit_price",
            F.col("target").alias("probable_item_number"),
            F.col("amount").alias("confidence"),
            F.col("verdict").alias("confirmation"),
        )
    )


def batched_receipts(purchases: DataFrame, review_log: DataFrame) -> DataFrame:
    """Return purchase lines whose receipt was posted after the goods arrived, with the lag and posting weekday."""
    return purchases.join(
        get_findings(review_log, "LATE_RECEIPT", "po_id"), LINE_KEY
    ).select(
        *LINE_KEY,
        "item_number",
        "supplier_id",
        "order_date",
        "received_date",
        F.date_format("received_date", "EEEE").alias("posted_weekday"),
        F.col("event_date").alias("arrived_date"),
        F.datediff("received_date", "event_date").alias("lag_days"),
    )


def open_lines(
    purchases: DataFrame, calendar: Calendar, rules: AuditRules
) -> DataFrame:
    """Return open purchase lines, setting `should_close` on those older than `phantom_age_days` at cleanup end."""
    is_stale = F.col("order_date") < calendar.cleanup_end - timedelta(
        rules.phantom_age_days
    )
    return purchases.filter(erp.is_open()).select(
        F.lit("PO").alias("document_type"),
        F.col("po_id").alias("document_id"),
        "line",
        F.col("order_date").alias("document_date"),
        erp.outstanding_qty().alias("open_qty"),
        (clip_lower(erp.outstanding_qty(), 0.0) * F.col("unit_price")).alias(
            "open_value"
        ),
        F.lit(True).alias("is_flagged"),
        is_stale.alias("should_close"),
    )


def open_documents(
    open_po_lines: DataFrame, jobs: DataFrame, calendar: Calendar
) -> DataFrame:
    """Union `open_lines` with open jobs, flagging overdue jobs and marking those with completed units for closure."""
    open_jobs = jobs.filter(erp.is_open()).select(
        F.lit("JOB").alias("document_type"),
        F.col("order_id").alias("document_id"),
        F.lit(1).alias("line"),
        F.col("due_date").alias("document_date"),
        (F.col("qty_ordered").cast("double") - F.col("qty_completed")).alias(
            "open_qty"
        ),
        (F.col("due_date") < calendar.cleanup_end).alias("is_flagged"),
        (F.col("qty_completed") > 0).alias("should_close"),
    )
    return union_all([open_po_lines, open_jobs])
