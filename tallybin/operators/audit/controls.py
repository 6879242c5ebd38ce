"""Post-cleanup data quality controls: entry validation, document reconciliation and cycle count planning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp, sums
from tallybin.functions.columns import (
    clip_lower,
    first_match,
    fill_null,
    fast_round,
    map_lookup,
)
from tallybin.functions.dates import month_index, month_start
from tallybin.operators.frames import sum_by, union_all
from tallybin.operators.joins import lookup_join, join_many_to_many
from tallybin.operators.ordering import with_rank, with_running_totals
from tallybin.operators.warehouse.resolution import with_article
from tallybin.settings import AuditRules, Calendar
from tallybin.sources.storage import materialize
from tallybin.terms import ALLOWED_REASONS, ARTICLE_KEY

DECIMALS = 6
DOCUMENT_KEY = ["document_type", "document_id"]
PLANNED_MONTHS = 12


def find_control_breaches(
    ledger: DataFrame, records: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return postings dated on or after go-live that violate an entry control, with one flag per control.

    `balance_after` is the article's running balance in entry order, as seen by the control at entry time. Postings
    entered before the article's first live posting are aggregated into an opening balance, so only the rest are sorted.
    """
    is_live = F.col("txn_date") >= calendar.go_live
    postings = ledger.withColumn("change", erp.balance_change())
    prior_changes = _aggregate_prior_changes(
        postings.filter(~fill_null(is_live, False)), postings.filter(is_live), records
    )

    flags = {
        "bad_reason": erp.is_adjustment()
        & ~fill_null(F.col("reason_code").isin(*ALLOWED_REASONS), False),
        "unnamed_user": fill_null(erp.has_shared_login(), True),
        "unconverted_receipt": erp.is_txn_type("RECEIPT")
        & fill_null(F.col("uom") != F.col("stock_uom"), False),
    }
    item_master = records.select("item_number", ARTICLE_KEY, "stock_uom")
    live_postings = lookup_join(
        postings.filter(is_live), item_master, "item_number", identity="txn_id"
    )
    live_postings = live_postings.withColumns(
        flags | {ARTICLE_KEY: F.coalesce(ARTICLE_KEY, "item_number")}
    )
    posting_cols = ("txn_id", ARTICLE_KEY, "txn_date", "txn_type")
    # Opening balances have a null txn_id, so they sort first.
    entries = materialize(
        union_all(
            [live_postings.select(*posting_cols, "change", *flags), prior_changes]
        )
    )
    return (
        with_running_totals(
            entries, [ARTICLE_KEY], ["txn_id"], {"balance": F.col("change")}
        )
        .withColumn("balance_after", fast_round("balance", DECIMALS))
        .withColumn("negative_stock", erp.is_usage() & (F.col("balance_after") < 0))
        .filter(is_live & F.greatest("negative_stock", *flags))
        .select(*posting_cols, "balance_after", "negative_stock", *flags)
    )


def _aggregate_prior_changes(
    prior_postings: DataFrame, live_postings: DataFrame, records: DataFrame
) -> DataFrame:
    """Sum `change` in `prior_postings` per article, keeping `txn_id` only after the article's first live posting."""
    min_txn_id = F.min("txn_id").alias("txn_id")
    first_txn_by_article = materialize(
        with_article(live_postings.groupBy("item_number").agg(min_txn_id), records)
        .groupBy(ARTICLE_KEY)
        .agg(min_txn_id)
    )
    item_numbers = (
        records.select("item_number")
        .union(first_txn_by_article.select(ARTICLE_KEY))
        .distinct()
    )
    first_txn_by_item = (
        with_article(item_numbers, records)
        .join(first_txn_by_article, ARTICLE_KEY)
        .selectExpr("item_number", "txn_id AS first_entry")
    )

    # Postings entered before the earliest live posting can be aggregated without a join.
    is_after_cutoff = F.col("txn_id") >= F.lit(
        first_txn_by_article.agg(min_txn_id).first()[0]
    ).cast("string")
    changes = prior_postings.select("item_number", "txn_id", "change")
    late_changes = lookup_join(
        changes.filter(is_after_cutoff),
        first_txn_by_item,
        "item_number",
        "inner",
        identity="txn_id",
    )
    late_changes = late_changes.withColumn(
        "txn_id", F.when(F.col("txn_id") >= F.col("first_entry"), F.col("txn_id"))
    )
    item_totals = sum_by(
        union_all([late_changes, changes.filter(~is_after_cutoff).drop("txn_id")]),
        ["item_number", "txn_id"],
        "change",
    )
    return sum_by(
        with_article(materialize(item_totals), records),
        [ARTICLE_KEY, "txn_id"],
        "change",
    )


def expected_quantities(
    jobs: DataFrame,
    bills: DataFrame,
    service_orders: DataFrame,
    purchases: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Compute each article's `expected_qty` from completed jobs, shipments and receipts, as additive rows."""

    def to_document_lines(
        df: DataFrame, document_type: str, id_col: str, item_col: str, qty: Column
    ) -> DataFrame:
        return df.select(F.lit(document_type), id_col, item_col, qty).toDF(
            *DOCUMENT_KEY, item_col, "expected_qty"
        )

    completed_jobs = jobs.filter(F.isnotnull("completed_date"))
    shipped_orders = service_orders.filter(F.isnotnull("ship_date"))
    received_purchases = purchases.filter(erp.is_received() & ~F.col("is_generic_item"))
    job_lines = to_document_lines(
        completed_jobs, "JOB", "order_id", "product_number", F.col("qty_completed")
    )
    component_usage = join_many_to_many(job_lines, bills, "product_number").withColumn(
        "expected_qty", F.expr("expected_qty * qty_per_unit")
    )
    order_lines = to_document_lines(
        shipped_orders, "SO", "order_id", "item_number", F.col("qty")
    ).union(
        to_document_lines(
            received_purchases,
            "PO",
            "po_id",
            "item_number",
            fill_null("qty_received", 0.0),
        )
    )
    return union_all(
        [component_usage, with_article(order_lines, records, skewed=True)]
    ).select(*DOCUMENT_KEY, ARTICLE_KEY, "expected_qty")


def reconcile_documents(expected: DataFrame, corrected_ledger: DataFrame) -> DataFrame:
    """Compare expected and posted quantities per document and article, adding `gap_qty` and `outcome`."""
    txn_filters = {
        "JOB": erp.is_usage(),
        "SO": erp.is_usage(),
        "PO": erp.is_txn_type("RECEIPT"),
    }
    document_type = first_match(
        {
            prefix: F.col("job_id").startswith(f"{prefix}-") & condition
            for prefix, condition in txn_filters.items()
        }
    )
    qty = F.when(erp.is_usage(), F.abs("qty")).otherwise(F.col("qty"))
    posted = corrected_ledger.filter(document_type.isNotNull()).select(
        document_type, "job_id", ARTICLE_KEY, qty, F.lit(1)
    )
    qty_cols = ["expected_qty", "posted_qty"]
    combined = union_all(
        [expected, posted.toDF(*DOCUMENT_KEY, ARTICLE_KEY, "posted_qty", "postings")]
    )
    totals = sum_by(
        combined.withColumns(sums.split_sum_parts(qty_cols)),
        [*DOCUMENT_KEY, ARTICLE_KEY],
        *sums.sum_part_names(qty_cols),
        "postings",
    )

    gap_qty = fast_round(
        fill_null("posted_qty", 0.0) - fill_null("expected_qty", 0.0), DECIMALS
    )
    outcomes = {
        "matched": gap_qty == 0,
        "unposted": F.isnull("postings"),
        "unexpected": F.isnull("expected_qty"),
        "under": gap_qty < 0,
    }
    return (
        totals.select(
            *DOCUMENT_KEY, ARTICLE_KEY, *sums.combine_sum_parts(qty_cols), "postings"
        )
        .withColumns({"gap_qty": gap_qty, "outcome": first_match(outcomes, "over")})
        .fillna(0, [*qty_cols, "postings"])
    )


def plan_cycle_counts(
    classified_balances: DataFrame,
    counts: DataFrame,
    calendar: Calendar,
    rules: AuditRules,
) -> DataFrame:
    """Schedule upcoming cycle counts for the records from `balance_reliability`, assigning each a working day.

    A record is due one interval after its last count, or immediately if it is unreliable or has never been counted.
    Within a month, counts are ordered unreliable first, then by ABC class, and spread evenly across working days.
    """
    start_month = calendar.month_count
    interval = map_lookup("abc", rules.count_months)
    is_unreliable = F.col("reliability") == "unreliable"
    past_counts = counts.filter(F.col("count_date") <= calendar.as_of)
    last_counts = past_counts.groupBy("item_number").agg(
        F.max("count_date").alias("last_count_date")
    )
    first_due = clip_lower(
        F.when(~is_unreliable, month_index("last_count_date", calendar) + interval),
        start_month,
    )
    due_counts = materialize(
        classified_balances.filter(F.col("as_of") == calendar.as_of)
        .join(last_counts, "item_number", "left")
        .withColumn(
            "month",
            F.explode(F.sequence(first_due, first_due + PLANNED_MONTHS - 1, interval)),
        )
        .filter(F.col("month") < start_month + PLANNED_MONTHS)
        .withColumn("count_month", month_start("month", calendar))
        .select("item_number", "count_month", "abc", "reliability", "last_count_date")
    )
    working_days = F.filter(
        F.sequence("count_month", F.last_day("count_month")),
        lambda day: F.weekday(day) < 5,
    )
    planned_date = F.expr(
        "working_days[int((count_rank - 1) div ceil(count_rank_total / size(working_days)))]"
    )
    ranked = with_rank(
        due_counts,
        ["count_month"],
        [~is_unreliable, "abc", "item_number"],
        "count_rank",
    )
    return ranked.withColumn("working_days", working_days).select(
        *due_counts.columns, "count_rank", planned_date.alias("planned_date")
    )
