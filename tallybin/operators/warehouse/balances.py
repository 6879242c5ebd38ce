"""Point-in-time stock balances and their reconciliation against physical counts.

Running balances use windows over daily or monthly aggregates, never raw postings, so the date range bounds
the size of each window partition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import clip_lower, fill_null, tally, total
from tallybin.functions.dates import month_index, month_start
from tallybin.operators.frames import sum_by, union_all
from tallybin.operators.joins import lookup_join
from tallybin.operators.ordering import with_previous
from tallybin.operators.warehouse.findings import get_findings
from tallybin.operators.warehouse.resolution import filter_live_records, with_article
from tallybin.settings import Calendar
from tallybin.terms import ARTICLE_KEY


def compute_balances(ledger: DataFrame) -> DataFrame:
    """Return the book `balance` of every item number in `ledger`."""
    return ledger.groupBy("item_number").agg(
        F.sum(erp.balance_change()).alias("balance")
    )


def get_balance_changes(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "item_number", "txn_date", erp.balance_change().alias("change")
    )


def with_balance_as_of(
    df: DataFrame, changes: DataFrame, key: str, date_col: str, output_col: str
) -> DataFrame:
    """As-of join each row to its key's cumulative `change` through `date_col`, or 0 before the first change."""
    requested_dates = df.select(key, date_col, F.lit(True).alias("is_asked"))
    daily_changes = (
        union_all(
            [
                requested_dates,
                changes.select(key, F.col("txn_date").alias(date_col), "change"),
            ]
        )
        .groupBy(key, date_col)
        .agg(total("change").alias("change"), F.max("is_asked").alias("is_asked"))
    )
    running_balances = daily_changes.withColumn(
        output_col, F.sum("change").over(Window.partitionBy(key).orderBy(date_col))
    )
    return lookup_join(
        df,
        running_balances.filter("is_asked").select(key, date_col, output_col),
        [key, date_col],
    )


def last_count(*fields: Column | str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the date, id and `fields` of the latest count that satisfies `where`."""
    count = F.struct("count_date", "count_id", *fields)
    return F.max(count if where is None else F.when(where, count))


def compute_month_end_balances(
    ledger: DataFrame, counts: DataFrame, records: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return every live record's balance and latest count at each month end."""

    def month_bucket(date_col: str) -> Column:
        return clip_lower(month_index(date_col, calendar), 0).alias("t")

    monthly_changes = ledger.groupBy("item_number", month_bucket("txn_date")).agg(
        F.sum(erp.balance_change()).alias("change")
    )
    monthly_counts = counts.groupBy("item_number", month_bucket("count_date")).agg(
        last_count(erp.count_error().alias("error")).alias("count")
    )
    initial_events = filter_live_records(records).select(
        "item_number", F.lit(0).alias("t"), F.lit(True).alias("is_live")
    )
    events = union_all([monthly_changes, monthly_counts, initial_events]).filter(
        F.col("t") < calendar.month_count
    )

    # Only months with an event are shuffled; each is then forward-filled until the record's next event.
    item_window = Window.partitionBy("item_number").orderBy("t")
    states = events.select(
        "item_number",
        "t",
        F.lead("t", default=calendar.month_count).over(item_window).alias("next_t"),
        F.max("is_live").over(item_window).alias("is_live"),
        fill_null(F.sum("change").over(item_window), 0.0).alias("balance"),
        F.max("count").over(item_window).alias("count"),
    )
    return (
        states.filter(F.col("is_live") & (F.col("next_t") > F.col("t")))
        .withColumn("t", F.explode(F.sequence("t", F.col("next_t") - 1)))
        .select(
            "item_number",
            F.last_day(month_start("t", calendar)).alias("as_of"),
            "balance",
            F.col("count.count_date").alias("last_count_date"),
            F.col("count.error").alias("count_variance"),
        )
    )


def reconcile_counts(counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the expected book quantity and the correction to post for each count.

    All earlier corrections sum to the previous count's variance from the ledger, so each count needs only
    a lag of one row.
    """
    changes = get_balance_changes(ledger.filter(~erp.is_count_correction()))
    counts_with_balance = with_balance_as_of(
        counts, changes, "item_number", "count_date", "ledger_qty"
    )
    variances = counts_with_balance.withColumn(
        "ledger_gap", F.col("counted_qty") - F.col("ledger_qty")
    )
    expected = F.col("ledger_qty") + fill_null("previous.ledger_gap", 0.0)
    correction = F.col("counted_qty") - expected
    reason = F.when(F.col("program") == "ANNUAL", "COUNT").otherwise("CYCLE")
    return with_previous(
        variances, ["item_number"], ["count_date", "count_id"], ["ledger_gap"]
    ).select(
        "count_id",
        "item_number",
        "count_date",
        "ledger_qty",
        expected.alias("expected_qty"),
        correction.alias("correction_qty"),
        F.when(F.round(correction, 9) != 0, reason).alias("reason_code"),
        (F.col("system_qty") - expected).alias("book_gap"),
    )


def stock_unit_balance(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Return each record's balance, both as booked and with receipts converted to the stock unit of measure."""
    receipt_uom = F.when(erp.is_txn_type("RECEIPT"), F.col("uom")).alias("receipt_uom")
    changes_by_uom = ledger.groupBy("item_number", receipt_uom).agg(
        F.sum(erp.balance_change()).alias("change"), F.count("*").alias("postings")
    )
    factor = F.coalesce("pack_factor", "uom_conversion", F.lit(1.0)).alias("factor")
    needs_conversion = F.col("receipt_uom") != F.col("stock_uom")
    converted_change = F.col("change") * F.when(
        needs_conversion, F.col("factor")
    ).otherwise(1.0)
    return (
        records.select("item_number", "stock_uom", factor)
        .join(changes_by_uom, "item_number", "left")
        .groupBy("item_number", "factor")
        .agg(
            total("change").alias("book_units"),
            tally("postings", needs_conversion).alias("pack_receipts"),
            clip_lower(F.sum(converted_change), 0.0).alias("on_hand_units"),
        )
    )


def _sum_per_article(
    df: DataFrame, amount: Column, output_col: str, records: DataFrame
) -> DataFrame:
    item_totals = df.groupBy("item_number").agg(F.sum(amount).alias(output_col))
    return sum_by(with_article(item_totals, records), [ARTICLE_KEY], output_col)


def compute_on_order_qty(
    po_lines: DataFrame, records: DataFrame, output_col: str
) -> DataFrame:
    """Sum the outstanding quantity of open purchase order lines per article."""
    return _sum_per_article(
        po_lines.filter(erp.is_open()),
        clip_lower(erp.outstanding_qty(), 0.0),
        output_col,
        records,
    )


def inventory_position(
    attributes: DataFrame,
    changes: DataFrame,
    purchases: DataFrame,
    review_log: DataFrame,
    records: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute stock on hand from the corrected `changes`, and stock on order from open lines not closed in review."""
    balances = _sum_per_article(
        changes.filter(F.col("txn_date") <= as_of), F.col("change"), "held", records
    )
    closed_lines = get_findings(review_log, "PO_CLOSURE", "po_id")
    eligible_lines = purchases.filter(F.col("order_date") <= as_of).join(
        closed_lines, ["po_id", "line"], "left_anti"
    )
    on_hand = clip_lower("held", 0.0)
    return (
        attributes.join(balances, ARTICLE_KEY, "left")
        .join(
            compute_on_order_qty(eligible_lines, records, "awaited"),
            ARTICLE_KEY,
            "left",
        )
        .select(
            ARTICLE_KEY,
            "abc",
            "segment",
            "standard_cost",
            on_hand.alias("on_hand_units"),
            fill_null("awaited", 0.0).alias("on_order_units"),
            (on_hand * F.col("standard_cost")).alias("on_hand_value"),
        )
    )
