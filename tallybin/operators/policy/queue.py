"""Replenishment queue for buyers: reorder status, suggested quantities, suppliers and workload history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions.columns import (
    clip_lower,
    first_match,
    fill_null,
    texts,
    map_lookup,
)
from tallybin.functions.dates import explode_dates, month_of, next_origin
from tallybin.operators.audit.remediation import (
    count_lines_per_supplier,
    most_frequent_supplier,
)
from tallybin.operators.frames import explode_labelled_rows, sum_by, union_all
from tallybin.operators.joins import lookup_join
from tallybin.operators.ordering import with_rank
from tallybin.operators.policy.points import scheduled_rate
from tallybin.operators.warehouse.findings import get_target_items
from tallybin.operators.warehouse.resolution import (
    filter_survivors,
    with_article,
    with_canonical_supplier,
)
from tallybin.settings import Calendar, PolicyRules
from tallybin.terms import ARTICLE_KEY, QUEUE_STATUSES

ORDER_NOW, ORDER_SOON, OK = QUEUE_STATUSES

# Default lot size, in days of usage, when the schedule has no order quantity.
FALLBACK_LOT_DAYS = 135


def lot_size() -> Column:
    """Return a schedule entry's order quantity, defaulting to `FALLBACK_LOT_DAYS` of usage."""
    return F.coalesce(
        "order_qty", clip_lower(FALLBACK_LOT_DAYS * scheduled_rate(), 1.0)
    )


def _available_qty() -> Column:
    return F.col("on_hand") + F.col("on_order") - F.col("allocated")


def _reorder_status(rules: PolicyRules) -> Column:
    level = F.col("level")
    order_soon_level = level + rules.order_soon_days * scheduled_rate()
    return first_match(
        {
            ORDER_NOW: _available_qty() <= level,
            ORDER_SOON: _available_qty() <= order_soon_level,
        },
        OK,
    )


def queue_lines(
    schedule_entries: DataFrame,
    stock_position: DataFrame,
    on_order: DataFrame,
    allocations: DataFrame,
    rules: PolicyRules,
) -> DataFrame:
    """Compute each scheduled article's available stock, status, suggested quantity and relative `headroom`."""
    level = F.col("level")
    available = _available_qty()
    lot_qty = lot_size()
    lots_needed = clip_lower(F.ceil(F.round((level - available) / lot_qty, 9)), 1)
    return (
        schedule_entries.join(
            stock_position.select(ARTICLE_KEY, F.col("on_hand_units").alias("on_hand")),
            ARTICLE_KEY,
            "left",
        )
        .join(on_order, ARTICLE_KEY, "left")
        .join(allocations.select(ARTICLE_KEY, "allocated"), ARTICLE_KEY, "left")
        .fillna(0.0, ["on_hand", "on_order", "allocated"])
        .withColumn("status", _reorder_status(rules))
        .select(
            ARTICLE_KEY,
            "status",
            "on_hand",
            "on_order",
            "allocated",
            available.alias("available"),
            level,
            "safety_stock",
            "reorder_point",
            F.when(F.col("status") == OK, 0.0)
            .otherwise(lot_qty * lots_needed)
            .alias("suggested_qty"),
            F.try_divide(F.col("on_hand") + F.col("on_order"), scheduled_rate()).alias(
                "cover_days"
            ),
            F.round((available - level) / clip_lower(level, 1.0), 9).alias("headroom"),
        )
    )


def rank_queue(lines: DataFrame, item_details: DataFrame) -> DataFrame:
    """Add the supplier, flags and `queue_rank` (most urgent first) to all `queue_lines`."""
    enriched_lines = lines.join(
        item_details.select(ARTICLE_KEY, "supplier_name", "flags"), ARTICLE_KEY, "left"
    )
    status_priority = F.array_position(texts(QUEUE_STATUSES), F.col("status"))
    ranked_lines = with_rank(
        enriched_lines, [], [status_priority, "headroom", ARTICLE_KEY], "queue_rank"
    )
    return ranked_lines.select(
        ARTICLE_KEY, "queue_rank", *enriched_lines.columns[1:]
    ).drop("headroom")


def front_page(
    lines: DataFrame, attributes: DataFrame, rules: PolicyRules
) -> DataFrame:
    """Return the top N `queue_lines` per status, with each status's total item count and order value."""
    # One row per status, so small enough to broadcast.
    status_totals = (
        lines.join(attributes, ARTICLE_KEY)
        .groupBy("status")
        .agg(
            F.count("*").alias("status_items"),
            F.sum(F.col("suggested_qty") * F.col("standard_cost")).alias(
                "status_order_value"
            ),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("status").orderBy("headroom", ARTICLE_KEY)
    )
    return (
        lines.select(
            "status", rank.alias("place"), ARTICLE_KEY, "available", "suggested_qty"
        )
        # A constant limit lets Spark keep only that many rows per status in each map task.
        .filter(F.col("place") <= max(rules.front_page.values()))
        .filter(F.col("place") <= map_lookup("status", rules.front_page))
        .join(F.broadcast(status_totals), "status")
    )


def get_item_details(
    item_records: DataFrame,
    purchases: DataFrame,
    supplier_aliases: DataFrame,
    suppliers: DataFrame,
    lead_times: DataFrame,
    change_log: DataFrame,
) -> DataFrame:
    """Return each article's supplier (primary, or else most frequent) and flags for the data fixes applied."""
    supplier_line_counts = with_article(
        with_canonical_supplier(count_lines_per_supplier(purchases), supplier_aliases),
        item_records,
    )
    top_suppliers = (
        sum_by(supplier_line_counts, [ARTICLE_KEY, "supplier_id"], "lines")
        .groupBy(ARTICLE_KEY)
        .agg(most_frequent_supplier())
    )
    primary_suppliers = filter_survivors(item_records).select(
        ARTICLE_KEY, F.col("primary_supplier_id").alias("supplier_id")
    )

    items_by_fix = {
        "Merged record": item_records.filter(~F.col("is_survivor")),
        "Lead time corrected": lead_times.filter(
            F.col("is_stale") & F.isnotnull("recommended_days")
        ),
        "BOM corrected": get_target_items(change_log, "BOM_CHANGE"),
        "History restored": get_target_items(change_log, "FREE_TEXT", "confirmed"),
    }
    item_fixes = union_all(
        df.select("item_number", F.lit(fix).alias("fix"))
        for fix, df in items_by_fix.items()
    )
    ordered_fixes = F.array_intersect(texts(items_by_fix), F.collect_set("fix"))
    flags = (
        with_article(item_fixes.distinct(), item_records)
        .groupBy(ARTICLE_KEY)
        .agg(F.array_join(ordered_fixes, "; ").alias("flags"))
    )

    resolved_suppliers = (
        with_canonical_supplier(primary_suppliers, supplier_aliases)
        .join(top_suppliers, ARTICLE_KEY, "left")
        .join(flags, ARTICLE_KEY, "left")
        .withColumn("supplier_id", F.coalesce("supplier_id", "usual_supplier"))
    )
    item_details = lookup_join(
        resolved_suppliers,
        suppliers.select("supplier_id", "supplier_name"),
        "supplier_id",
    )
    return item_details.select(
        ARTICLE_KEY,
        "supplier_id",
        "supplier_name",
        fill_null("flags", "").alias("flags"),
    )


def compute_weekly_flows(
    stock_changes: DataFrame,
    purchases: DataFrame,
    item_records: DataFrame,
    calendar: Calendar,
    rules: PolicyRules,
) -> DataFrame:
    """Compute the stock `change` since the previous origin and the units `on_order`, per article and forward origin."""

    def is_on_order(origin: Column) -> Column:
        is_recent = F.datediff(origin, "order_date").between(0, rules.on_order_days)
        return is_recent & fill_null(F.col("received_date") > origin, True)

    movements = stock_changes.select(
        "item_number", next_origin("txn_date", calendar).alias("origin"), "change"
    )
    min_order_date = calendar.go_live - timedelta(rules.on_order_days)
    placed_lines = purchases.filter(
        F.col("status").isin("OPEN", "CLOSED") & (F.col("order_date") >= min_order_date)
    )
    on_order = placed_lines.select(
        "item_number",
        explode_dates(calendar.forward_origins, is_on_order).alias("origin"),
        F.col("qty_ordered").alias("on_order"),
    )
    item_flows = sum_by(
        union_all([movements, on_order]),
        ["item_number", "origin"],
        "change",
        "on_order",
    )
    return with_article(item_flows, item_records).drop("item_number")


def build_queue_history(
    schedule: DataFrame, flows: DataFrame, allocations: DataFrame, rules: PolicyRules
) -> DataFrame:
    """Rebuild the queue as of each origin and return the mean weekly article count per month and status."""
    # There is at most one schedule entry per article and origin, so summing preserves its values.
    sum_columns = (
        "change",
        "on_order",
        "allocated",
        "level",
        "forecast",
        "horizon_days",
    )
    weekly_totals = sum_by(
        union_all([schedule, flows, allocations]), [ARTICLE_KEY, "origin"], *sum_columns
    )
    on_hand = clip_lower(
        F.sum("change").over(Window.partitionBy(ARTICLE_KEY).orderBy("origin")), 0.0
    )
    monthly_counts = (
        weekly_totals.withColumn("on_hand", on_hand)
        .filter(F.isnotnull("level"))
        .fillna(0.0, ["on_order", "allocated"])
        .withColumn("week_status", _reorder_status(rules))
        .groupBy(month_of("origin").alias("period"))
        .agg(
            F.size(F.collect_set("origin")).alias("origins"),
            *[
                F.count_if(F.col("week_status") == status).alias(status)
                for status in QUEUE_STATUSES
            ],
        )
    )
    status_counts = explode_labelled_rows(
        "status string, item_weeks bigint",
        {status: F.col(status) for status in QUEUE_STATUSES},
    )
    return monthly_counts.select("period", status_counts, "origins").withColumn(
        "mean_items", F.col("item_weeks") / F.col("origins")
    )
