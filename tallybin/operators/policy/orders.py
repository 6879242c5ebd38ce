"""Rolling lead time estimates and purchase order consolidation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions.arrays import collect_sorted, scan
from tallybin.functions.columns import clip_lower, fill_null
from tallybin.functions.dates import explode_dates
from tallybin.operators.forecast.weekly import daily_rate, filter_forward_forecasts
from tallybin.operators.joins import lookup_join
from tallybin.operators.ordering import with_rank
from tallybin.operators.warehouse.resolution import with_article
from tallybin.settings import Calendar, PolicyRules
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY


def compute_rolling_lead_times(
    attributes: DataFrame,
    purchases: DataFrame,
    forecasts: DataFrame,
    item_records: DataFrame,
    calendar: Calendar,
    rules: PolicyRules,
    min_receipts: int,
) -> DataFrame:
    """Compute each live month's lead time from a trailing window of receipts, and the resulting `level_shift`.

    Months with too few receipts are forward-filled from the previous month.
    """

    def is_in_window(month: Column) -> Column:
        return F.datediff(month, "received_date").between(1, rules.lead_window_days)

    min_received_date = calendar.live_months[0] - timedelta(rules.lead_window_days)
    non_rush_receipts = purchases.filter(
        ~F.col("is_rush") & (F.col("received_date") >= min_received_date)
    )
    join_keys = [ARTICLE_KEY, "month_start"]
    receipt_stats = (
        with_article(
            non_rush_receipts.select(
                "po_id", "item_number", "received_date", "actual_lead_days"
            ),
            item_records,
            skewed=True,
        )
        .withColumn("month_start", explode_dates(calendar.live_months, is_in_window))
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("receipts"),
            F.median("actual_lead_days").alias("median_days"),
        )
    )
    rates = (
        filter_forward_forecasts(forecasts)
        .filter(F.col("origin").isin(calendar.retrain_origins))
        .select(
            ARTICLE_KEY,
            F.col("period").alias("month_start"),
            daily_rate().alias("rate"),
        )
    )
    observed_lead_days = F.when(
        F.col("receipts") >= min_receipts, clip_lower(F.rint("median_days"), 1.0)
    )
    latest_lead_days = F.last(observed_lead_days, ignorenulls=True).over(
        Window.partitionBy(ARTICLE_KEY).orderBy("month_start")
    )
    level_shift = fill_null("rate", 0.0) * (
        F.col("lead_days") - F.col("corrected_lead_days")
    )
    return (
        attributes.select(
            ARTICLE_KEY,
            "corrected_lead_days",
            explode_dates(calendar.live_months).alias("month_start"),
        )
        .join(receipt_stats, join_keys, "left")
        .join(rates, join_keys, "left")
        .withColumn(
            "lead_days", F.coalesce(latest_lead_days, "corrected_lead_days").cast("int")
        )
        .select(
            *join_keys,
            fill_null("receipts", 0).alias("receipts"),
            "lead_days",
            level_shift.alias("level_shift"),
        )
    )


def consolidate_orders(purchases: DataFrame, rules: PolicyRules) -> DataFrame:
    """Assign each line to its supplier's open order, starting a new one when that order is full or too old.

    The rule is sequential, but treats all lines on the same day alike. The sequential scan therefore runs over
    each supplier's daily line counts, and a line's order is derived arithmetically from its position. Rush
    lines and lines without a supplier become single-line orders.
    """
    sort_columns = ("order_date", "po_id", "line")
    is_standalone = F.col("is_rush") | F.isnull("supplier_id")
    eligible_lines = purchases.filter(~is_standalone).select(
        "supplier_id", *sort_columns
    )

    ranked_lines = with_rank(eligible_lines, ["supplier_id"], sort_columns, "position")
    line_offset = (F.col("position") - F.col("opened_at")) % rules.order_max_lines
    order_window = Window.partitionBy(
        "supplier_id", F.col("position") - line_offset
    ).orderBy("position")
    consolidated_lines = lookup_join(
        ranked_lines,
        _compute_order_start_positions(eligible_lines, rules),
        ["supplier_id", "order_date"],
    ).select(
        *eligible_lines.columns,
        F.first(F.struct(*sort_columns)).over(order_window).alias("first"),
        line_offset.alias("before"),
    )
    standalone_lines = purchases.filter(is_standalone).select(
        *eligible_lines.columns, F.struct(*sort_columns), F.lit(0)
    )
    return consolidated_lines.union(standalone_lines).select(
        "po_id",
        "line",
        "supplier_id",
        F.col("first.po_id").alias("first_po_id"),
        F.col("first.line").alias("first_line"),
        F.col("first.order_date").alias("first_date"),
        (F.col("before") + 1).cast("int").alias("new_line"),
    )


def _compute_order_start_positions(lines: DataFrame, rules: PolicyRules) -> DataFrame:
    """Compute `opened_at` per supplier and day: the start position of the order containing the day's first line.

    The scan state after each day holds the start position and date of its last order, the start position of
    its first order, and the position of the next line.
    """

    def make_state(opened_at, opened_on, day_opened_at, next_position) -> Column:
        fields = [
            F.lit(value)
            for value in (opened_at, opened_on, day_opened_at, next_position)
        ]
        return F.struct(fields).cast(
            "struct<opened_at: long, opened_on: date, day_opened_at: long, next: long>"
        )

    def update_state(state: Column, day: Column) -> Column:
        is_within_span = (
            F.datediff(day["order_date"], state["opened_on"]) <= rules.order_span_days
        )
        first_order_start = F.when(is_within_span, state["opened_at"]).otherwise(
            state["next"]
        )
        last_position = state["next"] + day["count"] - 1
        last_order_start = (
            last_position - (last_position - first_order_start) % rules.order_max_lines
        )
        opened_on = F.when(
            last_order_start >= state["next"], day["order_date"]
        ).otherwise(state["opened_on"])
        return make_state(
            last_order_start, opened_on, first_order_start, last_position + 1
        )

    return materialize(
        lines.groupBy("supplier_id", "order_date")
        .count()
        .groupBy("supplier_id")
        .agg(collect_sorted("order_date", "count").alias("days"))
        .withColumn("states", scan("days", make_state(1, None, 1, 1), update_state))
        .select("supplier_id", "states", F.posexplode("days").alias("position", "day"))
        .select(
            "supplier_id",
            "day.order_date",
            F.get("states", F.col("position") + 1)["day_opened_at"].alias("opened_at"),
        )
    )
