"""Lead times, supplier performance and spend, computed from purchase order lines.

Lead times are whole days, so the built-in exact `percentile` keeps one counter per distinct value and merges
partial aggregates; skew towards a single supplier does not increase memory use.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import clip_lower, fill_null, share, total
from tallybin.functions.dates import month_of
from tallybin.operators.joins import lookup_join
from tallybin.operators.ordering import compute_quantiles
from tallybin.operators.warehouse.resolution import with_canonical_supplier
from tallybin.settings import AuditRules

# The relative rank error of the approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def lead_time_stats(
    purchases: DataFrame, records: DataFrame, rules: AuditRules
) -> DataFrame:
    """Compare each item number's observed lead time with the item master. Planning uses the 80th percentile."""
    quantiles = F.percentile("actual_lead_days", [0.5, 0.8])
    observed = (
        purchases.filter(erp.is_received())
        .groupBy("item_number")
        .agg(
            F.count("*").alias("receipts"),
            quantiles[0].alias("median_days"),
            quantiles[1].alias("p80_days"),
        )
    )
    gap_days = F.col("median_days") - F.col("master_lead_time_days")
    recommended_days = F.when(
        F.col("receipts") >= rules.min_receipts, F.bround("p80_days")
    ).cast("int")
    return observed.join(records, "item_number", "left").select(
        *observed.columns,
        recommended_days.alias("recommended_days"),
        F.col("master_lead_time_days").alias("master_days"),
        gap_days.alias("gap_days"),
        fill_null(
            ~F.col("is_dead") & (F.abs(gap_days) > rules.stale_lead_days), False
        ).alias("is_stale"),
    )


def _get_deliveries(purchases: DataFrame, aliases: DataFrame, *columns) -> DataFrame:
    received = purchases.filter(erp.is_received() & F.isnotnull("supplier_id"))
    return with_canonical_supplier(
        received.select("po_id", "supplier_id", "actual_lead_days", *columns), aliases
    )


def supplier_performance(
    purchases: DataFrame, aliases: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute lead time, on-time rate, rush share and spend per supplier. Lines with no promised date count as late."""
    is_on_time = (F.col("received_date") <= F.col("promised_date")).alias("is_on_time")
    quantiles = F.percentile("actual_lead_days", [0.5, 0.9])
    metrics = (
        _get_deliveries(
            purchases,
            aliases,
            is_on_time,
            "is_rush",
            erp.received_value().alias("spend"),
        )
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("received_lines"),
            quantiles[0].alias("median_lead_days"),
            quantiles[1].alias("p90_lead_days"),
            share(F.col("is_on_time")).alias("on_time_share"),
            share(F.col("is_rush")).alias("rush_share"),
            F.sum("spend").alias("spend"),
        )
    )
    enriched = metrics.join(suppliers, "supplier_id", "left")
    return enriched.select(
        "supplier_id", "supplier_name", "supplier_type", *metrics.columns[1:]
    )


def approximate_lead_time_quantiles(
    purchases: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Estimate lead time quantiles per supplier, by order year and overall, using fixed-size mergeable sketches."""
    percentiles = (50, 80, 90)
    quantiles = F.percentile_approx(
        "actual_lead_days",
        [percentile / 100 for percentile in percentiles],
        SKETCH_ACCURACY,
    )
    return (
        _get_deliveries(
            purchases, aliases, F.year("order_date").cast("string").alias("year")
        )
        .withColumn("order_year", F.explode(F.array("year", F.lit("all"))))
        .groupBy("supplier_id", "order_year")
        .agg(
            F.count("*").alias("received_lines"),
            *[
                quantiles[position].alias(f"p{percentile}_days")
                for position, percentile in enumerate(percentiles)
            ],
        )
    )


def rush_lines(purchases: DataFrame) -> DataFrame:
    """Return rush lines with their `premium`: the cost above the item's median price on regular orders."""
    rush_purchases = purchases.filter("is_rush")
    median_prices = compute_quantiles(
        purchases.filter(~F.col("is_rush")),
        ["item_number"],
        "unit_price",
        {"usual_price": 0.5},
    )
    premium = F.col("qty_ordered") * clip_lower(
        F.col("unit_price") - F.col("usual_price"), 0.0
    )
    lines = rush_purchases.select(
        "po_id", "item_number", "order_date", "qty_ordered", "unit_price", "freight"
    )
    return lookup_join(lines, median_prices, "item_number").withColumn(
        "premium", premium
    )


def compute_purchasing_kpis(
    purchases: DataFrame, rush_purchases: DataFrame, period_fn: Callable = month_of
) -> DataFrame:
    """Aggregate line counts, purchase value and rush costs per order `period`."""
    period = period_fn("order_date")
    order_totals = (
        purchases.withColumn("period", period)
        .groupBy("period")
        .agg(
            F.count("*").alias("order_lines"),
            total(erp.ordered_value()).alias("purchases"),
        )
    )
    rush_totals = (
        rush_purchases.withColumn("period", period)
        .groupBy("period")
        .agg(
            F.count("*").alias("rush_lines"),
            total("freight").alias("rush_freight"),
            total("premium").alias("rush_premium"),
            (total("freight") + total("premium")).alias("rush_spend"),
        )
    )
    return order_totals.join(rush_totals, "period", "left").fillna(0)
