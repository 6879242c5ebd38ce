"""Audit remediation: clean the item master and reconcile the buyer's notes with the ERP."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import first_match, fill_null, map_lookup
from tallybin.functions.text import first_figure
from tallybin.operators.joins import lookup_join
from tallybin.operators.warehouse.balances import last_count
from tallybin.operators.warehouse.findings import get_latest_decisions

# Item master columns that the cleanup may update.
CLEANED_COLUMNS = (
    "status",
    "master_lead_time_days",
    "reorder_point",
    "safety_stock",
    "uom_conversion",
    "standard_cost",
    "primary_supplier_id",
)


def count_lines_per_supplier(purchases: DataFrame) -> DataFrame:
    """Count purchase `lines` per item number and supplier."""
    lines_with_supplier = purchases.filter(F.isnotnull("supplier_id"))
    return lines_with_supplier.groupBy("item_number", "supplier_id").agg(
        F.count("*").alias("lines")
    )


def most_frequent_supplier() -> Column:
    """Return an aggregate selecting the top supplier in `count_lines_per_supplier`, breaking ties by lowest ID."""
    return F.min_by("supplier_id", F.struct(-F.col("lines"), "supplier_id")).alias(
        "usual_supplier"
    )


def clean_item_master(
    records: DataFrame,
    lead_times: DataFrame,
    recommendations: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Return each record's post-cleanup `CLEANED_COLUMNS` with a `was_changed` flag.

    Dead records can only be deactivated. For live records, lead time, reorder point and safety stock are
    overwritten with any recommended values, and the other fields are backfilled where null.
    """
    latest_prices = purchases.groupBy("item_number").agg(
        F.max_by("unit_price", F.struct("order_date", "po_id", "line")).alias(
            "last_price"
        )
    )
    enriched = (
        records.join(
            lead_times.select("item_number", "recommended_days"), "item_number", "left"
        )
        .join(recommendations, "item_number", "left")
        .join(latest_prices, "item_number", "left")
        .join(
            count_lines_per_supplier(purchases)
            .groupBy("item_number")
            .agg(most_frequent_supplier()),
            "item_number",
            "left",
        )
    )

    def when_live(col_name: str) -> Column:
        return F.when(~F.col("is_dead"), F.col(col_name))

    cleaning_exprs = {
        "status": F.when(F.col("dead_verdict") == "DEACTIVATED", "INACTIVE").otherwise(
            F.col("status")
        ),
        "master_lead_time_days": F.coalesce(
            when_live("recommended_days"), "master_lead_time_days"
        ),
        "reorder_point": F.coalesce(when_live("new_reorder_point"), "reorder_point"),
        "safety_stock": F.coalesce(when_live("new_safety_stock"), "safety_stock"),
        "uom_conversion": F.coalesce("uom_conversion", when_live("pack_factor")),
        "standard_cost": F.coalesce("standard_cost", when_live("last_price")),
        "primary_supplier_id": F.coalesce(
            "primary_supplier_id", when_live("usual_supplier")
        ),
    }
    updated_cols = [cleaning_exprs[name].alias(name) for name in CLEANED_COLUMNS]
    was_changed = F.struct(updated_cols) != F.struct(*CLEANED_COLUMNS)
    return enriched.select(
        "item_number", *updated_cols, was_changed.alias("was_changed")
    )


def get_changed_records(item_master: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return the full `item_master` rows changed by the cleanup, with the cleaned values applied."""
    changes = cleaned.filter("was_changed")
    return (
        item_master.drop(*CLEANED_COLUMNS)
        .join(changes, "item_number")
        .select(item_master.columns)
    )


def compare_masters(after: DataFrame, before: DataFrame) -> DataFrame:
    """Compare two item master snapshots, returning the `CLEANED_COLUMNS` of `after` with a `was_changed` flag."""
    values = F.struct(*CLEANED_COLUMNS)
    original = before.select("item_number", values.alias("original"))
    return after.join(original, "item_number", "left").select(
        "item_number",
        *CLEANED_COLUMNS,
        (~values.eqNullSafe(F.col("original"))).alias("was_changed")
    )


def nicknames(notes: DataFrame, review_log: DataFrame) -> DataFrame:
    """Return each nickname in the buyer's notes with its latest stock quantity and mapped item number, if any."""
    latest_note = F.max(F.struct("last_updated", "on_hand_note"))["on_hand_note"]
    sheet_quantities = notes.groupBy("item_ref").agg(
        first_figure(latest_note).alias("sheet_qty")
    )
    item_mapping = get_latest_decisions(review_log, "NICKNAME", "item_ref").select(
        "item_ref", F.col("target").alias("item_number")
    )
    return sheet_quantities.join(item_mapping, "item_ref", "left")


def reconcile_notes(
    mapped_notes: DataFrame, stock: DataFrame, counts: DataFrame
) -> DataFrame:
    """Determine whether the spreadsheet or ERP quantity is closer to the latest stock count, and set `next_step`."""
    latest_counts = counts.groupBy("item_number").agg(
        last_count("counted_qty")["counted_qty"].alias("counted_qty")
    )
    erp_balances = stock.select("item_number", F.col("on_hand_units").alias("erp_qty"))
    sheet_qty = F.col("sheet_qty")
    erp_qty = F.col("erp_qty")
    counted_qty = F.col("counted_qty")
    outcomes = {
        "unmatched": sheet_qty.isNull() | erp_qty.isNull(),
        "agree": sheet_qty == erp_qty,
        "uncounted": counted_qty.isNull(),
        "spreadsheet": F.abs(sheet_qty - counted_qty) < F.abs(erp_qty - counted_qty),
    }
    next_step = fill_null(
        map_lookup("outcome", {"spreadsheet": "correct erp", "erp": "update sheet"}),
        "none",
    )
    return (
        lookup_join(
            mapped_notes,
            erp_balances.join(latest_counts, "item_number", "full"),
            "item_number",
        )
        .select(
            "item_ref",
            "item_number",
            sheet_qty,
            erp_qty,
            counted_qty,
            first_match(outcomes, "erp").alias("outcome"),
        )
        .withColumn("next_step", next_step)
    )
