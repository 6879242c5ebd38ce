"""ERP business rules, as column expressions over the staged tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybin import terms
from tallybin.functions.columns import clip_lower, first_match, fill_null


def is_txn_type(*types: str) -> Column:
    return F.col("txn_type").isin(*types)


def is_usage() -> Column:
    return is_txn_type(*terms.USAGE_TYPES)


def is_movement() -> Column:
    return is_txn_type(*terms.MOVEMENT_TYPES)


def is_adjustment() -> Column:
    return is_txn_type("ADJUST")


def balance_change() -> Column:
    """Return a posting's signed change to the book balance. Outflows may be entered with either sign."""
    inflow = F.when(is_txn_type(*terms.INFLOW_TYPES), F.col("qty"))
    return inflow.when(is_txn_type(*terms.OUTFLOW_TYPES), -F.abs("qty")).otherwise(0.0)


def on_hand_change() -> Column:
    """Return a posting's signed change to on-hand stock for planning. Only receipts and adjustments can add stock."""
    return F.when(is_txn_type("RECEIPT", "ADJUST"), F.col("qty")).otherwise(
        -F.abs("qty")
    )


def is_count_correction() -> Column:
    return is_adjustment() & fill_null(
        F.col("reason_code").isin(*terms.COUNT_REASONS), False
    )


def is_write_off() -> Column:
    """Check whether a posting is a negative adjustment that is not backed by a physical count."""
    return is_adjustment() & (F.col("qty") < 0) & ~is_count_correction()


def has_vague_reason() -> Column:
    return fill_null(F.col("reason_code").isin(*terms.VAGUE_REASONS), True)


def has_catch_all_reason() -> Column:
    return fill_null(F.col("reason_code").isin(*terms.CATCH_ALL_REASONS), True)


def has_shared_login() -> Column:
    """Check whether a posting used a shared login; null for a missing user, which is neither shared nor named."""
    return F.col("user_id").isin(*terms.SHARED_LOGINS)


def is_open() -> Column:
    return F.col("status") == "OPEN"


def is_received() -> Column:
    return F.col("received_date").isNotNull()


def outstanding_qty() -> Column:
    """Return the quantity not yet received on a purchase line; negative after an over-delivery."""
    return F.col("qty_ordered") - fill_null("qty_received", 0.0)


def ordered_value() -> Column:
    return F.col("qty_ordered") * F.col("unit_price")


def received_value() -> Column:
    return fill_null("qty_received", 0.0) * F.col("unit_price")


def has_completed_units() -> Column:
    """Check whether a job completed at least one unit, regardless of its status."""
    return F.col("completed_date").isNotNull() & (F.col("qty_completed") > 0)


def is_on_floor(day: Column) -> Column:
    """Check whether a job was released but not yet completed as of `day`."""
    return (F.col("release_date") <= day) & fill_null(
        F.col("completed_date") > day, True
    )


def has_blank_field() -> Column:
    """Check whether an item record is missing a field required for purchasing."""
    return (
        F.isnull("standard_cost")
        | F.isnull("reorder_point")
        | F.isnull("primary_supplier_id")
    )


def has_uom_mismatch() -> Column:
    """Check whether an item record has different purchase and stock units of measure but no conversion factor."""
    return fill_null(F.col("stock_uom") != F.col("purchase_uom"), False) & F.isnull(
        "uom_conversion"
    )


def relative_count_variance() -> Column:
    """Return the absolute count variance divided by the book quantity, which is clipped to at least 1."""
    return F.abs("count_variance") / clip_lower("system_qty", 1.0)


def count_error() -> Column:
    """Return `relative_count_variance`, or exactly 100% if stock was counted against a book quantity of 0 or less."""
    return F.when(
        (F.col("system_qty") <= 0) & (F.col("counted_qty") > 0), 1.0
    ).otherwise(relative_count_variance())


def shortage_cause() -> Column:
    """Return the data error that explains the shortage in a daily position row."""
    phantom, stale, unrecorded = terms.TRACED_CAUSES
    causes = {
        phantom: F.col("order_suppressed"),
        stale: F.col("inbound_overdue"),
        unrecorded: (F.col("physical") <= 0) & (F.col("book") > 0),
    }
    return first_match(causes, "other")
