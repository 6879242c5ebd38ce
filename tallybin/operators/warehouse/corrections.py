"""Apply the stockroom's log of posting corrections as an overlay, so that the ledger stays immutable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import fill_null, map_lookup
from tallybin.functions.dates import month_of
from tallybin.functions.text import parse_number
from tallybin.terms import CORRECTION_TEXTS


def is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def get_latest_corrections(entries: DataFrame) -> DataFrame:
    """Parse the latest log entry per posting and kind. A malformed entry still supersedes an older one."""

    def get_detail_part(position: int) -> Column:
        text = F.trim(F.get(F.split("latest.detail", "->"), position))
        return F.when(~is_kind("duplicate"), F.nullif(text, F.lit("")))

    kind = map_lookup(
        "correction", {text: kind for kind, text in CORRECTION_TEXTS.items()}
    )
    old_value = F.col("corrected_from")
    new_value = F.col("corrected_to")
    format_checks = {
        "wrong_item": new_value.isNotNull(),
        "quantity": parse_number(old_value).isNotNull()
        & parse_number(new_value).isNotNull(),
        "duplicate": True,
    }
    return (
        entries.filter(F.col("correction").isin(*CORRECTION_TEXTS.values()))
        .groupBy("txn_id", kind.alias("kind"))
        .agg(F.max(F.struct("corrected_date", "detail")).alias("latest"))
        .select(
            "txn_id",
            "kind",
            get_detail_part(0).alias("corrected_from"),
            get_detail_part(1).alias("corrected_to"),
            "latest.corrected_date",
        )
        .withColumn("is_readable", map_lookup("kind", format_checks))
    )


def logged_postings(
    entries: DataFrame, ledger: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the few postings referenced by the log. Filtering once avoids shuffling the ledger in later steps."""
    postings = ledger.select(
        "txn_id", "item_number", "txn_date", "txn_type", "qty", *extra_columns
    )
    return postings.join(entries.select("txn_id").distinct(), "txn_id", "left_semi")


def correction_log(corrections: DataFrame, referenced_postings: DataFrame) -> DataFrame:
    """Add `is_valid` to the latest corrections: true if the entry is well-formed and its posting exists."""
    posted_ids = referenced_postings.select("txn_id", F.lit(True).alias("is_posted"))
    is_valid = F.col("is_readable") & F.isnotnull("is_posted")
    validated = corrections.join(posted_ids, "txn_id", "left").withColumn(
        "is_valid", is_valid
    )
    return validated.drop("is_readable", "is_posted")


def to_log_entries(corrections: DataFrame) -> DataFrame:
    """Convert parsed corrections to the stockroom's log format, which round-trips through `get_latest_corrections`."""
    return corrections.select(
        map_lookup("kind", CORRECTION_TEXTS).alias("correction"),
        "txn_id",
        F.concat(fill_null("corrected_from", ""), F.lit(" -> "), "corrected_to").alias(
            "detail"
        ),
        "corrected_date",
    )


def posting_errors(corrections: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join each valid correction to its posting and compute the `usage_delta` of applying it in isolation."""
    logged_qty = F.when(is_kind("quantity"), F.col("corrected_from").try_cast("double"))
    correct_qty = F.when(is_kind("quantity"), F.col("corrected_to").try_cast("double"))
    reversed_usage = F.when(is_kind("duplicate") & erp.is_usage(), 0 - F.abs("qty"))
    return ledger.join(corrections.filter("is_readable"), "txn_id").select(
        "txn_id",
        "kind",
        "item_number",
        "txn_date",
        "txn_type",
        "qty",
        F.when(is_kind("wrong_item"), F.col("corrected_to")).alias(
            "correct_item_number"
        ),
        logged_qty.alias("logged_qty"),
        correct_qty.alias("correct_qty"),
        F.coalesce(correct_qty - logged_qty, reversed_usage).alias("usage_delta"),
        erp.is_usage().alias("is_usage_posting"),
    )


def correct_postings(corrections: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ledger with reversed duplicates removed and item and quantity corrections applied."""
    unreversed = _with_corrections(corrections, ledger).filter(~F.col("is_reversed"))
    return unreversed.withColumns(
        {"item_number": F.col("right_item"), "qty": F.col("right_qty")}
    ).select(ledger.columns)


def summarise_monthly_corrections(
    corrections: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return monthly counts of postings, reversals, and unreversed postings whose item or quantity changes."""
    is_unreversed = ~F.col("is_reversed")
    return (
        _with_corrections(corrections, ledger)
        .groupBy(month_of("txn_date").alias("txn_month"))
        .agg(
            F.count("*").alias("postings"),
            F.count_if("is_reversed").alias("reversed"),
            F.count_if(
                is_unreversed & (F.col("right_item") != F.col("item_number"))
            ).alias("repointed"),
            F.count_if(is_unreversed & (F.col("right_qty") != F.col("qty"))).alias(
                "requantified"
            ),
        )
    )


def _with_corrections(corrections: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the corrected values (`right_item`, `right_qty`) and an `is_reversed` flag to every posting."""

    def get_corrected_value(kind: str) -> Column:
        return F.max(F.when(is_kind(kind), F.col("corrected_to")))

    overrides = (
        corrections.filter("is_readable")
        .groupBy("txn_id")
        .agg(
            get_corrected_value("wrong_item").alias("right_item"),
            get_corrected_value("quantity").cast("double").alias("right_qty"),
            F.bool_or(is_kind("duplicate")).alias("is_reversed"),
        )
    )
    return ledger.join(overrides, "txn_id", "left").withColumns(
        {
            "right_item": F.coalesce("right_item", "item_number"),
            "right_qty": F.coalesce(F.col("right_qty") * F.signum("qty"), "qty"),
            "is_reversed": fill_null("is_reversed", False),
        }
    )


def stock_changes(postings: DataFrame, sign: int = 1) -> DataFrame:
    """Return each posting's `change` to its item's stock, or the reversal of that change if `sign` is -1."""
    return postings.select(
        "item_number", "txn_date", (sign * erp.on_hand_change()).alias("change")
    )


def compute_corrected_stock_changes(
    corrections: DataFrame, referenced_postings: DataFrame, posted_changes: DataFrame
) -> DataFrame:
    """Return rows whose `change` sums to that of the corrected ledger.

    The result is the union of the original `stock_changes`, reversals of the `logged_postings`, and the
    corrected versions of those postings.
    """
    return posted_changes.union(stock_changes(referenced_postings, -1)).union(
        stock_changes(correct_postings(corrections, referenced_postings))
    )
