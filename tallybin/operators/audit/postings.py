"""Audit checks for the stock ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import clip_lower
from tallybin.operators.frames import sum_by
from tallybin.operators.joins import lookup_join, split_hot_keys, with_membership_flag
from tallybin.operators.ordering import (
    compute_quantiles_from_counts,
    value_counts,
    with_previous,
)
from tallybin.operators.warehouse.findings import get_subjects
from tallybin.operators.warehouse.resolution import with_article
from tallybin.settings import AuditRules
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY, CORRECTION_TEXTS

# Postings that match on all of these columns (null-safe) record the same movement.
MOVEMENT_KEY = ("item_number", "txn_type", "qty", "job_id", "location", "user_id")
POSTING_ORDER = ("txn_date", "txn_time", "txn_id")

# Scales a median absolute deviation to a standard deviation (Iglewicz and Hoaglin, 1993).
MAD_SCALE = 0.6745

BOM_OMISSION = "BOM omission"


def chronic_items(
    activity: DataFrame, review_log: DataFrame, rules: AuditRules
) -> DataFrame:
    """Return items written off repeatedly since one year before cleanup end, with the root cause if known."""
    repeated_write_offs = (
        activity.select(
            "item_number", "write_off_count", F.col("write_off_qty").alias("net_qty")
        )
        .filter(F.col("write_off_count") >= rules.chronic_write_offs)
        .withColumn("implied_monthly", F.abs("net_qty") / 12)
    )
    root_causes = (
        get_subjects(review_log, "UNRECORDED")
        .distinct()
        .withColumn("root_cause", F.lit(BOM_OMISSION))
    )
    return repeated_write_offs.join(root_causes, "item_number", "left")


def chronic_adjustments(
    chronic_write_offs: DataFrame,
    costs: DataFrame,
    bills: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Enrich chronic items with their written-off value and `on_no_bill`, which suggests a BOM omission."""
    components = bills.select(F.col("component_item").alias("item_number")).distinct()
    bom_articles = with_article(components, records).select(ARTICLE_KEY)
    items_with_costs = with_article(chronic_write_offs, records).join(
        costs, "item_number", "left"
    )
    return with_membership_flag(items_with_costs, bom_articles, "is_billed").select(
        *chronic_write_offs.columns,
        (F.abs("net_qty") * F.col("unit_cost")).alias("written_off_value"),
        (~F.col("is_billed")).alias("on_no_bill"),
    )


def suspect_adjustments(ledger: DataFrame, chronic_write_offs: DataFrame) -> DataFrame:
    """Return adjustments without a usable reason code and write-offs attributed to unrecorded usage."""
    output_cols = ("txn_id", "item_number", "txn_date", "qty", "reason_code", "user_id")
    omitted_items = chronic_write_offs.filter(
        F.col("root_cause") == BOM_OMISSION
    ).select("item_number")
    candidates = ledger.filter(
        erp.is_adjustment() & (erp.has_catch_all_reason() | erp.is_write_off())
    )
    return (
        with_membership_flag(
            materialize(candidates.select(*output_cols, "txn_type")),
            omitted_items,
            "is_omitted",
        )
        .select(
            *output_cols,
            erp.has_catch_all_reason().alias("is_catch_all"),
            (erp.is_write_off() & F.col("is_omitted")).alias("is_unrecorded"),
        )
        .filter(F.col("is_catch_all") | F.col("is_unrecorded"))
    )


def fingerprint_movements(ledger: DataFrame) -> DataFrame:
    """Return stock movements with a `fingerprint` hash of `MOVEMENT_KEY`. Hash collisions are rare but possible."""
    fingerprint = F.xxhash64(*MOVEMENT_KEY).alias("fingerprint")
    return ledger.filter(erp.is_movement()).select(
        fingerprint, *MOVEMENT_KEY, *POSTING_ORDER
    )


def find_repeated_movements(movements: DataFrame) -> DataFrame:
    """Return movements posted at most a day after one with the same key, with `previous_txn_id` and `gap_days`.

    Expects the output of `fingerprint_movements`. A window partitioned by movement key needs only one shuffle.
    Hot keys that would overload a single task are sorted in slices instead.
    """
    partition_cols = ["fingerprint", *MOVEMENT_KEY]
    lag_cols = ["txn_id", "txn_date"]
    regular_rows, hot_key_rows = split_hot_keys(movements, "fingerprint")
    window = Window.partitionBy(*partition_cols).orderBy(*POSTING_ORDER)
    lagged = regular_rows.withColumn(
        "previous", F.lag(F.struct(*lag_cols)).over(window)
    )
    if hot_key_rows is not None:
        lagged = lagged.unionByName(
            with_previous(hot_key_rows, partition_cols, POSTING_ORDER, lag_cols)
        )
    gap_days = F.datediff("txn_date", "previous.txn_date")
    return lagged.filter(gap_days <= 1).select(
        *movements.columns,
        F.col("previous.txn_id").alias("previous_txn_id"),
        gap_days.alias("gap_days"),
    )


def duplicate_postings(ledger: DataFrame, correction_entries: DataFrame) -> DataFrame:
    """Return movements reposted on the same or next day, with `is_confirmed` set if the stockroom reversed them."""
    reversals = correction_entries.filter(
        F.col("correction") == CORRECTION_TEXTS["duplicate"]
    )
    confirmed = reversals.select("txn_id", F.lit(True).alias("is_confirmed")).distinct()
    return (
        find_repeated_movements(fingerprint_movements(ledger))
        .select("txn_id", "item_number", "txn_type", "qty", "txn_date", "gap_days")
        .join(confirmed, "txn_id", "left")
        .fillna(False)
    )


def confirmed_duplicates(
    ledger: DataFrame, logged_postings: DataFrame, correction_entries: DataFrame
) -> DataFrame:
    """Return the confirmed rows of `duplicate_postings`, checking only movements that match a reversed posting.

    `logged_postings` must include every posting referenced by `correction_entries`.
    """
    reversals = correction_entries.filter(
        F.col("correction") == CORRECTION_TEXTS["duplicate"]
    ).select("txn_id")
    candidate_dates = F.explode(F.array("txn_date", F.date_sub("txn_date", 1))).alias(
        "txn_date"
    )
    candidate_keys = (
        fingerprint_movements(logged_postings)
        .join(reversals, "txn_id", "left_semi")
        .select("fingerprint", candidate_dates)
        .distinct()
    )
    candidates = materialize(
        fingerprint_movements(ledger).join(
            materialize(candidate_keys), candidate_keys.columns, "left_semi"
        )
    )
    return duplicate_postings(candidates, correction_entries).filter("is_confirmed")


def find_quantity_outliers(ledger: DataFrame, rules: AuditRules) -> DataFrame:
    """Return quantity outliers per item and transaction type, scored by median absolute deviation (MAD)."""
    group_cols = ["item_number", "txn_type"]
    movements = ledger.filter(erp.is_movement()).select("txn_id", *group_cols, "qty")
    qty_counts = materialize(
        value_counts(movements.withColumn("size", F.abs("qty")), group_cols, "size")
    )
    medians = compute_quantiles_from_counts(qty_counts, group_cols, {"median_qty": 0.5})
    deviations = lookup_join(
        qty_counts.withColumn("size_id", F.hash("value")), medians, group_cols
    ).withColumn("value", F.abs(F.col("value") - F.col("median_qty")))
    mad_group_cols = [*group_cols, "median_qty"]
    mad_stats = compute_quantiles_from_counts(
        sum_by(deviations, [*mad_group_cols, "value"], "rows"),
        mad_group_cols,
        {"mad": 0.5},
    )
    modified_z_score = (
        MAD_SCALE * (F.abs("qty") - F.col("median_qty")) / clip_lower("mad", 1.0)
    )
    scored = lookup_join(movements, mad_stats, group_cols).select(
        *movements.columns, "median_qty", "mad", modified_z_score.alias("score")
    )
    return scored.filter(F.abs("score") > rules.outlier_score)
