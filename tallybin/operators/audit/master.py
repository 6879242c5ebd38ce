"""Audit checks for master data: item records, bills of materials (BOMs) and suppliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import clip_lower, fill_null, map_lookup
from tallybin.functions.text import supplier_key
from tallybin.operators.joins import lookup_join
from tallybin.operators.warehouse.findings import get_findings
from tallybin.operators.warehouse.resolution import filter_live_records
from tallybin.settings import AuditRules, Calendar
from tallybin.terms import ARTICLE_KEY


def dead_records(
    records: DataFrame,
    activity: DataFrame,
    purchases: DataFrame,
    calendar: Calendar,
    rules: AuditRules,
) -> DataFrame:
    """Return records still marked active that have few movements and no purchases in the dormancy lookback window."""
    cutoff_date = F.add_months(F.lit(calendar.cleanup_end), -rules.dormant_months)
    movement_counts = activity.select(
        "item_number", F.col("recent_postings").alias("movements")
    )
    purchased_items = (
        purchases.filter(F.col("order_date") >= cutoff_date)
        .select("item_number")
        .distinct()
    )
    return (
        records.filter(F.col("status") == "ACTIVE")
        .join(purchased_items, "item_number", "left_anti")
        .join(movement_counts, "item_number", "left")
        .select(
            "item_number",
            "item_class",
            "last_updated",
            fill_null("movements", 0).alias("movements_24m"),
            F.isnotnull("movements").alias("has_stray_posting"),
            F.when(F.col("dead_verdict") == "KEPT", "KEPT")
            .otherwise("DEACTIVATED")
            .alias("disposition"),
        )
        .filter(F.col("movements_24m") <= rules.dormant_postings)
    )


def is_stale_point(
    current_point: Column | str, recomputed_point: Column | str, rules: AuditRules
) -> Column:
    """Check whether a reorder point's gap to its recomputed value meets both the absolute and relative thresholds."""
    baseline = fill_null(current_point, 0.0)
    abs_diff = F.abs(fill_null(recomputed_point, 0.0) - baseline)
    return (abs_diff >= rules.stale_point_units) & (
        abs_diff >= rules.stale_point_share * clip_lower(baseline, 1.0)
    )


def recommend_parameters(
    records: DataFrame, usage: DataFrame, abc: DataFrame, rules: AuditRules
) -> DataFrame:
    """Compute reorder point and safety stock for each live record in use, from its own usage and master lead time."""
    used_records = filter_live_records(records).join(
        usage.filter(F.col("units_used") > 0), "item_number"
    )
    lead_days = clip_lower(
        fill_null(F.nullifzero("master_lead_time_days"), rules.default_lead_days),
        rules.min_lead_days,
    )
    lead_time_demand = F.col("units_used") * lead_days / rules.usage_days
    item_demand = used_records.select(
        "item_number", ARTICLE_KEY, "reorder_point", lead_time_demand.alias("demand")
    )
    safety_stock = F.rint(
        map_lookup("abc", rules.safety_factors) * F.sqrt(clip_lower("demand", 1.0))
    )
    reorder_point = F.rint(F.col("demand") + safety_stock)
    return (
        lookup_join(item_demand, abc.select(ARTICLE_KEY, "abc"), ARTICLE_KEY)
        .fillna("C", ["abc"])
        .select(
            "item_number",
            "abc",
            F.col("reorder_point").alias("old_reorder_point"),
            reorder_point.alias("new_reorder_point"),
            safety_stock.alias("new_safety_stock"),
            (reorder_point - fill_null("reorder_point", 0.0)).alias("gap_units"),
        )
        .withColumn(
            "is_stale", is_stale_point("old_reorder_point", "new_reorder_point", rules)
        )
    )


def merged_records(records: DataFrame) -> DataFrame:
    """Return live records that share an article key with another live record, with their `cluster_size`."""
    members = filter_live_records(records).select(
        "item_number", ARTICLE_KEY, "is_survivor"
    )
    cluster_sizes = (
        members.groupBy(ARTICLE_KEY)
        .agg(F.count("*").alias("cluster_size"))
        .filter(F.col("cluster_size") > 1)
    )
    return lookup_join(members, cluster_sizes, ARTICLE_KEY, "inner").select(
        "item_number", ARTICLE_KEY, "cluster_size", "is_survivor"
    )


def duplicate_items(merged: DataFrame, usage: DataFrame) -> DataFrame:
    """Join usage to merged records to show how each article's usage is split across its duplicates."""
    return merged.join(usage, "item_number", "left").fillna(0.0, ["units_used"])


def incomplete_items(records: DataFrame) -> DataFrame:
    """Return live records with a missing required field, or with different units of measure and no conversion."""
    return (
        filter_live_records(records)
        .filter(erp.has_blank_field() | erp.has_uom_mismatch())
        .select(
            "item_number",
            ARTICLE_KEY,
            "item_class",
            F.col("stock_uom").alias("uom"),
            "purchase_uom",
            F.isnull("standard_cost").alias("missing_cost"),
            F.isnull("reorder_point").alias("missing_reorder_point"),
            F.isnull("primary_supplier_id").alias("missing_supplier"),
            erp.has_uom_mismatch().alias("uom_mismatch"),
        )
    )


def find_bom_omissions(review_log: DataFrame, bills: DataFrame) -> DataFrame:
    """Return components reported as used in a product that have no direct entry in its BOM."""
    output_cols = (
        "review_id",
        "product_number",
        "component_item",
        "qty_per",
        "change_date",
    )
    bom_findings = get_findings(review_log, "BOM_CHANGE").select(
        "review_id", "subject", "target", "amount", "decision_date"
    )
    reported_components = bom_findings.filter(F.isnotnull("target")).toDF(*output_cols)
    bom_entries = bills.select("product_number", "component_item").distinct()
    return reported_components.join(
        bom_entries, bom_entries.columns, "left_anti"
    ).select(*output_cols)


def fragmented_suppliers(suppliers: DataFrame) -> DataFrame:
    """Return supplier records whose names match after normalising case, punctuation and legal suffix."""
    normalised = suppliers.select(
        "supplier_id", "supplier_name", supplier_key("supplier_name").alias("name_norm")
    )
    duplicate_names = (
        normalised.filter(F.col("name_norm") != "")
        .groupBy("name_norm")
        .agg(F.count("*").alias("record_count"))
        .filter(F.col("record_count") > 1)
    )
    return lookup_join(normalised, duplicate_names, "name_norm", "inner").select(
        *normalised.columns, "record_count"
    )
