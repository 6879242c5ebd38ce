"""Audit summaries: the error register, example records, error rates per table and the defect profile."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import fill_null, share, tally, total
from tallybin.functions.dates import in_period
from tallybin.operators.frames import summarise, union_all
from tallybin.operators.joins import lookup_join
from tallybin.operators.ordering import compute_quantiles
from tallybin.operators.warehouse.corrections import is_kind
from tallybin.operators.warehouse.findings import get_subjects, get_target_items
from tallybin.operators.warehouse.resolution import filter_live_records
from tallybin.settings import Calendar
from tallybin.terms import ARTICLE_KEY

ERROR_NAMES = {
    1: "Dead item records",
    2: "Stale lead times",
    3: "Stale reorder points",
    4: "Duplicate item records",
    5: "Units of measure without a conversion",
    6: "Blank required fields",
    7: "Components missing from bills",
    8: "Suppliers under several records",
    9: "Unrecorded consumption",
    10: "Postings on the wrong item",
    11: "Postings with the wrong quantity",
    12: "Duplicate postings",
    13: "Adjustments without a usable reason",
    14: "Free-text purchases",
    15: "Receipts keyed late",
    16: "Documents never closed",
}

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

ITEMS = "item_master"
BILLS = "bill_of_materials"
SUPPLIERS = "supplier_master"
LEDGER = "inventory_transactions"
PURCHASES = "purchase_orders"
JOBS = "production_orders"


class Audit(NamedTuple):
    """The audited source tables, followed by the results of each audit rule."""

    records: DataFrame
    bills: DataFrame
    suppliers: DataFrame
    ledger: DataFrame
    purchases: DataFrame
    jobs: DataFrame
    item_activity: DataFrame
    dead_records: DataFrame
    lead_time_stats: DataFrame
    parameter_recommendations: DataFrame
    duplicate_items: DataFrame
    incomplete_items: DataFrame
    bom_omissions: DataFrame
    fragmented_suppliers: DataFrame
    suspect_adjustments: DataFrame
    posting_errors: DataFrame
    free_text_purchases: DataFrame
    batched_receipts: DataFrame
    open_documents: DataFrame

    def flagged_documents(self, document_type: str) -> DataFrame:
        return self.open_documents.filter(
            F.col("is_flagged") & (F.col("document_type") == document_type)
        )


FlaggedRecords = dict[tuple[int, str], DataFrame]


def flagged_rows(audit: Audit, confirmed_duplicates: DataFrame) -> FlaggedRecords:
    """Return the flagged rows for each register entry, keyed by error number and ERP table."""
    has_missing_field = (
        F.col("missing_cost")
        | F.col("missing_reorder_point")
        | F.col("missing_supplier")
    )
    return {
        (1, ITEMS): audit.dead_records,
        (2, ITEMS): audit.lead_time_stats.filter("is_stale"),
        (3, ITEMS): audit.parameter_recommendations.filter("is_stale"),
        (4, ITEMS): audit.duplicate_items,
        (5, ITEMS): audit.incomplete_items.filter("uom_mismatch"),
        (6, ITEMS): audit.incomplete_items.filter(has_missing_field),
        (7, BILLS): audit.bom_omissions,
        (8, SUPPLIERS): audit.fragmented_suppliers,
        (9, LEDGER): audit.suspect_adjustments.filter("is_unrecorded"),
        (10, LEDGER): audit.posting_errors.filter(is_kind("wrong_item")),
        (11, LEDGER): audit.posting_errors.filter(is_kind("quantity")),
        (12, LEDGER): confirmed_duplicates,
        (13, LEDGER): audit.suspect_adjustments.filter("is_catch_all"),
        (14, PURCHASES): audit.free_text_purchases,
        (15, PURCHASES): audit.batched_receipts,
        (16, PURCHASES): audit.flagged_documents("PO"),
        (16, JOBS): audit.flagged_documents("JOB"),
    }


def error_register(audit: Audit, flagged: FlaggedRecords) -> DataFrame:
    """Count flagged and in-scope rows for each error. Unit of measure mismatches are counted once per article."""
    rows_to_count = flagged | {
        (5, ITEMS): flagged[5, ITEMS].select(ARTICLE_KEY).distinct()
    }
    flagged_dfs = [
        df.select(
            F.lit(error_no).alias("error_no"),
            F.lit(table).alias("erp_table"),
            F.lit(1).alias("flagged"),
        )
        for (error_no, table), df in rows_to_count.items()
    ]

    def count_in_scope(
        table: str, df: DataFrame, count_exprs: dict[int, Column]
    ) -> DataFrame:
        return summarise(df, "error_no int, size bigint", count_exprs).withColumn(
            "erp_table", F.lit(table)
        )

    row_count = F.count("*")
    live_count = F.count_if(~F.col("is_dead"))
    scope_counts = [
        count_in_scope(
            ITEMS,
            audit.records,
            {1: row_count} | dict.fromkeys(range(2, 7), live_count),
        ),
        count_in_scope(BILLS, _get_all_bom_entries(audit), {7: row_count}),
        count_in_scope(SUPPLIERS, audit.suppliers, {8: row_count}),
        count_in_scope(
            LEDGER,
            audit.item_activity,
            dict.fromkeys(range(9, 13), tally("postings")) | {13: tally("adjustments")},
        ),
        count_in_scope(
            PURCHASES, audit.purchases, dict.fromkeys(range(14, 17), row_count)
        ),
        count_in_scope(JOBS, audit.jobs, {16: row_count}),
    ]
    return (
        union_all(flagged_dfs + scope_counts)
        .groupBy("error_no", "erp_table")
        .agg(
            tally("flagged").alias("rows_flagged"), F.sum("size").alias("rows_in_scope")
        )
    )


def _get_all_bom_entries(audit: Audit) -> DataFrame:
    """Return the `product_number` of every existing or omitted BOM entry."""
    return audit.bills.select("product_number").union(
        audit.bom_omissions.select("product_number")
    )


def select_error_examples(
    flagged: FlaggedRecords,
    chronic_write_offs: DataFrame,
    calendar: Calendar,
    top_n: int = 2,
) -> DataFrame:
    """Return the `top_n` most severe records per error, or the first by record ID if it has no severity metric."""
    id_cols_by_table = {
        ITEMS: ["item_number"],
        BILLS: ["product_number", "component_item"],
        SUPPLIERS: ["supplier_id"],
        LEDGER: ["txn_id"],
        PURCHASES: ["po_id", "line"],
    }

    def with_write_off_count(df: DataFrame, item_col: str) -> DataFrame:
        return lookup_join(
            df,
            chronic_write_offs.select(
                F.col("item_number").alias(item_col), "write_off_count"
            ),
            item_col,
        )

    enriched = flagged | {
        (7, BILLS): with_write_off_count(flagged[7, BILLS], "component_item"),
        (9, LEDGER): with_write_off_count(flagged[9, LEDGER], "item_number"),
        (16, PURCHASES): flagged[16, PURCHASES].withColumnRenamed(
            "document_id", "po_id"
        ),
    }
    severities = {
        2: F.col("gap_days"),
        3: F.abs("gap_units"),
        7: fill_null("write_off_count", 0),
        9: fill_null("write_off_count", 0),
        16: F.datediff(F.lit(calendar.cleanup_end), "document_date"),
    }
    candidates = union_all(
        df.select(
            F.lit(error_no).alias("error_no"),
            F.concat_ws("/", *id_cols_by_table[table]).alias("record_id"),
            severities.get(error_no, F.lit(0)).cast("double").alias("severity"),
        )
        for (error_no, table), df in enriched.items()
        if table in id_cols_by_table
    )
    # Spark pushes the rank limit down to each map task, so only `top_n` rows per error and task are shuffled.
    severity_rank = F.row_number().over(
        Window.partitionBy("error_no").orderBy(F.desc("severity"), "record_id")
    )
    ranked = candidates.select(
        "error_no", severity_rank.alias("example_no"), "record_id", "severity"
    )
    return ranked.filter(F.col("example_no") <= top_n)


def compute_table_error_rates(
    audit: Audit, review_log: DataFrame, backflush_gap: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute error rates for each table, live records and the report year's jobs, counting each row once."""

    def flag_items(df: DataFrame, *flags: str) -> DataFrame:
        return df.select("item_number", *[F.lit(True).alias(flag) for flag in flags])

    item_errors = union_all(
        [
            flag_items(audit.lead_time_stats.filter("is_stale"), "stale", "faulty"),
            flag_items(
                audit.parameter_recommendations.filter("is_stale"), "stale", "faulty"
            ),
            flag_items(audit.duplicate_items, "faulty", "history"),
            flag_items(audit.incomplete_items, "faulty"),
            flag_items(get_subjects(review_log, "UNRECORDED"), "history"),
            flag_items(
                get_target_items(review_log, "FREE_TEXT", "confirmed"), "history"
            ),
        ]
    )
    flags_by_item = item_errors.groupBy("item_number").agg(
        *[F.max(flag).alias(flag) for flag in item_errors.columns[1:]]
    )
    is_live = ~F.col("is_dead")
    item_counts = summarise(
        audit.records.join(flags_by_item, "item_number", "left"),
        "scope string, row_count bigint, error_rows bigint",
        {
            ITEMS: (F.count("*"), F.count_if(F.col("is_dead") | F.col("faulty"))),
            "live_stale": (F.count_if(is_live), F.count_if(is_live & F.col("stale"))),
            "live_any": (F.count_if(is_live), F.count_if(is_live & F.col("faulty"))),
            "live_history": (
                F.count_if(is_live),
                F.count_if(is_live & F.col("history")),
            ),
        },
    )

    def union_distinct_keys(key_cols: list[str], *dfs: DataFrame) -> DataFrame:
        return union_all(df.select(key_cols) for df in dfs).distinct()

    generic_or_open_lines = audit.purchases.filter(
        F.col("is_generic_item") | erp.is_open()
    )
    report_year_jobs = audit.jobs.filter(in_period("due_date", calendar.report_period))
    underposted_jobs = (
        backflush_gap.filter(F.col("unrecorded_qty") > 0).select("order_id").distinct()
    )
    scopes = {
        LEDGER: (
            audit.ledger,
            union_distinct_keys(
                ["txn_id"], audit.suspect_adjustments, audit.posting_errors
            ),
        ),
        PURCHASES: (
            audit.purchases,
            union_distinct_keys(
                ["po_id", "line"], generic_or_open_lines, audit.batched_receipts
            ),
        ),
        BILLS: (_get_all_bom_entries(audit), audit.bom_omissions),
        SUPPLIERS: (audit.suppliers, audit.fragmented_suppliers),
        JOBS: (audit.jobs, audit.flagged_documents("JOB")),
        f"jobs_{calendar.report_year}": (
            report_year_jobs,
            report_year_jobs.join(underposted_jobs, "order_id", "left_semi"),
        ),
    }
    scope_counts = [
        df.agg(F.lit(scope).alias("scope"), F.count("*").alias(metric))
        for scope, dfs in scopes.items()
        for metric, df in zip(("row_count", "error_rows"), dfs)
    ]
    return (
        union_all([item_counts, *scope_counts])
        .groupBy("scope")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("error_rows").alias("error_rows"),
        )
        .withColumn("error_share", F.try_divide("error_rows", "row_count"))
    )


def receipt_weekday_shares() -> list[Column]:
    """Return ledger aggregate expressions for the share of receipts on each weekday, starting with Monday."""
    return [
        share(F.weekday("txn_date") == day, among=erp.is_txn_type("RECEIPT"))
        for day in range(7)
    ]


def adjusted_to_moved() -> Column:
    """Return a ledger aggregate expression for the ratio of quantity adjusted to quantity moved."""
    return F.try_divide(
        total(F.abs("qty"), erp.is_adjustment()), total(F.abs("qty"), erp.is_movement())
    )


def profile_defects(
    lead_times: DataFrame,
    recommendations: DataFrame,
    ledger: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Compute metrics for the size of lead time and reorder point errors, and for adjustment and receipt patterns."""
    schema = "metric string, metric_value double"
    gap_days = F.col("gap_days")
    is_stale = F.col("is_stale")
    lead_time_metrics = {
        "lead_gap_over_3": share(F.abs(gap_days) > 3),
        "lead_gap_over_7": share(F.abs(gap_days) > 7),
        "stale_gap_mean": F.avg(F.when(is_stale, gap_days)),
        "stale_longer": share(gap_days > 0, among=is_stale),
    }
    stale_points = recommendations.filter(is_stale).withColumn(
        "change", F.abs("gap_units")
    )
    median_change = compute_quantiles(stale_points, [], "change", {"metric_value": 0.5})
    weekday_shares = receipt_weekday_shares()
    ledger_metrics = {
        "adjusted_to_moved": adjusted_to_moved(),
        "vague_reasons": share(erp.has_catch_all_reason(), among=erp.is_adjustment()),
        **{f"receipts_{day}": value for day, value in zip(WEEKDAYS, weekday_shares)},
        "peak_weekday": F.array_position(
            F.array(weekday_shares), F.greatest(*weekday_shares)
        ),
    }
    return union_all(
        [
            summarise(
                lead_times.join(
                    filter_live_records(records), "item_number", "left_semi"
                ),
                schema,
                lead_time_metrics,
            ),
            median_change.withColumn("metric", F.lit("point_change_median")),
            summarise(
                stale_points, schema, {"point_too_low": share(F.col("gap_units") > 0)}
            ),
            summarise(ledger, schema, ledger_metrics),
        ]
    )
