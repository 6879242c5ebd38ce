"""Data quality audit: one job per error type, plus summaries across all types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.functions.columns import map_lookup
from tallybin.operators.audit import checks, postings, register
from tallybin.plans.audit import AuditPlan
from tallybin.settings import DEFAULTS, Settings
from tallybin.sources import storage
from tallybin.sources.schemas import SCHEMAS


def dead_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find active records with no movement or purchase in two years, and recommend an action for each."""
    return AuditPlan(spark, data_dir, settings).dead_records


def parameter_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute reorder points and safety stock from recorded usage, and flag stale ERP values."""
    return AuditPlan(spark, data_dir, settings).parameter_recommendations


def duplicate_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the records of articles that have multiple item numbers, with the usage posted to each."""
    return AuditPlan(spark, data_dir, settings).duplicate_items


def incomplete_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find live records missing a cost, reorder point, supplier or required unit conversion."""
    return AuditPlan(spark, data_dir, settings).incomplete_items


def bom_omissions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find components that were used in a product but are missing from its bill of materials (BOM)."""
    return AuditPlan(spark, data_dir, settings).bom_omissions


def fragmented_suppliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find supplier records with duplicate names, ignoring case, punctuation and legal suffix."""
    return AuditPlan(spark, data_dir, settings).fragmented_suppliers


def suspect_adjustments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find adjustments without a usable reason code and write-offs that mask unrecorded consumption."""
    return AuditPlan(spark, data_dir, settings).suspect_adjustments


def chronic_adjustments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List items with recurring write-offs, with the cause, the value lost and whether they appear in any BOM."""
    return AuditPlan(spark, data_dir, settings).chronic_adjustments


def posting_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List confirmed wrong-item, wrong-quantity and duplicate postings, with the effect of each on usage."""
    return AuditPlan(spark, data_dir, settings).posting_errors


def duplicate_postings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find stock movements that were posted again within a day, and flag those already reversed."""
    return AuditPlan(spark, data_dir, settings).duplicate_postings


def quantity_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find quantities likely entered at the wrong order of magnitude, based on each item's median and spread."""
    return postings.find_quantity_outliers(
        AuditPlan(spark, data_dir, settings).ledger, settings.audit
    )


def free_text_purchases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List purchase lines entered under a generic item code, with the stocked item matched to each."""
    return AuditPlan(spark, data_dir, settings).free_text_purchases


def batched_receipts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find purchase lines whose receipt was entered days after delivery, which inflates lead times."""
    return AuditPlan(spark, data_dir, settings).batched_receipts


def open_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List unclosed purchase lines and jobs with their open quantities, and flag those that should be closed."""
    return AuditPlan(spark, data_dir, settings).open_documents


def error_register(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Count flagged and in-scope rows for each of the sixteen error types, and write them with the error names."""
    folder = storage.resolve_output_folder(spark, out_dir, "error_register")
    with storage.scratch_scope(spark):
        counts = AuditPlan(spark, data_dir, settings).error_register
        labeled_counts = counts.withColumn(
            "error_name", map_lookup("error_no", register.ERROR_NAMES)
        )
        return storage.write_table(labeled_counts, folder, "error_register").drop(
            "error_name"
        )


def error_examples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the top two example records per error type for the audit report."""
    plan = AuditPlan(spark, data_dir, settings)
    return register.select_error_examples(
        plan.flagged_rows, plan.chronic_items, plan.calendar
    )


def table_error_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fraction of rows with at least one error in each ERP table."""
    plan = AuditPlan(spark, data_dir, settings)
    return register.compute_table_error_rates(
        *plan.gather("audit", "review_log", "backflush_gap"), plan.calendar
    )


def defect_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the severity of the main defects: lead time gaps, reorder points, adjustments and receipt weekdays."""
    plan = AuditPlan(spark, data_dir, settings)
    plan.keep("parameter_recommendations")
    return register.profile_defects(
        plan.lead_time_stats, plan.parameter_recommendations, plan.ledger, plan.records
    )


def finding_range_checks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    ranges: Mapping[str, tuple] = checks.EXPECTED_FINDINGS,
) -> DataFrame:
    """Check that the audit metrics for dead, duplicate and omitted items fall within the expected ranges."""
    inputs = AuditPlan(spark, data_dir, settings).gather(
        "records",
        "lead_time_stats",
        "bills",
        "bom_omissions",
        "free_text_purchases",
        "classed_articles",
    )
    return checks.check_ranges(checks.compute_finding_metrics(*inputs), ranges)


def constraint_tests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    constraints: Sequence[checks.Constraint] = checks.CONSTRAINTS,
) -> DataFrame:
    """Check sources and marts for violations of unique, not-null, accepted-value and foreign key constraints."""
    plan = AuditPlan(spark, data_dir, settings)
    plan.keep(
        *sorted({constraint.table for constraint in constraints} - SCHEMAS.keys())
    )
    return checks.check_constraints(constraints, plan.table)


@storage.releases_scratch
def balance_reliability(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Classify each stock balance and its value as reliable, uncertain or unreliable, before and after cleanup."""
    plan = AuditPlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "balance_reliability")
    plan.publish(folder, "balance_reliability")
    plan.keep("reliability_summary")
    dimension = F.col("dimension")
    report_filters = {
        "reliability_by_date": dimension == "all",
        "reliability_by_abc": dimension == "abc",
        "uncertain_today": (dimension == "doubt")
        & (F.col("as_of") == plan.calendar.as_of),
    }
    for name, condition in report_filters.items():
        storage.write_table(
            plan.reliability_summary.filter(condition).drop("dimension"), folder, name
        )
    return plan.balance_reliability.drop("doubt")


def reliability_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize items and stock value per date and reliability: overall, by ABC class and by uncertainty reason."""
    return AuditPlan(spark, data_dir, settings).reliability_summary


def master_trust_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the reliability of item records, BOMs and stock balances, before and after cleanup."""
    return AuditPlan(spark, data_dir, settings).master_trust_scorecard


def posting_trust_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the reliability of spend, open orders, adjustments, logins and recounts, before and after cleanup."""
    return AuditPlan(spark, data_dir, settings).posting_trust_scorecard
