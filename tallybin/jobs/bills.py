"""Bills of materials (BOMs) and the component demand derived from production jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallybin.operators.warehouse import bills, classification
from tallybin.plans.audit import AuditPlan
from tallybin.plans.policy import PolicyPlan
from tallybin.plans.warehouse import WarehousePlan
from tallybin.settings import DEFAULTS, Settings


def flat_bom(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten multi-level BOMs into the purchased components per unit of each product or subassembly."""
    return WarehousePlan(spark, data_dir, settings).flat_bills


def component_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the monthly demand per article implied by completed builds."""
    plan = WarehousePlan(spark, data_dir, settings)
    return bills.compute_component_demand(plan.jobs, plan.article_bills)


def job_allocations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the stock of each article allocated to released, unfinished jobs."""
    return PolicyPlan(spark, data_dir, settings).job_allocations


def visible_requirements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the job demand known to planning within each article's lead time, for each week since go-live."""
    plan = WarehousePlan(spark, data_dir, settings)
    article_bills, articles, lead_time_stats = plan.gather(
        "article_bills", "articles", "lead_time_stats"
    )
    corrected_lead_times = classification.with_corrected_lead(articles, lead_time_stats)
    return bills.compute_visible_requirements(
        plan.jobs, article_bills, corrected_lead_times, plan.calendar
    )


def backflush_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each completed job's backflushed components and those missed because of BOM omissions."""
    return AuditPlan(spark, data_dir, settings).backflush_gap


def off_bom_issues(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find usage charged to a job for items not in its product's BOM, indicating a posting error or BOM omission."""
    plan = WarehousePlan(spark, data_dir, settings)
    return bills.find_off_bom_issues(
        plan.ledger, plan.jobs, plan.article_bills, plan.records
    )
