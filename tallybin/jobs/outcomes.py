"""Jobs for service, inventory and purchasing KPIs, and plant usage profiles."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybin.functions.dates import each_window, month_of
from tallybin.operators.outcomes import operations, profiles, service, valuation
from tallybin.operators.warehouse import purchasing
from tallybin.plans.audit import AuditPlan
from tallybin.plans.monitoring import MonitoringPlan
from tallybin.plans.warehouse import WarehousePlan
from tallybin.settings import DEFAULTS, Settings

# Inclusive start and end dates of each period in the results report.
REPORT_WINDOWS = {
    "1H25": (date(2025, 1, 1), date(2025, 6, 30)),
    "2H25": (date(2025, 7, 1), date(2025, 12, 31)),
    "1H26": (date(2026, 1, 1), date(2026, 6, 30)),
    "1H26_months_1_3": (date(2026, 1, 1), date(2026, 3, 31)),
    "1H26_months_4_6": (date(2026, 4, 1), date(2026, 6, 30)),
}


def stockout_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each item's runs of consecutive stockout days, with the data error that caused each run."""
    return WarehousePlan(spark, data_dir, settings).stockout_episodes


def shortage_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the year's shortages by underlying data error: count, duration and production jobs delayed."""
    plan = AuditPlan(spark, data_dir, settings)
    inputs = plan.gather(
        "stockout_episodes", "jobs", "complete_article_bills", "records"
    )
    return operations.compute_shortage_impact(*inputs, plan.calendar)


def reported_shortages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the year's reported shortages and the jobs they delayed, breaking out articles omitted from BOMs."""
    plan = AuditPlan(spark, data_dir, settings)
    inputs = plan.gather("jobs", "bom_omissions", "records")
    return operations.summarise_reported_shortages(
        plan.staged("shortages"), *inputs, plan.calendar
    )


def job_delay_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly material holds and late production jobs to assess the effect of forecast-driven purchasing."""
    return operations.compute_job_delay_kpis(
        WarehousePlan(spark, data_dir, settings).jobs
    )


def service_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly fill rate and stockouts per scenario, by ABC class, by criticality and overall."""
    return MonitoringPlan(spark, data_dir, settings).service_kpis


def inventory_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly inventory value per scenario, with days of supply and safety, cycle and excess stock."""
    plan = AuditPlan(spark, data_dir, settings)
    month = month_of("position_date")
    return service.compute_inventory_kpis(
        plan.positions, plan.item_costs, plan.items, month, settings.costs
    )


def purchasing_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly order lines and purchases, and the freight and price premium paid for rush orders."""
    plan = WarehousePlan(spark, data_dir, settings)
    return purchasing.compute_purchasing_kpis(plan.purchases, plan.rush_lines)


def window_kpis(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    windows: Mapping[str, tuple[date, date]] = REPORT_WINDOWS,
) -> DataFrame:
    """Compute service, inventory, purchasing and job delay KPIs over named date windows.

    Windows may overlap and need not align with month boundaries.
    """
    plan = MonitoringPlan(spark, data_dir, settings)
    inputs = plan.gather("positions", "stockout_episodes", "service_classes")
    report = service.compute_window_kpis(
        *inputs, valuation.item_costs(plan.items), plan.records, windows, settings.costs
    )
    assign_periods = partial(each_window, windows=windows)
    purchase_kpis = purchasing.compute_purchasing_kpis(
        plan.purchases, plan.rush_lines, assign_periods
    )
    report = service.with_plant_metrics(
        report, purchase_kpis.drop("rush_freight", "rush_premium")
    )
    delay_kpis = operations.compute_job_delay_kpis(plan.jobs, assign_periods).drop(
        "late_jobs", "late_for_material"
    )
    return service.with_plant_metrics(report, delay_kpis).withColumnRenamed(
        "period", "window_name"
    )


def scenario_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare service and inventory since go-live under each alternative scenario with the actual results."""
    plan = AuditPlan(spark, data_dir, settings)
    return service.compare_scenarios(
        plan.positions,
        plan.stockout_episodes,
        plan.item_costs,
        plan.items,
        plan.calendar,
        settings.costs,
    )


def category_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile stocked articles by category: count, cost, usage, value and demand pattern mix."""
    plan = WarehousePlan(spark, data_dir, settings)
    return profiles.profile_categories(
        plan.patterned_articles, plan.monthly_usage, plan.calendar
    )


def pattern_crosstab(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate demand pattern shares by category and ABC class to show where demand is hard to forecast."""
    return profiles.build_pattern_crosstab(
        WarehousePlan(spark, data_dir, settings).classed_articles
    )


def usage_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly usage in units and value by category, by pattern and overall, with trend and annual growth."""
    plan = WarehousePlan(spark, data_dir, settings)
    return profiles.compute_usage_trend(
        plan.patterned_articles, plan.monthly_usage, plan.calendar
    )


def representative_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monthly history of one representative article per demand pattern."""
    plan = WarehousePlan(spark, data_dir, settings)
    return profiles.select_representative_items(
        plan.patterned_articles, plan.monthly_usage, plan.calendar
    )
