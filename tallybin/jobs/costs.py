"""Jobs that quantify the cost of data errors in the report year."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallybin.operators.frames import collect_records
from tallybin.plans.costs import CostPlan
from tallybin.settings import DEFAULTS, Settings
from tallybin.sources import storage

MEASURED = {
    "basis": "measured",
    "assumptions": "A blank cost is the median cost of the item's class.",
}
SIMULATED = {
    "basis": "simulated",
    "assumptions": "Sound data would have led to the corrected scenario.",
}

BREAKDOWNS = (
    "expedite_costs",
    "adjustment_value",
    "working_capital_gap",
    "master_exposure",
    "misattributed_spend",
    "posting_error_value",
    "operational_impact",
    "master_trust_scorecard",
    "posting_trust_scorecard",
)


def item_cost_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each item record's cost, imputed if missing, and the primary data error its losses are attributed to."""
    return CostPlan(spark, data_dir, settings).item_cost_causes


def expedite_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute the year's expedited freight and price premiums to the data errors that caused them."""
    return CostPlan(spark, data_dir, settings).expedite_costs


def working_capital_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the year's actual inventory with a scenario using correct master data, by primary error."""
    return CostPlan(spark, data_dir, settings).working_capital_gap


def adjustment_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the value of the year's negative and positive stock adjustments, by the item's primary error."""
    return CostPlan(spark, data_dir, settings).adjustment_value


def redundant_purchases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find purchases made under one item number while the article's other item numbers had enough stock."""
    return CostPlan(spark, data_dir, settings).redundant_purchases


def misattributed_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the year's spend recorded under generic item codes or split across supplier aliases."""
    return CostPlan(spark, data_dir, settings).misattributed_spend


def master_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quantify the exposure from incorrect data not yet acted on: dead items, missing values and phantom orders."""
    return CostPlan(spark, data_dir, settings).master_exposure


def posting_error_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the value of the year's incorrect, oversized, duplicate and missing postings, plus receipt delays."""
    return CostPlan(spark, data_dir, settings).posting_error_value


def operational_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the year's shortages, held and late jobs, and plans based on stale data."""
    return CostPlan(spark, data_dir, settings).operational_impact


@storage.releases_scratch
def cost_of_errors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the total cost of data errors, and write a JSON report with all breakdowns and each figure's basis."""
    plan = CostPlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "cost_of_errors")
    plan.keep(
        "item_costs",
        "parameter_recommendations",
        "lead_time_stats",
        "redundant_purchases",
    )
    plan.keep("item_cost_causes")
    plan.keep(*BREAKDOWNS)
    plan.publish(folder, "cost_of_errors")

    estimated = {"basis": "estimated", "assumptions": asdict(settings.costs)}
    basis_map = dict.fromkeys(
        ("excess_stock", "carrying_cost", "labor_cost", "estimated_total"), estimated
    )
    basis_map |= dict.fromkeys(
        ("working_capital_net", "working_capital_gap"), SIMULATED
    )
    totals = plan.cost_of_errors.first().asDict()
    report = {
        "year": settings.calendar.report_year,
        "totals": {
            name: {"value": value, **basis_map.get(name, MEASURED)}
            for name, value in totals.items()
        },
        **{
            name: {
                "rows": collect_records(plan.table(name)),
                **basis_map.get(name, MEASURED),
            }
            for name in BREAKDOWNS
        },
    }
    storage.write_json(spark, folder, "cost_of_errors.json", report)
    return plan.cost_of_errors
