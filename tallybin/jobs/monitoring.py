"""Jobs for monitoring the forecasts issued since go-live."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallybin.learning import registry
from tallybin.operators.forecast import monitoring
from tallybin.operators.frames import collect_records
from tallybin.operators.outcomes import service
from tallybin.plans.monitoring import MonitoringPlan
from tallybin.settings import DEFAULTS, Settings
from tallybin.sources import storage


def forward_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return live forecast error and bias by month and demand pattern, compared with the holdout year."""
    return MonitoringPlan(spark, data_dir, settings).forward_accuracy


def drift_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure monthly drift in features, actuals and forecasts against the model's reference data."""
    return MonitoringPlan(spark, data_dir, settings).drift_report


def monitoring_inputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly model input checks and a log of the training data available to each monthly retrain."""
    plan = MonitoringPlan(spark, data_dir, settings)
    plan.keep("weekly_usage")
    return plan.monitoring_inputs


def prorated_bias(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute an early bias estimate by prorating each forecast to the elapsed fraction of its horizon."""
    plan = MonitoringPlan(spark, data_dir, settings)
    return monitoring.compute_prorated_bias(
        plan.weekly_forecasts, plan.positions, plan.calendar
    )


def service_attainment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report safety stock coverage and fill rate target attainment by criticality since go-live."""
    plan = MonitoringPlan(spark, data_dir, settings)
    inputs = plan.gather(
        "weekly_forecasts", "reorder_schedule", "policy_inputs", "service_kpis"
    )
    return service.compute_service_attainment(*inputs, plan.calendar)


@storage.releases_scratch
def model_monitoring(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    forecasts_dir: str | None = None,
) -> DataFrame:
    """Classify each month since go-live as healthy, needing investigation, or needing a new model.

    Monitors the forecasts in `forecasts_dir`, which can come from any model. Defaults to the baseline forecasts.
    """
    overrides = (
        {"weekly_forecasts": spark.read.parquet(forecasts_dir)} if forecasts_dir else {}
    )
    plan = MonitoringPlan(spark, data_dir, settings, **overrides)
    folder = storage.resolve_output_folder(spark, out_dir, "model_monitoring")
    plan.keep("weekly_usage")
    plan.publish(
        folder, "forward_accuracy", "drift_report", "monitoring_inputs", "service_kpis"
    )
    plan.publish(folder, "model_monitoring")
    summary = {
        "thresholds": asdict(settings.monitoring),
        "held_out_error": collect_records(
            plan.forward_accuracy.select("segment", "reference_wape").distinct()
        ),
        "months": collect_records(plan.model_monitoring),
    }
    storage.write_json(spark, folder, "summary.json", summary)
    return plan.model_monitoring


@storage.releases_scratch
def policy_recalibration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    forecasts_dir: str | None = None,
) -> DataFrame:
    """Recalibrate bias factors and safety stock from errors since go-live, and report reorder point changes.

    Errors come from the forecasts in `forecasts_dir`, or the baseline forecasts by default. The new calibration
    is written to `out_dir`; set it to the model folder to have later `score_week` runs use the calibration.
    """
    overrides = (
        {"weekly_forecasts": spark.read.parquet(forecasts_dir)} if forecasts_dir else {}
    )
    plan = MonitoringPlan(spark, data_dir, settings, **overrides)
    folder = storage.resolve_output_folder(spark, out_dir, "policy_recalibration")
    new_plan, *_ = plan.gather("recalibrated", "reorder_points", "fill_gaps")
    saved_tables = registry.save_calibration(
        spark, folder, new_plan.gather(*registry.CALIBRATION), errors="since go-live"
    )
    new_plan.use(**dict(zip(registry.CALIBRATION, saved_tables)))
    plan.publish(folder, "policy_recalibration")
    return plan.policy_recalibration
