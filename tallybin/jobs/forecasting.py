"""Jobs for baseline forecasts, training tables and forecast diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from tallybin.functions.dates import month_of
from tallybin.operators.forecast import baselines, diagnostics, features
from tallybin.operators.warehouse.usage import aggregate_usage_by_item
from tallybin.plans.audit import AuditPlan
from tallybin.plans.forecast import ForecastPlan
from tallybin.settings import DEFAULTS, Settings
from tallybin.sources import storage
from tallybin.terms import ARTICLE_KEY


@storage.releases_scratch
def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Backtest six lead-time usage baselines at twelve monthly origins and write the forecasts and accuracy."""
    plan = ForecastPlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "baseline_backtest")
    plan.publish(folder, "baseline_backtest")
    plan.publish(folder, "baseline_accuracy")
    return plan.baseline_backtest.select(
        ARTICLE_KEY, "origin", "h", "actual", *baselines.METHODS
    )


def baseline_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return baseline accuracy by demand pattern, by ABC class and overall, with the best method per group."""
    return ForecastPlan(spark, data_dir, settings).baseline_accuracy


def error_floor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the lowest one-month-ahead baseline error for each demand pattern."""
    plan = ForecastPlan(spark, data_dir, settings)
    return baselines.compute_error_floor(
        plan.monthly_usage, plan.patterned_articles, plan.calendar
    )


def merge_gain(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each duplicated article's forecast accuracy gain from merged versus per-record history."""
    plan = AuditPlan(spark, data_dir, settings)
    usage = aggregate_usage_by_item(
        plan.ledger, month_of("txn_date").alias("month_start")
    )
    return baselines.backtest_merge_gain(plan.merged_records, usage, plan.calendar)


def monthly_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the monthly training table with 30 features, a lead-time usage target and a time-based split."""
    features_df = ForecastPlan(spark, data_dir, settings).monthly_features
    feature_cols = [name for name in features.MONTHLY_FEATURES if name != "h"]
    return features_df.select(
        ARTICLE_KEY, "origin", "h", "target", "split", *feature_cols
    )


def weekly_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the weekly training table with 20 features and a lead-time usage target per article and week."""
    features_df = ForecastPlan(spark, data_dir, settings).weekly_features
    return features_df.select(
        ARTICLE_KEY, "week_start", "t", "target", *features.WEEKLY_FEATURES
    )


def weekly_splits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the weekly train, validation and test splits. No target window overlaps the next split."""
    return ForecastPlan(spark, data_dir, settings).weekly_splits


def weekly_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return bias-corrected weekly lead-time forecasts from each pattern's best baseline, with actuals."""
    return ForecastPlan(spark, data_dir, settings).weekly_forecasts


def rank_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return Spearman correlations of the weekly features with the target and with each other."""
    return ForecastPlan(spark, data_dir, settings).rank_correlations


def target_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a histogram of lead-time usage for each weekly split, using shared logarithmic bins."""
    return ForecastPlan(spark, data_dir, settings).target_histogram


def forecast_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare mean forecast with mean actual per forecast decile to detect magnitude-dependent bias."""
    return diagnostics.calibration(
        ForecastPlan(spark, data_dir, settings).weekly_forecasts
    )
