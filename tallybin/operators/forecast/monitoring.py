"""Monthly monitoring of production forecasts to determine when the model needs retraining."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import clip_lower, first_match, is_finite
from tallybin.functions.dates import month_of, week_origin, in_period
from tallybin.operators.forecast.accuracy import bias, wape
from tallybin.operators.forecast.features import (
    WEEKLY_FEATURES,
    in_split,
    is_target_observed_by,
)
from tallybin.operators.forecast.weekly import filter_forward_forecasts, held_out
from tallybin.operators.frames import summarise, with_totals
from tallybin.operators.warehouse.resolution import filter_survivors
from tallybin.settings import Calendar, MonitoringRules
from tallybin.sources.storage import materialize
from tallybin.terms import ACTUAL_SCENARIO, ARTICLE_KEY


def forward_accuracy(forecasts: DataFrame, rules: MonitoringRules) -> DataFrame:
    """Compute WAPE and bias per month since go-live, overall and for segments with enough scored forecasts."""
    exploded = forecasts.withColumn(
        "segment", F.explode(F.array("segment", F.lit("all")))
    )
    monthly_metrics = (
        filter_forward_forecasts(exploded)
        .groupBy("period", "segment")
        .agg(
            F.count("*").alias("forecasts"),
            F.count("actual").alias("scored"),
            wape("forecast").alias("wape"),
            wape("base_forecast").alias("baseline_wape"),
            bias("forecast").alias("bias"),
        )
    )
    # One row per segment, so it is small enough to broadcast.
    holdout_wape = (
        held_out(exploded)
        .groupBy("segment")
        .agg(wape("forecast").alias("reference_wape"))
    )
    return (
        monthly_metrics.filter(
            (F.col("segment") == "all") | (F.col("scored") >= rules.min_segment_rows)
        )
        .join(F.broadcast(holdout_wape), "segment", "left")
        .select(*monthly_metrics.columns, "reference_wape")
    )


def compute_prorated_bias(
    forecasts: DataFrame, positions: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute bias per segment for monitored items, prorating each forecast to its elapsed days."""
    is_live_demand = in_period("position_date", (calendar.go_live, calendar.as_of)) & (
        F.col("demand") != 0
    )
    # The collected list is bounded because an item has at most one row per day.
    daily_demand = (
        positions.filter(F.col("scenario") == ACTUAL_SCENARIO)
        .groupBy(F.col("item_number").alias(ARTICLE_KEY))
        .agg(
            F.collect_list(
                F.when(is_live_demand, F.struct("position_date", "demand"))
            ).alias("days")
        )
    )
    horizon_days = 7 * F.col("h")
    observed_days = F.least(
        horizon_days, F.datediff(F.lit(calendar.as_of + timedelta(1)), "origin")
    )

    def add_if_observed(acc: Column, day: Column) -> Column:
        is_observed = F.datediff(day["position_date"], "origin").between(
            0, horizon_days - 1
        )
        return acc + F.when(is_observed, day["demand"]).otherwise(0.0)

    return (
        filter_forward_forecasts(forecasts)
        .join(daily_demand, ARTICLE_KEY)
        .groupBy("segment")
        .agg(
            F.count("*").alias("forecasts"),
            F.sum(F.col("forecast") * observed_days / horizon_days).alias(
                "forecast_units"
            ),
            F.sum(F.aggregate("days", F.lit(0.0), add_if_observed)).alias(
                "actual_units"
            ),
        )
        .withColumn(
            "bias",
            F.when(
                F.col("actual_units") > 0,
                F.col("forecast_units") / F.col("actual_units") - 1,
            ),
        )
    )


def monitoring_inputs(
    features: DataFrame, usage: DataFrame, records: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute training data availability and input data quality metrics for each month since go-live."""
    has_invalid_feature = ~is_finite(F.expr(" + ".join(WEEKLY_FEATURES)))
    period = F.when(
        F.col("t") >= calendar.go_live_week, month_of(week_origin("t", calendar))
    ).alias("period")
    article_stats = materialize(
        features.groupBy(ARTICLE_KEY, period).agg(
            F.count("*").alias("rows"),
            F.count_if(has_invalid_feature).alias("gaps"),
            F.bool_or(in_split("train")).alias("trains"),
            F.array(
                [
                    F.count_if(is_target_observed_by(day, calendar))
                    for day in calendar.retrain_origins
                ]
            ).alias("known"),
        )
    )
    training_articles = (
        article_stats.filter("trains")
        .select(ARTICLE_KEY, F.lit(True).alias("was_trained"))
        .distinct()
    )
    scoring_stats = (
        article_stats.filter(F.isnotnull("period"))
        .join(training_articles, ARTICLE_KEY, "left")
        .join(filter_survivors(records), ARTICLE_KEY)
        .groupBy("period")
        .agg(
            F.count("*").alias("items_scored"),
            F.count_if(F.isnull("was_trained")).alias("unseen_items"),
            F.count_if(F.isnull("standard_cost") | F.isnull("item_class")).alias(
                "defaulted_items"
            ),
            (F.sum("gaps") / F.sum("rows")).alias("null_feature_share"),
        )
    )
    training_counts = {
        day: F.sum(F.col("known")[index])
        for index, day in enumerate(calendar.retrain_origins)
    }
    training_stats = summarise(
        article_stats, "trained_on date, training_rows bigint", training_counts
    ).withColumns(
        {
            "period": month_of("trained_on"),
            "history_through": F.date_sub(F.trunc("trained_on", "week"), 7),
        }
    )
    usage_stats = usage.groupBy(month_of("week_start").alias("period")).agg(
        F.count("*").alias("usage_rows"),
        F.count_if(F.col("units") < 0).alias("negative_rows"),
        F.max("units").alias("peak"),
    )
    baseline_usage = usage.filter(F.col("week_start") < calendar.report_period[0])
    monthly_metrics = training_stats.join(scoring_stats, "period").join(
        usage_stats, "period", "left"
    )
    return (
        with_totals(
            monthly_metrics, baseline_usage.agg(F.max("units").alias("usual_peak"))
        )
        .fillna(0, ["usage_rows", "negative_rows"])
        .withColumn("peak_ratio", F.col("peak") / clip_lower("usual_peak", 1.0))
        .drop("peak", "usual_peak")
    )


def _with_monthly_count(
    metrics: DataFrame, events: DataFrame, date_col: str, name: str, calendar: Calendar
) -> DataFrame:
    """Add the monthly event count as `name` and the report year's monthly mean as `usual_<name>`."""
    counts = events.groupBy(month_of(date_col).alias("period")).agg(
        F.count("*").alias(name)
    )
    baseline = counts.agg(
        (
            F.sum(F.when(in_period("period", calendar.report_period), F.col(name))) / 12
        ).alias(f"usual_{name}")
    )
    return with_totals(metrics.join(counts, "period", "left"), baseline).fillna(
        0, [name, f"usual_{name}"]
    )


def evaluate_model_status(
    accuracy: DataFrame,
    drift: DataFrame,
    service: DataFrame,
    episodes: DataFrame,
    jobs: DataFrame,
    calendar: Calendar,
    rules: MonitoringRules,
) -> DataFrame:
    """Classify each month since go-live as HEALTHY, INVESTIGATE or RETRAIN, and add an overall `verdict`.

    Only forecast error in a matured month (one with enough actuals) can trigger retraining. Drift and business
    metrics are early warnings.
    """
    is_overall = F.col("segment") == "all"
    margin = F.when(is_overall, rules.wape_margin).otherwise(rules.segment_wape_margin)
    accuracy_flags = accuracy.groupBy("period").agg(
        F.bool_or(
            is_overall & (F.col("scored") / F.col("forecasts") >= rules.mature_share)
        ).alias("matured"),
        F.bool_or(F.col("wape") > F.col("reference_wape")).alias("is_worse"),
        F.bool_or(F.col("wape") > F.col("reference_wape") + margin).alias(
            "is_much_worse"
        ),
        F.bool_or(F.abs("bias") > rules.max_bias).alias("is_biased"),
    )
    variable = F.col("variable")
    drifted = F.col("drifted")
    drift_summary = drift.groupBy("period").agg(
        F.bool_or(drifted & (variable == "target")).alias("target_drifted"),
        F.bool_or(drifted & (variable == "forecast")).alias("forecast_drifted"),
        F.count_if(drifted & ~variable.isin("target", "forecast"))
        .cast("int")
        .alias("drifted_features"),
    )
    is_actual = F.col("scenario") == ACTUAL_SCENARIO
    fill_gaps = (
        service.filter(is_actual)
        .groupBy("period")
        .agg(F.max("fill_gap").alias("fill_gap"))
    )
    metrics = accuracy_flags.join(drift_summary, "period", "left").join(
        fill_gaps, "period", "left"
    )
    metrics = _with_monthly_count(
        metrics, episodes.filter(is_actual), "start_date", "stockouts", calendar
    )
    metrics = _with_monthly_count(
        metrics, jobs.filter(F.col("delay_days") > 0), "due_date", "held_jobs", calendar
    )

    is_mature = F.col("matured")
    drift_signals = (
        is_mature & F.col("target_drifted"),
        F.col("forecast_drifted"),
        F.col("drifted_features") > rules.max_drifted_features,
    )
    has_drifted = sum(signal.cast("int") for signal in drift_signals) >= 2
    has_degraded_kpis = (
        (F.col("fill_gap") > rules.max_fill_gap)
        | (F.col("stockouts") > F.col("usual_stockouts"))
        | (F.col("held_jobs") > F.col("usual_held_jobs"))
    )
    status_conditions = {
        "RETRAIN": is_mature & (F.col("is_much_worse") | F.col("is_biased")),
        "INVESTIGATE": (is_mature & F.col("is_worse"))
        | has_degraded_kpis
        | has_drifted,
    }
    status = first_match(status_conditions, "HEALTHY").alias("status")
    monthly_status = materialize(
        metrics.select(
            "period",
            is_mature,
            "drifted_features",
            "fill_gap",
            "stockouts",
            "held_jobs",
            status,
        )
    )

    must_retrain = F.max_by("status", F.when(is_mature, F.col("period"))) == "RETRAIN"
    verdict = F.when(must_retrain, "RETRAIN").otherwise(F.max_by("status", "period"))
    return with_totals(monthly_status, monthly_status.agg(verdict.alias("verdict")))
