"""Jobs for model training, selection, scoring and explainability.

When given `model_dir`, a job uses the best model saved there and skips the hyperparameter search. Searches that
save their results checkpoint their trials in `out_dir` and resume from them when rerun.
"""

from dataclasses import asdict
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null
from tallybin.functions.dates import month_of, week_origin
from tallybin.learning import ablation, registry
from tallybin.learning.models import Candidate, with_model_forecast
from tallybin.learning.retraining import Retrain, retrain
from tallybin.operators.audit.master import merged_records
from tallybin.operators.forecast import baselines, features, series, weekly
from tallybin.operators.frames import collect_records, union_all
from tallybin.operators.policy import points
from tallybin.operators.warehouse.findings import get_subjects
from tallybin.operators.warehouse.resolution import with_article
from tallybin.operators.warehouse.usage import aggregate_usage_by_item
from tallybin.plans.forecast import ForecastPlan
from tallybin.plans.models import ModelPlan, MonthlyModelPlan, WeeklyModelPlan
from tallybin.plans.policy import PolicyPlan
from tallybin.session import map_concurrently
from tallybin.settings import DEFAULTS, Settings
from tallybin.sources import editions, storage
from tallybin.sources.schedule_json import read_schedule, write_schedule
from tallybin.terms import ARTICLE_KEY


def _save_model(plan: ModelPlan, model: PipelineModel, folder: str, **metadata) -> None:
    metadata |= {"features": plan.FEATURES, "tuning": asdict(plan.settings.tuning)}
    registry.save_model(plan.spark, folder, plan.winner, model, **metadata)


def _save_calibration(plan: ModelPlan, folder: str) -> None:
    saved_tables = registry.save_calibration(
        plan.spark, folder, plan.gather(*registry.CALIBRATION), errors="held out"
    )
    plan.use(**dict(zip(registry.CALIBRATION, saved_tables)))


def _save_retrain(plan: ModelPlan, retrain_result: Retrain, folder: str) -> None:
    _save_model(plan, folder=folder, **retrain_result._asdict())


@storage.releases_scratch
def monthly_model_training(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Tune three monthly model types, save the best model, and backtest it against the best baseline."""
    folder = storage.resolve_output_folder(spark, out_dir, "monthly_model_training")
    plan = MonthlyModelPlan(spark, data_dir, settings, trials_dir=f"{folder}/trials")
    plan.publish(folder, "model_backtest", "candidate_scores", "search_trials")
    _save_model(plan, plan.selected_model, folder)
    return plan.model_backtest.drop("segment", "abc", "naive")


def model_lift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the monthly model's lift over the best baseline by demand pattern, by ABC class and overall."""
    return (
        MonthlyModelPlan(spark, data_dir, settings)
        .with_stored_model(model_dir)
        .model_lift
    )


def model_merge_gain(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Measure the monthly model's accuracy gain from merged versus per-record history for each duplicated article.

    Per-record histories have no demand pattern or class, so those features are set to zero for every series.
    """
    plan = MonthlyModelPlan(spark, data_dir, settings).with_stored_model(model_dir)
    members = merged_records(plan.records)
    usage = aggregate_usage_by_item(
        plan.ledger, month_of("txn_date").alias("month_start")
    )
    history = series.monthly_history(
        baselines.build_member_series(members, usage, plan.calendar),
        plan.item_attributes,
    )
    zeroed_codes = dict.fromkeys(features.CODE_FEATURES, F.lit(0))
    enriched_history = features.with_article_features(
        history, plan.class_codes
    ).withColumns(zeroed_codes)
    test_df = features.monthly_features(enriched_history, plan.calendar).filter(
        features.in_split("test")
    )
    scored = with_model_forecast(plan.selected_model, test_df)
    gains = baselines.compare_merged_forecasts(
        scored.withColumnsRenamed({"target": "actual", "model_forecast": "forecast"})
    )
    return gains.join(
        members.groupBy(ARTICLE_KEY).agg(F.count("*").alias("cluster_size")),
        ARTICLE_KEY,
    ).select(
        ARTICLE_KEY,
        "cluster_size",
        "origins",
        "actual_units",
        F.lit(plan.winner.kind).alias("model_kind"),
        *("wape_before", "wape_after", "gain", "median_gain", "flat_share"),
    )


@storage.releases_scratch
def cleaning_ablation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare data cleaning tiers by one model's error against true demand when given each tier's history."""
    plan = ForecastPlan(spark, data_dir, settings)
    folder = storage.resolve_output_folder(spark, out_dir, "cleaning_ablation")
    plan.keep("monthly_usage")
    features = ablation.tier_features(
        plan.coded_monthly_history, plan.monthly_usage, plan.calendar
    )
    forecasts = ablation.forecast_tiers(features, settings.tuning)
    scored = storage.write_partitioned(forecasts, folder, "scored_rows", "tier")
    unrecorded = with_article(
        get_subjects(plan.review_log, "UNRECORDED").distinct(), plan.records
    )
    accuracy = ablation.tier_accuracy(scored, merged_records(plan.records), unrecorded)
    saved_accuracy = storage.write_table(accuracy, folder, "tier_accuracy")
    overall_wape = saved_accuracy.filter(F.col("item_group") == "all").select(
        "tier", "wape"
    )
    storage.write_json(
        spark, folder, "overall_wape.json", collect_records(overall_wape)
    )
    return saved_accuracy


@storage.releases_scratch
def weekly_model_selection(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Tune ridge, random forest and boosted models of weekly lead-time usage, and save the best by validation score."""
    folder = storage.resolve_output_folder(spark, out_dir, "weekly_model_selection")
    plan = WeeklyModelPlan(spark, data_dir, settings, trials_dir=f"{folder}/trials")
    plan.publish(folder, "candidate_scores", "search_trials")
    _save_model(plan, plan.selected_model, folder)
    return plan.candidate_scores


def weekly_model_lift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the weekly model's lift over the best baseline on the holdout year, by demand pattern and ABC class."""
    return (
        WeeklyModelPlan(spark, data_dir, settings)
        .with_stored_model(model_dir)
        .model_lift
    )


@storage.releases_scratch
def weekly_demand_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the production pipeline: select a model, retrain it monthly, forecast weekly and publish the schedule.

    Downstream, `reorder_queue` accepts the saved `model_schedule` and `model_monitoring` accepts `weekly_forecasts`.
    `score_week` accepts the output folder itself, which contains the latest model and its calibration.
    """
    folder = storage.resolve_output_folder(spark, out_dir, "weekly_demand_model")
    plan = WeeklyModelPlan(
        spark, data_dir, settings, trials_dir=f"{folder}/trials"
    ).with_stored_model(model_dir)
    search_tables = () if model_dir else ("candidate_scores", "search_trials")
    plan.publish(
        folder,
        "weekly_forecasts",
        "model_backtest",
        "model_lift",
        "policy_inputs",
        *search_tables,
    )
    _save_calibration(plan, folder)
    plan.publish(folder, "safety_factors", "reorder_points")
    plan.keep("reorder_schedule")

    _save_retrain(plan, plan.retrains[-1], folder)
    metadata = {"policy": asdict(settings.policy)}
    write_schedule(plan.rule_schedule, f"{folder}/rule_schedule", metadata)
    metadata |= {
        "model": asdict(plan.winner),
        "churn": collect_records(plan.policy_churn),
    }
    schedule = write_schedule(
        plan.reorder_schedule, f"{folder}/model_schedule", metadata
    )

    # One row per origin, so small enough to broadcast.
    retrains = plan.forward_forecasts.select(
        "origin", "trained_on", "training_rows"
    ).distinct()
    retrains = storage.write_table(retrains, folder, "retrains")
    return schedule.join(F.broadcast(retrains), "origin").select(
        ARTICLE_KEY,
        "origin",
        "horizon_days",
        "trained_on",
        "training_rows",
        "forecast",
        "safety_stock",
        "level",
        "reorder_point",
        "order_qty",
    )


def _build_default_plan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    folder: str,
    model_dir: str | None,
) -> WeeklyModelPlan:
    """Build a plan that skips tuning, using the hyperparameters saved in `model_dir` or `folder`, else the defaults."""
    plan = WeeklyModelPlan(spark, data_dir, settings)
    if model_dir or registry.has_model(spark, folder):
        return plan.with_stored_model(model_dir or folder)
    storage.write_json(
        spark, folder, "standing_settings.json", dict(settings.tuning.standing)
    )
    plan.use(
        winner=Candidate(**storage.read_json(spark, folder, "standing_settings.json"))
    )
    return plan


def _publish_retrain(plan: WeeklyModelPlan, folder: str, day: date) -> Retrain:
    (retrain_result,) = retrain(plan.training_table, plan.winner, [day], plan.calendar)
    _save_retrain(plan, retrain_result, folder)
    return retrain_result


def monthly_retrain(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    model_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Retrain the weekly model once with saved hyperparameters on all rows with complete targets, and save it.

    `day` is the retraining date and defaults to the current month's first origin. Returns the saved model's
    forecasts from that week onward, without bias correction.
    """
    folder = storage.resolve_output_folder(spark, out_dir, "monthly_retrain")
    with storage.scratch_scope(spark):
        plan = _build_default_plan(spark, data_dir, settings, folder, model_dir)
        retrain_result = _publish_retrain(
            plan, folder, day or plan.calendar.retrain_origins[-1]
        )
        scoring_df = plan.weekly_features.filter(
            F.col("t") >= plan.calendar.week_index(retrain_result.trained_on)
        )
        forecasts = with_model_forecast(
            registry.load_stored_model(spark, folder).load(), scoring_df
        ).select(
            ARTICLE_KEY,
            F.col("week_start").alias("origin"),
            "h",
            F.lit(retrain_result.trained_on).alias("trained_on"),
            F.lit(retrain_result.training_rows).cast("long").alias("training_rows"),
            F.lit(retrain_result.forecast_cap).alias("forecast_cap"),
            F.col("model_forecast").alias("raw_forecast"),
            F.when(
                F.col("t") + F.col("h") <= plan.calendar.complete_weeks, F.col("target")
            ).alias("actual"),
        )
        return storage.write_table(forecasts, folder, "raw_forecasts")


def score_week(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    model_dir: str,
    day: date | None = None,
) -> DataFrame:
    """Score one week with the model in `model_dir`, without refitting, and extend the schedule saved there.

    Scores the week containing `day`, which defaults to the as-of date. If that week is already in the schedule,
    the schedule is unchanged.
    """
    plan = PolicyPlan(spark, data_dir, settings)
    with storage.scratch_scope(spark):
        return _join_schedule(
            _score_week(plan, model_dir, day or plan.calendar.as_of), model_dir
        )


def _score_week(plan: PolicyPlan, folder: str, day: date) -> DataFrame:
    """Write the week's forecasts and new reorder points, add them to the saved schedule, and return them."""
    spark = plan.spark
    policy = plan.settings.policy
    week = plan.calendar.week_index(day)
    model = registry.load_stored_model(spark, folder).load()
    bias_factors, errors, losses = registry.load_calibration(spark, folder)
    scoring_df = plan.weekly_features.filter(F.col("t") == week)
    forecasts = storage.materialize(
        with_model_forecast(model, scoring_df)
        # One row per segment, so small enough to broadcast.
        .join(F.broadcast(bias_factors), "segment", "left")
        .select(
            ARTICLE_KEY,
            week_origin("t", plan.calendar).alias("origin"),
            F.lit("forward").alias("phase"),
            "h",
            F.col("model_forecast").alias("raw_forecast"),
            fill_null("bias_factor", 1.0).alias("bias_factor"),
        )
        .withColumn("forecast", F.col("raw_forecast") * F.col("bias_factor"))
    )
    parameters = plan.item_attributes.join(plan.policy_inputs, ARTICLE_KEY).join(
        errors.drop("abc"), ARTICLE_KEY
    )
    new_points = points.reorder_points(forecasts, parameters, losses, policy)
    new_points = storage.write_table(
        new_points.join(forecasts.drop("forecast"), [ARTICLE_KEY, "origin"]),
        folder,
        f"weeks/{week}",
    )

    schedule_dir = f"{folder}/model_schedule"
    if snapshot := editions.latest(spark, schedule_dir):
        schedule = points.extend_schedule(
            read_schedule(spark, schedule_dir), new_points, policy
        )
        metadata = snapshot.about
    else:
        schedule = points.build_hysteresis_schedule(new_points, policy)
        metadata = {}
    write_schedule(schedule, schedule_dir, metadata | {"policy": asdict(policy)})
    return new_points.select(
        ARTICLE_KEY,
        "origin",
        "raw_forecast",
        "bias_factor",
        F.col("reorder_point").alias("new_point"),
    )


def _join_schedule(scored: DataFrame, folder: str) -> DataFrame:
    return scored.join(
        read_schedule(scored.sparkSession, f"{folder}/model_schedule"),
        [ARTICLE_KEY, "origin"],
    ).select(
        *(
            ARTICLE_KEY,
            "origin",
            "horizon_days",
            "raw_forecast",
            "bias_factor",
            "forecast",
            "new_point",
        ),
        *points.PUBLISHED_DECIMALS,
        "is_held",
    )


def weekly_scoring(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run one production month without tuning: retrain and calibrate once, then score each week in order."""
    folder = storage.resolve_output_folder(spark, out_dir, "weekly_scoring")
    with storage.scratch_scope(spark):
        plan = _build_default_plan(spark, data_dir, settings, folder, model_dir)
        retrain_date = plan.calendar.retrain_origins[-1]

        def calibrate() -> None:
            plan.use(
                weekly_forecasts=weekly.with_bias_corrected_forecast(
                    plan.held_out_forecasts
                )
            )
            _save_calibration(plan, folder)

        map_concurrently(
            spark,
            lambda step: step(),
            [calibrate, lambda: _publish_retrain(plan, folder, retrain_date)],
        )
        scored_weeks = [
            _score_week(plan, folder, day)
            for day in plan.calendar.forward_origins
            if day >= retrain_date
        ]
    return _join_schedule(union_all(scored_weeks), folder)


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the weekly model's error by training set size, to show whether more history would help."""
    return (
        WeeklyModelPlan(spark, data_dir, settings)
        .with_stored_model(model_dir)
        .learning_curve
    )


@storage.releases_scratch
def model_explanation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the weekly model's feature importance and write it with the model diagnostics."""
    folder = storage.resolve_output_folder(spark, out_dir, "model_explanation")
    plan = WeeklyModelPlan(
        spark, data_dir, settings, trials_dir=f"{folder}/trials"
    ).with_stored_model(model_dir)
    diagnostics = (
        "learning_curve",
        "weekly_splits",
        "split_targets",
        "target_histogram",
        "rank_correlations",
    )
    plan.publish(folder, "feature_importance", *diagnostics)
    return plan.feature_importance


@storage.releases_scratch
def stored_model_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Build the technical report for a saved weekly model: holdout accuracy, feature importance and learning curve.

    Skips tuning and fits only the learning curve's smaller samples. If neither `model_dir` nor `out_dir` contains
    a model, the default model is first fitted on the train and validation splits and saved as the selected model.
    """
    folder = storage.resolve_output_folder(spark, out_dir, "stored_model_report")
    plan = _build_default_plan(spark, data_dir, settings, folder, model_dir)

    def publish_report() -> None:
        if not registry.has_model(spark, model_dir or folder):
            _save_model(plan, plan.selected_model, folder)
            plan.with_stored_model(folder)
        plan.publish(folder, "model_lift", "feature_importance", "learning_curve")
        plan.publish(folder, "technical_report")

    steps = [
        publish_report,
        lambda: plan.publish(folder, "weekly_splits", "rank_correlations"),
    ]
    map_concurrently(spark, lambda step: step(), steps)
    return plan.technical_report
