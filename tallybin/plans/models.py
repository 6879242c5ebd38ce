"""Training, selection and evaluation of the monthly and weekly ML models."""

from dataclasses import replace
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.learning import explanation
from tallybin.learning.models import (
    KINDS,
    Candidate,
    TrainingSet,
    TrainingTable,
    compute_feature_medians,
    with_model_forecast,
)
from tallybin.learning.registry import load_stored_model
from tallybin.learning.retraining import Retrain, monthly_retrains, walk_forward
from tallybin.learning.selection import (
    ModelSelection,
    is_train_or_validation,
    learning_curve,
)
from tallybin.operators.forecast import accuracy, baselines, weekly
from tallybin.operators.forecast.features import (
    MONTHLY_FEATURES,
    MONTHLY_BASELINE_EXPR,
    WEEKLY_FEATURES,
    WEEKLY_BASELINE_EXPR,
    in_split,
)
from tallybin.operators.frames import union_all
from tallybin.plans.base import dataset
from tallybin.plans.policy import PolicyPlan
from tallybin.session import map_concurrently
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY

SCORED_COLUMNS = (*weekly.FORECAST_COLUMNS, "model_forecast")


class ModelPlan(PolicyPlan):
    """Base plan for monthly and weekly models. Subclasses define `FEATURES`, `training_table` and `model_backtest`."""

    def with_stored_model(self, model_dir: str | None) -> Self:
        """Load the best candidate from `model_dir`, if given, to skip the hyperparameter search.

        If the stored model has since been retrained, reuse only its hyperparameters and refit without the test set.
        """
        if model_dir:
            stored_model = load_stored_model(self.spark, model_dir)
            if tuple(stored_model.about["features"]) != self.FEATURES:
                raise ValueError(
                    f"the model in {model_dir} was fitted to other features than this job uses"
                )
            self.use(winner=stored_model.candidate)
            if not stored_model.has_seen_test_rows:
                self.use(selected_model=stored_model.load())
        return self

    @dataset
    def trials_dir(self) -> str | None:
        """Directory for checkpointing trials. Override it to make an interrupted search resumable."""
        return None

    @dataset
    def rows_before_test(self) -> TrainingSet:
        """Train and validation rows, binned and materialized once for the selected model and the other refits."""
        return self.training_table.training_set(is_train_or_validation())

    @dataset
    def selection(self) -> ModelSelection:
        return ModelSelection(
            self.training_table, self.trials_dir, self.rows_before_test
        )

    @dataset
    def search_trials(self) -> DataFrame:
        return self.selection.trials.read()

    @dataset
    def refitted_models(self) -> dict[str, PipelineModel]:
        def refit(kind: str) -> PipelineModel:
            return (
                self.selected_model
                if kind == self.winner.kind
                else self.selection.refit(kind)
            )

        return dict(zip(KINDS, map_concurrently(self.spark, refit, KINDS)))

    @dataset
    def winner(self) -> Candidate:
        """The best candidate. Override it to reuse hyperparameters from an earlier search."""
        return self.selection.winner

    @dataset
    def selected_model(self) -> PipelineModel:
        return self.rows_before_test.fit(self.winner)

    @dataset
    def candidate_scores(self) -> DataFrame:
        return self.selection.scores(self.refitted_models)

    @dataset
    def learning_curve(self) -> DataFrame:
        return learning_curve(
            self.rows_before_test, self.winner, lambda: self.selected_model
        )

    @dataset
    def model_lift(self) -> DataFrame:
        return accuracy.build_lift_report(self.model_backtest)


class MonthlyModelPlan(ModelPlan):
    FEATURES = MONTHLY_FEATURES

    @dataset
    def training_table(self) -> TrainingTable:
        columns = (ARTICLE_KEY, "origin", "t", "split", "target", *MONTHLY_FEATURES)
        features_df = materialize(
            self.monthly_features.filter(~in_split("gap")).select(*columns)
        )
        fill_values = compute_feature_medians(
            features_df, MONTHLY_FEATURES, in_split("train")
        )
        tuning = replace(
            self.settings.tuning, trials=self.settings.tuning.monthly_trials
        )
        return TrainingTable(features_df, fill_values, tuning, MONTHLY_BASELINE_EXPR)

    @dataset
    def model_backtest(self) -> DataFrame:
        """Test set forecasts from the selected model, the best baseline and the naive method."""
        scored = with_model_forecast(
            self.selected_model, self.training_table.rows.filter(in_split("test"))
        )
        return scored.join(
            baselines.with_best_baseline(self.baseline_backtest),
            [ARTICLE_KEY, "origin"],
        ).select(
            ARTICLE_KEY,
            "origin",
            "segment",
            "abc",
            "naive",
            "actual",
            "baseline",
            F.lit(self.winner.kind).alias("model_kind"),
            F.col("model_forecast").alias("forecast"),
        )


class WeeklyModelPlan(ModelPlan):
    """Overrides `weekly_forecasts` with the model's predictions, so all policy datasets use them."""

    FEATURES = WEEKLY_FEATURES

    @dataset
    def training_table(self) -> TrainingTable:
        fill_values = dict.fromkeys(WEEKLY_FEATURES, 0.0)
        return TrainingTable(
            self.weekly_features,
            fill_values,
            self.settings.tuning,
            WEEKLY_BASELINE_EXPR,
        )

    @dataset
    def rows_to_forecast(self) -> DataFrame:
        forecast_rows = weekly.forecast_rows(self.weekly_features, self.calendar)
        return weekly.with_baseline_forecast(forecast_rows, self.chosen_methods)

    @dataset
    def held_out_forecasts(self) -> DataFrame:
        scored = with_model_forecast(
            self.selected_model, weekly.held_out(self.rows_to_forecast)
        )
        return materialize(scored.select(*SCORED_COLUMNS, "abc", "ma4"))

    @dataset
    def retrains(self) -> list[Retrain]:
        return monthly_retrains(self.training_table, self.winner, self.calendar)

    @dataset
    def forward_forecasts(self) -> DataFrame:
        scored = walk_forward(*self.gather("retrains", "rows_to_forecast"))
        return materialize(
            scored.select(*SCORED_COLUMNS, "trained_on", "training_rows")
        )

    @dataset
    def weekly_forecasts(self) -> DataFrame:
        """Bias-corrected model forecasts. `base_forecast` keeps the best baseline for comparison in monitoring."""
        forecasts = union_all(self.gather("held_out_forecasts", "forward_forecasts"))
        return weekly.with_bias_corrected_forecast(forecasts).select(*SCORED_COLUMNS)

    @dataset
    def model_backtest(self) -> DataFrame:
        """Raw and bias-corrected model forecasts on the test set, with the naive and best baseline forecasts."""
        return weekly.with_bias_corrected_forecast(self.held_out_forecasts).select(
            ARTICLE_KEY,
            "origin",
            "segment",
            "abc",
            "actual",
            F.col("ma4").alias("naive"),
            F.col("base_forecast").alias("baseline"),
            F.col("forecast").alias("corrected_forecast"),
            F.col("model_forecast").alias("forecast"),
        )

    @dataset
    def feature_importance(self) -> DataFrame:
        tuning = self.settings.tuning
        features_df = self.weekly_features
        test_sample = explanation.sample_rows(
            features_df.filter(in_split("test")), tuning.explained_rows, tuning.seed
        )
        background = explanation.sample_rows(
            features_df.filter(in_split("train")), tuning.background_rows, tuning.seed
        )
        contributions = explanation.shapley_values(
            self.selected_model, test_sample, background, WEEKLY_FEATURES
        )
        return explanation.feature_importance(contributions)

    @dataset
    def technical_report(self) -> DataFrame:
        return explanation.technical_report(
            *self.gather("model_lift", "feature_importance", "learning_curve")
        )
