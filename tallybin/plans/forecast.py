"""Datasets for usage time series, feature tables and baseline forecasts."""

from pyspark.sql import DataFrame

from tallybin.operators.forecast import baselines, diagnostics, features, series, weekly
from tallybin.plans.base import dataset
from tallybin.plans.warehouse import WarehousePlan
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY


class ForecastPlan(WarehousePlan):
    """Materializes the series (one row per article) but not the features, which are cheaper to recompute than read."""

    @dataset
    def class_codes(self) -> DataFrame:
        return materialize(features.class_codes(self.articles))

    @dataset
    def monthly_series(self) -> DataFrame:
        return materialize(
            series.build_monthly_series(
                self.monthly_usage, "clean_units", self.calendar
            )
        )

    @dataset
    def monthly_history(self) -> DataFrame:
        return series.monthly_history(*self.gather("monthly_series", "item_attributes"))

    @dataset
    def baseline_backtest(self) -> DataFrame:
        return baselines.backtest(self.monthly_history, self.calendar)

    @dataset
    def baseline_accuracy(self) -> DataFrame:
        return baselines.baseline_accuracy(self.baseline_backtest)

    @dataset
    def coded_monthly_history(self) -> DataFrame:
        return features.with_article_features(
            *self.gather("monthly_history", "class_codes")
        )

    @dataset
    def monthly_features(self) -> DataFrame:
        return features.monthly_features(self.coded_monthly_history, self.calendar)

    @dataset
    def weekly_series(self) -> DataFrame:
        return materialize(series.build_weekly_series(self.weekly_usage, self.calendar))

    @dataset
    def weekly_history(self) -> DataFrame:
        return series.weekly_history(*self.gather("weekly_series", "item_attributes"))

    @dataset
    def weekly_features(self) -> DataFrame:
        history = features.with_article_features(
            *self.gather("weekly_history", "class_codes")
        )
        return features.weekly_features(history, self.calendar)

    @dataset
    def weekly_usage_features(self) -> DataFrame:
        """The rows of `weekly_features` without the article features, which only ML models need."""
        return features.weekly_features(self.weekly_history, self.calendar)

    @dataset
    def weekly_splits(self) -> DataFrame:
        return diagnostics.summarise_splits(self.weekly_usage_features)

    @dataset
    def split_targets(self) -> DataFrame:
        return self.weekly_usage_features.select(
            "split", ARTICLE_KEY, "week_start", "target"
        ).dropna()

    @dataset
    def target_histogram(self) -> DataFrame:
        return diagnostics.target_histogram(self.weekly_usage_features)

    @dataset
    def rank_correlations(self) -> DataFrame:
        return diagnostics.rank_correlations(self.weekly_features)

    @dataset
    def forecast_rows(self) -> DataFrame:
        return weekly.forecast_rows(self.weekly_usage_features, self.calendar)

    @dataset
    def chosen_methods(self) -> DataFrame:
        return materialize(weekly.choose_methods(self.forecast_rows))

    @dataset
    def weekly_forecasts(self) -> DataFrame:
        forecasts = weekly.with_baseline_forecast(
            self.forecast_rows, self.chosen_methods
        )
        return forecasts.select(*weekly.FORECAST_COLUMNS)
