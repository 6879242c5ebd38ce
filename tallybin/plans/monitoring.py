"""Datasets for monitoring production forecasts and the resulting service levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.operators.forecast import drift, monitoring
from tallybin.operators.outcomes import service
from tallybin.operators.policy import recalibration
from tallybin.plans.base import dataset
from tallybin.plans.policy import PolicyPlan
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY


class MonitoringPlan(PolicyPlan):
    @dataset
    def service_classes(self) -> DataFrame:
        return self.classed_articles.select(ARTICLE_KEY, "abc").join(
            self.criticality, ARTICLE_KEY
        )

    @dataset
    def service_kpis(self) -> DataFrame:
        return service.service_kpis(
            self.positions,
            self.stockout_episodes,
            self.service_classes,
            self.records,
            self.settings.policy,
        )

    @dataset
    def forward_accuracy(self) -> DataFrame:
        return monitoring.forward_accuracy(
            self.weekly_forecasts, self.settings.monitoring
        )

    @dataset
    def drift_report(self) -> DataFrame:
        return drift.drift_report(
            *self.gather("weekly_features", "weekly_forecasts"),
            self.calendar,
            self.settings.monitoring
        )

    @dataset
    def monitoring_inputs(self) -> DataFrame:
        return monitoring.monitoring_inputs(
            self.weekly_features, self.weekly_usage, self.records, self.calendar
        )

    @dataset
    def model_monitoring(self) -> DataFrame:
        inputs = self.gather(
            "forward_accuracy",
            "drift_report",
            "service_kpis",
            "stockout_episodes",
            "jobs",
        )
        return monitoring.evaluate_model_status(
            *inputs, self.calendar, self.settings.monitoring
        )

    @dataset
    def fill_gaps(self) -> DataFrame:
        """Each article with the largest fill rate shortfall (`worst_gap`) observed for its criticality class."""
        per_criticality = F.broadcast(
            service.summarise_fill_target_misses(self.service_kpis, self.calendar)
        )
        return materialize(
            self.policy_inputs.join(per_criticality, "criticality").select(
                ARTICLE_KEY, "worst_gap"
            )
        )

    @dataset
    def recalibrated(self) -> PolicyPlan:
        """The current week's policy plan, recalibrated on forecast errors since go-live."""
        forecasts, inputs = self.gather("weekly_forecasts", "policy_inputs")
        new_forecasts = materialize(
            recalibration.recalibrate_forecasts(
                forecasts, self.calendar.forward_origins[-1]
            )
        )
        overrides = {
            "weekly_forecasts": new_forecasts,
            "item_attributes": self.item_attributes,
            "policy_inputs": inputs,
        }
        return PolicyPlan(self.spark, self.data_dir, self.settings, **overrides)

    @dataset
    def policy_recalibration(self) -> DataFrame:
        recalibrated_dfs = self.recalibrated.gather(
            "weekly_forecasts", "error_scale", "reorder_points"
        )
        return recalibration.compare_reorder_points(
            *recalibrated_dfs,
            self.reorder_points,
            self.fill_gaps,
            self.settings.monitoring
        )
