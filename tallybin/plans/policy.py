"""Datasets for the reorder policy and the buyers' reorder queue."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.operators.policy import errors, inputs, points, queue
from tallybin.operators.warehouse import balances, bills
from tallybin.plans.base import dataset
from tallybin.plans.forecast import ForecastPlan
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY


class PolicyPlan(ForecastPlan):
    """Override `weekly_forecasts` to use another forecaster, or `reorder_schedule` to set the queue's schedule."""

    @dataset
    def residuals(self) -> DataFrame:
        return materialize(
            errors.residuals(self.weekly_forecasts, self.item_attributes)
        )

    @dataset
    def safety_factors(self) -> DataFrame:
        return errors.safety_factors(self.residuals, self.settings.policy)

    @dataset
    def error_scale(self) -> DataFrame:
        return errors.error_scale(self.residuals, self.settings.policy)

    @dataset
    def bias_factors(self) -> DataFrame:
        return self.weekly_forecasts.select("segment", "bias_factor").distinct()

    @dataset
    def loss_table(self) -> DataFrame:
        return errors.loss_table(errors.standardise_errors(self.residuals))

    @dataset
    def changes_to_date(self) -> DataFrame:
        """Reuse the per-item ledger balances in `item_activity`, which the policy already computes."""
        as_of_date = F.lit(self.calendar.as_of).alias("txn_date")
        return self.with_stock_fixes(
            self.item_activity.select(
                "item_number", as_of_date, F.col("balance").alias("change")
            )
        )

    @dataset
    def criticality(self) -> DataFrame:
        return inputs.criticality(
            self.bills, self.review_log, self.item_activity, self.records
        )

    @dataset
    def policy_inputs(self) -> DataFrame:
        return materialize(
            inputs.policy_inputs(
                inputs.estimate_lead_time_sd(
                    self.purchases, self.records, self.calendar, self.settings.policy
                ),
                inputs.compute_unscheduled_shares(self.item_activity, self.records),
                inputs.compute_planning_visibility(self.jobs, self.calendar),
                self.criticality,
            )
        )

    @dataset
    def reorder_points(self) -> DataFrame:
        residuals, policy_inputs = self.gather("residuals", "policy_inputs")
        error_sd = errors.estimate_error_sd(residuals).select(ARTICLE_KEY, "error_sd")
        parameters = self.item_attributes.join(policy_inputs, ARTICLE_KEY).join(
            error_sd, ARTICLE_KEY
        )
        return points.reorder_points(
            self.weekly_forecasts, parameters, self.loss_table, self.settings.policy
        )

    @dataset
    def reorder_schedule(self) -> DataFrame:
        return points.build_hysteresis_schedule(
            self.reorder_points, self.settings.policy
        )

    @dataset
    def current_entries(self) -> DataFrame:
        return points.get_current_entries(self.reorder_schedule, self.calendar)

    @dataset
    def rule_schedule(self) -> DataFrame:
        return points.rule_schedule(
            *self.gather("forecast_rows", "policy_inputs"),
            self.calendar,
            self.settings.policy
        )

    @dataset
    def policy_churn(self) -> DataFrame:
        return points.policy_churn(
            {"raw": self.reorder_points, "applied": self.reorder_schedule},
            self.settings.policy,
        )

    @dataset
    def job_allocations(self) -> DataFrame:
        return bills.job_allocations(
            self.jobs, self.article_bills, [self.calendar.as_of]
        ).drop("origin")

    @dataset
    def queue_lines(self) -> DataFrame:
        policy_settings = self.settings.policy
        entries, position, allocations = self.gather(
            "current_entries", "inventory_position", "job_allocations"
        )
        is_recent = F.col("order_date") >= self.calendar.as_of - timedelta(
            policy_settings.on_order_days
        )
        on_order = balances.compute_on_order_qty(
            self.purchases.filter(is_recent), self.records, "on_order"
        )
        return materialize(
            queue.queue_lines(entries, position, on_order, allocations, policy_settings)
        )

    @dataset
    def queue_item_details(self) -> DataFrame:
        return materialize(
            queue.get_item_details(
                self.records,
                self.purchases,
                self.supplier_aliases,
                self.suppliers,
                self.lead_time_stats,
                self.review_log,
            )
        )

    @dataset
    def reorder_queue(self) -> DataFrame:
        return queue.rank_queue(*self.gather("queue_lines", "queue_item_details"))
