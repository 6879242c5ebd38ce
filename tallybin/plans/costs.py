"""Datasets that estimate the cost of data quality issues."""

from pyspark.sql import DataFrame

from tallybin.operators.frames import union_all
from tallybin.operators.outcomes import costs, operations, valuation
from tallybin.plans.audit import AuditPlan
from tallybin.plans.base import dataset


class CostPlan(AuditPlan):
    @dataset
    def item_cost_causes(self) -> DataFrame:
        error_datasets = (
            "merged_records",
            "incomplete_items",
            "parameter_recommendations",
            "lead_time_stats",
            "posting_errors",
        )
        return valuation.with_primary_cause(
            *self.gather("item_costs", *error_datasets), self.review_log
        )

    @dataset
    def expedite_costs(self) -> DataFrame:
        return costs.expedite_costs(
            *self.gather("rush_lines", "positions", "records"), self.calendar
        )

    @dataset
    def working_capital_gap(self) -> DataFrame:
        return costs.working_capital_gap(
            self.positions, self.item_cost_causes, self.calendar
        )

    @dataset
    def adjustment_value(self) -> DataFrame:
        return costs.adjustment_value(
            self.ledger, self.item_cost_causes, self.records, self.calendar
        )

    @dataset
    def redundant_purchases(self) -> DataFrame:
        return costs.redundant_purchases(
            self.purchases, self.ledger, self.merged_records, self.calendar
        )

    @dataset
    def misattributed_spend(self) -> DataFrame:
        return costs.misattributed_spend(
            self.purchases, self.free_text_purchases, self.review_log, self.calendar
        )

    @dataset
    def master_exposure(self) -> DataFrame:
        return costs.master_exposure(
            *self.gather("records", "item_costs", "ledger", "purchases", "open_lines")
        )

    @dataset
    def posting_error_value(self) -> DataFrame:
        return costs.posting_error_value(
            self.posting_errors,
            self.batched_receipts,
            self.review_log,
            self.item_costs,
            self.calendar,
        )

    @dataset
    def operational_impact(self) -> DataFrame:
        return operations.operational_impact(
            self.jobs,
            union_all([self.bills, self.bom_omissions]).select(
                "product_number", "component_item"
            ),
            self.purchases,
            self.stockout_episodes,
            self.lead_time_stats,
            self.parameter_recommendations,
            self.calendar,
        )

    @dataset
    def cost_of_errors(self) -> DataFrame:
        assumptions = self.settings.costs
        return costs.cost_of_errors(
            *self.gather(
                "expedite_costs",
                "redundant_purchases",
                "adjustment_value",
                "working_capital_gap",
            ),
            costs.compute_excess_stock_value(
                self.ledger,
                self.parameter_recommendations,
                self.item_costs,
                self.calendar,
                assumptions,
            ),
            costs.summarise_count_corrections(self.counts, self.item_costs),
            assumptions,
        )
