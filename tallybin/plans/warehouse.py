"""Datasets for resolved items, corrected postings and data marts."""

from pyspark.sql import DataFrame

from tallybin.operators.outcomes import service
from tallybin.operators.warehouse import (
    activity,
    balances,
    bills,
    classification,
    corrections,
    purchasing,
    resolution,
    usage,
)
from tallybin.plans.base import Plan, dataset
from tallybin.sources.storage import materialize


class WarehousePlan(Plan):
    @dataset
    def described_records(self) -> DataFrame:
        return resolution.resolve_items(self.items, self.review_log)

    @dataset
    def records(self) -> DataFrame:
        """Resolved items, materialized as most datasets read them. Only matching needs the long `description` text."""
        return materialize(self.described_records.drop("description"))

    @dataset
    def articles(self) -> DataFrame:
        return resolution.articles(self.records)

    @dataset
    def supplier_aliases(self) -> DataFrame:
        return resolution.supplier_aliases(self.review_log)

    @dataset
    def corrections(self) -> DataFrame:
        return corrections.get_latest_corrections(self.correction_entries)

    @dataset
    def logged_postings(self) -> DataFrame:
        return materialize(
            corrections.logged_postings(self.correction_entries, self.ledger)
        )

    @dataset
    def correction_log(self) -> DataFrame:
        return corrections.correction_log(
            *self.gather("corrections", "logged_postings")
        )

    @dataset
    def posting_errors(self) -> DataFrame:
        return corrections.posting_errors(
            *self.gather("corrections", "logged_postings")
        )

    @dataset
    def stock_changes(self) -> DataFrame:
        return self.with_stock_fixes(corrections.stock_changes(self.ledger))

    def with_stock_fixes(self, posted_changes: DataFrame) -> DataFrame:
        return corrections.compute_corrected_stock_changes(
            self.corrections, self.logged_postings, posted_changes
        )

    @dataset
    def changes_to_date(self) -> DataFrame:
        """Stock changes that sum to the current balance. Only the totals matter, so rows may be pre-aggregated."""
        return self.stock_changes

    @dataset
    def corrected_ledger(self) -> DataFrame:
        columns = (
            "txn_id",
            "txn_date",
            "txn_week",
            "txn_type",
            "job_id",
            "reason_code",
            "item_number",
            "qty",
        )
        corrected = corrections.correct_postings(
            self.corrections, self.ledger.select(*columns)
        )
        return resolution.with_article(
            corrected, self.records, skewed=True, skewed_like=self.ledger
        )

    @dataset
    def item_activity(self) -> DataFrame:
        return materialize(
            activity.item_activity(self.ledger, self.calendar, self.settings.audit)
        )

    @dataset
    def record_usage(self) -> DataFrame:
        return self.item_activity.select("item_number", "units_used").dropna()

    @dataset
    def unrecorded_usage(self) -> DataFrame:
        return usage.unrecorded_usage(self.review_log, self.records)

    @dataset
    def weekly_usage(self) -> DataFrame:
        return usage.weekly_usage(
            *self.gather("ledger", "posting_errors", "unrecorded_usage", "records")
        )

    @dataset
    def monthly_usage(self) -> DataFrame:
        inputs = self.gather(
            "ledger", "posting_errors", "unrecorded_usage", "true_demand", "records"
        )
        return usage.monthly_usage(*inputs)

    @dataset
    def lead_time_stats(self) -> DataFrame:
        return purchasing.lead_time_stats(
            self.purchases, self.records, self.settings.audit
        )

    @dataset
    def patterned_articles(self) -> DataFrame:
        demand = usage.aggregate_article_demand(self.true_demand, self.records)
        return classification.with_demand_pattern(
            self.articles, demand, self.calendar, self.settings.classes
        )

    @dataset
    def classed_articles(self) -> DataFrame:
        return classification.with_abc_class(
            self.patterned_articles, self.settings.classes
        )

    @dataset
    def item_attributes(self) -> DataFrame:
        return materialize(
            classification.item_attributes(self.classed_articles, self.lead_time_stats)
        )

    @dataset
    def inventory_position(self) -> DataFrame:
        inputs = self.gather(
            "item_attributes", "changes_to_date", "purchases", "review_log", "records"
        )
        return balances.inventory_position(*inputs, self.calendar.as_of)

    @dataset
    def stock_unit_balance(self) -> DataFrame:
        return balances.stock_unit_balance(self.ledger, self.records)

    @dataset
    def supplier_performance(self) -> DataFrame:
        return purchasing.supplier_performance(
            self.purchases, self.supplier_aliases, self.suppliers
        )

    @dataset
    def rush_lines(self) -> DataFrame:
        return purchasing.rush_lines(self.purchases)

    @dataset
    def stockout_episodes(self) -> DataFrame:
        return service.stockout_episodes(self.positions)

    @dataset
    def flat_bills(self) -> DataFrame:
        return bills.flatten_boms(self.bills)

    @dataset
    def article_bills(self) -> DataFrame:
        return materialize(bills.article_bills(*self.gather("flat_bills", "records")))
