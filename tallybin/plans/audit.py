"""Datasets for data quality checks, remediation and scorecards."""

from pyspark.sql import DataFrame

from tallybin.operators.audit import (
    controls,
    documents,
    master,
    postings,
    register,
    reliability,
    remediation,
    scorecards,
)
from tallybin.operators.frames import union_all
from tallybin.operators.outcomes import valuation
from tallybin.operators.warehouse import bills, corrections
from tallybin.plans.base import dataset
from tallybin.plans.warehouse import WarehousePlan
from tallybin.sources.schemas import SCHEMAS
from tallybin.sources.storage import materialize


class AuditPlan(WarehousePlan):
    def table(self, name: str) -> DataFrame:
        """Return the raw source table `name`, falling back to the dataset of that name."""
        return self.source(name) if name in SCHEMAS else getattr(self, name)

    @dataset
    def logged_postings(self) -> DataFrame:
        """Extend the base dataset with the columns needed to match a reversed posting to its duplicate."""
        match_cols = ("txn_time", "job_id", "location", "user_id")
        return materialize(
            corrections.logged_postings(
                self.correction_entries, self.ledger, *match_cols
            )
        )

    @dataset
    def dead_records(self) -> DataFrame:
        return master.dead_records(
            self.records,
            self.item_activity,
            self.purchases,
            self.calendar,
            self.settings.audit,
        )

    @dataset
    def parameter_recommendations(self) -> DataFrame:
        return master.recommend_parameters(
            self.records, self.record_usage, self.classed_articles, self.settings.audit
        )

    @dataset
    def merged_records(self) -> DataFrame:
        return master.merged_records(self.records)

    @dataset
    def duplicate_items(self) -> DataFrame:
        return master.duplicate_items(self.merged_records, self.record_usage)

    @dataset
    def incomplete_items(self) -> DataFrame:
        return master.incomplete_items(self.records)

    @dataset
    def bom_omissions(self) -> DataFrame:
        return master.find_bom_omissions(self.review_log, self.bills)

    @dataset
    def fragmented_suppliers(self) -> DataFrame:
        return master.fragmented_suppliers(self.suppliers)

    @dataset
    def chronic_items(self) -> DataFrame:
        return postings.chronic_items(
            self.item_activity, self.review_log, self.settings.audit
        )

    @dataset
    def item_costs(self) -> DataFrame:
        return valuation.item_costs(self.items)

    @dataset
    def chronic_adjustments(self) -> DataFrame:
        return postings.chronic_adjustments(
            *self.gather("chronic_items", "item_costs", "bills", "records")
        )

    @dataset
    def suspect_adjustments(self) -> DataFrame:
        return postings.suspect_adjustments(self.ledger, self.chronic_items)

    @dataset
    def duplicate_postings(self) -> DataFrame:
        return postings.duplicate_postings(self.ledger, self.correction_entries)

    @dataset
    def confirmed_duplicates(self) -> DataFrame:
        return postings.confirmed_duplicates(
            self.ledger, self.logged_postings, self.correction_entries
        )

    @dataset
    def free_text_purchases(self) -> DataFrame:
        return documents.free_text_purchases(self.purchases, self.review_log)

    @dataset
    def batched_receipts(self) -> DataFrame:
        return documents.batched_receipts(self.purchases, self.review_log)

    @dataset
    def open_lines(self) -> DataFrame:
        return documents.open_lines(self.purchases, self.calendar, self.settings.audit)

    @dataset
    def open_documents(self) -> DataFrame:
        return documents.open_documents(self.open_lines, self.jobs, self.calendar)

    @dataset
    def audit(self) -> register.Audit:
        return register.Audit(*self.gather(*register.Audit._fields))

    @dataset
    def flagged_rows(self) -> register.FlaggedRecords:
        return register.flagged_rows(*self.gather("audit", "confirmed_duplicates"))

    @dataset
    def error_register(self) -> DataFrame:
        return register.error_register(*self.gather("audit", "flagged_rows"))

    @dataset
    def complete_article_bills(self) -> DataFrame:
        flat_boms = bills.flatten_boms(
            bills.with_omitted_edges(self.bills, self.bom_omissions)
        )
        return bills.article_bills(flat_boms, self.records)

    @dataset
    def backflush_gap(self) -> DataFrame:
        return bills.backflush_gap(
            self.jobs,
            *self.gather("complete_article_bills", "article_bills"),
            self.calendar
        )

    @dataset
    def expected_quantities(self) -> DataFrame:
        return controls.expected_quantities(
            self.jobs,
            self.article_bills,
            self.service_orders,
            self.purchases,
            self.records,
        )

    @dataset
    def ledger_reconciliation(self) -> DataFrame:
        return controls.reconcile_documents(
            *self.gather("expected_quantities", "corrected_ledger")
        )

    @dataset
    def cleaned_master(self) -> DataFrame:
        return remediation.clean_item_master(
            self.records,
            self.lead_time_stats,
            self.parameter_recommendations,
            self.purchases,
        )

    @dataset
    def nicknames(self) -> DataFrame:
        return remediation.nicknames(self.buyer_notes, self.review_log)

    @dataset
    def spreadsheet_reconciliation(self) -> DataFrame:
        return remediation.reconcile_notes(
            self.nicknames, self.stock_unit_balance, self.counts
        )

    @dataset
    def balance_reliability(self) -> DataFrame:
        inputs = self.gather(
            "records",
            "ledger",
            "counts",
            "review_log",
            "item_costs",
            "classed_articles",
        )
        return reliability.balance_reliability(
            *inputs, self.calendar, self.settings.audit
        )

    @dataset
    def reliability_summary(self) -> DataFrame:
        return reliability.reliability_summary(self.balance_reliability)

    @dataset
    def master_trust_scorecard(self) -> DataFrame:
        dataset_names = (
            "records",
            "cleaned_master",
            "lead_time_stats",
            "parameter_recommendations",
        )
        return union_all(
            [
                scorecards.score_balance_reliability(
                    self.balance_reliability, self.calendar
                ),
                scorecards.score_record_quality(
                    *self.gather(*dataset_names), self.settings.audit
                ),
                scorecards.score_bom_completeness(self.bills, self.bom_omissions),
                scorecards.score_nickname_coverage(self.nicknames),
            ]
        )

    @dataset
    def posting_trust_scorecard(self) -> DataFrame:
        return union_all(
            [
                scorecards.score_spend_attribution(
                    self.purchases,
                    self.free_text_purchases,
                    self.review_log,
                    self.calendar,
                ),
                scorecards.score_on_order_validity(self.open_lines),
                scorecards.score_ledger_traceability(self.ledger, self.calendar),
                scorecards.score_cycle_count_accuracy(self.counts, self.calendar),
            ]
        )
