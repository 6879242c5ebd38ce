"""Data quality metrics before and after the cleanup. Each function returns rows of the same scorecard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import fill_null, share, total, weighted_share
from tallybin.functions.dates import in_period
from tallybin.operators.audit.documents import LINE_KEY
from tallybin.operators.audit.master import is_stale_point
from tallybin.operators.audit.reliability import summarise_duplicate_findings
from tallybin.operators.frames import summarise
from tallybin.operators.joins import lookup_join, with_membership_flag
from tallybin.operators.warehouse.balances import last_count
from tallybin.operators.warehouse.findings import get_subjects
from tallybin.settings import AuditRules, Calendar

# Post-cleanup share for measures where the cleanup fixes every case found by the audit.
FULLY_REMEDIATED_SHARE = 1.0


def _aggregate_measures(df: DataFrame, **measures: tuple) -> DataFrame:
    return summarise(
        df, "measure string, before_share double, after_share double", measures
    )


def score_record_quality(
    records: DataFrame,
    cleaned_records: DataFrame,
    lead_times: DataFrame,
    recommendations: DataFrame,
    rules: AuditRules,
) -> DataFrame:
    """Score item records on active use, lead time accuracy, reorder point freshness and completeness."""

    def build_snapshot(name: str) -> Column:
        is_complete = (~erp.has_blank_field()).alias("is_complete")
        return F.struct("master_lead_time_days", "reorder_point", is_complete).alias(
            name
        )

    comparison = (
        records.select(
            "item_number", "is_dead", "dead_verdict", build_snapshot("before")
        )
        .join(
            cleaned_records.select("item_number", build_snapshot("after")),
            "item_number",
        )
        .join(
            lead_times.select("item_number", "p80_days", "recommended_days"),
            "item_number",
            "left",
        )
        .join(
            recommendations.select("item_number", "new_reorder_point"),
            "item_number",
            "left",
        )
    )
    is_active = ~F.col("is_dead")
    snapshots = (F.col("before"), F.col("after"))
    lead_errors = [
        F.abs(snapshot["master_lead_time_days"] - F.round("p80_days", 6))
        for snapshot in snapshots
    ]
    stale_flags = [
        is_stale_point(snapshot["reorder_point"], "new_reorder_point", rules)
        for snapshot in snapshots
    ]
    return _aggregate_measures(
        comparison,
        in_use=(
            share(is_active),
            share(is_active, among=~F.col("dead_verdict").eqNullSafe("DEACTIVATED")),
        ),
        lead_matches=tuple(
            share(error <= rules.stale_lead_days, F.isnotnull("recommended_days"))
            for error in lead_errors
        ),
        current_point=tuple(
            share(~is_stale, F.isnotnull("new_reorder_point"))
            for is_stale in stale_flags
        ),
        complete_fields=tuple(
            share(snapshot["is_complete"], is_active) for snapshot in snapshots
        ),
    )


def score_bom_completeness(boms: DataFrame, omissions: DataFrame) -> DataFrame:
    """Compute the share of products whose bill of materials has no missing components."""
    products = with_membership_flag(
        boms.select("product_number").distinct(),
        omissions.select("product_number"),
        "omits",
    )
    return _aggregate_measures(
        products, bom_matches=(share(~F.col("omits")), FULLY_REMEDIATED_SHARE)
    )


def score_balance_reliability(reliability: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the share of stock value with a reliable balance."""

    def reliable_share(as_of) -> Column:
        return weighted_share(
            F.when(F.col("as_of") == as_of, F.col("stock_value")),
            F.col("reliability") == "reliable",
        )

    shares = (
        reliable_share(calendar.cleanup_start),
        reliable_share(calendar.cleanup_end),
    )
    return _aggregate_measures(reliability, reliable_value=shares)


def score_nickname_coverage(nicknames: DataFrame) -> DataFrame:
    """Compute the share of the buyer's manually tracked items that now map to an ERP item number."""
    return _aggregate_measures(
        nicknames, critical_tracked=(0.0, share(F.isnotnull("item_number")))
    )


def score_spend_attribution(
    purchases: DataFrame, free_text: DataFrame, findings: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute the shares of annual spend booked to one item number per article and one record per supplier."""
    attributed_lines = free_text.filter(F.isnotnull("probable_item_number")).select(
        *LINE_KEY, F.col("confirmation").eqNullSafe("confirmed").alias("is_confirmed")
    )
    spend = (
        purchases.filter(in_period("order_date", calendar.report_period))
        .join(attributed_lines, LINE_KEY, "left")
        .groupBy("item_number", "supplier_id", "is_confirmed")
        .agg(total(erp.ordered_value()).alias("spend"))
    )
    spend = lookup_join(spend, summarise_duplicate_findings(findings), "item_number")
    spend = with_membership_flag(
        spend, get_subjects(findings, "SUPPLIER_ALIAS", "supplier_id"), "is_alias"
    )
    is_single_before = F.isnull("all_merged") & F.isnull("is_confirmed")
    is_single_after = fill_null("all_merged", True) & fill_null("is_confirmed", True)
    return _aggregate_measures(
        spend,
        single_item=(
            weighted_share("spend", is_single_before),
            weighted_share("spend", is_single_after),
        ),
        single_supplier=(
            weighted_share("spend", ~F.col("is_alias")),
            FULLY_REMEDIATED_SHARE,
        ),
    )


def score_on_order_validity(open_lines: DataFrame) -> DataFrame:
    """Compute the share of open order value that is still expected to be received."""
    return _aggregate_measures(
        open_lines,
        genuine_on_order=(
            weighted_share("open_value", ~F.col("should_close")),
            FULLY_REMEDIATED_SHARE,
        ),
    )


def score_ledger_traceability(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """Score the use of specific adjustment reasons and named logins, before and after they became mandatory."""

    def known_cause_share(period) -> Column:
        return share(
            ~erp.has_vague_reason(),
            among=erp.is_adjustment() & in_period("txn_date", period),
        )

    def named_user_share(period) -> Column:
        return share(~erp.has_shared_login(), among=in_period("txn_date", period))

    end = calendar.cleanup_end
    return _aggregate_measures(
        ledger.filter(in_period("txn_date", (calendar.before_cleanup(365)[0], end))),
        known_cause=(
            known_cause_share(calendar.before_cleanup(365)),
            known_cause_share((calendar.reasons_required_from, end)),
        ),
        named_user=(
            named_user_share(calendar.before_cleanup(90)),
            named_user_share((calendar.named_logins_from, end)),
        ),
    )


def score_cycle_count_accuracy(counts: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the shares of items whose latest cycle count variance is below 5% and 10%.

    Only includes items that were cycle counted by the end of the cleanup and recounted afterwards.
    """
    recounted_items = (
        counts.filter(F.col("program") == "CYCLE")
        .groupBy("item_number")
        .agg(
            F.min("count_date").alias("first_date"),
            last_count(erp.relative_count_variance().alias("gap")).alias("last"),
        )
        .filter(
            (F.col("first_date") <= calendar.cleanup_end)
            & (F.col("last.count_date") > calendar.cleanup_end)
        )
    )
    variance = F.col("last.gap")
    return _aggregate_measures(
        recounted_items,
        recount_5=(None, share(variance < 0.05)),
        recount_10=(None, share(variance < 0.10)),
    )
