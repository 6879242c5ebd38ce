"""Raw and cleaned usage per article and period.

Postings are pre-aggregated by period before the shuffle, so high-volume items have one row per period and do not
skew downstream steps. Sums are exact, so results do not depend on partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions import erp, sums
from tallybin.functions.columns import clip_lower, fill_null, fast_round
from tallybin.functions.dates import month_of
from tallybin.operators.frames import sum_by, union_all
from tallybin.operators.joins import join_with_preaggregation
from tallybin.operators.warehouse.findings import get_findings
from tallybin.operators.warehouse.resolution import build_crosswalk, with_article
from tallybin.terms import ARTICLE_KEY

POSTED_USAGE_COLUMNS = ("merged_units", "usage_delta")


def aggregate_usage_by_item(ledger: DataFrame, *periods: Column) -> DataFrame:
    """Sum posted usage into `units_used` by item number and any given period columns."""
    usage = ledger.filter(erp.is_usage())
    return usage.groupBy("item_number", *periods).agg(
        F.sum(F.abs("qty")).alias("units_used")
    )


def unrecorded_usage(review_log: DataFrame, records: DataFrame) -> DataFrame:
    """Sum reviewers' estimates of unposted usage over the full history into `unrecorded_units` per article."""
    estimates = get_findings(review_log, "UNRECORDED", "item_number").filter(
        F.col("amount") > 0
    )
    part_cols = sums.sum_part_names(["amount"])
    per_record = sum_by(
        estimates.withColumns(sums.split_sum_parts(["amount"])),
        ["item_number"],
        *part_cols
    )
    per_article = sum_by(with_article(per_record, records), [ARTICLE_KEY], *part_cols)
    return per_article.select(
        ARTICLE_KEY, *sums.combine_sum_parts(["amount"])
    ).withColumnRenamed("amount", "unrecorded_units")


def with_clean_usage(
    period_usage: DataFrame, unrecorded: DataFrame, output_col: str
) -> DataFrame:
    """Add clean usage: `merged_units` plus a prorated share of the article's unrecorded usage plus `usage_delta`.

    `period_usage` must include every period for each article it contains.
    """

    def round_amount(amount: Column | str) -> Column:
        """Fill nulls with zero and round to nine decimal places so that reversed postings cancel exactly."""
        return fast_round(fill_null(amount, 0.0), 9)

    posted = round_amount("merged_units")
    total_posted = round_amount(
        sums.exact_sum("merged_units", Window.partitionBy(ARTICLE_KEY))
    )
    unrecorded_share = (
        round_amount("unrecorded_units") * posted / clip_lower(total_posted, 1.0)
    )
    has_input = F.isnotnull("merged_units") | F.isnotnull("usage_delta")
    clean_usage = F.when(
        has_input,
        clip_lower(posted + unrecorded_share + round_amount("usage_delta"), 0.0),
    )
    return (
        period_usage.join(unrecorded, ARTICLE_KEY, "left")
        .withColumn(output_col, clean_usage)
        .drop("unrecorded_units")
    )


def _usage_and_deltas(
    ledger: DataFrame, errors: DataFrame, period: Column
) -> DataFrame:
    """Union usage postings with correction deltas, splitting `POSTED_USAGE_COLUMNS` into exact-sum parts."""
    usage = ledger.filter(erp.is_usage()).select(
        "item_number", period, F.abs("qty").alias("merged_units")
    )
    deltas = errors.filter(F.isnotnull("usage_delta")).select(
        "item_number", period, "usage_delta"
    )
    return union_all([usage, deltas]).withColumns(
        sums.split_sum_parts(POSTED_USAGE_COLUMNS)
    )


def aggregate_weekly_amounts(
    ledger: DataFrame, errors: DataFrame, records: DataFrame
) -> DataFrame:
    """Sum the additive usage measures, `merged_units` and `usage_delta`, by article and week."""
    group_cols = [ARTICLE_KEY, "week_start"]
    sum_cols = sums.sum_part_names(POSTED_USAGE_COLUMNS)
    week = F.trunc("txn_date", "week").alias("week_start")
    posted = _usage_and_deltas(ledger, errors.filter("is_usage_posting"), week)
    resolved_usage = join_with_preaggregation(
        posted, build_crosswalk(records), "item_number", sum_cols
    )
    return sum_by(resolved_usage, group_cols, *sum_cols).select(
        *group_cols, *sums.combine_sum_parts(POSTED_USAGE_COLUMNS)
    )


def weekly_usage(
    ledger: DataFrame, errors: DataFrame, unrecorded: DataFrame, records: DataFrame
) -> DataFrame:
    """Return clean `units` per article and week, applying only corrections to usage postings."""
    weekly_totals = with_clean_usage(
        aggregate_weekly_amounts(ledger, errors, records), unrecorded, "units"
    )
    return weekly_totals.select(ARTICLE_KEY, "week_start", "units")


def _select_true_units(demand: DataFrame) -> DataFrame:
    month = month_of("demand_month").alias("month_start")
    return demand.select(
        "item_number", month, F.col("qty").cast("double").alias("true_units")
    )


def aggregate_article_demand(demand: DataFrame, records: DataFrame) -> DataFrame:
    """Return demand on live records as `true_units`. Rows are partial sums per article and month."""
    return join_with_preaggregation(
        _select_true_units(demand),
        build_crosswalk(records),
        "item_number",
        ["true_units"],
    )


def monthly_usage(
    ledger: DataFrame,
    errors: DataFrame,
    unrecorded: DataFrame,
    demand: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Return raw, merged and clean usage and true demand per article and month; measures with no input are null.

    Unlike the weekly series, clean usage includes quantity corrections for all posting types.
    """
    group_cols = [ARTICLE_KEY, "month_start"]
    sum_cols = [*sums.sum_part_names(POSTED_USAGE_COLUMNS), "true_units"]
    posted = _usage_and_deltas(
        ledger, errors, month_of("txn_date").alias("month_start")
    )
    resolved_usage = join_with_preaggregation(
        union_all([posted, _select_true_units(demand)]),
        build_crosswalk(records),
        "item_number",
        sum_cols,
    )
    raw_unit_exprs = {
        raw_col: F.when(F.col("item_number") == F.col(ARTICLE_KEY), F.col(merged_col))
        for raw_col, merged_col in zip(
            sums.sum_part_names(["raw_units"]), sums.sum_part_names(["merged_units"])
        )
    }
    monthly_totals = sum_by(
        resolved_usage.withColumns(raw_unit_exprs),
        group_cols,
        *raw_unit_exprs,
        *sum_cols
    )
    monthly_totals = monthly_totals.select(
        *group_cols,
        *sums.combine_sum_parts(["raw_units", *POSTED_USAGE_COLUMNS]),
        "true_units"
    )
    return with_clean_usage(monthly_totals, unrecorded, "clean_units").select(
        ARTICLE_KEY,
        "month_start",
        "raw_units",
        "merged_units",
        "clean_units",
        "true_units",
    )
