"""Per-article inventory policy inputs other than the forecast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import clip_lower, first_match, fill_null
from tallybin.functions.dates import in_period
from tallybin.operators.frames import sum_by, union_all, with_totals
from tallybin.operators.joins import lookup_join
from tallybin.operators.warehouse.findings import get_target_items
from tallybin.operators.warehouse.resolution import articles, with_article
from tallybin.settings import Calendar, PolicyRules
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY

MOMENTS = ("lines", "days", "squared_days")


def estimate_lead_time_sd(
    purchases: DataFrame,
    item_records: DataFrame,
    calendar: Calendar,
    rules: PolicyRules,
) -> DataFrame:
    """Estimate `lead_sd` per article from two years of non-rush receipts, with class and then overall fallbacks.

    Purchase lines are scanned once; class and overall statistics are rolled up from the per-article moments.
    """
    lead_days = F.col("actual_lead_days").cast("double")
    item_moments = (
        purchases.filter(
            erp.is_received()
            & ~F.col("is_rush")
            & in_period("order_date", calendar.last_years(2))
        )
        .groupBy("item_number")
        .agg(
            F.count("*").alias("lines"),
            F.sum(lead_days).alias("days"),
            F.sum(lead_days * lead_days).alias("squared_days"),
        )
    )
    article_moments = materialize(
        sum_by(with_article(item_moments, item_records), [ARTICLE_KEY], *MOMENTS)
    )
    moments_with_class = (
        articles(item_records)
        .select(ARTICLE_KEY, "item_class")
        .join(article_moments, ARTICLE_KEY, "left")
    )
    class_sd = sum_by(moments_with_class, ["item_class"], *MOMENTS).select(
        "item_class", _stddev_from_moments(2).alias("class_sd")
    )
    overall_sd = sum_by(article_moments, [], *MOMENTS).select(
        _stddev_from_moments(2).alias("overall_sd")
    )
    lead_sd = F.coalesce(
        _stddev_from_moments(rules.min_lead_samples),
        "class_sd",
        "overall_sd",
        F.lit(0.0),
    )
    return with_totals(
        lookup_join(moments_with_class, class_sd, "item_class"), overall_sd
    ).select(ARTICLE_KEY, lead_sd.alias("lead_sd"))


def _stddev_from_moments(min_samples: int) -> Column:
    """Compute the sample standard deviation from the `MOMENTS` columns, or null if there are too few samples."""
    n, sum_days, sum_squares = map(F.col, MOMENTS)
    return F.when(
        n >= max(min_samples, 2),
        F.sqrt(clip_lower(sum_squares - sum_days * (sum_days / n), 0.0) / (n - 1)),
    )


def compute_unscheduled_shares(
    activity: DataFrame, item_records: DataFrame
) -> DataFrame:
    """Compute the share of usage not scheduled by a job for each article used in the report year."""
    item_usage = with_article(activity.filter(F.isnotnull("year_used")), item_records)
    article_usage = sum_by(item_usage, [ARTICLE_KEY], "year_used", "year_backflushed")
    return article_usage.select(
        ARTICLE_KEY,
        (1 - F.try_divide("year_backflushed", "year_used")).alias("unscheduled_share"),
    )


def compute_planning_visibility(jobs: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row with the typical days from release and from booking to parts consumption for undelayed jobs."""
    release_days = fill_null(
        F.median(F.datediff("completed_date", "release_date")), 0.0
    )
    wait_days = fill_null(F.median(F.datediff("release_date", "booked_date")), 0.0)
    is_on_time = F.isnotnull("completed_date") & (F.col("delay_days") == 0)
    on_time_jobs = jobs.filter(
        is_on_time & in_period("due_date", calendar.report_period)
    )
    return on_time_jobs.agg(
        release_days.alias("release_days"),
        (release_days + wait_days).alias("booked_days"),
    )


def criticality(
    boms: DataFrame, change_log: DataFrame, activity: DataFrame, item_records: DataFrame
) -> DataFrame:
    """Classify articles by stockout impact: 'line' (production), 'service' (service calls) or 'standard' (neither)."""
    item_uses = union_all(
        [
            boms.select(
                F.col("component_item").alias("item_number"),
                F.lit(True).alias("on_line"),
            ),
            get_target_items(change_log, "BOM_CHANGE").withColumn(
                "on_line", F.lit(True)
            ),
            activity.filter(F.col("service_postings") > 0).select(
                "item_number", F.lit(False).alias("on_line")
            ),
        ]
    )
    article_uses = (
        with_article(item_uses.distinct(), item_records)
        .groupBy(ARTICLE_KEY)
        .agg(F.bool_or("on_line").alias("on_line"))
    )
    label = first_match(
        {"line": F.col("on_line"), "service": ~F.col("on_line")}, "standard"
    )
    return (
        articles(item_records)
        .join(article_uses, ARTICLE_KEY, "left")
        .select(ARTICLE_KEY, label.alias("criticality"))
    )


def policy_inputs(
    lead_time_sd: DataFrame,
    unscheduled_shares: DataFrame,
    visibility: DataFrame,
    article_criticality: DataFrame,
) -> DataFrame:
    inputs = lead_time_sd.join(unscheduled_shares, ARTICLE_KEY, "left").fillna(
        1.0, ["unscheduled_share"]
    )
    return with_totals(inputs, visibility).join(article_criticality, ARTICLE_KEY)


def fill_target(criticality: Column | str, rules: PolicyRules) -> Column:
    """Return the target fill rate for the given criticality."""
    return F.when(
        fill_null(criticality, "standard") == "line", rules.line_fill
    ).otherwise(rules.other_fill)
