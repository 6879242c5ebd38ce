"""Operational impact of data quality errors: shortages, jobs held for material and planning on stale parameters."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null, tally, total
from tallybin.functions.dates import month_of, in_period
from tallybin.operators.frames import summarise, union_all
from tallybin.operators.joins import (
    lookup_join,
    join_many_to_many,
    with_membership_flag,
)
from tallybin.operators.warehouse.resolution import with_article
from tallybin.settings import Calendar
from tallybin.sources.storage import materialize
from tallybin.terms import ACTUAL_SCENARIO, ARTICLE_KEY, TRACED_CAUSES


def _is_held() -> Column:
    return F.col("delay_days") > 0


def _job_measures() -> dict[str, Column]:
    is_late = F.col("completed_date") > F.col("due_date")
    return {
        "jobs": F.count("*"),
        "held_jobs": F.count_if(_is_held()),
        "held_days": tally("delay_days", _is_held()),
        "held_days_median": fill_null(
            F.median(F.when(_is_held(), F.col("delay_days"))), 0.0
        ),
        "late_jobs": F.count_if(is_late),
        "late_for_material": F.count_if(is_late & _is_held()),
    }


def _filter_report_year_shortages(episodes: DataFrame, calendar: Calendar) -> DataFrame:
    is_actual = F.col("scenario") == ACTUAL_SCENARIO
    return episodes.filter(is_actual & in_period("start_date", calendar.report_period))


def compute_job_delay_kpis(
    jobs: DataFrame, period_of: Callable = month_of
) -> DataFrame:
    """Aggregate job counts, material holds, hold durations and late completions by due-date `period`."""
    measures = [expr.alias(name) for name, expr in _job_measures().items()]
    return (
        jobs.withColumn("period", period_of("due_date"))
        .groupBy("period")
        .agg(*measures)
    )


def compute_shortage_impact(
    episodes: DataFrame,
    jobs: DataFrame,
    boms: DataFrame,
    records: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Summarise shortages starting in the report year and the jobs they delayed, by cause and overall ('all').

    A held job is attributed to every cause with a shortage of one of its articles on its release date. Held jobs
    released in the year with no matching shortage (e.g. their articles are not tracked) count as 'untracked'.
    """
    shortages = materialize(
        with_article(
            _filter_report_year_shortages(episodes, calendar), records
        ).withColumn("cause", F.explode(F.array("cause", F.lit("all"))))
    )
    shortage_totals = shortages.groupBy("cause").agg(
        F.count("*").alias("episodes"),
        F.count_distinct("item_number").alias("item_count"),
        F.sum("days_short").alias("days_short"),
        F.sum("unmet_units").alias("unmet_units"),
    )
    release_keys = ["product_number", "release_date"]
    shortage_days = shortages.select(
        ARTICLE_KEY,
        F.explode(F.sequence("start_date", "end_date")).alias("release_date"),
        "cause",
    )
    held_releases = jobs.filter(_is_held()).groupBy(release_keys).count()
    requirements = join_many_to_many(
        held_releases, boms.select("product_number", ARTICLE_KEY), "product_number"
    )
    matched = lookup_join(
        requirements,
        materialize(shortage_days.distinct()),
        [ARTICLE_KEY, "release_date"],
        "inner",
    )
    matched = materialize(matched.select("cause", *release_keys, "count").distinct())
    held_by_cause = matched.groupBy("cause").agg(F.sum("count").alias("held_jobs"))
    untracked = (
        jobs.filter(_is_held() & in_period("release_date", calendar.report_period))
        .join(matched, release_keys, "left_anti")
        .agg(F.lit("untracked").alias("cause"), F.count("*").alias("held_jobs"))
    )
    return union_all(
        [shortage_totals.join(held_by_cause, "cause", "left"), untracked]
    ).fillna(0)


def summarise_reported_shortages(
    reports: DataFrame,
    jobs: DataFrame,
    omissions: DataFrame,
    records: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Summarise the year's shop-floor stockout reports for articles omitted from a BOM, other articles and overall.

    A job counts once per `item_group`, however many reports reference it, and only if it was delayed.
    """
    omitted = with_article(
        omissions.select(F.col("component_item").alias("item_number")).distinct(),
        records,
    )
    year_reports = with_article(
        reports.filter(in_period("report_date", calendar.report_period)),
        records,
        skewed=True,
    )
    item_group = F.when(F.col("is_omitted"), "omitted").otherwise("other")
    labelled = with_membership_flag(
        year_reports, omitted.select(ARTICLE_KEY), "is_omitted"
    )
    labelled = materialize(
        labelled.withColumn("item_group", F.explode(F.array(item_group, F.lit("all"))))
    )
    report_counts = labelled.groupBy("item_group").agg(
        F.count("*").alias("reports"),
        F.count_distinct(ARTICLE_KEY).alias("article_count"),
    )
    held_by_group = (
        labelled.select("item_group", F.explode("job_ids").alias("order_id"))
        .distinct()
        .join(jobs.filter(_is_held()), "order_id")
        .groupBy("item_group")
        .agg(F.count("*").alias("held_jobs"), F.sum("delay_days").alias("held_days"))
    )
    return report_counts.join(held_by_group, "item_group", "left").fillna(0)


def operational_impact(
    jobs: DataFrame,
    components: DataFrame,
    purchases: DataFrame,
    episodes: DataFrame,
    lead_times: DataFrame,
    recommendations: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Summarise report-year held and late jobs, shortages, and jobs and orders planned on stale parameters.

    `components` maps each `product_number` to its direct `component_item` values, including BOM omissions.
    """
    report_period = calendar.report_period
    stale_parts = lead_times.filter("is_stale").select(
        F.col("item_number").alias("component_item")
    )
    stale_products = lookup_join(
        components, stale_parts, "component_item", "left_semi"
    ).select("product_number")
    due_jobs = with_membership_flag(
        jobs.filter(in_period("due_date", report_period)),
        stale_products,
        "has_stale_part",
    )
    job_metrics = _job_measures() | {"jobs_on_stale_lead": F.count_if("has_stale_part")}

    regular_lines = purchases.filter(
        ~F.col("is_rush")
        & ~F.col("is_generic_item")
        & in_period("order_date", report_period)
    )
    line_counts = (
        regular_lines.groupBy("item_number")
        .count()
        .join(recommendations, "item_number", "left")
    )
    line_metrics = {
        "regular_lines": total("count"),
        "lines_on_stale_point": total("count", F.col("is_stale")),
    }

    shortage_metrics = {"short_items": F.count_distinct("item_number")} | {
        f"shortages_{cause}": F.count_if(F.col("cause") == cause)
        for cause in (*TRACED_CAUSES, "other")
    }
    metric_sources = [
        (due_jobs, job_metrics),
        (line_counts, line_metrics),
        (_filter_report_year_shortages(episodes, calendar), shortage_metrics),
    ]
    return union_all(
        summarise(df, "metric string, metric_value double", metrics)
        for df, metrics in metric_sources
    )
