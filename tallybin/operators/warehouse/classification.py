"""Demand patterns, ABC classes and other planning attributes for each article."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import clip_lower, first_match
from tallybin.functions.dates import in_period
from tallybin.operators.frames import sum_by, with_totals
from tallybin.operators.ordering import with_running_totals
from tallybin.settings import Calendar, ClassRules
from tallybin.terms import ARTICLE_KEY

PATTERN_COLUMNS = (ARTICLE_KEY, "nonzero_months", "adi", "cv2", "segment")
ABC_COLUMNS = (
    ARTICLE_KEY,
    "annual_units",
    "usage_value",
    "value_rank",
    "item_share",
    "cumulative_share",
    "abc",
    "in_top_fifth",
)


def with_demand_pattern(
    articles: DataFrame, demand: DataFrame, calendar: Calendar, rules: ClassRules
) -> DataFrame:
    """Add `annual_units`, average demand interval (`adi`), squared coefficient of variation (`cv2`) and `segment`."""
    units = F.col("true_units")
    demand_size = F.when(units > 0, units)
    last_month = calendar.month_count - 1 - rules.withheld_months
    last_year = (
        calendar.month_start(last_month - 11),
        calendar.month_start(last_month),
    )
    if rules.withheld_months:
        demand = demand.filter(F.col("month_start") <= last_year[1])
    monthly_demand = sum_by(demand, [ARTICLE_KEY, "month_start"], "true_units")
    demand_stats = monthly_demand.groupBy(ARTICLE_KEY).agg(
        F.count(demand_size).cast("int").alias("nonzero_months"),
        (F.var_pop(demand_size) / F.avg(demand_size) ** 2).alias("cv2"),
        F.sum(F.when(in_period("month_start", last_year), units)).alias("annual_units"),
    )
    articles_with_stats = articles.join(demand_stats, ARTICLE_KEY, "left").fillna(
        0, ["nonzero_months", "annual_units"]
    )

    is_frequent = F.round("adi", 9) < rules.sparse_interval
    has_low_variability = F.round("cv2", 9) < rules.variable_cv2
    segments = {
        "intermittent": (F.col("nonzero_months") < 2)
        | (~is_frequent & has_low_variability),
        "smooth": has_low_variability,
        "erratic": is_frequent,
    }
    return (
        with_totals(
            articles_with_stats,
            demand.agg(F.size(F.collect_set("month_start")).alias("months")),
        )
        .withColumn("adi", F.try_divide("months", "nonzero_months"))
        .withColumn("segment", first_match(segments, "lumpy"))
        .drop("months")
    )


def with_pareto_rank(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Rank rows by `value_col` descending, adding their cumulative shares of the row count and of the total value."""
    weights = {"value_rank": F.lit(1), "running": F.col(value_col)}
    ranked = with_running_totals(df, [], [F.round(value_col, 6).desc(), key], weights)
    return ranked.withColumns(
        {
            "item_share": F.col("value_rank") / F.col("value_rank_total"),
            "cumulative_share": F.try_divide("running", "running_total"),
            "in_top_fifth": F.col("value_rank") * 5 <= F.col("value_rank_total"),
        }
    ).drop("value_rank_total", "running", "running_total")


def with_abc_class(articles: DataFrame, rules: ClassRules) -> DataFrame:
    """Add each article's annual `usage_value`, Pareto rank and `abc` class."""
    articles_with_value = articles.withColumn(
        "usage_value", F.col("annual_units") * F.col("standard_cost")
    )
    # Round so that the class of a share exactly at a cut-off does not depend on floating-point summation order.
    cumulative_share = F.round("cumulative_share", 12)
    abc = first_match(
        {
            "A": cumulative_share <= rules.a_share,
            "B": cumulative_share <= rules.b_share,
        },
        "C",
    )
    return with_pareto_rank(articles_with_value, ARTICLE_KEY, "usage_value").withColumn(
        "abc", abc
    )


def with_corrected_lead(articles: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Add `corrected_lead_days`: from the survivor's receipts if there are enough, else as on file."""
    recommended = lead_times.select(
        F.col("item_number").alias(ARTICLE_KEY), "recommended_days"
    )
    lead_days = clip_lower(
        F.coalesce("recommended_days", "master_lead_time_days"), 0
    ).cast("double")
    return articles.join(recommended, ARTICLE_KEY, "left").withColumn(
        "corrected_lead_days", lead_days
    )


def item_attributes(classified_articles: DataFrame, lead_times: DataFrame) -> DataFrame:
    return with_corrected_lead(classified_articles, lead_times).select(
        ARTICLE_KEY,
        "standard_cost",
        "item_class",
        "segment",
        "abc",
        "corrected_lead_days",
        "annual_units",
    )
