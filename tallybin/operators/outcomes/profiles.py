"""Descriptive statistics for stocked articles, their usage and their replenishment policy."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null, total
from tallybin.functions.dates import explode_dates, month_index, in_period
from tallybin.operators.frames import explode_dimensions, sum_by, with_totals
from tallybin.operators.ordering import compute_quantiles, with_rank
from tallybin.operators.policy.points import scheduled_rate
from tallybin.settings import Calendar
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY, CATEGORIES, SEGMENTS


def with_category(articles: DataFrame) -> DataFrame:
    prefix = F.substring_index(ARTICLE_KEY, "-", 1)
    return articles.withColumn(
        "category", F.when(prefix.isin(*CATEGORIES), prefix).otherwise("OTHER")
    )


def _with_year_usage(
    articles: DataFrame, usage: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add the report year's cleaned usage as `units` and its `value` at standard cost."""
    annual_usage = sum_by(
        usage.filter(in_period("month_start", calendar.report_period)),
        [ARTICLE_KEY],
        "clean_units",
    )
    units = fill_null("clean_units", 0.0)
    return articles.join(annual_usage, ARTICLE_KEY, "left").withColumns(
        {"units": units, "value": units * F.col("standard_cost")}
    )


def _compute_column_quantiles(
    df: DataFrame, group_col: str, specs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Compute quantiles per group with a single sort. `specs` maps each output name to (column, level)."""
    unpivoted = df.unpivot(
        group_col, sorted({column for column, _ in specs.values()}), "measure", "amount"
    )
    quantiles = compute_quantiles(
        unpivoted,
        [group_col, "measure"],
        "amount",
        {name: level for name, (_, level) in specs.items()},
    )
    return quantiles.groupBy(group_col).agg(
        *[
            F.max(F.when(F.col("measure") == column, F.col(name))).alias(name)
            for name, (column, _) in specs.items()
        ]
    )


def profile_categories(
    patterns: DataFrame, usage: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute each category's article count, median cost and usage, shares of the total and demand pattern mix."""
    items = materialize(_with_year_usage(with_category(patterns), usage, calendar))
    total_aggs = {
        "item_count": F.count("*"),
        "total_units": total("units"),
        "total_value": total("value"),
    }
    segment_aggs = {
        f"{segment}_items": F.count_if(F.col("segment") == segment)
        for segment in SEGMENTS
    }
    categories = items.groupBy("category").agg(
        *[expr.alias(name) for name, expr in (total_aggs | segment_aggs).items()]
    )
    medians = _compute_column_quantiles(
        items,
        "category",
        {"median_cost": ("standard_cost", 0.5), "median_units": ("units", 0.5)},
    )
    grand_totals = items.agg(
        *[expr.alias(f"all_{name}") for name, expr in total_aggs.items()]
    )
    share_to_total = dict(zip(("item_share", "unit_share", "value_share"), total_aggs))
    return with_totals(categories.join(medians, "category"), grand_totals).select(
        "category",
        "item_count",
        "median_cost",
        "median_units",
        "total_units",
        "total_value",
        *[
            F.try_divide(total_col, f"all_{total_col}").alias(name)
            for name, total_col in share_to_total.items()
        ],
        *segment_aggs,
    )


def build_pattern_crosstab(attributes: DataFrame) -> DataFrame:
    """Compute article counts and shares per demand pattern within each category, each ABC class and overall."""
    counts = (
        explode_dimensions(with_category(attributes), "category", "abc")
        .groupBy("dimension", "group_name")
        .agg(
            F.count("*").alias("articles"),
            *[
                F.count_if(F.col("segment") == segment).alias(segment)
                for segment in SEGMENTS
            ],
        )
        .unpivot(
            ["dimension", "group_name", "articles"],
            list(SEGMENTS),
            "segment",
            "item_count",
        )
    )
    return counts.withColumn(
        "item_share", F.col("item_count") / F.col("articles")
    ).drop("articles")


def _months_before_go_live(calendar: Calendar) -> list:
    return [
        calendar.month_start(index)
        for index in range(calendar.month_index(calendar.go_live))
    ]


def compute_usage_trend(
    patterns: DataFrame, usage: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute monthly usage before go-live and its least-squares trend by category, by segment and overall."""
    group_keys = ["dimension", "group_name"]
    items = with_category(patterns).select(
        ARTICLE_KEY, "category", "segment", "standard_cost"
    )
    item_usage = items.join(usage, ARTICLE_KEY, "left").select(
        "category",
        "segment",
        "month_start",
        F.col("clean_units").alias("units"),
        (F.col("clean_units") * F.col("standard_cost")).alias("usage_value"),
    )
    subtotals = materialize(
        sum_by(
            item_usage, ["category", "segment", "month_start"], "units", "usage_value"
        )
    )
    monthly_usage = sum_by(
        explode_dimensions(subtotals, "category", "segment"),
        [*group_keys, "month_start"],
        "units",
        "usage_value",
    )
    month_spine = (
        monthly_usage.select(group_keys)
        .distinct()
        .withColumn("month_start", explode_dates(_months_before_go_live(calendar)))
    )

    month_idx = month_index("month_start", calendar)
    group_window = Window.partitionBy(group_keys)

    def slope(value_col: str) -> Column:
        return F.regr_slope(value_col, month_idx).over(group_window)

    def trend(value_col: str) -> Column:
        return (
            F.regr_intercept(value_col, month_idx).over(group_window)
            + slope(value_col) * month_idx
        )

    def annual_growth_rate(value_col: str) -> Column:
        return F.try_divide(12 * slope(value_col), F.avg(value_col).over(group_window))

    return (
        month_spine.join(monthly_usage, month_spine.columns, "left")
        .fillna(0.0)
        .withColumns(
            {
                "trend_units": trend("units"),
                "trend_value": trend("usage_value"),
                "unit_growth": annual_growth_rate("units"),
                "value_growth": annual_growth_rate("usage_value"),
            }
        )
    )


def select_representative_items(
    patterns: DataFrame, usage: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return monthly history before go-live for the article at the 60th usage percentile of each segment."""
    months = _months_before_go_live(calendar)
    history = usage.filter(
        F.isnotnull("clean_units") & in_period("month_start", (months[0], months[-1]))
    )
    items = history.groupBy(ARTICLE_KEY).agg(
        F.round(F.sum("clean_units"), 6).alias("total"),
        F.map_from_entries(
            F.collect_list(F.struct("month_start", "clean_units"))
        ).alias("history"),
    )
    ranked = with_rank(
        items.join(patterns.select(ARTICLE_KEY, "segment"), ARTICLE_KEY),
        ["segment"],
        ["total", ARTICLE_KEY],
        "place",
    )
    units = fill_null(F.try_element_at("history", "month_start"), 0.0)
    return (
        ranked.filter(F.col("place") - 1 == F.floor(3 * F.col("place_total") / 5))
        .withColumn("month_start", explode_dates(months))
        .select("segment", "month_start", ARTICLE_KEY, units.alias("units"))
    )


def profile_lot_sizes(
    attributes: DataFrame,
    current_schedule: DataFrame,
    usage: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Profile current lot sizes and safety stock (in days of forecast usage), usage value and cost per ABC class."""
    daily_rate = F.when(scheduled_rate() > 0, scheduled_rate())
    items = materialize(
        _with_year_usage(attributes, usage, calendar)
        .join(current_schedule, ARTICLE_KEY, "left")
        .withColumns(
            {
                "lot_days": F.col("order_qty") / daily_rate,
                "safety_days": F.col("safety_stock") / daily_rate,
            }
        )
    )
    quantile_specs = {
        "median_lot_days": ("lot_days", 0.5),
        "median_safety_days": ("safety_days", 0.5),
        "median_value": ("value", 0.5),
        "p10_value": ("value", 0.1),
        "median_cost": ("standard_cost", 0.5),
    }
    class_counts = items.groupBy("abc").agg(
        F.count("*").alias("item_count"), F.count("lot_days").alias("forecast_items")
    )
    return class_counts.join(
        _compute_column_quantiles(items, "abc", quantile_specs), "abc"
    )
