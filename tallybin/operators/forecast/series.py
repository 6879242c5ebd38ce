"""Convert sparse usage records to dense time series arrays, one row per article.

Horizons vary by article, which window frames cannot express. Storing the whole series in one row allows all
of an article's features, targets and baseline forecasts to be computed with a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions.arrays import collect_sorted
from tallybin.functions.columns import clip_lower, fill_null
from tallybin.functions.dates import month_index, week_index
from tallybin.settings import Calendar
from tallybin.terms import ARTICLE_KEY

# Cumulative array columns of a weekly series, mapped to their initial values before any usage.
RUNNING_ARRAYS = {"total": 0.0, "active": 0, "last_active": -1}


def horizon(period_days: int) -> Column:
    """Return the corrected lead time rounded to whole periods, with a minimum of one."""
    return clip_lower(F.rint(F.col("corrected_lead_days") / period_days).cast("int"), 1)


def build_monthly_series(
    usage: DataFrame,
    tier_col: str,
    calendar: Calendar,
    keys: Sequence[str] = (ARTICLE_KEY,),
) -> DataFrame:
    """Build a zero-filled monthly `units` array from `tier_col` for each key with a non-null value."""
    t = month_index("month_start", calendar)
    length = calendar.month_count
    point = F.when(
        t.between(0, length - 1), F.struct(t.alias("t"), F.col(tier_col).alias("units"))
    )
    points = F.sort_array(F.collect_list(point)).alias("points")

    def with_leading_zeros(entry: Column, index: Column) -> Column:
        gap = entry["t"] - fill_null(F.get("points", index - 1)["t"], -1) - 1
        return F.concat(F.array_repeat(F.lit(0.0), gap), F.array(entry["units"]))

    zero_filled = F.concat(
        F.flatten(F.transform("points", with_leading_zeros)),
        F.array_repeat(F.lit(0.0), length),
    )
    sparse_series = usage.filter(F.isnotnull(tier_col)).groupBy(*keys).agg(points)
    return sparse_series.select(*keys, F.slice(zero_filled, 1, length).alias("units"))


def monthly_history(series: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join article attributes to the output of `build_monthly_series` and add the horizon `h`."""
    return series.join(attributes, ARTICLE_KEY, "left").withColumn("h", horizon(30))


def weekly_history(series: DataFrame, attributes: DataFrame) -> DataFrame:
    """Inner join article attributes to the output of `build_weekly_series` and add the horizon `h`."""
    return series.join(attributes, ARTICLE_KEY).withColumn("h", horizon(7))


def build_weekly_series(usage: DataFrame, calendar: Calendar) -> DataFrame:
    """Build the three `RUNNING_ARRAYS` for each article with usage.

    Element t covers the weeks before week t: cumulative usage (`total`), active week count (`active`) and
    latest active week (`last_active`). A sum or count over any window is then the difference of two elements.
    """
    week = week_index("week_start", calendar)
    length = calendar.week_count
    weekly_usage = usage.select(
        ARTICLE_KEY,
        F.least(clip_lower(week, 0), F.lit(length - 1)).alias("t"),
        F.when(week.between(0, length - 1), F.col("units"))
        .otherwise(0.0)
        .alias("units"),
    )
    article_window = Window.partitionBy(ARTICLE_KEY).orderBy("t")
    running_window = article_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_active = F.col("units") > 0
    running_stats = weekly_usage.withColumns(
        {
            "lasts": F.lead("t", default=length).over(article_window) - F.col("t"),
            "total": F.sum("units").over(running_window),
            "active": F.count_if(is_active).over(running_window).cast("int"),
            "last_active": F.max(F.when(is_active, F.col("t")).otherwise(-1)).over(
                running_window
            ),
        }
    )

    def forward_fill(name: str) -> Column:
        initial_values = F.array_repeat(
            F.lit(RUNNING_ARRAYS[name]), F.col("weeks")[0]["t"] + 1
        )
        repeated_values = F.transform(
            "weeks", lambda entry: F.array_repeat(entry[name], entry["lasts"])
        )
        return F.concat(initial_values, F.flatten(repeated_values)).alias(name)

    return (
        running_stats.groupBy(ARTICLE_KEY)
        .agg(collect_sorted("t", "lasts", *RUNNING_ARRAYS).alias("weeks"))
        .select(ARTICLE_KEY, *map(forward_fill, RUNNING_ARRAYS))
    )


def explode_origins(first: Column | int, last: Column | int) -> Column:
    """Generate one row per period index from `first` to `last` inclusive, or no rows if the range is empty."""
    first, last = F.lit(first), F.lit(last)
    return F.explode(F.when(first <= last, F.sequence(first, last)))
