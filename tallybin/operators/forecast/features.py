"""Training tables: one row per article and origin `t`, with historical features and a lead-time target."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.arrays import (
    running_total_diff,
    population_stddev,
    trailing_mean,
    scan,
)
from tallybin.functions.columns import first_match, fill_null, index_of, fast_round
from tallybin.functions.dates import month_start, week_start
from tallybin.operators.forecast.baselines import TEST_ORIGINS, MONTHS_PER_YEAR
from tallybin.operators.forecast.series import RUNNING_ARRAYS, explode_origins
from tallybin.operators.joins import lookup_join
from tallybin.operators.ordering import with_rank
from tallybin.settings import Calendar
from tallybin.terms import ABC_CLASSES, SEGMENTS

CODE_FEATURES = ("seg_code", "abc_code", "cls_code")
ARTICLE_FEATURES = ("std_cost", "lead_days", "annual", *CODE_FEATURES)

LAGS = (1, 2, 3, 6, 12)
WINDOWS = (3, 6, 12)
VALIDATION_ORIGINS = 6
MONTHLY_FEATURES = (
    "h",
    *[f"lag_{months}" for months in LAGS],
    *[f"{measure}_{months}" for measure in ("mean", "std", "nz") for months in WINDOWS],
    "months_since",
    "mean_all",
    "cv_all",
    "trend_3_6",
    "ratio_1_6",
    "month_no",
    "quarter_no",
    "is_quarter_start",
    "std_cost",
    "price",
    "lead_days",
    "annual",
    *CODE_FEATURES,
)

WEEKS_PER_YEAR = 52
USAGE_FEATURES = (
    "s4",
    "s13",
    "s26",
    "s52",
    "nz13",
    "nz52",
    "since_nz",
    "cv13",
    "trend",
    "ly",
    "mean_all",
)
SEASON_FEATURES = ("week_no", "month_no")
WEEKLY_FEATURES = ("h", *USAGE_FEATURES, *SEASON_FEATURES, *ARTICLE_FEATURES)

# The model's initial prediction: the trailing year's usage rate scaled to the horizon.
MONTHLY_BASELINE_EXPR = "{mean_12} * {h}"
WEEKLY_BASELINE_EXPR = "{s52} / 52 * {h}"

DECIMALS = 9


def class_codes(articles: DataFrame) -> DataFrame:
    """Label-encode each item class as `cls_code`, its 0-based index in alphabetical order."""
    ranked = with_rank(
        articles.select("item_class").distinct(), [], ["item_class"], "place"
    )
    return ranked.select(
        "item_class", (F.col("place") - 1).cast("int").alias("cls_code")
    )


def with_article_features(history: DataFrame, class_lookup: DataFrame) -> DataFrame:
    """Add `ARTICLE_FEATURES` from the article attributes, dropping series with no matching item class."""
    return lookup_join(history, class_lookup, "item_class", "inner").withColumns(
        {
            "std_cost": F.col("standard_cost"),
            "lead_days": F.col("corrected_lead_days"),
            "annual": F.col("annual_units"),
            "seg_code": index_of("segment", SEGMENTS),
            "abc_code": index_of("abc", ABC_CLASSES),
        }
    )


def monthly_split(calendar: Calendar) -> Column:
    """Assign time-based splits per article, or 'gap' where the target would leak into the next split."""
    t, h = F.col("t"), F.col("h")
    test_start = calendar.month_count - h - TEST_ORIGINS + 1
    validation_start = test_start - VALIDATION_ORIGINS
    split_conditions = {
        "test": t >= test_start,
        "validation": (t >= validation_start) & (t + h <= test_start),
        "train": t + h <= validation_start,
    }
    return first_match(split_conditions, "gap")


def _monthly_running_stats() -> Column:
    """Compute running statistics over the months before each origin.

    `total` is cumulative usage, `squares` is the sum of squared deviations from the mean, and `idle` is
    the number of months since the last usage.
    """

    def build_state(
        months: Column, total: Column, sum_squares: Column, idle_months: Column
    ) -> Column:
        return F.struct(
            months.alias("months"),
            total.alias("total"),
            sum_squares.alias("squares"),
            idle_months.alias("idle"),
        )

    def update_state(state: Column, usage: Column) -> Column:
        # Welford's update is numerically stable for near-constant series.
        months = state["months"] + 1
        total = state["total"] + usage
        increment = fill_null(
            (usage - F.try_divide(state["total"], state["months"]))
            * (usage - total / months),
            0.0,
        )
        return build_state(
            months,
            total,
            state["squares"] + F.abs(increment),
            F.when(usage > 0, 0).otherwise(state["idle"] + 1),
        )

    return scan(
        "units", build_state(F.lit(0), F.lit(0.0), F.lit(0.0), F.lit(0)), update_state
    )


def monthly_features(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Build `MONTHLY_FEATURES`, `target` and `split` for origins with a year of history and a full `h`-month horizon."""
    lag_exprs = {
        months: [f"units[t - {lag}]" for lag in range(1, months + 1)]
        for months in WINDOWS
    }
    means = {f"mean_{months}": trailing_mean(months) for months in WINDOWS} | {
        "mean_all": F.expr("total[t] / t")
    }
    usage_stats = {
        **{name: F.col(name) for name in means},
        **{f"lag_{months}": F.expr(f"units[t - {months}]") for months in LAGS},
        **{
            f"std_{months}": population_stddev(lag_exprs[months], f"mean_{months}")
            for months in WINDOWS
        },
        "cv_all": fill_null(
            F.try_divide(F.expr("sqrt(states[t].squares / t)"), "mean_all"), 0.0
        ),
        "trend_3_6": F.expr("mean_3 - mean_6"),
        "ratio_1_6": F.expr("units[t - 1] / (mean_6 + 1)"),
    }
    unrounded_cols = {
        **{
            f"nz_{months}": F.expr(
                " + ".join(f"int({expr} > 0)" for expr in lag_exprs[months])
            )
            for months in WINDOWS
        },
        "months_since": F.expr("states[t].idle"),
        "month_no": F.month("origin"),
        "quarter_no": F.quarter("origin"),
        "is_quarter_start": (F.month("origin") % 3 == 1).cast("int"),
        "price": F.col("std_cost"),
        "target": running_total_diff("total", "t", "t + h"),
        "split": monthly_split(calendar),
    }
    return (
        history.withColumn("states", _monthly_running_stats())
        .withColumn("total", F.col("states.total"))
        .withColumn(
            "t", explode_origins(MONTHS_PER_YEAR, calendar.month_count - F.col("h"))
        )
        .withColumns({"origin": month_start("t", calendar)} | means)
        .withColumns(
            {name: fast_round(value, DECIMALS) for name, value in usage_stats.items()}
            | unrounded_cols
        )
    )


def weekly_split(calendar: Calendar) -> Column:
    """Assign time-based splits shared by all articles, or null where the target would leak into the next split."""
    start, end = F.col("t"), F.col("t") + F.col("h")
    split_conditions = {
        "train": end <= calendar.validation_week,
        "validation": (start >= calendar.validation_week) & (end <= calendar.test_week),
        "test": (start >= calendar.test_week) & (end <= calendar.go_live_week),
    }
    return first_match(split_conditions)


def weekly_features(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Build usage and seasonal features, `target` and `split` for each week with a year of history.

    `history` comes from `weekly_history`, and its attributes are passed through. Features use plain
    array indexing, so they compile into the scan stage and unused ones are pruned.
    """
    quarter_mean = F.col("s13") / 13
    quarter_lag_exprs = [
        f"total[t - {lag}] - total[t - {lag + 1}]" for lag in range(13)
    ]
    quarter_stddev = population_stddev(quarter_lag_exprs, "s13 / 13")
    year_ago = f"t - {WEEKS_PER_YEAR}"
    return (
        history.withColumn(
            "t", explode_origins(WEEKS_PER_YEAR, calendar.week_count - 1)
        )
        .withColumns(
            {
                "week_start": week_start("t", calendar),
                "target": running_total_diff("total", "t", "t + h"),
                **{
                    f"s{weeks}": running_total_diff("total", f"t - {weeks}", "t")
                    for weeks in (4, 13, 26, 52)
                },
                **{
                    f"nz{weeks}": running_total_diff("active", f"t - {weeks}", "t")
                    for weeks in (13, 52)
                },
                "since_nz": F.expr("t - last_active[t]"),
                "ly": running_total_diff(
                    "total", year_ago, f"least({year_ago} + h, {calendar.week_count})"
                ),
                "mean_all": F.expr("total[t] / t"),
                "split": weekly_split(calendar),
            }
        )
        .withColumns(
            {
                "cv13": fast_round(
                    fill_null(F.try_divide(quarter_stddev, quarter_mean), 0.0), DECIMALS
                ),
                "trend": fast_round(F.col("s4") / 4 - quarter_mean, DECIMALS),
                "week_no": F.weekofyear("week_start"),
                "month_no": F.month("week_start"),
            }
        )
        .drop(*RUNNING_ARRAYS)
    )


def is_target_observed_by(origin: date, calendar: Calendar) -> Column:
    """Return whether a weekly row's target is fully observed by the start of the week containing `origin`."""
    return F.col("t") + F.col("h") <= calendar.week_index(origin)


def in_split(*splits: str) -> Column:
    return F.col("split").isin(*splits)
