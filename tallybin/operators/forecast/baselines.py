"""Six monthly baseline forecasts, backtested on rolling origins to benchmark trained models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions.arrays import (
    running_total_diff,
    trailing_mean,
    running_totals,
    scan,
)
from tallybin.functions.columns import clip_lower, fill_null, share, map_lookup
from tallybin.functions.dates import month_start
from tallybin.operators.forecast.accuracy import absolute_error, best_method, bias, wape
from tallybin.operators.forecast.series import explode_origins, build_monthly_series
from tallybin.operators.frames import (
    explode_dimensions,
    explode_labelled_rows,
    sum_by,
    with_totals,
)
from tallybin.operators.ordering import compute_quantiles
from tallybin.settings import Calendar
from tallybin.sources.storage import materialize
from tallybin.terms import ARTICLE_KEY

# Listed in tie-breaking order.
METHODS = ("naive", "snaive", "ma3", "ma6", "ses", "croston")
ONE_STEP_METHODS = ("naive", "ma3", "ses", "croston", "snaive")

MONTHS_PER_YEAR = 12
TEST_ORIGINS = 12
SES_ALPHA = 0.3
CROSTON_ALPHA = 0.1

# Merges with a relative WAPE gain at or below this threshold count as no improvement.
NEGLIGIBLE_GAIN = 0.02


def _smoothing_step(previous: Column, value: Column, alpha: float) -> Column:
    """Apply one step of exponential smoothing, initialising the level with the first value."""
    return F.coalesce(alpha * value + (1 - alpha) * previous, value)


def ses_rates(units: Column | str) -> Column:
    """Return the exponentially smoothed level of the preceding months at each origin."""
    return scan(
        units,
        F.lit(None).cast("double"),
        lambda level, demand: _smoothing_step(level, demand, SES_ALPHA),
    )


def croston_rates(units: Column | str) -> Column:
    """Return smoothed demand size over smoothed interval at each origin, with the Syntetos-Boylan correction."""

    def build_state(size: Column, interval: Column, elapsed: Column) -> Column:
        return F.struct(size, interval, elapsed).cast(
            "struct<size: double, interval: double, waited: double>"
        )

    def update_state(state: Column, demand: Column) -> Column:
        size = state["size"]
        interval = state["interval"]
        elapsed = state["waited"] + 1
        smoothed_state = build_state(
            _smoothing_step(size, demand, CROSTON_ALPHA),
            _smoothing_step(interval, elapsed, CROSTON_ALPHA),
            F.lit(0),
        )
        return F.when(demand > 0, smoothed_state).otherwise(
            build_state(size, interval, elapsed)
        )

    states = scan(units, build_state(F.lit(None), F.lit(None), F.lit(0)), update_state)
    return F.transform(
        states,
        lambda state: fill_null(
            (1 - CROSTON_ALPHA / 2) * state["size"] / state["interval"], 0.0
        ),
    )


def backtest(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute `actual` and all `METHODS` per series at the last twelve origins with a complete `h`-month horizon."""
    t, h = F.col("t"), F.col("h")
    last_origin = calendar.month_count - h
    running_arrays = {
        "total": running_totals("units"),
        "ses": ses_rates("units"),
        "croston": croston_rates("units"),
    }
    return (
        history.withColumns(running_arrays)
        .withColumn(
            "t",
            explode_origins(
                clip_lower(last_origin - TEST_ORIGINS + 1, MONTHS_PER_YEAR), last_origin
            ),
        )
        .select(
            *[name for name in history.columns if name != "units"],
            month_start(t, calendar).alias("origin"),
            running_total_diff("total", "t", "t + h").alias("actual"),
            (F.get("units", t - 1) * h).alias("naive"),
            running_total_diff(
                "total", f"t - {MONTHS_PER_YEAR}", f"t - {MONTHS_PER_YEAR} + h"
            ).alias("snaive"),
            (trailing_mean(3) * h).alias("ma3"),
            (trailing_mean(6) * h).alias("ma6"),
            (F.get("ses", t) * h).alias("ses"),
            (F.get("croston", t) * h).alias("croston"),
        )
    )


def _one_step_backtest(series: DataFrame, calendar: Calendar) -> DataFrame:
    return backtest(series.withColumn("h", F.lit(1)), calendar)


def baseline_accuracy(backtest_results: DataFrame) -> DataFrame:
    """Compute each method's error by segment, by ABC class and overall, and flag the best in each group."""
    scores = {
        method: F.struct(
            wape(method).alias("wape"),
            bias(method).alias("bias"),
            F.try_divide(absolute_error(method), absolute_error("naive")).alias("mase"),
        )
        for method in METHODS
    }
    group_scores = (
        explode_dimensions(backtest_results, "segment", "abc")
        .groupBy("dimension", "group_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(ARTICLE_KEY).alias("item_count"),
            best_method(METHODS).alias("best"),
            *[score.alias(method) for method, score in scores.items()],
        )
    )
    unpivoted_scores = explode_labelled_rows(
        "method string, score struct<wape: double, bias: double, mase: double>",
        {method: F.col(method) for method in METHODS},
    )
    is_best = (F.col("method") == F.col("best")).alias("is_best")
    return group_scores.select("*", unpivoted_scores).select(
        "dimension",
        "group_name",
        "method",
        "row_count",
        "item_count",
        "score.*",
        is_best,
    )


def with_best_baseline(backtest_results: DataFrame) -> DataFrame:
    """Add `baseline`, the forecast from the method with the lowest total error in the row's segment."""
    # One row per segment, so small enough to broadcast.
    best_methods = backtest_results.groupBy("segment").agg(
        best_method(METHODS).alias("method")
    )
    baseline = map_lookup("method", {method: F.col(method) for method in METHODS})
    return backtest_results.join(F.broadcast(best_methods), "segment").withColumn(
        "baseline", baseline
    )


def compute_error_floor(
    usage: DataFrame, patterns: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute per-segment quartiles of one-month-ahead WAPE, using each article's best method in hindsight."""
    min_wape = F.least(*[wape(method) for method in ONE_STEP_METHODS])
    error_floors = materialize(
        _one_step_backtest(
            build_monthly_series(usage, "clean_units", calendar), calendar
        )
        .groupBy(ARTICLE_KEY)
        .agg(min_wape.alias("floor"))
        .dropna()
        .join(patterns.select(ARTICLE_KEY, "segment"), ARTICLE_KEY)
    )
    quartiles = compute_quantiles(
        error_floors,
        ["segment"],
        "floor",
        {"p25_wape": 0.25, "median_wape": 0.5, "p75_wape": 0.75},
    )
    return (
        error_floors.groupBy("segment")
        .agg(F.count("*").alias("item_count"))
        .join(quartiles, "segment")
    )


def build_member_series(
    merged_items: DataFrame, usage: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build monthly `units` series for each `member` of a merged article, plus their total with a null `member`.

    `usage` must contain `units_used` per item number and `month_start`.
    """
    member_usage = merged_items.join(usage, "item_number", "left").fillna(
        0.0, ["units_used"]
    )
    exploded = member_usage.withColumn(
        "member", F.explode(F.array("item_number", F.lit(None)))
    )
    key = [ARTICLE_KEY, "member"]
    return build_monthly_series(
        sum_by(exploded, [*key, "month_start"], "units_used"),
        "units_used",
        calendar,
        key,
    )


def backtest_merge_gain(
    merged_items: DataFrame, usage: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compare the errors of the summed member forecasts and the aggregate forecast for each merged article.

    The best method is selected independently for each series from `build_member_series`.
    """
    series = build_member_series(merged_items, usage, calendar)
    window = Window.partitionBy(ARTICLE_KEY, "member")
    method = F.when(F.sum("actual").over(window) == 0, "naive").otherwise(
        best_method(ONE_STEP_METHODS, window)
    )
    forecast = map_lookup("method", {name: F.col(name) for name in ONE_STEP_METHODS})
    backtest_results = _one_step_backtest(series, calendar).withColumn("method", method)
    return compare_merged_forecasts(
        backtest_results.withColumn("forecast", forecast)
    ).drop("origins", "actual_units")


def compare_merged_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compare each article's summed member forecasts with its aggregate forecast (null `member`)."""
    is_aggregate = F.isnull("member")
    forecast = F.col("forecast")
    gains = materialize(
        forecasts.groupBy(ARTICLE_KEY, "origin")
        .agg(
            F.sum(F.when(is_aggregate, F.col("actual"))).alias("actual"),
            F.sum(F.when(is_aggregate, forecast)).alias("joint"),
            F.sum(F.when(~is_aggregate, forecast)).alias("separate"),
        )
        .groupBy(ARTICLE_KEY)
        .agg(
            F.count("*").cast("int").alias("origins"),
            F.sum("actual").alias("actual_units"),
            wape("separate").alias("wape_before"),
            wape("joint").alias("wape_after"),
        )
        .dropna()
        .withColumn("gain", F.round(1 - F.try_divide("wape_after", "wape_before"), 6))
    )
    unimproved_share = gains.agg(
        share(F.col("gain") <= NEGLIGIBLE_GAIN, among=F.isnotnull("gain")).alias(
            "flat_share"
        )
    )
    return with_totals(
        with_totals(gains, compute_quantiles(gains, [], "gain", {"median_gain": 0.5})),
        unimproved_share,
    )
