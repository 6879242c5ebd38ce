"""Weekly forecasts of lead-time usage, in the model-independent schema used by policy and monitoring.

`FORECAST_COLUMNS` defines the schema. Holdout rows (phase 'test') are used to estimate forecast error. Rows
issued since go-live (phase 'forward') have a null `actual` until their horizon has elapsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import first_match, fill_null, map_lookup
from tallybin.functions.dates import month_of, week_origin
from tallybin.operators.forecast.accuracy import best_method, bias_factor
from tallybin.operators.forecast.features import in_split
from tallybin.settings import Calendar
from tallybin.terms import ARTICLE_KEY

FORECAST_COLUMNS = (
    ARTICLE_KEY,
    "origin",
    "phase",
    "t",
    "h",
    "segment",
    "method",
    "base_forecast",
    "bias_factor",
    "forecast",
    "actual",
)

# Baseline methods, in tie-breaking order.
METHODS = ("ma4", "ma13", "ma52", "snaive")
FALLBACK_METHOD = "ma52"


def held_out(forecasts: DataFrame) -> DataFrame:
    return forecasts.filter(F.col("phase") == "test")


def filter_forward_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return forecasts issued since go-live, with the origin month as `period`."""
    return forecasts.filter(F.col("phase") == "forward").withColumn(
        "period", month_of("origin")
    )


def daily_rate() -> Column:
    return F.col("forecast") / (7 * F.col("h"))


def forecast_rows(features: DataFrame, calendar: Calendar) -> DataFrame:
    """Select holdout and forward feature rows, adding `origin`, `phase`, `actual` and all baseline `METHODS`."""
    t, h = F.col("t"), F.col("h")
    is_forward = t >= calendar.go_live_week
    return features.filter(in_split("test") | is_forward).withColumns(
        {
            "origin": week_origin(t, calendar),
            "phase": first_match({"forward": is_forward}, "test"),
            "actual": F.when(t + h <= calendar.complete_weeks, F.col("target")),
            **{f"ma{weeks}": F.col(f"s{weeks}") / weeks * h for weeks in (4, 13, 52)},
            "snaive": F.col("ly"),
        }
    )


def choose_methods(forecasts: DataFrame) -> DataFrame:
    """Return one row per segment with the best baseline `method` on the holdout set and its `bias_factor`."""
    scores = (
        held_out(forecasts)
        .groupBy("segment")
        .agg(
            best_method(METHODS).alias("method"),
            *[bias_factor(method).alias(method) for method in METHODS],
        )
    )
    return scores.select(
        "segment", "method", _chosen_method_forecast().alias("bias_factor")
    )


def _chosen_method_forecast() -> Column:
    return map_lookup("method", {method: F.col(method) for method in METHODS})


def with_baseline_forecast(
    forecasts: DataFrame, segment_methods: DataFrame
) -> DataFrame:
    """Add `base_forecast` from the segment's selected method, and its bias-corrected value as `forecast`."""
    return (
        forecasts.join(F.broadcast(segment_methods), "segment", "left")
        .fillna({"method": FALLBACK_METHOD, "bias_factor": 1.0})
        .withColumn("base_forecast", _chosen_method_forecast())
        .withColumn("forecast", F.col("base_forecast") * F.col("bias_factor"))
    )


def with_bias_corrected_forecast(forecasts: DataFrame) -> DataFrame:
    """Set `forecast` to `model_forecast` corrected for the model's bias on each segment's holdout set."""
    # One row per segment, so it is small enough to broadcast.
    factors = (
        held_out(forecasts)
        .groupBy("segment")
        .agg(bias_factor("model_forecast").alias("model_factor"))
    )
    return (
        forecasts.join(F.broadcast(factors), "segment", "left")
        .withColumn("bias_factor", fill_null("model_factor", 1.0))
        .withColumn("forecast", F.col("model_forecast") * F.col("bias_factor"))
        .drop("model_factor")
    )
