"""Recalibration of forecast bias and safety stock using errors since go-live instead of the holdout year."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null
from tallybin.operators.forecast.accuracy import bias_factor
from tallybin.operators.forecast.weekly import filter_forward_forecasts, held_out
from tallybin.settings import MonitoringRules
from tallybin.terms import ARTICLE_KEY


def recalibrate_forecasts(forecasts: DataFrame, origin: date) -> DataFrame:
    """Recalibrate weekly forecasts, using live forecasts that have actuals as the holdout set.

    Forward rows are returned only for `origin`. Each segment's `bias_factor` is re-estimated from data since
    go-live, falling back to `old_bias`. It is applied to the uncorrected forecast: `model_forecast` if that column
    exists, because `base_forecast` is then only the baseline for comparison.
    """
    raw_forecast_column = (
        "model_forecast" if "model_forecast" in forecasts.columns else "base_forecast"
    )
    live_forecasts = filter_forward_forecasts(forecasts).withColumnRenamed(
        "bias_factor", "old_bias"
    )
    has_actual = F.isnotnull("actual")
    # One row per segment, so small enough to broadcast.
    bias_factors = (
        live_forecasts.filter(has_actual)
        .groupBy("segment")
        .agg(bias_factor(raw_forecast_column).alias("live_bias"))
    )
    phases = F.array(
        F.when(has_actual, "test"), F.when(F.col("origin") == origin, "forward")
    )
    return (
        live_forecasts.join(F.broadcast(bias_factors), "segment", "left")
        .withColumn("bias_factor", F.coalesce("live_bias", "old_bias"))
        .withColumn("forecast", F.col(raw_forecast_column) * F.col("bias_factor"))
        .withColumn("phase", F.explode(F.array_compact(phases)))
    )


def compare_reorder_points(
    recalibrated_forecasts: DataFrame,
    errors: DataFrame,
    new_points: DataFrame,
    old_points: DataFrame,
    fill_gaps: DataFrame,
    rules: MonitoringRules,
) -> DataFrame:
    """Compare each article's new and old reorder points for the same origin, including the drivers of the change.

    `is_due` is true when the article's `worst_gap` to the target fill rate exceeds the monitoring threshold.
    """
    current_bias = filter_forward_forecasts(recalibrated_forecasts).select(
        ARTICLE_KEY, "origin", "segment", "old_bias", "bias_factor"
    )
    scored_counts = held_out(recalibrated_forecasts).groupBy(ARTICLE_KEY).count()
    old_values = old_points.selectExpr(
        ARTICLE_KEY,
        "origin",
        *[f"{name} AS old_{name}" for name in ("safety_stock", "reorder_point")],
    )
    return (
        current_bias.join(new_points, [ARTICLE_KEY, "origin"])
        .join(old_values, [ARTICLE_KEY, "origin"])
        .join(errors.select(ARTICLE_KEY, "error_sd"), ARTICLE_KEY)
        .join(scored_counts, ARTICLE_KEY, "left")
        .join(fill_gaps, ARTICLE_KEY, "left")
        .select(
            ARTICLE_KEY,
            "segment",
            fill_null("count", 0).alias("scored_rows"),
            "old_bias",
            F.col("bias_factor").alias("new_bias"),
            *(
                "error_sd",
                "k",
                "order_qty",
                "safety_stock",
                "reorder_point",
                "old_safety_stock",
                "old_reorder_point",
            ),
            fill_null(F.col("worst_gap") > rules.max_fill_gap, False).alias("is_due"),
        )
    )
