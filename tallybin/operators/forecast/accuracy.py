"""Forecast error metrics, expressed as aggregates over rows with an `actual` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.operators.frames import explode_dimensions


def absolute_error(forecast_col: str) -> Column:
    return F.sum(F.abs(F.col(forecast_col) - F.col("actual")))


def wape(forecast_col: str) -> Column:
    """Return the weighted absolute percentage error: total absolute error divided by total actual usage."""
    return F.try_divide(absolute_error(forecast_col), F.sum("actual"))


def bias(forecast_col: str) -> Column:
    return F.try_divide(F.sum(F.col(forecast_col) - F.col("actual")), F.sum("actual"))


def bias_factor(forecast_col: str) -> Column:
    """Return the multiplier that scales the forecast total to the actual total."""
    return F.try_divide(F.sum("actual"), F.sum(forecast_col))


def best_method(methods: Sequence[str], window=None) -> Column:
    """Return the name of the forecast column with the lowest absolute error, breaking ties by list order."""

    def build_sort_key(position: int, method: str) -> Column:
        error = (
            absolute_error(method).over(window) if window else absolute_error(method)
        )
        return F.struct(
            F.round(error, 6).alias("error"),
            F.lit(position).alias("order"),
            F.lit(method).alias("name"),
        )

    return F.least(
        *[build_sort_key(position, method) for position, method in enumerate(methods)]
    )["name"]


def build_lift_report(scored_forecasts: DataFrame) -> DataFrame:
    """Compare the model's `forecast` with `baseline` and `naive` by segment, by ABC class and overall."""
    return (
        explode_dimensions(scored_forecasts, "segment", "abc")
        .groupBy("dimension", "group_name")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("actual").alias("actual_units"),
            wape("baseline").alias("baseline_wape"),
            wape("forecast").alias("model_wape"),
            (1 - F.try_divide(wape("forecast"), wape("baseline"))).alias("lift"),
            bias("forecast").alias("bias"),
            F.try_divide(absolute_error("forecast"), absolute_error("naive")).alias(
                "mase"
            ),
        )
    )
