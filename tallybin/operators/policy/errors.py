"""Forecast error statistics from the holdout year: scale per article and distribution per ABC class."""

import json
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions.columns import clip_lower, map_lookup
from tallybin.operators.frames import with_totals
from tallybin.operators.ordering import compute_quantiles
from tallybin.settings import PolicyRules
from tallybin.terms import ARTICLE_KEY

# Safety factors are tabulated from 0 to 6 in steps of 0.01.
STEPS_PER_UNIT = 100
LAST_STEP = 600

# A standard deviation below this threshold is floating-point noise around a constant error.
NEGLIGIBLE_SD = 1e-6


def residuals(forecasts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Collect each article's holdout `residuals` (at most one per week) and their standard deviation, `own_sd`."""
    residual = F.when(F.col("phase") == "test", F.col("actual") - F.col("forecast"))
    residual_sd = F.stddev_samp(residual)
    own_sd = F.when(residual_sd < NEGLIGIBLE_SD, 0.0).otherwise(residual_sd)
    errors = forecasts.groupBy(ARTICLE_KEY).agg(
        F.collect_list(residual).alias("residuals"), own_sd.alias("own_sd")
    )
    return errors.join(attributes.select(ARTICLE_KEY, "segment", "abc"), ARTICLE_KEY)


def estimate_error_sd(errors: DataFrame) -> DataFrame:
    """Estimate `error_sd` per article, falling back to its segment's, then the median across articles, then 0."""
    base_columns = (ARTICLE_KEY, "abc", "own_sd")
    if errors.filter(F.isnull("own_sd")).isEmpty():
        return errors.select(*base_columns, F.col("own_sd").alias("error_sd"))
    segment_residuals = errors.select(
        "segment", F.explode("residuals").alias("residual")
    )
    # One row per segment, so small enough to broadcast.
    segment_sd = segment_residuals.groupBy("segment").agg(
        F.stddev_samp("residual").alias("segment_sd")
    )
    median_sd = compute_quantiles(errors, [], "own_sd", {"typical_sd": 0.5})
    error_sd = F.coalesce("own_sd", "segment_sd", "typical_sd", F.lit(0.0)).alias(
        "error_sd"
    )
    return with_totals(
        errors.join(F.broadcast(segment_sd), "segment", "left"), median_sd
    ).select(*base_columns, error_sd)


def standardise_errors(errors: DataFrame) -> DataFrame:
    """Return each residual divided by its article's standard deviation as `z`, with the article's `abc` class."""
    exploded = errors.filter(F.col("own_sd") > 0).withColumn(
        "residual", F.explode("residuals")
    )
    return exploded.select("abc", (F.col("residual") / F.col("own_sd")).alias("z"))


def safety_factors(errors: DataFrame, rules: PolicyRules) -> DataFrame:
    """Compute each ABC class's safety factor as the service-level quantile of its standardised errors."""
    quantiles = compute_quantiles(
        standardise_errors(errors), ["abc"], "z", rules.service_levels
    )
    factor = map_lookup("abc", {abc: F.col(abc) for abc in rules.service_levels})
    return quantiles.select("abc", factor.alias("safety_factor"))


def error_scale(errors: DataFrame, rules: PolicyRules) -> DataFrame:
    sd_estimates = estimate_error_sd(errors)
    return sd_estimates.join(
        F.broadcast(safety_factors(errors, rules)), "abc", "left"
    ).select(*sd_estimates.columns, "safety_factor")


def normal_loss(k: float) -> float:
    """Evaluate the standard normal loss function, E[max(Z - k, 0)]."""
    return (
        math.exp(-k * k / 2) / math.sqrt(2 * math.pi)
        - k * math.erfc(k / math.sqrt(2)) / 2
    )


def loss_table(standardised_errors: DataFrame) -> DataFrame:
    """Tabulate the empirical loss, mean(max(z - k, 0)), and the normal loss per ABC class and safety factor `k`.

    Each error is assigned to a single bucket, the highest step at or below it. Cumulative sums in descending
    step order then give the count and sum of the errors above each k.
    """
    bucket_step = F.least(
        F.floor(clip_lower(F.col("z") * STEPS_PER_UNIT, -1.0)), F.lit(LAST_STEP)
    ).cast("int")
    buckets = standardised_errors.groupBy("abc", bucket_step.alias("reached")).agg(
        F.count("*").alias("n"), F.sum("z").alias("z")
    )

    # Each bucket's totals apply down to the next bucket; the highest also covers the empty steps above it.
    desc_window = Window.partitionBy("abc").orderBy(F.desc("reached"))
    first_step = F.lead("reached", default=-2).over(desc_window) + 1
    last_step = F.when(F.row_number().over(desc_window) == 1, LAST_STEP).otherwise(
        F.col("reached")
    )
    tail_totals = buckets.select(
        "abc",
        "reached",
        F.sequence(first_step, last_step).alias("steps"),
        F.sum("n").over(desc_window).alias("tail_count"),
        F.sum("z").over(desc_window).alias("tail_sum"),
        F.sum("n").over(Window.partitionBy("abc")).alias("error_count"),
    )
    k = F.col("k_step") / STEPS_PER_UNIT
    excess = F.when(
        F.col("k_step") <= F.col("reached"), F.col("tail_sum") - k * F.col("tail_count")
    )
    normal_losses_json = json.dumps(
        [normal_loss(step / STEPS_PER_UNIT) for step in range(LAST_STEP + 1)]
    )
    return (
        tail_totals.withColumn("k_step", F.explode("steps"))
        .filter(F.col("k_step") >= 0)
        .select(
            "abc",
            "k_step",
            k.alias("k"),
            "error_count",
            (clip_lower(excess, 0.0) / F.col("error_count")).alias("empirical_loss"),
            F.get(
                F.from_json(F.lit(normal_losses_json), "array<double>"), "k_step"
            ).alias("normal_loss"),
        )
    )
