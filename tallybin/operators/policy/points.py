"""Order quantities, safety stock, reorder points and their published schedules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions.arrays import collect_sorted, scan
from tallybin.functions.columns import clip_lower, fill_null, share, map_lookup
from tallybin.operators.forecast.weekly import daily_rate, filter_forward_forecasts
from tallybin.operators.frames import summarise, union_all, with_binary_search
from tallybin.operators.policy.errors import LAST_STEP, STEPS_PER_UNIT
from tallybin.operators.policy.inputs import fill_target
from tallybin.settings import Calendar, PolicyRules
from tallybin.terms import ARTICLE_KEY

POINT_COLUMNS = (
    ARTICLE_KEY,
    "origin",
    "order_qty",
    "sigma",
    "k",
    "safety_stock",
    "reorder_point",
    "level",
)

# Schedule columns subject to hysteresis, mapped to their published decimal places.
PUBLISHED_DECIMALS = {"level": 2, "safety_stock": 2, "reorder_point": 2, "order_qty": 1}


def order_quantity(rate: Column, unit_cost: Column, rules: PolicyRules) -> Column:
    """Compute the economic order quantity (EOQ) for a daily `rate`, clamped to the allowed days of supply."""
    holding_cost = rules.holding_rate * F.when(unit_cost > 0, unit_cost).otherwise(1.0)
    eoq = F.sqrt(2 * 365 * rate * rules.order_line_cost / holding_cost)
    return clip_lower(
        F.least(F.greatest(eoq, rules.min_lot_days * rate), rules.max_lot_days * rate),
        1.0,
    )


def _visible_share(notice_days_column: str) -> Column:
    """Return the share of lead-time demand from known jobs, which planning covers directly."""
    lead_days = F.col("corrected_lead_days")
    return (
        (1 - F.col("unscheduled_share"))
        * F.least(lead_days, notice_days_column)
        / clip_lower(lead_days, 1.0)
    )


def reorder_points(
    forecasts: DataFrame, parameters: DataFrame, losses: DataFrame, rules: PolicyRules
) -> DataFrame:
    """Return unrounded `POINT_COLUMNS`, plus `forecast` and `horizon_days`, for every forward forecast.

    `parameters` holds each article's attributes, policy inputs and `error_sd`. The safety factor `k` is the
    smallest whose expected shortfall per order cycle meets the target fill rate. `level` is the reorder point
    excluding demand from known jobs, for comparison with stock that is already net of those jobs.
    """
    rate = daily_rate()
    lead_days = F.col("corrected_lead_days")
    visible_share = _visible_share("booked_days")
    forecast_variance = (
        F.col("error_sd") ** 2
        * lead_days
        / (7 * F.col("h"))
        * clip_lower(1 - visible_share, rules.min_exposed_share)
    )
    sigma = F.sqrt(forecast_variance + (rate * F.col("lead_sd")) ** 2)

    # One row per ABC class, so small enough to broadcast.
    loss_curves = losses.groupBy("abc").agg(
        collect_sorted("k_step", "empirical_loss")["empirical_loss"].alias("curve")
    )
    allowed_loss = F.try_divide(
        (1 - fill_target("criticality", rules)) * F.col("order_qty"), "sigma"
    )
    enriched_forecasts = (
        filter_forward_forecasts(forecasts)
        .select(ARTICLE_KEY, "origin", "h", "forecast")
        .join(parameters, ARTICLE_KEY)
        .withColumns(
            {
                "order_qty": order_quantity(rate, F.col("standard_cost"), rules),
                "sigma": sigma,
            }
        )
        .withColumn("allowed_loss", allowed_loss)
        .join(F.broadcast(loss_curves), "abc", "left")
    )

    required_k = F.when(F.isnotnull("curve"), F.col("k_step") / STEPS_PER_UNIT)
    k = F.least(required_k, F.lit(rules.max_safety_factor))
    safety_stock = F.col("safety_stock")
    return (
        with_binary_search(
            enriched_forecasts, "k_step", "curve", "> allowed_loss", LAST_STEP + 1
        )
        .withColumn("k", F.when(F.col("sigma") > 0, k).otherwise(0.0))
        .withColumn("safety_stock", F.col("k") * F.col("sigma"))
        .withColumns(
            {
                "reorder_point": rate * lead_days + safety_stock,
                "level": rate * lead_days * (1 - visible_share) + safety_stock,
            }
        )
        .select(*POINT_COLUMNS, "forecast", (7 * F.col("h")).alias("horizon_days"))
    )


def build_hysteresis_schedule(points: DataFrame, rules: PolicyRules) -> DataFrame:
    """Apply a new reorder point only when it falls outside the hysteresis band around the current one.

    Each step depends on the previous result, so this is a fold over each article's weekly reorder points.
    """

    def make_state(values: Mapping[str, Column], is_held: bool) -> Column:
        return F.struct(
            *[values[name].alias(name) for name in PUBLISHED_DECIMALS],
            F.lit(is_held).alias("is_held")
        )

    def update_state(state: Column, candidate: Column) -> Column:
        current_point = state["reorder_point"]
        is_held = (current_point > 0) & (
            F.abs(candidate["reorder_point"] - current_point)
            <= rules.hold_band * current_point
        )
        rounded_values = {
            name: F.bround(candidate[name], decimals)
            for name, decimals in PUBLISHED_DECIMALS.items()
        }
        return F.when(is_held, make_state(state, True)).otherwise(
            make_state(rounded_values, False)
        )

    initial_state = make_state(dict.fromkeys(PUBLISHED_DECIMALS, F.lit(0.0)), False)
    return (
        points.groupBy(ARTICLE_KEY)
        .agg(
            collect_sorted(
                "origin", "horizon_days", "forecast", *PUBLISHED_DECIMALS
            ).alias("weeks")
        )
        .withColumn("states", scan("weeks", initial_state, update_state))
        .select(ARTICLE_KEY, "states", F.posexplode("weeks").alias("position", "week"))
        .withColumn("applied", F.get("states", F.col("position") + 1))
        .select(
            ARTICLE_KEY,
            "week.origin",
            "week.horizon_days",
            F.bround("week.forecast", 3).alias("forecast"),
            "applied.*",
        )
    )


def extend_schedule(
    schedule: DataFrame, points: DataFrame, rules: PolicyRules
) -> DataFrame:
    """Append entries to `schedule` for the `points` that are newer than their article's latest entry.

    The latest entry holds the values in effect, so it is the only history needed to apply hysteresis.
    """
    entry_columns = ("origin", "horizon_days", "forecast", *PUBLISHED_DECIMALS)
    latest_entries = schedule.groupBy(ARTICLE_KEY).agg(
        *[F.max_by(name, "origin").alias(name) for name in entry_columns]
    )
    is_newer = fill_null(F.col("origin") > F.col("last_origin"), True)
    new_points = points.join(
        latest_entries.select(ARTICLE_KEY, F.col("origin").alias("last_origin")),
        ARTICLE_KEY,
        "left",
    ).filter(is_newer)
    incremental_schedule = build_hysteresis_schedule(
        latest_entries.union(new_points.select(latest_entries.columns)), rules
    )
    return schedule.unionByName(
        incremental_schedule.join(latest_entries, [ARTICLE_KEY, "origin"], "left_anti")
    )


def rule_schedule(
    features: DataFrame, inputs: DataFrame, calendar: Calendar, rules: PolicyRules
) -> DataFrame:
    """Build the monthly rule-based policy from `forecast_rows`, using last year's rate and textbook safety stock."""
    rate = F.col("s52") / 364
    lead_days = F.col("corrected_lead_days")
    lead_time_demand = rate * lead_days
    horizon_days = 7 * F.col("h")
    safety_stock = map_lookup("abc", rules.rule_factors) * F.sqrt(
        clip_lower(lead_time_demand, 1.0) + (rate * F.col("lead_sd")) ** 2
    )
    return (
        features.filter(
            F.col("t").isin(
                [calendar.week_index(origin) for origin in calendar.retrain_origins]
            )
        )
        .join(inputs, ARTICLE_KEY)
        .select(
            ARTICLE_KEY,
            "origin",
            horizon_days.alias("horizon_days"),
            (lead_time_demand * horizon_days / clip_lower(lead_days, 1.0)).alias(
                "forecast"
            ),
            F.bround(safety_stock, 2).alias("safety_stock"),
            F.bround(lead_time_demand + safety_stock, 2).alias("reorder_point"),
            F.bround(
                lead_time_demand
                + safety_stock
                - lead_time_demand * _visible_share("release_days"),
                2,
            ).alias("level"),
        )
    )


def policy_churn(variants: Mapping[str, DataFrame], rules: PolicyRules) -> DataFrame:
    """Measure how often each variant's reorder points change between origins, and how often beyond `hold_band`."""
    previous_point = F.col("earlier")
    abs_change = F.abs(F.col("reorder_point") - previous_point)
    is_large_change = (previous_point > 0) & (
        F.round(F.try_divide(abs_change, previous_point), 9) > rules.hold_band
    )
    lag_expr = F.lag("reorder_point").over(
        Window.partitionBy(ARTICLE_KEY).orderBy("origin")
    )
    return union_all(
        summarise(
            points.withColumn("earlier", lag_expr).filter(previous_point.isNotNull()),
            "variant string, pair_count bigint, changed_share double, large_move_share double",
            {variant: (F.count("*"), share(abs_change > 1e-9), share(is_large_change))},
        )
        for variant, points in variants.items()
    )


def get_current_entries(schedule: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each article's schedule entry in effect on the as-of date."""
    value_columns = ("horizon_days", "forecast", *PUBLISHED_DECIMALS)
    entries_to_date = schedule.filter(F.col("origin") <= calendar.as_of)
    return entries_to_date.groupBy(ARTICLE_KEY).agg(
        *[F.max_by(name, "origin").alias(name) for name in value_columns]
    )


def scheduled_rate() -> Column:
    """Return a schedule entry's forecast daily usage."""
    return F.col("forecast") / F.col("horizon_days")
