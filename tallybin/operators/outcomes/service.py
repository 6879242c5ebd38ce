"""Service and inventory KPIs from daily positions, which have at most one row per item, scenario and day."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybin.functions import erp
from tallybin.functions.columns import clip_lower, fill_null, share, tally, texts, total
from tallybin.functions.dates import each_window, month_of, in_period
from tallybin.operators.forecast.weekly import filter_forward_forecasts
from tallybin.operators.frames import (
    explode_dimensions,
    explode_labelled_rows,
    sum_by,
    union_all,
)
from tallybin.operators.joins import lookup_join
from tallybin.operators.policy.inputs import fill_target
from tallybin.operators.warehouse.resolution import with_article
from tallybin.settings import Calendar, CostAssumptions, PolicyRules
from tallybin.sources.storage import materialize
from tallybin.terms import ACTUAL_SCENARIO, ARTICLE_KEY, CRITICALITIES

SERVICE_AMOUNTS = ("demand", "unmet", "short_days", "episodes")


def stockout_episodes(positions: DataFrame) -> DataFrame:
    """Group each item's consecutive stockout days into episodes, taking the cause from the first day."""
    keys = ["scenario", "item_number"]
    # Gaps and islands: the date minus the row number is constant across consecutive stockout days.
    episode_key = F.date_sub(
        "position_date",
        F.row_number().over(Window.partitionBy(keys).orderBy("position_date")),
    )
    return (
        positions.filter("is_short")
        .withColumn("run", episode_key)
        .groupBy(*keys, "run")
        .agg(
            F.min("position_date").alias("start_date"),
            F.max("position_date").alias("end_date"),
            F.count("*").cast("int").alias("days_short"),
            F.sum("unmet").alias("unmet_units"),
            F.min_by(erp.shortage_cause(), "position_date").alias("cause"),
        )
        .drop("run")
    )


def _build_service_events(positions: DataFrame, episodes: DataFrame) -> DataFrame:
    """Union positions and episode starts into additive `SERVICE_AMOUNTS` by scenario, item and `day`."""
    short_days = F.col("is_short").cast("int").alias("short_days")
    keys = ("scenario", "item_number")
    return union_all(
        [
            positions.select(
                *keys,
                F.col("position_date").alias("day"),
                "demand",
                "unmet",
                short_days,
            ),
            episodes.select(
                *keys, F.col("start_date").alias("day"), F.lit(1).alias("episodes")
            ),
        ]
    )


def _fill_rate() -> Column:
    return F.when(total("demand") > 0, 1 - total("unmet") / total("demand")).otherwise(
        1.0
    )


def service_kpis(
    positions: DataFrame,
    episodes: DataFrame,
    classes: DataFrame,
    records: DataFrame,
    rules: PolicyRules,
) -> DataFrame:
    """Compute monthly fill rate and stockouts per scenario, overall and by `abc` and `criticality` from `classes`."""
    keys = ["scenario", "item_number", month_of("day").alias("period")]
    item_totals = with_article(
        sum_by(_build_service_events(positions, episodes), keys, *SERVICE_AMOUNTS),
        records,
    )
    classified = lookup_join(item_totals, classes, ARTICLE_KEY).fillna(
        {"abc": "C", "criticality": "standard"}
    )
    fill_gap = F.round(fill_target("group_name", rules) - _fill_rate(), 9)
    return (
        explode_dimensions(classified, "abc", "criticality")
        .groupBy("scenario", "period", "dimension", "group_name")
        .agg(
            total("demand").alias("demand_units"),
            total("unmet").alias("unmet_units"),
            _fill_rate().alias("fill_rate"),
            F.when(F.col("dimension") == "criticality", fill_gap).alias("fill_gap"),
            tally("short_days").alias("stockout_days"),
            F.count_if(F.col("short_days") > 0).alias("items_short"),
            tally("episodes").alias("episodes"),
        )
    )


def summarise_fill_target_misses(
    service_metrics: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count months below the fill rate target since go-live and find the worst month, per criticality."""
    return (
        service_metrics.filter(
            (F.col("scenario") == ACTUAL_SCENARIO)
            & (F.col("dimension") == "criticality")
        )
        .filter(F.col("period").isin(calendar.live_months))
        .groupBy(F.col("group_name").alias("criticality"))
        .agg(
            F.count_if(F.col("fill_gap") > 0).cast("int").alias("months_below"),
            F.max("fill_gap").alias("worst_gap"),
            F.min_by("period", F.struct(0 - F.col("fill_gap"), "period")).alias(
                "worst_period"
            ),
        )
    )


def compute_service_attainment(
    forecasts: DataFrame,
    schedule: DataFrame,
    policy_inputs: DataFrame,
    service_metrics: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Compute schedule coverage of actual usage and months below target since go-live, per criticality."""
    is_covered = F.round("actual", 3) <= F.round(
        F.col("forecast") + F.col("safety_stock"), 9
    )
    coverage = (
        filter_forward_forecasts(forecasts)
        .filter(F.isnotnull("actual"))
        .select(ARTICLE_KEY, "origin", "actual")
        .join(schedule, [ARTICLE_KEY, "origin"])
        .join(policy_inputs, ARTICLE_KEY)
        .groupBy("criticality")
        .agg(F.count("*").alias("scored"), share(is_covered).alias("covered_share"))
    )
    criticality_levels = coverage.sparkSession.tvf.explode(texts(CRITICALITIES)).toDF(
        "criticality"
    )
    return (
        criticality_levels.join(coverage, "criticality", "left")
        .join(
            summarise_fill_target_misses(service_metrics, calendar),
            "criticality",
            "left",
        )
        .fillna(0, ["scored", "months_below"])
    )


def compute_inventory_kpis(
    positions: DataFrame,
    costs: DataFrame,
    records: DataFrame,
    period: Column,
    assumptions: CostAssumptions,
) -> DataFrame:
    """Compute physical stock value per scenario and `period`, including safety, cycle and excess stock."""
    items = _aggregate_stock_per_item(
        positions.withColumn("period", period), costs, records
    )
    return items.groupBy("scenario", "period").agg(*_stock_measures(assumptions))


def _aggregate_stock_per_item(
    positions: DataFrame, costs: DataFrame, records: DataFrame
) -> DataFrame:
    """Aggregate stock and demand per scenario, `period` and item, adding cost and the period's observed `days`."""
    keys = ["scenario", "period"]
    daily_stock = positions.withColumn("stock", clip_lower("physical", 0.0))
    day_counts = daily_stock.groupBy(keys).agg(
        F.count_distinct("position_date").alias("days")
    )
    items = (
        daily_stock.groupBy(*keys, "item_number")
        .agg(
            F.sum("stock").alias("stock_days"),
            F.count("*").alias("own_days"),
            F.max_by("stock", "position_date").alias("closing_stock"),
            F.sum("demand").alias("demand"),
            F.sum("unmet").alias("unmet"),
            F.count_if("is_short").alias("short_days"),
        )
        .join(costs, "item_number", "left")
        .join(records.select("item_number", "safety_stock"), "item_number", "left")
    )
    return lookup_join(items, day_counts, keys)


def _stock_measures(assumptions: CostAssumptions) -> list[Column]:
    def sum_value(units: Column, condition: Column | None = None) -> Column:
        return total(units * F.col("unit_cost"), condition)

    mean_stock = F.col("stock_days") / F.col("own_days")
    daily_demand_value = sum_value(F.col("demand") / F.col("days"))
    safety_value = sum_value(F.col("safety_stock"))
    # Compare mean stock with the days-of-supply limit, cross-multiplying so rounding error cannot decide a tie.
    excess_threshold = (
        assumptions.excess_supply_days * F.col("demand") * F.col("own_days")
    )
    is_excess = (F.col("demand") > 0) & (
        F.col("stock_days") * F.col("days") > excess_threshold
    )
    return [
        sum_value(mean_stock).alias("avg_value"),
        sum_value(F.col("closing_stock")).alias("closing_value"),
        F.when(
            daily_demand_value > 0, sum_value(mean_stock) / daily_demand_value
        ).alias("days_of_supply"),
        safety_value.alias("safety_value"),
        clip_lower(sum_value(mean_stock) - safety_value, 0.0).alias("cycle_value"),
        F.count_if(is_excess).alias("excess_items"),
        sum_value(mean_stock, is_excess).alias("excess_value"),
    ]


def compute_window_kpis(
    positions: DataFrame,
    episodes: DataFrame,
    classes: DataFrame,
    costs: DataFrame,
    records: DataFrame,
    windows: Mapping[str, tuple[date, date]],
    assumptions: CostAssumptions,
) -> DataFrame:
    """Compute service and inventory KPIs, grouped as in `service_kpis`, with each named window as a `period`."""
    keys = ["scenario", "period", "item_number"]
    window_episodes = episodes.withColumn("period", each_window("start_date", windows))
    items = _aggregate_stock_per_item(
        positions.withColumn("period", each_window("position_date", windows)),
        costs,
        records,
    )
    items = items.join(
        window_episodes.groupBy(keys).agg(F.count("*").alias("episodes")), keys, "left"
    )
    classified = lookup_join(with_article(items, records), classes, ARTICLE_KEY).fillna(
        {"abc": "C", "criticality": "standard"}
    )
    return (
        explode_dimensions(classified, "abc", "criticality")
        .groupBy("period", "scenario", "dimension", "group_name")
        .agg(
            _fill_rate().alias("fill_rate"),
            tally("short_days").alias("stockout_days"),
            F.count_if(F.col("short_days") > 0).alias("items_short"),
            tally("episodes").alias("episodes"),
            *_stock_measures(assumptions),
            total(F.col("demand") * F.col("unit_cost")).alias("consumption_value"),
        )
    )


def with_plant_metrics(report: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add `metrics` (one row per `period`) to the actual scenario's overall rows, filling missing values with 0."""
    is_overall = (F.col("scenario") == ACTUAL_SCENARIO) & (F.col("dimension") == "all")
    metric_exprs = {
        name: F.when(is_overall, fill_null(name, 0))
        for name in metrics.columns
        if name != "period"
    }
    return report.join(F.broadcast(metrics), "period", "left").withColumns(metric_exprs)


def compare_scenarios(
    positions: DataFrame,
    episodes: DataFrame,
    costs: DataFrame,
    records: DataFrame,
    calendar: Calendar,
    assumptions: CostAssumptions,
) -> DataFrame:
    """Compare each alternative scenario's service and inventory KPIs since go-live with the actual scenario."""
    live_period = (calendar.go_live, calendar.as_of)
    service_metrics = (
        _build_service_events(positions, episodes)
        .filter(in_period("day", live_period))
        .groupBy("scenario")
        .agg(
            _fill_rate().alias("fill_rate"),
            tally("episodes").alias("stockout_episodes"),
            tally("short_days").alias("stockout_days"),
        )
    )
    stock_metrics = compute_inventory_kpis(
        positions.filter(in_period("position_date", live_period)),
        costs,
        records,
        F.lit(live_period[0]),
        assumptions,
    )
    metric_cols = (*service_metrics.columns[1:], "avg_value", "closing_value")
    unpivot_expr = explode_labelled_rows(
        "measure string, scenario_value double",
        {name: F.col(name) for name in metric_cols},
    )
    metrics = materialize(
        service_metrics.join(stock_metrics, "scenario").select("scenario", unpivot_expr)
    )

    is_actual = F.col("scenario") == ACTUAL_SCENARIO
    value = F.col("scenario_value")
    base_value = F.col("base_value")
    # The baseline has one row per measure, so it is safe to broadcast.
    baseline = metrics.filter(is_actual).select("measure", value.alias("base_value"))
    pct_point_change = 100 * (value - base_value)
    relative_change = F.try_divide(value, base_value) - 1
    change = F.when(F.col("measure") == "fill_rate", pct_point_change).otherwise(
        relative_change
    )
    comparison = metrics.filter(~is_actual).join(
        F.broadcast(baseline), "measure", "left"
    )
    return comparison.select(
        "scenario", "measure", base_value, value, change.alias("change")
    )
