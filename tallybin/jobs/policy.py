"""Jobs for the reorder policy, its schedules and the buyers' reorder queue."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallybin.operators.outcomes import profiles
from tallybin.operators.policy import backtest, inbound, orders, points, queue
from tallybin.operators.warehouse import bills
from tallybin.plans.policy import PolicyPlan
from tallybin.settings import DEFAULTS, Settings
from tallybin.sources import storage
from tallybin.sources.schedule_json import read_schedule, write_schedule


def error_scale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each article's forecast error on the holdout year and the safety factor required for its ABC class."""
    return PolicyPlan(spark, data_dir, settings).error_scale


def loss_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the expected shortfall per safety factor under the empirical and normal error distributions."""
    return PolicyPlan(spark, data_dir, settings).loss_table


def policy_inputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each article's lead-time variability, unscheduled demand share, job notice period and criticality."""
    return PolicyPlan(spark, data_dir, settings).policy_inputs


def reorder_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each weekly forecast's economic lot size, safety stock for the target fill rate, and reorder point."""
    return PolicyPlan(spark, data_dir, settings).reorder_points.select(
        *points.POINT_COLUMNS
    )


def reorder_schedule(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the reorder points as a JSON schedule, applying hysteresis to suppress small changes."""
    folder = storage.resolve_output_folder(spark, out_dir, "reorder_schedule")
    with storage.scratch_scope(spark):
        schedule = PolicyPlan(spark, data_dir, settings).reorder_schedule
        return write_schedule(
            schedule, f"{folder}/reorder_schedule", {"policy": asdict(settings.policy)}
        )


def rule_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monthly rule-based benchmark policy: last year's usage rate over the lead time, plus safety stock."""
    return PolicyPlan(spark, data_dir, settings).rule_schedule


def policy_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how often reorder points change from week to week, with and without the hysteresis band."""
    plan = PolicyPlan(spark, data_dir, settings)
    plan.keep("reorder_points")
    return plan.policy_churn


def reorder_queue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    schedule_dir: str | None = None,
) -> DataFrame:
    """Write the ranked queue of articles to order now or soon, with order quantities and suppliers.

    Uses the schedule in `schedule_dir` if given, otherwise computes one from the baseline forecasts.
    """
    overrides = (
        {"reorder_schedule": read_schedule(spark, schedule_dir)} if schedule_dir else {}
    )
    plan = PolicyPlan(spark, data_dir, settings, **overrides)
    with storage.scratch_scope(spark):
        plan.publish(
            storage.resolve_output_folder(spark, out_dir, "reorder_queue"),
            "reorder_queue",
        )
    return plan.reorder_queue


def policy_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    schedule_dir: str | None = None,
) -> DataFrame:
    """Simulate service, inventory and orders since go-live under the forecast and rule-based schedules.

    Uses the forecast schedule in `schedule_dir` if given, otherwise computes one from the baseline forecasts.
    Totals per policy are written to `policy_summary`.
    """
    overrides = (
        {"reorder_schedule": read_schedule(spark, schedule_dir)} if schedule_dir else {}
    )
    plan = PolicyPlan(spark, data_dir, settings, **overrides)
    folder = storage.resolve_output_folder(spark, out_dir, "policy_backtest")
    with storage.scratch_scope(spark):
        schedules = dict(
            zip(("forecast", "rule"), plan.gather("reorder_schedule", "rule_schedule"))
        )
        daily_df = backtest.build_replay_inputs(
            plan.positions, plan.purchases, plan.records, plan.calendar
        )
        replay_df = backtest.replay_policies(
            schedules, daily_df, plan.item_attributes, plan.calendar, settings.policy
        )
        outcomes = storage.write_table(replay_df, folder, "article_outcomes")
        storage.write_table(
            backtest.summarise_policies(outcomes, plan.articles),
            folder,
            "policy_summary",
        )
    return outcomes


def inbound_rescheduling(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    schedule_dir: str | None = None,
) -> DataFrame:
    """Identify open purchase lines that can be deferred due to surplus stock. Lines for production are never deferred.

    Uses the schedule in `schedule_dir` if given, otherwise computes one from the baseline forecasts.
    """
    overrides = (
        {"reorder_schedule": read_schedule(spark, schedule_dir)} if schedule_dir else {}
    )
    plan = PolicyPlan(spark, data_dir, settings, **overrides)
    plan.keep("current_entries", "inventory_position", "job_allocations")
    surplus = inbound.compute_surplus_stock(
        plan.queue_lines, plan.current_entries, plan.criticality
    )
    return inbound.reschedule_inbound(
        plan.purchases, plan.records, surplus, plan.calendar, settings.policy
    )


def queue_item_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each article's supplier and the data corrections that affect its figures."""
    return PolicyPlan(spark, data_dir, settings).queue_item_details


def queue_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the reorder queue with the most urgent articles and the totals for each status."""
    plan = PolicyPlan(spark, data_dir, settings)
    return queue.front_page(plan.queue_lines, plan.item_attributes, settings.policy)


def queue_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report buyer workload by month since go-live: mean weekly counts of articles due now, due soon and not due."""
    plan = PolicyPlan(spark, data_dir, settings)
    schedule, article_boms, stock_changes = plan.gather(
        "reorder_schedule", "article_bills", "stock_changes"
    )
    flows = queue.compute_weekly_flows(
        stock_changes, plan.purchases, plan.records, plan.calendar, settings.policy
    )
    allocations = bills.job_allocations(
        plan.jobs, article_boms, plan.calendar.forward_origins
    )
    return queue.build_queue_history(schedule, flows, allocations, settings.policy)


def lot_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile current lot sizes and safety stock in days of demand per ABC class, with usage value and cost."""
    plan = PolicyPlan(spark, data_dir, settings)
    inputs = plan.gather("item_attributes", "current_entries", "monthly_usage")
    return profiles.profile_lot_sizes(*inputs, plan.calendar)


def rolling_lead_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute lead times each month from recent receipts, with the resulting reorder level adjustment."""
    plan = PolicyPlan(spark, data_dir, settings)
    inputs = plan.gather("item_attributes", "purchases", "weekly_forecasts", "records")
    return orders.compute_rolling_lead_times(
        *inputs, plan.calendar, settings.policy, settings.audit.min_receipts
    )


def order_consolidation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Consolidate each supplier's purchase lines into orders spanning a few days, with a cap on lines per order."""
    return orders.consolidate_orders(
        PolicyPlan(spark, data_dir, settings).purchases, settings.policy
    )
