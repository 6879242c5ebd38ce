"""Backtest reorder schedules against the daily demand recorded since go-live."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.functions.arrays import collect_sorted
from tallybin.functions.columns import clip_lower, fill_null, total
from tallybin.functions.dates import in_period
from tallybin.operators.frames import union_all
from tallybin.operators.policy.points import scheduled_rate
from tallybin.operators.warehouse.resolution import with_article
from tallybin.settings import Calendar, PolicyRules
from tallybin.terms import ACTUAL_SCENARIO, ARTICLE_KEY

DECIMALS = 6
ORDERS_SCHEMA = "array<struct<due date, qty double>>"
STATE_SCHEMA = f"""struct<
    stock double, awaited {ORDERS_SCHEMA}, may_order_from date, demand_units double, unmet_units double,
    order_lines bigint, stockout_days bigint, stock_days double>"""


def build_replay_inputs(
    positions: DataFrame, purchases: DataFrame, records: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return `opening` stock, open orders (`awaited`) and daily `demand` for each item tracked before go-live."""
    live_period = (calendar.go_live, calendar.as_of)
    pre_go_live_date = F.when(
        F.col("position_date") < calendar.go_live, F.col("position_date")
    )
    live_demand = F.when(
        in_period("position_date", live_period), F.struct("position_date", "demand")
    )
    tracked_items = (
        positions.filter(F.col("scenario") == ACTUAL_SCENARIO)
        .groupBy(F.col("item_number").alias(ARTICLE_KEY))
        .agg(
            F.max_by("physical", pre_go_live_date).alias("opening"),
            F.map_from_entries(F.collect_list(live_demand)).alias("demand"),
        )
    )
    open_lines = purchases.filter(
        (F.col("order_date") < calendar.go_live)
        & in_period("received_date", live_period)
    )
    daily_receipts = open_lines.groupBy("item_number", "received_date").agg(
        total("qty_received").alias("qty")
    )
    open_orders = (
        with_article(daily_receipts, records)
        .groupBy(ARTICLE_KEY)
        .agg(collect_sorted("received_date", "qty").alias("awaited"))
    )
    replay_inputs = tracked_items.filter(F.isnotnull("opening")).join(
        open_orders, ARTICLE_KEY, "left"
    )
    return replay_inputs.withColumn(
        "awaited", F.coalesce(F.col("awaited").cast(ORDERS_SCHEMA), F.array())
    )


def replay_policies(
    schedules: Mapping[str, DataFrame],
    replay_inputs: DataFrame,
    attributes: DataFrame,
    calendar: Calendar,
    rules: PolicyRules,
) -> DataFrame:
    """Simulate each `policy` and return demand, unmet units, orders and mean stock per scheduled article.

    `replay_inputs` comes from `build_replay_inputs`. Each day depends on the previous one, so this folds over an
    article's days: receive deliveries, apply demand (backordering any shortfall), then decide whether to reorder.
    A schedule without its own lot sizes orders a fixed number of days of supply.
    """
    lot_size = F.coalesce("order_qty", rules.rule_lot_days * scheduled_rate())
    schedule_entries = (
        union_all(
            schedule.withColumn("policy", F.lit(policy))
            for policy, schedule in schedules.items()
        )
        .withColumn("lot", clip_lower(F.rint(F.round(lot_size, DECIMALS)), 1.0))
        .groupBy(ARTICLE_KEY, "policy")
        .agg(
            F.reverse(collect_sorted("origin", "reorder_point", "lot")).alias(
                "newest_first"
            )
        )
    )

    def apply_receipts_and_demand(state: Column, day: Column) -> Column:
        delivered = _sum_order_units(
            F.filter(state["awaited"], lambda order: order["due"] == day)
        )
        available = F.round(state["stock"] + delivered, DECIMALS)
        demand = fill_null(F.try_element_at("demand", day), 0.0)
        stock = F.round(available - demand, DECIMALS)
        return F.struct(
            stock,
            F.filter(state["awaited"], lambda order: order["due"] > day),
            state["may_order_from"],
            state["demand_units"] + demand,
            state["unmet_units"] + clip_lower(demand - clip_lower(available, 0.0), 0.0),
            state["order_lines"],
            state["stockout_days"] + (stock < 0).cast("int"),
            state["stock_days"] + clip_lower(stock, 0.0),
        ).cast(STATE_SCHEMA)

    def reorder_if_needed(state: Column, day: Column) -> Column:
        active_entry = F.get(
            F.filter("newest_first", lambda entry: entry["origin"] <= day), 0
        )
        deficit = F.round(
            active_entry["reorder_point"]
            - state["stock"]
            - _sum_order_units(state["awaited"]),
            DECIMALS,
        )
        lot_count = F.least(
            clip_lower(F.ceil(deficit / active_entry["lot"]), 1),
            F.lit(rules.max_order_lots),
        )
        due_date = F.date_add(day, clip_lower("corrected_lead_days", 1).cast("int"))
        state_with_order = (
            state.withField(
                "awaited",
                F.concat(
                    state["awaited"],
                    _order_array(due_date, lot_count * active_entry["lot"]),
                ),
            )
            .withField("may_order_from", F.date_add(day, rules.order_pause_days + 1))
            .withField("order_lines", state["order_lines"] + 1)
        )
        return F.when(
            (day >= state["may_order_from"]) & (deficit >= 0), state_with_order
        ).otherwise(state)

    def simulate_day(state: Column, day: Column) -> Column:
        return F.transform(
            F.array(apply_receipts_and_demand(state, day)),
            lambda new_state: reorder_if_needed(new_state, day),
        )[0]

    initial_state = F.struct(
        "opening", "awaited", F.lit(calendar.go_live), *[F.lit(0)] * 5
    ).cast(STATE_SCHEMA)
    replay_dates = F.sequence(F.lit(calendar.go_live), F.lit(calendar.as_of))
    return (
        schedule_entries.join(replay_inputs, ARTICLE_KEY)
        .join(
            attributes.select(ARTICLE_KEY, "corrected_lead_days"), ARTICLE_KEY, "left"
        )
        .select(
            "policy",
            ARTICLE_KEY,
            F.inline(F.array(F.aggregate(replay_dates, initial_state, simulate_day))),
        )
        .withColumn("avg_stock", F.col("stock_days") / F.size(replay_dates))
        .select(
            "policy",
            ARTICLE_KEY,
            "demand_units",
            "unmet_units",
            "order_lines",
            "stockout_days",
            "avg_stock",
        )
    )


def _order_array(due_date: Column, qty: Column) -> Column:
    return F.array(F.struct(due_date, qty)).cast(ORDERS_SCHEMA)


def _sum_order_units(orders: Column) -> Column:
    return F.aggregate(orders, F.lit(0.0), lambda acc, order: acc + order["qty"])


def summarise_policies(replay_results: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute fill rate, stockout days, order lines and mean stock value per policy."""
    return (
        replay_results.join(
            articles.select(ARTICLE_KEY, "standard_cost"), ARTICLE_KEY, "left"
        )
        .groupBy("policy")
        .agg(
            fill_null(
                1 - F.try_divide(F.sum("unmet_units"), F.sum("demand_units")), 1.0
            ).alias("fill_rate"),
            F.sum("stockout_days").alias("stockout_days"),
            F.sum("order_lines").alias("order_lines"),
            total(F.col("avg_stock") * F.col("standard_cost")).alias("avg_stock_value"),
        )
    )
