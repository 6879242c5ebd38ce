"""Worked examples for the reorder policy and the queue."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallybin.operators.policy import errors, orders, points, queue
from tallybin.settings import DEFAULTS, PolicyRules
from tallybin.terms import ARTICLE_KEY
from tests.support import parse_date, make_df, staged, collect_sorted

RULES = DEFAULTS.policy
ORIGINS = DEFAULTS.calendar.forward_origins


@pytest.fixture(scope="module")
def losses(spark):
    z_scores = [("A", z) for z in (-1, 0, 1, 2)] + [("B", -3), ("C", 50)]
    return errors.loss_table(make_df(spark, "abc string, z double", z_scores))


def test_expected_shortfall_decreases_as_safety_factor_increases(losses):
    loss_lookup = {(row.abc, row.k_step): row for row in losses.collect()}
    assert len(loss_lookup) == 3 * 601
    assert [loss_lookup["A", step].empirical_loss for step in (0, 100, 200)] == [
        0.75,
        0.25,
        0,
    ]
    assert (
        loss_lookup["B", 0].empirical_loss,
        loss_lookup["C", 600].empirical_loss,
    ) == (0, 44)
    assert loss_lookup["A", 0].normal_loss == pytest.approx(0.39894, abs=1e-5)
    for loss_col in ("empirical_loss", "normal_loss"):
        curve = [loss_lookup["A", step][loss_col] for step in range(601)]
        assert curve == sorted(curve, reverse=True) and curve[-1] >= 0


def test_order_quantity_is_eoq_clipped_to_bounds(spark):
    cases_df = make_df(
        spark,
        "rate double, cost double",
        [(2, 10), (2, 1000), (2, 0.1), (0, 10), (100, 0)],
    )
    order_quantities = [
        row[0]
        for row in cases_df.select(
            points.order_quantity(F.col("rate"), F.col("cost"), RULES)
        ).collect()
    ]
    assert order_quantities == pytest.approx([142.97, 28, 240, 1, 3196.87], abs=0.01)


def test_safety_factor_is_minimum_that_meets_fill_rate_target(spark, losses):
    # (article, ABC class, lead time standard deviation). All have daily usage of 9 and an order quantity of 126.
    cases = [
        ("usual", "A", 10 / 9),
        ("capped", "C", 1),
        ("untested", "D", 1),
        ("certain", "A", 0),
    ]
    parameters_df = make_df(
        spark, f"{ARTICLE_KEY} string, abc string, lead_sd double", cases
    ).selectExpr(
        "*",
        "1e6 AS standard_cost",
        "40d AS corrected_lead_days",
        "0d AS error_sd",
        "0.5d AS unscheduled_share",
        "20d AS booked_days",
        "'line' AS criticality",
    )
    forecast_rows = [(name, ORIGINS[0], "forward", 1, 63) for name, _, _ in cases]
    forecasts_df = make_df(
        spark,
        f"{ARTICLE_KEY} string, origin date, phase string, h int, forecast double",
        forecast_rows,
    )
    actual = {
        row[ARTICLE_KEY]: row
        for row in points.reorder_points(
            forecasts_df, parameters_df, losses, RULES
        ).collect()
    }
    assert {name: row.k for name, row in actual.items()} == {
        "usual": 1.5,
        "capped": 4,
        "untested": 4,
        "certain": 0,
    }
    usual_row = actual["usual"]
    assert (
        usual_row.safety_stock,
        usual_row.reorder_point,
        usual_row.level,
    ) == pytest.approx((15, 375, 285))


def test_error_sd_falls_back_to_segment_then_median(spark):
    rows = [
        ("own", [-1, 0, 1], 1, "smooth"),
        ("wide", [-3, 0, 3], 3, "erratic"),
        ("new", [], None, "erratic"),
        ("alone", [4], None, "lumpy"),
    ]
    residuals_df = make_df(
        spark,
        f"{ARTICLE_KEY} string, residuals array<double>, own_sd double, segment string, abc string",
        rows,
    )
    assert dict(
        collect_sorted(errors.estimate_error_sd(residuals_df), ARTICLE_KEY, "error_sd")
    ) == {
        "own": 1,
        "wide": 3,
        "new": 3,
        "alone": 2,
    }


@pytest.mark.parametrize(
    ("wanted", "applied"),
    [
        ([100, 115, 125, 105, 99], [100, 100, 125, 125, 99]),
        ([100, 120, 80, 79.994], [100, 100, 100, 79.99]),
        ([0, 0.001, 0.125], [0, 0, 0.12]),
    ],
)
def test_hysteresis_compares_against_current_reorder_point(spark, wanted, applied):
    proposed_df = make_df(
        spark, "origin date, reorder_point double", zip(ORIGINS, wanted)
    ).selectExpr(
        "*",
        f"'A' AS {ARTICLE_KEY}",
        "7 AS horizon_days",
        "reorder_point AS forecast",
        "reorder_point AS level",
        "0d AS safety_stock",
        "1d AS order_qty",
    )
    schedule = (
        points.build_hysteresis_schedule(proposed_df, RULES).orderBy("origin").collect()
    )
    assert (
        [row.reorder_point for row in schedule]
        == [row.level for row in schedule]
        == applied
    )
    assert [row.forecast for row in schedule] == wanted


def test_queue_status_and_suggested_quantity(spark):
    on_hand = {
        "short": 10,
        "at level": 100,
        "nearly": 128,
        "ample": 129,
        "without lot": 10,
    }
    policy_df = make_df(
        spark,
        f"""{ARTICLE_KEY} string, order_qty double, horizon_days int, forecast double, level double,
        safety_stock double, reorder_point double""",
        [(name, None if name == "without lot" else 40, 7, 14, 100) for name in on_hand],
    )
    position_df = make_df(
        spark, f"{ARTICLE_KEY} string, on_hand_units double", on_hand.items()
    )
    on_order_df = make_df(
        spark, f"{ARTICLE_KEY} string, on_order double", [("short", 5)]
    )
    allocated_df = make_df(
        spark, f"{ARTICLE_KEY} string, allocated double", [("short", 5)]
    )
    queue_df = queue.queue_lines(
        policy_df, position_df, on_order_df, allocated_df, RULES
    )
    assert collect_sorted(queue_df, ARTICLE_KEY, "status", "suggested_qty") == [
        ("ample", "OK", 0),
        ("at level", "ORDER NOW", 40),
        ("nearly", "ORDER SOON", 40),
        ("short", "ORDER NOW", 120),
        ("without lot", "ORDER NOW", 270),
    ]


def test_order_consolidation_matches_sequential_reference(large_spark):
    rng = random.Random(6)
    rules = PolicyRules(order_max_lines=4)
    day_offsets = [
        offset
        for offset in range(300)
        for _ in range(rng.choice([0, 0, 0, 0, 1, 1, 2, 4, 13]))
    ]
    lines = [
        {
            "po_id": "PO",
            "line": line_number,
            "supplier_id": "S",
            "order_date": parse_date("2025-01-01") + timedelta(offset),
            "rush": rng.random() < 0.1,
        }
        for line_number, offset in enumerate(day_offsets)
    ]
    order, expected = [], []
    for line in lines:
        if not line["rush"]:
            can_append = (
                order
                and len(order) < 4
                and (line["order_date"] - order[0]["order_date"]).days <= 5
            )
            order = [*order, line] if can_append else [line]
        assigned_order = [line] if line["rush"] else order
        expected.append((line["line"], assigned_order[0]["line"], len(assigned_order)))
    consolidated_df = orders.consolidate_orders(
        staged(large_spark, "purchase_orders", lines), rules
    )
    assert collect_sorted(consolidated_df, "line", "first_line", "new_line") == expected
