"""Hand-computed examples and boundary cases for usage tiers, article attributes, drift and outcome reports."""

import math

from pytest import approx

from tallybin.operators.forecast import baselines, drift
from tallybin.operators.forecast.features import WEEKLY_FEATURES
from tallybin.operators.outcomes import operations, service
from tallybin.settings import DEFAULTS
from tallybin.terms import ARTICLE_KEY, TRACED_CAUSES
from tests.plant import (
    InMemoryPlan,
    make_finding,
    make_correction,
    item,
    job,
    make_po_line,
    merge,
    make_position,
    make_posting,
)
from tests.support import parse_date, make_df, staged, collect_sorted

CALENDAR = DEFAULTS.calendar


def test_monthly_usage_tier_is_null_when_its_input_is_missing(spark):
    demand = [
        ("A", "2025-01", 4),
        ("A", "2025-01", 4),
        ("A2", "2025-03", 7),
        ("DEAD", "2025-01", 9),
    ]
    plan = InMemoryPlan(
        spark,
        item_master=[item("A"), item("A2"), item("DEAD")],
        inventory_transactions=[
            make_posting("A", "2025-01-31", "ISSUE", -10),
            make_posting("A2", "2025-01-01", "BACKFLUSH", 20),
            make_posting("A2", "2025-02-01", "ISSUE", 10, txn_id="miskeyed"),
            make_posting("A", "2025-04-01", "SCRAP", 99),
            make_posting("DEAD", "2025-01-01", "ISSUE", 99),
        ],
        posting_corrections=[
            make_correction("quantity", "miskeyed", "2025-11-01", "10 -> 1")
        ],
        true_demand=[
            (item_number, parse_date(f"{month}-01"), "DIRECT", qty)
            for item_number, month, qty in demand
        ],
        review_log=[
            merge("A2", "A"),
            make_finding("DEAD_ITEM", "DEAD"),
            make_finding("UNRECORDED", "A2", amount=8.0),
        ],
    )
    # The 8 unrecorded units are allocated in proportion to posted usage (30:10).
    assert collect_sorted(plan.monthly_usage) == [
        ("A", parse_date("2025-01-01"), 10, 30, 36, 8),
        ("A", parse_date("2025-02-01"), None, 10, 3, None),
        ("A", parse_date("2025-03-01"), None, None, None, 7),
    ]


def test_attributes_fill_only_nulls_and_derive_lead_times_from_surviving_record_receipts(
    spark,
):
    received_items = ["A"] * 3 + ["B"] * 2 + ["B2"] * 3
    plan = InMemoryPlan(
        spark,
        item_master=[
            item("A", None, item_class=None),
            item("B", 0.0),
            item("B2"),
            item("C", master_lead_time_days=-4),
        ],
        purchase_orders=[
            make_po_line(f"P{i}", item_number, "2025-02-01", lead=20)
            for i, item_number in enumerate(received_items)
        ],
        review_log=[merge("B2", "B")],
    )
    assert collect_sorted(
        plan.item_attributes,
        ARTICLE_KEY,
        "standard_cost",
        "item_class",
        "corrected_lead_days",
    ) == [
        ("A", 1, "MISC", 20),
        ("B", 0, "X", 10),
        ("C", 1, "X", 0),
    ]


def test_service_attainment_covers_boundary_usage_and_picks_earliest_worst_month(spark):
    origins = CALENDAR.forward_origins[:4]
    usage = zip(
        origins,
        ["forward", "forward", "forward", "test"],
        [12.0004, 12.001, None, 99.0],
    )
    gaps = [
        ("as_is", "2025-12", 0.9),
        ("as_is", "2026-01", 0.0),
        ("as_is", "2026-02", 0.1),
        ("as_is", "2026-03", 0.1),
    ]
    gaps.append(("corrected", "2026-04", 0.5))
    report_df = service.compute_service_attainment(
        make_df(
            spark,
            f"{ARTICLE_KEY} string, origin date, phase string, actual double",
            [("A", *row) for row in usage],
        ),
        make_df(
            spark,
            f"{ARTICLE_KEY} string, origin date, forecast double, safety_stock double",
            [("A", origin, 10.0, 2.0) for origin in origins],
        ),
        make_df(spark, f"{ARTICLE_KEY} string, criticality string", [("A", "line")]),
        make_df(
            spark,
            "scenario string, period date, fill_gap double, dimension string, group_name string",
            [
                (scenario, parse_date(f"{month}-01"), gap, "criticality", "line")
                for scenario, month, gap in gaps
            ],
        ),
        CALENDAR,
    )
    empty_level_rows = [
        (level, 0, None, 0, None, None) for level in ("service", "standard")
    ]
    assert collect_sorted(report_df) == [
        ("line", 2, 0.5, 2, 0.1, parse_date("2026-02-01")),
        *empty_level_rows,
    ]


def test_scenario_deltas_are_percentage_points_for_fill_rate_and_relative_otherwise(
    spark,
):
    corrected_kwargs = {"scenario": "corrected"}
    daily_positions = [
        make_position("A", "2025-12-30", is_short=True, demand=50.0, unmet=50.0),
        make_position("A", "2026-01-01", 4.0, demand=10.0),
        make_position("A", "2026-01-02", -5.0, is_short=True, demand=10.0, unmet=5.0),
        # This episode starts before go-live, so it is not counted, but its second day counts as a stockout day.
        make_position("A", "2025-12-31", is_short=True, **corrected_kwargs),
        make_position(
            "A", "2026-01-01", is_short=True, demand=10.0, unmet=1.0, **corrected_kwargs
        ),
        make_position("A", "2026-01-02", 6.0, demand=10.0, **corrected_kwargs),
    ]
    positions_df = staged(spark, "daily_positions", daily_positions)
    costs_df = make_df(spark, "item_number string, unit_cost double", [("A", 3.0)])
    records_df = make_df(spark, "item_number string, safety_stock double", [("A", 0.0)])
    episodes_df = service.stockout_episodes(positions_df)
    assert collect_sorted(
        service.compare_scenarios(
            positions_df, episodes_df, costs_df, records_df, CALENDAR, DEFAULTS.costs
        )
    ) == [
        ("corrected", "avg_value", 6, 9, 0.5),
        ("corrected", "closing_value", 0, 18, None),
        ("corrected", "fill_rate", 0.75, 0.95, approx(20)),
        ("corrected", "stockout_days", 1, 1, 0),
        ("corrected", "stockout_episodes", 1, 0, -1),
    ]


def test_delayed_job_counts_once_per_release_day_cause_and_once_in_total(spark):
    delays_by_date = {
        "2025-03-01": 0,
        "2025-03-02": 3,
        "2025-03-03": 3,
        "2026-01-05": 3,
    }
    plan = InMemoryPlan(
        spark,
        item_master=[item("A"), item("B"), item("B2")],
        review_log=[merge("B2", "B")],
        production_orders=[
            job(date, "P", date) | {"delay_days": delay}
            for date, delay in delays_by_date.items()
        ],
        daily_positions=[
            *[
                make_position("A", date, is_short=True)
                for date in ("2024-12-31", "2025-01-01", "2025-03-02")
            ],
            make_position(
                "A", "2025-03-01", is_short=True, order_suppressed=True, unmet=4.0
            ),
            make_position("B2", "2025-03-02", is_short=True, unmet=1.0),
            make_position("B", "2025-03-03", is_short=True, scenario="corrected"),
        ],
    )
    bom_df = make_df(
        spark, f"product_number string, {ARTICLE_KEY} string", [("P", "A"), ("P", "B")]
    )
    report_df = operations.compute_shortage_impact(
        plan.stockout_episodes, plan.jobs, bom_df, plan.records, CALENDAR
    )
    assert {cause: metrics for cause, *metrics in report_df.collect()} == {
        TRACED_CAUSES[0]: [1, 1, 2, 4, 1],
        "other": [1, 1, 1, 1, 1],
        "all": [2, 2, 3, 5, 1],
        "untracked": [0, 0, 0, 0, 1],
    }


def test_merge_gain_is_flat_at_two_percent_and_null_for_zero_baseline_error(spark):
    # Article -> (actual usage, merged forecast, forecast for each of its two records).
    cases = {
        "A": (100, 149, 75),
        "B": (100, 148, 75),
        "PERFECT": (100, 110, 50),
        "UNUSED": (0, 5, 5),
    }
    rows = [
        (article, None, 0, actual, merged)
        for article, (actual, merged, _) in cases.items()
    ]
    rows += [
        (article, member, 0, actual / 2, unmerged)
        for article, (actual, _, unmerged) in cases.items()
        for member in "12"
    ]
    forecasts_df = make_df(
        spark,
        f"{ARTICLE_KEY} string, member string, origin int, actual double, forecast double",
        rows,
    )
    gains_df = baselines.compare_merged_forecasts(forecasts_df)
    assert collect_sorted(
        gains_df,
        ARTICLE_KEY,
        "wape_before",
        "wape_after",
        "gain",
        "median_gain",
        "flat_share",
    ) == [
        ("A", 0.5, 0.49, 0.02, approx(0.03), 0.5),
        ("B", 0.5, 0.48, 0.04, approx(0.03), 0.5),
        ("PERFECT", 0, 0.1, None, approx(0.03), 0.5),
    ]


def test_drift_is_zero_for_identical_samples_and_one_for_disjoint_samples(spark):
    def make_feature_rows(t, split, **overrides):
        base_rows = [
            dict.fromkeys([*WEEKLY_FEATURES, "target"], value) for value in (0.0, 1.0)
        ]
        return [row | overrides | {"t": t, "split": split} for row in base_rows]

    schema = ", ".join(
        [
            "t int",
            "split string",
            *[f"{name} double" for name in (*WEEKLY_FEATURES, "target")],
        ]
    )
    features_df = make_df(
        spark,
        schema,
        make_feature_rows(60, "train")
        + make_feature_rows(CALENDAR.go_live_week + 1, None, abc_code=1.0),
    )
    forecast_rows = [
        (parse_date("2025-06-02"), "test", 5.0, 5.0),
        (parse_date("2026-01-05"), "forward", 50.0, None),
    ]
    forecasts_df = make_df(
        spark,
        "origin date, phase string, forecast double, actual double",
        forecast_rows,
    )
    report_df = drift.drift_report(
        features_df, forecasts_df, CALENDAR, DEFAULTS.monitoring
    )
    actual = {row.variable: (row.distance, row.drifted) for row in report_df.collect()}
    # Compare the distributions (0.5, 0.5) and (0, 1), whose mixture is (0.25, 0.75).
    assert actual.pop("abc_code") == (
        approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        True,
    )
    assert actual.pop("forecast") == (approx(1), True)
    assert actual.pop("target") == (None, False)
    assert actual and all(
        result == (approx(0, abs=1e-6), False) for result in actual.values()
    )
