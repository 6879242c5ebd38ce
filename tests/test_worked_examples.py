"""Tests against hand-calculated results, including boundary cases on both sides of each threshold."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallybin.operators.audit import checks
from tallybin.operators.outcomes import operations, service
from tallybin.operators.policy import backtest, points
from tallybin.operators.warehouse import corrections, purchasing
from tallybin.settings import DEFAULTS
from tallybin.streaming.consumers import StockAlerts
from tallybin.streaming.increments import CleanWeeklyUsage
from tallybin.terms import ARTICLE_KEY
from tests.plant import (
    InMemoryPlan,
    make_correction,
    item,
    make_po_line,
    merge,
    make_position,
    make_posting,
)
from tests.support import parse_date, make_df, staged, collect_sorted


def test_reliable_balance_requires_recent_accurate_count_and_no_data_errors(spark):
    counts = {
        "FRESH": ("2026-04-01", 104),
        "OLD": ("2026-03-31", 100),
        "OFF": ("2026-06-01", 105),
    }
    counts |= {"TWICE": ("2026-06-01", 100), "THRICE": ("2026-06-01", 100)}
    write_offs = {"TWICE": "2025-12-30", "THRICE": "2025-12-31"}
    plan = InMemoryPlan(
        spark,
        item_master=[
            *(item(sku, 2.0) for sku in (*counts, "COPY")),
            item("PACK", uom="EA", purchase_uom="BOX"),
        ],
        cycle_counts=[
            (sku, sku, parse_date(count_date), 100, qty)
            for sku, (count_date, qty) in counts.items()
        ],
        inventory_transactions=[
            make_posting("FRESH", "2026-01-05", "RECEIPT", 10),
            make_posting("COPY", "2026-01-06", "ISSUE", 3),
            *(
                make_posting(sku, txn_date, "ADJUST", -1)
                for sku, first_date in write_offs.items()
                for txn_date in (first_date, "2026-02-01", "2026-06-30")
            ),
        ],
        review_log=[merge("COPY", "FRESH")],
    )
    actual = {
        (str(row.as_of), row.item_number): row[2:4]
        for row in plan.balance_reliability.collect()
    }
    assert {
        sku: values for (as_of, sku), values in actual.items() if as_of == "2026-06-30"
    } == {
        "FRESH": ("reliable", 14),
        "OLD": ("uncertain", 0),
        "OFF": ("uncertain", 0),
        "TWICE": ("reliable", 0),
        "THRICE": ("unreliable", 0),
        "PACK": ("unreliable", 0),
    }
    assert (
        actual["2025-10-22", "COPY"]
        == actual["2025-10-22", "FRESH"]
        == ("unreliable", 0)
    )


def test_inventory_position_uses_corrected_stock_and_only_outstanding_orders(spark):
    plan = InMemoryPlan(
        spark,
        item_master=[item("A", 2.0), item("COPY"), item("OVERDRAWN")],
        inventory_transactions=[
            make_posting("A", "2026-01-05", "RECEIPT", 1000, txn_id="keyed"),
            make_posting("COPY", "2026-01-06", "ISSUE", -30),
            make_posting("A", "2026-06-30", "RETURN", 5),
            make_posting("A", "2026-07-01", "RECEIPT", 999),
            make_posting("OVERDRAWN", "2026-01-06", "ISSUE", 1),
        ],
        posting_corrections=[
            make_correction("quantity", "keyed", "2026-01-07", "1000 -> 100")
        ],
        purchase_orders=[
            make_po_line(
                "part", "COPY", "2026-06-30", 10, status="OPEN", qty_received=4
            ),
            make_po_line("over", "A", "2026-06-01", 10, status="OPEN", qty_received=12),
            make_po_line("given up", "A", "2026-06-01", 50, status="OPEN"),
            make_po_line("later", "A", "2026-07-01", 70, status="OPEN"),
        ],
        review_log=[
            merge("COPY", "A"),
            {"kind": "PO_CLOSURE", "subject": "given up", "line": 1},
        ],
    )
    actual = collect_sorted(
        plan.inventory_position,
        ARTICLE_KEY,
        "on_hand_units",
        "on_order_units",
        "on_hand_value",
    )
    assert actual == [("A", 65, 6, 130), ("OVERDRAWN", 0, 0, 0)]


def test_policy_inputs_fall_back_to_class_stddev_below_four_receipts(spark):
    lead_times = {"FOUR": (8, 8, 12, 12), "THREE": (4, 10, 16)}
    dates = {
        "booked_date": "01",
        "release_date": "04",
        "completed_date": "09",
        "due_date": "10",
    }
    plan = InMemoryPlan(
        spark,
        item_master=[item("FOUR"), item("THREE"), item("UNUSED")],
        purchase_orders=[
            *(
                make_po_line("regular", sku, "2024-01-01", lead=lead)
                for sku in lead_times
                for lead in lead_times[sku]
            ),
            make_po_line("rushed", "THREE", "2025-01-01", lead=1, rush=True),
            make_po_line("too old", "THREE", "2023-12-31", lead=90),
        ],
        inventory_transactions=[
            make_posting("FOUR", "2025-01-01", "BACKFLUSH", 3),
            make_posting("FOUR", "2025-12-31", "ISSUE", 1, job_id="SO-1"),
            make_posting("THREE", "2024-01-01", "BACKFLUSH", 1, job_id="SO-2"),
            make_posting("UNUSED", "2023-12-31", "ISSUE", 1, job_id="SO-3"),
        ],
        bill_of_materials=[("PRD", "FOUR", 1)],
        production_orders=[
            {"delay_days": 0}
            | {name: parse_date(f"2025-03-{day}") for name, day in dates.items()}
        ],
    )
    class_stddev = pytest.approx((88 / 6) ** 0.5)
    assert collect_sorted(plan.policy_inputs) == [
        ("FOUR", pytest.approx((16 / 3) ** 0.5), 0.25, 5, 8, "line"),
        ("THREE", class_stddev, 1, 5, 8, "service"),
        ("UNUSED", class_stddev, 1, 5, 8, "standard"),
    ]


def test_rush_costs_are_attributed_to_first_matching_cause_on_order_date(spark):
    rush_prices = {
        "2025-03-01": 13.0,
        "2025-03-02": 9.0,
        "2025-03-03": 10.0,
        "2025-03-04": 11.0,
        "2026-01-01": 99.0,
    }
    plan = InMemoryPlan(
        spark,
        item_master=[item("A")],
        purchase_orders=[
            make_po_line("usual", "A", "2025-03-31", 1, 10.0, freight=77.0),
            *(
                make_po_line(day, "A", day, 2, price, rush=True, freight=5.0)
                for day, price in rush_prices.items()
            ),
        ],
        daily_positions=[
            make_position(
                "A", "2025-03-01", order_suppressed=True, inbound_overdue=True
            ),
            make_position("A", "2025-03-02", 0, book=1),
            make_position("A", "2025-03-03", 1, book=1),
        ],
    )
    assert collect_sorted(plan.expedite_costs) == [
        ("all", 4, 20, 8),
        ("other", 1, 5, 0),
        ("phantom_on_order", 1, 5, 6),
        ("unrecorded_consumption", 1, 5, 0),
        ("untracked", 1, 5, 2),
    ]
    march_kpis, _ = collect_sorted(
        purchasing.compute_purchasing_kpis(plan.purchases, plan.rush_lines)
    )
    assert march_kpis == (parse_date("2025-03-01"), 5, 96, 4, 20, 8, 28)


def test_purchase_is_redundant_when_sibling_stock_covers_it_on_order_date(spark):
    orders = {
        "early": ("2025-03-01", 10),
        "covered": ("2025-03-02", 10),
        "larger": ("2025-03-02", 11),
    }
    plan = InMemoryPlan(
        spark,
        item_master=[item("A"), item("COPY")],
        inventory_transactions=[
            make_posting("COPY", "2025-03-02", "RECEIPT", 10),
            make_posting("A", "2025-01-01", "RECEIPT", 99),
        ],
        purchase_orders=[
            make_po_line(po_id, "A", order_date, qty, 3.0)
            for po_id, (order_date, qty) in orders.items()
        ],
        review_log=[merge("COPY", "A")],
    )
    assert collect_sorted(
        plan.redundant_purchases, "po_id", "sibling_stock", "line_value"
    ) == [("covered", 10, 30)]


def test_adjustments_and_stock_gap_are_valued_at_cost(spark):
    plan = InMemoryPlan(
        spark,
        item_master=[item("A", 2.0), item("B", 10.0), item("DEAD")],
        inventory_transactions=[
            make_posting("A", "2025-01-01", "ADJUST", -4),
            make_posting("A", "2025-06-01", "ADJUST", -1, reason_code="COUNT"),
            make_posting("B", "2025-12-31", "ADJUST", 3, reason_code="VAR"),
            make_posting("B", "2026-01-01", "ADJUST", 50),
            make_posting("DEAD", "2025-06-01", "ADJUST", -50),
        ],
        daily_positions=[
            make_position("A", "2025-03-01", 10),
            make_position("A", "2025-03-02", -6),
            make_position("B", "2025-03-01", 1),
            make_position("B", "2025-03-01", 4, scenario="corrected"),
        ],
        review_log=[{"kind": "DEAD_ITEM", "subject": "DEAD"}],
    )
    plan.keep("item_cost_causes")
    assert collect_sorted(plan.adjustment_value)[0] == ("all", 3, 10, 30, 2, 38)
    assert collect_sorted(plan.working_capital_gap)[0] == ("all", 2, 10, 30, -20)


def test_window_kpis_count_stockouts_by_start_date_and_distinct_short_items(spark):
    stockout_dates = ("2025-03-30", "2025-03-31", "2025-04-01", "2025-04-03")
    plan = InMemoryPlan(
        spark,
        item_master=[item("A"), item("AMPLE", 2.0, safety_stock=5.0), item("EXCESS")],
        daily_positions=[
            *(
                make_position("A", day, -1, demand=2, unmet=1, is_short=True)
                for day in stockout_dates
            ),
            make_position("AMPLE", "2025-04-01", 180, demand=1),
            make_position("EXCESS", "2025-04-01", 181, demand=1),
        ],
    )
    assert collect_sorted(
        plan.stockout_episodes, "start_date", "days_short", "unmet_units"
    ) == [
        (parse_date("2025-03-30"), 3, 3),
        (parse_date("2025-04-03"), 1, 1),
    ]
    windows = {
        "april": (parse_date("2025-04-01"), parse_date("2025-04-30")),
        "both": (parse_date("2025-03-15"), parse_date("2025-04-15")),
    }
    inputs = plan.gather(
        "positions", "stockout_episodes", "service_classes", "item_costs", "records"
    )
    report = service.compute_window_kpis(*inputs, windows, DEFAULTS.costs).filter(
        F.col("dimension") == "all"
    )
    # April has two days of data, so one unit of demand extrapolates to exactly 180 units over 360 days.
    assert [row[4:] for row in collect_sorted(report)] == [
        pytest.approx((1 - 2 / 6, 2, 1, 1, 541, 541, 541 / 3.5, 10, 531, 1, 181, 7)),
        pytest.approx((1 - 4 / 10, 4, 1, 2, 541, 541, 541 / 2.75, 10, 531, 2, 541, 11)),
    ]


def test_jobs_are_counted_once_and_only_when_delayed(spark):
    delays = {"J1": 2, "J2": 5, "J3": 0}
    plan = InMemoryPlan(
        spark,
        item_master=[item("A"), item("COPY"), item("B")],
        production_orders=[
            {
                "order_id": job_id,
                "delay_days": days,
                "due_date": parse_date("2025-03-03"),
                "completed_date": parse_date(completed_date),
            }
            for (job_id, days), completed_date in zip(
                delays.items(), ("2025-03-03", "2025-03-04", "2025-03-09")
            )
        ],
        shortages=[
            (1, "COPY", parse_date("2025-01-01"), ["J1", "J1", None, "unknown"]),
            (2, "A", parse_date("2025-01-02"), None),
            (3, "B", parse_date("2025-12-31"), ["J1", "J3"]),
            (4, "B", parse_date("2026-01-01"), ["J2"]),
        ],
        review_log=[
            merge("COPY", "A"),
            {"kind": "BOM_CHANGE", "subject": "PRD", "target": "A"},
        ],
    )
    inputs = (
        plan.staged("shortages"),
        plan.jobs,
        plan.bom_omissions,
        plan.records,
        plan.calendar,
    )
    expected = [("all", 3, 2, 1, 2), ("omitted", 2, 1, 1, 2), ("other", 1, 1, 1, 2)]
    assert collect_sorted(operations.summarise_reported_shortages(*inputs)) == expected
    assert collect_sorted(operations.compute_job_delay_kpis(plan.jobs)) == [
        (parse_date("2025-03-01"), 3, 2, 7, 3.5, 2, 1)
    ]


def test_volume_check_bounds_are_inclusive(spark):
    row_counts = make_df(
        spark,
        "table_name string, row_count long",
        [("a", 9), ("b", 10), ("c", 20), ("d", 21), ("e", 99)],
    )
    result_df = checks.check_volumes(
        row_counts, dict.fromkeys("abcd", (10, 20)) | {"e": [10, None]}
    )
    assert [row[-1] for row in collect_sorted(result_df)] == [
        "FAIL",
        "PASS",
        "PASS",
        "FAIL",
        "PASS",
    ]


def test_backtest_applies_lot_cap_order_cooldown_and_backorders(spark):
    calendar = DEFAULTS.updated({"calendar": {"as_of": "2026-01-08"}}).calendar
    plan = InMemoryPlan(
        spark,
        item_master=[item("A"), item("COPY")],
        daily_positions=[
            make_position("A", "2025-12-30", 5),
            make_position("A", "2026-01-02", demand=20),
        ],
        purchase_orders=[
            make_po_line("under way", "COPY", "2025-12-31", lead=3, qty_received=1)
        ],
        review_log=[merge("COPY", "A")],
    )
    columns = "origin date, horizon_days int, forecast double, reorder_point double, order_qty double"
    schedule = make_df(
        spark,
        f"{ARTICLE_KEY} string, {columns}",
        [("A", parse_date("2026-01-01"), 27, 10.0, 5.0, 4.5)],
    )
    schedules = {"forecast": schedule, "rule": schedule.drop("order_qty")}
    replay_inputs = backtest.build_replay_inputs(
        plan.positions, plan.purchases, plan.records, calendar
    )
    lead_times = make_df(
        spark, f"{ARTICLE_KEY} string, corrected_lead_days int", [("A", 2)]
    )
    # The forecast policy orders four lots of 4 on the 2nd and one more on the 7th: stock is 5, -15, -14, then 2.
    # The rule policy orders one lot of 50 on the 2nd, which leaves 36.
    assert collect_sorted(
        backtest.replay_policies(
            schedules, replay_inputs, lead_times, calendar, DEFAULTS.policy
        )
    ) == [
        ("forecast", "A", 20, 15, 2, 2, (5 + 5 * 2) / 8),
        ("rule", "A", 20, 15, 1, 2, (5 + 5 * 36) / 8),
    ]


def test_incremental_schedule_matches_full_rebuild(spark):
    weekly_rows = [
        ("A", parse_date("2026-06-01") + timedelta(7 * week), point)
        for week, point in enumerate((100, 115, 125, 105))
    ]
    points_df = make_df(
        spark,
        f"{ARTICLE_KEY} string, origin date, reorder_point double",
        [*weekly_rows, ("B", parse_date("2026-06-22"), 1)],
    )
    derived_cols = dict.fromkeys(
        ("forecast", "level", "safety_stock", "order_qty"), F.col("reorder_point") / 7
    )
    points_df = points_df.withColumns(derived_cols | {"horizon_days": F.lit(7)})
    initial_schedule = points.build_hysteresis_schedule(
        points_df.filter("origin < '2026-06-15'"), DEFAULTS.policy
    )
    extended_rows = collect_sorted(
        points.extend_schedule(initial_schedule, points_df, DEFAULTS.policy)
    )
    assert extended_rows == collect_sorted(
        points.build_hysteresis_schedule(points_df, DEFAULTS.policy)
    )


def test_wrong_item_correction_without_original_item_round_trips_through_log(spark):
    parsed_df = InMemoryPlan(
        spark,
        posting_corrections=[make_correction("wrong_item", "T", "2026-01-01", " -> B")],
    ).corrections
    assert collect_sorted(
        corrections.get_latest_corrections(corrections.to_log_entries(parsed_df))
    ) == collect_sorted(parsed_df)


def test_fractional_postings_cancel_exactly_in_stock_alerts(spark, tmp_path):
    alerts = StockAlerts(
        InMemoryPlan(spark, item_master=[item("A", reorder_point=0.0)]).records,
        str(tmp_path),
    )
    for batch_id, (txn_type, qty) in enumerate(
        [("ISSUE", 0.1), ("ISSUE", 0.2), ("RECEIPT", 0.3)]
    ):
        alerts.apply(
            staged(
                spark,
                "inventory_transactions",
                [make_posting("A", "2026-01-01", txn_type, qty)],
            ),
            batch_id,
        )
    assert collect_sorted(alerts.read(), "balance", "alert") == [(0, "REORDER")]


def test_incremental_merge_includes_late_arriving_postings_and_corrections(
    spark, tmp_path
):
    issues = [("T1", "2026-03-04", 5), ("T2", "2026-03-03", 7), ("T3", "2026-03-05", 1)]
    ledger = [
        make_posting("A", txn_date, "ISSUE", qty, txn_id=txn_id)
        for txn_id, txn_date, qty in issues
    ]
    entries = [make_correction("quantity", "T1", "2026-03-04", "5 -> 2")]
    plan = InMemoryPlan(
        spark,
        item_master=[item("A")],
        inventory_transactions=ledger,
        posting_corrections=entries,
    )
    usage = CleanWeeklyUsage(plan.records, plan.unrecorded_usage, str(tmp_path))
    usage.merge(
        plan.ledger.filter("txn_id = 'T1'"),
        plan.correction_entries.limit(0),
        parse_date("2026-03-04"),
    )
    usage.merge(plan.ledger, plan.correction_entries.limit(0), parse_date("2026-03-05"))
    assert collect_sorted(usage.read(), "units") == [(13,)]
    for _ in range(2):
        usage.merge(plan.ledger, plan.correction_entries, parse_date("2026-03-05"))
        assert (collect_sorted(usage.read(), "units"), usage.table.versions()) == (
            [(10,)],
            [0, 1, 2],
        )
