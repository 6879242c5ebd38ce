"""Hand-calculated tests for the error register, baseline forecasts and policy reports, including boundary cases."""

import pytest
from pyspark.sql import functions as F

from tallybin.operators.audit import register
from tallybin.operators.forecast import baselines, weekly
from tallybin.operators.policy import orders, points, queue
from tallybin.operators.warehouse import bills
from tallybin.settings import DEFAULTS
from tallybin.terms import ARTICLE_KEY
from tests.plant import (
    InMemoryPlan,
    make_finding,
    make_correction,
    item,
    job,
    make_po_line,
    merge,
    make_posting,
)
from tests.support import parse_date, make_df, staged, collect_sorted

CALENDAR = DEFAULTS.calendar
RULES = DEFAULTS.policy


@pytest.fixture(scope="module")
def faulty_plant(spark):
    complete_fields = {
        "uom": "EA",
        "purchase_uom": "EA",
        "reorder_point": 3,
        "primary_supplier_id": "S1",
    }
    uom_mismatch = complete_fields | {"purchase_uom": "BOX"}
    inactive = {"status": "INACTIVE"}
    adjustments = {-1: None, -2: None, -3: "MISC", 4: "COUNT", -5: "CYCLE"}
    job_cases = [
        ("2025-12-30", "OPEN"),
        ("2025-12-31", "OPEN"),
        ("2025-01-01", "COMPLETED"),
    ]
    return InMemoryPlan(
        spark,
        item_master=[
            item("A", **uom_mismatch | {"reorder_point": 100}),
            item("A2", **uom_mismatch | inactive),
            item("B", **complete_fields),
            item("C", None, **complete_fields | inactive),
            item("IDLE"),
        ],
        supplier_master=[("S1", "Acme Inc"), ("S2", "ACME"), ("S3", "Acme Tools")],
        bill_of_materials=[("P", "A", 1.0)],
        inventory_transactions=[
            make_posting("A", "2025-03-03", "ISSUE", 10),
            make_posting("A", "2025-03-04", "ISSUE", 10, txn_id="again"),
            make_posting("A", "2025-04-01", "ISSUE", 7, txn_id="misplaced"),
            make_posting("A", "2025-05-01", "ISSUE", 50, txn_id="miskeyed"),
            make_posting("B", "2025-05-01", "ISSUE", 5, txn_id="single"),
            *[
                make_posting("B", "2025-06-01", "ADJUST", qty, reason_code=reason)
                for qty, reason in adjustments.items()
            ],
        ],
        posting_corrections=[
            make_correction("duplicate", "again", "2025-11-01"),
            make_correction("duplicate", "single", "2025-11-01"),
            make_correction("wrong_item", "misplaced", "2025-11-01", "A -> B"),
            make_correction("quantity", "miskeyed", "2025-11-01", "50 -> 5"),
            make_correction("quantity", "misplaced", "2025-11-01", "unreadable"),
        ],
        purchase_orders=[
            *[
                make_po_line(f"{sku}{n}", sku, "2025-02-01", lead=lead)
                for sku, lead in (("A", 14), ("B", 13))
                for n in range(3)
            ],
            make_po_line("TYPED", "NONSTOCK", "2025-02-01", lead=1),
            make_po_line("WAITING", "B", "2025-02-01", status="OPEN"),
        ],
        production_orders=[
            job(due, "P", "2025-01-01")
            | {"due_date": parse_date(due), "status": status}
            for due, status in job_cases
        ],
        review_log=[
            merge("A2", "A"),
            make_finding("DEAD_ITEM", "IDLE"),
            make_finding("UNRECORDED", "B"),
            make_finding("BOM_CHANGE", "P", line=1, target="A"),
            make_finding("BOM_CHANGE", "P", line=2, target="B"),
            make_finding(
                "LATE_RECEIPT", "A0", line=1, event_date=parse_date("2025-02-12")
            ),
        ],
    )


def test_error_register_counts_flagged_and_in_scope_rows(faulty_plant):
    item_errors = [(1, 1, 5), (2, 1, 4), (3, 1, 4), (4, 2, 4), (5, 1, 4), (6, 1, 4)]
    posting_errors = [(9, 3, 10), (10, 1, 10), (11, 1, 10), (12, 1, 10), (13, 4, 5)]
    document_errors = [(14, 1, 8), (15, 1, 8), (16, 1, 3), (16, 1, 8)]
    actual = collect_sorted(
        faulty_plant.error_register, "error_no", "rows_flagged", "rows_in_scope"
    )
    assert actual == [
        *item_errors,
        (7, 1, 2),
        (8, 2, 3),
        *posting_errors,
        *document_errors,
    ]


def test_selects_at_most_two_examples_per_error(faulty_plant):
    examples = register.select_error_examples(
        faulty_plant.flagged_rows, faulty_plant.chronic_items, CALENDAR
    )
    write_offs = ["B 2025-06-01 -1", "B 2025-06-01 -2"]
    master_examples = [
        ["IDLE"],
        ["A"],
        ["A"],
        ["A", "A2"],
        ["A", "A2"],
        ["C"],
        ["P/B"],
        ["S1", "S2"],
    ]
    posting_examples = [write_offs, ["misplaced"], ["miskeyed"], ["again"], write_offs]
    errors = enumerate(
        [*master_examples, *posting_examples, ["TYPED/1"], ["A0/1"], ["WAITING/1"]], 1
    )
    actual = collect_sorted(examples)
    assert [row[:3] for row in actual] == [
        (error, *example) for error, ids in errors for example in enumerate(ids, 1)
    ]
    severities = {error: severity for error, _, _, severity in actual if severity}
    assert severities.pop(3) > 5 and severities == {2: 4, 7: 3, 9: 3, 16: 333}


def test_table_error_rates_count_rows_with_multiple_errors_once(faulty_plant):
    rates = register.compute_table_error_rates(
        *faulty_plant.gather("audit", "review_log", "backflush_gap"), CALENDAR
    )
    assert collect_sorted(rates, "scope", "row_count", "error_rows") == [
        ("bill_of_materials", 2, 1),
        # Four adjustments and four corrected postings, including the reversed posting with no matching duplicate.
        ("inventory_transactions", 10, 8),
        ("item_master", 5, 4),
        ("jobs_2025", 3, 0),
        ("live_any", 4, 3),
        ("live_history", 4, 3),
        ("live_stale", 4, 1),
        ("production_orders", 3, 1),
        ("purchase_orders", 8, 3),
        ("supplier_master", 3, 2),
    ]


def test_backtest_computes_six_baselines_at_valid_origins(spark):
    units = [
        {0: 10.0, 28: 4.0, 40: 6.0, 41: 1.0}.get(month, 0.0) for month in range(42)
    ]
    history = make_df(
        spark, "h int, units array<double>", [(h, units) for h in (1, 2, 25, 30, 31)]
    )
    forecasts = {
        (row.h, CALENDAR.month_index(row.origin)): row[2:]
        for row in baselines.backtest(history, CALENDAR).collect()
    }
    origins_by_horizon = {
        1: range(30, 42),
        2: range(29, 41),
        25: range(12, 18),
        30: [12],
    }
    assert set(forecasts) == {
        (h, t) for h, origins in origins_by_horizon.items() for t in origins
    }
    # Croston (SBA): demand sizes smooth from 10 to 9.4 and 9.06; intervals of 1, 28 and 12 months to 3.7 and 4.53.
    level = 0.7**11 * (0.3 * 4 + 0.7**28 * 10)
    assert forecasts[1, 41] == pytest.approx(
        (1, 6, 0, 2, 1, 0.3 * 6 + 0.7 * level, 0.95 * 9.06 / 4.53)
    )
    assert forecasts[2, 40] == pytest.approx(
        (7, 0, 4, 0, 0, 2 * level, 2 * 0.95 * 9.4 / 3.7)
    )


def test_error_floor_uses_best_method_per_article(spark):
    # STEADY has constant monthly usage, YEARLY repeats annually, and ONCE is used only in the last month.
    usage_rows = [("STEADY", month, 5) for month in range(42)] + [
        ("YEARLY", month, 9) for month in range(3, 42, 12)
    ]
    usage_rows += [("ONCE", 41, 8), ("LONG AGO", 2, 8)]
    usage = [
        (name, CALENDAR.month_start(month), units) for name, month, units in usage_rows
    ]
    usage = make_df(
        spark, f"{ARTICLE_KEY} string, month_start date, clean_units double", usage
    )
    patterns = usage.select(ARTICLE_KEY, F.lit("any").alias("segment")).distinct()
    assert collect_sorted(baselines.compute_error_floor(usage, patterns, CALENDAR)) == [
        ("any", 3, 0, 0, 0.5)
    ]


def test_weekly_forecasts_use_best_backtested_method_with_bias_correction(spark):
    # The two-week forecasts are 4, 6, 6 and 20 against an actual of 9, so the tie at 6 goes to the earlier method.
    cases = [
        ("smooth", "train", 60),
        ("smooth", "test", 120),
        ("smooth", "gap", 156),
        ("smooth", "gap", 157),
    ]
    cases += [("smooth", "gap", 181), ("smooth", "gap", 182), ("lumpy", "gap", 158)]
    features = make_df(spark, "segment string, split string, t int", cases).selectExpr(
        "*",
        "2 AS h",
        "8d AS s4",
        "39d AS s13",
        "156d AS s52",
        "20d AS ly",
        "9d AS target",
    )
    forecast_df = weekly.forecast_rows(features, CALENDAR)
    result_df = weekly.with_baseline_forecast(
        forecast_df, weekly.choose_methods(forecast_df)
    )
    assert collect_sorted(
        result_df, "origin", "phase", "method", "base_forecast", "forecast", "actual"
    ) == [
        (parse_date("2025-04-14"), "test", "ma13", 6, 9, 9),
        (parse_date("2026-01-01"), "forward", "ma13", 6, 9, 9),
        (parse_date("2026-01-05"), "forward", "ma52", 6, 6, 9),
        (parse_date("2026-06-15"), "forward", "ma13", 6, 9, 9),
        (parse_date("2026-06-22"), "forward", "ma13", 6, 9, None),
    ]


def test_rule_schedule_uses_first_origin_of_each_month(spark):
    cases = [
        ("BUSY", "A", 728, "2026-02-02"),
        ("BUSY", "A", 728, "2026-02-09"),
        ("IDLE", "C", 0, "2026-01-01"),
    ]
    cases = [
        (*case, parse_date(origin), CALENDAR.week_index(parse_date(origin)))
        for *case, origin in cases
    ]
    forecast_df = make_df(
        spark,
        f"{ARTICLE_KEY} string, abc string, s52 double, origin date, t int",
        cases,
    )
    forecast_df = forecast_df.selectExpr("*", "1 AS h", "8d AS corrected_lead_days")
    inputs = forecast_df.selectExpr(
        ARTICLE_KEY,
        "1.5d AS lead_sd",
        "0.5d AS unscheduled_share",
        "4d AS release_days",
    ).distinct()
    # At 2 units/day, lead-time demand is 16 with standard deviation sqrt(16 + 3 ** 2) = 5. Jobs account for a quarter of it.
    assert collect_sorted(
        points.rule_schedule(forecast_df, inputs, CALENDAR, RULES)
    ) == [
        ("BUSY", parse_date("2026-02-02"), 7, 14, 10.25, 26.25, 22.25),
        ("IDLE", parse_date("2026-01-01"), 7, 0, 1.28, 1.28, 1.28),
    ]


def test_queue_history_recomputes_status_each_week(spark):
    # With a level of 10 and demand of 1 unit/day, the status is ORDER NOW up to 10 units and ORDER SOON up to 24.
    weeks = CALENDAR.forward_origins[:6]
    key_schema = f"{ARTICLE_KEY} string, origin date"
    schedule_rows = [("A", week, 10, 7, 7) for week in weeks]
    schedule = make_df(
        spark,
        f"{key_schema}, level double, forecast double, horizon_days int",
        schedule_rows,
    )
    flow_values = [
        (10, None),
        (0.5, None),
        (None, 13.5),
        (14, None),
        (None, None),
        (-100, 25),
    ]
    flows = make_df(
        spark,
        f"{key_schema}, change double, on_order double",
        [("A", week, *flow) for week, flow in zip(weeks, flow_values)],
    )
    allocations = make_df(
        spark,
        f"{key_schema}, allocated double",
        [("A", weeks[4], 14.5), ("UNSCHEDULED", weeks[4], 1)],
    )
    history = queue.build_queue_history(schedule, flows, allocations, RULES)
    assert collect_sorted(
        history, F.month("period"), "status", "item_weeks", "mean_items"
    ) == [
        *[(1, "OK", 1, 0.2), (1, "ORDER NOW", 2, 0.4), (1, "ORDER SOON", 2, 0.4)],
        *[(2, "OK", 1, 1), (2, "ORDER NOW", 0, 0), (2, "ORDER SOON", 0, 0)],
    ]


def test_front_page_lists_lowest_headroom_articles_with_status_totals(spark):
    rows = [
        ("A", "OK", 3, 0),
        ("B", "OK", 2, 0),
        ("C", "OK", 3, 0),
        ("D", "ORDER NOW", 0, 5),
        ("E", "ORDER NOW", -1, 7),
    ]
    queue_df = make_df(
        spark,
        f"{ARTICLE_KEY} string, status string, headroom double, suggested_qty double",
        rows,
    )
    page = queue.front_page(
        queue_df.withColumn("available", F.lit(0)),
        queue_df.selectExpr(ARTICLE_KEY, "2 AS standard_cost"),
        RULES,
    )
    assert collect_sorted(
        page, "status", "place", ARTICLE_KEY, "status_items", "status_order_value"
    ) == [
        *[("OK", 1, "B", 3, 0), ("OK", 2, "A", 3, 0)],
        *[("ORDER NOW", 1, "E", 2, 24), ("ORDER NOW", 2, "D", 2, 24)],
    ]


def test_visible_requirements_include_booked_jobs_due_within_lead_time(spark):
    dates = {
        "booked_date": parse_date("2026-02-09"),
        "due_date": parse_date("2026-03-02"),
    }
    jobs = staged(
        spark, "production_orders", [job("J", "P", "2026-02-23", ordered=3) | dates]
    )
    requirements = make_df(
        spark,
        f"product_number string, {ARTICLE_KEY} string, qty_per_unit double",
        [("P", sku, 2) for sku in "ABC"],
    )
    lead_times = make_df(
        spark,
        f"{ARTICLE_KEY} string, corrected_lead_days double",
        [("A", 13), ("B", 14), ("C", 90)],
    )
    result_df = bills.compute_visible_requirements(
        jobs, requirements, lead_times, CALENDAR
    )
    assert collect_sorted(
        result_df, ARTICLE_KEY, F.day("origin"), "booked_units", "released_units"
    ) == [
        *[("A", 23, 6, 6), ("B", 16, 6, 0), ("B", 23, 6, 6)],
        *[("C", 9, 6, 0), ("C", 16, 6, 0), ("C", 23, 6, 6)],
    ]


def test_rolling_lead_time_requires_three_recent_receipts_and_is_forward_filled(spark):
    # The third non-rush receipt is posted on February 1, and the first is over 180 days old by April.
    receipts = [
        ("2025-09-01", 12, False),
        ("2026-01-01", 16, False),
        ("2026-01-12", 20, False),
        ("2026-01-01", 1, True),
    ]
    purchases = [
        make_po_line(f"P{lead}", "A", order_date, lead=lead, rush=rush)
        for order_date, lead, rush in receipts
    ]
    plan = InMemoryPlan(spark, item_master=[item("A")], purchase_orders=purchases)
    attributes = make_df(
        spark, f"{ARTICLE_KEY} string, corrected_lead_days double", [("A", 10)]
    )
    schema = f"{ARTICLE_KEY} string, phase string, origin date, h int, forecast double"
    forecasts = make_df(
        spark, schema, [("A", "forward", parse_date("2026-03-02"), 1, 14)]
    )
    result_df = orders.compute_rolling_lead_times(
        attributes, plan.purchases, forecasts, plan.records, CALENDAR, RULES, 3
    )
    assert collect_sorted(
        result_df, F.month("month_start"), "receipts", "lead_days", "level_shift"
    ) == [
        *[(1, 1, 10, 0), (2, 2, 10, 0), (3, 3, 16, 12)],
        *[(4, 2, 16, 0), (5, 2, 16, 0), (6, 2, 16, 0)],
    ]
