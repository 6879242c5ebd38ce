"""Example-based tests for post-go-live operations: controls, reconciliation, cycle counts and reviews."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tallybin.operators import ordering
from tallybin.operators.allotment import allocate_budget
from tallybin.operators.audit import controls
from tallybin.operators.policy import inbound, recalibration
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
    make_cycle_count,
)
from tests.support import parse_date, make_df, staged, collect_sorted
from tests.test_growth import track_scratch_row_counts

CALENDAR = DEFAULTS.calendar


def test_control_breaches_use_running_balance_in_entry_order(spark):
    entries = [
        ("OLD", "2025-06-01", "RECEIPT", 10, {}),
        ("A", "2026-01-01", "ISSUE", 10, {}),
        ("A", "2025-12-31", "ISSUE", 1, {"user_id": None}),
        ("A", "2026-03-01", "BACKFLUSH", -2, {}),
        ("A", "2026-02-01", "RECEIPT", 1, {"uom": "BOX"}),
        ("OLD", "2026-02-01", "RECEIPT", 1, {"uom": "BOX"}),
        ("A", "2026-02-01", "SCRAP", 1, {}),
        ("A", "2026-02-01", "ADJUST", 1, {"reason_code": "RECOUNT"}),
        ("A", "2026-02-01", "ADJUST", 1, {"reason_code": "COUNT"}),
        ("UNKNOWN", "2026-02-01", "ADJUST", -1, {"user_id": "RECV"}),
    ]
    plan = InMemoryPlan(
        spark,
        item_master=[item("A", uom="EA"), item("OLD", uom="BOX")],
        review_log=[merge("OLD", "A")],
        inventory_transactions=[
            make_posting(
                *entry, **{"txn_id": f"T{index}", "user_id": "ann"} | overrides
            )
            for index, (*entry, overrides) in enumerate(entries)
        ],
    )
    breaches_df = controls.find_control_breaches(
        plan.ledger, plan.records, CALENDAR
    ).drop("txn_date", "txn_type")
    assert collect_sorted(breaches_df) == [
        ("T3", "A", -3, True, False, False, False),
        ("T4", "A", -2, False, False, False, True),
        ("T8", "A", 0, False, True, False, False),
        ("T9", "UNKNOWN", -1, False, True, True, False),
    ]


def test_early_entry_does_not_trigger_sort_of_other_articles_history(
    large_spark, monkeypatch
):
    entries = [("EARLY", "2026-01-02", "ISSUE", 1)]
    entries += [
        (item_number, "2025-06-01", "RECEIPT", 1)
        for item_number in ("OLD", "IDLE", "UNKNOWN")
    ] * 100
    entries += [
        ("A", "2026-01-02", "ISSUE", 101),
        ("OLD", "2025-12-30", "ISSUE", 2),
        ("A", "2026-01-03", "ISSUE", 4),
    ]
    entries += [("UNKNOWN", "2026-01-03", "ISSUE", 105)]
    plan = InMemoryPlan(
        large_spark,
        item_master=[
            item(item_number) for item_number in ("EARLY", "A", "OLD", "IDLE")
        ],
        review_log=[merge("OLD", "A")],
        inventory_transactions=[
            make_posting(*entry, txn_id=f"T{n:03}", user_id="ann")
            for n, entry in enumerate(entries)
        ],
    )
    row_counts = track_scratch_row_counts(monkeypatch, ordering)
    breaches_df = controls.find_control_breaches(plan.ledger, plan.records, CALENDAR)
    assert collect_sorted(breaches_df, "txn_id", "balance_after") == [
        ("T000", -1),
        ("T301", -1),
        ("T303", -7),
        ("T304", -5),
    ]
    assert max(row_counts) < 10


def test_ledger_reconciliation_classifies_each_outcome(spark):
    shipped_line = {
        "line": 1,
        "item_number": "A",
        "ship_date": parse_date("2025-03-03"),
        "qty": 4.0,
    }
    plan = InMemoryPlan(
        spark,
        item_master=[item("A"), item("OLD"), item("B")],
        review_log=[merge("OLD", "A")],
        bill_of_materials=[
            ("PRD-1", "SUB-1", 2.0),
            ("SUB-1", "A", 0.1),
            ("PRD-1", "B", 1.0),
        ],
        production_orders=[
            job("JOB-1", "PRD-1", "2025-03-01", "2025-03-03", built=3),
            job("JOB-2", "PRD-1", "2025-03-01"),
        ],
        service_orders=[
            {"order_id": "SO-1"} | shipped_line,
            {"order_id": "SO-2"} | shipped_line | {"ship_date": None},
        ],
        purchase_orders=[
            make_po_line("PO-1", "OLD", "2025-03-01", lead=2, qty_received=5),
            make_po_line("PO-2", "MISC", "2025-03-01", lead=2, qty_received=5),
        ],
        inventory_transactions=[
            make_posting("A", "2025-03-03", "BACKFLUSH", 0.2, job_id="JOB-1"),
            make_posting("OLD", "2025-03-03", "ISSUE", -0.4, job_id="JOB-1"),
            make_posting("A", "2025-03-04", "ISSUE", 9, job_id="JOB-1", txn_id="twice"),
            make_posting("B", "2025-03-03", "ISSUE", 1, job_id="JOB-2"),
            make_posting("A", "2025-03-03", "ISSUE", 3, job_id="SO-1"),
            make_posting("A", "2025-03-03", "RECEIPT", 6, job_id="PO-1"),
            make_posting("A", "2025-03-03", "ISSUE", 7, job_id="PO-1"),
        ],
        posting_corrections=[make_correction("duplicate", "twice", "2025-11-01")],
    )
    assert collect_sorted(
        plan.ledger_reconciliation,
        "document_id",
        ARTICLE_KEY,
        "postings",
        "gap_qty",
        "outcome",
    ) == [
        ("JOB-1", "A", 2, 0, "matched"),
        ("JOB-1", "B", 0, -3, "unposted"),
        ("JOB-2", "B", 1, 1, "unexpected"),
        ("PO-1", "A", 1, 1, "over"),
        ("SO-1", "A", 1, -1, "under"),
    ]


def test_cycle_counts_are_scheduled_by_abc_class_and_spread_evenly_over_working_days(
    spark,
):
    records = [
        ("B-DUE", "B", "reliable"),
        ("B-LATER", "B", "reliable"),
        ("C-BAD", "C", "unreliable"),
    ]
    records += [
        ("C-LATER", "C", "uncertain"),
        *[(f"A-{index:02}", "A", "reliable") for index in range(22)],
    ]
    schema = "item_number string, abc string, reliability string, as_of date"
    count_dates = [
        ("B-DUE", "2026-01-15"),
        ("B-LATER", "2026-05-01"),
        ("B-LATER", "2026-07-01"),
    ]
    count_dates += [("C-BAD", "2026-06-30"), ("C-LATER", "2026-06-30")]
    counts_df = staged(
        spark, "cycle_counts", [make_cycle_count(*entry, 1) for entry in count_dates]
    )
    classified_df = make_df(
        spark, schema, [(*record, CALENDAR.as_of) for record in records]
    )
    schedule = collect_sorted(
        controls.plan_cycle_counts(classified_df, counts_df, CALENDAR, DEFAULTS.audit),
        "planned_date",
        "count_rank",
        "item_number",
    )
    assert Counter(item_number for *_, item_number in schedule) == {
        record[0]: {"A": 12, "B": 4, "C": 1}[record[1]] for record in records
    }
    first_counts = {
        item_number: (rank, planned_date.isoformat())
        for planned_date, rank, item_number in reversed(schedule)
    }
    # July has 24 counts over 23 working days, so two are scheduled per day. The fourth working day is Monday, July 6.
    assert (first_counts["C-BAD"], first_counts["A-00"], first_counts["A-05"]) == (
        (1, "2026-07-01"),
        (2, "2026-07-01"),
        (7, "2026-07-06"),
    )
    assert (first_counts["B-DUE"], first_counts["B-LATER"]) == (
        (24, "2026-07-16"),
        (23, "2026-08-18"),
    )
    assert first_counts["C-LATER"] == (23, "2027-06-16")


def test_budget_allocation_matches_sequential_greedy_allocation(large_spark):
    rng, requests, expected = random.Random(0), [], []
    for group, (size, budget) in enumerate(
        [(900, 2000), (40, 100), (40, 7), (5, -3), (3, 1e6)]
    ):
        remaining = budget
        for position in range(size):
            amount = rng.choice([0.1, 0.3, 2, 5, 30, 400])
            requests.append((group, position, amount, budget))
            if round(amount - remaining, 6) <= 0:
                expected.append((group, position))
                remaining -= amount
    requests_df = make_df(
        large_spark, "group int, place int, amount double, left double", requests
    )
    assert collect_sorted(allocate_budget(requests_df, 6)) == expected


def test_po_lines_are_deferred_latest_first_within_surplus(spark):
    def make_open_line(
        po_id, qty, promised_date, item_number="A", order_date="2026-04-01", **fields
    ):
        return make_po_line(
            po_id,
            item_number,
            order_date,
            qty,
            status="OPEN",
            promised_date=promised_date and parse_date(promised_date),
            **fields,
        )

    plan = InMemoryPlan(
        spark,
        item_master=[item("A"), item("LINE")],
        purchase_orders=[
            make_open_line("P1", 60, "2026-09-01"),
            make_open_line("P2", 35, "2026-08-01", qty_received=5),
            make_open_line("P3", 30, "2026-08-01"),
            make_open_line("P4", 1, "2026-07-20", rush=True),
            make_open_line("P5", 20, "2026-07-08"),
            make_open_line("P6", 1, "2026-07-07"),
            make_open_line("P7", 1, None),
            make_open_line("P8", 1, "2026-09-01", "LINE"),
            make_open_line("STALE", 1, "2026-09-01", order_date="2026-03-31"),
            make_open_line("UNQUEUED", 1, "2026-09-01", "OTHER"),
        ],
    )
    schema = f"{ARTICLE_KEY} string, criticality string, surplus double"
    surplus_df = make_df(spark, schema, [("A", "service", 50), ("LINE", "line", 9)])
    rescheduled_df = inbound.reschedule_inbound(
        plan.purchases, plan.records, surplus_df, CALENDAR, DEFAULTS.policy
    )
    assert collect_sorted(
        rescheduled_df, "po_id", "decision", "surplus_after", "new_promised_date"
    ) == [
        ("P1", "needed", 50, parse_date("2026-09-01")),
        ("P2", "defer", 20, parse_date("2026-08-29")),
        ("P3", "needed", 20, parse_date("2026-08-01")),
        ("P4", "rush", 20, parse_date("2026-07-20")),
        ("P5", "defer", 0, parse_date("2026-08-05")),
        ("P6", "imminent", 0, parse_date("2026-07-07")),
        ("P7", "imminent", 0, None),
        ("P8", "critical", 9, parse_date("2026-09-01")),
    ]


@pytest.mark.parametrize("raw", ["base_forecast", "model_forecast"])
def test_recalibration_replaces_holdout_year_with_live_errors(spark, raw):
    past_origin = parse_date("2026-02-02")
    today = parse_date("2026-06-29")
    rows = [
        ("A", "smooth", "test", parse_date("2025-06-02"), 1.1, 10, 99),
        ("A", "smooth", "forward", past_origin, 1.1, 10, 12),
        ("B", "smooth", "forward", past_origin, 1.1, 10, 18),
        ("A", "smooth", "forward", today, 1.1, 4, None),
        ("C", "lumpy", "forward", today, 0.5, 4, None),
    ]
    schema = f"{ARTICLE_KEY} string, segment string, phase string, origin date, bias_factor double, {raw} double, actual double"
    recalibrated_df = recalibration.recalibrate_forecasts(
        make_df(spark, schema, rows), today
    )
    assert collect_sorted(
        recalibrated_df, "phase", ARTICLE_KEY, "old_bias", "bias_factor", "forecast"
    ) == [
        ("forward", "A", 1.1, 1.5, 6),
        ("forward", "C", 0.5, 0.5, 2),
        ("test", "A", 1.1, 1.5, 15),
        ("test", "B", 1.1, 1.5, 15),
    ]


def test_large_fractional_usage_totals_are_bit_identical_across_partitionings(
    spark, large_spark
):
    rng = random.Random(0)
    amounts = [round(rng.choice([1e-3, 1, 1e9]) * rng.random(), 6) for _ in range(3000)]
    assert (
        len(
            {
                float(np.add.accumulate(quantities)[-1])
                for quantities in (amounts, sorted(amounts))
            }
        )
        == 2
    )

    def compute_totals(session, quantities, num_partitions):
        postings = [make_posting("A", "2025-03-03", "ISSUE", qty) for qty in quantities]
        estimate = make_finding("UNRECORDED", "A", amount=0.7)
        plan = InMemoryPlan(
            session,
            item_master=[item("A")],
            inventory_transactions=postings,
            review_log=[estimate],
        )
        plan.use(ledger=plan.ledger.repartition(num_partitions))
        return (
            collect_sorted(plan.weekly_usage, "units")[0]
            + collect_sorted(plan.monthly_usage, "raw_units", "clean_units")[0]
        )

    baseline = compute_totals(spark, amounts, 1)
    assert (
        baseline
        == compute_totals(spark, sorted(amounts), 7)
        == compute_totals(large_spark, amounts[::-1], 3)
    )
    assert baseline[1] == pytest.approx(math.fsum(amounts), rel=3e-16)
