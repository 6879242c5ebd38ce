"""Hand-calculated examples for costs, data cleanup, job component demand and forecast errors."""

from dataclasses import replace

import pytest
from pytest import approx

from tallybin.operators.forecast import monitoring
from tallybin.operators.warehouse import bills, purchasing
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
    make_position,
    make_posting,
    make_cycle_count,
)
from tests.support import parse_date, make_df, staged, collect_sorted

FORECASTS_SCHEMA = f"""{ARTICLE_KEY} string, origin date, phase string, h int, segment string,
    forecast double, base_forecast double, actual double"""


def test_missing_cost_uses_class_median_and_cause_is_first_matching_error(spark):
    costs = {"MAIN": 2.0, "COPY": 4.0, "BLANK": None}
    plan = InMemoryPlan(
        spark,
        item_master=[
            *(item(*entry) for entry in costs.items()),
            item("DEAR", 100.0, item_class="Y", uom="EA", purchase_uom="BOX"),
            item("LONE", None, item_class="Z"),
            item("NO CLASS", None, item_class=None),
        ],
        inventory_transactions=[
            make_posting("MAIN", "2025-01-01", "RECEIPT", 1, txn_id="T1")
        ],
        posting_corrections=[
            make_correction("wrong_item", "T1", "2025-02-01", "MAIN -> LONE")
        ],
        review_log=[
            merge("COPY", "MAIN"),
            *(make_finding("UNRECORDED", sku) for sku in ("COPY", "DEAR", "BLANK")),
        ],
    )
    assert collect_sorted(
        plan.item_cost_causes, "item_number", "unit_cost", "cost_source", "cause"
    ) == [
        ("BLANK", 3, "class", "unrecorded"),
        ("COPY", 4, "own", "duplicate_record"),
        ("DEAR", 100, "own", "uom"),
        ("LONE", 4, "overall", "wrong_item"),
        ("MAIN", 2, "own", "duplicate_record"),
        ("NO CLASS", 4, "overall", "none"),
    ]


def test_generic_spend_uses_ordered_qty_and_fragmented_spend_uses_received_qty(spark):
    plan = InMemoryPlan(
        spark,
        purchase_orders=[
            make_po_line(
                "P1",
                "MISC",
                "2025-01-01",
                10,
                2.0,
                lead=1,
                qty_received=8,
                supplier_id="ALIAS",
            ),
            make_po_line("P2", "NONSTOCK", "2025-12-31", 5, supplier_id="ALIAS"),
            make_po_line(
                "P3",
                "A",
                "2025-06-01",
                100,
                lead=1,
                qty_received=100,
                supplier_id="MAIN",
            ),
            make_po_line("P4", "A", "2025-06-01", 7, lead=1, supplier_id="OTHER"),
            make_po_line(
                "P5",
                "MISC",
                "2024-12-31",
                1000,
                lead=5,
                qty_received=1000,
                supplier_id="ALIAS",
            ),
        ],
        review_log=[
            *(
                make_finding("SUPPLIER_ALIAS", alias, target="MAIN")
                for alias in ("ALIAS", "SECOND")
            ),
            make_finding("SUPPLIER_ALIAS", "OTHER"),
            make_finding("FREE_TEXT", "P1", line=1, verdict="confirmed"),
            make_finding("FREE_TEXT", "P2", line=1, verdict="rejected"),
        ],
    )
    assert collect_sorted(plan.misattributed_spend) == [
        ("alias", 1, 16),
        ("fragmented", 2, 116),
        ("generic", 2, 25),
        ("generic_confirmed", 1, 20),
        ("received", 3, 116),
    ]


def test_exposure_separates_dead_items_from_live_items_with_missing_fields(spark):
    pack_fields = {
        "uom": "EA",
        "purchase_uom": "BOX",
        "reorder_point": 1.0,
        "primary_supplier_id": "S",
    }
    plan = InMemoryPlan(
        spark,
        item_master=[
            item("DEAD", 3.0, reorder_point=10.0),
            item("BLANK", None),
            item("GONE", None),
        ]
        + [item(sku, 3.0, **pack_fields) for sku in ("EMPTY", "STOCKED")],
        inventory_transactions=[
            make_posting(sku, "2025-01-01", "RECEIPT", 4)
            for sku in ("BLANK", "STOCKED")
        ],
        purchase_orders=[
            make_po_line(
                "P1", "DEAD", "2023-01-01", 5, 2.0, status="OPEN", qty_received=1
            ),
            make_po_line("P2", "BLANK", "2026-01-01", 7, status="OPEN"),
        ],
        review_log=[make_finding("DEAD_ITEM", sku) for sku in ("DEAD", "GONE")],
    )
    assert collect_sorted(plan.master_exposure) == [
        ("blank_cost", 1, 12),
        ("blank_point", 1, None),
        ("blank_supplier", 1, None),
        ("dead_purchases", 1, 10),
        ("dead_with_point", 1, 30),
        ("open_lines", 2, 15),
        ("phantom_lines", 1, 8),
        ("uom_empty", 1, None),
    ]


def test_in_year_posting_errors_are_valued_at_posted_item_cost(spark):
    postings = [
        ("A", "2025-01-01", -3),
        ("A", "2025-12-31", 100),
        ("A", "2025-06-01", 4),
        ("A", "2026-01-01", 50),
    ]
    postings += [("UNKNOWN", "2025-06-01", 9)]
    in_year = {"event_date": parse_date("2025-03-01")}
    plan = InMemoryPlan(
        spark,
        item_master=[item("A", 2.0), item("B", 70.0)],
        inventory_transactions=[
            make_posting(sku, txn_date, "ISSUE", qty, txn_id=f"T{i}")
            for i, (sku, txn_date, qty) in enumerate(postings)
        ],
        posting_corrections=[
            make_correction("wrong_item", "T0", "2026-02-01", "A -> B"),
            make_correction("quantity", "T1", "2026-02-01", "100 -> 10"),
            *(
                make_correction("duplicate", txn_id, "2026-02-01")
                for txn_id in ("T2", "T3", "T4")
            ),
        ],
        purchase_orders=[
            make_po_line(f"P{lag}", "A", "2025-03-01", lead=lag) for lag in (1, 4)
        ],
        review_log=[
            make_finding(
                "UNRECORDED", "A", line=1, amount=5.0, verdict="BACKFLUSH", **in_year
            ),
            make_finding(
                "UNRECORDED", "A", line=2, amount=-5.0, verdict="BACKFLUSH", **in_year
            ),
            make_finding("UNRECORDED", "B", line=1, amount=1.0, **in_year),
            *(
                make_finding("LATE_RECEIPT", po_number, line=1, **in_year)
                for po_number in ("P1", "P4")
            ),
        ],
    )
    assert collect_sorted(plan.posting_error_value) == [
        ("duplicate", 2, 2, 8, None, None),
        ("late_receipt", 2, 1, None, 2.5, 4),
        ("quantity", 1, 1, 180, None, None),
        ("unrecorded_backflush", 1, 1, 10, None, None),
        ("unrecorded_other", 1, 1, 70, None, None),
        ("wrong_item", 1, 1, 6, None, None),
    ]


def test_cost_of_errors_separates_measured_and_estimated_amounts(spark):
    movements = [
        ("2024-10-21", "ISSUE", 35),
        ("2024-10-22", "ISSUE", 365),
        ("2025-10-21", "RECEIPT", 600),
    ]
    counts = [("2023-01-01", 97), ("2026-01-01", 101)]
    plan = InMemoryPlan(
        spark,
        item_master=[item("A", 2.0), item("LOW", 9.0)],
        inventory_transactions=[
            make_posting("A", *row)
            for row in (*movements, ("2025-10-22", "RECEIPT", 999))
        ],
        cycle_counts=[
            *(make_cycle_count("A", *row) for row in counts),
            make_cycle_count("A", "2025-01-01", 0, 9, "ANNUAL"),
        ],
    )
    expedite_rows = [
        ("stale_lead_time", 10, 1),
        ("phantom_on_order", 20, 2),
        ("untracked", 40, 4),
        ("all", 70, 7),
    ]
    plan.use(
        parameter_recommendations=make_df(
            spark, "item_number string, new_reorder_point int", [("A", 25), ("LOW", 5)]
        ),
        expedite_costs=make_df(
            spark, "cause string, freight double, premium double", expedite_rows
        ),
        redundant_purchases=make_df(spark, "line_value double", [(100,), (200,)]),
        adjustment_value=make_df(
            spark,
            "cause string, written_down double, written_up double",
            [("unrecorded", 9, 2), ("uom", 50, 0)],
        ),
        working_capital_gap=make_df(
            spark, "cause string, net double", [("all", -8), ("uom", 3)]
        ),
    )
    # Of the 200 units on hand, 25 cover the reorder point and 75 are normal supply, leaving 100 in excess.
    assert collect_sorted(plan.cost_of_errors) == [
        approx((33, 300, 7, 340, 200, 44, 26_600, 26_644, -8, 6, 2))
    ]


def test_rush_premium_is_line_cost_above_usual_item_price(spark):
    plan = InMemoryPlan(
        spark,
        purchase_orders=[
            *(
                make_po_line(f"P{price}", "A", "2025-01-31", 1, price, freight=9.0)
                for price in (2.0, 4.0)
            ),
            make_po_line("DEAR", "A", "2025-02-01", 10, 5.0, rush=True, freight=7.0),
            make_po_line("CHEAP", "A", "2025-02-02", 10, 1.0, rush=True),
            make_po_line("FIRST", "B", "2025-02-03", 1, 40.0, rush=True, freight=1.0),
        ],
    )
    assert collect_sorted(
        purchasing.compute_purchasing_kpis(plan.purchases, plan.rush_lines)
    ) == [
        (parse_date("2025-01-01"), 2, 6, 0, 0, 0, 0),
        (parse_date("2025-02-01"), 3, 100, 3, 8, 20, 28),
    ]


def test_cleanup_fills_missing_fields_of_live_items_from_purchase_history(spark):
    purchases = [
        ("2024-01-01", 1.0, "S2"),
        ("2024-02-01", 2.0, "S1"),
        ("2024-03-01", 3.0, None),
    ]
    incomplete_skus = ("BLANK", "GONE", "KEPT")
    plan = InMemoryPlan(
        spark,
        item_master=[
            *(item(sku, None) for sku in incomplete_skus),
            item("FULL", primary_supplier_id="S9", uom_conversion=6.0),
        ],
        purchase_orders=[
            make_po_line(
                sku + order_date, sku, order_date, price=price, supplier_id=supplier
            )
            for sku in (*incomplete_skus, "FULL")
            for order_date, price, supplier in purchases
        ],
        review_log=[
            make_finding("DEAD_ITEM", "GONE", verdict="DEACTIVATED"),
            make_finding("DEAD_ITEM", "KEPT", verdict="KEPT"),
            *(
                make_finding("UOM_FACTOR", sku, amount=12.0)
                for sku in (*incomplete_skus, "FULL")
            ),
        ],
    )
    columns = (
        "item_number",
        "status",
        "standard_cost",
        "primary_supplier_id",
        "uom_conversion",
    )
    assert collect_sorted(plan.cleaned_master, *columns) == [
        ("BLANK", "ACTIVE", 3, "S1", 12),
        ("FULL", "ACTIVE", 1, "S9", 6),
        ("GONE", "INACTIVE", None, None, None),
        ("KEPT", "ACTIVE", None, None, None),
    ]


def test_reconciliation_prefers_spreadsheet_only_if_strictly_closer_to_latest_count(
    spark,
):
    notes = {
        "SAME": "about 10",
        "CLOSER": "20 or 30",
        "TIED": "20",
        "UNSEEN": "1,200",
        "VAGUE": "plenty",
    }
    counts = [
        ("CLOSER", "2025-01-01", 10),
        ("CLOSER", "2025-02-01", 16),
        ("TIED", "2025-02-01", 15),
    ]
    plan = InMemoryPlan(
        spark,
        item_master=list(map(item, notes)),
        inventory_transactions=[
            make_posting(sku, "2025-01-01", "RECEIPT", 10) for sku in notes
        ],
        buyer_spreadsheet=[(sku.lower(), note) for sku, note in notes.items()],
        cycle_counts=[make_cycle_count(*row) for row in counts],
        review_log=[make_finding("NICKNAME", sku.lower(), target=sku) for sku in notes],
    )
    assert collect_sorted(
        plan.spreadsheet_reconciliation, "item_ref", "sheet_qty", "outcome", "next_step"
    ) == [
        ("closer", 20, "spreadsheet", "correct erp"),
        ("same", 10, "agree", "none"),
        ("tied", 20, "erp", "update sheet"),
        ("unseen", 1, "uncounted", "none"),
        ("vague", None, "unmatched", "none"),
    ]


@pytest.fixture(scope="module")
def shop(spark) -> InMemoryPlan:
    """Build a plan whose product needs seven bolts: one under a duplicate SKU and three in each of two subassemblies."""
    issues = [
        ("BOLT", "J1"),
        ("COPY", "J1"),
        ("GLUE", "J1"),
        ("BOLT", "J6"),
        ("GLUE", "SO-1"),
        ("GLUE", None),
    ]
    return InMemoryPlan(
        spark,
        item_master=list(map(item, ("BOLT", "COPY", "GLUE"))),
        bill_of_materials=[
            ("PRD-1", "SUB-1", 2.0),
            ("SUB-1", "BOLT", 3.0),
            ("PRD-1", "COPY", 1.0),
        ],
        production_orders=[
            job("J1", "PRD-1", "2025-12-01", "2025-12-31", 5, 2),
            job("J2", "PRD-1", "2025-12-01", "2026-01-01", 5, 3),
            job("J3", "PRD-1", "2026-06-30", None, 10, 4),
            job("J4", "PRD-1", "2026-07-01", None, 100),
            job("J5", "PRD-1", "2026-06-01", "2026-06-30", 1000),
            job("J6", "PRD-2", "2025-12-01", "2025-12-15", 1, 1),
        ],
        inventory_transactions=[
            make_posting(sku, "2025-12-02", "ISSUE", 1, job_id=job_id)
            for sku, job_id in issues
        ],
        review_log=[
            merge("COPY", "BOLT"),
            make_finding("BOM_CHANGE", "SUB-1", line=1, target="GLUE", amount=0.5),
        ],
    )


def test_demand_uses_completed_qty_and_released_jobs_allocate_full_order_qty(shop):
    demand = collect_sorted(
        bills.compute_component_demand(shop.jobs, shop.article_bills)
    )
    assert demand == [
        ("BOLT", parse_date("2025-12-01"), 14, 1),
        ("BOLT", parse_date("2026-01-01"), 21, 1),
    ]
    assert collect_sorted(shop.job_allocations) == [("BOLT", 70, 1)]


def test_backflush_misses_omitted_component_until_bom_is_corrected(shop):
    assert collect_sorted(shop.backflush_gap) == [
        ("J1", "BOLT", 14, 14, 0),
        ("J1", "GLUE", 2, 0, 2),
        ("J2", "BOLT", 21, 21, 0),
        ("J2", "GLUE", 3, 3, 0),
    ]


def test_flags_issues_whose_article_is_not_in_product_bom(shop):
    off_bom_df = bills.find_off_bom_issues(
        shop.ledger, shop.jobs, shop.article_bills, shop.records
    )
    assert collect_sorted(off_bom_df, "item_number", "job_id") == [
        ("BOLT", "J6"),
        ("GLUE", "J1"),
    ]


def test_forward_accuracy_scores_only_matured_forecasts_and_omits_small_segments(spark):
    rows = [
        ("A", parse_date("2025-03-03"), "test", 1, "smooth", 11, 0, 10),
        ("B", parse_date("2025-03-03"), "test", 1, "lumpy", 3, 0, 10),
        ("A", parse_date("2026-01-05"), "forward", 1, "smooth", 14, 20, 10),
        ("A", parse_date("2026-01-12"), "forward", 1, "smooth", 8, 10, 10),
        ("B", parse_date("2026-01-05"), "forward", 1, "lumpy", 10, 20, 20),
        ("B", parse_date("2026-01-12"), "forward", 1, "lumpy", 500, 500, None),
    ]
    accuracy_df = monitoring.forward_accuracy(
        make_df(spark, FORECASTS_SCHEMA, rows),
        replace(DEFAULTS.monitoring, min_segment_rows=2),
    )
    assert collect_sorted(accuracy_df.drop("period")) == [
        ("all", 4, 3, 0.4, 0.25, -0.2, 0.4),
        ("smooth", 2, 2, 0.3, 0.5, 0.1, 0.1),
    ]


def test_forecast_is_prorated_to_elapsed_days(spark):
    rows = [
        (article, parse_date("2026-06-22"), "forward", 2, "smooth", 28, 0, None)
        for article in ("WATCHED", "OTHER")
    ]
    demand = {"2026-06-21": 100.0, "2026-06-22": 5.0, "2026-06-30": 7.0}
    positions_df = staged(
        spark,
        "daily_positions",
        [make_position("WATCHED", day, demand=units) for day, units in demand.items()],
    )
    bias_df = monitoring.compute_prorated_bias(
        make_df(spark, FORECASTS_SCHEMA, rows), positions_df, DEFAULTS.calendar
    )
    assert collect_sorted(bias_df) == [("smooth", 1, 18, 12, 0.5)]
