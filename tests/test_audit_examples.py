"""Tests for audit rules and scorecards against hand-calculated results, covering both sides of every threshold."""

from pytest import approx

from tallybin.operators.audit import postings
from tests.plant import (
    InMemoryPlan,
    make_finding,
    item,
    make_po_line,
    merge,
    make_posting,
    make_cycle_count,
)
from tests.support import parse_date, make_df, staged, collect_sorted


def test_dead_records_have_at_most_one_movement_and_no_purchases_in_two_years(spark):
    movement_dates = {
        "ONCE": ["2024-06-01"],
        "TWICE": ["2023-12-31", "2025-12-31"],
        "OUTSIDE": ["2023-12-30", "2026-01-01"],
    }
    plan = InMemoryPlan(
        spark,
        item_master=[
            *map(item, (*movement_dates, "IDLE", "BOUGHT", "EARLIER")),
            item("LOWER", status="active"),
        ],
        inventory_transactions=[
            make_posting(item_number, txn_date, "ADJUST", 1)
            for item_number in movement_dates
            for txn_date in movement_dates[item_number]
        ],
        purchase_orders=[
            make_po_line("P1", "BOUGHT", "2023-12-31", status="CANCELLED"),
            make_po_line("P2", "EARLIER", "2023-12-30"),
        ],
        review_log=[make_finding("DEAD_ITEM", "IDLE", verdict="KEPT")],
    )
    assert collect_sorted(
        plan.dead_records,
        "item_number",
        "movements_24m",
        "has_stray_posting",
        "disposition",
    ) == [
        ("EARLIER", 0, False, "DEACTIVATED"),
        ("IDLE", 0, False, "KEPT"),
        ("ONCE", 1, True, "DEACTIVATED"),
        ("OUTSIDE", 0, True, "DEACTIVATED"),
    ]


def test_reorder_point_is_stale_only_if_off_by_5_units_and_30_percent(spark):
    # Inputs: usage, lead time, current reorder point. Expected: new reorder point, new safety stock, is_stale.
    cases = {
        "FAR": (10_800, 10, 86.0, 113, 13, True),
        "FIVE OFF": (360, 3, 0.0, 5, 2, True),
        "FOUR OFF": (360, 3, 1.0, 5, 2, False),
        "HALF": (270, 10, 4.0, 4, 2, False),
        "NEAR": (10_800, 10, 87.0, 113, 13, False),
        "NO LEAD": (1080, 0, None, 27, 6, True),
    }
    items = [
        item(item_number, master_lead_time_days=case[1], reorder_point=case[2])
        for item_number, case in cases.items()
    ]
    plan = InMemoryPlan(
        spark,
        item_master=[*items, item("UNUSED")],
        inventory_transactions=[
            make_posting(item_number, "2024-01-01", "ISSUE", case[0])
            for item_number, case in cases.items()
        ],
    )
    actual = collect_sorted(
        plan.parameter_recommendations,
        "item_number",
        "new_reorder_point",
        "new_safety_stock",
        "is_stale",
    )
    assert actual == [(item_number, *case[3:]) for item_number, case in cases.items()]


def test_duplicate_items_exclude_dead_records_and_rejected_merges(spark):
    rejected_merge = merge("OTHER", "MAIN") | {"verdict": "REJECT"}
    plan = InMemoryPlan(
        spark,
        item_master=list(map(item, ("MAIN", "COPY", "OTHER", "DEAD"))),
        inventory_transactions=[
            make_posting("COPY", "2024-01-01", txn_type, qty)
            for txn_type, qty in (("ISSUE", -3), ("BACKFLUSH", 4), ("SCRAP", 9))
        ],
        review_log=[
            *(merge(item_number, "MAIN") for item_number in ("COPY", "OTHER", "DEAD")),
            rejected_merge,
        ]
        + [make_finding("DEAD_ITEM", "DEAD")],
    )
    assert collect_sorted(plan.duplicate_items) == [
        ("COPY", "MAIN", 2, False, 7),
        ("MAIN", "MAIN", 2, True, 0),
    ]


def test_completeness_check_accepts_zero_empty_string_and_convertible_uom(spark):
    valid_fields = {
        "cost": 0.0,
        "reorder_point": 0.0,
        "primary_supplier_id": "",
        "uom": "EA",
    }
    overrides_by_item = {
        "CONVERTED": {"purchase_uom": "BOX", "uom_conversion": 10.0},
        "COST": {"cost": None},
        "POINT": {"reorder_point": None},
        "SOUND": {},
        "SUPPLIER": {"primary_supplier_id": None},
        "UNITS": {"purchase_uom": "ea"},
    }
    incomplete_df = InMemoryPlan(
        spark,
        item_master=[
            item(item_number, **valid_fields | overrides)
            for item_number, overrides in overrides_by_item.items()
        ],
    ).incomplete_items
    assert collect_sorted(
        incomplete_df, "item_number", *incomplete_df.columns[-4:]
    ) == [
        ("COST", True, False, False, False),
        ("POINT", False, True, False, False),
        ("SUPPLIER", False, False, True, False),
        ("UNITS", False, False, False, True),
    ]


def test_used_component_without_direct_bom_entry_is_an_omission(spark):
    used_components = ("LISTED", "NESTED", "NESTED", None)
    plan = InMemoryPlan(
        spark,
        bill_of_materials=[
            ("PRD", "LISTED"),
            ("PRD", "LISTED"),
            ("PRD", "SUB"),
            ("SUB", "NESTED"),
        ],
        review_log=[
            make_finding("BOM_CHANGE", "PRD", line=line, target=component)
            for line, component in enumerate(used_components)
        ],
    )
    assert collect_sorted(plan.bom_omissions, "review_id", "component_item") == [
        (1, "NESTED"),
        (2, "NESTED"),
    ]


def test_supplier_matching_ignores_case_punctuation_and_one_legal_suffix(spark):
    names = (
        "VEL-MORA",
        "Vel Mora, Inc.",
        "Velmora Co Ltd",
        "Zorco",
        "Zor 3",
        "工厂",
        "商店",
        None,
        None,
    )
    plan = InMemoryPlan(
        spark, supplier_master=[(f"S{i}", name) for i, name in enumerate(names)]
    )
    actual = collect_sorted(
        plan.fragmented_suppliers, "supplier_id", "name_norm", "record_count"
    )
    assert actual == [
        ("S0", "velmora", 2),
        ("S1", "velmora", 2),
        ("S3", "zor", 2),
        ("S4", "zor", 2),
    ]


def test_three_recent_write_offs_are_chronic_and_unrecorded_usage_requires_a_finding(
    spark,
):
    adjustments = {
        "HIDDEN": [
            ("2023-05-01", -1, "LOST"),
            ("2024-12-31", -2, None),
            ("2025-03-01", -4, "adj"),
        ]
        + [
            ("2026-05-01", -18, "LOST"),
            ("2025-04-01", -7, "COUNT"),
            ("2025-04-02", 5, "FOUND"),
        ],
        "LISTED": [(f"2025-0{month}-01", -4, "LOST") for month in (1, 2, 3)],
        "RARE": [
            ("2024-12-30", -1, "LOST"),
            ("2025-01-01", -1, "LOST"),
            ("2025-02-01", -3, "VAR"),
        ]
        + [("2025-03-01", -1, "CYCLE")],
    }
    plan = InMemoryPlan(
        spark,
        item_master=[item(item_number, 2.5) for item_number in (*adjustments, "COPY")],
        inventory_transactions=[
            make_posting(item_number, txn_date, "ADJUST", qty, reason_code=reason)
            for item_number in adjustments
            for txn_date, qty, reason in adjustments[item_number]
        ],
        bill_of_materials=[("PRD", "COPY", 1.0)],
        review_log=[
            merge("COPY", "LISTED"),
            make_finding("UNRECORDED", "HIDDEN"),
            make_finding("UNRECORDED", "RARE"),
        ],
    )
    assert collect_sorted(plan.chronic_adjustments) == [
        ("HIDDEN", 3, -24, 2, "BOM omission", 60, True),
        ("LISTED", 3, -12, 1, None, 30, False),
    ]
    assert collect_sorted(
        plan.suspect_adjustments, "item_number", "qty", "is_catch_all", "is_unrecorded"
    ) == [
        ("HIDDEN", -18, False, True),
        ("HIDDEN", -7, True, False),
        ("HIDDEN", -4, False, True),
        ("HIDDEN", -2, True, True),
        ("HIDDEN", -1, False, True),
        ("RARE", -3, True, False),
    ]


def test_detects_outliers_above_and_below_median_per_item_and_type(spark):
    quantities = {
        "ISSUE": [10] * 5 + [15, -16],
        "RECEIPT": [1, 96, 98, 102, 104, 106],
        "BACKFLUSH": [1, 1000],
    }
    quantities["ADJUST"] = [1, 1, 1000]
    ledger = [
        make_posting("A", "2024-01-01", txn_type, qty)
        for txn_type in quantities
        for qty in quantities[txn_type]
    ]
    plan = InMemoryPlan(spark, inventory_transactions=ledger)
    actual = collect_sorted(
        postings.find_quantity_outliers(plan.ledger, plan.settings.audit),
        "qty",
        "median_qty",
        "mad",
        "score",
    )
    assert actual == [
        (-16, 10, 0, approx(0.6745 * 6)),
        (1, 100, 4, approx(-0.6745 * 99 / 4)),
    ]


def test_latest_finding_applies_per_po_line(spark):
    plan = InMemoryPlan(
        spark,
        purchase_orders=[
            make_po_line("P1", item_number, "2025-03-01", lead=2, line=line)
            for line, item_number in enumerate(("MISC", "NONSTOCK", "misc"), 1)
        ],
        review_log=[
            make_finding(
                "FREE_TEXT", "P1", line=1, target="A", amount=0.5, verdict="rejected"
            ),
            make_finding(
                "FREE_TEXT", "P1", line=1, target="B", amount=0.9, verdict="confirmed"
            ),
            make_finding(
                "LATE_RECEIPT", "P1", line=2, event_date=parse_date("2025-02-28")
            ),
            make_finding("LATE_RECEIPT", "P1", line=3),
            make_finding(
                "LATE_RECEIPT", "P1", line=4, event_date=parse_date("2025-02-28")
            ),
        ],
    )
    free_text_lines = collect_sorted(
        plan.free_text_purchases,
        "line",
        "probable_item_number",
        "confidence",
        "confirmation",
    )
    assert free_text_lines == [(1, "B", 0.9, "confirmed"), (2, None, None, None)]
    late_receipts = collect_sorted(
        plan.batched_receipts, "line", "posted_weekday", "lag_days"
    )
    assert late_receipts == [(2, "Monday", 3), (3, "Monday", None)]


def test_po_lines_should_close_after_90_days_and_production_orders_once_built(spark):
    orders = {
        "J1": ("2025-12-30", 0, "OPEN"),
        "J2": ("2025-12-31", 2, "OPEN"),
        "J3": ("2025-01-01", 5, "COMPLETED"),
    }
    plan = InMemoryPlan(
        spark,
        purchase_orders=[
            make_po_line("P1", "A", "2025-10-01", 10, 2.0, status="OPEN"),
            make_po_line(
                "P2", "A", "2025-10-02", 10, 2.0, status="OPEN", qty_received=12
            ),
            make_po_line("P3", "A", "2025-10-01"),
        ],
        production_orders=[
            {
                "order_id": order_id,
                "due_date": parse_date(due_date),
                "qty_ordered": 5,
                "qty_completed": qty_completed,
                "status": status,
            }
            for order_id, (due_date, qty_completed, status) in orders.items()
        ],
    )
    assert collect_sorted(
        plan.open_documents,
        "document_id",
        "open_qty",
        "open_value",
        "is_flagged",
        "should_close",
    ) == [
        ("J1", 5, None, True, False),
        ("J2", 3, None, False, True),
        ("P1", 10, 20, True, True),
        ("P2", -2, 0, True, False),
    ]


def test_supplier_performance_aggregates_received_lines_across_aliases(spark):
    common_fields = {"promised_date": parse_date("2025-01-11"), "supplier_id": "S1"}
    plan = InMemoryPlan(
        spark,
        supplier_master=[("S1", "Velmora", "MILL")],
        purchase_orders=[
            make_po_line(
                "P1",
                "A",
                "2025-01-01",
                price=3.0,
                lead=10,
                qty_received=2,
                **common_fields,
            ),
            make_po_line(
                "P2",
                "A",
                "2025-01-01",
                price=1.0,
                lead=11,
                qty_received=4,
                rush=True,
                **common_fields,
            ),
            make_po_line("P3", "A", "2025-01-01", lead=31, supplier_id="S2"),
            make_po_line("P4", "A", "2025-01-01", **common_fields),
        ],
        review_log=[make_finding("SUPPLIER_ALIAS", "S2", target="S1")],
    )
    assert collect_sorted(plan.supplier_performance) == [
        ("S1", "Velmora", "MILL", 3, 11, approx(27), 1 / 3, 1 / 3, 10)
    ]


def test_converts_only_receipts_in_non_stock_uom_and_prefers_reviewed_factor(spark):
    movements = [
        ("RECEIPT", 2, "BOX"),
        ("RECEIPT", 5, "EA"),
        ("RECEIPT", 1, None),
        ("ISSUE", 30, "BOX"),
    ]
    conversions = {"FILED": 20.0, "PLAIN": None, "REVIEWED": 20.0}
    plan = InMemoryPlan(
        spark,
        item_master=[
            item(item_number, uom="EA", uom_conversion=factor)
            for item_number, factor in conversions.items()
        ],
        inventory_transactions=[
            make_posting(item_number, "2025-01-01", txn_type, qty, uom=uom)
            for item_number in conversions
            for txn_type, qty, uom in movements
        ],
        review_log=[
            make_finding("UOM_FACTOR", "REVIEWED", amount=50.0),
            make_finding("UOM_FACTOR", "FILED"),
        ],
    )
    assert collect_sorted(plan.stock_unit_balance) == [
        ("FILED", 20, -22, 1, 16),
        ("PLAIN", 1, -22, 1, 0),
        ("REVIEWED", 50, -22, 1, 76),
    ]


def test_master_scorecard_before_and_after_cleanup(spark):
    def make_item_master(**values_by_item):
        fields = ("master_lead_time_days", "reorder_point", "primary_supplier_id")
        active_items = [
            item(item_number, **dict(zip(fields, values)))
            for item_number, values in values_by_item.items()
        ]
        return [*active_items, item("GONE"), item("KEPT")]

    plan = InMemoryPlan(
        spark,
        item_master=make_item_master(
            A=(17, 96.0, "S"), B=(16, 50.0, None), C=(99, None, None)
        ),
        bill_of_materials=[
            ("PRD-1", "A"),
            ("PRD-1", "B"),
            ("PRD-2", "A"),
            ("PRD-3", "A"),
            ("PRD-4", "A"),
        ],
        buyer_spreadsheet=[("blue bolt",), ("blue bolt",), ("long shaft",)],
        review_log=[
            make_finding("DEAD_ITEM", "GONE", verdict="DEACTIVATED"),
            make_finding("DEAD_ITEM", "KEPT", verdict="KEPT"),
            make_finding("BOM_CHANGE", "PRD-1", line=1, target="C"),
            make_finding("NICKNAME", "blue bolt", target="A"),
        ],
    )
    lead_times = [("A", 20.0, 20), ("B", 20.0, 20), ("C", 20.0, None)]
    stock_values = [
        ("2025-10-22", "reliable", 10),
        ("2025-10-22", "uncertain", 90),
        ("2025-12-31", "reliable", 60),
    ]
    stock_values += [("2025-12-31", "unreliable", 20), ("2026-06-30", "reliable", 500)]
    plan.use(
        cleaned_master=staged(
            spark,
            "item_master",
            make_item_master(A=(20, 96.0, "S"), B=(20, 100.0, "S"), C=(99, 1.0, None)),
        ),
        lead_time_stats=make_df(
            spark,
            "item_number string, p80_days double, recommended_days int",
            lead_times,
        ),
        parameter_recommendations=make_df(
            spark, "item_number string, new_reorder_point int", [("A", 100), ("B", 100)]
        ),
        balance_reliability=make_df(
            spark,
            "as_of date, reliability string, stock_value double",
            [(parse_date(as_of), *rest) for as_of, *rest in stock_values],
        ),
    )
    assert collect_sorted(plan.master_trust_scorecard) == [
        ("bom_matches", 3 / 4, 1),
        ("complete_fields", 1 / 3, 2 / 3),
        ("critical_tracked", 0, 1 / 2),
        ("current_point", 1 / 2, 1),
        ("in_use", 3 / 5, 3 / 4),
        ("lead_matches", 1 / 2, 1),
        ("reliable_value", 0.1, 0.75),
    ]


def test_posting_scorecard_before_and_after_cleanup(spark):
    reason_by_date = {
        "2024-10-21": "LOST",
        "2024-10-22": "COUNT",
        "2025-10-21": "ADJ",
        "2025-11-17": None,
    }
    reason_by_date |= {
        "2025-11-18": "LOST",
        "2025-12-01": "LOST",
        "2025-12-02": "CYCLE",
        "2025-12-31": None,
    }
    user_by_date = {
        "2025-07-23": "ANN",
        "2025-07-24": "ANN",
        "2025-08-01": "RECV",
        "2025-12-08": "FAB1",
        "2025-12-09": "ANN",
    }
    recounts = {"A": 104, "B": 105, "C": 110, "D": 91}
    counts = [(item_number, "2025-12-31", 0) for item_number in recounts] + [
        ("NEW", "2026-02-01", 100)
    ]
    counts += [
        (item_number, "2026-02-01", counted_qty)
        for item_number, counted_qty in recounts.items()
    ]
    plan = InMemoryPlan(
        spark,
        purchase_orders=[
            make_po_line("P1", "PLAIN", "2025-01-01", 40, supplier_id="ALIAS"),
            make_po_line("P2", "COPY", "2025-10-01", 30, status="OPEN"),
            make_po_line("P3", "ALIKE", "2025-10-02", 20, status="OPEN"),
            make_po_line("P4", "MISC", "2025-12-31", 6),
            make_po_line("P5", "MISC", "2025-12-31", 4),
            make_po_line("P6", "PLAIN", "2026-01-01", 1000),
        ],
        inventory_transactions=[
            *(
                make_posting("A", txn_date, "ADJUST", -1, reason_code=reason)
                for txn_date, reason in reason_by_date.items()
            ),
            *(
                make_posting("A", txn_date, "ISSUE", 1, user_id=user)
                for txn_date, user in user_by_date.items()
            ),
        ],
        cycle_counts=[make_cycle_count(*count_args) for count_args in counts],
        review_log=[
            merge("COPY", "MAIN"),
            merge("ALIKE", "OTHER") | {"verdict": "REJECT"},
            make_finding(
                "FREE_TEXT", "P4", line=1, target="PLAIN", verdict="confirmed"
            ),
            make_finding("FREE_TEXT", "P5", line=1, target="PLAIN", verdict="rejected"),
            make_finding("SUPPLIER_ALIAS", "ALIAS", target="S1"),
        ],
    )
    assert collect_sorted(plan.posting_trust_scorecard) == [
        ("genuine_on_order", 0.4, 1),
        ("known_cause", 1 / 2, 3 / 4),
        ("named_user", 1 / 3, 1 / 2),
        ("recount_10", None, 3 / 4),
        ("recount_5", None, 1 / 4),
        ("single_item", 0.4, 0.76),
        ("single_supplier", 0.6, 1),
    ]
