"""Tests for the warehouse and audit rules, including boundary cases on both sides of each threshold."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallybin.operators.audit import checks, master, postings
from tallybin.operators.warehouse import (
    balances,
    bills,
    classification,
    corrections,
    purchasing,
    usage,
)
from tallybin.operators.warehouse.resolution import resolve_items
from tallybin.settings import DEFAULTS, ClassRules
from tallybin.terms import ARTICLE_KEY, CORRECTION_TEXTS
from tests.support import parse_date, make_df, review_log, staged, collect_sorted

CALENDAR = DEFAULTS.calendar
RULES = DEFAULTS.audit


def ledger(spark, *rows):
    """Build staged postings from (item, date, type, qty) tuples, with sequential IDs T0, T1, etc."""
    fields = ("item_number", "txn_date", "type", "qty")
    transactions = [
        {
            "txn_id": f"T{i}",
            "txn_time": "08:00",
            **dict(zip(fields, (sku, parse_date(txn_date), txn_type, qty))),
        }
        for i, (sku, txn_date, txn_type, qty) in enumerate(rows)
    ]
    return staged(spark, "inventory_transactions", transactions)


def records(spark, *skus, log=None, **fields):
    items = staged(
        spark, "item_master", [{"item_number": sku, **fields} for sku in skus]
    )
    return resolve_items(items, log or review_log(spark))


def standing(spark, *entries):
    """Stage (kind, txn_id, detail, date) tuples and return the latest corrections."""
    rows = [
        (CORRECTION_TEXTS[kind], txn_id, detail, None, parse_date(entry_date))
        for kind, txn_id, detail, entry_date in entries
    ]
    return corrections.get_latest_corrections(
        staged(spark, "posting_corrections", rows)
    )


def merge(retired: str, survivor: str | None, verdict: str = "MERGE") -> dict:
    return {
        "kind": "DUPLICATE",
        "subject": retired,
        "target": survivor,
        "verdict": verdict,
    }


def test_txn_week_maps_sunday_to_previous_monday(spark):
    assert ledger(
        spark, ("A", "2023-01-01", "ISSUE", 1)
    ).first().txn_week == parse_date("2022-12-26")


def test_item_merges_are_not_transitive_and_use_latest_decision(spark):
    log = review_log(
        spark,
        merge("A", "B"),
        merge("B", "C"),
        merge("D", "C"),
        merge("D", "C", "REJECT"),
        merge("E", "C"),
        merge("E", None),
        merge("F", "C"),
        {"kind": "DEAD_ITEM", "subject": "F", "verdict": "KEPT"},
    )
    resolved = dict(
        collect_sorted(records(spark, *"ABCDEF", log=log), "item_number", ARTICLE_KEY)
    )
    assert resolved == {"A": "B", "B": "C", "C": "C", "D": "D", "E": "E", "F": "F"}


def test_unparseable_correction_supersedes_older_valid_correction(spark):
    ledger_df = ledger(
        spark,
        ("A", "2025-01-01", "ISSUE", -50),
        ("A", "2025-01-01", "ISSUE", 50),
        ("A", "2025-01-01", "ISSUE", 9),
    )
    latest_corrections = standing(
        spark,
        ("quantity", "T0", "50 -> 5", "2025-02-01"),
        ("wrong_item", "T0", "A -> B", "2025-02-01"),
        ("quantity", "T1", "50 -> 5", "2025-02-01"),
        ("quantity", "T1", "50 -> five", "2025-02-02"),
        ("duplicate", "T2", "duplicate of T1", "2025-02-01"),
        ("duplicate", "T9", None, "2025-02-01"),
    )
    corrected_df = corrections.correct_postings(latest_corrections, ledger_df)
    assert collect_sorted(corrected_df, "txn_id", "item_number", "qty") == [
        ("T0", "B", -5),
        ("T1", "A", 50),
    ]
    log = corrections.correction_log(latest_corrections, ledger_df)
    assert collect_sorted(log.filter(~F.col("is_valid")), "txn_id") == [
        ("T1",),
        ("T9",),
    ]


def test_monthly_usage_prorates_unrecorded_usage_and_corrects_original_month(spark):
    ledger_df = ledger(
        spark,
        ("A", "2025-01-10", "ISSUE", 30),
        ("A", "2025-02-10", "ISSUE", 50),
        ("A", "2025-02-11", "BACKFLUSH", 20),
    )
    log = review_log(spark, {"kind": "UNRECORDED", "subject": "A", "amount": 20.0})
    items = records(spark, "A")
    errors = corrections.posting_errors(
        standing(spark, ("quantity", "T1", "50 -> 5", "2025-03-01")), ledger_df
    )
    unrecorded_df = usage.unrecorded_usage(log, items)
    monthly_df = usage.monthly_usage(
        ledger_df, errors, unrecorded_df, staged(spark, "true_demand", []), items
    )
    assert collect_sorted(monthly_df, "merged_units", "clean_units") == [
        (30, 36),
        (70, 39),
    ]


def test_fractional_usage_is_order_independent_and_reversals_cancel_exactly(
    large_spark,
):
    spark = large_spark
    ledger_df = ledger(
        spark, *[("A", f"2025-0{1 + n % 3}-10", "ISSUE", n / 10) for n in range(300)]
    )
    reversals = standing(
        spark, *[("duplicate", f"T{n}", None, "2025-05-01") for n in range(0, 300, 3)]
    )
    errors = corrections.posting_errors(reversals, ledger_df)
    items = records(spark, "A")
    unrecorded_df = usage.unrecorded_usage(review_log(spark), items)
    for repartitioned_df in (ledger_df.coalesce(1), ledger_df.repartition(7)):
        weekly_df = usage.weekly_usage(repartitioned_df, errors, unrecorded_df, items)
        assert collect_sorted(weekly_df, "units") == [(0,), (1495,), (1505,)]


def test_demand_patterns(spark):
    series = {
        "smooth": [10, 10, 10, 10],
        "erratic": [1, 1, 1, 21],
        "erratic at the cut-off": [3, 17, 3, 17],
        "intermittent": [5, 0, 5, 0],
        "intermittent with one month": [0, 0, 7, 0],
        "intermittent without demand": [],
        "lumpy": [1, 0, 9, 0],
    }
    rows = [
        (name, CALENDAR.month_start(t), units)
        for name in series
        for t, units in enumerate(series[name])
    ]
    demand = make_df(
        spark, f"{ARTICLE_KEY} string, month_start date, true_units double", rows
    )
    articles = make_df(spark, f"{ARTICLE_KEY} string", [(name,) for name in series])
    patterns = classification.with_demand_pattern(
        articles, demand, CALENDAR, DEFAULTS.classes
    )
    assert dict(collect_sorted(patterns, ARTICLE_KEY, "segment")) == {
        name: name.split()[0] for name in series
    }


def test_withheld_months_are_excluded_from_pattern_and_annual_demand(spark):
    rows = [("A", CALENDAR.month_start(t), 10 if t < 36 else 1000) for t in range(42)]
    demand = make_df(
        spark, f"{ARTICLE_KEY} string, month_start date, true_units double", rows
    )

    def collect_demand_profile(rules: ClassRules) -> list[tuple]:
        patterns = classification.with_demand_pattern(
            demand.select(ARTICLE_KEY).distinct(), demand, CALENDAR, rules
        )
        return collect_sorted(patterns, "segment", "annual_units")

    assert collect_demand_profile(ClassRules()) == [("erratic", 6060)]
    assert collect_demand_profile(ClassRules(withheld_months=6)) == [("smooth", 120)]


@pytest.mark.parametrize(
    ("values", "classes"),
    [((70, 20, 6, 4), "ABCC"), ((80, 15, 5), "ABC"), ((0, 0), "CC")],
)
def test_abc_classes(spark, values, classes):
    rows = [(str(i), value, 1) for i, value in enumerate(values)]
    articles = make_df(
        spark, f"{ARTICLE_KEY} string, annual_units double, standard_cost double", rows
    )
    classified_df = classification.with_abc_class(articles, DEFAULTS.classes)
    assert (
        "".join(abc for _, abc in collect_sorted(classified_df, "value_rank", "abc"))
        == classes
    )


def test_lead_time_is_stale_only_when_drift_exceeds_three_days(spark):
    order_date = parse_date("2025-01-01")
    lead_times = {"A": (10, 12, 14, 20, 30), "B": (13, 13)}
    po_lines = [
        {
            "item_number": sku,
            "order_date": order_date,
            "received_date": order_date + timedelta(lead),
        }
        for sku in lead_times
        for lead in lead_times[sku]
    ]
    items = records(spark, *lead_times, master_lead_time_days=10)
    stats = purchasing.lead_time_stats(
        staged(spark, "purchase_orders", po_lines), items, RULES
    )
    assert collect_sorted(
        stats, "item_number", "median_days", "recommended_days", "is_stale"
    ) == [
        ("A", 14, 22, True),
        ("B", 13, None, False),
    ]


def test_stale_reorder_point_must_meet_absolute_and_relative_thresholds(spark):
    cases = [
        (10, 15, True),
        (10, 14, False),
        (100, 129, False),
        (100, 130, True),
        (None, 5, True),
    ]
    reorder_points = make_df(spark, "old double, new double, expected boolean", cases)
    assert reorder_points.filter(
        master.is_stale_point("old", "new", RULES) == F.col("expected")
    ).count() == len(cases)


def test_flags_identical_postings_within_one_day_as_duplicates(spark):
    dates = ["2025-01-01", "2025-01-02", "2025-01-04", "2025-01-04"]
    ledger_df = ledger(
        spark,
        *[("A", txn_date, "ISSUE", 5) for txn_date in dates],
        ("A", dates[0], "ISSUE", -5),
    )
    duplicates = postings.duplicate_postings(
        ledger_df, staged(spark, "posting_corrections", [])
    )
    assert collect_sorted(duplicates, "txn_id", "gap_days") == [("T1", 1), ("T3", 0)]


def test_count_corrections_carry_forward(spark):
    ledger_df = ledger(
        spark, ("A", "2025-01-01", "RECEIPT", 100), ("A", "2025-01-05", "ISSUE", 20)
    )
    counts = [
        ("C1", "A", parse_date("2025-01-02"), 100, 90, None, "ANNUAL"),
        ("C2", "A", parse_date("2025-01-05"), 70, 75, None, "CYCLE"),
    ]
    reconciled_df = balances.reconcile_counts(
        staged(spark, "cycle_counts", counts), ledger_df
    )
    assert collect_sorted(
        reconciled_df, "count_id", "expected_qty", "correction_qty", "reason_code"
    ) == [
        ("C1", 100, -10, "COUNT"),
        ("C2", 70, 5, "CYCLE"),
    ]


def collect_flattened_bills(spark, edges) -> list[tuple]:
    return collect_sorted(bills.flatten_boms(staged(spark, "bill_of_materials", edges)))


def test_bom_quantities_multiply_along_paths_and_sum_across_paths(spark):
    edges = [("P", "S", 2), ("P", "X", 1), ("S", "X", 3)]
    assert collect_flattened_bills(spark, edges) == [
        ("P", "X", 7, 2, 2),
        ("S", "X", 3, 1, 1),
    ]


def test_bom_cycle_is_traversed_once(spark):
    edges = [("P", "A", 1), ("A", "B", 2), ("B", "A", 3), ("A", "X", 5), ("B", "X", 7)]
    assert collect_flattened_bills(spark, edges) == [
        ("A", "X", 19, 2, 2),
        ("B", "X", 22, 2, 2),
        ("P", "X", 19, 2, 3),
    ]


def test_shared_subassemblies_are_counted_without_enumerating_paths(spark):
    levels = [
        ["P"],
        *[[f"S{depth}-{n}" for n in range(10)] for depth in range(9)],
        ["X"],
    ]
    edges = [
        (parent, child, 1)
        for parents, children in zip(levels, levels[1:])
        for parent in parents
        for child in children
    ]
    assert collect_flattened_bills(spark, edges)[0] == ("P", "X", 10**9, 10**9, 10)


def test_counts_violations_per_constraint_type(spark):
    tables = {
        "child": make_df(
            spark,
            "code string",
            [
                (code,)
                for code in ("a", "a", "a", "B", "B", "c", None, None, None, None)
            ],
        ),
        "parent": make_df(spark, "id string", [("c",), (None,)]),
    }
    constraints = [
        *checks.primary_key("child", "code"),
        checks.AcceptedValues("child", "code", ("a", "b")),
        checks.ForeignKey("child", "code", "parent", "id"),
    ]
    results = checks.check_constraints(constraints, tables.get)
    assert dict(collect_sorted(results, "test_name", "violations")) == {
        "unique": 2,
        "accepted": 3,
        "not_null": 4,
        "references": 5,
    }


def test_range_bounds_are_inclusive_and_optional(spark):
    shares = make_df(
        spark,
        "metric string, share double",
        [("edge", 0.14), ("over", 0.141), ("open", 0.9), ("void", None)],
    )
    ranges = {
        "edge": (10, 14),
        "over": (10, 14),
        "open": (50, None),
        "void": (None, None),
    }
    statuses = dict(
        collect_sorted(checks.check_ranges(shares, ranges), "metric", "status")
    )
    assert statuses == {"edge": "PASS", "over": "FAIL", "open": "PASS", "void": "FAIL"}
