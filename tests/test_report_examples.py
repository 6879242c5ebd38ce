"""Hand-computed examples for audit summaries, article profiles, model diagnostics and policy reports."""

import math

import pytest
from pytest import approx

from tallybin.operators.audit import register
from tallybin.operators.forecast import diagnostics
from tallybin.operators.outcomes import operations, profiles
from tallybin.operators.policy import points
from tallybin.settings import DEFAULTS
from tallybin.terms import ARTICLE_KEY
from tests.plant import make_po_line, make_posting
from tests.support import parse_date, make_df, staged, collect_sorted

CALENDAR = DEFAULTS.calendar
ARTICLES_SCHEMA = (
    f"{ARTICLE_KEY} string, segment string, abc string, standard_cost double"
)
USAGE_SCHEMA = f"{ARTICLE_KEY} string, month_start date, clean_units double"
JOBS = "product_number string, due_date date, completed_date date, delay_days int"


@pytest.fixture
def articles(spark):
    rows = [
        ("FAS-1", "smooth", "A", 2.0),
        ("FAS-2", "lumpy", "A", 4.0),
        ("FAST-3", "smooth", "C", 1.0),
    ]
    return make_df(spark, ARTICLES_SCHEMA, rows)


@pytest.fixture
def usage(spark):
    """Return monthly usage where only the first and last rows fall in the report year."""
    rows = [
        ("FAS-1", "2025-01", 30),
        ("FAS-1", "2024-12", 500),
        ("FAS-2", "2026-01", 700),
        ("FAST-3", "2025-12", 20),
    ]
    return make_df(
        spark,
        USAGE_SCHEMA,
        [(article, parse_date(f"{month}-01"), units) for article, month, units in rows],
    )


@pytest.fixture
def due_jobs(spark):
    rows = [
        ("P", "2025-01-01", "2025-01-01", 2),
        ("P", "2025-01-31", "2025-02-01", 6),
        ("Q", "2025-12-31", "2026-01-01", 0),
        ("P", "2026-01-01", None, 9),
    ]
    return make_df(
        spark,
        JOBS,
        [
            (product, parse_date(due), completed and parse_date(completed), delay)
            for product, due, completed, delay in rows
        ],
    )


def test_category_profile_matches_full_prefix_and_counts_missing_usage_as_zero(
    articles, usage
):
    assert collect_sorted(profiles.profile_categories(articles, usage, CALENDAR)) == [
        ("FAS", 2, 3, 15, 30, 60, approx(2 / 3), 0.6, 0.75, 1, 0, 1, 0),
        ("OTHER", 1, 1, 20, 20, 20, approx(1 / 3), 0.4, 0.25, 1, 0, 0, 0),
    ]


def test_crosstab_includes_empty_demand_patterns(articles):
    class_a_df = profiles.build_pattern_crosstab(articles).filter(
        "dimension = 'abc' AND group_name = 'A'"
    )
    assert collect_sorted(class_a_df, "segment", "item_count", "item_share") == [
        ("erratic", 0, 0),
        ("intermittent", 0, 0),
        ("lumpy", 1, 0.5),
        ("smooth", 1, 0.5),
    ]


def test_trend_fits_linear_usage_exactly_and_excludes_months_after_go_live(
    spark, articles
):
    usage_rows = [
        ("FAS-1", CALENDAR.month_start(t), 10 + 2 * t if t < 36 else 1e6)
        for t in range(38)
    ]
    trends_df = profiles.compute_usage_trend(
        articles, make_df(spark, USAGE_SCHEMA, usage_rows), CALENDAR
    )
    # Monthly usage increases by 24 units per year and has a mean of 45.
    assert collect_sorted(
        trends_df.filter("dimension = 'all'"),
        "units",
        "trend_units",
        "trend_value",
        "unit_growth",
    ) == [approx((units, units, 2 * units, 24 / 45)) for units in range(10, 82, 2)]
    assert set(
        collect_sorted(trends_df.filter("group_name = 'lumpy'"), "units", "unit_growth")
    ) == {(0, None)}


def test_representative_item_is_fourth_of_five_by_usage(spark):
    totals = {"A": 50, "B": 10, "C": 30, "D": 30, "E": 20}
    patterns_df = make_df(
        spark, ARTICLES_SCHEMA, [(name, "smooth", "A", 1.0) for name in totals]
    )
    usage_df = make_df(
        spark,
        USAGE_SCHEMA,
        [(name, parse_date("2024-03-01"), units) for name, units in totals.items()],
    )
    history_df = profiles.select_representative_items(patterns_df, usage_df, CALENDAR)
    assert collect_sorted(history_df, ARTICLE_KEY, "units") == [("D", 0)] * 35 + [
        ("D", 30)
    ]


def test_lot_days_of_supply_excludes_zero_forecasts(spark, articles, usage):
    schema = f"{ARTICLE_KEY} string, horizon_days int, forecast double, order_qty double, safety_stock double"
    policy_df = make_df(
        spark, schema, [("FAS-1", 14, 28, 60, 10), ("FAS-2", 7, 0, 5, 5)]
    )
    assert collect_sorted(
        profiles.profile_lot_sizes(articles, policy_df, usage, CALENDAR)
    ) == [
        ("A", 2, 1, 30, 5, 30, approx(6), 3),
        ("C", 1, 0, None, None, 20, 20, 1),
    ]


def test_job_is_not_late_if_completed_on_due_date_or_still_open(due_jobs):
    assert collect_sorted(operations.compute_job_delay_kpis(due_jobs)) == [
        (parse_date("2025-01-01"), 2, 2, 8, 4, 1, 1),
        (parse_date("2025-12-01"), 1, 0, 0, 0, 1, 0),
        (parse_date("2026-01-01"), 1, 1, 9, 9, 0, 0),
    ]


def test_operational_impact_counts_jobs_once_and_only_regular_po_lines_in_report_year(
    spark, due_jobs
):
    components_df = make_df(
        spark,
        "product_number string, component_item string",
        [("P", "A"), ("P", "B"), ("Q", "C")],
    )
    stale_df = make_df(
        spark,
        "item_number string, is_stale boolean",
        [("A", True), ("B", True), ("C", False)],
    )
    po_lines = [
        make_po_line("P1", "A", "2025-01-01"),
        make_po_line("P2", "C", "2025-12-31"),
        make_po_line("P3", "A", "2025-06-01", rush=True),
        make_po_line("P4", "MISC", "2025-06-01"),
        make_po_line("P5", "A", "2024-12-31"),
    ]
    shortages = [
        ("A", "as_is", parse_date("2025-01-01"), "stale_lead_time"),
        ("A", "as_is", parse_date("2025-12-31"), "other"),
        ("B", "corrected", parse_date("2025-06-01"), "other"),
        ("C", "as_is", parse_date("2026-01-01"), "phantom_on_order"),
    ]
    episodes_df = make_df(
        spark,
        "item_number string, scenario string, start_date date, cause string",
        shortages,
    )
    purchases_df = staged(spark, "purchase_orders", po_lines)
    impact_df = operations.operational_impact(
        due_jobs, components_df, purchases_df, episodes_df, stale_df, stale_df, CALENDAR
    )
    assert dict(collect_sorted(impact_df)) == {
        "jobs": 3,
        "held_jobs": 2,
        "held_days": 8,
        "held_days_median": 4,
        "late_jobs": 2,
        "late_for_material": 1,
        "jobs_on_stale_lead": 2,
        "regular_lines": 2,
        "lines_on_stale_point": 1,
        "short_items": 1,
        "shortages_phantom_on_order": 0,
        "shortages_stale_lead_time": 1,
        "shortages_unrecorded_consumption": 0,
        "shortages_other": 1,
    }


def test_defect_profile_uses_exclusive_thresholds_and_skips_dead_items(spark):
    gaps = {"A": 3, "B": -4, "C": 7, "D": 9, "DEAD": 100}
    schema = "item_number string, gap_days double, is_stale boolean"
    lead_times_df = make_df(
        spark, schema, [(name, gap, abs(gap) > 3) for name, gap in gaps.items()]
    )
    records_df = make_df(
        spark,
        "item_number string, is_dead boolean",
        [(name, name == "DEAD") for name in gaps],
    )
    changes_df = make_df(
        spark,
        "gap_units double, is_stale boolean",
        [(10, True), (-30, True), (999, False)],
    )
    postings = [
        *(
            make_posting("A", f"2025-06-{day}", "RECEIPT", 10)
            for day in ("02", "03", "10", "15")
        ),
        make_posting("A", "2025-06-04", "ISSUE", -60),
        make_posting("A", "2025-06-05", "ADJUST", -4, reason_code="ADJ"),
        make_posting("A", "2025-06-06", "ADJUST", 1, reason_code="DAMAGE"),
    ]
    profile_df = register.profile_defects(
        lead_times_df,
        changes_df,
        staged(spark, "inventory_transactions", postings),
        records_df,
    )
    assert dict(collect_sorted(profile_df, "metric", "metric_value")) == {
        "lead_gap_over_3": 0.75,
        "lead_gap_over_7": 0.25,
        "stale_gap_mean": 4,
        "stale_longer": approx(2 / 3),
        "point_change_median": 20,
        "point_too_low": 0.5,
        "adjusted_to_moved": 0.05,
        "vague_reasons": 0.5,
        **{
            f"receipts_{name}": share
            for name, share in zip(register.WEEKDAYS, (0.25, 0.5, 0, 0, 0, 0, 0.25))
        },
        "peak_weekday": 2,
    }


def test_split_summary_excludes_rows_with_null_split(spark):
    week_1 = parse_date("2024-01-01")
    week_2 = parse_date("2024-01-08")
    rows = [
        ("A", week_1, "train", 0),
        ("A", week_2, "train", 1),
        ("B", week_1, "train", 8),
        ("C", week_1, None, 99),
    ]
    features_df = make_df(
        spark,
        f"{ARTICLE_KEY} string, week_start date, split string, target double",
        rows,
    )
    assert collect_sorted(diagnostics.summarise_splits(features_df)) == [
        ("train", week_1, week_2, 3, 2, 3, 1, approx(1 / 3))
    ]


def test_spearman_averages_tied_ranks_and_is_null_for_constant_column(spark):
    rows = [(1, 1, 1000, 5, 7), (2, 2, 100, 5, 7), (3, 3, 10, 6, 7), (4, 4, 1, 9, 7)]
    df = make_df(
        spark, "id int, x double, falling double, tied double, flat double", rows
    )
    result_df = diagnostics.spearman(
        df, ["id"], [("x", column) for column in ("falling", "tied", "flat")]
    )
    # The centred ranks are (-1.5, -0.5, 0.5, 1.5) for `x` and (-1, -1, 0.5, 1.5) for `tied`.
    assert collect_sorted(result_df, "column_b", "spearman") == [
        ("falling", -1),
        ("flat", None),
        ("tied", approx(math.sqrt(0.9))),
    ]


def test_histogram_bins_are_left_closed_and_last_bin_includes_upper_edge(spark):
    features_df = make_df(
        spark,
        "split string, target double",
        [("train", target) for target in (0, 0, 3, 7, 1000)],
    )
    histogram_df = diagnostics.target_histogram(features_df, bins=3, coverage=0.75)
    density = approx(0.5 / math.log(2))
    assert collect_sorted(histogram_df, "bin_no", "row_count", "density") == [
        (1, 2, density),
        (2, 0, 0),
        (3, 2, density),
    ]


def test_calibration_bins_positive_forecasts_with_actuals_into_deciles(spark):
    pairs = [
        *((forecast, 2 * forecast) for forecast in range(1, 12)),
        (0, 5),
        (50, None),
    ]
    rows = [
        ("test", str(i), parse_date("2025-01-06"), *pair)
        for i, pair in enumerate(pairs)
    ]
    forecasts_df = make_df(
        spark,
        f"phase string, {ARTICLE_KEY} string, origin date, forecast double, actual double",
        rows,
    )
    assert collect_sorted(diagnostics.calibration(forecasts_df).drop("phase")) == [
        (1, 2, 1.5, 3),
        *((forecast - 1, 1, forecast, 2 * forecast) for forecast in range(3, 12)),
    ]


def test_policy_churn_large_changes_exclude_exactly_20_percent_and_changes_from_zero(
    spark,
):
    rows = [
        ("A", parse_date(f"2026-01-0{1 + i}"), point)
        for i, point in enumerate((0, 100, 100, 120, 145))
    ]
    series_df = make_df(
        spark,
        f"{ARTICLE_KEY} string, origin date, reorder_point double",
        [*rows, ("B", rows[0][1], 7)],
    )
    assert collect_sorted(
        points.policy_churn({"weekly": series_df}, DEFAULTS.policy)
    ) == [("weekly", 4, 0.75, 0.25)]
