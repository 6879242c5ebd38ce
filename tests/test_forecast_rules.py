"""Worked examples and invariants for baseline forecasts, features and monitoring rules."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallybin.operators.forecast import (
    accuracy,
    baselines,
    drift,
    features,
    monitoring,
    series,
)
from tallybin.settings import DEFAULTS
from tallybin.terms import ARTICLE_KEY
from tests.support import parse_date, make_df, collect_sorted

CALENDAR = DEFAULTS.calendar
ATTRIBUTES_SCHEMA = f"""{ARTICLE_KEY} string, standard_cost double, item_class string, segment string, abc string,
    corrected_lead_days double, annual_units double"""


def test_smoothing_initializes_from_first_observation(spark):
    history_df = make_df(
        spark, "units array<double>", [([10, 0, 20],), ([0, 0, 6, 0, 4],)]
    )
    rates = history_df.select(
        baselines.ses_rates("units"), baselines.croston_rates("units")
    ).collect()
    assert rates[0][0][1:] == pytest.approx([10, 7, 10.9])
    assert rates[1][1] == pytest.approx(
        [0, 0, 0, 0.95 * 6 / 3, 0.95 * 6 / 3, 0.95 * 5.8 / 2.9]
    )


def test_error_metrics_and_best_method_tie_break(spark):
    scored_df = make_df(
        spark,
        "actual double, z double, a double",
        [(10, 12, 8), (0, 3, 3), (30, 24, 36)],
    )
    row = scored_df.agg(
        accuracy.wape("z"), accuracy.bias("z"), accuracy.best_method(["z", "a"])
    ).first()
    assert tuple(row) == (pytest.approx(0.275), pytest.approx(-0.025), "z")


def make_diverging_usage(
    spark, period_col: str, value_col: str, periods: list, fork: int
):
    """Build usage for two articles that is identical before period index `fork` and differs from then on."""
    rng = random.Random(3)
    rows = []
    for t, start in enumerate(periods):
        units = rng.choice([0, 0, 2.5, 9])
        rows += [("A", start, units), ("B", start, units + 100 * (t >= fork))]
    return make_df(
        spark, f"{ARTICLE_KEY} string, {period_col} date, {value_col} double", rows
    )


@pytest.fixture(scope="module")
def twins(spark):
    attributes_df = make_df(
        spark,
        ATTRIBUTES_SCHEMA,
        [(article, 1, "MISC", "smooth", "A", 60, 10) for article in "AB"],
    )
    return features.with_article_features(
        attributes_df, features.class_codes(attributes_df)
    )


def assert_no_future_leakage(fork: int, features_df, feature_cols):
    def find_differing_periods(*columns: str) -> set[int]:
        return {
            row.t
            for row in features_df.groupBy("t", *columns)
            .count()
            .filter(F.col("count") == 1)
            .collect()
        }

    assert min(find_differing_periods(*feature_cols)) == fork + 1
    assert fork in find_differing_periods("target")


def test_weekly_features_do_not_leak_future_data(spark, twins):
    weeks = [
        CALENDAR.first_monday + timedelta(weeks=t) for t in range(CALENDAR.week_count)
    ]
    usage_df = make_diverging_usage(spark, "week_start", "units", weeks, fork=120)
    history_df = series.weekly_history(
        series.build_weekly_series(usage_df, CALENDAR), twins
    )
    assert_no_future_leakage(
        120, features.weekly_features(history_df, CALENDAR), features.WEEKLY_FEATURES
    )


def test_monthly_features_do_not_leak_future_data(spark, twins):
    months = [CALENDAR.month_start(t) for t in range(CALENDAR.month_count)]
    usage_df = make_diverging_usage(spark, "month_start", "used", months, fork=30)
    history_df = series.monthly_history(
        series.build_monthly_series(usage_df, "used", CALENDAR), twins
    )
    assert_no_future_leakage(
        30, features.monthly_features(history_df, CALENDAR), features.MONTHLY_FEATURES
    )


@pytest.mark.parametrize("split", [features.weekly_split, features.monthly_split])
def test_target_periods_do_not_overlap_across_splits(spark, split):
    origins_df = make_df(
        spark, "h int, t int", [(h, t) for h in range(1, 30) for t in range(190)]
    )
    assigned_df = origins_df.withColumn("split", split(CALENDAR)).filter(
        features.in_split("train", "validation", "test")
    )
    target_periods = {
        (h, period, split_name)
        for h, t, split_name in assigned_df.collect()
        for period in range(t, t + h)
    }
    assert (
        len({(h, period) for h, period, _ in target_periods}) == len(target_periods) > 0
    )


def test_js_distance_for_equal_shifted_constant_and_empty_samples(spark):
    month = parse_date("2026-01-01")
    uniform_values = [float(value) for value in range(100)]
    samples = {
        "code": ([0, 1], [0]),
        "equal": (uniform_values, uniform_values),
        "constant": ([1, 1], [5]),
        "unscored": (uniform_values, [None]),
        "unseen": ([], uniform_values),
    }
    counts = [
        (name, period, value, 1)
        for name in samples
        for period, values in zip((None, month), samples[name])
        for value in values
    ]
    distances_df = drift.compute_js_distances(
        make_df(spark, "variable string, period date, value double, rows long", counts),
        ["code"],
    )
    expected = {
        "code": 0.5579,
        "equal": 0,
        "constant": 1,
        "unscored": None,
        "unseen": None,
    }
    assert dict(collect_sorted(distances_df, "variable", "distance")) == pytest.approx(
        expected, abs=1e-4
    )


# Each case pairs overrides to a healthy month's metrics with the expected status.
MONTHLY_STATUS_CASES = [
    ({}, "HEALTHY"),
    ({"wape": 0.51}, "INVESTIGATE"),
    ({"wape": 0.54}, "RETRAIN"),
    ({"wape": 0.54, "scored": 79}, "HEALTHY"),
    ({"segment_wape": 0.54}, "INVESTIGATE"),
    ({"segment_wape": 0.56}, "RETRAIN"),
    ({"fill_gap": 0.01}, "HEALTHY"),
    ({"fill_gap": 0.011}, "INVESTIGATE"),
    ({"stockouts": 1, "held_jobs": 1}, "HEALTHY"),
    ({"stockouts": 2}, "INVESTIGATE"),
    ({"held_jobs": 2}, "INVESTIGATE"),
    ({"drifted": "forecast a b c"}, "HEALTHY"),
    ({"drifted": "forecast a b c d"}, "INVESTIGATE"),
    ({"drifted": "forecast target"}, "INVESTIGATE"),
    ({"bias": -0.11}, "RETRAIN"),
    ({"drifted": "forecast target", "scored": 79}, "HEALTHY"),
]


@pytest.mark.parametrize(
    ("months", "verdict"), [(len(MONTHLY_STATUS_CASES), "RETRAIN"), (7, "HEALTHY")]
)
def test_monthly_status_and_verdict(spark, months, verdict):
    accuracy_rows = []
    drift_rows = []
    fill_gap_rows = []
    prior_year_dates = [parse_date(f"2025-{month:02}-15") for month in range(1, 13)]
    stockout_dates, held_job_dates = list(prior_year_dates), list(prior_year_dates)
    for offset, (overrides, _) in enumerate(MONTHLY_STATUS_CASES[:months]):
        period = CALENDAR.month_start(36 + offset)
        accuracy_rows.append(
            (
                period,
                "all",
                100,
                overrides.get("scored", 80),
                overrides.get("wape", 0.5),
                overrides.get("bias"),
                0.5,
            )
        )
        accuracy_rows.append(
            (period, "lumpy", 10, 10, overrides.get("segment_wape"), 0, 0.5)
        )
        drift_rows += [
            (period, name, name in overrides.get("drifted", "").split())
            for name in ("target", "forecast", *"abcd")
        ]
        fill_gap_rows.append(("as_is", period, overrides.get("fill_gap")))
        stockout_dates += [period] * overrides.get("stockouts", 0)
        held_job_dates += [period] * overrides.get("held_jobs", 0)
    metrics_schema = (
        "forecasts long, scored long, wape double, bias double, reference_wape double"
    )
    status_df = monitoring.evaluate_model_status(
        make_df(spark, f"period date, segment string, {metrics_schema}", accuracy_rows),
        make_df(spark, "period date, variable string, drifted boolean", drift_rows),
        make_df(spark, "scenario string, period date, fill_gap double", fill_gap_rows),
        make_df(
            spark,
            "scenario string, start_date date",
            [("as_is", start_date) for start_date in stockout_dates],
        ),
        make_df(
            spark,
            "due_date date, delay_days int",
            [(due_date, 3) for due_date in held_job_dates],
        ),
        CALENDAR,
        DEFAULTS.monitoring,
    )
    actual = [
        row[1:] for row in collect_sorted(status_df, "period", "status", "verdict")
    ]
    assert actual == [
        (expected, verdict) for _, expected in MONTHLY_STATUS_CASES[:months]
    ]
