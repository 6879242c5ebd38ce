"""Tests for the ML models, covering holdout accuracy and output invariants."""

import json
import math
import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallybin.learning.models import (
    KINDS,
    Candidate,
    TrainingTable,
    sample_candidates,
    compute_feature_medians,
)
from tallybin.learning.selection import ModelSelection, Trial, select_best_candidate
from tallybin.operators.forecast.features import WEEKLY_FEATURES, in_split
from tallybin.plans.models import MonthlyModelPlan, WeeklyModelPlan
from tallybin.settings import DEFAULTS, TuningConfig
from tallybin.terms import ARTICLE_KEY
from tests.support import (
    FAST_SETTINGS,
    assert_same_rows,
    parse_date,
    make_df,
    collect_sorted,
)

MODEL_JOBS = (
    "weekly_demand_model",
    "model_explanation",
    "monthly_model_training",
    "weekly_model_selection",
    "model_lift",
    "weekly_model_lift",
    "learning_curve",
    "cleaning_ablation",
    "weekly_scoring",
    "monthly_retrain",
    "model_merge_gain",
    "stored_model_report",
)
FEATURES = ("signal", "noise", "constant")
SMALL_SEARCH = TuningConfig(
    trials=1,
    forest={"numTrees": (5, 5)},
    boosted={"maxIter": (3, 3), "featureSubsetStrategy": (0.7, 1.0)},
)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data whose log target is linear in `signal`."""
    rng = random.Random(8)
    rows = []
    for i in range(900):
        signal = rng.uniform(0, 2)
        split = ("train", "validation", "test")[i % 3]
        rows.append(
            (f"A{i}", 60, 1, split, math.expm1(1 + 2 * signal), signal, rng.random(), 4)
        )
    columns = "t int, h int, split string, target double, signal double, noise double, constant double"
    return make_df(spark, f"{ARTICLE_KEY} string, {columns}", rows)


def make_training_table(df) -> TrainingTable:
    return TrainingTable(df, dict.fromkeys(FEATURES, 0.0), SMALL_SEARCH)


@pytest.fixture(scope="module")
def selection(planted) -> ModelSelection:
    return ModelSelection(make_training_table(planted))


def test_all_model_kinds_learn_linear_signal_and_ridge_is_selected(selection):
    assert all(selection.best[kind].validation_wape < 0.15 for kind in KINDS)
    assert selection.winner.kind == "ridge"


def test_search_is_independent_of_test_targets_and_partitioning(planted, selection):
    corrupted_df = planted.withColumn(
        "target", F.when(in_split("test"), 1e9).otherwise(F.col("target"))
    )
    rerun = ModelSelection(make_training_table(corrupted_df.repartition(5)))
    assert (rerun.best, rerun.ceiling) == (selection.best, selection.ceiling)


@pytest.mark.parametrize(
    ("boosted", "winner"), [(0.404, "boosted"), (0.406, "forest"), (None, "forest")]
)
def test_boosted_trees_are_preferred_within_tolerance(boosted, winner):
    best_trials = {
        kind: Trial(Candidate(kind, {}), wape)
        for kind, wape in zip(KINDS, (0.5, 0.4, boosted))
    }
    assert select_best_candidate(best_trials, 0.005).kind == winner


@pytest.mark.parametrize("kind", KINDS)
def test_default_search_samples_valid_hyperparameters_within_bounds(spark, kind):
    for candidate in sample_candidates(kind, DEFAULTS.tuning):
        assert all(
            low <= candidate.params[name] <= high
            for name, (low, high) in getattr(DEFAULTS.tuning, kind).items()
        )
        candidate.estimator(seed=1)


def test_invalid_features_are_imputed_with_training_median_and_forecasts_are_clipped(
    spark, planted
):
    medians = compute_feature_medians(planted, FEATURES, in_split("train"))
    assert medians["signal"] == pytest.approx(
        np.median(collect_sorted(planted.where(in_split("train")), "signal"))
    )
    model = TrainingTable(planted, medians, SMALL_SEARCH).fit(
        Candidate("ridge", {"regParam": 1e-6}), in_split("train"), 500
    )
    signals = [medians["signal"], None, math.nan, -math.inf, 1e6, -1e6]
    input_df = make_df(
        spark,
        "signal double, noise double, constant double",
        [(signal, 0.5, 4) for signal in signals],
    )
    forecasts = [row.model_forecast for row in model.transform(input_df).collect()]
    assert forecasts == [forecasts[0]] * 4 + [500, 0]


class TestModelJobs:
    JOBS = MODEL_JOBS

    def wape_of_median(self, sql, table: str) -> float:
        median_query = f"SELECT median(target) FROM {table} WHERE split = 'train'"
        return sql.query(
            f"SELECT sum(abs(target - ({median_query}))) / sum(target) FROM {table} WHERE split = 'test'",
            table,
        )[0][0].as_py()

    @pytest.mark.parametrize("report", ["model_lift", "weekly_model_lift"])
    def test_lift_report_error_totals_match_across_dimensions(self, runs, report):
        lift = runs[report].to_pandas()
        errors = (lift.model_wape * lift.actual_units).groupby(lift.dimension).sum()
        assert list(errors) == pytest.approx([errors["all"]] * 3)
        assert (lift.bias.abs() <= lift.model_wape).all()
        assert list(lift.lift) == pytest.approx(
            list(1 - lift.model_wape / lift.baseline_wape)
        )

    def test_weekly_scoring_matches_retrained_forecasts_and_applies_hysteresis(
        self, runs
    ):
        scored, retrained = (
            runs[job].sort_by([(ARTICLE_KEY, "ascending"), ("origin", "ascending")])
            for job in ("weekly_scoring", "monthly_retrain")
        )
        common_cols = [ARTICLE_KEY, "origin", "raw_forecast"]
        assert_same_rows(scored.select(common_cols), retrained.select(common_cols))
        current_points = {}
        for row in scored.to_pylist():
            point = current_points.get(row[ARTICLE_KEY], 0)
            assert row["is_held"] == (
                point > 0 and abs(row["new_point"] - point) <= 0.2 * point
            )
            assert row["reorder_point"] == pytest.approx(
                point if row["is_held"] else row["new_point"], abs=0.00501
            )
            assert row["forecast"] == pytest.approx(
                row["raw_forecast"] * row["bias_factor"], abs=0.000501
            )
            current_points[row[ARTICLE_KEY]] = row["reorder_point"]

    def test_final_learning_curve_point_matches_selected_model(self, runs):
        curve = runs["learning_curve"].sort_by("sample_percent").to_pylist()
        available_rows = curve[-1]["fitted_rows"]
        for point in curve:
            assert point["available_rows"] == available_rows
            assert abs(
                point["fitted_rows"] - available_rows * point["sample_percent"] / 100
            ) <= 2 * math.sqrt(available_rows)
        (selected,) = [
            row
            for row in runs["weekly_model_selection"].to_pylist()
            if row["is_selected"]
        ]
        assert curve[-1]["test_wape"] == selected["test_wape"]

    def test_stored_model_reproduces_forecasts_and_reports_without_search(
        self, spark, data_dir, runs
    ):
        model_dir = str(runs.output("weekly_model_selection"))
        plan = WeeklyModelPlan(
            spark, data_dir, FAST_SETTINGS, selection=None
        ).with_stored_model(model_dir)
        forecasts_df, curve_df, lift_df = plan.gather(
            "weekly_forecasts", "learning_curve", "model_lift"
        )
        assert_same_rows(
            forecasts_df.toArrow(),
            runs.stored("weekly_demand_model", "weekly_forecasts").toArrow(),
        )
        assert_same_rows(curve_df.toArrow(), runs["learning_curve"])
        assert_same_rows(lift_df.toArrow(), runs["weekly_model_lift"])
        with pytest.raises(ValueError, match="other features"):
            MonthlyModelPlan(spark, data_dir).with_stored_model(model_dir)

    def test_retrained_model_is_not_evaluated_on_holdout_year(
        self, spark, data_dir, runs
    ):
        plan = WeeklyModelPlan(spark, data_dir).with_stored_model(
            str(runs.output("monthly_retrain"))
        )
        assert plan.winner == Candidate(
            **FAST_SETTINGS.tuning.standing
        ) and "selected_model" not in vars(plan)
