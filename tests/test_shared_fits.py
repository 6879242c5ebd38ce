"""Tests that computation shared between model fits runs only once."""

from contextvars import ContextVar
from threading import Barrier

import pytest

from tallybin.learning import models
from tallybin.learning.models import (
    Candidate,
    TrainingSet,
    TrainingTable,
    sample_candidates,
)
from tallybin.learning.search import HyperparameterSearch
from tallybin.learning.trials import TrialTable
from tallybin.operators.forecast.features import MONTHLY_FEATURES, in_split
from tallybin.plans.models import WeeklyModelPlan
from tallybin.settings import TuningConfig
from tallybin.terms import ARTICLE_KEY


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic data whose target is a noisy nonlinear function of `signal`."""
    return spark.range(900, numPartitions=2).selectExpr(
        f"string(id) AS {ARTICLE_KEY}",
        "0 AS t",
        "1 AS h",
        "array('train', 'validation', 'test')[int(id % 3)] AS split",
        "rand(1) AS signal",
        "expm1(3 + sin(6 * signal) + randn(3) / 3) AS target",
    )


def test_early_stopped_boosting_is_scored_from_existing_trees_without_refit(
    spark, rows, tmp_path, monkeypatch
):
    search_space = {
        "maxIter": (12, 12),
        "maxDepth": (1, 1),
        "stepSize": (0.3, 0.3),
        "subsamplingRate": (0.8, 0.8),
    }
    table = TrainingTable(
        rows,
        {"signal": 0.0},
        TuningConfig(trials=1, min_gain=0.02, boosted=search_space),
    )
    training_set = table.training_set(
        in_split("train"), validation=in_split("validation")
    )
    fit = training_set.regressor
    fit_all = training_set.fit_all
    round_counts = []

    def spy_regressor(candidate):
        round_counts.append(candidate.params["maxIter"])
        return fit(candidate)

    # Stop the screening fit after two rounds so the final stage has room to improve.
    monkeypatch.setattr(
        training_set,
        "fit_all",
        lambda candidates: fit_all([candidates[0].with_params(maxIter=2)]),
    )
    monkeypatch.setattr(training_set, "regressor", spy_regressor)
    best = HyperparameterSearch(
        training_set, TrialTable(spark, str(tmp_path), {})
    ).best("boosted")
    assert round_counts == [12] and 2 < best.candidate.params["maxIter"] < 12
    assert best.validation_wape == training_set.validation_wape(
        best.candidate, fit(best.candidate)
    )


def test_forests_differing_only_in_max_trees_share_fits(
    spark, rows, tmp_path, monkeypatch
):
    tuning = TuningConfig(
        trials=3,
        cull=1,
        min_gain=0.01,
        forest={"numTrees": (150, 400), "maxDepth": (3, 3)},
    )
    table = TrainingTable(rows, {"signal": 0.0}, tuning)
    training_set = table.training_set(
        in_split("train"), validation=in_split("validation")
    )
    fit = training_set.regressor
    fit_all = training_set.fit_all
    pilot_fits = []
    final_fits = []
    monkeypatch.setattr(
        training_set,
        "fit_all",
        lambda candidates: pilot_fits.extend(candidates) or fit_all(candidates),
    )
    monkeypatch.setattr(
        training_set,
        "regressor",
        lambda candidate: final_fits.append(candidate) or fit(candidate),
    )
    trials = TrialTable(spark, str(tmp_path), {})
    best = HyperparameterSearch(training_set, trials).best("forest")
    assert len(pilot_fits) == 1 and final_fits == [best.candidate]
    assert best.validation_wape == training_set.validation_wape(
        best.candidate, fit(best.candidate)
    )
    assert [
        trials.recall("final", candidate)
        for candidate in sample_candidates("forest", tuning)
    ] == [best] * 3
    assert trials.read().count() == 6


@pytest.fixture
def binned(monkeypatch) -> list[int]:
    """Record the number of subsets passed to each `fit_bins` call, ignoring calls from background jobs."""
    original_fit_bins = models.fit_bins
    subset_counts = []
    in_test_context = ContextVar("is_own", default=False)
    in_test_context.set(True)

    def spy_fit_bins(df, features, predicates):
        if in_test_context.get():
            subset_counts.append(len(predicates))
        return original_fit_bins(df, features, predicates)

    monkeypatch.setattr(models, "fit_bins", spy_fit_bins)
    return subset_counts


def test_refits_share_bins_across_model_kinds(spark, rows, binned):
    tuning = TuningConfig(
        trials=1,
        forest={"numTrees": (3, 3), "maxDepth": (3, 3)},
        boosted={"maxIter": (2, 2)},
    )
    plan = WeeklyModelPlan(
        spark, "unused", training_table=TrainingTable(rows, {"signal": 0.0}, tuning)
    )
    assert (
        plan.winner.kind != "ridge"
        and plan.refitted_models[plan.winner.kind] is plan.selected_model
    )
    assert binned == [1, 1]


def test_learning_curve_fits_samples_concurrently_with_full_model(
    spark, rows, binned, monkeypatch
):
    table = TrainingTable(rows, {"signal": 0.0}, TuningConfig())
    fit = TrainingSet.fit
    start_barrier = Barrier(5, timeout=60)

    def fit_after_barrier(self, candidate):
        if self.table is table:
            start_barrier.wait()
        return fit(self, candidate)

    monkeypatch.setattr(TrainingSet, "fit", fit_after_barrier)
    plan = WeeklyModelPlan(
        spark,
        "unused",
        training_table=table,
        winner=Candidate("forest", {"numTrees": 2}),
    )
    full_sample_row = plan.learning_curve.filter("sample_percent = 100").first()
    assert (full_sample_row.fitted_rows, full_sample_row.test_wape) == (
        600,
        table.score(plan.selected_model, in_split("test")),
    )
    assert sorted(binned) == [1, 4]
