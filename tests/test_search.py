"""Tests for hyperparameter search: shared computation, early stopping, resuming and model registration."""

import json
from collections import Counter
from dataclasses import replace
from threading import get_ident

import pytest
from pyspark.sql import functions as F

from tallybin.learning import bins, models, registry
from tallybin.learning.models import (
    Candidate,
    TrainingSet,
    TrainingTable,
    sample_candidates,
)
from tallybin.learning.selection import ModelSelection
from tallybin.learning.stopping import (
    PILOT_TREES,
    find_best_round,
    extrapolate_forest_loss,
    find_early_stopping_round,
)
from tallybin.operators.forecast.features import in_split
from tallybin.session import map_concurrently
from tallybin.settings import TuningConfig
from tallybin.terms import ARTICLE_KEY
from tests.support import parse_date

FEATURES = {"signal": 0.0, "noise": 0.0}
TUNING = TuningConfig(
    trials=4,
    cull=2,
    min_gain=0,
    patience=3,
    forest={"numTrees": (8, 16), "maxDepth": (1, 5)},
    boosted={"maxIter": (6, 8), "maxDepth": (1, 2), "stepSize": (0.1, 0.4)},
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic data whose target is a noisy nonlinear function of `signal`."""
    return spark.range(1200, numPartitions=2).selectExpr(
        f"string(id) AS {ARTICLE_KEY}",
        "int(id % 7) AS t",
        "1 AS h",
        "if(id % 2 = 0, 'train', 'validation') AS split",
        "rand(1) AS signal",
        "floor(rand(2) * (3 + 9 * t)) AS noise",
        "expm1(3 + sin(6 * signal) + randn(3) / 3) AS target",
    )


def test_resumed_search_skips_completed_trials_and_promotes_only_top_candidates(
    spark, rows, tmp_path, monkeypatch
):
    table = TrainingTable(rows, FEATURES, TUNING)
    original_wape = TrainingSet.validation_wape
    evaluated = []
    binned_features = []
    # Interrupt the search at its first full-size forest.
    full_size_forests = sample_candidates("forest", TUNING)
    interrupted_at = []

    def evaluate_or_interrupt(self, candidate, regressor):
        if candidate in full_size_forests:
            full_size_forests.clear()
            interrupted_at.append(candidate)
            raise TimeoutError
        evaluated.append(
            (candidate, spark.sparkContext.getLocalProperty("spark.scheduler.pool"))
        )
        return original_wape(self, candidate, regressor)

    def spy_fit_bins(*args):
        binned_features.append(args[1])
        return bins.fit_bins(*args)

    monkeypatch.setattr(models, "fit_bins", spy_fit_bins)
    monkeypatch.setattr(
        TrainingSet,
        "validation_wape",
        lambda self, *args: (
            evaluate_or_interrupt if self.table is table else original_wape
        )(self, *args),
    )
    with pytest.raises(TimeoutError):
        ModelSelection(table, str(tmp_path))
    assert binned_features.count(table.inputs) == 1 and all(
        pool == f"search_{candidate.kind}" for candidate, pool in evaluated
    )

    evaluated.clear()
    resumed = ModelSelection(table, str(tmp_path))
    assert [candidate for candidate, _ in evaluated] == interrupted_at
    assert resumed.best["forest"].candidate in sample_candidates("forest", TUNING)
    trials = resumed.trials.read().collect()
    assert Counter((row.model_kind, row.stage) for row in trials) == {
        ("ridge", "final"): 4,
        ("forest", "heat"): 4,
        ("forest", "final"): 2,
        ("boosted", "heat"): 4,
        ("boosted", "final"): 2,
    }
    boosted_trials = sorted(
        (row for row in trials if row.model_kind == "boosted"),
        key=lambda row: row.validation_wape,
    )
    screening_params, final_params = (
        [row.asked_settings for row in boosted_trials if row.stage == stage]
        for stage in ("heat", "final")
    )
    assert set(final_params) == set(screening_params[:2])
    assert (
        json.loads(boosted_trials[0].fitted_settings)
        == resumed.best["boosted"].candidate.params
    )


def test_trials_are_reused_only_for_same_data_and_settings(rows):
    def get_cache_key(df, tuning=TUNING):
        return TrainingTable(df, FEATURES, tuning).conditions(F.lit(True))

    assert get_cache_key(rows) == get_cache_key(
        rows.repartition(3), replace(TUNING, trials=9)
    )
    assert get_cache_key(rows) != get_cache_key(
        rows.withColumn("target", F.expr(f"target + int({ARTICLE_KEY} = '5')"))
    )
    assert get_cache_key(rows) != get_cache_key(rows, replace(TUNING, seed=1))


@pytest.mark.parametrize(("min_gain", "best"), [(0, 5), (0.01, 4), (0.2, 2), (1, 1)])
def test_best_round_respects_min_gain(min_gain, best):
    assert find_best_round([10, 6, 6.1, 5, 4.99, 4.99], min_gain) == best


def test_early_stopped_boosting_matches_full_accuracy_and_is_reproducible(spark, rows):
    table = TrainingTable(rows, FEATURES, TuningConfig())
    training_set = table.training_set(
        in_split("train"), validation=in_split("validation")
    )
    full_candidate = Candidate(
        "boosted",
        {"maxIter": 60, "maxDepth": 2, "stepSize": 0.3, "subsamplingRate": 0.8},
    )

    def compute_wape(candidate):
        return table.score(training_set.fit(candidate), in_split("validation"))

    ((_, stopped_model),) = training_set.fit_all([full_candidate])
    round_counts = (
        stopped_model.getNumTrees,
        find_early_stopping_round(
            training_set, full_candidate, stopped_model.getNumTrees
        ),
        60,
    )
    first_stop_wape, patience_wape, full_wape = map_concurrently(
        spark,
        compute_wape,
        [full_candidate.with_params(maxIter=rounds) for rounds in round_counts],
    )
    assert round_counts[0] <= round_counts[1] <= round_counts[2] - table.tuning.patience
    assert (
        first_stop_wape == training_set.validation_wape(full_candidate, stopped_model)
        and patience_wape < full_wape + 0.005
    )


def test_early_stopped_forest_matches_full_accuracy_and_higher_variance_needs_more_trees(
    spark, rows
):
    def make_training_set(**settings):
        table = TrainingTable(rows, FEATURES, TuningConfig(**settings))
        return table.training_set(in_split("train"), validation=in_split("validation"))

    def estimate_num_trees(training_set, forest):
        return extrapolate_forest_loss(
            training_set,
            forest,
            training_set.regressor(forest.with_params(numTrees=PILOT_TREES)),
        )[0]

    default_set, shallow_forest, deep_forest = make_training_set(), *(
        Candidate("forest", {"numTrees": 300, "maxDepth": depth}) for depth in (3, 7)
    )
    cases = [
        (default_set, shallow_forest),
        (default_set, deep_forest),
        (make_training_set(min_gain=0), deep_forest),
    ]
    shallow_size, deep_size, full_size = map_concurrently(
        spark, lambda case: estimate_num_trees(*case), cases
    )
    assert 1 < shallow_size < deep_size < full_size == 300
    forests = [deep_forest.with_params(numTrees=deep_size), deep_forest]
    stopped_wape, full_wape = map_concurrently(
        spark,
        lambda forest: default_set.validation_wape(
            forest, default_set.regressor(forest)
        ),
        forests,
    )
    assert stopped_wape < full_wape + 0.005


def test_overlapping_subsets_get_independent_bins_in_one_pass(spark, rows):
    passes = spark.sparkContext.accumulator(0)

    def count_passes(batches):
        passes.add(1)
        yield from batches

    features_df = rows.withColumn("noise", F.col("noise").cast("double"))
    predicates = [F.col("t") <= week for week in (1, 6)]
    bucketizers = bins.fit_bins(
        features_df.coalesce(1).mapInArrow(count_passes, features_df.schema),
        list(FEATURES),
        predicates,
    )
    assert (
        passes.value == 1
        and bucketizers[0].getSplitsArray() != bucketizers[1].getSplitsArray()
    )
    for predicate, actual in zip(predicates, bucketizers):
        (expected,) = bins.fit_bins(
            features_df.filter(predicate), list(FEATURES), [F.lit(True)]
        )
        assert actual.getSplitsArray() == expected.getSplitsArray()


def test_binning_does_not_unpivot_rows_outside_all_subsets(rows, monkeypatch):
    original_value_counts = bins.value_counts
    cell_counts = []
    test_thread_id = get_ident()

    def spy_value_counts(df, *args):
        if get_ident() == test_thread_id:
            cell_counts.append(df.count())
        return original_value_counts(df, *args)

    monkeypatch.setattr(bins, "value_counts", spy_value_counts)
    features_df = rows.withColumn("noise", F.col("noise").cast("double"))
    bins.fit_bins(features_df, list(FEATURES), [F.col("t") == 0, F.col("t") <= 1])
    assert cell_counts == [len(FEATURES) * rows.filter("t <= 1").count()]


def test_failed_save_preserves_active_model(spark, rows, tmp_path, monkeypatch):
    model_dir = str(tmp_path)
    candidate = Candidate("ridge", {"regParam": 0.1})
    with pytest.raises(FileNotFoundError, match="no model"):
        registry.load_stored_model(spark, model_dir)
    model = TrainingTable(rows, FEATURES, TUNING).fit(candidate, in_split("train"))
    registry.save_model(spark, model_dir, candidate, model)
    monkeypatch.setattr(model, "save", lambda path: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        registry.save_model(spark, model_dir, Candidate("ridge", {}), model)
    stored_model = registry.load_stored_model(spark, model_dir)
    assert stored_model.candidate == candidate and len(
        stored_model.load().stages
    ) == len(model.stages)
