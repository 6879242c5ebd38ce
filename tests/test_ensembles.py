"""Test random forests and boosted trees against brute force, worked examples and Spark ML on unbinned features."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from tallybin.learning.bins import NUM_BINS
from tallybin.learning.models import Candidate, TrainingTable
from tallybin.settings import TuningConfig
from tallybin.terms import ARTICLE_KEY
from tests.support import make_df, collect_sorted


def make_noisy_data(num_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(4, num_rows)).astype(np.float32)
    return features, 5 + np.sin(2 * features[0]) + features[1] * (
        features[2] > 0
    ) + rng.normal(0, 0.3, num_rows)


def table(spark, features: np.ndarray, labels: np.ndarray):
    columns = {
        "id": np.arange(len(labels)),
        "target": np.expm1(labels),
        "log_target": labels,
    }
    df = spark.createDataFrame(
        pa.table(columns | {f"x{i}": feature for i, feature in enumerate(features)})
    )
    return df.selectExpr(
        "*", f"string(id) AS {ARTICLE_KEY}", "0 AS t", "1 AS h", "'train' AS split"
    )


def get_feature_columns(df) -> list[str]:
    return [name for name in df.columns if name.startswith("x")]


def make_fit_function(df, rows_per_task: int):
    tuning = TuningConfig(seed=0, rows_per_task=rows_per_task)
    return (
        TrainingTable(df, dict.fromkeys(get_feature_columns(df), 0.0), tuning)
        .training_set(F.lit(True))
        .fit
    )


def collect_predictions(model, df, column: str = "log_forecast") -> np.ndarray:
    return np.array(collect_sorted(model.transform(df), "id", column))[:, 1]


def brute_force_error(
    features: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int
) -> float:
    """Return the sum of squared errors of a greedy tree that evaluates every possible split."""

    def squared_error(values: np.ndarray) -> float:
        return values.var() * len(values)

    splits = [
        feature <= threshold for feature in features for threshold in np.unique(feature)
    ]
    splits = [split for split in splits if min(split.sum(), (~split).sum()) >= min_leaf]
    if not depth or not splits:
        return squared_error(labels)
    best_split = min(
        splits,
        key=lambda split: squared_error(labels[split]) + squared_error(labels[~split]),
    )
    return sum(
        brute_force_error(features[:, mask], labels[mask], depth - 1, min_leaf)
        for mask in (best_split, ~best_split)
    )


@pytest.fixture(scope="module", params=range(3))
def few_values(spark, request):
    rng = np.random.default_rng(request.param)
    features = np.stack(
        [rng.integers(0, high, 300) for high in (1, 2, 9, NUM_BINS, NUM_BINS)]
    ).astype(np.float32)
    labels = features[2] * features[1] + features[4] + rng.normal(size=300)
    sample_indices = np.sort(rng.permutation(300)[:200])
    features = features[[3, 0, 2, 1]][:, sample_indices]
    labels = labels[sample_indices]
    train_df = table(spark, features, labels)
    return features, labels, train_df, make_fit_function(train_df, 100)


@pytest.mark.parametrize(
    ("depth", "min_leaf"), [(0, 1), (1, 1), (4, 1), (6, 7), (16, 2), (3, 101), (3, 500)]
)
def test_tree_matches_brute_force_when_each_value_has_its_own_bin(
    few_values, depth, min_leaf
):
    features, labels, train_df, fit = few_values
    model = fit(
        Candidate(
            "boosted",
            {"maxIter": 1, "maxDepth": depth, "minInstancesPerNode": min_leaf},
        )
    )
    error = np.sum((collect_predictions(model, train_df) - labels) ** 2)
    assert error == pytest.approx(brute_force_error(features, labels, depth, min_leaf))


def test_three_boosted_trees_match_hand_calculated_predictions(spark):
    train_df = table(
        spark, np.float32([[0, 0, 1, 1], [0, 1, 0, 1]]), np.array([0.0, 2.0, 8.0, 10.0])
    )
    model = make_fit_function(train_df, 10)(
        Candidate("boosted", {"maxIter": 3, "maxDepth": 1, "stepSize": 0.25})
    )
    # The first tree predicts 1 and 9 for the two pairs, leaving a residual of 1 on the higher label of each.
    # The gradient is twice the residual, so that row's prediction increases by 0.25 * 2, then 0.25 * 1.
    assert list(collect_predictions(model, train_df)) == pytest.approx(
        [0.25, 1.75, 8.25, 9.75], abs=1e-12
    )


def test_leaf_values_use_all_rows_with_more_tasks_than_trees(spark):
    features, labels = make_noisy_data(2000, seed=1)
    train_df = table(spark, features, labels)
    model = make_fit_function(train_df, 250)(
        Candidate("forest", {"numTrees": 3, "bootstrap": False})
    )
    predictions = collect_predictions(model, train_df)
    assert len(model.stages[-2].trees) == 3 and len(set(predictions)) > 16
    assert [
        labels[predictions == leaf].mean() for leaf in np.unique(predictions)
    ] == pytest.approx(np.unique(predictions))


def test_boosting_split_search_runs_one_task_per_partition(spark):
    fit = make_fit_function(table(spark, *make_noisy_data(2000, seed=1)), 250)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        fit(Candidate("boosted", {"maxIter": 3, "maxDepth": 2}))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup("boosting")
    ]
    assert (
        sum(tracker.getStageInfo(max(job.stageIds)).numTasks == 8 for job in jobs)
        >= 3 * 2
    )


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_binned_training_on_four_partitions_matches_spark_ml_accuracy(spark, kind):
    features, labels = make_noisy_data(2000, seed=3)
    train_df = table(spark, *make_noisy_data(8000, seed=2))
    holdout_df = table(spark, features, labels)
    params, baseline_estimator = {
        "forest": (
            {"numTrees": 30},
            RandomForestRegressor(numTrees=30, featureSubsetStrategy="all"),
        ),
        "boosted": (
            {"maxIter": 8, "stepSize": 0.5},
            GBTRegressor(maxIter=8, stepSize=0.5),
        ),
    }[kind]
    assembler = VectorAssembler(
        inputCols=get_feature_columns(train_df), outputCol="features"
    )
    baseline_model = Pipeline(
        stages=[assembler, baseline_estimator.setSeed(0).setLabelCol("log_target")]
    ).fit(train_df)
    predictions = collect_predictions(
        make_fit_function(train_df, 2000)(Candidate(kind, params)), holdout_df
    )
    assert (
        np.abs(predictions - labels).mean()
        < 1.05
        * np.abs(
            collect_predictions(baseline_model, holdout_df, "prediction") - labels
        ).mean()
    )


@pytest.mark.parametrize(
    "candidate",
    [
        Candidate("forest", {"numTrees": 60}),
        Candidate("boosted", {"maxIter": 9, "subsamplingRate": 0.7}),
    ],
)
def test_predictions_are_unchanged_by_repartitioning_and_save_load(
    spark, tmp_path, candidate
):
    train_df = table(spark, *make_noisy_data(600, seed=4))
    model = make_fit_function(train_df, 300)(candidate)
    make_fit_function(train_df.repartition(7), 300)(candidate).save(
        str(tmp_path / "model")
    )
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert list(collect_predictions(loaded_model, train_df)) == list(
        collect_predictions(model, train_df)
    )


@pytest.mark.parametrize(
    "candidate",
    [Candidate("forest", {}), Candidate("boosted", {"subsamplingRate": 0.1})],
)
def test_model_fit_on_single_row_predicts_constant_and_handles_empty_input(
    spark, candidate
):
    model = make_fit_function(table(spark, np.float32([[1]]), np.array([3.0])), 10)(
        candidate
    )
    scoring_df = make_df(
        spark, "id int, x0 float", [(0, -np.inf), (1, 1.0), (2, np.inf)]
    )
    assert list(collect_predictions(model, scoring_df)) == pytest.approx([3] * 3)
    assert model.transform(scoring_df.filter("id < 0")).collect() == []
