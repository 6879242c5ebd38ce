"""Early stopping for boosted trees and ensemble sizing for random forests, based on validation loss.

A tree is kept if it reduces validation loss by the fraction `min_gain`, regardless of row count. Spark ML runs one job
per level of each boosted tree, and its built-in early stopping, used by `TrainingSet.fit_all`, ends a fit at the first
round with too little improvement. That is cheap, but a single noisy round can trigger it, so this module adds
patience. For forests, the gain from another tree is estimated from the variance between trees.
"""

from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallybin.learning.models import SCORE_DECIMALS, Candidate, TrainingSet

# Spark ML has no warm start, so each refit runs this multiple of the previous best round count, plus patience.
GROWTH_FACTOR = 2

# Number of trees used to estimate the variance between a forest's trees.
PILOT_TREES = 6


def find_best_round(losses: Sequence[float], min_gain: float) -> int:
    """Return the 1-based round with the lowest loss after a relative penalty of `min_gain` per round."""
    return 1 + min(range(len(losses)), key=lambda i: losses[i] * (1 + min_gain) ** i)


def find_early_stopping_round(
    dataset: TrainingSet, candidate: Candidate, initial_rounds: int = 1
) -> int:
    """Return the number of trees kept by `fit_with_early_stopping`."""
    return fit_with_early_stopping(dataset, candidate, initial_rounds).getNumTrees


def fit_with_early_stopping(
    dataset: TrainingSet, candidate: Candidate, initial_rounds: int = 1
) -> GBTRegressionModel:
    """Boost until `patience` rounds bring no improvement or `maxIter` is reached, then truncate to the best round.

    `initial_rounds` is an initial estimate of the best round. Fits are seeded, so a shorter fit is a prefix of a
    longer one.
    """
    max_rounds = dataset.estimator(candidate).getMaxIter()
    tuning = dataset.tuning
    best_round = initial_rounds
    while True:
        num_rounds = min(max_rounds, GROWTH_FACTOR * best_round + tuning.patience)
        model = dataset.regressor(candidate.with_params(maxIter=num_rounds))
        losses = model.evaluateEachIteration(
            dataset.validation_vectors(candidate), "squared"
        )
        best_round = find_best_round(losses, tuning.min_gain)
        if best_round + tuning.patience <= num_rounds or num_rounds == max_rounds:
            return _truncate_ensemble(
                dataset.table.rows.sparkSession, model, best_round
            )


def _truncate_ensemble(
    spark: SparkSession, model: GBTRegressionModel, num_rounds: int
) -> GBTRegressionModel:
    """Return a model of the first `num_rounds` trees, using a JVM constructor that PySpark does not expose."""
    java_class = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    java_obj = model._java_obj
    return GBTRegressionModel(
        java_class(
            model.uid,
            java_obj.trees()[:num_rounds],
            java_obj.treeWeights()[:num_rounds],
        )
    )


def extrapolate_forest_loss(
    dataset: TrainingSet, candidate: Candidate, pilot: RandomForestRegressionModel
) -> tuple[int, float]:
    """Estimate the loss at each forest size, and return the size chosen by `find_best_round` with its loss.

    Trees are sampled independently, so the squared loss of n trees is that of an infinite forest plus 1 / n of the
    variance between trees (Breiman, 2001). Both terms are estimated from the small `pilot` forest.
    """
    max_trees = dataset.estimator(candidate).getNumTrees()
    predictions = dataset.validation_vectors(candidate)
    tree_cols = [f"tree_{i}" for i in range(pilot.getNumTrees)]
    for tree, name in zip(pilot.trees, tree_cols):
        predictions = tree.setPredictionCol(name).transform(predictions)
    mean = sum(map(F.col, tree_cols)) / len(tree_cols)
    var_expr = F.avg(
        sum((F.col(name) - mean) ** 2 for name in tree_cols) / (len(tree_cols) - 1)
    )
    asymptote = F.greatest(
        F.avg((mean - F.col("label")) ** 2) - var_expr / len(tree_cols), F.lit(0.0)
    )
    min_loss, variance = predictions.agg(
        F.round(asymptote, SCORE_DECIMALS), F.round(var_expr, SCORE_DECIMALS)
    ).first()
    if variance is None:
        return max_trees, min_loss
    losses = [min_loss + variance / num_trees for num_trees in range(1, max_trees + 1)]
    best_num_trees = find_best_round(losses, dataset.tuning.min_gain)
    return best_num_trees, losses[best_num_trees - 1]
