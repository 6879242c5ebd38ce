"""Hyperparameter tuning and model selection on the validation split."""

import json
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybin.learning.models import (
    KINDS,
    Candidate,
    TrainingSet,
    TrainingTable,
    random_sort_key,
)
from tallybin.learning.search import HyperparameterSearch
from tallybin.learning.trials import Trial, TrialTable
from tallybin.operators.forecast.features import in_split
from tallybin.operators.frames import create_literal_frame
from tallybin.session import map_concurrently
from tallybin.sources.storage import scratch_folder

LEARNING_CURVE_PERCENTS = (10, 25, 50, 75, 100)


def select_best_candidate(trials: dict[str, Trial], boosted_margin: float) -> Candidate:
    """Return the candidate with the lowest validation error, preferring boosted trees within `boosted_margin`."""
    best_trial = min(trials.values(), key=lambda trial: trial.loss)
    return (
        trials["boosted"]
        if trials["boosted"].loss <= best_trial.loss + boosted_margin
        else best_trial
    ).candidate


def is_train_or_validation() -> Column:
    return in_split("train", "validation")


class ModelSelection:
    """Runs the search on construction and holds its results. Test rows are never used for training or tuning.

    With a `trials_dir`, a search restarted on the same rows skips completed trials.
    Callers that also fit on the train and validation rows can pass them as `full_set`, so they are binned only once.
    """

    def __init__(
        self,
        table: TrainingTable,
        trials_dir: str | None = None,
        full_set: TrainingSet | None = None,
    ):
        self.table = table
        self.spark = table.rows.sparkSession
        self._all_rows = full_set or table.training_set(is_train_or_validation())
        self.ceiling = self._all_rows.ceiling
        self.trials = TrialTable(
            self.spark,
            trials_dir or scratch_folder(self.spark),
            table.conditions(is_train_or_validation()),
        )
        search = HyperparameterSearch(
            table.training_set(in_split("train"), self.ceiling, in_split("validation")),
            self.trials,
        )
        self.best = dict(zip(KINDS, map_concurrently(self.spark, search.best, KINDS)))
        self.winner = select_best_candidate(self.best, table.tuning.boosted_margin)

    def refit(self, kind: str) -> PipelineModel:
        """Refit the best candidate for `kind` on the combined train and validation rows."""
        return self._all_rows.fit(self.best[kind].candidate)

    def scores(self, refitted_models: dict[str, PipelineModel]) -> DataFrame:
        """Return one row per kind with its best hyperparameters, validation error and test error after refitting."""
        sizes = self.table.sizes(*map(in_split, ("train", "validation", "test")))

        def build_row(kind: str) -> tuple:
            candidate, validation_wape, _ = self.best[kind]
            wapes = validation_wape, self.table.score(
                refitted_models[kind], in_split("test")
            )
            return (
                *sizes,
                json.dumps(candidate.params),
                *wapes,
                candidate == self.winner,
            )

        return create_literal_frame(
            self.spark,
            """model_kind string, train_rows bigint, validation_rows bigint, test_rows bigint,
            best_settings string, validation_wape double, test_wape double, is_selected boolean""",
            dict(zip(KINDS, map_concurrently(self.spark, build_row, KINDS))),
        )


def learning_curve(
    full_set: TrainingSet, candidate: Candidate, get_model: Callable[[], PipelineModel]
) -> DataFrame:
    """Compute the candidate's training and test error at increasing sample sizes.

    `get_model` returns the model fitted on `full_set` (train and validation), which provides the last point. It is
    called concurrently with the smaller fits so that it does not block them.
    """
    table = full_set.table
    spark = table.rows.sparkSession
    sizes = table.sizes(is_train_or_validation(), in_split("test"))
    hash_bucket = F.pmod(random_sort_key(table.tuning.seed), 100)
    filters = {
        percent: is_train_or_validation() & (hash_bucket < percent)
        for percent in LEARNING_CURVE_PERCENTS
    }
    subsamples = {percent: where for percent, where in filters.items() if percent < 100}
    sets = dict(
        zip(
            subsamples, table.training_sets(list(subsamples.values()), full_set.ceiling)
        )
    ) | {100: full_set}

    def build_row(percent: int) -> tuple:
        if not sets[percent].size:
            return *sizes, 0, None, None
        model = get_model() if percent == 100 else sets[percent].fit(candidate)
        return (
            *sizes,
            sets[percent].size,
            table.score(model, filters[percent]),
            table.score(model, in_split("test")),
        )

    return create_literal_frame(
        spark,
        """sample_percent int, available_rows bigint, test_rows bigint, fitted_rows bigint,
        train_wape double, test_wape double""",
        dict(zip(filters, map_concurrently(spark, build_row, filters))),
    )
