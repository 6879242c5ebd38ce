"""Random hyperparameter search for one model kind.

Every trial is fitted on all training rows and evaluated on all validation rows. The search saves work by fitting fewer
trees for weaker candidates, which are pruned after a screening stage, `HEAT` (Jamieson and Talwalkar, 2016). The
finalists' tree counts are then chosen by validation loss.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.ml import Model

from tallybin.learning.models import Candidate, TrainingSet, sample_candidates
from tallybin.learning.stopping import (
    PILOT_TREES,
    extrapolate_forest_loss,
    fit_with_early_stopping,
)
from tallybin.learning.trials import Trial, TrialTable
from tallybin.session import map_concurrently, memoize, scheduler_pool

HEAT, FINAL = "heat", "final"


class HyperparameterSearch:
    """Runs trials on the shared feature vectors of `rows`, skipping those already recorded in `trials`."""

    def __init__(self, rows: TrainingSet, trials: TrialTable):
        self.rows = rows
        self.trials = trials
        self.spark = trials.spark
        self.tuning = rows.tuning

    def best(self, kind: str) -> Trial:
        """Return the trial with the lowest validation error for `kind`. Ties go to the first."""
        search_fn = {
            "ridge": self._ridges,
            "forest": self._forests,
            "boosted": self._boosted,
        }[kind]
        # Use a scheduler pool per kind so that the many short boosting jobs do not queue behind long forest jobs.
        with scheduler_pool(self.spark, f"search_{kind}"):
            return min(
                search_fn(sample_candidates(kind, self.tuning)),
                key=lambda trial: trial.loss,
            )

    def _ridges(self, candidates: list[Candidate]) -> list[Trial]:
        return self._together(FINAL, candidates, self._judged)

    def _forests(self, candidates: list[Candidate]) -> list[Trial]:
        """Screen all candidates with small pilot forests, then fully fit those with the lowest extrapolated loss.

        Fits are seeded, so finalists with identical hyperparameters after screening share one fit.
        """

        def evaluate_pilot(candidate: Candidate, forest: Model) -> Trial:
            num_trees, loss = extrapolate_forest_loss(self.rows, candidate, forest)
            return Trial(candidate.with_params(numTrees=num_trees), None, loss)

        finalists = self._leaders(
            candidates,
            self._together(HEAT, candidates, evaluate_pilot, numTrees=PILOT_TREES),
        )
        resized = [
            self.trials.recall(HEAT, candidate).candidate for candidate in finalists
        ]
        lazy_fits = [memoize(partial(self._fitted, candidate)) for candidate in resized]
        return self._finals(
            finalists,
            lambda candidate, trial: lazy_fits[resized.index(trial.candidate)](),
        )

    def _boosted(self, candidates: list[Candidate]) -> list[Trial]:
        """Fit all candidates until validation error first plateaus, then refit the finalists with `patience`."""

        def evaluate_stopped(candidate: Candidate, model: Model) -> Trial:
            return self._judged(candidate.with_params(maxIter=model.getNumTrees), model)

        def refit_finalist(candidate: Candidate, screening_trial: Trial) -> Trial:
            num_rounds = screening_trial.candidate.params["maxIter"]
            model = fit_with_early_stopping(self.rows, candidate, num_rounds)
            return (
                screening_trial
                if model.getNumTrees == num_rounds
                else evaluate_stopped(candidate, model)
            )

        screening_trials = self._together(HEAT, candidates, evaluate_stopped)
        return screening_trials + self._finals(
            self._leaders(candidates, screening_trials), refit_finalist
        )

    def _together(
        self, stage: str, candidates: list[Candidate], evaluate: Callable, **overrides
    ) -> list[Trial]:
        """Fit candidates concurrently with `overrides` applied, and return the result of `evaluate` for each.

        Candidates that differ only in overridden parameters share a model.
        """

        def run_trial(_) -> None:
            index, regressor = next(model_iter)
            for candidate, effective_candidate in zip(pending, overridden):
                if effective_candidate == distinct[index]:
                    self.trials.record(stage, candidate, evaluate(candidate, regressor))

        if pending := self.trials.pending(stage, candidates):
            overridden = [candidate.with_params(**overrides) for candidate in pending]
            distinct = [
                candidate
                for i, candidate in enumerate(overridden)
                if candidate not in overridden[:i]
            ]
            model_iter = self.rows.fit_all(distinct)
            map_concurrently(self.spark, run_trial, distinct)
        return [self.trials.recall(stage, candidate) for candidate in candidates]

    def _finals(self, finalists: list[Candidate], refit: Callable) -> list[Trial]:
        """Call `refit` with each pending finalist and its screening trial, and return all final trials."""

        def run_trial(candidate: Candidate) -> None:
            self.trials.record(
                FINAL, candidate, refit(candidate, self.trials.recall(HEAT, candidate))
            )

        map_concurrently(self.spark, run_trial, self.trials.pending(FINAL, finalists))
        return [self.trials.recall(FINAL, candidate) for candidate in finalists]

    def _fitted(self, candidate: Candidate) -> Trial:
        return self._judged(candidate, self.rows.regressor(candidate))

    def _judged(self, candidate: Candidate, regressor: Model) -> Trial:
        return Trial(candidate, self.rows.validation_wape(candidate, regressor))

    def _leaders(
        self, candidates: list[Candidate], results: list[Trial]
    ) -> list[Candidate]:
        ranked_indices = sorted(
            range(len(candidates)),
            key=lambda i: (results[i].loss, results[i].expected_loss),
        )
        return [
            candidates[i]
            for i in ranked_indices[: math.ceil(len(candidates) / self.tuning.cull)]
        ]
