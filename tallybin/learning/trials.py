"""Completed hyperparameter search trials, persisted to shared storage so that an interrupted search can resume."""

import hashlib
import json
import math
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.learning.models import Candidate
from tallybin.sources import storage

TRIAL_SCHEMA = "stage string, kind string, asked string, params string, validation_wape double, expected_loss double"


class Trial(NamedTuple):
    """The result of one trial. `candidate` holds the number of trees retained after fitting.

    A forest's preliminary round has too few trees to be scored, so it reports `expected_loss` instead: a squared
    error on the log scale.
    """

    candidate: Candidate
    validation_wape: float | None
    expected_loss: float | None = None

    @property
    def loss(self) -> float:
        return math.inf if self.validation_wape is None else self.validation_wape


class TrialTable:
    """A JSON table with one file per trial, committed when the trial completes.

    `context` covers everything else that affects a trial's result, such as a hash of the input rows. Trials with a
    different context are stored in a separate subfolder and are never reused.
    """

    def __init__(self, spark: SparkSession, folder: str, context):
        self.spark = spark
        self.folder = f"{folder}/{_digest(context)}"
        file_names = storage.list_names(spark, self.folder)
        self._entries = {
            name: storage.read_json(spark, self.folder, name) for name in file_names
        }

    def pending(self, stage: str, candidates: list[Candidate]) -> list[Candidate]:
        """Return the deduplicated candidates that have no recorded trial."""
        by_file_name = {
            _file_name(stage, candidate): candidate for candidate in candidates
        }
        return [
            candidate
            for name, candidate in by_file_name.items()
            if name not in self._entries
        ]

    def recall(self, stage: str, candidate: Candidate) -> Trial:
        entry = self._entries[_file_name(stage, candidate)]
        return Trial(
            Candidate(entry["kind"], entry["params"]),
            entry["validation_wape"],
            entry["expected_loss"],
        )

    def record(self, stage: str, candidate: Candidate, trial: Trial) -> None:
        entry = {
            "stage": stage,
            "asked": candidate.params,
            "validation_wape": trial.validation_wape,
        }
        entry |= {"expected_loss": trial.expected_loss} | asdict(trial.candidate)
        storage.write_json_atomic(
            self.spark, self.folder, _file_name(stage, candidate), entry
        )
        self._entries[_file_name(stage, candidate)] = entry

    def read(self) -> DataFrame:
        """Return one row per trial, with its requested and fitted hyperparameters as JSON."""
        return self.spark.read.json(self.folder, TRIAL_SCHEMA, multiLine=True).select(
            F.col("kind").alias("model_kind"),
            "stage",
            F.col("asked").alias("asked_settings"),
            F.col("params").alias("fitted_settings"),
            "validation_wape",
            "expected_loss",
        )


def _file_name(stage: str, candidate: Candidate) -> str:
    return f"{candidate.kind}-{stage}-{_digest(candidate.params)}.json"


def _digest(content) -> str:
    return hashlib.sha256(
        json.dumps(content, sort_keys=True, default=str).encode()
    ).hexdigest()[:24]
