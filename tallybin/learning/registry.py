"""File-based registry for the production model, its hyperparameters and its calibration tables."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallybin.learning.models import Candidate
from tallybin.session import map_concurrently
from tallybin.sources import editions, storage

# Tables describing the model's errors, required for weekly scoring.
CALIBRATION = ("bias_factors", "error_scale", "loss_table")


class StoredModel(NamedTuple):
    path: str
    about: Mapping

    @property
    def candidate(self) -> Candidate:
        return Candidate(self.about["kind"], self.about["params"])

    @property
    def has_seen_test_rows(self) -> bool:
        """Whether retraining included the holdout year, which then cannot be used to estimate the model's error."""
        return "trained_on" in self.about

    def load(self) -> PipelineModel:
        """Load the pipeline, which adds `model_forecast` to feature rows."""
        return PipelineModel.load(self.path)


def save_model(
    spark: SparkSession,
    folder: str,
    candidate: Candidate,
    model: PipelineModel,
    **metadata,
) -> None:
    editions.publish(spark, f"{folder}/model", model.save, asdict(candidate) | metadata)


def has_model(spark: SparkSession, folder: str) -> bool:
    return editions.latest(spark, f"{folder}/model") is not None


def load_stored_model(spark: SparkSession, folder: str) -> StoredModel:
    snapshot = _require_latest_version(
        spark, folder, "model", "weekly_model_selection or monthly_retrain"
    )
    return StoredModel(snapshot.path, snapshot.about)


def save_calibration(
    spark: SparkSession, folder: str, tables: Sequence[DataFrame], **metadata
) -> list[DataFrame]:
    """Publish the `CALIBRATION` tables as a single snapshot and read them back."""

    def write_tables(path: str) -> None:
        map_concurrently(
            spark,
            lambda pair: storage.write_table(pair[0], path, pair[1]),
            zip(tables, CALIBRATION),
        )

    editions.publish(spark, f"{folder}/calibration", write_tables, metadata)
    return load_calibration(spark, folder)


def load_calibration(spark: SparkSession, folder: str) -> list[DataFrame]:
    snapshot = _require_latest_version(
        spark, folder, "calibration", "weekly_demand_model or weekly_scoring"
    )
    return [spark.read.parquet(f"{snapshot.path}/{name}") for name in CALIBRATION]


def _require_latest_version(
    spark: SparkSession, folder: str, name: str, upstream_jobs: str
) -> editions.Snapshot:
    if not (snapshot := editions.latest(spark, f"{folder}/{name}")):
        raise FileNotFoundError(f"{folder} holds no {name}; run {upstream_jobs}")
    return snapshot
