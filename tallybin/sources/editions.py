"""Versioned snapshots for atomically replacing a stored artifact, such as a model or a schedule.

Each snapshot is written to a new folder, then committed by atomically writing the manifest `editions/<number>.json`.
Readers use the highest version number. Earlier snapshots are retained to allow rollback.
"""

import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallybin.sources import storage


class Snapshot(NamedTuple):
    number: int
    path: str
    about: Mapping


def latest(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the latest committed snapshot, or None if there is none."""
    if not (manifest_names := storage.list_names(spark, f"{folder}/editions")):
        return None
    manifest = storage.read_json(spark, f"{folder}/editions", manifest_names[-1])
    return Snapshot(
        int(manifest_names[-1].removesuffix(".json")),
        f"{folder}/{manifest['data']}",
        manifest["about"],
    )


def publish(
    spark: SparkSession,
    folder: str,
    write_data: Callable[[str], object],
    metadata: Mapping,
) -> Snapshot:
    """Call `write_data` with a new path and commit its output as the latest snapshot.

    Nothing is committed if the write fails or a concurrent writer commits first.
    """
    previous_snapshot = latest(spark, folder)
    version = previous_snapshot.number + 1 if previous_snapshot else 1
    snapshot_name = f"data-{version}-{uuid.uuid4().hex}"
    try:
        write_data(f"{folder}/{snapshot_name}")
    except Exception:
        storage.remove_folder(spark, f"{folder}/{snapshot_name}")
        raise
    storage.write_json_atomic(
        spark,
        f"{folder}/editions",
        f"{version:06}.json",
        {"data": snapshot_name, "about": metadata},
    )
    return Snapshot(version, f"{folder}/{snapshot_name}", metadata)
