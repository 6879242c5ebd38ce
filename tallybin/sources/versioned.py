"""A keyed Parquet table with versioned, atomic and idempotent upserts."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybin.operators.frames import repartition_by_size, union_all
from tallybin.sources import storage

VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table, optionally partitioned by month.

    An upsert writes only its own rows, as a new layer in each affected partition, and then commits a manifest
    of every partition's layers to `versions/<number>.json`. Readers use the latest manifest, so they never see a
    partial write, and take each key from its latest layer. A partition is compacted when it reaches `max_layers`.

    `dated_by` names a date column that must never change for a key; without it the table has a single partition.
    Only one writer at a time is supported. It deletes its own layers once neither of the last two versions
    references them.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    keys: Sequence[str]
    dated_by: str | None = None
    max_layers: int = 8
    _written: set[str] = field(default_factory=set, compare=False, repr=False)

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = storage.list_names(self.spark, f"{self.folder}/versions")
        return sorted(int(name.removesuffix(".json")) for name in names)

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def note(self):
        """Return the commit metadata of the latest upsert, if any."""
        return self._listing(self.next_version() - 1)["note"]

    def months_of(self, df: DataFrame) -> list[date]:
        """Return the start dates of the month partitions that `df` would be written to."""
        return df.agg(F.collect_set(F.trunc(self.dated_by, "month"))).first()[0]

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to `months`."""
        return self._merged(self._layers(months))

    def stored_rows(self, months: Collection[date] | None = None) -> int:
        """Count stored rows, including superseded ones. This is an upper bound on the row count of `read`."""
        return self._stored(self._layers(months)).count()

    def upsert(self, df: DataFrame, version: int, note=None) -> None:
        """Insert the rows of `df`, replacing those with the same key. Retrying the latest version is a no-op.

        `note` is JSON-serializable metadata that is committed atomically with the rows.
        """
        latest_version = self.next_version() - 1
        if version == latest_version:
            return
        if version < latest_version:
            raise ValueError(
                f"{self.folder} is at version {latest_version}; the writer of {version} has lost its place"
            )
        previous_layers = self._listing(latest_version)["layers"]
        layers = previous_layers | {
            partition: [*previous_layers.get(partition, []), path]
            for partition, path in self._write(df, version).items()
        }
        if layers_to_compact := [
            paths for paths in layers.values() if len(paths) >= self.max_layers
        ]:
            layers |= {
                partition: [path]
                for partition, path in self._write(
                    self._merged(layers_to_compact), version
                ).items()
            }
        manifest = {"layers": layers, "note": note}
        storage.write_json_atomic(
            self.spark, f"{self.folder}/versions", f"{version}.json", manifest
        )
        for path in self._written.difference(
            *previous_layers.values(), *layers.values()
        ):
            storage.remove_folder(self.spark, f"{self.folder}/{path}")
            self._written.remove(path)

    def _write(self, df: DataFrame, version: int) -> dict[str, str]:
        """Write `df` to a new folder and return the layer path for each partition."""
        data_dir = f"data-{version}-{uuid.uuid4().hex}"
        versioned_df = df.withColumn(VERSION_COLUMN, F.lit(version).cast("long"))
        if self.dated_by:
            monthly_df = versioned_df.withColumn(
                "month", F.trunc(self.dated_by, "month")
            )
            monthly_df.hint("rebalance", "month").write.parquet(
                f"{self.folder}/{data_dir}", partitionBy="month"
            )
        else:
            versioned_df.write.parquet(f"{self.folder}/{data_dir}/all")
        paths = {
            partition: f"{data_dir}/{partition}"
            for partition in storage.list_names(self.spark, f"{self.folder}/{data_dir}")
        }
        self._written.update(paths.values())
        return paths

    def _merged(self, partition_layers: Sequence[list[str]]) -> DataFrame:
        """Return the latest row per key. Single-layer partitions are read directly, without a shuffle."""
        single_layer_df = self._stored(
            [layers for layers in partition_layers if len(layers) == 1]
        ).drop(VERSION_COLUMN)
        multi_layer_df = self._stored(
            [layers for layers in partition_layers if len(layers) > 1]
        )
        repartitioned_df = repartition_by_size(
            multi_layer_df, self.keys, multi_layer_df.count()
        )
        latest_df = repartitioned_df.groupBy(*self.keys).agg(
            F.max_by(F.struct(*single_layer_df.columns), VERSION_COLUMN).alias("row")
        )
        return union_all([single_layer_df, latest_df.select("row.*")])

    def _stored(self, partition_layers: Sequence[list[str]]) -> DataFrame:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        paths = [
            f"{self.folder}/{path}" for layers in partition_layers for path in layers
        ]
        return storage.read_folders(
            self.spark, StructType([*schema]).add(VERSION_COLUMN, "long"), paths
        )

    def _layers(self, months: Collection[date] | None) -> list[list[str]]:
        """Return the layer paths of each stored partition, optionally restricted to `months`."""
        layers = self._listing(self.next_version() - 1)["layers"]
        partitions = (
            layers
            if months is None
            else layers.keys() & {f"month={month}" for month in months}
        )
        return [layers[partition] for partition in sorted(partitions)]

    def _listing(self, version: int) -> dict:
        if version < 0:
            return {"layers": {}, "note": None}
        return storage.read_json(
            self.spark, f"{self.folder}/versions", f"{version}.json"
        )
