"""Helpers for the cluster's shared storage: scratch tables, job outputs and small JSON documents.

Scratch tables are Parquet folders under `spark.checkpoint.dir`. They survive executor loss and, unlike cached
data, give downstream steps a truncated lineage, column pruning and accurate size statistics for join planning.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`, or else one in the SQL warehouse."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir', 'file:').rstrip('/')}/tallybin.shared"
        is_local_mode = re.fullmatch(r"local(\[.*\])?", sc.master)
        if folder.startswith("file:") and not is_local_mode:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/tallybin/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return the job's output folder: `out_dir` if given, otherwise a new unique path."""
    folder = str(out_dir).rstrip("/") if out_dir else new_folder_path(spark, job)
    log.info("%s writes to %s", job, folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Return a new folder that is deleted when the enclosing `scratch_scope` exits, or else on application exit."""
    if parent := _scope_folder.get():
        return f"{parent}/{uuid.uuid4().hex}"
    return application_folder(spark)


def application_folder(spark: SparkSession) -> str:
    """Create a temporary folder that is deleted on application exit."""
    folder = new_folder_path(spark, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in this scope, invalidating any DataFrames that depend on them."""
    folder = new_folder_path(spark, "scratch")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        remove_folder(spark, folder)


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in a `scratch_scope`. Its result must depend only on source tables and saved outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete `folder`. Use only on randomly named folders created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a scratch table and read it back, so that it is computed only once."""
    return write_table(frame, scratch_folder(frame.sparkSession), "rows")


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark)
    with scratch_scope(spark):
        return write_table(build_df(), folder, "rows")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each query ends instead of at the next garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame`. Use instead of `materialize` when partitioning and row order must be preserved."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table `name` in `folder` with `frame` and read it back."""
    frame.write.parquet(f"{folder}/{name}", mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")


def write_partitioned(
    frame: DataFrame, folder: str, name: str, partition_col: str
) -> DataFrame:
    """Like `write_table`, but partitioned by `partition_col`. Skewed partitions are split across several tasks."""
    writer = frame.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(f"{folder}/{name}", mode="overwrite", partitionBy=partition_col)
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")


def write_by_month(postings: DataFrame, folder: str, name: str) -> DataFrame:
    """Write postings partitioned by `txn_month` and read them back without the partition column."""
    df = postings.withColumn("txn_month", F.trunc("txn_date", "month"))
    return write_partitioned(df, folder, name, "txn_month").drop("txn_month")


def read_folders(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str], **options
) -> DataFrame:
    """Read the Parquet files in `paths`, or return an empty DataFrame if no paths are given."""
    if paths:
        return spark.read.schema(schema).options(**options).parquet(*paths)
    return spark.createDataFrame([], schema).limit(0)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_max_file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of the largest file in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return max((status.getLen() for status in fs.listStatus(hadoop_path)), default=0)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden entries in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"cannot move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, folder: str, name: str, content) -> None:
    """Write a small JSON document, such as settings or summary metrics. Dates are serialized as ISO strings."""
    write_bytes(
        spark, f"{folder}/{name}", json.dumps(content, indent=2, default=str).encode()
    )


def write_json_atomic(spark: SparkSession, folder: str, name: str, content) -> None:
    """Write a JSON document atomically by renaming a temporary file, so that it can serve as a commit marker."""
    temp_name = f"_{uuid.uuid4().hex}"
    write_json(spark, folder, temp_name, content)
    move(spark, f"{folder}/{temp_name}", f"{folder}/{name}")


def read_json(spark: SparkSession, folder: str, name: str):
    return json.loads(read_bytes(spark, f"{folder}/{name}"))
