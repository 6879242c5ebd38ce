"""Read and write the staged ledger, partitioned by month and bucketed by `txn_id`.

Bucketing lets a join on `txn_id` shuffle only the other side. Spark stores the bucket spec in its catalog, which
may not outlive the session, so the spec is also saved in a metadata file alongside the data.
"""

import math
import uuid
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.sources import storage

KEY, MONTH = "txn_id", "txn_month"
BUCKET_METADATA_FILE = "_buckets.json"

# A join reads each bucket in a single task. Each write task has to sort its rows, so they should fit in memory.
ROWS_PER_BUCKET = 5_000_000
ROWS_PER_WRITER = 500_000
MIN_BUCKETS = 4

_catalog_lock = Lock()


def write_ledger(postings: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the bucketed table `name` in `folder` with `postings` and read it back."""
    spark = postings.sparkSession
    path = f"{folder}/{name}"
    table_name = f"tallybin_{uuid.uuid4().hex}"
    row_count = postings.count()
    num_buckets = max(MIN_BUCKETS, math.ceil(row_count / ROWS_PER_BUCKET))
    writers_per_bucket = max(1, math.ceil(row_count / num_buckets / ROWS_PER_WRITER))
    # Assign months to each bucket's writers round-robin to produce a single file per bucket and month.
    writer_index = F.pmod(
        F.coalesce(12 * F.year(MONTH) + F.month(MONTH), F.lit(0)), writers_per_bucket
    )
    df = postings.withColumn(MONTH, F.trunc("txn_date", "month"))
    df = df.repartitionById(
        num_buckets * writers_per_bucket,
        F.pmod(F.hash(KEY), num_buckets) * writers_per_bucket + writer_index,
    )
    writer = (
        df.write.partitionBy(MONTH)
        .bucketBy(num_buckets, KEY)
        .option("partitionOverwriteMode", "static")
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        mode="overwrite",
        path=storage.qualify_path(spark, path),
    )
    metadata = {
        "entry": table_name,
        "path": storage.qualify_path(spark, path),
        "buckets": num_buckets,
        "schema": df.schema.toDDL(),
    }
    storage.write_json_atomic(spark, path, BUCKET_METADATA_FILE, metadata)
    return spark.table(table_name).drop(MONTH)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged table. If it is bucketed, ensure it is registered in the catalog with its bucket spec."""
    if not (metadata := _read_bucket_metadata(spark, path)):
        return spark.read.parquet(path)
    location = storage.qualify_path(spark, path)
    # A copied folder needs its own catalog name so that it does not resolve to the original table.
    table_name = (
        metadata["entry"]
        if location == metadata["path"]
        else f"tallybin_{uuid.uuid4().hex}"
    )
    with _catalog_lock:
        if not spark.catalog.tableExists(table_name):
            escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"""CREATE TABLE {table_name} ({metadata["schema"]}) USING parquet PARTITIONED BY ({MONTH})
                CLUSTERED BY ({KEY}) INTO {metadata["buckets"]} BUCKETS LOCATION '{escaped_location}'"""
            )
            spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name)


def repartition_to_match_buckets(rows: DataFrame, path: str) -> DataFrame:
    """Repartition `rows` to match the buckets of the ledger at `path`, if it is bucketed.

    When the sides of a join have different partition counts, Spark shuffles the one with fewer, regardless of size.
    """
    metadata = _read_bucket_metadata(rows.sparkSession, path)
    return rows.repartition(metadata["buckets"], KEY) if metadata else rows


def _read_bucket_metadata(spark: SparkSession, path: str) -> dict | None:
    return (
        storage.read_json(spark, path, BUCKET_METADATA_FILE)
        if storage.exists(spark, f"{path}/{BUCKET_METADATA_FILE}")
        else None
    )
