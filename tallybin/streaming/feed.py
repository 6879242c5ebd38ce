"""The posting stream: Parquet files of ledger rows that arrive in an inbox folder.

A posting may arrive arbitrarily late and must still be processed, so a watermark could never safely evict state.
The consumers therefore keep their state in the tables that they maintain. Spark's checkpoint gives each batch
a stable ID, which consumers use to make batch retries idempotent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybin.operators.warehouse.staging import stage
from tallybin.session import map_concurrently
from tallybin.sources import storage
from tallybin.sources.schemas import SCHEMAS

Consumer = Callable[[DataFrame, int], None]

LEDGER = "inventory_transactions"
SAMPLE_IDS_PER_BOUNDARY = 30


def start_posting_stream(
    spark: SparkSession,
    inbox_dir: str,
    checkpoint_dir: str,
    consumer: Consumer,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream staged postings from new files to `consumer`, resuming from `checkpoint_dir`.

    With a trigger `interval` such as "1 minute" the query keeps running; otherwise it stops once all available
    files are processed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.scratch_scope(spark):
            consumer(batch_df, batch_id)

    reader = spark.readStream.schema(SCHEMAS[LEDGER]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = stage(LEDGER, reader.parquet(inbox_dir)).writeStream.foreachBatch(
        process_batch
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.start(checkpointLocation=checkpoint_dir)


def replay(
    postings_df: DataFrame, folder: str, consumer: Consumer, num_batches: int = 3
) -> None:
    """Backfill a consumer from a stored ledger in `txn_id` order, using a `folder` it has not used before.

    The stream is stopped before the last batch and resumed from its checkpoint. Afterwards
    `start_posting_stream` can continue from `<folder>/inbox` and `<folder>/progress`.
    """
    spark = postings_df.sparkSession
    pending_dir = f"{folder}/pending"
    inbox_dir = f"{folder}/inbox"

    def write_pending_batch(indexed_filter: tuple[int, Column]) -> bool:
        batch_index, batch_filter = indexed_filter
        return not storage.write_table(
            postings_df.filter(batch_filter), pending_dir, f"delivery={batch_index}"
        ).isEmpty()

    # Write each batch separately, because a partitioned write would first sort all the postings in each task.
    non_empty_flags = map_concurrently(
        spark,
        write_pending_batch,
        enumerate(_build_batch_filters(postings_df, num_batches)),
    )
    batch_indices = [
        batch_index for batch_index, has_rows in enumerate(non_empty_flags) if has_rows
    ]
    storage.make_folder(spark, inbox_dir)
    for run_batch_indices in (batch_indices[:-1], batch_indices[-1:]):
        query = start_posting_stream(
            spark, inbox_dir, f"{folder}/progress", consumer, interval="0 seconds"
        )
        try:
            for batch_index in run_batch_indices:
                storage.move(
                    spark,
                    f"{pending_dir}/delivery={batch_index}",
                    f"{inbox_dir}/backfill-{batch_index}",
                )
                _await_available_files(query)
        finally:
            query.stop()


def _await_available_files(query: StreamingQuery) -> None:
    """Block until every file currently in the inbox has been processed.

    The first call can return early because of a file listing that began before the last files arrived; the
    second cannot.
    """
    query.processAllAvailable()
    query.processAllAvailable()


def _build_batch_filters(postings_df: DataFrame, num_batches: int) -> list[Column]:
    """Build filters for up to `num_batches` ordered `txn_id` ranges, roughly balanced by sampling the boundaries."""
    sample_df = (
        postings_df.select("txn_id")
        .orderBy(F.xxhash64("txn_id"))
        .limit(SAMPLE_IDS_PER_BOUNDARY * num_batches)
    )
    ids = sorted(row.txn_id for row in sample_df.collect())
    boundaries = (
        sorted({ids[len(ids) * i // num_batches] for i in range(1, num_batches)})
        if ids
        else []
    )
    lower_bounds = [
        F.lit(True),
        *(F.col("txn_id") >= boundary for boundary in boundaries),
    ]
    upper_bounds = [
        *(F.isnull("txn_id") | (F.col("txn_id") < boundary) for boundary in boundaries),
        F.lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]
