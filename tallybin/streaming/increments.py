"""The clean weekly usage table, maintained by date-based incremental loads instead of full rebuilds."""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybin.functions.columns import fill_null, total
from tallybin.operators.frames import union_all
from tallybin.operators.warehouse.corrections import (
    logged_postings,
    posting_errors,
    get_latest_corrections,
)
from tallybin.operators.warehouse.usage import (
    aggregate_weekly_amounts,
    with_clean_usage,
)
from tallybin.sources.storage import materialize, write_table
from tallybin.sources.versioned import VersionedTable
from tallybin.terms import ARTICLE_KEY


class CleanWeeklyUsage:
    """Clean `units` per article and week, stored with the two additive measures that incremental loads update.

    Loads are numbered from 0. Each commits a table version that records its high-water marks (the cutoff date
    and the highest `txn_id` seen) and the path of the corrections applied so far.
    """

    KEY = [ARTICLE_KEY, "week_start"]
    SCHEMA = f"""
        {ARTICLE_KEY} string, week_start date, merged_units double, usage_delta double, first_load int,
        units double"""

    def __init__(self, records_df: DataFrame, unrecorded: DataFrame, folder: str):
        self.records = records_df
        self.unrecorded = unrecorded
        self.table = VersionedTable(
            records_df.sparkSession,
            f"{folder}/weekly_usage",
            self.SCHEMA,
            self.KEY,
            "week_start",
        )

    def merge(
        self, ledger_df: DataFrame, corrections_df: DataFrame, cutoff_date: date
    ) -> None:
        """Merge unprocessed postings and corrections dated on or before `cutoff_date`.

        This includes late-arriving rows for dates that an earlier load covered. The full history of each affected
        article is recomputed, because its unrecorded usage is allocated in proportion to its usage. Only the weeks
        that change are upserted.
        """
        spark = ledger_df.sparkSession
        last_metadata = self.table.note()
        load_id = self.table.next_version()
        previous_cutoff = (
            date.fromisoformat(last_metadata["through"]) if last_metadata else None
        )
        cutoff_date = max(cutoff_date, previous_cutoff or cutoff_date)
        postings_df = ledger_df.filter(F.col("txn_date") <= cutoff_date)
        corrections_df = corrections_df.filter(F.col("corrected_date") <= cutoff_date)
        errors_df = materialize(
            posting_errors(
                get_latest_corrections(corrections_df),
                logged_postings(corrections_df, postings_df),
            )
        )
        new_postings_df = postings_df
        correction_deltas_df = errors_df
        if last_metadata:
            new_postings_df = postings_df.filter(
                (F.col("txn_date") > previous_cutoff)
                | (F.col("txn_id") > last_metadata["last_txn_id"])
            )
            # A later correction can revise or void an earlier one, so reverse those that no longer apply.
            applied_df = spark.read.schema(errors_df.schema).parquet(
                f"{self.table.folder}/{last_metadata['corrections']}"
            )
            reversals_df = applied_df.exceptAll(errors_df).withColumn(
                "usage_delta", -F.col("usage_delta")
            )
            correction_deltas_df = errors_df.exceptAll(applied_df).union(reversals_df)
        increment_df = materialize(
            aggregate_weekly_amounts(
                new_postings_df, correction_deltas_df, self.records
            )
        )
        if cutoff_date == previous_cutoff and increment_df.isEmpty():
            return

        weekly_df = (
            union_all(
                [
                    self.table.read().join(increment_df, ARTICLE_KEY, "left_semi"),
                    increment_df,
                ]
            )
            .groupBy(self.KEY)
            .agg(
                total("merged_units").alias("merged_units"),
                total("usage_delta").alias("usage_delta"),
                fill_null(F.min("first_load"), load_id).alias("first_load"),
                F.when(F.count("*") == 1, F.max("units")).alias("untouched_units"),
            )
        )
        is_changed = ~F.col("units").eqNullSafe(F.col("untouched_units"))
        updates_df = (
            with_clean_usage(weekly_df, self.unrecorded, "units")
            .filter(is_changed)
            .drop("untouched_units")
        )
        metadata = {
            "through": cutoff_date,
            "last_txn_id": ledger_df.agg(fill_null(F.max("txn_id"), "")).first()[0],
            "corrections": f"corrections-{load_id}-{uuid.uuid4().hex}",
        }
        write_table(errors_df, self.table.folder, metadata["corrections"])
        self.table.upsert(updates_df, load_id, note=metadata)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.KEY, "units", "first_load")
