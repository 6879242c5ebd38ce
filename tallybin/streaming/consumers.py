"""Posting stream consumers. Each provides `apply(batch_df, batch_id)` for `feed.start_posting_stream`, and `read()`."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybin.functions import erp
from tallybin.functions.columns import first_match, total
from tallybin.functions.dates import in_dates, month_of
from tallybin.operators.audit.postings import (
    fingerprint_movements,
    find_repeated_movements,
)
from tallybin.operators.frames import repartition_by_size, sum_by, union_all
from tallybin.operators.joins import prefilter_by_bitmap, with_membership_flag
from tallybin.operators.warehouse.resolution import build_crosswalk
from tallybin.operators.warehouse.staging import stage
from tallybin.session import map_concurrently
from tallybin.sources import storage
from tallybin.sources.schemas import SCHEMAS
from tallybin.sources.versioned import VersionedTable
from tallybin.streaming.feed import LEDGER
from tallybin.terms import ARTICLE_KEY, REGULAR_TYPES


def _create_empty_postings(spark: SparkSession) -> DataFrame:
    return stage(LEDGER, spark.createDataFrame([], SCHEMAS[LEDGER]))


@dataclass(frozen=True)
class MonthlyPostingLog:
    """Postings partitioned by month and batch. Rewriting a batch overwrites only that batch's partitions."""

    spark: SparkSession
    folder: str
    name: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        output_df = df.withColumns(
            {"txn_month": month_of("txn_date"), "batch": F.lit(batch_id)}
        )
        writer = output_df.hint("rebalance", "txn_month").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            f"{self.folder}/{self.name}",
            mode="overwrite",
            partitionBy=["txn_month", "batch"],
        )

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the stored rows with their `txn_month` and `batch` columns, optionally restricted to `months`."""
        base_path = f"{self.folder}/{self.name}"
        partitions = set(storage.list_names(self.spark, base_path))
        if months is not None:
            partitions &= {f"txn_month={month}" for month in months}
        schema = f"{self.schema.toNullable().toDDL()}, txn_month date, batch bigint"
        return storage.read_folders(
            self.spark,
            schema,
            [f"{base_path}/{partition}" for partition in sorted(partitions)],
            basePath=base_path,
        )


class LedgerIngest:
    """Ingests staged postings by month, quarantining those with an irregular type or an unknown item."""

    def __init__(self, items_df: DataFrame, folder: str):
        self.spark = items_df.sparkSession
        self.known_items = items_df.select("item_number")
        staged_df = _create_empty_postings(self.spark)
        self.ledger = MonthlyPostingLog(self.spark, folder, LEDGER, staged_df.schema)
        self.quarantine = MonthlyPostingLog(
            self.spark,
            folder,
            "quarantine",
            staged_df.withColumn("outcome", F.lit("")).schema,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantine_rules = {
            "bad_type": ~erp.is_txn_type(*REGULAR_TYPES),
            "unknown_item": ~F.col("is_known"),
        }
        outcome = first_match(quarantine_rules).alias("outcome")
        validated_df = with_membership_flag(
            batch_df, self.known_items, "is_known"
        ).select(*batch_df.columns, outcome)
        routes = [
            (self.ledger, validated_df.filter(F.isnull("outcome")).drop("outcome")),
            (self.quarantine, validated_df.filter(F.isnotnull("outcome"))),
        ]
        map_concurrently(
            self.spark, lambda route: route[0].append(route[1], batch_id), routes
        )

    def read(self) -> DataFrame:
        """Summarize the stored postings by month and validation outcome."""
        accepted_df = self.ledger.read().withColumn("outcome", F.lit("accepted"))
        stored_df = accepted_df.unionByName(self.quarantine.read())
        return stored_df.groupBy(
            F.col("txn_month").alias("month_start"), "outcome"
        ).agg(
            F.count("*").alias("postings"),
            F.sum(F.abs("qty")).alias("total_qty"),
            F.min("txn_id").alias("first_txn_id"),
            F.max("txn_id").alias("last_txn_id"),
        )


class RecordedWeeklyUsage:
    """Usage per article and week, as posted. Each batch upserts only the affected weeks."""

    KEY = [ARTICLE_KEY, "week_start"]
    AMOUNTS = ("units", "backflush_units", "postings")
    SCHEMA = f"{ARTICLE_KEY} string, week_start date, units double, backflush_units double, postings bigint"

    def __init__(self, records_df: DataFrame, folder: str):
        self.records = records_df
        self.table = VersionedTable(
            records_df.sparkSession,
            f"{folder}/weekly_usage",
            self.SCHEMA,
            self.KEY,
            "week_start",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increment_df = storage.materialize(self._weekly_sums(batch_df))
        months = self.table.months_of(increment_df)
        weeks, row_count = increment_df.agg(
            F.collect_set("week_start"), F.count("*")
        ).first()
        existing_df = self.table.read(months).filter(in_dates("week_start", weeks))
        # Avoid a join: Spark can underestimate a large batch whose keys compress well, and broadcast them.
        flagged_df = union_all(
            [
                existing_df.withColumn("changes", F.lit(0)),
                increment_df.withColumn("changes", F.lit(1)),
            ]
        )
        repartitioned_df = repartition_by_size(
            flagged_df, self.KEY, row_count + self.table.stored_rows(months)
        )
        totals_df = sum_by(repartitioned_df, self.KEY, *self.AMOUNTS, "changes")
        self.table.upsert(totals_df.filter("changes > 0").drop("changes"), batch_id)

    def _weekly_sums(self, batch_df: DataFrame) -> DataFrame:
        """Compute partial sums per article and week, salting by input partition ID to spread out hot keys."""
        usage_df = batch_df.filter(erp.is_usage()).withColumnRenamed(
            "txn_week", "week_start"
        )
        group_keys = ["item_number", "week_start", "part"]
        row_count = usage_df.count()
        partial_sums_df = (
            repartition_by_size(
                usage_df.withColumn("part", F.spark_partition_id()),
                group_keys,
                row_count,
            )
            .groupBy(group_keys)
            .agg(
                total(F.abs("qty")).alias("units"),
                total(F.abs("qty"), erp.is_txn_type("BACKFLUSH")).alias(
                    "backflush_units"
                ),
                F.count("*").alias("postings"),
            )
        )
        repartitioned_df = repartition_by_size(
            partial_sums_df, ["item_number"], row_count
        )
        return repartitioned_df.join(build_crosswalk(self.records), "item_number").drop(
            "item_number", "part"
        )

    def read(self) -> DataFrame:
        return self.table.read()


class StockAlerts:
    """Each article's book balance, with an alert when it is negative, or at or below its reorder point."""

    SCHEMA = f"""
        {ARTICLE_KEY} string, balance double, postings bigint, last_txn_date date, reorder_point double,
        alert string"""

    def __init__(self, records_df: DataFrame, folder: str):
        self.records = records_df
        self.table = VersionedTable(
            records_df.sparkSession,
            f"{folder}/stock_alerts",
            self.SCHEMA,
            [ARTICLE_KEY],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_balances(df: DataFrame, key: str) -> DataFrame:
            return df.groupBy(key).agg(
                # Sum as decimals so that rounding does not depend on row order or batch boundaries.
                F.sum(F.col("balance").cast("decimal(38, 9)"))
                .cast("double")
                .alias("balance"),
                F.sum("postings").alias("postings"),
                F.max("last_txn_date").alias("last_txn_date"),
            )

        postings_df = batch_df.withColumns(
            {
                "balance": erp.balance_change(),
                "postings": F.lit(1),
                "last_txn_date": F.col("txn_date"),
            }
        )
        increment_df = storage.materialize(
            aggregate_balances(postings_df, "item_number").join(
                build_crosswalk(self.records), "item_number"
            )
        )
        totals_df = aggregate_balances(
            union_all(
                [
                    self.table.read().join(increment_df, ARTICLE_KEY, "left_semi"),
                    increment_df,
                ]
            ),
            ARTICLE_KEY,
        )
        alert_rules = {
            "NEGATIVE": F.col("balance") < 0,
            "NO POINT": F.isnull("reorder_point"),
            "REORDER": F.col("balance") <= F.col("reorder_point"),
        }
        reorder_points_df = self.records.select(
            F.col("item_number").alias(ARTICLE_KEY), "reorder_point"
        )
        updates_df = totals_df.join(reorder_points_df, ARTICLE_KEY, "left").withColumn(
            "alert", first_match(alert_rules, "OK")
        )
        self.table.upsert(updates_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class DuplicateAlerts:
    """Alerts for duplicate movements posted within a day of each other, regardless of arrival order."""

    SCHEMA = "txn_id string, previous_txn_id string, item_number string, txn_date date, gap_days int"

    def __init__(self, spark: SparkSession, folder: str):
        self.seen = MonthlyPostingLog(
            spark,
            folder,
            "movements",
            fingerprint_movements(_create_empty_postings(spark))
            .drop("fingerprint")
            .schema,
        )
        self.table = VersionedTable(
            spark, f"{folder}/duplicate_alerts", self.SCHEMA, ["txn_id"], "txn_date"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert alerts. A new posting can add or update alerts on its own day and the next, but never remove one."""
        new_df = fingerprint_movements(batch_df)
        self.seen.append(new_df.drop("fingerprint"), batch_id)
        batch_dates = new_df.agg(F.collect_set("txn_date")).first()[0]
        lookup_dates = {
            day + timedelta(offset) for day in batch_dates for offset in (-1, 0, 1)
        }
        months = {day.replace(day=1) for day in lookup_dates}
        history_df = fingerprint_movements(
            self.seen.read(months).filter(
                (F.col("batch") < batch_id) & in_dates("txn_date", lookup_dates)
            )
        )
        # Shuffle only the fingerprints to find the few duplicate candidates, then sort only those rows.
        flagged_df = new_df.withColumn("is_new", F.lit(True)).union(
            history_df.withColumn("is_new", F.lit(False))
        )
        fingerprints_df = flagged_df.groupBy("fingerprint").agg(
            (F.max("is_new") & (F.count("*") > 1)).alias("recurs")
        )
        candidates_df = prefilter_by_bitmap(
            new_df.union(history_df), fingerprints_df.filter("recurs"), "fingerprint"
        )
        alerts_df = find_repeated_movements(storage.materialize(candidates_df))
        self.table.upsert(
            alerts_df.select(
                "txn_id", "previous_txn_id", "item_number", "txn_date", "gap_days"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()
